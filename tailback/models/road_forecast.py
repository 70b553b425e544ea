"""Forecast each road's daily jam delay a week ahead."""

from pyspark.sql import DataFrame

from tailback.functions.clock import is_weekday
from tailback.functions.incidents import IS_JAM
from tailback.functions.sql import literal, aliased_columns
from tailback.models.holdout import Holdout
from tailback.operators.roads import compute_daily_delays
from tailback.workspace import checkpoint_dataframe

# Weight of the network-wide weekday/weekend prior, in equivalent days of a road's own data.
NETWORK_WEIGHT_DAYS = 4


def forecast_delays(history: DataFrame) -> DataFrame:
    """Return the forecast, actual and previous-week baseline delay for each road and test date.

    The forecast is the road's mean for the day type (weekday or weekend), shrunk towards a prior based on its
    total delay and the network's weekly seasonality. This stabilises roads and day types with sparse data.
    """
    holdout = Holdout.of(history)
    in_training = f"observed_date < {literal(holdout.test_start)}"
    roads = checkpoint_dataframe(
        compute_daily_delays(history.filter(IS_JAM))
        .groupBy("road")
        .agg(
            *aliased_columns(
                delay_on="map_from_entries(collect_list(struct(observed_date, total_delay_s)))",
                trained_s=f"sum(IF({in_training}, total_delay_s, 0))",
                weekdays_s=f"sum(IF({in_training} AND {is_weekday('observed_date')}, total_delay_s, 0))",
            )
        )
        .filter("trained_s > 0")
    )
    weekday_share = literal(
        roads.selectExpr("sum(weekdays_s) / sum(trained_s)").first()[0]
    )
    on_weekday = is_weekday("test_date")
    num_days = holdout.training_days_like("test_date")
    day_type_total = f"IF({on_weekday}, weekdays_s, trained_s - weekdays_s)"
    prior_mean = f"""coalesce(
        try_divide(trained_s * IF({on_weekday}, {weekday_share}, 1 - {weekday_share}), {num_days}),
        try_divide(trained_s, {holdout.training_days(True) + holdout.training_days(False)}))"""
    return roads.selectExpr(
        "*", f"explode({holdout.test_dates()}) AS test_date"
    ).selectExpr(
        "road",
        "test_date",
        "coalesce(delay_on[test_date], 0) AS actual_s",
        "coalesce(delay_on[date_sub(test_date, 7)], 0) AS baseline_s",
        f"({day_type_total} + {NETWORK_WEIGHT_DAYS} * {prior_mean}) / ({num_days} + {NETWORK_WEIGHT_DAYS}) AS forecast_s",
    )
