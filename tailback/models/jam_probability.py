"""Predict the probability of a jam at each known hotspot."""

from pyspark.sql import DataFrame

from tailback.functions.clock import hour_of_day, is_weekday
from tailback.functions.incidents import IS_JAM, OBSERVED_DATE, IN_UTM_RANGE, map_cell
from tailback.functions.sql import literal, aliased_columns, named_struct
from tailback.models.holdout import Holdout
from tailback.workspace import checkpoint_dataframe

# Pseudo-count, in days, that weights a slot's own frequency against the pooled rate of slots with the same jam counts.
FREQUENCY_SMOOTHING_WEIGHT = 200


def predict_jams(history: DataFrame) -> DataFrame:
    """Predict the jam probability per test date for each slot (cell and hour) that had a jam in training.

    A slot's raw frequency is biased upwards, as most slots appear only because of a single random jam. The model
    therefore leaves out each training date in turn and measures how often slots with the same jam counts on the
    other dates were jammed on the held-out date (Robbins's empirical Bayes estimate).
    """
    holdout = Holdout.of(history)
    test_start = literal(holdout.test_start)

    def count_jam_days(weekday_flag: str) -> str:
        return f"size(filter(dates, day -> day < {test_start} AND {is_weekday('day')} = {weekday_flag}))"

    slots = checkpoint_dataframe(
        history.filter(f"{IS_JAM} AND {IN_UTM_RANGE}")
        .groupBy(
            *aliased_columns(**map_cell(), hour_of_day=hour_of_day("request_time"))
        )
        .agg(*aliased_columns(dates=f"collect_set({OBSERVED_DATE})"))
        .filter(f"array_min(dates) < {test_start}")
    )
    jam_day_counts = aliased_columns(
        same_kind=count_jam_days("is_weekday"),
        other_kind=count_jam_days("(NOT is_weekday)"),
    )
    join_keys = ["is_weekday", "same_kind", "other_kind"]
    num_days = (
        f"IF(is_weekday, {holdout.training_days(True)}, {holdout.training_days(False)})"
    )
    held_out_jam = named_struct(
        same_kind="same_kind - 1", hits="same_kind", trials="same_kind"
    )
    held_out_no_jam = named_struct(
        same_kind="same_kind", hits="0", trials=f"{num_days} - same_kind"
    )
    outcomes = (
        slots.selectExpr("dates", "explode(array(true, false)) AS is_weekday")
        .select("is_weekday", *jam_day_counts)
        .selectExpr(
            "is_weekday",
            "other_kind",
            f"inline(array({held_out_jam}, {held_out_no_jam}))",
        )
        .groupBy(*join_keys)
        .agg(*aliased_columns(hits="sum(hits)", trials="sum(trials)"))
    )
    slot_frequency = f"same_kind / ({num_days} + 1)"
    probability = f"(hits + {FREQUENCY_SMOOTHING_WEIGHT} * {slot_frequency}) / (trials + {FREQUENCY_SMOOTHING_WEIGHT})"
    return (
        slots.selectExpr("*", f"explode({holdout.test_dates()}) AS test_date")
        .selectExpr("*", f"{is_weekday('test_date')} AS is_weekday")
        .select("*", *jam_day_counts)
        .join(outcomes, join_keys)
        .selectExpr(
            "cell_x",
            "cell_y",
            "hour_of_day",
            "test_date",
            "array_contains(dates, test_date) AS jammed",
            f"{probability} AS probability",
        )
    )
