"""Backtest delay estimates and measure their sensitivity to the time band and chance threshold."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tailback.functions.clock import utc_date
from tailback.functions.incidents import OBSERVED_DATE
from tailback.functions.sql import array_of, literal, aliased_columns, named_struct
from tailback.operators.advisories import likely
from tailback.operators.matching import (
    date_match_condition,
    time_match_condition,
    join_time_of_day,
    match_steps,
    with_band_bounds,
)
from tailback.operators.observations import Evidence
from tailback.operators.proximity import prepare_lines
from tailback.operators.rates import (
    DELAY_PER_METER,
    RATE_AGGREGATES,
    merge_rate_totals,
    impute_delays,
)
from tailback.operators.scoring import build_clusters, incident_days, score_pairs
from tailback.operators.sizing import broadcast_if_small
from tailback.operators.steps import explode_route_steps
from tailback.settings import DEFAULT_SETTINGS, TimeBand
from tailback.workspace import checkpoint_dataframe

TEST_DAYS = 7

SENSITIVITY_BANDS = {"standard": TimeBand(), "wide": TimeBand(4, crosses_hours=True)}
SENSITIVITY_CHANCES = (0, 5, 10, 20, 50, 100)


def backtest(routes: DataFrame, history: DataFrame) -> DataFrame:
    """Compare predicted and observed delays for routes departing in the last week of ``history``.

    To avoid data leakage, each prediction's observations, rates and latest date come only from before the
    route's departure date. All seven days are still scored in a single join.
    """
    test_routes, pairs = backtest_pairs(routes, history, DEFAULT_SETTINGS.band)
    incidents = checkpoint_dataframe(incident_days(pairs, ["route_id", "depart_date"]))
    clusters = build_clusters(incidents.filter("observed_date < depart_date"))
    predictions = (
        likely(clusters)
        .groupBy("route_id")
        .agg(*aliased_columns(predicted_s="sum(delay_time_s)"))
    )
    return (
        test_routes.join(predictions, "route_id", "left")
        .join(observed_delays(incidents), "route_id", "left")
        .fillna(0, ["predicted_s", "observed_s", "observed_incidents"])
    )


def daily_errors(results: DataFrame) -> DataFrame:
    """Compute the mean error and mean absolute error of ``backtest`` results per departure date."""
    error = "predicted_s - observed_s"
    return results.groupBy("depart_date").agg(
        *aliased_columns(
            routes="count(*)",
            mean_error_s=f"avg({error})",
            mean_absolute_error_s=f"avg(abs({error}))",
        )
    )


def analyze_sensitivity(
    routes: DataFrame,
    evidence: Evidence,
    bands: Mapping[str, TimeBand] = SENSITIVITY_BANDS,
    thresholds: Sequence[int] = SENSITIVITY_CHANCES,
) -> DataFrame:
    """Compute the fleet's expected delay per time band and chance threshold, joining only on the enclosing band."""
    pairs = explode_by_band(
        match_steps(
            explode_route_steps(routes), evidence, enclosing_band(list(bands.values()))
        ),
        bands,
    )
    route_delays = delays_by_threshold(
        score_pairs(pairs, ["route_id", "band"]), ["route_id", "band"], thresholds
    )
    aggregates = {
        "clusters": "sum(clusters)",
        "delayed_routes": "count_if(delay_s > 0)",
        "total_delay_s": "sum(delay_s)",
        "max_delay_s": "greatest(max(delay_s), 0)",
    }
    fleet_totals = route_delays.groupBy("band", "min_chance").agg(
        *aliased_columns(**aggregates)
    )
    param_grid = routes.sparkSession.range(1).selectExpr(
        f"explode({array_of(bands)}) AS band",
        f"explode({array_of(thresholds)}) AS min_chance",
    )
    return param_grid.join(fleet_totals, ["band", "min_chance"], "left").fillna(
        0, list(aggregates)
    )


def backtest_pairs(
    routes: DataFrame, history: DataFrame, band: TimeBand
) -> tuple[DataFrame, DataFrame]:
    """Return the test week's routes and their step-observation pairs observed on or before the departure date."""
    evidence = Evidence.from_history(history)
    end_date = literal(evidence.latest_date)
    daily_totals = checkpoint_dataframe(
        history.groupBy("severity", *aliased_columns(day=OBSERVED_DATE)).agg(
            *aliased_columns(**RATE_AGGREGATES)
        )
    )
    # Point-in-time data as of the start of each test date and of the day after the test week.
    as_of_totals = daily_totals.selectExpr(
        "*", f"explode(sequence(-1, {TEST_DAYS - 1})) AS days_before_end"
    ).filter(f"datediff({end_date}, day) > days_before_end")
    rate_keys = ["days_before_end", "severity"]
    rates = broadcast_if_small(
        merge_rate_totals(as_of_totals, rate_keys).selectExpr(
            *rate_keys, f"{DELAY_PER_METER} AS delay_per_meter"
        )
    )
    cutoff_dates = (
        as_of_totals.groupBy("days_before_end")
        .agg(*aliased_columns(known_until="max(day)"))
        .hint("broadcast")
    )

    test_routes = routes.selectExpr(
        "*",
        f"{utc_date('depart_time')} AS depart_date",
        f"datediff({end_date}, depart_date) AS days_before_end",
    ).filter(f"days_before_end >= 0 AND days_before_end < {TEST_DAYS}")
    route_columns = ["route_id", "depart_date", "days_before_end"]
    steps = explode_route_steps(
        test_routes.join(cutoff_dates, "days_before_end", "left"),
        [*route_columns, "known_until"],
    )
    # ``end_date`` can only apply to a route's departure date, and ``known_until`` only to an earlier date.
    condition = f"observed_date <= depart_date AND {date_match_condition(f'known_until, {end_date}')}"
    pairs = join_time_of_day(
        with_band_bounds(prepare_lines(steps), band),
        evidence,
        condition,
        known_until="known_until",
    )
    pairs = pairs.selectExpr(
        "* EXCEPT (days_before_end)",
        "IF(observed_date < depart_date, days_before_end, -1) AS days_before_end",
    )
    return test_routes.select(*route_columns), impute_delays(pairs, rates, rate_keys)


def observed_delays(incidents: DataFrame) -> DataFrame:
    """Return each route's observed delay and incident count on its departure date."""
    same_day_incidents = incidents.filter("observed_date = depart_date")
    return same_day_incidents.groupBy("route_id").agg(
        *aliased_columns(observed_s="sum(delay_s)", observed_incidents="count(*)")
    )


def enclosing_band(bands: Sequence[TimeBand]) -> TimeBand:
    """Return a time band that covers all of ``bands``."""
    return TimeBand(
        max(band.minutes for band in bands), any(band.crosses_hours for band in bands)
    )


def explode_by_band(
    pairs: DataFrame, bands: Mapping[str, TimeBand] | Mapping[int, TimeBand]
) -> DataFrame:
    """Explode each pair into one row per matching time band, with the band's name in ``band``."""
    band_structs = ", ".join(
        named_struct(band=literal(name), fits=time_match_condition(band))
        for name, band in bands.items()
    )
    return (
        pairs.selectExpr("*", f"inline(array({band_structs}))")
        .filter("fits")
        .drop("fits")
    )


def delays_by_threshold(
    clusters: DataFrame, keys: Sequence[str], thresholds: Sequence[int]
) -> DataFrame:
    """Return the count and total delay of the clusters that meet each ``min_chance`` threshold."""
    return (
        clusters.selectExpr("*", f"explode({array_of(thresholds)}) AS min_chance")
        .filter("chance >= min_chance")
        .groupBy(*keys, "min_chance")
        .agg(
            *aliased_columns(
                clusters="count(*)", delay_s="coalesce(sum(delay_time_s), 0)"
            )
        )
    )
