"""Compare alternative routes and departure times."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tailback.functions import clock
from tailback.functions.paths import segments
from tailback.functions.sql import (
    array_of,
    with_pushdown_barrier,
    literal,
    aliased_columns,
)
from tailback.operators.advisories import likely, route_totals, with_totals
from tailback.operators.matching import (
    band_bounds,
    date_match_condition,
    join_time_of_day,
    match_lines,
    with_band_bounds,
)
from tailback.operators.observations import Evidence
from tailback.operators.ordered import OrderedGroups
from tailback.operators.proximity import prepare_lines
from tailback.operators.rates import impute_delays
from tailback.operators.scoring import score_pairs
from tailback.operators.sharing import self_join_on_feature
from tailback.operators.steps import explode_route_steps
from tailback.settings import DEFAULT_SETTINGS
from tailback.workspace import checkpoint_dataframe

DEPARTURE_SHIFTS_MIN = (-30, -20, -10, 0, 10, 20, 30)
PRIMARY_ROUTE_FILTER = "alternative_no = 0 AND depart_time IS NOT NULL"

_CANDIDATE_KEY = ["route_id", "shift_s"]
_CANDIDATE_SLOT_MINUTES = 30


def rank_alternatives(routes: DataFrame, evidence: Evidence) -> DataFrame:
    """Rank each trip's drivable routes by travel time, with and without traffic."""
    trips = OrderedGroups.of(routes, ["trip_id"])
    drivable = routes.filter(
        "depart_time IS NOT NULL AND exists(legs, leg -> size(leg.steps) > 0)"
    )
    tiebreakers = ["alternative_no", "route_id"]
    totals = trips.with_rank(
        route_totals(drivable, evidence),
        ["base_duration_s", *tiebreakers],
        "base_rank_no",
    )
    ranked = trips.with_preceding(
        totals,
        ["total_duration_s", *tiebreakers],
        quicker=("sum", "1"),
        best_s=("min", "total_duration_s"),
    )
    return ranked.selectExpr(
        "route_id",
        "trip_id",
        "base_duration_s",
        "delay_s",
        "total_duration_s",
        "int(coalesce(quicker, 0) + 1) AS rank_no",
        "base_rank_no",
        "coalesce(total_duration_s - best_s, 0) AS extra_s",
    )


def evaluate_departure_shifts(
    routes: DataFrame, evidence: Evidence, shifts_s: Sequence[int]
) -> DataFrame:
    """Compute route totals for each departure shift in ``shifts_s``, skipping routes without a departure time.

    Each step is joined once, covering the time bands of all shifts. Matched pairs are then exploded by
    ``shift_s`` and filtered to that shift's time band and date condition.
    """
    routes = routes.filter("depart_time IS NOT NULL")
    band = DEFAULT_SETTINGS.band
    latest_date = literal(evidence.latest_date)
    earliest, latest = (
        clock.add_seconds("step_time", bound_fn(shifts_s)) for bound_fn in (min, max)
    )
    offsets_min = [(shift - min(shifts_s)) / 60 for shift in shifts_s]
    minutes = {
        minute
        for offset in offsets_min
        for minute in range(
            math.floor(offset), math.ceil(offset) + 2 * band.minutes + 1
        )
    }
    first_minute = f"{clock.period_index(earliest, 60)} - {band.minutes}"
    window_bounds = aliased_columns(
        first_minute=first_minute, last_minute=f"{first_minute} + {max(minutes)}"
    )
    lines = checkpoint_dataframe(
        prepare_lines(explode_route_steps(routes)).select("*", *window_bounds)
    )
    date_condition = date_match_condition(latest_date, earliest, latest)
    pairs = join_time_of_day(
        lines, evidence, date_condition, _CANDIDATE_SLOT_MINUTES, only_minutes=minutes
    )

    explode_shifts = f"explode({array_of(shifts_s)}) AS shift_s"
    band_start, band_end = band_bounds("met_minute", band).values()
    time_bounds = with_pushdown_barrier(
        from_s=f"{band_start} * 60", to_s=f"{band_end} * 60 + 59"
    )
    pairs = impute_delays(pairs, evidence.rates).select("*", time_bounds)
    shifted_pairs = _shift_step_times(pairs.selectExpr("*", explode_shifts)).filter(
        f"unix_seconds(step_time) >= from_s AND unix_seconds(step_time) <= to_s AND {date_match_condition(latest_date)}"
    )
    return with_totals(
        routes.selectExpr("*", explode_shifts),
        score_pairs(shifted_pairs, _CANDIDATE_KEY),
        _CANDIDATE_KEY,
    )


def find_best_departures(
    routes: DataFrame,
    evidence: Evidence,
    shifts_min: Sequence[int] = DEPARTURE_SHIFTS_MIN,
) -> DataFrame:
    """Return each route's lowest-delay departure, breaking ties by smallest absolute shift, then earliest time."""
    candidates = evaluate_departure_shifts(
        routes, evidence, [60 * shift for shift in sorted({0, *shifts_min})]
    )
    aggregates = aliased_columns(
        best_shift_s="min_by(shift_s, struct(delay_s, abs(shift_s), shift_s))",
        best_delay_s="min(delay_s)",
        planned_delay_s="max(delay_s) FILTER (WHERE shift_s = 0)",
        worst_delay_s="max(delay_s)",
    )
    return (
        candidates.groupBy("route_id", "depart_time")
        .agg(*aggregates)
        .selectExpr(
            "route_id",
            "int(best_shift_s DIV 60) AS best_shift_min",
            f"{clock.add_seconds('depart_time', 'best_shift_s')} AS best_depart_time",
            "best_delay_s",
            "planned_delay_s",
            "worst_delay_s",
        )
    )


def forecast_weekly_outlook(
    routes: DataFrame, evidence: Evidence, days: int = 7
) -> DataFrame:
    """Forecast delays for each trip's primary route at its planned time of day, for ``days`` days after history ends."""
    day_s = clock.SECONDS_PER_DAY
    latest_date = literal(evidence.latest_date)
    start_offset_days = (
        f"(datediff({latest_date}, {clock.utc_date('depart_time')}) + 1)"
    )
    first_departure = clock.add_seconds(
        "depart_time", f"{start_offset_days} * {day_s}L"
    )
    routes = routes.selectExpr(
        "* EXCEPT (depart_time)", f"{first_departure} AS depart_time"
    ).filter(PRIMARY_ROUTE_FILTER)

    # Time of day and location do not vary by date, so a single join covers all forecast dates.
    lines = with_band_bounds(
        prepare_lines(explode_route_steps(routes)), DEFAULT_SETTINGS.band
    )
    date_condition = date_match_condition(
        latest_date, "step_time", clock.add_seconds("step_time", (days - 1) * day_s)
    )
    pairs = impute_delays(
        join_time_of_day(lines, evidence, date_condition, any_date=True), evidence.rates
    )
    explode_shifts = (
        f"explode({array_of(day * day_s for day in range(days))}) AS shift_s"
    )
    clusters = score_pairs(
        _shift_step_times(pairs.selectExpr("*", explode_shifts)).filter(
            date_match_condition(latest_date)
        ),
        _CANDIDATE_KEY,
    )
    return with_totals(
        routes.selectExpr("*", explode_shifts), clusters, _CANDIDATE_KEY
    ).selectExpr(
        "route_id",
        f"{clock.utc_date(clock.add_seconds('depart_time', 'shift_s'))} AS travel_date",
        "clusters",
        "delay_s",
        "roadwork_delay_s",
        "total_duration_s",
    )


def compute_alternative_overlap(routes: DataFrame, evidence: Evidence) -> DataFrame:
    """Compute the overlap in road segments and likely clusters for each pair of routes in a trip.

    Segments, clusters and the trip itself are all encoded as features keyed by up to four numeric values,
    so a single self-join produces every metric.
    """
    route_keys = ["trip_id", "route_id"]
    feature_keys = ["trip_id", "kind", "n1", "n2", "n3", "n4"]

    def to_features(
        df: DataFrame, kind: str, key_exprs: Sequence[str], amount: str
    ) -> DataFrame:
        key_columns = (
            f"double({expr}) AS {name}"
            for expr, name in zip(key_exprs, feature_keys[2:], strict=True)
        )
        return df.selectExpr(
            *route_keys,
            f"'{kind}' AS kind",
            *key_columns,
            f"bigint({amount}) AS amount",
        )

    steps = explode_route_steps(routes, route_keys)
    endpoint_columns = ["head.lon", "head.lat", "tail.lon", "tail.lat"]
    route_segments = steps.selectExpr(
        *route_keys, f"inline({segments('path')})"
    ).filter("head.lon <> tail.lon OR head.lat <> tail.lat")
    segment_features = to_features(
        route_segments, "segment", endpoint_columns, "1"
    ).distinct()
    segment_counts = routes.select(*route_keys).join(
        segment_features.groupBy(*route_keys).count(), route_keys, "left"
    )
    clusters = likely(
        score_pairs(match_lines(prepare_lines(steps), evidence), route_keys)
    )
    features = (
        to_features(segment_counts, "trip", ["0"] * 4, "coalesce(count, 0)")
        .unionByName(segment_features)
        .unionByName(
            to_features(
                clusters,
                "cluster",
                ["jam_type", "cell_x", "cell_y", "0"],
                "coalesce(delay_time_s, 0)",
            )
        )
    )
    aggregates = aliased_columns(
        shared_segments="count_if(kind = 'segment')",
        overlap="try_divide(shared_segments, sum(IF(kind = 'trip', a.amount + b.amount, 0)) - shared_segments)",
        shared_clusters="count_if(kind = 'cluster')",
        unavoidable_delay_s="sum(IF(kind = 'cluster', least(a.amount, b.amount), 0))",
    )
    pairs = self_join_on_feature(
        checkpoint_dataframe(features), feature_keys, "route_id"
    )
    route_pairs = pairs.selectExpr(
        "*", "a.route_id AS route_a", "b.route_id AS route_b"
    )
    return route_pairs.groupBy("route_a", "route_b", "trip_id").agg(*aggregates)


def _shift_step_times(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "* EXCEPT (step_time)",
        f"{clock.add_seconds('step_time', 'shift_s')} AS step_time",
    )
