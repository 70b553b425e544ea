"""Flatten nested routes into timestamped steps. Each route is a single row, so no shuffle is needed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tailback.functions import clock
from tailback.functions.geodesy import covering_zone, zone_to_srid
from tailback.functions.numbers import prefix_sums
from tailback.functions.paths import project_path, track_length, valid_vertices
from tailback.functions.sql import with_pushdown_barrier, named_struct

STEP_KEY = ("route_id", "leg_no", "step_no")

# SQL expressions over a route row. Null arrays are treated as empty, and null durations as 0.
_STEP_STRUCT = named_struct(
    leg_no="leg_no",
    step_no="step_no",
    duration_s="step.duration_s",
    path=valid_vertices("step.path"),
)
ROUTE_STEPS = f"""flatten(transform(
    coalesce(legs, array()),
    (leg, leg_no) -> transform(coalesce(leg.steps, array()), (step, step_no) -> {_STEP_STRUCT})))"""
ROUTE_VERTICES = f"flatten({ROUTE_STEPS}.path)"
BASE_DURATION = """aggregate(
    flatten(transform(coalesce(legs, array()), leg -> coalesce(leg.steps.duration_s, array()))),
    0L, (total, duration) -> total + coalesce(duration, 0))"""


def with_offsets(routes: DataFrame) -> DataFrame:
    """Add ``steps``, a route's steps in driving order, and ``offsets``, the seconds elapsed before each step."""
    offsets = prefix_sums("steps", "item.duration_s")
    return routes.selectExpr("*", f"{ROUTE_STEPS} AS steps").select(
        "*", with_pushdown_barrier(offsets=offsets)
    )


def explode_route_steps(
    routes: DataFrame, route_columns: Sequence[str] = ("route_id",)
) -> DataFrame:
    """Explode routes into one row per step, keeping ``route_columns`` from the parent route.

    ``leg_no`` and ``step_no`` are array indices and ``step_index`` is the position within the whole route, all
    zero-based. ``step_time`` is the step's start time, and ``path`` contains only valid vertices.
    """
    explode_expr = "posexplode(arrays_zip(steps, slice(offsets, 1, size(steps)))) AS (step_index, timed)"
    return (
        with_offsets(routes)
        .selectExpr(*route_columns, "depart_time AS departure", explode_expr)
        .selectExpr(
            *route_columns,
            "timed.steps.leg_no",
            "timed.steps.step_no",
            "step_index",
            "timed.steps.duration_s",
            "timed.`1` AS offset_s",
            f"{clock.add_seconds('departure', 'offset_s')} AS step_time",
            "timed.steps.path",
        )
    )


def build_step_schedule(routes: DataFrame) -> DataFrame:
    """Return each step with the UTC time, day of week and minute of day at which it starts."""
    step_date = clock.utc_date("step_time")
    return explode_route_steps(routes).selectExpr(
        *STEP_KEY,
        "duration_s",
        "offset_s",
        "step_time",
        f"dayofweek({step_date}) AS day_of_week",
        f"{clock.is_weekday(step_date)} AS is_weekday",
        f"{clock.minute_of_day('step_time')} AS minute_of_day",
        "size(path) AS vertices",
    )


def with_track(steps: DataFrame) -> DataFrame:
    """Add ``track``: the whole path projected into ``path_zone``, the UTM zone of its first vertex."""
    return steps.selectExpr(
        "*",
        f"IF(size(path) > 0, {covering_zone('path[0].lon')}, NULL) AS path_zone",
        f"{project_path('path', 'path_zone')} AS track",
    )


def measure_steps(routes: DataFrame) -> DataFrame:
    """Compute each step's length in metres and the speed implied by its planned duration."""
    return with_track(explode_route_steps(routes)).selectExpr(
        *STEP_KEY,
        f"{zone_to_srid('path_zone', 'get(path, 0).lat')} AS srid",
        f"IF(size(path) > 0, {track_length('track')}, NULL) AS length_m",
        "IF(duration_s > 0, 3.6D * length_m / duration_s, NULL) AS speed_kmh",
    )


def with_endpoints(routes: DataFrame) -> DataFrame:
    """Add ``origin`` and ``destination``, the first and last valid vertices. Routes without any are dropped."""
    return (
        routes.select("*", with_pushdown_barrier(vertices=ROUTE_VERTICES))
        .filter("size(vertices) > 0")
        .selectExpr(
            "* EXCEPT (vertices)",
            "get(vertices, 0) AS origin",
            "try_element_at(vertices, -1) AS destination",
        )
    )
