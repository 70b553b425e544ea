"""Find routes affected by road closures on the latest date in the history, and compute detours."""

from datetime import date

from pyspark.sql import DataFrame

from tailback import codes
from tailback.functions.clock import utc_midnight
from tailback.functions.sql import literal, aliased_columns
from tailback.operators.observations import latest_date, extract_observations
from tailback.operators.proximity import (
    prepare_circles,
    prepare_lines,
    join_reaching,
    collect_line_stats,
)
from tailback.operators.shortest_paths import node_id, find_shortest_paths
from tailback.operators.steps import (
    BASE_DURATION,
    STEP_KEY,
    explode_route_steps,
    with_endpoints,
)
from tailback.workspace import checkpoint_dataframe


def closure_warnings(routes: DataFrame, history: DataFrame) -> DataFrame:
    """Return each upcoming route's closures, regardless of time of day, with the first step each one affects."""
    as_of_date = latest_date(history)
    upcoming_routes = routes.filter(
        f"depart_time >= {utc_midnight(literal(as_of_date))}"
    )
    aggregates = aliased_columns(
        first_step="min(struct(leg_no, step_no))",
        steps="count(DISTINCT step_index)",
        last_seen="max(last_seen)",
    )
    return (
        _match_steps_to_closures(
            explode_route_steps(upcoming_routes), history, as_of_date
        )
        .groupBy("route_id", "incident_id")
        .agg(*aggregates)
        .selectExpr("route_id", "incident_id", "first_step.*", "steps", "last_seen")
    )


def find_detours(routes: DataFrame, history: DataFrame) -> DataFrame:
    """Find each affected route's fastest detour using the open steps of all routes; null if none exists."""
    as_of_date = latest_date(history)
    steps = explode_route_steps(routes)
    closed_steps = checkpoint_dataframe(
        _match_steps_to_closures(steps, history, as_of_date)
        .select(*STEP_KEY)
        .distinct()
    )
    edges = (
        with_endpoint_nodes(steps.filter("duration_s >= 0"))
        .join(closed_steps, list(STEP_KEY), "left_anti")
        .groupBy("head", "tail")
        .agg(*aliased_columns(costs="array(min(duration_s))"))
    )
    affected_routes = (
        with_endpoints(
            routes.filter(f"depart_time >= {utc_midnight(literal(as_of_date))}")
        )
        .select(
            "route_id",
            *aliased_columns(
                base_duration_s=BASE_DURATION,
                start=node_id("origin"),
                goal=node_id("destination"),
                period="0",
            ),
        )
        .join(closed_steps.select("route_id").distinct(), "route_id", "left_semi")
    )
    detours = affected_routes.join(
        find_shortest_paths(edges, affected_routes), ["start", "goal", "period"], "left"
    )
    return detours.selectExpr("route_id", "base_duration_s", "cost AS detour_s")


def with_endpoint_nodes(steps: DataFrame) -> DataFrame:
    """Add each step's start (``head``) and end (``tail``) node IDs, dropping steps without a path."""
    endpoints = aliased_columns(
        head=node_id("get(path, 0)"), tail=node_id("try_element_at(path, -1)")
    )
    return steps.filter("size(path) > 0").select("*", *endpoints)


def _match_steps_to_closures(
    steps: DataFrame, history: DataFrame, as_of_date: date | None
) -> DataFrame:
    """Spatially join steps to closures, after deduplicating each closure's observations by position and length."""
    closures = (
        extract_observations(history)
        .filter(
            f"severity = {codes.CLOSED} AND jam_id IS NOT NULL AND request_time >= {utc_midnight(literal(as_of_date))}"
        )
        .groupBy("incident_id", "longitude", "latitude", "delay_length_m")
        .agg(*aliased_columns(last_seen="max(request_time)"))
    )
    return join_reaching(
        collect_line_stats(prepare_lines(steps)), prepare_circles(closures)
    )
