"""Suggest faster routes by recombining the steps of known routes."""

from pyspark.sql import DataFrame

from tailback.functions import clock
from tailback.functions.incidents import IS_ROADWORK, map_cell
from tailback.functions.sql import aliased_columns, named_struct
from tailback.operators.advisories import with_totals
from tailback.operators.closures import with_endpoint_nodes
from tailback.operators.matching import match_steps
from tailback.operators.observations import Evidence, count_days_by_day_type
from tailback.operators.profiles import SLOT_MINUTES, build_delay_profile
from tailback.operators.route_choice import PRIMARY_ROUTE_FILTER
from tailback.operators.scoring import score_pairs
from tailback.operators.shortest_paths import node_id, find_shortest_paths
from tailback.operators.steps import explode_route_steps, with_endpoints
from tailback.workspace import checkpoint_dataframe

# A link has one cost for each hour of a weekday, followed by one for each hour of a weekend day.
_NUM_PERIODS = 48
_SEARCH_KEY = ["start", "goal", "period"]


def suggest_routes(routes: DataFrame, history: DataFrame) -> DataFrame:
    """Return the fastest route found for each trip, using its primary route's endpoints and departure time.

    Each distinct step path is a link in a graph, weighted by its median duration plus the expected delay at the
    departure hour. A shortest-path search proposes a new route, which is compared with the trip's planned routes
    using the full delay estimate, so a suggestion is never slower than the plan. ``route_id`` is null when the new
    route is selected.
    """
    evidence = Evidence.from_history(history)
    period = _period_index(
        clock.is_weekday(clock.utc_date("depart_time")),
        clock.hour_of_day("depart_time"),
    )
    trip_struct = named_struct(
        depart_time="depart_time",
        start=node_id("origin"),
        goal=node_id("destination"),
        period=period,
    )
    trips = checkpoint_dataframe(
        with_endpoints(routes.filter(PRIMARY_ROUTE_FILTER))
        .groupBy("trip_id")
        .agg(*aliased_columns(trip=f"min_by({trip_struct}, route_id)"))
        .selectExpr("trip_id", "trip.*")
    )
    links = checkpoint_dataframe(
        with_endpoint_nodes(explode_route_steps(routes).filter("duration_s >= 0"))
        .groupBy("head", "tail", *aliased_columns(link_id="xxhash64(path)"))
        .agg(
            *aliased_columns(
                duration_s="percentile_approx(duration_s, 0.5)", path="first(path)"
            )
        )
    )
    paths = find_shortest_paths(
        _with_costs(links, build_delay_profile(evidence), history), trips
    )
    proposals = trips.join(_paths_to_legs(paths, links), _SEARCH_KEY).selectExpr(
        "trip_id", "depart_time", "legs", "0L AS route_id", "true AS is_new"
    )
    departures = trips.select("trip_id", "depart_time")
    planned = (
        with_endpoints(routes)
        .select("trip_id", "route_id", "legs")
        .join(departures, "trip_id")
    )
    candidates = checkpoint_dataframe(
        planned.selectExpr("*", "false AS is_new").unionByName(proposals)
    )
    return _select_fastest_routes(candidates, evidence)


def _select_fastest_routes(candidates: DataFrame, evidence: Evidence) -> DataFrame:
    """Score candidates with the full delay estimate and keep the fastest per trip. Ties favour planned routes."""
    keys = ["trip_id", "route_id", "is_new"]
    clusters = score_pairs(
        match_steps(explode_route_steps(candidates, keys), evidence), keys
    )
    fastest_route_expr = """min_by(
        struct(is_new, route_id, base_duration_s, delay_s, course), struct(total_duration_s, is_new, route_id))"""
    return (
        with_totals(candidates.selectExpr("*", "legs AS course"), clusters, keys)
        .groupBy("trip_id", "depart_time")
        .agg(
            *aliased_columns(
                best=fastest_route_expr,
                total_duration_s="min(total_duration_s)",
                planned_s="min(IF(is_new, NULL, total_duration_s))",
            )
        )
        .selectExpr(
            "trip_id",
            "depart_time",
            "IF(best.is_new, NULL, best.route_id) AS route_id",
            "best.base_duration_s",
            "best.delay_s",
            "total_duration_s",
            "planned_s - total_duration_s AS saved_s",
            "best.course AS legs",
        )
    )


def _period_index(is_weekday: str, hour: str) -> str:
    return f"int(IF({is_weekday}, 0, 24) + {hour})"


def _with_costs(links: DataFrame, profile: DataFrame, history: DataFrame) -> DataFrame:
    """Compute link costs per period: duration plus each entered cell's mean delay. Roadwork counts only if ongoing."""
    slots_per_hour = 60 // SLOT_MINUTES
    expected_delay = f"IF({IS_ROADWORK}, IF(ongoing, 1, 0), n_days / days_of_kind) * delay_s / {slots_per_hour}"
    period_columns = {f"delay_{period}": period for period in range(_NUM_PERIODS)}
    cell_delays = (
        profile.selectExpr("*", f"{clock.is_weekday('last_date')} AS is_weekday")
        .join(count_days_by_day_type(history), "is_weekday")
        .groupBy(
            "cell_x",
            "cell_y",
            *aliased_columns(
                period=_period_index("is_weekday", f"slot DIV {slots_per_hour}")
            ),
        )
        .agg(*aliased_columns(delay_s=f"greatest(sum({expected_delay}), 0)"))
        .groupBy("cell_x", "cell_y")
        .agg(
            *aliased_columns(
                **{
                    name: f"max(IF(period = {period}, delay_s, 0))"
                    for name, period in period_columns.items()
                }
            )
        )
    )
    link_delays = (
        links.selectExpr("link_id", "posexplode(path) AS (vertex_no, v)")
        .selectExpr("*", "v.lon AS longitude", "v.lat AS latitude")
        .groupBy("link_id", *aliased_columns(**map_cell()))
        .agg(*aliased_columns(entered_at="min(vertex_no)"))
        .filter("entered_at > 0")
        .join(cell_delays, ["cell_x", "cell_y"])
        .groupBy("link_id")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in period_columns}))
    )
    costs = f"array({', '.join(f'duration_s + coalesce(ceil({name}), 0)' for name in period_columns)})"
    return links.join(link_delays, "link_id", "left").selectExpr(
        "link_id", "head", "tail", f"{costs} AS costs"
    )


def _paths_to_legs(paths: DataFrame, links: DataFrame) -> DataFrame:
    """Convert each shortest path's links into a single leg of ordered steps."""
    steps = "sort_array(collect_list(struct(step_no, struct(duration_s, path) AS step))).step"
    return (
        paths.selectExpr(*_SEARCH_KEY, "posexplode(via) AS (step_no, link_id)")
        .join(links, "link_id")
        .groupBy(*_SEARCH_KEY)
        .agg(*aliased_columns(legs=f"array({named_struct(steps=steps)})"))
    )
