"""Analyze the location, variability and causes of delays on scored routes."""

from pyspark.sql import DataFrame

from tailback.functions import clock
from tailback.functions.geodesy import covering_zone
from tailback.functions.incidents import IS_ROADWORK
from tailback.functions.paths import distance_from_origin, project_path
from tailback.functions.sql import (
    with_pushdown_barrier,
    literal,
    aliased_columns,
    named_struct,
)
from tailback.operators.advisories import likely, with_totals
from tailback.operators.grid_join import join_containing
from tailback.operators.matching import match_steps
from tailback.operators.observations import Evidence, count_days_by_day_type
from tailback.operators.route_choice import PRIMARY_ROUTE_FILTER
from tailback.operators.salting import join_evenly
from tailback.operators.scoring import estimate_delays, incident_days
from tailback.operators.steps import explode_route_steps, with_endpoints, with_offsets
from tailback.workspace import checkpoint_dataframe

DISTANCE_TOLERANCE_M = 0.01


def locate_clusters(routes: DataFrame, clusters: DataFrame) -> DataFrame:
    """Find the nearest step to each likely cluster. If a road is driven twice, use the earlier step.

    Clusters are grouped by zone so that each route is projected only once per zone.
    """
    centroids = (
        likely(clusters)
        .groupBy("route_id", *aliased_columns(zone=covering_zone("longitude")))
        .agg(
            *aliased_columns(
                spots=f"collect_list({named_struct(cluster_no='cluster_no', lon='longitude', lat='latitude')})"
            )
        )
    )
    centred_track = (
        f"transform(track, v -> {named_struct(x='v.x - centre.x', y='v.y - centre.y')})"
    )
    nearest_step_index = f"array_position(transform(distances, m -> m <= nearest + {literal(DISTANCE_TOLERANCE_M)}), true) - 1"
    return (
        with_offsets(routes)
        .join(centroids, "route_id")
        .selectExpr(
            "*",
            f"transform(steps, step -> {project_path('step.path', 'zone')}) AS tracks",
        )
        .selectExpr(
            "*",
            f"inline(arrays_zip(spots.cluster_no, {project_path('spots', 'zone')})) AS (cluster_no, centre)",
        )
        .selectExpr(
            "*",
            f"transform(tracks, track -> {distance_from_origin(centred_track)}) AS distances",
        )
        .select("*", with_pushdown_barrier(nearest="array_min(distances)"))
        .selectExpr("*", f"int({nearest_step_index}) AS i")
        .selectExpr(
            "route_id",
            "cluster_no",
            "steps[i].leg_no AS leg_no",
            "steps[i].step_no AS step_no",
            f"{clock.add_seconds('depart_time', 'offsets[i]')} AS step_time",
            "floor(nearest + 0.5D) AS distance_m",
        )
    )


def compute_delay_reliability(routes: DataFrame, history: DataFrame) -> DataFrame:
    """Compute daily delay statistics for each route, excluding roadwork.

    Covers all days of the route's day type (weekday or weekend), including days without delays.
    """
    scheduled_routes = routes.filter("depart_time IS NOT NULL").selectExpr(
        "*", f"{clock.is_weekday(clock.utc_date('depart_time'))} AS is_weekday"
    )
    evidence = Evidence.from_history(history).only(f"NOT {IS_ROADWORK}")
    pairs = match_steps(
        explode_route_steps(scheduled_routes, ["route_id", "is_weekday"]), evidence
    )
    daily_delays = (
        incident_days(pairs.filter(f"is_weekday = {clock.is_weekday('observed_date')}"))
        .groupBy("route_id", "observed_date")
        .agg(*aliased_columns(delay_s="coalesce(sum(delay_s), 0)"))
        .groupBy("route_id")
        .agg(*aliased_columns(met="collect_list(delay_s)"))
    )
    zero_filled_delays = (
        "sort_array(concat(busy, array_repeat(0D, int(n_days) - size(busy))))"
    )
    return (
        scheduled_routes.select("route_id", "is_weekday")
        .join(count_days_by_day_type(history), "is_weekday")
        .join(daily_delays, "route_id", "left")
        .selectExpr(
            "route_id",
            "days_of_kind AS n_days",
            "coalesce(met, array()) AS busy",
            f"{zero_filled_delays} AS delays",
        )
        .selectExpr(
            "route_id",
            "n_days",
            "bigint(size(filter(busy, delay -> delay > 0))) AS delayed_days",
            "aggregate(delays, 0D, (total, delay) -> total + delay) / n_days AS mean_delay_s",
            "element_at(delays, int(ceil(n_days / 2))) AS p50_delay_s",
            "element_at(delays, int(ceil(9 * n_days / 10))) AS p90_delay_s",
            "element_at(delays, -1) AS max_delay_s",
        )
    )


def rank_disruptive_incidents(
    routes: DataFrame, evidence: Evidence, top_n: int = 25
) -> DataFrame:
    """Return the ``top_n`` incidents of each type, ranked by the number of affected trips, then routes."""
    route_keys = ["trip_id", "route_id"]
    pairs = match_steps(
        explode_route_steps(routes, route_keys), evidence.only("jam_id IS NOT NULL")
    )
    incident_impact = (
        incident_days(pairs, route_keys)
        .groupBy("jam_type", "incident_id")
        .agg(
            *aliased_columns(
                trips="count(DISTINCT trip_id)",
                routes="count(DISTINCT route_id)",
                n_days="count(DISTINCT observed_date)",
                total_delay_s="sum(delay_s)",
            )
        )
    )
    # Spark applies the rank limit within each task before shuffling for this window.
    rank = "row_number() OVER (PARTITION BY jam_type ORDER BY trips DESC, routes DESC, incident_id)"
    return incident_impact.selectExpr(
        "jam_type", f"{rank} AS rank_no", "* EXCEPT (jam_type)"
    ).filter(f"rank_no <= {top_n}")


def compute_trip_flows(
    routes: DataFrame, evidence: Evidence, regions: DataFrame
) -> DataFrame:
    """Aggregate primary route travel times by origin and destination reporting region, including intra-region trips."""
    primary_routes = routes.filter(PRIMARY_ROUTE_FILTER)
    trips = with_totals(
        with_endpoints(primary_routes), estimate_delays(primary_routes, evidence)
    )
    trips = checkpoint_dataframe(
        trips.select("route_id", "origin", "destination", "base_duration_s", "delay_s")
    )
    reporting_regions = regions.filter("NOT polled").select(
        "region_id", "min_lon", "min_lat", "max_lon", "max_lat"
    )

    def join_endpoint_regions(endpoint: str, *extra_columns: str) -> DataFrame:
        joined = join_containing(
            trips, reporting_regions, f"{endpoint}.lon", f"{endpoint}.lat"
        )
        return joined.selectExpr(
            "route_id", f"region_id AS {endpoint}_region_id", *extra_columns
        )

    flows = join_evenly(
        join_endpoint_regions("origin", "base_duration_s", "delay_s"),
        join_endpoint_regions("destination"),
        ["route_id"],
    )
    return flows.groupBy("origin_region_id", "destination_region_id").agg(
        *aliased_columns(
            routes="count(*)",
            delayed_routes="count_if(delay_s > 0)",
            mean_base_s="avg(base_duration_s)",
            mean_delay_s="avg(delay_s)",
        )
    )
