"""Build traveller advisories: route delay totals, messages and map layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tailback import codes
from tailback.functions.clock import format_duration
from tailback.functions.incidents import IS_ROADWORK
from tailback.functions.sql import decode, literal, aliased_columns
from tailback.operators.observations import Evidence
from tailback.operators.scoring import ROUTE_KEY, estimate_delays
from tailback.operators.steps import BASE_DURATION
from tailback.settings import DEFAULT_SETTINGS, EstimateSettings

# Message templates displayed with a route.
DELAY_MESSAGE = "Route may be delayed by %s due to traffic conditions"
TOTAL_MESSAGE = "Estimated total travel time is %s"
NO_DELAY_MESSAGE = "No expected delays on route"

MAX_OPACITY = 0.5


def likely(
    clusters: DataFrame, min_chance: int = DEFAULT_SETTINGS.min_chance
) -> DataFrame:
    """Filter to clusters whose ``chance`` is at least ``min_chance``."""
    return clusters.filter(f"chance >= {min_chance}")


def with_totals(
    routes: DataFrame,
    clusters: DataFrame,
    keys: Sequence[str] = ROUTE_KEY,
    min_chance: int = DEFAULT_SETTINGS.min_chance,
) -> DataFrame:
    """Replace each route's ``legs`` with its travel times and the count and delay of its likely clusters."""
    aggregates = {
        "clusters": "count(*)",
        "delay_s": "sum(delay_time_s)",
        "roadwork_delay_s": f"sum(delay_time_s) FILTER (WHERE {IS_ROADWORK})",
    }
    delays = (
        likely(clusters, min_chance).groupBy(*keys).agg(*aliased_columns(**aggregates))
    )
    return (
        routes.selectExpr("* EXCEPT (legs)", f"{BASE_DURATION} AS base_duration_s")
        .join(delays, list(keys), "left")
        .fillna(0, list(aggregates))
        .selectExpr("*", "base_duration_s + delay_s AS total_duration_s")
    )


def route_totals(
    routes: DataFrame, evidence: Evidence, settings: EstimateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Score ``routes`` and compute per-route totals, including routes without steps or clusters."""
    return with_totals(
        routes,
        estimate_delays(routes, evidence, settings),
        ROUTE_KEY,
        settings.min_chance,
    )


def request_delays(requests: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add the count of likely ``clusters`` and their ``delay_s`` to each parsed request; both are null if rejected."""
    aggregates = {"clusters": "count(*)", "delay_s": "sum(delay_time_s)"}
    totals = likely(clusters).groupBy("request_id").agg(*aliased_columns(**aggregates))
    output_exprs = {
        name: f"IF(status = 'rejected', NULL, coalesce({name}, 0))"
        for name in aggregates
    }
    return requests.join(totals, "request_id", "left").select(
        *requests.columns, *aliased_columns(**output_exprs)
    )


def build_advisories(totals: DataFrame) -> DataFrame:
    """Return each route's travel times and formatted advisory messages."""
    messages = f"""IF(
        delay_s > 0,
        array(
            format_string({literal(DELAY_MESSAGE)}, {format_duration('delay_s')}),
            format_string({literal(TOTAL_MESSAGE)}, {format_duration('total_duration_s')})),
        array({literal(NO_DELAY_MESSAGE)}))"""
    return totals.selectExpr(
        "route_id",
        "base_duration_s",
        "delay_s",
        "total_duration_s",
        f"{messages} AS messages",
    )


def map_layer(
    clusters: DataFrame, min_chance: int = DEFAULT_SETTINGS.min_chance
) -> DataFrame:
    """Return likely clusters as circles: queue length sets the radius, severity the colour and chance the opacity."""
    return likely(clusters, min_chance).selectExpr(
        "route_id",
        "cluster_no",
        "type_name",
        "longitude",
        "latitude",
        "delay_time_s",
        "delay_length_m AS radius_m",
        f"{literal(MAX_OPACITY)} * chance / 100 AS opacity",
        f"{decode('severity', codes.SEVERITY_COLORS)} AS color",
    )
