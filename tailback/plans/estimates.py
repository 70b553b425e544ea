"""Jobs that estimate delays for planned routes and expose each intermediate stage."""

from pyspark.sql import DataFrame, SparkSession

from tailback.operators import advisories, matching, scoring, zones
from tailback.operators.observations import (
    OBSERVATION_COLUMNS,
    Evidence,
    prepare_observations,
)
from tailback.operators.rates import DELAY_PER_METER, compute_rate_totals
from tailback.operators.steps import STEP_KEY, explode_route_steps, build_step_schedule
from tailback.settings import DEFAULT_SETTINGS, EstimateSettings
from tailback.sources import schemas
from tailback.sources.dataset import Dataset
from tailback.sources.stored import VersionedTable, publish_table
from tailback.workspace import resolve_output_folder

CLUSTERS_VIEW = "route_delay_clusters"


def publish_clusters(
    routes: DataFrame,
    evidence: Evidence,
    target: str,
    settings: EstimateSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score ``routes``, write their clusters to ``target`` and register the ``route_delay_clusters`` temp view."""
    clusters = publish_table(
        scoring.estimate_delays(routes, evidence, settings), target
    )
    clusters.createOrReplaceTempView(CLUSTERS_VIEW)
    return clusters


def publish_advisories(
    routes: DataFrame,
    evidence: Evidence,
    target: str,
    settings: EstimateSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score ``routes`` and write one summary per route to ``target``."""
    totals = advisories.route_totals(routes, evidence, settings)
    return publish_table(advisories.build_advisories(totals), target)


def estimate_route_delays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the incident clusters that may delay each planned route, with their probability and expected delay."""
    data = Dataset(spark, data_dir)
    evidence = Evidence.from_history(data.history())
    return publish_clusters(
        data.routes(), evidence, f"{resolve_output_folder(spark, output)}/clusters"
    )


def route_travel_advisories(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each planned route's expected delay, total travel time and advisory messages."""
    data = Dataset(spark, data_dir)
    evidence = Evidence.from_history(data.history())
    return publish_advisories(
        data.routes(), evidence, f"{resolve_output_folder(spark, output)}/advisories"
    )


def route_delay_map_layer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a map layer that shows each route's likely clusters as styled circles."""
    clusters = scoring.score_pairs(_build_matched_pairs(Dataset(spark, data_dir)))
    return publish_table(
        advisories.map_layer(clusters),
        f"{resolve_output_folder(spark, output)}/map_layer",
    )


def estimate_with_stored_lookups(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate clusters using cached rates and zones, and save the extended zone cache to ``output`` for the next run."""
    data = Dataset(spark, data_dir)
    cache = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/zone_lookup",
        schemas.EXTENDED_ZONE_LOOKUP,
    )
    lookup = cache.read() if cache.version() else data.zone_lookup()
    evidence, extended_lookup = zones.build_cached_evidence(
        data.history(), data.stored_rates(), lookup, data.zone_catalog()
    )
    cache.publish(extended_lookup)
    return scoring.estimate_delays(data.routes(), evidence)


def schedule_route_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every step of every planned route with its start time."""
    return build_step_schedule(Dataset(spark, data_dir).routes())


def delay_rates_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay per metre of queue for each severity over all history, with the underlying totals."""
    totals = compute_rate_totals(Dataset(spark, data_dir).history())
    return totals.selectExpr("*", f"{DELAY_PER_METER} AS delay_per_meter")


def prepare_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that can delay a route, with directions merged and missing delays imputed."""
    return prepare_observations(Dataset(spark, data_dir).history())


def match_steps_to_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each step to the observations that match its time of day, day type and location."""
    pairs = _build_matched_pairs(Dataset(spark, data_dir), merge_copies=False)
    return pairs.selectExpr(*STEP_KEY, "offset_s", *OBSERVATION_COLUMNS)


def step_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations, incidents and days matched to each step, including steps with no matches."""
    data = Dataset(spark, data_dir)
    return matching.compute_match_coverage(
        explode_route_steps(data.routes()), Evidence.from_history(data.history())
    )


def steps_without_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched steps with a reason, so that missing data isn't mistaken for free-flowing traffic."""
    data = Dataset(spark, data_dir)
    reason = "CASE WHEN step_time IS NULL THEN 'no time' WHEN size(path) = 0 THEN 'no path' ELSE 'no observations' END"
    unmatched_steps = matching.find_unmatched_steps(
        explode_route_steps(data.routes()), Evidence.from_history(data.history())
    )
    return unmatched_steps.selectExpr(*STEP_KEY, "step_time", f"{reason} AS reason")


def route_incident_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents that each route would have encountered on each historical day."""
    return scoring.incident_days(_build_matched_pairs(Dataset(spark, data_dir))).drop(
        "met_at"
    )


def route_cell_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delay that each route would have incurred on each historical day, per map cell and incident type."""
    return scoring.cell_days(route_incident_days(spark, data_dir))


def _build_matched_pairs(data: Dataset, merge_copies: bool = True) -> DataFrame:
    return matching.match_steps(
        explode_route_steps(data.routes()),
        Evidence.from_history(data.history(), merge_copies),
    )
