"""Incident lifecycle analysis and detection of related incidents."""

from pyspark.sql import DataFrame, SparkSession

from tailback.operators import lifecycles, patterns
from tailback.sources.dataset import Dataset
from tailback.sources.stored import publish_table
from tailback.workspace import resolve_output_folder


def incident_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each incident's observations into episodes with start time, end time and peak values."""
    return lifecycles.episodes(Dataset(spark, data_dir).history()).drop(
        "first_severity"
    )


def incident_state_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return an SCD Type 2 table of type and severity for each ``jam_id``."""
    versions_df = lifecycles.state_versions(Dataset(spark, data_dir).history())
    return publish_table(
        versions_df, f"{resolve_output_folder(spark, output)}/state_versions"
    )


def accident_clearance_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time from each accident's first report to its clearance."""
    return lifecycles.compute_clearance_times(Dataset(spark, data_dir).history())


def direction_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare delays in an incident's two directions, which the estimate averages together."""
    return lifecycles.compute_direction_imbalance(Dataset(spark, data_dir).history())


def roadwork_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days for each roadwork incident and flag the ongoing ones."""
    return lifecycles.find_roadwork_runs(Dataset(spark, data_dir).history())


def jams_after_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jams that start within 2 km of an accident and up to 30 minutes after it."""
    return patterns.find_jams_after_accidents(Dataset(spark, data_dir).history())


def accident_black_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each accident with its density-based (DBSCAN) cluster, if any."""
    return patterns.find_black_spots(Dataset(spark, data_dir).history())


def congestion_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group frequently congested grid cells into connected components."""
    return patterns.find_congested_areas(Dataset(spark, data_dir).history())


def queue_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queues that span multiple adjacent sections of a road within a snapshot."""
    return patterns.find_queue_chains(Dataset(spark, data_dir).history())
