"""Ingestion and data quality checks for landed feed files."""

from pyspark.sql import DataFrame, SparkSession

from tailback.operators import feed_audit
from tailback.operators.ordered import OrderedGroups
from tailback.sources.dataset import Dataset
from tailback.sources.feed import get_file_statuses, parse_feed
from tailback.sources.feed_store import FeedStore
from tailback.workspace import checkpoint_dataframe, resolve_output_folder


def ingest_feed_archive(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally ingest new feed files and return the updated history table."""
    store = FeedStore(spark, resolve_output_folder(spark, output))
    store.ingest(Dataset(spark, data_dir).feed_files())
    return store.history()


def triage_feed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify each feed file as ok, empty or rejected, and quarantine the rejected files."""
    with FeedStore(spark, resolve_output_folder(spark, output)).screened(
        Dataset(spark, data_dir).feed_files()
    ) as parsed_df:
        return checkpoint_dataframe(get_file_statuses(parsed_df))


def audit_feed_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed's clusters with counts that expose incorrect declared sizes and nested clusters."""
    return feed_audit.audit_clusters(parse_feed(Dataset(spark, data_dir).feed_files()))


def feed_poll_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps between valid polls for each region."""
    files_df = Dataset(spark, data_dir).feed_files()
    return feed_audit.find_poll_gaps(
        parse_feed(files_df), OrderedGroups.of(files_df, ["region_id"])
    )


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of incidents that appeared, changed or disappeared between consecutive snapshots."""
    files_df = Dataset(spark, data_dir).feed_files()
    return feed_audit.build_change_log(
        parse_feed(files_df), OrderedGroups.of(files_df, ["region_id"])
    )
