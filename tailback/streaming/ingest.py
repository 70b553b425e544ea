"""Streaming jobs that ingest feed observations. Late files are never dropped; they go to older date partitions."""

from pyspark.sql import DataFrame, SparkSession

from tailback.functions.incidents import OBSERVED_DATE
from tailback.operators.upkeep import anti_join_stored
from tailback.sources import schemas
from tailback.sources.feed import find_empty_files_for_batch, feed_rows, parse_feed
from tailback.sources.feed_store import FeedStore
from tailback.sources.stored import DatedTable
from tailback.streaming.job import StreamJob
from tailback.workspace import cached


class FeedIngest(StreamJob):
    """Append valid feed files to history and quarantine invalid ones."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.store = FeedStore(spark, target)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        if (empty_files_df := find_empty_files_for_batch(batch_df)) is not None:
            batch_df = batch_df.unionByName(
                self.store.quarantine.unseen(empty_files_df, "file_id")
            )
        self.store.ingest(batch_df, label)

    def result(self) -> DataFrame:
        return self.store.history()


class DistinctObservations(StreamJob):
    """Deduplicate and store each region's observations, no matter how late duplicates arrive.

    Without a watermark, ``dropDuplicates`` would keep every row in state indefinitely. The target table
    already holds those rows, so each batch is anti-joined against its matching date partitions instead.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        self.table = DatedTable(
            spark,
            f"{target}/observations",
            f"region_id bigint, {schemas.HISTORY}",
            "request_date",
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return feed_rows(parse_feed(source), ["region_id"])

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        partition_expr = f"{OBSERVED_DATE} AS request_date"
        with cached(batch_df) as df:
            new_df = anti_join_stored(
                df.distinct(),
                self.table.read_beside(df.selectExpr(partition_expr)),
                df.columns,
            )
            self.table.append(new_df.selectExpr("*", partition_expr), label)

    def result(self) -> DataFrame:
        return self.table.read().drop("request_date")
