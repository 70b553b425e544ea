"""Streaming aggregations over the feed.

These use Spark's state store without a watermark, so late files are never dropped. State grows with the number
of regions and time windows, not with the row count. A retried batch produces the same totals, so writes are
idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import window

from tailback import codes
from tailback.functions.incidents import CAN_DELAY, REPORTED_DELAY
from tailback.functions.sql import aliased_columns
from tailback.operators.feed_audit import hourly_health
from tailback.operators.rates import (
    DELAY_PER_METER,
    merge_rate_totals,
    compute_rate_totals,
)
from tailback.sources.feed import feed_rows, parse_feed
from tailback.sources.stored import KeyedTable, VersionedTable
from tailback.streaming.job import StreamJob

_TOTALS_SCHEMA = (
    "severity int, observations bigint, total_delay_s bigint, total_length_m bigint"
)


class LiveRates(StreamJob):
    """Incrementally update delay rates. ``history`` is read only on the first run, to seed the totals."""

    output_mode = "complete"

    def __init__(self, spark: SparkSession, target: str, history: DataFrame) -> None:
        self.opening = VersionedTable(spark, f"{target}/opening_totals", _TOTALS_SCHEMA)
        self.rates = VersionedTable(
            spark, f"{target}/rates", f"{_TOTALS_SCHEMA}, delay_per_meter double"
        )
        if not self.opening.version():
            self.opening.publish(compute_rate_totals(history))

    def transform(self, source: DataFrame) -> DataFrame:
        return compute_rate_totals(feed_rows(parse_feed(source)))

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.rates.publish(
            _with_delay_rate(
                merge_rate_totals(batch_df.unionByName(self.opening.read()))
            )
        )

    def result(self) -> DataFrame:
        return (
            self.rates.read()
            if self.rates.version()
            else _with_delay_rate(self.opening.read())
        )


class _UpsertedAggregate(StreamJob):
    output_mode = "update"
    table: KeyedTable

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        self.table.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.table.read()


class RegionCongestion(_UpsertedAggregate):
    """Aggregate congestion per region over 30-minute windows that slide every 10 minutes."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        schema = """
            region_id bigint, window_start timestamp,
            observations bigint, closures bigint, max_length_m bigint, mean_delay_s double"""
        self.table = KeyedTable(
            spark, f"{target}/congestion", schema, ["region_id", "window_start"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        congestion_aggs = aliased_columns(
            observations="count(*)",
            closures=f"count_if(severity = {codes.CLOSED})",
            max_length_m="max(delay_length_m)",
            mean_delay_s=f"avg({REPORTED_DELAY})",
        )
        return (
            feed_rows(parse_feed(source), ["region_id"])
            .filter(CAN_DELAY)
            .groupBy("region_id", window("request_time", "30 minutes", "10 minutes"))
            .agg(*congestion_aggs)
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )


class FeedHealth(_UpsertedAggregate):
    """Count valid, empty, rejected and late files per region and hour."""

    def __init__(self, spark: SparkSession, target: str) -> None:
        schema = """
            region_id bigint, landed_hour timestamp, ok_files bigint, empty_files bigint, rejected_files bigint,
            items bigint, late_files bigint, max_lag_ms bigint"""
        self.table = KeyedTable(
            spark, f"{target}/feed_health", schema, ["region_id", "landed_hour"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        return hourly_health(parse_feed(source))


def _with_delay_rate(totals_df: DataFrame) -> DataFrame:
    return totals_df.selectExpr("*", f"{DELAY_PER_METER} AS delay_per_meter")
