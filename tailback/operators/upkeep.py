"""Maintenance of stored history: labels, data quality metrics and backfills."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession

from tailback import codes
from tailback.functions.incidents import OBSERVED_DATE, IN_UTM_RANGE
from tailback.functions.sql import decode, literal, aliased_columns, is_in
from tailback.operators.sizing import MAX_GROUP_ROWS, prune_to_matching_values
from tailback.sources.schemas import HISTORY_COLUMNS
from tailback.workspace import checkpoint_dataframe

MAX_BROADCAST_HASHES = 4_000_000

QUALITY_CHECKS = {
    "missing_id": "coalesce(jam_id, '') = ''",
    "missing_road": "trim(coalesce(road, '')) = ''",
    "unlisted_type": f"NOT {is_in('jam_type', codes.TYPE_NAMES)}",
    "unlisted_severity": f"NOT {is_in('severity', codes.SEVERITY_NAMES)}",
    "bad_position": f"NOT {IN_UTM_RANGE} OR (longitude = 0 AND latitude = 0)",
    "no_length": "delay_length_m <= 0",
    "no_delay": "delay_time_s <= 0",
}


def build_type_lookup(spark: SparkSession) -> DataFrame:
    """Build a lookup table of incident type codes and names."""
    rows = ", ".join(
        f"({code}, {literal(name)})" for code, name in codes.TYPE_NAMES.items()
    )
    return spark.sql(f"SELECT * FROM VALUES {rows} AS types(jam_type, type_name)")


def with_labels(history: DataFrame, type_lookup: DataFrame) -> DataFrame:
    """Add ``type_name`` and ``severity_name``, which are null for unrecognized codes."""
    severity_name = decode("severity", codes.SEVERITY_NAMES)
    return history.join(type_lookup, "jam_type", "left").selectExpr(
        "*", f"{severity_name} AS severity_name"
    )


def build_quality_report(history: DataFrame) -> DataFrame:
    """Count duplicate rows and rows failing each of the ``QUALITY_CHECKS``, per date."""
    count_exprs = {"observations": "1", "repeated_rows": "0"} | {
        name: f"IF({condition}, 1, 0)" for name, condition in QUALITY_CHECKS.items()
    }
    flagged = history.select(
        *aliased_columns(request_date=OBSERVED_DATE, **count_exprs)
    )
    duplicates = _find_duplicate_rows(history).select(
        *aliased_columns(request_date=OBSERVED_DATE, repeated_rows="count - 1")
    )
    return (
        flagged.unionByName(duplicates, allowMissingColumns=True)
        .groupBy("request_date")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in count_exprs}))
    )


def _find_duplicate_rows(history: DataFrame) -> DataFrame:
    """Return each row that occurs more than once, with its ``count``.

    Only rows that share a hash are compared in full. The partition count scales with their number, so no task holds
    the text of a whole file split. Salting by source partition keeps a heavily duplicated row from skewing one task.
    """
    hashed = history.selectExpr(
        *HISTORY_COLUMNS, f"xxhash64({', '.join(HISTORY_COLUMNS)}) AS row_hash"
    )
    duplicate_hashes = checkpoint_dataframe(
        hashed.groupBy("row_hash").count().filter("count > 1")
    )
    hash_count, row_count = duplicate_hashes.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    duplicate_hashes = duplicate_hashes.select("row_hash")
    candidates = hashed.join(
        (
            duplicate_hashes.hint("broadcast")
            if hash_count <= MAX_BROADCAST_HASHES
            else duplicate_hashes
        ),
        "row_hash",
        "left_semi",
    )
    num_partitions = max(
        history.sparkSession.sparkContext.defaultParallelism,
        row_count // MAX_GROUP_ROWS + 1,
    )
    return (
        candidates.selectExpr("*", "spark_partition_id() AS source")
        .repartition(num_partitions, "row_hash", "source")
        .groupBy(*HISTORY_COLUMNS)
        .count()
        .filter("count > 1")
    )


def summarize_by_date(history: DataFrame) -> DataFrame:
    """Compute summary statistics for each date in history and flag the latest date."""
    daily_stats = history.groupBy(*aliased_columns(request_date=OBSERVED_DATE)).agg(
        *aliased_columns(
            observations="count(*)",
            snapshots="count(DISTINCT request_time)",
            jam_ids="count(DISTINCT jam_id)",
            first_time="min(request_time)",
            last_time="max(request_time)",
            total_length_m="sum(delay_length_m)",
            total_delay_s="sum(delay_time_s)",
        )
    )
    return daily_stats.withColumn(
        "is_latest",
        daily_stats["last_time"] == history.selectExpr("max(request_time)").scalar(),
    )


def anti_join_stored(
    incoming: DataFrame, stored: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the ``incoming`` rows with no match in ``stored`` on ``join_keys``, using null-safe equality."""
    dates = incoming.selectExpr(f"{OBSERVED_DATE} AS request_date")
    stored_keys = (
        prune_to_matching_values(stored, dates, "request_date")
        .select(*join_keys)
        .distinct()
    )
    return incoming.join(
        stored_keys,
        reduce(
            and_, (incoming[name].eqNullSafe(stored_keys[name]) for name in join_keys)
        ),
        "left_anti",
    )


def find_missing_observations(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first row, by ``file_id`` and ``item_no``, for each request time and jam id missing from ``stored``."""
    keys = ["request_time", "jam_id"]
    value_columns = ", ".join(
        column for column in HISTORY_COLUMNS if column not in keys
    )
    deduplicated = incoming.groupBy(*keys).agg(
        *aliased_columns(
            first=f"min_by(struct({value_columns}, file_id), struct(file_id, item_no))"
        )
    )
    return anti_join_stored(deduplicated.selectExpr(*keys, "first.*"), stored, keys)


def build_backfill_report(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Report, per date, the existing rows, the added rows and their delay, and the snapshots with both kinds of row."""
    combined = stored.selectExpr(
        "request_time", "1 AS stored", "0 AS added", "0L AS delay_s"
    ).unionByName(
        added.selectExpr(
            "request_time", "0 AS stored", "1 AS added", "delay_time_s AS delay_s"
        )
    )
    metrics = aliased_columns(
        stored_rows="sum(stored)",
        added_rows="sum(added)",
        added_delay_s="sum(delay_s)",
        repaired_snapshots="count_if(stored > 0 AND added > 0)",
    )
    snapshots = combined.groupBy("request_time").agg(
        *aliased_columns(
            stored="sum(stored)", added="sum(added)", delay_s="sum(delay_s)"
        )
    )
    return snapshots.groupBy(*aliased_columns(request_date=OBSERVED_DATE)).agg(*metrics)
