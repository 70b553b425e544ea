"""Incident history storage: Parquet partitioned by date and sorted by time and ID within each partition."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tailback.functions.incidents import OBSERVED_DATE
from tailback.functions.sql import literal
from tailback.operators.summary import summarize_history
from tailback.sources import schemas
from tailback.sources.folders import Folder
from tailback.sources.stored import SUMMARY_SUBDIR, VersionedTable

_PARTITION_COLUMN = "request_date"


class _CompactedHistory(VersionedTable):
    """A versioned history table in which each date partition resolves to the latest version that contains it."""

    def _current_rows(self) -> str:
        if not self.folder.count(f"version=*/{_PARTITION_COLUMN}=*"):
            return super()._current_rows()
        relation = f"parquet.`{self.folder.matches('version=*')[0].rpartition('/')[0]}`"
        latest_versions = f"SELECT {_PARTITION_COLUMN}, max(version) FROM {relation} GROUP BY {_PARTITION_COLUMN}"
        return f"SELECT * EXCEPT (version) FROM {relation} WHERE ({_PARTITION_COLUMN}, version) IN ({latest_versions})"


def sort_for_write(
    df: DataFrame, tie_breaker: str = "spark_partition_id()"
) -> DataFrame:
    """Add ``request_date``, then repartition and sort the rows for writing.

    Range partitioning by time and ID gives evenly sized tasks despite date skew, and few files per date.
    ``tie_breaker`` lets a heavily duplicated row be split across partitions. The default suits rows
    read directly from files, whose partitioning is deterministic across retries.
    """
    return (
        df.selectExpr(
            "*",
            f"{OBSERVED_DATE} AS {_PARTITION_COLUMN}",
            f"{tie_breaker} AS tie_breaker",
        )
        .repartitionByRange("request_time", "jam_id", "tie_breaker")
        .drop("tie_breaker")
        .sortWithinPartitions(_PARTITION_COLUMN, "request_time", "jam_id")
    )


def write_compacted(history: DataFrame, path: str) -> None:
    """Compact ``history`` into a few sorted files at ``path``, replacing only the date partitions it contains."""
    table = _CompactedHistory(
        history.sparkSession, path, schemas.DATED_HISTORY, [_PARTITION_COLUMN]
    )
    summary_df = summarize_history(
        history.selectExpr("*", f"{OBSERVED_DATE} AS {_PARTITION_COLUMN}"),
        [_PARTITION_COLUMN],
    )
    table.publish(sort_for_write(history), summary=summary_df)


def read_history(
    spark: SparkSession,
    path: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read the 13 history columns from plain Parquet files, an ingested table or a compacted table.

    The optional date range is inclusive and uses partition pruning if the table is partitioned.
    """
    folder = Folder(spark, path)
    reader = spark.read.schema(schemas.HISTORY)
    latest_path_by_date = {
        match.rpartition("=")[2]: match
        for match in folder.matches(f"version=*/{_PARTITION_COLUMN}=*")
    }
    if latest_path_by_date:
        df = reader.option("basePath", folder.path).parquet(
            *latest_path_by_date.values()
        )
    else:
        df = reader.parquet(folder.path)
    date_expr = _PARTITION_COLUMN if _PARTITION_COLUMN in df.columns else OBSERVED_DATE
    if start_date:
        df = df.filter(f"{date_expr} >= {literal(start_date)}")
    if end_date:
        df = df.filter(f"{date_expr} <= {literal(end_date)}")
    return df.selectExpr(*schemas.HISTORY_COLUMNS)


def read_summary(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the summary of an ingested or compacted history. Return None unless every load or version has one."""
    folder = Folder(spark, path)
    reader = spark.read.schema(schemas.HISTORY_SUMMARY)
    if 0 < folder.count("load=*") == folder.count(f"load=*/{SUMMARY_SUBDIR}"):
        return reader.json(folder.child(f"load=*/{SUMMARY_SUBDIR}"))
    if 0 < folder.count("version=*") == folder.count(f"version=*/{SUMMARY_SUBDIR}"):
        version_expr = f"regexp_extract(_metadata.file_path, 'version=([0-9]+)/{SUMMARY_SUBDIR}') AS version"
        df = reader.json(folder.child(f"version=*/{SUMMARY_SUBDIR}")).selectExpr(
            "*", version_expr
        )
        return df.selectExpr(
            "*", "max(version) OVER (PARTITION BY latest_date) AS newest"
        ).filter("version = newest")
    return None
