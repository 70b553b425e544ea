"""Read and write incident history in a relational database over JDBC."""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tailback.sources import schemas

# Maps history column names to database column names where they differ.
DATABASE_COLUMN_NAMES = {"delay_length_m": "delayLength", "delay_time_s": "delayTime"}


def build_daily_predicates(first_date: date, last_date: date) -> list[str]:
    """Build one JDBC partition predicate per date in the inclusive range, so that each task fetches one day."""
    days = (
        first_date + timedelta(days=offset)
        for offset in range((last_date - first_date).days + 1)
    )
    return [
        f"request_time >= '{day} 00:00:00' AND request_time < '{day + timedelta(days=1)} 00:00:00'"
        for day in days
    ]


def from_database_schema(df: DataFrame) -> DataFrame:
    """Rename and cast database columns to the history schema. The database stores UTC times without a time zone."""
    renamed = df.withColumnsRenamed(
        {db_column: column for column, db_column in DATABASE_COLUMN_NAMES.items()}
    )
    epoch_micros_expr = (
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', request_time)"
    )
    converted = renamed.selectExpr(
        "* EXCEPT (request_time)",
        f"timestamp_micros({epoch_micros_expr}) AS request_time",
    )
    fields = StructType.fromDDL(schemas.HISTORY).fields
    return converted.select(
        *(
            converted[field.name].cast(field.dataType).alias(field.name)
            for field in fields
        )
    )


def to_database_schema(history: DataFrame) -> DataFrame:
    """Convert history to the database schema. This is the inverse of ``from_database_schema``."""
    timestamp_ntz_expr = "timestampadd(MICROSECOND, unix_micros(request_time), TIMESTAMP_NTZ'1970-01-01')"
    converted = history.selectExpr(
        f"{timestamp_ntz_expr} AS request_time", *schemas.HISTORY_COLUMNS[1:]
    )
    return converted.withColumnsRenamed(DATABASE_COLUMN_NAMES)


def read_database_history(
    spark: SparkSession,
    url: str,
    table: str,
    first_date: date,
    last_date: date,
    properties: Mapping[str, str],
) -> DataFrame:
    """Read a date range from a database history table in parallel."""
    options = {**properties, "preferTimestampNTZ": "true"}
    return from_database_schema(
        spark.read.jdbc(
            url,
            table,
            predicates=build_daily_predicates(first_date, last_date),
            properties=options,
        )
    )


def append_database_history(
    history: DataFrame,
    url: str,
    table: str,
    properties: Mapping[str, str],
    max_connections: int = 8,
) -> None:
    """Insert history in batches over at most ``max_connections`` connections.

    Each task is one transaction, but a task that is retried after its commit inserts duplicate rows. Load
    into a staging table if duplicates are unacceptable.
    """
    options = {**properties, "numPartitions": str(max_connections)}
    to_database_schema(history).write.jdbc(
        url, table, mode="append", properties=options
    )
