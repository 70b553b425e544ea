"""Size checks that choose between a fast path for small data and a plan that scales to any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tailback.functions.sql import is_in

MAX_LOOKUP_ROWS = 10_000
MAX_GROUP_ROWS = 500_000
MIN_ROWS_PER_TASK = 25_000
ROWS_PER_FILE_SPLIT = 150_000


def materialize_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a narrow aggregate on the driver, or return it unchanged if it exceeds ``MAX_LOOKUP_ROWS`` rows."""
    arrow_table = rows.limit(MAX_LOOKUP_ROWS + 1).toArrow()
    return (
        rows
        if arrow_table.num_rows > MAX_LOOKUP_ROWS
        else rows.sparkSession.createDataFrame(arrow_table, rows.schema)
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a small DataFrame and mark it for broadcast. Larger ones are returned unchanged.

    Intended for joins with aggregates that are usually small, such as rates per severity.
    """
    materialized = materialize_if_small(rows)
    return rows if materialized is rows else materialized.hint("broadcast")


def prune_to_matching_values(
    stored: DataFrame, rows: DataFrame, column: str
) -> DataFrame:
    """Filter ``stored`` to the values of ``column`` (a date, period or page) that occur in ``rows``.

    Small value sets become an IN filter, which enables file skipping. Larger sets use a broadcast semi join, which
    is safe because the date range and map extent bound their cardinality. Neither plan shuffles ``stored``.
    """
    distinct_values = rows.select(column).distinct()
    values = [value for (value,) in distinct_values.take(MAX_LOOKUP_ROWS + 1)]
    if len(values) > MAX_LOOKUP_ROWS:
        return stored.join(distinct_values.hint("broadcast"), column, "left_semi")
    return stored.filter(is_in(column, values) if values else "false")


def repartition_if_small(
    rows: DataFrame, row_count: int, keys: Sequence[str]
) -> DataFrame:
    """Repartition input read from a few small files when ``row_count`` justifies more parallelism."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(parallelism, row_count // MIN_ROWS_PER_TASK)
    if (
        row_count < parallelism * ROWS_PER_FILE_SPLIT
        and 0 < len(rows.inputFiles()) < num_partitions
    ):
        return rows.repartition(num_partitions, *keys)
    return rows


def has_oversized_group(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds ``MAX_GROUP_ROWS``, the limit for sorting in a single task."""
    max_group_size = rows.groupBy(*keys).count().selectExpr("max(count)").first()[0]
    return (max_group_size or 0) > MAX_GROUP_ROWS
