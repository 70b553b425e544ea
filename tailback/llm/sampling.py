"""Deterministic, size-limited sampling for model fitting."""

from pyspark.sql import Column, DataFrame


def sample_by_hash(df: DataFrame, max_rows: int, row_hash: Column) -> DataFrame:
    """Return the ``max_rows`` rows with the lowest 64-bit ``row_hash``, which must be unique per row.

    The sample is independent of partitioning. A plain limit would collect ``max_rows`` rows from every partition,
    so the rows are counted first, and those whose hash is far above the expected cutoff are filtered out locally.
    """
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    if fraction < 1:
        df = df.filter(row_hash < int(fraction * 2**64) - 2**63)
    return df.orderBy(row_hash).limit(max_rows)
