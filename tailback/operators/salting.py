"""Salted equi-joins that bound the number of rows or row pairs any one join key sends to a task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StringType

from tailback.functions.sql import aliased_columns
from tailback.workspace import checkpoint_dataframe

MAX_PAIRS_PER_SHARE = 10_000_000
MAX_ROWS_PER_SHARE = 500_000
# Any key beyond this limit accounts for at most 1 / MAX_SALTED_KEYS of all row pairs.
MAX_SALTED_KEYS = 100_000


def count_rows_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count for each key in a ``rows`` column."""
    return rows.groupBy(*keys).agg(*aliased_columns(rows="count(*)"))


def fits_without_salting(left_row_count: int, right_row_count: int) -> bool:
    """Return whether a key with at most these row counts can be joined without salting."""
    return (
        left_row_count * right_row_count <= MAX_PAIRS_PER_SHARE
        and max(left_row_count, right_row_count) <= MAX_ROWS_PER_SHARE
    )


def join_evenly(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    right_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a sort-merge join, first counting rows per key on both sides to detect and salt skewed keys.

    A skewed key's rows are split into salt buckets on each side, and each pair of buckets gets its own join key.
    A ``left`` join requires unique keys on the right. Pass an existing ``count_rows_per_key`` result as
    ``right_counts`` to avoid a scan.
    """
    keys = list(keys)
    right_counts = (
        count_rows_per_key(right, keys) if right_counts is None else right_counts
    )
    key_counts = count_rows_per_key(left, keys).join(
        right_counts.withColumnRenamed("rows", "partners"), keys, how
    )
    bucket_count_cols = aliased_columns(
        left_shares=_shares("rows", "partners"),
        right_shares=_shares("partners", "rows"),
    )
    hot_keys = (
        key_counts.fillna(1, ["partners"])
        .select(*keys, *bucket_count_cols)
        .filter("left_shares * right_shares > 1")
    )
    hot_keys = checkpoint_dataframe(
        hot_keys.orderBy((hot_keys.left_shares * hot_keys.right_shares).desc()).limit(
            MAX_SALTED_KEYS
        )
    )
    if hot_keys.isEmpty():
        return left.join(right.hint("merge"), keys, how)
    left = _salt_rows(left, hot_keys, keys, "left", "right")
    right = _salt_rows(right, hot_keys, keys, "right", "left")
    return left.join(
        right.hint("merge"), [*keys, "left_share", "right_share"], how
    ).drop("left_share", "right_share")


def _shares(rows: str, other_rows: str) -> str:
    rows_per_bucket = f"greatest({MAX_PAIRS_PER_SHARE} / {other_rows}, {math.isqrt(MAX_PAIRS_PER_SHARE)})"
    return f"ceil({rows} / least({rows_per_bucket}, {MAX_ROWS_PER_SHARE}))"


def _salt_rows(
    rows: DataFrame, hot_keys: DataFrame, keys: list[str], own: str, other: str
) -> DataFrame:
    """Assign each row a salt bucket on its own side and replicate it for every bucket on the other side.

    The salt is hash-based, so it is stable across task retries. Arrays and free text are excluded from the hash to
    allow column pruning. The partition ID is included to spread large numbers of duplicate rows across buckets.
    """
    hash_cols = [
        f"`{field.name}`"
        for field in rows.schema
        if field.name.endswith("_id")
        or not isinstance(field.dataType, ArrayType | StringType)
    ]
    row_hash = f"xxhash64({', '.join(hash_cols)}, spark_partition_id())"
    return (
        rows.join(hot_keys.hint("broadcast"), keys, "left")
        .fillna(1, ["left_shares", "right_shares"])
        .selectExpr("*", f"pmod({row_hash}, {own}_shares) AS {own}_share")
        .selectExpr("*", f"explode(sequence(0L, {other}_shares - 1)) AS {other}_share")
        .drop("left_shares", "right_shares")
    )
