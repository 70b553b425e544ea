"""Find pairs of items that share a feature, for use in pairwise reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tailback.functions.sql import aliased_columns

ROWS_PER_BLOCK = 512


def self_join_on_feature(
    rows: DataFrame, feature_keys: Sequence[str], item_column: str
) -> DataFrame:
    """Return one row per feature and item pair, with the lower item's columns in ``a`` and the higher's in ``b``.

    Only items that share a feature are compared. High-frequency features are split into blocks, and each
    block pair gets its own join key to distribute the work across the cluster.
    """
    feature_keys = list(feature_keys)
    shared_features = (
        rows.groupBy(*feature_keys)
        .agg(*aliased_columns(holders="count(*)"))
        .filter("holders > 1")
    )
    value_columns = ", ".join(
        column for column in rows.columns if column not in feature_keys
    )
    blocked = rows.join(shared_features, feature_keys).selectExpr(
        *feature_keys,
        f"struct({value_columns}) AS holder",
        f"ceil(holders / {ROWS_PER_BLOCK}) AS blocks",
        f"pmod(xxhash64({item_column}), blocks) AS block",
    )
    explode_blocks = "explode(sequence(0L, blocks - 1))"
    left = blocked.selectExpr(
        *feature_keys, "holder AS a", "block AS block_a", f"{explode_blocks} AS block_b"
    )
    right = blocked.selectExpr(
        *feature_keys, "holder AS b", "block AS block_b", f"{explode_blocks} AS block_a"
    )
    pairs = left.join(right.hint("merge"), [*feature_keys, "block_a", "block_b"])
    return pairs.filter(f"a.{item_column} < b.{item_column}").drop("block_a", "block_b")
