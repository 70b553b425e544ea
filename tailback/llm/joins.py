"""Join helpers that handle skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from tailback.llm.texts import VERSION, temp_column_name
from tailback.workspace import checkpoint_dataframe

MAX_HOT_KEYS = 50_000
MAX_BROADCAST_IDS = 1_000_000


def skew_join_with_counts(
    rows: DataFrame, key_counts: DataFrame, key: str
) -> DataFrame:
    """Inner join ``rows`` with ``key_counts``, which has one row per key and that key's row count in ``n``.

    A key is hot if it accounts for more than ``1 / MAX_HOT_KEYS`` of the rows, so there are fewer than
    ``MAX_HOT_KEYS`` hot keys. These use a broadcast join to avoid partition skew; the rest use a shuffle join. Both
    inputs are read more than once.
    """
    total = key_counts.agg(F.sum("n")).first()[0] or 0
    is_hot = col("n") > total // MAX_HOT_KEYS
    hot_keys = key_counts.filter(is_hot)
    joined = rows.join(broadcast(hot_keys), key)
    if total < MAX_HOT_KEYS:
        return joined
    remaining_rows = rows.join(broadcast(hot_keys.select(key)), key, "left_anti")
    return joined.unionByName(remaining_rows.join(key_counts.filter(~is_hot), key))


def broadcast_ids_if_small(ids: DataFrame) -> DataFrame:
    """Deduplicate and checkpoint narrow id rows for a join with wide rows, adding a broadcast hint if there are few."""
    ids = checkpoint_dataframe(ids.distinct())
    return broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def filter_by_ids(documents: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) documents matching ``doc_keys`` on ``doc_id`` and ``version``."""
    id_col = temp_column_name()
    version_col = temp_column_name()
    ids = broadcast_ids_if_small(
        doc_keys.select(col("doc_id").alias(id_col), col("version").alias(version_col))
    )
    return documents.join(
        ids, expr(f"doc_id <=> {id_col} AND {VERSION} = {version_col}"), how
    )
