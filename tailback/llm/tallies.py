"""Count keys extracted from texts, such as words, and sum per-key values over each text.

Neither operation shuffles a row per occurrence. Tasks pre-aggregate counts before the shuffle. The most frequent keys
are broadcast, up to a size limit, and only occurrences of the remaining keys are joined, so the join has no hot keys.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from tailback.functions.sql import aliased_columns
from tailback.llm.texts import release_memory, split_batches
from tailback.workspace import materialize_as_parquet

MAX_BROADCAST_BYTES = 24 * 2**20
_MAX_BUFFERED_COUNTS = 600_000
# Each lookup rehashes all broadcast keys, so amortize the cost over several sub-batches.
_SUB_BATCHES_PER_LOOKUP = 4


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts keys from texts: ``split`` returns a flat array of all keys and the number of keys per text."""

    split: Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
    sql_type: str


def count_keys(texts: DataFrame, extractor: KeyExtractor) -> DataFrame:
    """Count occurrences of each ``key`` in all texts (``uses``) and in those that aren't ``held_out`` (``seen``)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in split_batches(batches):
            for held_out in (False, True):
                keys, _ = extractor.split(
                    batch["text"].filter(pc.equal(batch["held_out"], held_out))
                )
                distinct_keys, key_counts = keys.value_counts().flatten()
                buffer.append(
                    pa.table(
                        {
                            "key": distinct_keys,
                            "uses": key_counts,
                            "seen": pc.multiply(key_counts, int(not held_out)),
                        }
                    )
                )
            if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                buffer = [_merge_counts(buffer)]
                if len(buffer[0]) > _MAX_BUFFERED_COUNTS // 2:
                    yield from buffer.pop().to_batches()
        if buffer:
            yield from _merge_counts(buffer).to_batches()

    partial_counts = texts.select("text", "held_out").mapInArrow(
        count_partition, f"key {extractor.sql_type}, uses bigint, seen bigint"
    )
    return materialize_as_parquet(
        partial_counts.groupBy("key").agg(
            *aliased_columns(uses="sum(uses)", seen="sum(seen)")
        )
    )


def sum_over_keys(
    texts: DataFrame,
    extractor: KeyExtractor,
    lookup_df: DataFrame,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Sum each value column of ``lookup_df`` over a text's keys, per ``doc_id``, ``version`` and ``held_out``.

    ``lookup_df`` must contain every ``key`` in the texts with its ``uses``. All other columns are values (doubles).
    """
    value_cols = [name for name in lookup_df.columns if name not in ("key", "uses")]
    is_frequent = col("uses") >= _min_uses_to_broadcast(
        lookup_df, len(value_cols), max_broadcast_bytes
    )
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        lookup_df.filter(is_frequent).drop("uses").toArrow().combine_chunks()
    )
    group_cols = ["doc_id", "version", "held_out"]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, encoded, counts, key_values in _lookup_key_values(
            split_batches(batches), extractor, broadcast_lookup.value
        ):
            codes, offsets = encoded.indices.to_numpy(), np.cumsum([0, *counts])
            sums = {
                name: _segment_sums(
                    key_values[name].fill_null(0).to_numpy()[codes], offsets
                )
                for name in value_cols
            }
            rare_indices = np.flatnonzero(
                key_values[value_cols[0]].is_null().to_numpy()[codes]
            )
            rare_offsets = np.searchsorted(rare_indices, offsets).astype(np.int32)
            rare_keys = pa.ListArray.from_arrays(
                rare_offsets, encoded.dictionary.take(codes[rare_indices])
            )
            yield pa.record_batch(
                {name: batch[name] for name in group_cols} | {"rare": rare_keys} | sums
            )

    schema = f"doc_id bigint, version int, held_out boolean, rare array<{extractor.sql_type}>"
    partial_sums = materialize_as_parquet(
        texts.mapInArrow(
            sum_partition,
            ", ".join([schema, *(f"{name} double" for name in value_cols)]),
        )
    )
    rare_values = partial_sums.select(*group_cols, explode("rare").alias("key")).join(
        lookup_df.filter(~is_frequent), "key"
    )
    combined = partial_sums.selectExpr(*group_cols, *value_cols, "1 AS copies").union(
        rare_values.selectExpr(*group_cols, *value_cols, "0")
    )
    return combined.groupBy(*group_cols).agg(
        *aliased_columns(**{name: f"sum({name}) / sum(copies)" for name in value_cols})
    )


def _min_uses_to_broadcast(
    lookup_df: DataFrame, num_value_cols: int, max_bytes: int
) -> float:
    """Return the lowest power-of-two frequency threshold at which the qualifying keys fit in ``max_bytes``."""
    size_expr = f"sum(octet_length(string(key)) + {4 + 8 * num_value_cols})"
    buckets = lookup_df.groupBy(
        *aliased_columns(least_uses="shiftleft(1L, length(bin(uses)) - 1)")
    ).agg(*aliased_columns(size=size_expr))
    threshold, total_bytes = float("inf"), 0
    for min_uses, bucket_bytes in sorted(buckets.collect(), reverse=True):
        total_bytes += bucket_bytes
        if total_bytes > max_bytes:
            break
        threshold = min_uses
    return threshold


def _lookup_key_values(
    batches: Iterator[pa.RecordBatch], extractor: KeyExtractor, lookup_table: pa.Table
) -> Iterator[tuple[pa.RecordBatch, pa.DictionaryArray, np.ndarray, pa.Table]]:
    """Yield each batch with its dictionary-encoded keys, key counts per text, and values per code (null if missing)."""
    for group in batched(batches, _SUB_BATCHES_PER_LOOKUP):
        splits = (extractor.split(batch["text"]) for batch in group)
        encoded_splits = [(keys.dictionary_encode(), counts) for keys, counts in splits]
        indices = pc.index_in(
            pa.concat_arrays([encoded.dictionary for encoded, _ in encoded_splits]),
            lookup_table["key"],
        )
        for batch, (encoded, counts) in zip(group, encoded_splits, strict=True):
            batch_indices = indices[: len(encoded.dictionary)]
            indices = indices[len(encoded.dictionary) :]
            yield batch, encoded, counts, lookup_table.drop_columns("key").take(
                batch_indices
            )


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    sums = (
        pa.concat_tables(partial_counts)
        .group_by("key", use_threads=False)
        .aggregate([("uses", "sum"), ("seen", "sum")])
    )
    release_memory()
    return pa.table(
        {"key": sums["key"], "uses": sums["uses_sum"], "seen": sums["seen_sum"]}
    )


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums
