"""Pack documents into fixed-length training sequences, with little padding and no unnecessary splits."""

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from tailback.functions.sql import aliased_columns
from tailback.llm.cutting_stock import Pattern, plan_bins
from tailback.llm.texts import split_batches, temp_column_name, select_texts
from tailback.llm.tokenizing import ID_BYTES, Encoder, slice_bytes, ids_to_bytes
from tailback.operators.ordered import OrderedGroups
from tailback.workspace import checkpoint_dataframe

SIZE_CLASSES = 256
# Larger batches have a lower proportion of distinct words to encode.
_SUB_BATCH_BYTES = 4 * 2**20
_PIECE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("doc_id", "start", "length", "doc_tokens"), pa.int64()),
        "ids": pa.binary(),
    }
)
_SLOT_TYPE = pa.struct(
    dict.fromkeys(
        ("size", "first_rank", "last_rank", "first_sequence", "per_sequence"),
        pa.int64(),
    )
)


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, sequence_length: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into pieces of at most ``sequence_length`` tokens.

    Each piece has a ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, and its ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields only ``end_id``. Every row is treated as a
    separate document, even if it is a duplicate or has a null id.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in split_batches(batches, _SUB_BATCH_BYTES):
            encoder = encoder or Encoder(tokenizer_json.value)
            yield _split_into_pieces(
                batch["doc_id"], encoder.encode(batch["text"]), sequence_length, end_id
            )

    return (
        select_texts(documents)
        .drop("version")
        .mapInArrow(tokenize_batches, from_arrow_schema(_PIECE_SCHEMA))
    )


def pack_pieces(
    pieces: DataFrame, sequence_length: int, size_classes: int = SIZE_CLASSES
) -> DataFrame:
    """Assign each piece from ``tokenize_into_pieces`` a 0-based ``sequence_id`` and a gapless ``offset`` within it.

    Lengths are rounded up into at most ``size_classes`` sizes, and only their histogram is collected to the driver.
    A cutting-stock plan then maps the ranks of each size to sequences. Pieces are ranked by ``doc_id`` and
    ``start`` across balanced range partitions, so common sizes cause no skew. Duplicates get consecutive ranks.
    Other columns are preserved; existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    piece_id_col = temp_column_name()
    pieces = checkpoint_dataframe(
        pieces.drop("sequence_id", "offset").withColumn(
            piece_id_col, monotonically_increasing_id()
        )
    )
    capacity = sequence_length // math.ceil(sequence_length / size_classes)
    size_expr = f"(length * {capacity} + {sequence_length - 1}) div {sequence_length}"
    bucketed = checkpoint_dataframe(
        pieces.select(
            piece_id_col, "doc_id", "start", "length", *aliased_columns(size=size_expr)
        )
    )
    plan = plan_bins(dict(bucketed.groupBy("size").count().collect()), capacity)

    ranked = OrderedGroups(["size"], crowded=True).with_preceding(
        bucketed, ["doc_id", "start", piece_id_col], rank=("sum", "1")
    )
    assignments = (
        ranked.fillna(0, ["rank"])
        .join(broadcast(_build_slots(pieces.sparkSession, plan)), "size")
        .where("rank BETWEEN first_rank AND last_rank")
        .withColumn(
            "sequence_id", expr("first_sequence + (rank - first_rank) div per_sequence")
        )
    )
    offset_expr = "sum(length) OVER (PARTITION BY sequence_id ORDER BY length DESC, rank) - length"
    return pieces.join(
        assignments.select(
            piece_id_col, "sequence_id", *aliased_columns(offset=offset_expr)
        ),
        piece_id_col,
    ).drop(piece_id_col)


def assemble_sequences(
    packed: DataFrame, sequence_length: int, pad_id: int
) -> DataFrame:
    """Concatenate packed pieces into one row per sequence, with ``sequence_id``, ``n_tokens`` and ``ids``.

    The ids are padded to ``sequence_length``, unless the token count is already a power of two.
    """
    sequences = packed.groupBy("sequence_id").agg(
        *aliased_columns(
            n_tokens="sum(length)", ids="listagg(ids) WITHIN GROUP (ORDER BY offset)"
        )
    )
    pad_length = f"IF(bit_count(n_tokens) = 1, 0, int({sequence_length} - n_tokens))"
    return sequences.withColumn(
        "ids",
        expr(
            f"concat(ids, unhex(repeat('{ids_to_bytes([pad_id]).hex()}', {pad_length})))"
        ),
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.Array, sequence_length: int, end_id: int
) -> pa.RecordBatch:
    ids = pc.binary_join_element_wise(encoded, ids_to_bytes([end_id]), b"")
    doc_tokens = pc.binary_length(ids).to_numpy().astype(np.int64) // ID_BYTES
    piece_counts = -(-doc_tokens // sequence_length)
    doc_indices = np.repeat(np.arange(len(doc_tokens)), piece_counts)
    starts = (
        np.arange(len(doc_indices))
        - (np.cumsum(piece_counts) - piece_counts)[doc_indices]
    ) * sequence_length
    lengths = np.minimum(doc_tokens[doc_indices] - starts, sequence_length)
    pieces = slice_bytes(ids.buffers()[2], np.cumsum(np.append(0, lengths)) * ID_BYTES)
    return pa.record_batch(
        [doc_ids.take(doc_indices), starts, lengths, doc_tokens[doc_indices], pieces],
        _PIECE_SCHEMA,
    )


def _build_slots(spark: SparkSession, plan: dict[Pattern, int]) -> DataFrame:
    """Return, for each pattern and size, the range of ranks assigned to the pattern's sequences."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for pattern, n_sequences in plan.items():
        for size, n_pieces in pattern:
            slots.append(
                (
                    size,
                    next_rank[size],
                    next_rank[size] + n_pieces * n_sequences - 1,
                    first_sequence,
                    n_pieces,
                )
            )
            next_rank[size] += n_pieces * n_sequences
        first_sequence += n_sequences
    return spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(slots, _SLOT_TYPE))
    )
