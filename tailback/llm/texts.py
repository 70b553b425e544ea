"""Shared helpers for selecting document text, and for batching and splitting it within tasks."""

import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tailback.functions.sql import aliased_columns

TEXT = "coalesce(make_valid_utf8(text), '')"
# Content hash that distinguishes rows with the same id but different text.
VERSION = "hash(coalesce(text, ''))"
SUB_BATCH_BYTES = 2 * 2**20


def select_texts(documents: DataFrame) -> DataFrame:
    """Select each document's ``doc_id``, ``version`` and ``text``. Null text becomes an empty string."""
    return documents.select(
        *aliased_columns(doc_id="bigint(doc_id)", version=VERSION, text=TEXT)
    )


def in_fold(fold: int, num_folds: int = 5) -> str:
    """Return a SQL predicate for rows whose ``doc_id`` checksum maps to ``fold``. Null ids match every fold."""
    return f"coalesce(crc32(binary(string(doc_id))) % {num_folds} = {fold}, true)"


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = SUB_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into sub-batches of about ``target_bytes`` of ``text`` to bound task memory."""
    for batch in batches:
        release_memory()
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        starts = np.flatnonzero(np.diff(cumulative_bytes // target_bytes, prepend=-1))
        for start, stop in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, stop - start)
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise retain each allocator's peak indefinitely."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.binary()).to_pylist()


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words and the word count of each text.

    Texts are split on ASCII whitespace. The only normalization is lowercasing A to Z.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    return words.filter(is_word), np.bincount(text_indices, minlength=len(texts))


def to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow list array. Requires at least one array."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
