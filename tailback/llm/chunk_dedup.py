"""Remove duplicate passages using content-defined chunking.

A rolling gear hash is computed over each text, and chunk boundaries are placed at its local minima. Boundaries
depend only on nearby bytes, so an insertion only affects the boundaries around it, and a copied passage is chunked
the same way at any offset. Text with a short period has no unique minimum and is split at evenly spaced ties
instead, which yields the same chunks regardless of its length. Chunks are then compared by digest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tailback.functions.sql import aliased_columns
from tailback.llm.spans import remove_spans
from tailback.llm.texts import split_batches, select_texts, to_utf8_bytes

RADIUS = 24
MIN_PASSAGE_CHARS = 100

# The hash width in bits is also the rolling window size in bytes.
_HASH_BITS = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh3_64_intdigest(bytes([byte])) % 2**_HASH_BITS for byte in range(256)],
    np.uint16,
)
# This byte never occurs in valid UTF-8.
_PADDING_BYTE = 0xFF
_MID_WORD = np.uint16(0x8000)
_NEVER = np.uint16(0xFFFF)
_CHUNK_SCHEMA = "high bigint, low bigint, repeats boolean, doc_id bigint, version int, start int, chars int"


def remove_duplicate_chunks(
    documents: DataFrame,
    radius: int = RADIUS,
    min_passage_chars: int = MIN_PASSAGE_CHARS,
) -> DataFrame:
    """Deduplicate chunks, keeping the first occurrence ordered by ``doc_id`` and then by position.

    Chunks are longer than ``radius`` bytes and average about twice that. They end after whitespace if there is any
    nearby, and never inside a character. Adjacent duplicate chunks are removed only if they total at least
    ``min_passage_chars``, which preserves common phrases. A passage's first and last words share a chunk with other
    text and may remain. A long run of one word or character duplicates its own chunks, so even its first
    occurrence is shortened.

    Returns all rows and columns, with duplicates removed from ``text``. Adds ``removed_spans`` (character offsets
    in the original text) and ``removed_chars``, replacing any existing columns with those names. A document made
    up entirely of previously seen chunks, such as an exact copy, is emptied regardless of its length. Rows with a
    null id or a null or empty text pass through unchanged. Rows with the same id and text are treated as one
    document and all get the same result.
    """
    texts = select_texts(documents.filter("doc_id IS NOT NULL AND text <> ''"))
    chunks = texts.mapInArrow(partial(_hash_chunks, radius=radius), _CHUNK_SCHEMA)
    is_later = (
        "rank() OVER (PARTITION BY high, low ORDER BY doc_id, version, start) > 1"
    )
    spans = chunks.select(
        "*", *aliased_columns(is_later=is_later, stop="start + chars")
    ).filter("repeats OR is_later")
    return remove_spans(documents, spans, min_passage_chars, whole_texts=True)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` at every byte, vectorized by doubling the window on each pass."""
    hashes, window_size = _GEAR_TABLE[data], 1
    while window_size < _HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    return hashes


def chunk_texts(texts: list[bytes], radius: int) -> dict[str, np.ndarray]:
    """Chunk non-empty texts and return each chunk's ``text`` index, ``start``, ``chars`` and 16-byte ``digest``."""
    padding = bytes([_PADDING_BYTE]) * (max(radius, _HASH_BITS) + 1)
    joined = padding.join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(text) for text in texts])
    text_stops = np.cumsum(sizes + len(padding))
    text_starts = text_stops - sizes

    is_continuation = (data & 0xC0) == 0x80
    ranks = (gear_hashes(data) >> 2) | ((data > ord(" ")) * _MID_WORD)
    ranks[:-1] |= (is_continuation[1:] | (data[:-1] == _PADDING_BYTE)) * _NEVER
    starts, stops = text_starts, text_stops
    for minima in _find_local_minima(ranks, radius):
        starts, stops = _split_ranges(starts, stops, minima + 1, radius)

    text_idx = np.searchsorted(text_stops, stops)
    chunks = map(joined.__getitem__, map(slice, starts.tolist(), stops.tolist()))
    continuations = np.flatnonzero(is_continuation)
    char_starts, char_stops, offsets = (
        pos - np.searchsorted(continuations, pos)
        for pos in (starts, stops, text_starts)
    )
    digests = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, chunks)), np.int64
    ).reshape(-1, 2)
    return {
        "text": text_idx,
        "start": char_starts - offsets[text_idx],
        "chars": char_stops - char_starts,
        "digest": digests,
    }


def _find_local_minima(
    values: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of local minima within ``radius``, as (first occurrences, ties with an earlier value)."""
    rolling_min, window_size = values, 1
    while window_size < radius:
        step = min(window_size, radius - window_size)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        window_size = window_size + step
    inner = values[radius:-radius]
    indices = np.flatnonzero(
        (inner <= rolling_min[: len(inner)])
        & (inner <= rolling_min[radius + 1 :])
        & (inner != _NEVER)
    )
    is_tie = inner[indices] == rolling_min[indices]
    return radius + indices[~is_tie], radius + indices[is_tie]


def _split_ranges(
    starts: np.ndarray, stops: np.ndarray, cuts: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges from left to right at each cut point that leaves more than ``radius`` bytes on both sides."""
    range_idx = np.searchsorted(stops, cuts)
    cuts = cuts[
        (cuts - starts[range_idx] > radius) & (stops[range_idx] - cuts > radius)
    ]
    if (np.diff(cuts) <= radius).any():
        next_idx = np.searchsorted(cuts, cuts + radius, "right")
        selected = np.zeros(len(cuts), bool)
        idx = 0
        while idx < len(cuts):
            selected[idx] = True
            idx = next_idx[idx]
        cuts = cuts[selected]
    return np.sort(np.concatenate([starts, cuts])), np.sort(
        np.concatenate([cuts, stops])
    )


def _hash_chunks(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per chunk, using the digest as the shuffle key only for its first occurrence in each batch.

    Later occurrences in the batch are already known to be duplicates. They are keyed by document and position
    instead, so even a chunk that appears in every document does not cause partition skew.
    """
    for batch in split_batches(batches):
        keys = np.column_stack(
            [batch["doc_id"].to_numpy(), batch["version"].to_numpy()]
        )
        keys, row_indices = np.unique(keys, axis=0, return_index=True)
        chunks = chunk_texts(to_utf8_bytes(batch["text"].take(row_indices)), radius)
        doc_ids, versions = keys[chunks["text"]].T
        high, low = chunks["digest"].T
        order = np.argsort(high, kind="stable")
        is_duplicate = np.zeros(len(order), bool)
        is_duplicate[order[1:]] = (high[order[1:]] == high[order[:-1]]) & (
            low[order[1:]] == low[order[:-1]]
        )
        yield pa.record_batch(
            {
                "high": np.where(is_duplicate, doc_ids, high),
                "low": np.where(is_duplicate, chunks["start"], low),
                "repeats": is_duplicate,
                "doc_id": doc_ids,
                "version": versions.astype(np.int32),
                "start": chunks["start"].astype(np.int32),
                "chars": chunks["chars"].astype(np.int32),
            }
        )
