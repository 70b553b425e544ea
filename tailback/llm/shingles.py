"""Build shingle sets and bottom-k sketches, and compare a bounded tile of them within a single task."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from tailback.llm.texts import split_words, to_utf8_bytes

# An odd multiplier with well-distributed bits: 2 ** 64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityParams:
    """Two texts match if their sets of word shingles have a Jaccard similarity of at least ``percent``.

    A set's sketch is its ``sketch_size`` smallest hashes. ``miss_chance`` bounds the sketches' false negative rate.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def least_shared(self) -> int:
        """Return the minimum overlap in a matching pair's union sketch, at confidence ``1 - miss_chance``."""
        k = self.sketch_size
        threshold = self.percent / 100
        binomial_cdf = accumulate(
            math.comb(k, n) * threshold**n * (1 - threshold) ** (k - n)
            for n in range(k)
        )
        min_overlap = sum(
            probability <= self.miss_chance for probability in binomial_cdf
        )
        if not min_overlap:
            raise ValueError(
                f"sketches of {k} values are too small for a similarity of {self.percent}%"
            )
        return min_overlap


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Words too few to fill a shingle still form one."""
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_utf8_bytes(encoded.dictionary)), np.uint64
    )

    # Pad each text with zeros so that shingles don't cross text boundaries.
    pad_offsets = np.arange(len(word_counts)) * shingle_words
    padded = np.zeros(len(words) + (len(word_counts) + 1) * shingle_words, np.uint64)
    padded[np.arange(len(words)) + np.repeat(pad_offsets, word_counts)] = word_hashes[
        encoded.indices.to_numpy()
    ]
    hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        hashes += padded[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    starts = np.cumsum(word_counts) - word_counts + pad_offsets
    stops = starts + np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    return [
        _deduplicate_sorted(hashes[start:stop].view(np.int64))
        for start, stop in zip(starts, stops, strict=True)
    ]


def find_tile_links(
    tile: pa.Table, similarity: SimilarityParams, min_overlap: int
) -> pa.Table:
    """Return edges ``a``-``b`` that span the connected components of a tile's sets of ``shingles``.

    Rows with the same ``component`` are already known to be connected. The graph traversal compares each set only
    with unvisited sets, so a tile of near-duplicates needs few comparisons.
    """
    doc_ids = tile["doc_id"].to_numpy()
    components = tile["component"].to_numpy()
    encoded_sets = _EncodedShingleSets(
        tile["shingles"].combine_chunks(), similarity, min_overlap
    )
    unvisited = np.arange(len(doc_ids))
    frontier = []
    src_ids = []
    dst_ids = []
    while len(unvisited):
        if frontier:
            row = frontier.pop()
            discovered = encoded_sets.linked(row, encoded_sets.likely(row, unvisited))
            src_ids += [doc_ids[row]] * len(discovered)
            dst_ids += doc_ids[discovered].tolist()
        else:
            discovered = unvisited[:1]
        if len(discovered):
            is_connected = np.isin(components[unvisited], components[discovered])
            frontier += unvisited[is_connected].tolist()
            unvisited = unvisited[~is_connected]
    return pa.table(
        {
            "a": pa.array(src_ids, pa.int64()),
            "b": pa.array(dst_ids, pa.int64()),
            "near": tile["leader"][: len(src_ids)],
        }
    )


class _EncodedShingleSets:
    """A tile's shingle sets and sketches, dictionary-encoded so that a membership test is an array lookup."""

    def __init__(
        self, shingles: pa.ListArray, similarity: SimilarityParams, min_overlap: int
    ) -> None:
        self._percent = similarity.percent
        self._least_shared = min_overlap
        hashes = shingles.flatten().to_numpy()
        self._sizes = shingles.value_lengths().to_numpy().astype(np.int64)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._shingles, distinct_hashes = pd.factorize(hashes)
        self._shingle_count = len(distinct_hashes)

        self._places = np.arange(similarity.sketch_size)
        self._filled = self._places < self._sizes[:, None]
        sketch_hashes, ranks = np.unique(
            hashes[(self._starts[:, None] + self._places)[self._filled]],
            return_inverse=True,
        )
        self._retained_count = len(sketch_hashes)
        self._sketches = np.full(self._filled.shape, len(sketch_hashes))
        self._sketches[self._filled] = ranks

    def likely(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` that may match ``row``, based on the sketch of each pair's union."""
        in_row_sketch = np.zeros(self._retained_count + 1, bool)
        in_row_sketch[self._sketches[row, self._filled[row]]] = True
        sketches = self._sketches[candidates]
        sketch_size = len(self._places)
        in_both = in_row_sketch[sketches]
        union_ranks = (
            self._places
            + np.cumsum(in_row_sketch)[sketches]
            - np.cumsum(in_both, axis=1)
        )
        overlap = (in_both & (union_ranks < sketch_size)).sum(axis=1)
        max_sizes = np.maximum(self._sizes[candidates], self._sizes[row])
        return candidates[
            (overlap >= self._least_shared)
            | (100 * overlap >= self._percent * max_sizes)
        ]

    def linked(self, row: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose exact Jaccard similarity with ``row`` meets the threshold."""
        if not len(candidates):
            return candidates
        in_row_set = np.zeros(self._shingle_count, bool)
        in_row_set[
            self._shingles[self._starts[row] : self._starts[row] + self._sizes[row]]
        ] = True
        sizes = self._sizes[candidates]
        offsets = np.cumsum(sizes) - sizes
        indices = np.arange(sizes.sum()) + np.repeat(
            self._starts[candidates] - offsets, sizes
        )
        overlap = np.add.reduceat(
            in_row_set[self._shingles[indices]], offsets, dtype=np.int64
        )
        return candidates[
            100 * overlap >= self._percent * (sizes + self._sizes[row] - overlap)
        ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
