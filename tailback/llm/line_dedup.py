"""Remove blocks of lines duplicated from earlier documents, using pairwise document alignment."""

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tailback.functions.sql import aliased_columns
from tailback.llm.joins import skew_join_with_counts
from tailback.llm.spans import remove_spans
from tailback.llm.texts import to_list_array, split_batches, select_texts
from tailback.workspace import checkpoint_dataframe

MAX_RARE_COUNT = 100
MIN_BLOCK_CHARS = 20
PAGE_LINES = 512

_NON_BLANK_LINE = re.compile(r"^[^\S\n]*(\S.*)", re.MULTILINE)
_SPAN_COLUMNS = ("start", "stop", "chars")
_SPAN_SCHEMA = "doc_id bigint, version int, start int, stop int, chars int"
_PAGE_SCHEMA = """doc_id bigint, version int, page int,
    line array<bigint>, start array<int>, stop array<int>, chars array<int>"""


def remove_duplicate_lines(
    documents: DataFrame,
    max_rare_count: int = MAX_RARE_COUNT,
    min_block_chars: int = MIN_BLOCK_CHARS,
    page_lines: int = PAGE_LINES,
) -> DataFrame:
    """Remove blocks of lines that also appear in a document with a smaller ``doc_id``.

    Lines are trimmed and compared by 64-bit hash; blank lines are attached to the preceding line.

    1. A line is rare if it occurs at most ``max_rare_count`` times. Each document containing a rare line is paired
       with the first document that contains it.
    2. Each pair is aligned with patience diff, and the later document's aligned lines are marked. If two blocks are
       swapped, only one aligns in that pair. Long documents are paired and aligned in pages of ``page_lines`` lines.
    3. If a rare line is still unmarked, its document is also aligned with every other earlier document containing
       the line. This marks the same rare lines as aligning every page with all pages of earlier documents.
    4. A frequent line is boilerplate or part of a widely copied text, so it is marked without alignment in every
       document except the first one that contains it.
    5. Adjacent marked lines are removed if they total at least ``min_block_chars``, which preserves coincidental
       matches.

    Returns all rows and columns, with duplicates removed from ``text``. Adds ``removed_spans`` (character offsets
    in the original text) and ``removed_chars``, replacing any existing columns with those names. A later copy of a
    whole document is emptied. Lines repeated only within one document are kept. Rows with a null id or a null or
    blank text pass through unchanged. Rows with the same id and text are treated as one document and all get the
    same result.
    """
    texts = select_texts(documents.filter("doc_id IS NOT NULL"))
    pages = checkpoint_dataframe(
        texts.mapInArrow(
            partial(_hash_lines_by_page, page_lines=page_lines), _PAGE_SCHEMA
        )
    )
    pages = pages.withColumn("place", struct("doc_id", "version", "page"))
    lines = pages.selectExpr(
        "place", "doc_id", "version", "inline(arrays_zip(line, start, stop, chars))"
    )
    line_counts = checkpoint_dataframe(
        lines.groupBy("line")
        .agg(*aliased_columns(n="count(*)", origin="min(place)"))
        .filter("n > 1")
    )
    duplicates = checkpoint_dataframe(
        skew_join_with_counts(lines, line_counts, "line").filter("place <> origin")
    )
    is_rare = col("n") <= max_rare_count
    is_later_doc = expr("doc_id > origin.doc_id")

    rare_duplicates = duplicates.filter(is_rare & is_later_doc)
    initial_pairs = rare_duplicates.select("place", "origin").distinct()
    aligned = checkpoint_dataframe(_align_pages(initial_pairs, pages))

    # A rare line occurs at most max_rare_count times, which bounds the join fan-out for each unmatched line.
    unmatched = rare_duplicates.join(
        aligned, ["doc_id", "version", "start"], "left_anti"
    ).select("line", "place")
    candidates = duplicates.filter(is_rare).select(
        "line", *aliased_columns(origin="place")
    )
    extra_pairs = (
        unmatched.join(candidates, "line")
        .filter("place.doc_id > origin.doc_id")
        .select("place", "origin")
    )
    realigned = _align_pages(extra_pairs.subtract(initial_pairs), pages)

    frequent = duplicates.filter(~is_rare & is_later_doc).select(*aligned.columns)
    return remove_spans(
        documents, aligned.unionByName(realigned).unionByName(frequent), min_block_chars
    )


def patience_matches(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[tuple[int, int]]:
    """Return the index pairs aligned by patience diff, in ascending order on both sides.

    The common prefix and suffix are matched first. Between them, lines that occur exactly once on each side are
    candidate anchors, and their longest increasing subsequence is kept. This repeats for the ranges between anchors.
    """
    matches = []
    ranges = [(0, len(earlier), 0, len(later))]
    while ranges:
        a, a_stop, b, b_stop = ranges.pop()
        while a < a_stop and b < b_stop and earlier[a] == later[b]:
            matches.append((a, b))
            a, b = a + 1, b + 1
        while a < a_stop and b < b_stop and earlier[a_stop - 1] == later[b_stop - 1]:
            a_stop, b_stop = a_stop - 1, b_stop - 1
            matches.append((a_stop, b_stop))
        unique_a, unique_b = _unique_line_positions(
            earlier, a, a_stop
        ), _unique_line_positions(later, b, b_stop)
        anchors = _longest_increasing_subsequence(
            [
                (unique_a[line], idx)
                for line, idx in unique_b.items()
                if line in unique_a
            ]
        )
        for anchor_a, anchor_b in anchors:
            ranges.append((a, anchor_a, b, anchor_b))
            a, b = anchor_a + 1, anchor_b + 1
        if anchors:
            ranges.append((a, a_stop, b, b_stop))
            matches += anchors
    return sorted(matches)


def _unique_line_positions(
    lines: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    counts = Counter(lines[start:stop])
    return {lines[idx]: idx for idx in range(start, stop) if counts[lines[idx]] == 1}


def _longest_increasing_subsequence(
    pairs: list[tuple[int, int]],
) -> list[tuple[int, int]]:
    """Return the longest increasing subsequence of ``pairs``, using patience sorting with back-pointers."""
    pile_tops, predecessors = [], {}
    for pair in pairs:
        pile = bisect_left(pile_tops, pair)
        predecessors[pair] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [pair]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def _hash_lines_by_page(
    batches: Iterator[pa.RecordBatch], page_lines: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per page with each non-blank line's hash, span up to the next non-blank line, and length."""
    for batch in split_batches(batches):
        row_indices, page_numbers, page_hashes, page_spans = [], [], [], []
        for row_idx, text in enumerate(batch["text"].to_pylist()):
            matches = list(_NON_BLANK_LINE.finditer(text))
            lines = [match[1].rstrip() for match in matches]
            digests = np.frombuffer(
                b"".join(xxhash.xxh3_64_digest(line.encode()) for line in lines),
                np.int64,
            )
            boundaries = [0, *(match.start() for match in matches[1:]), len(text) + 1]
            spans = np.array(
                list(zip(boundaries, boundaries[1:], map(len, lines), strict=False)),
                np.int32,
            )
            for page_number, offset in enumerate(range(0, len(matches), page_lines)):
                row_indices.append(row_idx)
                page_numbers.append(page_number)
                page_hashes.append(digests[offset : offset + page_lines])
                page_spans.append(spans[offset : offset + page_lines])
        if row_indices:
            columns = {
                name: batch[name].take(row_indices) for name in ("doc_id", "version")
            }
            columns |= {
                "page": pa.array(page_numbers, pa.int32()),
                "line": to_list_array(page_hashes),
            }
            columns |= {
                name: to_list_array([page[:, idx] for page in page_spans])
                for idx, name in enumerate(_SPAN_COLUMNS)
            }
            yield pa.record_batch(columns)


def _align_pages(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the spans of the lines in each pair's ``place`` page that align with its ``origin`` page."""
    # A page appears in at most page_lines * max_rare_count pairs, so these joins have no hot keys.
    pages = pages.dropDuplicates(["place"])
    paired = pairs.join(
        pages.select(*aliased_columns(origin="place", origin_line="line")), "origin"
    ).join(pages, "place")
    return paired.drop("place", "origin").mapInArrow(_aligned_spans, _SPAN_SCHEMA)


def _aligned_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, line_indices, line_offset = [], [], 0
        for row_idx, (earlier, later) in enumerate(
            zip(batch["origin_line"], batch["line"], strict=True)
        ):
            matches = patience_matches(
                earlier.values.to_numpy().tolist(), later.values.to_numpy().tolist()
            )
            row_indices += [row_idx] * len(matches)
            line_indices += [line_offset + idx for _, idx in matches]
            line_offset += len(later)
        row_indices, line_indices = pa.array(row_indices, pa.int64()), pa.array(
            line_indices, pa.int64()
        )
        columns = {
            name: batch[name].take(row_indices) for name in ("doc_id", "version")
        }
        yield pa.record_batch(
            columns
            | {name: batch[name].flatten().take(line_indices) for name in _SPAN_COLUMNS}
        )
