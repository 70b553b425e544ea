"""Tests for chunk deduplication, using injected duplicate passages and an in-memory reference implementation."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tailback.llm import chunk_dedup, queries
from tailback.llm.chunk_dedup import (
    MIN_PASSAGE_CHARS,
    RADIUS,
    chunk_texts,
    gear_hashes,
    remove_duplicate_chunks,
)
from tests.building import read_rows
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

# Synthetic patterns that, when repeated, produce junk text with a period no longer than RADIUS.
REPEATING_PATTERNS = ["and ", "this that ", "=", "漢字", "one two three four five "]


def split_into_chunks(*texts: str) -> list[str]:
    chunks = chunk_texts([text.encode() for text in texts], RADIUS)
    spans = zip(chunks["text"], chunks["start"], chunks["chars"], strict=True)
    return [
        texts[text_index][start : start + length] for text_index, start, length in spans
    ]


def test_gear_hashes_match_bytewise_rolling_hash():
    data = random.Random(1).randbytes(200)
    expected = [0]
    for byte in data:
        expected.append((2 * expected[-1] + int(chunk_dedup._GEAR_TABLE[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


def test_chunking_is_lossless_and_independent_of_batching():
    rng = random.Random(2)
    cjk_text = "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(2_000))
    texts = [
        *filter(None, EDGE_CASE_TEXTS),
        cjk_text,
        *(generate_text(n, n) for n in range(1, 200, 7)),
    ]
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]
    for text in texts:
        chunks = split_into_chunks(text)
        assert "".join(chunks) == text and (
            len(chunks) == 1 or min(len(c.encode()) for c in chunks) > RADIUS
        )
    assert len(split_into_chunks(cjk_text)) > 80


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(2_000, "text")
    for offset in range(0, len(text), 997):
        assert (
            len(
                set(split_into_chunks(f"{text[:offset]}NEW {text[offset:]}"))
                - set(split_into_chunks(text))
            )
            <= 3
        )


@pytest.mark.parametrize("period", REPEATING_PATTERNS)
def test_periodic_text_yields_same_small_chunks_regardless_of_length_and_context(
    period,
):
    short_text_chunks, long_text_chunks = (
        split_into_chunks(
            f"{generate_text(10, n)} {(period * n)[n % 7 :]} {generate_text(10, -n)}"
        )
        for n in (400, 703)
    )
    assert all(
        RADIUS < len(chunk.encode()) < 6 * RADIUS
        for chunk in short_text_chunks + long_text_chunks
    )
    assert (
        short_text_chunks[len(short_text_chunks) // 2]
        == long_text_chunks[len(long_text_chunks) // 2]
    )


def test_removes_shorter_periodic_run_from_later_document(spark):
    runs = [
        period * (size // len(period))
        for period in REPEATING_PATTERNS
        for size in (900, 300)
    ]
    texts = [
        f"{generate_text(30, n)} {run} {generate_text(30, -n - 1)}"
        for n, run in enumerate(runs)
    ]
    for row in collect_dicts(
        remove_duplicate_chunks(documents(spark, enumerate(texts)))
    ):
        doc_id = row["doc_id"]
        assert row["removed_chars"] > len(runs[doc_id]) // 2
        assert row["text"].startswith(generate_text(30, doc_id)) and row[
            "text"
        ].endswith(generate_text(30, -doc_id - 1))


def test_substring_dedup_matches_in_memory_reference(spark, corpus_dir):
    seen, expected = set(), []

    def check_and_mark_seen(chunk: str) -> bool:
        return chunk in seen or bool(seen.add(chunk))

    for row in sorted(
        read_rows(corpus_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        text = row["text"]
        runs = [
            (is_duplicate, "".join(run))
            for is_duplicate, run in itertools.groupby(
                split_into_chunks(text) if text else [], check_and_mark_seen
            )
        ]
        deduped_text = text and "".join(
            run
            for is_duplicate, run in runs
            if not is_duplicate or len(run) < min(MIN_PASSAGE_CHARS, len(text))
        )
        expected.append(
            (row["doc_id"], deduped_text, len(text or "") - len(deduped_text or ""))
        )
    assert any(removed_chars for *_, removed_chars in expected)
    assert (
        collect_sorted_tuples(
            queries.substring_dedup(spark, corpus_dir),
            "doc_id",
            "text",
            "removed_chars",
        )
        == expected
    )


def test_removes_only_injected_duplicate_passages_from_later_documents(spark):
    passages = [
        generate_text(55, f"passage {n % 60 if n < 120 else 'everywhere'}")
        for n in range(300)
    ]
    texts = [
        f"{generate_text(20 + n % 17, n)} {passage} {generate_text(30, -n - 1)}"
        for n, passage in enumerate(passages)
    ]
    texts[-1] = f"{generate_text(400_000, 'long')} {texts[-1]}"
    for row in collect_dicts(
        remove_duplicate_chunks(documents(spark, enumerate(texts)).repartition(5))
    ):
        doc_id = row["doc_id"]
        assert (
            bool(row["removed_spans"])
            == (doc_id >= 60 and doc_id != 120)
            == (passages[doc_id] not in row["text"])
        )
        start = texts[doc_id].index(passages[doc_id])
        for span in row["removed_spans"]:
            assert (
                start
                <= span["start"]
                < span["stop"]
                <= start + len(passages[doc_id]) + 1
            )


def test_removes_short_full_duplicates_but_keeps_short_partial_duplicates(spark):
    short_text = generate_text(30, "short")[: MIN_PASSAGE_CHARS - 1]
    originals = ["a", "Straße 漢字", short_text]
    extended_text = f"{short_text} {generate_text(30, 'more')}"
    assert split_into_chunks(extended_text)[0] == split_into_chunks(short_text)[0]
    result = remove_duplicate_chunks(
        documents(spark, enumerate([*originals, *originals, extended_text]))
    )
    expected = [
        *((text, 0) for text in originals),
        *(("", len(text)) for text in originals),
        (extended_text, 0),
    ]
    assert collect_sorted_tuples(result, "doc_id", "text", "removed_chars") == [
        (n, *row) for n, row in enumerate(expected)
    ]


def test_treats_identical_rows_as_one_document_and_handles_edge_cases(spark):
    text = generate_text(100, "text")
    other_text = generate_text(100, "other")
    rows = [
        (None, text),
        *[(1, text)] * 4,
        (2, text),
        (2, other_text),
        (3, None),
        (4, ""),
        (5, "short"),
        (6, "short"),
    ]
    result = remove_duplicate_chunks(
        with_conflicting_columns(documents(spark, rows), "removed_spans")
    )
    expected = [
        (doc_id, "" if (doc_id, body) in [(2, text), (6, "short")] else body, "mine")
        for doc_id, body in rows
    ]
    assert Counter(collect_sorted_tuples(result, "doc_id", "text", "start")) == Counter(
        expected
    )
    assert remove_duplicate_chunks(documents(spark, [])).isEmpty()
