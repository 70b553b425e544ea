"""Tests for line deduplication, using hand-computed cases and an in-memory reference implementation."""

import itertools
import random
from collections import Counter

import pytest

from tailback.llm import joins, queries
from tailback.llm.line_dedup import patience_matches, remove_duplicate_lines
from tests.building import read_rows
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.building import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def text(seeds) -> str:
    """Generate a text with one deterministic line per seed."""
    return "\n".join(generate_text(8, seed) for seed in seeds)


def reference_line_dedup(texts: dict[int, str]) -> dict[int, str]:
    """Return the lines each document retains after being aligned with every earlier document."""
    lines_by_doc = {
        doc_id: [line.strip() for line in body.split("\n") if line.strip()]
        for doc_id, body in texts.items()
    }
    counts = Counter(itertools.chain(*lines_by_doc.values()))
    seen = set()
    result = {}
    for doc_id, lines in sorted(lines_by_doc.items()):
        duplicate_indices = {
            i for i, line in enumerate(lines) if line in seen and counts[line] > 100
        }
        for earlier_id in result:
            duplicate_indices |= {
                i for _, i in patience_matches(lines_by_doc[earlier_id], lines)
            }
        runs = itertools.groupby(range(len(lines)), duplicate_indices.__contains__)
        blocks = [(is_duplicate, [lines[i] for i in run]) for is_duplicate, run in runs]
        result[doc_id] = [
            line
            for is_duplicate, block in blocks
            if not is_duplicate or len("".join(block)) < 20
            for line in block
        ]
        seen.update(lines)
    return result


def test_query_matches_reference_and_reports_removed_spans(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"] or "" for row in read_rows(corpus_dir, "documents")
    }
    expected = reference_line_dedup(texts)
    actual = collect_dicts(queries.line_dedup(spark, corpus_dir))
    assert len(actual) == len(texts) and any(row["removed_chars"] for row in actual)
    for row in actual:
        original, deduplicated = texts[row["doc_id"]], row["text"] or ""
        assert [
            line.strip() for line in deduplicated.split("\n") if line.strip()
        ] == expected[row["doc_id"]]
        removed_offsets = {
            i
            for span in row["removed_spans"]
            for i in range(span["start"], span["stop"])
        }
        assert (
            "".join(char for i, char in enumerate(original) if i not in removed_offsets)
            == deduplicated
        )
        assert row["removed_chars"] == len(removed_offsets)


@pytest.mark.parametrize(
    ("earlier", "later", "expected"),
    [
        ("abc", "abc", [(0, 0), (1, 1), (2, 2)]),
        ("abcde", "deabc", [(0, 2), (1, 3), (2, 4)]),
        ("x}a}b}y", "z}a}b}w", [(n, n) for n in range(1, 6)]),
        ("x}}y", "z}}w", []),
        ("", "ab", []),
    ],
)
def test_patience_diff(earlier, later, expected):
    assert patience_matches(earlier, later) == expected


def test_patience_diff_finds_longest_common_subsequence_of_unique_lines():
    rng = random.Random(1)
    for _ in range(200):
        earlier, later = rng.sample(range(15), 10), rng.sample(range(15), 10)
        lcs_len = Counter()
        for a, b in itertools.product(range(10), repeat=2):
            lcs_len[a, b] = max(
                lcs_len[a - 1, b],
                lcs_len[a, b - 1],
                lcs_len[a - 1, b - 1] + (earlier[a] == later[b]),
            )
        matches = patience_matches(earlier, later)
        assert len(matches) == lcs_len[9, 9] and all(
            earlier[a] == later[b] for a, b in matches
        )
        assert all(b < next_b for (_, b), (_, next_b) in itertools.pairwise(matches))


def test_removes_aligned_blocks_from_later_document_and_preserves_edge_case_rows(spark):
    cases = [
        (1, f"{text('abcde')}\nOK.", None),
        (2, text("xbcy"), text("xy")),
        (2, text("xbcy"), text("xy")),
        (2, text("uvwa"), text("uvw")),
        (3, text("deabc"), text("de")),
        (4, f"  {text('a')}\r\n\n{text('b')} \n{text('z')}", text("z")),
        (5, f"{text('pp')}\nOK.", None),
        (6, text("abcde"), ""),
        (None, text("abcde"), None),
        (7, None, None),
        (8, " \n", None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "removed_chars"
    )
    result_df = remove_duplicate_lines(docs_df)
    expected = [
        (doc_id, before if after is None else after) for doc_id, before, after in cases
    ]
    assert Counter(collect_sorted_tuples(result_df, "doc_id", "text")) == Counter(
        expected
    )
    assert set(collect_sorted_tuples(result_df, *CONFLICTING_COLUMNS)) == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }


def test_falls_back_to_other_earlier_documents_when_first_occurrence_does_not_align(
    spark,
):
    swapped_cases = [(1, "ab", "ab"), (2, "cbd", "cd"), (3, "eaf", "ef"), (4, "ba", "")]
    repeated_line_cases = [(5, "ghhi", "ghhi"), (6, "jhk", "jhk"), (7, "lhm", "lm")]
    duplicate_id_cases = [
        (8, "no", "no"),
        (8, "on", "on"),
        (9, "pnoq", "pq"),
        (9, "rons", "rs"),
    ]
    later_page_cases = [(10, "tuuvwux", "tuuvwux"), (11, "yuz", "yz")]
    cases = swapped_cases + repeated_line_cases + duplicate_id_cases + later_page_cases
    docs_df = documents(spark, [(doc_id, text(before)) for doc_id, before, _ in cases])
    actual = collect_sorted_tuples(
        remove_duplicate_lines(docs_df, page_lines=4), "doc_id", "text"
    )
    assert Counter(actual) == Counter(
        (doc_id, text(after)) for doc_id, _, after in cases
    )


def test_random_documents_match_reference(spark):
    rng = random.Random(3)
    seeds = [*range(80), *["footer"] * 10]
    texts = {
        doc_id: text(rng.choices(seeds, k=rng.randint(1, 15))) for doc_id in range(150)
    }
    actual = collect_sorted_tuples(
        remove_duplicate_lines(documents(spark, texts.items())), "doc_id", "text"
    )
    assert {
        doc_id: body.splitlines() for doc_id, body in actual
    } == reference_line_dedup(texts)


def test_deduplicates_frequent_lines_and_multi_page_documents(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 50)
    long_doc_seeds = range(1_000, 2_300)
    rows = [(n, text([f"own {n}", "footer"])) for n in range(150)] + [
        (n, text("abc")) for n in range(200, 350)
    ]
    rows += [
        (400, text(long_doc_seeds)),
        (401, text(["new", *long_doc_seeds[300:], "end"])),
    ]
    expected = [rows[0], *((n, text([f"own {n}"])) for n in range(1, 150)), rows[150]]
    expected += [
        *((n, "") for n in range(201, 350)),
        rows[-2],
        (401, text(["new", "end"])),
    ]
    assert (
        collect_sorted_tuples(
            remove_duplicate_lines(documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )


def test_empty_input_returns_empty_output(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()
