"""Tests for near-duplicate grouping, checked against a brute-force pairwise comparison."""

import itertools
import random

import pyarrow as pa
import pytest

from tailback.llm import joins, near_dedup, queries, queries_sql
from tailback.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from tailback.llm.shingles import SimilarityParams, shingle_sets
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.llm.building import documents, generate_text, with_conflicting_columns, words


def brute_force_near_dedup(
    rows: list[tuple[int, str]], threshold_pct: int
) -> list[tuple[int, int, int]]:
    words_by_doc = {doc_id: text.split() for doc_id, text in rows}
    shingles = {
        doc_id: {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))}
        for doc_id, w in words_by_doc.items()
    }
    component = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if component[a] != component[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_pct * len(shingles[a] | shingles[b]):
            low, high = sorted((component[a], component[b]))
            component = {
                doc_id: low if label == high else label
                for doc_id, label in component.items()
            }
    return sorted(
        (doc_id, len(shingles[doc_id]), component[doc_id]) for doc_id in shingles
    )


def apply_random_edits(
    base_words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    edit_indices = set(rng.sample(range(len(base_words)), num_edits))
    return [
        f"w{rng.random()}" if i in edit_indices else word
        for i, word in enumerate(base_words)
    ]


def test_query_matches_reference_sql(spark, corpus_dir, corpus_duck):
    expected = fetch_sql_rows(corpus_duck, queries_sql.NEAR_DUPLICATES)
    assert not all(row["kept"] for row in expected)
    assert_same_rows(
        collect_dicts(queries.near_duplicates(spark, corpus_dir)), expected
    )


@pytest.mark.parametrize(
    "block_documents", [512, 16], ids=["whole groups", "split groups"]
)
def test_groups_near_threshold_match_brute_force(spark, block_documents, monkeypatch):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 200)
    rng = random.Random(7)
    variants = [words(150, "family")]
    for _ in range(160):
        variants.append(
            apply_random_edits(
                rng.choice([variants[0], rng.choice(variants)]), rng.randint(0, 4), rng
            )
        )
    texts = [
        *variants,
        *(words(400, "chain")[shift : shift + 100] for shift in range(0, 300, 6)),
        *(words(60, "template") + words(rng.randint(1, 30), n) for n in range(80)),
        *(words(30, "short")[:length] for length in range(1, 30, 2)),
        *(words(30_000, "long")[:length] for length in (30_000, 26_000, 21_000)),
    ]
    rows = list(
        zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts), strict=True)
    )
    groups_df = near_duplicate_groups(
        documents(spark, rows), SimilarityParams(85), block_documents
    )
    assert collect_sorted_tuples(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_near_dedup(rows, 85)


def test_large_group_of_near_duplicates_skips_cross_block_comparisons(
    spark, monkeypatch
):
    captured_dfs = []
    original_links = near_dedup._links
    monkeypatch.setattr(
        near_dedup,
        "_links",
        lambda df, *args: captured_dfs.append(df) or original_links(df, *args),
    )
    rng = random.Random(3)
    base_words = words(300, "base")
    rows = [(n, " ".join(apply_random_edits(base_words, 1, rng))) for n in range(1_500)]
    groups_df = near_duplicate_groups(
        documents(spark, rows), SimilarityParams(85), block_documents=50
    )
    assert set(collect_sorted_tuples(groups_df, "component_id")) == {(0,)}
    within_block_df, cross_block_df = captured_dfs
    assert (
        max(
            collect_sorted_tuples(
                within_block_df.groupBy("leader", "tile").count(), "count"
            )
        )
        < (100,)
        and cross_block_df.isEmpty()
    )


def test_threshold_is_inclusive_and_edge_case_rows_are_not_grouped(spark):
    base_words = words(104, "base")
    rows = [
        (1, " ".join(base_words)),
        (1, " ".join(base_words)),
        (2, " ".join(base_words[:84]).upper()),
        (3, "\n".join(base_words[21:])),
        (None, " ".join(base_words)),
        (4, None),
        (5, " "),
        (6, " "),
        (7, "É two"),
        (8, "é two"),
        (9, "é\tTWO "),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept")
    assert collect_sorted_tuples(
        near_duplicate_groups(docs_df), "doc_id", "n_shingles", "component_id", "kept"
    ) == [
        (None, 100, None, True),
        *[(1, 100, 1, True)] * 2,
        (2, 80, 1, False),
        (3, 79, 3, True),
        *((n, int(n > 6), n, True) for n in range(4, 9)),
        (9, 1, 8, False),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 1, 3, 4, 5, 6, 7, 8)
    ]


def test_shingles_are_order_sensitive_and_independent_of_batching():
    texts = ["a b", "b a", "a b a b a b a b", "", generate_text(9, "any")]
    batched = shingle_sets(pa.array(texts), 5)
    assert [len(hashes) for hashes in batched] == [1, 1, 2, 0, 5] and batched[
        0
    ] != batched[1]
    assert [list(hashes) for hashes in batched] == [
        list(shingle_sets(pa.array([text]), 5)[0]) for text in texts
    ]


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="too small"):
        SimilarityParams(percent=50, sketch_size=8).least_shared()


def test_empty_input_returns_empty_output(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
