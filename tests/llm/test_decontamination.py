"""Tests for benchmark contamination detection, checked against a brute-force n-gram search."""

import random

import pytest

from tailback.llm import queries, queries_sql
from tailback.llm.decontamination import drop_contaminated, find_contamination
from tests.building import make_df
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.llm.building import documents, generate_text, with_conflicting_columns, words


def benchmark(spark, rows):
    return make_df(
        spark,
        [{"item_id": item_id, "text": text} for item_id, text in rows],
        "item_id bigint, text string",
    )


def test_query_matches_reference_sql(spark, corpus_dir, corpus_duck):
    expected = fetch_sql_rows(corpus_duck, queries_sql.CONTAMINATION_COUNTS)
    assert any(row["contaminated"] for row in expected)
    assert_same_rows(
        collect_dicts(
            queries.benchmark_contamination(spark, corpus_dir).drop("hit_spans")
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("window", "automaton_bytes"), [(13, 2**20), (8, 2**20), (13, 700)]
)
def test_overlapping_hits_on_two_word_vocabulary_match_brute_force(
    spark, window, automaton_bytes
):
    rng = random.Random(window)
    items = [rng.choices("ab", k=length) for length in range(5, 30)]
    texts = [rng.choices("ab", k=rng.randint(0, 120)) for _ in range(150)]
    expected = []
    for doc_id, text in enumerate(texts):
        hit_positions, matched_item_ids = set(), set()
        for item_id, item in enumerate(items):
            size = min(window, len(item))
            windows = [
                item[start : start + size] for start in range(len(item) - size + 1)
            ]
            for start in (
                start
                for start in range(len(text))
                if text[start : start + size] in windows
            ):
                hit_positions.update(range(start, start + size))
                matched_item_ids.add(str(item_id))
        expected.append(
            (doc_id, len(text), len(hit_positions), sorted(matched_item_ids))
        )
    result_df = find_contamination(
        documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, enumerate(map(" ".join, items))),
        window_words=window,
        max_automaton_bytes=automaton_bytes,
    )
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_question_and_answer_spans_index_into_original_text(spark):
    item = {"item_id": "q1", "question": "Où est la gare?", "answer": "Rue 9"}
    benchmark_df = make_df(
        spark, [item], "item_id string, question string, answer string"
    )
    text = "😀 -- Où  EST,\nla_gare!! OÙ est la gare, rue 99 or (RUE-9)."
    (row,) = collect_dicts(
        find_contamination(
            documents(spark, [(1, text)]), benchmark_df, ["question", "answer"]
        )
    )
    assert [text[span["start"] : span["stop"]] for span in row["hit_spans"]] == [
        "Où  EST,\nla_gare",
        "RUE-9",
    ]


def test_five_percent_threshold_is_inclusive_and_applied_per_row(spark):
    passage = generate_text(13, "item")
    benchmark_df = benchmark(
        spark,
        [
            (None, passage),
            (1, None),
            (2, "?!"),
            (3, generate_text(20, "other")),
            (3, generate_text(20, "other")),
        ],
    )
    rows = [
        (1, f"{passage} {generate_text(247, 1)}"),
        (2, f"{passage} {generate_text(248, 2)}"),
        (3, " ".join(words(12, "item"))),
        (3, passage),
        (None, passage),
        *[(None, None)] * 2,
        (4, f"{generate_text(300_000, 4)} {generate_text(20, 'other')}"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "contaminated")
    assert collect_sorted_tuples(
        find_contamination(docs_df, benchmark_df),
        "doc_id",
        "n_hit",
        "item_ids",
        "contaminated",
    ) == [
        *[(None, 0, [], False)] * 2,
        (None, 13, [], True),
        (1, 13, [], True),
        (2, 13, [], False),
        (3, 0, [], False),
        (3, 13, [], True),
        (4, 20, ["3"], False),
    ]
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id") == [
        (None,),
        (None,),
        (2,),
        (3,),
        (4,),
    ]


def test_handles_empty_documents_and_empty_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_tuples(result_df, "n_words", "n_hit", "contaminated") == [
        (2, 0, False)
    ]
