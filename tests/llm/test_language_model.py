"""Tests for language-model scores, checked against SQL and a reference context-tree weighting (CTW) implementation."""

import math
from collections import defaultdict

import pytest

from tailback.llm import queries, queries_sql
from tailback.llm.language_model import score_documents
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.llm.building import documents, generate_text, with_conflicting_columns


def get_bit_contexts(text: str, depth: int) -> list[tuple[str, bytes, int]]:
    """Return (preceding bits in the same byte, preceding bytes nearest first, bit value) for each bit."""
    data = b"\xff" * depth + b" ".join(text.encode().lower().split()) + b"\xff"
    return [
        (
            f"{data[pos]:08b}"[:bit_index],
            data[pos - depth : pos][::-1],
            int(f"{data[pos]:08b}"[bit_index]),
        )
        for pos in range(depth, len(data))
        for bit_index in range(8)
    ]


def log_weighted(seen: list[tuple[bytes, int]]) -> float:
    """Return the CTW log probability of a sequence of (remaining context, bit) observations."""
    counts = [0, 0]
    log_kt = 0.0
    children = defaultdict(list)
    for context, bit in seen:
        log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        math.log(
            (math.exp(log_kt) + math.exp(sum(map(log_weighted, children.values())))) / 2
        )
        if children
        else log_kt
    )


def compute_reference_score(training_texts: list[str], text: str, depth: int) -> float:
    """Return the text's log10 probability, scoring each bit as P(training bits, bit) / P(training bits)."""
    trees = defaultdict(list)
    for prefix, context, bit in (
        entry
        for training_text in training_texts
        for entry in get_bit_contexts(training_text, depth)
    ):
        trees[prefix].append((context, bit))
    bit_log_probs = (
        log_weighted([*trees[prefix], (context, bit)]) - log_weighted(trees[prefix])
        for prefix, context, bit in get_bit_contexts(text, depth)
    )
    return sum(bit_log_probs) / math.log(10)


def test_unigram_columns_match_reference_sql_and_bits_per_byte_is_low(
    spark, corpus_dir, corpus_duck
):
    scored_rows = collect_dicts(queries.language_model_scores(spark, corpus_dir))
    unigram_rows = [dict(list(row.items())[:6]) for row in scored_rows]
    assert_same_rows(
        unigram_rows, fetch_sql_rows(corpus_duck, queries_sql.UNIGRAM_SCORES)
    )
    held_out_bpb = sorted(
        row["bits_per_byte"]
        for row in scored_rows
        if row["held_out"] and row["doc_id"] >= 0
    )
    assert (
        all(row["score"] < 0 for row in scored_rows)
        and held_out_bpb[len(held_out_bpb) // 2] < 2.6
    )


@pytest.mark.parametrize(
    ("depth", "broadcast_bytes"),
    [(4, 300), (1, 0)],
    ids=["partly joined", "all joined"],
)
def test_scores_match_reference_ctw(spark, depth, broadcast_bytes):
    training_rows = [
        (1, "the cat sat on the mat"),
        *[(2, "the rat, the hat")] * 2,
        (2, "at é"),
        (3, None),
    ]
    rows = [
        *training_rows,
        (10, " The bat\n\tsat"),
        (11, "Zq 漢"),
        (12, ""),
        (None, "that"),
    ]
    scored_df = score_documents(
        with_conflicting_columns(documents(spark, rows)),
        "doc_id >= 10",
        depth,
        broadcast_bytes,
    )
    training_texts = [text or "" for _, text in training_rows]
    assert_same_rows(
        collect_dicts(scored_df.select("doc_id", "n_tokens", "train_tokens", "score")),
        [
            {
                "doc_id": doc_id,
                "n_tokens": len((text or "").split()) + 1,
                "train_tokens": 21,
                "score": compute_reference_score(training_texts, text or "", depth),
            }
            for doc_id, text in set(rows)
        ],
    )


def test_long_text_scores_eight_bits_per_byte_without_training_data(spark):
    text = generate_text(400_000, "long")
    scored_df = score_documents(documents(spark, [(1, text)]), "true", depth=0)
    ((*counts, score),) = collect_sorted_tuples(
        scored_df, "n_tokens", "n_known", "train_tokens", "score"
    )
    assert counts == [400_001, 0, 0] and score == pytest.approx(
        -(len(text) + 1) * math.log10(256)
    )


def test_empty_input_returns_empty_output(spark):
    assert score_documents(documents(spark, []), depth=1).isEmpty()
