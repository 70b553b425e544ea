"""Tests for the quality classifier, evaluated by accuracy on held-out rows."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa

from tailback.llm import queries
from tailback.llm.additive_model import BoostingParams, fit_additive_model
from tailback.llm.quality import FEATURES, fit_quality_classifier, extract_text_features
from tests.building import make_df, read_rows
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels(spark, larger_dir):
    labels = {row["doc_id"]: row["quality"] for row in read_rows(larger_dir, "labels")}
    scored_rows = collect_dicts(queries.quality_scores(spark, larger_dir))
    assert len(scored_rows) == len(read_rows(larger_dir, "documents"))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    for label in (0, 1):
        predictions = [
            row["predicted"]
            for row in scored_rows
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        assert np.mean(np.equal(predictions, label)) >= 0.9


def test_held_out_labels_do_not_leak_into_training(spark, larger_dir, tmp_path):
    labels_df = queries.read_table(spark, larger_dir, "labels")
    flipped_df = labels_df.selectExpr(
        "doc_id", f"IF({queries.QUALITY_HELD_OUT}, 1 - quality, quality) AS quality"
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = queries.read_documents(spark, larger_dir)
    baseline_model, flipped_model = (
        queries.quality_classifier(docs_df, sf_dir).model
        for sf_dir in (larger_dir, tmp_path)
    )
    assert all(
        np.array_equal(a.table, b.table)
        for a, b in zip(baseline_model.terms, flipped_model.terms, strict=True)
    )


def test_pairwise_term_learns_interaction_that_main_effects_miss():
    features = np.random.default_rng(1).uniform(-1, 1, (6_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[4_000:]) > 0.5) == labels[4_000:])

    pairwise_model = fit_additive_model(
        features[:4_000], labels[:4_000], BoostingParams(pairs=1)
    )
    assert (
        pairwise_model.terms[-1].features == (1, 3)
        and compute_accuracy(pairwise_model) > 0.95
    )
    assert (
        compute_accuracy(replace(pairwise_model, terms=pairwise_model.terms[:-1])) < 0.6
    )


def test_features_are_finite_and_long_text_is_not_truncated():
    long_text = generate_text(100_000, "long")
    features = extract_text_features(
        pa.array([long_text, f"{long_text} ###", *filter(None, EDGE_CASE_TEXTS)])
    )
    assert np.isfinite(features).all()
    assert (
        features[0, FEATURES.index("symbol_share")]
        == 0
        < features[1, FEATURES.index("symbol_share")]
    )


def test_edge_case_rows_are_scored_by_text_only(spark):
    # Synthetic data: texts with even ids are low quality.
    texts = [
        (
            n,
            (
                generate_text(60, n)
                if n % 2
                else generate_text(60, n).replace(" ", "$$$ ").upper()
            ),
        )
        for n in range(60)
    ]
    labels = [{"doc_id": n, "quality": n % 2} for n in range(40)] * 2 + [
        {"doc_id": 41},
        {"quality": 0},
    ]
    edge_cases = [(None, texts[1][1]), texts[1], (100, None), (101, ""), (102, " ")]
    docs_df = with_conflicting_columns(
        documents(spark, texts + edge_cases), "quality", "features"
    )
    classifier = fit_quality_classifier(
        docs_df, make_df(spark, labels, LABELS_SCHEMA), max_training_rows=30
    )

    scores = collect_sorted_tuples(
        docs_df.select("text", classifier.score().alias("found")),
        "trim(coalesce(text, ''))",
        "found",
    )
    assert len(set(scores)) == len(texts) + 1
    accepted_df = classifier.accepted(docs_df.filter("length(text) > 1"), 0.3)
    assert accepted_df.columns == docs_df.columns
    assert collect_sorted_tuples(accepted_df, "doc_id") == [
        (None,),
        (1,),
        *((n,) for n in range(1, 60, 2)),
    ]


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = documents(spark, [])
    classifier = fit_quality_classifier(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert classifier.accepted(empty_df, 0.3).isEmpty()
    assert collect_sorted_tuples(
        documents(spark, [(1, "some text")]).select(classifier.score()), "*"
    ) == [(0.5,)]
