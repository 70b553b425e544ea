"""Tests for nearest-neighbour search, checked against brute force."""

import itertools

import numpy as np
import pytest

from tailback.llm import neighbours, queries
from tailback.llm.curves import hilbert_keys
from tailback.llm.neighbours import (
    CurveSearchParams,
    measure_recall,
    nearest_neighbours,
)
from tests.building import make_df, read_rows
from tests.comparing import collect_sorted_tuples
from tests.llm.building import with_conflicting_columns


def table(spark, rows):
    rows = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    return make_df(spark, rows, "vec_id bigint, embedding array<double>")


def validate_and_compute_recall(results: list[tuple], vectors: np.ndarray) -> float:
    """Validate ranks and scores, then return recall@5. Ids are row indices, and every 50th vector is a query."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_ids = range(0, len(unit_vectors), 50)
    assert [row[:2] for row in results] == list(
        itertools.product(query_ids, range(1, 6))
    )
    assert [row[3] for row in results] == pytest.approx(
        [unit_vectors[row[0]] @ unit_vectors[row[2]] for row in results], abs=1e-14
    )
    assert results == sorted(results, key=lambda row: (row[0], -row[3], row[2]))
    ground_truth = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-unit_vectors @ unit_vectors[query_id])[1:6]
    }
    return len(ground_truth & {(row[0], row[2]) for row in results}) / len(ground_truth)


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells.T, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_meets_recall_target_with_default_and_small_pages(spark, samples):
    sf_dir = samples / "sf0.1"
    vectors = np.array([row["embedding"] for row in read_rows(sf_dir, "embeddings")])
    assert (
        validate_and_compute_recall(
            collect_sorted_tuples(queries.embedding_neighbours(spark, sf_dir), "*"),
            vectors,
        )
        >= 0.9
    )
    vectors_df = queries.read_table(spark, sf_dir, "embeddings")
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        5,
        CurveSearchParams(page_rows=64),
    )
    assert (
        validate_and_compute_recall(collect_sorted_tuples(neighbours_df, "*"), vectors)
        >= 0.9
    )


def test_low_rank_vectors_meet_recall_target_with_narrow_search_window(
    spark, monkeypatch
):
    radii = []
    fit_radius = neighbours._reach_for_recall
    monkeypatch.setattr(
        neighbours,
        "_reach_for_recall",
        lambda *args: radii.append(fit_radius(*args)) or radii[0],
    )
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(10_000, 5)) @ rng.normal(
        size=(5, 32)
    ) + 0.01 * rng.normal(size=(10_000, 32))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    neighbours_df = nearest_neighbours(
        vectors_df,
        queries_df,
        5,
        CurveSearchParams(page_rows=64, party_queries=16, sample_queries=60),
    ).cache()
    recall = validate_and_compute_recall(
        collect_sorted_tuples(neighbours_df, "*"), vectors
    )
    assert recall >= 0.9 and radii[0] < 100
    assert measure_recall(neighbours_df, vectors_df, queries_df, 5) == pytest.approx(
        recall
    )
    neighbours_df.unpersist()


def test_breaks_ties_among_duplicate_vectors_by_smallest_id(spark):
    rng = np.random.default_rng(3)
    vectors_df = table(
        spark,
        (
            (n, [0.3, -1.0, 2.0] if n % 2 == 0 else rng.normal(size=3).tolist())
            for n in range(1_000)
        ),
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 50 = 0"),
        3,
        CurveSearchParams(page_rows=32, party_queries=4),
    )
    assert collect_sorted_tuples(neighbours_df, "query_id", "rank", "vec_id") == [
        (query_id, rank, 2 * rank - 2 * (query_id > 0))
        for query_id in range(0, 1_000, 50)
        for rank in (1, 2, 3)
    ]


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1e300, 0.0]),
        (1, [0.0, 1e-300]),
        (1, [0.0, 1e-300]),
        (2, [-3.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(
            spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
        ),
        "curve",
    )
    assert collect_sorted_tuples(
        nearest_neighbours(vectors_df, vectors_df, 5), "*"
    ) == [
        (0, 1, 1, 0),
        (0, 2, 2, -1),
        (1, 1, 0, 0),
        (1, 2, 2, 0),
        (2, 1, 1, 0),
        (2, 2, 0, -1),
    ]


def test_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = table(spark, [])
    single_row_df = table(spark, [(0, [1.0, 2.0])])
    for vectors_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
    ):
        assert (
            collect_sorted_tuples(
                nearest_neighbours(vectors_df, queries_df, 5),
                "query_id",
                "rank",
                "vec_id",
                "score",
            )
            == []
        )
