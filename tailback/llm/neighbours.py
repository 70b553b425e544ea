"""Approximate nearest neighbour search by cosine similarity, using windows along several shifted Hilbert curves.

A space-filling curve mostly preserves locality, and neighbours separated on one curve tend to stay close on
another. Each curve is sorted across balanced range partitions and split into pages. A query probes the pages
around its position on each curve, and the candidates are merged and ranked by exact cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr, lit, xxhash64

from tailback.functions.sql import aliased_columns
from tailback.llm.curves import Curve
from tailback.llm.sampling import sample_by_hash
from tailback.operators.ordered import OrderedGroups
from tailback.workspace import checkpoint_dataframe

_FOUND = "query_id bigint, vec_id bigint, score double"
_QUERIES_PER_PRODUCT = 256
_ROUNDING_SLACK = 1e-12


@dataclass(frozen=True)
class CurveSearchParams:
    """Index size and target recall for the search.

    The curves are fitted on at most ``sample_rows`` vectors, and then all vectors are indexed. The search window
    is sized to reach the target ``recall`` on a sample of at most ``sample_queries`` queries.
    One task compares ``page_rows`` vectors with a batch of at most ``party_queries`` queries.
    """

    curves: int = 8
    recall: float = 0.96
    page_rows: int = 2_048
    party_queries: int = 4_096
    sample_rows: int = 5_000
    sample_queries: int = 256
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    params: CurveSearchParams = CurveSearchParams(),
) -> DataFrame:
    """Return the approximate ``k`` nearest vectors for each query, or all vectors if there are fewer.

    Both inputs have ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``, the cosine similarity in double precision. Ties go to the smaller id, and a query never matches its
    own id. Rows are ignored if their id is null, or if their vector is null, empty or zero or contains a null or
    non-finite value. For duplicate ids, the smallest vector is used. Vectors are zero-padded to the longest length.
    """
    vectors = checkpoint_dataframe(_get_valid_vectors(vectors))
    queries = checkpoint_dataframe(_get_valid_vectors(queries))
    dimensions = _infer_dimensions(vectors, queries)
    sample = _sample_vectors(vectors, params.sample_rows)
    if not len(sample):
        return _select_top_k(vectors.sparkSession.createDataFrame([], _FOUND), k)
    rng = np.random.default_rng(params.seed)
    unit_vectors = _normalize_vectors(sample, dimensions)
    positions = _places(
        vectors,
        queries,
        [Curve.draw(unit_vectors, rng) for _ in range(params.curves)],
        dimensions,
    )
    indexed = positions.filter("NOT is_query").select("curve", "vec_id", "position")
    starts = positions.filter("is_query").selectExpr(
        "curve", "vec_id AS query_id", "position AS start", "turn"
    )

    ground_truth = _exact_neighbours(
        vectors, _sample_vectors(queries, params.sample_queries), k, dimensions
    )
    radius = max(_reach_for_recall(ground_truth, indexed, starts, params.recall), k + 1)

    # Batch consecutive queries on a curve (the ``party`` column) to spread a hot page across tasks.
    pages_expr = f"sequence(greatest(start - {radius}, 0) div {params.page_rows}, (start + {radius}) div {params.page_rows})"
    probes = starts.select(
        "curve",
        *aliased_columns(
            vec_id="query_id",
            party=f"turn div {params.party_queries}",
            pages=pages_expr,
        ),
    )
    page_batches = probes.selectExpr(
        "curve", "party", "explode(pages) AS page"
    ).groupBy("curve", "page")
    page_batches = page_batches.agg(
        *aliased_columns(first_party="min(party)", last_party="max(party)")
    )
    index_side = indexed.withColumn(
        "page", expr(f"position div {params.page_rows}")
    ).join(page_batches, ["curve", "page"])
    index_side = index_side.join(vectors, "vec_id").withColumn(
        "party", expr("explode(sequence(first_party, last_party))")
    )
    query_side = probes.join(queries, "vec_id").withColumn("page", explode("pages"))

    def search_tile(query_batch: pa.Table, page: pa.Table) -> pa.Table:
        return _search_page(query_batch, page, k, dimensions)

    tile_keys = ("curve", "page", "party")
    query_side, index_side = (
        _realias_columns(side, *tile_keys, "vec_id", "embedding").groupBy(*tile_keys)
        for side in (query_side, index_side)
    )
    return _select_top_k(
        query_side.cogroup(index_side).applyInArrow(search_tile, _FOUND), k
    )


def measure_recall(
    results: DataFrame,
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    max_queries: int = 1_000,
) -> float:
    """Return the recall of ``results`` against a brute-force search for at most ``max_queries`` queries."""
    vectors = _get_valid_vectors(vectors)
    queries = _get_valid_vectors(queries)
    # Use a different sample from the one the search window was tuned on.
    ground_truth = _exact_neighbours(
        vectors,
        _sample_vectors(queries, max_queries, draw=1),
        k,
        _infer_dimensions(vectors, queries),
    )
    with_hits = ground_truth.join(
        results.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return with_hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1)").first()[0]


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid = vectors.select(*aliased_columns(vec_id="bigint(vec_id)"), "embedding")
    valid = valid.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid.groupBy("vec_id").agg(*aliased_columns(embedding="min(embedding)"))


def _infer_dimensions(vectors: DataFrame, queries: DataFrame) -> int:
    return (
        vectors.unionByName(queries).selectExpr("max(size(embedding))").first()[0] or 1
    )


def _sample_vectors(vectors: DataFrame, rows: int, draw: int = 0) -> pa.Table:
    sampled_ids = sample_by_hash(
        vectors.select("vec_id"), rows, xxhash64("vec_id", lit(draw))
    )
    return vectors.join(broadcast(sampled_ids), "vec_id").toArrow().sort_by("vec_id")


def _realias_columns(rows: DataFrame, *names: str) -> DataFrame:
    """Re-alias columns to avoid ambiguous references between DataFrames with the same lineage."""
    return rows.select(*(col(name).alias(name) for name in names))


def _places(
    vectors: DataFrame, queries: DataFrame, curves: list[Curve], dimensions: int
) -> DataFrame:
    """Sort vectors and queries together along each curve and return their positions.

    ``position`` counts the preceding vectors and ``turn`` the preceding queries. A query sorts before vectors with
    the same key, so its window covers the smallest ids when there are many duplicates.
    """

    def compute_curve_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = _normalize_vectors(pa.table(batch), dimensions)
            for curve_id, curve in enumerate(curves):
                key_columns = {
                    "curve": np.full(len(unit_vectors), curve_id, np.int32),
                    "key": curve.keys(unit_vectors),
                }
                yield pa.record_batch(
                    {"vec_id": batch["vec_id"], "is_query": batch["is_query"]}
                    | key_columns
                )

    rows = vectors.withColumn("is_query", lit(False)).unionByName(
        queries.withColumn("is_query", lit(True))
    )
    keyed = rows.mapInArrow(
        compute_curve_keys, "vec_id bigint, is_query boolean, curve int, key bigint"
    )
    ranked = OrderedGroups(["curve"], crowded=True).with_preceding(
        keyed,
        ["key", "NOT is_query", "vec_id"],
        position=("sum", "int(NOT is_query)"),
        turn=("sum", "int(is_query)"),
    )
    return checkpoint_dataframe(ranked.drop("key").fillna(0, ["position", "turn"]))


def _exact_neighbours(
    vectors: DataFrame, queries: pa.Table, k: int, dimensions: int
) -> DataFrame:
    """Find the exact neighbours of a bounded sample of queries in a single scan of all vectors."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _search_page(
                queries, pa.table(batch), k, dimensions
            ).to_batches()

    return _select_top_k(vectors.mapInArrow(search_batches, _FOUND), k)


def _reach_for_recall(
    truth: DataFrame, indexed: DataFrame, starts: DataFrame, recall: float
) -> int:
    """Return the window radius needed for the target ``recall``, using each true neighbour's closest curve."""
    true_pairs = starts.join(broadcast(truth), "query_id")
    gaps = indexed.join(broadcast(true_pairs), ["curve", "vec_id"]).groupBy(
        "query_id", "vec_id"
    )
    gaps = (
        gaps.agg(*aliased_columns(gap="min(abs(position - start))"))
        .toArrow()["gap"]
        .to_numpy()
    )
    return int(np.quantile(gaps, recall, method="higher")) if len(gaps) else 0


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    ranked = candidates.select(
        "*",
        *aliased_columns(
            rank="dense_rank() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
        ),
    )
    return (
        ranked.filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )


def _search_page(
    queries: pa.Table, page: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's ``k`` nearest vectors within a page.

    A matrix product selects the candidates. Its rounding depends on a vector's position in the matrix, so scores
    are recomputed pair by pair: the same pair then scores the same in every task, and duplicates tie exactly.
    """
    query_ids = queries["vec_id"].to_numpy()
    page_ids = page["vec_id"].to_numpy()
    query_vectors = _normalize_vectors(queries, dimensions)
    page_vectors = _normalize_vectors(page, dimensions)
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for start in range(
        0, len(query_vectors) if len(page_vectors) else 0, _QUERIES_PER_PRODUCT
    ):
        chunk = slice(start, start + _QUERIES_PER_PRODUCT)
        cosines = np.where(
            query_ids[chunk, None] == page_ids,
            -np.inf,
            query_vectors[chunk] @ page_vectors.T,
        )
        kth = -min(k, len(page_vectors))
        candidate_masks = (
            cosines > np.partition(cosines, kth, axis=1)[:, [kth]] - _ROUNDING_SLACK
        )
        for query_id, query, mask in zip(
            query_ids[chunk], query_vectors[chunk], candidate_masks, strict=True
        ):
            ids = page_ids[mask]
            scores = (page_vectors[mask] * query).sum(axis=1)
            top_k = np.lexsort((ids, -scores))[:k]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        ["query_id", "vec_id", "score"],
    )


def _normalize_vectors(vectors: pa.Table, dimensions: int) -> np.ndarray:
    embeddings = vectors["embedding"].combine_chunks()
    rows = np.zeros((len(embeddings), dimensions))
    rows[np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    # Scaling by a power of two is exact, and avoids overflow or underflow when squaring extreme components.
    rows = np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
