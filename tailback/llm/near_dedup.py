"""Group near-duplicate documents with bottom-k MinHash sketches, verifying every match on full shingle sets.

1. Documents with identical shingle sets are deduplicated, with the smallest id as their representative.
2. Sketch values form an inverted index. A matching pair shares many values, so it also shares one of the rarest
   few of each sketch. Using only those (prefix filtering) keeps boilerplate from generating candidates.
3. Posting lists with the same smallest id, their *leader*, are merged into one group. No pairs are materialized.
4. Groups are partitioned into tiles of bounded size. A task filters a tile's pairs by the sketch of their union,
   verifies the rest exactly, and returns a spanning forest.
5. A multi-tile group is first connected through a hub document that is replicated to every tile. Only documents
   still outside its largest component are then compared with the other tiles.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from tailback.functions.sql import aliased_columns
from tailback.llm.joins import (
    broadcast_ids_if_small,
    skew_join_with_counts,
    filter_by_ids,
)
from tailback.llm.shingles import SimilarityParams, find_tile_links, shingle_sets
from tailback.llm.texts import (
    VERSION,
    to_list_array,
    split_batches,
    temp_column_name,
    select_texts,
)
from tailback.operators.components import connected_components
from tailback.workspace import checkpoint_dataframe

# Approximate block capacity in slots; a long document takes several slots. A tile holds one or two blocks.
BLOCK_DOCUMENTS = 512
_SHINGLES_PER_PLACE = 1_000

_SKETCHES = (
    "doc_id bigint, version int, n_shingles bigint, digest binary, sketch array<bigint>"
)
_TAKES_PART = "doc_id IS NOT NULL AND n_shingles > 0"


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityParams = SimilarityParams(),
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id``, ``version``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is kept. Words
    are split on ASCII whitespace, with A to Z lowercased. A text with fewer words than a shingle has one shingle.
    A null or blank text has none; like a row with a null id, it matches nothing and is kept. Duplicate rows get
    identical results. Rows with the same id but different texts are each compared, and their matches count for that id.
    """
    texts = select_texts(documents)
    sketches = checkpoint_dataframe(_compute_sketches(texts, similarity))
    distinct = sketches.filter(_TAKES_PART).groupBy("digest")
    distinct = checkpoint_dataframe(
        distinct.agg(
            *aliased_columns(
                doc_id="min(doc_id)",
                n="count(*)",
                n_shingles="min(n_shingles)",
                sketch="first(sketch)",
            )
        )
    )
    components = _find_components(
        texts,
        checkpoint_dataframe(_build_candidate_groups(distinct, similarity)),
        similarity,
        block_documents,
    )
    digest_labels = distinct.select("digest", "n", "doc_id").join(
        _assign_component_ids(components), "doc_id", "left"
    )
    digest_labels = checkpoint_dataframe(
        digest_labels.select(
            "digest",
            "n",
            *aliased_columns(component_id="coalesce(component_id, doc_id)"),
        )
    )

    rows = sketches.drop("sketch")
    ineligible = rows.filter(f"NOT ({_TAKES_PART})").withColumn(
        "component_id", col("doc_id")
    )
    labelled = (
        skew_join_with_counts(rows.filter(_TAKES_PART), digest_labels, "digest")
        .drop("n")
        .unionByName(ineligible)
    )
    return labelled.select(
        "doc_id",
        "version",
        "n_shingles",
        "component_id",
        *aliased_columns(kept="doc_id <=> component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return the rows that ``near_duplicate_groups`` keeps, with their columns unchanged.

    Rows with the same id and text are also deduplicated to a single row.
    """
    dedup_status = near_duplicate_groups(documents, similarity).groupBy(
        "doc_id", "version"
    )
    dedup_status = checkpoint_dataframe(
        dedup_status.agg(*aliased_columns(kept="any(kept)", copies="count(*)")).filter(
            "NOT kept OR copies > 1"
        )
    )
    unique_rows = filter_by_ids(documents, dedup_status, "left_anti")
    repeated_ids = dedup_status.filter("kept")
    if repeated_ids.isEmpty():
        return unique_rows
    version_col = temp_column_name()
    duplicate_rows = filter_by_ids(documents, repeated_ids, "left_semi").withColumn(
        version_col, expr(VERSION)
    )
    return unique_rows.union(
        duplicate_rows.dropDuplicates(["doc_id", version_col]).drop(version_col)
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityParams) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "n_shingles": [len(hashes) for hashes in sets],
                    "digest": [xxhash.xxh3_128_digest(hashes) for hashes in sets],
                    "sketch": to_list_array(
                        [hashes[: similarity.sketch_size] for hashes in sets]
                    ),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCHES)


def _compute_shingle_sets(texts: DataFrame, similarity: SimilarityParams) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(batch["text"], similarity.shingle_words)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "version": batch["version"],
                    "shingles": to_list_array(sets),
                }
            )

    deduplicated = texts.dropDuplicates(["doc_id", "version"])
    return deduplicated.mapInArrow(
        shingle_batches, "doc_id bigint, version int, shingles array<bigint>"
    )


def _filter_to_members(rows: DataFrame, members: DataFrame) -> DataFrame:
    return rows.join(
        broadcast_ids_if_small(members.select("doc_id")), "doc_id", "left_semi"
    )


def _build_candidate_groups(
    distinct: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return one row per document and ``leader`` of the posting lists in which it may have a match.

    Uses prefix filtering, with values ranked by posting list length. If two sketches share ``min_overlap`` values,
    the rarest precedes the last ``min_overlap - 1`` shared values of either sketch, so those can be skipped.
    """
    postings = distinct.selectExpr(
        "doc_id", "int(n_shingles)", "explode(sketch) AS value"
    )
    posting_stats = checkpoint_dataframe(
        postings.groupBy("value")
        .agg(*aliased_columns(n="count(*)", leader="min(doc_id)"))
        .filter("n > 1")
    )
    overlapping = skew_join_with_counts(postings, posting_stats, "value").groupBy(
        "doc_id", "n_shingles"
    )
    overlapping = overlapping.agg(
        *aliased_columns(
            lists="sort_array(collect_list(struct(n, value, leader)))",
            centrality="sum(ln(n))",
        )
    )
    min_overlap = f"least({similarity.least_shared()}, ({similarity.percent}L * n_shingles + 99) div 100)"
    leaders_expr = f"array_distinct(slice(lists.leader, 1, int(greatest(size(lists) - {min_overlap} + 1, 0))))"
    slots_expr = f"(n_shingles + {_SHINGLES_PER_PLACE - 1}L) div {_SHINGLES_PER_PLACE}"
    return overlapping.select(
        "doc_id",
        "centrality",
        *aliased_columns(places=slots_expr, leader=f"explode({leaders_expr})"),
    )


def _find_components(
    texts: DataFrame,
    members: DataFrame,
    similarity: SimilarityParams,
    block_documents: int,
) -> DataFrame:
    """Return the connected ``component`` of every ``doc_id`` that has a match."""
    groups = members.groupBy("leader").agg(
        *aliased_columns(
            n="count(*)",
            blocks=f"ceil(sum(places) / {block_documents})",
            hub="max_by(doc_id, centrality)",
        )
    )
    members = skew_join_with_counts(
        members, checkpoint_dataframe(groups.filter("n > 1")), "leader"
    )
    sets = checkpoint_dataframe(
        _compute_shingle_sets(_filter_to_members(texts, members), similarity)
    )

    tiles_expr = "IF(doc_id = hub, sequence(0, blocks - 1), array(pmod(xxhash64(doc_id), blocks)))"
    tile_assignments = members.select(
        "leader",
        "doc_id",
        *aliased_columns(component="doc_id", tile=f"explode({tiles_expr})"),
    )
    links = _links(tile_assignments, sets, similarity)
    components = _links_to_components(links)
    multi_block = members.filter("blocks > 1").select("leader", "doc_id", "places")
    if multi_block.isEmpty():
        return components

    sets = _filter_to_members(sets, multi_block)
    multi_block = multi_block.join(
        _filter_by_shared_shingles(sets, similarity), "doc_id", "left_semi"
    )
    multi_block = multi_block.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )
    cross_block_links = _links(
        _build_cross_block_tiles(checkpoint_dataframe(multi_block), block_documents),
        sets,
        similarity,
    )
    return (
        components
        if cross_block_links.isEmpty()
        else _links_to_components(links.unionByName(cross_block_links))
    )


def _filter_by_shared_shingles(
    sets: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return the ids of documents with enough shared shingles to possibly reach the similarity threshold.

    This prunes, without pairwise comparison, the many pages that share a template but have too much unique text.
    """
    by_shingle = sets.selectExpr(
        "doc_id", "version", "explode(shingles) AS shingle"
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        *aliased_columns(doc_id="min(doc_id)", version="min(version)", n="count(*)")
    ).filter("n = 1")
    unique_shingles = unique_shingles.groupBy("doc_id", "version").agg(
        *aliased_columns(own="count(*)")
    )
    sizes = sets.selectExpr("doc_id", "version", "size(shingles) AS size").join(
        unique_shingles, ["doc_id", "version"], "left"
    )
    return sizes.filter(
        f"100 * (size - coalesce(own, 0)) >= {similarity.percent}L * size"
    ).select("doc_id")


def _build_cross_block_tiles(members: DataFrame, block_documents: int) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component with every other member.

    Members outside the largest component fill the first (outer) blocks, and that component fills the remaining
    (core) blocks. Each tile pairs an outer block with a later block.
    """
    component_sizes = members.groupBy("leader", "component").agg(
        *aliased_columns(n="count(*)", places="sum(places)")
    )
    groups = component_sizes.groupBy("leader").agg(
        *aliased_columns(
            n="sum(n)",
            core="max_by(component, places)",
            outer_blocks=f"ceil((sum(places) - max(places)) / {block_documents})",
            core_blocks=f"ceil(max(places) / {block_documents})",
        )
    )
    members = skew_join_with_counts(
        members, checkpoint_dataframe(groups.filter("outer_blocks > 0")), "leader"
    )
    block_expr = """IF(component = core,
        outer_blocks + pmod(xxhash64(doc_id), core_blocks), pmod(xxhash64(doc_id), outer_blocks))"""
    partners_expr = (
        "explode(sequence(0, outer_blocks + IF(component = core, 0, core_blocks) - 1))"
    )
    block_pairs = members.select(
        "leader",
        "doc_id",
        "component",
        *aliased_columns(block=block_expr, partner=partners_expr),
    )
    tile_expr = "shiftleft(least(block, partner), 32) + greatest(block, partner)"
    return block_pairs.filter("block <> partner").select(
        "leader", "doc_id", "component", *aliased_columns(tile=tile_expr)
    )


def _links(
    placed: DataFrame, sets: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    min_overlap = similarity.least_shared()

    def find_links(tile: pa.Table) -> pa.Table:
        return find_tile_links(tile, similarity, min_overlap)

    tiles = (
        sets.drop("version")
        .join(broadcast_ids_if_small(placed), "doc_id")
        .groupBy("leader", "tile")
    )
    return checkpoint_dataframe(
        tiles.applyInArrow(find_links, "a bigint, b bigint, near bigint")
    )


def _links_to_components(links: DataFrame) -> DataFrame:
    return checkpoint_dataframe(
        connected_components(links).withColumnRenamed("node", "doc_id")
    )


def _assign_component_ids(components: DataFrame) -> DataFrame:
    min_ids = checkpoint_dataframe(
        components.groupBy("component").agg(
            *aliased_columns(component_id="min(doc_id)", n="count(*)")
        )
    )
    return skew_join_with_counts(components, min_ids, "component").select(
        "doc_id", "component_id"
    )
