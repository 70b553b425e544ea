"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tailback.functions.sql import aliased_columns
from tailback.llm.chunk_dedup import remove_duplicate_chunks
from tailback.llm.decontamination import find_contamination
from tailback.llm.language_model import score_documents
from tailback.llm.line_dedup import remove_duplicate_lines
from tailback.llm.near_dedup import near_duplicate_groups
from tailback.llm.neighbours import nearest_neighbours
from tailback.llm.packing import tokenize_into_pieces, pack_pieces
from tailback.llm.quality import QualityClassifier, fit_quality_classifier
from tailback.llm.shingles import SimilarityParams
from tailback.llm.texts import in_fold
from tailback.llm.token_counts import count_tokens, build_single_token_vocabulary
from tailback.sources.folders import Folder

MIN_QUALITY_SCORE = 0.3
QUALITY_HELD_OUT = in_fold(0)
LANGUAGE_MODEL_HELD_OUT = in_fold(1)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
END_ID = 1
NEAR_DUPLICATE_SIMILARITY = SimilarityParams(percent=85)
QUERY_EVERY, NEIGHBOURS = 50, 5

_MIN_BYTES_PER_TASK = 2**19
_SMALL_TABLE_BYTES_PER_CORE = 8 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a small table with few files so that one task doesn't do all the work."""
    documents = read_table(spark, data_dir, "documents")
    size_bytes = Folder(spark, f"{data_dir}/documents.parquet").size()
    cores = spark.sparkContext.defaultParallelism
    n_partitions = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        size_bytes < cores * _SMALL_TABLE_BYTES_PER_CORE
        and len(documents.inputFiles()) < n_partitions
    ):
        return documents.repartition(n_partitions, "doc_id")
    return documents


def quality_classifier(documents: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the ``labels`` table, excluding held-out documents."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_quality_classifier(documents, labels.filter(f"NOT {QUALITY_HELD_OUT}"))


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit a sequence, each with an ``ids_crc32`` checksum."""
    pieces = tokenize_into_pieces(
        documents, _tokenizer(PACKING_TOKENIZER, tokenizer_dir), SEQUENCE_LENGTH, END_ID
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        *aliased_columns(ids_crc32="crc32(ids)"),
        "doc_tokens",
        "ids",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, its predicted label, and whether it was held out of training."""
    documents = read_documents(spark, data_dir)
    score = quality_classifier(documents, data_dir).score()
    scored = documents.select(
        "doc_id", *aliased_columns(held_out=QUALITY_HELD_OUT), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    vocabulary = build_single_token_vocabulary(
        _tokenizer(COUNTING_TOKENIZER, tokenizer_dir)
    )
    counts = count_tokens(read_documents(spark, data_dir), vocabulary)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in earlier documents from each text, and report what was removed."""
    return remove_duplicate_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on four fifths of the documents."""
    return score_documents(read_documents(spark, data_dir), LANGUAGE_MODEL_HELD_OUT)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""
    return pack_pieces(
        build_training_pieces(read_documents(spark, data_dir), tokenizer_dir).drop(
            "ids"
        ),
        SEQUENCE_LENGTH,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, and whether it is kept as the group's representative."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    ).drop("version")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearest neighbours in ``embeddings``, using every fiftieth ``vec_id`` as a query."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with ``benchmark``: word counts, a digest of the matched items, and spans."""
    contamination = find_contamination(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    item_summary_cols = aliased_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
    )
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_summary_cols, "contaminated", "hit_spans"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document's text, and report what was removed."""
    return remove_duplicate_chunks(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def _tokenizer(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
