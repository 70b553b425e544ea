"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the input of the next stage. ``sf_dir`` is the directory containing
the ``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve their input columns,
regardless of name, and every stage returns an empty DataFrame for empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct, when

from tailback.llm import queries
from tailback.llm.decontamination import drop_contaminated
from tailback.llm.line_dedup import remove_duplicate_lines
from tailback.llm.near_dedup import drop_near_duplicates
from tailback.llm.packing import pack_pieces
from tailback.llm.shingles import SimilarityParams
from tailback.llm.texts import temp_column_name
from tailback.sources.folders import Folder
from tailback.workspace import resolve_output_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Rows are scored on text only, with null treated as empty. If no row is labelled, all rows are kept.
    """
    return queries.quality_classifier(docs, sf_dir).accepted(
        docs, queries.MIN_QUALITY_SCORE
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that also appear in a document with a smaller id, and update ``n_chars``.

    Documents that become empty are dropped. Rows with a null id or with null or empty text pass through unchanged,
    and duplicate rows receive the same edits.
    """
    deduped_df = remove_duplicate_lines(
        docs.select("doc_id", "text", struct("*").alias("original"))
    )
    deduped_text_col = temp_column_name()
    retained_df = deduped_df.filter("removed_chars = 0 OR text <> ''").select(
        "original.*",
        when(col("removed_chars") > 0, col("text")).alias(deduped_text_col),
    )
    updates = {"text": coalesce(deduped_text_col, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(deduped_text_col).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return retained_df.withColumns(updates).drop(deduped_text_col)


def dedup_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (at least 80% similarity on five-word shingles).

    Rows with a null id or no words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, SimilarityParams(percent=80, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the words.

    Each row is checked independently, including duplicates and rows with a null id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into pieces of token ``ids``, and assign each piece a sequence and an offset within it.

    Null or empty text produces only the end token.
    """
    return pack_pieces(queries.build_training_pieces(docs), queries.SEQUENCE_LENGTH)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_near_copies),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on ``documents`` and return the packed pieces.

    Each stage is checkpointed to a new Parquet table of the same name under ``output`` (default: the shared folder).
    The next stage reads that table, so losing an executor never recomputes an earlier stage.

    Tables are written to a staging path and renamed when complete. With ``resume``, an interrupted run continues after
    the last completed stage in ``output``; the input must not have changed since. Without it, FileExistsError is
    raised before any processing if ``output`` already contains a stage.
    """
    output_folder = Folder(spark, resolve_output_folder(spark, output))
    completed_indices = [
        index for index, (name, _) in enumerate(STAGES) if output_folder.has(name)
    ]
    if not completed_indices:
        docs = queries.read_documents(spark, sf_dir)
        remaining_stages = STAGES
    elif resume:
        (last_completed, _), *remaining_stages = STAGES[completed_indices[-1] :]
        docs = spark.read.parquet(output_folder.child(last_completed))
    else:
        raise FileExistsError(
            f"{output_folder.path} holds stages of an earlier run; resume it or choose another folder"
        )
    for name, stage in remaining_stages:
        staging_name = f"_staging-{uuid.uuid4().hex}"
        stage(spark, docs, sf_dir).write.parquet(output_folder.child(staging_name))
        output_folder.rename(staging_name, name)
        docs = spark.read.parquet(output_folder.child(name))
    return docs
