"""Replay archived tables through a streaming job for backfills or testing."""

import uuid

from pyspark.sql import DataFrame

from tailback.sources.folders import Folder
from tailback.sources.landing import create_landing_reader
from tailback.streaming.job import StreamJob

DEFAULT_NUM_BATCHES = 3


def replay(
    job: StreamJob,
    folder: str,
    *archives: tuple[DataFrame, str],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Replay each ``(DataFrame, arrival-time column)`` archive in arrival order and return the job's result.

    The query runs to completion for each batch and resumes from its checkpoint for the next. Landed rows and the
    checkpoint persist in ``folder``, so a later replay in the same folder adds only rows with new IDs. Each
    archive's first column is used as its ID.
    """
    spark = archives[0][0].sparkSession
    run_id = uuid.uuid4().hex
    landing_dirs = [Folder(spark, f"{folder}/source-{i}") for i in range(len(archives))]
    sources = []
    for (df, arrival_col), landing_dir in zip(archives, landing_dirs, strict=True):
        schema = df.schema
        landed_path = landing_dir.child("landed")
        if landing_dir.has("landed"):
            existing_df = (
                create_landing_reader(spark).schema(schema).parquet(landed_path)
            )
            df = df.join(existing_df, schema.names[0], "left_anti")
        _split_into_batches(df, arrival_col, num_batches).write.parquet(
            landing_dir.child(f"held/{run_id}"), partitionBy="batch_no"
        )
        landing_dir.touch("landed/_created")
        sources.append(
            create_landing_reader(spark, streaming=True)
            .schema(schema)
            .parquet(landed_path)
        )

    for batch_no in range(num_batches):
        for landing_dir in landing_dirs:
            if landing_dir.has(f"held/{run_id}/batch_no={batch_no}"):
                landing_dir.rename(
                    f"held/{run_id}/batch_no={batch_no}", f"landed/{run_id}-{batch_no}"
                )
        job.start(
            *sources, progress=f"{folder}/progress", drain=True
        ).awaitTermination()
    return job.result()


def _split_into_batches(df: DataFrame, arrival_col: str, num_batches: int) -> DataFrame:
    """Add a ``batch_no`` column that splits rows into roughly equal-sized batches by arrival-time quantile."""
    quantiles = ", ".join(f"{i / num_batches}D" for i in range(1, num_batches + 1))
    bounds = (
        df.selectExpr(
            f"percentile_approx(unix_micros({arrival_col}), array({quantiles}), 100)"
        ).first()[0]
        or []
    )
    above_bound_exprs = [
        f"int(unix_micros({arrival_col}) > {bound})" for bound in bounds[:-1]
    ]
    return df.selectExpr("*", f"{' + '.join(['0', *above_bound_exprs])} AS batch_no")
