"""Batch and streaming readers for landing directories."""

from pyspark.sql import DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

BATCH_BYTES_SETTING = "spark.tailback.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 2**30

# By default, a file stream silently skips files more than a week older than the latest file it has seen.
_UNLIMITED_FILE_AGE = "1000000d"


def create_landing_reader(
    spark: SparkSession, streaming: bool = False
) -> DataFrameReader | DataStreamReader:
    """Create a recursive file reader. A streaming reader accepts files of any age and caps the micro-batch size."""
    if not streaming:
        return spark.read.option("recursiveFileLookup", True)
    max_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_UNLIMITED_FILE_AGE,
        maxBytesPerTrigger=max_batch_bytes,
    )
