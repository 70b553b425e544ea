"""Base class for streaming jobs: triggers, checkpointing and idempotent micro-batch writes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tailback import codes


class StreamJob(ABC):
    """A streaming job that updates stored tables on each micro-batch.

    After a restart, Spark redelivers the last batch with the same label. ``write_batch`` must therefore
    either be idempotent or skip writes already committed under that label.
    """

    output_mode = "append"

    def transform(self, source: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""
        return source

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        """Update the target tables with one micro-batch of ``transform`` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""

    def start(
        self, *sources: DataFrame, progress: str, drain: bool = False
    ) -> StreamingQuery:
        """Start or resume the query, using ``progress`` as the checkpoint location.

        Triggers once per poll interval. With ``drain``, processes all available files and then stops.
        """
        trigger = (
            {"availableNow": True}
            if drain
            else {"processingTime": f"{codes.POLL_INTERVAL_S} seconds"}
        )
        return (
            self.transform(*sources)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", str(progress))
            .trigger(**trigger)
            .foreachBatch(self._write_labelled)
            .start()
        )

    def _write_labelled(self, batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so a query with a new checkpoint never reuses earlier labels.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        self.write_batch(batch_df, f"{query_id}-{batch_id:08d}")
