"""Storage for ingested feed files: a history table and a quarantine table for rejected files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tailback.operators.summary import summarize_history
from tailback.sources import schemas
from tailback.sources.feed import (
    REJECTED_FILES_SCHEMA,
    feed_rows,
    parse_feed,
    rejected_files,
    drop_unrejected_bodies,
)
from tailback.sources.history import sort_for_write, read_summary
from tailback.sources.stored import AppendTable
from tailback.workspace import cached


class FeedStore:
    """Manages the ``history`` and ``rejected_files`` tables under one base directory.

    Each history load is committed atomically with a small per-file summary. The summary records which files were
    loaded, stays consistent with the data if a job fails, and lets estimates avoid scanning the history.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._history = AppendTable(
            spark,
            f"{base_path}/history",
            f"{schemas.DATED_HISTORY}, file_id bigint",
            ["request_date"],
        )
        self.quarantine = AppendTable(
            spark, f"{base_path}/rejected_files", REJECTED_FILES_SCHEMA
        )

    def history(self) -> DataFrame:
        """Return the currently stored rows, with the 13 history columns and ``request_date``."""
        return self._history.read().drop("file_id")

    def loads(self) -> set[str]:
        """Return the labels of the committed history loads."""
        return self._history.labels()

    def history_of(self, labels: set[str]) -> DataFrame:
        """Return the history rows from the loads with the given ``labels``."""
        return self._history.read_load(*sorted(labels)).drop("file_id")

    def seed(self, history: DataFrame) -> None:
        """Seed the table with a copy of an existing history. Does nothing if already seeded."""
        self.append(
            history.selectExpr("*", "bigint(NULL) AS file_id"),
            "seed",
            tie_breaker="spark_partition_id()",
        )

    def append(
        self, df: DataFrame, label: str | None = None, tie_breaker: str = "file_id"
    ) -> None:
        """Atomically append history rows, which must include a ``file_id`` column."""
        self._history.append(
            sort_for_write(df, tie_breaker), label, summarize_history(df, ["file_id"])
        )

    @contextmanager
    def screened(
        self, files_df: DataFrame, label: str | None = None
    ) -> Iterator[DataFrame]:
        """Parse ``files_df``, quarantine rejected files, and yield all parsed files, cached for the ``with`` block.

        Quarantine writes are idempotent: they are deduplicated by batch ``label``, or by file ID if there is no label.
        """
        with cached(drop_unrejected_bodies(parse_feed(files_df))) as parsed_df:
            rejected_df = (
                rejected_files(parsed_df)
                if label
                else self.quarantine.unseen(rejected_files(parsed_df), "file_id")
            )
            self.quarantine.append(rejected_df.hint("rebalance"), label)
            yield parsed_df

    def ingest(self, files_df: DataFrame, label: str | None = None) -> None:
        """Append the incidents in ``files_df``. Idempotent by ``label``, or by file ID if there is no label."""
        with self.screened(
            files_df if label else self._not_loaded(files_df), label
        ) as parsed_df:
            self.append(feed_rows(parsed_df, ["file_id"]), label)

    def _not_loaded(self, files_df: DataFrame) -> DataFrame:
        summary_df = read_summary(files_df.sparkSession, self._history.folder.path)
        if summary_df is None:
            return self._history.unseen(files_df, "file_id")
        return files_df.join(
            summary_df.select("file_id").distinct(), "file_id", "left_anti"
        )
