"""File-based tables with atomic commits.

Every write goes to a hidden staging directory and is committed with a single rename, so a failed job
leaves the table unchanged. Data is never overwritten or deleted, which also lets a job derive a table's next
state from a lazy read of its current state.
"""

import re
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import StructType

from tailback.sources.folders import Folder

VIEW_DATABASE_SETTING = "spark.tailback.viewDatabase"
# Summary location within a load or version. Stored as JSON in a hidden directory so that Parquet readers ignore it.
SUMMARY_SUBDIR = "_summary/rows"

_LABEL_PREFIX = "_label-"


class _StoredTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = list(partition_by)
        self.file_format = file_format

    def _commit(
        self,
        df: DataFrame,
        target_dir: str,
        label: str | None = None,
        summary: DataFrame | None = None,
    ) -> None:
        staging_dir = f"_staging-{uuid.uuid4().hex}"
        writer = df.selectExpr(*self.schema.names).write
        writer.save(
            self.folder.child(staging_dir),
            self.file_format,
            partitionBy=self.partition_by or None,
        )
        if summary is not None:
            summary.write.json(self.folder.child(f"{staging_dir}/{SUMMARY_SUBDIR}"))
        if label is not None:
            self.folder.touch(f"{staging_dir}/{_LABEL_PREFIX}{label}")
        self.folder.rename(staging_dir, target_dir)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.load(
            list(paths), self.file_format, self.schema, basePath=self.folder.path
        )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return (
                self.spark.range(0)
                .select(lit(None).cast(self.schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        return self._scan(paths).selectExpr(*self.schema.names)


class AppendTable(_StoredTable):
    """An append-only table with one ``load=<label>`` directory per load. Compatible with any Parquet reader."""

    def has(self, label: str) -> bool:
        """Return whether a load with this label has been committed."""
        return self.folder.has(f"load={label}")

    def append(
        self, df: DataFrame, label: str | None = None, summary: DataFrame | None = None
    ) -> None:
        """Append ``df`` with its ``summary``, unless a load with the same ``label`` already exists."""
        label = label or f"run-{uuid.uuid4().hex}"
        if not self.has(label):
            self._commit(df, f"load={label}", summary=summary)

    def loads(self) -> int:
        """Return the number of committed loads."""
        return self.folder.count("load=*")

    def read(self) -> DataFrame:
        """Read a snapshot of the table, which excludes later loads. A missing table reads as empty."""
        return self._read([self.folder.path] if self.loads() else [])

    def labels(self) -> set[str]:
        """Return the labels of the committed loads."""
        return {path.rpartition("/load=")[2] for path in self.folder.matches("load=*")}

    def read_load(self, *labels: str) -> DataFrame:
        """Read the loads with the given labels."""
        return self._read([self.folder.child(f"load={label}") for label in labels])

    def unseen(self, df: DataFrame, key_column: str) -> DataFrame:
        """Return the rows of ``df`` whose numeric ``key_column`` value is not yet in the table.

        The lookup is limited to the key range of ``df``, so older loads are skipped when keys increase over time.
        """
        if not self.loads():
            return df
        min_key, max_key = df.selectExpr(
            f"min({key_column})", f"max({key_column})"
        ).first()
        existing_keys_df = (
            self.read()
            .select(key_column)
            .filter(col(key_column).between(min_key, max_key))
        )
        return df.join(existing_keys_df.distinct(), key_column, "left_anti")


class DatedTable(_StoredTable):
    """An append-only streaming sink laid out as ``<date column>=<date>/load=<label>``, readable as plain Parquet.

    A micro-batch lists only the date partitions it needs, however long the stream has run. Loads are committed
    one partition at a time, and a partially committed load is completed when its batch is retried.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, date_column: str
    ) -> None:
        super().__init__(spark, path, f"{schema}, {date_column} date")
        self.date_column = date_column

    def append(self, df: DataFrame, label: str) -> None:
        """Append ``df``, skipping date partitions that already contain a load with this ``label``."""
        staging_dir = f"_staging/{uuid.uuid4().hex}"
        df = df.selectExpr(*self.schema.names).hint("rebalance", self.date_column)
        df.write.parquet(self.folder.child(staging_dir), partitionBy=self.date_column)
        for path in self.folder.matches(f"{staging_dir}/{self.date_column}=*"):
            partition_dir = path.rpartition("/")[2]
            if not self.folder.has(f"{partition_dir}/load={label}"):
                self.folder.rename(
                    f"{staging_dir}/{partition_dir}", f"{partition_dir}/load={label}"
                )

    def read(self, dates: Sequence[date] | None = None) -> DataFrame:
        """Read the currently stored rows, optionally limited to the given ``dates``."""
        patterns = [
            f"{self.date_column}={day}" for day in (["*"] if dates is None else dates)
        ]
        return self._read(
            [path for pattern in patterns for path in self.folder.matches(pattern)]
        )

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read the partitions for the dates present in ``df``."""
        return self.read(df.selectExpr(f"collect_set({self.date_column})").first()[0])


class VersionedTable(_StoredTable):
    """A table that is fully replaced on each write. The highest ``version=<n>`` directory is the current version.

    Reading the root directory directly would return all versions. If ``VIEW_DATABASE_SETTING`` is set in the
    session, a view in that database, named after the table directory, always points to the current version.
    """

    def version(self) -> int:
        """Return the current 1-based version number, or 0 if the table does not exist."""
        version_dir = self.folder.last_match("version=*")
        return int(version_dir.removeprefix("version=")) if version_dir else 0

    def version_path(self, version: int) -> str:
        """Return the directory path of the given version."""
        return self.folder.child(_format_version_dir(version))

    def label(self) -> str | None:
        """Return the current version's label, if any. A restarted job uses it to determine where to resume."""
        marker_name = self.folder.last_match(
            f"{_format_version_dir(self.version())}/{_LABEL_PREFIX}*"
        )
        return marker_name.removeprefix(_LABEL_PREFIX) if marker_name else None

    def publish(
        self, df: DataFrame, label: str | None = None, summary: DataFrame | None = None
    ) -> None:
        """Commit ``df`` and its ``summary`` as the next version."""
        self._commit(df, _format_version_dir(self.version() + 1), label, summary)
        if database := self.spark.conf.get(VIEW_DATABASE_SETTING, None):
            self.create_view(
                ".".join(
                    [database, re.sub(r"\W", "_", self.folder.path.rpartition("/")[2])]
                )
            )

    def read(self) -> DataFrame:
        """Read the current version. A missing table reads as empty."""
        version = self.version()
        return self._read([self.version_path(version)] if version else [])

    def create_view(self, name: str) -> None:
        """Create or replace a catalog view of the current version, so that any session can query it with SQL."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW IDENTIFIER(:name) AS {self._current_rows()}",
            {"name": name},
        )

    def _current_rows(self) -> str:
        return f"SELECT * FROM {self._as_relation(self.version())}"

    def _as_relation(self, version: int) -> str:
        (version_path,) = self.folder.matches(_format_version_dir(version))
        if self.folder.count(f"{_format_version_dir(version)}/[^_.]*"):
            return f"{self.file_format}.`{version_path}`"
        return f"(SELECT inline(CAST(array() AS array<{self.schema.simpleString()}>)))"


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key, designed for frequent, small upserts.

    Each version stores only the changed rows, so upsert cost scales with the batch size. Every ``compact_every``
    versions, the table is compacted into a full snapshot, which bounds the number of directories per read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        compact_every: int = 64,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.compact_every = compact_every

    def upsert(self, changes_df: DataFrame, label: str | None = None) -> None:
        """Update rows with existing keys and insert the rest. Keys must be unique within ``changes_df``."""
        version = self.version()
        if version and version % self.compact_every == 0:
            versioned_changes_df = changes_df.selectExpr(
                *self.schema.names, f"{version + 1} AS version"
            )
            changes_df = self._newest(
                versioned_changes_df.unionByName(self._since_compaction(version))
            )
        self.publish(changes_df, label)

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key, optionally semi-joined to ``among``, which must contain only key columns."""
        version = self.version()
        if not version:
            return self._read([])
        df = self._since_compaction(version)
        return self._newest(
            df if among is None else df.join(among, among.columns, "left_semi")
        )

    def _in_force(self, version: int) -> range:
        return range(version - (version - 1) % self.compact_every, version + 1)

    def _since_compaction(self, version: int) -> DataFrame:
        return self._scan(
            [
                self.version_path(active_version)
                for active_version in self._in_force(version)
            ]
        )

    def _current_rows(self) -> str:
        version_queries = (
            f"SELECT *, {n} AS version FROM {self._as_relation(n)}"
            for n in self._in_force(self.version())
        )
        select_exprs = (
            name if name in self.keys else f"max_by({name}, version) AS {name}"
            for name in self.schema.names
        )
        return f"SELECT {', '.join(select_exprs)} FROM ({' UNION ALL '.join(version_queries)}) GROUP BY {', '.join(self.keys)}"

    def _newest(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            expr(f"max_by({name}, version) AS {name}")
            for name in self.schema.names
            if name not in self.keys
        )
        return df.groupBy(*self.keys).agg(*agg_exprs).selectExpr(*self.schema.names)


def read_current(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read the current version of a full-snapshot table, falling back to plain Parquet files at ``path``."""
    folder = Folder(spark, path)
    latest_version_dir = folder.last_match("version=*")
    return spark.read.load(
        folder.child(latest_version_dir) if latest_version_dir else folder.path,
        "parquet",
        schema,
    )


def publish_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and read it back."""
    table = VersionedTable(df.sparkSession, path, df.schema, partition_by)
    table.publish(df)
    return table.read()


def to_text_lines(documents_df: DataFrame, key_column: str) -> DataFrame:
    """Format single-line documents as tab-separated lines of the numeric ``key_column`` and ``body``."""
    return documents_df.selectExpr(f"concat({key_column}, '\\t', body) AS value")


def publish_documents(documents_df: DataFrame, key_column: str, path: str) -> DataFrame:
    """Publish single-line documents as UTF-8 text using ``to_text_lines``, and read them back."""
    table = VersionedTable(
        documents_df.sparkSession, path, "value string", file_format="text"
    )
    table.publish(to_text_lines(documents_df, key_column))
    split_df = table.read().selectExpr("split(value, '\\t', 2) AS parts")
    return split_df.selectExpr(f"bigint(parts[0]) AS {key_column}", "parts[1] AS body")


def _format_version_dir(version: int) -> str:
    return f"version={version:08d}"
