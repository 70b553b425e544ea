"""Test helpers for inspecting Spark job execution and overriding session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition, in descending order."""
    counts = (
        df.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    )
    return sorted((count for _, count in counts), reverse=True)


def corrupt_files(directory: Path, pattern: str) -> None:
    """Overwrite matching files with invalid Parquet so that any read of them fails."""
    files = list(directory.glob(pattern))
    assert files
    for file in files:
        file.write_text("Deliberately not Parquet.")


def spy_on_row_counts(monkeypatch, module, function_name: str) -> list[int]:
    """Patch a module's function and return a list that records the row count of its first argument on each call."""
    original = getattr(module, function_name)
    counts = []

    def spy(first_arg, *args, **kwargs):
        counts.append(
            (first_arg if isinstance(first_arg, DataFrame) else first_arg.rows).count()
        )
        return original(first_arg, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return counts
