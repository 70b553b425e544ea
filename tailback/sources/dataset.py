"""Typed readers for the input tables."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tailback.sources import schemas
from tailback.sources.folders import Folder
from tailback.sources.history import read_history
from tailback.sources.landing import create_landing_reader

_SMALL_BYTES_PER_CORE = 8 * 2**20


def read_routes(spark: SparkSession, path: str) -> DataFrame:
    """Read planned routes with their nested legs, steps and paths."""
    return _read_and_repartition(spark, path, schemas.PLANNED_ROUTES, "route_id")


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read the log of XML route requests."""
    return _read_and_repartition(spark, path, schemas.ROUTE_REQUESTS, "request_id")


def stream_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the log of XML route requests from Parquet files in a landing folder."""
    return (
        create_landing_reader(spark, streaming=True)
        .schema(schemas.ROUTE_REQUESTS)
        .parquet(folder)
    )


def read_feed_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read feed responses archived as Parquet, one row per landed file."""
    return _read_and_repartition(spark, path, schemas.FEED_FILES, "file_id")


@dataclass(frozen=True)
class Dataset:
    """A folder of input tables, each stored as a file or subfolder named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def history(self) -> DataFrame:
        return read_history(self.spark, self.path("incident_history"))

    def routes(self) -> DataFrame:
        return read_routes(self.spark, self.path("planned_routes"))

    def requests(self) -> DataFrame:
        return read_requests(self.spark, self.path("route_requests"))

    def feed_files(self) -> DataFrame:
        return read_feed_archive(self.spark, self.path("feed_files"))

    def regions(self) -> DataFrame:
        return self.table("region_boxes", schemas.REGION_BOXES)

    def zone_catalog(self) -> DataFrame:
        return self.table("zone_catalog", schemas.ZONE_CATALOG)

    def zone_lookup(self) -> DataFrame:
        return self.table("zone_lookup", schemas.ZONE_LOOKUP)

    def utm_positions(self) -> DataFrame:
        return self.table("utm_positions", schemas.UTM_POSITIONS)

    def stored_rates(self) -> DataFrame:
        return self.table("stored_rates", schemas.STORED_RATES)

    def table(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))


def _read_and_repartition(
    spark: SparkSession, path: str, schema: str, partition_key: str
) -> DataFrame:
    """Read a Parquet table and, if it is small, repartition it across all cores.

    Spark would assign a few megabytes to a single task, but these rows are expensive for their compressed size.
    """
    df = spark.read.schema(schema).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, partition_key)
        if Folder(spark, path).size() < num_cores * _SMALL_BYTES_PER_CORE
        else df
    )
