"""Exact and approximate aggregations over the whole road network."""

from pyspark.sql import DataFrame, SparkSession

from tailback.operators import network, sketches
from tailback.sources.dataset import Dataset
from tailback.sources.stored import publish_table
from tailback.workspace import resolve_output_folder


def network_delay_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate recurring delays by location and time, independently of routes."""
    return network.compute_delay_hotspots(Dataset(spark, data_dir).history())


def incident_map_tiles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish and return incident heat map tiles for zoom levels 7 to 14."""
    tiles_df = network.map_tiles(Dataset(spark, data_dir).history())
    return publish_table(
        tiles_df, f"{resolve_output_folder(spark, output)}/map_tiles", ["zoom"]
    )


def delay_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard metrics over incident type, severity, weekday/weekend and hour."""
    return network.build_summary_cube(Dataset(spark, data_dir).history())


def approx_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct incident counts per road and across all roads."""
    return sketches.approx_incidents_per_road(Dataset(spark, data_dir).history())


def approx_rolling_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish daily sketches and merge them into approximate rolling 7-day incident counts per polled region."""
    data = Dataset(spark, data_dir)
    sketches_df = sketches.daily_sketches(data.history(), data.regions())
    return sketches.rolling_incidents(
        publish_table(
            sketches_df, f"{resolve_output_folder(spark, output)}/daily_sketches"
        )
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate 50th, 90th and 99th delay percentiles by incident type and severity."""
    return sketches.compute_delay_percentiles(Dataset(spark, data_dir).history())


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: grid cells that account for at least 1 in 2,000 observations."""
    return sketches.find_busiest_cells(Dataset(spark, data_dir).history())
