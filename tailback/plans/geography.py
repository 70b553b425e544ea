"""Geospatial jobs: coordinate conversion, zone assignment, region joins and path geometry."""

from pyspark.sql import DataFrame, SparkSession

from tailback.operators import projection, zones
from tailback.operators.observations import extract_observations
from tailback.operators.regions import join_regions
from tailback.operators.simplify import simplify_paths
from tailback.operators.steps import measure_steps
from tailback.sources import schemas
from tailback.sources.dataset import Dataset
from tailback.sources.stored import VersionedTable
from tailback.workspace import resolve_output_folder


def incidents_in_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each history row to every region whose bounding box contains it."""
    data = Dataset(spark, data_dir)
    joined_df = join_regions(data.history(), data.regions())
    return joined_df.selectExpr(
        "region_id", "request_time", "jam_id", "jam_type", "longitude", "latitude"
    )


def assign_position_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a projected coordinate system from the catalog to each distinct position in history."""
    data = Dataset(spark, data_dir)
    return zones.with_catalog_zone(_distinct_positions(data), data.zone_catalog())


def lookup_incident_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each observation's SRID in the zone cache by grid cell, falling back to the catalog."""
    data = Dataset(spark, data_dir)
    zoned_df = zones.with_cached_zone(
        extract_observations(data.history()), data.zone_lookup(), data.zone_catalog()
    )
    return zoned_df.selectExpr(
        "request_time", "jam_id", "cell_x", "cell_y", "srid", "found_in"
    )


def extend_zone_lookup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Add uncached cells from history to the zone cache, then publish and return the new version."""
    data = Dataset(spark, data_dir)
    table = VersionedTable(
        spark,
        f"{resolve_output_folder(spark, output)}/zone_lookup",
        schemas.EXTENDED_ZONE_LOOKUP,
    )
    lookup_df = table.read() if table.version() else data.zone_lookup()
    table.publish(zones.extend_lookup(lookup_df, data.history(), data.zone_catalog()))
    return table.read()


def region_boxes_to_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert region bounding boxes to Web Mercator metres, as required by the feed."""
    return projection.to_mercator_boxes(Dataset(spark, data_dir).regions())


def positions_to_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each distinct position in history to UTM coordinates."""
    return projection.with_utm(_distinct_positions(Dataset(spark, data_dir)))


def utm_positions_to_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert input UTM positions to longitude and latitude, flagging invalid positions."""
    converted_df = projection.with_lon_lat(Dataset(spark, data_dir).utm_positions())
    return converted_df.selectExpr("position_id", "valid", "longitude", "latitude")


def measure_route_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each step's length and planned speed."""
    return measure_steps(Dataset(spark, data_dir).routes())


def simplify_route_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each step's path with a tolerance of 25 metres."""
    return simplify_paths(Dataset(spark, data_dir).routes())


def _distinct_positions(data: Dataset) -> DataFrame:
    return data.history().selectExpr("longitude", "latitude").distinct()
