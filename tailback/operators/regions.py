"""Assign observations to the bounding boxes that contain them."""

from pyspark.sql import DataFrame

from tailback.operators.grid_join import join_containing


def join_regions(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``region_id``, returning one row per point and containing bounding box. Bounds are inclusive."""
    return join_containing(
        points,
        regions.selectExpr("region_id", "min_lon", "min_lat", "max_lon", "max_lat"),
    )


def join_polled_regions(points: DataFrame, regions: DataFrame) -> DataFrame:
    """Apply ``join_regions`` using only the regions for which the feed is polled."""
    return join_regions(points, regions.filter("polled"))
