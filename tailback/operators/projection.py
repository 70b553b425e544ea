"""Reproject DataFrame coordinates between reference systems."""

from pyspark.sql import DataFrame

from tailback.functions import geodesy
from tailback.functions.geodesy import FALSE_EASTING_M, FALSE_NORTHING_M, UTM_ZONES
from tailback.functions.sql import aliased_columns

# Valid coordinate ranges within a UTM zone, in metres.
_VALID_UTM = f"""coalesce(
    utm_zone BETWEEN 1 AND {UTM_ZONES} AND easting BETWEEN 100000 AND 900000
    AND south IS NOT NULL AND IF(south, northing BETWEEN 1000000 AND 10000000, northing BETWEEN 0 AND 9400000),
    false)"""


def with_utm(
    positions: DataFrame,
    lon: str = "longitude",
    lat: str = "latitude",
    whole_metres: bool = False,
) -> DataFrame:
    """Add ``utm_zone``, ``south``, ``easting`` and ``northing``. All are null outside the UTM range."""
    zone = (
        f"IF({geodesy.in_utm_range(lon, lat)}, {geodesy.conventional_zone(lon)}, NULL)"
    )
    x, y = geodesy.angles_to_metres("xi", "eta").values()
    utm_exprs = {
        "easting": f"{x} + {FALSE_EASTING_M}",
        "northing": f"{y} + IF(south, {FALSE_NORTHING_M}, 0)",
    }
    if whole_metres:
        utm_exprs = {name: f"rint({expr})" for name, expr in utm_exprs.items()}
    return (
        positions.selectExpr(
            "*",
            f"{zone} AS utm_zone",
            f"IF(utm_zone IS NULL, NULL, {lat} < 0) AS south",
        )
        .select(
            "*", *aliased_columns(**geodesy.degrees_to_angles(lon, lat, "utm_zone"))
        )
        .select("*", *aliased_columns(**utm_exprs))
        .drop("xi", "eta")
    )


def with_lon_lat(positions: DataFrame) -> DataFrame:
    """Add ``valid``, ``longitude`` and ``latitude`` to UTM positions. Invalid positions get null coordinates."""
    x = f"IF(valid, easting - {FALSE_EASTING_M}, NULL)"
    y = f"northing - IF(south, {FALSE_NORTHING_M}, 0)"
    return (
        positions.selectExpr("*", f"{_VALID_UTM} AS valid")
        .select("*", *aliased_columns(**geodesy.metres_to_angles(x, y)))
        .select(
            "*", *aliased_columns(**geodesy.angles_to_degrees("xi", "eta", "utm_zone"))
        )
        .drop("xi", "eta")
    )


def to_mercator_boxes(regions: DataFrame) -> DataFrame:
    """Project region bounding boxes to Web Mercator metres for feed requests, rounded to the millimetre."""
    bounds = {
        "min_x": geodesy.mercator_x("min_lon"),
        "min_y": geodesy.mercator_y("min_lat"),
        "max_x": geodesy.mercator_x("max_lon"),
        "max_y": geodesy.mercator_y("max_lat"),
    }
    return regions.selectExpr(
        "region_id", *(f"round({expr}, 3) AS {name}" for name, expr in bounds.items())
    )
