"""Distance join between observations and route steps.

An observation *reaches* a step if its planar distance to the step's path, in the observation's UTM zone, is
strictly less than its ``delay_length_m``. Bounding boxes select candidate pairs. A local planar approximation around
the observation resolves nearly all of them, most using only the path's *chord* (the segment between its endpoints).
The expensive UTM projection is applied only to borderline pairs.
"""

import math
from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame

from tailback.functions.geodesy import (
    SEMI_MAJOR_M,
    SEMI_MINOR_M,
    SPHERE_RADIUS_M,
    UTM_SCALE,
    central_meridian,
    covering_zone,
)
from tailback.functions.incidents import IN_UTM_RANGE
from tailback.functions.numbers import clamp
from tailback.functions.paths import distance_from_origin, utm_distance
from tailback.functions.sql import with_pushdown_barrier, literal, named_struct
from tailback.operators.grid_join import (
    FINE_DEGREES,
    BoundingBox,
    Side,
    join_overlapping,
)

# Lower bound for a degree of latitude in any UTM zone, and upper bound for a degree in the planar approximation.
_MIN_METRES_PER_DEGREE = 110_000
_MAX_METRES_PER_DEGREE = 112_000
# Metres per equatorial degree at a zone's central meridian, and the ellipsoid's squared eccentricity.
_EQUATOR_METRES = UTM_SCALE * math.radians(SEMI_MAJOR_M)
_SQUARED_ECCENTRICITY = 1 - (SEMI_MINOR_M / SEMI_MAJOR_M) ** 2
# Within 4 degrees of the central meridian, the planar scale is within 0.02% of the UTM scale at the observation.
_FLAT_MAX_DEGREES_OFF = 4
_FLAT_SCALE_ERROR = 0.0002
_FLAT_MAX_EXTENT_M = 100_000
# A straight UTM line curves outside its endpoints' bounding box by less than this times its squared span in degrees.
_BOW = 0.005
# Longitudes of a path that crosses the antimeridian are unwrapped past 180, provided they stay below this limit.
_LAST_LONGITUDE = 190

_STEP_BYTES = "160 + 32 * size(line)"
_START = "get(line, 0)"
_CHORD_EAST, _CHORD_NORTH = (
    f"(get(line, size(line) - 1).{axis} - {_START}.{axis})" for axis in ("lon", "lat")
)

_HALF_HEIGHT = f"(delay_length_m / {_MIN_METRES_PER_DEGREE})"
HALF_WIDTH = f"least({_HALF_HEIGHT} / cos(radians(least(abs(latitude) + {_HALF_HEIGHT}, 90))), 180)"
_REACH_BOX = BoundingBox(
    "centre_lon - half_width",
    f"latitude - {_HALF_HEIGHT}",
    "centre_lon + half_width",
    f"latitude + {_HALF_HEIGHT}",
)
PATH_BOX = BoundingBox("path_west", "path_south", "path_east", "path_north")
# A step whose bounding box covers more grid cells than this is replicated only to the cells along its path.
_IS_LONG = f"{PATH_BOX.cells(FINE_DEGREES)} > 12"

IS_FAR_REACHING = BoundingBox(
    f"-{HALF_WIDTH}", f"-{_HALF_HEIGHT}", HALF_WIDTH, _HALF_HEIGHT
).is_wide()


def prepare_circles(
    observations: DataFrame, zone: str = covering_zone("longitude")
) -> DataFrame:
    """Prepare observations for ``join_reaching``, keeping those in UTM range with a ``zone`` and a positive radius."""
    circles = observations.selectExpr(
        "*", f"{zone} AS centre_zone", f"{HALF_WIDTH} AS half_width"
    )
    return circles.filter(
        f"{IN_UTM_RANGE} AND delay_length_m > 0 AND centre_zone IS NOT NULL"
    )


def prepare_lines(steps: DataFrame) -> DataFrame:
    """Prepare steps for ``join_reaching``, dropping those with empty paths. Paths must contain only valid vertices.

    ``stray_degrees`` is an upper bound on the Hausdorff distance between a path and its chord.
    """
    unwrapped_path = f"transform(path, v -> {named_struct(lon='IF(v.lon < 0, v.lon + 360, v.lon)', lat='v.lat')})"
    crosses_antimeridian = f"""array_max(path.lon) - array_min(path.lon) > 180
        AND forall(path, v -> v.lon >= 0 OR v.lon + 360 < {_LAST_LONGITUDE - 1})"""
    heading = f"atan2({_CHORD_NORTH}, {_CHORD_EAST})"
    geometry_exprs = {
        "west": "array_min(line.lon)",
        "south": "array_min(line.lat)",
        "east": "array_max(line.lon)",
        "north": "array_max(line.lat)",
        "middle_lon": f"{_START}.lon + {_CHORD_EAST} / 2",
        "middle_lat": f"{_START}.lat + {_CHORD_NORTH} / 2",
        "eastward": f"cos({heading})",
        "northward": f"sin({heading})",
        "half_chord": f"hypot({_CHORD_EAST}, {_CHORD_NORTH}) / 2",
    }
    cross_track_distance = (
        "abs((v.lon - middle_lon) * northward - (v.lat - middle_lat) * eastward)"
    )
    along_track_overshoot = "greatest(abs((v.lon - middle_lon) * eastward + (v.lat - middle_lat) * northward) - half_chord, 0)"
    curvature_margin = (
        f"{literal(_BOW)} * (pow(east - west, 2) + pow(north - south, 2))"
    )
    return (
        steps.filter("size(path) > 0")
        .selectExpr(
            "* EXCEPT (path)",
            f"IF({crosses_antimeridian}, {unwrapped_path}, path) AS line",
        )
        .select("*", with_pushdown_barrier(**geometry_exprs))
        .selectExpr(
            f"* EXCEPT ({', '.join(geometry_exprs)})",
            f"array_max(transform(line, v -> {cross_track_distance} + {along_track_overshoot})) AS stray_degrees",
            f"greatest(west - {curvature_margin}, -180) AS path_west",
            f"south - {curvature_margin} AS path_south",
            f"least(east + {curvature_margin}, {_LAST_LONGITUDE}) AS path_east",
            f"north + {curvature_margin} AS path_north",
        )
    )


def collect_line_stats(lines: DataFrame, **extra_aggs: str) -> Side:
    """Scan prepared steps to collect the statistics required by ``join_reaching``, plus any ``extra_aggs``."""
    side = Side.measured(
        lines, PATH_BOX, _STEP_BYTES, any_long=f"bool_or({_IS_LONG})", **extra_aggs
    )
    return (
        replace(side, pieces=f"IF({_IS_LONG}, {_segment_boxes()}, NULL)")
        if side.facts["any_long"]
        else side
    )


def join_reaching(
    lines: Side,
    circles: DataFrame,
    key: str = "0",
    condition: str = "true",
    far_reaching: bool | None = None,
    max_circles: int | None = None,
    masks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join each step to the observations that reach it, share its join ``key`` and satisfy ``condition``.

    ``far_reaching`` indicates whether any observation satisfies ``IS_FAR_REACHING``; omitting it costs a scan. A low
    ``max_circles`` can avoid the scan for skewed cells. ``masks`` maps the observation's bitmasks to
    the step's, as in ``join_overlapping``.
    """
    if far_reaching is None:
        far_reaching = not circles.filter(IS_FAR_REACHING).isEmpty()
    # Replicate observations near the antimeridian at +/-360 degrees. Each path matches only the nearest replica.
    replica_longitudes = f"""CASE
        WHEN longitude - half_width + 360 <= {_LAST_LONGITUDE} OR longitude + half_width >= 180
        THEN array(longitude - 360, longitude, longitude + 360) ELSE array(longitude) END"""
    in_longitude_range = f"centre_lon + half_width >= -180 AND centre_lon - half_width <= {_LAST_LONGITUDE}"
    is_nearest_replica = (
        "floor((centre_lon - (path_west + path_east) / 2 + 180) / 360) = 0"
    )
    circles = circles.selectExpr(
        "*", f"explode({replica_longitudes}) AS centre_lon"
    ).filter(in_longitude_range)
    observations = Side(circles, _REACH_BOX, far_reaching, max_rows=max_circles)
    return (
        join_overlapping(
            observations, lines, key, f"({condition}) AND {is_nearest_replica}", masks
        )
        .select("*", with_pushdown_barrier(**_planar_scale_factors()))
        .filter(_within_reach_condition())
        .drop(
            "line",
            "stray_degrees",
            *PATH_BOX,
            "centre_zone",
            "centre_lon",
            "half_width",
            *_planar_scale_factors(),
        )
    )


def _segment_boxes() -> str:
    """Cover each segment of ``line`` with roughly cell-sized boxes, padded for curvature (more so near the poles)."""
    segment_struct = named_struct(
        lon="a.lon",
        lat="a.lat",
        east="coalesce(b.lon - a.lon, 0)",
        north="coalesce(b.lat - a.lat, 0)",
    )
    segments = f"zip_with(line, slice(line, 2, size(line)), (a, b) -> {segment_struct})"
    box_count = (
        f"(floor(greatest(abs(s.east), abs(s.north)) / {literal(FINE_DEGREES)}) + 1)"
    )
    latitude_factor = "tan(radians(least(abs(s.lat) + abs(s.north), 85)))"
    curvature_margin = f"{literal(_BOW)} * (1 + {latitude_factor}) * (s.east * s.east + s.north * s.north)"
    bounds = {
        bound: f"s.{start} + ((k + 0.5D) * s.{delta} {sign} abs(s.{delta}) / 2) / {box_count} {sign} ({curvature_margin} + 1e-9)"
        for bound, start, delta, sign in zip(
            BoundingBox._fields,
            ("lon", "lat") * 2,
            ("east", "north") * 2,
            "--++",
            strict=True,
        )
    }
    return f"flatten(transform({segments}, s -> transform(sequence(0, {box_count} - 1), k -> {named_struct(**bounds)})))"


def _within_reach_condition() -> str:
    """Build the distance predicate, with checks ordered from cheapest to most expensive.

    Its dependency on the ``_planar_scale_factors`` columns prevents pushdown into the join. As a standalone filter it
    uses codegen, except for the higher-order functions over vertices.
    """
    x = "(v.lon - centre_lon) * lon_metres"
    y = "(v.lat - latitude) * lat_metres"
    chord_distance = _chord_distance()
    error_bound = _planar_error_bound()
    planar_distance = distance_from_origin(
        f"transform(line, v -> {named_struct(x=x, y=y)})"
    )
    exact_distance = utm_distance("longitude", "latitude", "line", "centre_zone")
    refined_distance = (
        f"IF(abs(flat - delay_length_m) > {error_bound}, flat, {exact_distance})"
    )
    return f"""IF(
        abs({chord_distance} - delay_length_m) > stray_degrees * {_MAX_METRES_PER_DEGREE} + {error_bound},
        {chord_distance} < delay_length_m, exists(array({planar_distance}), flat -> {refined_distance} < delay_length_m))"""


def _chord_distance() -> str:
    """Return SQL for the approximate planar distance, in metres, from an observation to a path's chord."""
    x = f"(({_START}.lon - centre_lon) * lon_metres)"
    y = f"(({_START}.lat - latitude) * lat_metres)"
    dx = f"({_CHORD_EAST} * lon_metres)"
    dy = f"({_CHORD_NORTH} * lat_metres)"
    fraction = clamp(
        f"-({x} * {dx} + {y} * {dy}) / greatest(pow({dx}, 2) + pow({dy}, 2), 1e-30)",
        0,
        1,
    )
    return f"sqrt(pow({x} + {fraction} * {dx}, 2) + pow({y} + {fraction} * {dy}, 2))"


def _planar_scale_factors() -> dict[str, str]:
    """Return SQL for the metres per degree of longitude and latitude at an observation, in its UTM zone."""
    ellipsoid_factor = (
        f"(1 - {literal(_SQUARED_ECCENTRICITY)} * pow(sin(radians(latitude)), 2))"
    )
    meridian_offset = f"radians(longitude - {central_meridian('centre_zone')}) * cos(radians(latitude))"
    base_scale = f"{literal(_EQUATOR_METRES)} * (1 + pow({meridian_offset}, 2) / 2) / sqrt({ellipsoid_factor})"
    return {
        "lon_metres": f"{base_scale} * cos(radians(latitude))",
        "lat_metres": f"{base_scale} * {literal(1 - _SQUARED_ECCENTRICITY)} / {ellipsoid_factor}",
    }


def _planar_error_bound() -> str:
    """Return SQL for the planar approximation's maximum error in metres, null where the approximation is not valid.

    The bound covers scale error and the error from ignoring meridian convergence, which grows with the extent squared.
    """
    x_extent = "greatest(path_east - centre_lon, centre_lon - path_west) * lon_metres"
    y_extent = "greatest(path_north - latitude, latitude - path_south) * lat_metres"
    curvature = f"(1 + abs(tan(radians(latitude)))) / {literal(SPHERE_RADIUS_M)}"
    near_meridian = (
        f"abs(longitude - {central_meridian('centre_zone')}) <= {_FLAT_MAX_DEGREES_OFF}"
    )
    extent = f"({x_extent} + {y_extent})"
    return f"""IF(
        {near_meridian} AND {extent} < {_FLAT_MAX_EXTENT_M},
        {literal(_FLAT_SCALE_ERROR)} * delay_length_m + pow({extent}, 2) * {curvature}, NULL)"""
