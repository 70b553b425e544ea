"""Map projections and great-circle distances.

The Transverse Mercator projection uses the Krueger series as given by Karney, "Transverse Mercator with an
accuracy of a few nanometers" (2011). The forward and inverse transforms are each split into two steps at the angles
``xi`` and ``eta``, which the series reference many times: bind them to columns or lambda variables between steps.
"""

import math
from collections.abc import Sequence

from tailback.functions.sql import literal

# WGS84 ellipsoid axes and UTM grid constants, in metres.
SEMI_MAJOR_M = 6378137.0
SEMI_MINOR_M = 6356752.314
UTM_SCALE = 0.9996
FALSE_EASTING_M = 500_000
FALSE_NORTHING_M = 10_000_000

# The SRID of a UTM zone is its hemisphere's base plus the zone number (1 to 60).
NORTH_SRID_BASE = 32600
SOUTH_SRID_BASE = 32700
UTM_ZONES = 60

MERCATOR_MAX_LATITUDE = 89.5
SPHERE_RADIUS_M = 6371000.0

_ECCENTRICITY = math.sqrt(1 - (SEMI_MINOR_M / SEMI_MAJOR_M) ** 2)
_N = (SEMI_MAJOR_M - SEMI_MINOR_M) / (SEMI_MAJOR_M + SEMI_MINOR_M)
_SCALED_RECTIFYING_RADIUS_M = (
    UTM_SCALE * SEMI_MAJOR_M / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
)

# Series coefficients in the third flattening. The truncation error is less than 0.2 mm.
_FORWARD_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
)
_INVERSE_COEFFICIENTS = (
    _N / 2 - 2 * _N**2 / 3 + 37 * _N**3 / 96 - _N**4 / 360,
    _N**2 / 48 + _N**3 / 15 - 437 * _N**4 / 1440,
    17 * _N**3 / 480 - 37 * _N**4 / 840,
)
_CONFORMAL_TO_GEODETIC_COEFFICIENTS = (
    2 * _N - 2 * _N**2 / 3 - 2 * _N**3 + 116 * _N**4 / 45,
    7 * _N**2 / 3 - 8 * _N**3 / 5 - 227 * _N**4 / 45,
    56 * _N**3 / 15 - 136 * _N**4 / 35,
    4279 * _N**4 / 630,
)


def in_utm_range(lon: str, lat: str) -> str:
    """Check whether a position is within the area covered by UTM zones."""
    return f"({lon} >= -180 AND {lon} <= 180 AND {lat} >= -80 AND {lat} <= 84)"


def covering_zone(lon: str) -> str:
    """Return the lowest UTM zone that covers a longitude. A boundary belongs to the zone west of it."""
    return f"int(greatest(1, ceil(({lon} + 180) / 6)))"


def conventional_zone(lon: str) -> str:
    """Return the standard UTM zone of a longitude. A boundary belongs to the zone east of it."""
    return f"int(least({UTM_ZONES}, floor(({lon} + 180) / 6) + 1))"


def central_meridian(zone: str) -> str:
    """Return the longitude of a UTM zone's central meridian."""
    return f"(6D * {zone} - 183)"


def zone_to_srid(zone: str, lat: str) -> str:
    """Return the SRID of a UTM zone in the hemisphere of ``lat``."""
    return f"bigint({zone} + IF({lat} < 0, {SOUTH_SRID_BASE}, {NORTH_SRID_BASE}))"


def srid_to_zone(srid: str) -> str:
    """Return the UTM zone of an SRID, or null for a non-UTM coordinate system."""
    return f"""int(CASE
        WHEN {srid} BETWEEN {NORTH_SRID_BASE + 1} AND {NORTH_SRID_BASE + UTM_ZONES} THEN {srid} - {NORTH_SRID_BASE}
        WHEN {srid} BETWEEN {SOUTH_SRID_BASE + 1} AND {SOUTH_SRID_BASE + UTM_ZONES} THEN {srid} - {SOUTH_SRID_BASE}
        END)"""


def degrees_to_angles(lon: str, lat: str, zone: str) -> dict[str, str]:
    """Compute ``xi`` and ``eta`` of a position relative to a zone's central meridian (projection step 1)."""
    sin_lat = f"sin(radians({lat}))"
    eccentricity = literal(_ECCENTRICITY)
    isometric_lat = (
        f"(atanh({sin_lat}) - {eccentricity} * atanh({eccentricity} * {sin_lat}))"
    )
    delta_lon = f"radians({lon} - {central_meridian(zone)})"
    return {
        "xi": f"atan2(sinh({isometric_lat}), cos({delta_lon}))",
        "eta": f"atanh(sin({delta_lon}) / cosh({isometric_lat}))",
    }


def angles_to_metres(xi: str, eta: str) -> dict[str, str]:
    """Compute ``x`` east of the central meridian and ``y`` north of the equator (projection step 2)."""
    radius = literal(_SCALED_RECTIFYING_RADIUS_M)
    return {
        "x": f"{radius} * ({eta} + {_harmonic_series(_FORWARD_COEFFICIENTS, cos=xi, sinh=eta)})",
        "y": f"{radius} * ({xi} + {_harmonic_series(_FORWARD_COEFFICIENTS, sin=xi, cosh=eta)})",
    }


def metres_to_angles(x: str, y: str) -> dict[str, str]:
    """Invert ``angles_to_metres``."""
    scaled_y = f"({y}) / {literal(_SCALED_RECTIFYING_RADIUS_M)}"
    scaled_x = f"({x}) / {literal(_SCALED_RECTIFYING_RADIUS_M)}"
    return {
        "xi": f"{scaled_y} - {_harmonic_series(_INVERSE_COEFFICIENTS, sin=scaled_y, cosh=scaled_x)}",
        "eta": f"{scaled_x} - {_harmonic_series(_INVERSE_COEFFICIENTS, cos=scaled_y, sinh=scaled_x)}",
    }


def angles_to_degrees(xi: str, eta: str, zone: str) -> dict[str, str]:
    """Invert ``degrees_to_angles``, returning ``longitude`` (not wrapped at 180) and ``latitude``."""
    conformal_lat = f"asin(sin({xi}) / cosh({eta}))"
    return {
        "longitude": f"{central_meridian(zone)} + degrees(atan2(sinh({eta}), cos({xi})))",
        "latitude": f"degrees({conformal_lat} + {_harmonic_series(_CONFORMAL_TO_GEODETIC_COEFFICIENTS, sin=conformal_lat)})",
    }


def mercator_x(lon: str) -> str:
    """Convert a longitude to Web Mercator metres east of the prime meridian."""
    return f"({literal(SEMI_MAJOR_M)} * radians({lon}))"


def mercator_y(lat: str) -> str:
    """Convert a latitude to Web Mercator metres north of the equator, clamping it as the poles map to infinity."""
    clamped_lat = f"signum({lat}) * least(abs({lat}), {literal(MERCATOR_MAX_LATITUDE)})"
    return (
        f"(-{literal(SEMI_MAJOR_M)} * ln(tan(pi() / 4 - radians({clamped_lat}) / 2)))"
    )


def mercator_longitude(x: str) -> str:
    """Convert a Web Mercator ``x`` to a longitude, not wrapped at 180."""
    return f"degrees({x} / {literal(SEMI_MAJOR_M)})"


def mercator_latitude(y: str) -> str:
    """Convert a Web Mercator ``y`` to a latitude."""
    return f"degrees(pi() / 2 - 2 * atan(exp(-({y}) / {literal(SEMI_MAJOR_M)})))"


def to_cartesian(lon: str, lat: str) -> dict[str, str]:
    """Return geocentric ``x``, ``y`` and ``z`` in metres on a sphere, avoiding antimeridian and pole edge cases."""
    radius = literal(SPHERE_RADIUS_M)
    return {
        "x": f"{radius} * cos(radians({lat})) * cos(radians({lon}))",
        "y": f"{radius} * cos(radians({lat})) * sin(radians({lon}))",
        "z": f"{radius} * sin(radians({lat}))",
    }


def arc_to_chord(metres: float) -> float:
    """Convert a great-circle distance in metres to a chord length."""
    return 2 * SPHERE_RADIUS_M * math.sin(metres / (2 * SPHERE_RADIUS_M))


def chord_to_arc(chord: str) -> str:
    """Convert a chord length in metres to a great-circle distance."""
    diameter = literal(2 * SPHERE_RADIUS_M)
    return f"({diameter} * asin({chord} / {diameter}))"


def _harmonic_series(coefficients: Sequence[float], **factors: str) -> str:
    """Sum over j the j-th coefficient times the product of ``func(2j * angle)`` for each ``func=angle`` factor."""
    terms = (
        " * ".join(
            [
                literal(coefficient),
                *(f"{func}({2 * j} * {angle})" for func, angle in factors.items()),
            ]
        )
        for j, coefficient in enumerate(coefficients, start=1)
    )
    return f"({' + '.join(terms)})"
