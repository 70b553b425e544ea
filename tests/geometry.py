"""NumPy reference implementation of planar geometry, using projection formulas independent of the library's."""

import numpy as np

SEMI_MAJOR_AXIS_M = 6378137.0
ECCENTRICITY = np.sqrt(1 - (6356752.314 / SEMI_MAJOR_AXIS_M) ** 2)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(16)


def utm_zone(lon: float) -> int:
    return max(1, int(np.ceil((lon + 180) / 6)))


def project_to_utm(lon, lat, zone: int) -> np.ndarray:
    """Return UTM coordinates in metres as ``easting + 1j * northing``, without false easting or northing.

    Computes Transverse Mercator as the analytic continuation of meridian arc length to complex latitudes.
    """
    e = ECCENTRICITY
    lat_rad = np.radians(np.atleast_1d(lat))
    isometric_lat = np.arctanh(np.sin(lat_rad)) - e * np.arctanh(e * np.sin(lat_rad))
    complex_isometric_lat = isometric_lat + 1j * np.radians(
        (np.atleast_1d(lon) - (6 * zone - 183) + 180) % 360 - 180
    )
    sin_lat = np.tanh(complex_isometric_lat)
    for _ in range(8):
        sin_lat = np.tanh(complex_isometric_lat + e * np.arctanh(e * sin_lat))
    complex_lat = np.arcsin(sin_lat)
    nodes = np.outer(complex_lat, (_NODES + 1) / 2)
    arc = (
        0.9996
        * SEMI_MAJOR_AXIS_M
        * (1 - e**2)
        * complex_lat
        / 2
        * ((1 - (e * np.sin(nodes)) ** 2) ** -1.5 @ _WEIGHTS)
    )
    return arc.imag + 1j * arc.real


def project_path(path: list[dict], zone: int) -> np.ndarray:
    return project_to_utm(
        [vertex["lon"] for vertex in path], [vertex["lat"] for vertex in path], zone
    )


def segment_distances(points, starts, ends) -> np.ndarray:
    vectors = ends - starts
    fraction = ((points - starts) * np.conj(vectors)).real / np.maximum(
        np.abs(vectors) ** 2, 1e-30
    )
    return np.abs(starts + np.clip(fraction, 0, 1) * vectors - points)


def distance_to_path(lon: float, lat: float, path: list[dict], zone: int) -> float:
    vertices = project_path(path, zone)
    return float(
        segment_distances(
            project_to_utm(lon, lat, zone),
            vertices,
            np.append(vertices[1:], vertices[-1]),
        ).min()
    )
