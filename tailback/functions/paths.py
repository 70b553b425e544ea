"""Expressions over paths (arrays of ``lon``, ``lat``) and tracks (paths projected to ``x``, ``y`` in metres)."""

from tailback.functions.geodesy import angles_to_metres, degrees_to_angles, in_utm_range
from tailback.functions.sql import literal, named_struct

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_VERTEX = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
# Possessive quantifiers prevent a regex stack overflow on lines with many thousands of vertices.
_LINE_STRING = rf"(?i)\A\s*+LineString\s*+\({_VERTEX}(?:,{_VERTEX})*+\)\s*+\z"


def valid_vertices(path: str) -> str:
    """Return the vertices within UTM range, in order. A null path yields an empty array."""
    return f"filter(coalesce({path}, array()), v -> {in_utm_range('v.lon', 'v.lat')})"


def project_path(path: str, zone: str) -> str:
    """Project a path into a UTM zone. False easting and northing are omitted, so the track may cross the equator."""
    angles = f"transform({path}, v -> {named_struct(**degrees_to_angles('v.lon', 'v.lat', zone))})"
    return (
        f"transform({angles}, v -> {named_struct(**angles_to_metres('v.xi', 'v.eta'))})"
    )


def segments(vertices: str) -> str:
    """Return each pair of consecutive vertices of a path or track, as ``head`` and ``tail``."""
    end_vertices = f"slice({vertices}, 2, size({vertices}))"
    return f"transform({end_vertices}, (v, i) -> {named_struct(head=f'{vertices}[i]', tail='v')})"


def track_length(track: str) -> str:
    """Return the length of a track in metres."""
    return f"""aggregate(
        {segments(track)}, 0D, (total, s) -> total + hypot(s.tail.x - s.head.x, s.tail.y - s.head.y))"""


def distance_from_origin(track: str) -> str:
    """Return the planar distance from (0, 0) to a track, or null if it is empty. One vertex is treated as a point."""
    null_double = "double(NULL)"
    norm_sq = "v.x * v.x + v.y * v.y"
    # A segment is closer than both its endpoints only if the origin's projection falls between them.
    projects_onto_segment = f"last.x * v.x + last.y * v.y < least(last.norm, {norm_sq})"
    perpendicular_sq = "pow(last.x * v.y - last.y * v.x, 2) / (pow(v.x - last.x, 2) + pow(v.y - last.y, 2))"
    min_distance_sq = f"least(last.nearest, IF({projects_onto_segment}, {perpendicular_sq}, {norm_sq}))"
    return f"""aggregate(
        {track}, {named_struct(x=null_double, y=null_double, norm=null_double, nearest=null_double)},
        (last, v) -> {named_struct(x='v.x', y='v.y', norm=norm_sq, nearest=min_distance_sq)}, last -> sqrt(last.nearest))"""


def utm_distance(lon: str, lat: str, path: str, zone: str) -> str:
    """Return the planar distance in metres from a position to a path, both projected into a UTM zone."""
    projected = project_path(
        f"concat(array({named_struct(lon=lon, lat=lat)}), {path})", zone
    )
    centred = f"transform(slice(t, 2, size(t)), v -> {named_struct(x='v.x - t[0].x', y='v.y - t[0].y')})"
    return f"transform(array({projected}), t -> {distance_from_origin(centred)})[0]"


def path_to_wkt(path: str) -> str:
    """A path as ``LineString(lon lat, lon lat)``, or ``LineString EMPTY``."""
    vertices = f"transform({path}, v -> concat({format_coordinate('v.lon')}, ' ', {format_coordinate('v.lat')}))"
    return f"IF(size({path}) > 0, concat('LineString(', array_join({vertices}, ', '), ')'), 'LineString EMPTY')"


def wkt_to_path(wkt: str) -> str:
    """Parse a WKT LineString into a path. Null or malformed input yields an empty path."""
    coordinates = f"substring_index(substring_index({wkt}, '(', -1), ')', 1)"
    pairs = f"""transform(split({coordinates}, ','), pair -> regexp_extract_all(pair, {literal(r"\S+")}, 0))"""
    vertices = f"transform({pairs}, pair -> {named_struct(lon='double(pair[0])', lat='double(pair[1])')})"
    return f"IF({wkt} RLIKE {literal(_LINE_STRING)}, {vertices}, array())"


def format_coordinate(degrees: str) -> str:
    """Format a coordinate as its shortest string without an exponent or trailing zeros: ``12``, ``-0.0001``."""
    # Casting uses scientific notation for small numbers, so add decimal places until the value round-trips.
    min_decimals = f"int(-log10(abs({degrees})))"
    candidates = f"""transform(
        sequence({min_decimals}, {min_decimals} + 18), n -> format_string(concat('%.', n, 'f'), {degrees}))"""
    return f"""CASE
        WHEN {degrees} = rint({degrees}) THEN string(bigint({degrees}))
        WHEN abs({degrees}) >= 1e-3 THEN string({degrees})
        ELSE filter({candidates}, text -> double(text) = {degrees})[0] END"""
