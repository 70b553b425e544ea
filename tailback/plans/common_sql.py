"""DuckDB expressions shared by the jobs' reference queries."""


def to_utc(timestamp: str) -> str:
    """Convert a timestamp to naive UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp}))"


def cell_index(degrees: str) -> str:
    return f"round(round({degrees} * 100, 6))::BIGINT"


def in_map_bounds(lon: str, lat: str) -> str:
    return f"({lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -80 AND 84)"


def zone(lon: str) -> str:
    return f"greatest(1, ceil(({lon} + 180) / 6))::INTEGER"


def haversine_distance(a: str, b: str) -> str:
    """Build an expression for the haversine distance in metres between the rows aliased ``a`` and ``b``."""
    return f"""2 * 6371000 * asin(sqrt(least(1, sin(radians({b}.latitude - {a}.latitude) / 2) ^ 2
        + cos(radians({a}.latitude)) * cos(radians({b}.latitude))
            * sin(radians({b}.longitude - {a}.longitude) / 2) ^ 2)))"""


def project_to_utm(query: str) -> str:
    """Build a subquery that adds UTM ``x`` and ``y`` (metres, no false origin) from ``lon``, ``lat`` and ``utm_zone``."""
    return f"""(
    SELECT * EXCLUDE (n, e, radius, a1, a2, a3, off, t, xi, eta),
        radius * (eta + a1 * cos(2 * xi) * sinh(2 * eta) + a2 * cos(4 * xi) * sinh(4 * eta)
            + a3 * cos(6 * xi) * sinh(6 * eta)) AS x,
        radius * (xi + a1 * sin(2 * xi) * cosh(2 * eta) + a2 * sin(4 * xi) * cosh(4 * eta)
            + a3 * sin(6 * xi) * cosh(6 * eta)) AS y
    FROM (
        SELECT *, atan2(t, cos(off)) AS xi, asinh(sin(off) / sqrt(t ^ 2 + cos(off) ^ 2)) AS eta
        FROM (
            SELECT *,
                (6378137 - 6356752.314e0) / (6378137 + 6356752.314e0) AS n,
                2 * sqrt(n) / (1 + n) AS e,
                0.9996e0 * 6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
                n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180 AS a1,
                13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440 AS a2,
                61 * n ^ 3 / 240 - 103 * n ^ 4 / 140 AS a3,
                radians(lon - (6 * utm_zone - 183)) AS off,
                sinh(asinh(tan(radians(lat))) - e * atanh(e * sin(radians(lat)))) AS t
            FROM ({query}))))"""


UTC_TIME = to_utc("request_time")
DATE = f"{UTC_TIME}::DATE"
HOUR = f"hour({UTC_TIME})::INTEGER"
IS_WEEKDAY = f"(isodow({UTC_TIME}) <= 5)"
LATEST_DATE = f"(SELECT max({DATE}) FROM incident_history)"
INCIDENT_ID = "regexp_replace(jam_id, '_[12]$', '')"
CAN_DELAY = "(jam_type NOT IN (1, 3, 13) AND delay_length_m > 0)"
IN_MAP_BOUNDS = in_map_bounds("longitude", "latitude")
CELL_COLUMNS = (
    f"{cell_index('longitude')} AS cell_x, {cell_index('latitude')} AS cell_y"
)
IN_BOX = (
    "longitude BETWEEN min_lon AND max_lon AND latitude BETWEEN min_lat AND max_lat"
)

TYPE_NAME = """CASE jam_type
    WHEN 1 THEN 'Unknown' WHEN 3 THEN 'Accident Cleared' WHEN 6 THEN 'Traffic Jam' WHEN 7 THEN 'Roadwork'
    WHEN 8 THEN 'Accident' WHEN 9 THEN 'Long Term Roadwork' WHEN 13 THEN 'Unknown' END"""

_SEGMENT_FRACTION = """greatest(0, least(1, coalesce(
    ((x - x1) * (x2 - x1) + (y - y1) * (y2 - y1)) / nullif((x2 - x1) ^ 2 + (y2 - y1) ^ 2, 0), 0)))"""
# Distance from the point (x, y) to the segment between (x1, y1) and (x2, y2).
SEGMENT_DISTANCE = f"sqrt((x1 + {_SEGMENT_FRACTION} * (x2 - x1) - x) ^ 2 + (y1 + {_SEGMENT_FRACTION} * (y2 - y1) - y) ^ 2)"
