"""DuckDB SQL equivalents of the geospatial jobs."""

from tailback.plans.common_sql import IN_BOX, IN_MAP_BOUNDS, project_to_utm, zone
from tailback.plans.estimates_sql import (
    CACHED_ZONES,
    INPUTS,
    OBSERVATIONS,
    RATES,
    STEPS,
    USABLE_SYSTEMS,
)

_POSITIONS = "positions AS (SELECT DISTINCT longitude, latitude FROM incident_history)"

INCIDENTS_IN_REGIONS = f"""
SELECT region_id, request_time, jam_id, jam_type, longitude, latitude
FROM incident_history JOIN region_boxes ON {IN_BOX}"""

ASSIGN_POSITION_ZONES = f"""
WITH {_POSITIONS}, {USABLE_SYSTEMS}
SELECT longitude, latitude, min(srs_id) AS srid, count(srs_id)::INTEGER AS candidates
FROM positions LEFT JOIN usable_systems ON {IN_BOX} GROUP BY ALL"""

LOOKUP_INCIDENT_ZONES = f"""
WITH {INPUTS}, {RATES}, {OBSERVATIONS}, {CACHED_ZONES}
SELECT request_time, jam_id, cell_x, cell_y, srid,
    CASE WHEN cached IS NOT NULL THEN 'lookup' WHEN srid IS NOT NULL THEN 'catalog' ELSE 'none' END AS found_in
FROM cached_zones"""

EXTEND_ZONE_LOOKUP = f"""
SELECT cell_x, cell_y, srid, false AS added FROM zone_lookup
UNION ALL
SELECT cell_x, cell_y, min(srid), true FROM ({LOOKUP_INCIDENT_ZONES}) ANTI JOIN zone_lookup USING (cell_x, cell_y)
GROUP BY cell_x, cell_y"""

_MERCATOR_Y = "round(-6378137 * ln(tan(pi() / 4 - radians(greatest(-89.5, least(89.5, {}))) / 2)), 3) + 0"

REGION_BOXES_TO_MERCATOR = f"""
SELECT region_id, round(6378137 * radians(min_lon), 3) AS min_x, {_MERCATOR_Y.format('min_lat')} AS min_y,
    round(6378137 * radians(max_lon), 3) AS max_x, {_MERCATOR_Y.format('max_lat')} AS max_y
FROM region_boxes"""

_ZONED_POSITIONS = f"""
SELECT *, longitude AS lon, latitude AS lat, least(60, floor((longitude + 180) / 6) + 1)::INTEGER AS utm_zone
FROM positions WHERE {IN_MAP_BOUNDS}"""

POSITIONS_TO_UTM = f"""
WITH {_POSITIONS}
SELECT longitude, latitude, utm_zone, lat < 0 AS south, x + 500000 AS easting, y + if(south, 10000000, 0) AS northing
FROM positions LEFT JOIN {project_to_utm(_ZONED_POSITIONS)} USING (longitude, latitude)"""

_ZONED_VERTICES = f"""
SELECT route_id, leg_no, step_no, {zone('path[1].lon')} AS utm_zone, if(path[1].lat < 0, 32700, 32600) AS srid_base,
    generate_subscripts(path, 1) AS vertex_no, unnest(path, recursive := true)
FROM steps"""

MEASURE_ROUTE_STEPS = f"""
WITH {INPUTS}, {STEPS},
pieces AS (
    SELECT route_id, leg_no, step_no, (srid_base + utm_zone)::BIGINT AS srid,
        sqrt((x - lag(x, 1, x) OVER along) ^ 2 + (y - lag(y, 1, y) OVER along) ^ 2) AS metres
    FROM {project_to_utm(_ZONED_VERTICES)} WINDOW along AS (PARTITION BY route_id, leg_no, step_no ORDER BY vertex_no))
SELECT route_id, leg_no, step_no, srid, sum(metres) AS length_m,
    if(duration_s > 0, 3.6 * sum(metres) / duration_s, NULL) AS speed_kmh
FROM steps LEFT JOIN pieces USING (route_id, leg_no, step_no) GROUP BY route_id, leg_no, step_no, srid, duration_s"""
