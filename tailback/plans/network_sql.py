"""DuckDB SQL equivalents of the network summary jobs."""

from tailback.plans.common_sql import (
    CELL_COLUMNS,
    DATE,
    HOUR,
    INCIDENT_ID,
    IS_WEEKDAY,
    IN_MAP_BOUNDS,
)
from tailback.plans.estimates_sql import INPUTS, OBSERVATIONS, RATES

NETWORK_DELAY_HOTSPOTS = f"""
WITH {INPUTS}, {RATES}, {OBSERVATIONS},
incidents AS (
    SELECT observed_date, {IS_WEEKDAY} AS is_weekday, {HOUR} AS hour_of_day, jam_type, incident_id,
        avg(longitude) AS longitude, avg(latitude) AS latitude, avg(delay_s) AS delay_s
    FROM observations WHERE {IN_MAP_BOUNDS} GROUP BY ALL),
daily AS (SELECT {CELL_COLUMNS}, jam_type, is_weekday, hour_of_day, observed_date, sum(delay_s) AS delay_s
    FROM incidents GROUP BY ALL),
kinds AS (SELECT {IS_WEEKDAY} AS is_weekday, count(DISTINCT {DATE}) AS dates FROM history GROUP BY ALL)
SELECT cell_x, cell_y, jam_type, is_weekday, hour_of_day, count(*) AS n_days, count(*) / max(dates) AS frequency,
    avg(delay_s) AS mean_delay_s
FROM daily JOIN kinds USING (is_weekday) GROUP BY ALL"""

INCIDENT_MAP_TILES = f"""
SELECT zoom::INTEGER AS zoom, least(floor(2 ^ zoom * (longitude + 180) / 360), 2 ^ zoom - 1)::INTEGER AS tile_x,
    floor(2 ^ zoom * (1 - asinh(tan(radians(latitude))) / pi()) / 2)::INTEGER AS tile_y, count(*) AS observations,
    count(DISTINCT {INCIDENT_ID}) AS incidents, max(severity) AS max_severity,
    coalesce(sum(delay_time_s) FILTER (delay_time_s > 0), 0)::BIGINT AS total_delay_s
FROM incident_history, range(7, 15) zooms(zoom)
WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -85 AND 85 GROUP BY ALL"""

DELAY_SUMMARY_CUBE = f"""
SELECT jam_type, severity, is_weekday, hour_of_day, count(*) AS observations,
    count(DISTINCT {INCIDENT_ID}) AS incidents,
    count(*) FILTER (has_both) AS reported, avg(delay_time_s) FILTER (has_both) AS mean_delay_s,
    sum(delay_time_s) FILTER (has_both) / sum(delay_length_m) FILTER (has_both) AS delay_per_meter
FROM (
    SELECT *, {IS_WEEKDAY} AS is_weekday, {HOUR} AS hour_of_day, delay_time_s > 0 AND delay_length_m > 0 AS has_both
    FROM incident_history)
GROUP BY CUBE (jam_type, severity, is_weekday, hour_of_day) HAVING count(*) > 0"""

APPROX_BUSIEST_CELLS = f"""
SELECT cell_x, cell_y, count(*) AS observations FROM (SELECT {CELL_COLUMNS} FROM incident_history WHERE {IN_MAP_BOUNDS})
GROUP BY cell_x, cell_y QUALIFY 2000 * count(*) >= sum(count(*)) OVER ()"""
