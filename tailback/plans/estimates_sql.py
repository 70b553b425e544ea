"""Brute-force DuckDB SQL for the delay estimate: projects and measures every candidate without a grid index.

The CTE fragments read from ``routes`` and ``history``, so other queries can reuse them.
"""

from tailback.plans.common_sql import (
    CAN_DELAY,
    CELL_COLUMNS,
    DATE,
    IN_BOX,
    INCIDENT_ID,
    IN_MAP_BOUNDS,
    SEGMENT_DISTANCE,
    TYPE_NAME,
    UTC_TIME,
    in_map_bounds,
    project_to_utm,
    to_utc,
    zone,
)

INPUTS = "routes AS (FROM planned_routes), history AS (FROM incident_history)"

STEPS = f"""
steps AS (
    SELECT route_id, depart_time, leg_no::INTEGER AS leg_no, step_no::INTEGER AS step_no, step.duration_s,
        (sum(coalesce(step.duration_s, 0)) OVER (PARTITION BY route_id ORDER BY leg_no, step_no)
            - coalesce(step.duration_s, 0))::BIGINT AS offset_s,
        depart_time + to_microseconds(offset_s * 1000000) AS step_time,
        [v FOR v IN coalesce(step.path, []) IF {in_map_bounds('v.lon', 'v.lat')}] AS path
    FROM (
        SELECT *, generate_subscripts(leg.steps, 1) - 1 AS step_no, unnest(leg.steps) AS step
        FROM (SELECT route_id, depart_time, generate_subscripts(legs, 1) - 1 AS leg_no, unnest(legs) AS leg
            FROM routes)))"""

RATES = """
rates AS (
    SELECT severity, sum(delay_time_s) / nullif(sum(delay_length_m), 0) AS delay_per_meter
    FROM history WHERE delay_time_s <> 0 AND delay_length_m <> 0 GROUP BY severity)"""

OBSERVATIONS = f"""
observations AS MATERIALIZED (
    SELECT *, row_number() OVER () AS observation_no, {INCIDENT_ID} AS incident_id, {DATE} AS observed_date,
        if(delay_time_s > 0, delay_time_s, delay_per_meter * delay_length_m) AS delay_s
    FROM history LEFT JOIN rates USING (severity) WHERE {CAN_DELAY})"""

USABLE_SYSTEMS = """
usable_systems AS (
    FROM zone_catalog
    WHERE srs_id BETWEEN 32600 AND 32800
        AND srs_type = 'PROJECTED' AND round_earth = 'N' AND linear_unit LIKE 'met%')"""

CACHED_ZONES = f"""{USABLE_SYSTEMS},
cached_zones AS (
    SELECT o.*, l.srid AS cached, coalesce(l.srid, (SELECT min(srs_id) FROM usable_systems WHERE {IN_BOX})) AS srid
    FROM (SELECT *, {CELL_COLUMNS} FROM observations) o LEFT JOIN zone_lookup l USING (cell_x, cell_y))"""

# Requires the ``steps`` and ``points`` CTEs. A path's last vertex produces a zero-length segment.
SEGMENTS = f"""
segments AS (
    SELECT route_id, leg_no, step_no, offset_s, step_time, utm_zone, x AS x1, y AS y1,
        lead(x, 1, x) OVER along AS x2, lead(y, 1, y) OVER along AS y2
    FROM {project_to_utm('''
        SELECT * EXCLUDE (path), generate_subscripts(path, 1) AS vertex_no, unnest(path, recursive := true)
        FROM steps, (SELECT DISTINCT utm_zone FROM points)
        WHERE list_max([cos(radians(v.lon - (6 * utm_zone - 183))) FOR v IN path]) > 0.5''')}
    WINDOW along AS (PARTITION BY route_id, leg_no, step_no, utm_zone ORDER BY vertex_no))"""


def points(source: str = "observations", utm_zone: str = zone("longitude")) -> str:
    """Build the ``points`` CTE (in-bounds rows projected to UTM) and the step ``segments`` CTE for the same zones."""
    zoned_sql = f"SELECT *, longitude AS lon, latitude AS lat, {utm_zone} AS utm_zone FROM {source} WHERE {IN_MAP_BOUNDS}"
    return f"points AS (FROM {project_to_utm(zoned_sql)}), {SEGMENTS}"


def pairs(condition: str) -> str:
    """Build the ``pairs`` CTE, joining steps to points that meet ``condition`` and lie within ``delay_length_m``."""
    return f"""
pairs AS (
    SELECT DISTINCT route_id, leg_no, step_no, offset_s, step_time, points.*
    FROM segments JOIN points USING (utm_zone)
    WHERE {condition} AND {SEGMENT_DISTANCE} < delay_length_m)"""


_STEP_TIME_UTC = to_utc("step_time")
_MINUTES_APART = f"abs(60 * (hour({_STEP_TIME_UTC}) - hour({UTC_TIME})) + minute({_STEP_TIME_UTC}) - minute({UTC_TIME}))"
STANDARD_BAND = f"hour({_STEP_TIME_UTC}) = hour({UTC_TIME}) AND minute({_STEP_TIME_UTC}) - minute({UTC_TIME}) BETWEEN -1 AND 1"
WIDE_BAND = f"{_MINUTES_APART} NOT BETWEEN 5 AND 1435"
DAY_MATCH_CONDITION = f"""if(
    jam_type IN (7, 9),
    request_time < step_time AND observed_date IN ({_STEP_TIME_UTC}::DATE, {_STEP_TIME_UTC}::DATE - 1, (SELECT max({DATE}) FROM history)),
    (isodow(observed_date) <= 5) = (isodow({_STEP_TIME_UTC}) <= 5))"""

SCORES = f"""
incident_days AS (
    SELECT route_id, observed_date, jam_type, incident_id, min(offset_s) AS min_offset_s,
        CASE
            WHEN isodow(observed_date) = isodow(min({_STEP_TIME_UTC})) THEN 1
            WHEN jam_type IN (7, 9) THEN if(isodow(observed_date) <= 5, 5 / 7, 2 / 7)
            ELSE if(isodow(observed_date) <= 5, 1 / 5, 1 / 2) END AS weekday_factor,
        avg(severity) AS severity, avg(longitude) AS longitude, avg(latitude) AS latitude,
        avg(delay_length_m) AS length_m, avg(delay_s) AS delay_s
    FROM pairs GROUP BY route_id, observed_date, jam_type, incident_id),
cell_days AS (
    SELECT route_id, observed_date, jam_type, cell_x, cell_y, count(*) AS incidents,
        avg(weekday_factor) AS weekday_factor, avg(severity) AS severity, avg(longitude) AS longitude,
        avg(latitude) AS latitude, avg(length_m) AS length_m, sum(delay_s) AS delay_s
    FROM (SELECT *, {CELL_COLUMNS} FROM incident_days) GROUP BY ALL),
cells AS (
    SELECT route_id, jam_type, cell_x, cell_y, count(*) AS n_days,
        avg(weekday_factor) * 100
            * if(jam_type IN (7, 9), 1, count(*) / max(count(*)) OVER (PARTITION BY route_id, jam_type)) AS raw_chance,
        avg(severity) AS severity, avg(longitude) AS longitude, avg(latitude) AS latitude,
        avg(length_m) AS length_m, avg(delay_s) AS delay_s
    FROM cell_days GROUP BY route_id, jam_type, cell_x, cell_y),
clusters AS (
    SELECT route_id, jam_type, cell_x, cell_y, {TYPE_NAME} AS type_name, n_days,
        round(round(severity, 6))::INTEGER AS severity, longitude, latitude,
        ceil(round(delay_s * raw_chance / 100, 6))::BIGINT AS delay_time_s,
        ceil(round(length_m, 6))::BIGINT AS delay_length_m,
        floor(round(raw_chance, 6))::INTEGER AS chance,
        row_number() OVER (PARTITION BY route_id ORDER BY delay_length_m DESC, jam_type, cell_x, cell_y)::INTEGER
            AS cluster_no
    FROM cells),
likely AS (FROM clusters WHERE chance >= 10)"""

MATCHES = f"{RATES}, {OBSERVATIONS}, {points()}, {pairs(f'{STANDARD_BAND} AND {DAY_MATCH_CONDITION}')}"

ESTIMATE = f"""{STEPS}, {MATCHES}, {SCORES},
totals AS (
    SELECT * EXCLUDE (legs),
        (SELECT coalesce(sum(duration_s), 0) FROM steps s WHERE s.route_id = r.route_id)::BIGINT AS base_duration_s,
        (SELECT coalesce(sum(delay_time_s), 0) FROM likely c WHERE c.route_id = r.route_id)::BIGINT AS delay_s
    FROM routes r)"""


def _format_duration(seconds: str) -> str:
    hours = f"greatest({seconds}, 0) // 3600"
    minutes = f"greatest({seconds}, 0) % 3600 // 60"
    return f"""if({hours} > 0, ({hours}) || ' hr ', '')
        || CASE WHEN {minutes} = 0 THEN '0:' WHEN {hours} > 0 THEN printf('%02d min ', {minutes})
            ELSE ({minutes}) || ' min ' END
        || printf('%02d sec', greatest({seconds}, 0) % 60)"""


SCHEDULE_ROUTE_STEPS = f"""
WITH {INPUTS}, {STEPS}
SELECT route_id, leg_no, step_no, duration_s, offset_s, step_time, (dayofweek({_STEP_TIME_UTC}) + 1)::INTEGER AS day_of_week,
    isodow({_STEP_TIME_UTC}) <= 5 AS is_weekday, (hour({_STEP_TIME_UTC}) * 60 + minute({_STEP_TIME_UTC}))::INTEGER AS minute_of_day,
    len(path)::INTEGER AS vertices
FROM steps"""

DELAY_RATES_BY_SEVERITY = """
SELECT severity, count(*) AS observations, sum(delay_time_s)::BIGINT AS total_delay_s,
    sum(delay_length_m)::BIGINT AS total_length_m, total_delay_s / nullif(total_length_m, 0) AS delay_per_meter
FROM incident_history WHERE delay_time_s <> 0 AND delay_length_m <> 0 GROUP BY severity"""

_OBSERVATION_COLUMNS = "request_time, jam_id, incident_id, jam_type, severity, longitude, latitude, delay_length_m, delay_s"

PREPARE_INCIDENTS = f"""
WITH {INPUTS}, {RATES}, {OBSERVATIONS} SELECT {_OBSERVATION_COLUMNS}, delay_time_s <= 0 AS imputed FROM observations"""

MATCH_STEPS_TO_INCIDENTS = f"""
WITH {INPUTS}, {ESTIMATE} SELECT route_id, leg_no, step_no, offset_s, {_OBSERVATION_COLUMNS} FROM pairs"""

STEP_MATCH_COVERAGE = f"""
WITH {INPUTS}, {ESTIMATE}
SELECT route_id, leg_no, step_no, count(*) FILTER (jam_type NOT IN (7, 9)) AS recurring_pairs,
    count(*) FILTER (jam_type IN (7, 9)) AS roadwork_pairs, count(DISTINCT incident_id) AS incidents,
    count(DISTINCT observed_date) AS n_days, max(request_time) AS last_observed
FROM steps LEFT JOIN pairs USING (route_id, leg_no, step_no) GROUP BY ALL"""

STEPS_WITHOUT_HISTORY = f"""
WITH {INPUTS}, {ESTIMATE}
SELECT route_id, leg_no, step_no, step_time,
    CASE WHEN step_time IS NULL THEN 'no time' WHEN len(path) = 0 THEN 'no path' ELSE 'no observations' END AS reason
FROM steps ANTI JOIN pairs USING (route_id, leg_no, step_no)"""

ROUTE_INCIDENT_DAYS = f"WITH {INPUTS}, {ESTIMATE} SELECT * FROM incident_days"

ROUTE_CELL_DAYS = f"WITH {INPUTS}, {ESTIMATE} SELECT * FROM cell_days"

ESTIMATE_ROUTE_DELAYS = f"WITH {INPUTS}, {ESTIMATE} SELECT * FROM clusters"

ESTIMATE_WITH_STORED_LOOKUPS = f"""
WITH {INPUTS}, {STEPS}, rates AS (SELECT severity::INTEGER AS severity, delay_per_meter FROM stored_rates),
{OBSERVATIONS}, {CACHED_ZONES},
{points('(FROM cached_zones WHERE srid // 100 IN (326, 327) AND srid % 100 BETWEEN 1 AND 60)', 'srid % 100')},
{pairs(f'{STANDARD_BAND} AND {DAY_MATCH_CONDITION}')}, {SCORES}
SELECT * FROM clusters"""

ROUTE_TRAVEL_ADVISORIES = f"""
WITH {INPUTS}, {ESTIMATE}
SELECT route_id, base_duration_s, delay_s, base_duration_s + delay_s AS total_duration_s,
    if(
        delay_s > 0,
        ['Route may be delayed by ' || {_format_duration('delay_s')} || ' due to traffic conditions',
            'Estimated total travel time is ' || {_format_duration('total_duration_s')}],
        ['No expected delays on route']) AS messages
FROM totals"""

ROUTE_DELAY_MAP_LAYER = f"""
WITH {INPUTS}, {ESTIMATE}
SELECT route_id, cluster_no, type_name, longitude, latitude, delay_time_s, delay_length_m AS radius_m,
    0.5e0 * chance / 100 AS opacity,
    CASE severity WHEN 1 THEN 'yellow' WHEN 2 THEN 'orange' WHEN 3 THEN 'red' WHEN 4 THEN 'white' END AS color
FROM likely"""
