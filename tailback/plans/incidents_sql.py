"""DuckDB SQL equivalents of the incident jobs."""

from tailback.plans.common_sql import (
    CELL_COLUMNS,
    DATE,
    INCIDENT_ID,
    LATEST_DATE,
    IN_MAP_BOUNDS,
    haversine_distance,
)

_HISTORY_WITH_INCIDENT_ID = f"""
identified AS (SELECT *, {INCIDENT_ID} AS incident_id, {DATE} AS observed_date FROM incident_history
    WHERE jam_id IS NOT NULL)"""

# Requires a bidirectional ``edges`` CTE. ``components`` labels each node with the minimum node ID in its component.
_CONNECTED_COMPONENTS = """
reachable(node, other) AS (SELECT a, a FROM edges UNION SELECT node, b FROM reachable JOIN edges ON other = a),
components AS (SELECT node, min(other) AS component FROM reachable GROUP BY node)"""

INCIDENT_EPISODES = f"""
WITH {_HISTORY_WITH_INCIDENT_ID},
paused AS (
    SELECT *, epoch_us(request_time) - lag(epoch_us(request_time)) OVER (PARTITION BY incident_id ORDER BY request_time)
        AS pause
    FROM identified),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600e6) OVER (PARTITION BY incident_id ORDER BY request_time) AS episode_no
    FROM paused)
SELECT incident_id, min(request_time) AS started_at, max(request_time) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_s, count(*) AS observations,
    count(DISTINCT request_time) AS polls, first(jam_type ORDER BY request_time, jam_type) AS first_type,
    max(severity) AS peak_severity, max(delay_length_m) AS peak_length_m, max(delay_time_s) AS peak_delay_s
FROM numbered GROUP BY incident_id, episode_no"""

INCIDENT_STATE_VERSIONS = """
WITH states AS (
    SELECT jam_id, request_time, severity, jam_type FROM incident_history WHERE jam_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY jam_id, request_time ORDER BY severity DESC, jam_type DESC) = 1),
marked AS (
    SELECT *, [severity, jam_type] IS DISTINCT FROM lag([severity, jam_type])
        OVER (PARTITION BY jam_id ORDER BY request_time)
        AS is_new
    FROM states),
numbered AS (
    SELECT *, (count(*) FILTER (is_new) OVER (PARTITION BY jam_id ORDER BY request_time))::INTEGER AS version_no
    FROM marked)
SELECT jam_id, version_no, jam_type, severity, min(request_time) AS valid_from,
    lead(min(request_time)) OVER (PARTITION BY jam_id ORDER BY version_no) AS valid_to,
    max(request_time) AS last_seen, count(*) AS polls
FROM numbered GROUP BY jam_id, version_no, jam_type, severity"""

ACCIDENT_CLEARANCE_TIMES = f"""
WITH {_HISTORY_WITH_INCIDENT_ID},
accidents AS (
    SELECT incident_id, min(request_time) AS reported_at, max(request_time) AS last_reported_at,
        max(severity) AS peak_severity, first(cause ORDER BY request_time, cause) FILTER (cause IS NOT NULL) AS cause
    FROM identified WHERE jam_type = 8 GROUP BY incident_id)
SELECT *, (epoch_us(cleared_at) - epoch_us(reported_at)) // 1000000 AS clearance_s
FROM (
    SELECT *, (
        SELECT min(request_time) FROM identified i
        WHERE i.incident_id = a.incident_id AND jam_type = 3 AND request_time > reported_at) AS cleared_at
    FROM accidents a)"""

DIRECTION_IMBALANCE = f"""
WITH {_HISTORY_WITH_INCIDENT_ID},
polls AS (
    SELECT incident_id, observed_date, request_time, right(jam_id, 2) AS ending, max(delay_time_s) AS delay
    FROM identified WHERE delay_time_s > 0 GROUP BY ALL)
SELECT incident_id, observed_date, count(*) AS shared_polls, avg(a.delay) AS mean_delay_1_s,
    avg(b.delay) AS mean_delay_2_s, max(abs(a.delay - b.delay)) AS max_gap_s,
    CASE WHEN sum(a.delay) > sum(b.delay) THEN 1 WHEN sum(a.delay) < sum(b.delay) THEN 2 ELSE 0 END AS worse_direction
FROM polls a JOIN polls b USING (incident_id, observed_date, request_time)
WHERE a.ending = '_1' AND b.ending = '_2' GROUP BY ALL"""

ROADWORK_CALENDAR = f"""
WITH {_HISTORY_WITH_INCIDENT_ID},
runs AS (
    SELECT *, observed_date - dense_rank() OVER (PARTITION BY incident_id ORDER BY observed_date)::INTEGER AS run
    FROM identified WHERE jam_type IN (7, 9))
SELECT incident_id, min(observed_date) AS first_date, max(observed_date) AS last_date,
    count(DISTINCT observed_date)::INTEGER AS n_days,
    (count(DISTINCT observed_date) FILTER (severity = 4))::INTEGER AS closed_days, bool_or(jam_type = 9) AS long_term,
    max(delay_length_m) AS max_length_m, max(observed_date) = {LATEST_DATE} AS ongoing
FROM runs GROUP BY incident_id, run"""

JAMS_AFTER_ACCIDENTS = f"""
WITH {_HISTORY_WITH_INCIDENT_ID},
onsets AS (
    SELECT *, epoch_us(request_time) AS micros FROM identified WHERE {IN_MAP_BOUNDS}
    QUALIFY row_number() OVER (
        PARTITION BY incident_id, jam_type, observed_date ORDER BY request_time, longitude, latitude) = 1)
SELECT a.incident_id AS accident_id, a.request_time AS accident_time, j.incident_id AS jam_incident_id,
    j.request_time AS jam_time, round({haversine_distance('a', 'j')})::BIGINT AS distance_m
FROM onsets a JOIN onsets j ON j.micros > a.micros AND j.micros <= a.micros + 1800000000
WHERE a.jam_type = 8 AND j.jam_type = 6 AND a.incident_id <> j.incident_id AND {haversine_distance('a', 'j')} <= 2000"""

ACCIDENT_BLACK_SPOTS = f"""
WITH RECURSIVE {_HISTORY_WITH_INCIDENT_ID},
accidents AS (
    FROM identified WHERE jam_type = 8 AND {IN_MAP_BOUNDS}
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY request_time, longitude, latitude) = 1),
near AS (
    SELECT p.incident_id AS a, q.incident_id AS b FROM accidents p JOIN accidents q ON {haversine_distance('p', 'q')} <= 200),
cores AS (SELECT a FROM near GROUP BY a HAVING count(*) >= 3),
edges AS (FROM near WHERE a IN (FROM cores) AND b IN (FROM cores)),
{_CONNECTED_COMPONENTS}
SELECT a AS incident_id, count(*) AS neighbours,
    CASE WHEN count(*) >= 3 THEN 'core' WHEN count(node) > 0 THEN 'border' ELSE 'noise' END AS role,
    min(component) AS spot_id
FROM near LEFT JOIN components ON node = b GROUP BY a"""

CONGESTION_AREAS = f"""
WITH RECURSIVE cells AS (
    SELECT cell_x, cell_y, [cell_x, cell_y] AS node, count(DISTINCT {DATE}) AS n_days
    FROM (SELECT *, {CELL_COLUMNS} FROM incident_history WHERE jam_type = 6 AND {IN_MAP_BOUNDS})
    GROUP BY cell_x, cell_y HAVING n_days >= 3),
edges AS (
    SELECT p.node AS a, q.node AS b
    FROM cells p JOIN cells q ON abs(p.cell_x - q.cell_x) <= 1 AND abs(p.cell_y - q.cell_y) <= 1),
{_CONNECTED_COMPONENTS}
SELECT cell_x, cell_y, n_days, component[1] AS area_x, component[2] AS area_y,
    count(*) OVER (PARTITION BY component) AS area_cells
FROM cells JOIN components USING (node)"""

QUEUE_CHAINS = f"""
WITH RECURSIVE stretches AS (
    SELECT request_time, road,
        {{'at': request_time, 'on': road, 'name': least(starting, ending)}} AS node,
        {{'at': request_time, 'on': road, 'name': greatest(starting, ending)}} AS far_end,
        max(delay_length_m) AS length_m, max(delay_time_s) AS delay_s
    FROM incident_history
    WHERE jam_type IN (6, 8) AND road <> '' AND starting <> '' AND ending <> '' AND starting <> ending GROUP BY ALL),
edges AS (SELECT node AS a, far_end AS b FROM stretches UNION ALL SELECT far_end, node FROM stretches),
{_CONNECTED_COMPONENTS}
SELECT request_time, road, component.name AS junction, count(*)::INTEGER AS stretches,
    sum(length_m)::BIGINT AS length_m, sum(delay_s)::BIGINT AS delay_s
FROM stretches JOIN components USING (node) GROUP BY ALL HAVING count(*) >= 2"""
