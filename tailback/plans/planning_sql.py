"""DuckDB SQL equivalents of the trip-planning jobs."""

from tailback.plans.common_sql import DATE, LATEST_DATE, SEGMENT_DISTANCE, to_utc
from tailback.plans.estimates_sql import (
    ESTIMATE,
    ESTIMATE_ROUTE_DELAYS,
    INPUTS,
    OBSERVATIONS,
    RATES,
    STEPS,
    pairs,
    points,
)

_DEPART_TIME_UTC = to_utc("depart_time")

RANK_ROUTE_ALTERNATIVES = f"""
WITH {INPUTS}, {ESTIMATE}
SELECT route_id, trip_id, base_duration_s, delay_s, base_duration_s + delay_s AS total_duration_s,
    row_number() OVER (PARTITION BY trip_id ORDER BY total_duration_s, alternative_no, route_id)::INTEGER AS rank_no,
    row_number() OVER (PARTITION BY trip_id ORDER BY base_duration_s, alternative_no, route_id)::INTEGER
        AS base_rank_no,
    total_duration_s - min(total_duration_s) OVER (PARTITION BY trip_id) AS extra_s
FROM totals WHERE depart_time IS NOT NULL AND route_id IN (SELECT route_id FROM steps)"""

BEST_DEPARTURE_TIME = f"""
WITH history AS (FROM incident_history),
routes AS (
    SELECT [p.route_id, shift] AS route_id, p.depart_time + to_minutes(shift) AS depart_time, legs, shift
    FROM planned_routes p, range(-30, 31, 10) shifts(shift) WHERE p.depart_time IS NOT NULL),
{ESTIMATE}
SELECT totals.route_id[1] AS route_id, first(shift ORDER BY delay_s, abs(shift), shift)::INTEGER AS best_shift_min,
    first(depart_time ORDER BY delay_s, abs(shift), shift) AS best_depart_time, min(delay_s) AS best_delay_s,
    max(delay_s) FILTER (shift = 0) AS planned_delay_s, max(delay_s) AS worst_delay_s
FROM totals GROUP BY 1"""

WEEKLY_COMMUTE_OUTLOOK = f"""
WITH history AS (FROM incident_history),
dates AS (SELECT n, {LATEST_DATE} + n::INTEGER AS travel_date FROM range(1, 8) days(n)),
routes AS (
    SELECT [p.route_id, n] AS route_id, travel_date, legs,
        p.depart_time + to_hours(24 * (travel_date - {to_utc('p.depart_time')}::DATE)) AS depart_time
    FROM planned_routes p, dates WHERE alternative_no = 0 AND p.depart_time IS NOT NULL AND travel_date IS NOT NULL),
{ESTIMATE}
SELECT t.route_id[1] AS route_id, travel_date, count(chance) AS clusters, delay_s,
    coalesce(sum(delay_time_s) FILTER (jam_type IN (7, 9)), 0)::BIGINT AS roadwork_delay_s,
    base_duration_s + delay_s AS total_duration_s
FROM totals t LEFT JOIN likely c ON c.route_id = t.route_id
GROUP BY t.route_id, travel_date, delay_s, base_duration_s"""

ALTERNATIVE_ROUTE_OVERLAP = f"""
WITH {INPUTS}, {ESTIMATE},
pieces AS (
    SELECT DISTINCT route_id, path[i] AS head, path[i + 1] AS tail
    FROM (SELECT *, generate_subscripts(path, 1) AS i FROM steps) WHERE i < len(path) AND path[i] <> path[i + 1]),
sizes AS (SELECT route_id, trip_id, count(head) AS pieces FROM routes LEFT JOIN pieces USING (route_id) GROUP BY ALL),
same_road AS (
    SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS shared
    FROM pieces a JOIN pieces b USING (head, tail) GROUP BY ALL),
same_delay AS (
    SELECT a.route_id AS route_a, b.route_id AS route_b, count(*) AS met,
        sum(least(coalesce(a.delay_time_s, 0), coalesce(b.delay_time_s, 0))) AS delay_s
    FROM likely a JOIN likely b USING (jam_type, cell_x, cell_y) GROUP BY ALL)
SELECT route_a, route_b, trip_id, coalesce(shared, 0) AS shared_segments,
    shared_segments / nullif(pieces - shared_segments, 0) AS overlap,
    coalesce(met, 0) AS shared_clusters, coalesce(delay_s, 0)::BIGINT AS unavoidable_delay_s
FROM (
    SELECT a.route_id AS route_a, b.route_id AS route_b, trip_id, a.pieces + b.pieces AS pieces
    FROM sizes a JOIN sizes b USING (trip_id) WHERE a.route_id < b.route_id)
LEFT JOIN same_road USING (route_a, route_b) LEFT JOIN same_delay USING (route_a, route_b)"""

LOCATE_CLUSTERS_ALONG_ROUTES = f"""
WITH {INPUTS}, {STEPS}, {points(f'(FROM ({ESTIMATE_ROUTE_DELAYS}) WHERE chance >= 10)')},
distances AS (
    SELECT route_id, cluster_no, leg_no, step_no, step_time, {SEGMENT_DISTANCE} AS metres,
        min(metres) OVER (PARTITION BY route_id, cluster_no) AS nearest
    FROM points JOIN segments USING (route_id, utm_zone))
SELECT route_id, cluster_no, leg_no, step_no, step_time, round(nearest)::BIGINT AS distance_m
FROM distances WHERE metres <= nearest + 0.01
QUALIFY row_number() OVER (PARTITION BY route_id, cluster_no ORDER BY leg_no, step_no) = 1"""

ROUTE_DELAY_RELIABILITY = f"""
WITH {INPUTS}, {ESTIMATE},
daily AS (
    SELECT route_id, observed_date, coalesce(sum(delay_s) FILTER (jam_type NOT IN (7, 9)), 0) AS delay
    FROM routes JOIN (SELECT DISTINCT {DATE} AS observed_date FROM history)
        ON (isodow(observed_date) <= 5) = (isodow({_DEPART_TIME_UTC}) <= 5)
    LEFT JOIN incident_days USING (route_id, observed_date) GROUP BY ALL)
SELECT route_id, count(*) AS n_days, count(*) FILTER (delay > 0) AS delayed_days, avg(delay) AS mean_delay_s,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS p50_delay_s,
    list(delay ORDER BY delay)[(9 * count(*) + 9) // 10] AS p90_delay_s, max(delay) AS max_delay_s
FROM daily GROUP BY route_id"""

MOST_DISRUPTIVE_INCIDENTS = f"""
WITH {INPUTS}, {ESTIMATE}
SELECT jam_type,
    row_number() OVER (PARTITION BY jam_type ORDER BY trips DESC, routes DESC, incident_id)::INTEGER AS rank_no,
    * EXCLUDE (jam_type)
FROM (
    SELECT jam_type, incident_id, count(DISTINCT trip_id) AS trips, count(DISTINCT route_id) AS routes,
        count(DISTINCT observed_date) AS n_days, sum(delay_s) AS total_delay_s
    FROM incident_days JOIN planned_routes USING (route_id) WHERE incident_id IS NOT NULL GROUP BY ALL)
QUALIFY rank_no <= 25"""

REGION_TRIP_FLOWS = f"""
WITH {INPUTS}, {ESTIMATE},
courses AS (SELECT route_id, flatten(list(path ORDER BY leg_no, step_no)) AS v FROM steps GROUP BY route_id)
SELECT a.region_id AS origin_region_id, b.region_id AS destination_region_id, count(*) AS routes,
    count(*) FILTER (delay_s > 0) AS delayed_routes, avg(base_duration_s) AS mean_base_s, avg(delay_s) AS mean_delay_s
FROM totals JOIN courses USING (route_id)
JOIN region_boxes a ON v[1].lon BETWEEN a.min_lon AND a.max_lon AND v[1].lat BETWEEN a.min_lat AND a.max_lat
JOIN region_boxes b ON v[-1].lon BETWEEN b.min_lon AND b.max_lon AND v[-1].lat BETWEEN b.min_lat AND b.max_lat
WHERE alternative_no = 0 AND depart_time IS NOT NULL AND NOT a.polled AND NOT b.polled GROUP BY ALL"""

# ``pairs`` joins every step, upcoming or not, to each closure within range of it.
CLOSED_STEPS = f"""{INPUTS}, {STEPS}, {RATES}, {OBSERVATIONS},
{points(f'(FROM observations WHERE severity = 4 AND incident_id IS NOT NULL AND observed_date = {LATEST_DATE})')},
{pairs('true')}"""

ROUTE_CLOSURE_WARNINGS = f"""
WITH {CLOSED_STEPS}
SELECT route_id, incident_id, min(leg_no) AS leg_no, first(step_no ORDER BY leg_no, step_no) AS step_no,
    count(DISTINCT [leg_no, step_no]) AS steps, max(request_time) AS last_seen
FROM pairs JOIN routes USING (route_id) WHERE {_DEPART_TIME_UTC}::DATE >= {LATEST_DATE} GROUP BY route_id, incident_id"""
