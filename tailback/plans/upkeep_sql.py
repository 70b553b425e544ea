"""DuckDB SQL equivalents of the table maintenance jobs."""

from tailback.plans.common_sql import DATE, LATEST_DATE, IN_MAP_BOUNDS, TYPE_NAME
from tailback.plans.estimates_sql import (
    ESTIMATE,
    INPUTS,
    RATES,
    ROUTE_TRAVEL_ADVISORIES,
)
from tailback.plans.feed_sql import FEED, HISTORY_COLUMNS

HISTORY_AND_FEED = f"{FEED}, history AS (FROM incident_history UNION ALL SELECT {HISTORY_COLUMNS} FROM feed_rows)"

# Stored rates expire after the first run. If there are none, that run builds the rates used by all three runs.
REFRESH_DELAY_RATES = f"""
WITH {INPUTS}, {RATES},
rebuild AS (
    SELECT if(count(*) > 0, 2, 1) AS first_run,
        coalesce(min(last_update) + INTERVAL 3600 SECOND,
            (SELECT max(request_time) FROM history) + INTERVAL 3599 SECOND) AS built_at
    FROM stored_rates)
SELECT 1 AS run_no, severity, delay_per_meter, last_update FROM stored_rates
UNION ALL
SELECT run_no, severity, delay_per_meter, built_at FROM rates, rebuild, unnest([1, 2, 3]) runs(run_no)
WHERE run_no >= first_run"""

BACKFILL_HISTORY = f"""
WITH {FEED},
added AS (
    SELECT * FROM feed_rows f
    WHERE NOT EXISTS (
        FROM incident_history h WHERE h.request_time = f.request_time AND h.jam_id IS NOT DISTINCT FROM f.jam_id)
    QUALIFY row_number() OVER (PARTITION BY request_time, jam_id ORDER BY file_id, item_no) = 1),
merged AS (
    SELECT request_time, delay_time_s, false AS is_new, false AS repairs FROM incident_history
    UNION ALL
    SELECT request_time, delay_time_s, true, request_time IN (SELECT request_time FROM incident_history) FROM added)
SELECT {DATE} AS request_date, count(*) FILTER (NOT is_new) AS stored_rows, count(*) FILTER (is_new) AS added_rows,
    coalesce(sum(delay_time_s) FILTER (is_new), 0)::BIGINT AS added_delay_s,
    count(DISTINCT request_time) FILTER (repairs) AS repaired_snapshots
FROM merged GROUP BY ALL"""

UPSERT_LATEST_INCIDENTS = f"""
WITH {HISTORY_AND_FEED}
SELECT jam_id, min(request_time) OVER (PARTITION BY jam_id) AS first_seen, request_time AS last_seen,
    jam_type, severity, delay_length_m, delay_time_s
FROM history WHERE jam_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY jam_id
    ORDER BY request_time DESC, delay_time_s DESC, delay_length_m DESC, severity DESC, jam_type DESC) = 1"""

COMPACT_HISTORY = f"""
SELECT *, request_date = {LATEST_DATE} AS is_latest
FROM (
    SELECT {DATE} AS request_date, count(*) AS observations, count(DISTINCT request_time) AS snapshots,
        count(DISTINCT jam_id) AS jam_ids, min(request_time) AS first_time, max(request_time) AS last_time,
        sum(delay_length_m)::BIGINT AS total_length_m, sum(delay_time_s)::BIGINT AS total_delay_s
    FROM incident_history GROUP BY ALL)"""

RESCORE_ROUTES_AFTER_INGEST = f"""
WITH routes AS (FROM planned_routes), {HISTORY_AND_FEED}, {ESTIMATE}
SELECT route_id, earlier.delay_s AS old_delay_s, totals.delay_s AS new_delay_s, new_delay_s - old_delay_s AS change_s,
    totals.base_duration_s + new_delay_s AS new_total_s
FROM totals JOIN ({ROUTE_TRAVEL_ADVISORIES}) earlier USING (route_id) WHERE change_s <> 0"""

LABEL_INCIDENT_HISTORY = f"""
SELECT request_time, jam_id, jam_type, {TYPE_NAME} AS type_name, severity,
    CASE severity
        WHEN 0 THEN 'No Delay' WHEN 1 THEN 'Slow Traffic' WHEN 2 THEN 'Queuing Traffic'
        WHEN 3 THEN 'Stationary Traffic' WHEN 4 THEN 'Closed' END AS severity_name
FROM incident_history"""

HISTORY_QUALITY_REPORT = f"""
SELECT {DATE} AS request_date, count(*) AS observations, count(*) - count(DISTINCT h) AS repeated_rows,
    count(*) FILTER (jam_id IS NULL OR jam_id = '') AS missing_id,
    count(*) FILTER (road IS NULL OR trim(road, ' ') = '') AS missing_road,
    count(*) FILTER (jam_type NOT IN (1, 3, 6, 7, 8, 9, 13)) AS unlisted_type,
    count(*) FILTER (severity NOT BETWEEN 0 AND 4) AS unlisted_severity,
    count(*) FILTER (NOT {IN_MAP_BOUNDS} OR (longitude = 0 AND latitude = 0)) AS bad_position,
    count(*) FILTER (delay_length_m <= 0) AS no_length, count(*) FILTER (delay_time_s <= 0) AS no_delay
FROM incident_history h GROUP BY ALL"""
