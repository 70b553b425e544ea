"""DuckDB SQL equivalents of the streaming jobs' final tables, computed in one batch over all files."""

from tailback.plans.common_sql import CAN_DELAY, INCIDENT_ID
from tailback.plans.estimates_sql import OBSERVATIONS, RATES, STEPS, pairs, points
from tailback.plans.feed_sql import FEED, HISTORY_COLUMNS, INGEST_FEED_ARCHIVE
from tailback.plans.upkeep_sql import HISTORY_AND_FEED

INGEST_FEED_STREAM = INGEST_FEED_ARCHIVE

STREAM_DISTINCT_OBSERVATIONS = (
    f"WITH {FEED} SELECT DISTINCT region_id, {HISTORY_COLUMNS} FROM feed_rows"
)

STREAM_DELAY_RATES = f"""
WITH {HISTORY_AND_FEED}
SELECT severity, count(*) AS observations, sum(delay_time_s)::BIGINT AS total_delay_s,
    sum(delay_length_m)::BIGINT AS total_length_m, total_delay_s / nullif(total_length_m, 0) AS delay_per_meter
FROM history WHERE delay_time_s <> 0 AND delay_length_m <> 0 GROUP BY severity"""

STREAM_REGION_CONGESTION = f"""
WITH {FEED}
SELECT region_id, to_timestamp((epoch_ms(request_time) // 600000 - n) * 600) AS window_start, count(*) AS observations,
    count(*) FILTER (severity = 4) AS closures, max(delay_length_m) AS max_length_m,
    avg(delay_time_s) FILTER (delay_time_s > 0) AS mean_delay_s
FROM feed_rows, range(3) earlier(n) WHERE {CAN_DELAY} GROUP BY ALL"""

STREAM_FEED_HEALTH = f"""
WITH {FEED}
SELECT region_id, to_timestamp(epoch_ms(landed_at) // 3600000 * 3600) AS landed_hour,
    count(*) FILTER (status = 'ok') AS ok_files, count(*) FILTER (status = 'empty') AS empty_files,
    count(*) FILTER (status = 'rejected') AS rejected_files, sum(if(status = 'ok', len(emitted), 0))::BIGINT AS items,
    count(*) FILTER (lag_ms > 120000) AS late_files, max(lag_ms) AS max_lag_ms
FROM (SELECT *, floor((epoch_us(landed_at) - epoch_us(request_time)) / 1000)::BIGINT AS lag_ms FROM files)
GROUP BY ALL"""

STREAM_INCIDENT_EPISODES = f"""
WITH {FEED},
paused AS (
    SELECT *, {INCIDENT_ID} AS incident_id,
        epoch_ms(request_time)
            - lag(epoch_ms(request_time)) OVER (PARTITION BY region_id, incident_id ORDER BY request_time) AS pause
    FROM feed_rows WHERE jam_id IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (pause > 600000) OVER (PARTITION BY region_id, incident_id ORDER BY request_time)
        AS episode_no
    FROM paused)
SELECT region_id, incident_id, min(request_time) AS started_at, max(request_time) AS ended_at, count(*) AS observations,
    max(severity) AS peak_severity, max(delay_time_s) AS peak_delay_s
FROM numbered GROUP BY region_id, incident_id, episode_no"""

STREAM_SEVERITY_ESCALATIONS = f"""
WITH {FEED},
reports AS (
    SELECT region_id, jam_id, request_time, file_id, landed_at, max(severity) AS severity
    FROM feed_rows WHERE jam_id IS NOT NULL GROUP BY ALL),
accepted AS (
    FROM reports r WHERE NOT EXISTS (
        FROM reports e
        WHERE e.region_id = r.region_id AND e.jam_id = r.jam_id AND e.request_time >= r.request_time
            AND (e.landed_at, e.file_id) < (r.landed_at, r.file_id)))
SELECT region_id, jam_id, request_time, file_id,
    lag(severity) OVER (PARTITION BY region_id, jam_id ORDER BY request_time) AS old_severity, severity AS new_severity
FROM accepted QUALIFY new_severity > old_severity"""

# Requires the ``steps`` CTE. Defines ``points`` and ``segments`` for feed observations with a non-null ID.
LIVE_POINTS = f"{FEED}, history AS (FROM feed_rows WHERE jam_id IS NOT NULL), {RATES}, {OBSERVATIONS}, {points()}"

STREAM_ROUTE_ALERTS = f"""
WITH routes AS (FROM planned_routes), {STEPS}, {LIVE_POINTS},
{pairs('epoch_us(step_time) - epoch_us(request_time) BETWEEN 0 AND 1800000000')}
SELECT route_id, incident_id, min(request_time) AS first_seen, min(step_time) AS first_step_time,
    max(severity) AS max_severity, max(delay_time_s) AS max_delay_s
FROM pairs GROUP BY ALL"""
