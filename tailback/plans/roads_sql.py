"""DuckDB SQL equivalents of the road reports."""

from tailback.plans.common_sql import DATE, HOUR, IN_BOX, UTC_TIME

UNIFY_ROAD_NAMES = """
SELECT spelling, mentions, first(spelling) OVER (PARTITION BY name ORDER BY mentions DESC, spelling) AS preferred,
    count(*) OVER (PARTITION BY name)::INTEGER AS variants
FROM (
    SELECT spelling, nfc_normalize(lower(trim(spelling, ' '))) AS name, count(*) AS mentions
    FROM (SELECT unnest([road, starting, ending]) AS spelling FROM incident_history)
    WHERE trim(spelling, ' ') <> '' GROUP BY spelling)"""

ROAD_WEEKLY_PROFILE = f"""
SELECT * EXCLUDE (delays), list_avg(delays) AS mean_delay_s, delays[(len(delays) + 1) // 2] AS median_delay_s,
    delays[(9 * len(delays) + 9) // 10] AS p90_delay_s
FROM (
    SELECT road, (dayofweek({UTC_TIME}) + 1)::INTEGER AS day_of_week, {HOUR} AS hour_of_day, count(*) AS observations,
        count(DISTINCT {DATE}) AS n_days, avg(severity) AS mean_severity,
        list(delay_time_s ORDER BY delay_time_s) FILTER (delay_time_s > 0) AS delays
    FROM incident_history WHERE jam_type = 6 AND road <> '' GROUP BY ALL)"""

WORST_ROADS_BY_REGION = f"""
WITH totals AS (
    SELECT region_id, date_trunc('week', {UTC_TIME})::DATE AS week_start, road,
        sum(delay_time_s)::BIGINT AS total_delay_s
    FROM incident_history JOIN region_boxes ON {IN_BOX} WHERE polled AND delay_time_s > 0 AND road <> '' GROUP BY ALL)
SELECT region_id, week_start,
    row_number() OVER (PARTITION BY region_id, week_start ORDER BY total_delay_s DESC, road)::INTEGER AS rank_no,
    road, total_delay_s, total_delay_s / sum(total_delay_s) OVER (PARTITION BY region_id, week_start) AS delay_share,
    coalesce((
        SELECT p.total_delay_s FROM totals p
        WHERE p.region_id = t.region_id AND p.road = t.road AND p.week_start = t.week_start - 7), 0) AS previous_delay_s
FROM totals t QUALIFY rank_no <= 5"""

ROAD_DELAY_ANOMALIES = f"""
WITH totals AS (
    SELECT road, {DATE} AS observed_date, sum(delay_time_s)::BIGINT AS total_delay_s
    FROM incident_history WHERE delay_time_s > 0 AND road <> '' GROUP BY ALL),
judged AS (
    SELECT t.*, avg(coalesce(p.total_delay_s, 0)) AS baseline_mean_s,
        stddev_samp(coalesce(p.total_delay_s, 0)) AS baseline_sd_s
    FROM totals t CROSS JOIN range(1, 15) earlier(n)
    LEFT JOIN totals p ON p.road = t.road AND p.observed_date = t.observed_date - n::INTEGER
    WHERE t.observed_date >= (SELECT min({DATE}) FROM incident_history) + 14 GROUP BY ALL)
SELECT *, (total_delay_s - baseline_mean_s) / baseline_sd_s AS z_score FROM judged
WHERE baseline_sd_s > 0 AND z_score > 3"""

ROADS_JAMMED_TOGETHER = f"""
WITH jammed AS (
    SELECT *, count(*) OVER (PARTITION BY region_id, road) AS slots,
        count(DISTINCT slot) OVER (PARTITION BY region_id) AS region_slots
    FROM (
        SELECT DISTINCT region_id, road, floor(epoch(request_time) / 1800) AS slot
        FROM incident_history JOIN region_boxes ON {IN_BOX} WHERE polled AND jam_type = 6 AND road <> ''))
SELECT region_id, a.road AS road_a, b.road AS road_b, count(*) AS shared_slots, a.slots AS slots_a, b.slots AS slots_b,
    a.region_slots * count(*) / (a.slots * b.slots) AS lift
FROM jammed a JOIN jammed b USING (region_id, slot) WHERE a.road < b.road
GROUP BY region_id, a.road, b.road, a.slots, b.slots, a.region_slots"""
