"""DuckDB SQL equivalents of the backtest and sensitivity jobs, recomputing the estimate for each scenario."""

from tailback.plans.common_sql import DATE, LATEST_DATE, to_utc
from tailback.plans.estimates_sql import (
    ESTIMATE,
    ESTIMATE_ROUTE_DELAYS,
    INPUTS,
    OBSERVATIONS,
    RATES,
    ROUTE_INCIDENT_DAYS,
    DAY_MATCH_CONDITION,
    SCORES,
    STEPS,
    WIDE_BAND,
    pairs,
    points,
)

_DEPART_DATE = f"{to_utc('depart_time')}::DATE"

_PREDICTIONS = " UNION ALL ".join(
    f"""(
    WITH routes AS (FROM planned_routes WHERE {_DEPART_DATE} = {LATEST_DATE} - {days_back}),
    history AS (FROM incident_history WHERE {DATE} < {LATEST_DATE} - {days_back}), {ESTIMATE}
    SELECT route_id, {_DEPART_DATE} AS observed_date, delay_s AS predicted_s FROM totals)"""
    for days_back in range(7)
)

BACKTEST_ROUTE_ESTIMATES = f"""
SELECT route_id, predicted_s, coalesce(sum(delay_s), 0) AS observed_s, count(jam_type) AS observed_incidents
FROM ({_PREDICTIONS}) LEFT JOIN ({ROUTE_INCIDENT_DAYS}) USING (route_id, observed_date) GROUP BY ALL"""

_WIDE_CLUSTERS = f"""
WITH {INPUTS}, {STEPS}, {RATES}, {OBSERVATIONS}, {points()}, {pairs(f'{WIDE_BAND} AND {DAY_MATCH_CONDITION}')}, {SCORES}
SELECT * FROM clusters"""

ESTIMATE_SENSITIVITY = f"""
WITH cases AS (FROM unnest(['standard', 'wide']) bands(band), unnest([0, 5, 10, 20, 50, 100]) chances(min_chance)),
scored AS (
    SELECT 'standard' AS band, * FROM ({ESTIMATE_ROUTE_DELAYS}) UNION ALL SELECT 'wide', * FROM ({_WIDE_CLUSTERS})),
per_route AS (
    SELECT band, min_chance, route_id, count(*) AS met, coalesce(sum(delay_time_s), 0) AS delay_s
    FROM cases JOIN scored USING (band) WHERE chance >= min_chance GROUP BY ALL)
SELECT band, min_chance, coalesce(sum(met), 0)::BIGINT AS clusters, count(*) FILTER (delay_s > 0) AS delayed_routes,
    coalesce(sum(delay_s), 0)::BIGINT AS total_delay_s, greatest(max(delay_s), 0)::BIGINT AS max_delay_s
FROM cases LEFT JOIN per_route USING (band, min_chance) GROUP BY ALL"""
