"""Tests that approximate results are within tolerance of the exact results."""

import math

import numpy as np
import pytest

from tailback.plans import evaluation, network
from tailback.plans.common_sql import DATE, IN_BOX, INCIDENT_ID, LATEST_DATE, to_utc
from tailback.plans.estimates_sql import ROUTE_TRAVEL_ADVISORIES
from tailback.plans.evaluation_sql import BACKTEST_ROUTE_ESTIMATES
from tests.building import at
from tests.comparing import (
    connect,
    collect_dicts,
    fetch_sql_rows,
    collect_sorted_tuples,
)

EXACT_PER_ROAD_SQL = f"""
SELECT road, count(*) AS observations, count(DISTINCT {INCIDENT_ID}) AS incidents
FROM incident_history WHERE jam_id IS NOT NULL AND road <> '' GROUP BY ROLLUP (road)"""

EXACT_ROLLING_SQL = f"""
WITH placed AS (
    SELECT region_id, {DATE} AS observed_date, {INCIDENT_ID} AS incident_id
    FROM incident_history JOIN region_boxes ON {IN_BOX} WHERE polled AND jam_id IS NOT NULL)
SELECT region_id, w.observed_date, count(*) AS observations, count(DISTINCT incident_id) AS incidents
FROM (SELECT DISTINCT region_id, observed_date FROM placed) w JOIN placed p USING (region_id)
WHERE w.observed_date - p.observed_date BETWEEN 0 AND 6 GROUP BY ALL"""


@pytest.fixture(params=["odd", "largest"])
def folder(request, data_dir, samples):
    return data_dir if request.param == "odd" else str(samples / "sf0.1")


@pytest.mark.parametrize(
    ("job", "exact"),
    [
        pytest.param(network.approx_distinct_incidents, EXACT_PER_ROAD_SQL, id="roads"),
        pytest.param(network.approx_rolling_incidents, EXACT_ROLLING_SQL, id="regions"),
    ],
)
def test_distinct_counts_are_within_five_percent(spark, folder, job, exact):
    def index_incident_counts(rows):
        return {tuple(row.values())[:-1]: row["incidents"] for row in rows}

    actual = index_incident_counts(collect_dicts(job(spark, folder)))
    expected = index_incident_counts(fetch_sql_rows(connect(folder), exact))
    assert actual == pytest.approx(expected, rel=0.05)


def test_delay_percentiles_are_within_rank_tolerance(spark, folder):
    delays_sql = """SELECT jam_type, severity, list_sort(list(delay_time_s))
        FROM incident_history WHERE delay_time_s > 0 GROUP BY ALL"""
    delays = {
        (jam_type, severity): values
        for jam_type, severity, values in connect(folder).sql(delays_sql).fetchall()
    }
    actual = collect_sorted_tuples(network.approx_delay_percentiles(spark, folder), "*")
    assert [row[:3] for row in actual] == sorted(
        (*group, len(values)) for group, values in delays.items()
    )
    for jam_type, severity, n, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * n))
            max_rank = math.ceil((quantile + 0.005) * n)
            assert estimate in delays[jam_type, severity][min_rank - 1 : max_rank]


def test_tuning_reproduces_backtest_and_reduces_holdout_error(
    spark, larger_dir, larger_duck
):
    mae_sql = f"""
        SELECT avg(abs(predicted_s - observed_s))
        FROM ({BACKTEST_ROUTE_ESTIMATES}) JOIN planned_routes USING (route_id),
            {LATEST_DATE} last(day)
        GROUP BY day - {to_utc('depart_time')}::DATE < 2 ORDER BY min(depart_time)"""
    ranked = sorted(
        collect_dicts(evaluation.tune_estimate_settings(spark, larger_dir)),
        key=lambda row: row["rank_no"],
    )
    (default,) = (row for row in ranked if row["is_default"])
    expected = [mae for (mae,) in larger_duck.sql(mae_sql).fetchall()]
    assert [default["tuning_mae_s"], default["holdout_mae_s"]] == pytest.approx(
        expected
    )
    assert [row["tuning_mae_s"] for row in ranked] == sorted(
        row["tuning_mae_s"] for row in ranked
    )
    assert ranked[0]["holdout_mae_s"] < default["holdout_mae_s"]

    no_delay_maes = [
        mae
        for (mae,) in larger_duck.sql(
            mae_sql.replace("predicted_s - ", "", 1)
        ).fetchall()
    ]
    assert [
        ranked[0]["no_delay_tuning_mae_s"],
        ranked[0]["no_delay_holdout_mae_s"],
    ] == pytest.approx(no_delay_maes)
    for name in (name for name in default if name.endswith("_factor")):
        assert {0, 1} < {row[name] for row in ranked}
