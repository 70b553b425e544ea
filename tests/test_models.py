"""Test that each model beats its baseline on the holdout week, avoids data leakage, and handles empty training data."""

import numpy as np
import pytest

from tailback.plans import learning
from tailback.plans.common_sql import (
    CELL_COLUMNS,
    DATE,
    HOUR,
    LATEST_DATE,
    IN_MAP_BOUNDS,
    to_utc,
)
from tailback.plans.estimates_sql import ESTIMATE, ROUTE_CELL_DAYS
from tailback.plans.incidents_sql import INCIDENT_EPISODES
from tests.building import at, observation, read_rows, route, step, write_dataset
from tests.comparing import assert_same_rows, collect_dicts, fetch_sql_rows

TEST_START_SQL = f"({LATEST_DATE} - 6)"
TEST_DATES_SQL = (
    f"(SELECT {TEST_START_SQL} + n::INTEGER AS test_date FROM range(7) days(n))"
)


def column_to_array(rows: list[dict], column: str) -> np.ndarray:
    return np.array([row[column] for row in rows], dtype=float)


def drop_columns(rows: list[dict], *columns: str) -> list[dict]:
    return [
        {name: value for name, value in row.items() if name not in columns}
        for row in rows
    ]


def test_delay_model_beats_per_severity_rate_baseline(spark, larger_dir, larger_duck):
    rows = collect_dicts(learning.learn_missing_delays(spark, larger_dir))
    expected_sql = f"""
        WITH usable AS (SELECT *, delay_time_s > 0 AND {DATE} < {TEST_START_SQL} AS trains FROM incident_history
            WHERE delay_length_m > 0),
        rates AS (SELECT severity, sum(delay_time_s) / sum(delay_length_m) AS rate FROM usable WHERE trains
            GROUP BY ALL)
        SELECT request_time, jam_id, severity, delay_length_m, delay_time_s, rate * delay_length_m AS baseline_s
        FROM usable LEFT JOIN rates USING (severity) WHERE NOT trains"""
    assert_same_rows(
        drop_columns(rows, "predicted_s"), fetch_sql_rows(larger_duck, expected_sql)
    )
    assert (
        np.isfinite(column_to_array(rows, "predicted_s")).all()
        and column_to_array(rows, "predicted_s").min() >= 0
    )

    test_rows = [
        row for row in rows if row["delay_time_s"] > 0 and row["baseline_s"] is not None
    ]
    model_errors, baseline_errors = (
        np.abs(
            column_to_array(test_rows, name)
            - column_to_array(test_rows, "delay_time_s")
        )
        for name in ("predicted_s", "baseline_s")
    )
    assert model_errors.mean() < 0.85 * baseline_errors.mean()


def test_incident_classifier_beats_majority_class_baseline(spark, larger_dir):
    rows = collect_dicts(learning.classify_unknown_incidents(spark, larger_dir))
    assert {row["given_type"] for row in rows if row["role"] == "unknown"} == {1, 13}
    assert all(
        row["predicted_type"] in (6, 7, 8, 9) and 0 <= row["confidence"] <= 1
        for row in rows
    )
    test_rows = [row for row in rows if row["role"] == "test"]
    labels = column_to_array(test_rows, "given_type")
    assert (column_to_array(test_rows, "predicted_type") != labels).sum() < 0.4 * (
        labels != 6
    ).sum()


def test_duration_model_beats_median_baseline(spark, larger_dir, larger_duck):
    rows = collect_dicts(learning.predict_episode_duration(spark, larger_dir))
    expected_sql = f"""
        WITH episodes AS ({INCIDENT_EPISODES})
        SELECT incident_id, started_at, duration_s,
            (SELECT quantile_disc(duration_s, 0.5) FROM episodes WHERE {to_utc('ended_at')} < {TEST_START_SQL}) AS baseline_s
        FROM episodes WHERE {to_utc('started_at')} >= {TEST_START_SQL}"""
    assert_same_rows(
        drop_columns(rows, "predicted_s"), fetch_sql_rows(larger_duck, expected_sql)
    )
    model_errors, baseline_errors = (
        np.abs(column_to_array(rows, name) - column_to_array(rows, "duration_s"))
        for name in ("predicted_s", "baseline_s")
    )
    assert model_errors.mean() < 0.8 * baseline_errors.mean()


def test_jam_probability_model_beats_constant_baseline(spark, larger_dir, larger_duck):
    rows = collect_dicts(learning.predict_jam_probability(spark, larger_dir))
    jam_ctes = f"""
        WITH jams AS (
            SELECT DISTINCT {CELL_COLUMNS}, {HOUR} AS hour_of_day, {DATE} AS test_date, true AS jammed
            FROM incident_history WHERE jam_type = 6 AND {IN_MAP_BOUNDS}),
        slots AS (SELECT cell_x, cell_y, hour_of_day, count(*) AS days FROM jams
            WHERE test_date < {TEST_START_SQL} GROUP BY ALL)"""
    expected_sql = f"""{jam_ctes} SELECT cell_x, cell_y, hour_of_day, test_date, coalesce(jammed, false) AS jammed
        FROM (FROM slots, {TEST_DATES_SQL}) NATURAL LEFT JOIN jams"""
    assert_same_rows(
        drop_columns(rows, "probability"), fetch_sql_rows(larger_duck, expected_sql)
    )
    base_rate_sql = f"{jam_ctes} SELECT avg(days) / ({TEST_START_SQL} - (SELECT min({DATE}) FROM incident_history)) FROM slots"
    [(base_rate,)] = larger_duck.sql(base_rate_sql).fetchall()
    probability = column_to_array(rows, "probability")
    jammed = column_to_array(rows, "jammed")
    assert 0 <= probability.min() and probability.max() <= 1
    assert np.mean((probability - jammed) ** 2) < np.mean((base_rate - jammed) ** 2)


def test_calibration_improves_brier_score(spark, larger_dir, larger_duck):
    rows = collect_dicts(learning.calibrate_cluster_chance(spark, larger_dir))
    expected_sql = f"""
        WITH routes AS (FROM planned_routes WHERE {to_utc('depart_time')}::DATE BETWEEN {TEST_START_SQL} AND {LATEST_DATE}),
        history AS (FROM incident_history WHERE {DATE} < {TEST_START_SQL} - 7), {ESTIMATE}
        SELECT route_id, jam_type, cell_x, cell_y, chance, incidents IS NOT NULL AS occurred
        FROM (SELECT clusters.*, {to_utc('depart_time')}::DATE AS observed_date FROM clusters JOIN routes USING (route_id))
        LEFT JOIN ({ROUTE_CELL_DAYS}) USING (route_id, jam_type, cell_x, cell_y, observed_date)"""
    assert_same_rows(
        drop_columns(rows, "probability"), fetch_sql_rows(larger_duck, expected_sql)
    )
    occurred = column_to_array(rows, "occurred")
    brier_score = np.mean((column_to_array(rows, "probability") - occurred) ** 2)
    assert brier_score < np.mean(
        (column_to_array(rows, "chance") / 100 - occurred) ** 2
    )
    assert brier_score < occurred.var()


def test_forecast_beats_previous_week_baseline(spark, larger_dir, larger_duck):
    rows = collect_dicts(learning.forecast_road_delay(spark, larger_dir))
    expected_sql = f"""
        SELECT road, test_date, coalesce(sum(delay_time_s) FILTER ({DATE} = test_date), 0)::BIGINT AS actual_s,
            coalesce(sum(delay_time_s) FILTER ({DATE} = test_date - 7), 0)::BIGINT AS baseline_s
        FROM incident_history, {TEST_DATES_SQL} WHERE jam_type = 6 AND delay_time_s > 0 AND road <> ''
        GROUP BY road, test_date HAVING min({DATE}) < {TEST_START_SQL}"""
    assert_same_rows(
        drop_columns(rows, "forecast_s"), fetch_sql_rows(larger_duck, expected_sql)
    )
    model_errors, baseline_errors = (
        (column_to_array(rows, name) - column_to_array(rows, "actual_s")) ** 2
        for name in ("forecast_s", "baseline_s")
    )
    assert column_to_array(rows, "forecast_s").min() >= 0
    assert model_errors.mean() < 0.9 * baseline_errors.mean()


def test_road_clusters_explain_profile_variance(
    spark, larger_dir, larger_duck, tmp_path
):
    rows = collect_dicts(learning.cluster_road_profiles(spark, larger_dir, tmp_path))
    local_hours_sql = f"""SELECT road, list(({HOUR} + floor(longitude / 15 + 0.5)::INTEGER + 24) % 24) FROM incident_history
        WHERE jam_type = 6 AND road <> '' AND abs(longitude) <= 180 GROUP BY road HAVING count(*) >= 30"""
    counts = {
        road: np.bincount(hours, minlength=24)
        for road, hours in larger_duck.sql(local_hours_sql).fetchall()
    }
    assert {row["road"]: (row["observations"], row["peak_hour"]) for row in rows} == {
        road: (hourly_counts.sum(), hourly_counts.argmax())
        for road, hourly_counts in counts.items()
    }
    profiles = np.array([counts[row["road"]] / row["observations"] for row in rows])
    labels = column_to_array(rows, "group_no")
    centroids = np.zeros((4, 24))
    for row in collect_dicts(spark.read.parquet(f"{tmp_path}/group_profiles")):
        centroids[row["group_no"], row["local_hour"]] = row["mean_share"]
    assert ((profiles - centroids[labels.astype(int)]) ** 2).sum() <= 0.6 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.fixture(scope="module")
def changed_week_dir(data_dir, tmp_path_factory):
    """Write a copy of the history with jam and accident labels swapped and delays tripled in the holdout week."""
    history = read_rows(data_dir, "incident_history")
    last_date = max(row["request_time"] for row in history).date()
    for row in history:
        if (last_date - row["request_time"].date()).days < 7:
            row["jam_type"] = {6: 8, 8: 6}.get(row["jam_type"], row["jam_type"])
            row["delay_time_s"] *= 3
    return write_dataset(tmp_path_factory.mktemp("changed"), incident_history=history)


@pytest.mark.parametrize(
    ("job", "unaffected", "outcome"),
    [
        (learning.predict_jam_probability, "true", "jammed"),
        (learning.forecast_road_delay, "true", "actual_s"),
        (learning.learn_missing_delays, "request_time < '2025-04-01'", "delay_time_s"),
        (
            learning.classify_unknown_incidents,
            "first_seen < '2025-04-01'",
            "given_type",
        ),
    ],
)
def test_holdout_week_does_not_leak_into_training(
    spark, data_dir, changed_week_dir, job, unaffected, outcome
):
    before, after = (
        collect_dicts(job(spark, input_dir).filter(unaffected).drop(outcome))
        for input_dir in (data_dir, changed_week_dir)
    )
    assert before
    assert_same_rows(after, before)


@pytest.mark.parametrize(
    ("job", "prediction", "expected"),
    [
        (learning.learn_missing_delays, "predicted_s", [0.0]),
        (learning.classify_unknown_incidents, "predicted_type", [6]),
        (learning.predict_episode_duration, "predicted_s", [None]),
        (learning.predict_jam_probability, "probability", []),
        (learning.calibrate_cluster_chance, "probability", []),
        (learning.forecast_road_delay, "forecast_s", []),
        (learning.cluster_road_profiles, "group_no", []),
    ],
)
def test_models_handle_empty_training_set(spark, tmp_path, job, prediction, expected):
    now = at("2025-04-01 08:00")
    input_dir = write_dataset(
        tmp_path,
        incident_history=[observation(now)],
        planned_routes=[route(1, now, step(1, (10, 50)))],
    )
    assert [row[prediction] for row in collect_dicts(job(spark, input_dir))] == expected
