"""Tests for the delay estimation rules, using hand-computed expected results."""

import pytest

from tailback.functions.clock import format_duration
from tailback.operators import sizing
from tailback.operators.advisories import build_advisories, route_totals
from tailback.operators.matching import match_steps
from tailback.operators.observations import Evidence, prepare_observations
from tailback.operators.scoring import estimate_delays
from tailback.operators.steps import explode_route_steps
from tailback.settings import EstimateSettings, TimeBand
from tailback.sources import schemas
from tests.building import at, make_df, observation, route, step
from tests.comparing import collect_dicts, collect_sorted_tuples

# The trip is on Wednesday 2012-08-15. Its steps begin at 08:00, 08:10 and 08:15.
ROUTE = route(
    1,
    at("2012-08-15 08:00"),
    step(600, (-79.40, 43.65), (-79.38, 43.65)),
    step(300, (-79.38, 43.65), (-79.38, 43.70)),
    step(100, (-79.38, 43.70), (-79.30, 43.70)),
)
COLUMNS = (
    "jam_type",
    "severity",
    "longitude",
    "latitude",
    "delay_length_m",
    "delay_time_s",
)
HISTORY = [
    observation(at(time), jam_id, **dict(zip(COLUMNS, values, strict=True)))
    for jam_id, time, *values in [
        ("both-ways_1", "2012-08-08 08:00", 6, 2, -79.39, 43.65, 1000, 100),
        ("both-ways_2", "2012-08-08 08:00", 6, 2, -79.39, 43.65, 1000, 300),
        ("unreported", "2012-08-08 08:01", 6, 2, -79.391, 43.65, 500, 0),
        ("tuesday", "2012-08-14 08:01", 6, 3, -79.39, 43.65, 450, 100),
        ("second-step", "2012-08-13 08:10", 6, 1, -79.38, 43.68, 200, 95),
        ("roadwork", "2012-08-14 08:09", 7, 4, -79.38, 43.69, 2000, 500),
        ("other-hour", "2012-08-08 07:59", 6, 1, -79.39, 43.65, 100, 10),
        ("two-minutes-off", "2012-08-08 08:02", 6, 1, -79.39, 43.65, 100, 10),
        ("saturday", "2012-08-11 08:00", 6, 1, -79.39, 43.65, 100, 10),
        ("old-roadwork", "2012-08-13 08:10", 7, 1, -79.38, 43.69, 100, 10),
        ("cleared", "2012-08-08 08:00", 3, 1, -79.39, 43.65, 100, 10),
        ("too-far", "2012-08-08 08:00", 8, 1, -79.39, 43.66, 1000, 10),
        ("no-length", "2012-08-08 08:00", 8, 1, -79.39, 43.65, 0, 10),
    ]
]
EXPECTED_CLUSTERS = [
    (1, "Roadwork", 4, -79.38, 43.69, 358, 2000, 71),
    (2, "Traffic Jam", 3, -79.39025, 43.65, 120, 600, 60),
    (3, "Traffic Jam", 1, -79.38, 43.68, 10, 200, 10),
]


def make_inputs(spark, routes=(ROUTE,), history=HISTORY):
    return make_df(spark, routes, schemas.PLANNED_ROUTES), Evidence.from_history(
        make_df(spark, history, schemas.HISTORY)
    )


def get_first_route_clusters(routes, evidence):
    position_exprs = ("round(longitude, 6)", "round(latitude, 6)")
    clusters = estimate_delays(routes, evidence).filter("route_id = 1")
    return collect_sorted_tuples(
        clusters,
        "cluster_no",
        "type_name",
        "severity",
        *position_exprs,
        "delay_time_s",
        "delay_length_m",
        "chance",
    )


def get_matched_ids(spark, step_time, history, band=TimeBand()):
    routes, evidence = make_inputs(
        spark, [route(1, step_time, step(60, (10.0, 50.0)))], history
    )
    return [
        jam_id
        for (jam_id,) in collect_sorted_tuples(
            match_steps(explode_route_steps(routes), evidence, band), "jam_id"
        )
    ]


def test_worked_example_produces_expected_clusters(spark):
    assert get_first_route_clusters(*make_inputs(spark)) == EXPECTED_CLUSTERS


def test_routes_are_scored_independently(spark):
    other_routes = [
        {**ROUTE, "route_id": 2},
        {**ROUTE, "route_id": 3, "depart_time": at("2012-08-13 08:00")},
    ]
    assert (
        get_first_route_clusters(*make_inputs(spark, [ROUTE, *other_routes]))
        == EXPECTED_CLUSTERS
    )


def test_clusters_are_unchanged_when_severities_exceed_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "MAX_LOOKUP_ROWS", 1)
    assert get_first_route_clusters(*make_inputs(spark)) == EXPECTED_CLUSTERS


def test_worked_example_produces_expected_advisories(spark):
    advisories = build_advisories(
        route_totals(*make_inputs(spark, [ROUTE, route(2, None, legs=None)]))
    )
    messages = [
        "Route may be delayed by 8 min 08 sec due to traffic conditions",
        "Estimated total travel time is 24 min 48 sec",
    ]
    assert collect_sorted_tuples(advisories, "*") == [
        (1, 1000, 488, 1488, messages),
        (2, 0, 0, 0, ["No expected delays on route"]),
    ]


def test_higher_min_chance_filters_out_unlikely_clusters(spark):
    totals = route_totals(*make_inputs(spark), EstimateSettings(min_chance=11))
    assert collect_sorted_tuples(totals, "clusters", "delay_s", "roadwork_delay_s") == [
        (2, 478, 358)
    ]


def test_time_band_ignores_seconds_and_stops_at_hour_boundary_by_default(spark):
    times = ["23:57:59", "23:58:00", "23:59:59", "00:00:00", "00:01:00"]
    history = [observation(at(f"2025-04-01 {time}"), time) for time in times]
    step_time = at("2025-04-02 23:59:01")
    assert get_matched_ids(spark, step_time, history) == ["23:58:00", "23:59:59"]
    assert get_matched_ids(spark, step_time, history, TimeBand(1, True)) == [
        "00:00:00",
        "23:58:00",
        "23:59:59",
    ]


def test_matches_only_recent_roadwork_observed_before_step(spark):
    times = {
        "too-old": "04-07 08:00:00",
        "day-before": "04-08 08:01:00",
        "earlier": "04-09 08:00:29",
        "same": "04-09 08:00:30",
    }
    history = [
        observation(at(f"2025-{time}"), jam_id, jam_type=7)
        for jam_id, time in times.items()
    ]
    assert get_matched_ids(spark, at("2025-04-09 08:00:30"), history) == [
        "day-before",
        "earlier",
    ]
    assert get_matched_ids(spark, at("2025-06-01 08:00"), history) == [
        "earlier",
        "same",
    ]


def test_rates_include_all_incident_types_and_rows_without_rate_are_retained(spark):
    now = at("2025-04-01")
    history = [
        observation(now, "reported", delay_time_s=100, delay_length_m=1000),
        observation(now, "harmless", jam_type=3, delay_time_s=300, delay_length_m=600),
        observation(now, "filled", delay_time_s=0, delay_length_m=700),
        observation(now, "no-rate", severity=3, delay_time_s=0),
    ]
    prepared = prepare_observations(make_df(spark, history, schemas.HISTORY))
    assert collect_sorted_tuples(prepared, "jam_id", "delay_s", "imputed") == [
        ("filled", 175.0, True),
        ("no-rate", None, True),
        ("reported", 100.0, False),
    ]


def test_formats_durations_for_display(spark):
    expected = {
        -5: "0:00 sec",
        5: "0:05 sec",
        65: "1 min 05 sec",
        3599: "59 min 59 sec",
        3605: "1 hr 0:05 sec",
        3665: "1 hr 01 min 05 sec",
        90000: "25 hr 0:00 sec",
    }
    durations = make_df(
        spark, [{"seconds": seconds} for seconds in expected], "seconds bigint"
    )
    formatted_rows = collect_dicts(
        durations.selectExpr("seconds", f"{format_duration('seconds')} AS text")
    )
    assert {row["seconds"]: row["text"] for row in formatted_rows} == expected


def test_rejects_half_day_time_band():
    with pytest.raises(ValueError, match="time band"):
        TimeBand(720)
