"""Test behaviour on large, skewed data: splitting hot keys preserves results, and scans are pruned."""

import random
import time
from dataclasses import replace

import pytest

from tailback.operators import (
    grid_join,
    matching,
    neighbours,
    observations,
    proximity,
    salting,
    sharing,
    sizing,
)
from tailback.operators.atlas import assign_pages, get_pages_for_lines
from tailback.operators.matching import match_lines, match_steps
from tailback.operators.observations import Evidence
from tailback.operators.profiles import build_delay_profile
from tailback.operators.proximity import prepare_lines
from tailback.operators.route_choice import evaluate_departure_shifts
from tailback.operators.steps import explode_route_steps
from tailback.operators.upkeep import build_quality_report
from tailback.plans import (
    estimates,
    estimates_sql,
    feed,
    feed_sql,
    incidents,
    incidents_sql,
    roads,
    roads_sql,
)
from tailback.sources import schemas
from tailback.sources.dataset import Dataset
from tailback.sources.requests import serialize_requests
from tests.building import at, make_df, observation, route, step, write_dataset
from tests.comparing import (
    assert_same_rows,
    connect,
    collect_dicts,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.observing import (
    configured,
    get_physical_plan,
    spy_on_row_counts,
    count_rows_per_task,
    corrupt_files,
)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            estimates.route_incident_days, estimates_sql.ROUTE_INCIDENT_DAYS, id="means"
        ),
        pytest.param(
            estimates.step_match_coverage,
            estimates_sql.STEP_MATCH_COVERAGE,
            id="counts",
        ),
        pytest.param(
            estimates.match_steps_to_incidents,
            estimates_sql.MATCH_STEPS_TO_INCIDENTS,
            id="matches",
        ),
        pytest.param(
            incidents.incident_state_versions,
            incidents_sql.INCIDENT_STATE_VERSIONS,
            id="versions",
        ),
        pytest.param(feed.feed_poll_gaps, feed_sql.FEED_POLL_GAPS, id="gaps"),
        pytest.param(feed.snapshot_changes, feed_sql.SNAPSHOT_CHANGES, id="changes"),
        pytest.param(
            roads.roads_jammed_together, roads_sql.ROADS_JAMMED_TOGETHER, id="pairs"
        ),
    ],
)
def test_splitting_skewed_groups_preserves_results(
    spark, data_dir, duck, monkeypatch, job, statement
):
    monkeypatch.setattr(sizing, "MAX_GROUP_ROWS", 1)
    monkeypatch.setattr(observations, "CROWDED_ROWS", 1)
    monkeypatch.setattr(sharing, "ROWS_PER_BLOCK", 2)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_same_rows(
            collect_dicts(job(spark, data_dir)), fetch_sql_rows(duck, statement)
        )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        pytest.param(
            estimates.match_steps_to_incidents,
            estimates_sql.MATCH_STEPS_TO_INCIDENTS,
            id="matches",
        ),
        pytest.param(
            incidents.jams_after_accidents,
            incidents_sql.JAMS_AFTER_ACCIDENTS,
            id="jams",
        ),
    ],
)
def test_salting_every_key_preserves_results(
    spark, data_dir, duck, monkeypatch, job, statement
):
    monkeypatch.setattr(grid_join, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(grid_join, "MAX_BROADCAST_KEYS", 500)
    monkeypatch.setattr(salting, "MAX_PAIRS_PER_SHARE", 1)
    assert_same_rows(
        collect_dicts(job(spark, data_dir)), fetch_sql_rows(duck, statement)
    )


def test_all_day_hot_cell_is_balanced_across_tasks_without_aqe(spark, monkeypatch):
    monkeypatch.setattr(grid_join, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(salting, "MAX_PAIRS_PER_SHARE", 500)
    routes = [
        route(route_id, at("2025-04-01 08:02"), step(60, (10.05, 50.05)))
        for route_id in range(100)
    ]
    history_df = make_df(
        spark,
        [observation(at("2025-04-01"), longitude=10.05, latitude=50.05)],
        schemas.HISTORY,
    )
    history_df = history_df.selectExpr(
        "*", "explode(sequence(0, 86399)) AS second"
    ).selectExpr(
        "* EXCEPT (request_time, second)",
        "timestampadd(SECOND, second, request_time) AS request_time",
    )
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        steps_df = explode_route_steps(make_df(spark, routes, schemas.PLANNED_ROUTES))
        rows_per_task = count_rows_per_task(
            match_steps(steps_df, Evidence.from_history(history_df))
        )
    assert (
        sum(rows_per_task) == 100 * 180
        and len(rows_per_task) == 8
        and rows_per_task[0] < sum(rows_per_task) / 3
    )


def test_merging_duplicates_preserves_delay_profile(spark, monkeypatch):
    monkeypatch.setattr(observations, "CROWDED_ROWS", 1)
    now = at("2025-04-01 08:02")
    rows = [observation(now)] * 9 + [
        observation(now, delay_time_s=1100, severity=4, delay_length_m=2000)
    ]
    merged, unmerged = (
        Evidence.from_history(make_df(spark, rows, schemas.HISTORY), merge)
        for merge in (True, False)
    )
    assert merged.observations.count() == 2
    assert collect_sorted_tuples(
        build_delay_profile(merged), "round(delay_s)", "delay_length_m"
    ) == [(200, 1100)]
    assert_same_rows(
        collect_dicts(build_delay_profile(merged)),
        collect_dicts(build_delay_profile(unmerged)),
    )


def test_runtime_scales_linearly_with_route_step_count(spark):
    def measure_runtime(num_steps: int) -> float:
        legs = [{"steps": [step(2), step(None)]}] * (num_steps // 2)
        routes_df = make_df(
            spark, [route(1, at("2025-04-01"), legs=legs)], schemas.PLANNED_ROUTES
        )
        start_time = time.perf_counter()
        assert collect_sorted_tuples(
            explode_route_steps(routes_df), "count_if(offset_s = step_index + step_no)"
        ) == [(num_steps,)]
        assert collect_sorted_tuples(
            serialize_requests(routes_df), "regexp_count(body, '</step></leg>')"
        ) == [(num_steps // 2,)]
        return time.perf_counter() - start_time

    assert measure_runtime(5_000) * 16 > measure_runtime(40_000)


def test_subdividing_dense_black_spot_preserves_results(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_SITES_PER_PART", 1)
    rng = random.Random(4)
    history = [
        observation(
            at("2025-04-01"),
            f"A{n}",
            jam_type=8,
            longitude=rng.gauss(10, stddev),
            latitude=rng.gauss(50, stddev),
        )
        for n, stddev in enumerate([0.0001] * 300 + [0.002] * 300 + [0.02] * 300)
    ]
    input_dir = write_dataset(tmp_path, incident_history=history)
    with connect(input_dir) as duck:
        expected = fetch_sql_rows(duck, incidents_sql.ACCIDENT_BLACK_SPOTS)
    assert {row["role"] for row in expected} == {"core", "border", "noise"}
    assert_same_rows(
        collect_dicts(incidents.accident_black_spots(spark, input_dir)), expected
    )


def test_aqe_splits_hot_cell_missed_by_time_slot_skew_detection(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(observations, "CROWDED_ROWS", 10**9)
    monkeypatch.setattr(grid_join, "MAX_BROADCAST_BYTES", 0)
    now = at("2025-04-01 08:02")
    input_dir = write_dataset(
        tmp_path, planned_routes=[route(1, now, step(60, (10.05, 50.05)))]
    )
    history_df = spark.range(0, 60_000, 1, 8).selectExpr(
        f"TIMESTAMP'{now.isoformat()}' AS request_time",
        "string(id) AS jam_id",
        "IF(id % 3 = 0, id / 1000 + 20, 10.05D) AS longitude",
        "50.05D AS latitude",
        "6 AS jam_type",
        "2 AS severity",
        "100L AS delay_length_m",
        "10L AS delay_time_s",
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, skew_join_conf):
        pairs_df = match_steps(
            explode_route_steps(Dataset(spark, input_dir).routes()),
            Evidence.from_history(history_df),
        )
        assert pairs_df.toArrow().num_rows == 40_000
        pairs_df.explain()
    assert "SortMergeJoin(skew=true)" in capsys.readouterr().out


def test_page_pruning_skips_history_without_losing_matches(spark, data_dir):
    dataset = Dataset(spark, data_dir)
    evidence = Evidence.from_history(dataset.history())
    lines_df = prepare_lines(explode_route_steps(dataset.routes()))
    paged_df = assign_pages(evidence.observations)
    pairs_df = match_lines(lines_df, replace(evidence, observations=paged_df))
    required_pages, selected_pages, stored_pages = (
        set(collect_sorted_tuples(df, "page"))
        for df in (pairs_df, get_pages_for_lines(lines_df), paged_df)
    )
    assert required_pages <= selected_pages
    assert len(selected_pages & stored_pages) < len(stored_pages) * 0.8


def test_matching_pushes_down_filters_and_prunes_text_columns(spark, data_dir, capsys):
    estimates.match_steps_to_incidents(spark, data_dir).explain("formatted")
    plan = capsys.readouterr().out
    (scan,) = (node for node in plan.split("\n\n") if "incident_history" in node)
    assert "GreaterThan(delay_length_m,0)" in scan and "Not(In(jam_type" in scan
    assert not any(
        column in scan
        for column in ("description", "starting", "ending", "road", "cause")
    )
    assert "Python" not in plan


def test_step_is_joined_once_for_all_departure_shifts(spark, monkeypatch):
    join_input_counts = spy_on_row_counts(monkeypatch, matching, "join_reaching")
    history = [
        observation(at("2025-04-04 23:31"), "early", delay_time_s=10),
        observation(at("2025-04-04 23:36"), "between-tries"),
        observation(at("2025-04-04 23:52"), "after-odd-shift", delay_time_s=20),
        observation(at("2025-04-04 23:59"), "hour-before"),
        observation(at("2025-04-04 00:10"), "on-friday"),
        observation(at("2025-04-05 00:10"), "on-saturday", delay_time_s=30),
    ]
    routes_df = make_df(
        spark,
        [route(1, at("2025-04-04 23:50:40"), step(60, (10.0, 50.0)))],
        schemas.PLANNED_ROUTES,
    )
    expected = {-1800: 0, -1200: 10, -600: 0, 0: 0, 25: 20, 600: 0, 1200: 30, 1800: 0}
    shift_delays_df = evaluate_departure_shifts(
        routes_df,
        Evidence.from_history(make_df(spark, history, schemas.HISTORY)),
        list(expected),
    )
    assert (
        dict(collect_sorted_tuples(shift_delays_df, "shift_s", "delay_s")) == expected
    )
    assert join_input_counts == [3 * 2], "three slots on both kinds of day"


def test_page_pruning_uses_broadcast_join_above_lookup_limit(spark, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_LOOKUP_ROWS", 2)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pruned_df = sizing.prune_to_matching_values(
            spark.range(100).toDF("page"), spark.range(0, 9, 3).toDF("page"), "page"
        )
        assert "BroadcastHashJoin" in get_physical_plan(pruned_df)
        assert collect_sorted_tuples(pruned_df, "page") == [(0,), (3,), (6,)]


@pytest.mark.parametrize("max_keys", [0, 100])
def test_history_matching_only_on_cell_and_slot_is_filtered_before_shuffle(
    spark, monkeypatch, max_keys
):
    monkeypatch.setattr(grid_join, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(grid_join, "MAX_BROADCAST_KEYS", max_keys)
    monkeypatch.setattr(salting, "MAX_PAIRS_PER_SHARE", 1)
    shuffled_row_counts = spy_on_row_counts(monkeypatch, grid_join, "join_evenly")
    now = at("2025-04-01 08:01")
    position = {"longitude": 10.03, "latitude": 50.03}
    history = [
        observation(now, "met", **position),
        observation(at("2025-04-01 08:04"), "later", **position),
        observation(at("2025-04-02 08:01"), "not-begun", jam_type=7, **position),
        observation(now, "across-town", longitude=10.1, latitude=50.1),
    ]
    steps_df = explode_route_steps(
        make_df(
            spark, [route(1, now, step(60, (10.03, 50.03)))], schemas.PLANNED_ROUTES
        )
    )
    pairs_df = match_steps(
        steps_df, Evidence.from_history(make_df(spark, history, schemas.HISTORY))
    )
    assert collect_sorted_tuples(pairs_df, "jam_id") == [("met",)]
    assert shuffled_row_counts == [1]


def test_quality_report_groups_by_text_only_for_candidate_duplicates(
    spark, monkeypatch
):
    now = at("2025-04-01")
    distinct_rows = [observation(now, f"A{n}") for n in range(50)]
    # Spark's hash functions skip nulls, so these two distinct rows collide.
    colliding_rows = [
        observation(now, starting="High Street"),
        observation(now, ending="High Street"),
    ]
    duplicate_rows = [observation(now, longitude=zero) for zero in (0.0, 0.0, -0.0)]
    history_df = make_df(
        spark, distinct_rows + colliding_rows + duplicate_rows, schemas.HISTORY
    )
    original_group_by = type(history_df).groupBy
    grouped_row_counts = []

    def spy_on_group_by(df, *keys):
        if "description" in map(str, keys):
            grouped_row_counts.append(df.count())
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(history_df), "groupBy", spy_on_group_by)
    assert collect_sorted_tuples(
        build_quality_report(history_df),
        "observations",
        "repeated_rows",
        "missing_road",
    ) == [(55, 2, 55)]
    assert grouped_row_counts == [5]


def test_matching_skips_exact_distance_when_unambiguous_and_handles_bends(
    spark, monkeypatch
):
    def get_matching_ids(path, **locations):
        now = at("2025-04-01 08:02")
        history = [
            observation(now, name, longitude=lon, latitude=lat)
            for name, (lon, lat) in locations.items()
        ]
        steps_df = explode_route_steps(
            make_df(spark, [route(1, now, step(60, *path))], schemas.PLANNED_ROUTES)
        )
        return collect_sorted_tuples(
            match_steps(
                steps_df,
                Evidence.from_history(make_df(spark, history, schemas.HISTORY)),
            ),
            "jam_id",
        )

    locations = {"corner": (10.1, 50.0), "middle": (10.05, 50.05)}
    assert get_matching_ids(
        [(10.0, 50.0), (10.1, 50.0), (10.1, 50.1)], **locations
    ) == [("corner",)]
    assert get_matching_ids(
        [(10.0, 50.0), (10.1, 50.0), (10.0, 50.0)], **locations
    ) == [("corner",)]
    monkeypatch.setattr(
        proximity,
        "distance_from_origin",
        lambda path: "double(raise_error('walked the path'))",
    )
    assert get_matching_ids(
        [(10.0, 50.0), (10.02, 50.021), (10.1, 50.1)], **locations
    ) == [("middle",)]


def test_matching_reads_and_explodes_routes_only_once(spark, tmp_path):
    now = at("2025-04-01 08:02")
    tables = {
        "planned_routes": [route(1, now, step(60, (10.0, 50.0)))],
        "incident_history": [observation(now)],
    }
    dataset = Dataset(spark, write_dataset(tmp_path, **tables))
    pairs_df = match_steps(
        explode_route_steps(dataset.routes()), Evidence.from_history(dataset.history())
    )
    corrupt_files(tmp_path, "planned_routes.parquet")
    assert collect_sorted_tuples(pairs_df, "route_id", "jam_id") == [(1, "A")]
