"""End-to-end CLI tests, from raw feed files to travel advisories."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from tailback.cli import main
from tailback.plans.catalog import discover_jobs
from tailback.sources.feed_store import FeedStore
from tailback.sources.history import read_history
from tailback.sources.stored import VIEW_DATABASE_SETTING, read_current
from tests.building import (
    at,
    item,
    observation,
    route,
    make_snapshot,
    step,
    make_coordinate_system,
    write_dataset,
)
from tests.comparing import collect_sorted_tuples
from tests.observing import configured

NOW = at("2025-04-07 08:00")


def run(*words: str, **options) -> None:
    main(
        [
            *words,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "good.json").write_text(make_snapshot(NOW, item()))
    # Synthetic error page that a proxy might return instead of the feed.
    (landing_dir / "bad.json").write_text("<html>busy</html>")
    return landing_dir


def test_pipeline_builds_history_and_advisories_from_landing_files(
    spark, landing, tmp_path
):
    routes_path = (
        write_dataset(
            tmp_path / "in", planned_routes=[route(1, NOW, step(60, (10, 50)))]
        )
        + "/planned_routes.parquet"
    )
    run("ingest", landing=landing, target=tmp_path / "store")
    run(
        "compact",
        history=tmp_path / "store/history",
        target=tmp_path / "compact",
        first_date="2025-04-07",
    )
    run("refresh-rates", history=tmp_path / "compact", target=tmp_path / "rates")
    run(
        "estimate",
        routes=routes_path,
        history=tmp_path / "store/history",
        target=tmp_path / "clusters",
        view="delays",
    )
    run(
        "advise",
        routes=routes_path,
        history=tmp_path / "compact",
        target=tmp_path / "advice",
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/rates"), "severity", "delay_per_meter"
    ) == [(2, 0.1)]
    assert collect_sorted_tuples(
        spark.sql("SELECT * FROM delays"), "type_name", "chance"
    ) == [("Traffic Jam", 100)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/advice"), "delay_s", "total_duration_s"
    ) == [(100, 160)]


def test_drained_stream_resumes_from_checkpoint(spark, landing, tmp_path):
    options = {
        "landing": landing,
        "target": tmp_path / "store",
        "progress": tmp_path / "progress",
    }
    run("stream", "ingest", "--drain", **options)
    (landing / "next.json").write_text(make_snapshot(NOW, item("B")))
    run("stream", "ingest", "--drain", **options)
    assert collect_sorted_tuples(
        read_history(spark, tmp_path / "store/history"), "jam_id"
    ) == [("A",), ("B",)]


@pytest.mark.parametrize("streaming", [False, True])
def test_zero_byte_file_is_quarantined_once(spark, landing, tmp_path, streaming):
    command = (
        ["stream", "ingest", "--drain", f"--progress={tmp_path}/progress"]
        if streaming
        else ["ingest"]
    )
    (landing / "region_id=7").mkdir()
    for name in ("_SUCCESS", "region_id=7/failed poll.json", "another.json"):
        (landing / name).touch()
        run(*command, landing=landing, target=tmp_path / "store")
    quarantine = FeedStore(spark, tmp_path / "store").quarantine.read()
    assert collect_sorted_tuples(quarantine, "region_id", "body") == [
        (0, ""),
        (0, "<html>busy</html>"),
        (7, ""),
    ]


def test_commands_use_refreshed_rates_and_cached_zones(spark, tmp_path):
    history = [
        observation(NOW, delay_time_s=0),
        observation(NOW, "unusable zone", longitude=10.01),
    ]
    dataset_dir = write_dataset(
        tmp_path / "in",
        incident_history=history,
        planned_routes=[route(1, NOW, step(60, (10, 50)))],
        zone_lookup=[{"cell_x": 1001, "cell_y": 5000, "srid": 4326}],
        zone_catalog=[make_coordinate_system(32632, 6, 12)],
    )
    step_xml = (
        "<step><duration>0</duration><lineString>LineString(10 50)</lineString></step>"
    )
    request = {
        "request_id": 1,
        "body": f"<route><time>2025-04-07T08:00:00Z</time><leg>{step_xml}</leg></route>",
    }
    earlier_history = [observation(NOW, delay_time_s=700)]
    earlier_dir = write_dataset(
        tmp_path / "earlier", incident_history=earlier_history, route_requests=[request]
    )
    run(
        "refresh-rates",
        history=f"{earlier_dir}/incident_history.parquet",
        target=tmp_path / "rates",
    )

    common_options = {
        "history": f"{dataset_dir}/incident_history.parquet",
        "rates": tmp_path / "rates",
    }
    zone_options = {
        name: f"{dataset_dir}/{name}.parquet"
        for name in ("zone_lookup", "zone_catalog")
    }
    routes_path = f"{dataset_dir}/planned_routes.parquet"
    run(
        "estimate",
        routes=routes_path,
        target=tmp_path / "clusters",
        **common_options,
        **zone_options,
    )
    run("advise", routes=routes_path, target=tmp_path / "advice", **common_options)
    run(
        "answer",
        requests=f"{earlier_dir}/route_requests.parquet",
        target=tmp_path,
        **common_options,
    )
    run("profile", target=tmp_path / "profile", **common_options)
    run(
        "approximate",
        routes=routes_path,
        profile=tmp_path / "profile",
        target=tmp_path / "roughly",
    )
    assert collect_sorted_tuples(
        read_current(spark, tmp_path / "clusters"), "delay_time_s"
    ) == [(700,)]
    assert collect_sorted_tuples(
        read_current(spark, tmp_path / "advice"), "delay_s"
    ) == [(800,)]
    assert any(
        '"delayTime":700' in part.read_text()
        for part in (tmp_path / "responses").rglob("*.txt")
    )
    assert collect_sorted_tuples(
        read_current(spark, tmp_path / "roughly"), "delay_s"
    ) == [(160,)]


def test_answer_writes_responses_to_text_files(spark, data_dir, tmp_path):
    run(
        "answer",
        requests=f"{data_dir}/route_requests.parquet",
        history=f"{data_dir}/incident_history.parquet",
        target=tmp_path,
    )
    assert any(
        '"delayTime"' in part.read_text()
        for part in (tmp_path / "responses").rglob("*.txt")
    )


def test_jobs_can_be_listed_and_run(spark, data_dir, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )
    with configured(spark, {VIEW_DATABASE_SETTING: "default"}):
        for _ in range(2):
            main(
                [
                    "run",
                    "label_incident_history",
                    f"--data={data_dir}",
                    f"--target={tmp_path}",
                ],
                spark,
            )
    assert (
        read_current(spark, f"{tmp_path}/incident_types").count()
        == spark.table("incident_types").count()
        == 7
    )
    assert (
        "severity_name"
        in spark.read.parquet(f"{tmp_path}/label_incident_history").columns
    )


def test_history_round_trips_through_jdbc(spark, tmp_path, monkeypatch):
    """JDBC is mocked: the writer captures its DataFrame, and the reader filters it by the given predicates."""
    tables = {}

    def fake_read_jdbc(reader, url, table, predicates, properties):
        assert properties["fetchsize"] == "500"
        return tables[table].filter(" OR ".join(predicates))

    monkeypatch.setattr(
        DataFrameWriter,
        "jdbc",
        lambda writer, url, table, **_: tables.update({table: writer._df}),
    )
    monkeypatch.setattr(DataFrameReader, "jdbc", fake_read_jdbc)
    (tmp_path / "connection.json").write_text('{"fetchsize": "500"}')
    times = [at(f"2025-04-0{day} 23:59:59") for day in (1, 2, 3)]
    history_path = (
        write_dataset(tmp_path / "in", incident_history=map(observation, times))
        + "/incident_history.parquet"
    )
    jdbc_options = {
        "url": "jdbc:none",
        "table": "history",
        "properties": tmp_path / "connection.json",
    }
    run(
        "to-database",
        history=history_path,
        first_date="2025-04-02",
        last_date="2025-04-03",
        **jdbc_options,
    )
    run(
        "from-database",
        target=tmp_path / "back",
        first_date="2025-04-01",
        last_date="2025-04-02",
        **jdbc_options,
    )
    assert collect_sorted_tuples(
        read_history(spark, tmp_path / "back"), "request_time", "delay_time_s"
    ) == [(times[1], 100)]


def test_stream_reports_missing_required_options(tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("stream", "route-alerts", target=tmp_path, progress=tmp_path)
    assert "needs --landing and --routes" in capsys.readouterr().err
