"""Test the delay service's daily runs against manually calculated results."""

from datetime import date

import pytest

from tailback.cli import main
from tailback.operators import zones
from tailback.plans.service import DelayService, operate_delay_service
from tailback.sources.stored import AppendTable
from tests.building import (
    at,
    make_feed_file,
    item,
    observation,
    make_snapshot,
    make_coordinate_system,
    write_dataset,
)
from tests.comparing import collect_sorted_tuples
from tests.observing import spy_on_row_counts

MONDAY = at("2025-04-07 08:00")
TUESDAY = at("2025-04-08 08:00")
STORED_AT = at("2025-04-07 23:30")
REQUEST_XML = (
    "<route><time>2025-04-14T08:00:00Z</time>"
    "<leg><step><duration>0</duration><lineString>LineString(10 50, 10.1 50)</lineString></step></leg></route>"
)
TABLES = {
    "incident_history": [observation(at("2025-03-31 08:00"), "old")],
    "stored_rates": [{"severity": 2, "delay_per_meter": 0.5, "last_update": STORED_AT}],
    "zone_catalog": [make_coordinate_system(32632, 6, 12)],
    "feed_files": [
        make_feed_file(
            1, MONDAY, make_snapshot(MONDAY, item("unreported", lon=10.05, dl=0))
        ),
        make_feed_file(2, MONDAY, "{}"),
        make_feed_file(
            3, TUESDAY, make_snapshot(TUESDAY, item("new", lon=10.1, dl=300))
        ),
    ],
    "route_requests": [
        *[{"request_id": 1, "received_at": MONDAY, "body": REQUEST_XML}] * 2,
        {"request_id": 2, "received_at": MONDAY, "body": "<route>"},
        {"request_id": 3, "received_at": at("2025-04-08"), "body": REQUEST_XML},
        {
            "request_id": 4,
            "received_at": at("2025-05-01"),
            "body": REQUEST_XML.replace("T08", "T09"),
        },
    ],
}
# On Monday the stored rate of 0.5 is fresh: 100 + 500. On Tuesday it is recomputed as 0.2: 100 + 200 + 300 / 5.
EXPECTED_RESPONSES = [
    (1, date(2025, 4, 7), "ok", 2, 600, 2, 0, STORED_AT),
    (2, date(2025, 4, 7), "rejected", None, None, 2, 0, STORED_AT),
    (3, date(2025, 4, 8), "ok", 3, 360, 3, 2, at("2025-04-09")),
    (4, date(2025, 4, 8), "ok", 0, 0, 3, 2, at("2025-04-09")),
]


def test_daily_runs_use_persisted_state_and_recover_from_interruption(
    spark, tmp_path, monkeypatch
):
    input_dir = write_dataset(tmp_path / "in", **TABLES)
    state_dir = tmp_path / "state"
    original_append = AppendTable.append

    def fail_on_second_response_append(table, df, label=None, summary=None):
        if table.file_format == "text" and table.loads():
            raise InterruptedError
        original_append(table, df, label, summary)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendTable, "append", fail_on_second_response_append)
        operate_delay_service(spark, input_dir, state_dir)
    assert (
        collect_sorted_tuples(operate_delay_service(spark, input_dir, state_dir), "*")
        == EXPECTED_RESPONSES
    )

    service = DelayService(spark, state_dir, None)
    responses = dict(
        line.split("\t")
        for (line,) in collect_sorted_tuples(service.responses.read(), "value")
    )
    assert (
        service.responses.read().count() == 3
        and responses["4"] == "[]"
        and '"delayTime":500' in responses["1"]
    )
    assert collect_sorted_tuples(
        service.rejected_requests.read(), "request_id", "body"
    ) == [(2, "<route>")]
    assert collect_sorted_tuples(service.store.quarantine.read(), "file_id") == [(2,)]
    assert (service.store.history().count(), service.lookup.read().count()) == (3, 3)


def test_processes_late_arriving_files_and_requests(spark, tmp_path):
    for run_name, files, requests in (
        ("first", TABLES["feed_files"][2:], []),
        ("second", TABLES["feed_files"][:1], [0]),
    ):
        requests = [TABLES["route_requests"][index] for index in requests]
        input_dir = write_dataset(
            tmp_path / run_name,
            **{**TABLES, "feed_files": files, "route_requests": requests},
        )
        tables_by_option = {
            "landing": "feed_files",
            "requests": "route_requests",
            "zone-catalog": "zone_catalog",
        }
        path_args = [
            f"--{option}={input_dir}/{table}.parquet"
            for option, table in tables_by_option.items()
        ]
        main(["operate", "--format=parquet", f"--state={tmp_path}/state", *path_args])
    results_df = DelayService(spark, tmp_path / "state", None).answers()
    assert collect_sorted_tuples(
        results_df, "request_id", "run_date", "delay_s", "history_rows"
    ) == [(1, date(2025, 4, 8), 360, 2)]


def test_returns_empty_result_without_feed_files(spark, tmp_path):
    assert operate_delay_service(
        spark, write_dataset(tmp_path, **{**TABLES, "feed_files": []})
    ).isEmpty()


def test_extracts_cells_incrementally_and_assigns_zones_only_to_candidate_matches(
    spark, tmp_path, monkeypatch
):
    cell_input_counts, zone_input_counts = (
        spy_on_row_counts(monkeypatch, zones, name)
        for name in ("_cells_of", "with_cached_zone")
    )
    unmatched_rows = [
        observation(at("2025-03-31 08:30"), "later"),
        observation(at("2025-03-30 08:00"), "on-sunday"),
        observation(at("2025-03-31 08:00"), "finished", jam_type=7),
        observation(at("2025-03-31 08:00"), "elsewhere", longitude=7.0),
    ]
    input_dir = write_dataset(
        tmp_path,
        **{**TABLES, "incident_history": TABLES["incident_history"] + unmatched_rows},
    )
    results = collect_sorted_tuples(
        operate_delay_service(spark, input_dir),
        "request_id",
        "delay_s",
        "history_rows",
        "lookup_cells",
    )
    # On Tuesday the rate is recomputed as 800 / 6000: 100 + 134 + 300 / 5.
    assert results == [(1, 600, 6, 0), (2, None, 6, 0), (3, 294, 7, 3), (4, 0, 7, 3)]
    assert (cell_input_counts, zone_input_counts) == ([6, 1], [2, 3])
