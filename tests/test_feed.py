"""Tests for parsing, validating and ingesting feed files. The malformed documents are synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tailback.plans.feed import triage_feed_files
from tailback.plans.feed_sql import FILE_VERDICTS
from tailback.sources import schemas
from tailback.sources.feed import feed_rows, get_file_statuses, parse_feed, read_landing
from tailback.sources.feed_store import FeedStore
from tests.building import at, make_feed_file, make_df, item, read_rows, make_snapshot
from tests.comparing import (
    assert_same_rows,
    collect_dicts,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.observing import corrupt_files

NOW = at("2025-04-01 08:00")
VALID_BODY = make_snapshot(NOW, item())


def make_nested_item(depth: int, innermost: object) -> dict:
    return (
        item(cpoi=[item(), make_nested_item(depth - 1, innermost)])
        if depth
        else innermost
    )


STATUS_CASES = [
    (VALID_BODY, "ok", 1),
    (json.dumps(json.loads(VALID_BODY), indent=2) + "\n", "ok", 1),
    (make_snapshot(NOW, item(extra={"unknown": [1]})), "ok", 1),
    (make_snapshot(NOW, item(p={})), "ok", 1),
    (make_snapshot(NOW, item(cs=3, p=None)), "ok", 0),
    (make_snapshot(NOW, item(cs=0, cpoi=[item(p=None), None])), "ok", 1),
    (
        make_snapshot(
            NOW, item(cs=9, cpoi=[item(), item(cs=2, cpoi=[item(), item()])])
        ),
        "ok",
        2,
    ),
    (make_snapshot(NOW), "empty", 0),
    ('{"tm": {}}', "empty", 0),
    ('{"tm": {"@id": "soon", "poi": null}}', "empty", 0),
    (None, "rejected", 0),
    (" ", "rejected", 0),
    ("{}", "rejected", 0),
    ("null", "rejected", 0),
    ("<html></html>", "rejected", 0),
    (VALID_BODY[:-1], "rejected", 0),
    (VALID_BODY + "}", "rejected", 0),
    (VALID_BODY + "]}", "rejected", 0),
    (VALID_BODY + " and more", "rejected", 0),
    (f"{VALID_BODY},{VALID_BODY}", "rejected", 0),
    (f"[{VALID_BODY}]", "rejected", 0),
    (VALID_BODY.replace('"', "'"), "rejected", 0),
    (VALID_BODY.replace('"@id": "', '"@id": "99'), "rejected", 0),
    (VALID_BODY.replace('"@id": "', '"@id": "-'), "rejected", 0),
    (VALID_BODY.replace('"@id"', '"id"'), "rejected", 0),
    ('{"tm": {"@id": "1", "poi": {}}}', "rejected", 0),
    (make_snapshot(NOW, item(), None), "rejected", 0),
    (make_snapshot(NOW, item(), item(p=None)), "rejected", 0),
    (make_snapshot(NOW, item(l="n/a")), "rejected", 0),
    (make_snapshot(NOW, item(l=2**31)), "rejected", 0),
    (make_snapshot(NOW, item(p={"x": float("nan")})), "rejected", 0),
    (make_snapshot(NOW, item(cpoi=[item(cpoi=[item(dl="n/a")])])), "rejected", 0),
    *(
        (make_snapshot(NOW, make_nested_item(depth, item(dl="n/a"))), "rejected", 0)
        for depth in (3, 4, 5, 40)
    ),
    *(
        (make_snapshot(NOW, make_nested_item(depth, invalid_item)), "rejected", 0)
        for depth in (3, 6)
        for invalid_item in ("{}", [], item(cpoi={}))
    ),
    *(
        (make_snapshot(NOW, make_nested_item(depth, valid_item)), "ok", 1)
        for depth in (3, 40)
        for valid_item in (None, item(extra={"dl": "n/a"}))
    ),
]


def make_feed_files_df(spark, bodies):
    return make_df(
        spark,
        [make_feed_file(file_id, NOW, body) for file_id, body in enumerate(bodies)],
        schemas.FEED_FILES,
    )


def test_assigns_expected_status_to_each_file(spark):
    statuses = get_file_statuses(
        parse_feed(make_feed_files_df(spark, [body for body, _, _ in STATUS_CASES]))
    )
    assert collect_sorted_tuples(
        statuses, "file_id", "status", "items", "reason IS NOT NULL"
    ) == [
        (file_id, status, item_count, status == "rejected")
        for file_id, (_, status, item_count) in enumerate(STATUS_CASES)
    ]


def test_missing_numeric_fields_default_to_zero_and_text_is_preserved(spark):
    text = ' "@id" é\n'
    (row,) = collect_dicts(
        feed_rows(
            parse_feed(
                make_feed_files_df(spark, [make_snapshot(NOW, {"p": {}, "d": text})])
            )
        )
    )
    numeric_defaults = dict.fromkeys(
        [
            "jam_type",
            "severity",
            "latitude",
            "longitude",
            "delay_length_m",
            "delay_time_s",
        ],
        0,
    )
    assert row == {
        **dict.fromkeys(schemas.HISTORY_COLUMNS),
        **numeric_defaults,
        "request_time": NOW,
        "description": text,
    }


def test_triage_matches_reference_sql_and_quarantines_rejected_files(
    spark, data_dir, duck, tmp_path
):
    expected = fetch_sql_rows(duck, FILE_VERDICTS)
    assert_same_rows(
        collect_dicts(triage_feed_files(spark, data_dir, tmp_path).drop("reason")),
        expected,
    )
    bodies = {row["file_id"]: row["body"] for row in read_rows(data_dir, "feed_files")}
    assert collect_sorted_tuples(
        FeedStore(spark, tmp_path).quarantine.read(), "file_id", "body"
    ) == sorted(
        (row["file_id"], bodies[row["file_id"]])
        for row in expected
        if row["status"] == "rejected"
    )


def test_read_landing_extracts_region_id_from_path(spark, tmp_path):
    (tmp_path / "region_id=7").mkdir()
    (tmp_path / "region_id=7" / "poll.json").write_text(
        "﻿" + make_snapshot(NOW, item("Ñ")), encoding="utf-8"
    )
    (tmp_path / "loose.json").write_text(
        json.dumps(json.loads(VALID_BODY), indent=2), encoding="utf-8"
    )
    actual = feed_rows(parse_feed(read_landing(spark, str(tmp_path))), ["region_id"])
    assert collect_sorted_tuples(actual, "region_id", "jam_id") == [(0, "A"), (7, "Ñ")]
    with pytest.raises(ValueError, match="landing format"):
        read_landing(spark, str(tmp_path), "csv")


def test_ingest_loads_only_new_files_and_sorts_snapshots_by_jam_id(spark, tmp_path):
    bodies = [make_snapshot(NOW, item("b"), item("B"), item("a"), item("b")), "broken"]
    store = FeedStore(spark, tmp_path)
    store.ingest(make_feed_files_df(spark, bodies))
    part_files = sorted(Path(tmp_path, "history").rglob("*.parquet"))
    assert [
        jam_id
        for part in part_files
        for jam_id in pq.ParquetFile(part).read()["jam_id"].to_pylist()
    ] == list("Babb")

    store.ingest(
        make_feed_files_df(
            spark, [*bodies, make_snapshot(at("2025-03-01"), item("late"))]
        )
    )
    assert collect_sorted_tuples(store.history(), "string(request_date)", "jam_id") == [
        ("2025-03-01", "late"),
        *(("2025-04-01", jam_id) for jam_id in "Babb"),
    ]
    assert collect_sorted_tuples(store.quarantine.read(), "body") == [("broken",)]


def test_incremental_ingest_does_not_scan_history(spark, tmp_path):
    store = FeedStore(spark, tmp_path)
    store.ingest(make_feed_files_df(spark, [VALID_BODY]))
    corrupt_files(tmp_path, "history/*/request_date=*/*.parquet")
    store.ingest(
        make_feed_files_df(
            spark, [VALID_BODY, make_snapshot(at("2025-03-01"), item("late"))]
        )
    )
    assert sorted(
        partition.name[-10:] for partition in tmp_path.glob("history/*/request_date=*")
    ) == ["2025-03-01", "2025-04-01"]
