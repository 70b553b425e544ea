"""Tests that recurring maintenance jobs can be safely rerun against their existing output."""

import pytest

from tailback.plans import upkeep
from tailback.plans.geography import extend_zone_lookup
from tailback.sources import schemas
from tailback.sources.feed_store import FeedStore
from tailback.sources.stored import VersionedTable
from tests.building import (
    at,
    make_feed_file,
    make_df,
    item,
    observation,
    route,
    make_snapshot,
    step,
    write_dataset,
)
from tests.comparing import collect_sorted_tuples

MONDAY = at("2025-04-07 08:00")
TUESDAY = at("2025-04-08 08:00")


def test_rates_are_refreshed_only_when_missing_empty_or_stale(spark, tmp_path):
    def load_history():
        return make_df(spark, [observation(MONDAY)], schemas.HISTORY)

    def collect_rates(rates_df):
        return collect_sorted_tuples(
            rates_df, "severity", "delay_per_meter", "last_update"
        )

    table = VersionedTable(spark, tmp_path, schemas.STORED_RATES)
    assert collect_rates(upkeep.refresh_rates(table, load_history, MONDAY)) == [
        (2, 0.1, MONDAY)
    ]
    assert collect_rates(
        upkeep.refresh_rates(table, pytest.fail, at("2025-04-07 08:59:59.999"))
    ) == [(2, 0.1, MONDAY)]
    one_hour_later = at("2025-04-07 09:00")
    assert collect_rates(upkeep.refresh_rates(table, load_history, one_hour_later)) == [
        (2, 0.1, one_hour_later)
    ]
    table.publish(table.read().limit(0))
    assert collect_rates(upkeep.refresh_rates(table, load_history, MONDAY)) == [
        (2, 0.1, MONDAY)
    ]


def test_backfill_is_idempotent(spark, tmp_path):
    files = [
        make_feed_file(
            2, MONDAY, make_snapshot(MONDAY, item("A"), item(None), item("B", dl=7))
        ),
        make_feed_file(
            1, TUESDAY, make_snapshot(MONDAY, item("B", dl=5), item("B", dl=6))
        ),
        make_feed_file(3, TUESDAY, "{}"),
    ]
    history_rows = [
        observation(MONDAY, "A"),
        observation(MONDAY, "A"),
        observation(MONDAY, None),
    ]
    data_dir = write_dataset(
        tmp_path / "in", incident_history=history_rows, feed_files=files
    )
    output_dir = tmp_path / "out"
    metric_columns = (
        "stored_rows",
        "added_rows",
        "added_delay_s",
        "repaired_snapshots",
    )
    assert collect_sorted_tuples(
        upkeep.backfill_history(spark, data_dir, output_dir), *metric_columns
    ) == [(3, 1, 5, 1)]
    assert collect_sorted_tuples(
        upkeep.backfill_history(spark, data_dir, output_dir), *metric_columns
    ) == [(4, 0, 0, 0)]
    assert FeedStore(spark, output_dir).quarantine.read().count() == 1


def test_latest_incidents_upsert_resumes_without_rereading_history(spark, tmp_path):
    files = [make_feed_file(1, TUESDAY, make_snapshot(TUESDAY, item("A", ty=3)))]
    first_data_dir = write_dataset(
        tmp_path / "first",
        incident_history=[observation(MONDAY, "A")],
        feed_files=files,
    )
    upkeep.upsert_latest_incidents(spark, first_data_dir, tmp_path / "out")

    earliest_time = at("2025-04-01")
    files.append(
        make_feed_file(
            2, TUESDAY, make_snapshot(earliest_time, item("A", ty=4), item("B"))
        )
    )
    second_data_dir = write_dataset(
        tmp_path / "second",
        incident_history=[observation(MONDAY, "unread")],
        feed_files=files,
    )
    states_df = upkeep.upsert_latest_incidents(spark, second_data_dir, tmp_path / "out")
    assert collect_sorted_tuples(
        states_df, "jam_id", "first_seen", "last_seen", "severity"
    ) == [
        ("A", earliest_time, TUESDAY, 3),
        ("B", earliest_time, earliest_time, 2),
    ]


@pytest.mark.parametrize("order", [1, -1], ids=["in order", "older day last"])
def test_incremental_upserts_match_full_rebuild_in_any_batch_order(
    spark, tmp_path, order
):
    daily_files = [
        make_feed_file(1, MONDAY, make_snapshot(MONDAY, item("A", ty=1), item("B"))),
        make_feed_file(2, TUESDAY, make_snapshot(TUESDAY, item("A", ty=3))),
    ]
    for i, file in enumerate(daily_files[::order]):
        data_dir = write_dataset(tmp_path / str(i), feed_files=[file])
        states_df = upkeep.upsert_latest_incidents(spark, data_dir, tmp_path / "out")
    assert collect_sorted_tuples(
        states_df, "jam_id", "first_seen", "last_seen", "severity"
    ) == [
        ("A", MONDAY, TUESDAY, 3),
        ("B", MONDAY, MONDAY, 2),
    ]


def test_retrying_interrupted_nightly_run_does_not_append_duplicates(
    spark, tmp_path, monkeypatch
):
    data_dir = write_dataset(
        tmp_path / "in",
        incident_history=[observation(MONDAY)],
        feed_files=[make_feed_file(1, MONDAY, make_snapshot(MONDAY, item(dl=300)))],
        planned_routes=[
            route(1, MONDAY, step(60, (10.0, 50.0))),
            route(2, MONDAY, step(60, (20.0, 50.0))),
        ],
    )
    original_ingest = FeedStore.ingest

    def ingest_then_fail(store, files_df):
        original_ingest(store, files_df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FeedStore, "ingest", ingest_then_fail)
        upkeep.rescore_routes_after_ingest(spark, data_dir, tmp_path / "out")
    assert collect_sorted_tuples(
        upkeep.rescore_routes_after_ingest(spark, data_dir, tmp_path / "out"), "*"
    ) == [(1, 100, 200, 100, 260)]
    assert FeedStore(spark, tmp_path / "out").history().count() == 2


def test_extend_zone_lookup_is_idempotent(spark, data_dir, tmp_path):
    first_run_df = extend_zone_lookup(spark, data_dir, tmp_path)
    second_run_df = extend_zone_lookup(spark, data_dir, tmp_path)
    assert not first_run_df.filter("added").isEmpty()
    assert collect_sorted_tuples(second_run_df, "*") == collect_sorted_tuples(
        first_run_df, "cell_x", "cell_y", "srid", "false"
    )
