"""Tests for table storage and shared folder resolution."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tailback.operators.observations import Evidence
from tailback.sources import schemas
from tailback.sources.database import (
    build_daily_predicates,
    from_database_schema,
    to_database_schema,
)
from tailback.sources.feed_store import FeedStore
from tailback.sources.folders import Folder
from tailback.sources.history import read_history, read_summary, write_compacted
from tailback.sources.stored import (
    VIEW_DATABASE_SETTING,
    AppendTable,
    DatedTable,
    KeyedTable,
    VersionedTable,
)
from tailback.workspace import get_shared_folder
from tests.building import at, make_df, observation
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.observing import configured, corrupt_files

SCHEMA = "key int, value string"


def rows(spark, **values):
    return make_df(
        spark, [{"key": key, "value": value} for value, key in values.items()], SCHEMA
    )


def make_failing_df(spark):
    return spark.range(0, 4, 1, 2).selectExpr(
        "int(id) AS key", "IF(id = 3, raise_error('stop'), 'new') AS value"
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    path = tmp_path / "nothing"
    for table in (
        AppendTable(spark, path, SCHEMA),
        VersionedTable(spark, path, SCHEMA),
        KeyedTable(spark, path, SCHEMA, ["key"]),
    ):
        assert table.read().dtypes == [("key", "int"), ("value", "string")]
        assert table.read().isEmpty()


def test_failed_publish_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, SCHEMA)
    table.publish(rows(spark, old=1), label="first")
    with pytest.raises(SparkRuntimeException):
        table.publish(make_failing_df(spark), label="second")
    assert (table.label(), collect_sorted_tuples(table.read(), "*")) == (
        "first",
        [(1, "old")],
    )
    table.publish(table.read().unionByName(rows(spark, added=2)))
    assert (table.label(), collect_sorted_tuples(table.read(), "*")) == (
        None,
        [(1, "old"), (2, "added")],
    )


def test_append_is_atomic_and_idempotent_for_plain_parquet_readers(spark, tmp_path):
    table = AppendTable(spark, tmp_path, SCHEMA)
    table.append(rows(spark, a=1))
    with pytest.raises(SparkRuntimeException):
        table.append(make_failing_df(spark), label="batch")
    for _ in range(2):
        table.append(rows(spark, b=2), label="batch")
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "key", "value") == [
        (1, "a"),
        (2, "b"),
    ]


def test_upserts_keep_one_row_per_key_across_compactions(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"], compact_every=2)
    expected = {}
    for changes in ({"a": 1, "b": 2}, {"c": 2}, {"d": 3}, {}, {"e": 1}, {"f": 3}):
        table.upsert(rows(spark, **changes))
        expected |= {key: value for value, key in changes.items()}
        assert collect_sorted_tuples(table.read(), "*") == sorted(expected.items())
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 2
    assert collect_sorted_tuples(
        table.read(among=rows(spark, any=3).select("key")), "*"
    ) == [(3, "f")]


def test_rename_fails_if_destination_exists(spark, tmp_path):
    for name in ("ours", "theirs"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path).rename("ours", "theirs")


def test_compaction_overwrites_only_affected_dates_and_reads_prune_partitions(
    spark, tmp_path
):
    initial_rows = [
        observation(at(f"2025-04-0{day} 23:59:59"), f"old-{day}")
        for day in (1, 2, 2, 3)
    ]
    write_compacted(make_df(spark, initial_rows, schemas.HISTORY), tmp_path)
    write_compacted(
        make_df(spark, [observation(at("2025-04-02"), "new-2")], schemas.HISTORY),
        tmp_path,
    )
    assert collect_sorted_tuples(read_history(spark, tmp_path), "jam_id") == [
        ("new-2",),
        ("old-1",),
        ("old-3",),
    ]

    for part_file in tmp_path.glob("*/request_date=2025-04-01/*.parquet"):
        part_file.write_text("Deliberately not Parquet: reading this date would fail.")
    in_range_df = read_history(spark, tmp_path, date(2025, 4, 2), date(2025, 4, 3))
    assert collect_sorted_tuples(in_range_df, "jam_id") == [("new-2",), ("old-3",)]


def test_evidence_uses_stored_summary_without_scanning_history(spark, tmp_path):
    overwritten_row = observation(at("2025-04-02"), delay_time_s=900)
    retained_row = observation(at("2025-04-01"), delay_length_m=999_000)
    history_df = make_df(
        spark,
        [retained_row, observation(at("2025-04-02 08:00"), severity=3)],
        schemas.HISTORY,
    )
    write_compacted(
        make_df(spark, [overwritten_row, retained_row], schemas.HISTORY),
        tmp_path / "compacted",
    )
    write_compacted(history_df.filter("severity = 3"), tmp_path / "compacted")
    FeedStore(spark, tmp_path).seed(history_df)
    corrupt_files(tmp_path, "*/*/request_date=*/*.parquet")
    expected = Evidence.from_history(history_df)
    for path in (tmp_path / "compacted", tmp_path / "history"):
        evidence = Evidence.from_history(
            read_history(spark, path), summary=read_summary(spark, path)
        )
        assert (evidence.shape, collect_sorted_tuples(evidence.rates, "*")) == (
            expected.shape,
            collect_sorted_tuples(expected.rates, "*"),
        )


def test_views_show_current_rows_of_keyed_and_compacted_tables(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path / "keyed-rows", SCHEMA, ["key"])
    with configured(spark, {VIEW_DATABASE_SETTING: "default"}):
        for changes, days in (({}, []), ({"a": 1, "b": 2}, [1, 2, 2]), ({"c": 2}, [2])):
            keyed_table.upsert(rows(spark, **changes))
            history_df = make_df(
                spark,
                [observation(at(f"2025-04-0{day}")) for day in days],
                schemas.HISTORY,
            )
            write_compacted(history_df, tmp_path / "compacted")
    assert collect_sorted_tuples(spark.table("keyed_rows"), "*") == [(1, "a"), (2, "c")]
    assert collect_sorted_tuples(spark.table("compacted"), "day(request_date)") == [
        (1,),
        (2,),
    ]


def test_dated_table_completes_partial_append_and_prunes_partitions(spark, tmp_path):
    table = DatedTable(spark, tmp_path, SCHEMA, "day")
    batch_df = rows(spark, a=1, b=2).selectExpr("*", "make_date(2025, 4, key) AS day")
    table.append(batch_df.filter("key = 1"), "batch")
    table.append(batch_df, "batch")
    assert (
        collect_sorted_tuples(table.read(), "value")
        == collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "value")
        == [("a",), ("b",)]
    )
    assert len(table.read_beside(batch_df.filter("key = 2")).inputFiles()) == 1


def test_history_round_trips_through_database_schema(spark):
    history_df = make_df(
        spark, [observation(at("2025-03-30 01:30:00.123456"))], schemas.HISTORY
    )
    database_df = to_database_schema(history_df)
    assert collect_sorted_tuples(
        database_df, "string(request_time)", "delayLength", "delayTime"
    ) == [("2025-03-30 01:30:00.123456", 1000, 100)]
    assert collect_dicts(from_database_schema(database_df)) == collect_dicts(history_df)


def test_database_reads_are_partitioned_by_day():
    assert build_daily_predicates(date(2025, 2, 28), date(2025, 3, 1)) == [
        "request_time >= '2025-02-28 00:00:00' AND request_time < '2025-03-01 00:00:00'",
        "request_time >= '2025-03-01 00:00:00' AND request_time < '2025-03-02 00:00:00'",
    ]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "hdfs:///shared/"},
                sparkContext=cluster_context,
            )
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))
