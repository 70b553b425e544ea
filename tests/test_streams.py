"""Tests that streaming jobs handle late files and recover from a failure between batch write and checkpoint commit."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.conf import RuntimeConfig

from tailback.plans import streams
from tailback.plans.catalog import discover_jobs
from tailback.sources import schemas
from tailback.sources.dataset import stream_requests
from tailback.sources.feed import read_landing
from tailback.sources.landing import BATCH_BYTES_SETTING
from tailback.streaming.incidents import LiveEpisodes, SeverityEscalations
from tailback.streaming.ingest import DistinctObservations, FeedIngest
from tailback.streaming.monitors import FeedHealth, LiveRates, RegionCongestion
from tailback.streaming.routes import LiveRequestIncidents, RequestDelays, RouteAlerts
from tests.building import (
    make_arrow_table,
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
from tests.observing import configured

REQUEST_XML = (
    "<route><time>2025-04-08T08:00:00Z</time>"
    "<leg><step><duration>0</duration><lineString>LineString(10 50)</lineString></step></leg></route>"
)


def at_minute(minutes: float):
    return at("2025-04-08 08:00", 60 * minutes)


def poll(file_id: int, poll_minute: float, arrival_minute: float, **fields) -> dict:
    return make_feed_file(
        file_id,
        at_minute(arrival_minute),
        make_snapshot(at_minute(poll_minute), item(**fields)),
    )


def make_request(
    request_id: int, received_minute: float, body: str = REQUEST_XML
) -> dict:
    return {
        "request_id": request_id,
        "received_at": at_minute(received_minute),
        "body": body,
    }


class LandingHarness:
    """Manage landing directories for feed files and requests, and the checkpoint of the job under test."""

    def __init__(self, spark, folder):
        self.folder, self.batches = folder, 0
        for name in ("files", "requests"):
            (folder / name).mkdir(parents=True)
        self.files = read_landing(
            spark, str(folder / "files"), "parquet", streaming=True
        )
        self.requests = stream_requests(spark, str(folder / "requests"))

    def land(self, files=(), requests=()):
        self.batches += 1
        pq.write_table(
            make_arrow_table(files, schemas.FEED_FILES),
            self.folder / "files" / f"{self.batches}.parquet",
        )
        pq.write_table(
            make_arrow_table(requests, schemas.ROUTE_REQUESTS),
            self.folder / "requests" / f"{self.batches}.parquet",
        )

    def drain(self, job, *sources):
        job.start(
            *(sources or [self.files]), progress=self.folder / "progress", drain=True
        ).awaitTermination()

    def drain_twice(self, job, *sources):
        """Fail the query right after the batch is written, then restart it so that Spark replays the batch."""
        original_write_batch = job.write_batch

        def write_then_fail(batch_df, label):
            original_write_batch(batch_df, label)
            raise InterruptedError("stopped by the test")

        job.write_batch = write_then_fail
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            self.drain(job, *sources)
        job.write_batch = original_write_batch
        self.drain(job, *sources)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingHarness(spark, tmp_path / "landing")


@pytest.mark.parametrize(
    ("job_type", "figure", "expected"),
    [
        (FeedIngest, "count(*)", 3),
        (DistinctObservations, "count(*)", 2),
        (RegionCongestion, "sum(observations)", 9),
        (
            FeedHealth,
            "array(sum(ok_files), sum(rejected_files), sum(late_files))",
            [3, 1, 2],
        ),
    ],
)
def test_files_are_counted_exactly_once_regardless_of_lateness(
    spark, landing, tmp_path, job_type, figure, expected
):
    landing.land([poll(1, 0, 0), make_feed_file(2, at_minute(0), "{}")])
    landing.drain(job_type(spark, tmp_path))
    landing.land([poll(3, 0, 30), poll(4, -5000, 31)])
    landing.drain_twice(job_type(spark, tmp_path))
    assert collect_sorted_tuples(job_type(spark, tmp_path).result(), figure) == [
        (expected,)
    ]


def test_rates_are_seeded_from_history_only_once(spark, landing, tmp_path):
    landing.land([poll(1, 0, 0, dl=200)])
    landing.drain(
        LiveRates(
            spark,
            tmp_path,
            make_df(spark, [observation(at_minute(0))], schemas.HISTORY),
        )
    )
    resumed_job = LiveRates(
        spark,
        tmp_path,
        make_df(spark, [observation(at_minute(0), severity=4)], schemas.HISTORY),
    )
    landing.land([poll(2, 2, 2, dl=600)])
    landing.drain_twice(resumed_job)
    assert collect_sorted_tuples(resumed_job.result(), "*") == [(2, 3, 900, 3000, 0.3)]


def test_late_files_merge_episodes_and_update_start_time(spark, landing, tmp_path):
    job = LiveEpisodes(spark, tmp_path)
    landing.land([poll(1, 0, 0), poll(2, 20, 20), poll(3, 31, 31)])
    landing.drain(job)
    assert job.result().count() == 3
    landing.land([poll(4, 10, 40, ty=4), poll(5, -3, 41)])
    landing.drain_twice(job)
    assert collect_sorted_tuples(
        job.result(), "started_at", "ended_at", "observations", "peak_severity"
    ) == [
        (at_minute(-3), at_minute(20), 4, 4),
        (at_minute(31), at_minute(31), 1, 2),
    ]


def test_late_and_duplicate_observations_do_not_trigger_escalations(
    spark, landing, tmp_path
):
    job = SeverityEscalations(spark, tmp_path)
    landing.land(
        [
            poll(1, 0, 0, ty=1),
            poll(2, 4, 4, ty=2),
            poll(3, 4, 4, ty=4),
            poll(4, 2, 5, ty=4),
        ]
    )
    landing.drain(job)
    landing.land(
        [
            poll(5, 4, 6, ty=4),
            poll(7, 8, 8, ty=3),
            poll(6, 10, 10, ty=1),
            poll(8, 12, 12, ty=2),
        ]
    )
    landing.drain_twice(job)
    assert collect_sorted_tuples(
        job.result(), "file_id", "old_severity", "new_severity"
    ) == [(2, 1, 2), (7, 2, 3), (8, 1, 2)]


def test_alert_is_updated_by_observations_in_later_batches(spark, landing, tmp_path):
    routes_df = make_df(
        spark, [route(1, at_minute(30), step(60, (10.0, 50.0)))], schemas.PLANNED_ROUTES
    )
    job = RouteAlerts(spark, tmp_path, routes_df)
    landing.land(
        [poll(1, 30, 30, ty=3), poll(2, -0.01, 30, ty=4), poll(3, 30.01, 31, ty=4)]
    )
    landing.drain(job)
    landing.land([poll(4, 0, 90, dl=500)])
    landing.drain_twice(job)
    assert collect_sorted_tuples(job.result(), "*") == [
        (1, "A", at_minute(0), at_minute(30), 3, 500)
    ]


def test_requests_are_answered_or_quarantined_exactly_once(spark, landing, tmp_path):
    job = RequestDelays(
        spark, tmp_path, make_df(spark, [observation(at_minute(0))], schemas.HISTORY)
    )
    landing.land(requests=[make_request(1, 0), make_request(2, 0, "<route>")])
    landing.drain(job, landing.requests)
    landing.land(
        requests=[make_request(1, 0), make_request(2, 0, "<route>"), make_request(3, 1)]
    )
    landing.drain_twice(job, landing.requests)
    assert collect_sorted_tuples(job.result(), "*") == [
        (1, "ok", 1, 100),
        (2, "rejected", None, None),
        (3, "ok", 1, 100),
    ]
    assert collect_sorted_tuples(job.quarantine.read(), "request_id") == [(2,)]


def test_streaming_join_matches_regardless_of_arrival_order(spark, landing, tmp_path):
    job = LiveRequestIncidents(spark, tmp_path)
    landing.land([poll(1, 100, 100, id="early")], [make_request(1, 10)])
    landing.drain(job, landing.requests, landing.files)
    assert job.result().isEmpty()
    landing.land(
        [poll(2, 0, 900, id="late"), poll(3, -0.01, 900, id="over")],
        [make_request(2, 100), make_request(3, 99.99)],
    )
    landing.drain_twice(job, landing.requests, landing.files)
    assert collect_sorted_tuples(job.result(), "request_id", "incident_id") == [
        (1, "late"),
        (2, "early"),
    ]


def test_files_with_old_modification_times_are_still_read(spark, landing, tmp_path):
    job = LiveRequestIncidents(spark, tmp_path)
    landing.land([poll(1, 100, 100)], [make_request(1, 200)])
    landing.drain(job, landing.requests, landing.files)
    landing.land([poll(2, 0, 0, id="old")], [make_request(2, 0)])
    for file in landing.folder.glob("*/2.parquet"):
        os.utime(file, (time.time() - 30 * 86400,) * 2)
    landing.drain(job, landing.requests, landing.files)
    assert collect_sorted_tuples(job.result(), "request_id", "incident_id") == [
        (2, "old")
    ]


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    with configured(spark, {BATCH_BYTES_SETTING: "1"}):
        landing = LandingHarness(spark, tmp_path / "landing")
    for i in range(3):
        landing.land([poll(i, i, i)])
    job = FeedIngest(spark, tmp_path)
    landing.drain(job)
    assert job.result().count() == len(list(tmp_path.glob("history/load=*"))) == 3


def test_concurrent_streams_on_shared_output_are_idempotent_and_preserve_session_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        RuntimeConfig,
        "set",
        lambda _, name, value: pytest.fail(f"{name} was set to {value}"),
    )
    data_dir = write_dataset(
        tmp_path / "in",
        incident_history=[observation(at_minute(0))],
        feed_files=[poll(1, 0, 2, ty=1), poll(2, 2, 2)],
        planned_routes=[route(1, at_minute(10), step(60, (10.0, 50.0)))],
        route_requests=[make_request(1, 5)],
    )

    def run_twice(job):
        return [
            collect_sorted_tuples(job(spark, data_dir, tmp_path / "out"), "*")
            for _ in range(2)
        ]

    jobs = [
        job for job in discover_jobs().values() if job.__module__ == streams.__name__
    ]
    with ThreadPoolExecutor(5) as pool:
        for job, (first_result, second_result) in zip(
            jobs, pool.map(run_twice, jobs), strict=True
        ):
            assert first_result and first_result == second_result, job.__name__
