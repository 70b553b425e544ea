"""Streaming jobs replayed over archived feed files and requests.

Rerunning with the same ``output`` resumes from the previous run and processes only new data.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tailback.sources.dataset import Dataset
from tailback.streaming.incidents import LiveEpisodes, SeverityEscalations
from tailback.streaming.ingest import DistinctObservations, FeedIngest
from tailback.streaming.job import StreamJob
from tailback.streaming.monitors import FeedHealth, LiveRates, RegionCongestion
from tailback.streaming.replay import replay
from tailback.streaming.routes import LiveRequestIncidents, RequestDelays, RouteAlerts
from tailback.workspace import resolve_output_folder


def ingest_feed_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream all feed files into the history table and return it."""
    return _replay_job(FeedIngest, output, _feed_source(spark, data_dir))


def stream_distinct_observations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the observations in the feed stream."""
    return _replay_job(DistinctObservations, output, _feed_source(spark, data_dir))


def stream_delay_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute delay rates over the union of history and the feed stream."""
    job_factory = partial(LiveRates, history=Dataset(spark, data_dir).history())
    return _replay_job(job_factory, output, _feed_source(spark, data_dir))


def stream_region_congestion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate congestion by region over 30-minute sliding windows."""
    return _replay_job(RegionCongestion, output, _feed_source(spark, data_dir))


def stream_feed_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count valid, empty, rejected and late files by region and hour."""
    return _replay_job(FeedHealth, output, _feed_source(spark, data_dir))


def stream_incident_episodes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize live incidents into episodes, merging episodes when late files close the gap between them."""
    return _replay_job(LiveEpisodes, output, _feed_source(spark, data_dir))


def stream_severity_escalations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert each time a live incident's severity increases."""
    return _replay_job(SeverityEscalations, output, _feed_source(spark, data_dir))


def stream_route_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the live incidents on each planned route reported up to 30 minutes before the affected step's time."""
    job_factory = partial(RouteAlerts, routes=Dataset(spark, data_dir).routes())
    return _replay_job(job_factory, output, _feed_source(spark, data_dir))


def stream_request_delays(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the delay for each request in the request stream."""
    job_factory = partial(RequestDelays, history=Dataset(spark, data_dir).history())
    return _replay_job(job_factory, output, _request_source(spark, data_dir))


def stream_requests_with_live_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join each request to the incidents that were live on its route when it was received."""
    return _replay_job(
        LiveRequestIncidents,
        output,
        _request_source(spark, data_dir),
        _feed_source(spark, data_dir),
    )


def _replay_job(
    job_factory: Callable[..., StreamJob],
    output: str | None,
    *sources: tuple[DataFrame, str],
) -> DataFrame:
    spark = sources[0][0].sparkSession
    output_dir = resolve_output_folder(spark, output)
    job = job_factory(spark, output_dir)
    return replay(job, f"{output_dir}/replay/{type(job).__name__}", *sources)


def _feed_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return Dataset(spark, data_dir).feed_files(), "landed_at"


def _request_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, str]:
    return Dataset(spark, data_dir).requests(), "received_at"
