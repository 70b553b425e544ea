"""Estimate driving delays from traffic-incident history."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tailback.operators.observations import Evidence
from tailback.operators.profiles import approximate_route_totals, build_delay_profile
from tailback.operators.zones import apply_cached_zones
from tailback.plans.catalog import discover_jobs, has_parameter
from tailback.plans.estimates import publish_advisories, publish_clusters
from tailback.plans.requests import publish_responses
from tailback.plans.service import DelayService
from tailback.plans.upkeep import refresh_rates
from tailback.session import build_session
from tailback.settings import DEFAULT_SETTINGS, EstimateSettings, TimeBand
from tailback.sources import schemas
from tailback.sources.database import append_database_history, read_database_history
from tailback.sources.dataset import read_requests, read_routes, stream_requests
from tailback.sources.feed import LANDING_FORMATS, read_landing
from tailback.sources.feed_store import FeedStore
from tailback.sources.history import read_history, read_summary, write_compacted
from tailback.sources.stored import VersionedTable, publish_table, read_current
from tailback.streaming.incidents import LiveEpisodes, SeverityEscalations
from tailback.streaming.ingest import DistinctObservations, FeedIngest
from tailback.streaming.monitors import FeedHealth, LiveRates, RegionCongestion
from tailback.streaming.routes import LiveRequestIncidents, RequestDelays, RouteAlerts
from tailback.workspace import materialize_as_parquet

# Job name -> (job class, CLI options for its streaming inputs, CLI options for its static tables).
STREAMING_JOBS = {
    "ingest": (FeedIngest, ["landing"], []),
    "distinct": (DistinctObservations, ["landing"], []),
    "rates": (LiveRates, ["landing"], ["history"]),
    "congestion": (RegionCongestion, ["landing"], []),
    "health": (FeedHealth, ["landing"], []),
    "episodes": (LiveEpisodes, ["landing"], []),
    "escalations": (SeverityEscalations, ["landing"], []),
    "route-alerts": (RouteAlerts, ["landing"], ["routes"]),
    "request-delays": (RequestDelays, ["requests"], ["history"]),
    "live-incidents": (LiveRequestIncidents, ["requests", "landing"], []),
}

_PATH_OPTION_HELP = {
    "data": "folder of input tables, each named <table>.parquet",
    "history": "incident history: Parquet files, an ingested table or a compacted one",
    "landing": "folder in which feed files land",
    "profile": "table written by the command 'profile'",
    "progress": "folder in which the stream saves its progress",
    "rates": "cached delay rates: Parquet files or a table written by 'refresh-rates'",
    "requests": "Parquet log of XML route requests",
    "routes": "Parquet table of planned routes",
    "state": "folder in which the service keeps its tables",
    "target": "folder to write to",
    "zone-catalog": "Parquet table of coordinate systems",
    "zone-lookup": "cached coordinate systems by map cell: Parquet files or a published table",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command in ``argv`` (default: ``sys.argv``), using ``spark``, the active session or a new one."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        print(
            "".join(
                f"{name:37}{inspect.getdoc(job)}\n"
                for name, job in discover_jobs().items()
            ),
            end="",
        )
        return
    if args.command == "stream":
        _, streams, static_tables = STREAMING_JOBS[args.job]
        if missing := [
            f"--{option}"
            for option in (*streams, *static_tables)
            if not getattr(args, option)
        ]:
            parser.error(f"the stream {args.job} needs {' and '.join(missing)}")
    if getattr(args, "zone_lookup", None) and not args.zone_catalog:
        parser.error("--zone-lookup needs --zone-catalog")
    args.run(spark or SparkSession.getActiveSession() or build_session(), args)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new feed files from a landing folder into history."""
    FeedStore(spark, args.target).ingest(read_landing(spark, args.landing, args.format))


def _estimate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the delay clusters of planned routes."""
    clusters = publish_clusters(
        read_routes(spark, args.routes),
        _load_evidence(spark, args),
        args.target,
        _build_settings(args),
    )
    if args.view:
        VersionedTable(spark, args.target, clusters.schema).create_view(args.view)


def _advise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each planned route's expected delay, travel time and messages."""
    publish_advisories(
        read_routes(spark, args.routes),
        _load_evidence(spark, args),
        args.target,
        _build_settings(args),
    )


def _answer_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a JSON response for each logged XML request."""
    publish_responses(
        read_requests(spark, args.requests), _load_evidence(spark, args), args.target
    )


def _build_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Aggregate history by location and time for fast approximate delay estimates."""
    publish_table(build_delay_profile(_load_evidence(spark, args)), args.target)


def _approximate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write each planned route's approximate delay from a stored profile, without reading history."""
    publish_table(
        approximate_route_totals(
            read_routes(spark, args.routes), read_current(spark, args.profile)
        ),
        args.target,
    )


def _run_service(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the service for each new day of feed files: ingest them, refresh the caches and answer the requests."""
    service = DelayService(
        spark, args.state, read_current(spark, args.zone_catalog, schemas.ZONE_CATALOG)
    )
    service.start_from(
        read_history(spark, args.history) if args.history else None,
        _read_optional(spark, args.rates, schemas.STORED_RATES),
        _read_optional(spark, args.zone_lookup, schemas.ZONE_LOOKUP),
    )
    service.catch_up(
        read_landing(spark, args.landing, args.format),
        read_requests(spark, args.requests),
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact history, optionally limited to a date range, into a few sorted files."""
    write_compacted(
        read_history(spark, args.history, args.first_date, args.last_date), args.target
    )


def _import_from_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import a date range from a database table into compacted history, overwriting the matching dates."""
    history = read_database_history(
        spark, args.url, args.table, args.first_date, args.last_date, args.properties
    )
    write_compacted(materialize_as_parquet(history), args.target)


def _export_to_database(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a date range of history to a database table."""
    history = read_history(spark, args.history, args.first_date, args.last_date)
    append_database_history(history, args.url, args.table, args.properties)


def _refresh_rates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the cached delay rates unless they are under an hour old."""
    rates_table = VersionedTable(spark, args.target, schemas.STORED_RATES)
    refresh_rates(
        rates_table, lambda: read_history(spark, args.history), datetime.now(UTC)
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint."""
    readers = {
        "landing": lambda: read_landing(
            spark, args.landing, args.format, streaming=True
        ),
        "requests": lambda: stream_requests(spark, args.requests),
        "history": lambda: read_history(spark, args.history),
        "routes": lambda: read_routes(spark, args.routes),
    }
    job_class, streams, static_tables = STREAMING_JOBS[args.job]
    job = job_class(spark, args.target, *(readers[table]() for table in static_tables))
    job.start(
        *(readers[stream]() for stream in streams),
        progress=args.progress,
        drain=args.drain,
    ).awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the named job on a folder of input tables, and write its result alongside the tables it maintains."""
    job = discover_jobs()[args.job]
    result = (
        job(spark, args.data, output=args.target)
        if has_parameter(job, "output")
        else job(spark, args.data)
    )
    publish_table(result, f"{args.target}/{args.job}")


def _load_evidence(spark: SparkSession, args: argparse.Namespace) -> Evidence:
    """Load history with its stored summary, if any, and the cached rates and zones specified in ``args``."""
    rates = _read_optional(spark, args.rates, schemas.STORED_RATES)
    history = read_history(spark, args.history)
    summary = read_summary(spark, args.history)
    evidence = Evidence.from_history(history, summary=summary, rates=rates)
    if not getattr(args, "zone_lookup", None):
        return evidence
    zone_lookup = read_current(spark, args.zone_lookup, schemas.ZONE_LOOKUP)
    return apply_cached_zones(
        evidence,
        zone_lookup,
        read_current(spark, args.zone_catalog, schemas.ZONE_CATALOG),
    )


def _read_optional(
    spark: SparkSession, path: str | None, schema: str
) -> DataFrame | None:
    return read_current(spark, path, schema) if path else None


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _build_settings(args: argparse.Namespace) -> EstimateSettings:
    band = TimeBand(args.band_minutes, args.band_crosses_hours)
    return EstimateSettings(
        band, cells_per_degree=args.cells_per_degree, min_chance=args.min_chance
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tailback", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that 'run' takes.")

    def add_command(
        name: str, handler: Callable, *required: str, optional: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}",
                required=option in required,
                help=_PATH_OPTION_HELP[option],
            )
        return subparser

    cache_options = ("rates", "zone-lookup", "zone-catalog")
    ingest = add_command("ingest", _ingest, "landing", "target")
    estimate = add_command(
        "estimate", _estimate, "routes", "history", "target", optional=cache_options
    )
    advise = add_command(
        "advise", _advise, "routes", "history", "target", optional=cache_options
    )
    add_command(
        "answer",
        _answer_requests,
        "requests",
        "history",
        "target",
        optional=cache_options,
    )
    add_command("profile", _build_profile, "history", "target", optional=["rates"])
    add_command("approximate", _approximate, "routes", "profile", "target")
    seed_options = ("history", "rates", "zone-lookup")
    operate = add_command(
        "operate",
        _run_service,
        "landing",
        "requests",
        "zone-catalog",
        "state",
        optional=seed_options,
    )
    compact = add_command("compact", _compact, "history", "target")
    db_parsers = [
        add_command("from-database", _import_from_database, "target"),
        add_command("to-database", _export_to_database, "history"),
    ]
    add_command("refresh-rates", _refresh_rates, "history", "target")
    stream = add_command(
        "stream",
        _run_stream,
        "target",
        "progress",
        optional=("landing", "requests", "history", "routes"),
    )
    add_command("run", _run, "data", "target").add_argument(
        "job", choices=discover_jobs(), metavar="job"
    )

    for subparser in (estimate, advise):
        subparser.add_argument(
            "--band-minutes", type=int, default=DEFAULT_SETTINGS.band.minutes
        )
        subparser.add_argument("--band-crosses-hours", action="store_true")
        subparser.add_argument(
            "--cells-per-degree", type=int, default=DEFAULT_SETTINGS.cells_per_degree
        )
        subparser.set_defaults(min_chance=DEFAULT_SETTINGS.min_chance)
    advise.add_argument("--min-chance", type=int)
    estimate.add_argument(
        "--view", help="name of a catalog view to point at the new clusters"
    )
    for subparser in (ingest, operate, stream):
        subparser.add_argument(
            "--format",
            choices=LANDING_FORMATS,
            default="json",
            help="format of the landed files",
        )
    for subparser in (compact, *db_parsers):
        for date_option in ("--first-date", "--last-date"):
            subparser.add_argument(
                date_option, type=date.fromisoformat, required=subparser is not compact
            )
    for subparser in db_parsers:
        subparser.add_argument("--url", required=True, help="JDBC URL of the database")
        subparser.add_argument("--table", required=True, help="its history table")
        subparser.add_argument(
            "--properties",
            type=_read_json,
            default={},
            help="JSON file of connection properties",
        )
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--drain", action="store_true", help="process the files that are there and stop"
    )
    return parser
