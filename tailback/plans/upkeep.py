"""Recurring table maintenance jobs. Each is safe to rerun on the same ``output``, including after an interruption."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tailback.functions.clock import utc_date
from tailback.functions.sql import literal
from tailback.operators import lifecycles, upkeep
from tailback.operators.advisories import route_totals
from tailback.operators.observations import Evidence
from tailback.operators.rates import compute_delay_rates
from tailback.sources import schemas
from tailback.sources.dataset import Dataset
from tailback.sources.feed import feed_rows, parse_feed
from tailback.sources.feed_store import FeedStore
from tailback.sources.history import read_history, write_compacted
from tailback.sources.stored import (
    AppendTable,
    KeyedTable,
    VersionedTable,
    publish_table,
)
from tailback.workspace import checkpoint_dataframe, resolve_output_folder

RATES_MAX_AGE = timedelta(hours=1)

_ESTIMATES = (
    "route_id bigint, base_duration_s bigint, delay_s bigint, total_duration_s bigint"
)


def get_rates_build_time(rates: DataFrame) -> datetime | None:
    """Return the earliest ``last_update`` in ``rates``, or None if there is none."""
    return _collect_timestamp(rates, "min(last_update)")


def refresh_rates(
    rates: VersionedTable,
    history: Callable[[], DataFrame],
    now: datetime,
    max_age: timedelta = RATES_MAX_AGE,
) -> DataFrame:
    """Return the current rates, rebuilding them if missing, empty or stale. ``history`` is called only to rebuild."""
    built_at = get_rates_build_time(rates.read())
    if built_at is None or now - built_at >= max_age:
        rates.publish(_with_last_update(compute_delay_rates(history()), now))
    return rates.read()


def refresh_delay_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_after_s: Sequence[int] = (3599, 3600, 5400),
) -> DataFrame:
    """Refresh the rate cache at each offset from the stored rates' build time, and return a snapshot per run."""
    dataset = Dataset(spark, data_dir)
    stored_rates = dataset.stored_rates()
    rates = VersionedTable(
        spark, f"{resolve_output_folder(spark, output)}/rates", schemas.STORED_RATES
    )
    if not rates.version():
        rates.publish(stored_rates)
    start = (
        get_rates_build_time(stored_rates)
        or _collect_timestamp(dataset.history(), "max(request_time)")
        or datetime.now(UTC)
    )
    snapshots = [
        refresh_rates(
            rates, dataset.history, start + timedelta(seconds=offset_s)
        ).selectExpr(f"{run_no} AS run_no", "*")
        for run_no, offset_s in enumerate(run_after_s, start=1)
    ]
    return reduce(DataFrame.unionByName, snapshots)


def backfill_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill a copy of history with missing feed observations, and report the additions by date."""
    dataset = Dataset(spark, data_dir)
    store = FeedStore(spark, resolve_output_folder(spark, output))
    store.seed(dataset.history())
    stored_history = store.history()
    with store.screened(dataset.feed_files()) as parsed:
        missing = checkpoint_dataframe(
            upkeep.find_missing_observations(
                feed_rows(parsed, ["file_id", "item_no"]), stored_history
            )
        )
    store.append(missing)
    return upkeep.build_backfill_report(stored_history, missing)


def upsert_latest_incidents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest state per ``jam_id``, seeded from history and upserted from each day's landed files."""
    dataset = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output)
    table = KeyedTable(
        spark, f"{output}/latest_incidents", lifecycles.LATEST_STATES_SCHEMA, ["jam_id"]
    )
    if not table.version():
        table.upsert(
            lifecycles.get_latest_states(
                lifecycles.history_to_states(dataset.history())
            )
        )

    # Record files only after merging them. An interrupted run merges them again, which is idempotent.
    merged_files = AppendTable(
        spark, f"{output}/merged_files", "file_id bigint, landed_at timestamp"
    )
    new_files = dataset.feed_files().join(
        merged_files.read(), merged_files.schema.names, "left_anti"
    )
    new_files = new_files.selectExpr("*", f"{utc_date('landed_at')} AS landed_date")
    incoming_states = lifecycles.history_to_states(
        feed_rows(parse_feed(new_files), ["landed_date"])
    )
    daily_states = checkpoint_dataframe(
        lifecycles.get_latest_states(incoming_states, ["landed_date", "jam_id"])
    )
    for day in sorted(daily_states.selectExpr("collect_set(landed_date)").first()[0]):
        batch = daily_states.filter(f"landed_date = {literal(day)}").drop("landed_date")
        existing_states = table.read(among=batch.select("jam_id"))
        table.upsert(lifecycles.get_latest_states(batch.unionByName(existing_states)))
    merged_files.append(new_files.hint("rebalance"))
    return table.read()


def compact_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact history into sorted, date-partitioned files, and return a summary by date."""
    output_path = f"{resolve_output_folder(spark, output)}/compacted_history"
    write_compacted(Dataset(spark, data_dir).history(), output_path)
    return upkeep.summarize_by_date(read_history(spark, output_path))


def rescore_routes_after_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the nightly job: ingest new feed files, rescore all routes and upsert the estimates that changed."""
    dataset = Dataset(spark, data_dir)
    output = resolve_output_folder(spark, output)
    routes = dataset.routes()
    store = FeedStore(spark, output)
    estimates = KeyedTable(spark, f"{output}/estimates", _ESTIMATES, ["route_id"])
    if not estimates.version():
        estimates.upsert(route_totals(routes, Evidence.from_history(dataset.history())))
    store.seed(dataset.history())
    store.ingest(dataset.feed_files())

    evidence = Evidence.from_history(store.history())
    publish_table(
        _with_last_update(evidence.rates, datetime.now(UTC)), f"{output}/rates"
    )
    previous_delays = estimates.read().selectExpr("route_id", "delay_s AS old_delay_s")
    rescored = route_totals(routes, evidence).join(previous_delays, "route_id", "left")
    changed = checkpoint_dataframe(
        rescored.filter("delay_s IS DISTINCT FROM old_delay_s")
    )
    estimates.upsert(changed)
    return changed.selectExpr(
        "route_id",
        "old_delay_s",
        "delay_s AS new_delay_s",
        "delay_s - old_delay_s AS change_s",
        "total_duration_s AS new_total_s",
    )


def label_incident_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return history with type and severity labels, and publish the incident type lookup table."""
    type_lookup = publish_table(
        upkeep.build_type_lookup(spark).coalesce(1),
        f"{resolve_output_folder(spark, output)}/incident_types",
    )
    labelled = upkeep.with_labels(
        Dataset(spark, data_dir).history(), type_lookup.hint("broadcast")
    )
    return labelled.selectExpr(
        "request_time", "jam_id", "jam_type", "type_name", "severity", "severity_name"
    )


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of the data quality issues that distort estimates."""
    return upkeep.build_quality_report(Dataset(spark, data_dir).history())


def _with_last_update(rates: DataFrame, now: datetime) -> DataFrame:
    return rates.selectExpr(
        "bigint(severity) AS severity",
        "delay_per_meter",
        f"{literal(now)} AS last_update",
    )


def _collect_timestamp(rows: DataFrame, agg_expr: str) -> datetime | None:
    micros = rows.selectExpr(f"unix_micros({agg_expr})").first()[0]
    return (
        None
        if micros is None
        else datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)
    )
