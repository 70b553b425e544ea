"""The end-to-end delay service, run once for each day on which feed files land."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tailback.functions.clock import utc_date
from tailback.functions.sql import literal, aliased_columns
from tailback.operators import zones
from tailback.operators.advisories import request_delays
from tailback.operators.matching import match_steps
from tailback.operators.observations import Evidence
from tailback.operators.scoring import score_pairs
from tailback.plans.upkeep import get_rates_build_time, refresh_rates
from tailback.sources import requests as documents
from tailback.sources import schemas
from tailback.sources.dataset import Dataset
from tailback.sources.feed_store import FeedStore
from tailback.sources.stored import AppendTable, VersionedTable, to_text_lines
from tailback.workspace import checkpoint_dataframe, resolve_output_folder

_ANSWERS = """
    request_id bigint, run_date date, status string, clusters bigint, delay_s bigint,
    history_rows bigint, lookup_cells bigint, rates_updated timestamp"""


class DelayService:
    """Manage the service's state in one folder: history, rate and zone caches, answers and quarantine tables."""

    def __init__(self, spark: SparkSession, folder: str, catalog: DataFrame) -> None:
        self.catalog = catalog
        self.store = FeedStore(spark, folder)
        self.rates = VersionedTable(spark, f"{folder}/rates", schemas.STORED_RATES)
        self.lookup = VersionedTable(
            spark, f"{folder}/zone_lookup", schemas.ZONE_LOOKUP
        )
        self.responses = AppendTable(
            spark, f"{folder}/responses", "value string", file_format="text"
        )
        self.rejected_requests = AppendTable(
            spark, f"{folder}/rejected_requests", documents.REJECTED_REQUESTS_SCHEMA
        )
        details_schema = (
            "response string, received_at timestamp, reason string, body string"
        )
        self._answers = AppendTable(
            spark, f"{folder}/answers", f"{_ANSWERS}, {details_schema}"
        )
        self._cells: DataFrame | None = None
        self._surveyed_loads: set[str] = set()

    def start_from(
        self,
        history: DataFrame | None,
        rates: DataFrame | None,
        lookup: DataFrame | None,
    ) -> None:
        """Seed the service's tables from existing ones, skipping any that are already initialized."""
        if history is not None:
            self.store.seed(history)
        for table, seed_df in ((self.rates, rates), (self.lookup, lookup)):
            if seed_df is not None and not table.version():
                table.publish(seed_df)

    def catch_up(self, files: DataFrame, requests: DataFrame) -> None:
        """Run once for each pending UTC landing date in ``files``, using the end of that date as the cutoff.

        Each run handles all unprocessed files and requests before its cutoff; the last also handles later requests.
        If there is no new date, the latest run is repeated to pick up late-arriving data.
        """
        landing_dates = files.selectExpr(
            f"collect_set({utc_date('landed_at')})"
        ).first()[0]
        last_completed = (
            [date.fromisoformat(label)] if (label := self.lookup.label()) else []
        )
        run_dates = (
            sorted(day for day in landing_dates if [day] > last_completed)
            or last_completed
        )
        for run_date in run_dates:
            cutoff = datetime.combine(run_date + timedelta(days=1), time(), UTC)
            due_requests = (
                requests
                if run_date == run_dates[-1]
                else requests.filter(f"received_at < {literal(cutoff)}")
            )
            self._run(
                run_date,
                cutoff,
                files.filter(f"landed_at < {literal(cutoff)}"),
                due_requests,
            )

    def answers(self) -> DataFrame:
        """Return a summary of each request's answer, with the service state that produced it."""
        return self._answers.read().drop("response", "received_at", "reason", "body")

    def _run(
        self, run_date: date, cutoff: datetime, files: DataFrame, requests: DataFrame
    ) -> None:
        """Run one daily batch. Every step is idempotent, and the last one marks the run as complete."""
        self.store.ingest(files)
        history = self.store.history()
        rates = refresh_rates(self.rates, lambda: history, cutoff)
        lookup = self.lookup.read()
        evidence, updated_lookup = zones.build_cached_evidence(
            history, rates, lookup, self.catalog, self._surveyed_cells()
        )

        self._send_latest_answers()
        parsed = checkpoint_dataframe(
            documents.parse_requests(self._answers.unseen(requests, "request_id"))
        )
        if not parsed.isEmpty():
            audit_columns = aliased_columns(
                run_date=literal(run_date),
                history_rows=f"{history.count()}L",
                lookup_cells=f"{lookup.select('cell_x', 'cell_y').distinct().count()}L",
                rates_updated=f"timestamp({literal(get_rates_build_time(rates))})",
            )
            self._answers.append(
                _build_responses(parsed, evidence).select("*", *audit_columns),
                f"{self._answers.loads():08d}",
            )
            self._send_latest_answers()
        self.lookup.publish(updated_lookup, run_date.isoformat())

    def _surveyed_cells(self) -> DataFrame:
        """Return grid cell statistics for all history. Loads are immutable, so only new ones are read."""
        loads = self.store.loads()
        new_history = self.store.history_of(loads - self._surveyed_loads)
        self._cells, self._surveyed_loads = (
            zones.compute_cell_stats(new_history, self.catalog, self._cells),
            loads,
        )
        return self._cells

    def _send_latest_answers(self) -> None:
        """Publish the latest responses and rejections from stored answers, so a crash cannot lose or duplicate them."""
        if load_count := self._answers.loads():
            label = f"{load_count - 1:08d}"
            if not self.responses.has(label):
                answers = self._answers.read_load(label)
                self.rejected_requests.append(
                    documents.rejected_requests(answers).hint("rebalance"), label
                )
                accepted = answers.filter("response IS NOT NULL").selectExpr(
                    "request_id", "response AS body"
                )
                self.responses.append(to_text_lines(accepted, "request_id"), label)


def operate_delay_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the service over the feed in daily batches, reusing caches across runs, and return each request's answer."""
    dataset = Dataset(spark, data_dir)
    service = DelayService(
        spark, resolve_output_folder(spark, output), dataset.zone_catalog()
    )
    service.start_from(dataset.history(), dataset.stored_rates(), dataset.zone_lookup())
    service.catch_up(dataset.feed_files(), dataset.requests())
    return service.answers()


def _build_responses(parsed: DataFrame, evidence: Evidence) -> DataFrame:
    clusters = checkpoint_dataframe(
        score_pairs(
            match_steps(documents.extract_matchable_steps(parsed), evidence),
            ["request_id"],
        )
    )
    responses = documents.serialize_responses(parsed, clusters).withColumnRenamed(
        "body", "response"
    )
    return request_delays(parsed, clusters).join(responses, "request_id", "left")
