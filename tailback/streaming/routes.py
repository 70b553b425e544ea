"""Streaming jobs that join routes with incidents as data arrives on either side."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tailback.functions.clock import follows_within, period_index, utc_date
from tailback.functions.sql import aliased_columns
from tailback.operators.advisories import request_delays
from tailback.operators.atlas import assign_pages, get_pages_for_lines
from tailback.operators.matching import match_lines
from tailback.operators.observations import Evidence, extract_observations
from tailback.operators.proximity import (
    prepare_circles,
    prepare_lines,
    join_reaching,
    collect_line_stats,
)
from tailback.operators.scoring import score_pairs
from tailback.operators.sizing import prune_to_matching_values
from tailback.operators.steps import explode_route_steps
from tailback.sources import schemas
from tailback.sources.feed import feed_rows, parse_feed
from tailback.sources.requests import (
    REJECTED_REQUESTS_SCHEMA,
    extract_matchable_steps,
    parse_requests,
    rejected_requests,
)
from tailback.sources.stored import AppendTable, DatedTable, KeyedTable
from tailback.streaming.job import StreamJob
from tailback.workspace import cached, materialize_as_parquet

ALERT_LOOKAHEAD_S = 1800
INCIDENT_TTL_S = 600


class RequestDelays(StreamJob):
    """Compute each request's expected delay exactly once, using a static incident history.

    At initialization, history is materialized in pages by location and hour. Each batch reads only the pages it needs.
    """

    def __init__(self, spark: SparkSession, target: str, history: DataFrame) -> None:
        schema = "request_id bigint, status string, clusters bigint, delay_s bigint"
        self.answers = DatedTable(spark, f"{target}/answers", schema, "received_date")
        self.quarantine = AppendTable(
            spark, f"{target}/rejected_requests", REJECTED_REQUESTS_SCHEMA
        )
        self.evidence = Evidence.from_history(history)
        self.pages = materialize_as_parquet(assign_pages(self.evidence.observations))

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        # Duplicate requests are identical rows, so an existing answer can only be in the same date partition.
        partition_expr = f"{utc_date('received_at')} AS received_date"
        new_df = batch_df.join(
            self.answers.read_beside(batch_df.selectExpr(partition_expr)),
            "request_id",
            "left_anti",
        )
        with cached(parse_requests(new_df)) as parsed_df:
            self.quarantine.append(
                rejected_requests(parsed_df).hint("rebalance"), label
            )
            with cached(prepare_lines(extract_matchable_steps(parsed_df))) as lines_df:
                pruned_evidence = replace(
                    self.evidence,
                    observations=prune_to_matching_values(
                        self.pages, get_pages_for_lines(lines_df), "page"
                    ),
                )
                delays_df = request_delays(
                    parsed_df,
                    score_pairs(match_lines(lines_df, pruned_evidence), ["request_id"]),
                )
                self.answers.append(delays_df.selectExpr("*", partition_expr), label)

    def result(self) -> DataFrame:
        return self.answers.read().drop("received_date")


class RouteAlerts(StreamJob):
    """Generate alerts for incidents reported along a planned route shortly before the affected step is reached."""

    _FIGURES = {
        "first_seen": ("min", "request_time"),
        "first_step_time": ("min", "step_time"),
        "max_severity": ("max", "severity"),
        "max_delay_s": ("max", "delay_time_s"),
    }

    def __init__(self, spark: SparkSession, target: str, routes: DataFrame) -> None:
        schema = """
            route_id bigint, incident_id string,
            first_seen timestamp, first_step_time timestamp, max_severity int, max_delay_s bigint"""
        self.alerts = KeyedTable(
            spark, f"{target}/route_alerts", schema, ["route_id", "incident_id"]
        )
        # Store steps sorted by period so that each batch reads only the upcoming ones.
        steps_df = explode_route_steps(routes).selectExpr(
            "route_id",
            "step_time",
            "path",
            f"{period_index('step_time', ALERT_LOOKAHEAD_S)} AS period",
        )
        self.steps = materialize_as_parquet(steps_df.orderBy("period", "route_id"))

    def transform(self, source: DataFrame) -> DataFrame:
        return _explode_live_observations(source, ALERT_LOOKAHEAD_S)

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        keys = self.alerts.keys
        alert_cols = aliased_columns(
            **{name: column for name, (_, column) in self._FIGURES.items()}
        )
        alert_aggs = aliased_columns(
            **{
                name: f"{agg_func}({name})"
                for name, (agg_func, _) in self._FIGURES.items()
            }
        )
        with cached(batch_df.distinct()) as observations_df:
            lines_df = prepare_lines(
                prune_to_matching_values(self.steps, observations_df, "period")
            )
            within_lookahead = follows_within(
                "request_time", "step_time", ALERT_LOOKAHEAD_S
            )
            pairs_df = join_reaching(
                collect_line_stats(lines_df),
                prepare_circles(observations_df),
                "period",
                within_lookahead,
            )
            with cached(
                pairs_df.select(*keys, *alert_cols).groupBy(*keys).agg(*alert_aggs)
            ) as alerts_df:
                existing_df = self.alerts.read(among=alerts_df.select(*keys))
                self.alerts.upsert(
                    alerts_df.unionByName(existing_df).groupBy(*keys).agg(*alert_aggs)
                )

    def result(self) -> DataFrame:
        return self.alerts.read()


class LiveRequestIncidents(StreamJob):
    """Join each request to the incidents that were active on its route when it was received.

    Either side can arrive arbitrarily late, so a stream-stream join would need unbounded state. Both sides are
    buffered in a table instead, and each batch recomputes the join only for the 10-minute periods it affects.
    """

    def __init__(self, spark: SparkSession, target: str) -> None:
        buffer_schema = f"""
            period bigint, request_id bigint, received_at timestamp, path {schemas.PATH_TYPE},
            incident_id string, request_time timestamp, severity int,
            longitude double, latitude double, delay_length_m bigint"""
        self.waiting = DatedTable(
            spark, f"{target}/waiting", buffer_schema, "period_date"
        )
        schema = "request_id bigint, incident_id string, last_seen timestamp, max_severity int"
        self.matches = KeyedTable(
            spark, f"{target}/live_incidents", schema, ["request_id", "incident_id"]
        )

    def transform(self, *sources: DataFrame) -> DataFrame:
        requests_df, files_df = sources
        return requests_df.unionByName(
            _explode_live_observations(files_df, INCIDENT_TTL_S),
            allowMissingColumns=True,
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as df:
            requests_df = df.filter("request_id IS NOT NULL").select(
                "request_id", "received_at", "body"
            )
            steps_df = extract_matchable_steps(
                parse_requests(requests_df), ["request_id", "received_at"]
            ).selectExpr(
                "*", f"{period_index('received_at', INCIDENT_TTL_S)} AS period"
            )
            incoming_df = steps_df.unionByName(
                df.filter("request_id IS NULL").distinct(), allowMissingColumns=True
            )
            partition_expr = f"{utc_date(f'timestamp_seconds(period * {INCIDENT_TTL_S})')} AS period_date"
            self.waiting.append(incoming_df.selectExpr("*", partition_expr), label)
            periods_df = df.selectExpr(
                f"coalesce(period, {period_index('received_at', INCIDENT_TTL_S)}) AS period"
            )
            buffered_df = prune_to_matching_values(
                self.waiting.read_beside(periods_df.selectExpr(partition_expr)),
                periods_df,
                "period",
            )

        lines_df = prepare_lines(
            buffered_df.select("period", "request_id", "received_at", "path")
        )
        circles_df = prepare_circles(
            buffered_df.drop("request_id", "received_at", "path")
        )
        pairs_df = join_reaching(
            collect_line_stats(lines_df),
            circles_df,
            "period",
            follows_within("request_time", "received_at", INCIDENT_TTL_S),
        )
        self.matches.upsert(
            pairs_df.groupBy(*self.matches.keys).agg(
                *aliased_columns(
                    last_seen="max(request_time)", max_severity="max(severity)"
                )
            )
        )

    def result(self) -> DataFrame:
        return self.matches.read()


def _explode_live_observations(files_df: DataFrame, ttl_s: int) -> DataFrame:
    """Explode observations with a non-null ID into one row per ``ttl_s``-second period in which they are active."""
    period_expr = period_index("request_time", ttl_s)
    return (
        extract_observations(feed_rows(parse_feed(files_df)))
        .filter("jam_id IS NOT NULL")
        .selectExpr(
            "incident_id",
            "request_time",
            "severity",
            "longitude",
            "latitude",
            "delay_length_m",
            "delay_time_s",
            f"explode(array({period_expr}, {period_expr} + 1)) AS period",
        )
    )
