"""Streaming jobs that track individual incidents. State is a keyed table, and each batch upserts only its own keys."""

from pyspark.sql import DataFrame, SparkSession

from tailback.functions.sql import aliased_columns
from tailback.operators.lifecycles import (
    identified,
    assign_episode_numbers,
    aggregate_time_spans,
)
from tailback.operators.ordered import OrderedGroups
from tailback.sources.feed import feed_rows, parse_feed
from tailback.sources.stored import AppendTable, KeyedTable
from tailback.streaming.job import StreamJob
from tailback.workspace import cached


class LiveEpisodes(StreamJob):
    """Incrementally sessionize observations into episodes, merging episodes when late data fills the gap between them.

    A session window would require a watermark and could not retract an episode it has already emitted.
    """

    _INCIDENT = ("region_id", "incident_id")

    def __init__(self, spark: SparkSession, target: str) -> None:
        schema = """
            region_id bigint, incident_id string, started_at timestamp, ended_at timestamp,
            observations bigint, peak_severity int, peak_delay_s bigint, superseded boolean"""
        self.table = KeyedTable(
            spark, f"{target}/episodes", schema, [*self._INCIDENT, "started_at"]
        )

    def transform(self, source: DataFrame) -> DataFrame:
        incidents_df = identified(feed_rows(parse_feed(source), ["region_id"]))
        return incidents_df.selectExpr(
            *self._INCIDENT, "request_time", "severity", "delay_time_s"
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        if self.table.label() == label:
            return
        span_aggs = {
            "observations": "count(*)",
            "peak_severity": "max(severity)",
            "peak_delay_s": "max(delay_time_s)",
        }
        episode_aggs = aliased_columns(
            first_poll="min(started_at)",
            ended_at="max(ended_at)",
            observations="sum(observations)",
            peak_severity="max(peak_severity)",
            peak_delay_s="max(peak_delay_s)",
            unchanged="bool_and(stored)",
            stored_starts="collect_list(started_at) FILTER (WHERE stored)",
        )
        with cached(batch_df) as df:
            existing_df = self.table.read(
                among=df.select(*self._INCIDENT).distinct()
            ).filter("NOT superseded")
            spans_df = aggregate_time_spans(df, self._INCIDENT, span_aggs).selectExpr(
                "*", "false AS stored"
            )
            spans_df = spans_df.unionByName(
                existing_df.selectExpr("* EXCEPT (superseded)", "true AS stored")
            )
            updates_df = (
                assign_episode_numbers(spans_df, self._INCIDENT)
                .groupBy(*self._INCIDENT, "episode_no")
                .agg(*episode_aggs)
                .filter("NOT unchanged")
                .selectExpr(
                    "*",
                    "explode(array_union(array(first_poll), stored_starts)) AS started_at",
                )
                .selectExpr("*", "started_at > first_poll AS superseded")
            )
            self.table.upsert(updates_df, label)

    def result(self) -> DataFrame:
        return self.table.read().filter("NOT superseded").drop("superseded")


class SeverityEscalations(StreamJob):
    """Alert when an incident's severity exceeds its last known value. Late and duplicate reports never alert."""

    _INCIDENT = ("region_id", "jam_id")

    def __init__(self, spark: SparkSession, target: str) -> None:
        report_schema = "region_id bigint, jam_id string, request_time timestamp"
        self.alerts = AppendTable(
            spark,
            f"{target}/escalations",
            f"{report_schema}, file_id bigint, old_severity int, new_severity int",
        )
        self.memory = KeyedTable(
            spark,
            f"{target}/last_severity",
            f"{report_schema}, severity int",
            self._INCIDENT,
        )

    def transform(self, source: DataFrame) -> DataFrame:
        df = feed_rows(
            parse_feed(source), ["region_id", "landed_at", "file_id"]
        ).filter("jam_id IS NOT NULL")
        return df.selectExpr(
            *self._INCIDENT, "request_time", "severity", "landed_at", "file_id"
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df) as df:
            incident_groups = OrderedGroups.of(df, self._INCIDENT)
            state_df = self.memory.read(among=df.select(*self._INCIDENT).distinct())
            reports_df = df.unionByName(state_df, allowMissingColumns=True)
            with cached(
                _filter_in_order_reports(reports_df, incident_groups)
            ) as in_order_df:
                # Write alerts first: once the state is updated, a retried batch can no longer produce them.
                self.alerts.append(
                    in_order_df.filter("new_severity > old_severity").hint("rebalance"),
                    label,
                )
                latest_aggs = aliased_columns(
                    request_time="max(request_time)",
                    severity="max_by(new_severity, request_time)",
                )
                self.memory.upsert(
                    in_order_df.groupBy(*self._INCIDENT).agg(*latest_aggs)
                )

    def result(self) -> DataFrame:
        return self.alerts.read()


def _filter_in_order_reports(reports_df: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Return reports newer than all earlier arrivals for the same incident, each with the previous severity.

    Rows from the state table have null arrival columns, so they sort before the current batch's rows.
    """
    arrival_cols = ["landed_at", "file_id"]
    per_file_df = reports_df.groupBy(*groups.keys, *arrival_cols, "request_time").agg(
        *aliased_columns(new_severity="max(severity)")
    )
    # Break ties on request_time by earliest arrival.
    precedence_expr = """struct(
        request_time, file_id IS NULL, -unix_micros(landed_at), ~file_id, new_severity AS severity)"""
    return (
        groups.with_preceding(per_file_df, arrival_cols, known=("max", precedence_expr))
        .filter(
            "file_id IS NOT NULL AND (known IS NULL OR request_time > known.request_time)"
        )
        .selectExpr(
            *groups.keys,
            "request_time",
            "file_id",
            "known.severity AS old_severity",
            "new_severity",
        )
    )
