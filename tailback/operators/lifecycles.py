"""Reconstruct incident lifecycles from repeated polls of the feed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tailback import codes
from tailback.functions import clock
from tailback.functions.incidents import (
    HAS_DIRECTION,
    INCIDENT_ID,
    IS_ROADWORK,
    OBSERVED_DATE,
)
from tailback.functions.sql import literal, aliased_columns
from tailback.operators.observations import latest_date
from tailback.operators.ordered import OrderedGroups

EPISODE_GAP_S = 600

LATEST_STATES_SCHEMA = """
    jam_id string, first_seen timestamp, last_seen timestamp,
    jam_type int, severity int, delay_length_m bigint, delay_time_s bigint"""


def identified(history: DataFrame) -> DataFrame:
    """Drop rows with a null ``jam_id`` and add the ``incident_id`` shared by both directions."""
    return history.filter("jam_id IS NOT NULL").selectExpr(
        "*", f"{INCIDENT_ID} AS incident_id"
    )


def assign_episode_numbers(
    spans: DataFrame, keys: Sequence[str], gap_s: int = EPISODE_GAP_S
) -> DataFrame:
    """Sessionize spans (``started_at`` to ``ended_at``), incrementing ``episode_no`` after each gap over ``gap_s``."""
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY started_at, ended_at"
    max_previous_end = f"max(ended_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    exceeds_gap = (
        f"{clock.micros_between(max_previous_end, 'started_at')} > {gap_s * 1_000_000}"
    )
    return spans.selectExpr("*", f"IF({exceeds_gap}, 1, 0) AS after_pause").selectExpr(
        "* EXCEPT (after_pause)", f"sum(after_pause) OVER ({window_spec}) AS episode_no"
    )


def aggregate_time_spans(
    df: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, str],
    gap_s: int = EPISODE_GAP_S,
) -> DataFrame:
    """Pre-aggregate rows into time buckets of ``gap_s`` seconds, too short to contain a gap between episodes.

    Each key gets one span per bucket, so its window partition is bounded by the time range, not the row count.
    """
    return (
        df.groupBy(
            *keys, *aliased_columns(period=clock.period_index("request_time", gap_s))
        )
        .agg(
            *aliased_columns(
                started_at="min(request_time)", ended_at="max(request_time)", **aggs
            )
        )
        .drop("period")
    )


def episodes(history: DataFrame, gap_s: int = EPISODE_GAP_S) -> DataFrame:
    """Sessionize each incident's polls into episodes with a start time, end time and peak values."""
    peak_columns = {
        "peak_severity": "severity",
        "peak_length_m": "delay_length_m",
        "peak_delay_s": "delay_time_s",
    }
    peak_aggs = {name: f"max({name})" for name in peak_columns}
    polls = (
        identified(history)
        .groupBy("incident_id", "request_time")
        .agg(
            *aliased_columns(
                rows="count(*)",
                jam_type="min(jam_type)",
                **{name: f"max({peak_columns[name]})" for name in peak_columns},
            )
        )
    )
    span_aggs = {
        "rows": "sum(rows)",
        "polls": "count(*)",
        "jam_type": "min_by(jam_type, request_time)",
        "severity": "min_by(peak_severity, request_time)",
        **peak_aggs,
    }
    episode_aggs = aliased_columns(
        started_at="min(started_at)",
        ended_at="max(ended_at)",
        duration_s=clock.seconds_between("min(started_at)", "max(ended_at)"),
        observations="sum(rows)",
        polls="sum(polls)",
        first_type="min_by(jam_type, started_at)",
        first_severity="min_by(severity, started_at)",
        **peak_aggs,
    )
    spans = assign_episode_numbers(
        aggregate_time_spans(polls, ["incident_id"], span_aggs, gap_s),
        ["incident_id"],
        gap_s,
    )
    return (
        spans.groupBy("incident_id", "episode_no").agg(*episode_aggs).drop("episode_no")
    )


def state_versions(history: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of type and severity per ``jam_id``, with each version's validity period."""
    valid_rows = history.filter("jam_id IS NOT NULL")
    jam_groups = OrderedGroups.of(valid_rows, ["jam_id"])
    polls = valid_rows.groupBy("jam_id", "request_time").agg(
        *aliased_columns(state="max(struct(severity, jam_type))")
    )
    newest_first = ["-unix_micros(request_time)"]
    with_changes = jam_groups.with_preceding(
        polls, newest_first, following=("min", "struct(request_time, state)")
    ).selectExpr(
        "* EXCEPT (following)",
        "IF(following.state <> state, following.request_time, NULL) AS changed_at",
    )
    with_change_counts = jam_groups.with_preceding(
        with_changes, ["request_time"], changes=("sum", "IF(changed_at IS NULL, 0, 1)")
    )
    version_keys = aliased_columns(
        version_no="int(coalesce(changes, 0) + 1)",
        jam_type="state.jam_type",
        severity="state.severity",
    )
    return with_change_counts.groupBy("jam_id", *version_keys).agg(
        *aliased_columns(
            valid_from="min(request_time)",
            valid_to="max(changed_at)",
            last_seen="max(request_time)",
            polls="count(*)",
        )
    )


def history_to_states(history: DataFrame) -> DataFrame:
    """Convert history rows to single-observation states for ``get_latest_states``."""
    return history.filter("jam_id IS NOT NULL").selectExpr(
        "*", "request_time AS first_seen", "request_time AS last_seen"
    )


def get_latest_states(
    states: DataFrame, keys: Sequence[str] = ("jam_id",)
) -> DataFrame:
    """Return the latest state per key, taking the worst on ties. The merge is order-independent and idempotent."""
    latest_state = (
        "max(struct(last_seen, delay_time_s, delay_length_m, severity, jam_type))"
    )
    fields = ("last_seen", "jam_type", "severity", "delay_length_m", "delay_time_s")
    merged = states.groupBy(*keys).agg(
        *aliased_columns(first_seen="min(first_seen)", newest=latest_state)
    )
    return merged.selectExpr(
        *keys, "first_seen", *(f"newest.{field}" for field in fields)
    )


def compute_clearance_times(history: DataFrame) -> DataFrame:
    """Compute the time from each accident's first report until it was reported cleared, or null if it never was."""
    incidents = identified(history)
    accidents = (
        incidents.filter(f"jam_type = {codes.ACCIDENT}")
        .groupBy("incident_id")
        .agg(
            *aliased_columns(
                reported_at="min(request_time)",
                last_reported_at="max(request_time)",
                peak_severity="max(severity)",
                cause="(min(struct(request_time, cause)) FILTER (WHERE cause IS NOT NULL)).cause",
            )
        )
    )
    clearances = (
        incidents.filter(f"jam_type = {codes.CLEARED_ACCIDENT}")
        .select("incident_id", "request_time")
        .distinct()
    )
    return (
        accidents.join(clearances, "incident_id", "left")
        .groupBy(*accidents.columns)
        .agg(
            *aliased_columns(
                cleared_at="min(request_time) FILTER (WHERE request_time > reported_at)"
            )
        )
        .selectExpr(
            "*", f"{clock.seconds_between('reported_at', 'cleared_at')} AS clearance_s"
        )
    )


def compute_direction_imbalance(history: DataFrame) -> DataFrame:
    """Compare the delays in the two directions per incident and date, using only polls that report both."""
    delay_template = "max(delay_time_s) FILTER (WHERE endswith(jam_id, '_{}'))"
    imbalance_aggs = aliased_columns(
        shared_polls="count(*)",
        mean_delay_1_s="avg(delay_1)",
        mean_delay_2_s="avg(delay_2)",
        max_gap_s="max(abs(delay_1 - delay_2))",
        worse_direction="CASE sign(sum(delay_1 - delay_2)) WHEN 1 THEN 1 WHEN -1 THEN 2 ELSE 0 END",
    )
    return (
        identified(history)
        .filter(f"{HAS_DIRECTION} AND delay_time_s > 0")
        .groupBy("incident_id", "request_time")
        .agg(
            *aliased_columns(
                delay_1=delay_template.format(1), delay_2=delay_template.format(2)
            )
        )
        .filter("delay_1 IS NOT NULL AND delay_2 IS NOT NULL")
        .groupBy("incident_id", *aliased_columns(observed_date=OBSERVED_DATE))
        .agg(*imbalance_aggs)
    )


def find_roadwork_runs(history: DataFrame) -> DataFrame:
    """Find each roadwork's runs of consecutive dates, marking runs that reach the latest history date as ongoing."""
    daily_roadwork = (
        identified(history)
        .filter(IS_ROADWORK)
        .groupBy("incident_id", *aliased_columns(day=OBSERVED_DATE))
        .agg(
            *aliased_columns(
                closed=f"bool_or(severity = {codes.CLOSED})",
                long_term=f"bool_or(jam_type = {codes.LONG_TERM_ROADWORK})",
                length_m="max(delay_length_m)",
            )
        )
    )
    run_aggs = aliased_columns(
        first_date="min(day)",
        last_date="max(day)",
        n_days="int(count(*))",
        closed_days="int(count_if(closed))",
        long_term="bool_or(long_term)",
        max_length_m="max(length_m)",
        ongoing=f"max(day) = {literal(latest_date(history))}",
    )
    runs = daily_roadwork.selectExpr(
        "*",
        "date_sub(day, row_number() OVER (PARTITION BY incident_id ORDER BY day)) AS run",
    )
    return runs.groupBy("incident_id", "run").agg(*run_aggs).drop("run")
