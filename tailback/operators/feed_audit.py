"""Data quality audits for landed feed files. Each function takes the result of ``parse_feed``."""

from pyspark.sql import DataFrame

from tailback import codes
from tailback.functions import clock
from tailback.functions.sql import aliased_columns, named_struct
from tailback.operators.ordered import OrderedGroups
from tailback.sources.feed import get_file_statuses, mercator_to_lon_lat

_POLL_INTERVAL_MS = codes.POLL_INTERVAL_S * 1000
# The time between polls counts as a gap once it exceeds 1.5 poll intervals.
_MIN_GAP_MS = _POLL_INTERVAL_MS * 3 // 2


def audit_clusters(parsed_feed: DataFrame) -> DataFrame:
    """Return each top-level cluster's declared and actual size, emitted row count and bounding box."""
    bounds = {}
    for corner, names in (
        ("item.cbl", ("min_lon", "min_lat")),
        ("item.ctr", ("max_lon", "max_lat")),
    ):
        for name, degrees in zip(names, mercator_to_lon_lat(corner), strict=True):
            bounds[name] = f"IF({corner} IS NULL, NULL, {degrees})"
    audit_columns = aliased_columns(
        cluster_id="item.id",
        declared="coalesce(item.cs, 0)",
        children="coalesce(array_size(item.cpoi), 0)",
        nested="coalesce(array_size(filter(item.cpoi, child -> size(child.cpoi) > 0)), 0)",
        emitted="IF(declared = 0, 1, children)",
        **bounds,
    )
    return (
        parsed_feed.filter("status = 'ok'")
        .selectExpr("file_id", "posexplode(poi) AS (item_no, item)")
        .select("file_id", "item_no", *audit_columns)
        .filter("declared <> 0 OR children > 0")
    )


def find_poll_gaps(parsed_feed: DataFrame, regions: OrderedGroups) -> DataFrame:
    """Find gaps between each region's successful polls and count the rejected files that landed in each gap.

    Polls and rejections are combined into one timeline, and each event is grouped by the preceding successful poll.
    """
    timeline = parsed_feed.filter(
        "status = 'rejected' OR request_time IS NOT NULL"
    ).groupBy(
        "region_id", *aliased_columns(instant="coalesce(request_time, landed_at)")
    )
    events = timeline.agg(
        *aliased_columns(
            polled_at="max(request_time)", rejections="count_if(status = 'rejected')"
        )
    )
    return (
        regions.with_preceding(events, ["instant"], gap_start=("max", "polled_at"))
        .groupBy("region_id", "gap_start")
        .agg(
            *aliased_columns(
                gap_end="max(polled_at)",
                rejected_files="sum(IF(polled_at IS NULL, rejections, 0))",
            )
        )
        .selectExpr(
            "region_id",
            "gap_start",
            "gap_end",
            f"{clock.millis_between('gap_start', 'gap_end')} AS gap_ms",
            f"(gap_ms + {_POLL_INTERVAL_MS // 2}) DIV {_POLL_INTERVAL_MS} - 1 AS missed_polls",
            "rejected_files",
        )
        .filter(f"gap_ms > {_MIN_GAP_MS}")
    )


def build_change_log(parsed_feed: DataFrame, regions: OrderedGroups) -> DataFrame:
    """Return the incidents added, changed or removed between consecutive snapshots of each region.

    Each incident is emitted as the new state for its own snapshot and as the old state for the next one, so
    a single aggregation computes the diff.
    """
    state = named_struct(
        **{
            name: f"item.{name}"
            for name in ("jam_type", "severity", "delay_length_m", "delay_time_s")
        }
    )
    states = (
        f"transform(items, item -> {named_struct(jam_id='item.jam_id', state=state)})"
    )
    snapshots = (
        parsed_feed.filter("request_time IS NOT NULL")
        .selectExpr("region_id", "request_time", "file_id", f"{states} AS states")
        .groupBy("region_id", "request_time")
        .agg(*aliased_columns(states="min_by(states, file_id)"))
    )
    diff_sides = f"array({named_struct(instant='request_time', is_new='true')}, {named_struct(instant='next_time', is_new='false')})"
    return (
        regions.with_preceding(
            snapshots, ["-unix_micros(request_time)"], next_time=("min", "request_time")
        )
        .selectExpr(
            "region_id",
            "request_time",
            "next_time",
            "posexplode(states) AS (item_no, item)",
        )
        .selectExpr(
            "region_id", "item.jam_id", "item_no", "item.state", f"inline({diff_sides})"
        )
        .filter("jam_id IS NOT NULL AND instant IS NOT NULL")
        .groupBy("region_id", "instant", "jam_id")
        .agg(
            *aliased_columns(
                before="min_by(state, item_no) FILTER (WHERE NOT is_new)",
                after="min_by(state, item_no) FILTER (WHERE is_new)",
            )
        )
        .filter("before IS DISTINCT FROM after")
        .selectExpr(
            "region_id",
            "instant AS request_time",
            "jam_id",
            "CASE WHEN before IS NULL THEN 'appeared' WHEN after IS NULL THEN 'gone' ELSE 'changed' END AS change",
            "before.severity AS old_severity",
            "after.severity AS new_severity",
            "before.delay_time_s AS old_delay_s",
            "after.delay_time_s AS new_delay_s",
        )
    )


def hourly_health(parsed_feed: DataFrame) -> DataFrame:
    """Count valid, empty, rejected and late files per region and landing hour. Supports streaming DataFrames."""
    lag_ms = clock.millis_between("request_time", "landed_at")
    aggregates = aliased_columns(
        **{
            f"{status}_files": f"count_if(status = '{status}')"
            for status in ("ok", "empty", "rejected")
        },
        items="sum(items)",
        late_files=f"count_if({lag_ms} > {_POLL_INTERVAL_MS})",
        max_lag_ms=f"max({lag_ms})",
    )
    file_statuses = get_file_statuses(parsed_feed, ["region_id", "landed_at"])
    return file_statuses.groupBy(
        "region_id",
        *aliased_columns(landed_hour=clock.truncate_to_period("landed_at", 3600)),
    ).agg(*aggregates)
