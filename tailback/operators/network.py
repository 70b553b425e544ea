"""Network-wide aggregates for maps and dashboards."""

import itertools

from pyspark.sql import DataFrame

from tailback.functions import clock
from tailback.functions.incidents import (
    INCIDENT_ID,
    OBSERVED_DATE,
    IN_UTM_RANGE,
    map_cell,
)
from tailback.functions.sql import aliased_columns
from tailback.operators.observations import count_days_by_day_type, prepare_observations
from tailback.workspace import checkpoint_dataframe

MIN_ZOOM = 7
MAX_ZOOM = 14
DIMENSIONS = ("jam_type", "severity", "is_weekday", "hour_of_day")


def compute_delay_hotspots(history: DataFrame) -> DataFrame:
    """Compute delay frequency and mean delay by map cell, incident type, day type and hour."""
    time_cols = aliased_columns(
        day=OBSERVED_DATE, hour_of_day=clock.hour_of_day("request_time")
    )
    hotspot_keys = ["cell_x", "cell_y", "jam_type", "is_weekday", "hour_of_day"]
    return (
        prepare_observations(history)
        .filter(IN_UTM_RANGE)
        .groupBy(*time_cols, "jam_type", "incident_id")
        .agg(
            *aliased_columns(
                longitude="avg(longitude)",
                latitude="avg(latitude)",
                delay_s="avg(delay_s)",
            )
        )
        .select("*", *aliased_columns(**map_cell(), is_weekday=clock.is_weekday("day")))
        .groupBy(*hotspot_keys, "day")
        .agg(*aliased_columns(delay_s="sum(delay_s)"))
        .groupBy(*hotspot_keys)
        .agg(*aliased_columns(n_days="count(*)", mean_delay_s="avg(delay_s)"))
        .join(count_days_by_day_type(history), "is_weekday")
        .selectExpr(
            *hotspot_keys,
            "n_days",
            "n_days / days_of_kind AS frequency",
            "mean_delay_s",
        )
    )


def map_tiles(
    history: DataFrame, min_zoom: int = MIN_ZOOM, max_zoom: int = MAX_ZOOM
) -> DataFrame:
    """Aggregate incident counts and delays per web map tile at each zoom level.

    Rows are pre-aggregated by incident and tile at ``max_zoom``. Tile indices at lower zooms are derived by right shift.
    """
    tiles_per_axis = 2**max_zoom
    max_zoom_keys = aliased_columns(
        x=f"int(least(floor({tiles_per_axis} * (longitude + 180) / 360), {tiles_per_axis - 1}))",
        y=f"int(floor({tiles_per_axis} * (1 - asinh(tan(radians(latitude))) / pi()) / 2))",
        incident_id=INCIDENT_ID,
    )
    tile_aggs = aliased_columns(
        observations="sum(rows)",
        incidents="count(DISTINCT incident_id)",
        max_severity="max(severity)",
        total_delay_s="sum(delay_s)",
    )
    return (
        history.filter(
            "longitude >= -180 AND longitude <= 180 AND latitude >= -85 AND latitude <= 85"
        )
        .groupBy(*max_zoom_keys)
        .agg(
            *aliased_columns(
                rows="count(*)",
                severity="max(severity)",
                delay_s="sum(greatest(delay_time_s, 0))",
            )
        )
        .selectExpr("*", f"explode(sequence({min_zoom}, {max_zoom})) AS zoom")
        .groupBy(
            "zoom",
            *aliased_columns(
                tile_x=f"shiftright(x, {max_zoom} - zoom)",
                tile_y=f"shiftright(y, {max_zoom} - zoom)",
            ),
        )
        .agg(*tile_aggs)
    )


def build_summary_cube(history: DataFrame) -> DataFrame:
    """Build a cube of history over incident type, severity, day type and hour. Null marks a rolled-up dimension.

    The cube expands each input row into sixteen, so its input is pre-aggregated to keep it small.
    """
    is_reported = "delay_time_s > 0 AND delay_length_m > 0"
    time_cols = aliased_columns(
        is_weekday=clock.is_weekday(OBSERVED_DATE),
        hour_of_day=clock.hour_of_day("request_time"),
    )
    additive_aggs = {
        "observations": "count(*)",
        "reported": f"count_if({is_reported})",
        "delay_s": f"sum(delay_time_s) FILTER (WHERE {is_reported})",
        "length_m": f"sum(delay_length_m) FILTER (WHERE {is_reported})",
    }
    per_incident = checkpoint_dataframe(
        history.groupBy(
            "jam_type",
            "severity",
            *time_cols,
            *aliased_columns(incident_id=INCIDENT_ID),
        ).agg(*aliased_columns(**additive_aggs))
    )
    merge_aggs = aliased_columns(**{name: f"sum({name})" for name in additive_aggs})
    totals = (
        per_incident.groupBy(*DIMENSIONS)
        .agg(*merge_aggs)
        .cube(*DIMENSIONS)
        .agg(*merge_aggs)
    )
    return (
        totals.unionByName(
            _build_distinct_incidents_cube(per_incident), allowMissingColumns=True
        )
        .groupBy(*DIMENSIONS)
        .agg(*merge_aggs, *aliased_columns(incidents="coalesce(sum(incidents), 0)"))
        .selectExpr(
            *DIMENSIONS,
            "observations",
            "incidents",
            "reported",
            "try_divide(delay_s, reported) AS mean_delay_s",
            "try_divide(delay_s, length_m) AS delay_per_meter",
        )
    )


def _build_distinct_incidents_cube(per_incident: DataFrame) -> DataFrame:
    """Return partial ``incidents`` counts that sum to the distinct incident count of each cube cell.

    Incidents with identical dimension combinations fall in the same cells, so one weighted representative replaces them.
    """
    incident_groups = (
        per_incident.filter("incident_id IS NOT NULL")
        .groupBy("incident_id")
        .agg(
            *aliased_columns(
                seen_in=f"sort_array(collect_list(struct({', '.join(DIMENSIONS)})))"
            )
        )
        .groupBy("seen_in")
        .agg(*aliased_columns(example="min(incident_id)", incidents="count(*)"))
        .selectExpr("example", "incidents", "inline(seen_in)")
    )
    subsets = (
        subset
        for size in range(len(DIMENSIONS) + 1)
        for subset in itertools.combinations(DIMENSIONS, size)
    )
    cells = incident_groups.groupingSets(
        [["example", *subset] for subset in subsets], "example", *DIMENSIONS
    )
    return cells.agg(*aliased_columns(incidents="max(incidents)")).drop("example")
