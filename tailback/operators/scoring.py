"""Aggregate matched pairs into scored delay clusters.

Aggregation has three levels: per incident and day, per map cell and day, and per map cell across all days.
Each takes an unweighted mean of the previous level, so they can't be combined. ``keys`` are the columns that
identify what is being scored: a route, a request, or a route at one of several departure times.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tailback import codes
from tailback.functions.clock import is_weekday, utc_date
from tailback.functions.incidents import IS_ROADWORK, map_cell
from tailback.functions.numbers import nearest_integer, round_float_noise, weighted_mean
from tailback.functions.sql import decode, literal, aliased_columns
from tailback.operators.matching import match_steps
from tailback.operators.observations import Evidence
from tailback.operators.steps import explode_route_steps
from tailback.settings import DEFAULT_SETTINGS, EstimateSettings, WeekdayFactors

ROUTE_KEY = ("route_id",)

_MEAN_AGGREGATES = {
    name: f"avg({name})"
    for name in ("weekday_factor", "severity", "longitude", "latitude", "length_m")
}


def weekday_factor(factors: WeekdayFactors, arrival_time: str = "met_at") -> str:
    """Build a SQL expression that weights ``observed_date`` by how well it represents the day of ``arrival_time``."""
    on_weekday = is_weekday("observed_date")
    return f"""CASE
        WHEN weekday(observed_date) = weekday({utc_date(arrival_time)}) THEN 1D
        WHEN {IS_ROADWORK}
            THEN IF({on_weekday}, {literal(factors.roadwork_weekday)}, {literal(factors.roadwork_weekend)})
        ELSE IF({on_weekday}, {literal(factors.weekday)}, {literal(factors.weekend)}) END"""


def incident_days(
    pairs: DataFrame,
    keys: Sequence[str] = ROUTE_KEY,
    factors: WeekdayFactors = DEFAULT_SETTINGS.factors,
) -> DataFrame:
    """Average matched pairs per incident and day, across polls, directions and matched steps."""
    aggregates = aliased_columns(
        min_offset_s="min(offset_s)",
        met_at="min(step_time)",
        weekday_factor=weekday_factor(factors, "min(step_time)"),
        severity=weighted_mean("severity"),
        longitude=weighted_mean("longitude"),
        latitude=weighted_mean("latitude"),
        length_m=weighted_mean("delay_length_m"),
        delay_s=weighted_mean("delay_s"),
    )
    return pairs.groupBy(*keys, "observed_date", "jam_type", "incident_id").agg(
        *aggregates
    )


def cell_days(
    incidents: DataFrame,
    keys: Sequence[str] = ROUTE_KEY,
    cells_per_degree: int | str = DEFAULT_SETTINGS.cells_per_degree,
) -> DataFrame:
    """Sum incident delays per map cell and day, assigning each incident to a cell by its mean position."""
    cells = incidents.groupBy(
        *keys,
        "observed_date",
        "jam_type",
        *aliased_columns(**map_cell(cells_per_degree)),
    )
    return cells.agg(
        *aliased_columns(
            incidents="count(*)", **_MEAN_AGGREGATES, delay_s="sum(delay_s)"
        )
    )


def compute_cell_means(
    daily_cells: DataFrame, keys: Sequence[str] = ROUTE_KEY
) -> DataFrame:
    """Average daily metrics per map cell and incident type over the ``n_days`` that had incidents.

    At this stage, a route's row count is bounded by its cells and dates regardless of incident volume. A single
    shuffle by route can therefore be reused for this aggregation, the scoring windows and the route totals.
    """
    cells = daily_cells.repartition(*keys).groupBy(
        *keys, "jam_type", "cell_x", "cell_y"
    )
    return cells.agg(
        *aliased_columns(n_days="count(*)", **_MEAN_AGGREGATES, delay_s="avg(delay_s)")
    )


def score_clusters(cells: DataFrame, keys: Sequence[str] = ROUTE_KEY) -> DataFrame:
    """Compute each cell's chance and expected delay, and number each route's clusters by descending length.

    Chance is a relative score, not a probability. Before the weekday factor is applied, the cell that matched
    a route on the most days scores 100, as does all roadwork.
    """
    partition_keys = ", ".join(keys)
    frequency = f"IF({IS_ROADWORK}, 1, n_days / max(n_days) OVER (PARTITION BY {partition_keys}, jam_type))"
    clusters = cells.selectExpr(
        "*", f"weekday_factor * 100 * {frequency} AS raw_chance"
    ).selectExpr(
        *keys,
        "jam_type",
        "cell_x",
        "cell_y",
        f"{decode('jam_type', codes.TYPE_NAMES)} AS type_name",
        "n_days",
        f"int({nearest_integer('severity')}) AS severity",
        "longitude",
        "latitude",
        f"ceil({round_float_noise('delay_s * raw_chance / 100')}) AS delay_time_s",
        f"ceil({round_float_noise('length_m')}) AS delay_length_m",
        f"int(floor({round_float_noise('raw_chance')})) AS chance",
    )
    rank_window = f"PARTITION BY {partition_keys} ORDER BY delay_length_m DESC, jam_type, cell_x, cell_y"
    return clusters.selectExpr("*", f"row_number() OVER ({rank_window}) AS cluster_no")


def build_clusters(
    incidents: DataFrame,
    keys: Sequence[str] = ROUTE_KEY,
    cells_per_degree: int | str = DEFAULT_SETTINGS.cells_per_degree,
) -> DataFrame:
    """Build scored clusters from the output of ``incident_days``."""
    return score_clusters(
        compute_cell_means(cell_days(incidents, keys, cells_per_degree), keys), keys
    )


def score_pairs(
    pairs: DataFrame,
    keys: Sequence[str] = ROUTE_KEY,
    settings: EstimateSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build scored clusters from matched pairs."""
    return build_clusters(
        incident_days(pairs, keys, settings.factors), keys, settings.cells_per_degree
    )


def estimate_delays(
    routes: DataFrame, evidence: Evidence, settings: EstimateSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the incident clusters that may delay each planned route. Routes are scored independently."""
    return score_pairs(
        match_steps(explode_route_steps(routes), evidence, settings.band),
        ROUTE_KEY,
        settings,
    )
