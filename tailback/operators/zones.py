"""Assign a projected coordinate system to each point, from a catalog or from a cache keyed by map cell."""

from dataclasses import replace

from pyspark.sql import DataFrame

from tailback.functions.incidents import CAN_DELAY, map_cell
from tailback.functions.numbers import clamp
from tailback.functions.sql import with_pushdown_barrier, aliased_columns
from tailback.operators.atlas import prune_by_location
from tailback.operators.observations import (
    Evidence,
    to_rate_lookup,
    extract_observations,
)
from tailback.operators.salting import join_evenly
from tailback.operators.summary import SHAPE_MERGE_AGGREGATES, SHAPE_AGGREGATES, Shape
from tailback.workspace import checkpoint_dataframe

MAX_BROADCAST_CELLS = 2_000_000

# Coordinate systems suitable for measuring distances: WGS84-based, projected and in metres.
USABLE_SYSTEM = """
    srs_id BETWEEN 32600 AND 32800
    AND srs_type = 'PROJECTED' AND round_earth = 'N' AND startswith(linear_unit, 'met')"""

_CELL = ["cell_x", "cell_y"]
_SHEET = ["sheet_x", "sheet_y"]
_SHEET_DEGREES = 10


def with_catalog_zone(
    points: DataFrame, catalog: DataFrame, only: str = "true"
) -> DataFrame:
    """Add ``srid``, the lowest usable SRID covering each point, and ``candidates``, the number of such SRIDs.

    Coordinate systems are indexed by grid tile (sheet). SRIDs are unique, so the index holds at most 201 in each of
    37 by 37 tiles. It is broadcast to avoid shuffling the points. Points that fail the ``only`` predicate get no SRID.
    """
    spatial_index = (
        catalog.filter(f"{USABLE_SYSTEM} AND min_lon <= max_lon AND min_lat <= max_lat")
        .selectExpr(
            "*",
            f"explode(sequence({_sheet_index('min_lon')}, {_sheet_index('max_lon')})) AS sheet_x",
        )
        .selectExpr(
            "*",
            f"explode(sequence({_sheet_index('min_lat')}, {_sheet_index('max_lat')})) AS sheet_y",
        )
        .groupBy(*_SHEET)
        .agg(
            *aliased_columns(
                systems="collect_list(struct(srs_id, min_lon, min_lat, max_lon, max_lat))"
            )
        )
    )
    in_bounds = "longitude >= s.min_lon AND longitude <= s.max_lon AND latitude >= s.min_lat AND latitude <= s.max_lat"
    return (
        points.select(
            "*",
            *aliased_columns(
                sheet_x=f"IF({only}, {_sheet_index('longitude')}, NULL)",
                sheet_y=_sheet_index("latitude"),
            ),
        )
        .join(spatial_index.hint("broadcast"), _SHEET, "left")
        .select(
            "*",
            with_pushdown_barrier(
                covering=f"filter(coalesce(systems, array()), s -> {in_bounds}).srs_id"
            ),
        )
        .selectExpr(
            *points.columns,
            "array_min(covering) AS srid",
            "size(covering) AS candidates",
        )
    )


def with_cached_zone(
    points: DataFrame,
    lookup: DataFrame,
    catalog: DataFrame,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Add each point's cell and ``srid``, using the cell's cached SRID (even if stale) and falling back to the catalog.

    A small lookup is broadcast. Otherwise the points are shuffled, with skewed cells salted. If ``lines`` (the prepared
    steps that the points will be matched to) is given, points far from every line are pruned before that shuffle.
    """
    cell_points = points.select("*", *aliased_columns(**map_cell()))
    cached_zones = lookup.selectExpr(*_CELL, "srid AS cached")
    if lookup.count() <= MAX_BROADCAST_CELLS:
        cell_points = cell_points.join(cached_zones.hint("broadcast"), _CELL, "left")
    else:
        cell_points = join_evenly(
            cell_points if lines is None else prune_by_location(cell_points, lines),
            cached_zones,
            _CELL,
            "left",
        )
    srid_source = "CASE WHEN cached IS NOT NULL THEN 'lookup' WHEN srid IS NOT NULL THEN 'catalog' ELSE 'none' END"
    return with_catalog_zone(cell_points, catalog, only="cached IS NULL").selectExpr(
        *points.columns,
        *_CELL,
        "coalesce(cached, srid) AS srid",
        f"{srid_source} AS found_in",
    )


def extend_lookup(
    lookup: DataFrame, history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Append a lookup row, flagged ``added``, for each new cell with observations. Existing cells are never updated."""
    return _append_new_cells(lookup, _cells_of(extract_observations(history), catalog))


def apply_cached_zones(
    evidence: Evidence, lookup: DataFrame, catalog: DataFrame
) -> Evidence:
    """Return a copy of ``evidence`` that measures distances in the zones assigned by ``with_cached_zone``."""

    def with_srid(observations: DataFrame, lines: DataFrame) -> DataFrame:
        return with_cached_zone(observations, lookup, catalog, lines).drop(
            *_CELL, "found_in"
        )

    return replace(evidence, with_srid=with_srid)


def compute_cell_stats(
    history: DataFrame, catalog: DataFrame, earlier: DataFrame | None = None
) -> DataFrame:
    """Compute the per-cell statistics for ``build_cached_evidence``, merged with any ``earlier`` statistics."""
    cell_stats = _cells_of(history, catalog)
    if earlier is not None:
        cell_stats = (
            cell_stats.unionByName(earlier)
            .groupBy(*_CELL)
            .agg(*aliased_columns(srid="min(srid)", **SHAPE_MERGE_AGGREGATES))
        )
    return checkpoint_dataframe(cell_stats)


def build_cached_evidence(
    history: DataFrame,
    rates: DataFrame,
    lookup: DataFrame,
    catalog: DataFrame,
    cell_stats: DataFrame | None = None,
) -> tuple[Evidence, DataFrame]:
    """Return evidence that uses the cached rates and zones, along with the extended lookup (see ``extend_lookup``).

    Scans ``history`` once, or not at all if ``cell_stats`` holds the ``compute_cell_stats`` result for all of it.
    """
    cell_stats = (
        compute_cell_stats(history, catalog) if cell_stats is None else cell_stats
    )
    evidence = Evidence.of(history, to_rate_lookup(rates), Shape.of(cell_stats))
    return apply_cached_zones(evidence, lookup, catalog), _append_new_cells(
        lookup, cell_stats
    )


def _cells_of(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each map cell's ``SHAPE_AGGREGATES`` and the lowest catalog ``srid`` among its observations."""
    zoned = with_catalog_zone(history, catalog, only=CAN_DELAY)
    return zoned.groupBy(*aliased_columns(**map_cell())).agg(
        *aliased_columns(srid="min(srid)", **SHAPE_AGGREGATES)
    )


def _append_new_cells(lookup: DataFrame, cell_stats: DataFrame) -> DataFrame:
    new_cells = (
        cell_stats.filter("rows > 0")
        .join(lookup, _CELL, "left_anti")
        .selectExpr(*_CELL, "srid", "true AS added")
    )
    return lookup.selectExpr(*_CELL, "srid", "false AS added").unionByName(new_cells)


def _sheet_index(degrees: str) -> str:
    return f"int(floor({clamp(degrees, -180, 180)} / {_SHEET_DEGREES}))"
