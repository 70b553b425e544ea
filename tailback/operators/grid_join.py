"""Join rows whose bounding boxes overlap, as an equi-join on grid cells.

Each row is replicated to the cells that its box intersects. Two boxes may share several cells, so pairs are
deduplicated by keeping only the cell containing the south-west corner of their intersection (the reference point
method; Dittrich and Seeger, ICDE 2000). This needs neither row ids nor a ``distinct``, and preserves duplicate
input rows. Within a cell, two bitmasks per row filter out most candidates before any other column is read.

A *wide* box, one that would intersect too many cells, is joined on a coarser grid instead. This bounds the
replication of each row, and the other side is replicated to the coarse grid only if wide boxes exist.

A geometry that fills little of its box, such as a long diagonal road, may list smaller covering boxes (``pieces``).
It is then replicated only to their cells (``course``), and a pair is kept in the first of those cells that the
other row's box intersects.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tailback.functions.numbers import bit_range_mask, clamp, masks_overlap
from tailback.functions.sql import (
    Constant,
    with_pushdown_barrier,
    literal,
    aliased_columns,
    where_afterwards,
)
from tailback.operators.salting import fits_without_salting, join_evenly
from tailback.workspace import checkpoint_dataframe

FINE_DEGREES = 0.125
COARSE_DEGREES = 8.0
MAX_FINE_CELLS = 512
MAX_BROADCAST_BYTES = 64 * 2**20
# Each broadcast key carries up to four bitmasks.
MAX_BROADCAST_KEYS = 2_000_000

_AREA_BYTES = 128
# Coordinates beyond this limit are clamped to the outermost cells, so that a cell index fits in 12 bits.
_RIM_DEGREES = 250
_STRIP_BITS = 5
_STRIPS = 2**_STRIP_BITS
_CELLS_PER_AXIS = 4096
_PLACES = 4 * _CELLS_PER_AXIS**2


class BoundingBox(NamedTuple):
    """SQL expressions for a row's bounds in degrees. Must be non-null, with west <= east and south <= north."""

    west: str
    south: str
    east: str
    north: str

    def cells(self, degrees: float) -> str:
        """Return SQL estimating how many cells of size ``degrees`` the box intersects."""
        cell_size = literal(degrees)
        width = f"least(({self.east}) - ({self.west}), 360)"
        height = f"least(({self.north}) - ({self.south}), 360)"
        return f"({width} / {cell_size} + 1) * ({height} / {cell_size} + 1)"

    def is_wide(self) -> str:
        """Return a SQL predicate for whether the box is too large for the fine grid."""
        return f"({self.cells(FINE_DEGREES)} > {MAX_FINE_CELLS})"


@dataclass(frozen=True)
class Side:
    """One side of the join: its rows, bounding box expressions and size statistics.

    ``pieces`` (right side only) is SQL for an array of ``BoundingBox``-shaped structs, or null to use the full box.
    """

    rows: DataFrame
    box: BoundingBox
    any_wide: bool
    copied_bytes: float | None = None
    facts: Mapping[str, Constant] = field(default_factory=dict)
    max_rows: int | None = None
    pieces: str | None = None

    @classmethod
    def measured(
        cls, rows: DataFrame, box: BoundingBox, row_bytes: str | int, **extra_aggs: str
    ) -> "Side":
        """Build a ``Side`` by scanning ``rows`` to detect wide boxes and estimate the size after replication.

        ``extra_aggs`` are computed in the same scan and stored in ``facts``.
        """
        cell_count = f"IF({box.is_wide()}, {box.cells(COARSE_DEGREES)}, {box.cells(FINE_DEGREES)})"
        size_expr = f"sum({cell_count} * ({row_bytes}))"
        any_wide, copied_bytes, *agg_values = rows.selectExpr(
            f"bool_or({box.is_wide()})", size_expr, *extra_aggs.values()
        ).first()
        return cls(
            rows,
            box,
            bool(any_wide),
            copied_bytes or 0,
            dict(zip(extra_aggs, agg_values, strict=True)),
        )


def join_overlapping(
    left: Side,
    right: Side,
    key: str = "0",
    condition: str = "true",
    masks: Mapping[str, str] | None = None,
) -> DataFrame:
    """Join rows with an equal ``key`` and overlapping boxes that satisfy ``condition``, emitting each pair once.

    ``key`` is a 32-bit integer expression valid on both sides, such as a time slot. It is packed into one
    column with the cell so that Spark can use radix sort. ``masks`` maps bitmask columns of ``left`` to those of
    ``right`` (up to 63 bits each) that must share a set bit. They are checked first and dropped from the result.

    ``right`` is broadcast if its measured size is small enough. Otherwise ``left`` is prefiltered to the cells and
    mask bits present in ``right``, and both are shuffled into a sort-merge join with salting for skewed cells.
    """
    left_cells = _explode_to_cells(
        left, "left", key, own_layer=1, other_layer=2 if right.any_wide else 0
    )
    right_cells = _explode_to_cells(
        right, "right", key, own_layer=2, other_layer=1 if left.any_wide else 0
    )
    num_layers = 2 if left.any_wide else 1
    can_broadcast = (
        right.copied_bytes is not None
        and num_layers * right.copied_bytes <= MAX_BROADCAST_BYTES
    )

    masks = {
        **(masks or {}),
        **{f"left_strips_{axis}": f"right_strips_{axis}" for axis in "xy"},
    }
    a, b = left.box, right.box
    overlap = f"{a.west} <= {b.east} AND {b.west} <= {a.east} AND {a.south} <= {b.north} AND {b.south} <= {a.north}"
    if can_broadcast:
        candidates = left_cells.join(right_cells.hint("broadcast"), "grid_cell")
    else:
        candidates = _join_shuffled(left_cells, right_cells, masks, left.max_rows)
    if right.pieces:
        overlap = f"{overlap} AND (course IS NULL OR own_cell = {_first_cell_in_box('course', left.box)})"
    return (
        candidates.filter(masks_overlap(masks))
        .drop("grid_cell", *masks, *masks.values())
        .transform(where_afterwards, f"({condition}) AND {overlap}")
        .drop("course", "own_cell")
    )


def join_containing(
    points: DataFrame, areas: DataFrame, lon: str = "longitude", lat: str = "latitude"
) -> DataFrame:
    """Join each point to every area whose inclusive bounds (``min_lon`` to ``max_lat``) contain it.

    Null or inverted bounds match nothing, and longitudes do not wrap at the antimeridian.
    """
    bounds = BoundingBox("min_lon", "min_lat", "max_lon", "max_lat")
    valid_areas = areas.filter("min_lon <= max_lon AND min_lat <= max_lat")
    pairs = join_overlapping(
        Side(points, BoundingBox(lon, lat, lon, lat), False),
        Side.measured(valid_areas, bounds, _AREA_BYTES),
    )
    return pairs.drop(*bounds)


def _join_shuffled(
    left_cells: DataFrame,
    right_cells: DataFrame,
    masks: Mapping[str, str],
    max_left_rows: int | None,
) -> DataFrame:
    # Clear the sign bit so that one row's continuation flag cannot filter out matches for other rows in the cell.
    mask_aggs = aliased_columns(
        **{mask: f"bit_or({mask}) & {2**63 - 1}" for mask in masks.values()}
    )
    cell_stats = checkpoint_dataframe(
        right_cells.groupBy("grid_cell").agg(
            *aliased_columns(rows="count(*)"), *mask_aggs
        )
    )
    num_keys, max_cell_rows = cell_stats.selectExpr(
        "count(*)", "coalesce(max(rows), 0)"
    ).first()
    # If there are too many keys to broadcast, use only their spatial part, whose cardinality is bounded by the grid.
    filter_key = (
        "grid_cell" if num_keys <= MAX_BROADCAST_KEYS else f"pmod(grid_cell, {_PLACES})"
    )
    right_keys = cell_stats.selectExpr(f"{filter_key} AS wanted", *masks.values())
    right_keys = (
        right_keys
        if filter_key == "grid_cell"
        else right_keys.groupBy("wanted").agg(*mask_aggs)
    )
    semi_join_condition = expr(f"{filter_key} = wanted AND {masks_overlap(masks)}")
    left_cells = left_cells.join(
        right_keys.hint("broadcast"), semi_join_condition, "left_semi"
    )
    if max_left_rows is not None and fits_without_salting(max_left_rows, max_cell_rows):
        return left_cells.join(right_cells.hint("merge"), "grid_cell")
    return join_evenly(
        left_cells,
        right_cells,
        ["grid_cell"],
        right_counts=cell_stats.select("grid_cell", "rows"),
    )


def _explode_to_cells(
    side: Side, name: str, key: str, own_layer: int, other_layer: int
) -> DataFrame:
    """Explode rows to their cells. A pair's layer encodes which boxes are wide; only layer 0 uses the fine grid."""
    layer = f"IF({side.box.is_wide()}, {own_layer}, 0)" if side.any_wide else "0"
    if other_layer:
        layer = f"explode(array({layer}, {layer} + {other_layer}))"
    strips_per_degree = f"IF(layer = 0, {literal(_STRIPS / FINE_DEGREES)}, {literal(_STRIPS / COARSE_DEGREES)})"
    strip_indices = (
        f"floor({clamp(edge, -_RIM_DEGREES, _RIM_DEGREES)} * {strips_per_degree})"
        for edge in side.box
    )
    strip_bounds = dict(
        zip(("first_x", "first_y", "last_x", "last_y"), strip_indices, strict=True)
    )
    rows = side.rows.selectExpr("*", f"{layer} AS layer").select(
        "*", *aliased_columns(**strip_bounds)
    )
    if side.pieces:
        rows = rows.select(
            "*",
            with_pushdown_barrier(
                course=f"IF(layer = 0, {_intersected_cells(side.pieces, side.box)}, NULL)"
            ),
        )
    for axis in "xy":
        cells = f"sequence(shiftright(first_{axis}, {_STRIP_BITS}), shiftright(last_{axis}, {_STRIP_BITS}))"
        rows = rows.selectExpr("*", f"explode({cells}) AS grid_{axis}")
    if side.pieces:
        rows = rows.selectExpr("*", f"{_cell_id('grid_x', 'grid_y')} AS own_cell")
        rows = rows.filter("course IS NULL OR array_contains(course, own_cell)")
    uses_full_box = "course IS NULL" if side.pieces else "true"
    return rows.selectExpr(
        f"* EXCEPT (layer, grid_x, grid_y, {', '.join(strip_bounds)})",
        f"bigint({key}) * {_PLACES} + (layer * {_CELLS_PER_AXIS} + grid_x) * {_CELLS_PER_AXIS} + grid_y AS grid_cell",
        *(
            f"{_strip_bitmask(axis, uses_full_box)} AS {name}_strips_{axis}"
            for axis in "xy"
        ),
    )


def _strip_bitmask(axis: str, uses_full_box: str) -> str:
    """Return SQL for a bitmask of the cell strips a box covers. The sign bit marks continuation from the previous cell.

    The AND of two masks is positive only if the boxes share a strip and at least one may start in this cell.
    """
    cell_start = f"shiftleft(grid_{axis}, {_STRIP_BITS})"
    first = f"int(greatest(first_{axis} - {cell_start}, 0))"
    last = f"int(least(last_{axis} - {cell_start}, {_STRIPS - 1}))"
    continuation_bit = (
        f"IF({uses_full_box} AND first_{axis} < {cell_start}, shiftleft(1L, 63), 0L)"
    )
    return f"{bit_range_mask(first, last)} | {continuation_bit}"


def _fine_cell_bounds(box: BoundingBox) -> BoundingBox:
    return BoundingBox(
        *(
            f"floor({clamp(edge, -_RIM_DEGREES, _RIM_DEGREES)} / {literal(FINE_DEGREES)})"
            for edge in box
        )
    )


def _cell_id(x: str, y: str) -> str:
    return f"int({x} * {_CELLS_PER_AXIS} + {y} + {_CELLS_PER_AXIS // 2})"


def _intersected_cells(pieces: str, box: BoundingBox) -> str:
    """Return SQL for the distinct ids of the fine cells that ``pieces`` intersect, clipped to ``box``."""
    clip_specs = zip(
        ("greatest", "greatest", "least", "least"),
        BoundingBox._fields,
        box,
        strict=True,
    )
    bounds = _fine_cell_bounds(
        BoundingBox(
            *(f"{clip_fn}(piece.{side}, {edge})" for clip_fn, side, edge in clip_specs)
        )
    )
    column_cells = f"transform(sequence({bounds.south}, {bounds.north}), y -> {_cell_id('x', 'y')})"
    piece_cells = f"flatten(transform(sequence({bounds.west}, {bounds.east}), x -> {column_cells}))"
    return f"array_distinct(flatten(transform({pieces}, piece -> {piece_cells})))"


def _first_cell_in_box(course: str, box: BoundingBox) -> str:
    bounds = _fine_cell_bounds(box)
    x = f"floor(cell / {_CELLS_PER_AXIS})"
    y = f"pmod(cell, {_CELLS_PER_AXIS}) - {_CELLS_PER_AXIS // 2}"
    in_bounds = f"{x} >= {bounds.west} AND {x} <= {bounds.east} AND {y} >= {bounds.south} AND {y} <= {bounds.north}"
    return f"get(filter({course}, cell -> {in_bounds}), 0)"
