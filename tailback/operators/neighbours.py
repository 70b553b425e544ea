"""Find neighbours within a great-circle distance using a 3D grid over a spherical Earth model."""

import math
from functools import reduce

from pyspark.sql import DataFrame

from tailback.functions.sql import literal, aliased_columns

AXES = ("x", "y", "z")
BLOCK = [f"block_{axis}" for axis in AXES]
MAX_SITES_PER_PART = 256

# Subdivisions per cube side at each level. The sphere's surface intersects about _SPLIT**2 of the sub-cubes.
_SPLIT = 8


def assign_block(points: DataFrame, chord_m: float, prefix: str = "") -> DataFrame:
    """Add the coordinates of the grid block containing each point."""
    block_size = literal(4 * chord_m)
    return points.select(
        "*",
        *aliased_columns(
            **{
                f"block_{axis}": f"floor({prefix}{axis} / {block_size})"
                for axis in AXES
            }
        ),
    )


def explode_to_neighbour_blocks(
    rows: DataFrame, chord_m: float, low: str = "", high: str = ""
) -> DataFrame:
    """Explode each row to all blocks within ``chord_m`` of its point, or of its box (prefixes ``low`` and ``high``)."""
    block_size = literal(4 * chord_m)
    radius = literal(chord_m)
    for axis in AXES:
        blocks = f"sequence(floor(({low}{axis} - {radius}) / {block_size}), floor(({high}{axis} + {radius}) / {block_size}))"
        rows = rows.selectExpr("*", f"explode({blocks}) AS block_{axis}")
    return rows


def cube_key(chord_m: float, level: int = 0) -> str:
    """Return SQL for a point's cube key. Even at level 0, all points in a cube are within ``chord_m`` of each other."""
    cube_size = literal(chord_m / 1.75 / _SPLIT**level)
    return (
        f"concat_ws(' ', {', '.join(f'floor({axis} / {cube_size})' for axis in AXES)})"
    )


def sum_neighbour_weights(sites: DataFrame, chord_m: float) -> DataFrame:
    """Sum the ``weight`` of the sites within ``chord_m`` of each ``site_id``, grouped by ``reached_bunch``.

    A site's group (``bunch``) is either its entire ``cube`` or just the site. Parts of a group that are fully inside
    or outside the search radius are included or pruned as a whole. Only parts crossing the boundary are subdivided,
    which avoids pairwise comparisons in dense areas.
    """
    min_distance_sq = " + ".join(
        f"pow(greatest(low_{axis} - {axis}, {axis} - high_{axis}, 0), 2)"
        for axis in AXES
    )
    max_distance_sq = " + ".join(
        f"pow(greatest({axis} - low_{axis}, high_{axis} - {axis}), 2)" for axis in AXES
    )
    intersects, is_contained = (
        f"{distance_sq} <= {literal(chord_m**2)}"
        for distance_sq in (min_distance_sq, max_distance_sq)
    )
    bounds_aggs = {
        f"{bound}_{axis}": f"{agg_fn}({axis})"
        for bound, agg_fn in (("low", "min"), ("high", "max"))
        for axis in AXES
    }
    level_keys = [
        *(
            cube_key(chord_m, level)
            for level in range(_choose_subdivision_level(sites) + 1)
        ),
        "site_id",
    ]

    def aggregate_level(level: int) -> DataFrame:
        group_keys = aliased_columns(
            reached_bunch="bunch",
            parent=level_keys[max(level - 1, 0)],
            part=level_keys[level],
        )
        return sites.groupBy(*group_keys).agg(
            *aliased_columns(weight="sum(weight)", **bounds_aggs)
        )

    # This join is CPU-intensive even on small inputs, so repartition across all cores regardless of data size.
    centres = sites.select("site_id", *AXES).repartition(
        sites.sparkSession.sparkContext.defaultParallelism, "site_id"
    )
    candidates_by_level = [
        assign_block(centres, chord_m).join(
            explode_to_neighbour_blocks(aggregate_level(0), chord_m, "low_", "high_"),
            BLOCK,
        )
    ]
    for level in range(1, len(level_keys)):
        boundary_pairs = (
            candidates_by_level[-1]
            .filter(f"{intersects} AND NOT {is_contained}")
            .selectExpr(*centres.columns, "part AS parent")
        )
        candidates_by_level.append(
            boundary_pairs.join(aggregate_level(level), "parent")
        )
    contained_pairs = (
        pairs.filter(is_contained).select("site_id", "reached_bunch", "weight")
        for pairs in candidates_by_level
    )
    return (
        reduce(DataFrame.unionByName, contained_pairs)
        .groupBy("site_id", "reached_bunch")
        .agg(*aliased_columns(weight="sum(weight)"))
    )


def _choose_subdivision_level(sites: DataFrame) -> int:
    """Estimate the depth needed to split the densest cube into parts of at most ``MAX_SITES_PER_PART`` sites."""
    max_cube_sites = (
        sites.groupBy("cube").count().selectExpr("max(count)").first()[0] or 1
    )
    return max(0, math.ceil(math.log(max_cube_sites / MAX_SITES_PER_PART, _SPLIT**2)))
