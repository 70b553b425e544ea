"""Exact shortest paths for batches of searches on a road network of any size.

The network is partitioned into overlapping map tiles, with smaller tiles where roads are dense. In each pass, a task
expands searches across one tile. Paths that leave the tile continue in the next pass if they can still improve a
result, so the number of passes depends on how many tiles a path crosses rather than how many links. Goals with the
same start node share a search.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tailback.functions.sql import literal, aliased_columns, is_in, named_struct
from tailback.operators.kernels import cross_tile
from tailback.workspace import checkpoint_dataframe

MAX_LINKS_PER_TILE = 100_000
SEARCHES_PER_TASK = 1_000
GOALS_PER_SEARCH = 1_000

# Level 0 tile width in degrees, subdivisions per axis when an oversized tile is split, and number of levels.
_WIDEST_DEGREES, _CUTS, _LEVELS = 4, 4, 7
_OVERLAP = 0.125
_UNREACHED = 2**62
_SEARCH = ["start", "period", "party"]
_LABELS = "start string, period int, party bigint, node string, cost bigint, via array<bigint>"


def node_id(vertex: str) -> str:
    """Build a SQL expression for a vertex's node ID. Adding 0 normalizes -0.0 to 0.0 so both get the same ID."""
    return f"concat({vertex}.lon + 0D, ' ', {vertex}.lat + 0D)"


def find_shortest_paths(
    links: DataFrame, searches: DataFrame, max_links_per_tile: int = MAX_LINKS_PER_TILE
) -> DataFrame:
    """Return the minimum ``cost`` for each distinct search whose goal is reachable.

    A search has a ``start`` node, a ``goal`` node and a ``period``. A link is a directed edge from ``head`` to
    ``tail``, and ``costs`` holds its non-negative cost for each period. Node IDs come from ``node_id``, and
    parallel links are allowed. If links have a numeric ``link_id``, ``via`` lists the IDs along the path;
    otherwise paths are not tracked and ``via`` is empty.
    """
    links = checkpoint_dataframe(
        links.select("head", "tail", "costs", *{"link_id"}.intersection(links.columns))
    )
    tiles = _Tiles.fitted_to(links, max_links_per_tile)
    tiled_links = tiles.around(links)
    goals = checkpoint_dataframe(_group_goals_by_search(searches))

    # A label is a search's lowest-cost known path to a node. It stays open until it is expanded, provided its cost
    # is below the search's upper bound (``ceiling``), the maximum of the best known costs to its goals.
    labels = goals.selectExpr(
        "*", "explode(array_union(goals, array(start))) AS node"
    ).select(
        *_SEARCH,
        "node",
        *aliased_columns(
            cost=f"IF(node = start, 0, {_UNREACHED}L)",
            via="CAST(array() AS array<bigint>)",
            is_goal="node <> start OR array_contains(goals, start)",
            ceiling=f"{_UNREACHED}L",
            open="node = start",
        ),
    )
    while not labels.filter("open").isEmpty():
        new_labels = _run_tile_pass(labels.filter("open"), goals, tiled_links, tiles)
        best_labels = (
            labels.selectExpr("* EXCEPT (open, ceiling)", "false AS fresh")
            .unionByName(
                new_labels.selectExpr("*", "false AS is_goal", "true AS fresh")
            )
            .groupBy(*_SEARCH, "node")
            .agg(
                *aliased_columns(
                    best="min(struct(cost, fresh, via))", is_goal="any(is_goal)"
                )
            )
        )
        upper_bound = f"max(IF(is_goal, best.cost, 0)) OVER (PARTITION BY {', '.join(_SEARCH)}) AS ceiling"
        labels = best_labels.selectExpr(
            *_SEARCH, "node", "best.*", "is_goal", upper_bound
        )
        labels = checkpoint_dataframe(
            labels.selectExpr("* EXCEPT (fresh)", "fresh AND cost < ceiling AS open")
        )
    reached_goals = labels.filter(f"is_goal AND cost < {_UNREACHED}L")
    return reached_goals.selectExpr("start", "node AS goal", "period", "cost", "via")


@dataclass(frozen=True)
class _Tiles:
    """Adaptive tile grid with IDs that encode level and position. Oversized (``crowded``) tiles are subdivided."""

    crowded: list[int]

    @classmethod
    def fitted_to(cls, links: DataFrame, max_links: int) -> "_Tiles":
        """Build a grid that subdivides tiles with more than ``max_links`` links.

        Each level has at most one oversized tile per ``max_links`` links, so the collected list stays small.
        """
        levels = links.selectExpr(
            "head", f"explode(sequence(0, {_LEVELS - 2})) AS level"
        )
        counts = levels.groupBy(
            *aliased_columns(tile=_tile_id("level", *_node_position("head", "level")))
        ).count()
        return cls(
            [row.tile for row in counts.filter(f"count > {max_links}").collect()]
        )

    def of(self, node: str) -> str:
        """Build a SQL expression for the coarsest tile that contains ``node`` and is not oversized."""
        containing_tiles = f"transform(sequence(0, {_LEVELS - 1}), level -> {_tile_id('level', *_node_position(node, 'level'))})"
        return f"filter({containing_tiles}, tile -> NOT {self._is_crowded('tile')})[0]"

    def around(self, links: DataFrame) -> DataFrame:
        """Replicate each link to the tiles that overlap its head, flagging whether its tail is outside each tile."""

        def overlapping_indices(position: str) -> str:
            return f"sequence(floor({position} - {literal(_OVERLAP)}), floor({position} + {literal(_OVERLAP)}))"

        (head_x, head_y), (tail_x, tail_y) = _node_position(
            "head", "level"
        ), _node_position("tail", "level")
        tail_in_tile = f"array_contains({overlapping_indices(tail_x)}, x) AND array_contains({overlapping_indices(tail_y)}, y)"
        parent_tile = _tile_id("level - 1", f"x / {_CUTS}", f"y / {_CUTS}")
        max_level = max((tile % _LEVELS + 1 for tile in self.crowded), default=0)
        return (
            links.selectExpr("*", f"explode(sequence(0, {max_level})) AS level")
            .selectExpr("*", f"explode({overlapping_indices(head_x)}) AS x")
            .selectExpr("*", f"explode({overlapping_indices(head_y)}) AS y")
            .filter(f"level = 0 OR {self._is_crowded(parent_tile)}")
            .select(
                *links.columns,
                *aliased_columns(
                    tile=_tile_id("level", "x", "y"),
                    leaves_tile=f"NOT ({tail_in_tile})",
                ),
            )
            .filter(f"NOT {self._is_crowded('tile')}")
        )

    def _is_crowded(self, tile: str) -> str:
        return is_in(tile, self.crowded) if self.crowded else "false"


def _node_position(node: str, level: str) -> tuple[str, str]:
    tiles_per_degree = f"pow({_CUTS}, {level}) / {_WIDEST_DEGREES}"
    return tuple(
        f"double(substring_index({node}, ' ', {part})) * {tiles_per_degree}"
        for part in (1, -1)
    )


def _tile_id(level: str, x: str, y: str) -> str:
    return f"((floor({x}) * {2**24}L + floor({y})) * {_LEVELS} + {level})"


def _group_goals_by_search(searches: DataFrame) -> DataFrame:
    """Collect ``goals`` per start and period, hashing large goal sets into separate searches keyed by ``party``."""
    distinct_searches = searches.select("start", "period", "goal").distinct()
    bucket_counts = distinct_searches.groupBy("start", "period").agg(
        *aliased_columns(parties=f"ceil(count(*) / {GOALS_PER_SEARCH})")
    )
    return (
        distinct_searches.join(
            bucket_counts.filter("parties > 1"), ["start", "period"], "left"
        )
        .groupBy(
            "start",
            "period",
            *aliased_columns(party="pmod(xxhash64(goal), coalesce(parties, 1))"),
        )
        .agg(*aliased_columns(goals="collect_list(goal)"))
    )


def _run_tile_pass(
    frontier: DataFrame, goals: DataFrame, tiled_links: DataFrame, tiles: _Tiles
) -> DataFrame:
    """Expand the frontier by one pass. Tiles with many searches are salted, with links replicated to each bucket."""
    entries = f"collect_list({named_struct(node='node', cost='cost', via='via')})"
    tile_searches = frontier.groupBy(
        *_SEARCH, "ceiling", *aliased_columns(tile=tiles.of("node"))
    ).agg(*aliased_columns(entries=entries))
    bucket_counts = tile_searches.groupBy("tile").agg(
        *aliased_columns(shares=f"ceil(count(*) / {SEARCHES_PER_TASK})")
    )
    salt = f"pmod(xxhash64({', '.join(_SEARCH)}), shares) AS share"
    salted_searches = (
        tile_searches.join(bucket_counts, "tile")
        .join(goals, _SEARCH)
        .selectExpr("* EXCEPT (shares)", salt)
    )
    replicated_links = tiled_links.join(bucket_counts, "tile").selectExpr(
        "* EXCEPT (shares)", "explode(sequence(0L, shares - 1)) AS share"
    )
    return (
        salted_searches.groupBy("tile", "share")
        .cogroup(replicated_links.groupBy("tile", "share"))
        .applyInArrow(cross_tile, _LABELS)
    )
