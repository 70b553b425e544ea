"""Detect incident patterns: accident black spots, congested areas, queue chains and jams that follow accidents."""

from pyspark.sql import DataFrame

from tailback import codes
from tailback.functions import clock
from tailback.functions.geodesy import chord_to_arc, arc_to_chord, to_cartesian
from tailback.functions.incidents import (
    HAS_ROAD,
    IS_JAM,
    OBSERVED_DATE,
    IN_UTM_RANGE,
    map_cell,
)
from tailback.functions.sql import literal, aliased_columns, is_in
from tailback.operators import neighbours
from tailback.operators.components import connected_components
from tailback.operators.lifecycles import identified
from tailback.operators.salting import join_evenly
from tailback.workspace import checkpoint_dataframe

_FIRST_OBSERVATION = "min(struct(request_time, longitude, latitude))"
_POSITION_COLUMNS = ["longitude", "latitude"]


def find_black_spots(
    history: DataFrame, radius_m: float = 200.0, min_neighbours: int = 3
) -> DataFrame:
    """Cluster accidents by their first observed position using DBSCAN (Ester et al., KDD 1996).

    Co-located accidents form one weighted site. All sites in a grid cube are neighbours, so in a cube with enough
    accidents they are all core points and share one graph node (``bunch``). Every other site is its own node.
    """
    chord_m = arc_to_chord(radius_m)
    accidents = checkpoint_dataframe(
        identified(history)
        .filter(f"jam_type = {codes.ACCIDENT} AND {IN_UTM_RANGE}")
        .groupBy("incident_id")
        .agg(*aliased_columns(first=_FIRST_OBSERVATION))
        .selectExpr("incident_id", "first.longitude", "first.latitude")
    )
    sites = (
        accidents.groupBy(*_POSITION_COLUMNS)
        .agg(*aliased_columns(weight="count(*)", site_id="min(incident_id)"))
        .select(
            "*",
            *aliased_columns(
                **to_cartesian(*_POSITION_COLUMNS), cube=neighbours.cube_key(chord_m)
            ),
        )
    )
    cubes = sites.groupBy("cube").agg(
        *aliased_columns(
            if_full=f"IF(sum(weight) >= {min_neighbours}, min(site_id), NULL)"
        )
    )
    sites = checkpoint_dataframe(
        sites.join(cubes, "cube").selectExpr("*", "coalesce(if_full, site_id) AS bunch")
    )

    neighbour_weights = checkpoint_dataframe(
        neighbours.sum_neighbour_weights(sites, chord_m)
    )
    density_aggs = aliased_columns(
        neighbours="sum(weight)", is_core=f"neighbours >= {min_neighbours}"
    )
    sites = checkpoint_dataframe(
        sites.join(neighbour_weights.groupBy("site_id").agg(*density_aggs), "site_id")
    )
    role = "CASE WHEN is_core THEN 'core' WHEN spot_id IS NOT NULL THEN 'border' ELSE 'noise' END"
    labelled = accidents.join(
        sites.join(
            _assign_spot_ids(sites.filter("is_core"), neighbour_weights),
            "site_id",
            "left",
        ),
        _POSITION_COLUMNS,
    )
    return labelled.selectExpr(
        "incident_id", "neighbours", f"{role} AS role", "spot_id"
    )


def _assign_spot_ids(core_sites: DataFrame, neighbour_weights: DataFrame) -> DataFrame:
    """Assign each site its lowest reachable ``spot_id``. Nodes and clusters are identified by their lowest site ID."""
    edges = (
        core_sites.join(neighbour_weights, "site_id")
        .selectExpr(
            "bunch AS a",
            "reached_bunch AS b",
            "hash(floor(longitude), floor(latitude)) AS near",
        )
        .distinct()
        .join(core_sites.selectExpr("bunch AS b").distinct(), "b", "left_semi")
    )
    components = connected_components(edges).withColumnRenamed("node", "reached_bunch")
    spot_ids = components.groupBy("component").agg(
        *aliased_columns(spot_id="min(reached_bunch)")
    )
    candidate_spots = neighbour_weights.join(
        components.join(spot_ids, "component"), "reached_bunch"
    )
    return candidate_spots.groupBy("site_id").agg(
        *aliased_columns(spot_id="min(spot_id)")
    )


def find_congested_areas(history: DataFrame, min_days: int = 3) -> DataFrame:
    """Find map cells with jams on at least ``min_days`` dates and group adjacent cells into areas."""

    def node_id(x: str, y: str) -> str:
        return f"({x}) * 65536 + {y}"

    cells = checkpoint_dataframe(
        history.filter(f"{IS_JAM} AND {IN_UTM_RANGE}")
        .groupBy(*aliased_columns(**map_cell()))
        .agg(*aliased_columns(n_days=f"count(DISTINCT {OBSERVED_DATE})"))
        .filter(f"n_days >= {min_days}")
        .selectExpr("*", f"{node_id('cell_x', 'cell_y')} AS node")
    )
    # Link each cell to itself and half of its neighbours; the other half are covered by symmetry.
    neighbour_ids = ", ".join(
        node_id(f"cell_x + {dx}", f"cell_y + {dy}")
        for dx, dy in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = cells.selectExpr(
        "node AS a",
        f"explode(array({neighbour_ids})) AS b",
        "hash(cell_x DIV 256, cell_y DIV 256) AS near",
    ).join(cells.selectExpr("node AS b"), "b", "left_semi")
    labelled = cells.join(connected_components(edges), "node")
    areas = labelled.groupBy("component").agg(
        *aliased_columns(
            area_x="min_by(cell_x, node)",
            area_y="min_by(cell_y, node)",
            area_cells="count(*)",
        )
    )
    return labelled.join(areas, "component").drop("component", "node")


def find_queue_chains(history: DataFrame) -> DataFrame:
    """Find chains of two or more congested road segments connected at junctions, per snapshot and road."""
    group_keys = ["request_time", "road"]
    segments = checkpoint_dataframe(
        history.filter(
            f"{is_in('jam_type', (codes.JAM, codes.ACCIDENT))} AND {HAS_ROAD}"
        )
        .filter("starting <> '' AND ending <> '' AND starting <> ending")
        .groupBy(
            *group_keys,
            *aliased_columns(
                lower="least(starting, ending)", upper="greatest(starting, ending)"
            ),
        )
        .agg(
            *aliased_columns(
                length_m="max(delay_length_m)", delay_s="max(delay_time_s)"
            )
        )
    )
    # Length-prefix the road name so node IDs cannot collide, whatever characters the names contain.
    node_template = (
        "concat(unix_micros(request_time), ' ', length(road), ' ', road, {})"
    )
    candidate_segments = segments.join(
        segments.groupBy(*group_keys).count().filter("count > 1"),
        group_keys,
        "left_semi",
    )
    edges = candidate_segments.select(
        "*",
        *aliased_columns(
            a=node_template.format("lower"),
            b=node_template.format("upper"),
            near="hash(request_time, road)",
        ),
    )
    return (
        edges.join(
            connected_components(edges.select("a", "b", "near")).withColumnRenamed(
                "node", "a"
            ),
            "a",
        )
        .groupBy(*group_keys, "component")
        .agg(
            *aliased_columns(
                junction="min(lower)",
                stretches="int(count(*))",
                length_m="sum(length_m)",
                delay_s="sum(delay_s)",
            )
        )
        .filter("stretches > 1")
        .drop("component")
    )


def find_jams_after_accidents(
    history: DataFrame, within_s: int = 1800, within_m: float = 2000.0
) -> DataFrame:
    """Join each accident's daily onset to nearby jams that start soon afterwards and have a different incident ID."""
    chord_m = arc_to_chord(within_m)

    def get_daily_onsets(jam_type: int) -> DataFrame:
        return checkpoint_dataframe(
            identified(history)
            .filter(f"jam_type = {jam_type} AND {IN_UTM_RANGE}")
            .groupBy("incident_id", *aliased_columns(day=OBSERVED_DATE))
            .agg(*aliased_columns(first=_FIRST_OBSERVATION))
            .selectExpr("incident_id", "first.*")
            .select(
                "incident_id",
                "request_time",
                *aliased_columns(**to_cartesian(*_POSITION_COLUMNS)),
            )
        )

    period = clock.period_index("request_time", within_s)
    accidents = get_daily_onsets(codes.ACCIDENT).selectExpr(
        "struct(*) AS accident", f"explode(array({period}, {period} + 1)) AS period"
    )
    jams = get_daily_onsets(codes.JAM).selectExpr(
        "struct(*) AS jam", f"{period} AS period"
    )
    chord_distance = f"sqrt({' + '.join(f'pow(jam.{axis} - accident.{axis}, 2)' for axis in neighbours.AXES)})"
    accidents = neighbours.explode_to_neighbour_blocks(
        accidents, chord_m, "accident.", "accident."
    )
    return (
        join_evenly(
            accidents,
            neighbours.assign_block(jams, chord_m, "jam."),
            ["period", *neighbours.BLOCK],
        )
        .filter(
            f"""jam.request_time > accident.request_time AND jam.incident_id <> accident.incident_id
            AND {clock.follows_within('accident.request_time', 'jam.request_time', within_s)}
            AND {chord_distance} <= {literal(chord_m)}"""
        )
        .selectExpr(
            "accident.incident_id AS accident_id",
            "accident.request_time AS accident_time",
            "jam.incident_id AS jam_incident_id",
            "jam.request_time AS jam_time",
            f"floor({chord_to_arc(chord_distance)} + 0.5D) AS distance_m",
        )
    )
