"""Tests for connected components, shortest paths and route suggestions against single-machine references."""

import itertools
import math
import random

import pytest

from tailback.operators import shortest_paths as paths
from tailback.operators.components import connected_components
from tailback.operators.suggestions import suggest_routes
from tailback.sources import schemas
from tests.building import at, make_df, observation, route, step
from tests.comparing import collect_sorted_tuples

LINKS_SCHEMA = "head string, tail string, costs array<bigint>"


def bellman_ford(links: list[tuple], start) -> dict:
    """Return the minimum cost from ``start`` to each reachable node over (head, tail, cost) links."""
    costs, improved = {start: 0}, True
    while improved:
        improved = False
        for head, tail, cost in links:
            if head in costs and costs[head] + cost < costs.get(tail, math.inf):
                costs[tail], improved = costs[head] + cost, True
    return costs


def test_connected_components_merges_chain_and_star_graphs_across_tasks(spark):
    groups = [range(3000), range(3000, 3002), range(4000, 5500), range(6000, 6001)]
    links = [
        *itertools.pairwise(groups[0]),
        (3000, 3001),
        *((4000, leaf) for leaf in groups[2]),
        (6000, 6000),
    ]
    random.Random(1).shuffle(links)
    edges = make_df(
        spark,
        [{"a": a, "b": b, "near": 0} for a, b in links],
        "a bigint, b bigint, near int",
    )
    nodes_by_component = {}
    for node, component in collect_sorted_tuples(
        connected_components(edges, edges_per_task=400), "node", "component"
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [list(group) for group in groups]


def test_shortest_paths_across_tiles_match_bellman_ford(spark, monkeypatch):
    monkeypatch.setattr(paths, "SEARCHES_PER_TASK", 5)
    monkeypatch.setattr(paths, "GOALS_PER_SEARCH", 10)
    rng = random.Random(2)
    node_ids = {
        (x, y): f"{x * 0.25} {y * 0.25}" for x in range(-5, 6) for y in range(-3, 4)
    }
    links = [
        {
            "head": node_ids[x, y],
            "tail": node_ids[x + dx, y + dy],
            "costs": [rng.randint(0, 9), rng.randint(0, 9)],
        }
        for x, y in node_ids
        for dx, dy in ((1, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (0, 0))
        if (x + dx, y + dy) in node_ids and rng.random() < 0.7
    ]
    links = [{**link, "link_id": link_id} for link_id, link in enumerate(links)]
    nodes = [*node_ids.values(), "50.0 50.0"]
    search_keys = {
        (rng.choice(nodes), rng.choice(nodes), rng.randrange(2)) for _ in range(80)
    }
    search_keys |= {
        (nodes[-1], nodes[-1], 0),
        (nodes[0], nodes[-1], 0),
        *((nodes[30], goal, 1) for goal in nodes),
    }
    searches = [
        {"start": start, "goal": goal, "period": period}
        for start, goal, period in search_keys
    ]
    paths_df = paths.find_shortest_paths(
        make_df(spark, links, f"{LINKS_SCHEMA}, link_id bigint"),
        make_df(spark, searches, "start string, goal string, period int"),
        max_links_per_tile=70,
    )

    actual = collect_sorted_tuples(paths_df, "start", "goal", "period", "cost", "via")
    links_by_period = [
        [(link["head"], link["tail"], link["costs"][period]) for link in links]
        for period in (0, 1)
    ]
    expected = [
        (*search, bellman_ford(links_by_period[search[2]], search[0]).get(search[1]))
        for search in sorted(search_keys)
    ]
    assert [row[:4] for row in actual] == [
        row for row in expected if row[3] is not None
    ]
    for start, goal, period, cost, via in actual:
        assert [start, *(links[link_id]["tail"] for link_id in via)] == [
            *(links[link_id]["head"] for link_id in via),
            goal,
        ]
        assert sum(links[link_id]["costs"][period] for link_id in via) == cost


def test_only_dense_tiles_are_subdivided_and_link_ids_are_optional(spark):
    dense_links = [
        {"head": f"10.{n:03d} 50.5", "tail": f"10.{n + 1:03d} 50.5", "costs": [1]}
        for n in range(100, 300)
    ]
    links = make_df(
        spark,
        [*dense_links, {"head": "21.0 1.0", "tail": "23.0 3.0", "costs": [0]}],
        LINKS_SCHEMA,
    )
    tiles = paths._Tiles.fitted_to(links, max_links=100)
    assert len(set(collect_sorted_tuples(links, tiles.of("head")))) == 5
    assert collect_sorted_tuples(
        links.filter("costs[0] = 0"), f"{tiles.of('head')} = {tiles.of('tail')}"
    ) == [(True,)]
    searches = links.limit(1).selectExpr(
        "'10.100 50.5' AS start", "'10.300 50.5' AS goal", "0 AS period"
    )
    assert collect_sorted_tuples(
        paths.find_shortest_paths(links, searches, 100), "cost", "via"
    ) == [(200, [])]


def test_suggests_detour_only_during_congested_hour(spark):
    home = (10.0, 50.0)
    jam = (10.05, 50.0)
    bypass = (10.05, 50.05)
    work = (10.1, 50.0)
    rush_hour = at("2025-04-07 08:00")
    night = at("2025-04-07 02:00")
    routes = [
        route(1, rush_hour, step(300, home, jam, work)),
        route(2, night, step(300, home, jam, work)),
        route(3, night, step(200, home, bypass)),
        route(4, night, step(200, bypass, work)),
    ]
    history = [
        observation(at("2025-03-31 08:00", 120 * n), longitude=jam[0], delay_time_s=900)
        for n in range(30)
    ]
    suggestions = suggest_routes(
        make_df(spark, routes, schemas.PLANNED_ROUTES),
        make_df(spark, history, schemas.HISTORY),
    )
    detour_legs = [{"steps": [step(200, home, bypass), step(200, bypass, work)]}]
    assert collect_sorted_tuples(
        suggestions, "trip_id", "route_id", "total_duration_s", "saved_s", "legs"
    ) == [
        (1, None, 400, 800, detour_legs),
        *(
            (trip_id, trip_id, seconds, 0, routes[trip_id - 1]["legs"])
            for trip_id, seconds in ((2, 300), (3, 200), (4, 200))
        ),
    ]


def test_suggestions_preserve_parallel_road_durations_and_zero_duration_steps(spark):
    home = (10.0, 50.0)
    bypass = (10.05, 50.05)
    gate = (10.1, 50.0)
    work = (10.1001, 50.0)
    night = at("2025-04-07 02:00")
    routes = [
        route(1, night, step(900, home, gate), step(0, gate, work)),
        *(route(route_id, night, step(300, home, bypass, gate)) for route_id in (2, 3)),
    ]
    suggestions = suggest_routes(
        make_df(spark, routes, schemas.PLANNED_ROUTES),
        make_df(spark, [], schemas.HISTORY),
    )
    assert collect_sorted_tuples(
        suggestions.filter("trip_id = 1"), "saved_s", "legs"
    ) == [(600, [{"steps": [step(300, home, bypass, gate), step(0, gate, work)]}])]
