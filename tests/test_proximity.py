"""Test that the distance join returns exactly the same pairs as a brute-force search."""

import math
import random

import pytest

from tailback.operators import grid_join
from tailback.operators.proximity import (
    prepare_circles,
    prepare_lines,
    join_reaching,
    collect_line_stats,
)
from tailback.sources import schemas
from tests.building import make_df
from tests.comparing import collect_sorted_tuples
from tests.geometry import distance_to_path, utm_zone

STEPS_SCHEMA = f"place int, step_no int, path {schemas.PATH_TYPE}"
OBSERVATIONS_SCHEMA = "place int, observation_no int, longitude double, latitude double, delay_length_m bigint, zone int"
# Centre coordinates and the maximum offset of generated points, in degrees.
LOCATIONS = [
    (lon, lat, spread)
    for lon, lat in ((0, 0), (180, -17), (-78, 45), (12, 70), (33, 83), (-100, -79))
    for spread in (0.01, 0.2, 0.6, 4)
]


@pytest.fixture(scope="module")
def scene():
    """Generate steps, observations and expected pairs. Most delay lengths are within 3% of the distance to a step."""
    rng = random.Random(3)
    steps, observations, expected_pairs = [], [], []
    for location_id, (lon, lat, spread) in enumerate(LOCATIONS):

        def sample_point(lon=lon, lat=lat, spread=spread):
            lon_offset, lat_offset = (rng.uniform(-spread, spread) for _ in range(2))
            return {
                "lon": (lon + lon_offset + 180) % 360 - 180,
                "lat": max(-80, min(84, lat + lat_offset)),
            }

        paths = [[sample_point() for _ in range(rng.randint(1, 4))] for _ in range(6)]
        steps += [
            {"place": location_id, "step_no": index, "path": path}
            for index, path in enumerate(paths)
        ]
        for index in range(60):
            longitude, latitude = sample_point().values()
            zone = utm_zone(longitude) if index % 5 else utm_zone(longitude) % 60 + 1
            distances = [
                distance_to_path(longitude, latitude, path, zone) for path in paths
            ]
            factor = 1 + rng.choice((0, 0, 0.003, 0.012, 0.03, 0.5)) * rng.choice(
                (-1, 1)
            )
            length = max(
                1,
                math.floor(rng.choice(sorted(distances)[:2]) * factor)
                + rng.randint(0, 1),
            )
            position = {"longitude": longitude, "latitude": latitude}
            observations.append(
                {
                    "place": location_id,
                    "observation_no": index,
                    **position,
                    "delay_length_m": length,
                    "zone": zone,
                }
            )
            expected_pairs += [
                (location_id, step_no, index)
                for step_no, distance in enumerate(distances)
                if distance < length
            ]
    return steps, observations, sorted(expected_pairs)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**30], ids=["shuffled", "broadcast"])
def test_distance_join_matches_brute_force(spark, scene, broadcast_bytes, monkeypatch):
    monkeypatch.setattr(grid_join, "MAX_BROADCAST_BYTES", broadcast_bytes)
    steps, observations, expected = scene
    lines_df = prepare_lines(
        make_df(spark, steps, STEPS_SCHEMA).selectExpr("*", "place AS step_place")
    )
    circles_df = prepare_circles(
        make_df(spark, observations, OBSERVATIONS_SCHEMA), "zone"
    )
    pairs_df = join_reaching(collect_line_stats(lines_df), circles_df, "place")
    assert (
        collect_sorted_tuples(pairs_df, "step_place", "step_no", "observation_no")
        == expected
    )


def test_duplicate_rows_match_once_per_pair_regardless_of_shared_cells(spark):
    line = {
        "step_no": 0,
        "path": [{"lon": 9.5, "lat": 49.5}, {"lon": 10.5, "lat": 50.5}],
    }
    circle = {"longitude": 10.0, "latitude": 50.0, "delay_length_m": 40_000}
    oversized_circle = {**circle, "delay_length_m": 2**62}
    lines_df = prepare_lines(make_df(spark, [line, line], STEPS_SCHEMA).drop("place"))
    circles_df = prepare_circles(
        make_df(spark, [circle, circle, oversized_circle], OBSERVATIONS_SCHEMA)
    )
    assert join_reaching(collect_line_stats(lines_df), circles_df).count() == 6


def test_long_diagonal_step_explodes_only_to_cells_along_its_path(spark):
    line = {
        "step_no": 0,
        "path": [{"lon": 9.01, "lat": 49.01}, {"lon": 11.01, "lat": 51.01}],
    }
    steps = collect_line_stats(
        prepare_lines(make_df(spark, [line], STEPS_SCHEMA).drop("place"))
    )
    assert (
        grid_join._explode_to_cells(
            steps, "right", "0", own_layer=2, other_layer=0
        ).count()
        < 17 * 17 / 2
    )

    rng = random.Random(4)
    points = [
        {"longitude": rng.uniform(9, 11), "latitude": rng.uniform(49, 51)}
        for _ in range(400)
    ]
    circles = [
        {**point, "observation_no": n, "delay_length_m": 1 + 150 * n}
        for n, point in enumerate(points)
    ]
    pairs_df = join_reaching(
        steps, prepare_circles(make_df(spark, circles, OBSERVATIONS_SCHEMA))
    )
    assert collect_sorted_tuples(pairs_df, "observation_no") == [
        (circle["observation_no"],)
        for circle in circles
        if distance_to_path(circle["longitude"], circle["latitude"], line["path"], 32)
        < circle["delay_length_m"]
    ]
