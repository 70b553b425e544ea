"""Tests for map projections and path geometry."""

import numpy as np
import pytest

from tailback.functions.geodesy import (
    mercator_latitude,
    mercator_longitude,
    mercator_x,
    mercator_y,
)
from tailback.operators.projection import with_lon_lat, with_utm
from tailback.operators.simplify import simplify_paths
from tailback.operators.steps import explode_route_steps
from tailback.plans.geography import utm_positions_to_degrees
from tailback.sources import schemas
from tailback.sources.dataset import Dataset
from tests.building import make_df, read_rows, route, step
from tests.comparing import collect_dicts, collect_sorted_tuples
from tests.geometry import project_to_utm, project_path, segment_distances, utm_zone


def positions(spark, points):
    rows = [{"longitude": float(lon), "latitude": float(lat)} for lon, lat in points]
    return make_df(spark, rows, "longitude double, latitude double")


def test_projects_known_positions_to_utm(spark):
    expected = {
        (-81, 0): (17, False, 500000, 0),
        (-80, 43): (17, False, 581509, 4761300),
        (-79.39, 43.65): (17, False, 629838, 4834260),
        (0, 84.1): (None, None, None, None),
        (151.2, -33.87): (56, True, 333511, 6250800),
        (180, 0): (60, False, 833979, 0),
    }
    converted = collect_sorted_tuples(
        with_utm(positions(spark, expected), whole_metres=True), "*"
    )
    assert {row[:2]: row[2:] for row in converted} == expected


def test_utm_series_is_within_one_millimetre_of_exact_projection(spark):
    grid = [
        (lon, lat)
        for lon in np.linspace(-180, 180, 53)
        for lat in np.linspace(-80, 84, 23)
    ]
    for row in collect_dicts(with_utm(positions(spark, grid))):
        actual = complex(
            row["easting"] - 500_000, row["northing"] - 10_000_000 * row["south"]
        )
        assert (
            abs(
                actual
                - project_to_utm(row["longitude"], row["latitude"], row["utm_zone"])[0]
            )
            < 0.001
        )


def test_utm_positions_round_trip_through_degrees(spark, larger_dir):
    source_by_id = {
        row["position_id"]: row for row in read_rows(larger_dir, "utm_positions")
    }
    converted = collect_dicts(utm_positions_to_degrees(spark, larger_dir))
    assert sorted(row["position_id"] for row in converted) == sorted(source_by_id)
    assert {row["valid"] for row in converted} == {True, False}
    for row in converted:
        source = source_by_id[row["position_id"]]
        if row["valid"]:
            expected = complex(
                source["easting"] - 500_000,
                source["northing"] - 10_000_000 * source["south"],
            )
            assert (
                abs(
                    project_to_utm(
                        row["longitude"], row["latitude"], source["utm_zone"]
                    )[0]
                    - expected
                )
                < 0.001
            )
        else:
            assert row["longitude"] is None and row["latitude"] is None


def test_flags_invalid_utm_coordinates(spark):
    cases = [
        (True, 1, False, 100_000, 0),
        (True, 60, True, 900_000, 10_000_000),
        (False, 0, False, 500_000, 1),
        (False, 61, False, 500_000, 1),
        (False, 1, None, 500_000, 5_000_000),
        (False, 1, False, None, 1),
        (False, 1, False, 900_001, 1),
        (False, 1, False, 500_000, 9_400_001),
        (False, 1, True, 500_000, 999_999),
    ]
    columns = ("position_id", "utm_zone", "south", "easting", "northing")
    rows = [
        dict(zip(columns, (position_id, *case[1:]), strict=True))
        for position_id, case in enumerate(cases)
    ]
    converted = with_lon_lat(make_df(spark, rows, schemas.UTM_POSITIONS))
    assert collect_sorted_tuples(converted, "position_id", "valid") == [
        (position_id, case[0]) for position_id, case in enumerate(cases)
    ]


def test_web_mercator_round_trips_and_clamps_polar_latitude(spark):
    x = mercator_x("longitude")
    y = mercator_y("latitude")
    actual = collect_sorted_tuples(
        positions(spark, [(-80, 43), (0, 0), (180, 90)]),
        x,
        y,
        mercator_longitude(x),
        mercator_latitude(y),
    )
    expected = [
        (-8905559.263, 5311971.847, -80, 43),
        (0, 0, 0, 0),
        (20037508.343, 34662081.071, 180, 89.5),
    ]
    assert np.array(actual) == pytest.approx(np.array(expected), abs=0.001)


def douglas_peucker(points: np.ndarray, first: int, last: int) -> list[int]:
    """Return the indices of the retained vertices after ``first``."""
    if last - first < 2:
        return [last] if last > first else []
    distances = segment_distances(points[first + 1 : last], points[first], points[last])
    if distances.max() <= 25:
        return [last]
    farthest = first + 1 + int(distances.argmax())
    return douglas_peucker(points, first, farthest) + douglas_peucker(
        points, farthest, last
    )


def test_simplify_paths_matches_recursive_douglas_peucker(spark, larger_dir):
    round_trip_step = step(1, (10, 50), (10.01, 50), (10.02, 50), (10.01, 50), (10, 50))
    edge_case_route = route(
        -1,
        None,
        round_trip_step,
        step(1, (10, 50)),
        step(1, *[(10, 50)] * 3),
        step(1),
        step(1, (None, 1)),
    )
    routes = (
        Dataset(spark, larger_dir)
        .routes()
        .unionByName(make_df(spark, [edge_case_route], schemas.PLANNED_ROUTES))
    )
    key_columns = ("route_id", "leg_no", "step_no")
    expected = []
    for *step_key, path in collect_sorted_tuples(
        explode_route_steps(routes).filter("size(path) > 0"), *key_columns, "path"
    ):
        retained_indices = [
            0,
            *douglas_peucker(
                project_path(path, utm_zone(path[0]["lon"])), 0, len(path) - 1
            ),
        ]
        expected.append((*step_key, len(path), [path[i] for i in retained_indices]))
    assert (
        collect_sorted_tuples(simplify_paths(routes), *key_columns, "vertices", "path")
        == expected
    )
