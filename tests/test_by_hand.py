"""Tests against results computed by hand from each job's specification, without a reference implementation."""

import pytest

from tailback.operators import salting, zones
from tailback.plans import estimates, feed, geography
from tests.building import (
    at,
    make_feed_file,
    item,
    observation,
    route,
    make_snapshot,
    step,
    make_coordinate_system,
    write_dataset,
)
from tests.comparing import collect_sorted_tuples

MONDAY = at("2025-04-07 08:00")


def test_map_circles_are_styled_by_cluster_severity_and_chance(spark, tmp_path):
    tuesdays = [at("2025-03-25 08:00"), at("2025-04-01 08:00")]
    history = [
        *(
            observation(day, longitude=10.0, severity=1, delay_length_m=900)
            for day in tuesdays
        ),
        observation(
            tuesdays[0], "half as often", longitude=11.0, severity=3, delay_length_m=800
        ),
        observation(
            MONDAY,
            "no colour",
            longitude=12.0,
            jam_type=99,
            severity=0,
            delay_length_m=500,
        ),
        *(
            observation(day, "crash", jam_type=8, severity=4, delay_length_m=600)
            for day in (*tuesdays, MONDAY)
        ),
        observation(
            tuesdays[0],
            "unlikely crash",
            longitude=11.0,
            jam_type=8,
            delay_length_m=700,
        ),
    ]
    routes = [
        route(1, MONDAY, *(step(0, (lon, 50.0)) for lon in (10.0, 11.0, 12.0))),
        route(2, MONDAY),
    ]
    dataset_dir = write_dataset(
        tmp_path, incident_history=history, planned_routes=routes
    )
    layer = estimates.route_delay_map_layer(spark, dataset_dir)
    assert collect_sorted_tuples(
        layer, "cluster_no", "type_name", "delay_time_s", "radius_m", "opacity", "color"
    ) == [
        (1, "Traffic Jam", 20, 900, 0.1, "yellow"),
        (2, "Traffic Jam", 10, 800, 0.05, "red"),
        (4, "Accident", 47, 600, 0.23, "white"),
        (5, None, 100, 500, 0.5, None),
    ]


def test_assigns_lowest_usable_srid_covering_position(spark, tmp_path):
    catalog = [
        make_coordinate_system(32632, 6, 12),
        make_coordinate_system(32633, 12, 18, linear_unit="meter"),
        make_coordinate_system(32599, 0, 20),
        make_coordinate_system(32601, 0, 20, srs_type="GEOGRAPHIC"),
        make_coordinate_system(32602, 0, 20, round_earth="Y"),
        make_coordinate_system(32603, 0, 20, linear_unit="Metre"),
        make_coordinate_system(32604, None, 20),
        make_coordinate_system(32605, -180, -174),
    ]
    history = [
        observation(MONDAY, longitude=lon, jam_type=1)
        for lon in (10.0, 10.0, 12.0, 18.0, 19.0, 181.0)
    ]
    dataset_dir = write_dataset(
        tmp_path, incident_history=history, zone_catalog=catalog
    )
    actual = geography.assign_position_zones(spark, dataset_dir)
    assert collect_sorted_tuples(actual, "longitude", "srid", "candidates") == [
        (10, 32632, 1),
        (12, 32632, 2),
        (18, 32633, 1),
        (19, None, 0),
        (181, None, 0),
    ]


@pytest.mark.parametrize("broadcast_cells", [0, 100], ids=["shuffled", "broadcast"])
def test_prefers_zone_lookup_even_if_stale_and_falls_back_to_catalog(
    spark, tmp_path, monkeypatch, broadcast_cells
):
    monkeypatch.setattr(zones, "MAX_BROADCAST_CELLS", broadcast_cells)
    monkeypatch.setattr(salting, "MAX_ROWS_PER_SHARE", 1)
    longitudes = {"cached": 9.995, "null": 11.0, "unrounded": 12.004, "west": -0.005}
    history = [
        observation(MONDAY, jam_id, longitude=lon) for jam_id, lon in longitudes.items()
    ] * 2
    history += [
        observation(MONDAY, "cleared", jam_type=3),
        observation(MONDAY, "no length", delay_length_m=0),
    ]
    lookup = [
        {"cell_x": x, "cell_y": 5000, "srid": srid}
        for x, srid in ((1000, 4326), (1100, None), (-1, 32630))
    ]
    dataset_dir = write_dataset(
        tmp_path,
        incident_history=history,
        zone_lookup=lookup,
        zone_catalog=[make_coordinate_system(32632, 6, 12)],
    )
    assert collect_sorted_tuples(
        geography.lookup_incident_zones(spark, dataset_dir),
        "jam_id",
        "cell_x",
        "srid",
        "found_in",
    ) == [
        *[("cached", 1000, 4326, "lookup")] * 2,
        *[("null", 1100, 32632, "catalog")] * 2,
        *[("unrounded", 1200, None, "none")] * 2,
        *[("west", -1, 32630, "lookup")] * 2,
    ]


@pytest.mark.parametrize("broadcast_cells", [0, 100], ids=["shuffled", "broadcast"])
def test_estimate_uses_stored_rates_and_zones_and_rerun_reads_updated_lookup(
    spark, tmp_path, monkeypatch, broadcast_cells
):
    monkeypatch.setattr(zones, "MAX_BROADCAST_CELLS", broadcast_cells)
    tables = {
        "incident_history": [
            observation(MONDAY, "stored rate", longitude=8.0, delay_time_s=0),
            observation(MONDAY, "no rate", longitude=9.0, delay_time_s=0, severity=3),
            observation(MONDAY, "not a UTM zone", longitude=10.0, severity=3),
            observation(MONDAY, "no zone", longitude=13.0),
        ],
        "planned_routes": [
            route(1, MONDAY, *(step(0, (lon, 50.0)) for lon in (8.0, 9.0, 10.0, 13.0)))
        ],
        "stored_rates": [
            {"severity": 2, "delay_per_meter": 0.5, "last_update": MONDAY}
        ],
        "zone_lookup": [{"cell_x": 1000, "cell_y": 5000, "srid": 4326}],
    }
    for name, catalog in (
        ("first", [make_coordinate_system(32632, 6, 12)]),
        ("second", []),
    ):
        dataset_dir = write_dataset(tmp_path / name, **tables, zone_catalog=catalog)
        clusters = estimates.estimate_with_stored_lookups(
            spark, dataset_dir, tmp_path / "out"
        )
        assert collect_sorted_tuples(clusters, "cell_x", "delay_time_s") == [
            (800, 500),
            (900, None),
        ]


def test_bounding_boxes_are_inclusive_and_do_not_wrap(spark, tmp_path):
    lon_bounds = {1: (10, 11), 2: (11, 12), 3: (12, 10), 4: (-180, -170)}
    boxes = [
        {
            "region_id": region_id,
            "min_lon": west,
            "max_lon": east,
            "min_lat": 49,
            "max_lat": 50,
        }
        for region_id, (west, east) in lon_bounds.items()
    ]
    history = [
        observation(MONDAY, longitude=lon, jam_type=13)
        for lon in (10.0, 11.0, 11.0, 12.000001, 185.0)
    ]
    actual = geography.incidents_in_regions(
        spark, write_dataset(tmp_path, incident_history=history, region_boxes=boxes)
    )
    assert collect_sorted_tuples(actual, "region_id", "longitude") == [
        (1, 10),
        (1, 11),
        (1, 11),
        (2, 11),
        (2, 11),
    ]


def test_detects_gaps_over_three_minutes_between_successful_polls(spark, tmp_path):
    poll_times = [at("2025-04-07 08:00", seconds) for seconds in (0, 180, 480, 480)]
    files = [
        make_feed_file(n, MONDAY, make_snapshot(poll_time, *[item()] * (n % 2)))
        for n, poll_time in enumerate(poll_times)
    ]
    files += [
        make_feed_file(10, poll_times[1], "{}"),
        make_feed_file(11, at("2025-04-07 08:05"), None),
    ]
    files += [make_feed_file(12, at("2025-04-07 08:05"), None, region_id=2)]
    gaps = feed.feed_poll_gaps(spark, write_dataset(tmp_path, feed_files=files))
    assert collect_sorted_tuples(gaps, "*") == [
        (1, poll_times[1], poll_times[2], 300_000, 2, 1)
    ]


def test_steps_without_history_report_reason(spark, tmp_path):
    route_step = step(120, (10.0, 50.0))
    routes = [
        route(1, MONDAY, route_step, route_step, step(0)),
        route(2, None, route_step),
        route(3, at("2025-04-05 08:00"), route_step),
    ]
    dataset_dir = write_dataset(
        tmp_path,
        incident_history=[observation(at("2025-04-01 08:00"))],
        planned_routes=routes,
    )
    assert collect_sorted_tuples(
        estimates.steps_without_history(spark, dataset_dir),
        "route_id",
        "step_no",
        "reason",
    ) == [
        (1, 1, "no observations"),
        (1, 2, "no path"),
        (2, 0, "no time"),
        (3, 0, "no observations"),
    ]
