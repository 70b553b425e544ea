"""Synthetic edge-case rows that are mixed into the smallest sample tables.

Rows are concentrated around a few temporal and spatial boundaries and sample their values from short lists, so
that ties, duplicates and boundary cases are common.
"""

import random
from datetime import datetime

from tests.building import (
    at,
    make_feed_file,
    item,
    observation,
    route,
    make_snapshot,
    step,
)

# A zone boundary on the equator, the antimeridian, the northern UTM limit, and a typical location.
LOCATIONS = ((0.0, 0.0), (180.0, -16.8), (30.0, 83.99), (10.005, 50.005))
# Day and hour boundaries around a week boundary, and the end of the sample history.
TIMESTAMPS = (
    "2025-03-22",
    "2025-04-04 08:00",
    "2025-04-05",
    "2025-04-07",
    "2025-04-08 08:00",
    "2025-04-09 08:00",
)
JAM_IDS = (
    None,
    "",
    "_1",
    "_2",
    "X",
    "X_1",
    "X_2",
    "X_1_2",
    "X_12",
    "x_1",
    "Y_1",
    "Y_2",
    "Z_1\n",
    "é",
    "\U0001f697",
    "～",
)
ROAD_NAMES = (
    None,
    "",
    "  ",
    "Élan Way",
    "Élan Way",
    " ÉLAN WAY",
    "Elan Way",
    "North Road",
    "South Road",
    "a\tb",
)
FIRST_ID = 9_000_000


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = [_random_observation(rng) for _ in range(2500)]
    return {
        "incident_history": history + rng.choices(history, k=150),
        "planned_routes": [_random_route(rng, FIRST_ID + i) for i in range(70)],
        "feed_files": [_random_feed_file(rng, FIRST_ID + i) for i in range(120)],
        "region_boxes": [
            _make_region(FIRST_ID + i, *bounds)
            for i, bounds in enumerate(_REGION_BOXES)
        ],
        "zone_lookup": [
            {"cell_x": 0, "cell_y": 1, "srid": 32729},
            {"cell_x": 1000, "cell_y": 5000, "srid": 32661},
            {"cell_x": 1001, "cell_y": 5001, "srid": 32634},
            {"cell_x": 1001, "cell_y": 5000, "srid": None},
        ],
    }


_REGION_BOXES = (
    (True, -180, -90, 180, 90),
    (False, -400, -20, 400, 60),
    (True, 0, 0, 10.005, 50.005),
    (False, 0, 0, 0, 0),
    (False, 179, -17, -179, -16),
    (False, 179.99, -17, 181, -16),
    (True, 29, 83, 31, 90),
)


def _make_region(region_id: int, polled: bool, *bounds: float) -> dict:
    bbox = dict(zip(("min_lon", "min_lat", "max_lon", "max_lat"), bounds, strict=True))
    return {"region_id": region_id, "polled": polled, **bbox}


def _random_time(rng: random.Random) -> datetime:
    offset_s = rng.choice(
        (
            -1800,
            -601,
            -600,
            -120,
            -60,
            -0.001,
            0,
            0,
            30,
            59.999,
            60,
            119,
            120,
            300,
            1200.001,
        )
    )
    return at(rng.choice(TIMESTAMPS), offset_s)


def _random_point_near(
    rng: random.Random, location: tuple[float, float]
) -> tuple[float, float]:
    lon, lat = (
        round(degrees + rng.choice((0.005, 0.001)) * rng.randint(-4, 4), 6)
        for degrees in location
    )
    return lon - 360 if lon > 180 and rng.random() < 0.9 else lon, lat


def _random_observation(rng: random.Random) -> dict:
    lon, lat = _random_point_near(rng, rng.choice(LOCATIONS))
    return observation(
        _random_time(rng),
        rng.choice(JAM_IDS) if rng.random() < 0.6 else f"N{rng.randrange(600)}",
        jam_type=rng.choice((0, 1, 3, 6, 6, 6, 7, 8, 8, 9, 13)),
        severity=rng.choice((-1, 0, 1, 2, 3, 4, 4, 9)),
        longitude=lon,
        latitude=lat,
        road=rng.choice(ROAD_NAMES),
        starting=rng.choice(ROAD_NAMES),
        ending=rng.choice(ROAD_NAMES),
        cause=rng.choice((None, "", "ice", "Ice")),
        delay_length_m=(
            rng.choice((-1, 0, 1, 90, 400, 1000, 2500))
            if rng.random() < 0.99
            else 450_000
        ),
        delay_time_s=rng.choice((-1, 0, 0, 5, 60, 61, 400)),
    )


def _random_route(rng: random.Random, route_id: int) -> dict:
    location = rng.choice(LOCATIONS)

    def random_step() -> dict | None:
        vertices = [_random_point_near(rng, location) for _ in range(rng.randint(0, 4))]
        if rng.random() < 0.15:
            vertices.insert(
                1,
                rng.choice(
                    ((None, 1.0), (200.0, 1.0), (location[0] - 4, location[1] - 3))
                ),
            )
        return (
            step(rng.choice((None, -30, 0, 0, 45, 60, 7200)), *vertices)
            if rng.random() < 0.95
            else None
        )

    def random_leg() -> dict | None:
        return (
            {"steps": [random_step() for _ in range(rng.randint(0, 4))]}
            if rng.random() < 0.9
            else None
        )

    return route(
        route_id,
        _random_time(rng) if rng.random() < 0.95 else None,
        legs=(
            [random_leg() for _ in range(rng.randint(0, 3))]
            if rng.random() < 0.95
            else None
        ),
        trip_id=FIRST_ID + rng.randrange(15),
        alternative_no=rng.randrange(2),
    )


def _random_feed_file(rng: random.Random, file_id: int) -> dict:
    def random_item(depth: int) -> dict:
        field_choices = {
            "ic": (None, 3, 6, 7),
            "ty": (None, 1, 2, 4),
            "l": (0, 400, 2500),
            "dl": (None, -1, 60),
            "cs": (None, 0, 0, 2),
        }
        fields = {name: rng.choice(values) for name, values in field_choices.items()}
        children = (
            [random_item(depth - 1) for _ in range(rng.randint(0, 2))]
            if depth
            else None
        )
        return item(
            rng.choice(JAM_IDS),
            *_random_point_near(rng, rng.choice(LOCATIONS)),
            cpoi=children,
            **fields,
        )

    body = make_snapshot(
        _random_time(rng), *(random_item(2) for _ in range(rng.randint(0, 6)))
    )
    return make_feed_file(
        file_id,
        _random_time(rng),
        body if rng.random() < 0.85 else body[:-3],
        FIRST_ID + rng.randrange(2),
    )
