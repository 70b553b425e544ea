"""Explicit schemas for the input tables. Schema inference is never used."""

HISTORY = """
    request_time timestamp, jam_id string, description string, jam_type int, severity int,
    latitude double, longitude double, starting string, ending string, road string,
    delay_length_m bigint, delay_time_s bigint, cause string"""
HISTORY_COLUMNS = tuple(column.split()[0] for column in HISTORY.split(","))
DATED_HISTORY = f"{HISTORY}, request_date date"
HISTORY_SUMMARY = """
    file_id bigint, severity int, slot int, observations bigint, total_delay_s bigint, total_length_m bigint,
    rows bigint, latest_date date, far_reaching boolean"""

FEED_FILES = "file_id bigint, region_id bigint, landed_at timestamp, body string"

PATH_TYPE = "array<struct<lon: double, lat: double>>"
PLANNED_ROUTES = f"""
    route_id bigint, trip_id bigint, alternative_no int, depart_time timestamp,
    legs array<struct<steps: array<struct<duration_s: bigint, path: {PATH_TYPE}>>>>"""

ROUTE_REQUESTS = "request_id bigint, received_at timestamp, body string"

_BOUNDS_FIELDS = "min_lon double, min_lat double, max_lon double, max_lat double"
REGION_BOXES = f"region_id bigint, region_name string, polled boolean, {_BOUNDS_FIELDS}"
ZONE_CATALOG = f"srs_id bigint, srs_type string, round_earth string, linear_unit string, {_BOUNDS_FIELDS}"
ZONE_LOOKUP = "cell_x bigint, cell_y bigint, srid bigint"
EXTENDED_ZONE_LOOKUP = f"{ZONE_LOOKUP}, added boolean"

UTM_POSITIONS = (
    "position_id bigint, utm_zone int, south boolean, easting double, northing double"
)

STORED_RATES = "severity bigint, delay_per_meter double, last_update timestamp"
