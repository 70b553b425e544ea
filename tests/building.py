"""Builders for small, synthetic test inputs."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tailback.sources import schemas

TABLE_SCHEMAS = {
    "incident_history": schemas.HISTORY,
    "feed_files": schemas.FEED_FILES,
    "planned_routes": schemas.PLANNED_ROUTES,
    "route_requests": schemas.ROUTE_REQUESTS,
    "region_boxes": schemas.REGION_BOXES,
    "zone_lookup": schemas.ZONE_LOOKUP,
    "zone_catalog": schemas.ZONE_CATALOG,
    "utm_positions": schemas.UTM_POSITIONS,
    "stored_rates": schemas.STORED_RATES,
}


def at(timestamp: str, offset_s: float = 0) -> datetime:
    """Parse an ISO timestamp as UTC and add ``offset_s`` seconds."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC) + timedelta(
        seconds=offset_s
    )


def observation(request_time: datetime, jam_id: str | None = "A", **columns) -> dict:
    """Build a history row. Defaults to a 1,000-metre jam with a 100-second delay at longitude 10, latitude 50."""
    defaults = {"jam_type": 6, "severity": 2, "longitude": 10.0, "latitude": 50.0}
    delay_defaults = {"delay_length_m": 1000, "delay_time_s": 100}
    return {
        "request_time": request_time,
        "jam_id": jam_id,
        **defaults,
        **delay_defaults,
        **columns,
    }


def step(duration_s: int | None, *vertices: Sequence[float | None]) -> dict:
    return {
        "duration_s": duration_s,
        "path": [{"lon": lon, "lat": lat} for lon, lat in vertices],
    }


def route(
    route_id: int, depart_time: datetime | None, *steps: dict | None, **columns
) -> dict:
    """Build a single-leg route. Defaults to the first alternative of a trip with the same ID."""
    trip = {"trip_id": route_id, "alternative_no": 0}
    return {
        "route_id": route_id,
        **trip,
        "depart_time": depart_time,
        "legs": [{"steps": list(steps)}],
        **columns,
    }


def item(
    jam_id: str | None = "A", lon: float = 10.0, lat: float = 50.0, **fields
) -> dict:
    """Build an incident in the raw feed format."""
    point = {
        "x": 6378137 * math.radians(lon),
        "y": 6378137 * math.asinh(math.tan(math.radians(lat))),
    }
    return {"id": jam_id, "p": point, "ic": 6, "ty": 2, "l": 1000, "dl": 100, **fields}


def make_snapshot(request_time: datetime, *items: dict | None) -> str:
    return json.dumps(
        {"tm": {"@id": str(round(request_time.timestamp() * 1000)), "poi": items}},
        ensure_ascii=False,
    )


def make_feed_file(
    file_id: int, landed_at: datetime, body: str | None, region_id: int = 1
) -> dict:
    return {
        "file_id": file_id,
        "region_id": region_id,
        "landed_at": landed_at,
        "body": body,
    }


def make_coordinate_system(
    srs_id: int, min_lon: float | None, max_lon: float, **columns
) -> dict:
    """Build a catalog row for a valid coordinate system covering the northern hemisphere between two longitudes."""
    defaults = {"srs_type": "PROJECTED", "round_earth": "N", "linear_unit": "metre"}
    return {
        "srs_id": srs_id,
        **defaults,
        "min_lon": min_lon,
        "max_lon": max_lon,
        "min_lat": 0,
        "max_lat": 84,
        **columns,
    }


def make_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, rows: Iterable[Mapping], schema: str) -> DataFrame:
    """Create a DataFrame from row mappings, filling missing columns with null."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_dataset(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to ``folder`` as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
