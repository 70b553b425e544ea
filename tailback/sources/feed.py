"""Traffic feed source: one JSON snapshot per poll, containing incidents and incident clusters."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tailback.functions.geodesy import mercator_latitude, mercator_longitude
from tailback.functions.sql import with_pushdown_barrier, literal, named_struct
from tailback.sources import schemas
from tailback.sources.folders import Folder
from tailback.sources.landing import create_landing_reader

LANDING_FORMATS = ("json", "parquet")
REJECTED_FILES_SCHEMA = (
    "file_id bigint, region_id bigint, landed_at timestamp, reason string, body string"
)

# Item fields, as named in the source feed.
_POINT_TYPE = "struct<x: double, y: double>"
_ITEM_FIELDS = f"""
    id: string, p: {_POINT_TYPE}, ic: int, ty: int, cbl: {_POINT_TYPE}, ctr: {_POINT_TYPE}, cs: int,
    d: string, f: string, t: string, r: string, l: int, dl: int, c: string"""
# Only a cluster's direct children become history rows; the audit counts grandchildren. Deeper levels are only validated.
_CLUSTER_DEPTH = 2
# Metadata key on the ``body`` column that stores the landing path of a raw file stream.
_LANDING_PATH_COLUMN = "landing"

_STRICT_JSON_OPTIONS = """map(
    'columnNameOfCorruptRecord', 'malformed', 'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""
_EPOCH_MILLIS_PATTERN = r"\A[0-9]{1,14}\z"


def read_landing(
    spark: SparkSession, path: str, file_format: str = "json", streaming: bool = False
) -> DataFrame:
    """Read a landing directory as rows of ``file_id``, ``region_id``, ``landed_at`` and ``body``.

    ``json`` reads each file as one raw response: its ID is a hash of its path, and its region comes from a
    ``region_id=<n>`` ancestor directory, defaulting to 0. ``parquet`` reads files that already have this schema.
    Spark skips zero-byte raw files. Batch reads add them back; streams must call ``find_empty_files_for_batch``.
    """
    reader = create_landing_reader(spark, streaming)
    if file_format == "parquet":
        return reader.schema(schemas.FEED_FILES).parquet(path)
    if file_format != "json":
        raise ValueError(
            f"the landing format must be one of {LANDING_FORMATS}, not {file_format!r}"
        )
    files_df = _to_feed_files(
        reader.text(path, wholetext=True).select("_metadata.*", "value")
    )
    if streaming:
        return files_df.withMetadata("body", {_LANDING_PATH_COLUMN: str(path)})
    empty_files_df = _list_empty_files(spark, path)
    return files_df if empty_files_df is None else files_df.unionByName(empty_files_df)


def find_empty_files_for_batch(batch_df: DataFrame) -> DataFrame | None:
    """Return the zero-byte files currently in a raw file micro-batch's landing directory, or None if there are none."""
    landing_path = batch_df.schema["body"].metadata.get(_LANDING_PATH_COLUMN)
    return (
        _list_empty_files(batch_df.sparkSession, landing_path) if landing_path else None
    )


def parse_feed(files_df: DataFrame) -> DataFrame:
    """Parse and validate each file's ``body`` in a batch or streaming DataFrame.

    Adds ``status`` (``ok``, ``empty`` or ``rejected``), the rejection ``reason``, the snapshot's
    ``request_time``, its raw ``poi`` array and ``items``, the extracted incidents. Clusters are flattened
    to their children, one level only. A single invalid item causes the whole file to be rejected.
    """
    # from_json stops after the first value, so wrap the body in an envelope to detect trailing content.
    envelope = """concat('{"documents":[', body, '],"complete":true}')"""
    snapshot_type = f"struct<tm: struct<`@id`: string, poi: array<{_build_item_type(_CLUSTER_DEPTH)}>>>"
    schema = f"documents array<{snapshot_type}>, complete boolean, malformed string"
    tm = "get(parsed.documents, 0).tm"
    items = f"""flatten(transform({tm}.poi, item -> IF(
        coalesce(item.cs, 0) = 0,
        array({_build_incident_struct('item')}),
        transform(coalesce(item.cpoi, array()), child -> {_build_incident_struct('child')}))))"""
    has_valid_time = (
        f"coalesce({tm}.`@id` RLIKE {literal(_EPOCH_MILLIS_PATTERN)}, false)"
    )
    is_empty = f"({tm}.poi IS NULL OR size({tm}.poi) = 0)"
    rejection_reason = f"""CASE
        WHEN body IS NULL THEN 'no body'
        WHEN parsed.malformed IS NOT NULL OR parsed.complete IS NULL OR size(parsed.documents) <> 1 OR deep_misfit
            THEN 'not one JSON object that fits the feed schema'
        WHEN {tm} IS NULL THEN 'no tm object'
        WHEN {is_empty} THEN NULL
        WHEN NOT {has_valid_time} THEN 'tm.@id is not a time in epoch milliseconds'
        WHEN array_contains(items.placed, false) THEN 'an incident has no position' END"""
    return (
        files_df.select(
            "*",
            with_pushdown_barrier(
                parsed=f"from_json({envelope}, {literal(schema)}, {_STRICT_JSON_OPTIONS})"
            ),
        )
        .select(
            "*",
            with_pushdown_barrier(
                items=items, deep_misfit=_has_nested_schema_mismatch(f"{tm}.poi")
            ),
        )
        .selectExpr(
            "* EXCEPT (parsed, deep_misfit)",
            f"{tm}.poi AS poi",
            f"{rejection_reason} AS reason",
            f"CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN {is_empty} THEN 'empty' ELSE 'ok' END AS status",
            f"IF(reason IS NULL AND {has_valid_time}, timestamp_millis(bigint({tm}.`@id`)), NULL) AS request_time",
        )
    )


def get_file_statuses(
    parsed_df: DataFrame, passthrough_columns: Sequence[str] = ("file_id",)
) -> DataFrame:
    """Return one status row per parsed file, with ``items`` as the number of history rows it produces."""
    return parsed_df.selectExpr(
        *passthrough_columns,
        "status",
        "request_time",
        "IF(status = 'ok', size(items), 0) AS items",
        "reason",
    )


def feed_rows(
    parsed_df: DataFrame, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode valid files into history rows.

    ``passthrough_columns`` may include file columns and ``item_no``, the item's position in the document.
    """
    return (
        parsed_df.filter("status = 'ok'")
        .selectExpr("*", "posexplode(items) AS (item_no, item)")
        .selectExpr(*passthrough_columns, "request_time", "item.*")
        .drop("placed")
    )


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected files with their rejection reasons and bodies."""
    return parsed_df.filter("status = 'rejected'").selectExpr(
        "file_id", "region_id", "landed_at", "reason", "body"
    )


def drop_unrejected_bodies(parsed_df: DataFrame) -> DataFrame:
    """Drop ``poi`` and keep ``body`` only for rejected files, to reduce the cache size."""
    return parsed_df.selectExpr(
        "* EXCEPT (poi, body)", "IF(status = 'rejected', body, NULL) AS body"
    )


def mercator_to_lon_lat(point: str) -> tuple[str, str]:
    """Return longitude and latitude expressions for a Web Mercator feed point. Missing coordinates default to 0."""
    return mercator_longitude(f"coalesce({point}.x, 0)"), mercator_latitude(
        f"coalesce({point}.y, 0)"
    )


def _to_feed_files(raw_df: DataFrame) -> DataFrame:
    return raw_df.selectExpr(
        "xxhash64(file_path) AS file_id",
        "coalesce(try_cast(regexp_extract(file_path, '/region_id=([0-9]+)/') AS bigint), 0) AS region_id",
        "file_modification_time AS landed_at",
        r"trim(LEADING '\uFEFF' FROM value) AS body",
    )


def _list_empty_files(spark: SparkSession, landing_path: str) -> DataFrame | None:
    empty_files = [
        {"file_path": path, "modified": modified_ms}
        for path, modified_ms in Folder(spark, landing_path).empty_files()
    ]
    if not empty_files:
        return None
    empty_files_df = spark.createDataFrame(pa.Table.from_pylist(empty_files))
    return _to_feed_files(
        empty_files_df.selectExpr(
            "*", "timestamp_millis(modified) AS file_modification_time", "'' AS value"
        )
    )


def _build_item_type(depth: int) -> str:
    """Build the DDL type of an item with ``depth`` levels of children. The next level is only checked to be objects."""
    return f"struct<{_ITEM_FIELDS}, cpoi: array<{_build_item_type(depth - 1) if depth else 'struct<id: string>'}>>"


def _has_nested_schema_mismatch(poi: str) -> str:
    """Build a SQL predicate that is true if an item nested deeper than ``_CLUSTER_DEPTH`` violates the schema.

    Spark schemas can't be recursive, so the few bodies nested that deeply are reparsed one level at a time,
    keeping the children as raw JSON. The number of opening brackets is an upper bound on the nesting depth.
    """
    exceeds_depth = "size(item.cpoi) > 0"
    for _ in range(_CLUSTER_DEPTH):
        exceeds_depth = f"exists(item.cpoi, item -> {exceeds_depth})"
    item_schema = literal(f"item {_build_item_type(0)}, malformed string")
    corrupt_record = f"""from_json(concat('{{"item":', coalesce(raw, 'null'), '}}'), {item_schema}, {_STRICT_JSON_OPTIONS}).malformed"""
    top_level = named_struct(
        items="from_json(body, 'tm struct<poi: array<string>>').tm.poi", misfit="false"
    )
    next_level = named_struct(
        items="flatten(transform(level.items, raw -> coalesce(from_json(raw, 'cpoi array<string>').cpoi, array())))",
        misfit=f"level.misfit OR exists(level.items, raw -> {corrupt_record} IS NOT NULL)",
    )
    traversal = f"aggregate(sequence(1, length(body) - length(replace(body, '['))), {top_level}, (level, depth) -> {next_level})"
    return f"IF(exists({poi}, item -> {exceeds_depth}), {traversal}.misfit, false)"


def _build_incident_struct(item: str) -> str:
    longitude, latitude = mercator_to_lon_lat(f"{item}.p")
    return named_struct(
        jam_id=f"{item}.id",
        description=f"{item}.d",
        jam_type=f"coalesce({item}.ic, 0)",
        severity=f"coalesce({item}.ty, 0)",
        latitude=latitude,
        longitude=longitude,
        starting=f"{item}.f",
        ending=f"{item}.t",
        road=f"{item}.r",
        delay_length_m=f"coalesce({item}.l, 0L)",
        delay_time_s=f"coalesce({item}.dl, 0L)",
        cause=f"{item}.c",
        placed=f"{item}.p IS NOT NULL",
    )
