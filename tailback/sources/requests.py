"""Parsing and serialization of the delay service's XML route requests and JSON responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tailback.functions.clock import add_seconds, format_iso_timestamp
from tailback.functions.numbers import prefix_sums
from tailback.functions.paths import path_to_wkt, valid_vertices, wkt_to_path
from tailback.functions.sql import (
    with_pushdown_barrier,
    literal,
    aliased_columns,
    named_struct,
)
from tailback.operators.steps import with_offsets

REJECTED_REQUESTS_SCHEMA = (
    "request_id bigint, received_at timestamp, reason string, body string"
)

# Every element is parsed as an array so that duplicates are not an error; the first occurrence is used. An element's
# direct text is parsed as an array of the text nodes between its children.
_TEXT_ELEMENTS_TYPE = "array<struct<`#text`: array<string>>>"
_REQUEST_SCHEMA = f"""
    route array<struct<
        time: {_TEXT_ELEMENTS_TYPE},
        leg: array<struct<step: array<struct<duration: {_TEXT_ELEMENTS_TYPE}, lineString: {_TEXT_ELEMENTS_TYPE}>>>>>>,
    _malformed string"""
_XML_OPTIONS = """map(
    'columnNameOfCorruptRecord', '_malformed', 'excludeAttribute', 'true',
    'valueTag', '#text', 'ignoreSurroundingSpaces', 'false')"""

_ELEMENT_NAMES_PATTERN = "route|time|leg|step|duration|lineString"
_COMMENT_OR_PI_PATTERN = r"<!--.*?-->|<\?(?!xml\s).*?\?>"
_XML_MISC_PATTERN = rf"(?:\s|{_COMMENT_OR_PI_PATTERN})*+"
_QUOTED_STRING_PATTERN = """"[^"]*+"|'[^']*+'"""
_DOCTYPE_PATTERN = rf"""<!DOCTYPE(?:{_QUOTED_STRING_PATTERN}|[^\[>"'])*+(?:\[(?:{_COMMENT_OR_PI_PATTERN}|{_QUOTED_STRING_PATTERN}|[^\]"'])*+\]\s*+)?>"""
_PROLOG_PATTERN = rf"(?s)\A﻿?(?:<\?xml\s[^>]*>)?{_XML_MISC_PATTERN}(?:{_DOCTYPE_PATTERN}{_XML_MISC_PATTERN})?"
# Expand only short entities with no nested references, to prevent entity expansion (billion laughs) attacks.
_ENTITY_PATTERN = r"""<!ENTITY\s+([^\s%]+)\s+(["'])([^&%]{0,256}?)\2\s*>"""
_ROUTE_ROOT_PATTERN = rf"(?s)\A<route[\s>].*</route\s*>{_XML_MISC_PATTERN}\z"
_WRONG_CASE_TAG_PATTERN = rf"<(/?+)(?!(?:{_ELEMENT_NAMES_PATTERN})[\s/>])(?=(?i:{_ELEMENT_NAMES_PATTERN})[\s/>])"
_ISO_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"
_INTEGER_PATTERN = r"\A[+-]?\d+\z"

# Maps each JSON response field to its source cluster column and data type.
_RESPONSE_FIELDS = {
    "jam_type": ("type_name", "string"),
    "severity": ("severity", "int"),
    "longitude": ("longitude", "double"),
    "latitude": ("latitude", "double"),
    "delayTime": ("delay_time_s", "bigint"),
    "delayLength": ("delay_length_m", "bigint"),
    "chance": ("chance", "int"),
}


def parse_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate, parse and validate the logged requests.

    Adds ``status`` (``ok``, ``empty`` or ``rejected``), the rejection ``reason``, ``depart_time``
    and ``legs``, an array of arrays of steps. Only rejected requests keep their ``body``.
    """
    # from_xml ignores the root element's name, any trailing content and the case of tag names. To validate these,
    # wrap the route in an envelope element and rename wrong-case tags so they are treated as unknown elements.
    content = f"regexp_replace({_strip_prolog('body')}, {literal(_WRONG_CASE_TAG_PATTERN)}, '<$1other-')"
    parsed = f"from_xml(concat('<envelope>', content, '</envelope>'), {literal(_REQUEST_SCHEMA)}, {_XML_OPTIONS})"
    route = "get(parsed.route, 0)"
    rejection_reason = """CASE
        WHEN body IS NULL THEN 'no body'
        WHEN parsed._malformed IS NOT NULL THEN 'not well-formed XML'
        WHEN NOT route_only OR parsed.route IS NULL OR size(parsed.route) <> 1 THEN 'not a single route element'
        WHEN instant IS NULL THEN 'route/time is not a UTC instant' END"""
    status = "CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN size(flatten(steps)) = 0 THEN 'empty' ELSE 'ok' END"
    return (
        requests_df.distinct()
        .selectExpr("*", f"{content} AS content")
        .select(
            "*",
            with_pushdown_barrier(
                parsed=parsed,
                route_only=f"content RLIKE {literal(_ROUTE_ROOT_PATTERN)}",
            ),
        )
        .selectExpr(
            "*",
            f"{_extract_direct_text(f'{route}.time')} AS time",
            f"IF(time RLIKE {literal(_ISO_TIMESTAMP_PATTERN)}, try_cast(time AS timestamp_ltz), NULL) AS instant",
            f"transform(coalesce({route}.leg, array()), leg -> coalesce(leg.step, array())) AS steps",
            f"{rejection_reason} AS reason",
        )
        .selectExpr(
            "request_id",
            "received_at",
            f"{status} AS status",
            "reason",
            "IF(reason IS NULL, instant, NULL) AS depart_time",
            "IF(reason IS NULL, steps, NULL) AS legs",
            "IF(reason IS NULL, NULL, body) AS body",
        )
    )


def get_request_statuses(parsed_df: DataFrame) -> DataFrame:
    """Return one status row per parsed request, with its leg and step counts."""
    return parsed_df.selectExpr(
        "request_id",
        "status",
        "depart_time",
        "array_size(legs) AS legs",
        "array_size(flatten(legs)) AS steps",
        "reason",
    )


def rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected requests with their rejection reasons and bodies."""
    return parsed_df.filter("status = 'rejected'").selectExpr(
        "request_id", "received_at", "reason", "body"
    )


def extract_request_steps(
    parsed_df: DataFrame, passthrough_columns: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Explode accepted requests into timestamped steps. A step's ``duration`` is its offset from the departure time."""
    duration = _extract_direct_text("step.duration")
    offset = f"IF({duration} RLIKE {literal(_INTEGER_PATTERN)}, bigint(try_cast({duration} AS int)), NULL)"
    return (
        parsed_df.selectExpr(
            *passthrough_columns, "depart_time", "posexplode(legs) AS (leg_no, leg)"
        )
        .selectExpr("* EXCEPT (leg)", "posexplode(leg) AS (step_no, step)")
        .select("*", with_pushdown_barrier(wkt=_extract_direct_text("step.lineString")))
        .select("*", with_pushdown_barrier(offset_s=offset, path=wkt_to_path("wkt")))
        .selectExpr(
            *passthrough_columns,
            "leg_no",
            "step_no",
            "offset_s",
            f"{add_seconds('depart_time', 'offset_s')} AS step_time",
            "path",
        )
    )


def extract_matchable_steps(
    parsed_df: DataFrame, passthrough_columns: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Extract request steps for matching, keeping only valid path vertices, as for planned steps."""
    return extract_request_steps(parsed_df, passthrough_columns).selectExpr(
        "* EXCEPT (path)", f"{valid_vertices('path')} AS path"
    )


def serialize_requests(routes: DataFrame) -> DataFrame:
    """Serialize each planned route that has a departure time to an XML request ``body``."""
    step_xml = f"""concat(
        '<step><duration>', offsets[i], '</duration>',
        '<lineString>', {path_to_wkt('step.path')}, '</lineString></step>')"""
    leg_step_elements = "slice(elements, int(firsts[leg_no]) + 1, int(firsts[leg_no + 1] - firsts[leg_no]))"
    leg_xml = f"concat('<leg>', array_join({leg_step_elements}, ''), '</leg>')"
    leg_start_indices = prefix_sums("coalesce(legs, array())", "array_size(item.steps)")
    route_xml = f"""concat(
        '<route><time>', {format_iso_timestamp('depart_time')}, '</time>',
        array_join(transform(coalesce(legs, array()), (leg, leg_no) -> {leg_xml}), ''), '</route>')"""
    return (
        with_offsets(routes.filter("depart_time IS NOT NULL"))
        .select(
            "*",
            with_pushdown_barrier(
                elements=f"transform(steps, (step, i) -> {step_xml})",
                firsts=leg_start_indices,
            ),
        )
        .selectExpr("route_id", f"{route_xml} AS body")
    )


def serialize_responses(parsed_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
    """Serialize each accepted request's clusters, longest first, to a JSON response ``body``."""
    cluster_struct = named_struct(
        **{field: column for field, (column, _) in _RESPONSE_FIELDS.items()}
    )
    sorted_clusters = f"sort_array(collect_list({named_struct(cluster_no='cluster_no', answer=cluster_struct)})).answer"
    responses_df = clusters_df.groupBy("request_id").agg(
        *aliased_columns(
            body=f"to_json({sorted_clusters}, map('ignoreNullFields', 'false'))"
        )
    )
    accepted_df = parsed_df.filter("status <> 'rejected'").select("request_id")
    return accepted_df.join(responses_df, "request_id", "left").selectExpr(
        "request_id", "coalesce(body, '[]') AS body"
    )


def parse_response_clusters(responses_df: DataFrame) -> DataFrame:
    """Parse each JSON response into one row per cluster, with a 1-based ``cluster_no``."""
    schema = ", ".join(
        f"{field}: {data_type}" for field, (_, data_type) in _RESPONSE_FIELDS.items()
    )
    return (
        responses_df.selectExpr(
            "request_id",
            f"posexplode(from_json(body, 'array<struct<{schema}>>')) AS (place, answer)",
        )
        .selectExpr("request_id", "place + 1 AS cluster_no", "answer.*")
        .withColumnsRenamed(
            {"delayTime": "delay_time_s", "delayLength": "delay_length_m"}
        )
    )


def _strip_prolog(body: str) -> str:
    """Build a SQL expression that strips the XML prolog and expands the entities it declares."""
    content = f"regexp_replace({body}, {literal(_PROLOG_PATTERN)}, '')"
    prolog = f"regexp_extract({body}, {literal(_PROLOG_PATTERN)}, 0)"
    entity_names, entity_values = (
        f"regexp_extract_all({prolog}, {literal(_ENTITY_PATTERN)}, {group})"
        for group in (1, 3)
    )
    expand_entity = (
        "(text, entity) -> replace(text, concat('&', entity.`0`, ';'), entity.`1`)"
    )
    return f"IF(contains({body}, '<!ENTITY'), aggregate(arrays_zip({entity_names}, {entity_values}), {content}, {expand_entity}), {content})"


def _extract_direct_text(elements: str) -> str:
    """Build a SQL expression for the first element's trimmed text, excluding the text of its children."""
    return rf"btrim(array_join(get({elements}, 0).`#text`, ''), ' \t\r\n')"
