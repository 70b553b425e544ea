"""Test route request handling against an ElementTree reference parser. The malformed documents are synthetic."""

import json
import re
from datetime import datetime, timedelta
from pathlib import Path
from xml.etree import ElementTree

import numpy as np
import pytest

from tailback.functions.paths import format_coordinate
from tailback.plans import requests, streams
from tailback.plans.estimates_sql import INPUTS, MATCHES, SCORES, STEPS, pairs
from tailback.plans.streams_sql import LIVE_POINTS
from tailback.sources import schemas
from tailback.sources.requests import serialize_requests
from tests.building import (
    make_arrow_table,
    at,
    make_df,
    read_rows,
    route,
    step,
    write_dataset,
)
from tests.comparing import (
    assert_same_rows,
    connect,
    collect_dicts,
    fetch_sql_rows,
    collect_sorted_tuples,
)

TIME_XML = "<time>2025-04-08T08:00:00.000Z</time>"
LINESTRING = "LineString(10 50, 10.01 50.01)"


def make_step_xml(duration="0", line=LINESTRING):
    return (
        f"<step><duration>{duration}</duration><lineString>{line}</lineString></step>"
    )


def make_request_xml(*steps, time=TIME_XML):
    return f"<route>{time}<leg>{''.join(steps)}</leg></route>"


VALID_BODY = make_request_xml(make_step_xml())
DURATIONS = (" 60 ", "+60", "-60", "NaN", "", "1.0", "2147483647", "2147483648", "6 0")
LINESTRINGS = (
    " lineSTRING ( 10  50 ,\n10.01 50 ) ",
    "LineString(-.5 1e-3)",
    "LineString(10 50, 10.01 50.01, 400 50)",
    "LineString(10 49, 10 85)",
    "LineString(370 50)",
    "LineString EMPTY",
    "LineString()",
    "LineString(10 50,)",
    "LineString(10 50 3)",
    "LineString(10 50, NaN 50)",
    "LineString(10 50) and more",
    f"LineString({', '.join(f'{20 + n / 1e5} 40' for n in range(20_000))})",
)
TIMES = (
    " 2025-04-08T08:00:00Z ",
    "2025-04-08T08:00:00.5Z",
    "2025-02-30T08:00:00Z",
    "2025-04-08T24:00:00Z",
    "2025-04-08T08:00:60Z",
    "2025-04-08T08:00:00",
    "2025-04-08",
    "",
)
BODIES = [
    VALID_BODY,
    f'<?xml version="1.0" encoding="UTF-8"?>\n<!-- note -->{VALID_BODY}<!-- note -->\n',
    VALID_BODY.replace("><", ">\n  <"),
    VALID_BODY.replace("<route>", '<route kind="car">').replace(
        "<step>", '<step id="1"><note>x</note>'
    ),
    f"<route><leg/><leg> </leg><leg><step/>{make_step_xml()}</leg><other><leg/></other>{TIME_XML}</route>",
    f"<route>{TIME_XML}</route>",
    make_request_xml(),
    make_request_xml(make_step_xml(), time=""),
    make_request_xml(make_step_xml(line=f"<![CDATA[{LINESTRING}]]>")),
    make_request_xml(*(make_step_xml(duration=duration) for duration in DURATIONS)),
    make_request_xml(*(make_step_xml(line=line) for line in LINESTRINGS)),
    *(make_request_xml(make_step_xml(), time=f"<time>{time}</time>") for time in TIMES),
    *(
        VALID_BODY.replace(f"{name}>", f"{name.upper()}>")
        for name in ("route", "time", "leg", "step", "duration")
    ),
    *(
        VALID_BODY.replace(f"</{name}>", f"<note/></{name}>")
        for name in ("time", "duration", "lineString")
    ),
    *(
        VALID_BODY.replace(f"<{name}>", f"<{name}> <note>9</note> ")
        for name in ("time", "duration", "lineString")
    ),
    make_request_xml(
        make_step_xml(
            "1<!-- note -->2<a><b>7</b></a>0", "LineString(10 <x/>50,&#32;10.01 50.01)"
        )
    ),
    make_request_xml(
        make_step_xml("<duration>5</duration>", f"<_VALUE>{LINESTRING}</_VALUE>"),
        make_step_xml(" ", " "),
        make_step_xml(),
    ),
    f"<!DOCTYPE route>{VALID_BODY}",
    f"<!DOCTYPE route [<!ELEMENT route ANY> <!-- it's ]> --> <!ATTLIST route kind CDATA ']>'>]>{VALID_BODY}",
    f'<!DOCTYPE route [<!ENTITY minute "60">]>{make_request_xml(make_step_xml("&minute;"))}',
    f"<!DOCTYPE route [<!ELEMENT route ANY>{VALID_BODY}",
    VALID_BODY.replace("</leg>", "</Leg>"),
    VALID_BODY.replace("route>", "trip>"),
    VALID_BODY.replace("<leg>", "<leg>&unknown;"),
    f"<log>{VALID_BODY}</log>",
    VALID_BODY + VALID_BODY,
    VALID_BODY + "<more/>",
    VALID_BODY + "more",
    "more" + VALID_BODY,
    VALID_BODY[:-1],
    "",
    None,
]


def extract_direct_text(parent: ElementTree.Element, tag: str) -> str:
    element = parent.find(tag)
    return (
        ""
        if element is None
        else "".join(
            filter(None, [element.text, *(child.tail for child in element)])
        ).strip()
    )


def read_request(request: dict) -> tuple[dict, list[dict]]:
    """Parse a request with ElementTree and return its validation result and steps."""
    rejected = {
        "request_id": request["request_id"],
        "status": "rejected",
        "depart_time": None,
        "legs": None,
        "steps": None,
    }
    try:
        root = ElementTree.fromstring(request["body"] or "")
        time = extract_direct_text(root, "time")
        depart_time = datetime.fromisoformat(time)
    except (ElementTree.ParseError, ValueError):
        return rejected, []
    if (
        root.tag != "route"
        or not re.fullmatch(r"[-\d]{10}T[:\d]{8}(\.\d+)?Z", time)
        or "T24" in time
    ):
        return rejected, []
    steps = []
    for leg_no, leg in enumerate(root.findall("leg")):
        for step_no, element in enumerate(leg.findall("step")):
            duration = extract_direct_text(element, "duration")
            is_int32 = (
                re.fullmatch(r"[+-]?\d+", duration)
                and -(2**31) <= int(duration) < 2**31
            )
            offset = int(duration) if is_int32 else None
            timing = {
                "offset_s": offset,
                "step_time": (
                    None if offset is None else depart_time + timedelta(seconds=offset)
                ),
            }
            path = parse_linestring(extract_direct_text(element, "lineString"))
            steps.append(
                {
                    "request_id": request["request_id"],
                    "leg_no": leg_no,
                    "step_no": step_no,
                    **timing,
                    "path": path,
                }
            )
    counts = {"legs": len(root.findall("leg")), "steps": len(steps)}
    return {
        **rejected,
        "status": "ok" if steps else "empty",
        "depart_time": depart_time,
        **counts,
    }, steps


def parse_linestring(wkt: str) -> list[dict]:
    match = re.fullmatch(r"\s*linestring\s*\(([-+.,e\d\s]*)\)\s*", wkt.lower())
    try:
        return [
            {"lon": float(lon), "lat": float(lat)}
            for lon, lat in map(str.split, match[1].split(","))
        ]
    except (TypeError, ValueError):
        return []


@pytest.fixture(scope="module")
def log_dir(data_dir, tmp_path_factory):
    """Write the input tables with each edge-case request appended twice."""
    edge_cases = [
        {"request_id": -n, "received_at": at("2025-04-08 08:05"), "body": body}
        for n, body in enumerate(BODIES, 1)
    ]
    tables = {
        name: read_rows(data_dir, name)
        for name in ("incident_history", "feed_files", "route_requests")
    }
    tables["route_requests"] += edge_cases + edge_cases
    return write_dataset(tmp_path_factory.mktemp("log"), **tables)


@pytest.fixture(scope="module")
def log(log_dir):
    """Yield a DuckDB connection with the reference parser's output registered as ``verdicts`` and ``parsed_steps``."""
    requests_by_id = {
        request["request_id"]: request
        for request in read_rows(log_dir, "route_requests")
    }
    validation_results, steps = zip(
        *map(read_request, requests_by_id.values()), strict=True
    )
    validation_schema = (
        "request_id bigint, status string, depart_time timestamp, legs int, steps int"
    )
    step_schema = f"""
        request_id bigint, leg_no int, step_no int, offset_s bigint, step_time timestamp, path {schemas.PATH_TYPE}"""
    with connect(log_dir) as connection:
        connection.register(
            "verdicts", make_arrow_table(validation_results, validation_schema)
        )
        connection.register(
            "parsed_steps",
            make_arrow_table((row for rows in steps for row in rows), step_schema),
        )
        yield connection


REQUEST_STEPS_CTE = """steps AS (
    SELECT request_id AS route_id,
        * REPLACE ([v FOR v IN path IF abs(v.lon) <= 180 AND v.lat BETWEEN -80 AND 84] AS path)
    FROM parsed_steps)"""
SCORING_CTES = (
    f"WITH history AS (FROM incident_history), {REQUEST_STEPS_CTE}, {MATCHES}, {SCORES}"
)


def test_validation_results_match_reference_parser(spark, log_dir, log, tmp_path):
    validation_df = requests.triage_route_requests(spark, log_dir, tmp_path)
    assert_same_rows(
        collect_dicts(validation_df.drop("reason")),
        fetch_sql_rows(log, "FROM verdicts"),
    )
    assert validation_df.filter(
        "(status = 'rejected') <> (reason IS NOT NULL)"
    ).isEmpty()
    assert_same_rows(
        collect_dicts(
            spark.read.parquet(f"{tmp_path}/rejected_requests").select(
                "request_id", "body"
            )
        ),
        fetch_sql_rows(
            log,
            "SELECT DISTINCT request_id, body FROM verdicts NATURAL JOIN route_requests WHERE status = 'rejected'",
        ),
    )


def test_parsed_steps_match_reference_parser(spark, log_dir, log):
    assert_same_rows(
        collect_dicts(requests.parse_route_requests(spark, log_dir)),
        fetch_sql_rows(log, "FROM parsed_steps"),
    )


def test_every_accepted_request_gets_a_response_with_its_clusters(
    spark, log_dir, log, tmp_path
):
    expected_sql = f"""{SCORING_CTES} SELECT route_id AS request_id, cluster_no, type_name AS jam_type, severity,
        longitude, latitude, delay_time_s, delay_length_m, chance FROM clusters"""
    assert_same_rows(
        collect_dicts(requests.answer_route_requests(spark, log_dir, tmp_path)),
        fetch_sql_rows(log, expected_sql),
    )

    lines = [
        line
        for part_file in Path(tmp_path, "responses").rglob("*.txt")
        for line in part_file.read_text().splitlines()
    ]
    responses = [json.loads(line.partition("\t")[2]) for line in lines]
    assert len(responses) == len(
        fetch_sql_rows(log, "FROM verdicts WHERE status <> 'rejected'")
    )
    assert [] in responses
    expected_fields = (
        "jam_type",
        "severity",
        "longitude",
        "latitude",
        "delayTime",
        "delayLength",
        "chance",
    )
    assert {tuple(cluster) for response in responses for cluster in response} == {
        expected_fields
    }


def test_streaming_request_delays_match_reference_sql(spark, log_dir, log):
    expected_sql = f"""{SCORING_CTES}
        SELECT request_id, status, if(status = 'rejected', NULL, count(chance)) AS clusters,
            if(status = 'rejected', NULL, coalesce(sum(delay_time_s), 0))::BIGINT AS delay_s
        FROM verdicts LEFT JOIN likely ON route_id = request_id GROUP BY request_id, status"""
    assert_same_rows(
        collect_dicts(streams.stream_request_delays(spark, log_dir)),
        fetch_sql_rows(log, expected_sql),
    )


def test_requests_join_to_incidents_live_when_received(spark, log_dir, log):
    expected_sql = f"""WITH {REQUEST_STEPS_CTE}, {LIVE_POINTS}, {pairs('true')}
        SELECT request_id, incident_id, max(request_time) AS last_seen, max(severity) AS max_severity
        FROM pairs JOIN route_requests ON route_id = request_id
        WHERE epoch_us(received_at) - epoch_us(request_time) BETWEEN 0 AND 600e6 GROUP BY ALL"""
    expected = fetch_sql_rows(log, expected_sql)
    assert expected
    assert_same_rows(
        collect_dicts(streams.stream_requests_with_live_incidents(spark, log_dir)),
        expected,
    )


def test_exported_requests_round_trip_to_the_same_steps(
    spark, data_dir, duck, tmp_path
):
    exported = collect_dicts(requests.export_route_requests(spark, data_dir, tmp_path))
    parsed = [
        read_request({"request_id": row["route_id"], "body": row["body"]})[1]
        for row in exported
    ]
    assert [len(steps) for steps in parsed] == [row["steps"] for row in exported]
    expected_sql = f"""WITH {INPUTS}, {STEPS}
        SELECT route_id AS request_id, leg_no, step_no, offset_s, step_time, path FROM steps
        WHERE step_time IS NOT NULL"""
    assert_same_rows(
        (row for steps in parsed for row in steps), fetch_sql_rows(duck, expected_sql)
    )
    assert_same_rows(
        collect_dicts(
            spark.read.parquet(f"{tmp_path}/undated_routes").select("route_id")
        ),
        fetch_sql_rows(
            duck, "SELECT route_id FROM planned_routes WHERE depart_time IS NULL"
        ),
    )


def test_request_is_serialized_without_extra_whitespace_or_exponents(spark):
    legs = [
        {"steps": [step(60, (12.0, -0.0001), (None, 1.0), (-0.0, 0.5))]},
        None,
        {"steps": [None]},
    ]
    routes_df = make_df(
        spark,
        [route(1, at("2025-04-01 23:59:59.999999"), legs=legs)],
        schemas.PLANNED_ROUTES,
    )
    assert collect_dicts(serialize_requests(routes_df))[0]["body"] == (
        f"<route><time>2025-04-01T23:59:59.999Z</time><leg>{make_step_xml(0, 'LineString(12 -0.0001, 0 0.5)')}</leg>"
        f"<leg></leg><leg>{make_step_xml(60, 'LineString EMPTY')}</leg></route>"
    )


def test_format_coordinate_uses_shortest_positional_notation(spark):
    rng = np.random.default_rng(1)
    values = rng.uniform(-1.8, 1.8, 20_000) * 10.0 ** rng.integers(-9, 3, 20_000)
    values = [
        *values,
        *np.round(values, 5),
        *np.round(values, 8),
        *(2.0**-power for power in range(70)),
        1e-3,
    ]
    df = make_df(spark, [{"degrees": value} for value in values], "degrees double")
    for degrees, text in collect_sorted_tuples(
        df, "degrees", format_coordinate("degrees")
    ):
        assert text == np.format_float_positional(degrees + 0.0, trim="-")
