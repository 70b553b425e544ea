"""DuckDB SQL equivalents of the feed jobs."""

from tailback.plans.common_sql import DATE


def _longitude(point_field: str) -> str:
    return f"degrees(coalesce((item ->> '$.{point_field}.x')::DOUBLE, 0) / 6378137)"


def _latitude(point_field: str) -> str:
    return f"degrees(pi() / 2 - 2 * atan(exp(-coalesce((item ->> '$.{point_field}.y')::DOUBLE, 0) / 6378137)))"


_ITEM_PATH = r"\$\.tm\.poi\[\d+\](\.cpoi\[\d+\])*"

HISTORY_COLUMNS = """request_time, jam_id, description, jam_type, severity, latitude, longitude,
    starting, ending, road, delay_length_m, delay_time_s, cause"""

# ``files`` has one row per feed file; ``feed_rows`` has one row per incident in files with status 'ok'.
FEED = rf"""
documents AS (SELECT *, if(json_valid(body), body, 'null')::JSON AS document FROM feed_files),
misfits AS (
    SELECT file_id FROM documents, json_tree(document) node
    WHERE node.type <> 'NULL' AND CASE
        WHEN regexp_full_match(fullkey, '\$\.tm\.poi|{_ITEM_PATH}\.cpoi') THEN node.type <> 'ARRAY'
        WHEN regexp_full_match(fullkey, '{_ITEM_PATH}(\.(p|cbl|ctr))?') THEN node.type <> 'OBJECT'
        WHEN regexp_full_match(fullkey, '{_ITEM_PATH}\.(ic|ty|l|dl|cs)')
            THEN node.type NOT IN ('BIGINT', 'UBIGINT') OR try_cast(atom AS INTEGER) IS NULL
        WHEN regexp_full_match(fullkey, '{_ITEM_PATH}\.(p|cbl|ctr)\.[xy]')
            THEN node.type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') END),
snapshots AS MATERIALIZED (
    SELECT file_id, document ->> '$.tm."@id"' AS id, document -> '$.tm.poi[*]' AS poi
    FROM documents ANTI JOIN misfits USING (file_id) WHERE json_type(document, '$.tm') = 'OBJECT'),
files AS (
    SELECT file_id, region_id, landed_at, poi, emitted,
        CASE
            WHEN len(poi) = 0 THEN 'empty'
            WHEN has_time AND len([item FOR item IN emitted IF (item ->> 'p') IS NULL]) = 0 THEN 'ok'
            ELSE 'rejected' END AS status,
        if(status <> 'rejected' AND has_time, to_timestamp(0) + to_microseconds(try_cast(id AS BIGINT) * 1000), NULL)
            AS request_time
    FROM feed_files LEFT JOIN (
        SELECT *, regexp_full_match(id, '[0-9]{{1,14}}') AS has_time,
            flatten([if(coalesce((item ->> 'cs')::INTEGER, 0) = 0, [item], json_extract(item, '$.cpoi[*]'))
                FOR item IN poi]) AS emitted
        FROM snapshots) USING (file_id)),
feed_rows AS (
    SELECT file_id, region_id, landed_at, item_no, request_time, item ->> 'id' AS jam_id, item ->> 'd' AS description,
        coalesce((item ->> 'ic')::INTEGER, 0) AS jam_type, coalesce((item ->> 'ty')::INTEGER, 0) AS severity,
        {_latitude('p')} AS latitude, {_longitude('p')} AS longitude,
        item ->> 'f' AS starting, item ->> 't' AS ending, item ->> 'r' AS road,
        coalesce((item ->> 'l')::BIGINT, 0) AS delay_length_m, coalesce((item ->> 'dl')::BIGINT, 0) AS delay_time_s,
        item ->> 'c' AS cause
    FROM (SELECT *, generate_subscripts(emitted, 1) AS item_no, unnest(emitted) AS item FROM files
        WHERE status = 'ok'))"""

INGEST_FEED_ARCHIVE = (
    f"WITH {FEED} SELECT {HISTORY_COLUMNS}, {DATE} AS request_date FROM feed_rows"
)

# The file triage output, excluding the free-text reasons.
FILE_VERDICTS = f"""
WITH {FEED} SELECT file_id, status, request_time, if(status = 'ok', len(emitted), 0)::INTEGER AS items FROM files"""

AUDIT_FEED_CLUSTERS = f"""
WITH {FEED},
items AS (
    SELECT *, coalesce((item ->> 'cs')::INTEGER, 0) AS declared, json_extract(item, '$.cpoi[*]') AS cpoi
    FROM (SELECT file_id, generate_subscripts(poi, 1) AS place, unnest(poi) AS item FROM files WHERE status = 'ok'))
SELECT file_id, (place - 1)::INTEGER AS item_no, item ->> 'id' AS cluster_id, declared, len(cpoi)::INTEGER AS children,
    len([child FOR child IN cpoi IF json_array_length(child, '$.cpoi') > 0])::INTEGER AS nested,
    if(declared = 0, 1, children) AS emitted,
    if((item ->> 'cbl') IS NULL, NULL, {_longitude('cbl')}) AS min_lon,
    if((item ->> 'cbl') IS NULL, NULL, {_latitude('cbl')}) AS min_lat,
    if((item ->> 'ctr') IS NULL, NULL, {_longitude('ctr')}) AS max_lon,
    if((item ->> 'ctr') IS NULL, NULL, {_latitude('ctr')}) AS max_lat
FROM items WHERE declared <> 0 OR children > 0"""

FEED_POLL_GAPS = f"""
WITH {FEED},
gaps AS (
    SELECT region_id, request_time AS gap_start,
        lead(request_time) OVER (PARTITION BY region_id ORDER BY request_time) AS gap_end,
        epoch_ms(gap_end) - epoch_ms(gap_start) AS gap_ms
    FROM (SELECT DISTINCT region_id, request_time FROM files WHERE request_time IS NOT NULL))
SELECT *, round(gap_ms / 120000)::BIGINT - 1 AS missed_polls,
    (SELECT count(*) FROM files f
        WHERE f.region_id = gaps.region_id AND status = 'rejected' AND landed_at > gap_start AND landed_at < gap_end)
        AS rejected_files
FROM gaps WHERE gap_ms > 180000"""

SNAPSHOT_CHANGES = f"""
WITH {FEED},
polls AS (
    SELECT region_id, request_time, min(file_id) AS new_file,
        lag(min(file_id)) OVER (PARTITION BY region_id ORDER BY request_time) AS old_file
    FROM files WHERE request_time IS NOT NULL GROUP BY region_id, request_time),
states AS (
    SELECT file_id, jam_id, jam_type, severity, delay_length_m, delay_time_s FROM feed_rows WHERE jam_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY file_id, jam_id ORDER BY item_no) = 1)
SELECT region_id, request_time, jam_id,
    CASE WHEN a.file_id IS NULL THEN 'appeared' WHEN b.file_id IS NULL THEN 'gone' ELSE 'changed' END AS change,
    a.severity AS old_severity, b.severity AS new_severity, a.delay_time_s AS old_delay_s, b.delay_time_s AS new_delay_s
FROM (FROM polls JOIN states ON file_id = old_file) a
FULL JOIN (FROM polls JOIN states ON file_id = new_file) b USING (region_id, request_time, jam_id)
WHERE [a.jam_type, a.severity, a.delay_length_m, a.delay_time_s]
    IS DISTINCT FROM [b.jam_type, b.severity, b.delay_length_m, b.delay_time_s]"""
