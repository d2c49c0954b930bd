"""Independent SQL statements of what the jobs compute, for DuckDB.

Each constant states one job's result directly from the base tables
(registered as views under their table names), using DuckDB's own JSON
functions rather than anything in this package. Tests run both and compare.

Columns holding JSON text are produced here as the source's own text, not
in canonical form (DuckDB has no sorted-key serialiser), so comparisons of
those columns parse both sides first. Jobs whose outputs contain such
columns are marked in ``JSON_COLUMNS``.
"""

from __future__ import annotations

# Decoded records: every distinct record with its rejection reason and,
# when accepted, the change-row fields. JSON types as DuckDB names them:
# OBJECT, ARRAY, VARCHAR, BIGINT, UBIGINT, DOUBLE, BOOLEAN, NULL.
DECODED_RECORDS = """
WITH recs AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM change_messages
),
checked AS (
    SELECT *,
        CASE
            WHEN value IS NULL THEN 'null'
            WHEN value = '' THEN 'empty'
            WHEN NOT json_valid(value) THEN 'invalid_json'
            WHEN json_type(value) NOT IN ('OBJECT', 'NULL') THEN 'not_object'
            WHEN json_type(value) = 'NULL' THEN NULL
            WHEN coalesce(json_type(value, '$.op'), 'NULL') NOT IN ('NULL', 'VARCHAR') THEN 'bad_op'
            WHEN coalesce(json_type(value, '$.ts_ms'), 'NULL') NOT IN ('NULL', 'BIGINT', 'UBIGINT') THEN 'bad_ts_ms'
            WHEN coalesce(json_type(value, '$.source'), 'NULL') NOT IN ('NULL', 'OBJECT') THEN 'bad_source'
        END AS reason
    FROM recs
),
sided AS (
    SELECT *,
        CASE
            WHEN json_type(value, '$.after') = 'OBJECT' THEN 'after'
            WHEN json_type(value, '$.before') = 'OBJECT' THEN 'before'
            ELSE 'none'
        END AS image_side
    FROM checked WHERE reason IS NULL
),
imaged AS (
    SELECT *,
        CASE image_side
            WHEN 'after' THEN json_extract(value, '$.after')
            WHEN 'before' THEN json_extract(value, '$.before')
        END AS image
    FROM sided
),
decoded AS (
    SELECT topic, "partition", "offset", "timestamp", value, image_side, image,
        coalesce(CASE
            WHEN json_type(image, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(image, '$.id') AS BIGINT)
            WHEN json_type(image, '$.id') = 'DOUBLE' THEN TRY_CAST(trunc(CAST(json_extract_string(image, '$.id') AS DOUBLE)) AS BIGINT)
        END, 0) AS id,
        coalesce(CASE WHEN json_type(value, '$.op') = 'VARCHAR' THEN json_extract_string(value, '$.op') END, '') AS op,
        CASE WHEN json_type(value, '$.ts_ms') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(value, '$.ts_ms') AS BIGINT) END AS ts_ms,
        CASE WHEN json_type(value, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT')
             THEN TRY_CAST(json_extract_string(value, '$.source.ts_ms') AS BIGINT) END AS commit_ms,
        CASE WHEN json_type(value, '$.source.db') = 'VARCHAR' THEN json_extract_string(value, '$.source.db') ELSE '' END AS source_db,
        CASE WHEN json_type(value, '$.source.table') = 'VARCHAR' THEN json_extract_string(value, '$.source.table') ELSE '' END AS source_table
    FROM imaged
)
"""

# Change rows of task topics, in the stored column order.
CHANGE_ROWS = DECODED_RECORDS + """,
change_rows AS (
    SELECT t.table_name, d.id, coalesce(CAST(d.image AS VARCHAR), '') AS data, d.op,
        CASE WHEN d.op = 'd' THEN 1 ELSE 0 END AS is_deleted,
        CASE WHEN d.ts_ms > 0 THEN d.ts_ms ELSE 0 END AS source_ts_ms,
        d.source_db, d.source_table, d.value AS _raw_message,
        date_trunc('second', d."timestamp") AS _ingestion_time,
        d.topic AS _topic, d."partition" AS _partition, d."offset" AS _offset
    FROM decoded d JOIN sink_tasks t ON d.topic = t.topic
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY table_name, id
        ORDER BY source_ts_ms DESC, _offset DESC, _partition DESC, _topic DESC) AS version_rank
    FROM change_rows
),
latest AS (SELECT * EXCLUDE (version_rank) FROM ranked WHERE version_rank = 1),
live AS (SELECT * FROM latest WHERE is_deleted = 0)
"""

ROW_KEYS = DECODED_RECORDS + 'SELECT topic, "partition", "offset", id FROM decoded'

DELETE_FLAGS = DECODED_RECORDS + """
SELECT topic, "partition", "offset", op, CASE WHEN op = 'd' THEN 1 ELSE 0 END AS is_deleted FROM decoded
"""

VERSION_STAMPS = DECODED_RECORDS + """
SELECT topic, "partition", "offset", CASE WHEN ts_ms > 0 THEN ts_ms ELSE 0 END AS source_ts_ms FROM decoded
"""

COMMIT_STAMPS = DECODED_RECORDS + """
SELECT topic, "partition", "offset", CASE WHEN commit_ms > 0 THEN commit_ms ELSE 0 END AS commit_ts_ms FROM decoded
"""

SOURCE_LINEAGE = DECODED_RECORDS + 'SELECT topic, "partition", "offset", source_db, source_table FROM decoded'

AUDIT_COLUMNS = DECODED_RECORDS + """
SELECT topic, "partition", "offset", value AS _raw_message, date_trunc('second', "timestamp") AS _ingestion_time FROM decoded
"""

REJECTED_RECORDS = DECODED_RECORDS + """
SELECT topic, "partition", "offset", value FROM checked WHERE reason IS NOT NULL
"""

REJECTS_PER_REASON = DECODED_RECORDS + """
SELECT topic, reason, count(*) AS records FROM checked WHERE reason IS NOT NULL GROUP BY topic, reason
"""

ROW_IMAGES = DECODED_RECORDS + """
SELECT topic, "partition", "offset", image_side, image FROM decoded
"""

ROW_PAYLOADS = DECODED_RECORDS + """
SELECT topic, "partition", "offset", coalesce(CAST(image AS VARCHAR), '') AS data FROM decoded
"""

ALL_CHANGE_ROWS = CHANGE_ROWS + "SELECT * FROM change_rows"

LATEST_VERSIONS = CHANGE_ROWS + "SELECT * FROM latest"

LIVE_ROWS = CHANGE_ROWS + "SELECT * FROM live"

DELETED_KEYS = CHANGE_ROWS + """
SELECT table_name, id, source_ts_ms AS deleted_ts_ms FROM latest WHERE is_deleted = 1
"""

LIVE_ROWS_PER_TABLE = CHANGE_ROWS + """
SELECT t.table_name, coalesce(count(l.id), 0) AS rows
FROM (SELECT DISTINCT table_name FROM sink_tasks) t LEFT JOIN live l ON l.table_name = t.table_name
GROUP BY t.table_name
"""

TASK_FANOUT = CHANGE_ROWS + """
SELECT f.table_name, f.tasks, coalesce(r.rows, 0) AS rows
FROM (SELECT table_name, count(*) AS tasks FROM sink_tasks GROUP BY table_name) f
LEFT JOIN (SELECT table_name, count(*) AS rows FROM change_rows GROUP BY table_name) r USING (table_name)
"""

KEY_SPACE_COLLISIONS = CHANGE_ROWS + """
SELECT table_name, id, count(DISTINCT source_db) AS sources FROM change_rows
GROUP BY table_name, id HAVING count(DISTINCT source_db) >= 2
"""

POINT_IN_TIME_STATE = CHANGE_ROWS.replace(
    "    FROM change_rows\n),", "    FROM change_rows WHERE source_ts_ms <= 1772668800000\n),"
) + "SELECT * FROM live"

KEY_HISTORY = CHANGE_ROWS + """
SELECT *, row_number() OVER (
    PARTITION BY table_name, id ORDER BY _ingestion_time, _offset, _partition, _topic) AS seq
FROM change_rows
"""

VERSIONED_INTERVALS = CHANGE_ROWS + """,
stepped AS (
    SELECT *,
        lead(source_ts_ms) OVER w AS valid_to,
        lead(1) OVER w IS NULL AS is_current
    FROM change_rows
    WINDOW w AS (PARTITION BY table_name, id ORDER BY source_ts_ms, _offset, _partition, _topic)
)
SELECT table_name, id, _topic, _partition, _offset, source_ts_ms AS valid_from, valid_to, is_current
FROM stepped WHERE is_deleted = 0
"""

REINSERTED_KEYS = CHANGE_ROWS + """,
cd AS (
    SELECT table_name, id, op, lag(op) OVER (
        PARTITION BY table_name, id ORDER BY source_ts_ms, _offset, _partition, _topic) AS prev_op
    FROM change_rows WHERE op IN ('c', 'd')
)
SELECT table_name, id, count(*) AS times FROM cd WHERE op = 'c' AND prev_op = 'd' GROUP BY table_name, id
"""

LATE_EVENTS = CHANGE_ROWS + """,
stepped AS (
    SELECT *, max(source_ts_ms) OVER (
        PARTITION BY table_name, id, _topic, _partition ORDER BY _offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM change_rows
)
SELECT table_name, id, _topic, _partition, _offset, max_before - source_ts_ms AS lag_ms
FROM stepped WHERE max_before > source_ts_ms
"""

HOT_KEYS = DECODED_RECORDS + """,
counts AS (SELECT topic, id, count(*) AS records FROM decoded GROUP BY topic, id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY records DESC, id) AS rank FROM counts)
SELECT topic, CAST(rank AS INTEGER) AS rank, id, records FROM ranked WHERE rank <= 10
"""

DUPLICATE_DELIVERIES = """
WITH redelivered AS (
    SELECT 'redelivered' AS kind, topic, "partition", "offset", count(*) AS copies
    FROM change_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
),
positions AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM change_messages WHERE value IS NOT NULL
),
replayed AS (
    SELECT 'replayed' AS kind, topic,
        arg_min("partition", ("offset", "partition")) AS "partition",
        min("offset") AS "offset", count(DISTINCT "offset") AS copies
    FROM positions GROUP BY topic, value HAVING count(DISTINCT "offset") > 1
)
SELECT * FROM redelivered UNION ALL SELECT * FROM replayed
"""

CAPTURE_LAGS = DECODED_RECORDS + """,
lags AS (
    SELECT source_table, op, ts_ms - commit_ms AS lag_ms FROM decoded
    WHERE op IN ('c', 'u', 'd') AND ts_ms IS NOT NULL AND commit_ms IS NOT NULL
      AND json_type(value, '$.source.table') = 'VARCHAR'
)
"""

CAPTURE_LAG_STATS = CAPTURE_LAGS + """
SELECT source_table, op, count(*) AS records, min(lag_ms) AS min_lag_ms, max(lag_ms) AS max_lag_ms,
       avg(lag_ms) AS avg_lag_ms
FROM lags GROUP BY source_table, op
"""

SCHEMA_DRIFT = DECODED_RECORDS + """,
fields AS (
    SELECT source_table, unnest(json_keys(image)) AS field, CASE WHEN ts_ms > 0 THEN ts_ms END AS ts
    FROM decoded WHERE image IS NOT NULL AND json_type(value, '$.source.table') = 'VARCHAR'
)
SELECT source_table, field, count(*) AS records, min(ts) AS first_ts_ms, max(ts) AS last_ts_ms
FROM fields GROUP BY source_table, field
"""

# Typed members of a payload: text only from JSON strings, timestamps from
# ISO-8601 strings, decimals from JSON numbers.
_TEXT = "CASE WHEN json_type(nullif(data, ''), '$.{f}') = 'VARCHAR' THEN json_extract_string(nullif(data, ''), '$.{f}') END AS {f}"
_TIME = (
    "CASE WHEN json_type(nullif(data, ''), '$.{f}') = 'VARCHAR' "
    "THEN TRY_CAST(json_extract_string(nullif(data, ''), '$.{f}') AS TIMESTAMPTZ) END AS {f}"
)
_DEC = (
    "CASE WHEN json_type(nullif(data, ''), '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN TRY_CAST(json_extract_string(nullif(data, ''), '$.{f}') AS DECIMAL(8,2)) END AS {f}"
)

LIVE_CUSTOMERS_TYPED = CHANGE_ROWS + "SELECT id, source_db, " + ", ".join(
    [_TEXT.format(f="first_name"), _TEXT.format(f="last_name"), _TEXT.format(f="email"),
     _TIME.format(f="created_at"), _TIME.format(f="updated_at")]
) + " FROM live WHERE table_name = 'customers'"

LIVE_PRODUCTS_TYPED = CHANGE_ROWS + "SELECT id, " + ", ".join(
    [_TEXT.format(f="name"), _TEXT.format(f="description"), _DEC.format(f="weight"),
     _TIME.format(f="created_at"), _TIME.format(f="updated_at"), _TEXT.format(f="sku")]
) + " FROM live WHERE table_name = 'products'"

LIVE_CUSTOMER_EMAILS = CHANGE_ROWS + """
SELECT id, coalesce(CASE WHEN json_type(nullif(data, ''), '$.email') = 'VARCHAR' THEN json_extract_string(nullif(data, ''), '$.email') END, '') AS email
FROM live WHERE table_name = 'customers'
"""

NEWEST_LIVE_CUSTOMER = CHANGE_ROWS + """
SELECT id,
    CASE WHEN json_type(nullif(data, ''), '$.first_name') = 'VARCHAR' AND json_type(nullif(data, ''), '$.last_name') = 'VARCHAR'
         THEN json_extract_string(nullif(data, ''), '$.first_name') || ' ' || json_extract_string(nullif(data, ''), '$.last_name') END AS full_name
FROM live WHERE table_name = 'customers' ORDER BY id DESC LIMIT 1
"""

RECENT_CUSTOMER_CHANGES = CHANGE_ROWS + """
SELECT id,
    coalesce(CASE WHEN json_type(nullif(data, ''), '$.first_name') = 'VARCHAR' THEN json_extract_string(nullif(data, ''), '$.first_name') END, '') AS first_name,
    op, _ingestion_time
FROM change_rows WHERE table_name = 'customers'
ORDER BY _ingestion_time DESC, _offset DESC, _partition DESC, _topic DESC LIMIT 5
"""


# Members changed by updates: both images objects, absent equal to null,
# numbers compared as numbers, everything else by JSON text.
_MEMBER = "json_extract({img}, '$.\"' || field || '\"')"
FIELD_CHANGES = DECODED_RECORDS + """,
updates AS (
    SELECT topic, "partition", "offset", json_extract(value, '$.before') AS b, json_extract(value, '$.after') AS a
    FROM decoded
    WHERE op = 'u' AND json_type(value, '$.before') = 'OBJECT' AND json_type(value, '$.after') = 'OBJECT'
),
fields AS (
    SELECT topic, "partition", "offset", b, a,
        unnest(list_distinct(list_concat(json_keys(b), json_keys(a)))) AS field
    FROM updates
),
pairs AS (
    SELECT topic, "partition", "offset", field,
        CASE WHEN json_type(""" + _MEMBER.format(img="b") + """) <> 'NULL' THEN """ + _MEMBER.format(img="b") + """ END AS old_j,
        CASE WHEN json_type(""" + _MEMBER.format(img="a") + """) <> 'NULL' THEN """ + _MEMBER.format(img="a") + """ END AS new_j,
        """ + _MEMBER.format(img="b") + """ AS old_value,
        """ + _MEMBER.format(img="a") + """ AS new_value
    FROM fields
)
SELECT topic, "partition", "offset", field, CAST(old_value AS VARCHAR) AS old_value, CAST(new_value AS VARCHAR) AS new_value
FROM pairs
WHERE CASE
    WHEN old_j IS NULL OR new_j IS NULL THEN NOT (old_j IS NULL AND new_j IS NULL)
    WHEN json_type(old_j) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND json_type(new_j) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN CAST(json_extract_string(old_j, '$') AS DOUBLE) <> CAST(json_extract_string(new_j, '$') AS DOUBLE)
    ELSE CAST(old_j AS VARCHAR) <> CAST(new_j AS VARCHAR)
END
"""

# The replica at the cut (2026-03-08 00:00 UTC) read back as typed rows, and
# its differences from the source tables of that time.
REPLICA_AT_CUT = CHANGE_ROWS + """,
at_cut AS (
    SELECT * FROM change_rows
    WHERE source_ts_ms <= 1772928000000
),
cut_latest AS (
    SELECT * FROM at_cut
    QUALIFY row_number() OVER (
        PARTITION BY table_name, id ORDER BY source_ts_ms DESC, _offset DESC, _partition DESC, _topic DESC) = 1
),
cut_live AS (
    SELECT * FROM cut_latest WHERE is_deleted = 0 AND (table_name <> 'customers' OR source_db = 'inventory')
),
replica_customers AS (
    SELECT id, """ + ", ".join(
    [_TEXT.format(f="first_name"), _TEXT.format(f="last_name"), _TEXT.format(f="email"),
     _TIME.format(f="created_at"), _TIME.format(f="updated_at")]
) + """ FROM cut_live WHERE table_name = 'customers'
),
replica_products AS (
    SELECT id, """ + ", ".join(
    [_TEXT.format(f="name"), _TEXT.format(f="description"), _DEC.format(f="weight"),
     _TIME.format(f="created_at"), _TIME.format(f="updated_at"), _TEXT.format(f="sku")]
) + """ FROM cut_live WHERE table_name = 'products'
),
customer_status AS (
    SELECT coalesce(s.id, r.id) AS id,
        CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra'
             WHEN s.first_name IS DISTINCT FROM r.first_name OR s.last_name IS DISTINCT FROM r.last_name
               OR s.email IS DISTINCT FROM r.email OR date_trunc('second', s.created_at) IS DISTINCT FROM date_trunc('second', r.created_at)
               OR date_trunc('second', s.updated_at) IS DISTINCT FROM date_trunc('second', r.updated_at) THEN 'different' END AS status
    FROM customer_snapshot_b s FULL OUTER JOIN replica_customers r ON s.id = r.id
),
product_status AS (
    SELECT coalesce(s.id, r.id) AS id,
        CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra'
             WHEN s.name IS DISTINCT FROM r.name OR s.description IS DISTINCT FROM r.description
               OR s.weight IS DISTINCT FROM r.weight OR date_trunc('second', s.created_at) IS DISTINCT FROM date_trunc('second', r.created_at)
               OR date_trunc('second', s.updated_at) IS DISTINCT FROM date_trunc('second', r.updated_at) OR s.sku IS DISTINCT FROM r.sku THEN 'different' END AS status
    FROM product_snapshot_b s FULL OUTER JOIN replica_products r ON s.id = r.id
)
"""

CUSTOMER_SYNC_DIFF = REPLICA_AT_CUT + "SELECT id, status FROM customer_status WHERE status IS NOT NULL"

SYNC_CHECK = REPLICA_AT_CUT + """
SELECT 'customers' AS table_name, id, status FROM customer_status WHERE status IS NOT NULL
UNION ALL
SELECT 'products' AS table_name, id, status FROM product_status WHERE status IS NOT NULL
"""


# Jobs whose outputs carry JSON text in the listed columns.
JSON_COLUMNS = {
    "row_image": ["image"],
    "row_json": ["data"],
    "normalize_changes": ["data"],
    "latest_version": ["data"],
    "live_rows": ["data"],
    "replica_current_state": ["data"],
    "point_in_time_state": ["data"],
    "key_history": ["data"],
    "field_level_changes": ["old_value", "new_value"],
}

# Job name -> SQL stating its result.
BY_JOB = {
    "row_key": ROW_KEYS,
    "delete_flag": DELETE_FLAGS,
    "version_stamp": VERSION_STAMPS,
    "version_stamp_commit": COMMIT_STAMPS,
    "source_lineage": SOURCE_LINEAGE,
    "audit_columns": AUDIT_COLUMNS,
    "malformed_reject": REJECTED_RECORDS,
    "rejected_summary": REJECTS_PER_REASON,
    "row_image": ROW_IMAGES,
    "row_json": ROW_PAYLOADS,
    "normalize_changes": ALL_CHANGE_ROWS,
    "latest_version": LATEST_VERSIONS,
    "live_rows": LIVE_ROWS,
    "replica_current_state": LIVE_ROWS,
    "point_in_time_state": POINT_IN_TIME_STATE,
    "deleted_keys": DELETED_KEYS,
    "row_count": LIVE_ROWS_PER_TABLE,
    "task_fanout": TASK_FANOUT,
    "key_space_collisions": KEY_SPACE_COLLISIONS,
    "key_history": KEY_HISTORY,
    "versioned_intervals": VERSIONED_INTERVALS,
    "reinserted_keys": REINSERTED_KEYS,
    "late_events": LATE_EVENTS,
    "hot_keys": HOT_KEYS,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "capture_lag_stats": CAPTURE_LAG_STATS,
    "schema_drift": SCHEMA_DRIFT,
    "live_customers_typed": LIVE_CUSTOMERS_TYPED,
    "live_products_typed": LIVE_PRODUCTS_TYPED,
    "typed_rows": LIVE_PRODUCTS_TYPED,
    "json_extract_string": LIVE_CUSTOMER_EMAILS,
    "latest_row": NEWEST_LIVE_CUSTOMER,
    "recent_changes": RECENT_CUSTOMER_CHANGES,
    "field_level_changes": FIELD_CHANGES,
    "replica_diff": CUSTOMER_SYNC_DIFF,
    "replica_sync_check": SYNC_CHECK,
}
