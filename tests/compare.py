"""Compare a Spark job's result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb

TABLES = [
    "change_messages",
    "sink_tasks",
    "customer_snapshot_a",
    "customer_snapshot_b",
    "product_snapshot_a",
    "product_snapshot_b",
]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _exact_number(text: str) -> decimal.Decimal:
    """JSON numbers compared by value: 2.50, 2.5 and 25E-1 are equal."""
    return decimal.Decimal(text).normalize()


def _norm_value(v, is_json: bool):
    if v is None:
        return None
    if is_json:
        if v == "":
            return ""
        parsed = json.loads(v, parse_float=_exact_number, parse_int=_exact_number)
        return json.dumps(parsed, sort_keys=True, default=str)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else v
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, bool):
        return v
    return v


def normalise(rows, columns: list[str], json_columns: list[str]) -> list[tuple]:
    flags = [c in json_columns for c in columns]
    out = [tuple(_norm_value(v, f) for v, f in zip(r, flags)) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, tables_dir: str, sql: str, json_columns: list[str] | None = None) -> tuple[bool, str]:
    json_columns = json_columns or []
    cols = spark_df.columns
    spark_rows = [tuple(r) for r in spark_df.collect()]
    dcols, drows = duckdb_rows(tables_dir, sql)
    if [c.lower() for c in dcols] != [c.lower() for c in cols]:
        return False, f"columns differ: spark={cols} duckdb={dcols}"
    a = normalise(spark_rows, cols, json_columns)
    b = normalise(drows, cols, json_columns)
    if a == b:
        return True, f"{len(a)} rows equal"
    sa, sb = set(a), set(b)
    only_a = sorted(sa - sb, key=str)[:3]
    only_b = sorted(sb - sa, key=str)[:3]
    return False, f"spark={len(a)} duckdb={len(b)}; only spark: {only_a}; only duckdb: {only_b}"
