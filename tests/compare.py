"""Order-insensitive comparison of query results from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a, b = normalized(spark_rows), normalized(duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nreference-only {sum((b - a).values())}: {only_b}"


def duck_rows(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("raw_pings", "ping_lines", "truck_details", "truck_roster", "run_params"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()
