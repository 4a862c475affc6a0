"""Row comparison of Spark results with DuckDB reference results."""

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ("containers", "descriptors", "inventory", "container_transactions",
          "inventory_transactions", "audits", "audit_lines", "baseline_snapshots",
          "audit_groups", "descriptor_pages", "planned_bins", "stock_history")


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _value(v):
    if isinstance(v, dt.datetime):
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, (float, Decimal)):
        f = float(v)
        return ("num", None if math.isnan(f) else round(f, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _value(x)) for k, x in v.items()))
    return v


def normalise(rows):
    return Counter(tuple(_value(v) for v in row) for row in rows)


def assert_same_rows(spark_df, con, sql):
    got = normalise(tuple(r) for r in spark_df.collect())
    want = normalise(con.sql(sql).fetchall())
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
