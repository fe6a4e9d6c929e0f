"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
          "erp_loc_a101", "erp_cat_g1v2", "feed_files", "loaded_files", "landed_lines")


def duck_rows(root: str, sql: str, layers: str | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for layer in os.listdir(layers) if layers else ():
        con.execute(f"CREATE SCHEMA {layer}")
        for t in os.listdir(os.path.join(layers, layer)):
            con.execute(f"CREATE VIEW {layer}.{t} AS SELECT * FROM read_parquet('{layers}/{layer}/{t}/*.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same(df, root: str, sql: str, layers: str | None = None):
    """Spark DataFrame and DuckDB SQL give the same multiset of rows and columns."""
    spark_cols = df.columns
    spark_rows = [tuple(r) for r in df.collect()]
    duck_cols, duck = duck_rows(root, sql, layers)
    assert [c.lower() for c in spark_cols] == [c.lower() for c in duck_cols], (spark_cols, duck_cols)
    a, b = normalized(spark_rows), normalized(duck)
    if a != b:
        only_spark = list((a - b).elements())[:10]
        only_duck = list((b - a).elements())[:10]
        raise AssertionError(
            f"rows differ: spark={sum(a.values())} duck={sum(b.values())}\n"
            f"only in spark: {only_spark}\nonly in duckdb: {only_duck}")
