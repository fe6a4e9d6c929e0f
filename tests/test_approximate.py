"""Approximate reports stay within their stated error against exact answers."""

import random

from pyspark.sql import functions as F

from stratum.operators.sketches import heavy_hitters
from stratum.plans import approx
from stratum.plans.layers import silver_tables


def test_heavy_hitters_bounds_on_skewed_keys(spark):
    random.seed(11)
    # One key holds a third of the rows; the rest follow a long tail.
    keys = ["hot"] * 3000 + [f"k{int(random.paretovariate(1.2))}" for _ in range(6000)]
    df = spark.createDataFrame([(k,) for k in keys], "p string").repartition(9)
    n = len(keys)
    exact = {}
    for k in keys:
        exact[k] = exact.get(k, 0) + 1
    phi = 0.01
    got = {r.p: r.lines for r in heavy_hitters(df, "p", phi=phi, name="lines").collect()}
    for k, c in exact.items():
        if c >= phi * n:
            assert k in got
    for k, est in got.items():
        assert exact[k] >= 0.9 * phi * n
        assert abs(est - exact[k]) <= 0.001 * n


def test_approx_reports_against_exact(spark, sf01):
    sales = silver_tables(spark, sf01)["crm_sales_details"]
    exact_months = {r.month: r.c for r in sales.where("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL")
                    .groupBy(F.trunc("sls_order_dt", "month").alias("month"))
                    .agg(F.count_distinct("sls_cust_id").alias("c")).collect()}
    est = {r.month: r.customers for r in approx.approx_distinct_customers_by_month(spark, sf01).collect()}
    assert set(est) == set(exact_months)
    for m, c in exact_months.items():
        assert abs(est[m] - c) <= 0.05 * c

    orders = (sales.groupBy("sls_ord_num").agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("v"),
                                                F.min("sls_order_dt").alias("d"))
              .where("d IS NOT NULL").select(F.year("d").alias("y"), "v").collect())
    by_year = {}
    for r in orders:
        by_year.setdefault(r.y, []).append(r.v)
    for r in approx.approx_order_value_quantiles(spark, sf01).collect():
        values = sorted(by_year[r.year])
        n = len(values)
        assert r.orders == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1

    raw = spark.read.parquet(f"{sf01}/crm_sales_details.parquet")
    n = raw.count()
    exact = {r.sls_prd_key: r.c for r in raw.groupBy("sls_prd_key").agg(F.count("*").alias("c")).collect()}
    got = {r.sls_prd_key: r.lines for r in approx.approx_top_products(spark, sf01).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())
