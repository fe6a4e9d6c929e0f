"""Basket analysis, customer clustering and revenue forecasting."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import as_date, month_start
from ..operators.baskets import frequent_pairs
from ..operators.clustering import kmeans_segments
from ..operators.forecast import forecast_by_group
from ..session import stage_path
from ..sources.tables import CRM_SALES, read_table
from . import gold as G
from . import silver as S
from .layers import silver_tables

AS_OF = S.DEFAULT_AS_OF


def product_pairs_in_orders(spark: SparkSession, root: str, min_orders: int = 5) -> DataFrame:
    """Pairs of product numbers bought in the same order, with support and confidence.

    Only orders and products with both numbers count.
    """
    sales = read_table(spark, root, CRM_SALES).select("sls_ord_num", "sls_prd_key")
    total = sales.select(F.count_distinct("sls_ord_num")).first()[0]
    pairs = frequent_pairs(sales, "sls_ord_num", "sls_prd_key", min_orders)
    return pairs.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("baskets").alias("orders"),
        (F.col("baskets") / F.lit(float(max(total, 1)))).alias("support"),
        (F.col("baskets") / F.col("baskets_a")).alias("confidence_a_to_b"))


def customer_behaviour(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Recency (days), frequency (orders) and spend of every CRM customer with dated sales."""
    silver = silver_tables(spark, root, as_of)
    sales = silver[CRM_SALES].where(F.col("sls_order_dt").isNotNull())
    ids = silver["crm_cust_info"].select(F.col("cst_id").alias("sls_cust_id"))
    per = (sales.groupBy("sls_cust_id")
                .agg(F.max("sls_order_dt").alias("last_order"),
                     F.count_distinct("sls_ord_num").alias("frequency"),
                     F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("monetary")))
    # Ids are unique.  Spark would move a semi join before the grouping, where one task gets all lines of a large account.
    per = per.join(ids, "sls_cust_id")
    return per.select(F.col("sls_cust_id").alias("customer_id"),
                      F.datediff(as_date(as_of), F.col("last_order")).cast("int").alias("recency_days"),
                      F.col("frequency").cast("bigint"), F.col("monetary").cast("bigint"))


def customer_kmeans_segments(spark: SparkSession, root: str, k: int = 4, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """k behaviour segments by recency, log frequency and log spend (standardized).  The clustering stops
    when no centre moves, or after ``max_iter`` steps."""
    # Scaling and every step of the clustering read the customers again, so they are stored once.
    path = stage_path(spark, "customer-behaviour")
    customer_behaviour(spark, root).write.parquet(path)
    return kmeans_segments(spark.read.parquet(path), ["recency_days", "frequency", "monetary"], k=k, seed=seed,
                           log_columns=["frequency", "monetary"], max_iter=max_iter)


def monthly_category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per category and order month, over the order lines matched to current products."""
    silver = silver_tables(spark, root)
    products = G.product_rows(silver["crm_prd_info"], silver["erp_cat_g1v2"]).select(
        "product_number", "category")
    sales = silver[CRM_SALES].where(F.col("sls_order_dt").isNotNull())
    joined = sales.join(products, sales["sls_prd_key"] == products["product_number"], "left")
    return (joined.groupBy(F.coalesce("category", F.lit("n/a")).alias("category"),
                           month_start("sls_order_dt").alias("month"))
                  .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("double").alias("revenue")))


def monthly_sales_forecast(spark: SparkSession, root: str, horizon: int = 3, as_of: str = AS_OF) -> DataFrame:
    """Revenue per category in the ``horizon`` months from that of ``as_of`` on (trend plus month-of-year
    season), learnt from the months before it."""
    start = dt.date.fromisoformat(as_of).replace(day=1)
    history = monthly_category_revenue(spark, root).where(F.col("month") < F.lit(start))
    return forecast_by_group(history, "category", "month", "revenue", horizon, last=start - dt.timedelta(days=1))


# Reference SQL (DuckDB): pairs by a self-join of distinct (order, product) rows.
PRODUCT_PAIRS_IN_ORDERS_SQL = """
WITH op AS (SELECT DISTINCT sls_ord_num, sls_prd_key FROM crm_sales_details),
n AS (SELECT count(DISTINCT sls_ord_num) AS n FROM crm_sales_details),
single AS (SELECT sls_prd_key, count(*) AS c FROM op GROUP BY 1),
pairs AS (SELECT a.sls_prd_key AS product_a, b.sls_prd_key AS product_b, count(*) AS orders
          FROM op a JOIN op b ON a.sls_ord_num = b.sls_ord_num AND a.sls_prd_key < b.sls_prd_key
          GROUP BY 1, 2 HAVING count(*) >= {min_orders})
SELECT product_a, product_b, orders, orders * 1.0 / n.n AS support, orders * 1.0 / s.c AS confidence_a_to_b
FROM pairs, n, single s WHERE s.sls_prd_key = pairs.product_a
"""
