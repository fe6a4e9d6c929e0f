"""Approximate reports: cheap at scale, with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import month_start
from ..operators import sketches as K
from ..sources.tables import CRM_SALES, read_table
from .layers import silver_tables


def approx_distinct_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customer ids per order month (HyperLogLog++, relative error about 1%,
    within 5% in practice); months are exact.
    """
    sales = silver_tables(spark, root)[CRM_SALES].where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_cust_id").isNotNull())
    return K.approx_distinct_by(sales, [month_start("sls_order_dt").alias("month")], "sls_cust_id",
                                "customers", rsd=0.01)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of order value per year of the order's first date.

    Orders are first summed per order number (a partial aggregate, so no
    order gathers its lines in one place), then summarized per year.
    """
    sales = silver_tables(spark, root)[CRM_SALES]
    orders = (sales.groupBy("sls_ord_num")
                   .agg(F.coalesce(F.sum("sls_sales"), F.lit(0)).alias("value"),
                        F.min("sls_order_dt").alias("first_date"))
                   .where(F.col("first_date").isNotNull()))
    q = K.approx_quantiles_by(orders, [F.year("first_date").cast("int").alias("year")], "value",
                              [0.5, 0.9], ["p50", "p90"], accuracy=10000)
    return q.select("year", F.col("_n").cast("bigint").alias("orders"), F.col("p50").cast("bigint"),
                    F.col("p90").cast("bigint"))


def approx_top_products(spark: SparkSession, root: str, phi: float = 0.01) -> DataFrame:
    """Products with at least ``phi`` of all order lines, with estimated line counts (one sketch,
    error at most 0.001 of the lines).
    """
    return K.heavy_hitters(read_table(spark, root, CRM_SALES), "sls_prd_key", phi=phi, max_error=0.001,
                           name="lines")
