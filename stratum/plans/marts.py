"""Sales lines with their dimension attributes, the common input of the reports.

The fact rows are built exactly as ``fact_sales`` (one left lookup per
dimension, rows multiplied by repeated dimension rows), carrying the
attributes reports group by, so no report joins a dimension a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.lookup import dealt_lookup, large_keys, left_lookup
from ..sources.warehouse import Warehouse
from . import gold as G
from . import silver as S
from .layers import silver_tables

PRODUCT_ATTRIBUTES = ("product_name", "category", "subcategory", "cost")
BY_CUSTOMER = "by_customer"
CUSTOMER_ATTRIBUTES = ("country", "gender", "marital_status", "birthdate")


def sales_lines_from(silver: dict[str, DataFrame], product_keys: bool = False) -> DataFrame:
    """fact_sales rows with customer_id, product_number, ``customer_matched``, ``product_matched``
    and product / customer attributes.

    Unnumbered dimension rows give the fact exactly the same rows as the
    numbered ones, so only ``product_keys=True`` (for reports that output
    ``product_key``) pays for numbering products; customer keys are never
    needed by a report, which saves a global sort of the customer dimension.
    """
    customers = G.customer_rows(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])
    if product_keys:
        products = G.dim_products(silver["crm_prd_info"], silver["erp_cat_g1v2"])
    else:
        products = G.product_rows(silver["crm_prd_info"], silver["erp_cat_g1v2"]).withColumn(
            "product_key", F.lit(None).cast("bigint"))
    products = products.withColumn("_p_hit", F.lit(True))
    customers = customers.withColumn("_c_hit", F.lit(True))
    lines = left_lookup(silver["crm_sales_details"], products, "sls_prd_key", "product_number",
                        ["product_key", "_p_hit", *PRODUCT_ATTRIBUTES])
    # A house account can hold a tenth of all lines.
    lines = dealt_lookup(lines, customers, "sls_cust_id", "customer_id", ["_c_hit", *CUSTOMER_ATTRIBUTES],
                         large_keys(silver["crm_sales_details"], "sls_cust_id"), ["sls_ord_num", "sls_prd_key"])
    return _report_columns(lines)


def _report_columns(lines: DataFrame) -> DataFrame:
    """What reports see of silver sales lines that have found their product and customer."""
    customer_matched = F.coalesce(F.col("_c_hit"), F.lit(False))
    return lines.select(
        F.col("sls_ord_num").alias("order_number"), "product_key",
        F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"), F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"),
        F.coalesce(F.col("_p_hit"), F.lit(False)).alias("product_matched"),
        customer_matched.alias("customer_matched"),
        F.when(customer_matched, F.col("sls_cust_id")).alias("customer_id"),
        F.when(F.col("_p_hit"), F.col("sls_prd_key")).alias("product_number"),
        *PRODUCT_ATTRIBUTES, *CUSTOMER_ATTRIBUTES)


def store_by_customer(wh: Warehouse, buckets: int, part_lines: int = 1_000_000) -> None:
    """Store silver sales lines and customers so that reports join them without a shuffle.

    Both are dealt into ``buckets`` by customer and part.  Only customers with more than
    ``part_lines`` lines have several parts: their lines are spread over these, and their
    attributes stand in each, so that no bucket holds all lines of a large account.  Both
    tables switch together.
    """
    sales = wh.read("silver", "crm_sales_details")
    customers = G.customer_rows(*(wh.read("silver", table) for table in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")))
    large = sales.groupBy("sls_cust_id").agg(F.ceil(F.count("*") / part_lines).alias("parts")).where("parts > 1")
    large = large.select(F.col("sls_cust_id").alias("large_id"), "parts")
    slot = wh.next_publication("silver", BY_CUSTOMER)
    # Lines without a customer id match nobody and may lie anywhere.
    parts = F.when(F.col("sls_cust_id").isNull(), buckets).otherwise(F.coalesce("parts", F.lit(1)))
    lines = sales.join(large, F.col("sls_cust_id") == F.col("large_id"), "left").withColumn(
        "part", F.pmod(F.xxhash64("sls_ord_num", "sls_prd_key"), parts)).select(*sales.columns, "part")
    attributes = customers.join(large, F.col("customer_id") == F.col("large_id"), "left").select(
        F.col("customer_id").alias("sls_cust_id"), *CUSTOMER_ATTRIBUTES, F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    for name, rows in {"sales_by_customer": lines, "customers_by_sales": attributes}.items():
        wh.write_slot("silver", name, slot, rows, buckets=(buckets, ("sls_cust_id", "part")))
    wh.publish("silver", BY_CUSTOMER, slot, {"sales_by_customer": tuple(lines.columns), "customers_by_sales": tuple(attributes.columns)})


def stored_sales_lines(wh: Warehouse) -> DataFrame:
    """The lines of :func:`sales_lines` (without product keys) from the tables that :func:`store_by_customer` keeps."""
    lines = wh.read("silver", "sales_by_customer").join(
        wh.read("silver", "customers_by_sales").withColumn("_c_hit", F.lit(True)), ["sls_cust_id", "part"], "left")
    products = G.product_rows(wh.read("silver", "crm_prd_info"), wh.read("silver", "erp_cat_g1v2")).withColumn("_p_hit", F.lit(True))
    lines = left_lookup(lines, products, "sls_prd_key", "product_number", ["_p_hit", *PRODUCT_ATTRIBUTES])
    return _report_columns(lines.withColumn("product_key", F.lit(None).cast("bigint")))


def sales_lines(spark: SparkSession, root: str, as_of: str | None = S.DEFAULT_AS_OF,
                product_keys: bool = False) -> DataFrame:
    """Sales lines with dimension attributes from the delivered feeds under ``root``."""
    return sales_lines_from(silver_tables(spark, root, as_of), product_keys)


def product_dimension(spark: SparkSession, root: str, as_of: str | None = S.DEFAULT_AS_OF) -> DataFrame:
    """The numbered product dimension from the delivered feeds under ``root``."""
    silver = silver_tables(spark, root, as_of)
    return G.dim_products(silver["crm_prd_info"], silver["erp_cat_g1v2"])


def product_rows(spark: SparkSession, root: str, as_of: str | None = S.DEFAULT_AS_OF) -> DataFrame:
    """Current product rows with category attributes, unnumbered."""
    silver = silver_tables(spark, root, as_of)
    return G.product_rows(silver["crm_prd_info"], silver["erp_cat_g1v2"])


# DuckDB: the same lines, from the gold tables ({as_of} to fill).
SALES_LINES_CTES_SQL = G.GOLD_CTES_SQL + """,
sales_lines AS (
  SELECT f.*, c.customer_id, p.product_name, p.category, p.subcategory, p.cost,
         c.country, c.gender, c.marital_status, c.birthdate
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
  LEFT JOIN dim_products p ON f.product_key = p.product_key)"""
