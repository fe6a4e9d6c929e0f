"""Gold layer: the star schema of two dimensions and one sales fact.

Dimension rows are numbered with dense surrogate keys after their joins and
filters, as the keys are defined over the joined rows.  The fact looks both
keys up with left joins, so an order line survives without a match and is
multiplied by repeated dimension rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import as_date
from ..functions.cleanse import prefer_source
from ..operators.history import current_rows
from ..operators.keys import dense_key
from ..operators.lookup import left_lookup
from ..operators.projection import project_rename
from . import silver as S

DIM_CUSTOMER_COLUMNS = ("customer_key", "customer_id", "customer_number", "first_name",
                        "last_name", "country", "marital_status", "gender", "birthdate",
                        "create_date")
DIM_PRODUCT_COLUMNS = ("product_key", "product_id", "product_number", "product_name",
                       "category_id", "category", "subcategory", "maintenance", "cost",
                       "product_line", "start_date")
FACT_COLUMNS = ("order_number", "product_key", "customer_key", "order_date", "shipping_date",
                "due_date", "sales_amount", "quantity", "price")
# Silver sales column -> published fact column, in published order.
FACT_NAMES = {"sls_ord_num": "order_number", "product_key": "product_key", "customer_key": "customer_key",
              "sls_order_dt": "order_date", "sls_ship_dt": "shipping_date", "sls_due_dt": "due_date",
              "sls_sales": "sales_amount", "sls_quantity": "quantity", "sls_price": "price"}


def _asc(*names: str) -> list[Column]:
    return [F.col(n).asc_nulls_last() for n in names]


# Total orders behind the surrogate keys: the business order first, then the
# remaining columns so that ties resolve the same way on every run.
CUSTOMER_KEY_ORDER = ("customer_id", "country", "gender", "birthdate")
PRODUCT_KEY_ORDER = ("start_date", "product_number", "product_id", "category_id", "product_name",
                     "cost", "product_line")


def customer_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers joined to ERP demographics and locations, unnumbered."""
    demo = demographics.select(F.col("cid").alias("_demo_cid"), F.col("bdate").alias("_bdate"),
                               F.col("gen").alias("_erp_gen"))
    loc = locations.select(F.col("cid").alias("_loc_cid"), F.col("cntry").alias("_cntry"))
    joined = (customers
              .join(demo, customers["cst_key"] == demo["_demo_cid"], "left")
              .join(loc, customers["cst_key"] == loc["_loc_cid"], "left"))
    return joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("_cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        prefer_source("cst_gndr", "_erp_gen").alias("gender"),
        F.col("_bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def product_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current silver products with their category attributes, unnumbered."""
    current = current_rows(products, "prd_end_dt")
    with_cat = left_lookup(current, categories, "cat_id", "id", ["cat", "subcat", "maintenance"])
    return with_cat.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with a dense key by customer id."""
    rows = customer_rows(customers, demographics, locations)
    keyed = dense_key(rows, _asc(*CUSTOMER_KEY_ORDER), "customer_key")
    return keyed.select(*DIM_CUSTOMER_COLUMNS)


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension of current versions with a dense key by start date
    (NULL last) and product number."""
    rows = product_rows(products, categories)
    keyed = dense_key(rows, _asc(*PRODUCT_KEY_ORDER), "product_key")
    return keyed.select(*DIM_PRODUCT_COLUMNS)


def fact_sales(sales: DataFrame, products_dim: DataFrame, customers_dim: DataFrame) -> DataFrame:
    """Every silver order line with the surrogate keys of its product and customer."""
    with_product = left_lookup(sales, products_dim, "sls_prd_key", "product_number",
                               ["product_key"])
    with_customer = left_lookup(with_product, customers_dim, "sls_cust_id", "customer_id",
                                ["customer_key"])
    return project_rename(with_customer, FACT_NAMES)


# The stored fact is partitioned by the first day of the shipping month.
SHIP_MONTH = "ship_month"


def ship_month() -> Column:
    """First day of the shipping month, the partition column of the stored fact."""
    return F.trunc(F.col("shipping_date"), "month")


def rows_since(df: DataFrame, column: str, cutoff: str) -> DataFrame:
    """Rows whose ``column`` is on or after ``cutoff`` (NULL excluded)."""
    return df.where(F.col(column) >= as_date(cutoff))


@dataclass
class Star:
    """The three gold tables built from the six silver tables."""
    dim_customers: DataFrame
    dim_products: DataFrame
    fact_sales: DataFrame


def build_star(silver: dict[str, DataFrame]) -> Star:
    """Dimensions are numbered (and staged) first, so the fact uses their keys."""
    customers = dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"],
                              silver["erp_loc_a101"])
    products = dim_products(silver["crm_prd_info"], silver["erp_cat_g1v2"])
    fact = fact_sales(silver["crm_sales_details"], products, customers)
    return Star(customers, products, fact)


# Reference SQL of reports reads the published gold tables, beside the silver ones.
GOLD_CTES_SQL = S.SILVER_CTES_SQL + "".join(
    f",\n{name} AS (SELECT * FROM gold.{name})" for name in ("dim_customers", "dim_products", "fact_sales"))
