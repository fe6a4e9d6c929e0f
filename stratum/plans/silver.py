"""Silver layer: cleansed and conformed copies of the six bronze feeds.

Each builder takes the bronze DataFrame and returns the silver DataFrame in
the silver column order.  Only customers (newest row per id) and products
(rebuilt end dates) need a shuffle; the other four are row-by-row projections
that stay inside one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cleanse as C
from ..operators.history import close_validity, drop_null_keys, latest_per_key

DEFAULT_AS_OF = "2026-01-01"

CUSTOMER_TIEBREAK = ("cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr")


def newest_customer_rows(bronze: DataFrame) -> DataFrame:
    """The newest row per cst_id (NULL ids form one group): latest create date,
    a NULL date counting as later than any date; remaining ties broken by the
    other columns so the choice is reproducible."""
    return latest_per_key(bronze, ["cst_id"], F.col("cst_create_date").desc_nulls_first(),
                          [F.col(c).asc_nulls_last() for c in CUSTOMER_TIEBREAK])


def silver_customers(bronze: DataFrame) -> DataFrame:
    """One row per non-NULL customer id with trimmed names and decoded codes."""
    newest = newest_customer_rows(drop_null_keys(bronze, ["cst_id"]))
    return newest.select(
        "cst_id", "cst_key",
        C.trim_spaces("cst_firstname").alias("cst_firstname"),
        C.trim_spaces("cst_lastname").alias("cst_lastname"),
        C.decode_codes("cst_marital_status", C.MARITAL_STATUS_CODES).alias("cst_marital_status"),
        C.decode_codes("cst_gndr", C.GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
    )


def product_versions(bronze: DataFrame) -> DataFrame:
    """Every product row with its rebuilt end date in ``prd_end_dt_rebuilt``.

    Versions are grouped by the full raw key; equal starts are ordered by
    prd_id (rows sharing a prd_id are exact copies).
    """
    return close_validity(bronze, ["prd_key"], "prd_start_dt", "prd_end_dt_rebuilt",
                          [F.col("prd_id").asc_nulls_last()])


def silver_products(bronze: DataFrame) -> DataFrame:
    """Split key, default cost, decoded line, rebuilt end date; every row kept."""
    return product_versions(bronze).select(
        "prd_id",
        C.category_id("prd_key").alias("cat_id"),
        C.product_number("prd_key").alias("prd_key"),
        "prd_nm",
        C.default_nulls("prd_cost", 0).cast("bigint").alias("prd_cost"),
        C.decode_codes("prd_line", C.PRODUCT_LINE_CODES).alias("prd_line"),
        "prd_start_dt",
        F.col("prd_end_dt_rebuilt").alias("prd_end_dt"),
    )


def silver_sales(bronze: DataFrame) -> DataFrame:
    """Parsed dates and repaired amounts; both repairs read the raw row."""
    return bronze.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        C.parse_int_date("sls_order_dt").alias("sls_order_dt"),
        C.parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        C.parse_int_date("sls_due_dt").alias("sls_due_dt"),
        C.repair_amount("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        C.repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
    )


def silver_demographics(bronze: DataFrame, as_of: str | None = DEFAULT_AS_OF) -> DataFrame:
    """Legacy prefix removed, future birth dates dropped, gender standardized."""
    return bronze.select(
        C.strip_prefix("cid").alias("cid"),
        C.null_future_dates("bdate", as_of).alias("bdate"),
        C.decode_synonyms("gen", C.ERP_GENDER_SYNONYMS).alias("gen"),
    )


def silver_locations(bronze: DataFrame) -> DataFrame:
    """Dashes removed from ids, countries normalized."""
    return bronze.select(
        C.strip_separator("cid").alias("cid"),
        C.normalize_aliases("cntry", C.COUNTRY_ALIASES).alias("cntry"),
    )


def silver_categories(bronze: DataFrame) -> DataFrame:
    """The category master, unchanged."""
    return bronze.select("id", "cat", "subcat", "maintenance")


BUILDERS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_cat_g1v2": silver_categories,
}


# Reference SQL of reports reads the silver tables as they are stored, under these names.
SILVER_NAMES = {"silver_customers": "crm_cust_info", "silver_products": "crm_prd_info", "silver_sales": "crm_sales_details",
                "silver_demographics": "erp_cust_az12", "silver_locations": "erp_loc_a101", "silver_categories": "erp_cat_g1v2"}
SILVER_CTES_SQL = ",\n".join(f"{name} AS (SELECT * FROM silver.{table})" for name, table in SILVER_NAMES.items())
