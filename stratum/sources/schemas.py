"""The six feeds: file names, column order, types and declared widths.

Bronze tables keep the source types; silver changes two things (a category
id column on products, real dates on sales).  Widths are the declared
``varchar(n)`` sizes that a bronze load enforces on every text field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {"bigint": T.LongType(), "string": T.StringType(), "date": T.DateType()}


@dataclass(frozen=True)
class Column:
    name: str
    type: str          # "bigint", "string" or "date"
    width: int | None = None   # maximum characters of a string field


@dataclass(frozen=True)
class Feed:
    table: str          # bronze / silver table name
    file_name: str      # delivered file name, matched after the last '/'
    system: str         # "crm" or "erp"
    columns: tuple[Column, ...]
    load_name: str      # short name used by load reports

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, _TYPES[c.type], True) for c in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"{c.name} {c.type}" for c in self.columns)


CUSTOMERS = Feed("crm_cust_info", "cust_info.csv", "crm", (
    Column("cst_id", "bigint"),
    Column("cst_key", "string", 25),
    Column("cst_firstname", "string", 30),
    Column("cst_lastname", "string", 30),
    Column("cst_marital_status", "string", 30),
    Column("cst_gndr", "string", 30),
    Column("cst_create_date", "date"),
), "customers")

PRODUCTS = Feed("crm_prd_info", "prd_info.csv", "crm", (
    Column("prd_id", "bigint"),
    Column("prd_key", "string", 50),
    Column("prd_nm", "string", 50),
    Column("prd_cost", "bigint"),
    Column("prd_line", "string", 50),
    Column("prd_start_dt", "date"),
    Column("prd_end_dt", "date"),
), "products")

SALES = Feed("crm_sales_details", "sales_details.csv", "crm", (
    Column("sls_ord_num", "string", 25),
    Column("sls_prd_key", "string", 25),
    Column("sls_cust_id", "bigint"),
    Column("sls_order_dt", "bigint"),
    Column("sls_ship_dt", "bigint"),
    Column("sls_due_dt", "bigint"),
    Column("sls_sales", "bigint"),
    Column("sls_quantity", "bigint"),
    Column("sls_price", "bigint"),
), "sales")

DEMOGRAPHICS = Feed("erp_cust_az12", "CUST_AZ12.csv", "erp", (
    Column("cid", "string", 50),
    Column("bdate", "date"),
    Column("gen", "string", 20),
), "demographics")

LOCATIONS = Feed("erp_loc_a101", "LOC_A101.csv", "erp", (
    Column("cid", "string", 50),
    Column("cntry", "string", 20),
), "locations")

CATEGORIES = Feed("erp_cat_g1v2", "PX_CAT_G1V2.csv", "erp", (
    Column("id", "string", 50),
    Column("cat", "string", 50),
    Column("subcat", "string", 50),
    Column("maintenance", "string", 50),
), "categories")

# Every feed, in the fixed order of a bronze run.
BRONZE_ORDER = (CUSTOMERS, PRODUCTS, SALES, CATEGORIES, DEMOGRAPHICS, LOCATIONS)
# Every feed, in the fixed order of a silver run.
SILVER_ORDER = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)
FEEDS = {f.table: f for f in BRONZE_ORDER}
FEEDS_BY_FILE = {f.file_name: f for f in BRONZE_ORDER}

# Silver column lists: products gain cat_id second; sales dates become dates.
SILVER_COLUMNS = {
    CUSTOMERS.table: CUSTOMERS.columns,
    PRODUCTS.table: (PRODUCTS.columns[0], Column("cat_id", "string", 50)) + PRODUCTS.columns[1:],
    SALES.table: SALES.columns[:3] + tuple(Column(c.name, "date") for c in SALES.columns[3:6])
    + SALES.columns[6:],
    DEMOGRAPHICS.table: DEMOGRAPHICS.columns,
    LOCATIONS.table: LOCATIONS.columns,
    CATEGORIES.table: CATEGORIES.columns,
}


def silver_schema(table: str) -> T.StructType:
    """The Spark schema of a silver table."""
    return T.StructType([T.StructField(c.name, _TYPES[c.type], True) for c in SILVER_COLUMNS[table]])
