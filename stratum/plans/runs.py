"""Runnable jobs over a folder of delivered tables: ``job(spark, root)``.

Jobs that write (the layer loads and refreshes) work in a fresh warehouse
under the session's warehouse folder whose bronze tables start as the
delivered tables and whose load register starts as the delivered register;
they return what they wrote, read back from the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.schemas import BRONZE_ORDER, CATEGORIES, CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from ..sources.tables import CRM_SALES, FEED_FILES, LOADED_FILES, read_table, table_path
from ..sources.warehouse import Warehouse
from . import bronze as B
from . import gold as G
from . import pipeline as P
from . import silver as S
from .layers import raw_tables, silver_from_raw, silver_tables

AS_OF = S.DEFAULT_AS_OF


def warehouse_over(spark: SparkSession, root: str, name: str, prefix: str | None = None) -> Warehouse:
    """A fresh warehouse on top of the delivered bronze tables and register."""
    return Warehouse.fresh(spark, name, prefix, bronze_base=root,
                           register_base=table_path(root, LOADED_FILES))


# -- setup and bronze ---------------------------------------------------------

def setup_warehouse(spark: SparkSession, root: str, prefix: str | None = None) -> DataFrame:
    """Create the layers and the twelve typed tables twice (the second run
    must change nothing) and return the declared columns.  The layers' names
    start with ``prefix``, or with one made for the run."""
    wh = warehouse_over(spark, root, "setup", prefix)
    sources = {f.table: read_table(spark, root, f.table) for f in BRONZE_ORDER}
    P.setup_warehouse(wh, sources)
    return P.setup_warehouse(wh, sources)


def list_source_files(spark: SparkSession, root: str) -> DataFrame:
    """The delivered file versions with system, file name, size, modification time and line count."""
    return B.list_source_files(read_table(spark, root, FEED_FILES))


def incremental_file_load(spark: SparkSession, root: str) -> DataFrame:
    """Versions due for loading with the reason, after loading each of them
    into its bronze table (once, even across reruns).

    The due list is stored in the warehouse before any load runs, so the
    answer does not change when the loads update the register.
    """
    wh = warehouse_over(spark, root, "incremental")
    feed_files = read_table(spark, root, FEED_FILES)
    wh.replace("ops", "pending_versions", B.pending_versions(feed_files, wh.register()))
    wh.setup()
    checked = B.stage_checked_lines(wh, feed_files)
    due = B.due_versions(wh, B.all_versions(feed_files), checked)
    for feed in BRONZE_ORDER:  # every feed, a failed one does not stop the others
        B.load_feed(wh, feed_files, feed, due=due, checked=checked)
    wh.flush_audit()
    return wh.read("ops", "pending_versions")


def _bronze_feed_load(spark: SparkSession, root: str, feed) -> DataFrame:
    wh = warehouse_over(spark, root, f"bronze_{feed.load_name}")
    wh.setup()
    result = B.load_feed(wh, read_table(spark, root, FEED_FILES), feed)
    wh.flush_audit()
    return result.appended_rows(wh)


def bronze_load_customers(spark: SparkSession, root: str) -> DataFrame:
    """Append new good versions of the CRM customer file to bronze; returns the appended rows."""
    return _bronze_feed_load(spark, root, CUSTOMERS)


def bronze_load_products(spark: SparkSession, root: str) -> DataFrame:
    """Append new good versions of the CRM product file to bronze; returns the appended rows."""
    return _bronze_feed_load(spark, root, PRODUCTS)


def bronze_load_sales(spark: SparkSession, root: str) -> DataFrame:
    """Append new good versions of the CRM order-line file to bronze; returns the appended rows."""
    return _bronze_feed_load(spark, root, SALES)


def bronze_load_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Append new good versions of the ERP demographics file to bronze; returns the appended rows."""
    return _bronze_feed_load(spark, root, DEMOGRAPHICS)


def bronze_load_locations(spark: SparkSession, root: str) -> DataFrame:
    """Append new good versions of the ERP location file to bronze; returns the appended rows."""
    return _bronze_feed_load(spark, root, LOCATIONS)


def bronze_load_categories(spark: SparkSession, root: str) -> DataFrame:
    """Append new good versions of the ERP category file to bronze; returns the appended rows."""
    return _bronze_feed_load(spark, root, CATEGORIES)


def load_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The daily bronze run: six feeds in a fixed order, stopping after the first failed feed; returns
    each feed's outcome.
    """
    wh = warehouse_over(spark, root, "load_bronze")
    wh.setup()
    return B.load_bronze(wh, read_table(spark, root, FEED_FILES))


def bronze_snapshot_load(spark: SparkSession, root: str) -> DataFrame:
    """Replace every bronze table with the newest good version of each of its files (the
    latest-snapshot scope); returns the customer table it wrote."""
    wh = Warehouse.fresh(spark, "snapshot")
    wh.setup()
    B.snapshot_load(wh, read_table(spark, root, FEED_FILES))
    return wh.read_bronze(CUSTOMERS.table)


def feed_line_validation(spark: SparkSession, root: str) -> DataFrame:
    """Every bad line of every delivered file version with the first check it fails, written to a
    quarantine table and read back."""
    from ..sources.feeds import quarantine
    wh = Warehouse.fresh(spark, "validation")
    wh.replace("ops", "quarantine", quarantine(read_table(spark, root, FEED_FILES)))
    return wh.read("ops", "quarantine")


# -- silver ---------------------------------------------------------------------

def _silver_refresh(spark: SparkSession, root: str, table: str, as_of: str = AS_OF) -> DataFrame:
    wh = warehouse_over(spark, root, f"silver_{table}")
    df = silver_tables(spark, root, as_of)[table]
    P.refresh_silver_table(wh, table, df)
    wh.flush_audit()
    return wh.read("silver", table)


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    """Replace silver customers (newest row per id, trimmed names, decoded codes); returns the table
    written.
    """
    return _silver_refresh(spark, root, CUSTOMERS.table)


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    """Replace silver products (split keys, default costs, decoded lines, rebuilt end dates); returns
    the table written.
    """
    return _silver_refresh(spark, root, PRODUCTS.table)


def silver_sales(spark: SparkSession, root: str) -> DataFrame:
    """Replace silver sales (parsed dates, repaired amounts and prices); returns the table written."""
    return _silver_refresh(spark, root, SALES.table)


def silver_demographics(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Replace silver demographics (stripped ids, no birth dates after ``as_of``, standard genders); returns the
    table written.
    """
    return _silver_refresh(spark, root, DEMOGRAPHICS.table, as_of)


def silver_locations(spark: SparkSession, root: str) -> DataFrame:
    """Replace silver locations (ids without dashes, normalized countries); returns the table written."""
    return _silver_refresh(spark, root, LOCATIONS.table)


def silver_categories(spark: SparkSession, root: str) -> DataFrame:
    """Replace silver categories (an unchanged copy); returns the table written."""
    return _silver_refresh(spark, root, CATEGORIES.table)


def load_silver(spark: SparkSession, root: str) -> DataFrame:
    """Refresh all six silver tables in a fixed order; returns each table's row count."""
    wh = warehouse_over(spark, root, "load_silver")
    wh.setup()
    return P.load_silver(wh, AS_OF)


# -- gold -------------------------------------------------------------------------

def _published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Publish one gold table (and the dimensions it needs) from the cleansed feeds."""
    wh = warehouse_over(spark, root, f"gold_{name}")
    P.publish_gold(wh, silver_tables(spark, root, AS_OF), (name,))
    return wh.read("gold", name)


def dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """Publish the customer dimension (CRM customers with ERP birth date, gender and country, dense keys)."""
    return _published(spark, root, "dim_customers")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    """Publish the product dimension (current versions with category attributes, dense keys)."""
    return _published(spark, root, "dim_products")


def fact_sales(spark: SparkSession, root: str) -> DataFrame:
    """Publish the sales fact over the stored dimensions, so both use the same keys."""
    return _published(spark, root, "fact_sales")


def load_gold(spark: SparkSession, root: str) -> DataFrame:
    """Refresh silver and publish the star schema as lasting gold views; returns each view's columns and rows."""
    wh = warehouse_over(spark, root, "load_gold")
    wh.setup()
    P.load_silver(wh, AS_OF)
    return P.load_gold(wh)


def load_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The end-to-end daily run: bronze append, silver refresh, gold publish; returns one audit row per
    table reached.
    """
    wh = warehouse_over(spark, root, "daily")
    return P.load_warehouse(wh, read_table(spark, root, FEED_FILES), AS_OF)


def sales_shipped_since(spark: SparkSession, root: str, cutoff: str = "2024-01-01") -> DataFrame:
    """The documented analysis query: fact rows shipped on or after ``cutoff``."""
    raw = raw_tables(spark, root)
    # Dates are delivered as yyyymmdd numbers, so the scan itself can skip older lines.
    raw[CRM_SALES] = raw[CRM_SALES].where(F.col("sls_ship_dt") >= int(cutoff.replace("-", "")))
    return G.rows_since(G.build_star(silver_from_raw(raw, AS_OF)).fact_sales, "shipping_date", cutoff)


def load_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """The audit trail of one daily run: every bronze file version and feed, every
    silver table and every gold table with status, row count and error text."""
    wh = warehouse_over(spark, root, "audit")
    P.load_warehouse(wh, read_table(spark, root, FEED_FILES), AS_OF)
    return wh.audit_log().select("step", "layer", "table_name", "status", "row_count", "error")
