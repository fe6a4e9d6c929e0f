"""Layer runs: set up the warehouse, refresh silver, publish gold, the daily run.

Each run records one audit row per step in the warehouse's load audit table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import as_date
from ..sources.schemas import BRONZE_ORDER, SILVER_ORDER
from ..sources.warehouse import Warehouse
from . import bronze as B
from . import gold as G
from . import silver as S
from .bronze import FAILED, LOADED, SKIPPED, load_bronze, load_bronze_files
from .layers import silver_from_raw

SILVER_STEP_ORDER = tuple(f.table for f in SILVER_ORDER)
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
PUBLICATION = "star"
# A product dimension of up to so many rows, each a number and a key, is sent to every executor.
SENT_WHOLE_ROWS = 500_000
COLUMNS = {"dim_customers": G.DIM_CUSTOMER_COLUMNS, "dim_products": G.DIM_PRODUCT_COLUMNS, "fact_sales": G.FACT_COLUMNS}


class LayerRunError(RuntimeError):
    """A silver or gold step failed; earlier steps keep their results."""


def setup_warehouse(wh: Warehouse, source_schemas: dict[str, DataFrame] | None = None) -> DataFrame:
    """Create the layers and declare the twelve feed tables (idempotent).

    ``source_schemas`` maps bronze table names to DataFrames whose column
    types the bronze tables take (the delivered tables of a data set).
    """
    types = None
    if source_schemas:
        types = {t: [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
                 for t, df in source_schemas.items()}
    return wh.setup(types)


def refresh_silver_table(wh: Warehouse, table: str, df: DataFrame, step: int | None = None) -> int:
    """Replace one silver table and audit it; errors are audited and raised."""
    wh.started("silver", table, step)
    try:
        n = wh.replace("silver", table, df)
    except Exception as exc:
        wh.audit("silver", table, FAILED, None, str(exc), step)
        wh.flush_audit()
        raise LayerRunError(f"silver refresh of {table} failed: {exc}") from exc
    wh.audit("silver", table, LOADED, n, None, step)
    return n


def load_silver(wh: Warehouse, as_of: str | None = S.DEFAULT_AS_OF) -> DataFrame:
    """Refresh the six silver tables from bronze in the fixed order.

    Stops at the first error and raises; earlier tables keep their new rows,
    the failed and later ones keep their old rows.  Returns (table_name,
    row_count) for every table.
    """
    bronze = {f.table: wh.read_bronze(f.table) for f in BRONZE_ORDER}
    silver = silver_from_raw(bronze, as_of)
    report = []
    for step, table in enumerate(SILVER_STEP_ORDER, start=1):
        report.append((table, refresh_silver_table(wh, table, silver[table], step)))
    wh.flush_audit()
    return wh.spark.createDataFrame(report, "table_name string, row_count bigint")


def publish_gold(wh: Warehouse, silver: dict[str, DataFrame] | None = None,
                 tables: tuple[str, ...] = GOLD_TABLES) -> list[tuple[str, int]]:
    """Publish the star schema as lasting views in the gold layer; returns their names and row counts.

    The dimensions are stored first, then the fact over the stored dimensions,
    so all use the same surrogate keys.  The views switch to the new rows together
    when all are complete, so a failed run leaves the previous publication.

    ``silver`` defaults to the warehouse's silver tables; ``tables`` limits
    which gold tables a first publication holds (the fact needs both dimensions).
    """
    if silver is None:
        silver = {t: wh.read("silver", t) for t in SILVER_STEP_ORDER}
    needed = GOLD_TABLES if "fact_sales" in tables else tables
    slot = wh.next_publication("gold", PUBLICATION)
    if slot and set(needed) != set(GOLD_TABLES):
        raise ValueError("publish all gold tables, as their keys belong together")
    counts = []

    def stored_products() -> DataFrame:
        # Spark doesn't know how large a stored dimension is and would shuffle all lines to meet it.
        products = wh.slot_rows("gold", "dim_products", slot)
        return F.broadcast(products) if dict(counts)["dim_products"] <= SENT_WHOLE_ROWS else products

    build = {
        "dim_customers": lambda: G.dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
        "dim_products": lambda: G.dim_products(silver["crm_prd_info"], silver["erp_cat_g1v2"]),
        "fact_sales": lambda: G.fact_sales(silver["crm_sales_details"], stored_products(),
                                           wh.slot_rows("gold", "dim_customers", slot)).withColumn(G.SHIP_MONTH, G.ship_month()),
    }
    for name in needed:
        wh.started("gold", name)
        try:
            counts.append((name, wh.write_slot("gold", name, slot, build[name](), (G.SHIP_MONTH,) if name == "fact_sales" else ())))
        except Exception as exc:
            wh.audit("gold", name, FAILED, None, str(exc))
            wh.flush_audit()
            raise LayerRunError(f"publishing {name} failed: {exc}") from exc
    wh.publish("gold", PUBLICATION, slot, {name: COLUMNS[name] for name in needed})
    for name, n in counts:
        wh.audit("gold", name, LOADED, n)
    wh.flush_audit()
    return counts


def load_gold(wh: Warehouse) -> DataFrame:
    """Publish the star schema from the silver tables; returns each view's name, columns and rows as readers find them."""
    published = [(name, wh.read("gold", name)) for name, _ in publish_gold(wh)]
    return wh.spark.createDataFrame([(name, [c.lower() for c in view.columns], view.count()) for name, view in published],
                                    "view_name string, columns array<string>, row_count bigint")


def shipped_since(wh: Warehouse, cutoff: str) -> DataFrame:
    """Published sales shipped on or after a date; the scan leaves out the folders of earlier shipping months."""
    stored = wh.published_rows("gold", PUBLICATION, "fact_sales")
    recent = stored.where(F.col(G.SHIP_MONTH) >= F.trunc(as_date(cutoff), "month"))
    return G.rows_since(recent, "shipping_date", cutoff).select(*G.FACT_COLUMNS)


def load_warehouse(wh: Warehouse, feed_files: DataFrame | None = None, as_of: str | None = S.DEFAULT_AS_OF,
                   landing: str | None = None) -> DataFrame:
    """The daily run: bronze append, silver refresh, gold publish, with a report.

    New file versions come from ``feed_files`` (delivered lines) or from CSV
    files under the ``landing`` folder.  A failed bronze feed is recorded and
    the run goes on, so silver is rebuilt from whatever bronze holds.  A
    silver error is recorded and raised, and gold is not published.
    """
    wh.setup()
    if landing is not None:
        bronze = load_bronze_files(wh, landing)
    else:
        bronze = load_bronze(wh, feed_files)
    rows = [("bronze", r["table_name"], r["status"], r["rows_appended"]) for r in bronze.collect()]
    silver = load_silver(wh, as_of)
    rows += [("silver", r["table_name"], LOADED, r["row_count"]) for r in silver.collect()]
    rows += [("gold", name, LOADED, n) for name, n in publish_gold(wh)]
    return wh.spark.createDataFrame(
        rows, "layer string, table_name string, status string, row_count bigint")


__all__ = ["setup_warehouse", "load_silver", "load_gold", "publish_gold", "load_warehouse",
           "LayerRunError", "FAILED", "LOADED", "SKIPPED"]


# Reference SQL (DuckDB): what a silver run over the delivered bronze tables writes.
LOAD_SILVER_SQL = f"""WITH {S.SILVER_CTES_SQL}
SELECT 'crm_cust_info' AS table_name, (SELECT count(*) FROM silver_customers) AS row_count
UNION ALL SELECT 'crm_prd_info', (SELECT count(*) FROM silver_products)
UNION ALL SELECT 'crm_sales_details', (SELECT count(*) FROM silver_sales)
UNION ALL SELECT 'erp_cust_az12', (SELECT count(*) FROM silver_demographics)
UNION ALL SELECT 'erp_loc_a101', (SELECT count(*) FROM silver_locations)
UNION ALL SELECT 'erp_cat_g1v2', (SELECT count(*) FROM silver_categories)
"""

_TYPE_NAME_SQL = "CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' END"

# The declared columns: bronze as delivered, silver with cat_id second in
# products and real dates in sales.
SETUP_WAREHOUSE_SQL = f"""
WITH cols AS (
  SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS ordinal, {_TYPE_NAME_SQL} AS data_type
  FROM information_schema.columns
  WHERE table_name IN ('crm_cust_info', 'crm_prd_info', 'crm_sales_details', 'erp_cust_az12',
                       'erp_loc_a101', 'erp_cat_g1v2'))
SELECT 'bronze' AS layer, table_name, column_name, ordinal, data_type FROM cols
UNION ALL
SELECT 'silver', table_name, column_name,
       CASE WHEN table_name = 'crm_prd_info' AND ordinal > 1 THEN ordinal + 1 ELSE ordinal END,
       CASE WHEN column_name IN ('sls_order_dt', 'sls_ship_dt', 'sls_due_dt') THEN 'date' ELSE data_type END
FROM cols
UNION ALL
SELECT 'silver', 'crm_prd_info', 'cat_id', 2, 'string'
"""
