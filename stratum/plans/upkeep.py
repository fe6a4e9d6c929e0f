"""Looking after the warehouse: freeing storage and erasing customers on their request."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cleanse import strip_prefix, strip_separator
from ..sources.schemas import BRONZE_ORDER, CUSTOMERS, DEMOGRAPHICS, LOCATIONS
from ..sources.tables import FEED_FILES, read_table
from ..sources.warehouse import LAYERS, Warehouse
from . import pipeline as P
from .marts import BY_CUSTOMER
from .runs import AS_OF, warehouse_over

GROUPS = {P.PUBLICATION: ("gold", P.GOLD_TABLES), BY_CUSTOMER: ("silver", ("sales_by_customer", "customers_by_sales"))}


def reported_tables() -> list[tuple[str, str]]:
    """Layer and name of every table and view that the daily run reports."""
    feeds = [feed.table for feed in BRONZE_ORDER]
    return [("bronze", table) for table in feeds] + [("silver", table) for table in feeds] + [("gold", table) for table in P.GOLD_TABLES]


def clean_up(wh: Warehouse, keep_hours: float = 24) -> DataFrame:
    """Merge small bronze files and free rows that were replaced more than ``keep_hours`` ago.

    No table or view changes its rows.  Rows replaced since then stay for readers that
    started before.  Every table stays readable when the run stops halfway, and the
    next run frees what is left.  Returns layer, table_name, row_count and the bytes
    stored before and after, replaced copies included.
    """
    wh.setup()
    with wh.lease("bronze"):
        before = {layer: wh.stored_bytes(layer) for layer in LAYERS}
        for feed in BRONZE_ORDER:
            wh.merge_bronze(feed)
        wh.free_replaced(keep_hours, GROUPS)
        after = {layer: wh.stored_bytes(layer) for layer in LAYERS}
    rows = [(layer, table, wh.read(layer, table).count(), before[layer].get(table, 0), after[layer].get(table, 0))
            for layer, table in reported_tables() if wh.exists(layer, table)]
    return wh.spark.createDataFrame(rows, "layer string, table_name string, row_count bigint, bytes_before bigint, bytes_after bigint")


def erase(wh: Warehouse, ids: list[int], as_of: str | None = AS_OF) -> DataFrame:
    """Erase customers by their ids from all layers; their order lines stay.

    A customer's numbers are those on the bronze rows with the id.  Rows without an id
    but with such a number go too, as do the ERP's rows for it.  Silver and gold are
    then built anew, and replaced copies of all tables are freed at once.  The customer
    table changes last, so a run that was stopped can be repeated.  Delivered files and
    snapshots that the warehouse only reads belong to whoever delivers them: the tables
    don't use a snapshot any more, but its file stays, as do results staged in the checkpoint folder.

    Returns layer, table_name, rows_before and rows_after.
    """
    def counts() -> dict[tuple[str, str], int]:
        return {(layer, table): wh.read(layer, table).count() for layer, table in reported_tables()}

    before = counts()
    with wh.lease("bronze"):
        customers = wh.read_bronze(CUSTOMERS.table)
        asked = F.coalesce(F.col("cst_id").isin(*ids), F.lit(False)) if ids else F.lit(False)
        numbers = customers.where(asked).select(F.col("cst_key").alias("erased")).distinct()

        def others(rows: DataFrame, number) -> DataFrame:
            return rows.join(numbers, number == F.col("erased"), "left_anti")

        changed = [
            (DEMOGRAPHICS, others(wh.read_bronze(DEMOGRAPHICS.table), strip_prefix("cid"))),
            (LOCATIONS, others(wh.read_bronze(LOCATIONS.table), strip_separator("cid"))),
            (CUSTOMERS, others(customers.where(~asked), F.when(F.col("cst_id").isNull(), F.col("cst_key")))),
        ]
        for feed, rows in changed:
            wh.replace_bronze(feed, rows)
    P.load_silver(wh, as_of)
    P.publish_gold(wh)
    wh.free_replaced(0, GROUPS)
    rows = [(*table, before[table], count) for table, count in counts().items()]
    return wh.spark.createDataFrame(rows, "layer string, table_name string, rows_before bigint, rows_after bigint")


def clean_up_warehouse(spark: SparkSession, root: str, keep_hours: float = 0) -> DataFrame:
    """Free what two daily runs leave behind; returns each table's rows and its stored bytes before and after."""
    wh = warehouse_over(spark, root, "upkeep")
    for _ in range(2):
        P.load_warehouse(wh, read_table(spark, root, FEED_FILES), AS_OF)
    return clean_up(wh, keep_hours)


def erase_customers(spark: SparkSession, root: str, ids: tuple[int, ...] = (10000, 11000, 11001, 11002)) -> DataFrame:
    """Erase customers from a loaded warehouse; returns each table's rows before and after."""
    wh = warehouse_over(spark, root, "erasure")
    wh.setup()
    P.load_silver(wh, AS_OF)
    P.publish_gold(wh)
    return erase(wh, list(ids))
