"""Streaming jobs over a folder of delivered tables: ``job(spark, root)``.

Each job streams one delivered table from the folder (a file, or a folder of part files),
drains it with an available-now trigger and returns what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..plans.bronze import bronze_load_sql
from ..sources.schemas import SALES
from ..sources.tables import CRM_SALES, LANDED_LINES, LOADED_FILES, table_path
from ..sources.warehouse import Warehouse
from .daily_sales import daily_sales_table, run_daily_sales, sales_stream
from .sales_ingest import ingest_sales, ingested_rows, landing_stream


STREAMING_SALES_INGEST_SQL = bronze_load_sql(SALES, LANDED_LINES)


def streaming_sales_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream landed sales lines into bronze, each new file version once and whole; returns the appended rows."""
    wh = Warehouse.fresh(spark, "stream_ingest", register_base=table_path(root, LOADED_FILES))
    query = ingest_sales(wh, landing_stream(spark, f"{table_path(root, LANDED_LINES)}*"))
    query.awaitTermination()
    return ingested_rows(wh)


def streaming_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Stream the order lines into the running daily sales table; returns the table after all lines
    arrived.
    """
    wh = Warehouse.fresh(spark, "stream_daily")
    query = run_daily_sales(wh, sales_stream(spark, f"{root}/{CRM_SALES}.parquet*"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return daily_sales_table(wh)
