"""A running daily sales table over order lines as they arrive.

Lines are cleansed as silver does and aggregated per order date in the
stream's state store.  There is deliberately no watermark: a line may arrive
months after its order date and must still count, and the state holds one
row per calendar day, so it stays small.  Each micro-batch emits the new
totals of the days it touched ("update" mode) and merges them into the daily
table; replaying a batch after a restart writes the same totals again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.silver import SILVER_CTES_SQL, silver_sales
from ..session import stage_path
from ..sources.schemas import SALES
from ..sources.warehouse import Warehouse

DAILY_TABLE = "daily_sales"


def sales_stream(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    """Raw order lines arriving as Parquet files in ``folder``."""
    return (spark.readStream.schema(SALES.schema()).option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true").parquet(folder))


def daily_totals(raw_lines: DataFrame) -> DataFrame:
    """Cleansed lines aggregated per order date (lines, revenue, quantity)."""
    cleansed = silver_sales(raw_lines).where(F.col("sls_order_dt").isNotNull())
    return (cleansed.groupBy(F.col("sls_order_dt").alias("order_date"))
                    .agg(F.count(F.lit(1)).alias("lines"),
                         F.sum("sls_sales").alias("total_sales"),
                         F.sum("sls_quantity").alias("total_quantity")))


def run_daily_sales(wh: Warehouse, raw_lines: DataFrame, checkpoint: str | None = None,
                    available_now: bool = True):
    """Start the query that keeps ``gold.daily_sales`` up to date."""
    spark = wh.spark
    checkpoint = checkpoint or stage_path(spark, "daily-sales")

    def merge(updates: DataFrame, epoch_id: int) -> None:
        updates = updates.select(
            "order_date", F.col("lines").cast("bigint").alias("lines"),
            F.coalesce("total_sales", F.lit(0)).cast("bigint").alias("total_sales"),
            F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity")).persist()
        if spark.catalog.tableExists(f"{wh.database('gold')}.{DAILY_TABLE}"):
            current = wh.read("gold", DAILY_TABLE)
            merged = current.join(updates.select("order_date"), "order_date", "left_anti").unionByName(updates)
        else:
            merged = updates
        wh.replace("gold", DAILY_TABLE, merged)
        updates.unpersist()

    writer = (daily_totals(raw_lines).writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_sales_table(wh: Warehouse) -> DataFrame:
    """The daily sales table as last merged."""
    return wh.read("gold", DAILY_TABLE)


# Reference SQL (DuckDB): the daily table once every line has arrived.
DAILY_SALES_SQL = f"""WITH {SILVER_CTES_SQL}
SELECT sls_order_dt AS order_date, count(*) AS lines, coalesce(sum(sls_sales), 0)::BIGINT AS total_sales,
       coalesce(sum(sls_quantity), 0)::BIGINT AS total_quantity
FROM silver_sales WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""
