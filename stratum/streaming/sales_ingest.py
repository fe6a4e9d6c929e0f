"""Continuous ingestion of sales file versions into bronze sales, each once and whole.

The lines of a version may arrive in pieces, in any order and more than once.
Every micro-batch puts its lines beside the stream's checkpoint, one folder per
version, and then looks at the versions it touched.  A version is complete once
its lines add up to the size of its file.  Complete versions go through the
bronze load of the sales feed: the register tells which are loaded already, a
version with a bad line is quarantined, the others are written into their own
bronze partition and registered.

A micro-batch that runs again after a restart overwrites its own lines, its
quarantine folders and its bronze partitions, so nothing is lost or there twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..plans.bronze import load_feed
from ..session import stage_path
from ..sources import feeds as FD
from ..sources.schemas import SALES
from ..sources.warehouse import Warehouse

FEED_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])
STORED_LINES = T.StructType([*FEED_LINE_SCHEMA.fields, T.StructField("_version", T.LongType()), T.StructField("_batch", T.LongType())])


def landing_stream(spark: SparkSession, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed lines arriving as Parquet files anywhere under ``folder`` (names matching ``glob``)."""
    reader = (spark.readStream.schema(FEED_LINE_SCHEMA).option("pathGlobFilter", glob)
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def overwrite_folders(rows: DataFrame, path: str, *columns: str) -> None:
    """Write rows into one folder per value of the columns, replacing only those folders."""
    (rows.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*columns).parquet(path))


def complete_versions(lines: DataFrame) -> DataFrame:
    """The versions whose distinct lines, with their newlines, are as long as the file (its last newline may be missing)."""
    size = F.sum(F.octet_length("line") + 1)
    return (FD.distinct_lines(lines).groupBy(*FD.VERSION_COLUMNS).agg(size.alias("bytes"))
            .where(F.col("bytes").isin(F.col("file_size"), F.col("file_size") + 1)).select(*FD.VERSION_COLUMNS))


def ingest_sales(wh: Warehouse, lines: DataFrame, checkpoint: str | None = None,
                 available_now: bool = True):
    """Start the ingestion query; with ``available_now`` it stops when the landing
    area is drained.  Returns the streaming query handle."""
    wh.setup()
    checkpoint = checkpoint or stage_path(wh.spark, "sales-ingest")
    landed = f"{checkpoint}-lines"

    def process(batch: DataFrame, epoch_id: int) -> None:
        sales = batch.where(FD.path_matches(SALES)).withColumn("_version", FD.version_id())
        overwrite_folders(sales.withColumn("_batch", F.lit(epoch_id).cast("long")), landed, "_version", "_batch")
        stored = wh.spark.read.schema(STORED_LINES).parquet(landed)
        touched = stored.where(F.col("_batch") == epoch_id).select("_version").distinct()
        arrived = stored.join(touched, "_version", "left_semi")
        whole = arrived.join(complete_versions(arrived), list(FD.VERSION_COLUMNS), "left_semi").persist()
        load_feed(wh, whole, SALES)
        bad = FD.checked_lines(whole, SALES).where(F.col("reason").isNotNull())
        overwrite_folders(bad.select("file_path", "modified_at", "line_no", "line", "reason", FD.version_id().alias("_version")),
                          f"{wh.root}/ops/quarantine_stream", "_version")
        wh.flush_audit()
        whole.unpersist()

    writer = lines.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_rows(wh: Warehouse) -> DataFrame:
    """Everything the ingestion appended to bronze sales."""
    return wh.bronze_appended(SALES.table).select(*SALES.names)
