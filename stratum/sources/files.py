"""Delivered CSV files in a landing folder (a file system or object store URI).

``list_files`` lists file versions from file metadata only (the
``binaryFile`` source reads no content when the content column is not
selected).  ``manifest`` stores which files to read, in batches of a fixed size,
and ``read_lines`` turns them into the same table of lines that feeds may also
be delivered as, so both ways share all checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_positions
from ..session import stage_path
from .feeds import VERSION_COLUMNS

BATCH_FILES = 10000
LINES = "escaped string, split long, id long, line string"


def list_files(spark: SparkSession, root: str, glob: str = "*.csv") -> DataFrame:
    """File versions under ``root``: file_path (relative to root), file_size, modified_at.

    Files without any bytes aren't listed.  ``uri`` is the path to read from, and ``escaped`` the same path as a scan's
    metadata spells it, with spaces and other special characters escaped.
    """
    base = root[:-1] if root.endswith("/") else root
    listing = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
               .option("recursiveFileLookup", "true").load(base)
               .select("path", "length", "modificationTime", F.col("_metadata.file_path").alias("escaped")))
    # Paths come back fully qualified; keep the part after the landing root.
    rel = F.regexp_replace(F.col("path"), r"^.*?" + _escape(base.split("://")[-1].rstrip("/")) + "/", "")
    return listing.select(rel.alias("file_path"), F.col("length").alias("file_size"),
                          F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                          F.col("path").alias("uri"), "escaped")


def _escape(text: str) -> str:
    out = []
    for ch in text:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)


def manifest(files: DataFrame) -> DataFrame:
    """Store a list of files, with the number of the ``batch`` in which each is read."""
    numbered = global_positions(files, [F.col("file_path"), F.col("modified_at"), F.col("uri")])
    path = stage_path(files.sparkSession, "manifest")
    numbered = numbered.withColumn("batch", F.floor((F.col("position") - 1) / BATCH_FILES)).drop("position")
    numbered.write.parquet(path)
    return files.sparkSession.read.schema(numbered.schema).parquet(path)


def read_lines(files: DataFrame) -> DataFrame:
    """All lines of the files of a manifest: file_path, file_size, modified_at, line_no (from 1) and line.

    Only a newline ends a line, and blank lines are lines.  Spark's reader needs paths,
    so the session gets those of one batch at a time.  Large files are read in parallel
    splits; a line's number follows from the lines in the splits before its own.
    """
    spark = files.sparkSession
    path = stage_path(spark, "lines")
    spark.createDataFrame([], LINES).write.parquet(path)
    last = files.agg(F.max("batch")).first()[0]
    for batch in range(0 if last is None else last + 1):
        uris = [row.uri for row in files.where(F.col("batch") == batch).select("uri").collect()]
        (spark.read.option("lineSep", "\n").text(uris)
         .select(F.col("_metadata.file_path").alias("escaped"), F.col("_metadata.file_block_start").alias("split"),
                 F.monotonically_increasing_id().alias("id"), F.col("value").alias("line"))
         .write.mode("append").parquet(path))
    lines = spark.read.schema(LINES).parquet(path)
    splits = lines.groupBy("escaped", "split").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("escaped").orderBy("split").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("escaped", "split", (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return (lines.join(splits, ["escaped", "split"]).join(files.select("escaped", *VERSION_COLUMNS), "escaped")
            .select(*VERSION_COLUMNS, (F.col("id") + F.col("shift")).alias("line_no"), "line"))
