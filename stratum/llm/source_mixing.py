"""Mix sources of documents to target weights by weighted fair queueing.

Each source is a queue of its shuffled documents, gone through up to three
times.  A document's virtual finish time is the number of the source's words up
to and including it, divided by the source's target.  In the order of finish
times all sources advance in step with their weights; the mix is that order cut
at the total budget.

Running totals are made in two levels, per bin and within bins, so that no task
sorts a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import staged

PASSES = 3
WEIGHTS = (1, 2, 3)
TIME_BINS = 4096
WORD = r"[^ \t\n\x0B\f\r]+"


def word_count(text: str) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame) -> DataFrame:
    """Words to take from each source (``target``), with its ``source_size``.

    Sources in the order of their names, null last, weigh 1, 2, 3, 1, 2, 3 and so
    on, and share out the size of all documents.  No source gives more than three
    times its size; what it can't give goes to the others by weight.  The sources
    that reach their limit are those with the least size for their weight, so one
    pass in that order finds them.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, WEIGHTS)), (number % len(WEIGHTS) + 1).cast("int")))
    most = PASSES * F.col("source_size")
    order = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # If all sources before this one give their most, each unit of weight from here on gets this share.
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(most).over(before), F.lit(0))
    shared = weighted.withColumn("share", left / F.sum("weight").over(rest))
    # Of sources with equal size for their weight, the first in order has the largest share.
    below = F.col("share") * F.col("weight") <= most
    open_share = F.min(F.when(below, F.struct(most / F.col("weight"), (-F.col("share")).alias("minus_share")))).over(everything)
    return shared.select("source", "source_size",
                         F.least(most.cast("double"), -open_share["minus_share"] * F.col("weight")).alias("target"))


def finish_times(sized: DataFrame) -> DataFrame:
    """Add source_size, target and ``finish``, the finish time of each document in its source's first pass.

    The shuffle is the order of the hashes of document ids.  Sources without
    words have no finish times.
    """
    turn = F.xxhash64("doc_id")
    placed = sized.withColumn("turn", turn).withColumn("bin", F.shiftright("turn", 54))
    by_bin = placed.groupBy("source", "bin").agg(F.sum("size").alias("bin_size"))
    earlier = Window.partitionBy("source").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_bin.select(F.col("source").alias("of_source"), F.col("bin").alias("of_bin"),
                           F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)).alias("start"))
    targets = source_targets(sized).withColumnRenamed("source", "target_source")
    within = Window.partitionBy("source", "bin").orderBy("turn", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (placed.withColumn("reached", F.sum("size").over(within))
            .join(starts, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("bin") == F.col("of_bin")))
            .join(targets, F.col("source").eqNullSafe(F.col("target_source")))
            .select(*sized.columns, "source_size", "target",
                    F.try_divide(F.col("start") + F.col("reached"), "target").alias("finish")))


def pass_times() -> Column:
    """The finish times of a document in all passes through its source."""
    return F.transform(F.sequence(F.lit(0), F.lit(PASSES - 1)),
                       lambda n: F.col("finish") + F.try_divide(n * F.col("source_size"), "target"))


def last_finish_time(timed: DataFrame) -> float:
    """The latest finish time up to which all documents together keep to the total budget.

    Sums per bin of time find the bin where the budget ends; only that bin is
    put in order.
    """
    queue = (timed.where("size > 0").select("size", F.explode(pass_times()).alias("time"))
             .withColumn("time_bin", F.least(F.floor(F.col("time") * TIME_BINS), F.lit(2 * TIME_BINS))))
    budget = timed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    up_to = Window.orderBy("time_bin").rowsBetween(Window.unboundedPreceding, 0)
    ends = (queue.groupBy("time_bin").agg(F.sum("size").alias("words")).withColumn("total", F.sum("words").over(up_to))
            .where(F.col("total") > budget).orderBy("time_bin").select("time_bin", F.col("total") - F.col("words")).first())
    if ends is None:
        return float("inf")
    in_order = Window.orderBy("time").rowsBetween(Window.unboundedPreceding, 0)
    last = (queue.where(F.col("time_bin") == ends[0]).groupBy("time").agg(F.sum("size").alias("words"))
            .withColumn("total", F.sum("words").over(in_order) + ends[1]).where(F.col("total") <= budget).agg(F.max("time")).first()[0])
    return last if last is not None else float(ends[0]) / TIME_BINS * (1 - 1e-15)


def mix_sources(documents: DataFrame, *keys: str) -> DataFrame:
    """For every document its size in words, its source's size and target, and its passes in the mix.

    ``times`` holds the finish time of each pass that the mix takes; sorting by
    it gives the order of the mix.  Null and empty texts have size 0 and are
    never taken.  A null source is a source of its own.  Of other columns only
    ``keys`` are kept.  Repeated rows are separate documents.
    """
    sized = staged(documents.select("doc_id", "source", word_count("text").alias("size"), *keys), "mix-sizes")
    timed = staged(finish_times(sized), "mix-times")
    last = last_finish_time(timed)
    times = F.filter(pass_times(), lambda time: (time <= last) & (F.col("size") > 0))
    return timed.withColumn("times", F.coalesce(times, F.array().cast("array<double>"))).drop("finish")


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: all columns of ``documents``, one row per pass, in the order of finish times.

    Rows are stored with a number each, as a doc_id may be null or stand on several rows.
    """
    stored = staged(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "mix-rows")
    passes = (mix_sources(stored.select("row", "document.doc_id", "document.source", "document.text"), "row").where(F.size("times") > 0)
              .select("row", F.explode("times").alias("finish_time")))
    return stored.join(passes, "row").orderBy("finish_time", "document.doc_id", "row").select("document.*")


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of a folder of tables; ``taken`` counts a document's words once per pass."""
    mixed = mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.size("times") * F.col("size")).alias("taken"), "source")
