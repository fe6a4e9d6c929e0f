"""Positions and running totals in one global order, without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one task.
Here Spark range-partitions and sorts the rows (``orderBy``), each row records
its partition and its place inside it, the result is staged once in the
shared checkpoint folder so every later pass sees the same partitioning, and
per-partition totals (one row per partition, a bound set by the plan, not by
the data) are turned into offsets that are broadcast back.  Running sums
inside a partition use a window partitioned by that partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage_path

_ROW_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits
_ROW_MASK = (1 << _ROW_BITS) - 1

_POS = "_stratum_id"
_PART = "_stratum_part"


def _staged_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    spark = df.sparkSession
    path = stage_path(spark, "order")
    ordered = df.orderBy(*order).withColumn(_POS, F.monotonically_increasing_id())
    ordered.write.parquet(path)
    staged = spark.read.schema(ordered.schema).parquet(path)  # a result without rows may have no files
    return staged.withColumn(_PART, F.shiftright(F.col(_POS), _ROW_BITS))


def global_positions(df: DataFrame, order: Sequence[Column], weight: str | None = None,
                     position: str = "position", before: str | None = None,
                     total: str | None = None) -> DataFrame:
    """Add the 1-based ``position`` of every row in ``order`` (a total order).

    With ``weight``, also add ``before`` (the sum of ``weight`` over all earlier
    rows) and ``total`` (the sum over all rows).
    """
    staged = _staged_order(df, order)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    if weight is not None:
        aggs.append(F.sum(weight).alias("_wsum"))
    per_part = staged.groupBy(_PART).agg(*aggs)
    w_all = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    w_prev = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.col(_PART), F.coalesce(F.sum("_rows").over(w_prev), F.lit(0)).alias("_row_base")]
    if weight is not None:
        cols += [F.coalesce(F.sum("_wsum").over(w_prev), F.lit(0)).alias("_w_base"),
                 F.sum("_wsum").over(w_all).alias("_w_total")]
    offsets = per_part.select(*cols)
    out = staged.join(F.broadcast(offsets), _PART)
    out = out.withColumn(position, (F.col("_row_base") + F.col(_POS).bitwiseAND(F.lit(_ROW_MASK)) + 1)
                         .cast("bigint"))
    if weight is not None:
        in_part = Window.partitionBy(_PART).orderBy(_POS).rowsBetween(Window.unboundedPreceding, -1)
        out = out.withColumn(before or "before",
                             F.col("_w_base") + F.coalesce(F.sum(weight).over(in_part), F.lit(0)))
        out = out.withColumn(total or "total", F.col("_w_total"))
    drop = [_POS, _PART, "_row_base"] + (["_w_base", "_w_total"] if weight is not None else [])
    return out.drop(*drop)
