"""Approximate aggregates with stated error bounds.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``);
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, keys, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of ``column`` per group (relative sd ``rsd``)."""
    return df.groupBy(*keys).agg(F.approx_count_distinct(column, rsd).cast("bigint").alias(name))


def approx_quantiles_by(df: DataFrame, keys, column: str, probabilities, names,
                        accuracy: int = 10000) -> DataFrame:
    """Per group: exact row count and values whose rank is within ``n / accuracy`` of
    each requested quantile rank."""
    q = F.percentile_approx(column, list(probabilities), accuracy)
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), q.alias("_q"))
    key_names = [c for c in grouped.columns if c not in ("_n", "_q")]
    return grouped.select(*key_names, "_n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, phi: float = 0.01, max_error: float = 0.001,
                  name: str = "lines") -> DataFrame:
    """Keys with at least ``phi`` of the rows, with estimated row counts.

    An estimate is never too low, and too high by at most ``max_error`` of all
    rows, so every such key appears and none with less than ``phi - max_error``.
    """
    most = math.ceil(1 / (phi - max_error))
    tracked = max(most, math.ceil(4 / max_error))
    found = df.agg(F.count(F.lit(1)).alias("total"), F.expr(f"approx_top_k(`{column}`, {most}, {tracked})").alias("top"))
    return (found.select("total", F.explode("top").alias("entry")).where(F.col("entry.count") >= phi * F.col("total"))
            .select(F.col("entry.item").alias(column), F.col("entry.count").alias(name)))
