"""Items that often appear together in a basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_pairs(lines: DataFrame, key: str, item: str, min_count: int) -> DataFrame:
    """Item pairs (a < b) held by at least ``min_count`` baskets.

    ``lines`` has a row per basket (``key``) and item; repeated rows count once.
    Returns (item_a, item_b, baskets, baskets_a), where ``baskets_a`` counts the
    baskets with ``item_a``.  The lines are joined with themselves on the basket,
    so the work is spread by basket, however popular an item is.  Rare items
    can't be part of a frequent pair and are left out first.
    """
    held = lines.select(F.col(key).alias("basket"), F.col(item).alias("item_a")).distinct()
    counts = held.groupBy("item_a").agg(F.count("*").alias("baskets_a")).where(F.col("baskets_a") >= min_count)
    kept = held.join(counts.select("item_a"), "item_a", "left_semi")
    pairs = (kept.join(kept.withColumnRenamed("item_a", "item_b"), "basket").where("item_a < item_b")
             .groupBy("item_a", "item_b").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= min_count))
    return pairs.join(counts, "item_a").select("item_a", "item_b", "baskets", "baskets_a")
