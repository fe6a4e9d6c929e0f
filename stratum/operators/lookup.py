"""Left lookups that attach dimension attributes or surrogate keys.

All joins in the star schema are single-column left outer equi-joins: NULL
keys never match, unmatched rows survive with NULLs and repeated right-side
keys multiply rows.  No join strategy is forced: Spark broadcasts a side whose
estimated size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise sort-merge joins, and adaptive execution re-plans with the real
sizes and splits skewed partitions (a house account or a best-selling product
can hold a large share of the order lines).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                columns: Sequence[str]) -> DataFrame:
    """Attach ``columns`` of ``right`` to ``left`` where ``left_key = right_key``."""
    rk = "_stratum_rk"
    slim = right.select(F.col(right_key).alias(rk), *columns)
    return left.join(slim, left[left_key] == slim[rk], "left").drop(rk)


# Rows of one key that are joined in one task: about as many as other tasks hold.
PART_ROWS = 200_000


def large_keys(rows: DataFrame, key: str, part_rows: int = PART_ROWS) -> DataFrame:
    """``large_key`` and ``parts`` of every key, NULL included, with more than ``part_rows`` rows."""
    return (rows.groupBy(F.col(key).alias("large_key")).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"))
            .where(F.col("parts") > 1))


def dealt_lookup(left: DataFrame, right: DataFrame, left_key: str, right_key: str, columns: Sequence[str],
                 large: DataFrame, deal_by: Sequence[str]) -> DataFrame:
    """The rows of :func:`left_lookup`, with those of ``large`` keys dealt into parts by the columns ``deal_by``.

    Adaptive execution can't split a large key's rows where the next step groups by the same
    key, or where the other side was grouped by it before.  Here a task gets one part of them,
    and the right-hand rows of large keys stand in every part.
    """
    large = F.broadcast(large)
    rows = (left.join(large, F.col(left_key).eqNullSafe(F.col("large_key")), "left")
            .select(*left.columns, F.pmod(F.xxhash64(*deal_by), F.coalesce("parts", F.lit(1))).cast("int").alias("_stratum_part")))
    slim = right.select(F.col(right_key).alias("_stratum_rk"), *columns)
    slim = (slim.join(large, F.col("_stratum_rk") == F.col("large_key"), "left")
            .select(*slim.columns, F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("_stratum_rp")))
    return (rows.join(slim, (F.col(left_key) == F.col("_stratum_rk")) & (F.col("_stratum_part") == F.col("_stratum_rp")), "left")
            .drop("_stratum_part", "_stratum_rk", "_stratum_rp"))
