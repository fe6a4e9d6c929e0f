"""Version-history operators: newest row per key, validity ranges, current rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-NULL."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond)


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column,
                   tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """Keep one row per key: the first by ``order`` (e.g. newest first), then
    ``tiebreak``.

    Spark plans this as a top-1 per group (``WindowGroupLimit``), which keeps
    only the leading row of every key on the map side before the shuffle, so a
    key with very many rows sends a single row to its reducer.
    """
    w = Window.partitionBy(*keys).orderBy(order, *_cols(tiebreak))
    return (df.withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def close_validity(df: DataFrame, keys: Sequence[str], start: str, end: str,
                   tiebreak: Sequence[Column | str] = ()) -> DataFrame:
    """Rebuild an end-date column: the next version's start minus one day.

    Versions are ordered by ``start`` with NULL last; the last version (and one
    followed by an undated version) stays open with a NULL end.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(start).asc_nulls_last(), *_cols(tiebreak))
    return df.withColumn(end, F.date_sub(F.lead(F.col(start)).over(w), 1))


def current_rows(df: DataFrame, end: str) -> DataFrame:
    """Open-ended versions (NULL end date)."""
    return df.where(F.col(end).isNull())
