"""Data-quality operators: repeated keys, distinct values, value checks, previews.

Each check returns the offending rows (or one row per offending group) as a
DataFrame.  Group counts use Spark's two-phase hash aggregate, so a hot key is
combined inside every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def duplicate_or_null_keys(df: DataFrame, keys: Sequence[str], count_name: str = "row_count") -> DataFrame:
    """One row per key group that repeats or has a NULL key (all NULLs form one group)."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    null_key = None
    for k in keys:
        c = F.col(k).isNull()
        null_key = c if null_key is None else null_key | c
    return counted.where((F.col(count_name) > 1) | null_key)


def counted_rows(df: DataFrame, count_name: str) -> DataFrame:
    """Different rows (NULL equal to NULL) with their number of copies.

    Rows are dealt out before they are counted: few are copies, so counting them where
    they are read would only hold a whole part of a file in memory.
    """
    return df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_name))


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Groups of rows identical in every column (NULL equal to NULL) that occur more than once."""
    return counted_rows(df, count_name).where(F.col(count_name) > 1)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL included."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, value, row_count) for every distinct value of each column.

    The columns are unpivoted into one stream first, so a single aggregation
    serves them all.
    """
    long = df.select(*[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [], list(columns), "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))


def distinct_mapping(df: DataFrame, column: str, rule: Column, raw_name: str, mapped_name: str) -> DataFrame:
    """Distinct pairs of a raw value and the value a rule assigns to it."""
    return df.select(F.col(column).alias(raw_name), rule.alias(mapped_name)).distinct()


def sorted_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values in ascending order, NULL last."""
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_last())


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)


def lookup_rows(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Rows whose ``column`` is one of ``values`` (NULL never matches)."""
    return df.where(F.col(column).isin(list(values)))


def untrimmed(c: Column | str) -> Column:
    """True for values with leading or trailing spaces; NULL passes."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c != F.trim(c), F.lit(False))


def negative_or_null(c: Column | str) -> Column:
    """True for a NULL or negative value; zero passes."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNull() | (c < 0)


def inverted_range(start: Column | str, end: Column | str) -> Column:
    """True when both dates are set and the end falls before the start."""
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return F.coalesce(end < start, F.lit(False))


def nonpositive(c: Column | str) -> Column:
    """True for zero or a negative value; NULL passes."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c <= 0, F.lit(False))


def invalid_int_date(c: Column | str, low: int = 19000101, high: int = 20500101) -> Column:
    """Zero or negative, not eight characters long, or outside [low, high]; NULL passes."""
    c = F.col(c) if isinstance(c, str) else c
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > high) | (c < low)
    return F.coalesce(bad, F.lit(False))


def inconsistent_measures(sales: Column | str, qty: Column | str, price: Column | str) -> Column:
    """Amount differs from quantity times price, or any of the three is NULL or not positive."""
    s, q, p = (F.col(x) if isinstance(x, str) else x for x in (sales, qty, price))
    bad = (s != q * p) | s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
    return F.coalesce(bad, F.lit(False))
