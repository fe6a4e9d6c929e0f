"""Dense surrogate keys 1..N in a total order, without a single-partition sort.

``row_number()`` over an un-partitioned window moves every row into one task.
Instead the rows are range-partitioned and sorted by Spark (``orderBy``), each
row gets its position inside its partition, the partitions are staged once in
the shared checkpoint folder (so both passes see the same partitioning), and
every partition's starting offset is added.  The offset table has one row per
partition, a bound fixed by the plan rather than by the data, so it is safe to
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import global_positions


def dense_key(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` numbering all rows 1..N by ``order`` (a total order)."""
    return global_positions(df, order, position=name)


def row_number_key(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """The plain definition: ``row_number`` over one global window.

    Only for small inputs and as a cross-check of :func:`dense_key`; Spark runs
    it in a single partition.
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))
