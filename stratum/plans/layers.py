"""Build the silver tables and the star schema straight from a folder of raw tables.

These are the read paths that reports use: every report is a lazy plan over
the raw feeds, so Spark prunes the columns each one needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import FEED_TABLES, read_table
from . import gold as G
from . import silver as S


def silver_from_raw(raw: dict[str, DataFrame], as_of: str | None = S.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """All six silver tables from the six raw (bronze) DataFrames."""
    out = {}
    for table, builder in S.BUILDERS.items():
        if table == "erp_cust_az12":
            out[table] = builder(raw[table], as_of)
        else:
            out[table] = builder(raw[table])
    return out


def raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The six delivered feed tables under ``root``."""
    return {t: read_table(spark, root, t) for t in FEED_TABLES}


def silver_tables(spark: SparkSession, root: str,
                  as_of: str | None = S.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The six silver tables computed from the delivered feeds under ``root``."""
    return silver_from_raw(raw_tables(spark, root), as_of)


def star_schema(spark: SparkSession, root: str, as_of: str | None = S.DEFAULT_AS_OF) -> G.Star:
    """Both dimensions and the fact computed from the delivered feeds under ``root``."""
    return G.build_star(silver_tables(spark, root, as_of))
