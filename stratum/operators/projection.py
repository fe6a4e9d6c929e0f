"""Projection helpers: business names for published tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, order and rename columns: ``mapping`` is {source column: published name},
    in the published order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])
