"""Write an intermediate result to the shared checkpoint folder and read it back."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stratum.session import stage_path


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Cut the lineage: later jobs read the stored rows even if executors are lost."""
    path = stage_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
