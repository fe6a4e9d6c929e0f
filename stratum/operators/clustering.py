"""Customer clustering with Spark ML k-means (distributed Lloyd iterations)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def kmeans_segments(df: DataFrame, features: Sequence[str], k: int = 4, seed: int = 7,
                    log_columns: Sequence[str] = (), max_iter: int = 40) -> DataFrame:
    """Assign every row to one of ``k`` clusters of its standardized features.

    ``log_columns`` are log1p-transformed first (spend and order counts are
    long-tailed).  Returns the input columns plus ``segment`` (0..k-1) and
    ``distance`` to the segment centre in standardized units.
    """
    prepared = df
    feat_cols = []
    for c in features:
        name = f"_f_{c}"
        value = F.col(c).cast("double")
        if c in log_columns:
            value = F.log1p(F.greatest(value, F.lit(0.0)))
        prepared = prepared.withColumn(name, F.coalesce(value, F.lit(0.0)))
        feat_cols.append(name)
    assembled = VectorAssembler(inputCols=feat_cols, outputCol="_raw").transform(prepared)
    scaler = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled)
    scaled = scaler.transform(assembled)
    model = KMeans(featuresCol="_features", predictionCol="_segment", k=k, seed=seed,
                   maxIter=max_iter).fit(scaled)
    centers = model.clusterCenters()
    assigned = model.transform(scaled)
    arr = vector_to_array(F.col("_features"))
    dist = None
    for j in range(len(feat_cols)):
        centre_j = F.element_at(F.array(*[F.lit(float(c[j])) for c in centers]), F.col("_segment") + 1)
        term = (arr[j] - centre_j) * (arr[j] - centre_j)
        dist = term if dist is None else dist + term
    return assigned.select(*df.columns, F.col("_segment").cast("int").alias("segment"),
                           F.sqrt(dist).alias("distance"))
