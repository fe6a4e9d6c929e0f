"""Approximate nearest neighbours by cosine with an adaptive scan of dimensions.

Vectors are put into lists around centres.  A query looks into the lists whose
centres are nearest.  There all vectors are rotated alike, so that a few
dimensions already tell much about the whole distance, and are read in blocks of
dimensions.  After each block a hypothesis test drops the candidates whose
partial distance says that they can't be among the nearest.  What is left gets
its exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .staging import staged

SAMPLE = 20000
LIST_ROWS = 1000
MOST_LISTS = 1024
BLOCK_ROWS = 4096
QUERY_ROWS = 1024
STEP = 16
DOUBT = 2.1


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """vec_id and vector (doubles) of all rows with an id and a vector that has a direction: not null, empty or
    zero, and without null or non-finite components."""
    whole = F.col(vector).cast("array<double>")
    finite = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.select(F.col(vec_id).cast("long").alias("vec_id"), whole.alias("vector"), finite.alias("finite"))
            .where(F.col("vec_id").isNotNull() & F.col("finite") & F.exists("vector", lambda x: x != 0)).drop("finite"))


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length 1; the first division keeps the squares of huge or tiny components finite."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def cosines(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact cosines in double precision, summed row by row so that equal vectors get equal scores."""
    return np.clip((unit(vectors) * unit(query[None])).sum(axis=1), -1, 1)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Spherical k-means; a centre without vectors stays where it is."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres


def rotation(dimensions: int, seed: int = 6) -> np.ndarray:
    """A random rotation, the same for all tasks."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(dimensions, dimensions)))[0]


def scan(query: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the candidates that the tests leave, given rotated unit vectors.

    The k-th smallest distance among the first candidates is the mark to beat.
    With d of D dimensions read, a candidate stays while its partial squared
    distance is at most d/D of the mark, widened by the test's doubt.
    """
    dimensions = vectors.shape[1]
    first = ((vectors[:64] - query) ** 2).sum(axis=1)
    mark = np.partition(first, k - 1)[k - 1] if len(first) > k else np.inf
    left, partial = np.arange(len(vectors)), np.zeros(len(vectors))
    for start in range(0, dimensions, STEP):
        end = min(start + STEP, dimensions)
        partial = partial + ((vectors[left, start:end] - query[start:end]) ** 2).sum(axis=1)
        share = end / dimensions
        widened = share * (1 + DOUBT / np.sqrt(end)) ** 2 if end < dimensions else 1 + 1e-9
        keep = partial <= mark * widened + 1e-12
        left, partial = left[keep], partial[keep]
    if len(left) > k:
        left = left[partial <= np.partition(partial, k - 1)[k - 1] + 1e-9]
    return left


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 5, probed: float = 0.75) -> DataFrame:
    """The k nearest other vectors of each query: query_id, rank (from 1), vec_id and score (cosine).

    ``vectors`` comes from ``usable_vectors``; ``is_query`` is a condition on its
    rows.  All vectors must have the same number of components.  The centres are
    fitted on at most 20,000 vectors, but every vector is in a list.  A query looks
    into the share ``probed`` of all lists; vectors in clear clusters need far less.  Ties go to
    the smaller vec_id; a repeated vec_id counts once.  No vectors give no rows.
    """
    vectors = vectors.dropDuplicates(["vec_id"])
    total = vectors.count()
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()["vector"].combine_chunks()
    directions = unit(matrix(sample)) if total else np.ones((1, 1))
    centres = fit_centres(directions, min(MOST_LISTS, total // LIST_ROWS + 1))
    probes = int(np.ceil(probed * len(centres)))
    turn = rotation(directions.shape[1])

    def placed(count: int):
        def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    near = np.argsort(-(unit(matrix(batch.column("vector"))) @ centres.T), axis=1, kind="stable")[:, :count]
                    yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(near.astype(np.int64)), pa.list_(pa.int64()))],
                                                     names=["vec_id", "vector", "lists"])
        return assign

    schema = "vec_id long, vector array<double>, lists array<long>"
    members = staged(vectors.mapInArrow(placed(1), schema).select("vec_id", "vector", F.explode("lists").alias("list")), "members")
    seekers = staged(vectors.where(is_query).mapInArrow(placed(probes), schema)
                     .select(F.col("vec_id").alias("query_id"), "vector", F.explode("lists").alias("list")), "queries")

    # A long list is cut into blocks of members and of queries, and each pair of blocks is one group.
    # There are at most as many counts as lists.
    def parts(frame: DataFrame, rows: int, name: str) -> DataFrame:
        return frame.groupBy("list").agg(F.ceil(F.count("*") / rows).alias(name))

    sizes = F.broadcast(parts(members, BLOCK_ROWS, "member_parts").join(parts(seekers, QUERY_ROWS, "query_parts"), "list"))

    def every(count: str):
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    left = (seekers.join(sizes, "list").withColumn("query_part", F.pmod(F.xxhash64("query_id"), "query_parts"))
            .withColumn("member_part", every("member_parts")).select("list", "member_part", "query_part", "query_id", "vector"))
    right = (members.join(sizes, "list").withColumn("member_part", F.pmod(F.xxhash64("vec_id"), "member_parts"))
             .withColumn("query_part", every("query_parts")).select("list", "member_part", "query_part", "vec_id", "vector"))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(candidates):
            raw, ids = matrix(candidates["vector"].combine_chunks()), candidates["vec_id"].to_numpy()
            rotated = unit(raw) @ turn
            for query_id, query in zip(queries["query_id"].to_numpy(), matrix(queries["vector"].combine_chunks())):
                near = scan((unit(query[None]) @ turn)[0], rotated, k + 1)
                near = near[ids[near] != query_id]
                score = cosines(query, raw[near])
                best = np.lexsort((ids[near], -score))[:k]
                found["query_id"] += [query_id] * len(best)
                found["vec_id"] += list(ids[near][best])
                found["score"] += list(score[best])
        return pa.table({name: pa.array(values, pa.float64() if name == "score" else pa.int64()) for name, values in found.items()})

    keys = ["list", "member_part", "query_part"]
    pairs = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    return nearest_neighbours(usable_vectors(spark.read.parquet(f"{folder}/embeddings.parquet")), F.col("vec_id") % 50 == 0)
