"""Near copies among embeddings, by Euclidean p-stable hashing.

Vectors of length 1 are projected on random normal directions, and each
projection is cut into cells.  Vectors that share all cells of one table meet in
a bucket; near vectors do so in at least one of several tables.  Within a bucket
exact cosines decide.  How many projections and tables are needed follows from
the number of vectors, the threshold and the share of links that may be missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .nearest_neighbours import matrix, unit
from .staging import staged
from .words import BASE, mix

CELL = 2.0
COMPANIONS = 512
BLOCK_ROWS = 2048


def meeting_chance(distance: float) -> float:
    """How likely one projection puts two vectors at this distance into the same cell."""
    cells = CELL / distance
    tail = math.erfc(cells / math.sqrt(2))
    return 1 - tail - 2 / (math.sqrt(2 * math.pi) * cells) * (1 - math.exp(-cells * cells / 2))


def hashing_plan(vectors: int, threshold: float, missed: float) -> tuple[int, int]:
    """Projections per table and number of tables.

    Unrelated vectors, about at right angles, share a bucket with a few hundred others
    at most; of the pairs exactly at the threshold the share ``missed`` never meets.
    """
    projections = max(1, math.ceil(math.log(max(vectors / COMPANIONS, 1)) / -math.log(meeting_chance(math.sqrt(2)))))
    meeting = meeting_chance(math.sqrt(max(2 - 2 * threshold, 1e-12))) ** projections
    return projections, max(1, math.ceil(math.log(missed) / math.log1p(-min(meeting, 1 - 1e-12))))


def cells(vectors: np.ndarray, projections: int, tables: int, seed: int = 11) -> np.ndarray:
    """One number per vector and table that stands for its cells there."""
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(vectors.shape[1], tables * projections))
    places = np.floor((vectors @ directions + rng.uniform(0, CELL, tables * projections)) / CELL).astype(np.int64)
    places = places.view(np.uint64).reshape(len(vectors), tables, projections)
    total = np.zeros((len(vectors), tables), dtype=np.uint64)
    for i in range(projections):
        total = mix(total * np.uint64(BASE) + places[:, :, i])
    return total.view(np.int64)


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """One row per different vector of a label, with its smallest vec_id and number of copies."""
    return (rows.where("class is not null").groupBy("class")
            .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector"))
            .withColumn("dimensions", F.size("vector")))


def with_buckets(classes: DataFrame, projections: int, tables: int) -> DataFrame:
    """Add ``buckets``, one per table; different labels or numbers of components never share one."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column("dimensions").to_numpy()
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                found = cells(unit(matrix(rows.column("vector"))), projections, tables)
                buckets = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, tables, dtype=np.int32)), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*rows.columns, buckets], names=[*rows.schema.names, "buckets"])

    schema = "class long, copies long, label string, vector array<double>, dimensions int, buckets array<long>"
    rows = classes.select("class", "copies", F.col("label").cast("string").alias("label"), "vector", "dimensions").mapInArrow(hashed, schema)
    return rows.withColumn("buckets", F.transform("buckets", lambda cell, table: F.xxhash64("label", "dimensions", table, cell))).drop("label")


def bucket_links(members: DataFrame, tables: int, threshold: float) -> DataFrame:
    """Per bucket and class: ``links`` counted there, and ``root``, a class it is connected with.

    A pair that meets in several tables counts in the first.  A bucket with many
    vectors is cut into blocks, and each pair of blocks is compared by itself.
    """
    entries = members.select("class", "copies", "vector", "dimensions", "buckets", F.posexplode("buckets").alias("table", "bucket"))
    sizes = members.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
    large = staged(sizes.where(F.col("count") > BLOCK_ROWS).select("bucket", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")), "large-buckets")
    groups = max(1, members.count() * tables // BLOCK_ROWS)
    entries = entries.join(large, "bucket", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    entries = (entries.withColumn("block", F.pmod(F.xxhash64("class"), "blocks"))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
               .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))
    # Small buckets share groups; a pair of blocks is a group of its own.
    group = F.when(F.col("blocks") > 1, F.xxhash64("bucket", "low", "high")).otherwise(F.pmod("bucket", F.lit(groups)))

    def compared(table: pa.Table) -> pa.Table:
        column = {name: table[name].to_numpy() for name in ("class", "copies", "table", "bucket", "block", "low", "high")}
        directions = unit(matrix(table["vector"].combine_chunks()))
        buckets = table["buckets"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
        order = np.lexsort((column["high"], column["low"], column["bucket"]))
        key = np.stack([column[name][order] for name in ("bucket", "low", "high")])
        starts = np.flatnonzero(np.concatenate([[True], (key[:, 1:] != key[:, :-1]).any(axis=0)]))
        found = [[np.zeros(0, np.int64)] for _ in range(3)]
        for start, stop in zip(starts, np.append(starts[1:], len(order))):
            if stop - start < 2:
                continue
            rows = order[start:stop]
            near = directions[rows] @ directions[rows].T >= threshold
            np.fill_diagonal(near, False)
            if column["low"][rows[0]] != column["high"][rows[0]]:
                near &= column["block"][rows][:, None] != column["block"][rows][None, :]
            if not near.any():
                continue
            root, before = np.arange(len(rows)), None
            while before is None or (root != before).any():
                before = root
                root = np.minimum(root, np.where(near, root[None, :], len(rows)).min(axis=1))
            for earlier in range(column["table"][rows[0]]):
                near &= buckets[rows, earlier][:, None] != buckets[rows, earlier][None, :]
            touched = np.flatnonzero((root != np.arange(len(rows))) | near.any(axis=1))
            found[0].append(column["class"][rows[touched]])
            found[1].append((near @ column["copies"][rows])[touched])
            found[2].append(column["class"][rows[root[touched]]])
        return pa.table({name: pa.array(np.concatenate(parts)) for name, parts in zip(("class", "links", "root"), found)})

    return (entries.select(group.alias("group"), "dimensions", "class", "copies", "table", "bucket", "block", "low", "high", "vector", "buckets")
            .groupBy("group", "dimensions").applyInArrow(compared, "class long, links long, root long"))


def similar_vectors(table: DataFrame, threshold: float = 0.93, missed: float = 0.001) -> DataFrame:
    """vec_id, n_links, component_id and kept of every row; ``table`` has vec_id, embedding and label.

    Rows link when their labels are equal and the cosine of their vectors is at
    least ``threshold``.  ``n_links`` counts the other rows that a row links with,
    ``component_id`` is the smallest vec_id that links lead to, and ``kept`` tells
    whether that is the row itself.  Of links just at the threshold about the share
    ``missed`` isn't found, of closer ones far fewer.

    A row links with nothing if its label is null or its vector is null, empty, zero
    or has null or non-finite components.  Vectors with different numbers of
    components don't link.  A repeated row counts as a row of its own.  A row with a
    null vec_id links like others and is kept only if no row with an id is in its
    component.  Other columns are ignored; no rows give no rows.
    """
    vector = F.col("embedding").cast("array<double>")
    usable = (F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(vector, lambda x: x != 0) & F.col("label").isNotNull())
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), "label", vector.alias("vector"),
                        F.when(usable, F.xxhash64("label", vector)).alias("class"))
    classes = staged(distinct_vectors(rows), "vectors")
    projections, tables = hashing_plan(classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0, threshold, missed)
    links = staged(bucket_links(staged(with_buckets(classes, projections, tables), "buckets"), tables, threshold), "links")
    counts = links.groupBy("class").agg(F.sum("links").alias("links"))
    roots = connected_components(links.select(F.col("class").alias("a"), F.col("root").alias("b")))
    named = (classes.select("class", "first_id", "copies").join(counts, "class", "left")
             .join(roots.withColumnRenamed("node", "class"), "class", "left").withColumn("root", F.coalesce("root", "class")))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = staged(named.join(smallest, "root").select(
        "class", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "components")
    component = F.when(F.col("class").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.select("vec_id", "class").join(named, "class", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of near copies among all embeddings of a folder of tables."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
