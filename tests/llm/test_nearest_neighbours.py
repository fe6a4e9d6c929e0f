import numpy as np
from pyspark.sql import functions as F

from stratum.llm.nearest_neighbours import nearest_neighbours, usable_vectors


def exact(ids, vectors, query, k=5):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    score = unit @ unit[query]
    order = [i for i in np.lexsort((ids, -np.round(score, 12))) if i != query][:k]
    return ids[order].tolist()


def table(spark, rows):
    return usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))


def test_recall_over_several_lists_and_blocks(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 48))
    vectors = (centres[rng.integers(40, size=6000)] + 0.6 * rng.normal(size=(6000, 48))).astype(np.float32)
    ids = np.arange(6000)
    found = {}
    for row in nearest_neighbours(table(spark, [(int(i), v.tolist()) for i, v in zip(ids, vectors)]), F.col("vec_id") % 50 == 0).collect():
        found.setdefault(row.query_id, {})[row["rank"]] = row.vec_id
    assert all(sorted(ranks) == [1, 2, 3, 4, 5] for ranks in found.values()) and len(found) == 120
    hits = [len(set(found[q].values()) & set(exact(ids, vectors.astype(float), q))) / 5 for q in found]
    assert np.mean(hits) >= 0.9


def test_ties_odd_vectors_and_few_candidates(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (4, [2.0, 0.0]), (3, [1.0, 0.0]), (9, [0.0, 1.0]), (9, [0.0, 1.0]), (10, None), (11, [0.0, 0.0]),
            (12, [nan, 1.0]), (13, [inf, 1.0]), (14, [None, 1.0]), (15, []), (None, [1.0, 0.0])]
    found = nearest_neighbours(table(spark, rows), F.col("vec_id") % 50 == 0).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(0, 1, 3, 1.0), (0, 2, 4, 1.0), (0, 3, 9, 0.0)]
    assert nearest_neighbours(table(spark, rows[5:]).where("vec_id > 9"), F.lit(True)).count() == 0
