import numpy as np
import pytest

from stratum.llm import embedding_copies
from stratum.llm.embedding_copies import hashing_plan, meeting_chance, similar_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, kept string"


def brute_force(rows, threshold=0.93):
    """Links by comparing all pairs, and components by following them."""
    def usable(v):
        return v and all(x is not None and np.isfinite(x) for x in v) and any(v)

    links = {i: set() for i in range(len(rows))}
    for i, (_, a, label, _) in enumerate(rows):
        for j, (_, b, other, _) in enumerate(rows[:i]):
            if usable(a) and usable(b) and len(a) == len(b) and label is not None and label == other:
                a_, b_ = np.array(a), np.array(b)
                if a_ @ b_ / np.linalg.norm(a_) / np.linalg.norm(b_) >= threshold:
                    links[i].add(j)
                    links[j].add(i)
    result = []
    for i, row in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        ids = [rows[j][0] for j in seen if rows[j][0] is not None]
        component = min(ids, default=None)
        result.append((row[0], len(links[i]), component, row[0] == component))
    return sorted(result, key=str)


def found(spark, rows):
    return sorted(map(tuple, similar_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()), key=str)


@pytest.mark.parametrize("block", [2048, 40])
def test_equals_comparing_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_copies, "BLOCK_ROWS", block)
    monkeypatch.setattr(embedding_copies, "COMPANIONS", 30)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(60, 24))
    vectors = [centres[rng.integers(60) if i % 3 else 0] + 0.16 * rng.normal(size=24) for i in range(500)]
    vectors += vectors[:40]
    rows = [(1000 - i, v.tolist(), i % 2, "x") for i, v in enumerate(vectors)]
    assert found(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0], 1, ""), (4, [2.0, 0.1], 1, ""), (3, [1.0, 0.0], 2, ""), (2, [1.0, 0.0], None, ""), (6, None, 1, ""),
            (7, [0.0, 0.0], 1, ""), (8, [nan, 1.0], 1, ""), (9, [inf, 1.0], 1, ""), (10, [None, 1.0], 1, ""), (11, [], 1, ""),
            (12, [1.0], 1, ""), (5, [1.0, 0.0], 1, ""), (None, [1.0, 0.0], 1, ""), (None, [0.0, 1.0], 1, "")]
    expected = [row if row[0] is not None else (None, row[1], row[2], row[2] is None) for row in brute_force(rows)]
    assert found(spark, rows) == sorted(expected, key=str)
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert similar_vectors(spark.createDataFrame(rows[4:11], SCHEMA)).where("kept").count() == 7


def test_more_vectors_need_more_projections_and_few_more_tables():
    assert meeting_chance(0.37) > 0.85 > 0.5 > meeting_chance(1.41)
    assert hashing_plan(10**9, 0.93, 0.001)[0] > hashing_plan(10**6, 0.93, 0.001)[0] > hashing_plan(10, 0.93, 0.001)[0] == 1
    assert hashing_plan(10**6, 0.93, 0.001)[1] < 80
