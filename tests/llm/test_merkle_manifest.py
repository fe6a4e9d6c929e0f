import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratum.llm import merkle_manifest
from stratum.llm.merkle_manifest import build_manifest, checked_copies, nodes_in, place

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string, root int"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row, text):
    fields = [row[0], row[1], row[2], row[3], text]
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def plain(rows):
    """Roots and proofs, worked out level by level with lists."""
    def tree(level):
        paths, owner = [[] for _ in level], list(range(len(level)))
        while len(level) > 1:
            for i, at in enumerate(owner):
                run = at // 16 * 16
                paths[i].append(("".join(level[run:at]), "".join(level[at + 1:run + 16])))
            level = [digest("".join(level[i:i + 16])) for i in range(0, len(level), 16)]
            owner = [at // 16 for at in owner]
        return level[0], paths

    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: r[0]) for s in sources}
    trees = {s: tree([leaf(r, r[4]) for r in members[s]]) for s in sources}
    root, tops = tree([trees[s][0] for s in sources])
    result = []
    for s, above in zip(sources, tops):
        for row, path in zip(members[s], trees[s][1]):
            folded = leaf(row, row[5])
            for before, after in path + above:
                folded = digest(before + folded + after)
            result.append((row[0], leaf(row, row[4]), trees[s][0], root, digest("".join(a + b for a, b in path + above)), folded, folded == root))
    return sorted(result)


def test_array_places_every_node_once_and_halves_stay_together():
    for levels in range(1, 5):
        places = np.concatenate([place(levels, depth, np.arange(16 ** depth)) for depth in range(levels)])
        assert sorted(places) == list(range(nodes_in(levels)))
    assert place(4, 2, np.array([0, 1])).tolist() == [17, 34] and place(4, 3, np.array([0, 15, 16])).tolist() == [18, 33, 35]


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_building_level_by_level(spark, monkeypatch, levels):
    # Made-up texts; every fifth copy was changed on the way.
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK_LEAVES", 16 ** levels)
    sizes = {None: 1, "": 16, "a": 17, "Z": 300, "é": 257, "b": 5, **{f"s{i}": 1 for i in range(15)}}
    rows = []
    for source, size in sizes.items():
        for _ in range(size):
            i = len(rows) * 7 % 10007
            text = None if i % 11 == 0 else f"Text é {i}"
            rows.append((i, source, None if i % 3 == 0 else "en", i, text, text and i % 5 == 0 and text.lower() or text, 1))
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = sorted(map(tuple, checked_copies(table, text=F.col("received")).collect()))
    assert found == plain(rows)
    assert 0 < sum(not row[-1] for row in found) < 200


def test_one_document_repeated_rows_and_none(spark):
    row = (None, None, None, None, None, None, 1)
    one = checked_copies(spark.createDataFrame([row], SCHEMA)).collect()
    assert [tuple(r) for r in one] == [(None, digest("-----"), digest("-----"), digest("-----"), digest(""), digest("-----"), True)]
    repeated = build_manifest(spark.createDataFrame([row, row], SCHEMA))
    assert repeated.root == digest(digest("-----") * 2) and repeated.proofs.count() == 2
    nothing = spark.createDataFrame([], SCHEMA)
    assert build_manifest(nothing).root is None and checked_copies(nothing).count() == 0
