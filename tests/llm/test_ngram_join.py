import random
import re

import numpy as np

from stratum.llm.components import connected_components
from stratum.llm.ngram_join import SEVERAL, combined_postings, drop_similar, join_similar, light_limit


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def components(rows):
    """Compare all pairs."""
    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}
    for i in sets:
        for j in sets:
            common = len(sets[i] & sets[j])
            if i < j and common and 100 * common >= 80 * len(sets[i] | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_components_equal_a_comparison_of_all_pairs(documents):
    rng = random.Random(4)
    passage = [f"p{i}" for i in range(40)]
    rows = []
    for base in range(45):
        # Sizes on both sides of the limit between light and heavy sets.
        words = [f"b{base}w{i}" for i in range(rng.choice([5, 9, 12, 13, 14, 16, 40, 120]))]
        if base % 3 == 0:
            words += passage
        for _ in range(rng.choice([1, 2, 5])):
            copy = list(words)
            for _ in range(rng.choice([0, 1, 1, 2])):
                place = rng.choice([0, len(copy) - 1, rng.randrange(len(copy))])
                copy[place] = f"n{rng.randrange(10**9)}"
            rows.append((len(rows), " ".join(copy[:len(copy) - rng.choice([0, 0, 1])])))
    rng.shuffle(rows)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(documents(rows)).collect()}
    assert got == components(rows)


def test_a_link_at_exactly_the_limit(documents):
    # Made up: 8 shingles against 10 that contain them, and 7 against the same 10.
    words = [f"w{i}" for i in range(14)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:12])), (3, " ".join(words[3:]))]
    got = {r.doc_id: r.component_id for r in join_similar(documents(rows)).collect()}
    assert got == {1: 1, 2: 1, 3: 3} == {i: c for i, (_, c) in components(rows).items()}
    assert light_limit() == 9


def test_texts_read_together_send_each_shingle_once():
    # Texts 0 and 2 are copies; shingle 4 stands in all texts, 6 in the copies only.
    shingles, owner = np.array([4, 6, 4, 8, 4, 6, 4], dtype=np.uint64), np.array([0, 0, 1, 1, 2, 2, 3])
    sent, classes, shared = combined_postings(shingles, np.array([70, 50, 70, 90]), owner)
    assert sent.tolist() == [4, 6, 8] and classes.tolist() == [SEVERAL, 70, 50] and shared.tolist() == [1, 1, 0, 1]


def test_odd_rows(documents, odd_rows):
    got = sorted(((r.doc_id or 0, r.n_shingles, r.component_id) for r in join_similar(documents(odd_rows)).collect()))
    assert got == [(0, 1, 5), (1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 59996, 4), (5, 1, 5), (5, 1, 5), (6, 1, 5), (7, 1, 7), (8, 1, 8)]


def test_no_documents(documents):
    assert join_similar(documents([(1, "a")]).where("doc_id = 2")).count() == 0


def test_one_of_each_group_stays_with_all_columns(documents):
    docs = documents([(1, "a b c d e f"), (2, "A b c d e f"), (3, "other words"), (4, None)])
    kept = drop_similar(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_one_row_of_each_group_stays_whatever_its_id(documents):
    # An id on two texts, copies that share an id, and copies without one.
    first, second, third, fourth = "a b c d e f", "g h i j k l", "m n o p q r", "s t u v w x"
    rows = [(1, first), (2, first), (2, second), (3, third), (3, third), (None, third), (None, fourth), (None, fourth), (None, ""), (None, "")]
    kept = [(r.doc_id, r.text) for r in drop_similar(documents(rows)).collect()]
    assert sorted(kept, key=str) == sorted([(1, first), (2, second), (3, third), (None, fourth), (None, ""), (None, "")], key=str)


def test_components_of_a_path_and_a_star(spark):
    edges = [(i + 1, i) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, **{i: 100 for i in range(101, 120)}}
