import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.llm.word_runs import find_runs, periodic_runs, run_digests


def plain(words, repeats, shortest):
    """All runs by trying every period at every place."""
    runs = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(shortest, repeats * period):
                runs.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


phrases = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 9)), max_size=6)


@given(st.lists(phrases, max_size=5), st.sampled_from([(2, 2), (2, 5), (3, 4), (4, 6)]))
@settings(max_examples=400, deadline=None)
def test_equals_trying_every_period(texts, limits):
    texts = [[word for phrase, times in text for word in phrase * times] for text in texts]
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(int)
    numbers = np.array([word for text in texts for word in text], dtype=np.int64)
    found = find_runs(numbers, np.repeat(np.arange(len(texts)), np.diff(bounds)), *limits)
    expected = [(start + at, length, period) for at, text in zip(bounds, texts) for start, length, period in plain(text, *limits)]
    assert [tuple(run) for run in found] == sorted(expected, key=lambda run: (run[0], run[2]))


def test_texts_are_collapsed(spark, documents, odd_rows):
    # Made-up texts.
    rows = odd_rows + [(20, "go " * 6 + "now"), (21, "go\x0b" * 5), (22, "x a b a b a b a\ta b y"), (23, " a b a b a b a b a go go go go go go"), (24, "z " * 30000)]
    found = {row.doc_id: row for row in periodic_runs(documents(rows)).collect()}
    runs = {doc_id: ([tuple(run) for run in row.runs], row.collapsed) for doc_id, row in found.items()}
    assert runs[1] == runs[2] == runs[3] == ([], "")
    assert runs[20] == ([(0, 6, 1)], "go now") and runs[21] == ([], "go go go go go")
    assert runs[22] == ([], "x a b a b a b a a b y")
    assert runs[23] == ([(0, 9, 2), (9, 6, 1)], "a b go") and runs[24] == ([(0, 30000, 1)], "z")
    assert periodic_runs(documents(rows)).count() == len(rows)
    assert periodic_runs(documents(rows[:1])).where("false").count() == 0


def test_digests(spark, documents):
    # Made-up texts.
    row = run_digests(documents([(1, "a b " * 4 + "c c c c c c c"), (2, None)])).orderBy("doc_id").collect()
    assert tuple(row[0]) == (1, 2, 8, 7, 1, 7000, hashlib.sha256(b"0,8,2\n8,7,1\n").hexdigest(), hashlib.sha256(b"a b c").hexdigest())
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(row[1]) == (2, 0, None, None, None, None, nothing, nothing)
