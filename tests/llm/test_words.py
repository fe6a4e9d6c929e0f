import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.llm.statistics import text_counts
from stratum.llm.words import slices, span_hashes, text_bytes, word_spans

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="ab#\n \té ", max_size=40)), min_size=1, max_size=6)


@given(TEXTS)
@settings(max_examples=200, deadline=None)
def test_words_are_those_of_the_pattern(texts):
    data, offsets = text_bytes(pa.array(texts, pa.string()))
    starts, ends, owner = word_spans(data, offsets)
    found = [(int(o), data[s:e].tobytes().decode()) for s, e, o in zip(starts, ends, owner)]
    assert found == [(i, word) for i, text in enumerate(texts) for word in WORD.findall(text or "")]


@given(TEXTS)
@settings(max_examples=200, deadline=None)
def test_counts_equal_a_plain_count(texts):
    counts = text_counts(*text_bytes(pa.array(texts, pa.string())))
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        windows = [tuple(words[j:j + 3]) for j in range(len(words) - 2)]
        repeated = {j + k for j, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        assert counts["n_words"][i] == len(words)
        assert counts["word_chars"][i] == sum(map(len, words))
        assert counts["n_symbols"][i] == sum(c in "#*$%&|<>" for c in text or "")
        assert counts["n_dup_lines"][i] == len(lines) - len(set(lines))
        assert counts["n_repeat_words"][i] == len(repeated)


def test_hashes_do_not_depend_on_the_place_of_a_word():
    data, offsets = text_bytes(pa.array(["The cat the cat", "x THE"]))
    hashes = span_hashes(data, *word_spans(data, offsets)[:2], lower=True)
    assert hashes[0] == hashes[2] == hashes[5] and len(np.unique(hashes)) == 3


def test_regular_long_words_differ():
    # Made-up words whose letters follow one rule, with a and b exchanged.
    one = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))
    other = one.translate(str.maketrans("ab", "ba"))
    data, offsets = text_bytes(pa.array([f"{one} {other}  {one}"]))
    hashes = span_hashes(data, *word_spans(data, offsets)[:2])
    assert hashes[0] == hashes[2] != hashes[1]


def test_slices_keep_all_rows_in_order():
    batch = pa.RecordBatch.from_arrays([pa.array(["a" * n for n in (5, 0, 30, 1, 1, 9)])], names=["text"])
    parts = list(slices(batch, limit=10))
    assert pa.Table.from_batches(parts)["text"].to_pylist() == batch.column("text").to_pylist()
    assert all(len(part) == 1 or sum(map(len, part.column("text").to_pylist())) <= 10 for part in parts)
