import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stratum.llm import packing
from stratum.llm.packing import WINDOW, LexicalIndex, best_first, pack, pack_documents
from stratum.llm.token_counts import cached_counts, count_tokens
from stratum.llm.tokens import load_tokenizer, tokenizer_folder, tokenizer_version
from stratum.session import stage_path


@pytest.fixture(scope="module")
def reference():
    return Tokenizer.from_file(os.path.join(tokenizer_folder(), "byte_bpe_50k.json"))


ODD_TEXTS = ["", "a  b\n\n c\t", "it's 1234 é ü ß 漢字 🙂", "<|endoftext|> x<|endoftext|>", "   \x1c", "x" * 3000, "ሴ́ ́"]


def test_tokens_equal_those_of_the_vocabularys_own_library(reference):
    tokenizer = load_tokenizer(tokenizer_folder())
    for text in ODD_TEXTS:
        assert tokenizer.encode(text, allowed_special="all") == reference.encode(text, add_special_tokens=False).ids


def test_counts_and_what_the_cache_saves(spark, documents, odd_rows, reference):
    cache, folder = stage_path(spark, "cache"), tokenizer_folder()
    rows = [*odd_rows, *((20 + i, text) for i, text in enumerate(ODD_TEXTS))]
    for _ in range(2):
        got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens) for r in count_tokens(documents(rows), cache, folder).collect())
        assert got == sorted((i or 0, len((t or "").encode()), len(reference.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
        # The second run adds nothing.
        assert spark.read.parquet(cache).count() == len({text or "" for _, text in rows})
    assert cached_counts(spark, cache, "another version").count() == 0 < cached_counts(spark, cache, tokenizer_version(folder)).count()
    assert count_tokens(documents(rows).limit(0), cache, folder).count() == 0


def test_every_token_lies_in_one_piece(documents, odd_rows, reference):
    pieces = pack_documents(documents([row for row in odd_rows if row[0]]), tokenizer_folder()).toPandas()
    assert all(zlib.crc32(np.array(p.ids, dtype="<u4").tobytes()) == p.ids_crc32 and len(p.ids) == p.length for p in pieces.itertuples())
    whole = {i: [*reference.encode(text or "", add_special_tokens=False).ids, 1] for i, text in odd_rows if i}
    for doc_id, own in pieces.groupby("doc_id"):
        times = 2 if doc_id == 5 else 1
        assert sorted(t for ids in own.ids for t in ids) == sorted(whole[doc_id] * times)
        if times == 1:
            assert [t for ids in own.sort_values("start").ids for t in ids] == whole[doc_id]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= WINDOW
        assert own.length.sum() & (own.length.sum() - 1) == 0
    assert pack_documents(documents(odd_rows).limit(0), tokenizer_folder()).count() == 0


def test_scores_equal_plain_bm25():
    rng = np.random.default_rng(4)
    ids = [np.append(rng.zipf(1.3, size=n) % 300, 1).astype("<u4") for n in (0, 1, 7, 60, 60, 200, 900)] * 3
    texts = [row[:-1].tolist() for row in ids]
    mean = np.mean([len(text) for text in texts])
    index = LexicalIndex(ids)
    for seed, text in enumerate(texts):
        expected = np.zeros(len(ids))
        for term in set(text):
            having = sum(term in other for other in texts)
            rarity = np.log(1 + (len(ids) - having + 0.5) / (having + 0.5))
            for number, other in enumerate(texts):
                count = other.count(term)
                expected[number] += rarity * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(other) / mean))
        assert np.allclose(index.scores(seed), expected, rtol=1e-5)
        unused = rng.random(len(ids)) < 0.8
        found = list(best_first(index.scores(seed), unused))
        assert sorted(found) == np.flatnonzero(unused & (expected > 0)).tolist() and (np.diff(expected[found]) <= 1e-4).all()


def test_neighbours_share_sequences():
    rng = np.random.default_rng(3)
    topics = [rng.integers(1000 * t, 1000 * t + 60, size=(20, 400)) for t in range(1, 6)]
    ids = [row.astype("<u4") for group in zip(*topics) for row in group]
    together = {}
    for document, _, _, sequence, _ in pack(ids, list(range(len(ids)))):
        together.setdefault(sequence, []).append(document % 5)
    assert np.mean([len(set(topics)) == 1 for topics in together.values()]) > 0.7


def test_related_documents_meet_over_many_shards(documents, monkeypatch):
    # Made up: 16 topics with words of their own beside common ones, and 200 copies of one text.
    rng = np.random.default_rng(5)
    tokenizer = load_tokenizer(tokenizer_folder())
    words = [word for word in (tokenizer.decode([i]) for i in range(5000, 20000)) if word[0] == " " and word[1:].isalpha()][:17 * 40]
    rows = [(i, "".join(words[w + (i % 16 * 40 if w < 40 else 600)] for w in rng.integers(0, 80, size=100))) for i in range(800)]
    rows += [(i, "the same text " * 80) for i in range(800, 1000)]
    monkeypatch.setattr(packing, "REGION_BYTES", sum(len(text) for _, text in rows) // 16)
    monkeypatch.setattr(packing, "SHARD_TOKENS", 10_000)
    pieces = pack_documents(documents(rows), tokenizer_folder()).toPandas()
    assert sorted(pieces.doc_id.unique()) == list(range(1000)) and pieces.length.sum() == pieces.drop_duplicates("doc_id").doc_tokens.sum()
    assert (pieces.groupby("sequence_id").offset.agg(lambda offsets: (offsets == 0).sum()) == 1).all()
    topic = pieces.doc_id.where(pieces.doc_id >= 800, pieces.doc_id % 16)[pieces.doc_id < 800]
    common = topic.groupby(pieces.sequence_id).agg(lambda own: own.value_counts().iloc[0])
    assert common.sum() / len(topic) > 0.7


def test_very_many_short_documents(spark):
    docs = spark.range(150_000).selectExpr("nullif(id, 7) AS doc_id", "if(id % 3 = 0, 'a b', '') AS text")
    pieces = pack_documents(docs, tokenizer_folder(), with_ids=False).toPandas()
    assert pieces.length.sum() == 250_000 and pieces.doc_id.isna().sum() == 1 and pieces.doc_id.nunique() == 149_999
    assert (pieces.groupby("sequence_id").length.sum() == WINDOW).mean() > 0.5


def test_a_run_of_over_a_million_spaces(documents, reference):
    # Made up: too long a run for the fast library.
    text = "a" + " " * 1_000_001 + "b"
    expected = len(reference.encode(text, add_special_tokens=False).ids)
    docs = documents([(1, text), (2, "short")])
    counted = count_tokens(docs, stage_path(docs.sparkSession, "cache"), tokenizer_folder())
    assert {r.doc_id: r.n_tokens for r in counted.collect()}[1] == expected
    pieces = pack_documents(docs, tokenizer_folder(), with_ids=False).where("doc_id = 1").collect()
    assert sum(p.length for p in pieces) == expected + 1


def test_rarity_counts_every_document(spark):
    # Made up: one token that all documents have, and one that a single document of many has.
    rows = 20_000
    tokens = spark.range(rows).selectExpr("if(id = 12345, X'07000900', X'07000700') AS tokens")
    rarity = packing.token_rarity(tokens, rows, "<u2", tokenizer_folder())
    assert np.isclose(rarity[7], 0) and np.isclose(rarity[9], np.log((rows + 1) / 2)) and np.isclose(rarity[8], np.log(rows + 1))
