"""Classifiers are measured on documents that they haven't learnt from; all texts are made up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from stratum.llm import boosted_trees, quality_classifier, quality_rules, toxicity
from stratum.llm.labels import held_out

RNG = random.Random(9)
WORDS = ["".join(RNG.choice("abcdefghijklm") for _ in range(RNG.randint(2, 7))) for _ in range(400)]


def text(good=True, insult=None):
    words = [RNG.choice(WORDS) for _ in range(RNG.randint(55, 120))]
    if insult:
        words[RNG.randrange(len(words))] = insult
    return " ".join(words if good else [f"{word}%%%" for word in words])


@pytest.fixture(scope="module")
def labelled(spark, documents):
    rows = [(i, text(i % 4 != 0, RNG.choice(["zozzle", "quonks", "quonkier"]) if i % 5 == 1 else None)) for i in range(900)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 5 == 1)) for i in range(900)] + [(3, None, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    return documents(rows), labels


def test_quality_classifier_on_held_out_documents(labelled):
    scored = quality_classifier.classify_quality(*labelled).where(held_out("doc_id")).collect()
    assert len(scored) > 100 and np.mean([r.predicted == int(r.doc_id % 4 != 0) for r in scored]) > 0.98


def test_quality_rules_on_held_out_documents(labelled):
    docs, labels = labelled
    judged = quality_rules.apply_quality_rules(docs, quality_rules.train(docs, labels)).where(held_out("doc_id")).collect()
    assert np.mean([r.kept == (r.doc_id % 4 != 0) for r in judged]) > 0.98


def test_toxicity_on_held_out_documents(labelled):
    docs, labels = labelled
    grammar = toxicity.train(docs, labels)
    assert "zozzle" in grammar.insults and any(form.startswith("quon") for form in grammar.insults)
    scored = toxicity.toxicity_scores(docs, grammar).where(held_out("doc_id")).collect()
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 5 == 1) for r in scored]) > 0.98


def test_clauses_are_scored_not_words():
    grammar = toxicity.Grammar(("zozzle",), {})
    found = toxicity.automaton(grammar.insults)

    def score(words):
        return toxicity.text_score(toxicity.matched_clauses(words, found), grammar.weights)

    assert score("You zozzle!") > 0.8 > 0.5 > score("She said, he called me no zozzle.") > 0
    assert score("zozzles are birds") == score("") == 0
    assert score("I will kill you") > 0.5 > score("kill the process")
    assert toxicity.matched_clauses("not you. Zozzle, zozzle zozzle", found) == ["insult", "insult"]


def test_odd_rows_and_no_labels(documents, odd_rows, labelled):
    docs, labels = documents(odd_rows), labelled[1].limit(0)
    for scored in (quality_classifier.classify_quality(docs, labels),
                   toxicity.toxicity_scores(docs, toxicity.train(docs, labels))):
        rows = scored.collect()
        assert len(rows) == len(odd_rows) and all(0 <= r.score <= 1 for r in rows)
    judged = {r.doc_id: r for r in quality_rules.apply_quality_rules(docs, quality_rules.train(docs, labels)).collect()}
    assert judged[1].base_failed and not judged[1].kept and judged[4].n_words == 60000 and judged[4].kept
    assert quality_classifier.classify_quality(docs.limit(0), labels).count() == 0


def test_pairs_by_sums_equal_a_sum_over_all_pairs():
    rng = np.random.default_rng(1)
    machine = quality_classifier.fit(pa.array(["a b c", "d e"]), np.array([1, 0]), epochs=1)
    texts = pa.array(["a b b x"])
    buckets, values, bounds, form = quality_classifier.encode(texts)
    form = rng.normal(size=form.shape)
    x = np.concatenate([values, form[0]])
    w = np.concatenate([machine.word_weights[buckets], machine.form_weights])
    v = np.concatenate([machine.word_vectors[buckets], machine.form_vectors])
    pairs = sum(x[i] * x[j] * (v[i] @ v[j]) for i in range(len(x)) for j in range(i))
    assert quality_classifier.forward(machine, buckets, values, bounds, form)[0][0] == pytest.approx(machine.bias + w @ x + pairs)


def test_trees_keep_their_monotonic_constraints():
    rng = np.random.default_rng(2)
    rows = rng.random((3000, 2))
    y = ((rows[:, 0] > 0.5) ^ (rng.random(3000) < 0.1) ^ ((rows[:, 1] > 0.4) & (rows[:, 1] < 0.6))).astype(float)
    trees = boosted_trees.fit(rows, y, {1: -1})
    steps = np.column_stack([np.repeat([0.2, 0.8], 200), np.tile(np.linspace(0, 1, 200), 2)])
    scores = trees.predict(steps).reshape(2, 200)
    assert (np.diff(scores, axis=1) <= 1e-12).all() and scores[1].min() > scores[0].max()


def test_a_stem_can_need_two_endings():
    # Made-up words for the test: "grumf" with several endings marks toxic texts, with one ending it is harmless.
    endings = "ak el im or us yn ev ib".split()
    toxic = [f"w{a}x grumf{a} and v{b}x grumf{b} here" for a in endings for b in endings if a < b]
    clean = [f"the grumf{a} of {b}{b} is plain" for a in endings for b in endings] * 3
    grammar = toxicity.fit(toxic + clean, np.array([1] * len(toxic) + [0] * len(clean)))
    assert any(insult.endswith("**") for insult in grammar.insults)
    found = toxicity.automaton(grammar.insults)
    assert toxicity.matched_clauses("A grumfak, then grumfus.", found) == ["insult", "insult"]
    assert toxicity.matched_clauses("A grumfak, then grumfak.", found) == []
