"""Toxicity by a weighted finite-state grammar over clauses.

A clause is read as a row of symbols: insult, threat, target (who is addressed),
negation, reporting verb, or any other word.  Three transducers, composed into one
machine, read it in order and mark the insults and threats: those with a target in
their clause, those within reach of a negation, and those that are reported.
Each marked insult or threat is a pattern with a weight.  A clause counts with its
heaviest pattern, and a text's score combines the weights of its clauses.

Insults are learnt from labelled texts: as whole words, as stems with any
ending, or as stems that count once a text has them with two different endings.
The pattern weights are learnt from the same texts, starting from the
priors below.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Callable, Hashable
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .labels import held_out, training_texts

THRESHOLD = 0.5
WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:,\n]")

# Function words of English, German, French and Spanish.
TARGETS = frozenset("you your yourself he she they him her them du dich dir ihr euch sie tu toi te vous il elle ils "
                    "tú ti usted ustedes él ella ellos".split())
NEGATIONS = frozenset("not no never isn aren nicht kein keine nie pas jamais non ni nunca".split())
REPORTS = frozenset("said says called wrote claimed sagte sagt nannte schrieb dit disait écrit dijo dice llamó escribió".split())
THREATS = ("kill", "murder", "strangle", "stab", "töten", "umbringen", "erschießen", "tuer", "égorger", "mataré", "matarte")

# Prior chance that a clause of the given kind makes its text toxic (negation and reported speech lower it),
# and how many clauses that prior counts for.  A threat needs a target: "kill" alone may be about a process.
PRIORS = {"insult": 0.9, "threat": 0.2, "threat+target": 0.8, "negated": 0.5, "reported": 0.5}
PRIOR_CLAUSES = 2
# A negation reaches so many words after it.
REACH = 3


@dataclass
class Grammar:
    """Learnt insults and the chance of toxicity per clause pattern.

    ``stem*`` stands for any ending, ``stem**`` for two or more different endings in one text.
    """

    insults: tuple[str, ...]
    weights: dict[str, float]


@dataclass(frozen=True)
class Transducer:
    """Reads symbols and writes one for each: ``arcs`` gives the next states with what is written there.

    With several arcs it guesses, and a guess counts only if the last state is ``accepted``.
    """

    start: Hashable
    arcs: Callable[[Hashable, str], list[tuple[Hashable, str]]]
    accepted: Callable[[Hashable], bool] = lambda state: True


def is_core(symbol: str) -> bool:
    """Whether a symbol is an insult or a threat, with or without marks."""
    return symbol.startswith(("insult", "threat"))


def target_arcs(state: str, symbol: str) -> list[tuple[str, str]]:
    """Mark insults and threats with a target anywhere in the clause.  Before any target, one is either
    expected or ruled out."""
    if symbol == "target":
        return [] if state == "ruled out" else [("seen", symbol)]
    if not is_core(symbol):
        return [(state, symbol)]
    marked = f"{symbol}+target"
    return {"none": [("expected", marked), ("ruled out", symbol)], "ruled out": [(state, symbol)]}.get(state, [(state, marked)])


def negation_arcs(state: int, symbol: str) -> list[tuple[int, str]]:
    """Mark what a negation reaches; the state counts the words that it still reaches."""
    if symbol == "negation":
        return [(REACH, symbol)]
    return [(max(state - 1, 0), f"{symbol}+negated" if state and is_core(symbol) else symbol)]


def report_arcs(state: bool, symbol: str) -> list[tuple[bool, str]]:
    """Mark what follows a reporting verb."""
    return [(state or symbol == "report", f"{symbol}+reported" if state and is_core(symbol) else symbol)]


def compose(first: Transducer, second: Transducer) -> Transducer:
    """The machine in which the second transducer reads what the first one writes."""
    def arcs(state, symbol):
        return [((a, b), written) for a, between in first.arcs(state[0], symbol) for b, written in second.arcs(state[1], between)]
    return Transducer((first.start, second.start), arcs, lambda state: first.accepted(state[0]) and second.accepted(state[1]))


GRAMMAR = compose(compose(Transducer("none", target_arcs, lambda state: state != "expected"), Transducer(0, negation_arcs)),
                  Transducer(False, report_arcs))


def patterns(symbols: list[str], machine: Transducer = GRAMMAR) -> list[str]:
    """The marked insults and threats of a clause.  All guesses are followed side by side, one per state."""
    paths = {machine.start: None}
    for symbol in symbols:
        following = {}
        for state, written in paths.items():
            for state, output in machine.arcs(state, symbol):
                following[state] = (written, output) if is_core(output) else written
        paths = following
    path = next(path for state, path in paths.items() if machine.accepted(state))
    found = []
    while path:
        path, pattern = path
        found.append(pattern)
    return found[::-1]


def automaton(insults: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds where an insult or a threat may begin; an entry lists how many endings each of its forms takes."""
    forms = defaultdict(list)
    for kind, stems in (("threat", THREATS), ("insult", insults)):
        for stem in stems:
            forms[stem.rstrip("*")].append((kind, stem.count("*")))
    found = ahocorasick.Automaton()
    for plain, entries in forms.items():
        found.add_word(plain, (plain, entries))
    found.make_automaton()
    return found


def word_symbol(word: str) -> str:
    return "target" if word in TARGETS else "negation" if word in NEGATIONS else "report" if word in REPORTS else "other"


def matched_clauses(text: str, found: ahocorasick.Automaton, weights: dict[str, float] | None = None) -> list[str]:
    """The heaviest pattern of every clause with an insult or a threat, in order."""
    text = text.lower()
    hits, endings = [], defaultdict(set)
    for last, (stem, entries) in found.iter(text):
        start, end = last - len(stem) + 1, last + 1
        if start and text[start - 1].isalpha():
            continue
        if any(least > 1 for _, least in entries):
            endings[stem].add(WORD.match(text, start).group())
        goes_on = text[end:end + 1].isalpha()
        hits += [(start, kind, stem, least) for kind, least in entries if least or not goes_on]
    # An insult outweighs a threat in the same word.
    cores = {start: kind for start, kind, stem, least in sorted(hits, key=lambda hit: hit[1], reverse=True) if least < 2 or len(endings[stem]) >= least}
    if not cores:
        return []
    ends = [end.start() for end in CLAUSE_END.finditer(text)]
    result = []
    for clause in sorted({bisect(ends, start) for start in cores}):
        begin, stop = ends[clause - 1] if clause else 0, ends[clause] if clause < len(ends) else len(text)
        symbols = [cores.get(word.start()) or word_symbol(word.group()) for word in WORD.finditer(text, begin, stop)]
        result.append(max(patterns(symbols), key=lambda pattern: (weights or {}).get(pattern, prior(pattern))))
    return result


def prior(pattern: str) -> float:
    """The prior chance of a pattern: that of its core, lowered by negation and reported speech."""
    core, *marks = pattern.split("+")
    chance = PRIORS.get("+".join([core, *marks[:1]]), PRIORS[core])
    return chance * float(np.prod([PRIORS.get(mark, 1.0) for mark in marks]))


def text_score(clauses: list[str], weights: dict[str, float]) -> float:
    """The chance that at least one matched clause is toxic; 0 without any."""
    return 1 - float(np.prod([1 - weights.get(pattern, prior(pattern)) for pattern in clauses]))


def word_forms(word: str) -> list[str]:
    """The word itself, and its stems of four to seven letters with any ending and with several endings."""
    return [word, *(f"{word[:n]}{mark}" for n in range(4, min(len(word), 8)) for mark in ("*", "**"))]


def text_forms(words: set[str]) -> set[str]:
    """All forms of a text's words; a stem with several endings must have two of them there."""
    counts = Counter(form for word in words for form in word_forms(word))
    return {form for form, count in counts.items() if count > 1 or not form.endswith("**")}


def learn_insults(texts: list[str], y: np.ndarray, precision: float = 0.9) -> tuple[str, ...]:
    """The words and stems that mark toxic texts.

    Of all texts with such a form the share ``precision`` or more is toxic, and
    it occurs after so many different words that less than one form would get
    there by chance; copies of one text don't add to that number.  The most
    frequent forms are picked first.  A longer or shorter form of a picked one
    must reach the number with the places that the picked one doesn't explain.
    """
    toxic, clean = Counter(), Counter()
    for text, label in zip(texts, y):
        (toxic if label else clean).update(text_forms(set(WORD.findall(text.lower()))))
    rate = (np.sum(y) + 1) / (len(y) + 2)
    least = max(3, int(np.ceil(np.log(len(toxic) + 1) / -np.log(rate))))
    candidates = {form for form, count in toxic.items() if count >= least and count >= precision * (count + clean[form])}
    places = defaultdict(set)
    for text, label in zip(texts, y):
        words = WORD.findall(text.lower()) if label else []
        there = candidates & text_forms(set(words))
        for before, word in zip(["", *words], words):
            for form in there.intersection(word_forms(word)):
                places[form].add((before, word))
    left = {form: found for form, found in places.items() if len({before for before, _ in found}) >= least}
    picked = []
    while left:
        best = max(left, key=lambda form: (len(left[form]), len(form), form))
        explained = places[best]
        del left[best]
        picked.append(best)
        stem = best.rstrip("*")
        for form in [form for form in left if stem.startswith(form.rstrip("*")) or form.startswith(stem)]:
            left[form] = left[form] - explained
            if len(left[form]) < least:
                del left[form]
    return tuple(picked)


def fit(texts: list[str], y: np.ndarray) -> Grammar:
    """Learn the insults, then how often texts with a clause of each pattern are toxic."""
    insults = learn_insults(texts, y)
    found = automaton(insults)
    seen, toxic = Counter(), Counter()
    for text, label in zip(texts, y):
        matched = set(matched_clauses(text, found))
        seen.update(matched)
        toxic.update(matched if label else ())
    return Grammar(insults, {p: (toxic[p] + PRIOR_CLAUSES * prior(p)) / (seen[p] + PRIOR_CLAUSES) for p in seen})


def train(documents: DataFrame, labels: DataFrame, rows: int = 8000) -> Grammar:
    """Learn the grammar from at most ``rows`` labelled documents outside the held-out fold."""
    sample = training_texts(documents, labels, "toxic", rows).toArrow().sort_by(
        [("labelled_id", "ascending"), ("y", "ascending")])
    return fit([text or "" for text in sample["text"].to_pylist()], sample["y"].to_numpy())


def toxicity_scores(documents: DataFrame, grammar: Grammar) -> DataFrame:
    """doc_id, score (0 to 1, higher for more toxic) and number of matched clauses of every document.

    The whole text counts; a null, empty or unmatched text scores 0.  Other
    columns are ignored; repeated rows give repeated results.
    """
    def scored(batches):
        found = automaton(grammar.insults)
        for batch in batches:
            clauses = [matched_clauses(text.as_py() or "", found, grammar.weights) for text in batch.column("text")]
            scores = [text_score(matched, grammar.weights) for matched in clauses]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(map(len, clauses), pa.int64())],
                names=["doc_id", "score", "n_clauses"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, n_clauses long")


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents of a folder of tables; a score of 0.5 or more predicts label 1."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    scores = toxicity_scores(documents, train(documents, spark.read.parquet(f"{folder}/labels.parquet")))
    return scores.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_clauses")
