"""The grammar's machine against a walk over all its paths, and against the rules in plain words; clauses are made up."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.llm.toxicity import GRAMMAR, REACH, Grammar, automaton, is_core, matched_clauses, patterns, text_score

clauses = st.lists(st.sampled_from(["insult", "threat", "target", "negation", "report", "other", "other"]), max_size=9)


@given(clauses)
@settings(max_examples=500, deadline=None)
def test_equals_walking_all_paths(symbols):
    paths = [(GRAMMAR.start, [])]
    for symbol in symbols:
        paths = [(after, [*written, output]) for state, written in paths for after, output in GRAMMAR.arcs(state, symbol)]
    accepted = [[output for output in written if is_core(output)] for state, written in paths if GRAMMAR.accepted(state)]
    assert accepted == [patterns(symbols)]


@given(clauses)
@settings(max_examples=500, deadline=None)
def test_equals_the_rules(symbols):
    expected = []
    for i, symbol in enumerate(symbols):
        if is_core(symbol):
            marks = [("target", "target" in symbols), ("negated", "negation" in symbols[max(i - REACH, 0):i]), ("reported", "report" in symbols[:i])]
            expected.append("+".join([symbol, *(mark for mark, holds in marks if holds)]))
    assert patterns(symbols) == expected


def score(text, *insults):
    return text_score(matched_clauses(text, automaton(insults)), Grammar(insults, {}).weights)


def test_all_insults_of_a_clause_count_and_order_matters():
    assert score("kill that zozzle", "zozzle") == score("that zozzle", "zozzle") > 0.8
    assert score("he is no zozzle", "zozzle") < 0.5 < score("a zozzle is no help", "zozzle")
    assert score("no idea what to do with this zozzle", "zozzle") > 0.5
    assert score("zozzle, she said", "zozzle") > 0.5 > score("she said zozzle", "zozzle") - 0.05


def test_all_forms_of_a_stem_are_kept():
    assert matched_clauses("a grumfak, then grumfus, grumf", automaton(("grumf", "grumf**"))) == ["insult"] * 3
    assert matched_clauses("a grumfak, then grumf", automaton(("grumf", "grumf*"))) == ["insult"] * 2


def test_long_texts_take_linear_time():
    found = automaton(("zozzle",))
    def seconds(times):
        start = time.process_time()
        matched_clauses("zozzle and more words " * times, found)
        return time.process_time() - start
    seconds(1000)
    assert seconds(80000) < 16 * max(seconds(10000), 0.01)
