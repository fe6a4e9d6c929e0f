import re

from hypothesis import given, settings
from hypothesis import strategies as st

from stratum.llm.personal_data import KINDS, anchors, find_personal_data, find_spans, mask_personal_data, passes_luhn

PATTERNS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_search(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == 0 or kind == 1 and all(int(part) <= 255 for part in match[0].split("."))
                    or kind == 2 and 12 <= len(digits) <= 19 and passes_luhn(digits) or kind == 3 and 9 <= len(digits) <= 15):
                found.append((match.start(), kind, match.end()))
    return sorted(found)


PIECES = ["@", "+", ".", "-", " ", "1", "25", "4111 1111 1111 1111", "a", "b@c.de", "é", "(", ")", "10.0.0.1", "007", "٣", "_", "\n"]


@given(st.lists(st.sampled_from(PIECES), max_size=14))
@settings(max_examples=1500, deadline=None)
def test_anchored_search_finds_what_plain_patterns_find(pieces):
    text = "".join(pieces)
    assert [span for span in find_spans(text, anchors()) if span[1] < 4] == plain_search(text)


def test_accounts_and_logins_need_a_cue_and_valid_digits():
    # Made-up numbers; the first has right check digits.
    text = "IBAN: DE89 3704 0044 0532 0130 00, iban DE88370400440532013000, account 12345678, ssh://me:secret@host.org/x"
    assert [(KINDS[k], text[s:e]) for s, k, e in find_spans(text, anchors()) if k > 3] == [
        ("account", "DE89 3704 0044 0532 0130 00"), ("account", "12345678"), ("url", "ssh://me:secret@host.org")]


def test_masked_rows_keep_their_columns(documents, odd_rows):
    docs = documents([*odd_rows, (9, "ask a.b@c.org or +49 30 1234567 é")])
    masked = mask_personal_data(docs)
    texts = {r.doc_id: r.text for r in masked.collect()}
    assert masked.schema == docs.schema and texts[9] == "ask <EMAIL> or <PHONE> é" and texts[1] is None and texts[2] == ""
    spans = {r.doc_id: r.spans for r in find_personal_data(docs).collect()}
    assert [(s.kind, s.start, s.end) for s in spans[9]] == [("email", 4, 13), ("phone", 17, 31)] and spans[1] == spans[4] == []
    assert find_personal_data(docs.limit(0)).count() == 0
