"""Find and mask personal data: e-mail and network addresses, card, phone and account numbers.

One Aho-Corasick pass over a text finds anchors: at-signs, plus signs, digits,
address schemes and words that announce an account.  At each anchor a small
parser reads the exact boundaries of a candidate and checks it.  Text without
anchors costs nothing more.
"""

from __future__ import annotations

import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "account", "url")
BASE_KINDS = KINDS[:4]

LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN_URL = re.compile(r"[^\s/@:]+:[^\s/@]+@[A-Za-z0-9.-]+")
ACCOUNT = re.compile(r"(?:[ _-]?(?:number|no|nr))?[ .:#=]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}|[0-9](?:[ -]?[0-9]){5,16})(?![A-Za-z0-9])")

SCHEMES = ("http://", "https://", "ftp://", "ssh://")
ACCOUNT_CUES = ("iban", "IBAN", "account", "Account", "acct", "konto", "Konto", "compte", "Compte", "cuenta", "Cuenta")

SPANS = "array<struct<kind:string,start:long,end:long>>"


def anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in (("at", "@"), ("plus", "+"), ("digit", "0123456789"), ("scheme", SCHEMES), ("cue", ACCOUNT_CUES)):
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def valid_account(number: str) -> bool:
    """Plain digits, or an international number with the right check digits."""
    number = number.replace(" ", "").replace("-", "")
    return number.isdigit() or int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def find_spans(text: str, found: ahocorasick.Automaton) -> list[tuple[int, int, int]]:
    """(start, number of the kind in KINDS, end) of all personal data in a text, sorted.

    Matches of one kind don't overlap: each search goes on where the last match
    ended, also if that match failed its check.
    """
    spans = []
    after = [0] * len(KINDS)
    digits_end = 0

    def add(kind: int, start: int, end: int, valid: bool) -> None:
        after[kind] = end
        if valid:
            spans.append((start, kind, end))

    for last, (anchor, length) in found.iter(text):
        start = last - length + 1
        if anchor == "digit":
            if start < digits_end:
                continue
            digits_end = start + 1
            while text[digits_end:digits_end + 1] in LOCAL_PART and "0" <= text[digits_end:digits_end + 1] <= "9":
                digits_end += 1
            if start >= after[1] and (match := IP.match(text, start)):
                parts = [part.lstrip("0") for part in match[0].split(".")]
                add(1, start, match.end(), all(len(part) < 4 and int(part or 0) < 256 for part in parts))
            if start >= after[2] and (match := CARD.match(text, start)):
                number = match[0].replace(" ", "").replace("-", "")
                add(2, start, match.end(), 12 <= len(number) <= 19 and passes_luhn(number))
        elif anchor == "at":
            begin = start
            while begin > after[0] and text[begin - 1] in LOCAL_PART:
                begin -= 1
            if begin < start and (match := DOMAIN.match(text, last + 1)):
                add(0, begin, match.end(), True)
        elif anchor == "plus":
            if start >= after[3] and (match := PHONE.match(text, start)):
                add(3, start, match.end(), 9 <= sum(c.isdigit() for c in match[0]) <= 15)
        elif anchor == "cue":
            if start >= after[4] and (match := ACCOUNT.match(text, last + 1)):
                add(4, match.start(1), match.end(1), valid_account(match[1]))
        elif start >= after[5] and (match := LOGIN_URL.match(text, last + 1)):
            add(5, start, match.end(), True)
    return sorted(spans)


def mask(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Put ``<KIND>`` in the place of each span; overlapping spans become one, named for the first."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id and the spans of personal data (kind, start, end in characters) of every document.

    The whole text counts; a null or empty text has no spans.  Other columns are
    ignored; repeated rows give repeated results.
    """
    def searched(batches):
        found = anchors()
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            spans = [[{"kind": KINDS[k], "start": start, "end": end} for start, k, end in find_spans(text.as_py() or "", found)]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(kind))], names=["doc_id", "spans"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(searched, f"doc_id long, spans {SPANS}")


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The same rows and columns with personal data in ``text`` replaced by its kind, as in ``<EMAIL>``.

    A null text stays null.
    """
    def masked(batches):
        found = anchors()
        for batch in batches:
            texts = [None if text is None else mask(text, find_spans(text, found)) for text in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(masked, documents.schema)


def of_kinds(*kinds: str) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents of a folder of tables: counts by kind, spans, and a digest of the four base kinds."""
    found = find_personal_data(spark.read.parquet(f"{folder}/documents.parquet"))
    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_list(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
                        span_list(F.col("spans")).alias("spans"))
