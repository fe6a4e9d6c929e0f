"""Bring conversations of different layouts into one chat format with a loss mask.

The nested field paths of a table are hashed, and the fingerprint selects a
declared mapping from the table's layout to turns.  A template then marks the
turns.  Its control strings are escaped inside texts, so that every text can be
read back unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"

# A control string starts with "<" or "[" and goes on with one of these: the template's own marks,
# and the turn marks of common chat models.  Escaping puts a backslash after the first character.
CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2")


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Dotted paths of all leaf fields; ``[]`` marks the elements of an array."""
    if isinstance(kind, StructType):
        return [path for field in kind for path in field_paths(field.dataType, f"{prefix}.{field.name}".lstrip("."))]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    return [prefix]


def fingerprint(paths: Iterable[str]) -> str:
    return sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def turn(number, role: Column | str, text: Column | str) -> Column:
    """One canonical turn; a null role or text is empty."""
    return F.struct(F.lit(number).cast("long").alias("turn") if isinstance(number, int) else number.cast("long").alias("turn"),
                    *(F.coalesce(F.lit(value) if isinstance(value, str) else value, F.lit("")).alias(name)
                      for name, value in (("role", role), ("text", text))))


def message_list(column: str, role: str, text: str, names: dict[str, str]) -> Callable[[DataFrame], DataFrame]:
    """A list of messages in one row; ``names`` translates roles."""
    def turns(frame: DataFrame) -> DataFrame:
        def one(message: Column, number: Column) -> Column:
            known = F.coalesce(*(F.when(message[role] == old, new) for old, new in names.items()), message[role]) if names else message[role]
            return turn(number, known, message[text])
        return frame.select("conv_id", F.coalesce(F.transform(column, one), F.array()).alias("turns"))
    return turns


def question_answer(question: tuple[str, ...], answer: str) -> Callable[[DataFrame], DataFrame]:
    """One question, of one or more columns, and its answer."""
    def turns(frame: DataFrame) -> DataFrame:
        asked = F.concat_ws("\n\n", *(F.when(F.col(name) != "", F.col(name)) for name in question))
        return frame.select("conv_id", F.array(turn(0, "user", asked), turn(1, "assistant", F.col(answer))).alias("turns"))
    return turns


def turn_rows(frame: DataFrame) -> DataFrame:
    """One row per turn.  Turns with the same number are ordered by role, then text."""
    return (frame.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(turn(F.col("turn"), F.col("role"), F.col("text")))).alias("turns")))


SPEAKERS = {"human": "user", "gpt": "assistant"}

# Layouts by their field paths; of several that fit, the first counts.
LAYOUTS: dict[tuple[str, ...], Callable[[DataFrame], DataFrame]] = {
    ("conv_id", "turn", "role", "text"): turn_rows,
    ("conv_id", "messages[].role", "messages[].content"): message_list("messages", "role", "content", {}),
    ("conv_id", "conversations[].from", "conversations[].value"): message_list("conversations", "from", "value", SPEAKERS),
    ("conv_id", "instruction", "input", "output"): question_answer(("instruction", "input"), "output"),
    ("conv_id", "instruction", "output"): question_answer(("instruction",), "output"),
    ("conv_id", "prompt", "completion"): question_answer(("prompt",), "completion"),
    ("conv_id", "prompt", "response"): question_answer(("prompt",), "response"),
}
MAPPINGS = {fingerprint(paths): mapping for paths, mapping in LAYOUTS.items()}


def canonical_turns(frame: DataFrame) -> DataFrame:
    """conv_id and its turns (turn, role, text) in order, from a table in any known layout.

    Fields that the layout doesn't need are ignored.  An unknown layout raises
    ``ValueError`` with the paths found.
    """
    found = set(field_paths(frame.schema))
    for paths in LAYOUTS:
        if mapping := MAPPINGS.get(fingerprint(found.intersection(paths))):
            return mapping(frame)
    raise ValueError(f"no mapping for a table with the fields {sorted(found)}")


def format_chats(frame: DataFrame) -> DataFrame:
    """conv_id, the ``formatted`` conversation, and the same string as ``segments`` with a loss mask.

    Only what the assistant says counts for the loss.  Joined in order, the
    segments are the formatted string.  A null text is an empty turn; a
    conversation without turns is an empty string.  A conversation becomes one
    row, so it must fit into a row.
    """
    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    parts = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
        segment(escape(t["text"]), t["role"] == "assistant"),
        segment(F.lit(END), F.lit(False)))))
    segments = canonical_turns(frame).select("conv_id", parts.alias("segments"))
    return segments.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column | str) -> Column:
    """The turns (role, text) of a formatted conversation."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda piece: piece != "")
    return F.transform(pieces, lambda piece: F.struct(
        unescape(F.substring_index(piece, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(piece, TEXT, -1), END, 1)).alias("text")))


def loss_text(segments: Column | str) -> Column:
    """All text under the loss mask as it was before escaping, without anything between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: turns, loss text and sizes as digests and counts."""
    chats = format_chats(conversations).select("conv_id", "formatted", read_turns("formatted").alias("turns"),
                                               loss_text("segments").alias("learnt"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                        F.length("formatted").cast("long").alias("formatted_chars"))
