from hypothesis import given, settings
from hypothesis import strategies as st

import pytest
from pyspark.sql import functions as F

from stratum.llm.chat_format import canonical_turns, chat_digests, format_chats, loss_text, read_turns

PIECES = ["<", "[", "\\", "|", "<|turn|>", "<|text|>", "<|end|>\n", "</s>", "[INST]", "[/INST]", "<\\|end|>", "é", "\n", "$1", "", "<<SYS>>"]


@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=6).map("".join), min_size=1, max_size=40))
@settings(max_examples=15, deadline=None)
def test_every_text_is_read_back(spark, texts):
    rows = [(i // 3, i, ["user", "assistant", text][i % 3], text) for i, text in enumerate(texts)]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for chat in chats.select("conv_id", read_turns("formatted").alias("turns"), loss_text("segments").alias("learnt"),
                             "formatted", "segments").collect():
        own = [row for row in rows if row[0] == chat.conv_id]
        assert [(t.role, t.text) for t in chat.turns] == [(row[2], row[3]) for row in own]
        assert chat.learnt == "".join(row[3] for row in own if row[2] == "assistant")
        assert chat.formatted == "".join(s.text for s in chat.segments)


def test_layouts_lead_to_the_same_turns(spark):
    # Made-up conversations.
    layouts = [
        ("conv_id long, turn int, role string, text string, prompt string", [(1, 2, "assistant", "yes", None), (1, 1, "user", "well?", "x")]),
        ("conv_id long, messages array<struct<role:string,content:string>>", [(1, [("user", "well?"), ("assistant", "yes")])]),
        ("conv_id long, conversations array<struct<from:string,value:string>>", [(1, [("human", "well?"), ("gpt", "yes")])]),
        ("conv_id long, instruction string, input string, output string", [(1, "well?", "", "yes")]),
        ("conv_id long, prompt string, completion string, extra int", [(1, "well?", "yes", 3)]),
    ]
    for schema, rows in layouts:
        turns = canonical_turns(spark.createDataFrame(rows, schema)).first().turns
        assert [(t.role, t.text) for t in turns] == [("user", "well?"), ("assistant", "yes")]
    with pytest.raises(ValueError, match="no mapping"):
        canonical_turns(spark.createDataFrame([(1, "a")], "conv_id long, words string"))


def test_nulls_ties_and_no_rows(spark):
    table = spark.createDataFrame([(1, 0, "user", None), (1, 0, "assistant", "b"), (1, 0, "assistant", "a"), (None, None, None, "x")],
                                  "conv_id long, turn long, role string, text string")
    chats = {r.conv_id: r for r in format_chats(table).select("conv_id", read_turns("formatted").alias("turns")).collect()}
    assert [tuple(t) for t in chats[1].turns] == [("assistant", "a"), ("assistant", "b"), ("user", "")]
    assert [tuple(t) for t in chats[None].turns] == [("", "x")]
    assert chat_digests(table.where(F.lit(False))).count() == 0
