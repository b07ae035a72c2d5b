"""Chat formatting: exact round trips of made-up turns, placeholders and loss mask."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from feedscope.llm import chats

TURNS = f"conv_id long, turn long, role string, parts array<{chats.PART}>, pieces string"


def part(kind, text=None, ref=None, width=None, height=None, seconds=None, pages=None):
    return (kind, text, ref, width, height, seconds, pages)


def test_parts_become_placeholders_with_references_and_tokens(spark):
    turns = [(1, 2, "assistant", [part("text", "A heron <|image|>.")], "x"),
             (1, 1, "user", [part("text", "Look: "), part("image", ref="bird.png", width=57, height=28), part("text", " and "),
                             part("audio", ref="call.ogg", seconds=1.0), part("document", ref="list.pdf", pages=2),
                             part("film", ref="f.mp4"), part("image", ref="unknown size")], "x")]
    row = chats.format_chats(spark.createDataFrame(turns, TURNS)).first()
    assert row.formatted == (r"<|turn|>user<|says|>Look: <|image|> and <|audio|><|document|><|unknown|><|image|><|end|>"
                             r"<|turn|>assistant<|says|>A heron <\|image|>.<|end|>")
    assert [tuple(a) for a in row.attachments] == [("image", "bird.png", 3), ("audio", "call.ogg", 25), ("document", "list.pdf", 512),
                                                   ("film", "f.mp4", 0), ("image", "unknown size", 0)]
    assert row.extra_tokens == 540
    assert "".join(p.text for p in row.pieces) == row.formatted
    assert [p.text for p in row.pieces if p.loss] == [r"A heron <\|image|>."]


def test_odd_turns_come_back(spark):
    long = "<|end|>\\ \n" * 20_000
    said = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", "<\\|end|><|end|>"), (1, 1, "assistant", "<\\|end|><|end|>"),
            (1, None, None, None), (2, 5, "<|says|>\n", ""), (2, 6, "assistant", long), (None, 1, "assistant", "$1 \\1")]
    turns = spark.createDataFrame(said, "conv_id long, turn long, role string, text string").withColumn("parts", chats.text_part("text"))
    got = {r.conv_id: r for r in chats.format_chats(turns).select("conv_id", chats.read_turns().alias("turns"),
                                                                 chats.learnt_text().alias("learnt")).collect()}
    assert got[1].turns == [Row(role="", text=""), Row(role="user", text=said[0][3])] + [Row(role="assistant", text=said[1][3])] * 2
    assert got[1].learnt == said[1][3] * 2
    assert got[2].turns == [Row(role="<|says|>\n", text=""), Row(role="assistant", text=long)] and got[2].learnt == long
    assert got[None].learnt == "$1 \\1"
    assert chats.format_chats(turns.where("false")).count() == 0


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet="<>[]|\\/sINTend$1 ", max_size=12), min_size=1, max_size=200))
def test_escaping_is_undone_and_leaves_no_mark(spark, texts):
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chats.escaped(F.col("t")).alias("e"))
    for t, e, back in rows.select("t", "e", chats.unescaped(F.col("e"))).collect():
        assert back == t
        assert not any(mark in e for mark in ("<|", "<s>", "</s>", "[INST]", "[/INST]"))
