"""Write conversations as training texts with control marks, placeholders for attachments and a loss mask.

A turn is a list of typed parts: text, or a reference to an image, a sound or a document.
A visitor turns each part into what the text shows in its place, the attachment it refers
to and the number of tokens that a model will put there. A conversation then reads

    <|turn|>user<|says|>What is this? <|image|><|end|><|turn|>assistant<|says|>A heron.<|end|>

Strings inside a text or role that a chat model could take for a control mark get a
backslash after their first character, one more than they had, so that nothing is lost
and no text can end its own turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Columns that a part may have beside ``type``; a part of another type or without the figures it needs takes no tokens.
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

# All marks in the style <|...|>, <s>, </s>, [INST] and [/INST]: first character, backslashes, rest.
_MARK = r"([<\[])({})(\||/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    """The text with one more backslash in every control mark."""
    return F.regexp_replace(text, _MARK.format(r"\\*"), r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """The text as it was before ``escaped``."""
    return F.regexp_replace(text, _MARK.format(r"\\+").replace(r"(\\+)", r"\\(\\*)"), "$1$2$3")


class Visitor:
    """What each type of part becomes. Subclass it for a model that cuts attachments up differently."""

    #: Side of the square of pixels, length of sound in seconds, and share of a page that one token stands for.
    pixels, sound, page = 28, 0.04, 1 / 256

    def text(self, part: Column) -> tuple[Column, Column]:
        return escaped(F.coalesce(part.text, F.lit(""))), F.lit(0)

    def image(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|image|>"), F.ceil(part.width / self.pixels) * F.ceil(part.height / self.pixels)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), F.ceil(part.seconds / self.sound)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), F.ceil(part.pages / self.page)

    def visit(self, part: Column) -> Column:
        """``shown``, ``type``, ``ref`` and ``tokens`` of a part."""
        shown, tokens = F.lit("<|unknown|>"), F.lit(0)
        for kind in ("document", "audio", "image", "text"):
            as_kind = getattr(self, kind)(part)
            shown = F.when(part.type == kind, as_kind[0]).otherwise(shown)
            tokens = F.when(part.type == kind, as_kind[1]).otherwise(tokens)
        return F.struct(shown.alias("shown"), part.type.alias("type"), part.ref.alias("ref"),
                        F.coalesce(tokens, F.lit(0)).cast("long").alias("tokens"))


def text_part(text: str) -> Column:
    """A column of plain text as the only part of its turn."""
    rest = [F.lit(None).cast(kind).alias(name) for name, kind in
            (("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("type"), F.col(text).alias("text"), *rest))


def format_chats(turns: DataFrame, visitor: Visitor | None = None, learn_from: str = "assistant") -> DataFrame:
    """One training text for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (an array of ``PART``). Columns of the result:

    - ``conv_id``, and ``formatted``, the whole text;
    - ``pieces``: the text in stretches (``text``, ``loss``); a model learns from those with ``loss``, the
      words of the role ``learn_from``;
    - ``attachments``: ``type``, ``ref`` and ``tokens`` of each placeholder, in order;
    - ``extra_tokens``: how many tokens all placeholders expand to.

    Turns follow their number; equal numbers follow role and contents, and repeated rows all stay. A null role,
    null parts and null text are empty, a null ``conv_id`` is a conversation of its own, and an empty table gives no
    rows. A conversation is one text, so all its turns meet in one task.
    """
    visit = (visitor or Visitor()).visit
    role = F.coalesce("role", F.lit(""))
    seen = turns.select("conv_id", "turn", role.alias("role"),
                        F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), visit).alias("seen"))
    said = seen.select("conv_id", F.struct(
        "turn", "role", F.array_join("seen.shown", "").alias("text"),
        F.filter("seen", lambda p: ~p.type.eqNullSafe("text")).alias("attached")).alias("said"))
    chats = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    pieces = F.flatten(F.transform("said", lambda s: F.array(
        F.struct(F.concat(F.lit(TURN), escaped(s.role), F.lit(SAYS)).alias("text"), F.lit(False).alias("loss")),
        F.struct(s.text.alias("text"), (s.role == learn_from).alias("loss")),
        F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))))
    attachments = F.transform(F.flatten("said.attached"), lambda p: F.struct(p.type, p.ref, p.tokens))
    return chats.select("conv_id", pieces.alias("pieces"), attachments.alias("attachments")).select(
        "conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces", "attachments",
        F.aggregate("attachments.tokens", F.lit(0).cast("long"), lambda total, n: total + n).alias("extra_tokens"))


def read_turns(formatted: str = "formatted") -> Column:
    """The turns (``role``, ``text``) of a formatted conversation, control strings as they were."""
    turns = F.filter(F.split(formatted, r"<\|turn\|>"), lambda t: t != "")
    return F.transform(turns, lambda t: F.struct(
        unescaped(F.substring_index(t, SAYS, 1)).alias("role"),
        unescaped(F.regexp_replace(F.substring_index(t, SAYS, -1), r"<\|end\|>", "")).alias("text")))


def learnt_text(pieces: str = "pieces") -> Column:
    """All text under the loss mask, control strings as they were."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p.loss), lambda p: unescaped(p.text)), "")
