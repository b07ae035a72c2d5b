"""Find personal data in texts with DataFrame functions only.

Regular expressions propose spans, validators confirm them (the Luhn sum for cards,
mod 97 for bank accounts, ranges and lengths for the rest), and words in front of a
span raise or lower its score. Spans of the four firm kinds are always returned; the
others need a score of at least ``THRESHOLD``.

The patterns never backtrack into a run of characters, so long runs take linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed. The last two depend on their score.
KINDS = ("email", "ip", "card", "phone", "iban", "local")
FIRM = KINDS[:4]
THRESHOLD = 0.7
#: Characters in front of a span that are searched for context words.
CONTEXT = 40
#: Matches whose starts are added up together.
BLOCK = 128

_LOCAL_PART = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
PATTERNS = {
    # A match may only start where a run starts, or where the last match ended.
    "email": rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "local": r"(?<![0-9+().-])\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9.-])",
}
#: Score of a confirmed span before its context is read.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.9, "local": 0.5}
SUPPORT = {
    "email": "mail|contact|write", "ip": r"\bip\b|address|host|server", "card": "card|visa|master|credit|debit|karte",
    "phone": r"phone|\btel|call|mobile|fax|contact", "iban": "iban|account|bank|konto|compte|cuenta",
    "local": r"phone|\btel|call|mobile|fax|telefon|t[ée]l[ée]fono",
}
AGAINST = r"order|invoice|version|serial|isbn|part no|ticket"


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind in ("phone", "local"):
        return F.length(digits).between(9, 15)
    if kind == "iban":
        plain = F.regexp_replace(match, " ", "")
        turned = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
        # Letters count as the two-digit numbers 10 to 35; the remainder is taken character by character.
        value = F.aggregate(turned, F.lit(0), lambda rest, c: F.when(c == "", rest).when(
            c < "A", (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))
        return value == 1
    return F.lit(True)


def _spans(text: Column, kind: str) -> Column:
    """Confirmed spans of a kind: (start, order, kind, end, score). Starts come from the lengths between matches.

    Lengths are added up over blocks of matches first and then inside each block, so that the time grows with
    the number of matches and not with its square.
    """
    pattern = F.lit(PATTERNS[kind])
    empty = F.expr("cast(array() as array<struct<start: int, match: string, before: string>>)")

    def placed(block: Column, start: Column) -> Column:
        """The matches of a block that starts at ``start``, each with its start and the characters before it."""
        tail = F.substr(text, F.greatest(start - CONTEXT, F.lit(0)) + 1, F.least(start, F.lit(CONTEXT)))

        def step(seen: Column, part: Column) -> Column:
            before = F.substring(F.concat(seen.tail, part.tail), -CONTEXT, CONTEXT)
            found = F.struct((seen.at + part.gap).alias("start"), part.match.alias("match"), before.alias("before"))
            return F.struct((seen.at + part.gap + F.length(part.match)).alias("at"),
                            F.substring(F.concat(before, part.match), -CONTEXT, CONTEXT).alias("tail"),
                            F.array_append(seen.out, found).alias("out"))
        return F.aggregate(block, F.struct(start.alias("at"), tail.alias("tail"), empty.alias("out")), step, lambda seen: seen.out)

    def located(matches: Column) -> Column:
        parts = F.zip_with(F.slice(F.split(text, PATTERNS[kind], -1), 1, F.size(matches)), matches, lambda gap, match: F.struct(
            F.length(gap).alias("gap"), F.substring(gap, -CONTEXT, CONTEXT).alias("tail"), match.alias("match")))
        blocks = F.flatten(F.transform(F.array(parts), lambda p: F.transform(
            F.sequence(F.lit(1), F.size(p), F.lit(BLOCK)), lambda first: F.slice(p, first, BLOCK))))

        def length(block: Column) -> Column:
            return F.aggregate(block, F.lit(0), lambda n, part: n + part.gap + F.length(part.match))

        spans = F.flatten(F.flatten(F.transform(F.array(blocks), lambda b: F.zip_with(b, F.slice(F.aggregate(
            b, F.array(F.lit(0)), lambda starts, block: F.array_append(starts, F.element_at(starts, -1) + length(block))),
            1, F.size(b)), placed))))
        return F.when(F.size(matches) > 0, spans).otherwise(empty)

    found = F.flatten(F.transform(F.array(F.regexp_extract_all(text, pattern, F.lit(0))), located))

    def scored(x: Column) -> Column:
        before = F.lower(x.before)
        score = SCORES[kind] + F.when(before.rlike(SUPPORT[kind]), 0.2).otherwise(0.0) \
            - F.when(before.rlike(AGAINST), 0.3).otherwise(0.0)
        return F.struct(x.start.alias("start"), F.lit(KINDS.index(kind)).alias("order"), F.lit(kind).alias("kind"),
                        (x.start + F.length(x.match)).alias("end"), F.least(score, F.lit(1.0)).alias("score"))

    spans = F.transform(F.filter(found, lambda x: _confirmed(kind, x.match)), scored)
    return spans if kind in FIRM else F.filter(spans, lambda x: x.score >= THRESHOLD)


def personal_spans(text_col: str = "text") -> Column:
    """Personal data in each whole text: an array of (start, order, kind, end, score), by start and kind.

    Positions count code points from 0, end exclusive. A null text counts as empty.
    Spans of one kind never overlap; spans of different kinds may.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    none = F.expr("cast(array() as array<struct<start: int, order: int, kind: string, end: int, score: double>>)")
    numbers = F.concat(*[_spans(text, k) for k in KINDS if k not in ("email", "phone")])
    return F.array_sort(F.concat(F.when(text.contains("@"), _spans(text, "email")).otherwise(none),
                                 F.when(text.contains("+"), _spans(text, "phone")).otherwise(none),
                                 F.when(text.rlike("[0-9]{2}|[0-9][ .-][0-9]"), numbers).otherwise(none)))
