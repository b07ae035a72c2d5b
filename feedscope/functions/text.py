"""Text cleaning and tokenizing as Column expressions.

Everything runs inside the JVM (regular expressions, translate, lower) except
HTML character-reference decoding, which needs the HTML5 reference table and
runs as one Arrow-batched pandas UDF over only the rows that contain ``&``.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# A tag: "<", one or more characters other than ">", then ">". Character
# classes in Java regular expressions also match line breaks.
TAG_PATTERN = r"<[^>]+>"

# Links in the training corpus: a case-sensitive scheme, then characters from
# "!", the range "$" (0x24) to "_" (0x5F), and a-z.
URL_PATTERN = r"https?://[!$-_a-z]+"

# Leading or trailing white space: Unicode white space plus the information
# separators U+001C to U+001F, which Python's str.strip also removes.
EDGE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
              "\u2028\u2029\u202f\u205f\u3000")

# A dashboard token: a run of letters, marks, digits or "_", optionally joined
# to further runs by an apostrophe, a right single quotation mark or a dot.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:['\x{2019}.][\p{L}\p{M}\p{N}_]+)*"

# A term for class-based weighting: a maximal run of two or more word characters.
TERM_PATTERN = r"[\p{L}\p{M}\p{N}_]{2,}"

# Characters whose full lower-case mapping (used by the JVM) differs from the
# simple Unicode mapping: capital I with dot above (simple: "i") and capital
# sigma (simple: small sigma; the full mapping writes a final sigma at the end
# of a word).
FULL_CASE_CHARS = "İΣ"
SIMPLE_CASE_CHARS = "iσ"


def strip_tags(col: Column, sep: str = "") -> Column:
    """Delete every tag match, leftmost first; ``sep`` replaces each match."""
    return F.regexp_replace(col, TAG_PATTERN, sep)


@F.pandas_udf(StringType())
def _unescape_batch(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else html.unescape(t), na_action="ignore")


# Common character references decoded inside the JVM, as (reference, character):
# the HTML5 values of lt, gt, quot, apostrophe (decimal 39), solidus (hex 2F),
# no-break space, copyright (also valid without ";") and ampersand. "&amp;" is
# decoded last so that no decoded text is scanned again.
FAST_REFERENCES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&#x2F;", "/"),
                   ("&nbsp;", "\u00a0"), ("&copy;", "\u00a9"), ("&amp;", "&")]
# "&copy" without ";" is only taken when no letter, digit or ";" follows, since
# longer names such as "&copysr;" start the same way.
_BARE_COPY = r"&copy(?![A-Za-z0-9;])"
_FAST_PATTERN = "|".join([r"&(?:lt|gt|quot|nbsp|copy|amp);", "&#39;", "&#x2F;", _BARE_COPY])


def _decode_fast(col: Column) -> Column:
    out = F.regexp_replace(col, _BARE_COPY, "\u00a9")
    for ref, char in FAST_REFERENCES:
        out = F.replace(out, F.lit(ref), F.lit(char))
    return out


def unescape_entities(col: Column) -> Column:
    """Decode named, decimal and hexadecimal character references once (HTML5 rules).

    Texts without ``&`` pass through. Texts whose every ``&`` starts one of
    the common references above are decoded in the JVM, which gives the same
    text as the full rules. Only the remaining texts go to Python's
    ``html.unescape``, in Arrow batches.
    """
    has_amp = F.instr(col, "&") > 0
    fast = F.instr(F.regexp_replace(col, _FAST_PATTERN, ""), "&") == 0
    slow_input = F.when(has_amp & ~fast, col)
    return (F.when(~has_amp, col)
            .when(fast, _decode_fast(col))
            .otherwise(_unescape_batch(slow_input)))


def clean_html(col: Column) -> Column:
    """Strip tags, then decode character references. Null stays null."""
    return unescape_entities(strip_tags(col))


def remove_urls(col: Column) -> Column:
    return F.regexp_replace(col, URL_PATTERN, "")


def trim_text(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (plain ``trim`` strips spaces only).

    Looks at the ends of a text only; a regular expression would try every position in it.
    """
    return F.make_valid_utf8(F.trim(col, F.lit(EDGE_SPACE)))


def trim_start(col: Column) -> Column:
    """Strip leading white space only, as ``trim_text`` does."""
    return F.make_valid_utf8(F.ltrim(col, F.lit(EDGE_SPACE)))


def trim_end(col: Column) -> Column:
    """Strip trailing white space only, as ``trim_text`` does."""
    return F.make_valid_utf8(F.rtrim(col, F.lit(EDGE_SPACE)))


def lower_simple(col: Column) -> Column:
    """Lower-case by the simple Unicode case mapping."""
    return F.lower(F.translate(col, FULL_CASE_CHARS, SIMPLE_CASE_CHARS))


def tokenize(col: Column) -> Column:
    """Lower-case word tokens in order, repeats kept; null stays null."""
    return F.regexp_extract_all(lower_simple(col), F.lit(TOKEN_PATTERN), 0)


def word_terms(col: Column) -> Column:
    """Lower-case runs of two or more word characters, the terms of topic weighting."""
    return F.regexp_extract_all(lower_simple(col), F.lit(TERM_PATTERN), 0)


def format_keywords(col: Column) -> Column:
    """Render a keyword list as ``[a, b, c]``; null stays null."""
    return F.when(col.isNotNull(), F.concat(F.lit("["), F.array_join(col, ", "), F.lit("]")))
