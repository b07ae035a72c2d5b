"""Text operators over DataFrames: cleaning post HTML, tokenizing, the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions import text as T


def clean_content(df: DataFrame, col: str = "content", out: str | None = None) -> DataFrame:
    """Strip tags and decode character references in ``col`` (in place by default).

    The tag-stripped text is its own projection so that the regular
    expression runs once per row, before the rows with ``&`` go to Python.
    """
    stripped = df.withColumn("_stripped", T.strip_tags(F.col(col)))
    return (stripped.withColumn(out or col, T.unescape_entities(F.col("_stripped")))
            .drop("_stripped"))


def tokenize_posts(posts: DataFrame, cleaned: bool = False) -> DataFrame:
    """``(source, id, tokens)`` for each post; content is cleaned first unless ``cleaned``."""
    content = F.col("content") if cleaned else T.clean_html(F.col("content"))
    return posts.select("source", "id", T.tokenize(content).alias("tokens"))


def clean_corpus(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Remove links, then trim white space; empty lines stay as empty documents."""
    return lines.withColumn(text_col, T.trim_text(T.remove_urls(F.col(text_col))))
