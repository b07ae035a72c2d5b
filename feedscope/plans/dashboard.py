"""The dashboard panels and related reports over the stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.functions import text as T
from feedscope.operators import analytics as A
from feedscope.plans.posts import latest_post_versions, tokenize_posts


def term_doc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every token, the number of stored posts containing it."""
    return A.term_doc_counts(tokenize_posts(spark, tables_dir))


def content_cloud(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved cloud panel: the 500 alphabetically last tokens with their post counts."""
    return A.content_cloud(term_doc_counts(spark, tables_dir), 500, A.KEY_DESC)


def trending_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500 tokens found in the most stored posts, ranked."""
    return A.trending_terms(term_doc_counts(spark, tables_dir), 500)


def top_terms_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the ten tokens found in the most posts."""
    return A.top_terms_per_source(tokenize_posts(spark, tables_dir), 10)


def rising_terms_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What people suddenly talk about: per day, the ten tokens that gained most on the week before."""
    posts = latest_post_versions(spark, tables_dir).select(
        A.utc_day(F.col("ingested_at")).alias("day"), T.tokenize(T.clean_html(F.col("content"))).alias("tokens"))
    return A.rising_terms_by_day(posts, 10)


def approx_trending_terms(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The most common tokens, estimated in one pass with bounded memory per partition."""
    from feedscope.operators.sketches import frequent_terms
    return frequent_terms(tokenize_posts(spark, tables_dir), n)
