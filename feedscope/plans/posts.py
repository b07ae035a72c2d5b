"""Jobs over broker records: payload classes, typed posts, the latest-version view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators import records as R
from feedscope.operators import text as X
from feedscope.sources.tables import read_spread, read_table


def feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker records, spread over the cores when the table is a single split."""
    return read_spread(spark, tables_dir, "feed_records")


def replay_feed_from_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record once, with its payload decoded as UTF-8 and nothing parsed."""
    return R.decode_envelope(R.distinct_records(feed_records(spark, tables_dir)))


def classify_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct record's payload class and size, so rejects stay visible."""
    return R.classify_payloads(feed_records(spark, tables_dir))


def parse_feed_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed posts from the distinct records whose payload is one JSON object."""
    return R.parse_posts(feed_records(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records the store cannot key by id, with the reason."""
    return R.rejected_records(feed_records(spark, tables_dir))


def latest_post_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every post per feed, straight from broker records."""
    return R.latest_post_versions(feed_records(spark, tables_dir))


def clean_post_content(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each parsed record's content with tags stripped and references decoded."""
    posts = parse_feed_posts(spark, tables_dir)
    return X.clean_content(posts).select(*R.RECORD_KEY, "content")


def tokenize_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lower-case word tokens of every stored post."""
    return X.tokenize_posts(latest_post_versions(spark, tables_dir))


def clean_page_html(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole raw web pages cleaned with the post rules."""
    pages = read_spread(spark, tables_dir, "pages")
    return X.clean_content(pages, "html", "text").select("page_id", "url", "text")


def payload_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-feed counts of rows, records, repeats and payload classes."""
    from feedscope.operators.quality import payload_quality_report as report
    return report(feed_records(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, how much of the broker data is repeated rows or redelivered payloads."""
    from feedscope.operators.quality import duplicate_deliveries as report
    return report(feed_records(spark, tables_dir))


def post_edit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per post, how many times it was delivered or edited and over what period."""
    from feedscope.operators.quality import post_edit_history as report
    return report(feed_records(spark, tables_dir))


def list_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feeds with at least one stored post."""
    from feedscope.operators.quality import list_sources as report
    return report(latest_post_versions(spark, tables_dir))


def enriched_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the registered feeds flagged for enrichment (a registry-sized table)."""
    return read_table(spark, tables_dir, "feeds").filter(F.col("enrich")).select("source").distinct()


def posts_in_time_range(spark: SparkSession, tables_dir: str,
                        start: str = "2026-03-09 00:00:00", end: str = "2026-03-16 00:00:00") -> DataFrame:
    """Latest versions of posts of enriched feeds whose broker time lies in ``[start, end)`` (UTC).

    The source filter runs before the latest version is chosen (it keeps or
    drops whole posts); the time filter runs after it, so an older version
    inside the range never reappears.
    """
    from feedscope.operators.quality import posts_in_time_range as in_range
    records = feed_records(spark, tables_dir).join(
        F.broadcast(enriched_sources(spark, tables_dir)), "source", "left_semi")
    latest = R.latest_post_versions(records)
    return in_range(latest, start, end).select("source", "id", "created_at", "content", "ingested_at")


def post_counts_by_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored posts per feed and UTC day of ingestion."""
    from feedscope.operators.quality import post_counts_by_source_day as report
    return report(latest_post_versions(spark, tables_dir))


def ingest_lag_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, seconds from creation to ingestion (sketched quantiles, exact maximum)."""
    from feedscope.operators.quality import ingest_lag_by_source as report
    return report(latest_post_versions(spark, tables_dir))
