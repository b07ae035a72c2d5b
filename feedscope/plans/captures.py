"""Jobs over captured event-stream logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedscope.operators import events as E
from feedscope.operators.topics import enrich_posts
from feedscope.plans.serving import served_model
from feedscope.session import checkpoint_root, scratch_dir
from feedscope.sources.search_index import bulk_actions, index_changes, write_bulk_files
from feedscope.sources.tables import read_spread


def sse_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured event-log lines, spread over the cores when the table is a single split."""
    return read_spread(spark, tables_dir, "sse_lines")


def decode_event_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data lines of the captures with the event type in force."""
    return E.decode_event_stream(sse_lines(spark, tables_dir))


def deleted_posts_still_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts announced as deleted that the captures also delivered."""
    return E.deleted_posts_still_stored(decode_event_stream(spark, tables_dir))


def update_search_index(spark: SparkSession, tables_dir: str, since: str = "2026-03-16",
                        out: str | None = None) -> DataFrame:
    """Operations that bring indexes exported from the captures before the day ``since`` up to all captures.

    They are written as bulk request files, one folder for each index, and returned.
    """
    checkpoint_root(spark)
    changes = E.post_changes(decode_event_stream(spark, tables_dir)).drop("payload").checkpoint()
    earlier = F.col("capture") < F.concat("source", F.lit(f"/{since}"))
    states = (E.latest_changes(changes, earlier).withColumn("state", F.lit("old"))
              .unionByName(E.latest_changes(changes).withColumn("state", F.lit("new")))
              .filter(~F.col("deleted")))
    posts = enrich_posts(states, served_model(spark, tables_dir), ("source", "id", "state"))
    old, new = (bulk_actions(posts.filter(F.col("state") == state), arrival=False) for state in ("old", "new"))
    operations = index_changes(old, new).checkpoint()
    write_bulk_files(operations, out or scratch_dir(spark, "index-update"))
    return operations
