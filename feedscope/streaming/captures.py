"""Current posts straight from captured event streams: new posts, edits and deletes, applied in order.

The posts live in a keyed store (see ``feedscope.sources.store``) whose versions are ordered by capture and
line. A delete is a version too: it carries no content, hides the post from readers, and keeps an older
delivery that arrives late from bringing the post back. A later delivery does bring it back. A compaction
leaves of a deleted post only that mark.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from feedscope.operators import events as E
from feedscope.operators.model import TopicModel
from feedscope.operators.topics import attach_keywords, assign_topics, with_tokens
from feedscope.sources import store as S
from feedscope.streaming.ingest import with_event_in_force

CAPTURED_POST_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("id", StringType()),
    StructField("capture", StringType()),
    StructField("line_no", LongType()),
    StructField("deleted", BooleanType()),
    StructField("created_at", TimestampType()),
    StructField("content", StringType()),
    StructField("topic_id", IntegerType()),
    StructField("topic_label", StringType()),
    StructField("top_keyword", StringType()),
])


def _newest_first() -> list[Column]:
    return [F.col(c).desc() for c in E.CHANGE_ORDER]


def sync_handler(model: TopicModel, store_path: str):
    """A ``foreachBatch`` function that applies one micro-batch of capture lines to the store."""
    def handle(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        lines = with_event_in_force(lines, os.path.join(store_path, "event_lines"), batch_id)
        changes = E.post_changes(E.decode_event_stream(lines)).persist()
        tokens = with_tokens(E.latest_changes(changes)).persist()
        S.write_versions(attach_keywords(assign_topics(tokens, model), model), store_path, batch_id, CAPTURED_POST_SCHEMA)
        (changes.filter(F.col("deleted").isNull())
         .select("source", "capture", "line_no", "event_type", "payload", "payload_class")
         .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(os.path.join(store_path, "rejects")))
        S.commit_batch(spark, store_path, batch_id)
        tokens.unpersist()
        changes.unpersist()
    return handle


def run_capture_sync(lines: DataFrame, model: TopicModel, store_path: str, checkpoint: str, trigger: dict | None = None):
    """Start the job over a stream of capture lines; returns the running ``StreamingQuery``.

    A restart with the same checkpoint goes on where the last run stopped; a micro-batch that was
    half written is written again in its own place.
    """
    if not checkpoint:
        raise ValueError("every streaming query needs its own checkpoint folder")
    S.ensure_store(lines.sparkSession, store_path, CAPTURED_POST_SCHEMA)
    return (lines.writeStream.foreachBatch(sync_handler(model, store_path)).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 second"})).start())


def read_captured_posts(spark: SparkSession, store_path: str) -> DataFrame:
    """The posts that their captures delivered and have not deleted since."""
    versions = S.read_versions(spark, store_path, CAPTURED_POST_SCHEMA)
    return S.latest_view(versions, _newest_first()).filter(~F.col("deleted")).drop("deleted")


def read_unusable_events(spark: SparkSession, store_path: str) -> DataFrame:
    """Events that neither deliver nor delete a post, once each."""
    return spark.read.parquet(os.path.join(store_path, "rejects")).dropDuplicates(["capture", "line_no"]).drop("batch_id")


def compact_captured_posts(spark: SparkSession, store_path: str) -> int | None:
    """Write the latest version of every post as a snapshot, in which deleted posts have no content."""
    return S.compact(spark, store_path, CAPTURED_POST_SCHEMA, _newest_first(), "created_at")
