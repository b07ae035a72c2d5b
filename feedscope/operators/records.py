"""Broker records: envelopes, payload classes, typed posts and the latest version of a post.

A broker record is ``(source, kafka_partition, kafka_offset, ingested_at, value)``;
``value`` is the UTF-8 JSON payload as published. Rows equal in the first three
columns are copies of one record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions import payloads as P

RECORD_KEY = ["source", "kafka_partition", "kafka_offset"]
POST_KEY = ["source", "id"]

POST_COLUMNS = ["source", "kafka_partition", "kafka_offset", "ingested_at",
                "id", "id_num", "created_at", "content"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record; exact copies collapse (one shuffle on the record key)."""
    return records.dropDuplicates(RECORD_KEY)


def decode_envelope(records: DataFrame) -> DataFrame:
    """Keep position and broker time, with the payload decoded as UTF-8 text."""
    return records.select(*RECORD_KEY, "ingested_at", P.decoded_text(F.col("value")).alias("value"))


def with_payload_class(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``payload_class`` and the parsed payload variant ``_payload``, parsing each payload once.

    The class and variant leave through ``inline`` (a generator): filters on
    them are not pushed below it, so the optimizer neither re-evaluates the
    parse inside a filter nor moves it under an earlier shuffle.
    """
    text = P.payload_text(F.col(value_col))
    array_ok, variant = P.parse_wrapped(text)
    parsed = records.withColumn("_array_ok", array_ok).withColumn("_payload", variant)
    result = F.struct(P.class_of(P.payload_text(F.col(value_col)), F.col("_array_ok"), F.col("_payload"))
                      .alias("payload_class"), F.col("_payload").alias("_payload"))
    return parsed.select(*records.columns, F.inline(F.array(result)))


def classify_payloads(records: DataFrame) -> DataFrame:
    """Label every distinct record's payload: object, non_object, malformed or empty."""
    return distinct_records(with_payload_class(records).select(
        *RECORD_KEY, "payload_class", F.octet_length("value").cast("long").alias("n_bytes")))


def post_fields(variant: Column) -> list[Column]:
    """Typed ``id, id_num, created_at, content`` read from a classified payload variant."""
    id_text = P.field_text(variant, "id")
    return [id_text.alias("id"),
            P.id_number(id_text).alias("id_num"),
            P.parse_instant(P.field_text(variant, "created_at")).alias("created_at"),
            P.field_text(variant, "content").alias("content")]


def parse_posts(records: DataFrame, distinct: bool = True) -> DataFrame:
    """Typed posts from the records whose payload is one strict JSON object.

    With ``distinct=False`` copies of a record are kept; callers that pick one
    version per post do not need the extra shuffle. The shuffle moves parsed
    fields, not payloads.
    """
    posts = (with_payload_class(records).filter(F.col("payload_class") == P.OBJECT)
             .select(*RECORD_KEY, "ingested_at", *post_fields(F.col("_payload"))))
    return distinct_records(posts) if distinct else posts


def latest_version_order() -> list[Column]:
    """Newest first: broker time, then offset, then partition."""
    return [F.col("ingested_at").desc(), F.col("kafka_offset").desc(), F.col("kafka_partition").desc()]


def latest_posts(posts: DataFrame) -> DataFrame:
    """Last write wins per ``(source, id)``; rows with a null id are left out.

    One shuffle on the post key. Exact copies of a record tie completely, so
    any of them may win.
    """
    w = Window.partitionBy(*POST_KEY).orderBy(*latest_version_order())
    return (posts.filter(F.col("id").isNotNull())
            .withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1)
            .drop("_rn"))


def latest_post_versions(records: DataFrame) -> DataFrame:
    """The read view of the keyed post store, straight from broker records."""
    return latest_posts(parse_posts(records, distinct=False)).select(
        "source", "id", "id_num", "created_at", "content", "ingested_at",
        "kafka_partition", "kafka_offset")


def latest_posts_with_replies(records: DataFrame) -> DataFrame:
    """The latest version of every post with ``reply_to``, the id of the post that it answers."""
    posts = with_payload_class(records).filter(F.col("payload_class") == P.OBJECT)
    return latest_posts(posts.select(*RECORD_KEY, "ingested_at", *post_fields(F.col("_payload")),
                                     P.field_text(F.col("_payload"), "in_reply_to_id").alias("reply_to")))


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that cannot be stored by id, with the reason and the decoded payload."""
    classified = with_payload_class(records)
    no_id = (F.col("payload_class") == P.OBJECT) & P.field_text(F.col("_payload"), "id").isNull()
    reason = F.when(F.col("payload_class") != P.OBJECT, F.col("payload_class")).when(no_id, F.lit("no_id"))
    # Copies collapse last, so that only the rejected payloads are shuffled.
    return distinct_records(classified.withColumn("reason", reason).filter(F.col("reason").isNotNull())
                            .select(*RECORD_KEY, "ingested_at", "reason", P.decoded_text(F.col("value")).alias("value")))
