"""Captured server-sent-event logs: decoding, acceptance and delete announcements.

A capture is one log file of one feed, read as ``(source, capture, line_no,
line)``. ``event:`` lines set the event type in force for later lines of the
same capture; ``data:`` lines carry payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedscope.functions import payloads as P
from feedscope.functions.text import trim_end, trim_start, trim_text

# Lines per block of the blocked carry-forward scan.
CARRY_BLOCK = 1 << 16


def carry_forward(df: DataFrame, group: str, order: str, value: str, out: str,
                  block: int = CARRY_BLOCK) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at or before each row of its ``group``, by ``order``.

    A blocked scan: rows are cut into blocks of ``block`` positions, the last
    value of every block is found with an aggregation, each block's carry-in
    comes from a window over the (much smaller) block table, and the final
    window runs per block. No task ever holds more than one block of a group,
    however large the group is.
    """
    blk = F.floor(F.col(order) / F.lit(block))
    rows = df.withColumn("_blk", blk)
    last_in_block = (rows.filter(F.col(value).isNotNull())
                     .groupBy(group, "_blk")
                     .agg(F.max_by(F.col(value), F.col(order)).alias("_last")))
    prior = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry_in = last_in_block.select(group, "_blk", F.last("_last", ignorenulls=True).over(prior).alias("_carry"),
                                    "_last")
    # Blocks without a value still need the carry from earlier blocks.
    blocks = rows.select(group, "_blk").distinct().join(carry_in, [group, "_blk"], "left")
    fill = Window.partitionBy(group).orderBy("_blk").rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.select(group, "_blk", F.last(F.coalesce(
        F.col("_last"), F.col("_carry")), ignorenulls=True).over(fill).alias("_upto"))
    prev = Window.partitionBy(group).orderBy("_blk").rowsBetween(-1, -1)
    blocks = blocks.select(group, "_blk", F.last("_upto").over(prev).alias("_carry_in"))
    within = Window.partitionBy(group, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(blocks, [group, "_blk"], "left")
            .withColumn(out, F.coalesce(F.last(F.col(value), ignorenulls=True).over(within), F.col("_carry_in")))
            .drop("_blk", "_carry_in"))


def _after_colon(line: Column) -> Column:
    return F.substring(line, F.instr(line, ":") + 1, 1 << 30)


def decode_event_stream(lines: DataFrame, block: int = CARRY_BLOCK) -> DataFrame:
    """One row per ``data:`` line with the event type in force: ``(source, capture, line_no, event_type, payload)``."""
    # Ends are trimmed on the payloads that are returned, not each time a line's kind is asked for.
    trimmed = lines.withColumn("_t", trim_start(F.col("line")))
    marked = (trimmed
              .withColumn("_event", F.when(F.col("_t").startswith("event:"), trim_text(_after_colon(F.col("_t")))))
              .withColumn("_is_data", F.col("_t").startswith("data:")))
    # Only event and data lines matter for the carry.
    relevant = marked.filter(F.col("_event").isNotNull() | F.col("_is_data"))
    carried = carry_forward(relevant, "capture", "line_no", "_event", "event_type", block)
    return (carried.filter(F.col("_is_data"))
            .select("source", "capture", "line_no", "event_type", trim_end(_after_colon(F.col("_t"))).alias("payload")))


def classify_event_payloads(decoded: DataFrame) -> DataFrame:
    """Add ``payload_class`` and the payload variant to decoded data rows (one parse per payload)."""
    from feedscope.operators.records import with_payload_class
    return with_payload_class(decoded, "payload")


def accepted_payloads(decoded: DataFrame) -> DataFrame:
    """Data rows whose payload is one strict JSON object; event type is never a filter."""
    return (classify_event_payloads(decoded).filter(F.col("payload_class") == P.OBJECT)
            .select("source", "capture", "line_no", "event_type", "payload"))


def rejected_payloads(decoded: DataFrame) -> DataFrame:
    """Data rows that are not one JSON object, with their class."""
    return (classify_event_payloads(decoded).filter(F.col("payload_class") != P.OBJECT)
            .select("source", "capture", "line_no", "event_type", "payload", "payload_class"))


CHANGE_ORDER = ("capture", "line_no")


def post_changes(decoded: DataFrame) -> DataFrame:
    """What each decoded event does to a post: ``id, deleted, created_at, content`` beside its place and payload.

    A JSON object with an id delivers the post, whatever the event type. A ``delete`` event names the
    post by a bare id, which may be a JSON string. ``deleted`` is null for events that do neither.
    """
    from feedscope.operators.records import post_fields, with_payload_class
    bare = trim_text(F.col("payload"))
    is_object = F.col("payload_class") == P.OBJECT
    is_delete = (F.col("event_type") == "delete") & ~is_object & (F.length(bare) > 0)
    as_string = F.when((F.col("payload_class") == P.NON_OBJECT) & bare.startswith('"'),
                       F.try_variant_get(F.col("_payload"), "$.k", "string"))
    post_id, _, created_at, content = post_fields(F.col("_payload"))
    return (with_payload_class(decoded, "payload")
            .select("source", "capture", "line_no", "event_type", "payload", "payload_class",
                    F.when(is_object, post_id).when(is_delete, F.coalesce(as_string, bare)).alias("id"),
                    is_delete.alias("_is_delete"), F.when(is_object, created_at).alias("created_at"),
                    F.when(is_object, content).alias("content"))
            .withColumn("deleted", F.when(F.col("id").isNotNull(), F.coalesce("_is_delete", F.lit(False))))
            .drop("_is_delete"))


def latest_changes(changes: DataFrame, before: Column | None = None) -> DataFrame:
    """The last delivery or delete of every post, by capture and line; ``before`` limits which changes count.

    One partial aggregation on the post key, so a post with very many edits does not meet in one task.
    """
    fields = [*CHANGE_ORDER, "deleted", "created_at", "content"]
    last = F.max(F.struct(*fields)).alias("_last")
    known = changes.filter(F.col("deleted").isNotNull())
    return (known if before is None else known.filter(before)).groupBy("source", "id").agg(last).select(
        "source", "id", *[F.col(f"_last.{f}").alias(f) for f in fields])


def deleted_posts_still_stored(decoded: DataFrame) -> DataFrame:
    """Posts announced as deleted that the captures of the same source also delivered."""
    classified = classify_event_payloads(decoded)
    bare = trim_text(F.col("payload"))
    as_string = F.try_variant_get(F.try_parse_json(bare), "$", "string")
    is_json_string = bare.startswith('"')
    delete_id = F.when(is_json_string, as_string).otherwise(bare)
    deletes = (classified.filter(F.col("event_type") == "delete")
               .select("source", delete_id.alias("id"))
               .filter(F.col("id").isNotNull() & (F.length("id") > 0))
               .groupBy("source", "id").agg(F.count(F.lit(1)).alias("n_deletes")))
    delivered = (classified.filter(F.col("event_type").isin("update", "status.update")
                                   & (F.col("payload_class") == P.OBJECT))
                 .select("source", P.field_text(F.col("_payload"), "id").alias("id"))
                 .filter(F.col("id").isNotNull())
                 .groupBy("source", "id").agg(F.count(F.lit(1)).alias("n_deliveries")))
    return deletes.join(delivered, ["source", "id"]).select("source", "id", "n_deletes", "n_deliveries")
