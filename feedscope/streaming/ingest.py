"""Captured event streams to an archive of accepted payloads, and the archive to the broker.

Captures are log files, one per feed and hour, landed as ``<source>/<name>``.
The ingest job decodes each micro-batch of captures (a capture file always
arrives whole), keeps the data lines that are one JSON object, and writes
them verbatim, one per line, to ``archive/source=<feed>/part=<batch>-<block>/``. A block holds
whole captures, many of them if they are short, so that the number of files grows with the text and not
with the captures; ``archive/_lines`` keeps which line of which capture each archived line is.
Rejected payloads go to a quarantine with their class. A capture may arrive over
several batches: the last event line of each is kept, so that the event type holds
on. A batch is marked when it is written; replaying it then writes nothing, so that
the publisher meets every line in one file only.

The publisher follows the archive as a file stream (new files, never lines
appended to a file already read) and sends every line unchanged, keyless, to
the topic named after its feed.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.text import trim_start
from feedscope.operators import events as E
from feedscope.sources import fs
from feedscope.sources.feed import to_kafka_messages

LINES_SCHEMA = "source string, capture string, line_no long, line string"
#: Where archived lines come from: line ``pos`` of the file in ``source`` and ``part``.
ORIGIN_SCHEMA = "source string, part string, pos int, capture string, line_no long, batch_id long"
#: Lines that a file of the archive holds on average, unless a single capture is longer.
BLOCK_LINES = 10_000


def read_capture_files(spark: SparkSession, path: str, stream: bool = True,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture files under ``path/<source>/`` as ``(source, capture, line_no, line)`` lines.

    Each file is read whole, so the carry of the event type never crosses a
    micro-batch.
    """
    reader = spark.readStream if stream else spark.read
    if stream and max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    files = reader.option("recursiveFileLookup", True).text(path, wholetext=True)
    named = files.select(F.col("_metadata.file_path").alias("_path"), "value")
    capture = F.regexp_extract("_path", r"([^/]+/[^/]+)$", 1)
    lines = named.select(capture.alias("capture"), F.split(capture, "/").getItem(0).alias("source"),
                         F.posexplode(F.split("value", "\n")).alias("line_no", "line"))
    return lines.select("source", "capture", F.col("line_no").cast("long"), "line")


def _capture_key(capture):
    """The capture's file name, usable as a folder name."""
    return F.regexp_extract(capture, r"([^/]+)$", 1)


def with_event_in_force(lines: DataFrame, state_path: str, batch_id: int) -> DataFrame:
    """Put the last event line that earlier batches saw of a capture in front of its new lines.

    Also keeps this batch's last event lines, one row for each capture.
    """
    spark = lines.sparkSession
    earlier = None
    if fs.exists(spark, state_path):
        seen = spark.read.schema(f"{LINES_SCHEMA}, batch_id long").parquet(state_path).filter(F.col("batch_id") < int(batch_id))
        earlier = (seen.join(lines.select("capture").distinct(), "capture", "left_semi")
                   .groupBy("source", "capture").agg(F.max_by("line", F.struct("batch_id", "line_no")).alias("line"))
                   .select("source", "capture", F.lit(-1).cast("long").alias("line_no"), "line"))
    (lines.filter(trim_start(F.col("line")).startswith("event:"))
     .groupBy("source", "capture").agg(F.max("line_no").alias("line_no"), F.max_by("line", "line_no").alias("line"))
     .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(state_path))
    return lines if earlier is None else lines.select(*earlier.columns).unionByName(earlier)


def in_blocks(accepted: DataFrame, batch_id: int) -> DataFrame:
    """Add ``part``, the archive folder of each payload's capture, and ``pos``, its line in the file there."""
    blocks = accepted.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK_LINES).alias("_blocks"))
    block = F.pmod(F.xxhash64("capture"), F.col("_blocks"))
    in_file = Window.partitionBy("source", "part").orderBy("capture", "line_no")
    return (accepted.join(F.broadcast(blocks), "source")
            .withColumn("part", F.format_string(f"{int(batch_id):012d}-%06d", block)).drop("_blocks")
            .withColumn("pos", F.row_number().over(in_file) - 1))


def ingest_handler(archive_path: str, quarantine_path: str, index_path: str | None = None):
    def handle(lines: DataFrame, batch_id: int) -> None:
        spark, done = lines.sparkSession, os.path.join(archive_path, "_committed", str(int(batch_id)))
        if fs.exists(spark, done):
            return
        lines = with_event_in_force(lines, os.path.join(archive_path, "_event_lines"), batch_id)
        decoded = E.classify_event_payloads(E.decode_event_stream(lines)).persist()
        accepted = decoded.filter(F.col("payload_class") == "object")
        if index_path:
            # The archive holds payload text only; this index keeps where each line came from.
            (accepted.select("source", "capture", "line_no", "event_type", "payload")
             .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("batch_id").parquet(index_path))
        placed = in_blocks(accepted.select("source", "capture", "line_no", "payload"), batch_id).persist()
        (placed.select("source", "part", "pos", "capture", "line_no", F.lit(int(batch_id)).cast("long").alias("batch_id"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(os.path.join(archive_path, "_lines")))
        (placed.repartition("source", "part").sortWithinPartitions("source", "part", "pos")
         .select("source", "part", F.col("payload").alias("value"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source", "part").text(archive_path))
        placed.unpersist()
        (decoded.filter(F.col("payload_class") != "object")
         .select("source", "capture", "line_no", "event_type", "payload", "payload_class")
         .withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(quarantine_path))
        decoded.unpersist()
        fs.touch(spark, done)
    return handle


def run_ingest(lines: DataFrame, archive_path: str, quarantine_path: str, checkpoint: str,
               trigger: dict | None = None, name: str | None = None, index_path: str | None = None):
    """Start the ingest job over a stream of capture lines.

    With ``index_path`` the accepted rows are also kept as a table of
    ``(source, capture, line_no, event_type, payload)``.
    """
    if not checkpoint:
        raise ValueError("every streaming query needs its own checkpoint folder")
    writer = (lines.writeStream.foreachBatch(ingest_handler(archive_path, quarantine_path, index_path))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def read_accepted(spark: SparkSession, index_path: str) -> DataFrame:
    """The accepted payloads with their capture position, once each."""
    return spark.read.parquet(index_path).dropDuplicates(["capture", "line_no"]).drop("batch_id")


def _folder_value(name: str) -> Column:
    """A partition value as written; only ``%`` escapes count, a plus sign is itself."""
    return F.url_decode(F.regexp_replace(name, r"\+", "%2B")).alias(name)


def read_archive_files(spark: SparkSession, archive_path: str, stream: bool = False) -> DataFrame:
    """Whole archive files as ``(source, part, text)``."""
    reader = spark.readStream if stream else spark.read
    files = reader.option("recursiveFileLookup", True).text(archive_path, wholetext=True)
    path = F.col("_metadata.file_path")
    return (files.select(F.regexp_extract(path, r"source=([^/]+)/part=", 1).alias("source"),
                         F.regexp_extract(path, r"part=([^/]+)/", 1).alias("part"), F.col("value").alias("text"))
            .select(_folder_value("source"), "part", "text"))


def archive_lines(files: DataFrame) -> DataFrame:
    """The lines of archive files as ``(source, part, pos, value)``: one row per archived payload."""
    # Every line ends with a line break, so what follows the last one is no line.
    ended = F.when(F.endswith("text", F.lit("\n")), F.substring("text", F.lit(1), F.length("text") - 1)).otherwise(F.col("text"))
    return files.withColumn("text", ended).select("source", "part", F.posexplode(F.split("text", "\n")).alias("pos", "value"))


def lines_with_origin(files: DataFrame, archive_path: str) -> DataFrame:
    """The lines of archive files with the ``capture`` and ``line_no`` that they come from."""
    spark = files.sparkSession
    # Asked of the files and not of their lines, so that no text is split for it.
    batches = [r[0] for r in files.select(F.substring_index("part", "-", 1).cast("long")).distinct().collect()]
    origin = (spark.read.schema(ORIGIN_SCHEMA).parquet(os.path.join(archive_path, "_lines"))
              .filter(F.col("batch_id").isin(batches)).drop("batch_id"))
    return archive_lines(files).join(origin, ["source", "part", "pos"])


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Archive lines as ``(source, capture, line_no, part, pos, value)``: one row per archived payload."""
    return (lines_with_origin(read_archive_files(spark, archive_path), archive_path)
            .select("source", _capture_key(F.col("capture")).alias("capture"), "line_no", "part", "pos", "value"))


def publish_handler(archive_path: str, outbox_path: str):
    """Write the lines of each micro-batch of archive files as keyless messages, with their place in archive order."""
    def handle(files: DataFrame, batch_id: int) -> None:
        messages = lines_with_origin(files, archive_path).select(
            F.col("source").alias("topic"), F.lit(None).cast("string").alias("key"), "value", "capture", "line_no")
        (messages.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(outbox_path))
    return handle


def run_publish(archive_path: str, spark: SparkSession, checkpoint: str, servers: str | None = None,
                outbox_path: str | None = None, trigger: dict | None = None, name: str | None = None):
    """Follow the archive and publish its lines: to Kafka when ``servers`` is given, else to an outbox table."""
    files = read_archive_files(spark, archive_path, stream=True)
    if servers:
        writer = (to_kafka_messages(archive_lines(files)).writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers))
    else:
        writer = files.writeStream.foreachBatch(publish_handler(archive_path, outbox_path))
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


def read_outbox(spark: SparkSession, outbox_path: str) -> DataFrame:
    """Published messages with their 0-based position per topic, in archive order.

    A message's position is the number of messages of the captures before its own (a per-capture table,
    small next to the messages) plus its place in its capture, so no task ever orders a whole topic.
    """
    msgs = spark.read.parquet(outbox_path).dropDuplicates(["topic", "capture", "line_no"])
    captures = msgs.groupBy("topic", "capture").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("topic").orderBy("capture").rowsBetween(Window.unboundedPreceding, -1)
    offsets = captures.select("topic", "capture", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_seq"))
    place = F.row_number().over(Window.partitionBy("topic", "capture").orderBy("line_no")) - 1
    return (msgs.withColumn("pos", place).join(offsets, ["topic", "capture"])
            .select("topic", (F.col("first_seq") + F.col("pos")).cast("long").alias("seq"), "key", "value"))
