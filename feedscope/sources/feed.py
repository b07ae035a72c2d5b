"""Broker records as batch or stream: from a Parquet table, a Kafka topic, or back to Kafka.

All readers produce the envelope ``(source, kafka_partition, kafka_offset,
ingested_at, value)``; downstream operators do not care where it came from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from feedscope.sources import fs

RECORD_SCHEMA = StructType([
    StructField("source", StringType()),
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("ingested_at", TimestampType()),
    StructField("value", BinaryType()),
])


def read_parquet_stream(spark: SparkSession, path: str, schema: StructType,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream a Parquet table: a folder of files, or one file named ``path``.

    A single file is read through its folder with a file-name filter, because
    the file stream source lists folders.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Broker records landed as Parquet files, read as a stream with a fixed schema."""
    return read_parquet_stream(spark, path, RECORD_SCHEMA, max_files_per_trigger)


def _kafka_envelope(df: DataFrame) -> DataFrame:
    return df.select(F.col("topic").alias("source"), F.col("partition").cast("int").alias("kafka_partition"),
                     F.col("offset").alias("kafka_offset"), F.col("timestamp").alias("ingested_at"),
                     F.col("value"))


def read_kafka(spark: SparkSession, servers: str, sources: list[str] | str,
               starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
               min_partitions: int | None = None) -> DataFrame:
    """Subscribe to feed topics as a stream (needs the Spark Kafka connector on the classpath).

    ``max_offsets_per_trigger`` caps a micro-batch; Spark splits the cap over
    topic partitions in proportion to their backlog.
    """
    topics = sources if isinstance(sources, str) else ",".join(sources)
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", int(min_partitions))
    return _kafka_envelope(reader.load())


def replay_kafka(spark: SparkSession, servers: str, sources: list[str] | str) -> DataFrame:
    """Every record of the feed topics from the earliest offset, as a batch."""
    topics = sources if isinstance(sources, str) else ",".join(sources)
    df = (spark.read.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topics)
          .option("startingOffsets", "earliest").option("endingOffsets", "latest").load())
    return _kafka_envelope(df)


def to_kafka_messages(df: DataFrame, topic_col: str = "source", value_col: str = "value") -> DataFrame:
    """Messages without a key, each to the topic named after its feed."""
    return df.select(F.col(topic_col).alias("topic"), F.lit(None).cast("string").alias("key"),
                     F.col(value_col).cast("string").alias("value"))


def write_kafka(stream: DataFrame, servers: str, checkpoint: str, topic_col: str = "source",
                value_col: str = "value"):
    """Publish a stream of lines unchanged, keyless, to one topic per feed."""
    return (to_kafka_messages(stream, topic_col, value_col).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", servers).option("checkpointLocation", checkpoint).start())


def read_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of JSON-lines archive files as a stream of ``value`` lines, one record per line.

    New files are picked up as they land (rolled files); lines appended to a
    file that was already read are not, so writers roll files rather than
    append to them.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(path).select(F.col("_metadata.file_path").alias("file"), "value")


def write_archive(payloads: DataFrame, path: str, source_col: str = "source", value_col: str = "payload") -> None:
    """Append payloads verbatim, one per line, to a text folder per feed."""
    (payloads.select(F.col(source_col).alias("source"), F.col(value_col).alias("value"))
     .write.mode("append").partitionBy("source").text(path))


def write_console(stream: DataFrame, truncate: bool = False, trigger: dict | None = None):
    """Print each micro-batch, for watching a job while developing it."""
    writer = stream.writeStream.format("console").option("truncate", truncate)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
