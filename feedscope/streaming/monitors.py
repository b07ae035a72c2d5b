"""Live counts over the feed stream: records per minute, posts per topic, hourly trending terms.

None of these drops late records (there is no watermark). State that must
survive restarts lives either in Spark's state store (per-window offset sets,
per-post versions) or in an idempotent log keyed by batch id.
"""

from __future__ import annotations

import json
import os
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from feedscope.functions import payloads as P
from feedscope.functions import text as T
from feedscope.operators import records as R
from feedscope.operators.model import TopicModel
from feedscope.operators.analytics import utc_day
from feedscope.operators.topics import topic_scorer
from feedscope.sources import fs
from feedscope.streaming.enrichment import measured


def _merge_interval(intervals: list, x: int) -> bool:
    """Insert ``x`` into sorted disjoint ``[lo, hi]`` intervals; False if already present."""
    lo, hi = 0, len(intervals)
    while lo < hi:
        mid = (lo + hi) // 2
        if intervals[mid][1] < x:
            lo = mid + 1
        else:
            hi = mid
    if lo < len(intervals) and intervals[lo][0] <= x <= intervals[lo][1]:
        return False
    left = lo > 0 and intervals[lo - 1][1] == x - 1
    right = lo < len(intervals) and intervals[lo][0] == x + 1
    if left and right:
        intervals[lo - 1][1] = intervals[lo][1]
        del intervals[lo]
    elif left:
        intervals[lo - 1][1] = x
    elif right:
        intervals[lo][0] = x
    else:
        intervals.insert(lo, [x, x])
    return True


HOUR_STATE = "minutes string"
MINUTE_OUT = "source string, minute long, n_records long, n_objects long"


def _count_minutes(key, batches, state):
    minutes = json.loads(state.get[0]) if state.exists else {}
    touched = set()
    for pdf in batches:
        for minute, part, off, obj in zip(pdf["minute"].tolist(), pdf["kafka_partition"].tolist(), pdf["kafka_offset"].tolist(),
                                          pdf["is_object"].tolist()):
            touched.add(minute)
            counted = minutes.setdefault(str(minute), [{}, 0, 0])
            if _merge_interval(counted[0].setdefault(str(part), []), int(off)):
                counted[1] += 1
                counted[2] += int(obj)
    state.update((json.dumps(minutes),))
    rows = [(key[0], minute, *minutes[str(minute)][1:]) for minute in sorted(touched)]
    yield pd.DataFrame(rows, columns=["source", "minute", "n_records", "n_objects"])


def records_per_minute(stream: DataFrame) -> DataFrame:
    """Distinct records per source and one-minute window of broker time, and how many are objects.

    The state of a window is the set of record offsets seen per partition,
    kept as intervals, so copies count once and memory stays small for the
    contiguous offsets a broker hands out. The windows of a feed's hour share one
    state row: a call for each minute would cost far more than its few records.
    """
    cls, _ = P.classify(P.payload_text(F.col("value")))
    minute = F.floor(F.unix_seconds("ingested_at") / 60)
    rows = stream.filter(F.col("ingested_at").isNotNull()).select(
        "source", F.floor(minute / 60).alias("hour"), minute.alias("minute"), "kafka_partition", "kafka_offset",
        (cls == P.OBJECT).alias("is_object"))
    counts = rows.groupBy("source", "hour").applyInPandasWithState(
        _count_minutes, MINUTE_OUT, HOUR_STATE, "update", GroupStateTimeout.NoTimeout)
    return counts.select("source", F.timestamp_seconds(F.col("minute") * 60).alias("window_start"), "n_records", "n_objects",
                         (F.col("n_records") - F.col("n_objects")).alias("n_bad"))


#: Posts share this many state rows: a call for each post would cost far more than comparing its versions.
POST_GROUPS = 1 << 14
POST_STATE = "versions string"
DELTA_OUT = "topic_id int, delta long"


def _post_versions(key, batches, state):
    """Keep each post's newest ``[time, offset, partition, topic]``, by source and id."""
    newest = json.loads(state.get[0]) if state.exists else {}
    deltas = Counter()
    for pdf in batches:
        for source, post, *version in zip(*(pdf[c].tolist() for c in (
                "source", "id", "ingested_us", "kafka_offset", "kafka_partition", "topic_id"))):
            posts = newest.setdefault(source, {})
            old = posts.get(post)
            if old is None or version[:3] > old[:3]:
                version[3] = None if pd.isna(version[3]) else int(version[3])
                posts[post] = version
                deltas[version[3]] += 1
                if old is not None:
                    deltas[old[3]] -= 1
    if deltas:
        state.update((json.dumps(newest),))
        changed = [(t, n) for t, n in deltas.items() if t is not None and n]
        if changed:
            yield pd.DataFrame(changed, columns=["topic_id", "delta"])


def topic_count_deltas(stream: DataFrame, model: TopicModel) -> DataFrame:
    """+1/-1 changes of posts per topic; the state holds each post's newest version and topic."""
    classified = R.with_payload_class(stream).filter(F.col("payload_class") == P.OBJECT)
    posts = classified.select("source", "ingested_at", "kafka_offset", "kafka_partition",
                              P.field_text(F.col("_payload"), "id").alias("id"),
                              P.field_text(F.col("_payload"), "content").alias("content"))
    posts = posts.filter(F.col("id").isNotNull())
    tokens = T.tokenize(T.clean_html(F.col("content")))
    scored = posts.select("source", "id", F.unix_micros("ingested_at").alias("ingested_us"), "kafka_offset",
                          "kafka_partition", topic_scorer(model)(tokens).topic_id.alias("topic_id"))
    grouped = scored.withColumn("post_group", F.pmod(F.xxhash64("source", "id"), F.lit(POST_GROUPS)))
    return grouped.groupBy("post_group").applyInPandasWithState(
        _post_versions, DELTA_OUT, POST_STATE, "append", GroupStateTimeout.NoTimeout)


def topic_counts(stream: DataFrame, model: TopicModel) -> DataFrame:
    """Running posts per topic, counting each post once under its newest version's topic."""
    return (topic_count_deltas(stream, model).groupBy("topic_id")
            .agg(F.sum("delta").alias("n_posts")))


def _upsert_by_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def read_latest_rows(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """Rows of a batch-keyed upsert log: per key, the row of the greatest batch id."""
    df = spark.read.parquet(path)
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id")


def run_keyed_updates(updates: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                      name: str | None = None):
    """Write an update-mode stream as an idempotent log; ``read_latest_rows`` gives current values."""
    writer = (updates.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _upsert_by_batch(df, path, bid))
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()


#: Rows that one task of the hourly terms keeps apart at a time.
PART_ROWS = 1 << 20


def hourly_post_terms(batch: DataFrame) -> DataFrame:
    """Distinct ``(window_start, source, id, term)`` of one batch of records, by their own content.

    Terms are dealt out by post, into parts that do not grow with the batch, before they are told apart.
    """
    posts = R.parse_posts(batch, distinct=False).filter(F.col("id").isNotNull())
    terms = posts.select(F.window("ingested_at", "1 hour").start.alias("window_start"), "source", "id",
                         F.array_distinct(T.tokenize(T.clean_html(F.col("content")))).alias("terms"))
    _, parts = measured(batch)
    return (terms.repartition(parts, "window_start", "source", "id")
            .select("window_start", "source", "id", F.explode("terms").alias("term")).distinct())


def top_terms_of_windows(post_terms: DataFrame, n: int = 10) -> DataFrame:
    counts = post_terms.groupBy("window_start", "term").agg(F.count(F.lit(1)).alias("n_posts"))
    w = Window.partitionBy("window_start").orderBy(F.col("n_posts").desc(), F.col("term").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("window_start", F.col("rank").cast("int"), "term", "n_posts"))


def hourly_trending_handler(path: str, n: int = 10):
    """``foreachBatch`` for hourly trending terms.

    Each batch appends its distinct (window, post, term) rows to a log
    partitioned by the window's day, then recomputes the top terms of only the windows
    it touched (late records touch old windows) and writes them under its
    batch id. Readers take, per window, the rows of the latest batch.
    """
    log_path = os.path.join(path, "post_terms")
    top_path = os.path.join(path, "top")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        cached = hourly_post_terms(batch).persist()
        rows = cached.withColumn("window_day", utc_day(F.col("window_start")))
        (rows.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("window_day", "batch_id").parquet(log_path))
        # One row per hour the batch spans: bounded by its time range, not its size.
        touched = rows.select("window_start", "window_day").distinct().persist()
        days = [r[0] for r in touched.select("window_day").distinct().collect()]
        if not days:
            touched.unpersist()
            cached.unpersist()
            return
        log = spark.read.parquet(log_path).filter(F.col("window_day").isin(days))
        parts = max(spark.sparkContext.defaultParallelism, log.count() // PART_ROWS + 1)
        log = (log.join(F.broadcast(touched.select("window_start")), "window_start", "left_semi")
               .select("window_start", "source", "id", "term").repartition(parts, "window_start", "source", "id"))
        top = top_terms_of_windows(log.distinct(), n)
        _upsert_by_batch(top, top_path, batch_id)
        touched.unpersist()
        cached.unpersist()
    return handle


def read_hourly_trending(spark: SparkSession, path: str) -> DataFrame:
    top_path = os.path.join(path, "top")
    if not fs.exists(spark, top_path):
        return spark.createDataFrame([], "window_start timestamp, rank int, term string, n_posts long")
    top = spark.read.parquet(top_path)
    latest = top.groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return top.join(latest, ["window_start", "batch_id"]).drop("batch_id")


def run_hourly_trending(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                        name: str | None = None, n: int = 10):
    writer = stream.writeStream.foreachBatch(hourly_trending_handler(path, n)).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"processingTime": "1 second"})).start()
