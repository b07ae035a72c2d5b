"""Streaming jobs: the same answers as batch, whatever the micro-batch split, across restarts."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedscope.operators import records as R
from feedscope.sources.feed import read_feed_stream
from feedscope.streaming import monitors as MO

ONCE = {"availableNow": True}
STORE_COLS = ["source", "id", "id_num", "created_at", "ingested_at", "kafka_partition", "kafka_offset", "content",
              "topic_id", "similarity", "keywords", "topic_label", "top_keyword", "status"]


def _rows(df):
    from collections import Counter
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _same(a, b):
    """Equal as multisets of rows (columns in the same order)."""
    return _rows(a) == _rows(b.select(*a.columns))


def _land_in_chunks(spark, tables, folder, n_files, order="kafka_offset"):
    """Write the broker records as ``n_files`` Parquet files, to arrive one per micro-batch."""
    records = spark.read.parquet(os.path.join(tables, "feed_records.parquet"))
    chunked = records.withColumn("_chunk", F.pmod(F.xxhash64(F.col(order)), F.lit(n_files)))
    paths = []
    for i in range(n_files):
        path = os.path.join(folder, f"part-{i:03d}")
        chunked.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _files_of(paths):
    out = []
    for p in paths:
        out += [os.path.join(p, f) for f in sorted(os.listdir(p)) if f.endswith(".parquet")]
    return out


def test_hourly_trending_split_matches_batch(spark, sf_small):
    work = tempfile.mkdtemp(prefix="hourly-")
    staged = _land_in_chunks(spark, sf_small, os.path.join(work, "staged"), 3)
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    for f in _files_of(staged):
        os.link(f, os.path.join(landing, os.path.basename(os.path.dirname(f)) + ".parquet"))
    out = os.path.join(work, "out")
    q = MO.run_hourly_trending(read_feed_stream(spark, landing, 1), out, os.path.join(work, "ckpt"), ONCE)
    q.awaitTermination()
    got = MO.read_hourly_trending(spark, out)
    records = spark.read.parquet(os.path.join(sf_small, "feed_records.parquet"))
    expected = MO.top_terms_of_windows(MO.hourly_post_terms(R.distinct_records(records)))
    assert _same(got, expected)


def test_capture_files_to_archive_and_outbox(spark):
    """Captures landed as files: decoded, archived per feed and published in archive order."""
    from feedscope.streaming import ingest as IN
    work = tempfile.mkdtemp(prefix="captures-")
    landing = os.path.join(work, "landing", "feed.example")
    os.makedirs(landing)
    # Made-up capture logs for the test.
    with open(os.path.join(landing, "2026-03-02-10-000.sse"), "w") as f:
        f.write(":)\nevent: update\ndata: {\"id\":\"1\"}\n\nevent:delete\ndata: 1\ndata:{\"id\":\"2\"}\r\n")
    with open(os.path.join(landing, "2026-03-02-09-000.sse"), "w") as f:
        f.write("event: status.update\ndata: {\"id\":\"0\"} \ndata: {'id': 3}\n")
    lines = IN.read_capture_files(spark, os.path.join(work, "landing"))
    archive, quarantine = os.path.join(work, "archive"), os.path.join(work, "quarantine")
    q = IN.run_ingest(lines, archive, quarantine, os.path.join(work, "c1"), ONCE)
    q.awaitTermination()
    outbox = os.path.join(work, "outbox")
    q = IN.run_publish(archive, spark, os.path.join(work, "c2"), outbox_path=outbox, trigger=ONCE)
    q.awaitTermination()
    got = [(r.topic, r.seq, r.key, r.value) for r in IN.read_outbox(spark, outbox).orderBy("seq").collect()]
    assert got == [("feed.example", 0, None, ' {"id":"0"}'), ("feed.example", 1, None, ' {"id":"1"}'),
                   ("feed.example", 2, None, '{"id":"2"}')]
    rejected = {(r.payload, r.payload_class) for r in spark.read.parquet(quarantine).collect()}
    assert rejected == {(" 1", "non_object"), (" {'id': 3}", "malformed")}
