"""Small operators: counts, top-n, shares, unions, filters, buckets, encoders and sinks."""

import datetime as dt
import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from feedscope.operators import analytics as A
from feedscope.sources import feed as FD


def test_counts_top_n_and_shares(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), ("b", 2), ("c", None)], "g string, v int")
    assert A.count_documents(df).first()[0] == 5
    assert {r.g: r.n_docs for r in A.count_documents(df, ["g"]).collect()} == {"a": 2, "b": 2, "c": 1}
    top = A.top_n_per_group(df, ["g"], [F.col("v").desc_nulls_last()], 1).collect()
    assert sorted((r.g, r.v, r.rank) for r in top if r.g != "c") == [("a", 3, 1), ("b", 2, 1)]
    shares = {r.g: r.share for r in A.percent_of_total(A.count_documents(df, ["g"]), "n_docs").collect()}
    assert shares == {"a": 0.4, "b": 0.4, "c": 0.2}


def test_union_and_filters(spark):
    a = spark.createDataFrame([("s1", "1", dt.datetime(2026, 3, 9))], "source string, id string, ingested_at timestamp")
    b = spark.createDataFrame([("s2", "1")], "source string, id string")
    u = A.union_sources(a, b)
    assert u.count() == 2 and u.filter(F.col("ingested_at").isNull()).count() == 1
    assert A.filter_posts(u, ["s2"]).count() == 1
    assert A.filter_posts(u, None, "id = '1'").count() == 2
    ranged = A.filter_time_range(a, "2026-03-09 00:00:00", "2026-03-16 00:00:00")
    assert ranged.count() == 1
    assert A.filter_time_range(a, "2026-03-09 00:00:01", "2026-03-16 00:00:00").count() == 0


def test_id_bucket(spark):
    df = spark.createDataFrame([(7,), (None,)], "id_num long")
    got = [r.bucket for r in A.id_bucket(df, 0.5).collect()]
    assert got == [3.5, None]


def test_archive_and_line_stream(spark):
    work = tempfile.mkdtemp(prefix="archive-")
    rows = spark.createDataFrame([("f1", '{"id":"1"}'), ("f2", ' {"id":"2"}')], "source string, payload string")
    FD.write_archive(rows, os.path.join(work, "archive"))
    stream = FD.read_line_stream(spark, os.path.join(work, "archive"))
    q = (stream.writeStream.format("memory").queryName("archive_lines").trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(work, "ckpt")).start())
    q.awaitTermination()
    got = sorted(r.value for r in spark.sql("SELECT value FROM archive_lines").collect())
    assert got == [' {"id":"2"}', '{"id":"1"}']


def test_kafka_messages_projection(spark):
    df = spark.createDataFrame([("feed.example", bytearray(b'{"id":"1"}'))], "source string, value binary")
    row = FD.to_kafka_messages(df).first()
    assert (row.topic, row.key, row.value) == ("feed.example", None, '{"id":"1"}')
