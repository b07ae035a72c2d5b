"""Payload classification, typed fields and the latest-version view."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute
from feedscope.functions import payloads as P
from feedscope.operators import records as R
from feedscope.plans import posts

RECORD_SCHEMA = "source string, kafka_partition int, kafka_offset long, ingested_at timestamp, value binary"


def _records(spark, payloads, source="a.example"):
    t0 = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = [(source, 0, i, t0 + dt.timedelta(seconds=i), None if p is None else bytearray(p.encode("utf-8") if isinstance(p, str) else p))
            for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


EDGE_PAYLOADS = [
    ('{"id":"1","content":"a","x":1}', "object"),
    (' {"id":2}', "object"),
    ('{"id":"5","content":{"a":1}}', "object"),
    ("{}", "object"),
    ("123", "non_object"),
    ("null", "non_object"),
    ('[{"id":"4"}]', "non_object"),
    ('"116191039617565095"', "non_object"),
    ("true", "non_object"),
    ('{"id":"3","content":"cut', "malformed"),
    ("{'id': '6'}", "malformed"),
    ('{"id":"7","id":"8"}', "malformed"),
    ('{"id":NaN}', "malformed"),
    ('{"id":"9"} trailing', "malformed"),
    ('{"id":"9"}] trailing', "malformed"),
    ('{"id":"9"}} trailing', "malformed"),
    ('{"id":"9"}, {"id":"10"}', "malformed"),
    ('{"id":"9"}, "k": 1}', "malformed"),
    ("", "malformed"),
    ("   ", "malformed"),
    (b'{"id":"\xff"}', "malformed"),
    ('{"id":"11"}\n', "object"),
    (None, "empty"),
]


def test_classify_edge_cases(spark):
    df = _records(spark, [p for p, _ in EDGE_PAYLOADS])
    got = {r.kafka_offset: r.payload_class for r in R.classify_payloads(df).collect()}
    for i, (payload, expected) in enumerate(EDGE_PAYLOADS):
        assert got[i] == expected, payload
        raw = None if payload is None else (payload.encode() if isinstance(payload, str) else payload)
        assert brute.payload_class(raw) == expected, payload


def test_post_fields(spark):
    payloads = ['{"id":"1","content":"a","x":1}', '{"id":2}', '{"id":"5","content":{"a": 1}}',
                '{"id":110934567890123456,"created_at":"2023-08-22T19:16:49.793+02:00"}',
                '{"id":"abc","created_at":"1692724609793"}', '{"id":"99999999999999999999","created_at":"junk"}',
                '{"id":null,"content":null}', '{"created_at":"2023-08-22T17:16:49.793Z","content":""}']
    rows = {r.kafka_offset: r for r in R.parse_posts(_records(spark, payloads)).collect()}
    assert (rows[0].id, rows[0].content, rows[0].created_at) == ("1", "a", None)
    assert rows[1].id == "2" and rows[1].id_num == 2
    assert rows[2].content == '{"a":1}'
    assert rows[3].id_num == 110934567890123456
    assert rows[3].created_at == dt.datetime(2023, 8, 22, 17, 16, 49, 793000)
    assert rows[4].id_num is None and rows[4].created_at == dt.datetime(2023, 8, 22, 17, 16, 49, 793000)
    assert rows[5].id_num is None and rows[5].created_at is None
    assert rows[6].id is None and rows[6].content is None
    assert rows[7].id is None and rows[7].content == ""


def test_latest_version_wins_whole_row(spark):
    t = dt.datetime(2026, 3, 5)
    rows = [("s", 0, 10, t, bytearray(b'{"id":"1","content":"old","created_at":"2026-03-01T00:00:00Z"}')),
            ("s", 0, 11, t + dt.timedelta(seconds=5), bytearray(b'{"id":"1","content":"new"}')),
            ("s", 0, 12, t + dt.timedelta(seconds=5), bytearray(b'{"id":"2","content":"x"}')),
            ("s", 0, 9, t + dt.timedelta(seconds=5), bytearray(b'{"id":"2","content":"y"}')),
            ("s", 0, 12, t + dt.timedelta(seconds=5), bytearray(b'{"id":"2","content":"x"}')),
            ("t", 0, 1, t, bytearray(b'{"id":"1","content":"other feed"}')),
            ("s", 0, 13, t, bytearray(b'{"content":"no id"}'))]
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = {(r.source, r.id): r for r in R.latest_post_versions(df).collect()}
    assert set(got) == {("s", "1"), ("s", "2"), ("t", "1")}
    assert got[("s", "1")].content == "new" and got[("s", "1")].created_at is None
    assert got[("s", "2")].content == "x"


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_records_match_plain_python(spark, data_root, which):
    tables = f"{data_root}/{which}"
    records = brute.load(tables, "feed_records")
    expected_classes = {(r.source, r.kafka_partition, r.kafka_offset): brute.payload_class(r.value)
                        for r in brute.distinct_records(records).itertuples(index=False)}
    got = {(r.source, r.kafka_partition, r.kafka_offset): r.payload_class
           for r in posts.classify_payloads(spark, tables).collect()}
    assert got == expected_classes

    expected_posts = brute.parse_posts(records)
    got_posts = posts.parse_feed_posts(spark, tables).toPandas()
    key = ["source", "kafka_partition", "kafka_offset"]
    e = expected_posts.sort_values(key).reset_index(drop=True)
    g = got_posts.sort_values(key).reset_index(drop=True)
    assert len(e) == len(g)
    for col in ["id", "content"]:
        assert e[col].tolist() == g[col].tolist(), col
    assert [None if x is None or x != x else int(x) for x in e["id_num"]] == \
           [None if x is None or x != x else int(x) for x in g["id_num"]]
    assert [None if x is None or x is pd_nat() else x for x in e["created_at"]] == \
           [None if x is None or x is pd_nat() else x for x in g["created_at"]]

    latest_e = brute.latest_posts(expected_posts)
    latest_g = posts.latest_post_versions(spark, tables).toPandas()
    assert set(zip(latest_e.source, latest_e.id, latest_e.kafka_offset)) == \
           set(zip(latest_g.source, latest_g.id, latest_g.kafka_offset))


def pd_nat():
    import pandas as pd
    return pd.NaT


def test_rejected_records_reasons(spark):
    payloads = ['{"content":"x"}', "123", "{'a':1}", None, '{"id":"1"}', '{"id":null}']
    got = {r.kafka_offset: (r.reason, r.value) for r in R.rejected_records(_records(spark, payloads)).collect()}
    assert got == {0: ("no_id", '{"content":"x"}'), 1: ("non_object", "123"), 2: ("malformed", "{'a':1}"),
                   3: ("empty", None), 5: ("no_id", '{"id":null}')}


def test_instant_parsing(spark):
    df = spark.createDataFrame([("2023-08-22T17:16:49.793Z",), ("2023-08-22T19:16:49.793+02:00",),
                                ("2023-08-22T19:16:49.793+0200",), ("1692724609793",), ("2023-08-22",),
                                ("junk",), (None,)], "t string")
    got = [r[0] for r in df.select(P.parse_instant(F.col("t"))).collect()]
    exp = dt.datetime(2023, 8, 22, 17, 16, 49, 793000)
    assert got == [exp, exp, None, exp, None, None, None]
