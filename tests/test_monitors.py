"""Live counts keep few state rows, however many minutes and posts they cover."""

from datetime import datetime, timedelta

from feedscope.plans.serving import served_model
from feedscope.sources.feed import RECORD_SCHEMA, read_feed_stream
from feedscope.streaming import monitors as MO

START = datetime(2026, 3, 2, 10)


def _land(spark, folder, n, offset=0):
    """``n`` made-up posts of one feed, one a minute."""
    rows = [("a.test", 0, offset + k, START + timedelta(minutes=k), bytearray(b'{"id":"%d","content":"some words"}' % k)) for k in range(n)]
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _state_rows(query):
    query.awaitTermination()
    return max(o["numRowsTotal"] for p in query.recentProgress for o in p["stateOperators"] if o["operatorName"] == "applyInPandasWithState")


def test_minutes_of_an_hour_share_a_state_row(spark, tmp_path):
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for offset in (0, 0, 1000):  # the second landing repeats the first
        _land(spark, landing, 120, offset)
        counts = MO.records_per_minute(read_feed_stream(spark, landing))
        query = MO.run_keyed_updates(counts, out, str(tmp_path / "checkpoint"), {"availableNow": True})
        assert _state_rows(query) == 2
    got = MO.read_latest_rows(spark, out, ["source", "window_start"]).collect()
    assert {r.window_start for r in got} == {START + timedelta(minutes=k) for k in range(120)} and len(got) == 120
    assert {(r.n_records, r.n_objects, r.n_bad) for r in got} == {(2, 2, 0)}


def test_posts_share_state_rows(spark, sf_small, tmp_path, monkeypatch):
    monkeypatch.setattr(MO, "POST_GROUPS", 4, raising=False)
    landing, out = str(tmp_path / "in"), str(tmp_path / "out")
    for offset in (0, 1000):
        _land(spark, landing, 100, offset)
        counts = MO.topic_counts(read_feed_stream(spark, landing), served_model(spark, sf_small))
        query = MO.run_keyed_updates(counts, out, str(tmp_path / "checkpoint"), {"availableNow": True})
        assert _state_rows(query) == 4
    assert sum(r.n_posts for r in MO.read_latest_rows(spark, out, ["topic_id"]).collect()) == 100
