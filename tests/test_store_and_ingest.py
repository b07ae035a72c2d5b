"""Compaction of the post store and batch-wise ingest of captures, on rows made up for the tests."""

import datetime as dt

import pytest
from feedscope.streaming import ingest as IN


def test_capture_over_two_batches_with_a_replay_and_a_restart(spark, tmp_path):
    archive, rejects, index = (str(tmp_path / n) for n in ("archive", "rejects", "index"))
    outbox, checkpoint = str(tmp_path / "outbox"), str(tmp_path / "publish")
    handle = IN.ingest_handler(archive, rejects, index)
    lines = lambda start, *text: spark.createDataFrame(
        [("f.example", "f.example/c+1", start + k, t) for k, t in enumerate(text)], IN.LINES_SCHEMA)

    def publish():
        IN.run_publish(archive, spark, checkpoint, outbox_path=outbox, trigger={"availableNow": True}).awaitTermination()

    first, second = lines(0, "event: update", 'data:{"id":"1"}'), lines(2, 'data:{"id":"2"}', "event: delete", 'data:{"id":"3"}')
    handle(first, 0)
    publish()
    handle(first, 0)
    handle(second, 1)
    handle(second, 1)
    publish()
    publish()
    got = {(r.line_no, r.event_type, r.payload) for r in IN.read_accepted(spark, index).collect()}
    assert got == {(1, "update", '{"id":"1"}'), (2, "update", '{"id":"2"}'), (4, "delete", '{"id":"3"}')}
    assert spark.read.parquet(outbox).count() == 3
    sent = [(r.topic, r.seq, r.value) for r in IN.read_outbox(spark, outbox).orderBy("seq").collect()]
    assert sent == [("f.example", k, '{"id":"%d"}' % (k + 1)) for k in range(3)]
    assert {r.capture for r in IN.read_archive(spark, archive).collect()} == {"c+1"}


def test_short_captures_share_archive_files_and_keep_their_order(spark, tmp_path, monkeypatch):
    archive, rejects, outbox, checkpoint = (str(tmp_path / n) for n in ("archive", "rejects", "outbox", "checkpoint"))
    monkeypatch.setattr(IN, "BLOCK_LINES", 20)
    rows = [("f", f"f/c{c:02d}", k, f'data: {{"c":{c},"k":{k}}}') for c in range(40) for k in range(3)]
    handle = IN.ingest_handler(archive, rejects)
    for batch, parity in enumerate((1, 0)):  # captures of the second batch lie between those of the first
        handle(spark.createDataFrame([r for r in rows if int(r[1][-2:]) % 2 == parity], IN.LINES_SCHEMA), batch)
    assert 2 <= len(list((tmp_path / "archive" / "source=f").glob("*/*.txt"))) <= 6
    IN.run_publish(archive, spark, checkpoint, outbox_path=outbox, trigger={"availableNow": True}).awaitTermination()
    sent = [(r.seq, r.value.strip()) for r in IN.read_outbox(spark, outbox).orderBy("seq").collect()]
    assert sent == [(n, r[3][6:]) for n, r in enumerate(rows)]
