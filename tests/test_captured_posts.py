"""Posts from captures, index updates, the next corpus and conversations, against plain Python on made-up rows."""

import json
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from feedscope.operators import events as E
from feedscope.operators.threads import conversations, reply_roots
from feedscope.plans import captures
from feedscope.plans.serving import served_model
from feedscope.sources.feed import read_parquet_stream
from feedscope.sources.search_index import index_changes
from feedscope.streaming import captures as CA
from feedscope.streaming.ingest import LINES_SCHEMA

ONCE = {"availableNow": True}
# A made-up capture in two parts: edits, deletes of both forms, a post that comes back, a delete on another feed.
PARTS = [
    [("a", "a/1", 0, "event: update"), ("a", "a/1", 1, 'data: {"id": "1", "content": "first"}'),
     ("a", "a/1", 2, 'data: {"id": 2, "content": "<p>two</p>"}'), ("a", "a/1", 3, 'data: {"id": "3", "content": null}'),
     ("a", "a/1", 4, "event: delete"), ("a", "a/1", 5, "data: 1 "), ("b", "b/1", 0, 'data: {"id": "2", "content": "other feed"}'),
     ("b", "b/1", 1, "data: [1]"), ("b", "b/1", 2, 'data: {"content": "no id"}')],
    [("a", "a/1", 6, 'data: "2"'), ("a", "a/1", 7, 'data: {"id": "3", "content": "edited"}'), ("a", "a/2", 0, "data: 3"),
     ("a", "a/2", 1, 'data: {"id": "1", "content": "back again"}'), ("b", "b/2", 0, "event:delete"), ("b", "b/2", 1, "data:9"),
     ("b", "b/2", 2, "data: ")],
]


def _sync(spark, folder, work, model):
    query = CA.run_capture_sync(read_parquet_stream(spark, folder, LINES_SCHEMA), model, f"{work}/store", f"{work}/checkpoint", ONCE)
    query.awaitTermination()
    assert query.exception() is None
    return {(r.source, r.id): (r.capture, r.line_no, r.content) for r in CA.read_captured_posts(spark, f"{work}/store").collect()}


def test_deletes_leave_the_store_across_restarts_and_compactions(spark, sf_small, tmp_path):
    landing, model = str(tmp_path / "landing"), served_model(spark, sf_small)
    for k, rows in enumerate(PARTS):
        spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        posts = _sync(spark, landing, tmp_path, model)
        if k == 0:
            assert posts == {("a", "2"): ("a/1", 2, "two"), ("a", "3"): ("a/1", 3, None), ("b", "2"): ("b/1", 0, "other feed")}
            CA.compact_captured_posts(spark, f"{tmp_path}/store")
    # The event type of the first part holds on, so "2" in the second part is a delete; a/2 starts without one.
    expected = {("a", "3"): ("a/1", 7, "edited"), ("a", "1"): ("a/2", 1, "back again"), ("b", "2"): ("b/1", 0, "other feed")}
    assert posts == expected
    CA.compact_captured_posts(spark, f"{tmp_path}/store")
    assert _sync(spark, landing, tmp_path, model) == expected
    kept = {(r.source, r.id): r.content for r in spark.read.parquet(f"{tmp_path}/store/snapshot/upto=1").collect()}
    assert kept[("a", "2")] is None
    unusable = {(r.capture, r.line_no) for r in CA.read_unusable_events(spark, f"{tmp_path}/store").collect()}
    assert unusable == {("b/1", 1), ("b/1", 2), ("a/2", 0), ("b/2", 2)}


@pytest.fixture(scope="module")
def current(spark, sf_small):
    """Posts by plain Python from the decoded events: (source, id) to the payload, None after a delete."""
    last = {}
    for e in sorted(captures.decode_event_stream(spark, sf_small).collect(), key=lambda e: (e.source, e.capture, e.line_no)):
        try:
            value = json.loads(e.payload, parse_constant=lambda c: 1 / 0)
        except (ValueError, ZeroDivisionError):
            value = e.payload.strip()
        if isinstance(value, dict):
            if value.get("id") is not None:
                last[e.source, str(value["id"])] = (e.capture, e.line_no, value)
        elif e.event_type == "delete" and e.payload.strip():
            last[e.source, value if isinstance(value, str) else e.payload.strip()] = None
    return last


def test_index_changes_lead_from_old_to_new(spark):
    def state(rows):
        return spark.createDataFrame([("feed", k, f'{{"index":"{k}"}}', d) for k, d in rows], "index string, doc_id string, action string, document string")
    got = {r.doc_id: (json.loads(r.action), r.document) for r in index_changes(
        state([("gone", "x"), ("same", "y"), ("new text", "z")]), state([("same", "y"), ("new text", "zz"), ("added", "w")])).collect()}
    assert got == {"gone": ({"delete": {"_index": "feed", "_id": "gone"}}, None), "new text": ({"index": "new text"}, "zz"),
                   "added": ({"index": "added"}, "w")}


def test_index_update_covers_deleted_and_new_posts(spark, sf_small, current, tmp_path):
    rows = captures.update_search_index(spark, sf_small, out=str(tmp_path / "bulk")).collect()
    added = {(r["index"], r.doc_id) for r in rows if r.document}
    assert added <= {k for k, v in current.items() if v}
    assert {k for k, v in current.items() if v and v[0] >= f"{k[0]}/2026-03-16"} >= added
    for r in rows:
        assert ("delete" in json.loads(r.action)) == (r.document is None)
    written = spark.read.text(str(tmp_path / "bulk")).count()
    assert written == sum(2 if r.document else 1 for r in rows)


def _plain_root(replies, post):
    seen, at = [], post
    while at in replies and at not in seen:
        seen.append(at)
        at = replies[at]
    if at in seen:
        root = min(seen[seen.index(at):])
        return root, seen.index(root) if root in seen else 0
    return at, len(seen)


def test_conversations_match_plain_walk(spark):
    # Made-up replies: a chain of 40, a star, answers to a missing post, circles with posts leading into them, and one to itself.
    replies = {f"c{i:02d}": f"c{i - 1:02d}" for i in range(1, 40)} | {f"s{i}": "s" for i in range(30)} | {"m1": "gone", "m2": "gone", "n": "lost"}
    replies |= {"x2": "x1", "x1": "x3", "x3": "x2", "y1": "x3", "y2": "y1", "a0": "y2", "self": "self", "t": "self", "alone": "alone"}
    ids = [*replies, "c00", "s", "single"]
    posts = spark.createDataFrame([("f", k, replies.get(k), i % 3) for i, k in enumerate(ids)], "source string, id string, reply_to string, topic_id int")
    posts = posts.withColumn("ingested_at", F.timestamp_seconds(F.lit(0)))
    expected = {k: _plain_root(replies, k) for k in ids}
    assert {r.id: (r.root_id, r.depth) for r in reply_roots(posts).collect()} == expected
    groups = defaultdict(list)
    for k, (root, depth) in expected.items():
        groups[root].append(depth)
    got = {r.root_id: (r.root_stored, r.n_posts, r.depth) for r in conversations(posts).collect()}
    assert got == {k: (k in ids, len(v), max(v)) for k, v in groups.items() if len(v) > 1}
