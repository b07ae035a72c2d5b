"""Feed-health, store and topic reports checked against plain pandas on the odd tables."""

import hashlib
from collections import Counter, defaultdict

import pandas as pd
import pytest

import brute
from feedscope.operators import events as E
from feedscope.plans import captures, dashboard, posts, serving


@pytest.fixture(scope="module")
def odd_records(odd_dir):
    return brute.load(odd_dir, "feed_records")


def _day(ts):
    return pd.Timestamp(ts).tz_localize(None).date() if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts).date()


def test_payload_quality_report(spark, odd_dir, odd_records):
    recs = odd_records
    n_rows = Counter((r.source, _day(r.ingested_at)) for r in recs.itertuples(index=False))
    distinct = brute.distinct_records(recs)
    exp = defaultdict(Counter)
    for r in distinct.itertuples(index=False):
        key = (r.source, _day(r.ingested_at))
        cls = brute.payload_class(r.value)
        exp[key]["n_records"] += 1
        exp[key]["n_" + cls] += 1
        if cls == "object" and brute.post_fields(r.value)["id"] is None:
            exp[key]["n_no_id"] += 1
    got = {(r.source, r.day): r for r in posts.payload_quality_report(spark, odd_dir).collect()}
    assert set(got) == set(exp)
    for key, r in got.items():
        e = exp[key]
        assert r.n_rows == n_rows[key] and r.n_records == e["n_records"]
        assert r.n_repeated_rows == n_rows[key] - e["n_records"]
        assert (r.n_object, r.n_non_object, r.n_malformed, r.n_empty, r.n_no_id) == (
            e["n_object"], e["n_non_object"], e["n_malformed"], e["n_empty"], e["n_no_id"])


def test_duplicate_deliveries(spark, odd_dir, odd_records):
    recs = odd_records
    distinct = brute.distinct_records(recs)
    got = {r.source: r for r in posts.duplicate_deliveries(spark, odd_dir).collect()}
    for source, group in distinct.groupby("source"):
        values = [bytes(v) for v in group["value"] if v is not None]
        r = got[source]
        assert r.n_rows == int((recs["source"] == source).sum())
        assert r.n_records == len(group)
        assert r.n_values == len(values)
        assert r.n_distinct_values == len({hashlib.sha256(v).hexdigest() for v in values}) == len(set(values))


def test_post_edit_history_and_sources(spark, odd_dir, odd_records):
    parsed = brute.parse_posts(odd_records)
    parsed = parsed[parsed["id"].notna()]
    got = {(r.source, r.id): r for r in posts.post_edit_history(spark, odd_dir).collect()}
    assert len(got) == parsed.groupby(["source", "id"]).ngroups
    for (source, pid), g in parsed.groupby(["source", "id"]):
        r = got[(source, pid)]
        contents = set(c for c in g["content"] if c is not None) | ({None} if g["content"].isna().any() else set())
        assert r.n_records == len(g) and r.n_contents == len(contents) and r.edited == (len(contents) > 1)
    listed = {r.source: r.n_posts for r in posts.list_sources(spark, odd_dir).collect()}
    assert listed == parsed.groupby("source")["id"].nunique().to_dict()


def test_counts_by_day_and_time_range(spark, odd_dir, odd_records):
    latest = brute.latest_posts(brute.parse_posts(odd_records))
    got = {(r.source, r.day): (r.n_posts, r.n_with_content) for r in posts.post_counts_by_source_day(spark, odd_dir).collect()}
    exp = Counter()
    with_content = Counter()
    for r in latest.itertuples(index=False):
        key = (r.source, _day(r.ingested_at))
        exp[key] += 1
        with_content[key] += int(r.content is not None and r.content != "")
    assert got == {k: (v, with_content[k]) for k, v in exp.items()}
    feeds = brute.load(odd_dir, "feeds")
    enabled = set(feeds[feeds["enrich"].fillna(False).astype(bool)]["source"])
    lo, hi = pd.Timestamp("2026-03-09"), pd.Timestamp("2026-03-16")
    exp_ids = {(r.source, r.id) for r in latest.itertuples(index=False)
               if r.source in enabled and lo <= pd.Timestamp(r.ingested_at).tz_localize(None) < hi}
    assert {(r.source, r.id) for r in posts.posts_in_time_range(spark, odd_dir).collect()} == exp_ids


def test_topic_reports(spark, odd_dir):
    toks = brute.tokens_table(odd_dir)
    topic_ids, weights, keywords = brute.model(odd_dir)
    assigned = {(r.source, r.id): brute.assign(r.tokens, topic_ids, weights)[0] for r in toks.itertuples(index=False)}
    share = {(r.source, r.topic_id): (r.n_posts, r.share) for r in serving.topic_share_by_source(spark, odd_dir).collect()}
    per_source = Counter(s for (s, _), t in assigned.items() if t is not None)
    exp = Counter((s, t) for (s, _), t in assigned.items() if t is not None)
    assert {k: v[0] for k, v in share.items()} == dict(exp)
    for k, (n, sh) in share.items():
        assert abs(sh - n / per_source[k[0]]) < 1e-12
    labels = {}
    for key, t in assigned.items():
        if t is not None:
            labels[key] = "[" + ", ".join(keywords[t]) + "]"
    tok_of = {(r.source, r.id): r.tokens for r in toks.itertuples(index=False)}
    uniq = defaultdict(set)
    n_posts = Counter()
    for key, lab in labels.items():
        n_posts[lab] += 1
        uniq[lab] |= set(tok_of[key] or [])
    got = {r.topic_label: (r.n_posts, r.unique_terms) for r in serving.unique_terms_by_topic(spark, odd_dir).collect()}
    assert got == {lab: (n_posts[lab], len(uniq[lab])) for lab in n_posts}
    freq = {r.keyword: r.n_posts for r in serving.keyword_frequencies(spark, odd_dir).collect()}
    exp_freq = Counter(k for key, t in assigned.items() if t is not None for k in set(keywords[t]))
    assert freq == dict(exp_freq)
    buckets = {(r.topic_label, r.is_other): r.n_posts for r in serving.topic_buckets(spark, odd_dir).collect()}
    kept = sorted(n_posts)[:10]
    exp_b = {(lab, False): n_posts[lab] for lab in kept}
    other = sum(n for lab, n in n_posts.items() if lab not in kept)
    if other:
        exp_b[(None, True)] = other
    assert buckets == exp_b


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_rising_terms_by_day(spark, data_root, tables):
    stored = brute.tokens_table(f"{data_root}/{tables}")
    by_day = defaultdict(list)
    for r in stored.itertuples(index=False):
        by_day[_day(r.ingested_at)].append(set(r.tokens or []))
    expected = []
    for day, now in by_day.items():
        before = [t for k in range(1, 8) for t in by_day.get(day - pd.Timedelta(days=k), [])]
        if before:
            old, new = Counter(w for t in before for w in t), Counter(w for t in now for w in t)
            rise = {w: round(n / len(now) - old[w] / len(before), 9) for w, n in new.items()}
            top = sorted((w for w in rise if rise[w] > 0), key=lambda w: (-rise[w], w))[:10]
            expected += [(day, k + 1, w, new[w], rise[w]) for k, w in enumerate(top)]
    got = [tuple(r) for r in dashboard.rising_terms_by_day(spark, f"{data_root}/{tables}").collect()]
    assert expected and sorted(got) == sorted(expected)


def test_deleted_posts_still_stored(spark):
    """A capture made up for the test: posts 1 to 4, of which 1 (twice) and 3 are deleted, and a delete of an unknown post."""
    lines = ["event: update", 'data: {"id":"1"}', 'data: {"id":"2"}', "event: delete", "data: 1", 'data: "1"', "data: 99",
             "event:status.update", 'data: {"id":"1","content":"edit"}', 'data: {"id":3}', "event: delete", "data: 3 ",
             "event: update", "data: not json", 'data: {"id":"4"}']
    rows = spark.createDataFrame([("f.example", "f.example/1", k, t) for k, t in enumerate(lines)],
                                 "source string, capture string, line_no long, line string")
    got = {tuple(r) for r in E.deleted_posts_still_stored(E.decode_event_stream(rows)).collect()}
    assert got == {("f.example", "1", 2, 2), ("f.example", "3", 1, 1)}


def test_most_common_topic_tuples(spark, odd_dir):
    posts = [(r.topic_label, set(r.tokens or [])) for r in serving.enriched_posts(spark, odd_dir).collect()
             if r.topic_label is not None]
    top = [k for k, _ in sorted(Counter(k for k, _ in posts).items(), key=lambda x: (-x[1], x[0]))[:10]]
    expected = {}
    for bucket in [*top, None]:
        inside = [t for k, t in posts if (k == bucket if bucket is not None else k not in top) and t]
        terms = [w for w, _ in sorted(Counter(w for t in inside for w in t).items(), key=lambda x: (-x[1], x[0]))[:6]]
        for term in [*terms, None]:
            leaf = [t for t in inside if (term in t if term is not None else not t & set(terms))]
            if leaf:
                expected[(bucket, bucket is None, term, term is None)] = (len(leaf), len(set().union(*leaf)))
    got = {tuple(r)[:4]: tuple(r)[4:] for r in serving.most_common_topic_tuples(spark, odd_dir).collect()}
    assert {k: v[:2] for k, v in got.items()} == expected
    total = sum(v[1] for v in expected.values())
    assert all(abs(v[2] - v[1] / total) < 1e-12 for v in got.values())
