"""Comparing topic models: drift, agreement of clusters, versions and the tree of topics, on small made-up posts."""

import math
from collections import Counter

import pytest

from feedscope.operators import model as M
from feedscope.operators import topics as TP


@pytest.fixture()
def served(spark):
    topics = spark.createDataFrame([(-1, 5), (0, 9), (1, 7)], "topic_id int, topic_size long")
    terms = spark.createDataFrame([(0, "tea", 2.0), (0, "milk", 1.0), (1, "rain", 3.0)], "topic_id int, term string, weight double")
    return M.TopicModel(topics, terms)


def test_drift_equals_the_plain_formula_for_each_group(spark, served):
    posts = [("a", 0, "Tea tea cake"), ("a", 0, "milk"), ("a", 1, "sun tea"), ("b", 0, "cake"), ("b", 1, "Rain"), ("b", -1, "so what"), ("b", 0, "")]
    got = TP.topic_drift(spark.createDataFrame(posts, "source string, topic_id int, content string"), served, ("source",)).collect()
    weights = {0: {"tea": 2.0, "milk": 1.0}, 1: {"rain": 3.0}}
    expected = {}
    for source in "ab":
        counts = {}
        for s, topic, text in posts:
            if s == source:
                counts.setdefault(topic, Counter()).update(text.lower().split())
        mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
        for topic, c in counts.items():
            live = {t: n / sum(c.values()) * math.log(1 + mean / sum(o[t] for o in counts.values())) for t, n in c.items()}
            old = weights.get(topic, {})
            norms = math.hypot(*live.values()) * math.hypot(*old.values(), 0.0)
            drift = round(1 - sum(w * old.get(t, 0.0) for t, w in live.items()) / norms, 6) if norms else None
            new = [t for t in sorted(live, key=lambda t: (-round(live[t], 6), t)) if t not in old]
            expected[source, topic] = (sum(p[:2] == (source, topic) for p in posts), drift, new)
    assert {(r.source, r.topic_id): (r.n_posts, r.drift and pytest.approx(r.drift, abs=2e-6), r.new_keywords) for r in got} == expected


def test_new_versions_leave_older_ones_as_they_were(spark, served, tmp_path):
    folder = str(tmp_path / "models")
    assert M.save_version(served, folder) == 1
    newer = M.TopicModel(served.topics, spark.createDataFrame([(0, "coffee", 1.0)], served.terms.schema))
    assert M.save_version(newer, folder) == 2
    M.save_model(served, str(tmp_path / "models" / "versions" / "3"))  # written, but its job failed before it was served
    assert [r.term for r in M.load_version(spark, folder).terms.collect()] == ["coffee"]
    assert M.load_version(spark, folder, 1).terms.count() == 3


def test_cluster_agreement(spark):
    rows = [(0, 5)] * 3 + [(0, 6)] + [(1, 6)] * 2 + [(-1, 5)] * 2
    got = TP.cluster_agreement(spark.createDataFrame(rows, "cluster int, served_topic int"))
    assert {tuple(r) for r in got.collect()} == {(0, 5, 3, 0.25, 5 / 6), (0, 6, 1, 0.25, 5 / 6), (1, 6, 2, 0.25, 5 / 6), (-1, 5, 2, 0.25, 5 / 6)}
    only_outliers = TP.cluster_agreement(spark.createDataFrame([(-1, 5)], "cluster int, served_topic int")).first()
    assert (only_outliers.outlier_share, only_outliers.purity) == (1.0, None)
