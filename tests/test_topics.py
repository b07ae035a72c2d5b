"""Topic serving, class-based term weights and the dashboard aggregates."""

import math

import pytest
from pyspark.sql import functions as F

import brute
from feedscope.operators import analytics as A
from feedscope.operators import model as M
from feedscope.operators import topics as TP
from feedscope.plans import dashboard, serving

# The worked example: posts with a topic label and content.
EXAMPLE = [("1", "A", "apple pie apple"), ("2", "A", "apple tart"), ("3", "A", "zebra pie"),
           ("4", "B", "kiwi"), ("5", "C", ""), ("6", "D", "fig jam"), ("7", "D", "fig")]


@pytest.fixture()
def example(spark):
    from feedscope.functions.text import tokenize
    df = spark.createDataFrame([("s", i, lab, c) for i, lab, c in EXAMPLE],
                               "source string, id string, topic_label string, content string")
    return df.withColumn("tokens", tokenize(F.col("content")))


def test_worked_example_term_counts(example):
    counts = A.term_doc_counts(example)
    assert {r.term: r.doc_count for r in counts.collect()} == \
        {"apple": 2, "fig": 2, "jam": 1, "kiwi": 1, "pie": 2, "tart": 1, "zebra": 1}
    assert [(r.term, r.doc_count) for r in A.content_cloud(counts, 3, A.KEY_DESC).collect()] == \
        [("zebra", 1), ("tart", 1), ("pie", 2)]
    assert [(r.term, r.doc_count) for r in A.content_cloud(counts, 3, A.COUNT_DESC).collect()] == \
        [("apple", 2), ("fig", 2), ("pie", 2)]
    assert [(r.rank, r.term) for r in A.trending_terms(counts, 3).collect()] == \
        [(1, "apple"), (2, "fig"), (3, "pie")]


def test_worked_example_unique_terms_and_rare(example):
    uniq = A.unique_terms_by_topic(example)
    assert {r.topic_label: (r.n_posts, r.unique_terms) for r in uniq.collect()} == \
        {"A": (3, 4), "B": (1, 1), "C": (1, 0), "D": (2, 2)}
    rare = {r.topic_label: (r.unique_terms, r.share) for r in A.rare_topics(uniq).collect()}
    assert rare == {"B": (1, 1.0), "C": (None, None)}


def test_worked_example_breakdown(example):
    got = {(r.topic_label, r.topic_other, r.term, r.term_other): (r.unique_terms, r.share)
           for r in A.topic_term_breakdown(example, topics=1, terms=1).collect()}
    assert got == {("A", False, "zebra", False): (2, 0.25), ("A", False, None, True): (3, 0.375),
                   (None, True, "kiwi", False): (1, 0.125), (None, True, None, True): (2, 0.25)}


def test_topic_buckets_other(example, spark):
    rows = {(r.topic_label, r.is_other): r.n_posts for r in A.topic_buckets(example, size=2).collect()}
    assert rows == {("A", False): 3, ("B", False): 1, (None, True): 3}
    other_label = spark.createDataFrame([("s", "1", "Other"), ("s", "2", "Other")], "source string, id string, topic_label string")
    assert {(r.topic_label, r.is_other): r.n_posts for r in A.topic_buckets(other_label).collect()} == {("Other", False): 2}


def test_worked_example_class_tfidf(spark):
    counts = spark.createDataFrame(
        [(0, "apple", 3), (0, "pie", 2), (0, "tart", 1), (0, "zebra", 1), (1, "kiwi", 1), (3, "fig", 2), (3, "jam", 1)],
        "topic_id int, term string, n long")
    got = {(r.topic_id, r.term): round(r.weight, 6) for r in TP.class_tfidf(counts).collect()}
    assert got[(0, "apple")] == 0.342218 and got[(1, "kiwi")] == 1.540445 and got[(3, "fig")] == 0.694303
    assert got[(0, "pie")] == 0.297558 and got[(3, "jam")] == 0.513482


def test_keywords_ties_and_repeats(spark):
    terms = spark.createDataFrame([(0, "b", 0.5), (0, "a", 0.5), (0, "c", 0.9), (0, "c", 0.1), (1, "z", 0.2)],
                                  "topic_id int, term string, weight double")
    got = [(r.topic_id, r.rank, r.term, r.weight) for r in M.topic_keywords(terms, 2).orderBy("topic_id", "rank").collect()]
    assert got == [(0, 1, "c", 0.9), (0, 2, "a", 0.5), (1, 1, "z", 0.2)]


def test_assignment_rules(spark):
    topics = spark.createDataFrame([(-1, 5), (0, 5), (1, 5)], "topic_id int, topic_size long")
    terms = spark.createDataFrame([(-1, "x", 1.0), (0, "a", 1.0), (1, "a", 1.0), (1, "b", 1.0)],
                                  "topic_id int, term string, weight double")
    model = M.TopicModel(topics, terms)
    posts = spark.createDataFrame([("s", "1", ["a"]), ("s", "2", ["b", "b"]), ("s", "3", ["q"]),
                                   ("s", "4", []), ("s", "5", None)], "source string, id string, tokens array<string>")
    got = {r.id: (r.topic_id, r.similarity, r.status) for r in TP.assign_topics(posts, model).collect()}
    assert got == {"1": (0, 1.0, "ok"), "2": (1, round(1 / math.sqrt(2), 6), "ok"), "3": (-1, None, "ok"),
                   "4": (-1, None, "ok"), "5": (None, None, "no_content")}


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_serving_matches_plain_python(spark, data_root, which):
    tables = f"{data_root}/{which}"
    toks = brute.tokens_table(tables)
    topic_ids, weights, keywords = brute.model(tables)
    expected = {}
    for r in toks.itertuples(index=False):
        expected[(r.source, r.id)] = brute.assign(r.tokens, topic_ids, weights)
    got = {(r.source, r.id): (r.topic_id, r.similarity, r.status)
           for r in serving.assign_post_topics(spark, tables).collect()}
    assert got == expected
    labels = {(r.source, r.id): (r.topic_label, r.top_keyword)
              for r in serving.predict_post_keywords(spark, tables).collect()}
    for key, (topic, _, _) in expected.items():
        if topic is None:
            assert labels[key] == (None, None)
        else:
            kw = keywords[topic]
            assert labels[key] == ("[" + ", ".join(kw) + "]", kw[0])


@pytest.mark.parametrize("which", ["odd", "sf0.001"])
def test_term_counts_match_plain_python(spark, data_root, which):
    tables = f"{data_root}/{which}"
    expected = brute.term_doc_counts(brute.tokens_table(tables))
    got = {r.term: r.doc_count for r in dashboard.term_doc_counts(spark, tables).collect()}
    assert got == expected
    top = [(r.term, r.doc_count) for r in dashboard.trending_terms(spark, tables).orderBy("rank").collect()]
    assert top == sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:500]
    cloud = [r.term for r in dashboard.content_cloud(spark, tables).collect()]
    assert cloud == sorted(expected, reverse=True)[:500]


def test_model_round_trip(spark, sf_small):
    expected = sorted(tuple(r) for r in serving.topic_keywords(spark, sf_small).collect())
    assert sorted(tuple(r) for r in serving.model_round_trip(spark, sf_small).collect()) == expected


def test_topic_info_names(spark, sf_small):
    rows = serving.topic_info(spark, sf_small).collect()
    assert len(rows) == 31
    for r in rows:
        assert r.name == "_".join([str(r.topic_id)] + list(r.keywords[:4]))
        assert len(r.representative_docs) <= 3


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_approx_trending_bounds(spark, data_root, which):
    tables = f"{data_root}/{which}"
    toks = brute.tokens_table(tables)
    exact = brute.term_doc_counts(toks)
    n_posts = len(toks)
    got = {r.term: r.est for r in dashboard.approx_trending_terms(spark, tables).collect()}
    assert len(got) == min(100, len(exact))
    c100 = sorted(exact.values(), reverse=True)[min(100, len(exact)) - 1]
    for term, est in got.items():
        assert abs(est - exact[term]) <= 0.001 * n_posts
        assert exact[term] >= c100 - 0.002 * n_posts
    for term, c in exact.items():
        if c > c100 + 0.002 * n_posts:
            assert term in got


def test_frequent_terms_prunes_within_bounds(spark):
    from feedscope.operators import sketches
    import random
    rng = random.Random(3)
    # Made-up token lists: a few frequent terms over a long tail of rare ones.
    rows = [(i, [f"hot{rng.randrange(5)}", f"warm{rng.randrange(50)}"] + [f"rare{rng.randrange(100000)}" for _ in range(3)])
            for i in range(20000)]
    df = spark.createDataFrame(rows, "id long, tokens array<string>").repartition(4)
    old = sketches.MIN_CAPACITY, sketches.ERROR_FACTOR
    sketches.MIN_CAPACITY, sketches.ERROR_FACTOR = 200, 50
    try:
        got = {r.term: r.est for r in sketches.frequent_terms(df, 20).collect()}
    finally:
        sketches.MIN_CAPACITY, sketches.ERROR_FACTOR = old
    from collections import Counter
    exact = Counter(t for _, toks in rows for t in set(toks))
    occurrences = sum(exact.values())
    capacity = 50 * (5 + 1)
    for term, est in got.items():
        assert exact[term] - occurrences / (capacity + 1) <= est <= exact[term]
    assert {f"hot{i}" for i in range(5)} <= set(got)


def test_posts_are_enriched_where_they_are_unless_the_model_is_large(spark, monkeypatch):
    model = M.TopicModel(spark.createDataFrame([(0, 9), (1, 5)], "topic_id int, topic_size long"),
                         spark.createDataFrame([(0, "tea", 2.0), (1, "tea", 1.0), (1, "milk", 1.0)], "topic_id int, term string, weight double"))
    posts = spark.createDataFrame([("s", "1", "Tea"), ("s", "2", "tea, milk"), ("s", "3", "rain"), ("s", "4", None)],
                                  "source string, id string, content string")
    tokens = TP.with_tokens(posts)
    plan = lambda: TP.score_topics(tokens, model)._jdf.queryExecution().optimizedPlan().toString()
    in_place = TP.score_topics(tokens, model)
    assert "Join" not in plan() and [(r.topic_id, r.status) for r in in_place.orderBy("id").collect()] == [
        (0, "ok"), (1, "ok"), (-1, "ok"), (None, "no_content")]
    monkeypatch.setattr(M, "MAX_MATRIX_VALUES", 3)
    assert "Join" in plan()
    assert sorted(map(tuple, TP.score_topics(tokens, model).collect()), key=str) == sorted(map(tuple, in_place.collect()), key=str)
