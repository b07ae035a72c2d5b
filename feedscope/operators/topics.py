"""Serving the topic model on posts and refreshing topic terms from live data.

Posts are scored against every topic by cosine similarity of term-count
vectors over the model vocabulary. The work is a chain of narrow operations
and aggregations keyed by ``(source, id)``: tokens are exploded, filtered to the
broadcast vocabulary, counted, joined to the broadcast term weights and summed
per topic. When the input is already hash-partitioned by ``(source, id)`` (as
the latest-version view is), none of these steps shuffles again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from feedscope.functions import text as T
from feedscope.operators import text as X
from feedscope.operators.model import TopicModel
from feedscope.session import checkpoint_root

OK = "ok"
NO_CONTENT = "no_content"


POST_KEY = ("source", "id")


def _similarities(tokens: DataFrame, model: TopicModel, key=POST_KEY) -> DataFrame:
    """Rounded cosine similarity per ``(*key, topic_id)`` for topics sharing a term with the row."""
    key = list(key)
    weights = model.term_weights()
    vocab = weights.select("term").distinct()
    topic_norms = weights.groupBy("topic_id").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("topic_norm"))
    counts = (tokens.select(*key, F.explode("tokens").alias("term"))
              .join(model.small(vocab), "term", "left_semi")
              .groupBy(*key, "term").agg(F.count(F.lit(1)).alias("n")))
    post_norm = F.sqrt(F.sum(F.col("n") * F.col("n")).over(Window.partitionBy(*key)))
    return (counts.withColumn("post_norm", post_norm)
            .join(model.small(weights), "term")
            .groupBy(*key, "topic_id")
            .agg(F.sum(F.col("n") * F.col("weight")).alias("dot"), F.first("post_norm").alias("post_norm"))
            .join(model.small(topic_norms), "topic_id")
            .select(*key, "topic_id",
                    F.round(F.col("dot") / (F.col("post_norm") * F.col("topic_norm")), 6).alias("similarity")))


def assign_topics(df: DataFrame, model: TopicModel, key=POST_KEY) -> DataFrame:
    """Add ``topic_id, similarity, status``: highest cosine similarity, ties to the lowest topic id.

    ``df`` holds one row per ``(source, id)`` with a ``tokens`` column; null
    tokens mean null content (status ``no_content``). A post without any
    vocabulary term gets topic -1 with null similarity. Topics sharing no term
    with a post score 0, so when every score rounds to 0 the lowest topic id
    of the model wins. Other columns of ``df`` are kept.
    """
    key = list(key)
    lowest_topic = model.lowest_topic()
    # One shuffle by the row key: every grouping below (by key and term, key
    # and topic, key) and the per-key window reuse this partitioning.
    by_key = df.select(*key, "tokens").repartition(*key)
    best = (_similarities(by_key, model, key)
            .groupBy(*key)
            .agg(F.max(F.struct(F.col("similarity"), (-F.col("topic_id")).alias("neg_topic"))).alias("_best"))
            .select(*key,
                    F.when(F.col("_best.similarity") > 0, -F.col("_best.neg_topic"))
                    .otherwise(F.lit(lowest_topic)).cast("int").alias("_topic"),
                    F.col("_best.similarity").alias("_sim")))
    no_content = F.col("tokens").isNull()
    return (df.join(best, key, "left")
            .withColumn("topic_id", F.when(no_content, F.lit(None))
                        .when(F.col("_topic").isNull(), F.lit(-1)).otherwise(F.col("_topic")).cast("int"))
            .withColumn("similarity", F.when(no_content, F.lit(None)).otherwise(F.col("_sim")).cast("double"))
            .withColumn("status", F.when(no_content, F.lit(NO_CONTENT)).otherwise(F.lit(OK)))
            .drop("_topic", "_sim"))


def attach_keywords(assigned: DataFrame, model: TopicModel) -> DataFrame:
    """Look up each row's topic keywords (broadcast lookup); null topic gives null keywords."""
    return assigned.join(model.small(model.keyword_lists()), "topic_id", "left")


def with_tokens(posts: DataFrame) -> DataFrame:
    """Clean ``content`` in place and add its ``tokens``."""
    cleaned = X.clean_content(posts)
    return cleaned.withColumn("tokens", T.tokenize(F.col("content")))


def enrich_posts(posts: DataFrame, model: TopicModel, key=POST_KEY, materialize: str | None = "checkpoint") -> DataFrame:
    """Clean content, assign a topic and attach keywords: one inference per row.

    ``posts`` must hold one row per ``key`` (a post by default). The result keeps the
    post columns and adds ``tokens, topic_id, similarity, status, keywords,
    topic_label, top_keyword``.

    With ``"checkpoint"`` the result is written to the shared checkpoint folder, so
    cleaning and scoring run once and every later reader (reports often read the
    result several times) reads reliable storage that survives lost executors.
    With ``None`` the result stays lazy, for callers that persist it themselves.
    """
    tokens = with_tokens(posts)
    if materialize != "checkpoint":
        return attach_keywords(score_topics(tokens, model, key), model)
    checkpoint_root(posts.sparkSession)
    if model.fits_tasks:
        return attach_keywords(score_topics(tokens, model, key), model).checkpoint()
    tokens = tokens.persist()  # read twice: to score, and to join the scores back
    enriched = attach_keywords(score_topics(tokens, model, key), model).checkpoint()
    tokens.unpersist()
    return enriched


def topic_term_counts(docs: DataFrame, text_col: str = "content") -> DataFrame:
    """Occurrences of each term per topic; ``docs`` has ``topic_id`` and cleaned text."""
    return (docs.select("topic_id", F.explode(T.word_terms(F.col(text_col))).alias("term"))
            .groupBy("topic_id", "term").agg(F.count(F.lit(1)).alias("n")))


def class_tfidf(counts: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Class-based TF-IDF: ``n(t,c) / n(c) * ln(1 + A / n(t))``, A the mean size of non-empty topics.

    With ``within`` every group of rows with equal values there is weighted by itself.
    """
    # Without groups there is one row per topic: small enough for a window over the whole table.
    per_topic = (counts.groupBy(*within, "topic_id").agg(F.sum("n").alias("n_c"))
                 .withColumn("a", F.avg(F.when(F.col("n_c") > 0, F.col("n_c"))).over(Window.partitionBy(*within))))
    per_term = counts.groupBy(*within, "term").agg(F.sum("n").alias("n_t"))
    return (counts.join(per_topic if within else F.broadcast(per_topic), [*within, "topic_id"]).join(per_term, [*within, "term"])
            .select(*within, "topic_id", "term", "n",
                    (F.col("n") / F.col("n_c") * F.log(1 + F.col("a") / F.col("n_t"))).alias("weight")))


def top_weighted_terms(weights: DataFrame, n: int = 10, within: tuple[str, ...] = ()) -> DataFrame:
    """Per topic, terms by weight (rounded to 6 places) descending, ties by term; rank <= n."""
    w = Window.partitionBy(*within, "topic_id").orderBy(F.round("weight", 6).desc(), F.col("term").asc())
    return (weights.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select(*within, "topic_id", F.col("rank").cast("int"), "term", "weight"))


def topic_drift(posts: DataFrame, model: TopicModel, within: tuple[str, ...]) -> DataFrame:
    """How far the live term weights of each topic have moved from the model's, for each group of posts.

    ``posts`` has ``topic_id``, cleaned ``content`` and the columns ``within``. ``drift`` is one less
    the cosine between the two sets of weights, over all terms of either side; null if one side has none.
    ``new_keywords`` are those of the ten heaviest live terms that the model does not serve.
    """
    groups = [*within, "topic_id"]
    terms = posts.select(*groups, F.explode(T.word_terms(F.col("content"))).alias("term"))
    live = class_tfidf(terms.groupBy(*groups, "term").agg(F.count(F.lit(1)).alias("n")), within)
    served = model.term_weights().groupBy("topic_id", F.lower("term").alias("term")).agg(F.max("weight").alias("served"))
    served_norms = served.groupBy("topic_id").agg(F.sqrt(F.sum(F.col("served") * F.col("served"))).alias("served_norm"))
    cosines = (live.join(model.small(served), ["topic_id", "term"], "left").groupBy(*groups)
               .agg(F.sum(F.col("weight") * F.coalesce("served", F.lit(0.0))).alias("dot"),
                    F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
               .join(model.small(served_norms), "topic_id", "left"))
    drift = F.round(1 - F.col("dot") / F.nullif(F.col("norm") * F.col("served_norm"), F.lit(0.0)), 6)
    known = model.keywords().select("topic_id", F.lower("term").alias("term"))
    fresh = (top_weighted_terms(live, 10, within).join(model.small(known), ["topic_id", "term"], "left_anti").groupBy(*groups)
             .agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("ranked")))
    return (posts.groupBy(*groups).agg(F.count(F.lit(1)).alias("n_posts"))
            .join(cosines.select(*groups, drift.alias("drift")), groups, "left").join(fresh, groups, "left")
            .select(*groups, "n_posts", "drift", F.coalesce("ranked.term", F.array().cast("array<string>")).alias("new_keywords")))


def cluster_agreement(labelled: DataFrame) -> DataFrame:
    """Documents for each pair of ``cluster`` and ``served_topic``, with the share of outliers and the clusters' purity.

    Purity is the share of clustered documents that have their cluster's most common served topic.
    """
    pairs = labelled.groupBy("cluster", "served_topic").agg(F.count(F.lit(1)).alias("n_docs"))
    sizes = pairs.groupBy("cluster").agg(F.sum("n_docs").alias("n"), F.max("n_docs").alias("most"))
    clustered = F.col("cluster") >= 0
    figures = sizes.agg((F.coalesce(F.sum(F.when(~clustered, F.col("n"))), F.lit(0)) / F.sum("n")).alias("outlier_share"),
                        (F.sum(F.when(clustered, F.col("most"))) / F.sum(F.when(clustered, F.col("n")))).alias("purity"))
    return pairs.join(F.broadcast(figures))


def topic_scorer(model: TopicModel):
    """A stateless per-row scorer for streaming plans: tokens -> ``struct(topic_id, similarity)``.

    Same rule as ``assign_topics``, evaluated on Arrow batches against the
    model's term weights shipped once per executor as a broadcast variable.
    Use it where a plan cannot aggregate (before a stateful streaming
    operator); batch jobs use ``assign_topics``.
    """
    if not model.broadcastable:
        raise ValueError("model too large to ship to every task")
    rows = model.term_weights().filter(F.col("term").isNotNull() & F.col("weight").isNotNull()).collect()
    topic_ids = sorted(r[0] for r in model.topics.select("topic_id").distinct().collect())
    vocab = sorted({r.term for r in rows})
    col_of = {t: i for i, t in enumerate(vocab)}
    row_of = {t: i for i, t in enumerate(topic_ids)}
    matrix = np.zeros((len(topic_ids), len(vocab)))
    for r in rows:
        if r.topic_id in row_of:
            matrix[row_of[r.topic_id], col_of[r.term]] = r.weight
    spark = model.topics.sparkSession
    shipped = spark.sparkContext.broadcast((topic_ids, col_of, matrix))
    out_type = StructType([StructField("topic_id", IntegerType()), StructField("similarity", DoubleType())])

    @F.pandas_udf(out_type)
    def score(tokens: pd.Series) -> pd.DataFrame:
        ids, cols, weights = shipped.value
        norms = np.linalg.norm(weights, axis=1)
        topic_out, sim_out = [], []
        for toks in tokens:
            if toks is None:
                topic_out.append(None)
                sim_out.append(None)
                continue
            counts = {}
            for t in toks:
                j = cols.get(t)
                if j is not None:
                    counts[j] = counts.get(j, 0) + 1
            if not counts:
                topic_out.append(-1)
                sim_out.append(None)
                continue
            idx = np.fromiter(counts.keys(), dtype=np.int64)
            val = np.fromiter(counts.values(), dtype=np.float64)
            dots = weights[:, idx] @ val
            with np.errstate(divide="ignore", invalid="ignore"):
                sims = np.where(norms > 0, dots / (norms * np.linalg.norm(val)), -np.inf)
            sims = np.round(sims, 6)
            best = int(np.argmax(sims))
            if sims[best] <= 0:
                topic_out.append(ids[0])
                sim_out.append(0.0)
            else:
                topic_out.append(ids[best])
                sim_out.append(float(sims[best]))
        return pd.DataFrame({"topic_id": pd.array(topic_out, dtype="Int32"), "similarity": sim_out})

    return score


def assign_topics_in_place(df: DataFrame, scorer) -> DataFrame:
    """``assign_topics`` with a ``topic_scorer``: no shuffles, for inputs so small that joins would take most of the time."""
    return (df.withColumn("_scored", scorer(F.col("tokens")))
            .select(*df.columns, F.col("_scored.topic_id").alias("topic_id"), F.col("_scored.similarity").alias("similarity"),
                    F.when(F.col("tokens").isNull(), F.lit(NO_CONTENT)).otherwise(F.lit(OK)).alias("status")))


def score_topics(df: DataFrame, model: TopicModel, key=POST_KEY) -> DataFrame:
    """``assign_topics``, without moving or sorting any row if the model's weights fit every task."""
    if not model.fits_tasks:
        return assign_topics(df, model, key)
    return assign_topics_in_place(df.select(*key, *[c for c in df.columns if c not in key]), topic_scorer(model))
