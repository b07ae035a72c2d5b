"""Serving the topic model on stored posts, and the tables behind the model's charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions import text as T
from feedscope.operators import analytics as A
from feedscope.operators import model as M
from feedscope.operators import topics as TP
from feedscope.operators.records import latest_posts_with_replies
from feedscope.operators.threads import conversations
from feedscope.plans.posts import feed_records, latest_post_versions
from feedscope.session import scratch_dir


def served_model(spark: SparkSession, tables_dir: str) -> M.TopicModel:
    """The served topic model read from ``model_topics`` and ``model_terms``."""
    return M.model_from_tables(spark, tables_dir)


def enriched_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest post versions, cleaned, tokenized, labelled with a topic and its keywords."""
    return TP.enrich_posts(latest_post_versions(spark, tables_dir), served_model(spark, tables_dir))


def assign_post_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored post's topic and cosine similarity, with its status."""
    return enriched_posts(spark, tables_dir).select("source", "id", "topic_id", "similarity", "status")


def predict_post_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored post's topic keywords, keyword label and first keyword."""
    return enriched_posts(spark, tables_dir).select(
        "source", "id", "topic_id", "keywords", "topic_label", "top_keyword")


def topic_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The served model's ten heaviest terms per topic."""
    return served_model(spark, tables_dir).keywords()


def topic_term_scores(spark: SparkSession, tables_dir: str, topics: int = 8, words: int = 5) -> DataFrame:
    """Top words and weights of the largest topics, outliers (-1) left out."""
    model = served_model(spark, tables_dir)
    largest = (model.topics.filter(F.col("topic_id") != -1)
               .orderBy(F.col("topic_size").desc(), F.col("topic_id").asc()).limit(topics)
               .select("topic_id"))
    return (model.keywords().filter(F.col("rank") <= words)
            .join(F.broadcast(largest), "topic_id", "left_semi"))


def topic_term_counts_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term occurrences per assigned topic over the stored posts."""
    docs = enriched_posts(spark, tables_dir).filter(F.col("topic_id").isNotNull())
    return TP.topic_term_counts(docs)


def class_tfidf_live(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-based TF-IDF weights of each topic's terms over the stored posts."""
    return TP.class_tfidf(topic_term_counts_live(spark, tables_dir))


def refresh_topic_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten heaviest live-weighted terms per topic."""
    return TP.top_weighted_terms(class_tfidf_live(spark, tables_dir), 10)


def topic_info(spark: SparkSession, tables_dir: str, n_docs: int = 3) -> DataFrame:
    """One row per topic: size, name, keywords, served posts and the most typical posts."""
    model = served_model(spark, tables_dir)
    posts = enriched_posts(spark, tables_dir)
    counts = posts.filter(F.col("topic_id").isNotNull()).groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("n_posts"))
    w = Window.partitionBy("topic_id").orderBy(F.col("similarity").desc(), F.col("source"), F.col("id"))
    reps = (posts.filter(F.col("similarity").isNotNull())
            .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n_docs)
            .groupBy("topic_id")
            .agg(F.sort_array(F.collect_list(F.struct("_r", "content"))).alias("_docs"))
            .select("topic_id", F.col("_docs.content").alias("representative_docs")))
    kw = model.keyword_lists().select("topic_id", "keywords")
    name = F.concat_ws("_", F.col("topic_id").cast("string"), F.slice(F.coalesce("keywords", F.array().cast("array<string>")), 1, 4))
    return (model.topics.join(kw, "topic_id", "left").join(counts, "topic_id", "left")
            .join(reps, "topic_id", "left")
            .select("topic_id", F.col("topic_size").cast("long"), name.alias("name"), "keywords",
                    F.coalesce("n_posts", F.lit(0)).cast("long").alias("n_posts"),
                    F.coalesce("representative_docs", F.array().cast("array<string>")).alias("representative_docs")))


def keyword_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per predicted keyword, relative to the most frequent keyword."""
    return A.keyword_frequencies(predict_post_keywords(spark, tables_dir))


def model_round_trip(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Save the served model, load it back and return the loaded model's keyword table."""
    target = path or scratch_dir(spark, "model")
    M.save_model(served_model(spark, tables_dir), target)
    # A new session (own SQL settings and views) stands for the serving job.
    return M.load_model(spark.newSession(), target).keywords()


def topic_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts of the ten alphabetically first topic labels, plus Other."""
    return A.topic_buckets(predict_post_keywords(spark, tables_dir), 10)


def unique_terms_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and distinct tokens per topic label."""
    return A.unique_terms_by_topic(enriched_posts(spark, tables_dir))


def approx_unique_terms_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts and a HyperLogLog estimate of distinct tokens per topic label."""
    return (A.unique_terms_by_topic(enriched_posts(spark, tables_dir), approx=True, rsd=0.01)
            .withColumnRenamed("unique_terms", "unique_terms_est"))


def topic_term_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-level topic/term breakdown, sized by distinct tokens as shares."""
    return A.topic_term_breakdown(enriched_posts(spark, tables_dir), 10, 6)


def most_common_topic_tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten topic labels with the most posts, each with its six most common words, plus Other."""
    return A.common_topic_tuples(enriched_posts(spark, tables_dir), 10, 6)


def rare_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic labels seen in at most one post, with distinct tokens and share."""
    return A.rare_topics(unique_terms_by_topic(spark, tables_dir), 1)


def latest_keyword_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two newest stored posts with their top keyword."""
    newest = (latest_post_versions(spark, tables_dir)
              .orderBy(F.col("ingested_at").desc(), F.col("source").asc(), F.col("id").asc()).limit(2))
    return A.latest_sample(TP.enrich_posts(newest, served_model(spark, tables_dir)), 2)


def topic_share_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each topic's share of a feed's labelled posts."""
    return A.topic_share_by_source(assign_post_topics(spark, tables_dir))


def topic_trend_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily posts per topic and each topic's share of its day."""
    return A.topic_trend_by_day(enriched_posts(spark, tables_dir))


def topic_drift_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and week, how far each topic's words have moved from the served model."""
    posts = enriched_posts(spark, tables_dir).filter(F.col("topic_id").isNotNull()) \
        .withColumn("week_start", F.date_trunc("week", "ingested_at").cast("date"))
    return TP.topic_drift(posts, served_model(spark, tables_dir), ("source", "week_start")) \
        .select("source", "week_start", "topic_id", "n_posts", "drift", "new_keywords")


def relabel_with_refreshed_model(spark: SparkSession, tables_dir: str, models: str | None = None) -> DataFrame:
    """Weigh the topics' words anew on the stored posts, save them as a new model version and label all posts with it."""
    folder = models or scratch_dir(spark, "models")
    served, posts = served_model(spark, tables_dir), enriched_posts(spark, tables_dir)
    M.save_version(served, folder)
    weights = TP.class_tfidf(TP.topic_term_counts(posts.filter(F.col("topic_id").isNotNull())))
    sizes = posts.filter(F.col("topic_id").isNotNull()).groupBy("topic_id").agg(F.count(F.lit(1)).alias("topic_size"))
    version = M.save_version(M.TopicModel(sizes, weights.select("topic_id", "term", "weight"), served.params), folder)

    model = M.load_version(spark, folder, version)
    again = posts.select("source", "id", F.col("topic_id").alias("old_topic_id"), T.word_terms(F.col("content")).alias("tokens"))
    words = M.keyword_lists(TP.top_weighted_terms(model.terms, model.top_n)).select("topic_id", "topic_label")
    return (TP.score_topics(again, model).join(F.broadcast(words), "topic_id", "left")
            .select("source", "id", "old_topic_id", F.col("topic_id").alias("new_topic_id"), "similarity",
                    F.when(F.col("topic_id").isNotNull(), F.coalesce("topic_label", F.lit("[]"))).alias("new_label"),
                    (F.col("topic_id") != F.col("old_topic_id")).alias("moved")))


def conversation_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations of stored posts: their root, length, depth, time span and the topics they pass through."""
    posts = TP.enrich_posts(latest_posts_with_replies(feed_records(spark, tables_dir)), served_model(spark, tables_dir))
    return conversations(posts)
