"""The served topic model: topic sizes, term weights and serving parameters.

A model is three small tables: ``topics (topic_id, topic_size)``,
``terms (topic_id, term, weight)`` and parameters. Its size is bounded by the
number of topics times the words kept per topic, so it is safe to broadcast;
``TopicModel.broadcastable`` checks that bound before any broadcast hint.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedscope.functions.text import format_keywords
from feedscope.sources import fs

DEFAULT_PARAMS = {"top_n_words": 10, "min_topic_size": 10, "n_gram_range": [1, 1],
                  "nr_topics": None, "calculate_probabilities": False}

# Largest term table still broadcast to every task.
MAX_BROADCAST_TERMS = 2_000_000
# Largest matrix of topics and terms that every task holds to score texts in place.
MAX_MATRIX_VALUES = 5_000_000


def topic_keywords(terms: DataFrame, n: int = 10) -> DataFrame:
    """Each topic's ``n`` heaviest terms: weight descending, ties by term; repeats keep the greatest weight."""
    dedup = terms.groupBy("topic_id", "term").agg(F.max("weight").alias("weight"))
    w = Window.partitionBy("topic_id").orderBy(F.col("weight").desc(), F.col("term").asc())
    return (dedup.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select("topic_id", F.col("rank").cast("int").alias("rank"), "term", "weight"))


def keyword_lists(keywords: DataFrame) -> DataFrame:
    """``(topic_id, keywords, topic_label, top_keyword)`` from a ranked keyword table."""
    lists = (keywords.groupBy("topic_id")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "term"))).alias("_ranked"))
             .select("topic_id", F.col("_ranked.term").alias("keywords")))
    return (lists.withColumn("topic_label", format_keywords(F.col("keywords")))
            .withColumn("top_keyword", F.try_element_at("keywords", F.lit(1))))


@dataclass
class TopicModel:
    topics: DataFrame
    terms: DataFrame
    params: dict = field(default_factory=lambda: dict(DEFAULT_PARAMS))
    n_terms: int | None = None
    min_topic: int | None = None
    matrix_values: int | None = None

    def _stats(self) -> None:
        """Term count and lowest topic id, computed together once (model-sized tables)."""
        if self.n_terms is None or self.min_topic is None:
            self.n_terms = self.terms.count()
            self.min_topic = self.topics.agg(F.min("topic_id")).first()[0]

    @property
    def top_n(self) -> int:
        return int(self.params.get("top_n_words", 10))

    @property
    def broadcastable(self) -> bool:
        self._stats()
        return self.n_terms <= MAX_BROADCAST_TERMS

    def small(self, df: DataFrame) -> DataFrame:
        """Broadcast hint for model-derived tables, only when the model is within bounds."""
        return F.broadcast(df) if self.broadcastable else df

    @property
    def fits_tasks(self) -> bool:
        """Whether a matrix of all topics and terms is small enough for every task."""
        if self.matrix_values is None:
            self.matrix_values = self.topics.count() * self.terms.select("term").distinct().count()
        return self.matrix_values <= MAX_MATRIX_VALUES

    def lowest_topic(self) -> int:
        """The smallest topic id (one value of a model-sized table)."""
        self._stats()
        return self.min_topic

    def term_weights(self) -> DataFrame:
        """One weight per ``(topic_id, term)``, the greatest when repeated."""
        return self.terms.groupBy("topic_id", "term").agg(F.max("weight").alias("weight"))

    def keywords(self) -> DataFrame:
        return topic_keywords(self.terms, self.top_n)

    def keyword_lists(self) -> DataFrame:
        return keyword_lists(self.keywords())


def model_from_tables(spark: SparkSession, tables_dir: str, params: dict | None = None) -> TopicModel:
    from feedscope.sources.tables import read_table
    topics = read_table(spark, tables_dir, "model_topics").select(
        F.col("topic_id").cast("int"), F.col("topic_size").cast("long"))
    terms = read_table(spark, tables_dir, "model_terms").select(
        F.col("topic_id").cast("int"), "term", F.col("weight").cast("double"))
    return TopicModel(topics, terms, dict(params or DEFAULT_PARAMS))


def save_model(model: TopicModel, path: str, encoder: str | None = None) -> None:
    """Persist topics, term weights and parameters (tables as Parquet, parameters as JSON)."""
    model.topics.write.mode("overwrite").parquet(os.path.join(path, "topics"))
    model.terms.write.mode("overwrite").parquet(os.path.join(path, "terms"))
    spark = model.topics.sparkSession
    params = dict(model.params)
    params["encoder"] = encoder
    (spark.createDataFrame([(json.dumps(params, sort_keys=True),)], "params string")
     .coalesce(1).write.mode("overwrite").text(os.path.join(path, "params")))


def load_model(spark: SparkSession, path: str) -> TopicModel:
    """Restore a saved model for serving."""
    topics = spark.read.parquet(os.path.join(path, "topics"))
    terms = spark.read.parquet(os.path.join(path, "terms"))
    params = json.loads(spark.read.text(os.path.join(path, "params")).first()[0])
    params.pop("encoder", None)
    return TopicModel(topics, terms, params)


def save_version(model: TopicModel, folder: str, encoder: str | None = None) -> int:
    """Save a model as the next version in ``folder``; returns its number.

    Older versions stay as they are. The new one is served once it is written whole.
    """
    spark = model.topics.sparkSession
    version = 1 + max(map(int, fs.list_names(spark, os.path.join(folder, "versions"))), default=0)
    save_model(model, os.path.join(folder, "versions", str(version)), encoder)
    fs.touch(spark, os.path.join(folder, "served", str(version)))
    return version


def load_version(spark: SparkSession, folder: str, version: int | None = None) -> TopicModel:
    """The given version of a model, or the newest one that is served."""
    if version is None:
        version = max(map(int, fs.list_names(spark, os.path.join(folder, "served"))))
    return load_model(spark, os.path.join(folder, "versions", str(version)))
