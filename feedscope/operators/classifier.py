"""A supervised text classifier for post polarity: hashed word features and logistic regression."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedscope.functions.text import tokenize

HOLDOUT_BUCKETS = 5


def training_rows(labelled: DataFrame, label: str = "positive") -> DataFrame:
    """Rows with content and a label; exact repeats count once."""
    return (labelled.filter(F.col("content").isNotNull() & F.col(label).isNotNull())
            .dropDuplicates()
            .select("id", "content", F.col(label).cast("double").alias("label")))


def is_held_out(id_col) -> bool:
    """A fifth of the ids, chosen by a stable hash, is kept out of training."""
    return F.pmod(F.xxhash64(id_col), F.lit(HOLDOUT_BUCKETS)) == 0


def features(df: DataFrame) -> DataFrame:
    return df.withColumn("tokens", F.coalesce(tokenize(F.col("content")), F.array().cast("array<string>")))


def fit_classifier(train: DataFrame, num_features: int = 1 << 18, reg: float = 0.005,
                   max_iter: int = 50) -> PipelineModel:
    """Hashed word presence into an L1-regularised logistic regression.

    Polarity rests on a few words among many unrelated ones; the L1 penalty
    keeps those few and zeroes the rest, which is what generalises to unseen
    posts.
    """
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features, binary=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=1.0,
                           maxIter=max_iter),
    ])
    return pipeline.fit(features(train))


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``probability`` (of class 1) and ``predicted`` (1 when probability >= 0.5)."""
    scored = model.transform(features(df))
    prob = vector_to_array("probability").getItem(1)
    return (scored.withColumn("probability", prob)
            .withColumn("predicted", (F.col("probability") >= 0.5).cast("int"))
            .drop("tokens", "features", "rawPrediction", "prediction"))


def agreeing_labels(labelled: DataFrame, label: str = "positive") -> DataFrame:
    """``(id, label)`` for ids whose non-null labels all agree."""
    return (labelled.filter(F.col(label).isNotNull()).groupBy("id")
            .agg(F.min(label).alias("lo"), F.max(label).alias("hi"))
            .filter(F.col("lo") == F.col("hi")).select("id", F.col("lo").alias("label")))


def accuracy(scored: DataFrame, truth: DataFrame) -> float | None:
    joined = scored.join(truth, "id")
    row = joined.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()
    return row[0]
