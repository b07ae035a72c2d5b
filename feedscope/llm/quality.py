"""Document quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics (length, letter case,
symbols, repetition). Each class is a Gaussian whose covariance is shrunk towards
the pooled one and towards a sphere. The score is the logistic value of the
difference of the two log densities; each density needs the squared Mahalanobis
distance, computed with the inverse Cholesky factor kept in the model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a model is fitted on at most: those with the smallest id hashes.
MAX_LABELLED = 20_000
FEATURES = ("log words", "log word length", "upper case", "symbols", "sentence marks", "digits", "distinct words",
            "repeated neighbours", "repeated lines", "symbol words")

_CODES = np.arange(256)
_CHARS = [chr(c) for c in range(128)]
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_LOWER = (_CODES >= 97) & (_CODES <= 122)
_DIGIT = (_CODES >= 48) & (_CODES <= 57)
_MARK = np.isin(_CODES, [ord(c) for c in ".,"])
_SYMBOL = (_CODES > 32) & (_CODES < 127) & ~(_UPPER | _LOWER | _DIGIT | _MARK)


def text_statistics(text: str | None) -> list[float]:
    """The values named in ``FEATURES`` for a whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words, lines = data.split(), [x for x in data.split(b"\n") if x]
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, letters = max(len(words), 1), max(int(counts[_UPPER].sum() + counts[_LOWER].sum()), 1)
    visible = max(len(data) - int(counts[:33].sum()), 1)
    share = np.sqrt([
        counts[_UPPER].sum() / letters, counts[_SYMBOL].sum() / visible, counts[_MARK].sum() / n,
        counts[_DIGIT].sum() / visible, 1 - len(set(words)) / n if words else 0,
        sum(map(bytes.__eq__, words, words[1:])) / n, 1 - len(set(lines)) / len(lines) if lines else 0,
        min(1, counts[_SYMBOL].sum() / n)])
    return [np.log1p(len(words)), np.log(visible / n), *share]


@dataclass(frozen=True)
class Discriminant:
    """Two Gaussians over the statistics; per class the mean, inverse Cholesky factor and log normaliser."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        z = (x - self.centre) / self.scale
        density = [o - 0.5 * (((z - m) @ f.T) ** 2).sum(1) for m, f, o in zip(self.means, self.factors, self.offsets)]
        return density[1] - density[0]

    def scores(self, texts: pd.Series) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        return 1 / (1 + np.exp(-np.clip(self.log_odds(np.array([text_statistics(t) for t in texts])), -30, 30)))


def fit_discriminant(x: np.ndarray, y: np.ndarray, pool: float = 0.1, sphere: float = 0.02) -> Discriminant:
    """Fit on rows ``x`` with classes ``y`` (0 or 1).

    ``pool`` is the weight of the pooled covariance and ``sphere`` that of the
    unit matrix (statistics are scaled to unit variance first). A class without
    rows takes the overall mean and covariance, so that a table without labels
    scores 0.5 everywhere.
    """
    d = len(FEATURES)
    x, y = np.asarray(x, float).reshape(-1, d), np.asarray(y)
    centre = x.mean(0) if len(x) else np.zeros(d)
    scale = np.maximum(x.std(0), 1e-3) if len(x) else np.ones(d)
    z = (x - centre) / scale
    groups = [z[y == k] if (y == k).any() else z for k in (0, 1)]
    means = [g.mean(0) if len(g) else np.zeros(d) for g in groups]
    scatter = [(g - m).T @ (g - m) for g, m in zip(groups, means)]
    pooled = sum(scatter) / max(sum(map(len, groups)), 1)
    factors, offsets = [], []
    for g, s in zip(groups, scatter):
        cov = (1 - pool - sphere) * s / max(len(g), 1) + pool * pooled + sphere * np.eye(d)
        lower = np.linalg.cholesky(cov)
        factors.append(np.linalg.inv(lower))
        offsets.append(np.log((len(g) + 1) / (len(z) + 2)) - np.log(np.diag(lower)).sum())
    if not ((y == 0).any() and (y == 1).any()):
        offsets = [0.0, 0.0]
    return Discriminant(centre, scale, np.array(means), np.array(factors), np.array(offsets))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_labelled: int = MAX_LABELLED) -> Discriminant:
    """Fit the discriminant on at most ``max_labelled`` labelled documents.

    Rows of ``labels`` with a null id or a label other than 0 and 1 are ignored;
    repeated ids count once for each label.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")) \
        .where("id is not null and label in (0, 1)").distinct().orderBy(F.xxhash64("id"), "id", "label").limit(max_labelled)
    statistics = F.pandas_udf(lambda texts: pd.Series([text_statistics(t) for t in texts]), "array<double>")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id") \
        .select("label", statistics("text").alias("x")).toPandas()  # bounded by max_labelled
    return fit_discriminant(np.array(rows["x"].tolist()), rows["label"].to_numpy())


def quality_score(model: Discriminant, text_col: str = "text") -> Column:
    """Probability that a text is of good quality, from its statistics alone; null counts as empty."""
    return F.pandas_udf(lambda texts: pd.Series(model.scores(texts)), "double")(F.col(text_col))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Drop the documents that score below ``threshold``; all columns stay."""
    return docs.where(quality_score(train_quality(docs, labels)) >= threshold)
