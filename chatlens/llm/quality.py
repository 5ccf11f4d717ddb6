"""Quality classifier: regularised quadratic discriminant analysis.

Each text is described by a few statistics, transformed so that they are
roughly normal within a class.  Training needs only their class sums and
cross products, which Spark aggregates over all labelled rows; the driver
shrinks the two covariances and factors them once.  A text's score is the
posterior of the good class, from the difference of the two log densities,
each a Mahalanobis distance computed with the stored Cholesky factor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from chatlens.llm import corpus

# Texts with at least this score are good.
THRESHOLD = 0.3
# Share of the pooled covariance, and of a multiple of the identity, that each
# class covariance is shrunk towards.
POOLED = 0.2
RIDGE = 0.05
# One row in this many is held out of training, by the checksum of its id.
FOLDS = 5

STATISTICS = ("symbols", "separators", "capitals", "repeats", "variety", "word length", "stops", "digits",
              "line length", "size")


def statistics(text: str | None) -> list[float]:
    """The transformed statistics of one text, in the order of ``STATISTICS``.

    Rates are smoothed, so that very short texts look typical instead of
    extreme.  Null counts as empty.
    """
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    bytes_of = np.bincount(np.frombuffer(raw, np.uint8), minlength=128)
    words = text.split()
    n = len(words) + 10.0
    letters = int(bytes_of[65:91].sum() + bytes_of[97:123].sum()) + 50.0
    marks = int(bytes_of[33:48].sum() + bytes_of[58:65].sum() + bytes_of[91:97].sum() + bytes_of[123:127].sum())
    plain = int(sum(bytes_of[ord(c)] for c in ".,;:'\"-()?"))
    again = sum(map(eq, words, words[1:]))
    return [
        ((marks - plain) / n) ** 0.5,
        (sum(len(w) == 1 and not w.isalnum() for w in words) / n) ** 0.5 if "|" in text or " - " in text else 0.0,
        (int(bytes_of[65:91].sum()) / letters) ** 0.5,
        (again / n) ** 0.5,
        np.log((len(set(words)) + 10.0) / n),
        np.log((len(raw) - bytes_of[32] + 60.0) / n),
        (int(bytes_of[46]) / n) ** 0.5,
        (int(bytes_of[48:58].sum()) / n) ** 0.5,
        np.log((len(words) + 50.0) / (text.count("\n") + 1.0)) / 4,
        np.log(n) / 4,
    ]


@dataclass
class Discriminant:
    """Class means, inverted Cholesky factors and log weights; 0 is bad, 1 good."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Posterior of the good class for each row of ``x``."""
        logs = [self.constants[k] - 0.5 * np.square((x - self.means[k]) @ self.factors[k].T).sum(axis=1) for k in (0, 1)]
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -500, 500)))


def fit(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, pooled: float = POOLED,
        ridge: float = RIDGE) -> Discriminant | float:
    """The discriminant from class counts, sums and cross products.

    With fewer than two rows in a class there is nothing to tell apart: the
    result is then one score for all texts, the share of good rows (or 0.5).
    """
    if counts.min() < 2:
        return float(counts[1] / counts.sum()) if counts.sum() else 0.5
    means = sums / counts[:, None]
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    shared = scatter.sum(axis=0) / counts.sum()
    scale = np.diag(np.diag(shared)) + 1e-6 * np.eye(len(shared))
    factors, constants = [], []
    for k in (0, 1):
        own = scatter[k] / counts[k]
        covariance = (1 - pooled - ridge) * own + pooled * shared + ridge * scale
        lower = np.linalg.cholesky(covariance)
        factors.append(np.linalg.inv(lower))
        constants.append(np.log(counts[k] / counts.sum()) - np.log(np.diag(lower)).sum())
    return Discriminant(means, np.array(factors), np.array(constants))


def train(docs: DataFrame, labels: DataFrame) -> Discriminant | float:
    """Fits the discriminant on every labelled document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad).  Null ids and
    labels do not count; an id labelled more than once takes the majority.
    """
    measure = F.pandas_udf(lambda texts: pd.Series([statistics(t) for t in texts]), ArrayType(DoubleType()))
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.round(F.avg("quality")).cast("int").alias("quality")))
    rows = docs.select("doc_id", measure("text").alias("x")).join(known, "doc_id")
    size = len(STATISTICS)
    x = [F.col("x")[i] for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = rows.groupBy("quality").agg(
        F.count("*").alias("n"), F.array(*(F.sum(v) for v in x)).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i, j in pairs)).alias("products")).collect()
    counts, sums, products = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for row in found:
        counts[row.quality], sums[row.quality] = row.n, row.sums
        for (i, j), value in zip(pairs, row.products, strict=True):
            products[row.quality, i, j] = products[row.quality, j, i] = value
    return fit(counts, sums, products)


def scorer(model: Discriminant | float) -> Callable[[Column], Column]:
    """A column function that scores texts with ``model``."""
    if isinstance(model, float):
        return lambda text: F.lit(model)

    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.array([statistics(t) for t in texts])))
    return F.pandas_udf(score, DoubleType())


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training; a null id is."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, unchanged."""
    score = scorer(train(docs, labels))
    return docs.where(score(F.col("text")) >= threshold)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and predicted quality of every document.

    Learns from the labelled documents that are not held out.
    """
    docs = corpus.read(spark, folder, "documents").select("doc_id", "text")
    score = scorer(train(docs.where(~held_out(F.col("doc_id"))), corpus.read(spark, folder, "labels")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
