"""A text quality classifier: a linear support vector machine on Naive Bayes features.

Features say which byte n-grams a text has. Each is scaled by the log of how much more often
good texts have it than bad ones, which lets a linear model learn from few labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.llm.storage import written

GRAM_BYTES = 4
FEATURE_BITS = 18


def grams_of(text: str | None) -> np.ndarray:
    """The distinct byte 4-grams of a whole text, hashed to ``2**FEATURE_BITS`` features. A
    space is put before and after, so every text but an empty or null one has some."""
    if not text:
        return np.empty(0, dtype=np.int32)
    data = np.frombuffer(f" {text}  ".encode(), dtype=np.uint8).astype(np.uint32)
    n = len(data) - GRAM_BYTES + 1
    codes = data[:n] | data[1 : n + 1] << 8 | data[2 : n + 2] << 16 | data[3 : n + 3] << 24
    hashed = codes * np.uint32(2654435761) >> np.uint32(32 - FEATURE_BITS)
    return np.unique(hashed).astype(np.int32)


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def grams(texts: pa.Array) -> pa.Array:
    """Column function of ``grams_of``."""
    return pa.array([grams_of(t.as_py()) for t in texts], pa.list_(pa.int32()))


@dataclass(frozen=True)
class QualityModel:
    """``weights`` of the features, and the logistic curve that turns a margin into the chance
    of label 1."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, features: np.ndarray) -> float:
        margin = self.weights[features].sum() / max(len(features), 1) ** 0.5
        return float(1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -500, 500))))


def log_count_ratios(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """For each feature, the log of its smoothed share in texts of label 1 over that in others."""
    counts = [np.ones(1 << FEATURE_BITS), np.ones(1 << FEATURE_BITS)]
    for features, label in zip(texts, labels):
        counts[int(label)][features] += 1
    return np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())


def dual_coordinate_descent(
    texts: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 12
) -> np.ndarray:
    """Feature weights with the least hinge loss plus half their squared length.

    A text's row has the ratios of its features, over the square root of their number. One
    dual variable at a time is set to its best value between 0 and ``cost``. The weights come
    multiplied by the ratios: what a feature's presence adds to the margin.
    """
    signs = np.where(labels > 0, 1.0, -1.0)
    rows = [ratios[x] / max(len(x), 1) ** 0.5 for x in texts]
    squares = [float(r @ r) for r in rows]
    weights, duals, rng = np.zeros(len(ratios)), np.zeros(len(texts)), np.random.default_rng(0)
    for _ in range(rounds):
        for i in rng.permutation(len(texts)):
            if squares[i] > 0:
                slope = signs[i] * float(weights[texts[i]] @ rows[i]) - 1
                dual = min(max(duals[i] - slope / squares[i], 0.0), cost)
                if dual != duals[i]:
                    weights[texts[i]] += (dual - duals[i]) * signs[i] * rows[i]
                    duals[i] = dual
    return weights * ratios


def logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the chance of label 1 given the margin, by Newton's method, with
    targets a little inside 0 and 1 so that separable margins have a finite answer."""
    good = labels.sum()
    targets = np.where(labels > 0, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    curve = np.array([0.0, np.log((good + 1) / (len(labels) - good + 1))])
    loss = lambda c: float(np.sum(np.logaddexp(0, x @ c) - targets * (x @ c)))
    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(x @ curve, -500, 500)))
        hessian = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-9 * np.eye(2)
        step, size = np.linalg.solve(hessian, x.T @ (chance - targets)), 1.0
        while size > 1e-6 and loss(curve - size * step) > loss(curve):
            size /= 2
        curve = curve - size * step
        if np.abs(size * step).max() < 1e-8:
            break
    return float(curve[0]), float(curve[1])


def train(texts: list[np.ndarray], labels: np.ndarray, folds: int = 3) -> QualityModel:
    """Model from feature lists and their 0/1 labels.

    The logistic curve is fitted to margins of texts that the weights behind them have not
    seen. With labels of one kind only, or none, every text gets the share of label 1.
    """
    labels = np.asarray(labels, dtype=np.int64)
    if len(labels) < 2 * folds or labels.min() == labels.max():
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(1 << FEATURE_BITS), 0.0, float(np.log(share / (1 - share))))

    def weights_of(chosen: np.ndarray) -> np.ndarray:
        own = [texts[i] for i in chosen]
        return dual_coordinate_descent(own, labels[chosen], log_count_ratios(own, labels[chosen]))

    order = np.arange(len(labels))
    margins = np.zeros(len(labels))
    for fold in range(folds):
        weights = weights_of(order[order % folds != fold])
        for i in order[order % folds == fold]:
            margins[i] = weights[texts[i]].sum() / max(len(texts[i]), 1) ** 0.5
    return QualityModel(weights_of(order), *logistic_curve(margins, labels))


def fit(
    docs: DataFrame, labels: DataFrame, label_col: str, max_texts: int = 6000, max_features: int = 20_000_000,
    id_col: str = "doc_id", text_col: str = "text",
) -> QualityModel:
    """Model learned from ``docs`` with a 0/1 label in ``labels``, joined by ``id_col``.

    At most ``max_texts`` labelled texts are used, those with the smallest hashed ids, each
    whole. They are fewer where they would have more than ``max_features`` distinct features
    together, as book-length texts do: that is what comes to the driver.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64(id_col), id_col, "label").limit(max_texts))
    texts = docs.select(id_col, F.col(text_col).alias("text")).join(chosen, id_col)
    found = texts.select(F.xxhash64(id_col).alias("place"), grams("text").alias("grams"), "label")
    found = written(found.withColumn("size", F.size("grams")), "labelled-features")
    order = ["place", "label", "size"]
    first = found.select(order).orderBy(order).limit(max_texts).toArrow()
    fitting = int(np.searchsorted(np.cumsum(first["size"].to_numpy()), max_features, "right"))
    last = first["place"][fitting - 1].as_py() if fitting else None
    found = found.where(F.col("place") <= F.lit(last)).orderBy(order).limit(fitting).toArrow()
    features = [np.asarray(x.values, dtype=np.int64) for x in found["grams"]]
    return train(features, found["label"].to_numpy())


def scorer(docs: DataFrame, model: QualityModel, text_col: str = "text") -> Column:
    """The chance that a text has label 1, as a double column of ``docs``. Null texts count as
    empty; those score by the share of label 1 alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(grams_of(t.as_py())) for t in texts], pa.float64())

    return score(text_col)
