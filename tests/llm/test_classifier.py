import random

import numpy as np
import pytest

from reviewlens.llm import classifier as C


def made_up_texts(n, seed):
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    rows = []
    for i in range(n):
        good = i % 4 != 0
        rows.append((i, " ".join(word() + ("" if good else rng.choice(["%%", "$$"])) for _ in range(rng.choice([5, 50]))), int(good)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = made_up_texts(300, 1)
    docs = spark.createDataFrame(rows + [(None, None, None), (1000, "", None)], "doc_id int, text string, label int")
    labels = docs.select("doc_id", docs["label"].alias("quality"))
    model = C.fit(docs.where("doc_id < 200"), labels, "quality")
    got = docs.select("text", "label", C.scorer(docs, model).alias("score")).collect()
    right = [(r["score"] >= 0.5) == (r["label"] == 1) for r in got[200:300]]
    assert np.mean(right) > 0.97
    assert all(0 <= r["score"] <= 1 for r in got)
    assert got[300]["score"] == got[301]["score"]


def test_same_model_however_the_table_is_divided(spark):
    docs = spark.createDataFrame(made_up_texts(60, 2), "doc_id int, text string, label int")
    a = C.fit(docs.repartition(1), docs.select("doc_id", "label"), "label", 40)
    b = C.fit(docs.repartition(5), docs.select("doc_id", "label"), "label", 40)
    assert np.array_equal(a.weights, b.weights) and a.slope == b.slope


def test_long_texts_are_learned_from_within_the_bound(spark, monkeypatch):
    docs = spark.createDataFrame(made_up_texts(60, 3), "doc_id int, text string, label int")
    sizes = []
    monkeypatch.setattr(C, "train", lambda texts, labels: sizes.append([len(t) for t in texts]))
    for most in (10**6, 3000, 0):
        C.fit(docs, docs.select("doc_id", "label"), "label", max_features=most)
    every, some, none = sizes
    assert len(every) == 60 and not none
    assert some == every[: len(some)] and sum(some) <= 3000 < sum(every[: len(some) + 1])


def test_without_both_labels_the_share_of_good_ones_is_the_score(spark):
    docs = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "doc_id int, text string, label int")
    model = C.fit(docs, docs.select("doc_id", "label"), "label")
    assert model.score(C.grams_of("anything")) == pytest.approx(3 / 4)
    assert C.fit(docs.limit(0), docs.select("doc_id", "label"), "label").score(C.grams_of("x")) == pytest.approx(1 / 2)


def test_descent_reaches_the_least_loss():
    """Against plain subgradient descent on the same objective."""
    rng = np.random.default_rng(0)
    texts = [np.unique(rng.integers(0, 12, 4)) for _ in range(40)]
    labels = np.array([int(3 in t or 5 in t) for t in texts])
    ratios = np.zeros(1 << C.FEATURE_BITS)
    ratios[:12] = rng.normal(size=12)
    rows = np.zeros((40, 12))
    for i, t in enumerate(texts):
        rows[i, t] = ratios[t] / len(t) ** 0.5
    signs = np.where(labels > 0, 1.0, -1.0)
    loss = lambda w: 0.5 * w @ w + np.maximum(0, 1 - signs * (rows @ w)).sum()
    slow, best = np.zeros(12), np.inf
    for k in range(1, 20000):
        inside = signs * (rows @ slow) < 1
        slow -= (slow - (signs * inside) @ rows) / (k + 10)
        best = min(best, loss(slow))
    got = C.dual_coordinate_descent(texts, labels, ratios, rounds=300)[:12] / ratios[:12]
    assert loss(got) <= best * 1.001
