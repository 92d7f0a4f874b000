import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from reviewlens.llm import language_model as L


def test_scores_match_counting_by_hand(spark):
    rng = random.Random(0)
    words = ["The", "of", "x", "É", "é", "a,", "b.", "rare", "cat!", *map(str, range(90))]
    texts = [" ".join(rng.choices(words, weights=[1 / k for k in range(1, 100)], k=rng.randrange(40))) for _ in range(60)]
    texts += [None, "", "unknown word é É\n\tX"]
    docs = spark.createDataFrame([(i, t, 1.0) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    learning = docs.where("doc_id % 5 != 0")
    counts = Counter(t for i, x in enumerate(texts) if i % 5 for t in L.tokens_of(x))
    total = sum(counts.values())
    for kept in (2, 1000):
        rows = L.score_texts(docs, learning, kept_counts=kept).collect()
        assert len(rows) == len(texts)
        for row in rows:
            tokens = L.tokens_of(texts[row["doc_id"]])
            assert row["n_tokens"] == len(tokens) and row["train_tokens"] == total
            assert row["n_known"] == sum(t in counts for t in tokens)
            want = sum(log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
            assert row["base_score"] == pytest.approx(want)
            assert row["score"] < 0
    nothing = L.score_texts(docs, docs.limit(0)).collect()
    assert all(r["base_score"] == 0 and r["n_known"] == 0 for r in nothing)


def small_model(texts, rounds=20):
    tokens = [L.tokens_of(t) for t in texts]
    symbols = L.Symbols(dict(Counter(w for t in tokens for w in t)), {})
    model, rng = L.Bilinear.new(symbols.counts), np.random.default_rng(0)
    contexts = np.concatenate([symbols.contexts(t) for t in tokens])
    for _ in range(rounds):
        model.learn(contexts, rng, np.zeros(len(model.weights)))
    return symbols, model


def test_model_is_normalised_and_learns_what_follows():
    rng = random.Random(1)
    numbers = [0]
    for _ in range(30000):  # mostly one up, sometimes anything
        numbers.append((numbers[-1] + 1) % 10 if rng.random() < 0.8 else rng.randrange(10))
    symbols, model = small_model([" ".join(map(str, numbers))])
    every = range(len(symbols.counts))
    for last in range(10):
        before = symbols.contexts([b"%d" % ((last - 1) % 10), b"%d" % last])[-1, 1:]
        chances = 10 ** model.logs(np.array([[*before, k] for k in every]))
        assert chances.sum() == pytest.approx(1, abs=1e-4)
        assert chances[symbols[b"%d" % ((last + 1) % 10)]] == pytest.approx(0.82, abs=0.06)


def test_chances_match_direct_computation():
    symbols, model = small_model(["a b c a b d", "b a c c e f g h", "a b"], rounds=3)
    n, rows = len(model.share), model.weights.astype(np.float64)[:, :-1]
    for far, last, word in symbols.contexts(L.tokens_of("a b c x h a")).tolist():
        before = rows[far] + rows[n + last]
        groups = np.exp(rows[3 * n :] @ before)
        first = word // model.size * model.size
        members = np.exp(rows[2 * n + first : 2 * n + min(first + model.size, n)] @ before)
        want = groups[word // model.size] / groups.sum() * members[word - first] / members.sum()
        assert model.logs(np.array([[far, last, word]]))[0] == pytest.approx(np.log10(want), abs=1e-4)


def test_order_and_choice_of_words_count_on_held_out_texts(spark):
    # Made-up language: each verb has its own objects. All words end alike and are equally frequent.
    rng = random.Random(2)
    objects = {f"v{k}e": [f"o{k}{x}e" for x in "abc"] for k in range(8)}

    def sentence():
        verb = rng.choice(list(objects))
        return f"{verb} {rng.choice(objects[verb])}"

    texts = [" ".join(sentence() for _ in range(rng.randrange(5, 30))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate([*texts, "v1e o1ae v2e o2be", "v1e o2be v2e o1ae"])), "doc_id int, text string")
    rows = {r["doc_id"]: r for r in L.score_texts(docs, docs.where("doc_id < 1200")).collect()}
    held_out = [rows[k] for k in range(1200, 1500)]
    assert sum(r["score"] for r in held_out) > 0.7 * sum(r["base_score"] for r in held_out)
    right, swapped = rows[1500], rows[1501]
    assert right["base_score"] == pytest.approx(swapped["base_score"]) and right["score"] > swapped["score"] + 2
