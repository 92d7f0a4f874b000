import random

import numpy as np
import pytest

from reviewlens.llm import repetition as R


def runs_by_hand(words, least):
    """Every maximal stretch for each period, shortest period first."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, 2 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def random_words(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randrange(70))]
    copies = words[: rng.randrange(1, 12)] * rng.randrange(6)
    return words + copies[: rng.randrange(40)]


@pytest.mark.parametrize("seed", range(20))
def test_places_read_the_same_as_far_as_by_hand(seed):
    rng = random.Random(seed)
    body = [int(w) for w in random_words(rng)] + [0, 0]
    symbols = np.unique(np.array([-1, *body, 99]), return_inverse=True)[1]
    grammar, last = R.Grammar.of(symbols), len(symbols) - 1
    pairs = np.array([(a, b) for a in range(last + 1) for b in range(last + 1) if a != b]).T
    for one, sequence in ((grammar, symbols), (grammar.backwards, symbols[::-1])):
        for a, b, n in zip(*pairs.tolist(), one.common(*pairs).tolist()):
            longest = min(len(symbols) - a, len(symbols) - b)
            assert (sequence[a : a + n] == sequence[b : b + n]).all()
            assert n == longest or sequence[a + n] != sequence[b + n]


def test_runs_and_collapsed_texts_equal_those_by_hand(spark):
    rng = random.Random(3)
    texts = [" ".join(random_words(rng)) for _ in range(150)]
    texts += [None, "", " \t\n", "a", "x " * 11, "x\n" * 12, "É é " * 6, "a b " * 12, "once " + "a b c d e f g " * 900 + "end"]
    rows = [(k % 7 or None, t, 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int").repartition(3)
    for least in (2, 12):
        found = docs.select("text", R.run_finder(least)("text").alias("found")).select("text", "found.*").collect()
        assert len(found) == len(texts)
        for text, runs, collapsed in found:
            words = [w.decode() for w in (text or "").encode().split()]
            want = runs_by_hand(words, least)
            assert [tuple(r) for r in runs] == want
            again = {k for start, length, period in want for k in range(start + period, start + length)}
            assert collapsed == " ".join(w for k, w in enumerate(words) if k not in again)
    assert docs.limit(0).select(R.run_finder()("text")).collect() == []


def test_texts_in_one_group_do_not_run_into_each_other():
    found = list(R._texts_with_runs([[b"a"] * 8, [b"a"] * 8, [], [b"a"] * 12], 12))
    assert [[tuple(r.values()) for r in runs] for runs, _ in found] == [[], [], [], [(0, 12, 1)]]
