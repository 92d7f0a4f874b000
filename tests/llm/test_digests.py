import random
from collections import Counter

import numpy as np

from reviewlens.llm import digests as D

RANKS = np.roll(np.arange(D.LEVELS + 1)[::-1], 3).copy()


def made_up_text(rng, n):
    return " ".join("".join(rng.choice("abcdefghijkl") for _ in range(rng.randrange(1, 9))) for _ in range(n))


def test_levels_match_the_entropy_of_each_window():
    data = np.frombuffer(b"aaaaaaaa" * 12 + bytes(range(200)) + made_up_text(random.Random(0), 60).encode(), np.uint8)
    got = D.entropy_levels(data)
    for at in range(len(data) - D.WINDOW + 1):
        counts = np.array(list(Counter(data[at : at + D.WINDOW].tolist()).values()))
        entropy = -(counts / D.WINDOW * np.log2(counts / D.WINDOW)).sum()
        assert abs(got[at] - entropy / np.log2(D.WINDOW) * 1000) <= 1.01


def test_selection_matches_trying_each_row_of_windows(monkeypatch):
    rng = random.Random(1)
    texts = [made_up_text(rng, n).encode() for n in (100, 1, 14, 30, 200)] + [b"", b"x" * D.WINDOW, b"y" * (D.WINDOW - 1)]
    data = np.frombuffer(bytes(D.WINDOW) + b"".join(texts) + bytes(D.WINDOW), np.uint8)
    ends = np.cumsum([len(t) for t in texts]) + D.WINDOW
    starts = ends - [len(t) for t in texts]
    want = set()
    for text, start in zip(texts, starts):
        if len(text) >= D.WINDOW:
            keys = [(RANKS[v], k) for k, v in enumerate(D.entropy_levels(np.frombuffer(text, np.uint8)))]
            want |= {start + min(keys[max(k, 0) : k + D.WINDOW])[1] for k in range(1 - D.WINDOW, len(keys))}
    for size in (1 << 19, 100):
        monkeypatch.setattr(D, "BYTES_AT_ONCE", size)
        assert D.selected_windows(data, starts, ends, RANKS).tolist() == sorted(want)


def test_digest_depends_on_the_text_alone():
    rng = random.Random(2)
    texts = [made_up_text(rng, n).encode() for n in (300, 5, 2000, 40)] + [b"", b"short"]
    alone = [D.digests([t], RANKS)[0] for t in texts]
    assert D.digests(texts, RANKS) == alone
    assert D.digests(texts[::-1], RANKS) == alone[::-1]
    assert D.likeness(alone[4], alone[4]) == 1 and D.likeness(alone[4], alone[0]) == 0
    assert D.likeness(alone[0], D.digests([texts[0] + texts[3]], RANKS)[0]) > 0.7
    assert D.likeness(alone[0], alone[2]) < 0.2


def test_short_texts_stay_like_their_edited_copies():
    rng = random.Random(4)
    for size in (20, 30, 50, 85, 130, 200):
        texts = [made_up_text(rng, size)[:size] for _ in range(61)]
        pairs = [D.digests([a.encode(), D.edited(a, b).encode(), b.encode()], RANKS) for a, b in zip(texts, texts[1:])]
        edited = [D.likeness(a, b) for a, b, _ in pairs]
        assert np.mean(edited) > 0.4 and min(edited) > 0.1, size
        assert np.mean([D.likeness(a, c) for a, _, c in pairs]) < 0.1


def test_every_document_meets_the_next_one(spark):
    rng = random.Random(3)
    texts = [made_up_text(rng, rng.choice([0, 1, 20, 200])) for _ in range(60)]
    rows = [(i * 7 - 50, t or None, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, digest int").repartition(5)
    got = {r["doc_id"]: r for r in D.compare_with_edits(docs, D.rarity_ranks(docs)).collect()}
    assert len(got) == len(rows)
    for k, (doc_id, text, _) in enumerate(rows):
        text, following = text or "", texts[(k + 1) % len(texts)]
        quarter = len(text) // 4
        assert got[doc_id]["text_after_edit"] == text[: len(text) - quarter] + following[:quarter]
        assert got[doc_id]["n_chars"] == len(text)
        if text == following:
            assert got[doc_id]["near_next"] == 1
    odd = spark.createDataFrame([(None, "a", 1), (None, None, 1), (3, "b", 1), (3, "b", 1)], docs.schema)
    assert D.compare_with_edits(odd, RANKS).count() == 4
    assert D.compare_with_edits(odd.limit(1), RANKS).first()["near_next"] == 1
    assert D.compare_with_edits(odd.limit(0), RANKS).count() == 0
