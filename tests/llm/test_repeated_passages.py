import random

import pytest

from reviewlens.llm import repeated_passages as P


def kept_by_hand(rows, window):
    """(words, words kept) of each (id, text), by a table of all windows; no id comes last."""
    rows = [(P.NO_ID if i is None else i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in rows:
        for k in range(len(words) - window + 1):
            key = tuple(words[k : k + window])
            first[key] = min(i, first.get(key, i))
    for i, words in rows:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        yield len(words), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    passages = [[rng.choice("abcdefghij") * rng.randrange(1, 3) for _ in range(n)] for n in (5, 6, 9, 30, 60)]
    rows = []
    for k in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            words += rng.choice(passages) + [str(rng.randrange(50)) for _ in range(rng.randrange(4))]
        rows.append((rng.choice([k, k, 7, -k, None]), " ".join(words)))
    repeated = [(900, rows[5][1]), (900, rows[5][1]), (901, rows[5][1] + "\t" + rows[6][1])]
    odd = [(1, None), (2, ""), (3, " \n"), (None, None), (4, "x " * 400), (5, "x\n" * 300), (6, "ä ö ü " * 9), (8, "ü ä ö " * 9)]
    return rows + repeated + odd


@pytest.mark.parametrize("window, bucket_pieces", [(13, 20_000), (5, 20_000), (5, 2), (2, 0)])
def test_words_of_earlier_windows_go(spark, rows, window, bucket_pieces):
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id int, text string, id int").repartition(4)
    found = P.remove_repeated(docs, window, bucket_pieces=bucket_pieces).collect()
    got = sorted((r["doc_id"] is None, r["doc_id"] or 0, r["n_words"], r["n_removed"], r["kept"]) for r in found)
    want = zip(rows, kept_by_hand(rows, window))
    assert got == sorted((i is None, i or 0, n, n - len(kept.encode().split()), kept) for (i, _), (n, kept) in want)


def test_copies_of_a_text_that_shares_nothing_else(spark):
    text = " ".join(f"word{k}" for k in range(40))
    docs = spark.createDataFrame([(3, text), (1, text), (2, text), (2, text), (4, "other words")], "doc_id int, text string")
    found = P.remove_repeated(docs).collect()
    got = sorted((r["doc_id"], r["n_words"], r["n_removed"], r["kept"]) for r in found)
    assert got == [(1, 40, 0, text), (2, 40, 40, ""), (2, 40, 40, ""), (3, 40, 40, ""), (4, 2, 0, "other words")]


def test_pieces_of_copies_are_compared(spark):
    text = " ".join(f"word{k}" for k in range(30))
    texts = spark.createDataFrame([(1, 5, text), (2, 5, text), (3, 6, text.upper())], "id bigint, row bigint, text string")
    assert {r["id"] for r in P.shared_pieces(texts, 13).collect()} == {1, 2}


def test_empty_table(spark):
    assert P.remove_repeated(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []


def test_pieces_hold_every_window_once():
    rng = random.Random(2)
    for window in (1, 3, 13):
        words = [b"%d" % rng.randrange(4) for _ in range(200)]
        found = []
        for start, size, _ in zip(*P.piece_places(words, window, {})):
            assert start == len(found)
            found += P.windows_of(b" ".join(words[start : start + size]), window)
        assert found == [b" ".join(words[k : k + window]) for k in range(200 - window + 1)]
