import random

import numpy as np
import pytest
import xxhash

from reviewlens.llm import simhash
from reviewlens.llm.components import component_labels


def slow_fingerprint(text, words):
    """Bit by bit, from the definition."""
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(space, " ")
    found = [w for w in lowered.split(" ") if w]
    if not found:
        return 0
    width = min(words, len(found))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(found[i : i + width]), seed=42) for i in range(len(found) - width + 1)
    ]
    value = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def slow_components(prints, distance):
    """Smallest id of each group of ids, by comparing all fingerprints with each other."""
    ids = list(prints)
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                near = bin((prints[a] ^ prints[b]) & (2**64 - 1)).count("1") <= distance
                if near and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("words", [1, 4])
def test_fingerprint_follows_the_definition(words):
    texts = [None, "", " \n", "One", "É A\xa0b c", "a b c d", "the the the the the the", "x y " * 50]
    for text in texts:
        assert simhash.fingerprint_of(text, words) == slow_fingerprint(text, words)


@pytest.mark.parametrize("distance", [0, 1, 4, 6])
def test_groups_match_comparing_all_pairs(spark, distance, monkeypatch):
    """Fingerprints are set directly: clusters around random centres, chains and copies."""
    rng = random.Random(distance)
    prints, n = {}, 0
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            prints[n] = value - (1 << 64) if value >> 63 else value
            n += 1
            for bit in rng.sample(range(64), rng.choice([0, 1, 3, 5, 7])):
                value ^= 1 << bit
    df = spark.createDataFrame([(i, str(p)) for i, p in prints.items()], "doc_id bigint, text string")
    monkeypatch.setattr(simhash, "fingerprint", lambda text, words: simhash.F.col(text).cast("bigint"))
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(df, 4, distance).collect()}
    assert got == slow_components(prints, distance)


def test_thresholds_add_up_and_cheap_parts_get_more():
    groups = [list(range(0, 20)), list(range(20, 42)), list(range(42, 64))]
    cost, chosen = simhash.allocate(groups, [10**9, 10, 10], 1000, 4)
    assert sum(chosen) == 4 - 3 + 1
    assert chosen[0] == -1  # the part on which nearly all pairs agree is left out


def test_long_chain_is_one_component(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (7, 7)], "a bigint, b bigint")
    labels = {r["node"]: r["label"] for r in component_labels(links).collect()}
    assert labels == {i: 0 for i in range(200)} | {500: 500, 501: 500}


def test_one_row_stays_of_each_group_with_all_columns(spark):
    rows = [
        (3, "same words here again", "x"), (1, "same words here again", "y"), (1, "same words here again", "z"),
        (None, "same words here again", None), (None, None, None), (None, "", "b"), (9, "something else entirely now", None),
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, row string")
    kept = simhash.one_of_each(df, 4, 4)
    assert kept.columns == df.columns
    got = kept.collect()
    assert sorted((r["doc_id"] or 0, r["text"] or "") for r in got) == [
        (0, ""), (1, "same words here again"), (9, "something else entirely now"),
    ]
    assert simhash.one_of_each(df.limit(0), 4, 4).collect() == []
