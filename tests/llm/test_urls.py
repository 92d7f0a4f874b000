import random

import numpy as np

from reviewlens.llm import urls

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/", "block"),
    ("com", "", "block"), ("b.com", "/x", "allow"), ("b.com", "/x", "block"),
]
# Made-up addresses, odd ones included.
URLS = [
    None, "", "no scheme", "http://", "http://NET/", "https://Example.Net/en/1?q=/fr/", "ftp://a.example.net/en/",
    "http://a.example.net", "http://xnet/", "http://b.com/xyz#t", "http://b.com?x=/x", "http://b.com:80/x",
    "x://y://z.net/", "http://É.com/", "http://a..net//", "http://b.com/X", "http://q.org/en/\nnet/",
]


def slow_verdict(url):
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), len(h), h + p, v) for h, p, v in RULES
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    if not fits:
        return host, path, None, "allow"
    best = max(f[:3] for f in fits)
    return host, path, best[2], min(f[3] for f in fits if f[:3] == best)


def test_verdicts_match_trying_every_rule(spark):
    pages = spark.createDataFrame([(i % 7, u, "old") for i, u in enumerate(URLS * 2)], "page_id int, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    rows = urls.judge_urls(pages, rules).select("url", "host", "path", "rule", "verdict").collect()
    assert len(rows) == len(URLS) * 2
    for row in rows:
        assert tuple(row)[1:] == slow_verdict(row["url"]), row


def test_hosts_of_very_many_labels():
    host = "a." * 100_000 + "b.com"
    assert urls.candidate_keys(host, "/xy", [3, 4, 5, 7], [0, 2]) == ["com", "com/x", "b.com", "b.com/x", "a.b.com", "a.b.com/x"]


def test_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id int, url string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert [r["verdict"] for r in urls.judge_urls(pages, rules.limit(0)).collect()] == ["allow"]
    assert urls.judge_urls(pages.limit(0), rules).collect() == []


def test_filter_misses_no_key_and_stays_within_its_size(spark):
    rng = random.Random(3)
    keys = spark.createDataFrame([(f"k{rng.random()}",) for _ in range(2000)], "key string")
    absent = spark.createDataFrame([(f"no{i}",) for i in range(2000)], "key string")
    hashes = lambda df: np.array([r[0] for r in df.select(urls.F.xxhash64("key")).collect()])
    table = urls.blocked_filter(keys)
    assert urls.may_contain(table, hashes(keys)).all()
    assert urls.may_contain(table, hashes(absent)).mean() < 0.05
    small = urls.blocked_filter(keys, max_blocks=4)
    assert small.shape == (4, 8) and urls.may_contain(small, hashes(keys)).all()
