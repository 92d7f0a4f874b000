import datetime as dt
import math
import random
import re
import unicodedata
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from reviewlens.operators.components import smallest_connected
from reviewlens.plans import advice as A
from reviewlens.plans import bursts as B
from reviewlens.plans import dialog as D
from reviewlens.plans import places as P
from reviewlens.plans.ratings import rating_triples
from reviewlens.sources.tables import read_table
from tests.test_spelling import edits


def groups_by_hand(nodes, links):
    """The smallest member of each node's group."""
    first = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(first[a], first[b])
            changed |= first[a] != low or first[b] != low
            first[a] = first[b] = low
    return first


def test_smallest_connected_of_chains_and_random_links(spark):
    rng = random.Random(0)
    chain = list(range(1000, 1060))
    rng.shuffle(chain)
    links = list(zip(chain, chain[1:])) + [(rng.randrange(200), rng.randrange(200)) for _ in range(110)] + [(7, 7)]
    found = dict(map(tuple, smallest_connected(spark.createDataFrame(links, "a int, b int")).collect()))
    want = groups_by_hand({n for link in links for n in link}, links)
    assert found == {n: first for n, first in want.items() if n != first}


def letters(name):
    return "".join(c for c in name if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd").lower()


def metres(a, b):
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (*a, *b))
    h = math.sin((lat_a - lat_b) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return 2 * 6371000 * math.asin(min(1, math.sqrt(h)))


def test_listings_of_one_place_are_merged(spark):
    rng = random.Random(1)
    names = ["Joe's Pizza", "Joes  Pizza!", "Joe's Pizzas", "Café Zürich 24", "Cafe Zürich 24", "Grand Hotel Las Vegas", "Grand Hotels of Vegas", "A", "B", "!!", "10"]
    rows = [
        (f"b{rng.randrange(90):02}", rng.choice(names), 36 + rng.randrange(12) / 1000, rng.choice([179.9995, -179.9995, 179.998]))
        for _ in range(130)
    ]
    rows += [("c1", "Joe's Pizza", None, 5.0), ("c2", "Joe's Pizza", 95.0, 5.0), ("c3", "Joe's Pizza", 36.0, 179.998)] + rows[:20]
    business = spark.createDataFrame(rows, "business_id string, name string, latitude double, longitude double")
    stars = [(rng.choice(rows)[0], float(rng.randrange(1, 6))) for _ in range(60)] + [("elsewhere", 1.0)]
    links = [
        (a[0], b[0]) for a in rows for b in rows
        if None not in a + b and a[2] < 90 and b[2] < 90 and metres(a[2:], b[2:]) <= 200 and letters(a[1])
        and edits(letters(a[1]), letters(b[1])) <= min(2, min(len(letters(a[1])), len(letters(b[1]))) // 8)
    ]
    first = groups_by_hand({r[0] for r in rows}, links)
    want = {}
    for id_, place in first.items():
        of_place = [s for b, s in stars if first.get(b) == place]
        mean = pytest.approx(sum(of_place) / len(of_place)) if of_place else None
        want[id_] = (place, list(first.values()).count(place), len(of_place), mean)
    ratings = spark.createDataFrame(stars, "business_id string, stars double")
    got = {r[0]: tuple(r)[1:] for r in P.merge_listings(business, ratings).collect()}
    assert got == want and len(set(first.values())) < len(first)


def bursts_by_hand(days, factor, least):
    """Bursts of a list of days, one for each review, by trying every stretch."""
    start, end = min(days), max(days)
    usual = Fraction(len(days), end - start + 1)

    def search(low, high):
        tried = [
            (-(sum(a <= d <= b for d in days) - factor * usual * (b - a + 1)), a, b)
            for a in range(low, high + 1) for b in range(a, high + 1)
        ]
        if not tried or -min(tried)[0] < least:
            return []
        surplus, a, b = min(tried)
        return [*search(low, a - 1), (a, b, float(-surplus)), *search(b + 1, high)]

    return search(start, end)


def test_bursts_equal_those_of_all_stretches(spark):
    rng = random.Random(2)
    rows, want = [], {}
    for n in range(40):
        days = [rng.randrange(60) for _ in range(rng.randrange(1, 12))]
        for _ in range(rng.randrange(3)):
            days += [rng.randrange(50) + rng.randrange(3)] * rng.randrange(9)
        reviews = [(f"b{n}", float(rng.randrange(1, 6)), d) for d in days]
        rows += reviews
        for a, b, surplus in bursts_by_hand(days, 3, 3):
            inside = [s for _, s, d in reviews if a <= d <= b]
            outside = [s for _, s, d in reviews if not a <= d <= b]
            mean = lambda x: pytest.approx(sum(x) / len(x)) if x else None
            want[f"b{n}", a] = (b, len(inside), pytest.approx(surplus), mean(inside), mean(outside))
    epoch = dt.date(1970, 1, 1)
    dated = [(b, s, f"{epoch + dt.timedelta(d)} 12:00:00") for b, s, d in rows] + [("b1", 5.0, "2020-02-30 00:00:00"), ("x", 1.0, None)]
    found = B.review_bursts(spark.createDataFrame(dated, "business_id string, stars double, date string")).collect()
    day = lambda d: (d - epoch).days
    assert {(r[0], day(r[1])): (day(r[2]), *tuple(r)[3:]) for r in found} == want != {}


def test_ratings_before_and_since_a_recommendation(spark, data_root):
    folder = f"{data_root}/sf0.01"
    business, turns = (read_table(spark, folder, name) for name in ("business", "dialog_turn"))
    reviews = rating_triples(read_table(spark, folder, "review"), F.col("date"))
    requests = D.search_requests(turns)
    found = A.ratings_when_recommended(requests, business, reviews).collect()
    answers = {(r["turn_id"], r["item_pos"]): r for r in D.answer_requests(requests, business).collect()}
    told = {r["turn_id"]: r["ts"] for r in requests.select("turn_id", "ts").collect()}
    assert {(r["turn_id"], r["item_pos"], r["rank"]): r["name"] for r in found} == {
        (*key, rank): name for key, r in answers.items() for rank, name in enumerate(r["names"] or [], 1)
    }
    real = re.compile(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d")
    by_business = {}
    for r in reviews.collect():
        try:
            at = dt.datetime.strptime(r["date"] if real.fullmatch(r["date"] or "") else "", "%Y-%m-%d %H:%M:%S")
        except ValueError:
            continue
        by_business.setdefault(r["business_id"], []).append((at, r["stars"]))
    listed = business.where("stars >= 4").collect()
    ranked = {}
    for r in found:
        assert r["told_at"] == told[r["turn_id"]]
        request = answers[r["turn_id"], r["item_pos"]]
        key = (request["city"], request["category"])
        if key not in ranked:
            groups = {}
            for b in listed:
                if b["city"] == key[0] and key[1] in (b["categories"] or ""):
                    groups.setdefault((b["categories"], b["name"], b["stars"], b["hours"]), []).append(b["business_id"])
            order = lambda g: (-g[2], -len(groups[g]), g[1], g[0], repr(g[3]))
            ranked[key] = [set(groups[g]) for g in sorted(groups, key=order)[:3]]
        stars = [x for b in ranked[key][r["rank"] - 1] for x in by_business.get(b, [])]
        told_at = r["told_at"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        for counted, name in (([s for at, s in stars if at <= told_at], "before"), ([s for at, s in stars if at > told_at], "since")):
            assert r[f"reviews_{name}"] == len(counted)
            assert r[f"stars_{name}"] == (pytest.approx(sum(counted) / len(counted)) if counted else None)
    assert found
