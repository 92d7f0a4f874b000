import random
import re

from pyspark.sql import functions as F

from reviewlens.plans import dialog as D
from reviewlens.plans import spelling as S
from reviewlens.sources.tables import read_table


def edits(a, b):
    """Fewest insertions, deletions and replacements between two texts."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def nearest(wanted, texts):
    needed, text = min(((edits(wanted, t), t) for t in texts), default=(9, None))
    return text if needed <= min(2, len(wanted) // 4) else None


def misspelt(rng, text):
    """A made-up misspelling with up to three edits."""
    for _ in range(rng.randrange(4)):
        k = rng.randrange(len(text) + 1)
        text = text[:k] + rng.choice(["", "x", "é", "a"]) + text[k + rng.randrange(2) :]
    return text


def test_nearest_texts_equal_those_of_all_comparisons(spark):
    rng = random.Random(0)
    texts = ["", "a", "ab", "tempe", "tempo", "las vegas", "los vegas", "north las vegas", "montréal", "phoenix", "🙂🙂🙂🙂🙂"]
    texts += ["".join(rng.choice("ab") for _ in range(rng.randrange(12))) for _ in range(60)]
    wanted = {misspelt(rng, rng.choice(texts)) for _ in range(400)} | {"x" * 5000}
    found = S.nearest_texts(
        spark.createDataFrame([(w,) for w in wanted], "wanted string"), spark.createDataFrame([(t,) for t in texts], "text string")
    )
    want = {w: n for w in wanted if (n := nearest(w, texts)) is not None}
    assert dict(map(tuple, found.collect())) == want


def test_misspelt_requests_are_answered_like_by_hand(spark, data_root):
    rng = random.Random(1)
    business = read_table(spark, f"{data_root}/odd", "business")
    rows = D.search_requests(read_table(spark, f"{data_root}/odd", "dialog_turn")).select("turn_id", "item_pos", "category", "city", "malformed").collect()
    asked = [(t, i, misspelt(rng, c or ""), misspelt(rng, city or "").upper(), bad) for t, i, c, city, bad in rows]
    asked += [(-1, 0, "", "Las Vegas", False), (-2, 0, "Mexican", "", False), (-3, 0, "Mexcian", " las vegas\t", False)]
    requests = spark.createDataFrame(asked, "turn_id long, item_pos int, category string, city string, malformed boolean")
    fold = lambda text: None if text is None else text.strip().lower()
    listed = business.select("city", "categories", "name", "stars", "hours").collect()
    cities = {fold(r["city"]) for r in listed} - {None}
    strings = {fold(r["categories"]) for r in listed} - {None}
    tags = {t.strip() for s in strings for t in s.split(",")} - {""}
    texts = tags | {w for t in tags for w in re.findall(r"[^\W\d_]+", t)}
    groups = business.withColumn("city", S.folded("city")).groupBy("city", "categories", "name", "stars", "hours").count()
    ranked = groups.where("stars >= 4 AND categories IS NOT NULL").orderBy(
        F.desc("stars"), F.desc("count"), F.asc_nulls_first("name"), F.asc("categories"), F.asc_nulls_first("hours")
    ).collect()
    got = {tuple(r)[:2]: tuple(r)[2:] for r in S.answer_misspelt_requests(requests, business).collect()}
    assert len(got) == sum(not bad for *_, bad in asked)
    for turn_id, item_pos, category, city, bad in asked:
        if bad:
            continue
        found_city, c = nearest(fold(city), cities), fold(category)
        found = c if any(c in s for s in strings) else nearest(c, texts)
        names = [] if found is None else [r["name"] for r in ranked if r["city"] == found_city and found in fold(r["categories"])][:3]
        assert got[turn_id, item_pos] == (category, city, found, found_city, names)
