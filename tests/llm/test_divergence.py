import math
import random
import re

import pytest

from reviewlens.llm import divergence as D

# Made-up texts: empty, odd white space, repeats that overlap, symbols, characters of two units.
RNG = random.Random(5)
TEXTS = [
    None, "", " \n\t ", "one", "a b c d e", "a b c d e a b c d e", "a a a a a a a", "x\n x\nx\n\n\nx\ny y\ny y",
    "p q r s t u v p q r s t u z q r s t u", "#*$ %&|<> 🙂🙂 é\x0bû\x0c\xa0w", "The the of, of de",
] + [" ".join(RNG.choice("abc") for _ in range(n)) for n in (5, 9, 40, 300)]


def slow_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_match_counting_by_hand(spark):
    df = spark.createDataFrame([(i % 3, t, "kept") for i, t in enumerate(TEXTS)], "doc_id int, text string, other string")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    rows = D.measured(df).select("text", "other", "chars", "commons", *names).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert tuple(row[n] for n in names) == slow_measures(row["text"]), row["text"]
        assert sum(row["chars"]) == len(row["text"] or "") and sum(row["commons"]) == row["n_words"]


def test_distance_matches_the_formula(spark):
    def slow(p, q):
        kl = lambda a, b: sum(x * math.log2(x / y) for x, y in zip(a, b) if x)
        m = [(x + y) / 2 for x, y in zip(p, q)]
        return math.sqrt((kl(p, m) + kl(q, m)) / 2)

    df = spark.createDataFrame([([3, 0, 1],), ([0, 0, 0],), ([1, 1, 2],), ([0, 5, 0],)], "c array<int>")
    got = [r[0] for r in df.select(D.jensen_shannon(D.F.col("c"), [0.25, 0.25, 0.5])).collect()]
    want = [slow([0.75, 0, 0.25], [0.25, 0.25, 0.5]), 1.0, 0.0, slow([0, 1, 0], [0.25, 0.25, 0.5])]
    assert got == pytest.approx(want)


def test_running_text_stays_and_keyword_lists_go(spark):
    rng = random.Random(1)
    common = D.COMMON_WORDS["en"]
    prose = [
        " ".join(rng.choice(common) if rng.random() < 0.4 else f"{rng.choice('bdgt')}o{rng.choice('mnrs')}e{rng.choice('lkp')}" for _ in range(80)) + "."
        for _ in range(50)
    ]
    junk = [" | ".join(f"{rng.choice('BDGT')}{rng.randrange(10**6)}%" for _ in range(40)) for _ in range(5)]
    df = spark.createDataFrame([(t, "en") for t in prose + junk] + [("word", None), (None, "xx")], "text string, lang string")
    texts = D.measured(df).cache()
    rows = D.judged(texts, D.references(texts)).collect()
    assert {r["text"] for r in rows if r["kept"]} == set(prose)
    assert D.references(texts.limit(0)) == {}
    assert D.judged(texts, {}).where("kept").count() == 55


def test_lists_of_plain_words_and_symbols_go_at_any_length(spark):
    rng = random.Random(2)
    common = D.COMMON_WORDS["en"]
    word = lambda: rng.choice(common) if rng.random() < 0.4 else "".join(rng.choice("abcdefghilmnoprstu") for _ in range(6))
    sentence = lambda: " ".join(word() for _ in range(12)).capitalize() + "."
    prose = [" ".join(sentence() for _ in range(n)) for n in (5, 10, 20, 60) for _ in range(20)]
    # Made-up bad texts: keywords between bars, and running text with symbols strewn in.
    lists = [" | ".join(word().capitalize() for _ in range(n)) for n in (60, 120, 600) for _ in range(5)]
    strewn = [" ".join(w + rng.choice(["", " #", " $$", " *&%"]) for w in t.split()) for t in prose[20::10]]
    df = spark.createDataFrame([(t, "en") for t in prose] + [(t, None) for t in lists + strewn], "text string, lang string")
    texts = D.measured(df).cache()
    rows = D.judged(texts, D.references(texts)).collect()
    assert {r["text"] for r in rows if r["kept"]} == set(prose)


def test_texts_of_other_languages_stay_and_their_lists_go(spark):
    russian = (
        "Городской совет утвердил новый план движения автобусов. С первого марта три маршрута будут ходить чаще, "
        "а остановка у вокзала переедет на другую сторону площади. Жители просили об этом несколько лет, и теперь "
        "им обещают, что ждать придётся не больше десяти минут. Подробности опубликуют на следующей неделе."
    )
    chinese = "市议会 昨天 通过 了 新的 公交 计划。从 三月 一日 起，三条 线路 的 班次 将 增加，火车站 的 车站 也 会 搬到 广场 的 另一边。居民 们 多年 来 一直 要求 这样 做，现在 等车 时间 不会 超过 十 分钟。"
    italian = (
        "Il consiglio comunale ha approvato ieri il nuovo piano degli autobus. Da marzo tre linee passeranno più spesso e "
        "la fermata davanti alla stazione cambierà lato della piazza. Gli abitanti lo chiedevano da anni, ma nessuno li ascoltava."
    )
    rng = random.Random(6)
    common = D.COMMON_WORDS["en"]
    english = " ".join(rng.choice(common) if rng.random() < 0.4 else "bomel" for _ in range(9))
    prose = [f"{english.capitalize()} {k}. The cat of that house is in." for k in "abcdefgh"]
    # Made-up keyword lists in another script.
    junk = [" | ".join("".join(rng.choice("абвгдежз") for _ in range(5)).upper() for _ in range(50)) for _ in range(3)]
    rows = [(t, "en") for t in prose] + [(russian, None), (chinese, "zh"), (italian, "it")] + [(t, None) for t in junk]
    texts = D.measured(spark.createDataFrame(rows, "text string, lang string")).cache()
    kept = {r["text"] for r in D.judged(texts, D.references(texts)).where("kept").collect()}
    assert {russian, chinese, italian} <= kept and not kept & set(junk)
