"""Quality rules on the make-up of a text, with built-in functions only.

Running text of a language has a typical mix of characters and of common words. A menu, a table
of numbers, shouted slogans or a list of keywords has another. Each text's histogram is compared
with that of every reference language by the Jensen-Shannon distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of the reference languages.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "is", "that", "for"],
    "de": ["der", "die", "und", "den", "von", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "que", "un"],
    "es": ["el", "en", "y", "los", "del", "se", "las", "por"],
}
# Classes of characters, each counted among those that the classes before it leave.
CHARACTER_CLASSES = {
    "small": r"[a-z\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "space": r"[\x20\x09-\x0D]+",
    "capital": r"[A-Z\p{Lu}\p{Lt}]+",
    "digit": r"[0-9\p{Nd}]+",
    "stop": r"[.,;:'\"()\-\p{Pd}\p{Pi}\p{Pf}、。，；：？！…]+",
    "symbol": r"[\x21-\x7E\p{S}]+",
}

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def repeated_window_words(words: Column, window: int = WINDOW) -> Column:
    """How many words stand in some window of ``window`` words that the text has twice or more.

    Windows are compared by 64-bit hashes. Sorted with their places, equal ones are neighbours;
    the places of repeated ones, in order, then tell how many words they cover together.
    """
    def hashes(h: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(h) - window)
        return F.transform(places, lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)]))

    def covered(h: Column) -> Column:
        placed = F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i")))
        return _let(F.sort_array(placed), lambda s: _let(F.sort_array(F.transform(
            F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"])),
            lambda x: x["i"],
        )), lambda at: F.aggregate(
            F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(window)), F.lit(window))),
            F.lit(0), lambda total, n: total + n,
        )))

    none = F.lit(0)
    word_hashes = F.transform(words, lambda w: F.xxhash64(w))
    repeats = _let(_let(word_hashes, hashes), lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), none
    ).otherwise(covered(h)))
    return F.when(F.size(words) < window, none).otherwise(repeats)


def of_other_language(lang: Column, text: Column) -> Column:
    """Whether a text is in a language without common words in ``COMMON_WORDS``: one that its row
    names, or one whose letters mostly take more than one byte."""
    named = F.coalesce(~lang.isin(*COMMON_WORDS), F.lit(False))
    return named | F.coalesce(F.octet_length(text) > F.char_length(text) * 1.5, F.lit(False))


def measured(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", prefix: str = "") -> DataFrame:
    """``docs`` with what the rules need to know of each text; null counts as empty.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in repeated windows of five; ``chars`` and ``commons``, the
    histograms over ``CHARACTER_CLASSES`` (then all other characters) and ``COMMON_WORDS``
    (then all other words); ``foreign``, whether the language has no common words there; a table
    need not have ``lang_col``. ``prefix`` is put before these names. Columns that have one of
    the names already are replaced.
    """
    p = prefix
    text, words, rest = f"{p}_text", f"{p}_words", f"{p}_rest"
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    listed = [w for words_of_one in COMMON_WORDS.values() for w in words_of_one]
    lang = F.col(lang_col) if lang_col in docs.columns else F.lit(None).cast("string")
    out = docs.withColumn(text, F.coalesce(text_col, F.lit("")))
    spaced = F.regexp_replace(text, r"[\x09-\x0D]", " ")
    out = out.withColumn(words, F.array_remove(F.split(spaced, " "), ""))
    out = out.withColumns({
        f"{p}n_words": F.size(words).cast("bigint"),
        f"{p}foreign": of_other_language(lang, F.col(text)),
        f"{p}word_chars": F.char_length(F.array_join(words, "")).cast("bigint"),
        f"{p}n_symbols": (
            F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[#*$%&|<>]+", ""))
        ).cast("bigint"),
        f"{p}n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
        f"{p}n_repeat_words": repeated_window_words(F.col(words)).cast("bigint"),
        f"{p}commons": _let(F.filter(words, lambda w: w.isin(listed)), lambda found: F.array(
            *[F.size(found) - F.size(F.array_remove(found, w)) for w in listed], F.size(words) - F.size(found)
        )),
    })
    counts, before = [], text
    for k, pattern in enumerate(CHARACTER_CLASSES.values()):
        after = f"{rest}{k}"
        out = out.withColumn(after, F.regexp_replace(before, pattern, ""))
        counts.append(F.char_length(before) - F.char_length(after))
        before = after
    out = out.withColumn(f"{p}chars", F.array(*counts, F.char_length(before)))
    return out.drop(text, words, *[f"{rest}{k}" for k in range(len(CHARACTER_CLASSES))])


def base_failed(prefix: str = "") -> Column:
    """Too short, or over a fifth of the words repeat: true without any comparison."""
    n_words, repeated = F.col(f"{prefix}n_words"), F.col(f"{prefix}n_repeat_words")
    return (n_words < 10) | (repeated * 100 > n_words * 20)


def references(texts: DataFrame, lang_col: str = "lang", prefix: str = "") -> dict[str, dict[str, list[float]]]:
    """For each language of ``COMMON_WORDS``, its shares of character classes and of common
    words over all ``measured`` texts of that language that pass the base rules.

    The result has a row for each of these few languages; a language without a text has none.
    """
    sizes = {"chars": len(CHARACTER_CLASSES) + 1, "commons": sum(map(len, COMMON_WORDS.values())) + 1}
    sums = [
        F.array(*[F.sum(F.get(f"{prefix}{name}", F.lit(k))) for k in range(n)]).alias(name)
        for name, n in sizes.items()
    ]
    of_language = texts.where(F.col(lang_col).isin(*COMMON_WORDS) & ~base_failed(prefix))
    rows = of_language.groupBy(F.col(lang_col).alias("lang")).agg(*sums).collect()
    return {r["lang"]: {name: [x / sum(r[name]) for x in r[name]] for name in sizes} for r in sorted(rows)}


def jensen_shannon(counts: Column, reference: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of a histogram to shares that add up to 1.
    An empty histogram has distance 1."""
    total = F.aggregate(counts, F.lit(0), lambda a, x: a + x)

    def part(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        return F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)

    def distance(n: Column) -> Column:
        shares = F.lit([float(x) for x in reference])
        parts = F.zip_with(counts, shares, lambda x, q: part(x / n, q) + part(q, x / n))
        return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x) / 2, F.lit(0.0)))

    return _let(total, lambda n: F.when(n == 0, F.lit(1.0)).otherwise(distance(n)))


# Good texts of n words are about 0.05 + 0.7 / sqrt(n) away from their language, as short histograms
# are noisy. Hardly any is further away than this much: a part for all texts, and one over sqrt(n).
FARTHEST, NOISE = 0.09, 1.1


# The same for the histogram of characters alone. Other languages and scripts use their own mix of letters,
# spaces and stops, but none comes near that of lists between bars.
FARTHEST_OTHER = 0.3


def judged(
    texts: DataFrame, known: dict[str, dict[str, list[float]]], min_words: int = 30, prefix: str = "",
) -> DataFrame:
    """``measured`` texts with ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is the mean Jensen-Shannon distance of the two histograms to those of the
    nearest language in ``known``. A text is kept if it passes the base rules and is no further
    away than good texts of its length are. Texts of other languages are compared by their
    characters alone. Histograms of fewer than ``min_words`` words say little, so such
    texts are judged by the base rules alone, as all are when ``known`` is empty.
    """
    by_characters, foreign = f"{prefix}_by_characters", F.col(f"{prefix}foreign")
    apart = lambda name: F.array(*[jensen_shannon(F.col(f"{prefix}{name}"), k[name]) for k in known.values()])
    none = F.array(F.lit(0.0))
    texts = texts.withColumn(by_characters, apart("chars") if known else none)
    by_words = apart("commons") if known else none
    both = F.zip_with(by_characters, by_words, lambda a, b: (a + b) / 2)
    texts = texts.withColumns({
        f"{prefix}base_failed": base_failed(prefix),
        f"{prefix}distance": F.array_min(F.when(foreign, F.col(by_characters)).otherwise(both)),
    }).drop(by_characters)
    n_words = F.col(f"{prefix}n_words")
    farthest = F.when(foreign, FARTHEST_OTHER).otherwise(FARTHEST + NOISE / F.sqrt(n_words))
    near = (n_words < min_words) | (F.col(f"{prefix}distance") <= farthest)
    return texts.withColumn(f"{prefix}kept", ~F.col(f"{prefix}base_failed") & near)
