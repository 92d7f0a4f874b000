import os
import random
from collections import Counter

import pytest

from reviewlens.llm import token_alignment as T
from tests.helpers import plan_text

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, MODEL = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))

TEXTS = [
    None, "", " ", "a", "The quick brown fox jumps over the lazy dog.", "naïve café 日本語 🙂🙂", "  two  spaces\n\n\tand tabs ",
    "internationalization " * 40, "a▁b", "<|endoftext|> and </s> are text", "x" * 3000, "The quick brown fox", "The quick brown fox",
]


@pytest.fixture(scope="module")
def aligner():
    return T.aligner_of(open(RANKS, "rb").read(), open(MODEL, "rb").read())


def spans(ids, sizes):
    end = 0
    for k in ids:
        yield end, end + sizes[k]
        end += sizes[k]


def aligned_by_hand(aligner, text):
    """Groups as text and linked ids, from the byte range of every token."""
    a, b = aligner.tokens(text)
    ranges_a, ranges_b = list(spans(a, aligner._sizes_a)), list(spans(b, aligner._sizes_b))
    links = Counter(
        (x, y) for x, (s, e) in zip(a, ranges_a) for y, (t, f) in zip(b, ranges_b) if s < f and t < e
    )
    groups, start = [], 0
    for end in sorted({e for _, e in ranges_a} & {e for _, e in ranges_b}):
        sides = ([str(k) for k, (s, e) in zip(ids, r) if start <= s and e <= end] for ids, r in ((a, ranges_a), (b, ranges_b)))
        groups.append("|".join(map(",".join, sides)))
        start = end
    return len(a), len(b), groups, links


def test_equal_stretches():
    rng = random.Random(0)
    for _ in range(2000):
        a, b = ([rng.random() < 0.9 for _ in range(rng.randrange(1, 70))] for _ in range(2))
        i, j = rng.randrange(len(a)), rng.randrange(len(b))
        want = next((k for k, (x, y) in enumerate(zip(a[i:], b[j:])) if x != y), min(len(a) - i, len(b) - j))
        assert T.equal_stretch(a, b, i, j) == want


def test_groups_of_random_ends():
    rng = random.Random(1)
    for _ in range(500):
        size = rng.randrange(1, 60)
        a, b = (sorted({*rng.sample(range(size), rng.randrange(size)), size}) for _ in range(2))
        ends = []
        entries = T.aligned_groups(a, b)
        for (i, _, same), (next_i, _, _) in zip(entries, [*entries[1:], (len(a), len(b), 0)]):
            ends += a[i : i + same] if same else [a[next_i - 1]]
        assert ends == sorted(set(a) & set(b))


def test_corpus_counts_equal_those_by_hand(spark, aligner):
    rows = [(k if k % 4 else None, text, "own") for k, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, links string").repartition(3)
    found = T.align_corpus(docs, RANKS, MODEL).collect()
    whole = [aligned_by_hand(aligner, text) for text in TEXTS]
    documents = Counter(pair for *_, links in whole for pair in links)
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    want = []
    for (doc_id, _, _), (n_a, n_b, groups, links) in zip(rows, whole):
        best = sum(n for pair, n in links.items() if documents[pair] == most[pair[0]])
        total = sum(n * documents[pair] for pair, n in links.items())
        want.append((doc_id, n_a, n_b, len(groups), links.total(), ";".join(groups), best, total))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, want))
    assert T.align_corpus(docs.limit(0), RANKS, MODEL).collect() == []
    for sent_pairs in (0, 30):
        few_sent = T.align_corpus(docs, RANKS, MODEL, sent_pairs=sent_pairs).collect()
        assert sorted(map(repr, map(tuple, few_sent))) == sorted(map(repr, want))


def test_links_of_pairs_in_many_documents_are_not_shuffled(spark):
    links = spark.range(40).selectExpr("id row", "int(id % 4) a", "1 b", "1 n")
    known = spark.createDataFrame([(k, 1, 9 if k else 2, True) for k in range(4)], "a int, b int, documents long, best boolean")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables that are too large
    try:
        all_sent, some_sent = T._with_counts(links, known, 4), T._with_counts(links, known, 3)
        assert "Exchange hashpartitioning" not in plan_text(all_sent, "simple")
        assert plan_text(some_sent, "simple").count("Exchange hashpartitioning") == 2
        assert sorted(all_sent.collect()) == sorted(some_sent.collect())
        assert all_sent.count() == 40
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_text_that_a_vocabulary_does_not_spell_has_no_tokens(aligner):
    assert aligner.tokens("a▁b") == ([], [])
    a, b = aligner.tokens("<|endoftext|> </s>")
    assert len(a) > 3 and len(b) > 3
