import os
import random
from collections import defaultdict

import numpy as np
import pytest

from reviewlens.llm import bytepair, packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def check_plan(plan, counts, capacity):
    used = defaultdict(int)
    for lengths, times in plan:
        assert times > 0 and 0 < sum(lengths) <= capacity
        for length in lengths:
            used[length] += times
    assert dict(used) == {k: v for k, v in counts.items() if v}


@pytest.mark.parametrize("seed", range(6))
def test_plan_uses_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 64, 200])
    counts = {n: rng.choice([0, 1, 2, 50, 10**9]) for n in range(1, capacity + 1)}
    plan = packing.plan_sequences(counts, capacity)
    check_plan(plan, counts, capacity)


def test_exact_fills_of_two_three_and_four_pieces():
    for lengths in [(6, 4), (5, 3, 2), (4, 3, 2, 1), (5, 5), (4, 2, 2, 2)]:
        counts = {n: 7 * lengths.count(n) for n in lengths}
        assert sum(times for _, times in packing.plan_sequences(counts, 10)) == 7


def test_sequences_are_nearly_full_when_short_pieces_abound():
    counts = {n: 1000 // n for n in range(1, 257)}
    plan = packing.plan_sequences(counts, 256)
    least = -(-sum(n * c for n, c in counts.items()) // 256)
    assert sum(times for _, times in plan) <= least + 1


def test_never_more_sequences_than_by_best_fit(data_root):
    import pyarrow.parquet as pq

    encoding = bytepair.encoding_of(open(RANKS, "rb").read())
    for folder in ("sf0.001", "sf0.01"):
        texts = pq.read_table(f"{data_root}/{folder}/documents.parquet", columns=["text"])["text"].to_pylist()
        counts = defaultdict(int)
        for text in texts:
            full, rest = divmod(len(bytepair.encode_text(encoding, text)), 1024)
            counts[1024] += full
            counts[rest + 1] += 1
        available = np.array([counts[n] for n in range(1025)])
        plan = packing.plan_sequences(counts, 1024)
        check_plan(plan, counts, 1024)
        best_fit = packing._best_fit(available, 1024)
        assert sum(times for _, times in plan) <= sum(times for _, times in best_fit)


def test_documents_pack_without_gaps_or_loss(spark):
    texts = [None, "", "a", "a", "word " * 90, "long text " * 300, "x y z", "word " * 31] * 4
    rows = [(i if i % 5 else None, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, length string").repartition(3)
    encode = bytepair.encoder(spark, RANKS)
    pieces = packing.cut_documents(docs, encode, 2, 32)
    packed = packing.pack(pieces, 32).collect()
    encoding = bytepair.encoding_of(open(RANKS, "rb").read())
    assert sum(r["length"] for r in packed) == sum(len(encoding.encode_ordinary(t or "")) + 1 for t in texts)
    sequences, by_doc = defaultdict(list), defaultdict(list)
    for r in packed:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        if r["doc_id"] is not None:
            by_doc[r["doc_id"]].append((r["piece"], r["start"], ids))
    assert sorted(sequences) == list(range(len(sequences)))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 32
    for doc_id, parts in by_doc.items():
        whole = []
        for k, (piece, start, ids) in enumerate(sorted(parts)):
            assert piece == k and start == len(whole) and (k == 0 or len(ids) == 32)
            whole += ids
        assert whole == encoding.encode_ordinary(texts[doc_id] or "") + [2]
    assert packing.pack(pieces.limit(0), 32).collect() == []


def test_ids_equal_those_of_the_same_vocabulary_in_the_other_format():
    from tokenizers import Tokenizer

    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    encoding = bytepair.encoding_of(open(RANKS, "rb").read())
    for text in ["", "It's  we'll\n\n done.\t", "naïve 12345 日本語 🙂", "the&&& of%%% | to <|endoftext|>"]:
        assert other.encode(text, add_special_tokens=False).ids == bytepair.encode_text(encoding, text).tolist()


def test_a_sum_missed_during_a_trial_is_found_later():
    available = np.zeros(20, dtype=np.int64)
    available[[3, 5]] = 1
    index = packing.ExactComplements(available)
    assert index.find(13) is None
    assert index.find(8) == (5, 3)
