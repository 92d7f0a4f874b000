import os

import numpy as np
import pytest

from reviewlens.llm import bytepair

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
# The pattern as the vocabulary's description states it.
STATED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Made-up texts with every kind of white space, marks and long runs.
TEXTS = [
    None, "", " ", "It's  we'll\n\n  done.\t", "naïve café 12345 <|endoftext|> 日本語 🙂🙂", "\x1c!\x1c a\x85b ",
    "x" * 5000, " " * 5000 + "y", "a b\n" * 3000, "the&&& of%%% | to",
]


@pytest.fixture(scope="module")
def plain():
    import tiktoken

    encoding = bytepair.encoding_of(open(RANKS, "rb").read())
    return tiktoken.Encoding(
        "stated", pat_str=STATED_PATTERN, mergeable_ranks=encoding._mergeable_ranks, special_tokens={}
    )


def test_ids_match_the_library_and_decode_to_the_text(spark, plain):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "id int, text string")
    encode, decode = bytepair.encoder(spark, RANKS), bytepair.decoder(spark, RANKS)
    rows = df.select("text", encode("text").alias("ids")).select(
        "text", "ids", decode("ids").alias("back"), bytepair.token_count("ids").alias("n")
    ).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        want = plain.encode_ordinary(row["text"] or "")
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert row["n"] == len(want)
        assert bytes(row["back"]) == (row["text"] or "").encode()


@pytest.mark.parametrize("size", [1, 2, 7, 100])
def test_cutting_long_texts_changes_no_id(plain, size):
    for text in TEXTS:
        parts = list(bytepair.safe_parts(text or "", size))
        assert "".join(parts) == (text or "")
        assert [i for p in parts for i in plain.encode_ordinary(p)] == plain.encode_ordinary(text or "")


def test_half_a_character_decodes_to_its_bytes(spark, plain):
    ids = plain.encode_ordinary("🙂")
    df = spark.createDataFrame([(np.array(ids[:1], "<u4").tobytes(),), (None,)], "ids binary")
    back = [r[0] for r in df.select(bytepair.decoder(spark, RANKS)("ids")).collect()]
    assert bytes(back[0]) == plain.decode_bytes(ids[:1]) and back[1] is None
