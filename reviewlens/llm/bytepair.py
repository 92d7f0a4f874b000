"""Byte-level BPE: texts to token ids and back.

Token ids travel as binary columns of little-endian unsigned 32-bit integers, four bytes a
token, which is also the layout training code memory-maps.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# The split pattern of the byte-level vocabularies this module reads, with possessive
# quantifiers: the same matches as 's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+
# |\s+(?!\S)|\s+ with less backtracking.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)

# Texts longer than this many characters are encoded in parts of at least this size.
PART_CHARS = 1 << 17
# The place between a character that no one reads as white space and a space or line feed. No
# match of the split pattern reaches across it or looks past it.
_SAFE_BREAK = re.compile(r"(?<=\S)(?=[ \n])")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """A whole small file (a vocabulary), by a local path or any address that Spark reads."""
    if "://" not in path:
        with open(path, "rb") as file:
            return file.read()
    return spark.read.format("binaryFile").load(path).select("content").first()[0]


def safe_parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` cut where no token can reach across, so that the ids of the parts, put
    together, are the ids of the text. Parts hold at least ``size`` characters and end at the
    next safe place; a text without one stays whole."""
    start = 0
    while len(text) - start > size:
        found = _SAFE_BREAK.search(text, start + size)
        if found is None:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


@lru_cache(maxsize=4)
def encoding_of(rank_file: bytes):
    """The tiktoken encoding of a rank file's content, without special tokens."""
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in rank_file.splitlines() if line)
    }
    return tiktoken.Encoding(
        "local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_text(encoding, text: str | None) -> np.ndarray:
    """Token ids of a whole text; none for a null or empty one."""
    parts = [encoding.encode_ordinary(part) for part in safe_parts(text or "")]
    return np.concatenate([np.array(ids, dtype="<u4") for ids in parts])


def encoder(spark: SparkSession, rank_path: str) -> Callable[[Column | str], Column]:
    """A column function from texts to packed ids, by the tiktoken rank file at ``rank_path``.

    No text is read as a special token. Null and empty texts give no ids (an empty binary).
    The rank file, of a few megabytes at most, is broadcast.
    """
    ranks = spark.sparkContext.broadcast(read_bytes(spark, rank_path))

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        encoding = encoding_of(ranks.value)
        return pa.array([encode_text(encoding, t.as_py()).tobytes() for t in texts], pa.binary())

    return encode


def decoder(spark: SparkSession, rank_path: str) -> Callable[[Column | str], Column]:
    """A column function from packed ids to the raw bytes they stand for.

    The bytes are not read as text: ids cut in the middle of a character decode as they are.
    Null ids give null.
    """
    ranks = spark.sparkContext.broadcast(read_bytes(spark, rank_path))

    @F.arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        encoding = encoding_of(ranks.value)
        ids = (None if x is None else np.frombuffer(x, "<u4").tolist() for x in packed.to_pylist())
        return pa.array([None if x is None else encoding.decode_bytes(x) for x in ids], pa.binary())

    return decode


def token_count(ids: Column | str) -> Column:
    """Number of tokens in packed ids."""
    return F.shiftright(F.octet_length(ids), 2).cast("bigint")
