"""Allow and block lists for URLs, by host and path prefix.

A list may be far longer than a rule table usually is, so most URLs are settled without a join:
the listed keys are entered in a blocked Bloom filter, which is small enough to broadcast, and
only URLs that may be listed meet the list itself, which removes the filter's false positives.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import checkpointed, free_name

# A block is 8 words of 32 bits; a key sets one bit in each word of one block. The lower bits of
# a key's hash choose the block, five bits further up choose the bit of each word.
WORDS, BLOCK_BITS, BIT_BITS = 8, 24, 5
KEYS_PER_BLOCK = 16


def host_of(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower
    case; empty for a null URL or one without ``://``."""
    host = F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty as for ``host_of``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def _word(h: Column, word: int) -> Column:
    """The bit that a key with hash ``h`` sets in one word of its block, as a 32-bit integer."""
    place = F.shiftrightunsigned(h, BLOCK_BITS + BIT_BITS * word).bitwiseAND(F.lit((1 << BIT_BITS) - 1))
    return F.call_function("shiftleft", F.lit(1), place.cast("int"))


def blocked_filter(keys: DataFrame, max_blocks: int = 1 << 20) -> np.ndarray:
    """The Bloom filter of ``keys`` (column ``key``): one row of ``WORDS`` words per block.

    Spark combines the bits of each block; only blocks come to the driver. There are at most
    ``max_blocks`` of 32 bytes. A list too long for them makes more false positives, never a
    wrong result.
    """
    blocks, n = 1, keys.count()
    while blocks < max_blocks and blocks * KEYS_PER_BLOCK < n:
        blocks *= 2
    h = F.xxhash64("key")
    words = [F.bit_or(_word(h, w)).alias(f"w{w}") for w in range(WORDS)]
    rows = keys.groupBy(h.bitwiseAND(F.lit(blocks - 1)).alias("block")).agg(*words).toArrow()
    table = np.zeros((blocks, WORDS), dtype=np.uint32)
    at = rows["block"].to_numpy()
    for w in range(WORDS):
        table[at, w] = rows[f"w{w}"].to_numpy().astype(np.int32).view(np.uint32)
    return table


def may_contain(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each key hash may be in the filter; true for every key that is."""
    hashes = hashes.astype(np.uint64)
    block = table[(hashes & np.uint64(len(table) - 1)).astype(np.int64)]
    shifts = np.arange(WORDS, dtype=np.uint64) * np.uint64(BIT_BITS) + np.uint64(BLOCK_BITS)
    bits = (hashes[:, None] >> shifts & np.uint64((1 << BIT_BITS) - 1)).astype(np.uint32)
    return (block >> bits & np.uint32(1)).all(axis=1)


def candidate_keys(host: str, path: str, host_lengths: list[int], path_lengths: list[int]) -> list[str]:
    """Keys that a list would have for a URL: its host and each parent domain that is as long as
    some listed host, with each beginning of the path that is as long as some listed path."""
    size = len(host)
    hosts = [host[size - n :] for n in host_lengths if n == size or n < size and host[size - n - 1] == "."]
    return [h + path[:n] for h in hosts for n in path_lengths if n <= len(path)]


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for each row.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    where the URL's path begins with the rule's. The longest rule (host and path together)
    wins, of equally long ones that with the longer host, of the same rule given twice the
    smaller verdict. ``rule`` is the winner's host and path; without one it is null and the
    verdict is ``default``: the URL is not listed. Null URLs have an empty host and path.

    Existing columns called like the new ones are replaced.
    """
    listed = rules.select(
        F.concat("host", "path").alias("key"), F.char_length("host").alias("host_chars"),
        F.char_length("path").alias("path_chars"), F.col("verdict").alias("listed_verdict"),
    ).where(F.col("key").isNotNull())
    lengths = [sorted(r[0] for r in listed.select(c).distinct().collect()) for c in ("host_chars", "path_chars")]
    table = pages.sparkSession.sparkContext.broadcast(blocked_filter(listed.select("key")))

    @F.arrow_udf("array<string>")
    def listed_perhaps(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        keys = [candidate_keys(h.as_py(), p.as_py(), *lengths) for h, p in zip(hosts, paths)]
        hashes = [xxhash.xxh64_intdigest(k, 42) for row in keys for k in row]  # Spark's xxhash64
        passed = iter(may_contain(table.value, np.array(hashes, dtype=np.uint64)).tolist())
        return pa.array([[k for k in row if next(passed)] for row in keys], pa.list_(pa.string()))

    hits = free_name(pages, "hits")
    judged = pages.withColumns({"host": host_of(url_col), "path": path_of(url_col)}).drop("rule", "verdict")
    # Marked as not deterministic so that Spark keeps it apart from the expressions that use it.
    judged = judged.withColumn(hits, listed_perhaps.asNondeterministic()("host", "path"))
    unlisted = F.size(hits) == 0
    clean = judged.where(unlisted).withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    maybe = judged.where(~unlisted)
    asked = maybe.select("host", "path", F.explode(hits).alias("key")).distinct()
    longest = F.struct(F.char_length("key"), "host_chars")
    winner = F.max_by(F.struct(F.col("key").alias("rule"), "listed_verdict"), longest)
    rules_once = listed.groupBy("key", "host_chars").agg(F.min("listed_verdict").alias("listed_verdict"))
    found = asked.join(rules_once, "key").groupBy("host", "path").agg(winner.alias("winner"))
    found = checkpointed(found.select("host", "path", "winner.rule", F.col("winner.listed_verdict").alias("verdict")))
    exact = maybe.join(found, ["host", "path"], "left").withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    return clean.drop(hits).unionByName(exact.drop(hits))
