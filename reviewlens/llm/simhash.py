"""Near duplicates by SimHash fingerprints of 64 bits.

Fingerprints within a few bits of each other are found by the general pigeonhole principle. The
bits are divided into parts, and each part gets a threshold of its own; if the thresholds add up
to the maximum distance less the number of parts plus one, two fingerprints within that distance
must be within the threshold of at least one part. A threshold of -1 leaves a part out. Every
fingerprint asks for all values within the threshold of its own parts, and what it meets is
verified on all 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.components import component_labels
from reviewlens.llm.storage import checkpointed, free_name, written

BITS = 64
SHINGLES_AT_ONCE = 1 << 16
# What sending one probe through the shuffle costs, in comparisons of two fingerprints.
PROBE_COST = 10


def fingerprint_of(text: str | None, words: int) -> int:
    """SimHash of the ``words``-word shingles of ``text``, as a signed 64-bit integer.

    A-Z count as a-z, words are what ASCII white space separates, repeated shingles count each
    time, and a text with fewer words is one shingle. A bit is 1 if over half the shingle
    hashes (XXH64, seed 42) have it. A text without a word, or a null one, has fingerprint 0.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    joined, width = b" ".join(found), min(words, len(found))
    ends = np.cumsum([len(word) + 1 for word in found])
    starts = np.concatenate(([0], ends[:-1]))[: len(found) - width + 1].tolist()
    ends = (ends[width - 1 :] - 1).tolist()
    votes = np.zeros(BITS, dtype=np.int64)
    for k in range(0, len(starts), SHINGLES_AT_ONCE):
        spans = zip(starts[k : k + SHINGLES_AT_ONCE], ends[k : k + SHINGLES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64
        )
    return int(np.packbits(votes * 2 > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column | str, words: int) -> Column:
    """The fingerprint of a text column as a bigint; see ``fingerprint_of``."""

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint_of(t.as_py(), words) for t in texts], pa.int64())

    return simhash(text)


def bits_together(prints: DataFrame) -> np.ndarray:
    """64 x 64 counts of how many fingerprints (column ``print``) have both bits set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            total += bits.T.astype(np.float32) @ bits.astype(np.float32)
        i, j = np.triu_indices(BITS)
        columns = [pa.array(i), pa.array(j), pa.array(total[i, j].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["i", "j", "n"])

    pairs = prints.select("print").mapInArrow(count, "i bigint, j bigint, n bigint")
    total = np.zeros((BITS, BITS))
    for row in pairs.groupBy("i", "j").agg(F.sum("n").alias("n")).collect():  # 2080 rows
        total[row["i"], row["j"]] = total[row["j"], row["i"]] = row["n"]
    return total


def correlated_parts(together: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """The 64 bits in ``parts`` groups of nearly equal size, correlated bits in one group:
    then the groups are nearly independent of each other and each filters on its own."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    linked = np.abs(together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(linked, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        group = [max(sorted(free), key=lambda b: linked[b, sorted(free)].sum())]
        free.discard(group[0])
        while len(group) < BITS * (k + 1) // parts - BITS * k // parts:
            group.append(max(sorted(free), key=lambda b: linked[b, group].sum()))
            free.discard(group[-1])
        groups.append(sorted(group))
    return groups


@dataclass(frozen=True)
class Part:
    """A group of bits with its threshold; -1 leaves it out."""

    bits: tuple[int, ...]
    threshold: int

    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """All changes of at most ``threshold`` bits of the part, no change first."""
        sizes = range(self.threshold + 1)
        return [_signed(sum(1 << b for b in c)) for k in sizes for c in combinations(self.bits, k)]


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def _values_within(width: int, threshold: int) -> int:
    return sum(math.comb(width, k) for k in range(threshold + 1))


def allocate(
    groups: list[list[int]], meetings: list[int], n: int, distance: int
) -> tuple[float, list[int]]:
    """The cheapest thresholds for ``groups``, and their cost, by dynamic programming.

    ``meetings`` has the number of fingerprint pairs that agree on each whole group. Within a
    threshold, as many more are expected as there are values to ask for.
    """
    best = {0: (0.0, [])}
    for group, met in zip(groups, meetings):
        following: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance + 1):
                asked = _values_within(len(group), t)
                more = cost + asked * (n * PROBE_COST + met)
                if used + t + 1 not in following or more < following[used + t + 1][0]:
                    following[used + t + 1] = (more, [*chosen, t])
        best = following
    return best[distance + 1]


def plan_parts(prints: DataFrame, distance: int) -> list[Part]:
    """The division of bits and the thresholds that promise the fewest probes and candidates,
    among 2 to ``distance + 1`` parts, measured on all distinct fingerprints."""
    n = prints.count()
    together = bits_together(prints)
    divisions = [correlated_parts(together, n, k) for k in range(2, max(distance, 1) + 2)]
    groups = [group for division in divisions for group in division]
    keys = F.array(*[F.col("print").bitwiseAND(F.lit(Part(tuple(g), 0).mask())) for g in groups])
    shared = prints.select(F.posexplode(keys)).groupBy("pos", "col").count()
    pairs = F.sum(F.col("count").cast("double") * (F.col("count") - 1) / 2)
    met = {r["pos"]: r["met"] for r in shared.groupBy("pos").agg(pairs.alias("met")).collect()}
    meetings = iter([met.get(k, 0) for k in range(len(groups))])
    plans = []
    for division in divisions:
        cost, thresholds = allocate(division, [next(meetings) for _ in division], n, distance)
        plans.append((cost, [Part(tuple(g), t) for g, t in zip(division, thresholds)]))
    return [p for p in min(plans, key=lambda plan: plan[0])[1] if p.threshold >= 0]


def near_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (``a`` < ``b``) of distinct fingerprints (column ``print``) that differ in at most
    ``distance`` bits. None is missed; a pair can come more than once."""
    parts = plan_parts(prints, distance)

    def entries(k: int, part: Part, threshold: int) -> Column:
        value = F.col("print").bitwiseAND(F.lit(part.mask()))
        flips = F.lit(Part(part.bits, threshold).flips()).cast("array<bigint>")
        return F.transform(
            flips, lambda flip: F.struct(F.lit(k).alias("part"), value.bitwiseXOR(flip).alias("key"))
        )

    keys = F.concat(*[entries(k, part, 0) for k, part in enumerate(parts)])
    asked = F.concat(*[entries(k, part, part.threshold) for k, part in enumerate(parts)])
    have = prints.select(F.col("print").alias("b"), F.inline(keys))
    want = prints.select(F.col("print").alias("a"), F.inline(asked))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return (
        want.join(have, (want["part"] == have["part"]) & (want["key"] == have["key"]) & (F.col("a") < F.col("b")) & near)
        .select("a", "b")
    )


def near_duplicates(
    docs: DataFrame, words: int, distance: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``print`` (its fingerprint) and ``component_id``, the
    smallest id among all documents that chains of near fingerprints connect to it.

    Documents with equal fingerprints are always connected, those without a word among them.
    Ids may be of any type that has an order; null ids count only if a group has no other.
    """
    prints = written(docs.select(id_col, fingerprint(text_col, words).alias("print")), "fingerprints")
    groups = checkpointed(prints.groupBy("print").agg(F.min(id_col).alias("first")))
    labels = component_labels(near_pairs(groups, distance))
    labelled = checkpointed(groups.join(labels.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first", F.coalesce("label", "print").alias("label")
    ))
    # From a checkpoint, the join below is between two tables, and Spark can split a large group.
    smallest = checkpointed(labelled.groupBy("label").agg(F.min("first").alias("component_id")))
    components = checkpointed(labelled.join(smallest, "label").select("print", "component_id"))
    return prints.join(components, "print").select(id_col, "print", "component_id")


def one_of_each(docs: DataFrame, words: int, distance: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row kept of each group of near duplicates: the smallest id, nulls last.

    Rows are told apart by their place in the table, so repeated ids do no harm.
    """
    row = free_name(docs, "row")
    docs = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    order = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col(row).alias("row"))
    found = near_duplicates(docs.select(order.alias("place"), F.col(text_col).alias("text")), words, distance, "place", "text")
    kept = found.where(F.col("place") == F.col("component_id")).select(F.col("place.row").alias(row))
    return docs.join(kept, row, "left_semi").drop(row)
