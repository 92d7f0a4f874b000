"""Similarity digests: texts that share passages share features, wherever the passages stand.

A feature is a window of 8 bytes, so that short texts have several, too. Each window is ranked by how rare its entropy is in the whole
corpus, and the rarest window of every neighbourhood is selected, so equal passages select equal
windows. The windows go, in order, into a chain of small Bloom filters; two digests are compared
by the bits that their filters have in common beyond chance.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 8
LEVELS = 1000
# Windows of nearly one repeated byte say nothing about a text and come last.
LEAST_LEVEL = 100
FILTER_BITS, FILTER_FEATURES, BITS_PER_FEATURE = 2048, 160, 5
BYTES_AT_ONCE = 1 << 19

# c * log2(c) for c equal bytes, in whole 2**-20 parts, so that sums are exact in any order.
_TERMS = np.array([round(c * np.log2(c) * 2**20) if c else 0 for c in range(WINDOW + 2)], dtype=np.int64)
_STEPS = np.diff(_TERMS)
_MIXERS = np.array([0x9E3779B97F4A7C15 * (2 * k + 1) % 2**64 for k in range(WINDOW // 8 + 1)], dtype=np.uint64)


def entropy_levels(data: np.ndarray) -> np.ndarray:
    """Byte entropy of each window of ``data``, from 0 to ``LEVELS``.

    The sum over the counts of a window changes by one term when a byte enters and by another
    when one leaves; both depend on how often that byte occurs nearby.
    """
    before, after = np.zeros(len(data), dtype=np.uint8), np.zeros(len(data), dtype=np.uint8)
    for gap in range(1, WINDOW):
        same = (data[gap:] == data[:-gap]).view(np.uint8)
        before[gap:] += same
        after[:-gap] += same
    entered, left = np.cumsum(_STEPS[before]), np.cumsum(_STEPS[after])
    sums = entered[WINDOW - 1 :].copy()
    sums[1:] -= left[: len(sums) - 1]
    return LEVELS - (sums * LEVELS) // _TERMS[WINDOW]


def selected_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """First bytes of the selected windows of the texts at ``starts`` to ``ends`` in ``data``,
    which has ``WINDOW`` other bytes before and after them all. Of every ``WINDOW`` windows in
    a row, the one of lowest rank is selected, the first of equal ones. Windows that reach over
    the end of a text do not count, and keep those of two texts out of one row."""
    inside = np.zeros(len(data) + 1, dtype=np.int64)
    np.add.at(inside, starts, 1)
    np.add.at(inside, np.maximum(ends - WINDOW + 1, starts), -1)
    outside = np.cumsum(inside) == 0
    none, found = np.iinfo(np.int64).max, [np.empty(0, dtype=np.int64)]
    for at in range(0, len(data) - 2 * WINDOW + 2, BYTES_AT_ONCE):
        part = data[at : at + BYTES_AT_ONCE + 2 * WINDOW - 2]
        keys = ranks[entropy_levels(part)] << 40 | np.arange(len(part) - WINDOW + 1)
        keys[outside[at : at + len(keys)]] = none
        span = 1
        while span < WINDOW:
            keys = np.minimum(keys[:-span], keys[span:])
            span *= 2
        best = keys[np.flatnonzero(np.diff(keys, prepend=-1))]
        found.append((best[best != none] & ((1 << 40) - 1)) + at)
    return np.unique(np.concatenate(found))


def digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    """The digest of each text: its Bloom filters, one after another.

    ``ranks`` has the rank of each entropy level. A text shorter than a window is one feature,
    and an empty text has one empty filter.
    """
    out, first = [], 0
    while first < len(texts):  # as many texts at once as fit, one at least
        last, size = first + 1, len(texts[first])
        while last < len(texts) and size + len(texts[last]) <= BYTES_AT_ONCE:
            size += len(texts[last])
            last += 1
        out += _digests(texts[first:last], ranks)
        first = last
    return out


def _digests(texts: list[bytes], ranks: np.ndarray) -> list[bytes]:
    data = np.frombuffer(b"".join([bytes(WINDOW), *texts, bytes(WINDOW)]), dtype=np.uint8)
    ends = np.cumsum([len(t) for t in texts]) + WINDOW
    starts = ends - [len(t) for t in texts]
    at = selected_windows(data, starts, ends, ranks)
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)[at]
    owners = np.searchsorted(ends, at, "right")
    short = np.array([k for k, t in enumerate(texts) if 0 < len(t) < WINDOW], dtype=np.int64)
    if len(short):
        padded = np.frombuffer(b"".join(texts[k].ljust(WINDOW, b"\0") for k in short), dtype=np.uint8)
        windows = np.concatenate([windows, padded.reshape(-1, WINDOW)])
        owners = np.concatenate([owners, short])
        order = np.argsort(owners, kind="stable")
        windows, owners = windows[order], owners[order]
    hashes = (np.ascontiguousarray(windows).view("<u8") * _MIXERS[:-1]).sum(axis=1, dtype=np.uint64)
    hashes = (hashes ^ hashes >> np.uint64(32)) * _MIXERS[-1]
    hashes ^= hashes >> np.uint64(29)
    counts = np.bincount(owners, minlength=len(texts))
    filters = np.maximum(-(-counts // FILTER_FEATURES), 1)
    firsts = np.cumsum(filters) - filters
    place = np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]
    own = firsts[owners] + place // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), dtype=np.uint8)
    for k in range(BITS_PER_FEATURE):
        bits[own, (hashes >> np.uint64(11 * k) & np.uint64(FILTER_BITS - 1)).astype(np.int64)] = 1
    packed = np.packbits(bits, axis=1)
    return [packed[a : a + n].tobytes() for a, n in zip(firsts.tolist(), filters.tolist())]


def likeness(a: bytes, b: bytes) -> float:
    """From 0 to 1: the share of bits that the filters of the shorter digest have in common with
    the filters of the other that are most like them, less what chance explains. Equal digests
    have likeness 1."""
    if a == b:
        return 1.0
    few, many = sorted(
        (np.unpackbits(np.frombuffer(x, np.uint8).reshape(-1, FILTER_BITS // 8), axis=1).astype(np.float32) for x in (a, b)),
        key=len,
    )
    n, m = few.sum(axis=1), many.sum(axis=1)
    if not n.any() or not m.any():
        return 0.0
    chance = np.outer(n, m) / FILTER_BITS
    least = np.minimum(n[:, None], m[None, :])
    shared = np.where(least > chance, (few @ many.T - chance) / np.maximum(least - chance, 1e-6), 0)
    return float(np.clip((shared.max(axis=1) * n).sum() / n.sum(), 0, 1))


def rarity_ranks(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Ranks of the entropy levels by how many windows of all texts have them, rarest first.
    Only the number of windows of each level comes to the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LEVELS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                data = np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8)
                for at in range(0, len(data) - WINDOW + 1, BYTES_AT_ONCE):
                    levels = entropy_levels(data[at : at + BYTES_AT_ONCE + WINDOW - 1])
                    total += np.bincount(levels, minlength=LEVELS + 1)
        level = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(level), pa.array(total[level])], ["level", "n"])

    counted = docs.select(text_col).mapInArrow(count, "level bigint, n bigint")
    total = np.zeros(LEVELS + 1, dtype=np.int64)
    for row in counted.groupBy("level").agg(F.sum("n").alias("n")).collect():
        total[row["level"]] = row["n"]
    total[:LEAST_LEVEL] = np.iinfo(np.int64).max
    ranks = np.empty(LEVELS + 1, dtype=np.int64)
    ranks[np.argsort(total, kind="stable")] = np.arange(LEVELS + 1)
    return ranks


def edited(text: str, following: str) -> str:
    """``text`` with its last quarter of code points replaced by the first as many of
    ``following``, or by all of it."""
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def with_following(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` in ranges of the numeric ``id_col``, one range in a partition and in order.

    Columns ``range``, ``guest``, ``id``, ``text``: the last row of each range is a guest, the
    first row of the next range (after the last: of the first), so that a task sees what
    follows each of its own rows. Null ids come first; rows with equal ids are ordered by
    their texts. Texts are shuffled once.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    place = rows.select("id", F.coalesce(F.col("id").cast("double"), F.lit(float("-inf"))).alias("place"))
    shares = [k / ranges for k in range(1, ranges)]
    cuts = place.where("id is not null").agg(F.percentile_approx("place", shares or [0.5], 10000)).first()[0] or [0.0]
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    bucket = Bucketizer(splits=splits, inputCol="place", outputCol="range")
    located = lambda df: bucket.transform(
        df.withColumn("place", F.coalesce(F.col("id").cast("double"), F.lit(float("-inf"))))
    ).withColumn("range", F.col("range").cast("int")).drop("place")
    firsts = located(rows.select("id")).groupBy("range").agg(
        F.min(F.struct(F.col("id").isNotNull().alias("named"), "id")).alias("first")
    ).orderBy("range").collect()  # a row for each range
    before = [(firsts[k - 1]["range"], r["first"]["id"]) for k, r in enumerate(firsts)]
    schema = f"range int, first {rows.schema['id'].dataType.simpleString()}"
    heads = F.broadcast(spark.createDataFrame(before, schema))
    guests = rows.join(heads, F.col("id").eqNullSafe(F.col("first"))).select(
        "range", F.lit(True).alias("guest"), "id", "text"
    )
    own = located(rows).select("range", F.lit(False).alias("guest"), "id", "text")
    order = ["range", "guest", F.col("id").asc_nulls_first(), F.xxhash64("text"), "text"]
    return own.union(guests).repartitionById(ranges, F.col("range")).sortWithinPartitions(*order)


COMPARED = (
    "n_chars bigint, text_after_edit string, digest string, edited_digest string, near_edited double, near_next double"
)


def compare_with_edits(docs: DataFrame, ranks: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's digest, that of its text with the last quarter replaced from the next
    document, and their likeness; also its likeness to the next document.

    Columns: ``id_col``, ``n_chars``, ``text_after_edit``, ``digest`` and ``edited_digest`` in
    Base64, ``near_edited``, ``near_next``. Null texts count as empty. One row for each row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    id_type = docs.schema[id_col].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last row so far: its next one is not known yet
        for rows in _small_groups(batches):
            pairs = list(zip([waiting, *rows], rows)) if waiting else list(zip(rows, rows[1:]))
            waiting = rows[-1]
            pairs = [(a, b) for a, b in pairs if not a[1] and a[0] == b[0]]
            if pairs:
                yield _compared(pairs, shared.value)

    schema = f"id {id_type}, {COMPARED}"
    return with_following(docs, id_col, text_col).mapInArrow(compare, schema).withColumnRenamed("id", id_col)


def _small_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[list[tuple]]:
    rows, size = [], 0
    for batch in batches:
        for row in zip(*(column for column in batch.columns)):
            rows.append(tuple(x.as_py() for x in row))
            size += len(rows[-1][3])
            if size >= BYTES_AT_ONCE:
                yield rows
                rows, size = [], 0
    if rows:
        yield rows


def _compared(pairs: list[tuple[tuple, tuple]], ranks: np.ndarray) -> pa.RecordBatch:
    texts = [a[3] for a, _ in pairs] + [pairs[-1][1][3]]
    follow = [b[3] for _, b in pairs]
    changed = [edited(a, b) for a, b in zip(texts, follow)]
    own = digests([t.encode() for t in texts], ranks)
    # A range ends inside a group only where its guest follows, which is not a text of ``pairs``.
    after = [own[k + 1] if follow[k] is texts[k + 1] else digests([follow[k].encode()], ranks)[0] for k in range(len(pairs))]
    other = digests([t.encode() for t in changed], ranks)
    written = lambda x: base64.b64encode(x).decode()
    columns = [
        pa.array([a[2] for a, _ in pairs]), pa.array([len(a[3]) for a, _ in pairs], pa.int64()), pa.array(changed),
        pa.array(map(written, own[:-1])), pa.array(map(written, other)),
        pa.array([likeness(a, b) for a, b in zip(own, other)]), pa.array([likeness(a, b) for a, b in zip(own, after)]),
    ]
    names = ["id", *(field.split()[0] for field in COMPARED.split(", "))]
    return pa.RecordBatch.from_arrays(columns, names)
