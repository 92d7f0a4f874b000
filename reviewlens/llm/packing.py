"""Packing documents into token sequences of one size with as little padding as possible.

What fits together depends on lengths alone, and there are at most ``capacity`` of them. So the
plan is made from the number of pieces of each length, however many pieces there are, and Spark
then places every piece by its length and its rank among the pieces of that length.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.llm.bytepair import token_count
from reviewlens.llm.storage import free_name, written


class ExactComplements:
    """Finds one, two or three available lengths that add up to a given gap.

    Availability only shrinks, so a sum that was not found once is never searched again.
    """

    def __init__(self, available: np.ndarray):
        self.available = available
        self._hopeless = (set(), set())

    def find(self, gap: int) -> tuple[int, ...] | None:
        """Longest parts first, since short pieces are the easiest to place later."""
        if gap == 0:
            return ()
        if self.available[gap] > 0:
            return (gap,)
        return self._pair(gap) or self._triple(gap)

    def _pair(self, gap: int, trial: bool = False) -> tuple[int, ...] | None:
        """``trial``: a count is lowered for now, so a failure says nothing about later."""
        if gap in self._hopeless[0]:
            return None
        long = np.arange(gap - 1, (gap + 1) // 2 - 1, -1)
        need = np.where(long * 2 == gap, 2, 1)
        fits = (self.available[long] >= need) & (self.available[gap - long] >= need)
        if not fits.any():
            if not trial:
                self._hopeless[0].add(gap)
            return None
        first = int(long[fits.argmax()])
        return (first, gap - first)

    def _triple(self, gap: int) -> tuple[int, ...] | None:
        if gap in self._hopeless[1]:
            return None
        for first in np.flatnonzero(self.available[: max(gap - 1, 0)])[::-1].tolist():
            if not self._pair(gap - first):
                continue
            self.available[first] -= 1
            rest = self._pair(gap - first, trial=True)
            self.available[first] += 1
            if rest:
                return (first, *rest)
        self._hopeless[1].add(gap)
        return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """How to fill sequences from ``counts`` pieces of each length: (lengths, how many such
    sequences). Every piece is used exactly once.

    Exact fills can use up the short pieces that the gaps of later sequences need. So plans with
    exact fills down to several lengths are made, and the one with the fewest sequences counts;
    it never has more than best fit alone.
    """
    available = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        available[length] = n
    shortest = [capacity * k // 16 for k in (0, 4, 8, 10, 12, 14, 15, 16)]
    plans = [_exact_then_best_fit(available.copy(), capacity, length) for length in shortest]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _exact_then_best_fit(
    available: np.ndarray, capacity: int, shortest: int
) -> list[tuple[tuple[int, ...], int]]:
    """From the longest length down to above ``shortest``, pieces are joined by up to three others
    that fill the rest exactly, as many times as the counts allow. What is left goes, longest
    first, into the sequence with the smallest gap that it fits."""
    index, plan = ExactComplements(available), []
    for longest in range(capacity, shortest, -1):
        while available[longest] > 0:
            available[longest] -= 1
            others = index.find(capacity - longest)
            available[longest] += 1
            if others is None:
                break
            lengths = (longest, *others)
            uses = Counter(lengths)
            times = min(int(available[x]) // k for x, k in uses.items())
            for x, k in uses.items():
                available[x] -= times * k
            plan.append((lengths, times))
    return plan + _best_fit(available, capacity)


def _best_fit(available: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    open_by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in np.flatnonzero(available)[::-1].tolist():
        left = int(available[length])
        while left:
            gap = min((g for g, groups in open_by_gap.items() if groups and g >= length), default=None)
            if gap is None:
                per_sequence = capacity // length
                full, rest = divmod(left, per_sequence)
                for copies, times in ((per_sequence, full), (rest, 1)):
                    if copies and times:
                        open_by_gap[capacity - copies * length].append(((length,) * copies, times))
                left = 0
            else:
                lengths, times = open_by_gap[gap].pop()
                used = min(times, left)
                if times > used:
                    open_by_gap[gap].append((lengths, times - used))
                open_by_gap[gap - length].append(((*lengths, length), used))
                left -= used
    return [group for groups in open_by_gap.values() for group in groups]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length, first rank, first sequence, offset), sorted: piece ``r`` of a length goes
    to the last row whose first rank is at most ``r``, ``r - first rank`` sequences on."""
    rows, ranks, sequence = [], Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 4)


def cut_documents(
    docs: DataFrame, encode: Callable[[Column | str], Column], end_id: int, capacity: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Token pieces of every document: ``id_col``, ``piece`` (from 0), ``start`` and ``length``
    in tokens, and the packed ``ids``.

    Each document ends with ``end_id``, so a null or empty text is one piece of one token. A
    document longer than ``capacity`` is cut so that all pieces but the first are full.
    """
    end = F.lit(np.array([end_id], dtype="<u4").tobytes())
    tokens = docs.select(F.col(id_col), F.concat(encode(text_col), end).alias("ids")).withColumn(
        "total", token_count("ids")
    )
    head = F.pmod(F.col("total") - 1, F.lit(capacity)) + 1
    last = F.floor((F.col("total") - 1) / capacity).cast("int")
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(head + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, head).otherwise(F.lit(capacity))
    return (
        tokens.withColumn("piece", F.explode(F.sequence(F.lit(0), last)))
        .withColumn("start", start.cast("bigint"))
        .withColumn("length", length.cast("bigint"))
        .select(
            id_col, "piece", "start", "length",
            F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
        )
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (any columns, with a ``length`` from 1 to ``capacity``) with two more:
    ``sequence_id`` from 0 without gaps, and ``offset``, the piece's place in that sequence.

    Pieces are ranked within the part of the table that holds them, and parts are put one after
    another, so a length that most pieces share is still ranked by many tasks. Repeated rows
    are separate pieces. An empty table gives an empty table.
    """
    part, n, before = (free_name(pieces, x) for x in ("part", "n", "before"))
    pieces = written(pieces.withColumn(part, F.spark_partition_id()), "pieces")
    counts = pieces.groupBy("length", part).agg(F.count("*").alias(n))
    totals = counts.groupBy("length").agg(F.sum(n).alias(n)).collect()  # a row for each length
    slots = _slots(plan_sequences({r["length"]: r[n] for r in totals}, capacity))
    shared = pieces.sparkSession.sparkContext.broadcast(slots)

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        rows = shared.value
        span = int(rows[:, 1].max()) + 1 if len(rows) else 1
        ranks = np.minimum(ranks.to_numpy(zero_copy_only=False), np.iinfo(np.int64).max)
        lengths = lengths.to_numpy(zero_copy_only=False)
        at = np.searchsorted(rows[:, 0] * span + rows[:, 1], lengths * span + np.minimum(ranks, span - 1), "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(rows[at, 2] + ranks - rows[at, 1]), pa.array(rows[at, 3])],
            ["sequence_id", "offset"],
        )

    earlier = Window.partitionBy("length").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", part, F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(before))
    columns = [c for c in pieces.columns if c != part]
    own = Window.partitionBy("length", part).orderBy(F.xxhash64(*columns))
    ranked = pieces.withColumn(n, F.row_number().over(own)).join(starts, ["length", part])
    placed = ranked.withColumn(n, place("length", F.col(before) + F.col(n) - 1))
    return placed.select(*columns, f"{n}.sequence_id", f"{n}.offset")
