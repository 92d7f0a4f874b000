"""Runs: stretches of a text that repeat one passage over and over.

A text becomes a small grammar by recompression. In turns, each block of one repeated symbol and
each pair of neighbours from two halves of the alphabet becomes a new symbol, until no symbol
occurs twice. Equal passages are cut in the same places, but for their ends. So the symbols of a
few levels tell how far two places of a text read the same, without a suffix array.

A run of period q with at least 2q words holds two neighbouring multiples of q. These places, for
all q together, are only n log n in a text of n words; those with equal words are extended both
ways as far as the words repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_AT_ONCE = 1 << 17
PLACES_AT_ONCE = 1 << 20
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


@dataclass(frozen=True)
class Level:
    """Symbols, and how the level above groups them: the first position of each of its symbols
    (with the end added), and for each position the symbol above. ``blocks``: groups are blocks
    of one symbol, else pairs and single symbols."""

    symbols: np.ndarray
    starts: np.ndarray
    above: np.ndarray
    blocks: bool

    def mirrored(self) -> Level:
        starts = len(self.symbols) - self.starts[::-1]
        return Level(self.symbols[::-1], starts, len(starts) - 2 - self.above[::-1], self.blocks)


class Grammar:
    """The recompressed form of a sequence of integers from 0 without gaps. Its first and last
    symbol must occur nowhere else."""

    def __init__(self, levels: list[Level]):
        self._levels = levels

    @classmethod
    def of(cls, symbols: np.ndarray) -> Grammar:
        levels, halves = [], np.random.default_rng(0)
        distinct = int(symbols.max()) + 1
        while distinct < len(symbols):
            heads = np.concatenate(([True], symbols[1:] != symbols[:-1]))
            blocks = not heads.all()
            if not blocks:
                half = halves.integers(0, 2, distinct, dtype=np.int8)[symbols]
                turns = half[1:] - half[:-1]
                heads[1:] = turns != (1 if (turns > 0).sum() >= (turns < 0).sum() else -1)
            starts = np.append(np.flatnonzero(heads), len(symbols))
            sizes = np.diff(starts)
            second = sizes if blocks else np.where(sizes == 2, symbols[starts[1:] - 1] + 1, 0)
            names = symbols[starts[:-1]] * (int(second.max()) + 1) + second
            levels.append(Level(symbols, starts, np.cumsum(heads) - 1, blocks))
            found, symbols = np.unique(names, return_inverse=True)
            distinct = len(found)
        return cls(levels)

    @cached_property
    def backwards(self) -> Grammar:
        """The grammar of the sequence read from its end."""
        return Grammar([level.mirrored() for level in self._levels])

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For how many symbols the sequence reads the same from ``a`` and from ``b``, which
        must differ, for arrays of places."""
        x, y = a.copy(), b.copy()
        going, stopped = np.arange(len(a)), []
        for level in self._levels:  # up, as long as both read the same
            i, j = x[going], y[going]
            up_i, up_j = level.above[i], level.above[j]
            inside = (level.starts[up_i] != i) | (level.starts[up_j] != j)
            left_i, left_j = level.starts[up_i + 1] - i, level.starts[up_j + 1] - j
            same = level.symbols[i] == level.symbols[j]
            step = np.where(inside & same, np.minimum(left_i, left_j), 0)
            stops = inside & (~same | (left_i != left_j))
            i, j = i + step, j + step
            x[going], y[going] = np.where(stops, i, level.above[i]), np.where(stops, j, level.above[j])
            stopped.append(going[stops])
            going = going[~stops]
        for level, earlier in zip(reversed(self._levels), reversed(stopped)):  # down to where they differ
            i, j = level.starts[x[going]], level.starts[y[going]]
            step = level.symbols[i] == level.symbols[j]
            if level.blocks:
                ends = level.starts[x[going] + 1] - i, level.starts[y[going] + 1] - j
                step = step * np.minimum(*ends)
            x[going], y[going] = i + step, j + step
            going = np.concatenate((going, earlier))
        return x - a


def _repeats(symbols: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places with the same symbol a period later, and these periods, in groups: of each period
    only its multiples."""
    places, periods, n = [], [], 0
    for period in range(1, longest + 1):
        grid = symbols[::period]
        found = np.flatnonzero(grid[1:] == grid[:-1]) * period
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), period))
            n += len(found)
        if n and (n >= PLACES_AT_ONCE or period == longest):
            yield np.concatenate(places), np.concatenate(periods)
            places, periods, n = [], [], 0
    if n:
        yield np.concatenate(places), np.concatenate(periods)


def _shortest_periods(runs: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) in order, with only the shortest period of each stretch."""
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    return runs[new]


def runs_of(symbols: np.ndarray, longest: int, least: int) -> np.ndarray:
    """All runs of at least ``least`` symbols and two periods, none longer than ``longest``, as
    rows (start, end, period). A run cannot be extended on either side, and its period is the
    shortest that it has. ``symbols`` as for ``Grammar``."""
    grammar, last = Grammar.of(symbols), len(symbols) - 1
    found = np.empty((0, 3), dtype=np.int64)
    for places, periods in _repeats(symbols, longest):
        ahead = grammar.common(places, places + periods)
        behind = grammar.backwards.common(last - places, last - places - periods) - 1
        rows = np.stack((places - behind, places + periods + ahead, periods), axis=1)
        long = rows[:, 1] - rows[:, 0] >= np.maximum(2 * periods, least)
        found = _shortest_periods(np.concatenate((found, rows[long])))
    return found


def _texts_with_runs(texts: list[list[bytes]], least: int) -> Iterator[tuple[list[dict], str]]:
    """The runs of each text, given as words, and the text without repetitions. Texts are put
    one after another, with a symbol of its own before each and after the last."""
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for text in texts for w in text], dtype=np.int64)
    sizes = np.array([len(text) for text in texts])
    borders = np.concatenate(([0], np.cumsum(sizes)))
    symbols = np.insert(words, borders, len(numbers) + np.arange(len(borders)))
    first = borders[:-1] + np.arange(len(texts)) + 1
    runs = runs_of(symbols, int(sizes.max(initial=0)) // 2, least)
    cuts = np.searchsorted(runs[:, 0], np.append(first, len(symbols)))
    for text, start, a, b in zip(texts, first, cuts, cuts[1:]):
        own = runs[a:b] - [start, start, 0]
        order = np.lexsort((own[:, 2], own[:, 0]))
        changes = np.zeros(len(text) + 1, dtype=np.int64)
        np.add.at(changes, own[:, 0] + own[:, 2], 1)
        np.add.at(changes, own[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(changes)[:-1] == 0).tolist() if b > a else range(len(text))
        rows = [{"start": s, "length": e - s, "period": p} for s, e, p in own[order].tolist()]
        yield rows, b" ".join([text[k] for k in kept]).decode()


def run_finder(least: int = 12) -> Callable[[Column | str], Column]:
    """A column function from texts to a struct of ``runs`` and ``collapsed``.

    Words are what ASCII white space separates. ``runs`` has the start (word number from 0),
    length and period in words of every run of at least ``least`` words and two periods, by
    start, then period. ``collapsed`` is the text with single spaces and without the words that
    any run repeats: those behind its first period. A null or empty text, or one of white space,
    has no runs and is empty.
    """

    @F.arrow_udf(f"struct<runs: {RUNS}, collapsed: string>")
    def find(texts: pa.Array) -> pa.Array:
        runs, collapsed, group, size = [], [], [], 0
        for k, text in enumerate(texts, 1):
            group.append((text.as_py() or "").encode().split())
            size += len(group[-1])
            if size >= WORDS_AT_ONCE or k == len(texts):
                for found, rest in _texts_with_runs(group, least):
                    runs.append(found)
                    collapsed.append(rest)
                group, size = [], 0
        row = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(row)), pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return find
