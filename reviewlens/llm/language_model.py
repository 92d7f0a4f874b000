"""Scoring texts by a word language model.

The model predicts each word from the two before. Frequent words have vectors of their own, and
the more text there is to learn from, the more words have. Any other word is known by the byte that
it ends with, and has its share among the words of that ending. The end of a text is a word, too.

It is a log-bilinear neural model: the vectors of the words before add up, and their products with
the vectors of the words that may follow are the logits. To keep that cheap with many words, a
word's group is predicted first, then the word among those of its group. Spark tasks train on all
learning texts, each from the same model, and what they learned is averaged after each pass.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import written

END = b"\n"  # never a word, since words hold no white space
ENDINGS = 129  # symbols of other words: the last byte, all bytes above ASCII together
ENTRIES_AT_ONCE = 400_000

VECTOR = 24
NOISE = 8  # drawn words and groups for each true one
STEP, RATE = 8192, 0.2
CONTEXTS_AT_ONCE = 1 << 16
# A pass over the texts is repeated while it lowers the loss on texts left out by this share, until the
# model has learned from so many words. Small corpora are gone over several times within a pass.
LEAST_GAIN, ENOUGH_WORDS, WORDS_IN_PASS = 0.005, 3_000_000, 1_000_000
LEFT_OUT = 32  # one text in so many, by its hash, measures the loss


def tokens_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z as a-z, then one ``END``."""
    return [*(text or "").encode().lower().split(), END]


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token`` and ``n`` over the whole column ``text``. Each task adds up what it reads and
    passes counts on whenever it holds ``ENTRIES_AT_ONCE`` tokens."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                counts.update(tokens_of(text.as_py()))
                if len(counts) >= ENTRIES_AT_ONCE:
                    yield _table(counts)
                    counts = Counter()
        yield _table(counts)

    def _table(counts: Counter) -> pa.RecordBatch:
        columns = [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["token", "n"])

    return texts.select("text").mapInArrow(count, "token binary, n bigint").groupBy("token").agg(F.sum("n").alias("n"))


def vocabulary_size(total: int) -> int:
    """How many words have vectors of their own when ``total`` words are there to learn from."""
    return ceil(4 * total**0.4)


class Symbols(dict):
    """Numbers of the words that have vectors, and of the endings of all others. Frequent ones
    come first, so that those of one group are about equally frequent."""

    def __init__(self, words: dict[bytes, int], endings: dict[int, int]):
        """From how often each word, and other words with each ending, occur."""
        counts = [(n, word, -1) for word, n in words.items()] + [(endings.get(e, 0), b"", e) for e in range(ENDINGS)]
        counts.sort(key=lambda x: (-x[0], x[1:]))
        super().__init__({word: k for k, (_, word, ending) in enumerate(counts) if ending < 0})
        self.counts = np.array([n for n, _, _ in counts], dtype=np.float64)
        self.ending = np.full(len(counts), -1)
        self.of_ending = [0] * ENDINGS
        for k, (_, _, ending) in enumerate(counts):
            self.ending[k] = ending
            if ending >= 0:
                self.of_ending[ending] = k

    def __missing__(self, word: bytes) -> int:
        return self.of_ending[min(word[-1], ENDINGS - 1)]

    def of(self, tokens: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, tokens), dtype=np.int64, count=len(tokens))

    def contexts(self, tokens: list[bytes]) -> np.ndarray:
        """For each token a row: the two symbols before it and its own. Before a text stands
        its end."""
        padded = np.concatenate(([self[END]] * 2, self.of(tokens)))
        return np.lib.stride_tricks.sliding_window_view(padded, 3)


@dataclass(frozen=True)
class Bilinear:
    """``weights`` has a row for each symbol as the one before last, then as the last, then as the
    next one, then for each group of next ones. Groups are ``size`` symbols in a row. The last
    number of a row is the bias; the one after is the sum of squared slopes, which sets how far the
    row still moves. ``share`` is that of each symbol among all."""

    weights: np.ndarray
    share: np.ndarray
    size: int

    @classmethod
    def new(cls, counts: np.ndarray) -> Bilinear:
        """Vectors near zero, so that only the counts matter at first."""
        n, size = len(counts), ceil(len(counts) ** 0.5)
        share = (counts + 0.5) / (counts + 0.5).sum()
        groups = np.add.reduceat(share, np.arange(0, n, size))
        weights = np.random.default_rng(0).normal(0, 0.1, (3 * n + len(groups), VECTOR + 2))
        weights[: 2 * n, VECTOR] = 0.5  # the two vectors before add up to one times the bias
        weights[2 * n :, VECTOR] = np.log(np.concatenate([share / np.repeat(groups, size)[:n], groups]))
        weights[:, -1] = 1e-8
        return cls(weights.astype(np.float32), share, size)

    def before(self, contexts: np.ndarray) -> np.ndarray:
        return self.weights[contexts[:, 0], :-1] + self.weights[len(self.share) + contexts[:, 1], :-1]

    def logs(self, contexts: np.ndarray) -> np.ndarray:
        """Log10 chance of the last symbol of each row after the two others. The chances of all
        symbols after the same two add up to one."""
        n, out = len(self.share), np.empty(len(contexts))
        for at in range(0, len(contexts), CONTEXTS_AT_ONCE):
            part = contexts[at : at + CONTEXTS_AT_ONCE]
            vectors, group = self.before(part), part[:, 2] // self.size
            logs = _log_share(vectors @ self.weights[3 * n :, :-1].T, group)
            order = np.argsort(group, kind="stable")
            for mine in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
                first = group[mine[0]] * self.size
                members = self.weights[2 * n + first : 2 * n + min(first + self.size, n), :-1]
                logs[mine] += _log_share(vectors[mine] @ members.T, part[mine, 2] - first)
            out[at : at + len(part)] = logs / np.log(10)
        return out

    def learn(self, contexts: np.ndarray, rng: np.random.Generator, steps: np.ndarray) -> None:
        """Changes ``weights`` by noise-contrastive estimation: to tell true groups, and true words
        among those of their group, from ``NOISE`` times as many drawn by their overall frequency.
        Adds to ``steps`` how often each row changed.

        Instead of single draws, each group and word counts by how often it would be drawn."""
        n, weights = len(self.share), self.weights
        groups = np.add.reduceat(self.share, np.arange(0, n, self.size))
        noise = np.concatenate([self.share / np.repeat(groups, self.size)[:n], groups]) * NOISE
        noise = noise.astype(np.float32)
        order = rng.permutation(len(contexts))

        def change(rows, slopes: np.ndarray) -> None:
            weights[rows, -1] += (slopes**2).mean(axis=1)
            weights[rows, :-1] -= RATE * slopes / np.sqrt(weights[rows, -1:])
            steps[rows] += 1

        for at in range(0, len(order), STEP):
            part = contexts[order[at : at + STEP]]
            part = part[np.argsort(part[:, 2])]
            group, vectors = part[:, 2] // self.size, self.before(part)
            changes, slopes = _contrast(vectors, weights[3 * n :, :-1], noise[n:], group)
            change(slice(3 * n, None), changes)
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(part)]
            for start, end in zip(cuts, cuts[1:]):
                first = int(group[start]) * self.size
                last = min(first + self.size, n)
                members = slice(2 * n + first, 2 * n + last)
                changes, more = _contrast(
                    vectors[start:end], weights[members, :-1], noise[first:last], part[start:end, 2] - first
                )
                slopes[start:end] += more
                change(members, changes)
            slopes[:, -1] = 0  # the place of the bias stays
            rows = np.concatenate([part[:, 0], n + part[:, 1]])
            by_row = np.argsort(rows, kind="stable")
            rows = rows[by_row]
            firsts = np.flatnonzero(np.diff(rows, prepend=-1))
            change(rows[firsts], np.add.reduceat(slopes[by_row % len(part)], firsts, axis=0))


def _contrast(
    vectors: np.ndarray, others: np.ndarray, noise: np.ndarray, true: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the noise-contrastive loss for ``others`` and for ``vectors``, of which each goes
    with the one of ``others`` that ``true`` names. ``noise``: how often each of these is drawn."""
    chances = 1 / (1 + noise * np.exp(-(vectors @ others.T)))
    each = np.arange(len(vectors))
    found = chances[each, true]
    chances *= noise
    chances[each, true] += found - 1
    return chances.T @ vectors, chances @ others


def _log_share(logits: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Log of the chosen one's share in each row of exponentials."""
    logits -= logits.max(axis=1, keepdims=True)
    return logits[np.arange(len(logits)), chosen] - np.log(np.exp(logits).sum(axis=1))


ROWS_IN_PART = 4096


def _context_groups(batches: Iterator[pa.RecordBatch], symbols: Symbols) -> Iterator[np.ndarray]:
    """The contexts of whole texts, many at once."""
    waiting, size = [], 0
    for batch in batches:
        for text in batch.column(0):
            waiting.append(symbols.contexts(tokens_of(text.as_py())))
            size += len(waiting[-1])
            if size >= 4 * CONTEXTS_AT_ONCE:
                yield np.concatenate(waiting)
                waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


def one_pass(texts: DataFrame, symbols: Symbols, model: Bilinear, repeats: int) -> Bilinear:
    """``model`` after tasks have learned from all ``texts``. A row of its weights changes by the
    mean of what the tasks changed, each weighted by how often it did."""
    shared = texts.sparkSession.sparkContext.broadcast((symbols, model))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, old = shared.value
        own, rng = replace(old, weights=old.weights.copy()), np.random.default_rng(1)
        steps = np.zeros(len(own.weights), dtype=np.float32)
        for contexts in _context_groups(batches, symbols):
            for _ in range(repeats):
                own.learn(contexts, rng, steps)
        if steps.any():
            changed = np.column_stack([(own.weights - old.weights) * steps[:, None], steps]).astype(np.float64)
            yield from _parts(enumerate(changed[at : at + ROWS_IN_PART] for at in range(0, len(changed), ROWS_IN_PART)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[part] = sums.get(part, 0) + np.frombuffer(values.as_py()).reshape(-1, VECTOR + 3)
        yield from _parts(sums.items())

    def _parts(parts) -> Iterator[pa.RecordBatch]:
        for part, values in parts:
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "sums": [values.tobytes()]})

    schema = "part int, sums binary"
    found = texts.mapInArrow(learn, schema).repartition("part").mapInArrow(add, schema).collect()
    shared.destroy()
    weights = model.weights.copy()
    for part, values in found:
        sums = np.frombuffer(values).reshape(-1, VECTOR + 3)
        weights[part * ROWS_IN_PART :][: len(sums)] += sums[:, :-1] / np.maximum(sums[:, -1:], 1)
    return replace(model, weights=weights)


def loss(texts: DataFrame, symbols: Symbols, model: Bilinear) -> float:
    """Minus the mean log10 chance of a symbol in ``texts``; 0 if there are none."""
    shared = texts.sparkSession.sparkContext.broadcast((symbols, model))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        symbols, model = shared.value
        for contexts in _context_groups(batches, symbols):
            yield pa.RecordBatch.from_pydict({"logs": [float(model.logs(contexts).sum())], "n": [len(contexts)]})

    logs, n = texts.mapInArrow(add, "logs double, n bigint").agg(F.sum("logs"), F.sum("n")).first()
    shared.destroy()
    return -logs / n if n else 0.0


def train(texts: DataFrame, symbols: Symbols) -> Bilinear:
    """Model of the column ``text``, learned in passes over all texts but the few that measure
    the loss."""
    total = int(symbols.counts.sum())
    model = Bilinear.new(symbols.counts)
    left_out = F.coalesce(F.xxhash64("text") % LEFT_OUT == 0, F.lit(False))
    texts = texts.select("text")
    # A task with few texts learns little that lasts, so a small corpus is learned in few tasks.
    learning = texts.where(~left_out).coalesce(1 + total // WORDS_IN_PASS)
    measuring = texts.where(left_out)
    repeats = max(1, min(8, WORDS_IN_PASS // max(total, 1)))
    lowest, learned = loss(measuring, symbols, model), 0
    while total and learned < ENOUGH_WORDS:
        following = one_pass(learning, symbols, model, repeats)
        now, learned = loss(measuring, symbols, following), learned + repeats * total
        if now > lowest:
            break
        gain, lowest, model = lowest - now, now, following
        if gain <= LEAST_GAIN * lowest:
            break
    return model


@dataclass(frozen=True)
class WordModel:
    """``counts`` of the known frequent words; for each symbol that is an ending, ``sizes``: its
    training tokens and distinct words plus one, and 1 for each other symbol."""

    symbols: Symbols
    bilinear: Bilinear
    counts: dict[bytes, int]
    sizes: np.ndarray


SCORED = (
    "n_tokens bigint, n_known bigint, base_sum double, symbol_score double, rest_sum double, "
    "rare array<struct<token: binary, times: int>>"
)
NAMES = ["n_tokens", "n_known", "base_sum", "symbol_score", "rest_sum", "rare"]
TYPES = [
    pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64(),
    pa.list_(pa.struct([("token", pa.binary()), ("times", pa.int32())])),
]


def _score(texts: list[str | None], model: WordModel) -> list[tuple]:
    symbols, tokens = model.symbols, [tokens_of(t) for t in texts]
    contexts = np.concatenate([symbols.contexts(t) for t in tokens])
    logs = model.bilinear.logs(contexts) - np.log10(model.sizes)[contexts[:, 2]]
    scores = np.add.reduceat(logs, np.cumsum([0, *map(len, tokens[:-1])]))
    return [(len(t), *_counted(t, model, float(score))) for t, score in zip(tokens, scores)]


def _counted(tokens: list[bytes], model: WordModel, score: float) -> tuple:
    known, base, rest, rare = 0, 0.0, 0.0, []
    for token, times in Counter(tokens).items():
        n = model.counts.get(token)
        if n is None:
            rare.append({"token": token, "times": times})
        else:
            known += times
            base += times * log10(n + 1)
            if token not in model.symbols:
                rest += times * log10(n + 1)
    return known, base, score, rest, rare


def _some_texts(batch: pa.RecordBatch, characters: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` in slices of 500 at most that hold few characters or a single text."""
    first, size = 0, 0
    for at, length in enumerate(pc.utf8_length(batch.column(1)).fill_null(0).to_pylist()):
        if at > first and (at - first == 500 or size + length > characters):
            yield batch.slice(first, at - first)
            first, size = at, 0
        size += length
    if first < batch.num_rows:
        yield batch.slice(first)


def score_texts(
    docs: DataFrame, learning: DataFrame, kept_counts: int = 100_000, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probabilities of every text of ``docs``, learned from the texts of ``learning``.

    Columns: ``id_col``; ``n_tokens``; ``n_known``, tokens that the training texts have;
    ``train_tokens``; ``base_score``, by word counts with one added to each and to an unknown
    word; ``score``, by the model. Null texts count as empty: the end alone. One row for each
    row of ``docs``.

    The ``kept_counts`` most frequent tokens, or all that have vectors if those are more, are looked
    up where a text is read. The others leave the task with their row's number and meet their
    counts in a join.
    """
    spark = docs.sparkSession
    learning = learning.select(F.col(text_col).alias("text"))
    counts = written(count_tokens(learning), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    own = vocabulary_size(total)
    end_first = F.desc(F.col("token") == F.lit(END))
    top = counts.orderBy(end_first, F.desc("n"), "token").limit(max(kept_counts, own + 1)).collect()
    known = {bytes(r["token"]): r["n"] for r in top}
    words = {END: known.get(END, 0)} | {bytes(r["token"]): r["n"] for r in top[: own + 1]}
    # All words less those with vectors, by ending.
    ending = F.least(F.conv(F.hex(F.substring("token", -1, 1)), 16, 10).cast("int"), F.lit(ENDINGS - 1))
    tokens, kinds = Counter(), Counter()
    for row in counts.groupBy(ending.alias("e")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        tokens[row["e"]], kinds[row["e"]] = row["n"], row["kinds"]
    for word, n in words.items():
        tokens[min(word[-1], ENDINGS - 1)] -= n
        kinds[min(word[-1], ENDINGS - 1)] -= n > 0
    symbols = Symbols(words, tokens)
    sizes = np.array([1 if e < 0 else 1 + tokens[e] + kinds[e] for e in symbols.ending.tolist()], dtype=np.float64)
    shared = spark.sparkContext.broadcast(WordModel(symbols, train(learning, symbols), known, sizes))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _some_texts(batch):
                rows = _score(part.column(1).to_pylist(), shared.value)
                columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), TYPES)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["id", *NAMES])

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = scored.mapInArrow(score, f"id {id_type}, {SCORED}").withColumn("row", F.monotonically_increasing_id())
    scored = written(scored, "token-scores")

    rare = scored.select("row", F.inline("rare")).join(counts, "token")
    more = (F.log10(F.col("n") + 1) * F.col("times")).alias("sum")
    sums = rare.groupBy("row").agg(F.sum("times").alias("times"), F.sum(more).alias("sum"))
    joined = scored.drop("rare").join(sums, "row", "left").na.fill(0, ["times", "sum"])
    smoothed = F.lit(float(np.log10(total + distinct + 1)))
    return joined.select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.col("times")).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("base_sum") + F.col("sum") - F.col("n_tokens") * smoothed).alias("base_score"),
        (F.col("symbol_score") + F.col("rest_sum") + F.col("sum")).alias("score"),
    )

