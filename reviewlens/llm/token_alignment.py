"""Which tokens of one vocabulary stand for which tokens of another, over a whole corpus.

Both token sequences of a text cover the same bytes. Where a token of each ends at one byte, the
text is cut, so the tokens fall into groups. Mostly a group has one token on each side: then the
two arrays of ends agree at a constant shift of their indexes. Such stretches are skipped in
steps of doubling length. Only where they stop is a group worked out token by token; behind it
the shift is a new one. Many texts are put end to end and aligned at once: the end of a text is an
end of both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bytepair import encode_text, encoding_of, read_bytes
from reviewlens.llm.storage import little_disk, written

LINKS = "links: array<struct<a: int, b: int, n: int>>"
# Bytes of text that are aligned at once, unless a single text is longer.
BYTES_AT_ONCE = 1 << 20
# Linked pairs whose counts are sent to every task, those of most documents first.
SENT_PAIRS = 250_000


def equal_stretch(a: list[int], b: list[int], i: int, j: int) -> int:
    """For how many items ``a`` from ``i`` equals ``b`` from ``j``: in steps of doubling length
    while whole steps agree, then of halving length, and the last few one by one."""
    most, step = min(len(a) - i, len(b) - j), 8
    end = i + most
    start, shift = i, j - i
    while i < end and a[i : i + step] == b[i + shift : i + shift + step]:
        i += step
        step *= 2
    while i < end and step > 8:
        step //= 2
        if a[i : i + step] == b[i + shift : i + shift + step]:
            i += step
    while i < end and a[i] == b[i + shift]:
        i += 1
    return min(i, end) - start


def aligned_groups(a: list[int], b: list[int]) -> list[tuple[int, int, int]]:
    """Groups of two ascending lists of token ends with the same last end, as (first of ``a``,
    first of ``b``, one-to-one groups from there), or with 0 for a group of another form, which
    reaches to where the next entry begins."""
    found, i, j = [], 0, 0
    while i < len(a):
        same = equal_stretch(a, b, i, j)
        if same:
            found.append((i, j, same))
            i, j = i + same, j + same
            if i == len(a):
                break
        found.append((i, j, 0))
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        i, j = i + 1, j + 1
    return found


class Aligner:
    """Aligns a byte-level vocabulary (a tiktoken rank file) with a sentencepiece model."""

    def __init__(self, rank_file: bytes, model_file: bytes):
        import sentencepiece

        self._a = encoding_of(rank_file)
        self._b = sentencepiece.SentencePieceProcessor(model_proto=model_file)
        self._sizes_a = np.array([len(self._a.decode_single_token_bytes(k)) for k in range(self._a.n_vocab)])
        self._bytes_b = [
            bytes([int(piece[3:-1], 16)]) if self._b.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in enumerate(map(self._b.id_to_piece, range(len(self._b))))
        ]
        self._sizes_b = np.array(list(map(len, self._bytes_b)))
        # Ids as text in eight bytes: up to seven digits from the lowest byte on, the rest is 0.
        self._digits = np.arange(max(len(self._sizes_a), len(self._sizes_b))).astype("S8").view("<u8")

    def tokens(self, text: str | None) -> tuple[Sequence[int], Sequence[int]]:
        """Ids of both vocabularies for the text with a space before it; none for a null or
        empty text, or if the second vocabulary's tokens do not spell these bytes. Those of the
        first always do."""
        if text:
            b = self._b.encode(text, num_threads=1)
            if b"".join(map(self._bytes_b.__getitem__, b)) == b" " + text.encode():
                return encode_text(self._a, f" {text}"), b
        return [], []

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """For each text its numbers of tokens, groups and links, its groups, and its linked ids
        with how often each pair occurs."""
        ids_a, ids_b = zip(*map(self.tokens, texts))
        n_a, n_b = (np.array(list(map(len, ids))) for ids in (ids_a, ids_b))
        a = np.concatenate(ids_a, dtype=np.int64, casting="unsafe")
        b = np.fromiter(chain.from_iterable(ids_b), np.int64, n_b.sum())
        ends_a, ends_b = self._sizes_a[a].cumsum(), self._sizes_b[b].cumsum()

        entries = aligned_groups(ends_a.tolist(), ends_b.tolist())
        entries = np.fromiter(chain.from_iterable(entries), np.int64, 3 * len(entries)).reshape(-1, 3)
        size = np.maximum(entries[:, 2], 1)
        inside = np.arange(size.sum()) - np.repeat(size.cumsum() - size, size)
        first_a, first_b = (np.repeat(first, size) + inside for first in entries[:, :2].T)
        next_a, next_b = (np.append(first, len(ids))[1:] for first, ids in ((first_a, a), (first_b, b)))
        n_groups = np.diff(np.searchsorted(first_a, np.append(0, n_a.cumsum())))

        groups = self._written(a, b, first_a, first_b, next_a, next_b, n_b.cumsum()[n_b > 0] - 1)
        groups = [next(groups) if n else "" for n in n_b.tolist()]
        # A token is linked to the one that has its last byte. Where both end there, that is one link.
        open_b = np.delete(np.arange(len(b)), next_b - 1)
        link_a = np.append(np.arange(len(a)), np.searchsorted(ends_a, ends_b[open_b]))
        link_b = np.append(np.searchsorted(ends_b, ends_a), open_b)
        text = np.repeat(np.arange(len(texts)), n_a)[link_a]
        links = self._counted(text, a[link_a], b[link_b], len(texts))
        numbers = [pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups, n_a + n_b - n_groups)]
        return [*numbers, pa.array(groups, pa.string()), links]

    def _written(self, a, b, first_a, first_b, next_a, next_b, last_b) -> Iterator[str]:
        """The groups of each text with tokens. Groups have the tokens from ``first`` to before
        ``next``; texts end with the tokens ``last_b``."""
        marks_a, marks_b = np.full(len(a), ord(",")), np.full(len(b), ord(","))
        marks_a[next_a - 1], marks_b[next_b - 1], marks_b[last_b] = ord("|"), ord(";"), ord("\n")
        cells = np.empty(len(a) + len(b), "<u8")
        for ids, marks, before, members in (
            (a, marks_a, first_b, next_a - first_a), (b, marks_b, next_a, next_b - first_b)
        ):
            place = np.arange(len(ids)) + np.repeat(before, members)
            cells[place] = self._digits[ids] | marks.astype("<u8") << np.uint64(56)
        return iter(cells.tobytes().translate(None, b"\0").decode("ascii").split("\n"))

    def _counted(self, text: np.ndarray, a: np.ndarray, b: np.ndarray, texts: int) -> pa.Array:
        """For each text its distinct pairs of ids, in order, with how often each occurs."""
        keys = np.sort((text * len(self._sizes_a) + a) * len(self._sizes_b) + b)
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        counts = np.diff(first, append=len(keys))
        rest, b = np.divmod(keys[first], len(self._sizes_b))
        text, a = np.divmod(rest, len(self._sizes_a))
        flat = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (a, b, counts)], ["a", "b", "n"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()), flat)


@lru_cache(maxsize=2)
def aligner_of(rank_file: bytes, model_file: bytes) -> Aligner:
    """The aligner of two vocabularies, made once for each Python process."""
    return Aligner(rank_file, model_file)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, as many at once as have ``BYTES_AT_ONCE`` in the last column."""
    reached = np.cumsum(pc.fill_null(pc.binary_length(batch.columns[-1]), 0).to_numpy(), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        most = (reached[start - 1] if start else 0) + BYTES_AT_ONCE
        end = max(start + 1, int(np.searchsorted(reached, most, "right")))
        yield batch.slice(start, end - start)
        start = end


def align_texts(docs: DataFrame, rank_path: str, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the text column replaced by: ``n_a`` and ``n_b`` tokens, ``n_groups``,
    ``n_links`` (pairs of tokens that share a byte), ``groups`` as text, and ``links``, each pair
    of linked ids with how often it occurs. The other columns must have other names.

    ``groups`` has the ids of each group, those of the first vocabulary before the bar:
    ``a1,a2|b1;a3|b2,b3``. Strings of special tokens are ordinary text. Null and empty texts, and
    those that the second vocabulary does not spell exactly, have no tokens.
    """
    spark = docs.sparkSession
    files = spark.sparkContext.broadcast((read_bytes(spark, rank_path), read_bytes(spark, model_path)))
    kept = docs.drop(text_col).schema
    columns_out = [*kept.names, "n_a", "n_b", "n_groups", "n_links", "groups", "links"]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = aligner_of(*files.value)
        for batch in batches:
            for part in _parts(batch):
                aligned = found.align(part.columns[-1].to_pylist())
                yield pa.RecordBatch.from_arrays(part.columns[:-1] + aligned, columns_out)

    names = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in kept)
    schema = f"{names}, n_a long, n_b long, n_groups long, n_links long, groups string, {LINKS}"
    return docs.select(*kept.names, text_col).mapInArrow(align, schema)


def _with_counts(links: DataFrame, known: DataFrame, sent_pairs: int) -> DataFrame:
    """``links`` joined with ``known`` by ``a`` and ``b``. Most links are of few pairs. These pairs,
    at most ``sent_pairs``, are sent to every task, so only links of the others are shuffled."""
    level = F.floor(F.log2("documents"))
    sizes = dict(known.groupBy(level).count().collect())  # one row for each power of two
    least, pairs = max(sizes, default=0) + 1, 0
    while least > 0 and pairs + sizes.get(least - 1, 0) <= sent_pairs:
        least -= 1
        pairs += sizes.get(least, 0)
    often = F.broadcast(known.where(level >= least))
    found = links.join(often, ["a", "b"])
    if not least:
        return found
    others = links.join(often, ["a", "b"], "left_anti")
    return found.unionByName(others.join(known.where(level < least), ["a", "b"]))


def align_corpus(
    docs: DataFrame, rank_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text",
    groups_as: Callable[[Column], Column] = lambda groups: groups, sent_pairs: int = SENT_PAIRS,
) -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``
    and ``groups`` as ``align_texts`` has them; ``n_best``, its links to the partner that most
    documents of the corpus have for the first vocabulary's token (several if they tie); and
    ``count_sum``, the numbers of documents that have each of its links, added up.

    Repeated rows count as documents of their own. ``groups_as`` is applied to ``groups`` before
    they are stored; they are several times as long as the texts.
    """
    with little_disk(docs.sparkSession):
        rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        texts = align_texts(rows, rank_path, model_path).withColumn("groups", groups_as(F.col("groups")))
        texts = written(texts, "aligned-texts")
        links = texts.select("row", F.inline("links"))
        counts = written(links.groupBy("a", "b").agg(F.count("*").alias("documents")), "linked-tokens")
        most = counts.groupBy("a").agg(F.max("documents").alias("most"))
        best = (F.col("documents") == F.col("most")).alias("best")
        known = written(counts.join(most, "a").select("a", "b", "documents", best), "best-links")
        sums = _with_counts(links, known, sent_pairs).groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
            F.sum(F.col("documents") * F.col("n")).alias("count_sum"),
        )
        sums = written(sums, "link-sums")
    found = texts.drop("links").join(sums, "row", "left").drop("row").withColumnRenamed("id", id_col)
    return found.fillna(0, ["n_best", "count_sum"])
