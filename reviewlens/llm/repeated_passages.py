"""Removing passages that an earlier document already has.

A window is a fixed number of consecutive words. Sending each window to the others that equal it
would send every word many times. Instead, a window goes where its smallest part (its minimiser)
sends it, and consecutive windows with the same minimiser travel as one piece of text. Equal
windows have equal minimisers, so they meet in one bucket, where sorting finds the first document
of each window exactly. Pieces whose minimiser no other document has need not travel at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import little_disk, written

# Words in the parts whose hashes are compared to find a window's minimiser.
PART_WORDS = 4
# A minimiser with more distinct pieces than this has its windows sorted by many tasks.
BUCKET_PIECES = 20_000
ROWS_AT_ONCE = 4096
NO_ID = (1 << 63) - 1


def piece_places(words: list[bytes], window: int, hashes: dict[bytes, int]) -> tuple[np.ndarray, ...]:
    """The windows of a text in pieces: arrays of the first word, the number of words and the
    minimiser of each piece. ``hashes`` keeps the hashes of words from call to call."""
    windows = len(words) - window + 1
    if windows < 1:
        return (np.empty(0, dtype=np.int64),) * 3
    width = min(PART_WORDS, window)
    for word in set(words).difference(hashes):
        hashes[word] = xxhash.xxh64_intdigest(word)
    each = np.array([hashes[word] for word in words], dtype=np.uint64)
    parts = np.zeros(len(words) - width + 1, dtype=np.uint64)
    for k in range(width):
        parts = (parts ^ each[k : k + len(parts)]) * np.uint64(0x9E3779B97F4A7C15)
        parts ^= parts >> np.uint64(29)
    seen = np.lib.stride_tricks.sliding_window_view(parts, window - width + 1)
    smallest = seen.argmin(axis=1) + np.arange(windows)
    starts = np.flatnonzero(np.diff(smallest, prepend=-1))
    return starts, np.diff(starts, append=windows) + window - 1, parts[smallest[starts]].view(np.int64)


def windows_of(piece: bytes, window: int) -> list[bytes]:
    """The windows of a piece, in order."""
    words = piece.split(b" ")
    return [b" ".join(words[k : k + window]) for k in range(len(words) - window + 1)]


def shared_pieces(texts: DataFrame, window: int) -> DataFrame:
    """The pieces of ``texts`` (``id``, ``row``, ``text``) whose minimiser occurs under several ids:
    ``id``, ``row``, ``minimiser``, ``start`` (number of the first word) and ``piece``, its words
    with single spaces."""

    @F.arrow_udf("array<struct<start: int, size: int, minimiser: bigint>>")
    def places(texts: pa.Array) -> pa.Array:
        hashes: dict[bytes, int] = {}
        found = [piece_places((text.as_py() or "").encode().split(), window, hashes) for text in texts]
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, dtype=np.int64)] * 3
        types = {"start": pa.int32(), "size": pa.int32(), "minimiser": pa.int64()}
        flat = pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(columns, types.values())], list(types))
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0] + [len(f[0]) for f in found]), pa.int32()), flat)

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array, starts: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = []
        for text, firsts, counts in zip(texts, starts.to_pylist(), sizes.to_pylist()):
            words = text.as_py().encode().split()
            rows.append([b" ".join(words[k : k + n]) for k, n in zip(firsts, counts)])
        return pa.array(rows, pa.list_(pa.binary()))

    all_places = written(texts.select("id", "row", places("text").alias("places")), "piece-places").select("id", "row", F.inline("places"))
    found = all_places.groupBy("minimiser").agg(F.min("id").alias("a"), F.max("id").alias("b"))
    shared = written(found.where(F.col("a") < F.col("b")).select("minimiser"), "shared-minimisers")
    wanted = all_places.join(shared, "minimiser").groupBy("id", "row").agg(
        F.collect_list(F.struct("start", "size", "minimiser")).alias("places")
    )
    pieces = F.arrays_zip("places.start", "places.minimiser", cut("text", "places.start", "places.size").alias("piece"))
    return texts.join(wanted, ["id", "row"]).select("id", "row", F.inline(pieces).alias("start", "minimiser", "piece"))


def _sort_buckets(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For rows (``minimiser``, ``print``, ``piece``, ``first``, ``last``) in order of the minimiser:
    the pieces with a window that an earlier document has, and the first document of each of
    their windows."""

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        found: list[tuple[int, int, list[int]]] = []
        for minimiser, bucket in groupby(rows, key=itemgetter(0)):
            pieces = [row[1:] for row in bucket]
            if len(pieces) == 1 and pieces[0][2] == pieces[0][3]:
                continue  # one document has all of it
            firsts = [[0] * len(windows_of(piece, window)) for _, piece, _, _ in pieces]
            entries = sorted(
                (text, first, k, place)
                for k, (_, piece, first, _) in enumerate(pieces)
                for place, text in enumerate(windows_of(piece, window))
            )
            for _, equal in groupby(entries, key=itemgetter(0)):
                earliest = None
                for _, first, k, place in equal:
                    earliest = first if earliest is None else earliest
                    firsts[k][place] = earliest
            found += [(minimiser, p[0], f) for p, f in zip(pieces, firsts) if min(f) < p[3]]
            if len(found) >= ROWS_AT_ONCE:
                yield _found_rows(found)
                found = []
        if found:
            yield _found_rows(found)

    return sort


def _found_rows(found: list[tuple[int, int, list[int]]]) -> pa.RecordBatch:
    keys, prints, firsts = zip(*found)
    columns = [pa.array(keys, pa.int64()), pa.array(prints, pa.int64()), pa.array(firsts, pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, ["minimiser", "print", "firsts"])


def first_documents(pieces: DataFrame, window: int, bucket_pieces: int = BUCKET_PIECES) -> DataFrame:
    """``minimiser``, ``print`` and ``firsts``, the smallest ``id`` that has each window of the
    piece, for all pieces with a window that some document repeats from an earlier one.

    ``print`` is a hash of the piece, which tells it apart among those with its minimiser. Copies
    of a piece are merged before they travel. A bucket that still holds more than
    ``bucket_pieces`` is not sorted in one task: its windows are grouped one by one.
    """
    ids = F.min("id").alias("first"), F.max("id").alias("last")
    distinct = written(pieces.groupBy("minimiser", "print", "piece").agg(*ids), "passage-pieces")
    large = written(distinct.groupBy("minimiser").count().where(F.col("count") > bucket_pieces), "large-buckets")
    small = distinct.join(large, "minimiser", "left_anti")
    sorted_ = small.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(
        _sort_buckets(window), "minimiser bigint, print bigint, firsts array<bigint>"
    )
    if large.isEmpty():
        return sorted_

    @F.arrow_udf("array<binary>")
    def windows(pieces: pa.Array) -> pa.Array:
        return pa.array([windows_of(piece, window) for piece in pieces.to_pylist()], pa.list_(pa.binary()))

    single = written(
        distinct.join(large, "minimiser", "left_semi").select(
            "minimiser", "print", "first", "last", F.posexplode(windows("piece")).alias("place", "window")
        ),
        "single-windows",
    )
    earliest = written(single.groupBy("window").agg(F.min("first").alias("earliest")), "first-windows")
    known = single.join(earliest, "window").where(F.col("earliest") < F.col("last"))
    places = F.array_sort(F.collect_list(F.struct("place", "earliest")))
    return sorted_.union(
        known.groupBy("minimiser", "print").agg(places.alias("places")).select(
            "minimiser", "print", _by_place("places").alias("firsts")
        )
    )


def _by_place(places: str):
    """An array with ``earliest`` at each ``place``, and null at places without one."""
    found = F.map_from_entries(places)
    last = F.element_at(places, -1)["place"]
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.try_element_at(found, k))


def _repeated_starts(pieces: DataFrame, firsts: DataFrame) -> DataFrame:
    """For each ``id`` and ``row``, the ``starts`` of its windows that a document with a smaller id has."""
    starts = F.filter(
        F.transform("firsts", lambda first, k: F.when(first < F.col("id"), F.col("start") + k)), lambda x: x.isNotNull()
    )
    found = pieces.join(firsts, ["minimiser", "print"]).select("id", "row", starts.alias("starts")).where(F.size("starts") > 0)
    return found.groupBy("id", "row").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"))


def remove_repeated(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
    bucket_pieces: int = BUCKET_PIECES,
) -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``n_words``, ``n_removed`` and ``kept``, the
    text with single spaces and without each word of a window that a document with a smaller id
    has too, wherever it stands there.

    Words are what ASCII white space separates. All windows are judged on the texts as given.
    Ids are integers; rows with equal ids take nothing from each other, and null ids come after
    all others. The rows of ``docs`` are read three times, and told apart by id and a hash of the
    text. Null, empty and short texts have no window and keep their words.
    """
    id_ = F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id")
    texts = docs.select(
        F.col(id_col).alias("given"), id_, F.xxhash64(text_col).alias("row"), F.col(text_col).alias("text")
    )
    with little_disk(docs.sparkSession):
        pieces = shared_pieces(texts, window)
        pieces = written(pieces.withColumn("print", F.xxhash64("piece")), "document-pieces")
        firsts = written(first_documents(pieces, window, bucket_pieces), "repeated-pieces")
        by_row = written(_repeated_starts(pieces, firsts), "repeated-windows")

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, kept: string>")
    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        rows = []
        for text, gone in zip(texts, starts):
            words = (text.as_py() or "").encode().split()
            if not gone.is_valid:
                rows.append((len(words), 0, b" ".join(words).decode()))
                continue
            changes = np.zeros(len(words) + 1, dtype=np.int64)
            at = gone.values.to_numpy(zero_copy_only=False)
            np.add.at(changes, at, 1)
            np.add.at(changes, at + window, -1)
            kept = np.flatnonzero(np.cumsum(changes)[:-1] == 0).tolist()
            rows.append((len(words), len(words) - len(kept), b" ".join([words[k] for k in kept]).decode()))
        n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_words", "n_removed", "kept"])

    found = texts.join(by_row, ["id", "row"], "left").select(F.col("given").alias(id_col), remove.asNondeterministic()("text", "starts").alias("found"))
    return found.select(id_col, "found.n_words", "found.n_removed", "found.kept")
