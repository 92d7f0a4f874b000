"""Token counts of texts under a unigram model, without tokenizing every word again.

The best way to divide a word into pieces is built from the best ways to divide its beginnings,
which words share. So the distinct words are put in order, which makes them a trie: each word is
a path that leaves the path of the word before it where the two begin to differ. Only what comes
after that place is computed, and the number of pieces is kept where a word ends.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from itertools import chain

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.bytepair import read_bytes

SPACE = "▁"  # how the vocabulary writes a space
RANK_OFFSET = 1000
TEXTS_AT_ONCE = 1000
_PARTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


def piece_scores(model_file: bytes) -> dict[str, float]:
    """Log probabilities of the pieces of a sentencepiece vocabulary.

    Such a file ranks its pieces by merge order, frequent ones first. The first merges mostly
    live on inside longer pieces, so frequency falls slowly at first and then as Zipf's law
    says: the piece of rank r gets a probability in proportion to 1 / (r + ``RANK_OFFSET``).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=model_file)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (k + RANK_OFFSET) for k in range(len(ids))))
    ranked = sorted(ids, key=lambda i: (-model.get_score(i), i))
    return {model.id_to_piece(i): -math.log(k + RANK_OFFSET) - total for k, i in enumerate(ranked)}


class PieceTrie:
    """Numbers of pieces of words, by the log probability of each piece.

    A word is divided in the likeliest way; of equally likely ones, that with fewest pieces
    counts. A character that no piece has costs a piece for each of its bytes. The counts of up
    to ``most`` words are remembered from one call to the next.
    """

    def __init__(self, scores: dict[str, float], most: int = 500_000):
        self._scores, self._most = scores, most
        self._tails = {piece[k:] for piece in scores for k in range(len(piece))}
        self._byte = min(scores.values(), default=0.0) - 1
        self._ends: dict[str, int] = {}

    def pieces(self, words: Iterable[str]) -> dict[str, int]:
        """The number of pieces of each word, and of others that came before."""
        distinct = set(words)
        if len(self._ends) + len(distinct) > self._most:
            self._ends = {}
        tails, scores = self._tails, self._scores
        best, counts, before = [0.0], [0], ""  # for each beginning of the word
        for word in sorted(distinct.difference(self._ends)):
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :], counts[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top, count = -math.inf, 0
                start = end - 1
                piece = word[start]
                if piece not in scores:
                    size = len(piece.encode("utf-8", "replace"))
                    top, count = best[start] + size * self._byte, counts[start] + size
                while piece in tails:
                    score = scores.get(piece)
                    if score is not None:
                        score += best[start]
                        if score > top or score == top and counts[start] + 1 < count:
                            top, count = score, counts[start] + 1
                    if not start:
                        break
                    start -= 1
                    piece = word[start:end]
                best.append(top)
                counts.append(count)
            self._ends[word], before = counts[-1], word
        return self._ends

    def count(self, texts: list[str | None]) -> list[int]:
        """Pieces in whole texts; an empty or null one has none. As the vocabulary expects, a
        space is put first. No piece reaches from a word over the space behind it."""
        parts = [_PARTS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        ends = self.pieces(chain.from_iterable(parts))
        return [sum(map(ends.__getitem__, words)) for words in parts]


def counter(spark: SparkSession, model_path: str):
    """A column function from texts to token counts by the vocabulary at ``model_path``."""
    shared = spark.sparkContext.broadcast(piece_scores(read_bytes(spark, model_path)))
    tries: list[PieceTrie] = []

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        if not tries:  # one for each task
            tries.append(PieceTrie(shared.value))
        groups = (texts.slice(at, TEXTS_AT_ONCE).to_pylist() for at in range(0, len(texts), TEXTS_AT_ONCE))
        return pa.array([n for group in groups for n in tries[0].count(group)], pa.int64())

    return count
