"""Count the tokens of a unigram tokenizer without making them.

A unigram tokenizer cuts a text into the vocabulary pieces with the best total
score.  For a count only the number of pieces matters, so the dynamic programme
carries a score and a count from place to place.  An Aho-Corasick automaton lists
the pieces that end at each place, the longest first, and a later candidate wins
only with a strictly better score: the tie rule of the tokenizers library.
A character that no piece covers costs one piece per UTF-8 byte.

No piece crosses a space or a line break, so texts are counted part by part, and each task
keeps the counts of the words it has seen.  A null or empty text has no tokens.
"""

from __future__ import annotations

import math
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The mark that a tokenizer puts before each word, in place of the space.
SPACE = "▁"
#: How far an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task keeps before it starts afresh.
MAX_KEPT_WORDS = 500_000


def load_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a sentencepiece model file with unigram scores.

    A model built by merging stores ranks in place of scores.  Word frequencies
    fall off about as one over the rank, so a piece scores minus the logarithm of
    its rank, rounded to 1/1024 so that sums are exact in any order.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), -round(math.log(rank + 2) * 1024) / 1024) for rank, i in enumerate(pieces)]


class PieceCounter:
    """Counts the pieces of the best path for one word at a time."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        import ahocorasick

        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def count(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.automaton.iter(word):
            ends[end].append(piece)
        scores, counts = [0.0] * (len(word) + 1), [0] * (len(word) + 1)
        for end, found in enumerate(ends):
            best, pieces, single = None, 0, False
            for length, score in found:
                start = end + 1 - length
                single = single or length == 1
                total = scores[start] + score
                if best is None or total > best:
                    best, pieces = total, counts[start] + 1
            if not single:
                total = scores[end] + self.unknown
                if best is None or total > best:
                    best, pieces = total, counts[end] + len(word[end].encode("utf-8", "surrogatepass"))
            scores[end + 1], counts[end + 1] = best, pieces
        return counts[-1]


def segments(text: str) -> list[str]:
    """Parts of a text that no piece crosses: each space, now a mark, or line break starts a new one."""
    marked = text.replace(SPACE, " ").removeprefix(" ").replace(" ", f" {SPACE}").replace("\n", " \n")
    return (SPACE + marked).split(" ") if text else []


def _count_batches(vocabulary):
    def run(batches):
        counter, seen = PieceCounter(vocabulary), {}
        for batch in batches:
            totals = []
            for text in batch.column(1):
                total = 0
                for part, times in Counter(segments(text.as_py() or "")).items():
                    pieces = seen.get(part)
                    if pieces is None:
                        if len(seen) >= MAX_KEPT_WORDS:
                            seen.clear()
                        pieces = seen[part] = counter.count(part)
                    total += pieces * times
                totals.append(total)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64())], ["doc_id", "n_tokens"])

    return run


def count_tokens(documents: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text") -> DataFrame:
    """One row per document: doc_id and n_tokens."""
    whole = documents.select(F.col("doc_id").cast("long"), F.col(text).cast("string").alias("text"))
    return whole.mapInArrow(_count_batches(vocabulary), "doc_id long, n_tokens long")
