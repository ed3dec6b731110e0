"""Token counts of texts under a unigram piece vocabulary, without building the tokens.

An Aho-Corasick automaton finds all vocabulary pieces in a word; a dynamic program over
character positions keeps only the best score and the number of pieces that reach it.
Counts equal those of a unigram tokenizer that splits words at spaces and spells unknown
characters as bytes: of equally good segmentations it takes the one whose last piece
is longest, at every position, and a run of unknown characters is one unknown piece.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 1 << 19

Pieces = tuple[tuple[str, float], ...]


def read_pieces(model: str) -> Pieces:
    """(piece, score) of every entry of a sentencepiece model file; the first is the unknown piece."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_file=model)
    return tuple((vocabulary.id_to_piece(i), vocabulary.get_score(i))
                 for i in range(vocabulary.vocab_size()))


class PieceCounter(dict):
    """Piece counts of words, computed when first asked for; emptied when it grows too large."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.unknown_score = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.unknown_piece = pieces[0][0]
        self.automaton = ahocorasick.Automaton()
        for i, (piece, score) in enumerate(pieces):
            self.automaton.add_word(piece, (len(piece), score, i == 0))
        self.automaton.make_automaton()
        known = {piece for piece, _ in pieces}
        self.spells_bytes = all(f"<0x{b:02X}>" in known for b in range(256))

    def __missing__(self, word: str) -> int:
        count = self.count_word(word)
        if len(word) < 64:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = count
        return count

    def count_word(self, word: str) -> int:
        """Pieces on the best path through one word that starts with the space mark."""
        ends: dict[int, list[tuple[int, float, bool]]] = {}
        for last, match in self.automaton.iter(word):
            ends.setdefault(last + 1, []).append(match)
        best, count, unknown_from, size = [0.0], [0], [-1], [0]
        for end in range(1, len(word) + 1):
            size.append(size[-1] + (len(word[end - 1].encode()) if self.spells_bytes else 0))
            matches = sorted(ends.get(end, ()), reverse=True)
            if not matches or matches[-1][0] != 1:
                matches.append((1, self.unknown_score, True))
            top, start, unknown = None, 0, False
            for length, score, is_unknown in matches:
                total = score + best[end - length]
                if top is None or total > top:
                    top, start, unknown = total, end - length, is_unknown
            best.append(top)
            if unknown:
                # A run of unknown pieces counts as a whole: as its bytes, or as one piece.
                run = start if unknown_from[start] < 0 else unknown_from[start]
                whole = not self.spells_bytes or (end - run == len(self.unknown_piece)
                                                  and word[run:end] == self.unknown_piece)
                count.append(count[run] + (1 if whole else size[end] - size[run]))
                unknown_from.append(run)
            else:
                count.append(count[start] + 1)
                unknown_from.append(-1)
        return count[-1]

    def count_text(self, text: str) -> int:
        if not text:
            return 0
        words = text.replace(SPACE, " ").split(" ")
        if not words[0]:
            words = words[1:]
        return sum(map(self.__getitem__, [SPACE + word for word in words]))


@lru_cache(maxsize=2)
def counter_of(pieces: Pieces) -> PieceCounter:
    """One automaton per worker process and vocabulary."""
    return PieceCounter(pieces)


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(spark: SparkSession, text: Column, model: str | None = None) -> Column:
    """Number of pieces of each text, as a long; null and empty texts have none.

    ``model`` is the path of a sentencepiece model file on the driver.
    """
    pieces = spark.sparkContext.broadcast(read_pieces(model or default_model()))

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = counter_of(pieces.value)
        for texts in batches:
            yield pa.array([counter.count_text(t.as_py() or "") for t in texts], pa.int64())

    return count(text)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters and unigram pieces of every document: doc_id, n_chars, n_tokens.

    The counts tell how large a training set is and which documents tokenize badly.  The pieces
    and scores come from a BPE vocabulary file, whose scores are merge ranks.  So a count is that
    of the best-scored segmentation into these pieces; the file's own BPE tokenizer, which
    merges greedily, gives somewhat fewer.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
                       count_tokens(spark, F.col("text")).alias("n_tokens"))
