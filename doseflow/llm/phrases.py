"""Remove passages that occurred before, found with automata of recurring phrases.

A phrase is a run of 20 words.  Each repeated anchor sends the words around it to the
shard of that anchor, which then holds all occurrences of the phrases it stands for.  The
shard confirms which phrases recur, compiles them into Aho-Corasick automata over word
numbers, and streams the surroundings through to locate every occurrence.  Every word
inside a phrase that occurs earlier is removed: in a document of smaller doc_id, or
further up in the same one.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.llm.anchors import TEXT_COLUMNS, anchors, distinct_texts, repeated_anchors
from doseflow.llm.words import blank_separated, mix, split_words

PHRASE_WORDS = 20
ANCHOR_WORDS = 8
SHARD_ROWS = 4000
TEXTS_AT_ONCE = 256


def _surroundings(texts: DataFrame, marks: DataFrame, phrase: int, gram: int) -> DataFrame:
    """(anchor, row, doc_id, start, end, words): the words of all phrases that a repeated anchor stands for.

    ``words`` holds a 64-bit number per word.  Of equal surroundings within one chunk of
    texts, only the first can hold first occurrences.  The others are already known to
    repeat: they have no ``words`` and a spread key, so a very common passage does not
    gather in one shard.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = (batch[name].to_numpy(zero_copy_only=False) for name in ("row", "doc_id"))
            marked = batch["anchors"]
            for words in split_words(batch["text"], blank_separated()):
                key, at, first, last = anchors(words, phrase, gram)
                doc = words.row_of_word()[at]
                part = marked.slice(words.first_row, words.docs)
                wanted = np.repeat(words.offset[:-1], part.value_lengths().to_numpy(zero_copy_only=False))
                keep = np.isin(at, wanted + part.flatten().to_numpy(zero_copy_only=False))
                key, doc, first, last = key[keep], doc[keep], first[keep], last[keep]
                pieces = [words.hash[a:b + phrase].tobytes() for a, b in zip(first, last)]
                row, doc_id, start = rows[words.first_row + doc], ids[words.first_row + doc], first - words.offset[doc]
                seen: set[bytes] = set()
                known = np.zeros(len(pieces), dtype=bool)
                for i in np.lexsort((start, doc_id)).tolist():
                    known[i] = pieces[i] in seen
                    seen.add(pieces[i])
                key = np.where(known, mix(row.view(np.uint64) + start.astype(np.uint64)), key)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(row), pa.array(doc_id),
                     pa.array(start.astype(np.int32)), pa.array((last - first + start + phrase).astype(np.int32)),
                     pa.array([None if k else p for k, p in zip(known, pieces)], pa.binary())],
                    ["anchor", "row", "doc_id", "start", "end", "words"])

    joined = texts.join(marks, "row").select(*TEXT_COLUMNS, "anchors")
    return joined.mapInArrow(cut, "anchor long, row long, doc_id long, start int, end int, words binary")


class PhraseShard:
    """First occurrences of phrases, over rows sorted by anchor, doc_id and start."""

    def __init__(self, phrase: int):
        self.phrase, self.bytes = phrase, 8 * phrase
        self.anchor: int | None = None
        self.first: dict[bytes, tuple[int, int]] = {}

    def locate(self, keys: list[int], places: list[tuple[int, int]], texts: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(index of the row, first word, end) of every run of words that occurred before."""
        recurring: dict[bytes, tuple[int, int]] = {}
        for key, (doc_id, start), text in zip(keys, places, texts):
            if key != self.anchor:
                self.anchor, self.first = key, {}
            for i in range(0, len(text) - self.bytes + 1, 8):
                window, place = text[i:i + self.bytes], (doc_id, start + i // 8)
                if (earlier := self.first.setdefault(window, place)) != place:
                    recurring[window] = earlier
        if not recurring:
            return
        # The automaton takes small letters: words of recurring phrases are numbered from 1, all others are 0.
        phrases = np.frombuffer(b"".join(recurring), dtype=np.int64)
        known, letters = np.unique(phrases, return_inverse=True)
        automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for letter, place in zip((letters + 1).reshape(-1, self.phrase).tolist(), recurring.values()):
            automaton.add_word(tuple(letter), place)
        automaton.make_automaton()
        stream = np.frombuffer(b"".join(texts), dtype=np.int64)
        at = np.minimum(np.searchsorted(known, stream), len(known) - 1)
        stream = np.where(known[at] == stream, at + 1, 0).tolist()
        first = 0
        for index, ((doc_id, start), text) in enumerate(zip(places, texts)):
            begin = end = -1
            letters, first = tuple(stream[first:first + len(text) // 8]), first + len(text) // 8
            for last, earlier in automaton.iter(letters):
                at = start + last + 1 - self.phrase
                if earlier < (doc_id, at):
                    if at > end:
                        if end > begin:
                            yield index, begin, end
                        begin = at
                    end = at + self.phrase
            if end > begin:
                yield index, begin, end


def repeated_spans(texts: DataFrame, phrase: int = PHRASE_WORDS, gram: int = ANCHOR_WORDS) -> DataFrame:
    """(row, spans): the runs of words in each distinct text that occurred before, as start and end."""

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = PhraseShard(phrase)
        for batch in batches:
            for i in range(0, batch.num_rows, SHARD_ROWS):
                part = pa.Table.from_batches([batch.slice(i, SHARD_ROWS)])
                yield from part.filter(pc.is_null(part["words"])).select(["row", "start", "end"]).to_batches()
                part = part.filter(pc.is_valid(part["words"])).combine_chunks()
                places = list(zip(part["doc_id"].to_pylist(), part["start"].to_pylist()))
                found = list(shard.locate(part["anchor"].to_pylist(), places, part["words"].to_pylist()))
                index, start, end = np.array(found, dtype=np.int64).reshape(-1, 3).T
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part["row"].to_numpy()[index]), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                    ["row", "start", "end"])

    around = _surroundings(texts, repeated_anchors(texts, phrase, gram), phrase, gram)
    dealt = around.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
    found = dealt.mapInArrow(locate, "row long, start int, end int")
    return found.groupBy("row").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def remove_repeats(docs: DataFrame, phrase: int = PHRASE_WORDS, gram: int = ANCHOR_WORDS) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): every document without the phrases that occurred before.

    ``kept`` joins the remaining words with single spaces.  All decisions are made on the
    input, not on what is left.  A document that equals an earlier one loses all its words,
    if it has a whole phrase.  Null texts have no words; rows without a doc_id keep theirs.
    """
    texts = distinct_texts(docs)
    spans = repeated_spans(texts, phrase, gram)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(i, TEXTS_AT_ONCE)
                total, kept, removed = [], [], []
                for doc_id, first_id, text, runs in zip(
                        part["own_id"].to_pylist(), part["doc_id"].to_pylist(),
                        part["text"].cast(pa.binary()).to_pylist(), part["spans"].to_pylist()):
                    words = (text or b"").split()
                    total.append(len(words))
                    if doc_id is not None and doc_id != first_id and len(words) >= phrase:
                        words = []
                    elif doc_id is not None and runs:
                        keep = np.ones(len(words), dtype=bool)
                        for run in runs:
                            keep[run["start"]:run["end"]] = False
                        words = [words[j] for j in np.flatnonzero(keep)]
                    removed.append(total[-1] - len(words))
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [part["own_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    every = docs.select(F.col("doc_id").alias("own_id"), F.when(F.col("text") != "", F.xxhash64("text")).alias("row"))
    found = every.join(texts.select(*TEXT_COLUMNS).join(spans, "row", "left"), "row", "left")
    return found.select("own_id", *TEXT_COLUMNS, "spans").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept string")


def run_phrase_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without passages of 20 or more words that occurred before.

    Columns: doc_id, n_words, n_removed, kept_sha256 (digest of the kept words).
    """
    kept = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
