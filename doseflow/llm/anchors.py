"""Content-selected anchors: positions at which equal passages of any two texts agree.

Of the word n-grams inside every window of a text, the one with the smallest hash is its
anchor.  Equal windows choose equal anchors, so looking only at anchors that occur more
than once finds every repeated window from a small share of all positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseflow.llm.words import Words, blank_separated, gram_hashes, mix, split_words


TEXT_COLUMNS = ("row", "doc_id", "last_id", "text")


def distinct_texts(docs: DataFrame) -> DataFrame:
    """(row, doc_id, last_id, text): each text once, with its smallest and largest doc_id.

    ``row`` is a key made from the text.  Null and empty texts are left out.  Copies are
    combined before the shuffle.  Whoever reads all TEXT_COLUMNS shares one shuffle of the
    texts, and joins on ``row`` need no other.
    """
    keyed = docs.where("text != ''").select(F.xxhash64("text").alias("row"), "doc_id", "text")
    return keyed.groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id"),
                                    F.first("text").alias("text"))


def anchors(words: Words, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """(hash, word, first window, last window) of every anchor: windows are numbered by their first word."""
    at, hashes = words.grams(gram)
    span = window - gram + 1
    if len(at) < span:
        none = np.empty(0, np.int64)
        return np.empty(0, np.uint64), none, none, none
    start = np.flatnonzero(at[span - 1:] - at[:len(at) - span + 1] == span - 1)
    doc = words.row_of_word()[at]
    start = start[doc[start] == doc[start + span - 1]]
    chosen = start + np.lib.stride_tricks.sliding_window_view(hashes, span).argmin(axis=1)[start]
    new = np.flatnonzero(np.diff(chosen, prepend=-1))
    last = np.append(new[1:], len(start)) - 1
    return hashes[chosen[new]], at[chosen[new]], at[start[new]], at[start[last]]


def repeated_anchors(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """(row, anchors): the words of each distinct text at which an anchor starts that occurs elsewhere too.

    An anchor that repeats within one chunk of texts is known to repeat; of these, only one
    witness per chunk goes to the task of that anchor, so a very common passage does not
    gather there.  Hash collisions may add an anchor, never lose one.
    """

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch["row"].to_numpy(zero_copy_only=False)
            for words in split_words(batch["text"], blank_separated()):
                key, at, _, _ = anchors(words, window, gram)
                doc = words.row_of_word()[at]
                row, at = rows[words.first_row + doc], at - words.offset[doc]
                _, first, place, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                sure = count[place] > 1
                witness = first[count > 1]
                spread = mix(row.view(np.uint64) + at.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate([np.where(sure, spread, key), key[witness]]).view(np.int64)),
                     pa.array(np.concatenate([row, row[witness]])),
                     pa.array(np.concatenate([np.where(sure, -1 - at, at), at[witness]]).astype(np.int32))],
                    ["key", "row", "at"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            key = table["key"].to_numpy()
            same = np.concatenate([[False], key[1:] == key[:-1], [False]])
            keep = same[1:] | same[:-1] | (table["at"].to_numpy() < 0)
            yield from table.slice(0, len(key) - 1).filter(pa.array(keep[:-1])).to_batches()
            # The last row waits for the next one; a copy stands for a row it has already matched.
            held = table.slice(len(key) - 1)
            if keep[-1]:
                held = pa.concat_tables([held, held])
        if held is not None and held.num_rows > 1:
            yield from held.slice(1).to_batches()

    shape = "key long, row long, at int"
    found = texts.select(*TEXT_COLUMNS).where("doc_id IS NOT NULL").mapInArrow(select, shape)
    kept = found.repartition("key").sortWithinPartitions("key").mapInArrow(repeated, shape)
    place = F.when(F.col("at") < 0, -1 - F.col("at")).otherwise(F.col("at"))
    return kept.groupBy("row").agg(F.collect_set(place).alias("anchors"))


def marked_windows(batch: pa.RecordBatch, window: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(hash, row, doc_id, first word) of each window that an anchor in ``anchors`` stands for, by chunk of texts.

    The windows of a text follow each other in order.
    """
    rows, ids = (batch[name].to_numpy(zero_copy_only=False) for name in ("row", "doc_id"))
    for words in split_words(batch["text"], blank_separated()):
        _, at, first, last = anchors(words, window, gram)
        part = batch["anchors"].slice(words.first_row, words.docs)
        wanted = np.repeat(words.offset[:-1], part.value_lengths().to_numpy(zero_copy_only=False))
        keep = np.isin(at, wanted + part.flatten().to_numpy(zero_copy_only=False))
        first, number = first[keep], (last - first + 1)[keep]
        if not len(first):
            continue
        start = np.repeat(first - np.cumsum(number) + number, number) + np.arange(number.sum())
        doc = words.row_of_word()[start]
        yield (gram_hashes(words.hash, window)[start], rows[words.first_row + doc], ids[words.first_row + doc],
               start - words.offset[doc])
