"""Find long passages that recur, with a sparse suffix array.

Suffixes are compared by the hash of their first 50 words.  They are kept only where the
text itself selects them: in the windows of 50 words whose anchor occurs more than once.
Suffixes that begin with the same 50 words are neighbours once sorted, so every word of
every recurring passage is found, whatever stands around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.llm.anchors import TEXT_COLUMNS, distinct_texts, marked_windows, repeated_anchors
from doseflow.llm.words import mix

PASSAGE_WORDS = 50
ANCHOR_WORDS = 25


def _suffixes(texts: DataFrame, marks: DataFrame, passage: int, gram: int) -> DataFrame:
    """(key, row, doc_id, start, end) of each suffix that begins with a repeated anchor's window.

    ``end`` is 0, and each chunk of texts sends one suffix per key.  Suffixes with equal
    keys in one chunk are known to recur: runs of them have an ``end``, the document that
    shares them as ``doc_id`` and a spread key, so a very common passage does not gather
    in one task.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, row, doc_id, start in marked_windows(batch, passage, gram):
                here = np.arange(len(key))
                _, first, place, count = np.unique(key, return_index=True, return_inverse=True, return_counts=True)
                yield _rows(key[first], row[first], doc_id[first], start[first], np.zeros(len(first)))
                last = np.zeros(len(first), dtype=np.int64)
                last[place] = here
                known = np.flatnonzero(count[place] > 1)
                twin = doc_id[np.where(first[place] == here, last[place], first[place])][known]
                row, start = row[known], start[known]
                new = np.ones(len(known), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1) | (twin[1:] != twin[:-1])
                end = start[np.roll(new, -1)] + passage
                row, start = row[new], start[new]
                yield _rows(mix(row.view(np.uint64) + start.astype(np.uint64)), row, twin[new], start, end)

    return texts.join(marks, "row").select(*TEXT_COLUMNS, "anchors").mapInArrow(
        cut, "key long, row long, doc_id long, start int, end int")


def _rows(key: np.ndarray, row: np.ndarray, doc_id: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(key.view(np.int64)), pa.array(row), pa.array(doc_id), pa.array(start.astype(np.int32)),
         pa.array(end.astype(np.int32))], ["key", "row", "doc_id", "start", "end"])


def recurring_passages(texts: DataFrame, passage: int = PASSAGE_WORDS, gram: int = ANCHOR_WORDS) -> DataFrame:
    """(row, start, end, other_id): parts of distinct texts that recur, and a document that has each."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            known = batch.filter(pc.greater(batch["end"], 0))
            yield pa.RecordBatch.from_arrays([known[c] for c in ("row", "start", "end", "doc_id")],
                                             ["row", "start", "end", "other_id"])
            batch = batch.filter(pc.equal(batch["end"], 0))
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch] if held is None else [held, batch])
            held = batch.slice(batch.num_rows - 1)
            key, row, doc_id, start = (table[c].to_numpy() for c in ("key", "row", "doc_id", "start"))
            a = np.flatnonzero(key[1:] == key[:-1])
            one, other = np.concatenate([a, a + 1]), np.concatenate([a + 1, a])
            yield pa.RecordBatch.from_arrays(
                [pa.array(row[one]), pa.array(start[one]), pa.array(start[one] + np.int32(passage)),
                 pa.array(doc_id[other])], ["row", "start", "end", "other_id"])

    suffixes = _suffixes(texts, repeated_anchors(texts, passage, gram), passage, gram)
    dealt = suffixes.repartition("key").sortWithinPartitions("key", "doc_id")
    return dealt.mapInArrow(compare, "row long, start int, end int, other_id long")


def find_recurring(docs: DataFrame, passage: int = PASSAGE_WORDS, gram: int = ANCHOR_WORDS) -> DataFrame:
    """Documents with passages that recur, in other documents or further along in the same one.

    Columns: doc_id, spans (first word and end of each passage, merged), other_ids (documents
    found to share one; the neighbours in suffix order, not all copies).  Documents without
    such a passage, without text or without a doc_id give no row.
    """
    texts = distinct_texts(docs)
    merged = F.expr("""aggregate(array_sort(spans), cast(array() AS array<struct<start:int,end:int>>), (done, s) ->
        if(size(done) > 0 AND s.start <= done[size(done) - 1].end,
           concat(slice(done, 1, size(done) - 1), array(named_struct('start', done[size(done) - 1].start,
                  'end', greatest(s.end, done[size(done) - 1].end)))),
           concat(done, array(s))))""")
    found = recurring_passages(texts, passage, gram).groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.collect_set("other_id").alias("others"))
    copied = texts.select(*TEXT_COLUMNS).where("doc_id < last_id").select(
        "row", F.col("doc_id").alias("first_id"), "last_id",
        F.expr(r"size(filter(split(text, '[\\x20\\x09-\\x0D]+'), w -> w != ''))").alias("n_words")).where(
        F.col("n_words") >= passage)
    both = found.select("row", merged.alias("spans"), "others").join(copied, "row", "full")
    every = docs.where("doc_id IS NOT NULL AND text != ''").select("doc_id", F.xxhash64("text").alias("row"))
    whole = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end")))
    others = F.array_union(F.coalesce("others", F.array().cast("array<bigint>")),
                           F.filter(F.array("first_id", "last_id"), lambda x: x.isNotNull()))
    return every.join(both, "row").select(
        "doc_id", F.when(F.col("n_words").isNotNull(), whole).otherwise(F.col("spans")).alias("spans"),
        F.array_sort(F.array_remove(others, F.col("doc_id"))).alias("other_ids"))


def run_recurring_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 or more words that recur: doc_id, n_repeated (words), spans, other_ids."""
    found = find_recurring(spark.read.parquet(f"{data_dir}/documents.parquet"))
    covered = F.aggregate("spans", F.lit(0), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", covered.cast("long").alias("n_repeated"), "spans", "other_ids")
