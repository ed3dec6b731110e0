"""Mix sources to target weights by weighted fair queueing.

Each source queues its documents in random order, again and again up to ``most`` times.  A
document finishes at the virtual time at which its source's words so far, divided by the
source's target, are used up.  Sorting all documents by that time interleaves the sources
in proportion to their targets.  The targets add up to the budget, so the budget is spent at
time 1: whatever finishes later is cut off, and a document in service at that moment is
taken in part.  Every source therefore gives its target, to the word.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.operators.keyed import number_rows
from doseflow.session import ensure_checkpoint_dir

WEIGHTS = (3, 1, 2)
BUDGET_PERCENT = 150
MOST_COPIES = 2
ROWS_PER_CELL = 5_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, percent: int = BUDGET_PERCENT,
                   most: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) for the sources in ``sizes`` (source, source_size).

    Sources in code-point order, null last, take the weights in turn and share ``percent`` of
    all words.  No target exceeds ``most`` times its source's size; the excess is shared among
    the others by weight, which raises the common level until no target is above its limit.
    """
    numbered = number_rows(sizes, [F.col("source").asc_nulls_last()], "number")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") - 1) % len(weights) + 1)
    table = numbered.select("source", "source_size", weight.cast("double").alias("weight"),
                            (F.col("source_size") * most).alias("limit")).checkpoint()
    budget = (table.agg(F.sum("source_size")).first()[0] or 0) * percent / 100
    level, before = 0.0, -1.0
    while level != before:
        full = F.col("limit") <= F.col("weight") * level
        spent, open_weight = table.agg(F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        level, before = ((budget - (spent or 0)) / open_weight if open_weight else math.inf), level
    return table.select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = WEIGHTS, percent: int = BUDGET_PERCENT,
                most: int = MOST_COPIES, seed: int = 1) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, finish): every document in the order of the mix.

    ``size`` counts the words of the text (0 for null and empty texts), ``taken`` the words
    that the mix takes of the document, repeats included, and ``finish`` is the virtual time
    at which it is first used up, null if it is not taken.  The same rows and seed give the
    same mix.  Repeated rows count as documents of their own; an empty table gives no rows.

    A source's queue is cut into cells by ranges of the random order.  Only a cell's sum
    passes between cells, so a source with most of the rows is spread over many tasks.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    queue = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", "text").alias("place")).checkpoint()
    bits = math.ceil(math.log2(max(1.0, queue.count() / ROWS_PER_CELL)))
    queue = queue.withColumn("cell", F.shiftright("place", 64 - bits) if bits else F.lit(0).cast("long"))
    cells = queue.groupBy("source", "cell").agg(F.sum("size").alias("words")).checkpoint()
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, percent, most)
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = (cells.withColumn("ahead", F.coalesce(F.sum("words").over(before), F.lit(0)))
             .join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .select(F.col("source").alias("own"), F.col("cell").alias("own_cell"), "ahead", "source_size", "target"))
    joined = queue.join(cells, F.col("source").eqNullSafe(F.col("own")) & (F.col("cell") == F.col("own_cell")))
    so_far = Window.partitionBy("source", "cell").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    end = F.col("ahead") + F.sum("size").over(so_far)
    given = F.floor("target")
    taken = sum((F.greatest(F.lit(0).cast("long"), F.least("size", given - F.col("end") + F.col("size") - copy * F.col("source_size")))
                 for copy in range(most)), F.lit(0).cast("long"))
    timed = joined.withColumn("end", end).withColumn("taken", taken)
    finish = F.when(F.col("taken") > 0, F.least(F.lit(1.0), F.col("end") / F.col("target")))
    return timed.withColumn("finish", finish).orderBy(F.col("finish").asc_nulls_last(), "source", "place").select(
        "doc_id", "source", "size", "source_size", "target", "taken", "finish")


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed to weights 3, 1, 2 of their sources, 150 % of all words in total."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
