"""Emit each day's figures once, when its grace period has passed in every feed.

A micro-batch is reduced with plain Spark aggregates and appended to a table partitioned by
closing day, so a busy day costs one small row per batch and task, and no state is kept in
Python.  The clock stands at the newest arrival of the feed that is furthest behind, minus
the allowed disorder.  A day is emitted in the batch in which the clock passes it.  Every
batch rewrites only what it wrote itself, so a replay after a stop changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseflow.functions.calendar import utc_day
from doseflow.sinks.keyed_log import write_batch
from doseflow.sources import fs
from doseflow.streaming.notes import note_before, write_note

EPOCH = date(1970, 1, 1)


def closing_writer(root: str, feeds: Sequence[str], disorder_days: int, reduce: Callable[[DataFrame], DataFrame],
                   finish: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that appends closed days to ``<root>/closed``.

    The stream has the columns ``feed``, ``arrived`` and ``closes_on``; a row counts if it
    arrives before that day, midnight UTC.  ``reduce`` aggregates the counted rows of a batch
    and keeps ``closes_on``; ``finish`` turns the reduced rows of closed days into results.
    Rows without ``closes_on`` only move the clock.  A row that counts but comes after its
    day was closed, beyond the allowed disorder, raises an error.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        before = note_before(spark, f"{root}/clock", batch_id)
        closed = date.fromisoformat(before.pop("closed", EPOCH.isoformat()))
        newest = {r.feed: r.day.isoformat() for r in batch.groupBy("feed").agg(F.max(utc_day("arrived")).alias("day")).collect()
                  if r.day}
        clock = before | {f: max(day, before.get(f, day)) for f, day in newest.items()}
        now = closed
        if all(feed in clock for feed in feeds):
            now = max(closed, min(map(date.fromisoformat, clock.values())) - timedelta(disorder_days))
        counted = batch.where(F.col("closes_on") > utc_day("arrived"))
        late = counted.where(F.col("closes_on") <= F.lit(closed)).count()
        if late:
            raise RuntimeError(f"{late} rows arrived later than the allowed disorder")
        (reduce(counted).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("closes_on", "batch_id").parquet(f"{root}/open"))
        batch.unpersist()
        if now > closed and fs.list_children(spark, f"{root}/open"):
            due = spark.read.parquet(f"{root}/open").where(
                (F.col("closes_on") > F.lit(closed)) & (F.col("closes_on") <= F.lit(now)) & (F.col("batch_id") <= batch_id))
            write_batch(finish(due), f"{root}/closed", batch_id)
        write_note(spark, f"{root}/clock", batch_id, clock | {"closed": now.isoformat()})
    return write
