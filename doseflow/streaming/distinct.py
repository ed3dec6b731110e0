"""Pass each distinct row of a stream on once, without keeping rows in memory between batches.

Copies of a row share its time, so a micro-batch is compared only with the stored rows of
those earlier batches whose times overlap its own.  A feed that comes roughly in order of
time thus reads few stored rows again, however long it runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseflow.operators.relational import spread_by_rows
from doseflow.sinks.keyed_log import batch_folder, write_batch
from doseflow.streaming.notes import note_before, write_note

# Years 1 and 9999 in microseconds: the span of a batch whose rows all lack a time is empty.
EARLIEST, LATEST = -62_135_596_800_000_000, 253_402_300_799_999_999


def distinct_writer(root: str, time: str, disorder: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that appends new distinct rows to ``<root>/rows``.

    All columns are compared, nulls equal.  ``<root>/spans`` notes the first and last time of
    every batch that can still get copies.  Rows more than ``disorder`` behind the newest time
    of the batches before raise an error.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, columns, at = batch.sparkSession, batch.columns, F.col(time)
        spans = note_before(spark, f"{root}/spans", batch_id)
        newest = max((span["last"] for span in spans.values()), default=EARLIEST)
        oldest = F.timestamp_micros(F.lit(newest)) - F.expr(f"INTERVAL '{disorder}'")
        new = batch.agg(F.count(F.lit(1)).alias("rows"), F.count_if(at.isNull()).alias("untimed"),
                        F.coalesce(F.unix_micros(F.min(at)), F.lit(LATEST)).alias("first"),
                        F.coalesce(F.unix_micros(F.max(at)), F.lit(EARLIEST)).alias("last"),
                        F.count_if(at < oldest).alias("late"), F.unix_micros(oldest).alias("oldest")).first().asDict()
        late, oldest = new.pop("late"), new.pop("oldest")
        if late:
            raise RuntimeError(f"{late} rows arrived later than the allowed disorder")
        shared = {b: span for b, span in spans.items() if (span["first"] <= new["last"] and new["first"] <= span["last"])
                  or (span["untimed"] and new["untimed"])}
        rows = batch.withColumn("_stored", F.lit(False))
        if shared:
            stored = spark.read.schema(batch.schema).parquet(*[batch_folder(f"{root}/rows", int(b)) for b in shared])
            rows = rows.union(stored.where(F.unix_micros(at).between(new["first"], new["last"]) | at.isNull())
                              .withColumn("_stored", F.lit(True)))
        fresh = (spread_by_rows(rows, columns, new["rows"] + sum(span["rows"] for span in shared.values()))
                 .groupBy(*columns).agg(F.bool_or("_stored").alias("_stored")).where(~F.col("_stored")).drop("_stored"))
        write_batch(fresh, f"{root}/rows", batch_id)
        open_spans = {b: span for b, span in spans.items() if span["last"] >= oldest or span["untimed"]}
        write_note(spark, f"{root}/spans", batch_id, open_spans | {str(batch_id): new})
    return write
