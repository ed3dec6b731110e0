"""Keyed (upsert) tables kept as merge-on-read logs.

Without a transactional table format, an upsert appends its rows into a
folder of its own, ``batch_id=<n>``, replacing only that folder: a replayed
streaming micro-batch (or a retried batch merge) rewrites the same rows
instead of adding copies, and writing costs the size of the update, not of
the table.  Readers resolve each key to its winning row: the latest batch
for running aggregates, or the greatest ordering value (e.g.
``received_at``) for upserts whose writes may arrive out of order.  A log has
one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from doseflow.operators.relational import latest_per_key
from doseflow.sources import fs


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the folder of one micro-batch with its rows (idempotent on replay)."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def keyed_log_writer(root: str, keys: Sequence[str] | None = None,
                     order: Sequence[Column | str] | None = None
                     ) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending a micro-batch to a merge-on-read log.

    With ``keys`` and ``order`` the batch is first reduced to one row per key
    (the greatest ``order``), so the log grows by at most one row per key and
    batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = latest_per_key(batch, keys, order) if keys and order else batch
        write_batch(rows, root, batch_id)
    return write


def read_log(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All rows of a log with their ``batch_id`` (empty when nothing was written yet)."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not fs.exists(spark, root):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(root)


def read_keyed(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str],
               order: Sequence[Column | str] = ("batch_id",)) -> DataFrame:
    """Current content of a keyed log: per key, the row with the greatest ``order``."""
    return latest_per_key(read_log(spark, root, schema), keys, list(order)).select(*schema.fieldNames())
