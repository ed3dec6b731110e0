"""As-of joins: each row with what was known at its own time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doseflow.operators.relational import bounded_broadcast
from doseflow.session import ensure_checkpoint_dir

ROWS_PER_PART = 1_000_000


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
              name: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``left`` with ``name``: the latest ``right`` row of equal ``keys`` at or before its time.

    ``name`` is a struct of all right columns but the keys, null where nothing was known.
    ``right`` has one row per key and time; nulls in keys or times match nothing.

    Both tables are sorted together by time, so the last right row is carried forward in one
    pass.  A key with more than ``rows_per_part`` left rows is dealt over several tasks, each
    with its own copy of that key's right rows; the others are not copied.
    """
    ensure_checkpoint_dir(left.sparkSession)
    parts = F.ceil(F.count(F.lit(1)) / rows_per_part).cast("int")
    busy = bounded_broadcast(left.groupBy(*keys).agg(parts.alias("_parts")).where("_parts > 1").checkpoint())
    asks = (left.select(*keys, F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_row"),
                        F.monotonically_increasing_id().alias("_id"))
            .join(busy, keys, "left")
            .select(*keys, "_time", "_row", F.coalesce(F.pmod("_id", "_parts"), F.lit(0)).cast("int").alias("_part")))
    usable = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in [*keys, right_time]])
    values = [c for c in right.columns if c not in keys]
    told = (right.where(usable).join(busy, keys, "left")
            .select(*keys, F.col(right_time).alias("_time"), F.struct(*values).alias(name),
                    F.explode(F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)).alias("_part")))
    both = asks.unionByName(told, allowMissingColumns=True)
    so_far = (Window.partitionBy(*keys, "_part").orderBy("_time", F.col("_row").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (both.withColumn(name, F.last(name, ignorenulls=True).over(so_far))
            .where(F.col("_row").isNotNull()).select("_row.*", name))
