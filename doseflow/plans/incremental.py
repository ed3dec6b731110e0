"""Incremental, restartable load of the detail feed into a month-partitioned table.

Rows are taken in batches of rising ``loaded_at`` (one batch per span of
load days).  Each batch is written into its own partitions
``admin_month=<month>/load_batch=<id>`` with dynamic partition overwrite, and
only then is the batch recorded as committed, with its number of rows.  A
restart skips committed batches whose rows have not grown; one that has (its
load window was still open) is written anew over its own partitions.  Rows that
change in place, with the same number of rows in their batch, are not noticed.
A batch that was written but not recorded (a stop in between) is simply written
again over its own partitions, so no row is lost or doubled.
Each batch's scan reads only the row groups of its load window, because the
filter on ``loaded_at`` is pushed down to Parquet.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doseflow.functions.calendar import month_start, utc_day
from doseflow.session import dataset_dir
from doseflow.sources import fs
from doseflow.sources.tables import ADMINISTRATIONS, Tables

BATCH_DAYS = 14
LAYOUT = "_layout"
TARGET_SCHEMA = T.StructType(ADMINISTRATIONS.fields + [
    T.StructField("admin_month", T.DateType()), T.StructField("load_batch", T.StringType())])


def batch_layout(source: DataFrame, target: str, batch_days: int) -> tuple[date, int]:
    """(origin day, days per batch) of the target; recorded on the first load and kept.

    Batch boundaries must never move once a target holds data, or a resumed
    load could skip or repeat rows; so a target keeps the layout it was
    created with, whatever ``batch_days`` later runs pass.
    """
    spark = source.sparkSession
    text = fs.read_text_file(spark, f"{target}/{LAYOUT}")
    if text:
        origin, days = text.split()
        return date.fromisoformat(origin), int(days)
    first = source.select(F.min(utc_day("loaded_at"))).first()[0]
    if first is None:
        return date(1970, 1, 1), batch_days
    fs.write_text_file(spark, f"{target}/{LAYOUT}", f"{first.isoformat()} {batch_days}\n")
    return first, batch_days


def batch_sizes(source: DataFrame, origin: date, batch_days: int) -> dict[date, int]:
    """Rows of every non-empty batch on the grid origin + i * batch_days, by first day, ascending.

    Only one count per load day reaches the driver (bounded by the calendar).
    """
    days = source.groupBy(utc_day("loaded_at").alias("d")).agg(F.count(F.lit(1)).alias("n")).orderBy("d").collect()
    sizes: dict[date, int] = {}
    for row in days:
        start = origin + timedelta(days=((row["d"] - origin).days // batch_days) * batch_days)
        sizes[start] = sizes.get(start, 0) + row["n"]
    return sizes


def _batch_id(start: date) -> str:
    return start.strftime("%Y%m%d")


def committed_batches(spark: SparkSession, target: str) -> set[str]:
    """Markers of the batches written so far, each ``<batch id>.<rows>``."""
    return set(fs.list_children(spark, f"{target}/_progress", dirs_only=False))


def load_batch(source: DataFrame, target: str, start: date, batch_days: int) -> None:
    """Write the rows loaded in [start, start + batch_days) into their own partitions."""
    lo = datetime.combine(start, time.min, tzinfo=timezone.utc)
    hi = lo + timedelta(days=batch_days)
    rows = (source.where((F.col("loaded_at") >= F.lit(lo)) & (F.col("loaded_at") < F.lit(hi)))
            .withColumn("admin_month", month_start("admin_day"))
            .withColumn("load_batch", F.lit(_batch_id(start))))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("admin_month", "load_batch").parquet(target))


def load_incremental(source: DataFrame, target: str, batch_days: int = BATCH_DAYS,
                     max_batches: int | None = None) -> int:
    """Load the batches that are new or have grown, in load order; return how many were loaded.

    ``max_batches`` bounds one run (the next run resumes where it stopped).
    The batch grid comes from :func:`batch_layout`.
    """
    spark = source.sparkSession
    origin, batch_days = batch_layout(source, target, batch_days)
    done = committed_batches(spark, target)
    loaded = 0
    for start, rows in batch_sizes(source, origin, batch_days).items():
        marker = f"{_batch_id(start)}.{rows}"
        if marker in done:
            continue
        if max_batches is not None and loaded >= max_batches:
            break
        load_batch(source, target, start, batch_days)
        fs.write_empty_file(spark, f"{target}/_progress/{marker}")
        loaded += 1
    return loaded


def read_target(spark: SparkSession, target: str) -> DataFrame:
    """The loaded table: every source column plus admin_month."""
    return (spark.read.schema(TARGET_SCHEMA).parquet(target)
            .select(*ADMINISTRATIONS.fieldNames(), "admin_month"))


def run_load_administrations_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the month-partitioned table up to date and return it."""
    target = dataset_dir(spark, data_dir, "tables", "administrations_by_month")
    load_incremental(Tables(spark, data_dir).administrations, target)
    return read_target(spark, target)


LOAD_ADMINISTRATIONS_INCREMENTAL_SQL = """
SELECT * REPLACE (loaded_at AT TIME ZONE 'UTC' AS loaded_at),
       CAST(date_trunc('month', admin_day) AS DATE) AS admin_month
FROM administrations
"""
