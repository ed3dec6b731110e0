"""Shared sites of suppliers, answered from small stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.functions.calendar import month_start
from doseflow.session import dataset_dir
from doseflow.sources.tables import Tables

THETA_LG_ENTRIES = 14


def supplier_site_summaries(admin: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """(supplier, month, sites): a theta sketch of the sites that a supplier used in a month.

    Sketches are built before the shuffle.  They are exact up to 2**lg_entries sites and take
    a few hundred kilobytes at most beyond.
    """
    return (admin.groupBy("supplier", month_start("admin_day").alias("month"))
            .agg(F.theta_sketch_agg("site_id", lg_entries).alias("sites")))


def supplier_site_overlap(summaries: DataFrame, lg_entries: int = THETA_LG_ENTRIES) -> DataFrame:
    """(supplier_a, supplier_b, from_month, to_month, est_shared, est_either) for every range of months.

    Reads nothing but the summaries: those of a range are united per supplier, then compared
    for each pair of suppliers.  A supplier without sites in the range shares none.
    """
    months = [r[0] for r in summaries.select("month").distinct().orderBy("month").collect()]
    calendar = F.array(*(F.lit(m) for m in months)).cast("array<date>")
    first = F.explode(F.filter(calendar, lambda m: m <= F.col("month")))
    last = F.explode(F.filter(calendar, lambda m: m >= F.col("month")))
    used = (summaries.withColumn("from_month", first).withColumn("to_month", last)
            .groupBy("supplier", "from_month", "to_month").agg(F.theta_union_agg("sites", lg_entries).alias("sites")))
    ranges = (summaries.select("supplier").distinct().withColumn("from_month", F.explode(calendar))
              .withColumn("to_month", F.explode(F.filter(calendar, lambda m: m >= F.col("from_month")))))
    every = ranges.join(used, ["supplier", "from_month", "to_month"], "left")
    a = every.select(F.col("supplier").alias("supplier_a"), "from_month", "to_month", F.col("sites").alias("a"))
    b = every.select(F.col("supplier").alias("supplier_b"), "from_month", "to_month", F.col("sites").alias("b"))

    def estimate(sketch: Column) -> Column:
        return F.theta_sketch_estimate(sketch)

    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    either = F.when(both, estimate(F.theta_union("a", "b", lg_entries))).otherwise(estimate(F.coalesce("a", "b")))
    return a.join(b, ["from_month", "to_month"]).where("supplier_a < supplier_b").select(
        "supplier_a", "supplier_b", "from_month", "to_month",
        F.when(both, estimate(F.theta_intersection("a", "b"))).otherwise(0).cast("long").alias("est_shared"),
        F.coalesce(either, F.lit(0)).cast("long").alias("est_either"))


def run_supplier_site_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary per supplier and month, then answer every range from the stored ones."""
    folder = dataset_dir(spark, data_dir, "tables", "supplier_site_summaries")
    supplier_site_summaries(Tables(spark, data_dir).administrations).write.mode("overwrite").parquet(folder)
    return supplier_site_overlap(spark.read.parquet(folder))
