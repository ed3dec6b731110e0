"""The dose table that analysts work from: resends removed, missing counts repaired, corrections netted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.functions.numeric import null_as_zero_sum
from doseflow.operators.relational import distinct_rows
from doseflow.session import dataset_dir
from doseflow.sinks import snapshots
from doseflow.sources.tables import Tables

BY_SEX = ["male_doses", "female_doses"]
BY_KIND = ["first_doses", "second_doses", "prior_infection", "booster_doses"]
COUNTS = BY_SEX + BY_KIND
GRAIN = ["admin_day", "area_code", "site_id", "supplier", "age_band"]


def repair_counts(admin: DataFrame) -> DataFrame:
    """Add ``missing``, the number of null counts, and ``repair``, the value for a single one.

    A row's doses by kind add up to its doses by sex, which gives one missing count.  The
    repair is null when another count, or the result, is negative.
    """
    missing = sum((F.col(c).isNull().cast("int") for c in COUNTS), F.lit(0))
    sexes, kinds = null_as_zero_sum(*BY_SEX), null_as_zero_sum(*BY_KIND)
    value = F.when(F.col(BY_SEX[0]).isNull() | F.col(BY_SEX[1]).isNull(), kinds - sexes).otherwise(sexes - kinds)
    lowest = F.least(*COUNTS, value)
    return admin.withColumn("missing", missing).withColumn(
        "repair", F.when((F.col("missing") == 1) & (lowest >= 0), value))


def curated_site_day_doses(admin: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The clean rows, one per day, area, site, supplier and band, and the rows set aside.

    Whether a row can be repaired shows in the row itself, so the few rows to set aside are
    filtered before repeats are removed.  Corrections with negative counts net out in the sums.
    """
    checked = repair_counts(admin)
    usable = (F.col("missing") == 0) | F.col("repair").isNotNull()
    quarantine = checked.where(~usable).select(admin.columns).distinct()
    band = F.when(F.col("age_band") == "16-19", "12-19").otherwise(F.col("age_band"))
    clean = (distinct_rows(checked.where(usable), GRAIN[:4]).withColumn("age_band", band).groupBy(*GRAIN)
             .agg(*[F.sum(F.coalesce(c, "repair")).alias(c) for c in COUNTS],
                  F.count(F.lit(1)).alias("source_rows"), F.count("repair").alias("repaired_rows")))
    return clean, quarantine


def run_curated_site_day_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the clean table and its quarantine, and return the clean table as stored."""
    clean, quarantine = curated_site_day_doses(Tables(spark, data_dir).administrations)
    table = dataset_dir(spark, data_dir, "tables", "site_day_doses")
    snapshots.replace_table(clean, table)
    snapshots.replace_table(quarantine, f"{table}_quarantine")
    return spark.read.schema(clean.schema).parquet(table)


CURATED_SITE_DAY_DOSES_SQL = """
WITH r AS (
  SELECT *, coalesce(male_doses, 0) + coalesce(female_doses, 0) AS s,
         coalesce(first_doses, 0) + coalesce(second_doses, 0) + coalesce(prior_infection, 0)
           + coalesce(booster_doses, 0) AS k,
         6 - len(list_filter([male_doses, female_doses, first_doses, second_doses, prior_infection,
                              booster_doses], lambda c: c IS NOT NULL)) AS missing,
         least(male_doses, female_doses, first_doses, second_doses, prior_infection, booster_doses) AS lowest
  FROM (SELECT DISTINCT * FROM administrations)),
f AS (
  SELECT *, CASE WHEN male_doses IS NULL OR female_doses IS NULL THEN k - s ELSE s - k END AS gap FROM r),
u AS (
  SELECT *, CASE WHEN missing = 1 THEN gap END AS fill FROM f
  WHERE missing = 0 OR (missing = 1 AND lowest >= 0 AND gap >= 0))
SELECT admin_day, area_code, site_id, supplier,
       CASE WHEN age_band = '16-19' THEN '12-19' ELSE age_band END AS age_band,
       CAST(sum(coalesce(male_doses, fill)) AS BIGINT) AS male_doses,
       CAST(sum(coalesce(female_doses, fill)) AS BIGINT) AS female_doses,
       CAST(sum(coalesce(first_doses, fill)) AS BIGINT) AS first_doses,
       CAST(sum(coalesce(second_doses, fill)) AS BIGINT) AS second_doses,
       CAST(sum(coalesce(prior_infection, fill)) AS BIGINT) AS prior_infection,
       CAST(sum(coalesce(booster_doses, fill)) AS BIGINT) AS booster_doses,
       count(*) AS source_rows, count(fill) AS repaired_rows
FROM u GROUP BY 1, 2, 3, 4, 5
"""
