"""Approximate statistics and sampling over the detail feed.

* Distinct sites per month and area use mergeable HyperLogLog sketches
  (``hll_sketch_agg``): each map task builds a sketch per group and only the
  sketches are shuffled.  Small groups stay in the sketch's exact list/set
  mode, so up to a few hundred distinct sites the estimate is exact.
* Quantiles of per-site daily doses use ``percentile_approx`` (mergeable
  quantile summaries with rank error 1/accuracy), returning values of the set.
* Heavy-hitter sites are found from per-site sums that aggregate map-side;
  the grand total enters as a scalar subquery, not a join.
* The stratified sample keeps each row independently with the same
  probability, so every area is sampled at that rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.functions.calendar import month_start
from doseflow.plans.activity import row_doses
from doseflow.sources.tables import Tables

HLL_LG_K = 12
QUANTILE_ACCURACY = 10_000
HEAVY_HITTER_SHARE = 0.01
SAMPLE_FRACTION, SAMPLE_SEED = 0.01, 42


def approx_distinct_sites_per_area_month(admin: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(month, area_code, rows, est_sites) with est_sites from an HLL sketch of site_id."""
    return (admin.withColumn("month", month_start("admin_day"))
            .groupBy("month", "area_code")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("site_id", lg_k)).alias("est_sites")))


def site_day_doses(admin: DataFrame) -> DataFrame:
    """(site_id, admin_day, area_code, value): doses per site and day, area = smallest code."""
    return (row_doses(admin).groupBy("site_id", "admin_day", "area_code")
            .agg(F.sum("doses").alias("value")).groupBy("site_id", "admin_day")
            .agg(F.sum("value").alias("value"), F.min("area_code").alias("area_code")))


def approx_site_day_dose_quantiles(admin: DataFrame,
                                   accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(area_code, n, p50, p90) of per-site daily doses; n exact, quantiles approximate."""
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (site_day_doses(admin).groupBy("area_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("area_code", "n", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))


def approx_top_sites(admin: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """(site_id, est_doses, share): every site giving at least ``share`` of all doses.

    Per-site sums aggregate partially on the map side (one record per site
    and task is shuffled); the reported doses are therefore exact, which is
    within any error budget.  The total T is a scalar subquery.
    """
    doses = row_doses(admin)
    total = doses.agg(F.sum("doses")).scalar()
    per_site = doses.groupBy("site_id").agg(F.sum("doses").alias("est_doses"))
    return (per_site.where(F.col("est_doses") >= F.lit(share) * total)
            .select("site_id", "est_doses",
                    (F.col("est_doses").cast("double") / total.cast("double")).alias("share")))


def sample_administrations_by_area(admin: DataFrame, fraction: float = SAMPLE_FRACTION,
                                   seed: int = SAMPLE_SEED) -> DataFrame:
    """Bernoulli sample: each row (each repeat separately) kept with probability ``fraction``.

    Every area is therefore sampled at the same rate (a stratified sample);
    the same seed over the same input files gives the same rows, however the
    files are split into tasks.  ``admin`` must be read from files.
    """
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return admin.where(F.pmod(place, F.lit(1_000_000)) < int(fraction * 1_000_000))


# ---------------------------------------------------------------- runners


def run_approx_distinct_sites_per_area_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_sites_per_area_month(Tables(spark, data_dir).administrations)


def run_approx_site_day_dose_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_site_day_dose_quantiles(Tables(spark, data_dir).administrations)


def run_approx_top_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_sites(Tables(spark, data_dir).administrations)


def run_sample_administrations_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return sample_administrations_by_area(Tables(spark, data_dir).administrations)
