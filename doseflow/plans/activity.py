"""Activity analytics over the per-day detail feed.

Doses of a detail row are ``male_doses + female_doses`` (a null counts as 0)
unless a query says otherwise; repeated rows count as given.  Every query
aggregates first (partial aggregation on the map side), so ordered windows
only ever run over per-day or per-month aggregates, never over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.functions.calendar import (DAY_MICROS, days_in_month, day_number,
                                         italian_day_label, italian_month_name, month_start,
                                         next_month_start)
from doseflow.functions.numeric import null_as_zero_sum, safe_ratio, truncating_div
from doseflow.operators.relational import distinct_rows
from doseflow.sources.tables import Tables

# The nine standard age bands of the detail feed.
STANDARD_AGE_BANDS = ["12-19", "20-29", "30-39", "40-49", "50-59", "60-69", "70-79", "80-89",
                      "90+"]


def row_doses(admin: DataFrame) -> DataFrame:
    """Add ``doses`` = male_doses + female_doses, nulls as 0."""
    return admin.withColumn("doses", null_as_zero_sum("male_doses", "female_doses"))


def monthly_doses_per_active_site(admin: DataFrame) -> DataFrame:
    """(month, area_code, doses, active_sites, avg_per_site_day).

    active_sites is an exact distinct count; Spark plans it as a two-step
    aggregate keyed by (month, area_code, site_id), so a hot area is spread
    over its sites before the final count.
    """
    agg = (row_doses(admin).withColumn("month", month_start("admin_day"))
           .groupBy("month", "area_code")
           .agg(F.sum("doses").alias("doses"), F.count_distinct("site_id").alias("active_sites")))
    return (agg.withColumn("units", F.col("active_sites") * days_in_month("month"))
            .select("month", "area_code", "doses", "active_sites",
                    truncating_div("doses", "units").alias("avg_per_site_day")))


def supplier_month_mix(admin: DataFrame) -> DataFrame:
    """(month, supplier, doses, share) with doses = the four dose kinds, nulls as 0.

    The share's denominator is a window over the (month, supplier) aggregate,
    whose size is months x suppliers.
    """
    agg = (admin.withColumn("month", month_start("admin_day"))
           .withColumn("d", null_as_zero_sum("first_doses", "second_doses", "prior_infection",
                                             "booster_doses"))
           .groupBy("month", "supplier").agg(F.sum("d").alias("doses")))
    month_total = F.sum("doses").over(Window.partitionBy("month"))
    return agg.withColumn("share", safe_ratio(F.col("doses"),
                                              F.when(month_total != 0, month_total)))


def cumulative_area_doses(admin: DataFrame) -> DataFrame:
    """(area_code, admin_day, doses, cumulative): daily doses and the running total per area."""
    daily = row_doses(admin).groupBy("area_code", "admin_day").agg(F.sum("doses").alias("doses"))
    running = Window.partitionBy("area_code").orderBy("admin_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.withColumn("cumulative", F.sum("doses").over(running))


def month_over_month_growth(admin: DataFrame) -> DataFrame:
    """(area_code, month, doses, previous, growth) against the calendar month before.

    The previous month is found by an equi-join on (area, month + 1), so a
    month without rows gives a null ``previous`` instead of skipping back.
    """
    monthly = (row_doses(admin).withColumn("month", month_start("admin_day"))
               .groupBy("area_code", "month").agg(F.sum("doses").alias("doses")))
    prev = monthly.select("area_code", F.add_months("month", 1).alias("month"),
                          F.col("doses").alias("previous"))
    joined = monthly.join(prev, ["area_code", "month"], "left")
    return joined.select("area_code", "month", "doses", "previous",
                         safe_ratio(F.col("doses") - F.col("previous"),
                                    F.when(F.col("previous") != 0, F.col("previous")))
                         .alias("growth"))


def late_arrival_profile(admin: DataFrame) -> DataFrame:
    """(area_code, lag_days, rows, doses): whole days from admin_day midnight UTC to loaded_at."""
    lag = F.floor((F.unix_micros("loaded_at") - F.unix_date("admin_day").cast("long") * DAY_MICROS)
                  / F.lit(DAY_MICROS)).cast("int")
    return (row_doses(admin).withColumn("lag_days", lag)
            .groupBy("area_code", "lag_days")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("doses").alias("doses")))


def top_sites_by_doses(admin: DataFrame, n: int = 20) -> DataFrame:
    """(rank, site_id, area_code, doses): the n sites with most doses, ties by site_id.

    ``orderBy(...).limit(n)`` plans a per-partition top-n followed by a merge
    of n rows per partition, so no task sees more than its own share.
    """
    per_site = (row_doses(admin).groupBy("site_id", "area_code").agg(F.sum("doses").alias("doses"))
                .groupBy("site_id")
                .agg(F.sum("doses").alias("doses"), F.min("area_code").alias("area_code")))
    top = per_site.orderBy(F.col("doses").desc(), F.col("site_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("doses").desc(), F.col("site_id").asc())).cast("int"))
    return ranked.select("rank", "site_id", "area_code", "doses")


def unexpected_age_bands(admin: DataFrame, standard: list[str] = STANDARD_AGE_BANDS) -> DataFrame:
    """(age_band, rows, first_day, last_day) for every non-standard band value."""
    return (admin.where(~F.col("age_band").isin(standard) | F.col("age_band").isNull())
            .groupBy("age_band")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("admin_day").alias("first_day"),
                 F.max("admin_day").alias("last_day")))


def calendar_columns(admin: DataFrame) -> DataFrame:
    """(admin_day, month, days_in_month, next_month, day_number) per distinct day."""
    days = admin.select("admin_day").distinct()
    return days.select("admin_day", month_start("admin_day").alias("month"),
                       days_in_month("admin_day").alias("days_in_month"),
                       next_month_start("admin_day").alias("next_month"),
                       day_number("admin_day").alias("day_number"))


def month_labels_it(admin: DataFrame) -> DataFrame:
    """(month, month_label, day_label) per distinct month, e.g. 'Marzo', '1 Marzo'."""
    months = admin.select(month_start("admin_day").alias("month")).distinct()
    return months.select("month", italian_month_name("month").alias("month_label"),
                         italian_day_label("month").alias("day_label"))


KINDS = ["first_doses", "second_doses", "prior_infection", "booster_doses"]


def area_dose_kind_mix(admin: DataFrame) -> DataFrame:
    """(month, area_code, first, second, prior_infection, booster, total, *_share).

    Doses per kind (nulls as 0, repeats and corrections as given) and each
    kind's share of the four-kind total of that month and area (null when the
    total is 0).
    """
    sums = (admin.withColumn("month", month_start("admin_day"))
            .groupBy("month", "area_code")
            .agg(*[F.sum(F.coalesce(F.col(k), F.lit(0))).alias(k) for k in KINDS]))
    total = sum((F.col(k) for k in KINDS), F.lit(0))
    out = sums.withColumn("total", total)
    for k in KINDS:
        out = out.withColumn(f"{k}_share",
                             safe_ratio(F.col(k), F.when(F.col("total") != 0, F.col("total"))))
    return out


def site_activity_streaks(admin: DataFrame) -> DataFrame:
    """(site_id, streak_start, streak_end, days, doses, gap_before): runs of consecutive active days.

    A site is active on a day with at least one detail row.  Consecutive
    active days form a streak (gaps and islands: day number minus the day's
    rank within the site is constant along a streak).  gap_before is the
    number of inactive days since the previous streak, null for the first.
    The window runs over distinct (site, day) pairs, so its groups are bounded
    by the calendar, not by the number of rows.
    """
    days = row_doses(admin).groupBy("site_id", "admin_day").agg(F.sum("doses").alias("doses"))
    order = Window.partitionBy("site_id").orderBy("admin_day")
    islands = days.withColumn(
        "_island", F.unix_date("admin_day") - F.row_number().over(order))
    streaks = (islands.groupBy("site_id", "_island")
               .agg(F.min("admin_day").alias("streak_start"), F.max("admin_day").alias("streak_end"),
                    F.count(F.lit(1)).alias("days"), F.sum("doses").alias("doses")))
    previous_end = F.lag("streak_end").over(Window.partitionBy("site_id").orderBy("streak_start"))
    return streaks.select("site_id", "streak_start", "streak_end", "days", "doses",
                          (F.datediff("streak_start", previous_end) - 1).alias("gap_before"))


def dose_kind_mismatches(admin: DataFrame) -> DataFrame:
    """(month, area_code, rows, mismatched, mismatch_share): rows whose four dose kinds
    do not add up to the doses by sex (all six counts present), per month and area."""
    kinds = F.col("first_doses") + F.col("second_doses") + F.col("prior_infection") \
        + F.col("booster_doses")
    known = F.col("male_doses").isNotNull() & F.col("female_doses").isNotNull()
    for k in KINDS:
        known = known & F.col(k).isNotNull()
    off = known & (kinds != F.col("male_doses") + F.col("female_doses"))
    agg = (admin.withColumn("month", month_start("admin_day"))
           .groupBy("month", "area_code")
           .agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(off, True)).alias("mismatched")))
    return agg.withColumn("mismatch_share", safe_ratio("mismatched", "rows"))


def supplier_area_shift(admin: DataFrame) -> DataFrame:
    """(area_code, month, leader, leader_doses, previous_leader): months where the leading
    supplier of an area changed from the month before.

    The leader of a month is the supplier with the most doses (the four kinds,
    nulls as 0); ties go to the supplier name first in code-point order.  The
    previous leader is that of the calendar month before; months right after a
    month without rows are not compared.
    """
    doses = null_as_zero_sum(*KINDS)
    per_supplier = (admin.withColumn("month", month_start("admin_day"))
                    .groupBy("area_code", "month", "supplier").agg(F.sum(doses).alias("doses")))
    # The smallest (-doses, name) is the supplier with the most doses, then the first name.
    leaders = per_supplier.groupBy("area_code", "month").agg(
        F.min_by(F.struct("supplier", "doses"),
                 F.struct((-F.col("doses")).alias("d"), F.col("supplier").alias("s")))
        .alias("_l"))
    leaders = leaders.select("area_code", "month", F.col("_l.supplier").alias("leader"),
                             F.col("_l.doses").alias("leader_doses"))
    previous = leaders.select("area_code", F.add_months("month", 1).alias("month"),
                              F.col("leader").alias("previous_leader"))
    return (leaders.join(previous, ["area_code", "month"], "inner")
            .where(F.col("leader") != F.col("previous_leader"))
            .select("area_code", "month", "leader", "leader_doses", "previous_leader"))


# ---------------------------------------------------------------- runners


def _admin(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).administrations


def run_monthly_doses_per_active_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_doses_per_active_site(_admin(spark, data_dir))


def run_supplier_month_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_month_mix(_admin(spark, data_dir))


def run_cumulative_area_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    return cumulative_area_doses(_admin(spark, data_dir))


def run_month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_over_month_growth(_admin(spark, data_dir))


def run_late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival_profile(_admin(spark, data_dir))


def run_top_sites_by_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_sites_by_doses(_admin(spark, data_dir))


def run_unexpected_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return unexpected_age_bands(_admin(spark, data_dir))


def run_calendar_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_columns(_admin(spark, data_dir))


def run_month_labels_it(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_labels_it(_admin(spark, data_dir))


def run_area_dose_kind_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_dose_kind_mix(_admin(spark, data_dir))


def run_site_activity_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_activity_streaks(_admin(spark, data_dir))


def run_dose_kind_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    return dose_kind_mismatches(_admin(spark, data_dir))


def run_supplier_area_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return supplier_area_shift(_admin(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# Independent statements of the same results in plain SQL (DuckDB dialect, tables
# as views under their names); tests compare the jobs above with them.

MONTHLY_DOSES_PER_ACTIVE_SITE_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', admin_day) AS DATE) AS month, area_code,
         sum(coalesce(male_doses, 0) + coalesce(female_doses, 0)) AS doses,
         count(DISTINCT site_id) AS active_sites
  FROM administrations GROUP BY 1, 2)
SELECT month, area_code, CAST(doses AS BIGINT) AS doses, active_sites,
       CAST(doses // (active_sites * day(last_day(month))) AS BIGINT) AS avg_per_site_day
FROM g
"""

SUPPLIER_MONTH_MIX_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', admin_day) AS DATE) AS month, supplier,
         sum(coalesce(first_doses, 0) + coalesce(second_doses, 0) + coalesce(prior_infection, 0)
             + coalesce(booster_doses, 0)) AS doses
  FROM administrations GROUP BY 1, 2)
SELECT month, supplier, CAST(doses AS BIGINT) AS doses,
       CASE WHEN sum(doses) OVER (PARTITION BY month) = 0 THEN NULL
            ELSE doses::DOUBLE / (sum(doses) OVER (PARTITION BY month))::DOUBLE END AS share
FROM g
"""

CUMULATIVE_AREA_DOSES_SQL = """
WITH g AS (
  SELECT area_code, admin_day, sum(coalesce(male_doses, 0) + coalesce(female_doses, 0)) AS doses
  FROM administrations GROUP BY 1, 2)
SELECT area_code, admin_day, CAST(doses AS BIGINT) AS doses,
       CAST(sum(doses) OVER (PARTITION BY area_code ORDER BY admin_day) AS BIGINT) AS cumulative
FROM g
"""

MONTH_OVER_MONTH_GROWTH_SQL = """
WITH g AS (
  SELECT area_code, CAST(date_trunc('month', admin_day) AS DATE) AS month,
         sum(coalesce(male_doses, 0) + coalesce(female_doses, 0)) AS doses
  FROM administrations GROUP BY 1, 2)
SELECT a.area_code, a.month, CAST(a.doses AS BIGINT) AS doses,
       CAST(p.doses AS BIGINT) AS previous,
       CASE WHEN p.doses IS NULL OR p.doses = 0 THEN NULL
            ELSE (a.doses - p.doses)::DOUBLE / p.doses::DOUBLE END AS growth
FROM g a LEFT JOIN g p
  ON p.area_code = a.area_code AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = a.month
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT area_code,
       CAST(floor((epoch_us(loaded_at) - (admin_day - DATE '1970-01-01') * 86400000000)
                  / 86400000000) AS INTEGER) AS lag_days,
       count(*) AS rows,
       CAST(sum(coalesce(male_doses, 0) + coalesce(female_doses, 0)) AS BIGINT) AS doses
FROM administrations GROUP BY 1, 2
"""

TOP_SITES_BY_DOSES_SQL = """
WITH s AS (
  SELECT site_id, min(area_code) AS area_code,
         sum(coalesce(male_doses, 0) + coalesce(female_doses, 0)) AS doses
  FROM administrations GROUP BY site_id)
SELECT CAST(row_number() OVER (ORDER BY doses DESC, site_id) AS INTEGER) AS rank, site_id,
       area_code, CAST(doses AS BIGINT) AS doses
FROM s ORDER BY doses DESC, site_id LIMIT 20
"""

UNEXPECTED_AGE_BANDS_SQL = """
SELECT age_band, count(*) AS rows, min(admin_day) AS first_day, max(admin_day) AS last_day
FROM administrations
WHERE age_band IS NULL OR age_band NOT IN ('12-19', '20-29', '30-39', '40-49', '50-59', '60-69',
                                           '70-79', '80-89', '90+')
GROUP BY age_band
"""

CALENDAR_COLUMNS_SQL = """
SELECT DISTINCT admin_day, CAST(date_trunc('month', admin_day) AS DATE) AS month,
       CAST(day(last_day(admin_day)) AS INTEGER) AS days_in_month,
       CAST(date_trunc('month', admin_day) + INTERVAL 1 MONTH AS DATE) AS next_month,
       CAST(admin_day - DATE '1970-01-01' AS INTEGER) AS day_number
FROM administrations
"""

MONTH_LABELS_IT_SQL = """
SELECT month, label AS month_label, '1 ' || label AS day_label FROM (
  SELECT DISTINCT CAST(date_trunc('month', admin_day) AS DATE) AS month FROM administrations) m,
  LATERAL (SELECT ['Gennaio','Febbraio','Marzo','Aprile','Maggio','Giugno','Luglio','Agosto',
                   'Settembre','Ottobre','Novembre','Dicembre'][month(m.month)] AS label)
"""

AREA_DOSE_KIND_MIX_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', admin_day) AS DATE) AS month, area_code,
         CAST(sum(coalesce(first_doses, 0)) AS BIGINT) AS first_doses,
         CAST(sum(coalesce(second_doses, 0)) AS BIGINT) AS second_doses,
         CAST(sum(coalesce(prior_infection, 0)) AS BIGINT) AS prior_infection,
         CAST(sum(coalesce(booster_doses, 0)) AS BIGINT) AS booster_doses
  FROM administrations GROUP BY 1, 2),
t AS (SELECT *, first_doses + second_doses + prior_infection + booster_doses AS total FROM g)
SELECT *, CASE WHEN total = 0 THEN NULL ELSE first_doses / total END AS first_doses_share,
       CASE WHEN total = 0 THEN NULL ELSE second_doses / total END AS second_doses_share,
       CASE WHEN total = 0 THEN NULL ELSE prior_infection / total END AS prior_infection_share,
       CASE WHEN total = 0 THEN NULL ELSE booster_doses / total END AS booster_doses_share
FROM t
"""

SITE_ACTIVITY_STREAKS_SQL = """
WITH d AS (
  SELECT site_id, admin_day, sum(coalesce(male_doses, 0) + coalesce(female_doses, 0)) AS doses
  FROM administrations GROUP BY 1, 2),
i AS (
  SELECT *, (admin_day - DATE '1970-01-01')
            - row_number() OVER (PARTITION BY site_id ORDER BY admin_day) AS island
  FROM d),
s AS (
  SELECT site_id, min(admin_day) AS streak_start, max(admin_day) AS streak_end,
         count(*) AS days, CAST(sum(doses) AS BIGINT) AS doses
  FROM i GROUP BY site_id, island)
SELECT site_id, streak_start, streak_end, days, doses,
       CAST(streak_start - lag(streak_end) OVER (PARTITION BY site_id ORDER BY streak_start) - 1
            AS INTEGER) AS gap_before
FROM s
"""

DOSE_KIND_MISMATCHES_SQL = """
SELECT CAST(date_trunc('month', admin_day) AS DATE) AS month, area_code, count(*) AS rows,
       count(*) FILTER (WHERE first_doses + second_doses + prior_infection + booster_doses
                              <> male_doses + female_doses) AS mismatched,
       (count(*) FILTER (WHERE first_doses + second_doses + prior_infection + booster_doses
                               <> male_doses + female_doses))::DOUBLE / count(*) AS mismatch_share
FROM administrations GROUP BY 1, 2
"""

SUPPLIER_AREA_SHIFT_SQL = """
WITH g AS (
  SELECT area_code, CAST(date_trunc('month', admin_day) AS DATE) AS month, supplier,
         CAST(sum(coalesce(first_doses, 0) + coalesce(second_doses, 0)
                  + coalesce(prior_infection, 0) + coalesce(booster_doses, 0)) AS BIGINT) AS doses
  FROM administrations GROUP BY 1, 2, 3),
l AS (
  SELECT area_code, month, supplier AS leader, doses AS leader_doses FROM (
    SELECT *, row_number() OVER (PARTITION BY area_code, month
                                 ORDER BY doses DESC, supplier) AS r FROM g) WHERE r = 1)
SELECT a.area_code, a.month, a.leader, a.leader_doses, p.leader AS previous_leader
FROM l a JOIN l p
  ON p.area_code = a.area_code AND CAST(p.month + INTERVAL 1 MONTH AS DATE) = a.month
WHERE a.leader <> p.leader
"""


# ---------------------------------------------------------------- uptake by age


def band_uptake_curve(admin: DataFrame, band_residents: DataFrame) -> DataFrame:
    """Cumulative first doses against residents, per area, age band and day.

    Resent rows count once, and the early band 16-19 counts as 12-19.  Every (area, band)
    of either table has a row for every day of the feed, so that all curves can be compared;
    the days are a bounded calendar and reach the driver.
    """
    band = F.when(F.col("age_band") == "16-19", "12-19").otherwise(F.col("age_band"))
    daily = (distinct_rows(admin).withColumn("age_band", band).groupBy("area_code", "age_band", "admin_day")
             .agg(F.coalesce(F.sum("first_doses"), F.lit(0)).alias("first_doses")))
    days = sorted(r[0] for r in admin.select("admin_day").where("admin_day IS NOT NULL").distinct().collect())
    pair = ["area_code", "age_band"]
    grid = (daily.select(*pair).union(band_residents.select(*pair)).distinct()
            .withColumn("admin_day", F.explode(F.lit(days) if days else F.array().cast("array<date>"))))
    people = band_residents.groupBy(*pair).agg(F.max("population").alias("residents"))
    so_far = Window.partitionBy(*pair).orderBy("admin_day")
    return (grid.join(daily, [*pair, "admin_day"], "left").join(people, pair, "left")
            .withColumn("first_doses", F.coalesce("first_doses", F.lit(0)))
            .withColumn("cumulative", F.sum("first_doses").over(so_far))
            .select(*pair, "admin_day", "first_doses", "cumulative", "residents",
                    F.when(F.col("residents") != 0, F.col("cumulative").cast("double") / F.col("residents"))
                    .alias("uptake")))


def run_band_uptake_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return band_uptake_curve(t.administrations, t.band_residents)


BAND_UPTAKE_CURVE_SQL = """
WITH rows AS (SELECT DISTINCT * FROM administrations),
daily AS (SELECT area_code, CASE WHEN age_band = '16-19' THEN '12-19' ELSE age_band END AS age_band,
                 admin_day, SUM(first_doses) AS first_doses FROM rows GROUP BY ALL),
pairs AS (SELECT area_code, age_band FROM daily UNION SELECT area_code, age_band FROM band_residents),
days AS (SELECT DISTINCT admin_day FROM administrations WHERE admin_day IS NOT NULL),
curve AS (
  SELECT p.area_code, p.age_band, d.admin_day, CAST(COALESCE(x.first_doses, 0) AS BIGINT) AS first_doses,
         r.population AS residents
  FROM pairs p CROSS JOIN days d LEFT JOIN daily x USING (area_code, age_band, admin_day)
  LEFT JOIN band_residents r USING (area_code, age_band)),
summed AS (
  SELECT *, CAST(SUM(first_doses) OVER (PARTITION BY area_code, age_band ORDER BY admin_day) AS BIGINT) AS cumulative
  FROM curve)
SELECT area_code, age_band, admin_day, first_doses, cumulative, residents,
       CASE WHEN residents <> 0 THEN CAST(cumulative AS DOUBLE) / residents END AS uptake
FROM summed
"""
