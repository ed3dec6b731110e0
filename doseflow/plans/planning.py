"""Planning figures from the detail feed: daily outlook, days to a target, dose intervals, second doses due.

Each job reduces the detail rows to daily or weekly aggregates first; windows and
lookups only meet those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.functions.numeric import null_as_zero_sum, truncating_div
from doseflow.operators.relational import distinct_rows, filter_date_range
from doseflow.plans.activity import row_doses
from doseflow.sources.tables import Tables

FIT_START, FIT_END, OUTLOOK_END = "2021-02-01", "2021-05-31", "2021-06-30"
PACE_DAYS, TARGET_PERCENT = 28, 70


def area_daily_outlook(admin: DataFrame, start: str = FIT_START, end: str = FIT_END,
                       until: str = OUTLOOK_END) -> DataFrame:
    """(area_code, day, forecast, actual) for every day after ``end`` up to ``until``.

    Least squares over the observed days from ``start`` to ``end``, with one level per
    weekday and one slope for all: the slope comes from the days' distances to their
    weekday's means, so the sums of each weekday are all that the fit needs.  The forecast
    is null where the days do not determine it; ``actual`` never enters the fit.
    """
    last = F.lit(end).cast("date")
    daily = (row_doses(filter_date_range(admin, "admin_day", start, until))
             .groupBy("area_code", F.col("admin_day").alias("day")).agg(F.sum("doses").alias("doses")))
    fitted = F.col("day") <= last
    x, y = F.when(fitted, F.datediff("day", last)), F.when(fitted, F.col("doses"))
    weekdays = daily.groupBy("area_code", F.weekday("day").alias("weekday")).agg(
        F.regr_count(y, x).alias("days"), F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"),
        F.regr_avgx(y, x).alias("x"), F.regr_avgy(y, x).alias("y"),
        F.collect_list(F.when(~fitted, F.struct("day", "doses"))).alias("later"))
    models = weekdays.groupBy("area_code").agg(
        F.sum("days").alias("days"), F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("slope"),
        F.map_from_entries(F.collect_list(F.struct("weekday", F.struct("x", "y")))).alias("means"),
        F.map_from_entries(F.flatten(F.collect_list("later"))).alias("actual")).where("days > 0")
    ahead = models.withColumn("day", F.explode(F.sequence(F.date_add(last, 1), F.lit(until).cast("date"))))
    mean = F.try_element_at("means", F.weekday("day"))
    return ahead.select(
        "area_code", "day",
        (mean["y"] + F.col("slope") * (F.datediff("day", last) - mean["x"])).alias("forecast"),
        F.coalesce(F.try_element_at("actual", F.col("day")), F.lit(0)).alias("actual"))


def days_to_coverage_target(admin: DataFrame, band_residents: DataFrame, end: str = FIT_END,
                            pace_days: int = PACE_DAYS, percent: int = TARGET_PERCENT) -> DataFrame:
    """(area_code, residents, given, recent, days_left): days from ``end`` to the target.

    The target is a first dose for ``percent`` of the residents; the pace is that of the
    last ``pace_days`` days.  Whole numbers throughout, so no rounding moves a day.  Resent
    rows count once.  days_left is null when the target is out of reach.
    """
    last = F.lit(end).cast("date")
    recent = F.when(F.col("admin_day") > F.date_sub(last, pace_days), F.col("first_doses"))
    doses = (distinct_rows(admin.where(F.col("admin_day") <= last)).groupBy("area_code")
             .agg(F.sum("first_doses").alias("given"), F.sum(recent).alias("recent")))
    people = band_residents.groupBy("area_code").agg(F.sum("population").alias("residents"))
    missing = F.lit(pace_days) * (F.lit(percent) * F.col("residents") - F.lit(100) * F.col("given"))
    return (people.join(doses, "area_code", "left").fillna(0, ["given", "recent"])
            .withColumn("pace", F.lit(100) * F.col("recent"))
            .withColumn("rounded_up", missing + F.col("pace") - 1)
            .select("area_code", "residents", "given", "recent",
                    F.when(missing <= 0, F.lit(0).cast("long"))
                    .when(F.col("recent") > 0, truncating_div("rounded_up", "pace")).alias("days_left")))


def dose_interval_estimate(admin: DataFrame) -> DataFrame:
    """Days between first and second dose, per area, supplier and day of the second dose.

    Second doses are taken to follow the order of the first ones: a day's interval goes back
    to the first day whose running first doses reach the day's running second doses.  Both
    kinds of running sums are put in one falling order, where that day is the smallest so far.
    """
    pair = ["area_code", "supplier"]
    so_far = Window.partitionBy(*pair).orderBy("admin_day")
    sums = (admin.groupBy(*pair, "admin_day")
            .agg(F.sum(null_as_zero_sum("first_doses")).alias("first"),
                 F.sum(null_as_zero_sum("second_doses")).alias("second"))
            .select(*pair, "admin_day", F.sum("first").over(so_far).alias("cum_first"),
                    F.sum("second").over(so_far).alias("cum_second")))
    no_day = F.lit(None).cast("date")
    events = sums.select("*", F.inline(F.array(
        F.struct(F.col("cum_first").alias("level"), F.col("admin_day").alias("reached"), F.lit(False).alias("asks")),
        F.struct(F.col("cum_second").alias("level"), no_day.alias("reached"), F.lit(True).alias("asks")))))
    falling = Window.partitionBy(*pair).orderBy(F.col("level").desc())
    found = events.withColumn("since", F.min("reached").over(falling)).where("asks")
    known = (F.col("cum_second") > 0) & (F.col("since") <= F.col("admin_day"))
    return found.select(*pair, "admin_day", "cum_first", "cum_second",
                        (F.col("cum_first") - F.col("cum_second")).alias("waiting"),
                        F.when(known, F.datediff("admin_day", "since")).alias("interval_days"))


def second_dose_demand(admin: DataFrame, end: str = FIT_END, until: str = OUTLOOK_END) -> DataFrame:
    """(area_code, supplier, day, interval_days, due, given) for every day after ``end`` up to ``until``.

    People are taken to get their second dose as long after the first one as those at the
    pair's latest day up to ``end``.  ``due`` is null when that interval is unknown, or leads
    back to a day after ``end``.  ``given`` is there for comparison only.
    """
    pair = ["area_code", "supplier"]
    last = F.lit(end).cast("date")
    daily = admin.where(F.col("admin_day") <= F.lit(until).cast("date")).groupBy(*pair, "admin_day").agg(
        F.sum(null_as_zero_sum("first_doses")).alias("first_doses"),
        F.sum(null_as_zero_sum("second_doses")).alias("second_doses"))
    doses = daily.groupBy(*pair).agg(
        F.map_from_entries(F.collect_list(F.struct("admin_day", F.struct("first_doses", "second_doses")))).alias("doses"))
    latest = dose_interval_estimate(daily.where(F.col("admin_day") <= last)).groupBy(*pair).agg(
        F.max_by("interval_days", "admin_day").alias("interval_days"))
    ahead = latest.join(doses, pair).withColumn(
        "day", F.explode(F.sequence(F.date_add(last, 1), F.lit(until).cast("date"))))
    since = F.date_sub("day", F.col("interval_days"))
    nothing = F.lit(0).cast("long")
    return ahead.select(
        *pair, "day", "interval_days",
        F.when(since <= last, F.coalesce(F.try_element_at("doses", since)["first_doses"], nothing)).alias("due"),
        F.coalesce(F.try_element_at("doses", F.col("day"))["second_doses"], nothing).alias("given"))


# ---------------------------------------------------------------- runners


def run_area_daily_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_daily_outlook(Tables(spark, data_dir).administrations)


def run_days_to_coverage_target(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return days_to_coverage_target(t.administrations, t.band_residents)


def run_dose_interval_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return dose_interval_estimate(Tables(spark, data_dir).administrations)


def run_second_dose_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return second_dose_demand(Tables(spark, data_dir).administrations)


# ---------------------------------------------------------------- reference SQL

DAYS_TO_COVERAGE_TARGET_SQL = """
WITH d AS (
  SELECT area_code, CAST(sum(first_doses) AS BIGINT) AS given,
         CAST(coalesce(sum(first_doses) FILTER (WHERE admin_day >= DATE '2021-05-04'), 0) AS BIGINT) AS recent
  FROM (SELECT DISTINCT * FROM administrations) WHERE admin_day <= DATE '2021-05-31' GROUP BY area_code),
p AS (SELECT area_code, CAST(sum(population) AS BIGINT) AS residents FROM band_residents GROUP BY area_code),
j AS (SELECT area_code, residents, coalesce(given, 0) AS given, coalesce(recent, 0) AS recent
      FROM p LEFT JOIN d USING (area_code))
SELECT *, CASE WHEN 10 * given >= 7 * residents THEN 0
               WHEN recent > 0 THEN CAST((28 * (7 * residents - 10 * given) + 10 * recent - 1) // (10 * recent) AS BIGINT)
          END AS days_left
FROM j
"""

DOSE_INTERVAL_ESTIMATE_SQL = """
WITH d AS (
  SELECT area_code, supplier, admin_day, sum(coalesce(first_doses, 0)) AS f, sum(coalesce(second_doses, 0)) AS s
  FROM administrations GROUP BY ALL),
c AS (
  SELECT area_code, supplier, admin_day, CAST(sum(f) OVER w AS BIGINT) AS cum_first,
         CAST(sum(s) OVER w AS BIGINT) AS cum_second
  FROM d WINDOW w AS (PARTITION BY area_code, supplier ORDER BY admin_day)),
l AS (
  SELECT c.*, (SELECT min(e.admin_day) FROM c e
               WHERE e.area_code = c.area_code AND e.supplier = c.supplier AND e.admin_day <= c.admin_day
                 AND e.cum_first >= c.cum_second) AS since FROM c)
SELECT area_code, supplier, admin_day, cum_first, cum_second, cum_first - cum_second AS waiting,
       CASE WHEN cum_second > 0 THEN CAST(admin_day - since AS INTEGER) END AS interval_days
FROM l
"""

SECOND_DOSE_DEMAND_SQL = "WITH i AS (" + DOSE_INTERVAL_ESTIMATE_SQL + """),
latest AS (
  SELECT area_code, supplier, interval_days FROM i WHERE admin_day <= DATE '2021-05-31'
  QUALIFY row_number() OVER (PARTITION BY area_code, supplier ORDER BY admin_day DESC) = 1),
days AS (SELECT CAST(unnest(generate_series(DATE '2021-06-01', DATE '2021-06-30', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT area_code, supplier, day, interval_days,
       CASE WHEN day - interval_days <= DATE '2021-05-31' THEN CAST(coalesce(
         (SELECT sum(first_doses) FROM administrations a WHERE a.area_code = l.area_code AND a.supplier = l.supplier
            AND a.admin_day = day - interval_days), 0) AS BIGINT) END AS due,
       CAST(coalesce((SELECT sum(second_doses) FROM administrations a WHERE a.area_code = l.area_code
            AND a.supplier = l.supplier AND a.admin_day = day), 0) AS BIGINT) AS given
FROM latest l CROSS JOIN days
"""
