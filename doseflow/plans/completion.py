"""Figures corrected for reports that are missing or still on their way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.functions.calendar import DAY_MICROS
from doseflow.plans.activity import row_doses
from doseflow.plans.quality import latest_daily_reports
from doseflow.sources.tables import Tables

AS_OF, NOWCAST_DAYS = "2021-06-04", (2, 61)


def complete_area_reports(daily: DataFrame) -> DataFrame:
    """Daily totals per area, with the days filled that an office left out.

    Columns: area_code, day, reported_offices, filled_offices, reported_total, complete_total.
    A missing day, or one whose latest submission has no total, lies on the straight line
    between the office's reported days around it.  Nothing is filled before an office's
    first or after its last reported day.
    """
    reported = latest_daily_reports(daily).where("total IS NOT NULL")
    following = F.lead(F.struct("report_day", "total")).over(Window.partitionBy("office_id").orderBy("report_day"))
    stretch = reported.select("area_code", "report_day", "total", following.alias("next")).select(
        "area_code", "report_day", "total", F.col("next.total").alias("next_total"),
        F.coalesce(F.datediff("next.report_day", "report_day"), F.lit(1)).alias("days"))
    days = stretch.select("*", F.explode(F.sequence(F.lit(0), F.col("days") - 1)).alias("step"))
    given = F.col("step") == 0
    line = F.col("total") + (F.col("next_total") - F.col("total")) * F.col("step") / F.col("days")
    sums = days.groupBy("area_code", F.date_add("report_day", F.col("step")).alias("day")).agg(
        F.count_if(given).alias("reported_offices"), F.count_if(~given).alias("filled_offices"),
        F.coalesce(F.sum(F.when(given, F.col("total"))), F.lit(0)).alias("reported_total"),
        F.coalesce(F.sum(F.when(~given, line)), F.lit(0.0)).alias("filled_total"))
    return sums.select("area_code", "day", "reported_offices", "filled_offices", "reported_total",
                       (F.col("reported_total") + F.col("filled_total")).alias("complete_total"))


def nowcast_recent_doses(admin: DataFrame, as_of: str = AS_OF, ages: tuple[int, int] = NOWCAST_DAYS) -> DataFrame:
    """(area_code, day, known, estimate, final): doses of recent days, corrected for rows still to come.

    ``known`` are the doses loaded before ``as_of``.  They are divided by the share of a
    day's doses that is usually loaded at that age, learned from all days older than
    ``ages`` (smallest and largest number of days before ``as_of``).  The estimate is null
    where no such share is known.  ``final`` holds all doses and never enters the estimate.
    """
    youngest, oldest = ages
    now = F.lit(as_of).cast("date")
    loaded = F.floor(F.unix_micros("loaded_at") / F.lit(DAY_MICROS)).cast("int")
    daily = row_doses(admin).groupBy("area_code", F.col("admin_day").alias("day"), loaded.alias("loaded")).agg(
        F.sum("doses").alias("doses"))
    known = F.col("loaded") < F.unix_date(now)

    lag = F.least(F.col("loaded") - F.unix_date("day"), F.lit(oldest))
    lags = daily.where(known & (F.col("day") < F.date_sub(now, oldest))).groupBy(lag.alias("lag")).agg(
        F.sum("doses").alias("doses"))
    shares = lags.select("*", F.explode(F.sequence(F.lit(youngest), F.lit(oldest))).alias("age")).groupBy("age").agg(
        F.try_divide(F.sum(F.when(F.col("lag") < F.col("age"), F.col("doses"))), F.sum("doses")).alias("share"))

    recent = F.col("day").between(F.date_sub(now, oldest), F.date_sub(now, youngest))
    totals = daily.groupBy("area_code", "day").agg(
        F.coalesce(F.sum(F.when(known, F.col("doses"))), F.lit(0)).alias("known"), F.sum("doses").alias("final"),
        F.max(known).alias("seen"))
    areas = totals.groupBy("area_code").agg(
        F.map_from_entries(F.collect_list(F.when(recent, F.struct("day", F.struct("known", "final"))))).alias("by_day"),
        F.max("seen").alias("seen")).where("seen")
    rows = areas.select("area_code", "by_day", F.explode(F.sequence(F.lit(youngest), F.lit(oldest))).alias("age"))
    rows = rows.withColumn("day", F.date_sub(now, F.col("age"))).withColumn("doses", F.try_element_at("by_day", F.col("day")))
    nothing = F.lit(0).cast("long")
    return rows.join(shares, "age", "left").withColumn("known", F.coalesce("doses.known", nothing)).select(
        "area_code", "day", "known", F.when(F.col("share") > 0, F.col("known") / F.col("share")).alias("estimate"),
        F.coalesce("doses.final", nothing).alias("final"))


def run_complete_area_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return complete_area_reports(Tables(spark, data_dir).daily_totals)


def run_nowcast_recent_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    return nowcast_recent_doses(Tables(spark, data_dir).administrations)


COMPLETE_AREA_REPORTS_SQL = """
WITH latest AS (
  SELECT DISTINCT office_id, area_code, report_day, total FROM daily_totals d
  WHERE received_at = (SELECT max(received_at) FROM daily_totals x
                       WHERE x.office_id = d.office_id AND x.report_day = d.report_day)),
r AS (SELECT * FROM latest WHERE total IS NOT NULL),
spans AS (SELECT office_id, area_code, min(report_day) AS a, max(report_day) AS b FROM r GROUP BY ALL),
cal AS (SELECT office_id, area_code, CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM spans),
around AS (
  SELECT c.*, (SELECT max(report_day) FROM r WHERE r.office_id = c.office_id AND r.report_day <= c.day) AS before,
         (SELECT min(report_day) FROM r WHERE r.office_id = c.office_id AND r.report_day >= c.day) AS after
  FROM cal c)
SELECT c.area_code, c.day, count(*) FILTER (WHERE before = day) AS reported_offices,
       count(*) FILTER (WHERE before < day) AS filled_offices,
       CAST(coalesce(sum(p.total) FILTER (WHERE before = day), 0) AS BIGINT) AS reported_total,
       sum(CASE WHEN before = day THEN CAST(p.total AS DOUBLE)
                ELSE (p.total * (after - day) + n.total * (day - before)) / (after - before) END) AS complete_total
FROM around c JOIN r p ON p.office_id = c.office_id AND p.report_day = before
JOIN r n ON n.office_id = c.office_id AND n.report_day = after
GROUP BY c.area_code, c.day
"""

NOWCAST_RECENT_DOSES_SQL = """
WITH d AS (
  SELECT area_code, admin_day, coalesce(male_doses, 0) + coalesce(female_doses, 0) AS doses,
         loaded_at AT TIME ZONE 'UTC' AS loaded FROM administrations),
k AS (SELECT * FROM d WHERE loaded < TIMESTAMP '2021-06-04'),
settled AS (SELECT * FROM k WHERE admin_day <= DATE '2021-04-03'),
days AS (SELECT CAST(unnest(generate_series(DATE '2021-04-04', DATE '2021-06-02', INTERVAL 1 DAY)) AS DATE) AS day),
share AS (
  SELECT day, (SELECT sum(doses) FILTER (WHERE loaded < admin_day + to_days(CAST(DATE '2021-06-04' - day AS INTEGER)))
                      / nullif(sum(doses), 0) FROM settled) AS share FROM days),
known AS (SELECT area_code, admin_day AS day, sum(doses) AS known FROM k GROUP BY ALL),
final AS (SELECT area_code, admin_day AS day, sum(doses) AS final FROM d GROUP BY ALL)
SELECT area_code, day, CAST(coalesce(known, 0) AS BIGINT) AS known,
       CASE WHEN share > 0 THEN coalesce(known, 0) / share END AS estimate, CAST(coalesce(final, 0) AS BIGINT) AS final
FROM (SELECT DISTINCT area_code FROM k) CROSS JOIN share
LEFT JOIN known USING (area_code, day) LEFT JOIN final USING (area_code, day)
"""
