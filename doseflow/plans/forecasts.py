"""Next-month forecasts of daily doses to women per age band and area, and the top five.

Doses to women are first summed per observed (day, age band, area).  Each
(month, age band, area) group is fitted on its observed days only, with x the
day's distance in days to the first day of the next month, so the fitted
intercept is the forecast for that day.  Forecasts are exact integers
truncated toward zero (see ``functions.numeric.exact_intercept``).
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doseflow.functions.calendar import italian_day_label, month_start, next_month_start
from doseflow.operators.relational import (filter_date_range, number_bounded_rows,
                                           top_n_per_group)
from doseflow.operators.trend import forecast_next_month, linear_trend
from doseflow.session import dataset_dir, ensure_checkpoint_dir
from doseflow.sinks.text import read_result_dir, write_report, write_result_csv
from doseflow.sources.tables import Tables

WINDOW_START, WINDOW_END = "2021-02-01", "2021-05-31"
TOP_N = 5

RESULT_SCHEMA = T.StructType([
    T.StructField("target_day", T.DateType()), T.StructField("age_band", T.StringType()),
    T.StructField("area", T.StringType()), T.StructField("forecast", T.LongType()),
    T.StructField("rank", T.IntegerType())])
REPORT_HEADERS = ["Date", "Age", "Area", "#Vaccinations"]


def daily_female_doses(admin: DataFrame) -> DataFrame:
    """(admin_day, age_band, area, female_doses, rows) over rows with non-null female_doses."""
    return (admin.where(F.col("female_doses").isNotNull())
            .groupBy("admin_day", "age_band", F.col("area_name").alias("area"))
            .agg(F.sum("female_doses").alias("female_doses"),
                 F.count(F.lit(1)).alias("rows")))


def window_daily_female_doses(admin: DataFrame, start: str = WINDOW_START,
                              end: str = WINDOW_END) -> DataFrame:
    """Daily doses to women restricted to the forecast window (filter pushed to the scan)."""
    return daily_female_doses(filter_date_range(admin, "admin_day", start, end))


def area_band_month_trend(admin: DataFrame, start: str = WINDOW_START,
                          end: str = WINDOW_END) -> DataFrame:
    """(month, age_band, area, n, slope, intercept): untruncated fit per group."""
    daily = window_daily_female_doses(admin, start, end)
    axis = (daily.withColumn("month", month_start("admin_day"))
            .withColumn("x", F.datediff("admin_day", next_month_start("admin_day"))))
    return linear_trend(axis, ["month", "age_band", "area"], "x", "female_doses")


def next_month_forecasts(admin: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END,
                         min_days: int = 1) -> DataFrame:
    """(target_day, age_band, area, n, forecast) for every group, before ranking."""
    daily = window_daily_female_doses(admin, start, end)
    fitted = forecast_next_month(daily, ["age_band", "area"], "admin_day", "female_doses",
                                 min_days=min_days)
    return fitted.select("target_day", "age_band", "area", "n", "forecast")


def top_area_forecasts(admin: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END,
                       n: int = TOP_N, min_days: int = 1) -> DataFrame:
    """(target_day, age_band, area, forecast, rank): up to n areas per (target_day, age_band).

    Highest forecast first; equal forecasts are ordered by area name in
    code-point order.  ``min_days=2`` keeps only groups with two or more
    observed days, so one-day groups neither appear nor push others out.
    """
    forecasts = next_month_forecasts(admin, start, end, min_days)
    top = top_n_per_group(forecasts, ["target_day", "age_band"],
                          [F.col("forecast").desc(), F.col("area").asc()], n)
    return top.select("target_day", "age_band", "area", "forecast",
                      F.col("rank").cast("int").alias("rank"))


def top_area_forecasts_report(top: DataFrame) -> DataFrame:
    """(line_no, date_label, age_band, area, forecast) in report order.

    Ordered by date, age band (code point), forecast descending, then area.
    """
    labelled = top.select("target_day", italian_day_label("target_day").alias("date_label"),
                          "age_band", "area", "forecast")
    numbered = number_bounded_rows(labelled, [F.col("target_day"), F.col("age_band"),
                                              F.col("forecast").desc(), F.col("area")])
    return numbered.select("line_no", "date_label", "age_band", "area", "forecast")


def min_observation_groups(admin: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END,
                           min_days: int = 2) -> DataFrame:
    """Daily rows of (month, age_band, area) groups with at least ``min_days`` observed days.

    The group size is an aggregate joined back on the group key (no window
    over a possibly huge group).
    """
    daily = window_daily_female_doses(admin, start, end).withColumn(
        "month", month_start("admin_day"))
    keys = ["month", "age_band", "area"]
    sizes = (daily.groupBy(*keys).agg(F.count(F.lit(1)).alias("observed_days"))
             .where(F.col("observed_days") >= min_days))
    return daily.join(sizes, keys).select("month", "admin_day", "age_band", "area",
                                          "female_doses", "observed_days")


def target_days(start: str, end: str) -> list[date]:
    """The days that a window's forecasts aim at: the first of the month after each of its months."""
    days, month = [], date.fromisoformat(start).replace(day=1)
    while month <= date.fromisoformat(end):
        month = (month + timedelta(days=32)).replace(day=1)
        days.append(month)
    return days


def forecast_backtest(admin: DataFrame, start: str = WINDOW_START,
                      end: str = WINDOW_END) -> DataFrame:
    """Each group's forecast next to the doses to women actually given on its target day."""
    forecasts = next_month_forecasts(admin, start, end)
    firsts = admin.where(F.col("admin_day").isin(target_days(start, end)))
    actual = daily_female_doses(firsts).select(
        F.col("admin_day").alias("target_day"), "age_band", "area",
        F.col("female_doses").alias("actual"))
    joined = forecasts.join(actual, ["target_day", "age_band", "area"], "left")
    return (joined.withColumn("actual", F.coalesce("actual", F.lit(0)).cast("long"))
            .withColumn("error", F.col("forecast") - F.col("actual"))
            .select("target_day", "age_band", "area", "forecast", "actual", "error",
                    F.abs("error").alias("abs_error")))


def export_key_collisions(report: DataFrame) -> DataFrame:
    """Short row keys (date label, area) that several forecast rows would share."""
    keyed = report.withColumn("short_key", F.concat_ws(" ", "date_label", "area"))
    return (keyed.groupBy("short_key")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sort_array(F.collect_list("age_band")).alias("age_bands"))
            .where(F.col("rows") >= 2))


def forecast_error_by_band(admin: DataFrame, start: str = WINDOW_START,
                           end: str = WINDOW_END) -> DataFrame:
    """(target_day, age_band, groups, mean_abs_error, mean_error) of the back-tested forecasts."""
    return (forecast_backtest(admin, start, end).groupBy("target_day", "age_band")
            .agg(F.count(F.lit(1)).alias("groups"), F.avg("abs_error").alias("mean_abs_error"),
                 F.avg("error").alias("mean_error")))


# ---------------------------------------------------------------- runners


def _write_forecast_report(report: DataFrame, path: str) -> None:
    write_report(report, path, "line_no", ["date_label", "age_band", "area", "forecast"],
                 REPORT_HEADERS)


def run_top_area_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the top-five forecasts (headerless CSV) and their report; return the stored rows."""
    t = Tables(spark, data_dir)
    out = dataset_dir(spark, data_dir, "results", "top_area_forecasts")
    write_result_csv(top_area_forecasts(t.administrations), out)
    stored = read_result_dir(spark, out, RESULT_SCHEMA)
    _write_forecast_report(top_area_forecasts_report(stored),
                           dataset_dir(spark, data_dir, "reports", "top_area_forecasts"))
    return stored.orderBy("target_day", "age_band", "rank")


def run_top_area_forecasts_min2(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return top_area_forecasts(t.administrations, min_days=2).orderBy(
        "target_day", "age_band", "rank")


def run_top_area_forecasts_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ';' forecast report and return its numbered rows."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    report = top_area_forecasts_report(top_area_forecasts(t.administrations)).checkpoint()
    _write_forecast_report(report, dataset_dir(spark, data_dir, "reports", "top_area_forecasts"))
    return report.orderBy("line_no")


def run_daily_female_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_female_doses(Tables(spark, data_dir).administrations)


def run_area_band_month_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_band_month_trend(Tables(spark, data_dir).administrations)


def run_next_month_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return next_month_forecasts(Tables(spark, data_dir).administrations)


def run_min_observation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return min_observation_groups(Tables(spark, data_dir).administrations)


def run_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_backtest(Tables(spark, data_dir).administrations)


def run_export_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    top = top_area_forecasts(Tables(spark, data_dir).administrations)
    return export_key_collisions(top_area_forecasts_report(top))


def run_forecast_error_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_error_by_band(Tables(spark, data_dir).administrations)


# ---------------------------------------------------------------- reference SQL
# Independent statements of the same results in plain SQL (DuckDB dialect, tables
# as views under their names); tests compare the jobs above with them.

DAILY_FEMALE_DOSES_SQL = """
SELECT admin_day, age_band, area_name AS area, CAST(sum(female_doses) AS BIGINT) AS female_doses,
       count(*) AS rows
FROM administrations WHERE female_doses IS NOT NULL
GROUP BY 1, 2, 3
"""

AREA_BAND_MONTH_TREND_SQL = """
WITH d AS (
  SELECT admin_day, age_band, area_name AS area, sum(female_doses) AS y
  FROM administrations
  WHERE female_doses IS NOT NULL AND admin_day BETWEEN DATE '2021-02-01' AND DATE '2021-05-31'
  GROUP BY 1, 2, 3),
p AS (
  SELECT *, CAST(date_trunc('month', admin_day) AS DATE) AS month,
         (admin_day - CAST(date_trunc('month', admin_day) + INTERVAL 1 MONTH AS DATE))::DOUBLE AS x
  FROM d)
SELECT month, age_band, area, count(*) AS n,
       CASE WHEN count(*) >= 2 THEN regr_slope(y::DOUBLE, x) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(y::DOUBLE, x) END AS intercept
FROM p GROUP BY 1, 2, 3
"""

_NEXT_MONTH_FORECASTS_CTE = """
d AS (
  SELECT admin_day, age_band, area_name AS area, sum(female_doses) AS y
  FROM administrations
  WHERE female_doses IS NOT NULL AND admin_day BETWEEN DATE '2021-02-01' AND DATE '2021-05-31'
  GROUP BY 1, 2, 3),
p AS (
  SELECT *, CAST(date_trunc('month', admin_day) + INTERVAL 1 MONTH AS DATE) AS target_day FROM d),
g AS (
  SELECT target_day, age_band, area, count(*) AS n,
         sum(admin_day - target_day)::HUGEINT AS sx, sum(y)::HUGEINT AS sy,
         sum((admin_day - target_day) * (admin_day - target_day))::HUGEINT AS sxx,
         sum((admin_day - target_day) * y)::HUGEINT AS sxy
  FROM p GROUP BY 1, 2, 3),
f AS (
  SELECT target_day, age_band, area, n,
         CAST(CASE WHEN n * sxx - sx * sx = 0 THEN 0
                   ELSE (sy * sxx - sx * sxy) // (n * sxx - sx * sx) END AS BIGINT) AS forecast
  FROM g)
"""

NEXT_MONTH_FORECASTS_SQL = "WITH " + _NEXT_MONTH_FORECASTS_CTE + """
SELECT target_day, age_band, area, n, forecast FROM f
"""

TOP_AREA_FORECASTS_SQL = "WITH " + _NEXT_MONTH_FORECASTS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY target_day, age_band
                                   ORDER BY forecast DESC, area ASC) AS rank FROM f)
SELECT target_day, age_band, area, forecast, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 5 ORDER BY target_day, age_band, rank
"""

TOP_AREA_FORECASTS_MIN2_SQL = "WITH " + _NEXT_MONTH_FORECASTS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY target_day, age_band
                                   ORDER BY forecast DESC, area ASC) AS rank
      FROM f WHERE n >= 2)
SELECT target_day, age_band, area, forecast, CAST(rank AS INTEGER) AS rank
FROM r WHERE rank <= 5 ORDER BY target_day, age_band, rank
"""

TOP_AREA_FORECASTS_REPORT_SQL = "WITH " + _NEXT_MONTH_FORECASTS_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY target_day, age_band
                                   ORDER BY forecast DESC, area ASC) AS rank FROM f),
t AS (SELECT * FROM r WHERE rank <= 5)
SELECT CAST(row_number() OVER (ORDER BY target_day, age_band, forecast DESC, area) AS INTEGER)
         AS line_no,
       CAST(day(target_day) AS VARCHAR) || ' ' ||
       ['Gennaio','Febbraio','Marzo','Aprile','Maggio','Giugno','Luglio','Agosto',
        'Settembre','Ottobre','Novembre','Dicembre'][month(target_day)] AS date_label,
       age_band, area, forecast
FROM t ORDER BY line_no
"""

MIN_OBSERVATION_GROUPS_SQL = """
WITH d AS (
  SELECT admin_day, age_band, area_name AS area, CAST(sum(female_doses) AS BIGINT) AS female_doses
  FROM administrations
  WHERE female_doses IS NOT NULL AND admin_day BETWEEN DATE '2021-02-01' AND DATE '2021-05-31'
  GROUP BY 1, 2, 3),
m AS (SELECT *, CAST(date_trunc('month', admin_day) AS DATE) AS month FROM d),
c AS (SELECT *, count(*) OVER (PARTITION BY month, age_band, area) AS observed_days FROM m)
SELECT month, admin_day, age_band, area, female_doses, observed_days FROM c
WHERE observed_days >= 2
"""

FORECAST_BACKTEST_SQL = "WITH " + _NEXT_MONTH_FORECASTS_CTE + """,
a AS (SELECT admin_day, age_band, area_name AS area, sum(female_doses) AS actual
      FROM administrations WHERE female_doses IS NOT NULL GROUP BY 1, 2, 3)
SELECT f.target_day, f.age_band, f.area, f.forecast,
       CAST(coalesce(a.actual, 0) AS BIGINT) AS actual,
       CAST(f.forecast - coalesce(a.actual, 0) AS BIGINT) AS error,
       CAST(abs(f.forecast - coalesce(a.actual, 0)) AS BIGINT) AS abs_error
FROM f LEFT JOIN a ON a.admin_day = f.target_day AND a.age_band = f.age_band AND a.area = f.area
"""

EXPORT_KEY_COLLISIONS_SQL = """
WITH rep AS (""" + TOP_AREA_FORECASTS_REPORT_SQL + """)
SELECT date_label || ' ' || area AS short_key, count(*) AS rows,
       list(age_band ORDER BY age_band) AS age_bands
FROM rep GROUP BY 1 HAVING count(*) >= 2
"""

FORECAST_ERROR_BY_BAND_SQL = """
WITH b AS (""" + FORECAST_BACKTEST_SQL + """)
SELECT target_day, age_band, count(*) AS groups, avg(abs_error) AS mean_abs_error,
       avg(error) AS mean_error
FROM b GROUP BY 1, 2
"""
