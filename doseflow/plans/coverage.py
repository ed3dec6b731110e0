"""Projected per-capita coverage per area, its ranking and the name join behind it.

Doses reported up to 31 May plus a one-day linear forecast for 1 June,
divided by the resident population.  The trend is fitted on every report row
as its own point, and the total and the trend come out of one aggregate, so
the reports are scanned once.  Residents are joined on the exact area name;
names that differ on either side drop out (see ``coverage_name_mismatches``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.functions.numeric import safe_ratio
from doseflow.operators.relational import bounded_broadcast, filter_date_range
from doseflow.operators.trend import forecast_at_date
from doseflow.sources.tables import Tables

WINDOW_START, WINDOW_END, TARGET_DAY = "2020-12-27", "2021-05-31", "2021-06-01"


def area_forecast_at_date(daily: DataFrame, start: str = WINDOW_START, end: str = WINDOW_END,
                          target: str = TARGET_DAY) -> DataFrame:
    """(area, n, total, forecast): exact truncated forecast at ``target`` per area name."""
    points = filter_date_range(daily.select("report_day", "area_name", "total"),
                               "report_day", start, end).where(F.col("total").isNotNull())
    fitted = forecast_at_date(points, ["area_name"], "report_day", "total", target)
    return fitted.select(F.col("area_name").alias("area"), "n", "total", "forecast")


def area_coverage(daily: DataFrame, residents: DataFrame, start: str = WINDOW_START,
                  end: str = WINDOW_END, target: str = TARGET_DAY) -> DataFrame:
    """(area, total, forecast, population, coverage).

    coverage is a plain ratio (not a percentage, not capped), null when the population is 0.
    """
    fitted = area_forecast_at_date(daily, start, end, target)
    people = bounded_broadcast(residents.select(F.col("area_name").alias("area"), "population"))
    joined = fitted.join(people, "area", "inner")
    return joined.select("area", "total", "forecast", "population",
                         safe_ratio(F.col("total") + F.col("forecast"),
                                    F.when(F.col("population") != 0, F.col("population")))
                         .alias("coverage"))


def area_coverage_by_code(daily: DataFrame, band_residents: DataFrame, start: str = WINDOW_START,
                          end: str = WINDOW_END, target: str = TARGET_DAY) -> DataFrame:
    """(area_code, total, forecast, population, coverage), with areas matched by code.

    No area is lost to the spelling of its name; one without residents keeps its row with a
    null population and coverage.
    """
    points = filter_date_range(daily.select("report_day", "area_code", "total"),
                               "report_day", start, end).where(F.col("total").isNotNull())
    fitted = forecast_at_date(points, ["area_code"], "report_day", "total", target)
    people = bounded_broadcast(band_residents.groupBy("area_code")
                               .agg(F.sum("population").alias("population")))
    return fitted.join(people, "area_code", "left").select(
        "area_code", "total", "forecast", "population",
        safe_ratio(F.col("total") + F.col("forecast"),
                   F.when(F.col("population") != 0, F.col("population"))).alias("coverage"))


def coverage_ranking(coverage: DataFrame) -> DataFrame:
    """(area, coverage, rank): rank = 1 + areas with strictly higher coverage.

    The input has one row per area, so the global window is bounded by the
    number of areas.
    """
    ranked = coverage.where(F.col("coverage").isNotNull()).select("area", "coverage")
    return ranked.withColumn("rank", F.rank().over(Window.orderBy(F.col("coverage").desc()))
                             .cast("int"))


def coverage_name_mismatches(daily: DataFrame, residents: DataFrame) -> DataFrame:
    """(side, area_name): names of one side that the other side never carries."""
    report_names = daily.select("area_name").where(F.col("area_name").isNotNull()).distinct()
    resident_names = residents.select("area_name").where(F.col("area_name").isNotNull()).distinct()
    only_reports = report_names.join(resident_names, "area_name", "left_anti")
    only_residents = resident_names.join(report_names, "area_name", "left_anti")
    return (only_reports.select(F.lit("reports").alias("side"), "area_name")
            .unionByName(only_residents.select(F.lit("residents").alias("side"), "area_name")))


# ---------------------------------------------------------------- runners


def run_area_forecast_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_forecast_at_date(Tables(spark, data_dir).daily_totals)


def run_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return area_coverage(t.daily_totals, t.residents).orderBy("area")


def run_area_coverage_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return area_coverage_by_code(t.daily_totals, t.band_residents)


def run_coverage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return coverage_ranking(area_coverage(t.daily_totals, t.residents))


def run_coverage_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return coverage_name_mismatches(t.daily_totals, t.residents)


# ---------------------------------------------------------------- reference SQL
# Independent statements of the same results in plain SQL (DuckDB dialect, tables
# as views under their names); tests compare the jobs above with them.

_AREA_FORECAST_CTE = """
p AS (
  SELECT area_name AS area, total AS y, (report_day - DATE '2021-06-01') AS x
  FROM daily_totals
  WHERE total IS NOT NULL AND report_day BETWEEN DATE '2020-12-27' AND DATE '2021-05-31'),
g AS (
  SELECT area, count(*) AS n, sum(x)::HUGEINT AS sx, sum(y)::HUGEINT AS sy,
         sum(x * x)::HUGEINT AS sxx, sum(x * y)::HUGEINT AS sxy
  FROM p GROUP BY area),
f AS (
  SELECT area, n, CAST(sy AS BIGINT) AS total,
         CAST(CASE WHEN n * sxx - sx * sx = 0 THEN 0
                   ELSE (sy * sxx - sx * sxy) // (n * sxx - sx * sx) END AS BIGINT) AS forecast
  FROM g)
"""

AREA_FORECAST_AT_DATE_SQL = "WITH " + _AREA_FORECAST_CTE + """
SELECT area, n, total, forecast FROM f
"""

AREA_COVERAGE_SQL = "WITH " + _AREA_FORECAST_CTE + """
SELECT f.area, f.total, f.forecast, r.population,
       CASE WHEN r.population = 0 THEN NULL
            ELSE (f.total + f.forecast)::DOUBLE / r.population END AS coverage
FROM f JOIN residents r ON r.area_name = f.area ORDER BY f.area
"""

AREA_COVERAGE_BY_CODE_SQL = """
WITH g AS (
  SELECT area_code, count(*) AS n, sum(x)::HUGEINT AS sx, sum(y)::HUGEINT AS sy,
         sum(x * x)::HUGEINT AS sxx, sum(x * y)::HUGEINT AS sxy
  FROM (SELECT area_code, total AS y, report_day - DATE '2021-06-01' AS x FROM daily_totals
        WHERE total IS NOT NULL AND report_day BETWEEN DATE '2020-12-27' AND DATE '2021-05-31')
  GROUP BY area_code),
f AS (
  SELECT area_code, CAST(sy AS BIGINT) AS total,
         CAST(CASE WHEN n * sxx - sx * sx = 0 THEN 0
                   ELSE (sy * sxx - sx * sxy) // (n * sxx - sx * sx) END AS BIGINT) AS forecast FROM g),
r AS (SELECT area_code, CAST(sum(population) AS BIGINT) AS population FROM band_residents GROUP BY area_code)
SELECT area_code, total, forecast, population, (total + forecast)::DOUBLE / nullif(population, 0) AS coverage
FROM f LEFT JOIN r USING (area_code)
"""

COVERAGE_RANKING_SQL = "WITH " + _AREA_FORECAST_CTE + """,
c AS (
  SELECT f.area, (f.total + f.forecast)::DOUBLE / r.population AS coverage
  FROM f JOIN residents r ON r.area_name = f.area WHERE r.population <> 0)
SELECT area, coverage, CAST(rank() OVER (ORDER BY coverage DESC) AS INTEGER) AS rank FROM c
"""

COVERAGE_NAME_MISMATCHES_SQL = """
SELECT 'reports' AS side, area_name FROM (SELECT DISTINCT area_name FROM daily_totals) d
WHERE area_name IS NOT NULL AND area_name NOT IN (SELECT area_name FROM residents)
UNION ALL
SELECT 'residents' AS side, area_name FROM (SELECT DISTINCT area_name FROM residents) r
WHERE area_name IS NOT NULL
  AND area_name NOT IN (SELECT area_name FROM daily_totals WHERE area_name IS NOT NULL)
"""
