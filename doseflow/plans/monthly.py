"""Average doses per site, per month or week and area, and the tables around it.

The site count of an area code is the number of register rows carrying that
exact code (repeats count).  Office daily totals in the window are joined to
those counts on the exact code; codes without sites drop out.  The average
per site and calendar day is computed as an exact integer division, so days
without reports count as zero and no floating-point sum can land one short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doseflow.functions.calendar import (GERMAN_MONTHS, days_in_month, italian_month_name,
                                         month_name, month_start, week_start)
from doseflow.functions.numeric import truncating_div
from doseflow.operators.relational import (count_by_key, filter_date_range,
                                           join_unit_counts, number_bounded_rows)
from doseflow.session import dataset_dir, ensure_checkpoint_dir
from doseflow.sinks.text import read_result_dir, write_report, write_result_csv
from doseflow.sources.delimited import read_csv, write_csv
from doseflow.sources.tables import DAILY_TOTALS, SITES, Tables

WINDOW_START, WINDOW_END = "2021-01-01", "2021-05-31"

RESULT_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("area_code", T.StringType()),
    T.StructField("area", T.StringType()), T.StructField("avg_per_site", T.LongType())])
REPORT_HEADERS = ["Month", "Area", "AVG Vaccinations"]


def sites_per_area(sites: DataFrame) -> DataFrame:
    """(area_code, sites): register rows per exact code, repeated rows included."""
    return count_by_key(sites.select("area_code"), ["area_code"], "sites")


def daily_with_site_counts(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Daily reports with their area's site count; codes without sites drop out."""
    facts = daily.select("report_day", "area_code", "total", "office_id", "received_at",
                         "area_name")
    return join_unit_counts(facts, sites_per_area(sites), "area_code").select(
        "report_day", "area_code", "total", "office_id", "received_at", "area_name", "sites")


def _window_sums(sites: DataFrame, daily: DataFrame, start: str, end: str,
                 bucket: str, bucket_col) -> DataFrame:
    """(bucket, area_code, area, s, sites) for reports in the window with a site count.

    The reports are summed per (bucket, code) before the join, so the join
    meets one row per group instead of every report, whatever strategy it
    takes; codes without sites then drop out of the inner join.  The area name is
    a grouping key first, so the reports are aggregated by hash, not sorted.
    """
    facts = filter_date_range(daily.select("report_day", "area_code", "area_name", "total"),
                              "report_day", start, end)
    sums = (facts.withColumn(bucket, bucket_col)
            .groupBy(bucket, "area_code", "area_name").agg(F.sum("total").alias("total"))
            .groupBy(bucket, "area_code")
            .agg(F.min("area_name").alias("area"),
                 F.coalesce(F.sum("total"), F.lit(0)).alias("s")))
    return join_unit_counts(sums, sites_per_area(sites), "area_code")


def monthly_site_average(sites: DataFrame, daily: DataFrame, start: str = WINDOW_START,
                         end: str = WINDOW_END) -> DataFrame:
    """(month, area_code, area, avg_per_site) = S div (sites * days_in_month).

    S sums the non-null totals of the month (0 if all are null); repeated
    rows and negative totals count as given.
    """
    agg = _window_sums(sites, daily, start, end, "month", month_start("report_day"))
    return (agg.withColumn("units", F.col("sites") * days_in_month("month"))
               .select("month", "area_code", "area",
                       truncating_div("s", "units").alias("avg_per_site")))


def weekly_site_average(sites: DataFrame, daily: DataFrame, start: str = WINDOW_START,
                        end: str = WINDOW_END) -> DataFrame:
    """(week, area_code, area, days, avg_per_site) with weeks starting on Monday.

    days counts the week's days inside the window, so the first and last
    weeks are partial.
    """
    agg = _window_sums(sites, daily, start, end, "week", week_start("report_day"))
    first = F.greatest(F.col("week"), F.lit(start).cast("date"))
    last = F.least(F.date_add(F.col("week"), 6), F.lit(end).cast("date"))
    return (agg.withColumn("days", (F.datediff(last, first) + 1).cast("int"))
               .withColumn("units", F.col("sites") * F.col("days"))
               .select("week", "area_code", "area", "days",
                       truncating_div("s", "units").alias("avg_per_site")))


def monthly_site_average_report(result: DataFrame) -> DataFrame:
    """(line_no, month_label, area, avg_vaccinations) in report order.

    Ordered by month chronologically (never by label), then area name in
    code-point order; ``line_no`` numbers the rows from 1.
    """
    labelled = result.select("month", italian_month_name("month").alias("month_label"), "area",
                             "area_code", F.col("avg_per_site").alias("avg_vaccinations"))
    numbered = number_bounded_rows(labelled, [F.col("month"), F.col("area"), F.col("area_code")])
    return numbered.select("line_no", "month_label", "area", "avg_vaccinations")


def report_from_files(spark: SparkSession, sites_path: str, daily_path: str, report_path: str,
                      months: list[str] = GERMAN_MONTHS) -> DataFrame:
    """The monthly site average of delimited files, with month names in the report's language.

    Writes one ';' report in calendar order and returns its rows as
    (month, month_label, area_code, area, avg_per_site).
    """
    result = monthly_site_average(read_csv(spark, sites_path, SITES), read_csv(spark, daily_path, DAILY_TOTALS))
    write_result_csv(result, f"{report_path}/rows")
    stored = read_result_dir(spark, f"{report_path}/rows", RESULT_SCHEMA).select(
        "month", month_name("month", months).alias("month_label"), "area_code", "area", "avg_per_site")
    numbered = number_bounded_rows(stored, [F.col("month"), F.col("area"), F.col("area_code")])
    write_report(numbered, f"{report_path}/report", "line_no", ["month_label", "area", "avg_per_site"],
                 REPORT_HEADERS)
    return stored


def monthly_area_totals(daily: DataFrame) -> DataFrame:
    """(month, area_code, total, reports, offices) over all daily reports as given."""
    return (daily.withColumn("month", month_start("report_day"))
            .groupBy("month", "area_code")
            .agg(F.coalesce(F.sum("total"), F.lit(0)).alias("total"),
                 F.count(F.lit(1)).alias("reports"),
                 F.count_distinct("office_id").alias("offices")))


# ---------------------------------------------------------------- runners


def _write_monthly_report(report: DataFrame, path: str) -> None:
    write_report(report, path, "line_no", ["month_label", "area", "avg_vaccinations"],
                 REPORT_HEADERS)


def run_monthly_site_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly site average, store it and its report, return the stored rows.

    The result folder (headerless CSV) is replaced on every run; the report is
    derived from the stored rows, so nothing is computed twice.
    """
    t = Tables(spark, data_dir)
    out = dataset_dir(spark, data_dir, "results", "monthly_site_average")
    write_result_csv(monthly_site_average(t.sites, t.daily_totals), out)
    stored = read_result_dir(spark, out, RESULT_SCHEMA)
    _write_monthly_report(monthly_site_average_report(stored),
                          dataset_dir(spark, data_dir, "reports", "monthly_site_average"))
    return stored.orderBy("month", "area", "area_code")


def run_monthly_site_average_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ';' report of the monthly site average and return its numbered rows."""
    ensure_checkpoint_dir(spark)
    t = Tables(spark, data_dir)
    report = monthly_site_average_report(monthly_site_average(t.sites, t.daily_totals)).checkpoint()
    _write_monthly_report(report, dataset_dir(spark, data_dir, "reports", "monthly_site_average"))
    return report.orderBy("line_no")


def run_monthly_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver both inputs as delimited text, then compute and write the report from those files."""
    t = Tables(spark, data_dir)
    folder = dataset_dir(spark, data_dir, "delivery")
    write_csv(t.sites, f"{folder}/sites")
    write_csv(t.daily_totals, f"{folder}/daily_totals")
    return report_from_files(spark, f"{folder}/sites", f"{folder}/daily_totals",
                             dataset_dir(spark, data_dir, "reports", "monthly_from_files"))


def run_weekly_site_average(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return weekly_site_average(t.sites, t.daily_totals).orderBy("week", "area_code")


def run_sites_per_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites_per_area(Tables(spark, data_dir).sites)


def run_daily_with_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return daily_with_site_counts(t.daily_totals, t.sites)


def run_monthly_area_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_area_totals(Tables(spark, data_dir).daily_totals)


# ---------------------------------------------------------------- reference SQL
# Independent statements of the same results in plain SQL (DuckDB dialect, tables
# as views under their names); tests compare the jobs above with them.

MONTHLY_SITE_AVERAGE_SQL = """
WITH counts AS (SELECT area_code, count(*) AS sites FROM sites GROUP BY area_code)
SELECT CAST(date_trunc('month', d.report_day) AS DATE) AS month, d.area_code,
       min(d.area_name) AS area,
       CAST(coalesce(sum(d.total), 0) //
            (max(c.sites) * day(last_day(min(d.report_day)))) AS BIGINT) AS avg_per_site
FROM daily_totals d JOIN counts c ON d.area_code = c.area_code
WHERE d.report_day BETWEEN DATE '2021-01-01' AND DATE '2021-05-31'
GROUP BY 1, 2
ORDER BY 1, 3, 2
"""

MONTHLY_REPORT_FROM_FILES_SQL = """
SELECT month, ['Januar', 'Februar', 'März', 'April', 'Mai'][month(month)] AS month_label, area_code, area, avg_per_site
FROM (""" + MONTHLY_SITE_AVERAGE_SQL + ")"

MONTHLY_SITE_AVERAGE_REPORT_SQL = """
WITH counts AS (SELECT area_code, count(*) AS sites FROM sites GROUP BY area_code),
res AS (
  SELECT CAST(date_trunc('month', d.report_day) AS DATE) AS month, d.area_code,
         min(d.area_name) AS area,
         CAST(coalesce(sum(d.total), 0) //
              (max(c.sites) * day(last_day(min(d.report_day)))) AS BIGINT) AS avg_per_site
  FROM daily_totals d JOIN counts c ON d.area_code = c.area_code
  WHERE d.report_day BETWEEN DATE '2021-01-01' AND DATE '2021-05-31'
  GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY month, area, area_code) AS INTEGER) AS line_no,
       ['Gennaio','Febbraio','Marzo','Aprile','Maggio','Giugno','Luglio','Agosto',
        'Settembre','Ottobre','Novembre','Dicembre'][month(month)] AS month_label,
       area, avg_per_site AS avg_vaccinations
FROM res ORDER BY line_no
"""

WEEKLY_SITE_AVERAGE_SQL = """
WITH counts AS (SELECT area_code, count(*) AS sites FROM sites GROUP BY area_code),
g AS (
  SELECT CAST(date_trunc('week', d.report_day) AS DATE) AS week, d.area_code,
         min(d.area_name) AS area, coalesce(sum(d.total), 0) AS s, max(c.sites) AS sites
  FROM daily_totals d JOIN counts c ON d.area_code = c.area_code
  WHERE d.report_day BETWEEN DATE '2021-01-01' AND DATE '2021-05-31'
  GROUP BY 1, 2)
SELECT week, area_code, area,
       CAST(least(week + 6, DATE '2021-05-31') - greatest(week, DATE '2021-01-01') + 1 AS INTEGER)
         AS days,
       CAST(s // (sites * (least(week + 6, DATE '2021-05-31')
                           - greatest(week, DATE '2021-01-01') + 1)) AS BIGINT) AS avg_per_site
FROM g ORDER BY week, area_code
"""

SITES_PER_AREA_SQL = """
SELECT area_code, count(*) AS sites FROM sites GROUP BY area_code
"""

DAILY_WITH_SITE_COUNTS_SQL = """
WITH counts AS (SELECT area_code, count(*) AS sites FROM sites GROUP BY area_code)
SELECT d.report_day, d.area_code, d.total, d.office_id,
       d.received_at AT TIME ZONE 'UTC' AS received_at, d.area_name, c.sites
FROM daily_totals d JOIN counts c ON d.area_code = c.area_code
"""

MONTHLY_AREA_TOTALS_SQL = """
SELECT CAST(date_trunc('month', report_day) AS DATE) AS month, area_code,
       CAST(coalesce(sum(total), 0) AS BIGINT) AS total, count(*) AS reports,
       count(DISTINCT office_id) AS offices
FROM daily_totals GROUP BY 1, 2
"""
