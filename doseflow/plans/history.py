"""How stored figures changed over time: revised reports and the values of keyed cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.functions.calendar import month_start, utc_day
from doseflow.functions.numeric import safe_ratio
from doseflow.operators.keyed import CELL_KEY
from doseflow.operators.relational import with_neighbour
from doseflow.sources.tables import Tables


def report_revision_history(daily: DataFrame) -> DataFrame:
    """What was known of each month and area at the end of every month (in UTC) in which reports came in.

    Each report is reduced to its latest submission per month of receipt; the difference to
    the submission before is what that month changed, so the known totals are running sums.
    """
    report = ["area_code", "office_id", "report_day"]
    latest = (daily.groupBy(*report, month_start(utc_day("received_at")).alias("received_month"))
              .agg(F.max_by("total", F.struct("received_at", "total")).alias("total")))
    known = F.coalesce("total", F.lit(0))
    before = F.lag(known).over(Window.partitionBy(*report).orderBy("received_month"))
    changes = (latest.withColumn("before", before)
               .groupBy(month_start("report_day").alias("month"), "area_code", "received_month")
               .agg(F.sum(known - F.coalesce("before", F.lit(0))).alias("change"),
                    F.count_if(F.col("before").isNull()).alias("new_reports")))
    group = Window.partitionBy("month", "area_code")
    so_far = group.orderBy("received_month")
    final = F.sum("change").over(group)
    return changes.select(
        "month", "area_code", "received_month", F.sum("new_reports").over(so_far).alias("reports"),
        F.sum("change").over(so_far).alias("known_total"), "change",
        F.when(final != 0, safe_ratio(F.sum("change").over(so_far), final)).alias("share_of_final"))


def cell_value_history(writes: DataFrame) -> DataFrame:
    """(cell, value, valid_from, valid_to): the periods in which each cell held one value.

    Of several writes at one instant the largest write_id counts.  A cell's writes are
    ordered day by day, so a cell written all the time is spread over many tasks.
    """
    instants = (writes.groupBy(*CELL_KEY, F.col("written_at").alias("valid_from"))
                .agg(F.max_by("value", "write_id").alias("value"))
                .withColumn("day", F.to_date("valid_from")))
    changed = (with_neighbour(instants, CELL_KEY, "valid_from", "day", "value", "before")
               .where(~F.col("value").eqNullSafe(F.col("before"))))
    periods = with_neighbour(changed, CELL_KEY, "valid_from", "day", "valid_from", "valid_to", following=True)
    return periods.select(*CELL_KEY, "value", "valid_from", "valid_to")


def run_report_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_revision_history(Tables(spark, data_dir).daily_totals)


def run_cell_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return cell_value_history(Tables(spark, data_dir).cell_writes)


REPORT_REVISION_HISTORY_SQL = """
WITH s AS (
  SELECT CAST(date_trunc('month', report_day) AS DATE) AS month, area_code, office_id, report_day, total, received_at,
         CAST(date_trunc('month', received_at AT TIME ZONE 'UTC') AS DATE) AS received_month
  FROM (SELECT DISTINCT * FROM daily_totals)),
g AS (SELECT DISTINCT month, area_code, received_month FROM s),
k AS (
  SELECT g.*, s.total, row_number() OVER (
           PARTITION BY g.month, g.area_code, g.received_month, s.office_id, s.report_day
           ORDER BY s.received_at DESC, s.total DESC NULLS LAST) AS r
  FROM g JOIN s ON s.month = g.month AND s.area_code = g.area_code AND s.received_month <= g.received_month),
t AS (
  SELECT month, area_code, received_month, count(*) AS reports, CAST(coalesce(sum(total), 0) AS BIGINT) AS known_total
  FROM k WHERE r = 1 GROUP BY ALL)
SELECT *, known_total - coalesce(lag(known_total) OVER w, 0) AS change,
       known_total::DOUBLE / nullif(last_value(known_total) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING
                                                                  AND UNBOUNDED FOLLOWING), 0) AS share_of_final
FROM t WINDOW w AS (PARTITION BY month, area_code ORDER BY received_month)
"""

CELL_VALUE_HISTORY_SQL = """
WITH i AS (
  SELECT table_name, row_key, family, qualifier, written_at AT TIME ZONE 'UTC' AS valid_from,
         arg_max(value, write_id) AS value
  FROM cell_writes GROUP BY ALL),
c AS (
  SELECT *, lag(value) OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY valid_from) AS before FROM i)
SELECT table_name, row_key, family, qualifier, value, valid_from,
       lead(valid_from) OVER (PARTITION BY table_name, row_key, family, qualifier ORDER BY valid_from) AS valid_to
FROM c WHERE value IS DISTINCT FROM before
"""
