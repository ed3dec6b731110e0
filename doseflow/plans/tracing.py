"""Trace figures to their sources: reports known at load time, and names that differ between tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.operators.asof import asof_join
from doseflow.operators.matching import close_pairs, one_to_one
from doseflow.sources.tables import Tables

NAME_EDITS = 2
SPACE = r"[\s\p{Z}]+"


def report_states(daily: DataFrame) -> DataFrame:
    """What the offices had reported for a day and area after each receipt.

    Columns: report_day, area_code, received_at, office_id, total (of the latest submission,
    ties to the largest office_id), offices and known_total (of each office's own latest).
    Copies of a submission count once.
    """
    place = ["report_day", "area_code"]
    submissions = daily.groupBy(*place, "office_id", "received_at").agg(F.max("total").alias("total"))
    value = F.coalesce("total", F.lit(0))
    before = F.lag(value).over(Window.partitionBy(*place, "office_id").orderBy("received_at"))
    receipts = (submissions.withColumn("before", before).groupBy(*place, "received_at")
                .agg(F.max_by(F.struct("office_id", "total"), "office_id").alias("latest"),
                     F.count_if(F.col("before").isNull()).alias("new"),
                     F.sum(value - F.coalesce("before", F.lit(0))).alias("change")))
    so_far = Window.partitionBy(*place).orderBy("received_at")
    return receipts.select(*place, "received_at", "latest.office_id", "latest.total", F.sum("new").over(so_far).alias("offices"),
                           F.sum("change").over(so_far).alias("known_total"))


def doses_with_known_report(admin: DataFrame, daily: DataFrame) -> DataFrame:
    """Every detail row with what the offices had reported for its day and area when it was loaded."""
    rows = admin.select("admin_day", "area_code", "site_id", "supplier", "age_band", "male_doses", "female_doses", "loaded_at")
    states = report_states(daily).withColumnRenamed("report_day", "admin_day")
    joined = asof_join(rows, states, ["admin_day", "area_code"], "loaded_at", "received_at", "known")
    return joined.select(*rows.columns, "known.office_id", "known.received_at", "known.total",
                         F.coalesce("known.offices", F.lit(0)).alias("offices"),
                         F.coalesce("known.known_total", F.lit(0)).alias("known_total"))


def name_forms(names: DataFrame) -> DataFrame:
    """(name, form): each distinct name whole and by its parts between slashes, lower-case and trimmed."""
    forms = F.concat(F.array("name"), F.filter(F.split("name", "/"), lambda part: part != ""))
    trimmed = F.regexp_replace(F.lower("form"), rf"^{SPACE}|{SPACE}\z", "")
    return names.distinct().select("name", F.explode(forms).alias("form")).select("name", trimmed.alias("form")).distinct()


def area_name_repair(daily: DataFrame, residents: DataFrame, edits: int = NAME_EDITS) -> DataFrame:
    """(area_name, residents_name, edits, population): the residents row of each name in the reports.

    Names match with at most ``edits`` different characters, whole or by a part of a name in
    two languages.  Equal names match first, then the nearest; no name is matched twice.
    """
    names = daily.select(F.col("area_name").alias("name")).distinct()
    people = residents.groupBy(F.col("area_name").alias("name")).agg(F.max("population").alias("population"))
    pairs = close_pairs(name_forms(names), name_forms(people.select("name")), edits)
    matched = one_to_one(pairs, [F.col("left") != F.col("right"), "edits", "left", "right"])
    repaired = matched.join(people, F.col("right") == F.col("name")).select(
        F.col("left").alias("name"), F.col("right").alias("residents_name"), "edits", "population")
    return names.join(repaired, "name", "left").withColumnRenamed("name", "area_name")


def run_doses_with_known_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return doses_with_known_report(t.administrations, t.daily_totals)


def run_area_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return area_name_repair(t.daily_totals, t.residents)


DOSES_WITH_KNOWN_REPORT_SQL = """
WITH loads AS (SELECT DISTINCT admin_day, area_code, loaded_at FROM administrations),
known AS (
  SELECT l.*, d.office_id, d.received_at, d.total, row_number() OVER (
           PARTITION BY l.admin_day, l.area_code, l.loaded_at, d.office_id ORDER BY d.received_at DESC) AS age
  FROM loads l JOIN (SELECT DISTINCT report_day, area_code, office_id, received_at, total FROM daily_totals) d
    ON d.report_day = l.admin_day AND d.area_code = l.area_code AND d.received_at <= l.loaded_at),
latest AS (
  SELECT admin_day, area_code, loaded_at, max({'at': received_at, 'office': office_id, 'total': total}) AS last,
         count(*) AS offices, CAST(sum(coalesce(total, 0)) AS BIGINT) AS known_total
  FROM known WHERE age = 1 GROUP BY ALL)
SELECT a.admin_day, a.area_code, a.site_id, a.supplier, a.age_band, a.male_doses, a.female_doses,
       a.loaded_at AT TIME ZONE 'UTC' AS loaded_at, last.office AS office_id, last.at AT TIME ZONE 'UTC' AS received_at,
       last.total AS total, coalesce(offices, 0) AS offices, coalesce(known_total, 0) AS known_total
FROM administrations a LEFT JOIN latest USING (admin_day, area_code, loaded_at)
"""
