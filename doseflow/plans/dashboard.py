"""Monthly campaign figures with all subtotals, ready for a dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.functions.calendar import month_start
from doseflow.operators.relational import bounded_broadcast
from doseflow.plans.activity import row_doses
from doseflow.sources.tables import Tables


def campaign_dashboard_totals(admin: DataFrame, areas: DataFrame) -> DataFrame:
    """Doses, active sites and active days per month: country, macro area and area, by band and overall.

    The detail rows are reduced once to one row per month, area, band and site, which holds the
    active days as the bits of one number; the subtotals and both distinct counts come from
    those rows.
    """
    day_bit = F.expr("shiftleft(1, dayofmonth(admin_day) - 1)")
    base = (row_doses(admin).groupBy(month_start("admin_day").alias("month"), "area_code", "age_band", "site_id")
            .agg(F.sum("doses").alias("doses"), F.sum("first_doses").alias("first_doses"),
                 F.bit_or(day_bit).alias("days")))
    known = bounded_broadcast(areas.select("area_code", "macro_area"))

    def level(name: str, place: Column) -> Column:
        return F.struct(F.lit(name).alias("level"), place.alias("place"))

    levels = F.array(level("country", F.lit("all")), level("area", F.col("area_code")),
                     level("macro_area", F.coalesce("macro_area", F.lit("unknown"))))
    bands = F.array(F.struct(F.lit(False).alias("all_bands"), F.col("age_band").alias("band")),
                    F.struct(F.lit(True).alias("all_bands"), F.lit("all").alias("band")))
    figures = ["month", "site_id", "doses", "first_doses", "days"]
    rows = (base.join(known, "area_code", "left").select(*figures, "age_band", F.inline(levels))
            .select(*figures, "level", "place", F.inline(bands)))
    return (rows.groupBy("month", "level", "place", "all_bands", F.col("band").alias("age_band"))
            .agg(F.sum("doses").alias("doses"), F.sum("first_doses").alias("first_doses"),
                 F.count_distinct("site_id").alias("active_sites"),
                 F.bit_count(F.bit_or("days")).cast("long").alias("active_days")))


def run_campaign_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return campaign_dashboard_totals(t.administrations, t.areas)


CAMPAIGN_DASHBOARD_TOTALS_SQL = """
WITH a AS (
  SELECT d.*, unnest([{'level': 'country', 'place': 'all'}, {'level': 'area', 'place': d.area_code},
                      {'level': 'macro_area', 'place': coalesce(r.macro_area, 'unknown')}]) AS l
  FROM administrations d LEFT JOIN areas r ON r.area_code = d.area_code),
b AS (SELECT *, unnest([false, true]) AS all_bands FROM a)
SELECT CAST(date_trunc('month', admin_day) AS DATE) AS month, l.level AS level, l.place AS place, all_bands,
       CASE WHEN all_bands THEN 'all' ELSE age_band END AS age_band,
       CAST(sum(coalesce(male_doses, 0) + coalesce(female_doses, 0)) AS BIGINT) AS doses,
       CAST(sum(first_doses) AS BIGINT) AS first_doses,
       count(DISTINCT site_id) AS active_sites, count(DISTINCT admin_day) AS active_days
FROM b GROUP BY 1, 2, 3, 4, 5
"""
