"""Data-quality jobs: repeats, rule checks, register cleaning, reporting gaps, latest reports.

Each check is a declarative aggregate or join, so it runs at any table size
without collecting rows to the driver.  Rule checks compute all flags in one
pass over the detail table and turn the single row of counts into one row
per rule.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doseflow.functions.calendar import DAY_MICROS
from doseflow.operators.relational import (bounded_broadcast, distinct_rows, duplicate_summary,
                                           filter_date_range, latest_per_key)
from doseflow.plans.activity import row_doses
from doseflow.session import dataset_dir
from doseflow.sinks import snapshots
from doseflow.sources.tables import ADMINISTRATIONS, DAILY_TOTALS, Tables

COVERAGE_START, COVERAGE_END = "2020-12-27", "2021-05-31"
DOSE_COLUMNS = ["male_doses", "female_doses", "first_doses", "second_doses", "prior_infection",
                "booster_doses"]
# The site register (one row per site) is broadcast to the detail rows up to this size;
# beyond it the joins shuffle, and AQE splits partitions of very busy sites.
REGISTER_BROADCAST_ROWS = 2_000_000
# Rule names of the detail-row checks, in reporting order.
RULES = ["female_null", "second_null", "negative_count", "kinds_mismatch", "unknown_site",
         "unknown_area", "name_mismatch", "late_load"]


def duplicate_rows_audit(admin: DataFrame, daily: DataFrame, sites: DataFrame) -> DataFrame:
    """(table_name, rows, distinct_rows, repeated) for the three tables that receive resends."""
    return (duplicate_summary(admin, "administrations")
            .unionByName(duplicate_summary(daily, "daily_totals"))
            .unionByName(duplicate_summary(sites, "sites")))


def dedupe_administrations(admin: DataFrame) -> DataFrame:
    """One row per distinct detail row (all columns, nulls equal)."""
    return distinct_rows(admin)


def rule_flags(admin: DataFrame, sites: DataFrame, areas: DataFrame) -> DataFrame:
    """The detail rows with one boolean column per rule (never null)."""
    site_ids = bounded_broadcast(
        sites.select("site_id").distinct().withColumn("_known_site", F.lit(True)),
        REGISTER_BROADCAST_ROWS)
    area_names = bounded_broadcast(areas.select(
        "area_code", F.col("area_name").alias("_ref_name")))
    joined = (admin.join(site_ids, "site_id", "left")
              .join(area_names, "area_code", "left"))
    six_known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in DOSE_COLUMNS])
    kinds = (F.col("first_doses") + F.col("second_doses") + F.col("prior_infection")
             + F.col("booster_doses"))
    late_cutoff = (F.unix_date("admin_day").cast("long") + 2) * DAY_MICROS
    flags = {
        "female_null": F.col("female_doses").isNull(),
        "second_null": F.col("second_doses").isNull(),
        "negative_count": reduce(lambda a, b: a | b,
                                 [F.coalesce(F.col(c) < 0, F.lit(False)) for c in DOSE_COLUMNS]),
        "kinds_mismatch": six_known & (kinds != F.col("male_doses") + F.col("female_doses")),
        "unknown_site": F.col("_known_site").isNull(),
        "unknown_area": F.col("_ref_name").isNull(),
        "name_mismatch": F.col("_ref_name").isNotNull()
        & ~F.col("area_name").eqNullSafe(F.col("_ref_name")),
        "late_load": F.unix_micros("loaded_at") > late_cutoff,
    }
    out = joined
    for name in RULES:
        out = out.withColumn(name, F.coalesce(flags[name], F.lit(False)))
    return out.drop("_known_site", "_ref_name")


def validate_administrations(admin: DataFrame, sites: DataFrame, areas: DataFrame) -> DataFrame:
    """(rule, violations, rows): one row per rule, always all eight."""
    flagged = rule_flags(admin, sites, areas)
    counts = flagged.agg(F.count(F.lit(1)).alias("rows"),
                         *[F.sum(F.col(r).cast("long")).alias(r) for r in RULES])
    stacked = ", ".join(f"'{r}', coalesce(`{r}`, 0)" for r in RULES)
    return counts.select(F.expr(f"stack({len(RULES)}, {stacked}) AS (rule, violations)"),
                         "rows")


def quarantined_administrations(admin: DataFrame, sites: DataFrame,
                                areas: DataFrame) -> DataFrame:
    """Rows breaking any rule except late_load, with the list of rules they break."""
    flagged = rule_flags(admin, sites, areas)
    kept = [r for r in RULES if r != "late_load"]
    broken = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in kept]),
                      lambda x: x.isNotNull())
    return (flagged.withColumn("rules_broken", broken)
            .where(F.size("rules_broken") > 0)
            .select(*admin.columns, "rules_broken"))


VALIDATION_SCHEMA = T.StructType([T.StructField("rule", T.StringType()),
                                  T.StructField("violations", T.LongType()),
                                  T.StructField("rows", T.LongType())])


def validate_and_quarantine(admin: DataFrame, sites: DataFrame, areas: DataFrame,
                            quarantine_path: str) -> DataFrame:
    """Write the quarantine and count violations per rule in one scan of the detail rows.

    The per-rule counts are observed metrics of the quarantine write (Spark's
    ``Observation``): they are gathered from the same pass that filters the
    violating rows, each task's share counted once, and only one row of
    counts reaches the driver.
    """
    spark = admin.sparkSession
    observation = Observation("rule_counts")
    flagged = rule_flags(admin, sites, areas).observe(
        observation, F.count(F.lit(1)).alias("rows"),
        *[F.sum(F.col(r).cast("long")).alias(r) for r in RULES])
    kept = [r for r in RULES if r != "late_load"]
    broken = F.filter(F.array(*[F.when(F.col(r), F.lit(r)) for r in kept]),
                      lambda x: x.isNotNull())
    quarantine = (flagged.withColumn("rules_broken", broken)
                  .where(F.size("rules_broken") > 0)
                  .select(*admin.columns, "rules_broken"))
    snapshots.replace_table(quarantine, quarantine_path)
    counts = observation.get
    rows = int(counts.get("rows") or 0)
    return spark.createDataFrame([(r, int(counts.get(r) or 0), rows) for r in RULES],
                                 VALIDATION_SCHEMA)


def activity_outside_site_dates(admin: DataFrame, sites: DataFrame) -> DataFrame:
    """(site_id, rows, first_day, last_day) of detail activity outside a site's open dates.

    The detail rows are first counted per (site, day) on the map side, so the
    join only moves one record per site and day.
    """
    per_day = admin.groupBy("site_id", "admin_day").agg(F.count(F.lit(1)).alias("n"))
    register = bounded_broadcast(
        sites.groupBy("site_id").agg(F.min("opened_on").alias("opened_on"),
                                     F.max("closed_on").alias("closed_on")),
        REGISTER_BROADCAST_ROWS)
    joined = per_day.join(register, "site_id", "inner")
    outside = (F.col("admin_day") < F.col("opened_on")) | (
        F.col("closed_on").isNotNull() & (F.col("admin_day") > F.col("closed_on")))
    return (joined.where(outside).groupBy("site_id")
            .agg(F.sum("n").alias("rows"), F.min("admin_day").alias("first_day"),
                 F.max("admin_day").alias("last_day")))


def sites_register_clean(sites: DataFrame, areas: DataFrame) -> DataFrame:
    """One row per site_id with the area code trimmed, upper-cased and checked."""
    one = sites.dropDuplicates(["site_id"])
    clean = F.upper(F.regexp_replace("area_code", r"^\s+|\s+$", ""))
    ref = bounded_broadcast(areas.select(F.col("area_code").alias("area_code_clean"),
                                         "area_name"))
    return (one.withColumn("area_code_clean", clean)
            .join(ref, "area_code_clean", "left")
            .select("site_id", "area_code", "area_code_clean",
                    F.col("area_name").isNotNull().alias("known_area"), "area_name",
                    "site_name", "site_kind", "opened_on", "closed_on"))


def missing_office_days(daily: DataFrame) -> DataFrame:
    """(office_id, day, area_code): days strictly inside an office's span without a report."""
    days = daily.select("office_id", "report_day").distinct()
    per_area = daily.groupBy("office_id", "area_code").agg(F.min("report_day").alias("first"),
                                                           F.max("report_day").alias("last"))
    spans = per_area.groupBy("office_id").agg(F.min("first").alias("first"), F.max("last").alias("last"),
                                              F.min("area_code").alias("area_code"))
    inner = spans.where(F.datediff("last", "first") >= 2).select(
        "office_id", "area_code",
        F.explode(F.sequence(F.date_add("first", 1), F.date_sub("last", 1))).alias("day"))
    return (inner.join(days.withColumnRenamed("report_day", "day"), ["office_id", "day"],
                       "left_anti")
            .select("office_id", "day", "area_code"))


def area_report_gaps(daily: DataFrame, areas: DataFrame, start: str = COVERAGE_START,
                     end: str = COVERAGE_END) -> DataFrame:
    """(area_code, day): days of the window on which an area has no report at all."""
    calendar = areas.select("area_code", F.explode(F.sequence(
        F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("day"))
    reported = (filter_date_range(daily.select("area_code", "report_day"), "report_day", start, end)
                .select("area_code", F.col("report_day").alias("day")).distinct())
    return calendar.join(reported, ["area_code", "day"], "left_anti")


def latest_daily_reports(daily: DataFrame) -> DataFrame:
    """One row per (office_id, report_day): the submission with the greatest received_at."""
    cols = ["office_id", "report_day", "area_code", "total", "male", "female", "first_doses",
            "second_doses", "received_at", "area_name"]
    return latest_per_key(daily.select(*cols), ["office_id", "report_day"], ["received_at"])


LATEST_REPORTS_SCHEMA = T.StructType(
    [DAILY_TOTALS[c] for c in ["office_id", "report_day", "area_code", "total", "male", "female",
                               "first_doses", "second_doses", "received_at", "area_name"]])


def merge_latest_reports(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: new keys are inserted, a key's row is replaced only by a later submission.

    Merging the same updates again yields the same rows (idempotent).
    """
    return latest_daily_reports(current.unionByName(
        updates.select(*LATEST_REPORTS_SCHEMA.fieldNames())))


def detail_vs_daily_reconciliation(admin: DataFrame, daily: DataFrame) -> DataFrame:
    """(day, area_code, detail, reported, difference, in_detail, in_reports)."""
    detail = (row_doses(admin).groupBy(F.col("admin_day").alias("day"), "area_code")
              .agg(F.sum("doses").alias("detail")).withColumn("in_detail", F.lit(True)))
    reported = (latest_daily_reports(daily)
                .groupBy(F.col("report_day").alias("day"), "area_code")
                .agg(F.coalesce(F.sum("total"), F.lit(0)).alias("reported"))
                .withColumn("in_reports", F.lit(True)))
    joined = detail.join(reported, ["day", "area_code"], "full_outer")
    return joined.select(
        "day", "area_code",
        F.coalesce("detail", F.lit(0)).alias("detail"),
        F.coalesce("reported", F.lit(0)).alias("reported"),
        (F.coalesce("detail", F.lit(0)) - F.coalesce("reported", F.lit(0))).alias("difference"),
        F.coalesce("in_detail", F.lit(False)).alias("in_detail"),
        F.coalesce("in_reports", F.lit(False)).alias("in_reports"))


def office_reporting_lag(daily: DataFrame) -> DataFrame:
    """(office_id, month, reports, avg_lag_days, max_lag_days, late_reports) per office and month.

    The lag of a submission is the whole days from its report_day (midnight
    UTC) to received_at; a submission is late from two days on.  Every
    submission counts, resubmissions and repeats included.
    """
    lag = F.floor((F.unix_micros("received_at")
                   - F.unix_date("report_day").cast("long") * DAY_MICROS) / F.lit(DAY_MICROS))
    return (daily.withColumn("lag", lag.cast("long"))
            .withColumn("month", F.trunc("report_day", "month"))
            .groupBy("office_id", "month")
            .agg(F.count(F.lit(1)).alias("reports"), F.avg("lag").alias("avg_lag_days"),
                 F.max("lag").alias("max_lag_days"),
                 F.count(F.when(F.col("lag") >= 2, True)).alias("late_reports")))


# ---------------------------------------------------------------- runners


def run_duplicate_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return duplicate_rows_audit(t.administrations, t.daily_totals, t.sites)


def run_dedupe_administrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the distinct detail rows as a table and return it as stored."""
    out = dataset_dir(spark, data_dir, "tables", "administrations_distinct")
    snapshots.replace_table(dedupe_administrations(Tables(spark, data_dir).administrations), out)
    return spark.read.schema(ADMINISTRATIONS).parquet(out)


def run_validate_administrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the violating rows in a quarantine table and return the counts per rule."""
    t = Tables(spark, data_dir)
    return validate_and_quarantine(
        t.administrations, t.sites, t.areas,
        dataset_dir(spark, data_dir, "tables", "administrations_quarantine"))


def run_activity_outside_site_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return activity_outside_site_dates(t.administrations, t.sites)


def run_sites_register_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return sites_register_clean(t.sites, t.areas)


def run_missing_office_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing_office_days(Tables(spark, data_dir).daily_totals)


def run_area_report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return area_report_gaps(t.daily_totals, t.areas)


def run_latest_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the office reports into the keyed table and return its current content.

    A key takes a newer row only from a later submission, so rerunning the merge on
    the same input leaves the content unchanged.  The merged table is written as a new
    version, never over the one being read.
    """
    table = dataset_dir(spark, data_dir, "tables", "latest_daily_reports")
    current = snapshots.read_latest(spark, table, LATEST_REPORTS_SCHEMA)
    snapshots.write_next(merge_latest_reports(current, Tables(spark, data_dir).daily_totals), table)
    return snapshots.read_latest(spark, table, LATEST_REPORTS_SCHEMA)


def run_detail_vs_daily_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return detail_vs_daily_reconciliation(t.administrations, t.daily_totals)


def run_office_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return office_reporting_lag(Tables(spark, data_dir).daily_totals)


# ---------------------------------------------------------------- reference SQL
# Independent statements of the same results in plain SQL (DuckDB dialect, tables
# as views under their names); tests compare the jobs above with them.

DUPLICATE_ROWS_AUDIT_SQL = """
SELECT 'administrations' AS table_name, (SELECT count(*) FROM administrations) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM administrations)) AS distinct_rows,
       (SELECT count(*) FROM administrations)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM administrations)) AS repeated
UNION ALL
SELECT 'daily_totals', (SELECT count(*) FROM daily_totals),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_totals)),
       (SELECT count(*) FROM daily_totals)
         - (SELECT count(*) FROM (SELECT DISTINCT * FROM daily_totals))
UNION ALL
SELECT 'sites', (SELECT count(*) FROM sites),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sites)),
       (SELECT count(*) FROM sites) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sites))
"""

DEDUPE_ADMINISTRATIONS_SQL = """
SELECT DISTINCT * REPLACE (loaded_at AT TIME ZONE 'UTC' AS loaded_at) FROM administrations
"""

VALIDATE_ADMINISTRATIONS_SQL = """
WITH f AS (
  SELECT a.*,
         a.female_doses IS NULL AS female_null,
         a.second_doses IS NULL AS second_null,
         coalesce(a.male_doses < 0, false) OR coalesce(a.female_doses < 0, false)
           OR coalesce(a.first_doses < 0, false) OR coalesce(a.second_doses < 0, false)
           OR coalesce(a.prior_infection < 0, false) OR coalesce(a.booster_doses < 0, false)
           AS negative_count,
         coalesce(a.first_doses + a.second_doses + a.prior_infection + a.booster_doses
                  <> a.male_doses + a.female_doses, false) AS kinds_mismatch,
         a.site_id NOT IN (SELECT site_id FROM sites WHERE site_id IS NOT NULL)
           OR a.site_id IS NULL AS unknown_site,
         ar.area_code IS NULL AS unknown_area,
         ar.area_code IS NOT NULL AND a.area_name IS DISTINCT FROM ar.area_name AS name_mismatch,
         epoch_us(a.loaded_at) > ((a.admin_day - DATE '1970-01-01') + 2) * 86400000000 AS late_load
  FROM administrations a LEFT JOIN areas ar ON ar.area_code = a.area_code)
SELECT rule, violations, rows FROM (
  SELECT count(*) AS rows,
         count(*) FILTER (WHERE female_null) AS female_null,
         count(*) FILTER (WHERE second_null) AS second_null,
         count(*) FILTER (WHERE negative_count) AS negative_count,
         count(*) FILTER (WHERE kinds_mismatch) AS kinds_mismatch,
         count(*) FILTER (WHERE unknown_site) AS unknown_site,
         count(*) FILTER (WHERE unknown_area) AS unknown_area,
         count(*) FILTER (WHERE name_mismatch) AS name_mismatch,
         count(*) FILTER (WHERE late_load) AS late_load
  FROM f) UNPIVOT (violations FOR rule IN (female_null, second_null, negative_count,
                                          kinds_mismatch, unknown_site, unknown_area,
                                          name_mismatch, late_load))
"""

ACTIVITY_OUTSIDE_SITE_DATES_SQL = """
WITH s AS (SELECT site_id, min(opened_on) AS opened_on, max(closed_on) AS closed_on
           FROM sites GROUP BY site_id)
SELECT a.site_id, count(*) AS rows, min(a.admin_day) AS first_day, max(a.admin_day) AS last_day
FROM administrations a JOIN s ON s.site_id = a.site_id
WHERE a.admin_day < s.opened_on OR (s.closed_on IS NOT NULL AND a.admin_day > s.closed_on)
GROUP BY a.site_id
"""

SITES_REGISTER_CLEAN_SQL = """
WITH s AS (SELECT DISTINCT ON (site_id) * FROM sites ORDER BY site_id),
c AS (SELECT *, upper(regexp_replace(area_code, '^\\s+|\\s+$', '', 'g')) AS area_code_clean FROM s)
SELECT c.site_id, c.area_code, c.area_code_clean, a.area_name IS NOT NULL AS known_area,
       a.area_name, c.site_name, c.site_kind, c.opened_on, c.closed_on
FROM c LEFT JOIN areas a ON a.area_code = c.area_code_clean
"""

MISSING_OFFICE_DAYS_SQL = """
WITH spans AS (SELECT office_id, min(report_day) AS first, max(report_day) AS last,
                      min(area_code) AS area_code FROM daily_totals GROUP BY office_id),
cal AS (SELECT office_id, area_code, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
        FROM spans)
SELECT office_id, day, area_code FROM cal c
WHERE day > (SELECT first FROM spans s WHERE s.office_id = c.office_id)
  AND day < (SELECT last FROM spans s WHERE s.office_id = c.office_id)
  AND NOT EXISTS (SELECT 1 FROM daily_totals d WHERE d.office_id = c.office_id
                  AND d.report_day = c.day)
"""

AREA_REPORT_GAPS_SQL = """
WITH cal AS (
  SELECT area_code, CAST(unnest(generate_series(DATE '2020-12-27', DATE '2021-05-31',
                                                INTERVAL 1 DAY)) AS DATE) AS day
  FROM areas)
SELECT area_code, day FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM daily_totals d WHERE d.area_code = c.area_code
                  AND d.report_day = c.day)
"""

LATEST_DAILY_REPORTS_SQL = """
SELECT DISTINCT office_id, report_day, area_code, total, male, female, first_doses, second_doses,
       received_at AT TIME ZONE 'UTC' AS received_at, area_name
FROM daily_totals d
WHERE received_at = (SELECT max(received_at) FROM daily_totals x
                     WHERE x.office_id = d.office_id AND x.report_day = d.report_day)
"""

DETAIL_VS_DAILY_RECONCILIATION_SQL = """
WITH latest AS (""" + LATEST_DAILY_REPORTS_SQL + """),
det AS (SELECT admin_day AS day, area_code,
               sum(coalesce(male_doses, 0) + coalesce(female_doses, 0)) AS detail
        FROM administrations GROUP BY 1, 2),
rep AS (SELECT report_day AS day, area_code, coalesce(sum(total), 0) AS reported
        FROM latest GROUP BY 1, 2)
SELECT coalesce(det.day, rep.day) AS day, coalesce(det.area_code, rep.area_code) AS area_code,
       CAST(coalesce(detail, 0) AS BIGINT) AS detail,
       CAST(coalesce(reported, 0) AS BIGINT) AS reported,
       CAST(coalesce(detail, 0) - coalesce(reported, 0) AS BIGINT) AS difference,
       det.day IS NOT NULL AS in_detail, rep.day IS NOT NULL AS in_reports
FROM det FULL OUTER JOIN rep ON det.day = rep.day AND det.area_code = rep.area_code
"""

OFFICE_REPORTING_LAG_SQL = """
WITH l AS (
  SELECT office_id, CAST(date_trunc('month', report_day) AS DATE) AS month,
         CAST(floor((epoch_us(received_at) - (report_day - DATE '1970-01-01') * 86400000000)
                    / 86400000000) AS BIGINT) AS lag
  FROM daily_totals)
SELECT office_id, month, count(*) AS reports, avg(lag) AS avg_lag_days, max(lag) AS max_lag_days,
       count(*) FILTER (WHERE lag >= 2) AS late_reports
FROM l GROUP BY 1, 2
"""
