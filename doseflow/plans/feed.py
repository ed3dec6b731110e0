"""Jobs over the raw daily summary feed: strict ingest, quarantine, positional parsing, health.

``ingest_daily_feed`` is the strict path: quote-aware, nine fields, real
dates, 64-bit integers and consistent totals; every other data line goes to
the quarantine with the first rule it breaks.  ``feed_drop_headers`` and
``feed_project_positions`` give the lenient positional reading (fields picked
by position, quotes ignored), for comparison with the strict path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doseflow.session import dataset_dir
from doseflow.sinks import snapshots
from doseflow.sources.feed import (accepted_rows, classify_lines, drop_header_rows,
                                   project_positions, rejected_lines, strict_iso_date)
from doseflow.sources.tables import Tables

ACCEPTED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("report_day", T.DateType()), T.StructField("area_code", T.StringType()),
    T.StructField("total", T.LongType()), T.StructField("male", T.LongType()),
    T.StructField("female", T.LongType()), T.StructField("first_doses", T.LongType()),
    T.StructField("second_doses", T.LongType()), T.StructField("office_id", T.LongType()),
    T.StructField("area_name", T.StringType())])


def ingest_daily_feed(lines: DataFrame) -> DataFrame:
    return accepted_rows(classify_lines(lines))


def feed_quarantine(lines: DataFrame) -> DataFrame:
    return rejected_lines(classify_lines(lines))


def feed_drop_headers(lines: DataFrame) -> DataFrame:
    return drop_header_rows(lines)


def feed_project_positions(lines: DataFrame) -> DataFrame:
    return project_positions(drop_header_rows(lines))


def parse_feed_dates(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, day_text, day, valid) for the positional rows."""
    projected = feed_project_positions(lines)
    return projected.select("source_file", "line_no", "day_text",
                            strict_iso_date("day_text").alias("day"),
                            strict_iso_date("day_text").isNotNull().alias("valid"))


def feed_file_summary(lines: DataFrame) -> DataFrame:
    """Per file: lines, headers, blanks, accepted, rejected and verbatim repeats.

    Lines are first counted per (file, exact text), which also yields the
    repeats (copies beyond the first of a data line), then summed per file.
    """
    classified = classify_lines(lines).withColumn("accepted", F.col("reason").isNull())
    per_text = classified.groupBy("source_file", "line", "kind", "accepted").agg(
        F.count(F.lit(1)).alias("c"))

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("c"))), F.lit(0)).cast("long")

    data = F.col("kind") == "data"
    return per_text.groupBy("source_file").agg(
        count_if(F.lit(True)).alias("lines"),
        count_if(F.col("kind") == "header").alias("headers"),
        count_if(F.col("kind") == "blank").alias("blanks"),
        count_if(data & F.col("accepted")).alias("accepted"),
        count_if(data & ~F.col("accepted")).alias("rejected"),
        F.coalesce(F.sum(F.when(data, F.col("c") - 1)), F.lit(0)).cast("long").alias("repeats"))


# ---------------------------------------------------------------- runners


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).feed_lines


def run_ingest_daily_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed table and the quarantine (both replaced on rerun); return the typed rows."""
    classified = classify_lines(_lines(spark, data_dir))
    typed = dataset_dir(spark, data_dir, "tables", "daily_feed")
    snapshots.replace_table(accepted_rows(classified), typed)
    snapshots.replace_table(rejected_lines(classified),
                            dataset_dir(spark, data_dir, "tables", "daily_feed_quarantine"))
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(typed)


def run_feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_quarantine(_lines(spark, data_dir))


def run_feed_drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_drop_headers(_lines(spark, data_dir))


def run_feed_project_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_project_positions(_lines(spark, data_dir))


def run_parse_feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_dates(_lines(spark, data_dir))


def run_feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_file_summary(_lines(spark, data_dir))


# ---------------------------------------------------------------- reference SQL
# Independent statements of the same results in plain SQL (DuckDB dialect, tables
# as views under their names); tests compare the jobs above with them.

_CLASSIFIED_CTE = r"""
s AS (
  SELECT source_file, line_no, line,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS t
  FROM feed_lines),
k AS (
  SELECT *, CASE WHEN t = '' THEN 'blank'
                 WHEN t = 'report_day,area_code,total,male,female,first_doses,second_doses,office_id,area_name' THEN 'header'
                 ELSE 'data' END AS kind
  FROM s),
p AS (
  SELECT *, list_transform(
           regexp_extract_all(regexp_replace(t, ',$', '') || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda x: replace(regexp_replace(x, '^"(.*)"$', '\1'), '""', '"')) AS f
  FROM k),
v AS (
  SELECT *, len(f) AS nf,
         CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(f[1] AS DATE) END AS report_day,
         CASE WHEN regexp_full_match(f[3], '[+-]?[0-9]+') THEN TRY_CAST(f[3] AS BIGINT) END AS total,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS male,
         CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN TRY_CAST(f[5] AS BIGINT) END AS female,
         CASE WHEN regexp_full_match(f[6], '[+-]?[0-9]+') THEN TRY_CAST(f[6] AS BIGINT) END AS first_doses,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS second_doses,
         CASE WHEN regexp_full_match(f[8], '[+-]?[0-9]+') THEN TRY_CAST(f[8] AS BIGINT) END AS office_id,
         f[2] AS area_code, f[9] AS area_name
  FROM p),
c AS (
  SELECT *, CASE WHEN kind <> 'data' THEN NULL
                 WHEN nf <> 9 THEN 'bad_field_count'
                 WHEN report_day IS NULL THEN 'bad_date'
                 WHEN total IS NULL OR male IS NULL OR female IS NULL OR first_doses IS NULL
                      OR second_doses IS NULL OR office_id IS NULL THEN 'bad_number'
                 WHEN total::HUGEINT <> male::HUGEINT + female
                      OR total::HUGEINT <> first_doses::HUGEINT + second_doses
                   THEN 'inconsistent_total' END AS reason
  FROM v)
"""

INGEST_DAILY_FEED_SQL = "WITH " + _CLASSIFIED_CTE + """
SELECT source_file, line_no, report_day, area_code, total, male, female, first_doses,
       second_doses, office_id, area_name
FROM c WHERE kind = 'data' AND reason IS NULL
"""

FEED_QUARANTINE_SQL = "WITH " + _CLASSIFIED_CTE + """
SELECT source_file, line_no, line, reason FROM c WHERE reason IS NOT NULL
"""

FEED_FILE_SUMMARY_SQL = "WITH " + _CLASSIFIED_CTE + """,
r AS (SELECT *, row_number() OVER (PARTITION BY source_file, line ORDER BY line_no) AS occ FROM c)
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE kind = 'header') AS headers,
       count(*) FILTER (WHERE kind = 'blank') AS blanks,
       count(*) FILTER (WHERE kind = 'data' AND reason IS NULL) AS accepted,
       count(*) FILTER (WHERE kind = 'data' AND reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE kind = 'data' AND occ > 1) AS repeats
FROM r GROUP BY source_file
"""

FEED_DROP_HEADERS_SQL = """
WITH firsts AS (SELECT source_file, arg_min(line, line_no) AS first FROM feed_lines
                GROUP BY source_file)
SELECT l.source_file, l.line_no, l.line FROM feed_lines l JOIN firsts f USING (source_file)
WHERE l.line <> f.first
"""

_PROJECTED_CTE = r"""
firsts AS (SELECT source_file, arg_min(line, line_no) AS first FROM feed_lines
           GROUP BY source_file),
kept AS (SELECT l.source_file, l.line_no, regexp_replace(l.line, '\r$', '') AS t
         FROM feed_lines l JOIN firsts f USING (source_file) WHERE l.line <> f.first),
parts AS (SELECT source_file, line_no, string_split(regexp_replace(t, ',+$', ''), ',') AS p
          FROM kept WHERE t <> ''),
proj AS (
  SELECT source_file, line_no, p[1] AS day_text, p[2] AS area_code,
         CASE WHEN regexp_full_match(p[3], '[+-]?[0-9]+') THEN TRY_CAST(p[3] AS BIGINT) END AS total,
         p[len(p)] AS area_name
  FROM parts)
"""

FEED_PROJECT_POSITIONS_SQL = "WITH " + _PROJECTED_CTE + """
SELECT source_file, line_no, day_text, area_code, total, area_name FROM proj
"""

PARSE_FEED_DATES_SQL = "WITH " + _PROJECTED_CTE + """
SELECT source_file, line_no, day_text,
       CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(day_text AS DATE) END AS day,
       CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(day_text AS DATE) END IS NOT NULL AS valid
FROM proj
"""
