"""Streaming jobs over the detail feed, office reports, raw feed lines and the cell write log.

Every job takes a streaming DataFrame (typically a file source on a landing
folder), writes to exactly-once sinks with a checkpoint, and has a reader
that returns the job's current result.  Running totals use Spark's state
store in update mode and a merge-on-read keyed sink; emit-once jobs wait until
event time has passed a day or session.  Restarting from the same checkpoint
resumes after the last committed micro-batch.

Heartbeats: in the emit-once jobs a row whose key is null only advances
event time (it closes days or sessions that are past their grace period) and
is otherwise ignored; feeds use it to mark the end of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from doseflow.functions.calendar import days_in_month, month_start, utc_day
from doseflow.functions.numeric import null_as_zero_sum, truncating_div
from doseflow.operators.keyed import CELL_KEY
from doseflow.operators.relational import filter_date_range
from doseflow.plans.activity import row_doses
from doseflow.plans.export import UPSERTED_SCHEMA
from doseflow.plans.feed import ACCEPTED_SCHEMA
from doseflow.plans.monthly import WINDOW_END, WINDOW_START, sites_per_area
from doseflow.plans.quality import LATEST_REPORTS_SCHEMA, latest_daily_reports
from doseflow.sinks.keyed_log import keyed_log_writer, read_keyed, read_log, write_batch
from doseflow.sources.feed import accepted_rows, classify_lines, rejected_lines
from doseflow.sources.tables import ADMINISTRATIONS
from doseflow.streaming.closing import closing_writer
from doseflow.streaming.distinct import distinct_writer

GRACE_DAYS = 7
SESSION_GAP = "35 hours 59 minutes 59 seconds 999 milliseconds 999 microseconds"


def _start(df: DataFrame, mode: str, checkpoint: str, trigger: dict | None,
           batch_fn=None, path: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"availableNow": True})))
    if batch_fn is not None:
        return writer.foreachBatch(batch_fn).start()
    return writer.format("parquet").start(path)


# ------------------------------------------------------------------ daily doses per area

DAILY_SCHEMA = T.StructType([
    T.StructField("admin_day", T.DateType()), T.StructField("area_code", T.StringType()),
    T.StructField("rows", T.LongType()), T.StructField("doses", T.LongType())])


def start_daily_area_doses(source: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Running (rows, doses) per (admin_day, area_code); late rows still update their day."""
    agg = (row_doses(source).groupBy("admin_day", "area_code")
           .agg(F.count(F.lit(1)).alias("rows"), F.sum("doses").alias("doses")))
    return _start(agg, "update", checkpoint, trigger, keyed_log_writer(out))


def read_daily_area_doses(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed(spark, out, DAILY_SCHEMA, ["admin_day", "area_code"])


# ------------------------------------------------------------------ closed days with grace period

def start_daily_area_doses_watermarked(source: DataFrame, out: str, checkpoint: str, grace_days: int = GRACE_DAYS,
                                       trigger: dict | None = None, disorder_days: int = 8) -> StreamingQuery:
    """Emit each (day, area) once, ``grace_days`` after the day ends; later rows go to a side table.

    ``disorder_days`` is how many days behind the newest load a row may still arrive and
    count; days close that much later.
    """
    rows = row_doses(source).withColumns({"feed": F.lit("detail"), "arrived": F.col("loaded_at"),
                                          "closes_on": F.date_add("admin_day", grace_days + 1)})
    sums = [F.count(F.lit(1)).alias("rows"), F.sum("doses").alias("doses")]
    close = closing_writer(out, ["detail"], disorder_days,
                           lambda counted: counted.groupBy("closes_on", "admin_day", "area_code").agg(*sums),
                           lambda due: due.groupBy("admin_day", "area_code").agg(F.sum("rows").alias("rows"),
                                                                                 F.sum("doses").alias("doses")))

    def write(batch: DataFrame, batch_id: int) -> None:
        late = batch.where(F.col("closes_on") <= utc_day("arrived"))
        write_batch(late.select(*ADMINISTRATIONS.fieldNames()), f"{out}/late", batch_id)
        close(batch.select("feed", "arrived", "closes_on", "admin_day", "area_code", "doses"), batch_id)
    return _start(rows, "append", checkpoint, trigger, write)


def read_daily_area_doses_watermarked(spark: SparkSession, out: str) -> DataFrame:
    """Closed days with the number of rows that arrived too late for them."""
    closed = read_log(spark, f"{out}/closed", DAILY_SCHEMA)
    late = (read_log(spark, f"{out}/late", ADMINISTRATIONS)
            .groupBy("admin_day", "area_code").agg(F.count(F.lit(1)).alias("late_rows")))
    return (closed.join(late, ["admin_day", "area_code"], "left")
            .select("admin_day", "area_code", "rows", "doses",
                    F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows")))


# ------------------------------------------------------------------ both feeds side by side

MATCHES_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("area_code", T.StringType()),
    T.StructField("detail", T.LongType()), T.StructField("reported", T.LongType()),
    T.StructField("missing", T.StringType())])


def start_report_matches(admin: DataFrame, daily: DataFrame, out: str, checkpoint: str, grace_days: int = GRACE_DAYS,
                         trigger: dict | None = None, disorder_days: int = 8) -> StreamingQuery:
    """Pair the doses of both feeds per (day, area), each once, ``grace_days`` after the day ends.

    Of an office's submissions only the latest that came in time counts.  A day closes when
    both feeds have passed it, so it doesn't matter which one runs ahead.
    """
    closes = F.date_add("day", grace_days + 1).alias("closes_on")
    detail = row_doses(admin).select(
        F.lit("detail").alias("feed"), F.col("loaded_at").alias("arrived"), F.col("admin_day").alias("day"), "area_code",
        F.lit(None).cast("long").alias("office_id"), "doses").select("*", closes)
    reports = daily.select(
        F.lit("reports").alias("feed"), F.col("received_at").alias("arrived"), F.col("report_day").alias("day"), "area_code",
        "office_id", F.col("total").alias("doses")).select("*", closes)
    party = ["day", "area_code", "feed", "office_id"]

    def reduce(counted: DataFrame) -> DataFrame:
        return counted.groupBy("closes_on", *party).agg(F.sum("doses").alias("sum"), F.max(F.struct("arrived", "doses")).alias("latest"))

    def pair(due: DataFrame) -> DataFrame:
        parties = due.groupBy(*party).agg(F.sum("sum").alias("sum"), F.max("latest").alias("latest"))
        both = parties.groupBy("day", "area_code").agg(
            F.sum(F.when(F.col("feed") == "detail", F.col("sum"))).alias("detail"),
            F.sum(F.when(F.col("feed") == "reports", F.coalesce("latest.doses", F.lit(0)))).alias("reported"))
        return both.withColumn("missing", F.when(F.col("detail").isNull(), "detail")
                               .when(F.col("reported").isNull(), "reports").otherwise("none"))

    return _start(detail.unionByName(reports), "append", checkpoint, trigger,
                  closing_writer(out, ["detail", "reports"], disorder_days, reduce, pair))


def read_report_matches(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/closed", MATCHES_SCHEMA).drop("batch_id")


# ------------------------------------------------------------------ hourly load volume

HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("rows", T.LongType()), T.StructField("doses", T.LongType()),
    T.StructField("areas", T.LongType())])


def start_hourly_load_volume(source: DataFrame, out: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Rows, doses and distinct areas per tumbling UTC hour of ``loaded_at``.

    There is no watermark, so a row counts however late it arrives; the state
    keeps one small row per hour, whose area set is bounded by the number of areas.
    """
    agg = (row_doses(source)
           .groupBy(F.window("loaded_at", "1 hour"))
           .agg(F.count(F.lit(1)).alias("rows"), F.sum("doses").alias("doses"),
                F.size(F.collect_set("area_code")).cast("long").alias("areas"))
           .select(F.col("window.start").alias("window_start"),
                   F.col("window.end").alias("window_end"), "rows", "doses", "areas"))
    return _start(agg, "update", checkpoint, trigger, keyed_log_writer(out))


def read_hourly_load_volume(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed(spark, out, HOURLY_SCHEMA, ["window_start"])


# ------------------------------------------------------------------ running totals per area

RUNNING_SCHEMA = T.StructType([
    T.StructField("area_code", T.StringType()), T.StructField("rows", T.LongType()),
    T.StructField("doses", T.LongType()), T.StructField("first", T.LongType()),
    T.StructField("second", T.LongType()), T.StructField("last_loaded", T.TimestampType())])


def start_running_area_totals(source: DataFrame, out: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    agg = (row_doses(source).groupBy("area_code")
           .agg(F.count(F.lit(1)).alias("rows"), F.sum("doses").alias("doses"),
                F.sum(null_as_zero_sum("first_doses")).alias("first"),
                F.sum(null_as_zero_sum("second_doses")).alias("second"),
                F.max("loaded_at").alias("last_loaded")))
    return _start(agg, "update", checkpoint, trigger, keyed_log_writer(out))


def read_running_area_totals(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed(spark, out, RUNNING_SCHEMA, ["area_code"])


# ------------------------------------------------------------------ dedup of resent rows

def start_dedup_administrations(source: DataFrame, out: str, checkpoint: str,
                                trigger: dict | None = None,
                                load_disorder: str = "1 day") -> StreamingQuery:
    """Pass each distinct row on once; resends share ``loaded_at`` with their original.

    ``load_disorder`` is how far behind the newest load time a row may still arrive."""
    return _start(source.select(*ADMINISTRATIONS.fieldNames()), "append", checkpoint, trigger,
                  distinct_writer(out, "loaded_at", load_disorder))


def read_dedup_administrations(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/rows", ADMINISTRATIONS).drop("batch_id")


# ------------------------------------------------------------------ latest office reports

def start_latest_daily_reports(source: DataFrame, out: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Upsert office reports: per (office, day) the submission with the greatest received_at."""
    rows = source.select(*LATEST_REPORTS_SCHEMA.fieldNames())
    return _start(rows, "append", checkpoint, trigger,
                  keyed_log_writer(out, ["office_id", "report_day"], ["received_at"]))


def read_latest_daily_reports(spark: SparkSession, out: str) -> DataFrame:
    log = read_log(spark, out, LATEST_REPORTS_SCHEMA)
    return latest_daily_reports(log.drop("batch_id"))


# ------------------------------------------------------------------ raw feed ingest

FEED_REJECTED = T.StructType([
    T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType())])


def start_feed_ingest(source: DataFrame, accepted_out: str, rejected_out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Check every line on its own text; append good rows and quarantined lines per batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch).persist()
        write_batch(accepted_rows(classified), accepted_out, batch_id)
        write_batch(rejected_lines(classified), rejected_out, batch_id)
        classified.unpersist()
    return _start(source, "append", checkpoint, trigger, write)


def read_feed_accepted(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, out, ACCEPTED_SCHEMA).drop("batch_id")


def read_feed_rejected(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, out, FEED_REJECTED).drop("batch_id")


# ------------------------------------------------------------------ office receipt sessions

SESSION_SCHEMA = T.StructType([
    T.StructField("office_id", T.LongType()), T.StructField("session_start", T.TimestampType()),
    T.StructField("last_receipt", T.TimestampType()), T.StructField("reports", T.LongType()),
    T.StructField("days", T.LongType())])


def start_office_sessions(source: DataFrame, out: str, checkpoint: str,
                          trigger: dict | None = None,
                          receipt_disorder: str = "0 seconds") -> StreamingQuery:
    """Sessions of receipts less than 36 hours apart, emitted once 36 hours pass quietly.

    ``receipt_disorder`` is how far behind the newest receipt a row may still arrive;
    sessions are emitted that much later.

    Spark's session windows merge receipts whose gap is at most the window gap,
    so the gap is set one microsecond below 36 hours: a gap of exactly 36
    hours starts a new session.
    """
    keyed = F.when(F.col("received_at").isNotNull(), F.col("office_id").isNotNull())
    sessions = (source.withWatermark("received_at", receipt_disorder).where(keyed)
                .groupBy("office_id", F.session_window("received_at", SESSION_GAP))
                .agg(F.max("received_at").alias("last_receipt"),
                     F.count(F.lit(1)).alias("reports"),
                     F.size(F.collect_set("report_day")).cast("long").alias("days"))
                .select("office_id", F.col("session_window.start").alias("session_start"),
                        "last_receipt", "reports", "days"))
    return _start(sessions, "append", checkpoint, trigger, path=out)


def read_office_sessions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(SESSION_SCHEMA).parquet(out)


# ------------------------------------------------------------------ monthly site average

MONTHLY_STATE_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()), T.StructField("area_code", T.StringType()),
    T.StructField("area", T.StringType()), T.StructField("s", T.LongType()),
    T.StructField("sites", T.LongType())])


def start_monthly_site_average(sites: DataFrame, source: DataFrame, out: str, checkpoint: str,
                               start: str = WINDOW_START, end: str = WINDOW_END,
                               trigger: dict | None = None) -> StreamingQuery:
    """Keep (month, area) sums of streamed office reports, joined to static site counts."""
    facts = filter_date_range(source.select("report_day", "area_code", "area_name", "total"),
                              "report_day", start, end)
    joined = facts.join(sites_per_area(sites), "area_code", "inner")
    agg = (joined.withColumn("month", month_start("report_day"))
           .groupBy("month", "area_code")
           .agg(F.min("area_name").alias("area"), F.sum("total").alias("s"),
                F.max("sites").alias("sites")))
    return _start(agg, "update", checkpoint, trigger, keyed_log_writer(out))


def read_monthly_site_average(spark: SparkSession, out: str) -> DataFrame:
    state = read_keyed(spark, out, MONTHLY_STATE_SCHEMA, ["month", "area_code"])
    return (state.withColumn("s", F.coalesce("s", F.lit(0)))
            .withColumn("units", F.col("sites") * days_in_month("month"))
            .select("month", "area_code", "area",
                    truncating_div("s", "units").alias("avg_per_site")))


# ------------------------------------------------------------------ keyed cell upsert

def start_cell_upsert(source: DataFrame, out: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Merge each micro-batch of writes; the latest (written_at, write_id) wins per cell,
    so an earlier write arriving late never replaces a later one."""
    rows = source.select(*UPSERTED_SCHEMA.fieldNames())
    return _start(rows, "append", checkpoint, trigger,
                  keyed_log_writer(out, CELL_KEY, ["written_at", "write_id"]))


def read_cell_upsert(spark: SparkSession, out: str) -> DataFrame:
    return read_keyed(spark, out, UPSERTED_SCHEMA, CELL_KEY, ["written_at", "write_id"])
