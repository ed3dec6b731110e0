"""Stops, restarts, retries and replays never lose or double rows.

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from doseflow.operators.clustering import lloyd_fixed_point
from doseflow.plans.activity import row_doses
from doseflow.plans.approx import sample_administrations_by_area
from doseflow.plans.export import UPSERTED_SCHEMA
from doseflow.plans.incremental import load_batch, load_incremental, read_target
from doseflow.operators.keyed import upsert_cells
from doseflow.sinks import keyed
from doseflow.sinks.keyed_log import keyed_log_writer, read_keyed
from doseflow.sources.tables import ADMINISTRATIONS, CELL_WRITES, SCHEMAS, Tables
from doseflow.streaming import jobs
from doseflow.streaming.distinct import distinct_writer
from doseflow.streaming.sinks import run_to_completion

UTC = dt.timezone.utc


def admin_rows():
    rows = []
    for i in range(60):
        day = dt.date(2021, 1, 1) + dt.timedelta(days=i % 20)
        loaded = dt.datetime(2021, 1, 2, tzinfo=UTC) + dt.timedelta(days=i % 20, hours=i % 7)
        if i % 11 == 0:
            loaded += dt.timedelta(days=30)  # a late load
        rows.append((day, "Sup", "A" if i % 3 else "B", "20-29", i % 5, None if i % 13 == 0 else 2,
                     1, 1, 0, 0, i % 4, loaded, None, "Alpha"))
    rows.append(rows[5])  # an exact resend
    return rows


def stage(spark, rows, folder):
    spark.createDataFrame(rows, ADMINISTRATIONS).coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_resumes_without_loss_or_double_count(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    rows = admin_rows()
    stage(spark, rows[:30], base + "/land")
    src = spark.readStream.schema(ADMINISTRATIONS).option("maxFilesPerTrigger", 1) \
        .parquet(base + "/land")
    run_to_completion(jobs.start_daily_area_doses(src, base + "/out", base + "/ck"))
    stage(spark, rows[30:], base + "/land")
    run_to_completion(jobs.start_daily_area_doses(src, base + "/out", base + "/ck"))
    got = {(r.admin_day, r.area_code): (r.rows, r.doses)
           for r in jobs.read_daily_area_doses(spark, base + "/out").collect()}
    want = {(r.admin_day, r.area_code): (r.rows, r.doses) for r in
            row_doses(spark.createDataFrame(rows, ADMINISTRATIONS))
            .groupBy("admin_day", "area_code")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("doses").alias("doses")).collect()}
    assert got == want


@pytest.mark.parametrize("start,read", [
    (lambda *a: jobs.start_dedup_administrations(*a, load_disorder="60 days"), jobs.read_dedup_administrations),
    (jobs.start_hourly_load_volume, jobs.read_hourly_load_volume),
    (jobs.start_running_area_totals, jobs.read_running_area_totals),
    (lambda *a: jobs.start_daily_area_doses_watermarked(*a, disorder_days=60), jobs.read_daily_area_doses_watermarked),
], ids=["dedup", "hourly", "running", "closed_days"])
def test_stopped_streams_end_like_whole_runs(spark, start, read):
    """Rows come out of order, within the allowed disorder; the last one only moves time on."""
    rows = admin_rows()[::-1]
    last = (None,) * 11 + (dt.datetime(2100, 1, 1, tzinfo=UTC), None, None)
    results = []
    for stops in (1, 2):
        base = tempfile.mkdtemp(prefix="stream-test-")
        half = len(rows) // 2
        parts = [rows[:half], rows[half:] + rows[:1], [last]]
        for part in parts[:stops]:
            stage(spark, part, base + "/land")
        src = spark.readStream.schema(ADMINISTRATIONS).option("maxFilesPerTrigger", 1).parquet(base + "/land")
        run_to_completion(start(src, base + "/out", base + "/ck"))
        for part in parts[stops:]:
            stage(spark, part, base + "/land")
        run_to_completion(start(src, base + "/out", base + "/ck"))
        results.append(Counter(tuple(r) for r in read(spark, base + "/out").collect()))
    assert results[0] == results[1] and set(results[0].values()) == {1}


def start_matches(src, out, checkpoint):
    detail = src.sparkSession.readStream.schema(ADMINISTRATIONS).option("maxFilesPerTrigger", 1).parquet(out + "/../detail")
    return jobs.start_report_matches(detail, src, out, checkpoint, disorder_days=400)


def start_monthly(src, out, checkpoint):
    sites = src.sparkSession.createDataFrame([(i, f"A{i % 3}") for i in range(9)], "site_id long, area_code string")
    return jobs.start_monthly_site_average(sites, src, out, checkpoint)


@pytest.mark.parametrize("table,time,start,read", [
    ("daily_totals", "received_at", jobs.start_latest_daily_reports, jobs.read_latest_daily_reports),
    ("daily_totals", "received_at", lambda *a: jobs.start_office_sessions(*a, receipt_disorder="400 days"), jobs.read_office_sessions),
    ("daily_totals", "received_at", start_monthly, jobs.read_monthly_site_average),
    ("daily_totals", "received_at", start_matches, jobs.read_report_matches),
    ("cell_writes", "written_at", jobs.start_cell_upsert, jobs.read_cell_upsert),
    ("feed_lines", None, lambda s, out, ck: jobs.start_feed_ingest(s, out, out + "/../bad", ck), jobs.read_feed_accepted),
], ids=["latest_reports", "sessions", "monthly_average", "matches", "cell_upsert", "feed_ingest"])
def test_streams_resume_where_they_stopped(spark, sf0001, table, time, start, read):
    """A stream stopped between two deliveries ends like one that never stopped."""
    rows = getattr(Tables(spark, sf0001), table).limit(300).toArrow().to_pylist()
    rows = [tuple(r.values()) for r in rows]
    if table == "daily_totals":  # few areas, so that groups have several rows
        rows = [(r[0], f"A{r[7] % 3}", *r[2:]) for r in rows]
    last = tuple(dt.datetime(2100, 1, 1, tzinfo=UTC) if name == time else None for name in SCHEMAS[table].fieldNames())
    heartbeat = [last] if table == "daily_totals" else []
    results = []
    for stops in (0, 1):
        base = tempfile.mkdtemp(prefix="resume-test-")
        stage(spark, [*admin_rows(), (None,) * 11 + (dt.datetime(2100, 1, 1, tzinfo=UTC), None, None)], base + "/detail")
        for part in (rows[:150], rows[150:] + heartbeat):
            spark.createDataFrame(part, SCHEMAS[table]).coalesce(1).write.mode("append").parquet(base + "/land")
            if stops:
                src = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(base + "/land")
                run_to_completion(start(src, base + "/out", base + "/ck"))
        src = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", 1).parquet(base + "/land")
        run_to_completion(start(src, base + "/out", base + "/ck"))
        results.append(Counter(str(r) for r in read(spark, base + "/out").collect()))
    assert results[0] == results[1] and results[0] and set(results[0].values()) == {1}


def test_rows_beyond_the_allowed_disorder_raise_an_error(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    rows = sorted(admin_rows(), key=lambda r: r[11], reverse=True)
    for part in (rows[:20], rows[20:40], rows[40:]):
        stage(spark, part, base + "/land")
    src = spark.readStream.schema(ADMINISTRATIONS).option("maxFilesPerTrigger", 1).parquet(base + "/land")
    with pytest.raises(RuntimeError, match="disorder"):
        run_to_completion(jobs.start_dedup_administrations(src, base + "/out", base + "/ck"))
    with pytest.raises(Exception, match="disorder"):
        run_to_completion(jobs.start_daily_area_doses_watermarked(src, base + "/days", base + "/ck2", disorder_days=0))


def test_rows_resent_in_later_batches_are_dropped_without_stream_state(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    rows = admin_rows()[:12]
    untimed = (*rows[0][:11], None, *rows[0][12:])
    for part in (rows[:6], rows[3:9] + [untimed], [untimed] + rows[:1] + rows[9:]):
        stage(spark, part, base + "/land")
    src = spark.readStream.schema(ADMINISTRATIONS).option("maxFilesPerTrigger", 1).parquet(base + "/land")
    query = jobs.start_dedup_administrations(src, base + "/out", base + "/ck", load_disorder="60 days")
    run_to_completion(query)
    got = Counter(tuple(r) for r in jobs.read_dedup_administrations(spark, base + "/out").collect())
    assert got == Counter(tuple(r) for r in spark.createDataFrame([*rows, untimed], ADMINISTRATIONS).collect())
    assert len(query.recentProgress) >= 3 and not any(p["stateOperators"] for p in query.recentProgress)


def test_replayed_batch_of_distinct_rows_changes_nothing(spark):
    base = tempfile.mkdtemp(prefix="sink-test-")
    rows = admin_rows()[:12]
    write = distinct_writer(base, "loaded_at", "60 days")
    for batch_id, part in [(0, rows[:8]), (1, rows[4:]), (1, rows[4:])]:
        write(spark.createDataFrame(part, ADMINISTRATIONS), batch_id)
    got = Counter(tuple(r) for r in jobs.read_dedup_administrations(spark, base).collect())
    assert got == Counter(tuple(r) for r in spark.createDataFrame(rows, ADMINISTRATIONS).collect())


def test_replayed_micro_batch_changes_nothing(spark):
    base = tempfile.mkdtemp(prefix="sink-test-")
    t = dt.datetime(2021, 6, 1, tzinfo=UTC)
    writes = spark.createDataFrame(
        [(1, "t", "r", "f", "q", "old", t), (2, "t", "r", "f", "q", "new", t),
         (3, "t", "r2", "f", "q", "x", t - dt.timedelta(hours=1))], CELL_WRITES)
    write = keyed_log_writer(base, ["table_name", "row_key", "family", "qualifier"],
                             ["written_at", "write_id"])
    write(writes.select(*UPSERTED_SCHEMA.fieldNames()), 0)
    write(writes.select(*UPSERTED_SCHEMA.fieldNames()), 0)
    cells = read_keyed(spark, base, UPSERTED_SCHEMA,
                       ["table_name", "row_key", "family", "qualifier"], ["written_at", "write_id"])
    assert sorted((r.row_key, r.value) for r in cells.collect()) == [("r", "new"), ("r2", "x")]


def test_upsert_is_order_and_split_independent(spark):
    t = dt.datetime(2021, 6, 1, tzinfo=UTC)
    rows = [(i, "t", f"r{i % 3}", "f", "q", f"v{i}", t + dt.timedelta(minutes=i % 4))
            for i in range(12)]
    empty = spark.createDataFrame([], UPSERTED_SCHEMA)
    whole = upsert_cells(empty, spark.createDataFrame(rows, CELL_WRITES))
    first = upsert_cells(empty, spark.createDataFrame(rows[6:], CELL_WRITES))
    split = upsert_cells(first, spark.createDataFrame(rows[:6], CELL_WRITES))
    again = upsert_cells(split, spark.createDataFrame(rows, CELL_WRITES))
    def as_set(df):
        return sorted(tuple(r) for r in df.collect())
    assert as_set(whole) == as_set(split) == as_set(again)


def test_incremental_load_survives_stop_and_retry(spark):
    target = tempfile.mkdtemp(prefix="incr-test-") + "/table"
    rows = admin_rows()
    source = spark.createDataFrame(rows, ADMINISTRATIONS)
    assert load_incremental(source, target, batch_days=3, max_batches=2) == 2
    # A retried batch rewrites only its own partitions.
    load_batch(source, target, dt.date(2021, 1, 2), 3)
    load_incremental(source, target, batch_days=3)
    load_incremental(source, target, batch_days=3)
    got = Counter(tuple(r)[:-1] for r in read_target(spark, target).collect())
    assert got == Counter(tuple(r) for r in source.collect())


def test_keyed_table_replace_forgets_old_cells(spark):
    root = tempfile.mkdtemp(prefix="keyed-test-")
    old = spark.createDataFrame([("k1", "F", "q", "1"), ("k2", "F", "q", "2")],
                                "row_key string, family string, qualifier string, value string")
    new = spark.createDataFrame([("k3", "F", "q", "3")],
                                "row_key string, family string, qualifier string, value string")
    keyed.replace_table(spark, root, "t", ["F"], old)
    keyed.replace_table(spark, root, "t", ["F"], new)
    scanned = [tuple(r) for r in keyed.scan_table(spark, root, "t").collect()]
    assert scanned == [("k3", "F", "q", "3")]
    keyed.drop_table(spark, root, "t")
    assert not keyed.table_exists(spark, root, "t")
    assert keyed.scan_table(spark, root, "t").count() == 0


def test_keyed_log_equals_the_batch_upsert(spark):
    base = tempfile.mkdtemp(prefix="log-test-")
    t = dt.datetime(2021, 6, 1, tzinfo=UTC)
    keys = ["table_name", "row_key", "family", "qualifier"]
    order = ["written_at", "write_id"]
    write = keyed_log_writer(base, keys, order)
    batches = [[(i, "t", f"r{i % 4}", "f", "q", f"v{i}", t + dt.timedelta(minutes=(i * 7) % 5))
                for i in range(b * 10, b * 10 + 10)] for b in range(4)]
    for b in [0, 1, 1, 2, 3]:  # one batch is replayed
        write(spark.createDataFrame(batches[b], CELL_WRITES).select(*UPSERTED_SCHEMA.fieldNames()), b)
    cells = read_keyed(spark, base, UPSERTED_SCHEMA, keys, order)
    everything = upsert_cells(spark.createDataFrame([], UPSERTED_SCHEMA),
                              spark.createDataFrame([r for bt in batches for r in bt], CELL_WRITES))
    assert sorted(map(tuple, cells.collect())) == sorted(map(tuple, everything.collect()))


def test_keyed_scans_and_family_checks(spark):
    root = tempfile.mkdtemp(prefix="keyed-test-")
    cells = spark.createDataFrame(
        [("k1", "A", "q1", "1"), ("k1", "B", "q2", "2"), ("k2", "A", "q2", "3")],
        "row_key string, family string, qualifier string, value string")
    keyed.replace_table(spark, root, "t", ["A", "B"], cells)
    whole = keyed.scan_table(spark, root, "t", qualifier="q2")
    assert whole.count() == 3  # a qualifier without a family is ignored
    column = keyed.scan_table(spark, root, "t", family="A", qualifier="q2").collect()
    assert [(r.row_key, r.value) for r in column] == [("k2", "3")]
    from doseflow.operators.keyed import scan_cells
    in_memory = cells.withColumn("table_name", F.lit("t"))
    assert scan_cells(in_memory, "t", qualifier="q2").count() == 3
    assert [r.value for r in scan_cells(in_memory, "t", "B", "q2").collect()] == ["2"]
    stray = spark.createDataFrame([("k9", "C", "q", "9")],
                                  "row_key string, family string, qualifier string, value string")
    with pytest.raises(ValueError):
        keyed.load_cells(spark, root, "t", stray)


def test_incremental_target_keeps_its_batch_layout(spark):
    target = tempfile.mkdtemp(prefix="incr-test-") + "/table"
    rows = admin_rows()
    source = spark.createDataFrame(rows, ADMINISTRATIONS)
    load_incremental(source, target, batch_days=3, max_batches=3)
    # A later run asking for another batch size still uses the recorded grid.
    load_incremental(source, target, batch_days=7)
    got = Counter(tuple(r)[:-1] for r in read_target(spark, target).collect())
    assert got == Counter(tuple(r) for r in source.collect())


def test_incremental_load_takes_rows_that_arrive_in_an_open_window(spark, sf0001):
    table = Tables(spark, sf0001).administrations
    target = tempfile.mkdtemp(prefix="open-window-") + "/target"
    load_incremental(table.where("loaded_at < '2021-05-15'"), target)
    load_incremental(table, target)
    loaded = read_target(spark, target).select(table.columns)
    assert loaded.exceptAll(table).isEmpty() and table.exceptAll(loaded).isEmpty()
    assert load_incremental(table, target) == 0


def test_sample_does_not_depend_on_splits(spark, sf001):
    def sample(split: str) -> set:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        return set(sample_administrations_by_area(Tables(spark, sf001).administrations, 0.05).collect())

    try:
        small, large = sample("100k"), sample("256m")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "256m")
    total = Tables(spark, sf001).administrations.count()
    assert small == large and 0.04 * total < len(large) < 0.06 * total


def test_kmeans_runs_until_no_label_changes(spark):
    points = spark.createDataFrame([(i, float(i * i % 997)) for i in range(400)], "id long, x double")
    start = points.withColumn("cluster", (F.col("id") % 5).cast("int"))
    done = lloyd_fixed_point(start, ["x"], 5).toPandas()
    means = done.groupby("cluster").x.mean()
    nearest = [(means - x).abs().min() for x in done.x]
    own = (done.x - done.cluster.map(means)).abs()
    assert len(means) == 5 and (own <= [n + 1e-9 for n in nearest]).all()


def test_days_are_closed_from_the_columns_they_need(spark, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(jobs, "closing_writer", lambda *_: lambda batch, _: seen.append(set(batch.columns)))
    row = dict.fromkeys(ADMINISTRATIONS.fieldNames()) | {
        "admin_day": dt.date(2021, 3, 1), "area_code": "ABR", "loaded_at": dt.datetime(2021, 3, 2)}
    spark.createDataFrame([tuple(row.values())], ADMINISTRATIONS).write.parquet(f"{tmp_path}/landing")
    source = spark.readStream.schema(ADMINISTRATIONS).parquet(f"{tmp_path}/landing")
    jobs.start_daily_area_doses_watermarked(source, f"{tmp_path}/out", f"{tmp_path}/checkpoint").awaitTermination()
    assert seen == [{"feed", "arrived", "closes_on", "admin_day", "area_code", "doses"}]
