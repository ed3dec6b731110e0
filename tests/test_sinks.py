"""Result folders, reports and snapshots round-trip exactly; rows are invented for the tests."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import types as T

from doseflow.plans.forecasts import run_top_area_forecasts
from doseflow.plans.monthly import run_monthly_report_from_files, run_monthly_site_average
from doseflow.sinks import snapshots
from doseflow.sinks.text import (read_report, read_result_dir, read_text_lines, render_lines,
                                 write_report, write_result_csv, write_result_lines)
from doseflow.sources import fs
from doseflow.sources.tables import ADMINISTRATIONS, DAILY_TOTALS, SITES

SCHEMA = T.StructType([T.StructField("label", T.StringType()),
                       T.StructField("area", T.StringType()),
                       T.StructField("value", T.LongType())])
ROWS = [("1 Marzo", "Val d'Ombra", 5), ("1 Marzo", "Alto Serro / Hochserr, sede", -2),
        ("1 Aprile", "Isola Brìa", 0)]


def test_result_folder_skips_marker_and_subfolders(spark):
    folder = tempfile.mkdtemp(prefix="sink-test-") + "/out"
    write_result_csv(spark.createDataFrame(ROWS, SCHEMA), folder)
    fs.write_empty_file(spark, folder + "/_SUCCESS")
    fs.write_text_file(spark, folder + "/extra/stray.csv", "x,y,1\n")
    got = sorted(tuple(r) for r in read_result_dir(spark, folder, SCHEMA).collect())
    assert got == sorted(ROWS)


def test_report_is_one_ordered_file_with_header(spark):
    folder = tempfile.mkdtemp(prefix="sink-test-") + "/report"
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(ROWS, 1)],
                               T.StructType([T.StructField("line_no", T.IntegerType()),
                                             *SCHEMA.fields]))
    write_report(df, folder, "line_no", ["label", "area", "value"], ["Date", "Area", "N"])
    files = glob.glob(os.path.join(folder, "part-*"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "Date;Area;N"
    assert lines[1:] == ["1 Marzo;Val d'Ombra;5", "1 Marzo;Alto Serro / Hochserr, sede;-2",
                         "1 Aprile;Isola Brìa;0"]
    back = read_report(spark, folder, SCHEMA).collect()
    assert [tuple(r) for r in back] == ROWS


def test_text_result_is_replaced_not_appended(spark):
    folder = tempfile.mkdtemp(prefix="sink-test-") + "/text"
    df = spark.createDataFrame(ROWS, SCHEMA)
    write_result_lines(render_lines(df.limit(1), ["label", "area", "value"]), folder)
    write_result_lines(render_lines(df, ["label", "area", "value"]), folder)
    got = sorted(r.line for r in read_text_lines(spark, folder).collect())
    assert got == sorted(f"{a},{b},{c}" for a, b, c in ROWS)


def test_snapshots_never_overwrite_the_version_being_read(spark):
    table = tempfile.mkdtemp(prefix="snap-test-") + "/t"
    assert snapshots.read_latest(spark, table, SCHEMA).count() == 0
    snapshots.write_next(spark.createDataFrame(ROWS[:1], SCHEMA), table)
    current = snapshots.read_latest(spark, table, SCHEMA)
    snapshots.write_next(current.unionByName(spark.createDataFrame(ROWS[1:], SCHEMA)), table)
    assert snapshots.latest_version(spark, table) == 2
    assert sorted(tuple(r) for r in snapshots.read_latest(spark, table, SCHEMA).collect()) == \
        sorted(ROWS)


def test_results_keep_names_with_breaks_quotes_and_separators(spark):
    names = ["line\nbreak", 'a "quoted", name', "tab\tand;mark", "\r", "ends\\", "x\r\ny", " both ", '"', "\n"]
    rows = [(f"{i}", name, i) for i, name in enumerate(names)]
    df = spark.createDataFrame(rows, SCHEMA)
    folder = tempfile.mkdtemp(prefix="sink-test-")
    write_result_csv(df.repartition(3), folder + "/rows")
    assert sorted(map(tuple, read_result_dir(spark, folder + "/rows", SCHEMA).collect())) == rows
    write_report(df, folder + "/report", "value", ["label", "area", "value"], ["Date", "Area", "N"])
    assert [tuple(r) for r in read_report(spark, folder + "/report", SCHEMA).collect()] == rows


def test_stored_results_keep_area_names_with_line_breaks(spark):
    """The monthly average and the top forecasts, stored and read back, on invented rows."""
    data = tempfile.mkdtemp(prefix="names-test-")
    day, at, name = dt.date(2021, 3, 1), dt.datetime(2021, 3, 2), 'Nord\n"alto", sede\r'
    spark.createDataFrame([(1, "AAA", "s", "k", day, None, None)], SITES).write.parquet(data + "/sites.parquet")
    spark.createDataFrame([(day, "AAA", 62, 0, 62, 62, 0, 1, at, name)], DAILY_TOTALS).write.parquet(
        data + "/daily_totals.parquet")
    spark.createDataFrame([(day, "S", "AAA", "20-29", 0, 9, 9, 0, 0, 0, 1, at, None, name)], ADMINISTRATIONS).write.parquet(
        data + "/administrations.parquet")
    assert [(r.area, r.avg_per_site) for r in run_monthly_site_average(spark, data).collect()] == [(name, 2)]
    assert [(r.area, r.month_label) for r in run_monthly_report_from_files(spark, data).collect()] == [(name, "März")]
    assert [(r.area, r.forecast) for r in run_top_area_forecasts(spark, data).collect()] == [(name, 0)]
