"""Column functions: calendar, labels, exact forecasts and number rendering."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from doseflow.functions.calendar import (days_in_month, italian_day_label, italian_month_name,
                                         next_month_start, week_start)
from doseflow.functions.numeric import exact_intercept
from doseflow.functions.render import shortest_double


def test_calendar_edges(spark):
    days = [dt.date(2021, 2, 1), dt.date(2020, 2, 29), dt.date(2021, 12, 31), dt.date(2021, 3, 7)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(days_in_month("d").alias("n"), next_month_start("d").alias("nm"),
                    week_start("d").alias("w"), italian_month_name("d").alias("m"),
                    italian_day_label("d").alias("l")).collect()
    assert [r.n for r in got] == [28, 29, 31, 31]
    assert got[2].nm == dt.date(2022, 1, 1)
    assert got[3].w == dt.date(2021, 3, 1) and got[0].w == dt.date(2021, 2, 1)
    assert [r.m for r in got] == ["Febbraio", "Febbraio", "Dicembre", "Marzo"]
    assert got[0].l == "1 Febbraio"


def _python_intercept(points):
    n = len(points)
    sx = sum(x for x, _ in points)
    sy = sum(y for _, y in points)
    sxx = sum(x * x for x, _ in points)
    sxy = sum(x * y for x, y in points)
    den = n * sxx - sx * sx
    if den == 0:
        return 0
    q = Fraction(sy * sxx - sx * sxy, den)
    return int(q)  # int() truncates toward zero


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(-150, -1), st.integers(-10**6, 10**9)),
                min_size=1, max_size=12))
def test_exact_intercept_matches_rational_arithmetic(spark, points):
    df = spark.createDataFrame(points, "x long, y long")
    sums = df.agg(F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
                  F.sum(F.col("x") * F.col("x")).alias("sxx"),
                  F.sum(F.col("x") * F.col("y")).alias("sxy"))
    assert sums.select(exact_intercept().alias("f")).first().f == _python_intercept(points)


def test_shortest_double_round_trips(spark):
    values = [0.6159479208972978, 0.1 + 0.2, 0.5, 1e-05, 123456.789, 0.037662333285022366, None]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r.s for r in df.select(shortest_double("v").alias("s")).collect()]
    assert got[0] == "0.6159479208972978" and got[1] == "0.30000000000000004"
    assert got[2] == "0.5" and got[-1] is None
    for v, s in zip(values[:-1], got[:-1]):
        assert float(s) == v and len(s.replace("-", "")) <= len(repr(v)) + 4


def test_truncate_to_long(spark):
    from doseflow.functions.numeric import truncate_to_long
    vals = [2.9, -2.9, float("nan"), float("inf"), None, 0.0]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    assert [r.t for r in df.select(truncate_to_long("v").alias("t")).collect()] == \
        [2, -2, 0, 0, 0, 0]


def test_scan_csv_is_quote_aware_and_strict(spark, tmp_path):
    import pytest
    from pyspark.sql import types as T

    from doseflow.sources.delimited import scan_csv
    schema = T.StructType([T.StructField("day", T.DateType()),
                           T.StructField("code", T.StringType()),
                           T.StructField("total", T.LongType()),
                           T.StructField("note", T.StringType())])
    good = tmp_path / "good.csv"
    # Invented rows: a quoted comma and an empty note.
    good.write_text('day,code,total,note\n2021-01-01,AA,100,"a,b"\n2021-01-02,BB,5,\n',
                    encoding="utf-8")
    rows = scan_csv(spark, str(good), schema).collect()
    assert [(r.code, r.total, r.note) for r in rows] == [("AA", 100, "a,b"), ("BB", 5, None)]
    bad = tmp_path / "bad.csv"
    bad.write_text("day,code,total,note\n2021-01-01,AA,lots,x\n", encoding="utf-8")
    with pytest.raises(Exception):
        scan_csv(spark, str(bad), schema).collect()


def test_repeated_headers_are_dropped(spark, tmp_path):
    from pyspark.sql import types as T

    from doseflow.plans.monthly import sites_per_area
    from doseflow.sources.delimited import scan_csv_dropping_headers
    schema = T.StructType([T.StructField("area_code", T.StringType()),
                           T.StructField("site_name", T.StringType())])
    path = tmp_path / "sites.csv"
    # Invented register: a duplicate row, a header repeated mid-file, a quoted comma.
    path.write_text("area_code,site_name\nAA,North Hall\nAA,North Hall\narea_code,site_name\n"
                    'BB,"East, Clinic"\nDD,Unused Site\n', encoding="utf-8")
    sites = scan_csv_dropping_headers(spark, str(path), schema)
    assert sorted(tuple(r) for r in sites.collect()) == [
        ("AA", "North Hall"), ("AA", "North Hall"), ("BB", "East, Clinic"), ("DD", "Unused Site")]
    counts = {r.area_code: r.sites for r in sites_per_area(sites).collect()}
    assert counts == {"AA": 2, "BB": 1, "DD": 1}
