"""Properties: exact forecasts of perfect lines; results independent of row order and layout."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from doseflow.operators.trend import forecast_at_date
from doseflow.plans.forecasts import top_area_forecasts
from doseflow.plans.monthly import monthly_site_average
from doseflow.plans.quality import latest_daily_reports
from doseflow.sources.tables import Tables


@settings(max_examples=15, deadline=None)
@given(intercept=st.integers(-10**6, 10**6), slope=st.integers(-1000, 1000),
       days=st.lists(st.integers(1, 150), min_size=2, max_size=10, unique=True))
def test_a_perfect_line_is_forecast_exactly(spark, intercept, slope, days):
    target = dt.date(2021, 6, 1)
    rows = [(target - dt.timedelta(days=d), "A", intercept - slope * d) for d in days]
    df = spark.createDataFrame(rows, "day date, area string, y long")
    got = forecast_at_date(df, ["area"], "day", "y", "2021-06-01").first()
    assert got.forecast == intercept and got.n == len(days)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_results_do_not_depend_on_layout(spark, sf001):
    t = Tables(spark, sf001)
    shuffled = {name: getattr(t, name).repartition(7, F.rand(3)).orderBy(F.rand(5))
                for name in ["sites", "daily_totals", "administrations"]}
    assert _rows(monthly_site_average(t.sites, t.daily_totals)) == \
        _rows(monthly_site_average(shuffled["sites"], shuffled["daily_totals"]))
    assert _rows(top_area_forecasts(t.administrations)) == \
        _rows(top_area_forecasts(shuffled["administrations"]))
    assert _rows(latest_daily_reports(t.daily_totals)) == \
        _rows(latest_daily_reports(shuffled["daily_totals"]))


def test_observed_rule_counts_equal_the_aggregate(spark, odd, tmp_path):
    from doseflow.plans.quality import (quarantined_administrations, validate_administrations,
                                        validate_and_quarantine)
    t = Tables(spark, odd)
    folder = str(tmp_path / "quarantine")
    observed = validate_and_quarantine(t.administrations, t.sites, t.areas, folder)
    assert _rows(observed) == _rows(validate_administrations(t.administrations, t.sites, t.areas))
    assert spark.read.parquet(folder).count() == \
        quarantined_administrations(t.administrations, t.sites, t.areas).count()


def test_global_numbering_is_consecutive_across_partitions(spark):
    from doseflow.operators.keyed import number_rows
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2003).alias("k")).repartition(9)
    got = number_rows(df, ["k"]).orderBy("position").collect()
    assert [r.position for r in got] == list(range(1, 2001))
    assert [r.k for r in got] == sorted(r.k for r in got)


def test_bounded_broadcast_checks_the_size(spark):
    from doseflow.operators.relational import bounded_broadcast
    small = spark.range(10)
    big = spark.range(1000)
    assert "broadcast" in bounded_broadcast(small, 100)._jdf.queryExecution().logical() \
        .toString().lower()
    assert "broadcast" not in bounded_broadcast(big, 100)._jdf.queryExecution().logical() \
        .toString().lower()
