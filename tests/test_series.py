"""Curves, shifts, ranges and hidden counts against brute force; small series are invented."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doseflow.operators.series import median_line, redrawn_forecasts, rising_fit, split_into_lines
from doseflow.plans import disclosure, overlap, series
from tests.oracle import duck


@given(st.lists(st.integers(-50, 50), min_size=1, max_size=25))
def test_rising_fit_is_the_nearest_rising_series(values):
    n = len(values)
    best = [max(min(np.mean(values[a:b + 1]) for b in range(i, n)) for a in range(i + 1)) for i in range(n)]
    assert rising_fit(np.array(values)) == pytest.approx(best)


def line_cost(y: list[int]) -> float:
    if len(y) < 3:
        return 0.0
    x = np.arange(len(y))
    return float(((np.array(y) - np.polyval(np.polyfit(x, y, 1), x)) ** 2).sum())


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 0, 1, 5, 40]), min_size=1, max_size=13), st.integers(2, 4), st.sampled_from([0.0, 2.0, 60.0]))
def test_split_is_the_cheapest(values, least, penalty):
    n, ways = len(values), []
    for k in range(n // least + 1):
        for cuts in itertools.combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if not cuts or min(np.diff(edges)) >= least:
                ways.append((sum(line_cost(values[a:b]) for a, b in zip(edges, edges[1:])) + k * penalty, k, list(edges[:-1])))
    cheapest = min(w[0] for w in ways)
    first = min(w[1:] for w in ways if w[0] <= cheapest + 1e-6)
    assert split_into_lines(np.array(values), least, penalty) == first[1]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-9, 0), st.sampled_from([0, 1, 2, 7, 500, -3])), min_size=1, max_size=25), st.sampled_from([0, 5, 10 ** 6]))
def test_median_line_equals_all_pairs(points, listed):
    kinds = sorted(set(points))
    day, value = np.array(kinds).T
    found = median_line(day, value, np.array([points.count(k) for k in kinds]), listed)
    slopes = [(b[1] - a[1]) / (b[0] - a[0]) for a, b in itertools.combinations(points, 2) if a[0] != b[0]]
    if not slopes:
        assert found is None
        return
    slope = np.median(slopes)
    assert found == pytest.approx((slope, np.median([y - slope * x for x, y in points])))


def test_robust_trend_equals_all_pairs_on_the_table(spark, sf001):
    points: dict = {}
    for area, day, total in duck(sf001).execute(
            "SELECT area_name, report_day - DATE '2021-06-01', total FROM daily_totals "
            "WHERE report_day BETWEEN '2020-12-27' AND '2021-05-31' AND total IS NOT NULL").fetchall():
        points.setdefault(area, []).append((day, total))
    found = {r.area: r for r in series.run_robust_area_trend(spark, sf001).collect()}
    assert found.keys() == points.keys()
    for area, own in points.items():
        x, y = np.array(own, dtype=float).T
        i, j = np.triu_indices(len(x), 1)
        apart = x[i] != x[j]
        slope = np.median((y[j] - y[i])[apart] / (x[j] - x[i])[apart])
        assert (found[area].n, found[area].slope, found[area].forecast) == pytest.approx((len(x), slope, np.median(y - slope * x)))


def test_level_shifts_of_a_made_up_area(spark):
    first = dt.date(2021, 1, 1)
    doses = [100 + 2 * i for i in range(40)] + [400 - i for i in range(30)]
    schema = "area_code string, admin_day date, male_doses long, female_doses long"
    rows = [("A", first + dt.timedelta(i), d, None if i % 2 else 0) for i, d in enumerate(doses) if i != 50]
    rows += [("B", first, 7, 1), ("B", first + dt.timedelta(3), 1, 1)]
    found = {(r.area_code, r.first_day): r for r in series.dose_level_shifts(spark.createDataFrame(rows, schema)).collect()}
    assert [k[0] for k in sorted(found)].count("B") == 1
    shift = found["A", first + dt.timedelta(40)]
    before = found["A", first]
    assert before.jump is None and before.pace == pytest.approx(2) and before.last_day == first + dt.timedelta(39)
    assert shift.jump == pytest.approx(shift.level - 180) and shift.level > 300


def test_level_shifts_and_uptake_cover_every_day(spark, sf001, odd):
    for data in (sf001, odd):
        con = duck(data)
        spans = {a: (f, l) for a, f, l in con.execute(
            "SELECT area_code, min(admin_day), max(admin_day) FROM administrations GROUP BY 1").fetchall()}
        shifts = series.run_dose_level_shifts(spark, data).toPandas().sort_values(["area_code", "first_day"])
        for area, part in shifts.groupby("area_code"):
            assert (part.first_day.iloc[0], part.last_day.iloc[-1]) == spans.pop(area)
            assert ((part.first_day.iloc[1:].to_numpy() - part.last_day.iloc[:-1].to_numpy()) == dt.timedelta(1)).all()
        assert not spans
        curve = series.run_monotone_uptake(spark, data).toPandas().sort_values("admin_day")
        for _, part in curve.groupby(["area_code", "age_band"]):
            assert (part.fitted.diff().dropna() >= 0).all() and part.fitted.sum() == pytest.approx(part.given.sum())
        total, = con.execute("SELECT sum(coalesce(male_doses, 0) + coalesce(female_doses, 0)) "
                             "FROM (SELECT DISTINCT * FROM administrations)").fetchone()
        assert curve.groupby(["area_code", "age_band"]).given.last().sum() == total


def test_forecast_ranges(spark, sf001):
    found = series.run_forecast_intervals(spark, sf001).toPandas()
    again = series.run_forecast_intervals(spark, sf001).toPandas()
    keys = ["target_day", "age_band", "area"]
    assert found.sort_values(keys).reset_index(drop=True).equals(again.sort_values(keys).reset_index(drop=True))
    assert (found.low.isna() == (found.n < 10)).all() and (found.low.dropna() <= found.high.dropna()).all()
    days, values = np.arange(-28.0, 0.0), np.random.default_rng(1).normal(100, 20, 28)
    few, many = (np.quantile(redrawn_forecasts(days, values, draws, [seed]), [0.05, 0.95])
                 for draws, seed in ((series.DRAWS, 1), (400_000, 2)))
    assert np.abs(few - many).max() < 0.1 * (many[1] - many[0])


def test_supplier_overlap_is_near_the_exact_counts(spark, sf001):
    sites: dict = {}
    for supplier, month, site in duck(sf001).execute(
            "SELECT DISTINCT supplier, CAST(date_trunc('month', admin_day) AS DATE), site_id FROM administrations").fetchall():
        sites.setdefault(supplier, {}).setdefault(month, set()).add(site)
    months = sorted({m for of in sites.values() for m in of})
    found = overlap.run_supplier_site_overlap(spark, sf001).collect()
    assert len(found) == math.comb(len(sites), 2) * len(months) * (len(months) + 1) // 2
    for r in found:
        a, b = (set().union(*(s for m, s in sites[name].items() if r.from_month <= m <= r.to_month))
                for name in (r.supplier_a, r.supplier_b))
        assert r.supplier_a < r.supplier_b
        assert abs(r.est_either - len(a | b)) <= 0.05 * len(a | b) and abs(r.est_shared - len(a & b)) <= 0.05 * len(a | b)


def determined(hidden: list[tuple], lines: list, columns: list) -> set[tuple]:
    """Hidden cells that the equations of the table fix, by linear algebra."""
    rows = [[(cell[0] == line) * (-1.0 if cell[1][0] else 1.0) for cell in hidden] for line in lines]
    rows += [[(cell[1] == column) * (-1.0 if cell[0] == "all" else 1.0) for cell in hidden] for column in columns]
    _, values, turned = np.linalg.svd(np.array(rows))
    free = turned[(np.pad(values, (0, len(hidden) - min(len(values), len(hidden)))) < 1e-9)[:len(hidden)]] \
        if len(values) < len(hidden) else turned[values[:len(hidden)] < 1e-9]
    return {cell for i, cell in enumerate(hidden) if not len(free) or np.abs(free[:, i]).max() < 1e-9}


def test_hidden_counts_do_not_follow_from_the_shown(spark, sf001, odd):
    for data in (sf001, odd):
        admin = spark.read.parquet(data + "/administrations.parquet").where("admin_day < '2021-02-15'")
        exact = {tuple(r)[:5]: r.doses for r in disclosure.count_tables(admin).collect()}
        shown = {tuple(r)[:5]: r.doses for r in disclosure.publishable_small_counts(admin).collect()}
        assert shown.keys() == exact.keys() and all(d is None or d == exact[k] for k, d in shown.items())
        tables: dict = {}
        for (month, area, site, *band), doses in shown.items():
            tables.setdefault((month, area), {})[site, tuple(band)] = doses
        for table, cells in tables.items():
            hidden = [c for c, d in cells.items() if d is None]
            small = [c for c in cells if (d := exact[*table, c[0], *c[1]]) < 5 and d != 0]
            assert set(small) <= set(hidden) and len(hidden) <= 4 * len(small)
            if hidden:
                assert not determined(hidden, sorted({c[0] for c in hidden}), sorted({c[1] for c in hidden}))
