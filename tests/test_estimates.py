"""Approximate statistics, samples and outlooks against exact results."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from doseflow.plans import approx, planning
from tests.oracle import duck


@pytest.fixture(scope="module")
def exact(sf001):
    return duck(sf001)


def test_distinct_site_estimates(spark, sf001, exact):
    want = {(m, a): (rows, sites) for m, a, rows, sites in exact.execute(
        "SELECT CAST(date_trunc('month', admin_day) AS DATE), area_code, count(*), count(DISTINCT site_id) "
        "FROM administrations GROUP BY 1, 2").fetchall()}
    errors = []
    for r in approx.run_approx_distinct_sites_per_area_month(spark, sf001).collect():
        rows, sites = want.pop((r.month, r.area_code))
        errors.append(abs(r.est_sites - sites) / sites)
        assert r.rows == rows and (sites > 100 or errors[-1] == 0)
    assert not want and max(errors) <= 0.10 and np.mean(errors) <= 0.05


def test_dose_quantiles(spark, sf001, exact):
    values: dict[str, list[int]] = {}
    for area, doses in exact.execute(
            "SELECT min(area_code), sum(coalesce(male_doses, 0) + coalesce(female_doses, 0)) "
            "FROM administrations GROUP BY site_id, admin_day").fetchall():
        values.setdefault(area, []).append(int(doses))
    found = approx.run_approx_site_day_dose_quantiles(spark, sf001).collect()
    assert {r.area_code: r.n for r in found} == {a: len(v) for a, v in values.items()}
    for r in found:
        column = np.array(values[r.area_code])
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            assert value in column
            assert (column < value).mean() - 0.01 - 1 / r.n <= q <= (column <= value).mean() + 0.01 + 1 / r.n


def test_top_sites(spark, sf001, exact):
    doses = dict(exact.execute("SELECT site_id, CAST(sum(coalesce(male_doses, 0) + coalesce(female_doses, 0)) AS BIGINT) "
                               "FROM administrations GROUP BY site_id").fetchall())
    total = sum(doses.values())
    found = {r.site_id: (r.est_doses, r.share) for r in approx.run_approx_top_sites(spark, sf001).collect()}
    assert found == {s: (d, pytest.approx(d / total)) for s, d in doses.items() if d >= 0.01 * total}


def test_sample_size_per_area(spark, sf001, exact):
    sizes = dict(exact.execute("SELECT area_code, count(*) FROM administrations GROUP BY 1").fetchall())
    sample = approx.run_sample_administrations_by_area(spark, sf001)
    kept = {r.area_code: r["count"] for r in sample.groupBy("area_code").count().collect()}
    for area, rows in sizes.items():
        assert abs(kept.get(area, 0) - 0.01 * rows) <= 5 * (0.01 * rows) ** 0.5 + 1


def test_daily_outlook_equals_least_squares(spark, sf001, exact):
    daily: dict[str, dict] = {}
    for area, day, doses in exact.execute(
            "SELECT area_code, admin_day, CAST(sum(coalesce(male_doses, 0) + coalesce(female_doses, 0)) AS BIGINT) "
            "FROM administrations WHERE admin_day BETWEEN '2021-02-01' AND '2021-06-30' GROUP BY 1, 2").fetchall():
        daily.setdefault(area, {})[day] = doses
    end = dt.date(2021, 5, 31)

    def features(day):
        return [float(day.weekday() == w) for w in range(7)] + [(day - end).days]

    found = planning.run_area_daily_outlook(spark, sf001).collect()
    assert len(found) == 30 * len(daily)
    models = {}
    for area, days in daily.items():
        fitted = [d for d in days if d <= end]
        models[area] = np.linalg.lstsq(np.array([features(d) for d in fitted]), np.array([days[d] for d in fitted]), rcond=None)[0]
    for r in found:
        assert r.actual == daily[r.area_code].get(r.day, 0)
        assert r.forecast == pytest.approx(features(r.day) @ models[r.area_code], abs=1e-6)


def test_outlook_is_null_where_the_days_do_not_determine_it(spark):
    # Invented doses: area A has two Mondays and a Tuesday, area B one Monday.
    days = [("A", 3, 10), ("A", 10, 17), ("A", 4, 100), ("B", 3, 5)]
    admin = spark.createDataFrame([(a, dt.date(2021, 5, d), n, None) for a, d, n in days],
                                  "area_code string, admin_day date, male_doses long, female_doses long")
    found = {(r.area_code, r.day.day): r.forecast for r in planning.area_daily_outlook(admin).collect()}
    assert found["A", 7] == pytest.approx(45.0) and found["A", 1] == pytest.approx(128.0)
    assert found["A", 2] is None and {v for (a, _), v in found.items() if a == "B"} == {None}
