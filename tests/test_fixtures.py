"""Small hand-built inputs with known answers, including the awkward rows.

Rows are invented for the tests, except the table of published coverage values and clusterings.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from doseflow.operators.clustering import bisecting_labels, prepare_points, silhouette_score
from doseflow.plans.clusters import labelled_silhouette
from doseflow.plans.coverage import area_coverage
from doseflow.plans.export import keyed_cells_forecasts
from doseflow.plans.forecasts import export_key_collisions, top_area_forecasts
from doseflow.plans.monthly import monthly_site_average, monthly_site_average_report
from doseflow.sources.tables import ADMINISTRATIONS, DAILY_TOTALS, RESIDENTS, SITES

D = dt.date


def sites_df(spark, codes):
    rows = [(i, c, f"site {i}", "hub", D(2020, 12, 1), None, None) for i, c in enumerate(codes)]
    return spark.createDataFrame(rows, SITES)


def daily_df(spark, rows):
    full = [(day, code, total, None, None, None, None, 1, dt.datetime(2021, 6, 1), name)
            for day, code, total, name in rows]
    return spark.createDataFrame(full, DAILY_TOTALS)


def test_monthly_site_average_known_values(spark):
    # Duplicate site row counts twice; DD has sites but no activity; CC has activity but no sites.
    sites = sites_df(spark, ["AA", "AA", "BB", "DD"])
    daily = daily_df(spark, [
        (D(2020, 12, 31), "AA", 999, "Alpha"), (D(2021, 1, 1), "AA", 100, "Alpha"),
        (D(2021, 1, 31), "AA", 85, "Alpha"), (D(2021, 2, 10), "BB", 56, "Beta"),
        (D(2021, 5, 31), "BB", 30, "Beta"), (D(2021, 6, 1), "BB", 999, "Beta"),
        (D(2021, 1, 15), "CC", 500, "Gamma"), (D(2021, 3, 3), "BB", None, "Beta")])
    got = [tuple(r) for r in monthly_site_average(sites, daily).orderBy("month").collect()]
    assert got == [(D(2021, 1, 1), "AA", "Alpha", 2), (D(2021, 2, 1), "BB", "Beta", 2),
                   (D(2021, 3, 1), "BB", "Beta", 0), (D(2021, 5, 1), "BB", "Beta", 0)]
    report = monthly_site_average_report(monthly_site_average(sites, daily)).collect()
    assert [(r.line_no, r.month_label) for r in report] == [
        (1, "Gennaio"), (2, "Febbraio"), (3, "Marzo"), (4, "Maggio")]


def test_monthly_average_is_exact_not_summed_ratios(spark):
    # Three sites, January totals 70, 1 and 22: 93 / (3 * 31) is exactly 1.
    sites = sites_df(spark, ["AA", "AA", "AA"])
    daily = daily_df(spark, [(D(2021, 1, 2), "AA", 70, "A"), (D(2021, 1, 3), "AA", 1, "A"),
                             (D(2021, 1, 4), "AA", 22, "A")])
    assert monthly_site_average(sites, daily).first().avg_per_site == 1


def admin_df(spark, rows):
    full = [(day, "Sup", "XX", band, 0, female, 0, 0, 0, 0, 1,
             dt.datetime(2021, 6, 1), None, area) for day, band, female, area in rows]
    return spark.createDataFrame(full, ADMINISTRATIONS)


FORECAST_ROWS = [
    (D(2021, 2, 27), "20-29", 4, "Alpha"), (D(2021, 2, 27), "20-29", 6, "Alpha"),
    (D(2021, 2, 28), "20-29", 20, "Alpha"), (D(2021, 2, 27), "20-29", 30, "Beta"),
    (D(2021, 2, 28), "20-29", 30, "Beta"), (D(2021, 2, 26), "20-29", 1, "Gamma"),
    (D(2021, 2, 28), "20-29", 4, "Gamma"), (D(2021, 2, 28), "20-29", 99, "Delta"),
    (D(2021, 2, 26), "20-29", 8, "Epsilon"), (D(2021, 2, 28), "20-29", 1, "Epsilon"),
    (D(2021, 2, 27), "20-29", 20, "Zeta"), (D(2021, 2, 28), "20-29", 5, "Zeta"),
    (D(2021, 2, 28), "20-29", None, "Eta"),
]


@pytest.mark.parametrize("min_days,expected", [
    (1, [("Alpha", 30, 1), ("Beta", 30, 2), ("Gamma", 5, 3), ("Delta", 0, 4),
         ("Epsilon", -2, 5)]),
    (2, [("Alpha", 30, 1), ("Beta", 30, 2), ("Gamma", 5, 3), ("Epsilon", -2, 4),
         ("Zeta", -10, 5)]),
])
def test_top_five_forecasts(spark, min_days, expected):
    top = top_area_forecasts(admin_df(spark, FORECAST_ROWS), min_days=min_days)
    got = [(r.area, r.forecast, r.rank) for r in top.orderBy("rank").collect()]
    assert got == expected
    assert {r.target_day for r in top.collect()} == {D(2021, 3, 1)}


def test_fewer_than_five_areas_is_not_an_error(spark):
    top = top_area_forecasts(admin_df(spark, FORECAST_ROWS[:5]))
    assert [(r.area, r.rank) for r in top.orderBy("rank").collect()] == [("Alpha", 1), ("Beta", 2)]


def test_projected_coverage_and_name_mismatch(spark):
    daily = daily_df(spark, [(D(2021, 5, 30), "AA", 10, "Alpha"),
                             (D(2021, 5, 31), "AA", 20, "Alpha"),
                             (D(2021, 5, 31), "BB", 40, "Beta"),
                             (D(2021, 5, 31), "CC", 70, "Gamma / Gammé")])
    residents = spark.createDataFrame([("Alpha", 100, 2020), ("Beta", 80, 2020),
                                       ("Gamma", 90, 2020)], RESIDENTS)
    got = {r.area: r.coverage for r in area_coverage(daily, residents).collect()}
    assert got == {"Alpha": pytest.approx(0.6), "Beta": pytest.approx(0.5)}


# A known twenty-area case kept as regression values: coverage, K-Means (K2-K5) and
# bisecting (B2-B5) labellings, and the silhouette of each labelling.
KNOWN_CASE = [
    ("Sicilia", 0.5419523243313813, 1, 0, 2, 2, 0, 0, 0, 0),
    ("Provincia Autonoma Trento", 0.5559849103709075, 1, 0, 2, 2, 0, 0, 0, 0),
    ("Calabria", 0.5735436655362225, 1, 0, 3, 3, 0, 0, 0, 0),
    ("Sardegna", 0.5760890988440301, 1, 0, 3, 3, 0, 0, 0, 0),
    ("Veneto", 0.591238287109633, 0, 2, 3, 0, 0, 0, 1, 1),
    ("Toscana", 0.5932198630822229, 0, 2, 3, 0, 0, 0, 1, 1),
    ("Campania", 0.5978054702673123, 0, 2, 0, 0, 0, 0, 1, 1),
    ("Lazio", 0.5995749542546177, 0, 2, 0, 0, 0, 0, 1, 1),
    ("Piemonte", 0.6005897206081611, 0, 2, 0, 0, 0, 0, 1, 1),
    ("Basilicata", 0.606553574917957, 0, 2, 0, 0, 1, 1, 2, 2),
    ("Emilia-Romagna", 0.6072327624777052, 0, 2, 0, 0, 1, 1, 2, 2),
    ("Provincia Autonoma Bolzano / Bozen", 0.6083621408429593, 0, 2, 0, 0, 1, 1, 2, 2),
    ("Marche", 0.6122487854717511, 0, 2, 0, 4, 1, 1, 2, 3),
    ("Puglia", 0.613185207481364, 0, 2, 0, 4, 1, 1, 2, 3),
    ("Lombardia", 0.6159479208972978, 0, 2, 0, 4, 1, 1, 2, 3),
    ("Umbria", 0.6195814398165115, 0, 2, 0, 4, 1, 1, 2, 3),
    ("Friuli-Venezia Giulia", 0.625476641142921, 0, 2, 0, 4, 1, 2, 3, 4),
    ("Abruzzo", 0.6255119602631694, 0, 2, 0, 4, 1, 2, 3, 4),
    ("Liguria", 0.6421968399892701, 0, 1, 1, 1, 1, 2, 3, 4),
    ("Molise", 0.6524969060553639, 0, 1, 1, 1, 1, 2, 3, 4),
]
KNOWN_SCORES = {
    "K2": 0.7731226529150591, "K3": 0.7479403730966643, "K4": 0.6716293349849878,
    "K5": 0.7244839571985346, "B2": 0.5912869029090869, "B3": 0.33740564441075666,
    "B4": 0.595536066628246, "B5": 0.49246604208452205,
}
LABEL_COLUMNS = ["K2", "K3", "K4", "K5", "B2", "B3", "B4", "B5"]


@pytest.fixture(scope="module")
def known_case(spark):
    return spark.createDataFrame(KNOWN_CASE, ["area", "coverage", *LABEL_COLUMNS])


@pytest.mark.parametrize("labels", LABEL_COLUMNS)
def test_silhouette_reproduces_known_scores(known_case, labels):
    score = silhouette_score(known_case.withColumnRenamed(labels, "cluster"), ["coverage"])
    assert score == pytest.approx(KNOWN_SCORES[labels], abs=1e-9)


def test_silhouette_with_a_one_member_cluster(spark):
    pts = spark.createDataFrame([(0.0, 0), (1.0, 0), (4.0, 1), (5.0, 1), (20.0, 2)],
                                ["v", "cluster"])
    assert silhouette_score(pts, ["v"]) == pytest.approx(0.7484878048780488, abs=1e-12)
    one = labelled_silhouette(pts.withColumn("cluster", F.lit(0)), ["v"], "cluster").first()
    assert (one.clusters, one.points, one.silhouette) == (1, 5, None)


@pytest.mark.parametrize("k", [2, 3, 4, 5])
def test_bisecting_reproduces_known_groupings(known_case, k):
    points = prepare_points(known_case.select("area", "coverage"), "area", ["coverage"])
    labels, _ = bisecting_labels(points, k, seed=1)
    got = {}
    for r in labels.collect():
        got.setdefault(r.cluster, set()).add(r.area)
    want = {}
    for row in KNOWN_CASE:
        want.setdefault(row[2 + 4 + (k - 2)], set()).add(row[0])
    assert sorted(map(sorted, got.values())) == sorted(map(sorted, want.values()))


def test_full_grain_keys_do_not_collide(spark):
    report = spark.createDataFrame(
        [(1, "1 Marzo", "20-29", "Alpha", 30), (2, "1 Marzo", "30-39", "Alpha", 7)],
        "line_no int, date_label string, age_band string, area string, forecast long")
    cells = keyed_cells_forecasts(report).collect()
    assert len(cells) == 4 and len({c.row_key for c in cells}) == 2
    collisions = export_key_collisions(report).collect()
    assert [(c.short_key, c.rows, c.age_bands) for c in collisions] == [
        ("1 Marzo Alpha", 2, ["20-29", "30-39"])]
