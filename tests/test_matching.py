"""As-of joins and name matching against brute force; rows and names are invented."""

from __future__ import annotations

import random

import pytest

from doseflow.operators.asof import asof_join
from doseflow.operators.matching import close_pairs, one_to_one
from doseflow.plans import tracing
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("rows_per_part", [1_000_000, 50])
def test_asof_join_equals_brute_force(spark, rows_per_part):
    r = random.Random(1)
    left = [(r.choice(["busy"] * 8 + ["a", "b", None]), r.choice([None, *range(100)]), i) for i in range(600)]
    told = {(r.choice(["busy", "a", "c", None]), t) for t in range(0, 100, 3)} | {("a", None)}
    right = [(k, t, f"{k}{t}", None if t == 9 else t) for k, t in told]
    joined = asof_join(spark.createDataFrame(left, "k string, t int, id int").repartition(4),
                       spark.createDataFrame(right, "k string, at int, name string, value int"), ["k"], "t", "at", "known",
                       rows_per_part)
    got = {(x.k, x.t, x.id): x.known and tuple(x.known) for x in joined.collect()}
    assert joined.columns == ["k", "t", "id", "known"] and len(got) == 600
    for k, t, i in left:
        earlier = [row for row in right if None not in (k, t, row[1]) and row[0] == k and row[1] <= t]
        assert got[k, t, i] == (max(earlier, key=lambda row: row[1])[1:] if earlier else None)


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_close_pairs_and_assignment_equal_brute_force(spark, edits):
    r = random.Random(edits)
    names = sorted({"".join(r.choices("abé𝒳", k=r.randrange(9))) for _ in range(120)} | {""})
    left, right = names[::2], names[1::2] + names[:20]
    tables = [spark.createDataFrame([(n, n) for n in side], "name string, form string") for side in (left, right)]
    expected = {(a, b, d) for a in left for b in right if (d := distance(a, b)) <= edits}
    pairs = close_pairs(*tables, edits)
    assert {tuple(p) for p in pairs.collect()} == expected
    used: set = set()
    accepted = set()
    for a, b, d in sorted(expected, key=lambda p: (p[2], p[0].encode(), p[1].encode())):
        if ("l", a) not in used and ("r", b) not in used:
            used |= {("l", a), ("r", b)}
            accepted.add((a, b, d))
    assert {tuple(p) for p in one_to_one(pairs, ["edits", "left", "right"]).collect()} == accepted


def test_area_names_find_their_residents(spark, sf001, odd):
    reports = ["Val d'Ombra", "Alto Serro/Hochserr", "NORD", "Nord", "Isola Brìa", "Nowhere", "Est"]
    people = [("Val d'Ombra", 1), ("Hochserr", 2), ("nord", 3), ("Isola Bria ", 4), ("Est", 5), ("Ost", 6), (" / ", 7)]
    found = tracing.area_name_repair(spark.createDataFrame([(n,) for n in reports * 2], "area_name string"),
                                     spark.createDataFrame(people, "area_name string, population long"))
    assert {r.area_name: (r.residents_name, r.edits, r.population) for r in found.collect()} == {
        "Val d'Ombra": ("Val d'Ombra", 0, 1), "Alto Serro/Hochserr": ("Hochserr", 0, 2), "NORD": ("nord", 0, 3),
        "Nord": (None, None, None),
        "Isola Brìa": ("Isola Bria ", 1, 4), "Nowhere": (None, None, None), "Est": ("Est", 0, 5)}
    for data in (sf001, odd):
        matched = tracing.run_area_name_repair(spark, data).collect()
        names = duck(data).execute("SELECT count(DISTINCT area_name) FROM daily_totals").fetchone()[0]
        assert len(matched) == names and all(m.population for m in matched)


def test_known_reports_equal_sql(spark, sf001, odd):
    for data in (sf001, odd):
        assert_same(tracing.run_doses_with_known_report(spark, data), duck(data), tracing.DOSES_WITH_KNOWN_REPORT_SQL)
