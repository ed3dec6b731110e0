"""Whitening, hard negatives and source mixing against brute force, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from doseflow.llm import hard_negatives, mixing, whitening

VECTORS = "vec_id long, vector array<long>"


def rows_of(vectors: np.ndarray) -> list[tuple]:
    return [(i, v.tolist()) for i, v in enumerate(vectors)]


def test_whitening_equals_an_exact_decomposition(spark):
    r = np.random.default_rng(1)
    x = np.floor(r.normal(size=(700, 12)) * np.linspace(3, 90, 12)).astype(np.int64) + 1_000_000
    x[600:] = x[0]
    table = spark.createDataFrame([*rows_of(x), (None, x[1].tolist())], VECTORS).repartition(7)
    model = whitening.fit_whitening(table, 8)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    centred = (n * fitted - sums) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    assert model.rows == n and model.identity_error < 1e-10
    assert np.allclose(model.explained, values[::-1][:8] / values.sum(), rtol=1e-12)
    assert np.allclose(np.abs((vectors[:, ::-1][:, :8] * model.components).sum(axis=0)), 1, atol=1e-12)
    done = whitening.whiten(table, model).collect()
    assert len(done) == 701 and sum(d.vec_id is None for d in done) == 1
    expected = (n * x - sums) / n @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    for d in done:
        i = 1 if d.vec_id is None else d.vec_id
        assert d.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
        assert np.allclose(np.abs(d.whitened), np.abs(expected[i]), atol=1e-9)


def test_whitening_finds_repeated_and_missing_deviations(spark):
    corners = np.vstack([np.eye(5, dtype=np.int64) * 10, -np.eye(5, dtype=np.int64) * 10])
    x = np.hstack([corners, np.full((10, 2), 7), corners[:, :1]])  # five equal directions, three without variance
    model = whitening.fit_whitening(spark.createDataFrame(rows_of(x), VECTORS))
    assert len(model.deviations) == 5 and model.identity_error < 1e-12
    assert sorted(model.explained.round(6)) == pytest.approx([1 / 6] * 4 + [1 / 3], abs=1e-5)
    one = spark.createDataFrame([(1, [5, 5]), (2, [5, 5])], VECTORS)
    assert not len(whitening.fit_whitening(one).deviations) and whitening.fit_whitening(one.limit(0)) is None


def test_only_finite_vectors_are_usable(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, -0.51]), (1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf])]
    table = spark.createDataFrame(rows, "id int, v array<float>").where(whitening.finite_vector(F.col("v")))
    assert [tuple(r) for r in table.select("id", whitening.on_grid(F.col("v"), 2, 100)).collect()] == [(0, [102, 98])]


def brute_negatives(rows: dict[int, tuple[int, np.ndarray]]) -> set[tuple]:
    expected = set()
    for a in (i for i in rows if i % 5 == 0):
        scores = {i: int(v @ rows[a][1]) for i, (_, v) in rows.items() if i != a}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for p in [i for i in ranked if rows[i][0] == rows[a][0]][:5]:
            inside = [i for i in ranked if rows[i][0] != rows[a][0] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
            expected |= {(a, p, k, i, scores[p], scores[i]) for k, i in enumerate(inside[:10], 1)}
    return expected


@pytest.mark.parametrize("scale,at_once", [(40, 2048), (40, 16), (2 ** 27, 2048)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, scale, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    r = np.random.default_rng(2)
    centres = r.normal(size=(6, 8)) * scale
    rows = {i: (int(r.integers(0, 3)), np.floor(centres[i % 6] + r.normal(size=8) * scale / 9).astype(np.int64)) for i in range(400)}
    for i in range(100, 160):
        rows[i] = (i % 3, rows[0][1])  # many equal vectors
    rows[5] = (1, np.zeros(8, dtype=np.int64))
    table = [(i, label, v.tolist(), "clash") for i, (label, v) in rows.items()]
    table += [table[3], (None, 1, [1] * 8, ""), (1000, None, [1] * 8, ""), (1005, 1, None, ""), (1010, 1, [1] * 7 + [None], "")]
    df = spark.createDataFrame(table, "vec_id long, label int, vector array<long>, rank string").repartition(5)
    found = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 5 == 0)
    got = [tuple(x) for x in found.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_negatives(rows)
    assert hard_negatives.mine_hard_negatives(df.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_tree_bounds_spare_scores():
    r = np.random.default_rng(3)
    centres = np.floor(r.normal(size=(8, 16)) * 1000)
    points = centres[np.arange(800) % 8] + np.floor(r.normal(size=(800, 16)) * 5)
    ids, labels = np.arange(800), np.arange(800) % 2
    tree = hard_negatives.AnchorTree.build(ids[:80], labels[:80], points[:80])
    low, high = (np.full((80, 1), share * 1e6 * 16).astype(np.int64) for share in (0.9, 1.1))
    search = hard_negatives.WindowSearch(tree, low, high, 10, False)
    search.add(ids, labels, points)
    assert search.scored < 800 * 80 / 4


def spread(sizes: dict, weights=(3, 1, 2)) -> dict:
    """Targets by sharing out again and again, in the plain way."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    left, capped = 1.5 * sum(sizes.values()), {}
    while True:
        open_ones = [s for s in order if s not in capped]
        total = sum(weight[s] for s in open_ones)
        shares = {s: left * weight[s] / total for s in open_ones}
        above = [s for s in open_ones if shares[s] > 2 * sizes[s]]
        if not above:
            return shares | capped
        for s in above:
            capped[s] = 2.0 * sizes[s]
            left -= capped[s]


@pytest.mark.parametrize("cell_rows", [5_000, 20])
def test_sources_give_their_targets(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(mixing, "ROWS_PER_CELL", cell_rows)
    r = random.Random(5)
    names = ["big"] * 10 + ["a", "é", "z", "Z", None, "empty", ""]
    rows = [(i, " ".join(["w"] * r.randrange(60)), r.choice(names), 1) for i in range(900)]
    rows = [(i, "" if s == "empty" else t, s, x) for i, t, s, x in rows]
    rows += [(901, None, "a", 1), (902, " \t\x0b\n", "big", 1), (903, "long " * 300_000, "long", 1), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(6)
    mixed = mixing.mix_sources(docs).collect()
    assert sorted((m.doc_id, m.size) for m in mixed) == sorted((i, len((t or "").split())) for i, t, _, _ in rows)
    sizes: dict = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    targets, taken = spread(sizes), dict.fromkeys(sizes, 0)
    for m in mixed:
        assert 0 <= m.taken <= 2 * m.size and m.source_size == sizes[m.source]
        assert m.target == pytest.approx(targets[m.source])
        taken[m.source] += m.taken
    assert all(taken[s] == pytest.approx(targets[s], abs=1) for s in sizes)
    times = [m.finish for m in mixed if m.finish is not None]
    assert times == sorted(times) and len(times) == sum(m.taken > 0 for m in mixed)
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mixed))
    assert mixing.mix_sources(docs.limit(0)).count() == 0
