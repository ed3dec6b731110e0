"""Clusterings have the promised shape, and the reports and exports made of them agree."""

from __future__ import annotations

import pytest

from doseflow.plans import clusters, export
from doseflow.session import dataset_dir
from doseflow.sources.tables import Tables


def distance(a, b) -> float:
    return sum((x - y) ** 2 for x, y in zip(a, b))


def mean(points) -> list[float]:
    return [sum(c) / len(points) for c in zip(*points)]


def silhouette(groups: dict[int, list]) -> float | None:
    """The textbook form over all pairs."""
    if len(groups) < 2:
        return None
    scores = []
    for own, points in groups.items():
        for p in points:
            if len(points) == 1:
                scores.append(0.0)
                continue
            a = sum(distance(p, o) for o in points) / (len(points) - 1)
            b = min(sum(distance(p, o) for o in other) / len(other) for c, other in groups.items() if c != own)
            scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
    return sum(scores) / len(scores)


def assert_fixed_point(groups: dict[int, list]) -> None:
    means = {c: mean(points) for c, points in groups.items()}
    for own, points in groups.items():
        for p in points:
            assert distance(p, means[own]) <= min(distance(p, m) for m in means.values()) + 1e-12


@pytest.mark.parametrize("job,name", [(clusters.run_coverage_clusters_kmeans, "coverage_clusters_kmeans"),
                                      (clusters.run_coverage_clusters_bisecting, "coverage_clusters_bisecting")])
def test_coverage_clusters(spark, sf0001, job, name):
    cached = len(spark.sparkContext._jsc.getPersistentRDDs())
    rows = job(spark, sf0001).collect()
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == cached
    for k in clusters.KS:
        part = sorted((r for r in rows if r.k == k), key=lambda r: r.coverage)
        groups: dict[int, list] = {}
        for r in part:
            groups.setdefault(r.cluster, []).append([r.coverage])
        assert sorted(groups) == list(range(min(k, len({r.coverage for r in part}))))
        # One feature: clusters numbered by their means are ranges in rising order.
        assert [r.cluster for r in part] == sorted(r.cluster for r in part)
        assert {round(r.silhouette, 9) for r in part} == {round(silhouette(groups), 9)}
        if job is clusters.run_coverage_clusters_kmeans:
            assert_fixed_point(groups)
    lines = [r.value for r in spark.read.text(dataset_dir(spark, sf0001, "results", name)).collect()]
    assert sorted(line.split(";")[0] for line in lines) == ["2", "3", "4", "5"]


def test_cluster_report_lists_every_member(spark):
    # Invented areas.
    rows = [("kmeans", 2, "B", 0.5, 0, 0.9, 7), ("kmeans", 2, "A", 0.25, 0, 0.9, 7), ("kmeans", 2, "C", 2.5, 1, 0.9, 7)]
    sweep = spark.createDataFrame(rows, "algorithm string, k int, area string, coverage double, cluster int, silhouette double, fit_ms long")
    report = clusters.cluster_report(sweep).collect()
    assert [tuple(r) for r in report] == [("kmeans", 2, " 0:[[A,0.25], [B,0.5]] 1:[[C,2.5]]", 0.9, 7)]


def test_cluster_report_and_published_cells(spark, sf0001):
    report = clusters.run_coverage_cluster_report(spark, sf0001).collect()
    assert [(r.algorithm, r.k) for r in report] == [(a, k) for a in sorted(clusters.ALGORITHMS) for k in clusters.KS]
    areas = {r.area for r in clusters._coverage(Tables(spark, sf0001)).collect()}
    for r in report:
        assert r.clusters.count("],") + r.clusters.count("]]") == len(areas) and all(f"[{a}," in r.clusters for a in areas)

    cells = {(r.table_name, r.row_key, r.qualifier): r.value for r in export.run_publish_results(spark, sf0001).collect()}
    plain = {(r.table_name, r.row_key, r.qualifier): r.value for r in export.run_keyed_table_replace(spark, sf0001).collect()}
    assert {k: v for k, v in cells.items() if not k[0].startswith("coverage_clusters")} == plain
    for algorithm in clusters.ALGORITHMS:
        keys = {k[1] for k in cells if k[0] == f"coverage_clusters_{algorithm}"}
        assert keys == {f"{k} {c}" for k in clusters.KS for c in range(min(k, len(areas)))}


def test_site_profiles_reach_a_fixed_point(spark, sf0001):
    admin = Tables(spark, sf0001).administrations
    profiles, names = clusters.site_profiles(admin)
    shares = {r.site_id: ([r[n] for n in names], r.total) for r in profiles.collect()}
    groups: dict[int, list] = {}
    found = clusters.site_profile_clusters(admin).collect()
    for r in found:
        assert r.total == shares[r.site_id][1]
        groups.setdefault(r.cluster, []).append(shares[r.site_id][0])
    assert len(found) == len(shares) and sorted(groups) == [0, 1, 2, 3]
    assert_fixed_point(groups)
    firsts = [mean(groups[c])[:2] for c in range(4)]
    assert firsts == sorted(firsts)


def test_silhouette_of_nearly_equal_points(spark):
    values = [(1e6 + i * 1e-3, i // 4) for i in range(12)]
    score = clusters.silhouette_score(spark.createDataFrame(values, "v double, cluster int"), ["v"])
    groups: dict[int, list] = {}
    for v, c in values:
        groups.setdefault(c, []).append([v])
    assert score == pytest.approx(silhouette(groups), abs=1e-7)
