"""Clustering of areas by projected coverage and of sites by monthly activity profile.

Coverage clusters compare K-Means and divisive (bisecting) K-Means for
k = 2..5, each scored by the squared-Euclidean silhouette.  K-Means labels
are taken to a true fixed point with extra Lloyd steps; clusters are
numbered by ascending mean so reports are stable.  The sweep runs each fit
as a distributed MLlib job over one cached feature table; it does not pick
a winner, it reports scores and fit times side by side.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.functions.calendar import month_start
from doseflow.functions.render import render_group, shortest_double
from doseflow.operators.clustering import (bisecting_labels, cluster_stats, kmeans_labels,
                                           lloyd_fixed_point, prepare_points, renumber_by_means, silhouette_score,
                                           with_silhouette)
from doseflow.operators.relational import bounded_broadcast
from doseflow.plans.activity import row_doses
from doseflow.plans.coverage import area_coverage
from doseflow.session import dataset_dir, ensure_checkpoint_dir
from doseflow.sinks.text import write_report, write_result_lines
from doseflow.sources.tables import Tables

KS = [2, 3, 4, 5]
SEED = 1
ALGORITHMS = ["kmeans", "bisecting_kmeans"]
REPORT_HEADERS = ["K", "Clusters", "Evaluation", "Processing Time"]
PROFILE_START, PROFILE_MONTHS, PROFILE_K = date(2020, 12, 1), 8, 4


def coverage_points(coverage: DataFrame) -> DataFrame:
    """(area, coverage) rows that have a coverage value."""
    return coverage.where(F.col("coverage").isNotNull()).select("area", "coverage")


def cluster_sweep(points_df: DataFrame, id_col: str, feature_cols: list[str], algorithm: str,
                  ks: list[int] = KS, seed: int = SEED, order_cols: list[str] | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """(k, id, features..., kept columns..., cluster, silhouette, fit_ms) for every k.

    Each labelling is stored in the checkpoint folder; no cached table stays behind.
    """
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown algorithm {algorithm}")
    points = prepare_points(points_df, id_col, feature_cols, keep=keep)
    ensure_checkpoint_dir(points.sparkSession)
    distinct = points.select(*feature_cols).distinct().count()
    results = []
    for k in ks:
        fit = kmeans_labels if algorithm == "kmeans" else bisecting_labels
        labels, fit_ms = fit(points, k, seed)
        labels = labels.select(id_col, *feature_cols, *keep, "cluster")
        if algorithm == "kmeans":
            labels = lloyd_fixed_point(labels, feature_cols, k, distinct)
        stored = renumber_by_means(labels, feature_cols, order_cols or feature_cols).checkpoint()
        labels.unpersist()
        score = silhouette_score(stored, feature_cols)
        results.append(stored.select(
            F.lit(k).cast("int").alias("k"), id_col, *feature_cols, *keep,
            F.col("cluster").cast("int").alias("cluster"),
            F.lit(score).cast("double").alias("silhouette"),
            F.lit(fit_ms).cast("long").alias("fit_ms")))
    points.unpersist()
    return reduce(DataFrame.unionByName, results)


def coverage_clusters(coverage: DataFrame, algorithm: str, ks: list[int] = KS,
                      seed: int = SEED) -> DataFrame:
    """(k, area, coverage, cluster, silhouette, fit_ms) for one algorithm."""
    return cluster_sweep(coverage_points(coverage), "area", ["coverage"], algorithm, ks, seed)


def cluster_report(assignments: DataFrame) -> DataFrame:
    """(algorithm, k, clusters, silhouette, fit_ms): members rendered per cluster.

    ``clusters`` lists every cluster as ``c:[[area,coverage], ...]`` (members
    by coverage, then area), separated by spaces and led by one space.
    """
    per_cluster = (assignments.groupBy("algorithm", "k", "cluster")
                   .agg(F.sort_array(F.collect_list(F.struct("coverage", "area"))).alias("_m"),
                        F.first("silhouette").alias("silhouette"),
                        F.first("fit_ms").alias("fit_ms"))
                   .withColumn("members", F.transform(
                       "_m", lambda m: F.struct(m["area"].alias("area"),
                                                m["coverage"].alias("coverage"))))
                   .withColumn("text", render_group("cluster", "members")))
    return (per_cluster.groupBy("algorithm", "k")
            .agg(F.sort_array(F.collect_list(F.struct("cluster", "text"))).alias("_c"),
                 F.first("silhouette").alias("silhouette"), F.first("fit_ms").alias("fit_ms"))
            .select("algorithm", "k",
                    F.concat(F.lit(" "), F.array_join(F.transform("_c", lambda c: c["text"]), " "))
                    .alias("clusters"),
                    "silhouette", "fit_ms"))


def cluster_members(assignments: DataFrame) -> DataFrame:
    """(k, cluster, n_members, members, silhouette, fit_ms): the long form, one row per cluster.

    Members are (area, coverage) structs ordered by coverage, then area.
    """
    per_cluster = (assignments.groupBy("k", "cluster")
                   .agg(F.sort_array(F.collect_list(F.struct("coverage", "area"))).alias("_m"),
                        F.first("silhouette").alias("silhouette"),
                        F.first("fit_ms").alias("fit_ms")))
    members = F.transform("_m", lambda m: F.struct(m["area"].alias("area"),
                                                   m["coverage"].alias("coverage")))
    return per_cluster.select("k", "cluster", F.size("_m").cast("int").alias("n_members"),
                              members.alias("members"), "silhouette", "fit_ms")


LONG_REPORT_HEADERS = ["K", "Cluster", "Members", "Evaluation", "Processing Time"]


def report_lines(report: DataFrame) -> DataFrame:
    """Headerless ';' lines ``k; clusters;silhouette;fit ms`` of one algorithm's report."""
    return report.select(F.concat_ws(
        ";", F.col("k").cast("string"), "clusters", shortest_double("silhouette"),
        F.format_string("%.1f ms", F.col("fit_ms").cast("double"))).alias("value"))


def site_profiles(admin: DataFrame, start: date = PROFILE_START,
                  months: int = PROFILE_MONTHS) -> tuple[DataFrame, list[str]]:
    """(site_id, total, share_<yyyy_mm>...) for sites with a positive dose total.

    One conditional aggregation per site computes every month's doses and the
    total in a single pass (no pivot job to discover the months).
    """
    firsts = [date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1)
              for i in range(months)]
    names = [f"share_{d.year}_{d.month:02d}" for d in firsts]
    doses = row_doses(admin).withColumn("_month", month_start("admin_day"))
    per_site = doses.groupBy("site_id").agg(
        F.sum("doses").alias("total"),
        *[F.coalesce(F.sum(F.when(F.col("_month") == F.lit(d), F.col("doses"))), F.lit(0))
          .alias(f"_d{i}") for i, d in enumerate(firsts)])
    shares = per_site.where(F.col("total") > 0).select(
        "site_id", "total",
        *[(F.col(f"_d{i}") / F.col("total")).alias(n) for i, n in enumerate(names)])
    return shares, names


def site_profile_clusters(admin: DataFrame, k: int = PROFILE_K, seed: int = SEED) -> DataFrame:
    """(site_id, total, cluster): K-Means on monthly dose shares, clusters by December share."""
    shares, names = site_profiles(admin)
    sweep = cluster_sweep(shares, "site_id", names, "kmeans", [k], seed,
                          order_cols=[names[0], names[1]], keep=("total",))
    return sweep.select("site_id", "total", "cluster")


def labelled_silhouette(points: DataFrame, feature_cols: list[str], label: str) -> DataFrame:
    """One row (clusters, points, silhouette) of a fixed labelling; null with one label."""
    stats = cluster_stats(points, feature_cols, label)
    if len(stats) >= 2:
        scored = with_silhouette(points, feature_cols, stats, label)
        sil = F.avg("_s")
    else:
        scored, sil = points, F.lit(None).cast("double")
    return scored.agg(F.count_distinct(label).cast("int").alias("clusters"),
                      F.count(F.lit(1)).cast("int").alias("points"),
                      sil.alias("silhouette"))


def coverage_by_macro_area(coverage: DataFrame, areas: DataFrame) -> DataFrame:
    """Coverage rows joined to their macro area on the exact area name."""
    names = bounded_broadcast(areas.select(F.col("area_name").alias("area"), "macro_area"))
    return coverage.join(names, "area")


def coverage_silhouette_by_macro_area(coverage: DataFrame, areas: DataFrame) -> DataFrame:
    points = coverage_by_macro_area(coverage_points(coverage), areas)
    return labelled_silhouette(points, ["coverage"], "macro_area")


def areas_by_macro_area(coverage: DataFrame, areas: DataFrame) -> DataFrame:
    """(macro_area, members, n_members, rendered) with members by coverage, then area."""
    joined = coverage_by_macro_area(coverage, areas)
    grouped = joined.groupBy("macro_area").agg(
        F.sort_array(F.collect_list(F.struct("coverage", "area"))).alias("_m"))
    members = F.transform("_m", lambda m: F.struct(m["area"].alias("area"),
                                                   m["coverage"].alias("coverage")))
    return (grouped.withColumn("members", members)
            .select("macro_area", "members", F.size("members").cast("int").alias("n_members"),
                    render_group("macro_area", "members").alias("rendered")))


# ---------------------------------------------------------------- runners


def _coverage(t: Tables) -> DataFrame:
    return area_coverage(t.daily_totals, t.residents)


def _store_sweep(spark: SparkSession, data_dir: str, name: str, sweep: DataFrame,
                 algorithm: str) -> None:
    report = cluster_report(sweep.withColumn("algorithm", F.lit(algorithm)))
    write_result_lines(report_lines(report), dataset_dir(spark, data_dir, "results", name))
    write_report(report.withColumn("_o", F.col("k")).withColumn(
        "_fit", F.format_string("%.1f ms", F.col("fit_ms").cast("double"))),
        dataset_dir(spark, data_dir, "reports", name), "_o",
        ["k", "clusters", "silhouette", "_fit"],
        REPORT_HEADERS)
    long = (cluster_members(sweep)
            .withColumn("_o", F.col("k") * 1000 + F.col("cluster"))
            .withColumn("_text", render_group("cluster", "members"))
            .withColumn("_fit", F.format_string("%.1f ms", F.col("fit_ms").cast("double"))))
    write_report(long, dataset_dir(spark, data_dir, "reports", name + "_by_cluster"), "_o",
                 ["k", "cluster", "_text", "silhouette", "_fit"], LONG_REPORT_HEADERS)


def run_coverage_clusters_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """K-Means sweep; writes one report row per k (result folder and ';' report)."""
    sweep = coverage_clusters(_coverage(Tables(spark, data_dir)), "kmeans")
    _store_sweep(spark, data_dir, "coverage_clusters_kmeans", sweep, "kmeans")
    return sweep.orderBy("k", "area")


def run_coverage_clusters_bisecting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bisecting K-Means sweep; writes one report row per k as headerless part files."""
    sweep = coverage_clusters(_coverage(Tables(spark, data_dir)), "bisecting_kmeans")
    _store_sweep(spark, data_dir, "coverage_clusters_bisecting", sweep, "bisecting_kmeans")
    return sweep.orderBy("k", "area")


def coverage_cluster_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both sweeps with an ``algorithm`` column."""
    coverage = _coverage(Tables(spark, data_dir))
    parts = [coverage_clusters(coverage, a).withColumn("algorithm", F.lit(a)) for a in ALGORITHMS]
    return parts[0].unionByName(parts[1])


def run_coverage_cluster_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_report(coverage_cluster_assignments(spark, data_dir)).orderBy("algorithm", "k")


def run_site_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_profile_clusters(Tables(spark, data_dir).administrations)


def run_coverage_silhouette_by_macro_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return coverage_silhouette_by_macro_area(_coverage(t), t.areas)


def run_areas_by_macro_area(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return areas_by_macro_area(_coverage(t), t.areas)


# ---------------------------------------------------------------- reference SQL
# Independent statements of the same results in plain SQL (DuckDB dialect, tables
# as views under their names); tests compare the jobs above with them.  The
# silhouette here is the textbook pairwise form, as an independent check of the
# per-cluster-sum form used above.

_MACRO_POINTS_CTE = """
p AS (
  SELECT area_name AS area, total AS y, (report_day - DATE '2021-06-01') AS x
  FROM daily_totals
  WHERE total IS NOT NULL AND report_day BETWEEN DATE '2020-12-27' AND DATE '2021-05-31'),
g AS (
  SELECT area, count(*) AS n, sum(x)::HUGEINT AS sx, sum(y)::HUGEINT AS sy,
         sum(x * x)::HUGEINT AS sxx, sum(x * y)::HUGEINT AS sxy
  FROM p GROUP BY area),
f AS (
  SELECT area, CAST(sy AS BIGINT) AS total,
         CAST(CASE WHEN n * sxx - sx * sx = 0 THEN 0
                   ELSE (sy * sxx - sx * sxy) // (n * sxx - sx * sx) END AS BIGINT) AS forecast
  FROM g),
cov AS (
  SELECT f.area, CASE WHEN r.population = 0 THEN NULL
                      ELSE (f.total + f.forecast)::DOUBLE / r.population END AS coverage
  FROM f JOIN residents r ON r.area_name = f.area),
pts AS (SELECT c.area, c.coverage, a.macro_area FROM cov c JOIN areas a ON a.area_name = c.area)
"""

COVERAGE_SILHOUETTE_BY_MACRO_AREA_SQL = "WITH " + _MACRO_POINTS_CTE + """,
q AS (SELECT * FROM pts WHERE coverage IS NOT NULL),
sizes AS (SELECT macro_area, count(*) AS n FROM q GROUP BY macro_area),
d AS (
  SELECT p.area, p.macro_area AS own, o.macro_area AS other,
         sum((p.coverage - o.coverage) * (p.coverage - o.coverage)) AS dist
  FROM q p JOIN q o ON p.area <> o.area GROUP BY ALL),
ab AS (
  SELECT q.area, s.n AS own_n,
         (SELECT dist FROM d WHERE d.area = q.area AND d.other = q.macro_area) / (s.n - 1) AS a,
         (SELECT min(d.dist / s2.n) FROM d JOIN sizes s2 ON s2.macro_area = d.other
          WHERE d.area = q.area AND d.other <> q.macro_area) AS b
  FROM q JOIN sizes s ON s.macro_area = q.macro_area),
sv AS (
  SELECT CASE WHEN own_n = 1 OR greatest(a, b) = 0 THEN 0.0
              ELSE (b - a) / greatest(a, b) END AS s FROM ab)
SELECT CAST((SELECT count(*) FROM sizes) AS INTEGER) AS clusters,
       CAST((SELECT count(*) FROM q) AS INTEGER) AS points,
       CASE WHEN (SELECT count(*) FROM sizes) < 2 THEN NULL ELSE (SELECT avg(s) FROM sv) END
         AS silhouette
"""

AREAS_BY_MACRO_AREA_SQL = "WITH " + _MACRO_POINTS_CTE + """
SELECT macro_area,
       list({'area': area, 'coverage': coverage} ORDER BY coverage, area) AS members,
       CAST(count(*) AS INTEGER) AS n_members,
       macro_area || ':[' ||
         string_agg('[' || area || ',' || CAST(coverage AS VARCHAR) || ']', ', '
                    ORDER BY coverage, area) || ']' AS rendered
FROM pts GROUP BY macro_area
"""
