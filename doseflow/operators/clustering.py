"""Clustering with MLlib, a K-Means fixed-point guarantee and an exact silhouette.

* :func:`kmeans_labels` / :func:`bisecting_labels` fit MLlib models on a
  cached, deterministically partitioned feature table and label every point.
* :func:`lloyd_fixed_point` continues Lloyd steps (assign each point to the
  nearest cluster mean, recompute means) until no label changes, so the
  result is a true K-Means fixed point whatever MLlib's tolerance stopped at,
  and it re-seeds empty clusters so ``min(k, distinct points)`` stay filled.
* :func:`silhouette_score` computes the squared-Euclidean silhouette from each cluster's
  size n, mean m and variance s²: a point's summed squared distance to a cluster is
  ``n·(|v − m|² + s²)``, so no pairs of points are ever formed, and nearly equal points
  lose no precision.

Only per-cluster statistics (k rows of d numbers) reach the driver; points
stay distributed.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from itertools import count

from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseflow.session import ensure_checkpoint_dir

FEATURES = "features"


def assemble_features(df: DataFrame, cols: Sequence[str], out: str = FEATURES) -> DataFrame:
    """Unscaled feature vector of the given numeric columns."""
    return VectorAssembler(inputCols=list(cols), outputCol=out).transform(df)


def prepare_points(df: DataFrame, id_col: str, feature_cols: Sequence[str],
                   points_per_partition: int = 50_000, keep: Sequence[str] = ()) -> DataFrame:
    """Feature table hash-partitioned on the id and sorted, then cached.

    A fixed layout makes seeded fits repeatable; caching serves the many
    passes of iterative fits from memory (spilling to disk if needed).  The
    partition count follows the number of points (at least
    ``points_per_partition`` each, at most the cluster's parallelism), so a
    small table is not spread over idle tasks and a large one uses them all.
    ``keep`` names further columns to carry along.  The caller releases the cache.
    """
    base = (df.select(id_col, *feature_cols, *keep)
            .where(reduce_and([F.col(c).isNotNull() for c in feature_cols])).persist())
    n = base.count()
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partitions = max(1, min(parallelism, -(-n // points_per_partition)))
    pts = assemble_features(base.repartition(partitions, id_col).sortWithinPartitions(id_col),
                            feature_cols).persist()
    pts.count()
    base.unpersist()
    return pts


def reduce_and(conds: list[Column]) -> Column:
    out = F.lit(True)
    for c in conds:
        out = out & c
    return out


def _fit(estimator, points: DataFrame) -> tuple[DataFrame, int]:
    start = time.perf_counter()
    model = estimator.fit(points)
    fit_ms = int(round((time.perf_counter() - start) * 1000))
    return model.transform(points).withColumnRenamed("prediction", "cluster"), fit_ms


def kmeans_labels(points: DataFrame, k: int, seed: int = 1) -> tuple[DataFrame, int]:
    """MLlib K-Means (k-means|| start) labels and the fit time in ms."""
    return _fit(KMeans(k=k, seed=seed, featuresCol=FEATURES, predictionCol="prediction"), points)


def bisecting_labels(points: DataFrame, k: int, seed: int = 1) -> tuple[DataFrame, int]:
    """MLlib divisive (bisecting) K-Means labels and the fit time in ms.

    Points descend the tree of two-way splits, so on one feature each leaf is
    a contiguous range of values.
    """
    return _fit(BisectingKMeans(k=k, seed=seed, featuresCol=FEATURES,
                                predictionCol="prediction"), points)


def _means(labelled: DataFrame, feature_cols: Sequence[str], label: str) -> list[tuple]:
    rows = (labelled.groupBy(label)
            .agg(*[F.avg(c).alias(c) for c in feature_cols]).collect())
    return [(r[label], [r[c] for c in feature_cols]) for r in rows]


def _sq_dist(feature_cols: Sequence[str], mean: Sequence[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(m))) ** 2 for c, m in zip(feature_cols, mean)),
               F.lit(0.0))


def nearest_mean(labelled: DataFrame, feature_cols: Sequence[str], means: list[tuple],
                 label: str = "cluster", out: str = "cluster") -> DataFrame:
    """Relabel each point with its nearest mean; a tie keeps the current label."""
    dists = {c: _sq_dist(feature_cols, m) for c, m in means}
    own = F.coalesce(*[F.when(F.col(label) == c, d) for c, d in dists.items()],
                     F.lit(float("inf")))
    best_label, best = F.col(label), own
    for c, d in dists.items():
        better = d < best
        best_label = F.when(better, F.lit(c)).otherwise(best_label)
        best = F.when(better, d).otherwise(best)
    return labelled.withColumn(out, best_label.cast("int"))


def lloyd_fixed_point(labelled: DataFrame, feature_cols: Sequence[str], k: int,
                      distinct_points: int | None = None, label: str = "cluster",
                      checkpoint_every: int = 5) -> DataFrame:
    """Run Lloyd steps from the given labels until no label changes.

    Every point then lies at least as close to its own cluster mean as to any
    other, and ``min(k, distinct points)`` clusters are non-empty: an empty
    cluster is re-seeded with the point farthest from its current mean.  Each
    round lowers the sum of squared distances, so the rounds come to an end.
    Every few rounds the labels are checkpointed to the shared checkpoint
    folder, so a lost executor never replays the whole chain of rounds.  The result
    is cached; the caller releases it.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    if distinct_points is None:
        distinct_points = labelled.select(*feature_cols).distinct().count()
    want = min(k, distinct_points)
    current = labelled.withColumn(label, F.col(label).cast("int")).persist()
    before = None
    for round_no in count(1):
        means = _means(current, feature_cols, label)
        if before is not None:
            before.unpersist()
        before = current
        if len(means) < want:
            current = _reseed(current, feature_cols, label, means, k)
            continue
        moved = nearest_mean(current, feature_cols, means, label, "_next")
        if not moved.where(F.col("_next") != F.col(label)).limit(1).count():
            return current
        nxt = moved.drop(label).withColumnRenamed("_next", label)
        current = nxt.checkpoint() if round_no % checkpoint_every == 0 else nxt.persist()


def _reseed(current: DataFrame, feature_cols: Sequence[str], label: str, means: list[tuple],
            k: int) -> DataFrame:
    """Move the point farthest from its mean into an unused label."""
    used = {c for c, _ in means}
    free = min(set(range(k)) - used)
    own = F.coalesce(*[F.when(F.col(label) == c, _sq_dist(feature_cols, m)) for c, m in means])
    far = current.withColumn("_d", own).orderBy(F.col("_d").desc(), *feature_cols).limit(1)
    first = far.collect()[0]
    match = reduce_and([F.col(c) == F.lit(first[c]) for c in feature_cols])
    return current.withColumn(label, F.when(match, F.lit(free)).otherwise(F.col(label))).persist()


def renumber_by_means(labelled: DataFrame, feature_cols: Sequence[str], order_cols: Sequence[str],
                      label: str = "cluster") -> DataFrame:
    """Renumber clusters 0..m-1 by ascending mean of ``order_cols`` (ties by later columns)."""
    means = labelled.groupBy(label).agg(*[F.avg(c).alias(f"_m_{c}") for c in order_cols])
    ranks = means.withColumn(
        "_new", (F.row_number().over(Window.orderBy(*[f"_m_{c}" for c in order_cols], label)) - 1)
        .cast("int")).select(label, "_new")
    return (labelled.join(F.broadcast(ranks), label)
            .drop(label).withColumnRenamed("_new", label))


def cluster_stats(labelled: DataFrame, feature_cols: Sequence[str], label: str) -> list:
    """One row per cluster: its size n, means m_0, m_1, ... and summed variance."""
    variance = sum((F.var_pop(c) for c in feature_cols), F.lit(0.0))
    return labelled.groupBy(label).agg(
        F.count(F.lit(1)).alias("n"), variance.alias("variance"),
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(feature_cols)]).collect()


def silhouette_score(labelled: DataFrame, feature_cols: Sequence[str],
                     label: str = "cluster") -> float | None:
    """Mean squared-Euclidean silhouette of a labelling (None with fewer than two clusters)."""
    stats = cluster_stats(labelled, feature_cols, label)
    if len(stats) < 2:
        return None
    scored = with_silhouette(labelled, feature_cols, stats, label)
    return scored.agg(F.avg("_s")).first()[0]


def with_silhouette(labelled: DataFrame, feature_cols: Sequence[str], stats: list,
                    label: str = "cluster") -> DataFrame:
    """Add ``_s``, each point's silhouette, from the rows of :func:`cluster_stats`."""
    def mean_sq(row) -> Column:
        return F.lit(float(row["variance"])) + _sq_dist(
            feature_cols, [row[f"m_{i}"] for i in range(len(feature_cols))])

    own_n = F.coalesce(*[F.when(F.col(label) == r[label], F.lit(int(r["n"]))) for r in stats])
    # A point's distance to itself is 0 and does not count among its neighbours.
    own = F.coalesce(*[F.when(F.col(label) == r[label], mean_sq(r)) for r in stats])
    a = F.when(own_n > 1, own * own_n / (own_n - 1))
    others = [F.when(F.col(label) != r[label], mean_sq(r)) for r in stats]
    b = F.least(*others) if len(others) > 1 else others[0]
    m = F.greatest(a, b)
    s = (F.when(own_n <= 1, F.lit(0.0))
         .when(m == 0, F.lit(0.0))
         .otherwise((b - a) / m))
    return labelled.withColumn("_s", s)
