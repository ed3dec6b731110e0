"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

Anchors are taken in blocks of bounded size, each linked to a minimum spanning tree.  A row's
scores at two linked anchors differ by at most the length of the edge times the row's norm,
so the score at the parent bounds that at the child.  Only rows whose bounds reach into the
window that the child still looks for are scored again.  Every task reads its rows once per
block and passes on no more than the best rows of each window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.llm.whitening import finite_vector
from doseflow.session import fresh_dir, stored

POSITIVES = 5
NEGATIVES = 10
LOWEST_PERCENT, HIGHEST_PERCENT = 30, 90
ANCHORS_AT_ONCE = 2048
ROWS_AT_ONCE = 2048
MOST = np.iinfo(np.int64).max


@dataclass
class AnchorTree:
    """Anchors in an order in which each follows its parent; ``edge`` is their distance."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    parent: np.ndarray
    edge: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> AnchorTree:
        """Minimum spanning tree from the first anchor: the nearest anchor outside joins next."""
        points = vectors.astype(np.float64)
        near, via = np.full(len(ids), np.inf), np.zeros(len(ids), dtype=np.int64)
        order, place, outside = [0], np.zeros(len(ids), dtype=np.int64), np.ones(len(ids), dtype=bool)
        outside[0] = False
        while outside.any():
            away = np.linalg.norm(points - points[order[-1]], axis=1)
            closer = outside & (away < near)
            near[closer], via[closer] = away[closer], order[-1]
            chosen = int(np.where(outside, near, np.inf).argmin())
            place[chosen] = len(order)
            order.append(chosen)
            outside[chosen] = False
        near[0] = np.inf
        return cls(ids[order], labels[order], vectors[order], place[via[order]], near[order])


class WindowSearch:
    """The first ``count`` rows in each of an anchor's score windows, over rows that arrive in parts.

    ``same`` tells whether rows must have the anchor's label or another one.  ``low`` and
    ``high`` hold the windows, one row per anchor; higher scores come first, ties by smaller id.
    """

    def __init__(self, tree: AnchorTree, low: np.ndarray, high: np.ndarray, count: int, same: bool):
        self.tree, self.low, self.high, self.count, self.same = tree, low.copy(), high, count, same
        none = (np.empty(0, np.int64), np.empty(0, np.int64))
        self.best = [[none] * low.shape[1] for _ in tree.ids]
        self.size = np.linalg.norm(tree.vectors.astype(np.float64), axis=1)
        self.scored = 0

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Look for better rows; only those whose bounds overlap a window are scored."""
        norm = np.linalg.norm(vectors.astype(np.float64), axis=1)
        least, most = (np.empty((len(self.tree.ids), len(ids))) for _ in range(2))
        for a, parent in enumerate(self.tree.parent):
            if a:
                reach = norm * (self.tree.edge[a] + 1e-9 * self.size[a]) + 1
                np.subtract(least[parent], reach, out=least[a])
                np.add(most[parent], reach, out=most[a])
            else:
                least[a], most[a] = -np.inf, np.inf
            wanted = (labels == self.tree.labels[a]) == self.same
            wanted &= (most[a] >= self.low[a].min()) & (least[a] <= self.high[a].max())
            at = np.flatnonzero(wanted if a else np.ones(len(ids), dtype=bool))
            scores = (vectors if len(at) == len(ids) else vectors[at]) @ self.tree.vectors[a]
            self.scored += len(at)
            least[a, at] = most[a, at] = scores
            if not a:
                scores, at = scores[wanted], np.flatnonzero(wanted)
            for w in range(self.low.shape[1]):
                inside = (scores >= self.low[a, w]) & (scores <= self.high[a, w])
                if inside.any():
                    self._keep(a, w, scores[inside].astype(np.int64), ids[at[inside]])

    def _keep(self, a: int, w: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.best[a][w][0], scores), np.append(self.best[a][w][1], ids)
        if self.same:
            scores, ids = scores[ids != self.tree.ids[a]], ids[ids != self.tree.ids[a]]
        first = np.lexsort((ids, -scores))[:self.count]
        self.best[a][w] = scores[first], ids[first]
        if len(first) == self.count:
            self.low[a, w] = scores[first[-1]]


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(kind)


def _percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """``percent`` of whole scores, rounded down, without products beyond a long."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _search(rows: DataFrame, tree: AnchorTree, low: np.ndarray, high: np.ndarray, count: int, same: bool) -> DataFrame:
    """(anchor, window, rank, vec_id, score): the first rows in each window, over all rows."""
    shared = rows.sparkSession.sparkContext.broadcast((tree, low, high))
    kind = tree.vectors.dtype.str

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = WindowSearch(*shared.value, count, same)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(i, ROWS_AT_ONCE)
                search.add(part["vec_id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], kind))
        for a, windows in enumerate(search.best):
            for w, (scores, ids) in enumerate(windows):
                if len(ids):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), a, np.int32)), pa.array(np.full(len(ids), w, np.int32)),
                         pa.array(ids), pa.array(scores)], ["anchor", "window", "vec_id", "score"])

    found = rows.mapInArrow(find, "anchor int, window int, vec_id long, score long")
    first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        lowest: int = LOWEST_PERCENT, highest: int = HIGHEST_PERCENT) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``rows`` hold vec_id, label and vector (array<long>, all of one length); scores are exact
    inner products and must fit a long.  An anchor's positives are its ``positives`` highest
    scores among other rows of its label.  For each, the ``negatives`` highest scores among
    rows of other labels follow that lie between ``lowest`` and ``highest`` percent of the
    positive's score.  Ties go to the smaller vec_id.  Rows with a null in any of the three
    columns take no part, and a repeated vec_id counts once.  Empty tables give no rows.
    """
    spark = rows.sparkSession
    table = (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite_vector(F.col("vector")))
             .groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("row"))
             .select("vec_id", "row.label", "row.vector"))
    table = stored(table, "vectors")
    anchors = table.where(is_anchor)
    largest, length = table.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.max(F.size("vector"))).first()
    out = fresh_dir(spark, "hard_negatives")
    blocks = math.ceil(anchors.count() / ANCHORS_AT_ONCE)
    # Sums below 2**53 are exact as doubles, whose products are much faster.
    kind = "<f8" if (largest or 0) ** 2 * (length or 0) < 1 << 53 else "<i8"
    shape = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for block in range(blocks):
        own = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow().combine_chunks()
        if not own.num_rows:
            continue
        tree = AnchorTree.build(own["vec_id"].to_numpy(), own["label"].to_numpy(),
                                _matrix(own["vector"].combine_chunks(), kind))
        everything = np.full((own.num_rows, 1), MOST)
        near = _search(table, tree, -everything, everything, positives, True).toArrow()
        anchor, rank = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        ids, scores = (np.zeros((own.num_rows, positives), np.int64) for _ in range(2))
        low, high = np.full(ids.shape, MOST), np.full(ids.shape, -MOST)
        ids[anchor, rank], scores[anchor, rank] = near["vec_id"].to_numpy(), near["score"].to_numpy()
        low[anchor, rank] = -_percent(-scores[anchor, rank], lowest)
        high[anchor, rank] = _percent(scores[anchor, rank], highest)
        names = spark.createDataFrame(pa.table({
            "anchor": anchor, "window": rank.astype(np.int32), "anchor_id": tree.ids[anchor],
            "positive_id": near["vec_id"], "positive_score": near["score"]}))
        found = _search(table, tree, low, high, negatives, False).join(F.broadcast(names), ["anchor", "window"])
        found.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                     F.col("score").alias("negative_score")).write.parquet(f"{out}/block={block}")
    return spark.read.schema(shape).parquet(f"{out}/block=*") if blocks else spark.createDataFrame([], shape)
