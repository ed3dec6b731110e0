"""Approximate nearest neighbours with a permutation index.

Every vector is described by the order of its nearest pivots, a small sample of the
vectors.  Each shard of the index posts its vectors in one inverted file per pivot, with
the pivot's place in the vector's order.  A query reads the files of its own nearest
pivots, which gives the footrule distance between the two orders; the nearest share of
the shard is then ranked by the exact inner product.

Shards and blocks of queries have a fixed size, so a task's memory does not grow with the
tables.  The work is queries times vectors: vectors without structure allow no less at a
high recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.session import fresh_dir, stored

PIVOTS = 128
POSTED_PIVOTS = 32
RERANKED_SHARE = 0.5
SHARD_ROWS = 8192
QUERY_ROWS = 4096


@dataclass
class PermutationIndex:
    """Inverted files of one shard: ``rows[first[p]:first[p + 1]]`` are posted under pivot p."""

    vectors: np.ndarray
    pivots: np.ndarray
    rows: np.ndarray
    places: np.ndarray
    first: np.ndarray
    posted: int

    @classmethod
    def build(cls, vectors: np.ndarray, pivots: np.ndarray, posted: int) -> PermutationIndex:
        order = nearest_pivots(vectors, pivots, posted)
        by_pivot = np.argsort(order.ravel(), kind="stable")
        first = np.searchsorted(order.ravel()[by_pivot], np.arange(len(pivots) + 1))
        rows, places = np.divmod(by_pivot, order.shape[1])
        return cls(vectors, pivots, rows, places.astype(np.int32), first, order.shape[1])

    def candidates(self, order: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` rows of smallest footrule distance to an order of pivots, ties to the first rows.

        A pivot that only one of the two orders has counts as placed behind its end.
        """
        near = np.zeros(len(self.vectors), dtype=np.int32)
        for place, pivot in enumerate(order):
            file = slice(self.first[pivot], self.first[pivot + 1])
            near[self.rows[file]] += self.posted - np.abs(self.places[file] - place)
        if count >= len(near):
            return np.arange(len(near))
        least = np.partition(near, len(near) - count)[len(near) - count]
        sure, tied = np.flatnonzero(near > least), np.flatnonzero(near == least)
        return np.sort(np.concatenate([sure, tied[:count - len(sure)]]))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """For each vector, the pivots of largest inner product, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :count]


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def usable_vectors(table: DataFrame) -> DataFrame:
    """(vec_id, embedding) without null, zero or non-finite vectors; a repeated vec_id counts once."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select("vec_id", vector.alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
    return rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def nearest_neighbours(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20,
                       pivots: int = PIVOTS, posted: int = POSTED_PIVOTS,
                       reranked: float = RERANKED_SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest vectors found for each query.

    Both tables hold vec_id and embedding, as :func:`usable_vectors` returns them, all of
    one length.  Nearness is the inner product in double precision, ties go to the smaller
    vec_id, and a query never finds its own vec_id.  Empty tables give no rows.

    The vectors are stored once and never move: blocks of queries are sent to them.
    """
    shape = "query_id long, rank int, vec_id long, score double"
    rows = stored(vectors.select("vec_id", "embedding"), "vectors")
    distinct = rows.groupBy("embedding").agg(F.min(F.xxhash64("vec_id")).alias("at"))
    sample = distinct.orderBy("at").limit(pivots).select("embedding").toArrow()
    blocks = math.ceil(queries.count() / QUERY_ROWS)
    if not sample.num_rows or not blocks:
        return spark.createDataFrame([], shape)
    shared_pivots = _matrix(sample["embedding"])
    out = fresh_dir(spark, "neighbours")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "embedding").toArrow()
        if not asked.num_rows:
            continue
        shared = spark.sparkContext.broadcast((asked["vec_id"].to_numpy(), _matrix(asked["embedding"]), shared_pivots))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, wanted, near = shared.value
            orders = nearest_pivots(wanted, near, posted)
            best_ids = [np.empty(0, np.int64)] * len(ids)
            best_scores = [np.empty(0)] * len(ids)
            for shard in _shards(batches):
                shard = shard.sort_by("vec_id")
                own = shard["vec_id"].to_numpy()
                index = PermutationIndex.build(_matrix(shard["embedding"]), near, posted)
                count = max(math.ceil(reranked * len(own)), k)
                for i, (query, vector, order) in enumerate(zip(ids, wanted, orders)):
                    found = index.candidates(order, count)
                    found = found[own[found] != query]
                    names = np.append(best_ids[i], own[found])
                    scores = np.append(best_scores[i], index.vectors[found] @ vector)
                    if len(names):
                        first = _top(scores, names, min(k, len(names)))
                        best_ids[i], best_scores[i] = names[first], scores[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, [len(b) for b in best_ids])), pa.array(np.concatenate(best_ids)),
                 pa.array(np.concatenate(best_scores))], ["query_id", "vec_id", "score"])

        found = rows.mapInArrow(search, "query_id long, vec_id long, score double")
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score").write.parquet(f"{out}/block={block}")
    return spark.read.schema(shape).parquet(f"{out}/block=*")


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of a task in tables of about SHARD_ROWS, each of which gets its own index."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= SHARD_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _top(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, largest first, ties to the smaller id."""
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    among = np.flatnonzero(scores >= least)
    return among[np.lexsort((ids[among], -scores[among]))[:k]]


def run_nearest_vectors(spark: SparkSession, data_dir: str, every: int = 20, k: int = 20) -> DataFrame:
    """The 20 nearest other vectors of every vector whose vec_id is divisible by 20."""
    vectors = usable_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest_neighbours(spark, vectors, vectors.where(F.col("vec_id") % every == 0), k)
