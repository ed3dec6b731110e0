"""Text quality classifier: an additive model of lookup tables, with pairwise interactions.

Every feature has one table of additive scores per bin, learned by cyclic boosting: each
round visits the features in turn and adds a shallow tree over that feature's bins.  The
feature pairs that explain most of what is left get two-dimensional tables in the same
way.  A score is a sum of table entries through the logistic function, so it can be read
and explained feature by feature.

The model is fitted on a bounded sample of labelled documents; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from doseflow.llm.words import blank_separated, split_words

FEATURES = ("log_bytes", "mean_word_bytes", "capitals", "digits", "punctuation", "symbols",
            "bars", "exclamations", "line_breaks", "non_ascii", "distinct_words", "commonest_byte")
SYMBOLS = b"*$%#&@<>{}~^=+\\_[]"
MAX_TRAINING_ROWS = 20_000
KEEP_SCORE = 0.3


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of FEATURES per text; shares are of the text's bytes.  Empty and null texts give zeros."""
    table = np.zeros((len(texts), len(FEATURES)), dtype=np.float32)
    for words in split_words(texts, blank_separated()):
        docs = words.docs
        counts = np.zeros((docs, 256), dtype=np.int64)
        starts = words.row_start
        for i in range(docs):
            counts[i] = np.bincount(words.data[starts[i]:starts[i + 1]], minlength=256)
        size = np.maximum(counts.sum(axis=1), 1)
        number = np.diff(words.offset)
        letters = np.maximum(counts[:, 65:91].sum(axis=1) + counts[:, 97:123].sum(axis=1), 1)
        ascii_marks = [b for b in range(33, 127) if not chr(b).isalnum()]
        row = words.row_of_word().astype(np.uint64)
        distinct = np.unique((row << np.uint64(40)) | (words.hash >> np.uint64(24)))
        kinds = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=docs)
        spans = np.bincount(row.astype(np.int64), weights=words.end - words.start, minlength=docs)
        columns = [np.log1p(counts.sum(axis=1)), spans / np.maximum(number, 1),
                   counts[:, 65:91].sum(axis=1) / letters, counts[:, 48:58].sum(axis=1) / size,
                   counts[:, ascii_marks].sum(axis=1) / size, counts[:, list(SYMBOLS)].sum(axis=1) / size,
                   counts[:, ord("|")] / size, counts[:, ord("!")] / size, counts[:, 10] / size,
                   counts[:, 128:].sum(axis=1) / size, kinds / np.maximum(number, 1),
                   counts[:, 33:].max(axis=1) / size]
        table[words.first_row:words.first_row + docs] = np.stack(columns, axis=1)
    return table


@dataclass
class AdditiveModel:
    """Bin edges and score tables; ``pairs`` holds (feature, feature, table) over coarse bins."""

    intercept: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int, np.ndarray]] = field(default_factory=list)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.intercept)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, rows[:, i], side="right")]
        for i, j, table in self.pairs:
            total += table[np.searchsorted(self.coarse[i], rows[:, i], side="right"),
                           np.searchsorted(self.coarse[j], rows[:, j], side="right")]
        return 1 / (1 + np.exp(-total))


def _quantile_edges(rows: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]


def _step(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _tree(gradient: np.ndarray, weight: np.ndarray, leaves: int = 3) -> np.ndarray:
    """Value per bin of a small regression tree over ordered bins."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        best = (1e-9, None)
        for a, b in parts:
            g, w = gradient[a:b].cumsum(), weight[a:b].cumsum()
            gain = (g * _step(g, w) + (g[-1] - g) * _step(g[-1] - g, w[-1] - w))[:-1] - g[-1] * _step(g[-1], w[-1])
            if len(gain) and gain.max() > best[0]:
                best = (gain.max(), (a, a + int(gain.argmax()) + 1, b))
        if best[1] is None:
            break
        a, cut, b = best[1]
        parts.remove((a, b))
        parts += [(a, cut), (cut, b)]
    values = np.zeros(len(gradient))
    for a, b in parts:
        values[a:b] = _step(gradient[a:b].sum(), weight[a:b].sum())
    return values


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values of the tree that cuts each of two features once, at the best place."""
    sums = [np.pad(x, ((1, 0), (1, 0))).cumsum(axis=0).cumsum(axis=1) for x in (gradient, weight)]
    best, values = -1.0, np.zeros_like(gradient)
    for a in range(1, gradient.shape[0]):
        for b in range(1, gradient.shape[1]):
            g, w = ([[s[a, b], s[a, -1] - s[a, b]],
                     [s[-1, b] - s[a, b], s[-1, -1] - s[a, -1] - s[-1, b] + s[a, b]]] for s in sums)
            step = _step(np.array(g), np.array(w))
            if (gain := float((g * step).sum())) > best:
                best, cut = gain, (a, b, step)
    if best > 0:
        a, b, step = cut
        for rows, i in ((slice(0, a), 0), (slice(a, None), 1)):
            values[rows, :b], values[rows, b:] = step[i, 0], step[i, 1]
    return values


def fit_additive_model(rows: np.ndarray, labels: np.ndarray, rounds: int = 150, pair_rounds: int = 40,
                       rate: float = 0.1, bins: int = 64, pair_bins: int = 8, pairs: int = 6) -> AdditiveModel:
    """Fit the tables to 0/1 labels.

    Without labels of both classes the model is the smoothed share of label 1 for every text.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(np.unique(labels)) < 2:
        return model
    model.edges, model.coarse = _quantile_edges(rows, bins), _quantile_edges(rows, pair_bins)
    place = [np.searchsorted(e, c, side="right") for e, c in zip(model.edges, rows.T)]
    rough = [np.searchsorted(e, c, side="right") for e, c in zip(model.coarse, rows.T)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    total = np.full(len(labels), model.intercept)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for at, table in zip(place, model.tables):
            g, w = (np.bincount(at, x, minlength=len(table)) for x in slopes())
            change = rate * _tree(g, w)
            table += change
            total += change[at]

    def cells(i: int, j: int) -> tuple[np.ndarray, tuple[int, int]]:
        shape = (len(model.coarse[i]) + 1, len(model.coarse[j]) + 1)
        return rough[i] * shape[1] + rough[j], shape

    gains = []
    for i in range(rows.shape[1]):
        for j in range(i):
            at, shape = cells(i, j)
            g, w = (np.bincount(at, x, minlength=shape[0] * shape[1]) for x in slopes())
            gains.append((float((g * _step(g, w)).sum()), i, j))
    model.pairs = [(i, j, np.zeros(cells(i, j)[1])) for _, i, j in sorted(gains, reverse=True)[:pairs]]
    for _ in range(pair_rounds):
        for i, j, table in model.pairs:
            at, shape = cells(i, j)
            g, w = (np.bincount(at, x, minlength=table.size).reshape(shape) for x in slopes())
            change = rate * _quadrants(g, w)
            table += change
            total += change.ravel()[at]
    return model


@F.arrow_udf(ArrayType(FloatType()))
def features_of(texts: pa.Array) -> pa.Array:
    """Features of a text column."""
    rows = text_features(texts)
    return pa.FixedSizeListArray.from_arrays(rows.ravel(), len(FEATURES)).cast(pa.list_(pa.float32()))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit on the texts of (doc_id, text) that have a label in (doc_id, label).

    At most about ``max_rows`` labels, chosen by a hash of doc_id, are used; their features
    reach the driver.  Rows whose label is neither 0 nor 1 are left out.
    """
    labelled = labels.where(F.col("label").isin(0, 1)).select("doc_id", "label")
    share = min(1.0, max_rows / max(labelled.count(), 1))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.limit(2 * max_rows)), "doc_id")
    taken = sample.select(features_of("text").alias("features"), "label").limit(4 * max_rows).toArrow()
    rows = np.array(taken["features"].to_pylist(), dtype=np.float32).reshape(-1, len(FEATURES))
    return fit_additive_model(rows, np.array(taken["label"].to_pylist(), dtype=float))


def quality_score(spark: SparkSession, text: Column, model: AdditiveModel) -> Column:
    """Probability that a text is of good quality; null and empty texts have a score too."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.predict(text_features(texts)))

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learn_from(docs: DataFrame, labels: DataFrame) -> AdditiveModel:
    """The model of a labels table (doc_id, quality), without the labels that are held out."""
    return train_quality_model(docs, labels.where(~held_out()).select("doc_id", F.col("quality").alias("label")))


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score (0 to 1), predicted (1: keep)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = learn_from(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", quality_score(spark, F.col("text"), model).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
