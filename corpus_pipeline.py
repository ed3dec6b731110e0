"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask, encode.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir) and returns the
documents that go on, with the columns they came with; the last one returns token ids.
``run`` writes every step as Parquet to the shared working folder and reads it back.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.llm import bpe, decontaminate, jaccard, quality, secrets
from doseflow.session import fresh_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below 0.3; it learns from ``labels``."""
    model = quality.learn_from(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(quality.quality_score(spark, F.col("text"), model) >= quality.KEEP_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group that shares 80 % of its 5-word shingles.

    Rows that repeat a doc_id count as one document and stay together; rows without a
    doc_id stay.
    """
    groups = jaccard.similar_documents(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a ``benchmark`` item, or a shorter item whole."""
    return decontaminate.remove_contaminated(spark, docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mask; every document stays, and n_chars follows its text."""
    masked = docs.withColumn("text", secrets.mask_secrets(spark, F.col("text")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document: doc_id, lang, source, ids, n_tokens."""
    ids = bpe.encode_bpe(spark, F.col("text"), bpe.default_vocabulary())
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the result of the last."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
