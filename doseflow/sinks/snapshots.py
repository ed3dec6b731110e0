"""Keyed tables stored as numbered Parquet snapshots.

Without a transactional table format, an upsert is written copy-on-write: the
merged rows go to a new folder ``v000001``, ``v000002``, ...; readers take the
newest folder whose write committed (Spark's ``_SUCCESS`` marker).  The folder
being read is never overwritten, so a failed or retried merge leaves the
previous version intact and readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from doseflow.sources import fs

PREFIX = "v"


def _versions(spark: SparkSession, table: str) -> list[int]:
    found = []
    for name in fs.list_children(spark, table):
        if name.startswith(PREFIX) and name[len(PREFIX):].isdigit() and \
                fs.exists(spark, f"{table}/{name}/_SUCCESS"):
            found.append(int(name[len(PREFIX):]))
    return sorted(found)


def _folder(table: str, version: int) -> str:
    return f"{table}/{PREFIX}{version:06d}"


def latest_version(spark: SparkSession, table: str) -> int | None:
    versions = _versions(spark, table)
    return versions[-1] if versions else None


def read_latest(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The newest committed snapshot, or an empty frame of ``schema``."""
    v = latest_version(spark, table)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_folder(table, v))


def write_next(df: DataFrame, table: str, partition_by: list[str] | None = None) -> int:
    """Write ``df`` as the next snapshot and return its version number."""
    spark = df.sparkSession
    version = (latest_version(spark, table) or 0) + 1
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_folder(table, version))
    return version


def replace_table(df: DataFrame, table: str, partition_by: list[str] | None = None) -> None:
    """Replace a plain (unversioned) table folder with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table)
