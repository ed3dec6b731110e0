"""Keyed result tables on a shared file system, with column families.

A keyed table lives in ``<root>/<table>/`` as numbered versions.  Creating a
table opens a new version that records its column families; loading appends
cells to that version, partitioned by family (so a family scan reads only
its own files); dropping opens a version marked as dropped.  Earlier versions
are never rewritten or deleted, so whoever already reads an old version is not
disturbed; who opens the table during a reload finds only the cells loaded so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doseflow.sources import fs

CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("family", T.StringType())])
FAMILIES_MARK, DROPPED_MARK = "_families", "_dropped"


def _versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(int(n[1:]) for n in fs.list_children(spark, path)
                  if n.startswith("v") and n[1:].isdigit())


def _folder(path: str, version: int) -> str:
    return f"{path}/v{version:06d}"


def _latest(spark: SparkSession, path: str) -> str | None:
    versions = _versions(spark, path)
    return _folder(path, versions[-1]) if versions else None


def table_exists(spark: SparkSession, root: str, table: str) -> bool:
    latest = _latest(spark, f"{root}/{table}")
    return latest is not None and fs.exists(spark, f"{latest}/{FAMILIES_MARK}")


def families(spark: SparkSession, root: str, table: str) -> list[str]:
    latest = _latest(spark, f"{root}/{table}")
    text = fs.read_text_file(spark, f"{latest}/{FAMILIES_MARK}") if latest else None
    return [f for f in (text or "").split("\n") if f]


def _open_version(spark: SparkSession, root: str, table: str) -> str:
    versions = _versions(spark, f"{root}/{table}")
    return _folder(f"{root}/{table}", (versions[-1] if versions else 0) + 1)


def drop_table(spark: SparkSession, root: str, table: str) -> None:
    """Make the table disappear for readers (a new version marked as dropped)."""
    if table_exists(spark, root, table):
        fs.write_empty_file(spark, f"{_open_version(spark, root, table)}/{DROPPED_MARK}")


def create_table(spark: SparkSession, root: str, table: str, column_families: list[str]) -> None:
    """Open an empty version of ``table`` declaring its column families."""
    if table_exists(spark, root, table):
        raise ValueError(f"keyed table {table} already exists")
    fs.write_text_file(spark, f"{_open_version(spark, root, table)}/{FAMILIES_MARK}",
                       "\n".join(column_families) + "\n")


def load_cells(spark: SparkSession, root: str, table: str, cells: DataFrame) -> None:
    """Append (row_key, family, qualifier, value) cells to the table's current version.

    Cells of a family the table was not created with are refused.
    """
    allowed = families(spark, root, table)
    if not table_exists(spark, root, table):
        raise ValueError(f"keyed table {table} does not exist")
    if cells.where(~F.col("family").isin(allowed)).limit(1).count():
        raise ValueError(f"cells outside the column families {allowed} of {table}")
    latest = _latest(spark, f"{root}/{table}")
    (cells.select("row_key", "qualifier", "value", "family")
     .write.mode("append").partitionBy("family").parquet(latest))


def scan_table(spark: SparkSession, root: str, table: str, family: str | None = None,
               qualifier: str | None = None) -> DataFrame:
    """Cells of the current version, by row key; a family scan reads only that family's files.

    A qualifier given without a family is ignored (the whole table is scanned).
    """
    latest = _latest(spark, f"{root}/{table}")
    if latest is None or not table_exists(spark, root, table) \
            or not fs.exists(spark, f"{latest}/_SUCCESS"):
        cells = spark.createDataFrame([], CELL_SCHEMA)
    else:
        cells = spark.read.schema(CELL_SCHEMA).parquet(latest)
    if family is not None:
        cells = cells.where(F.col("family") == family)
        if qualifier is not None:
            cells = cells.where(F.col("qualifier") == qualifier)
    return cells.select("row_key", "family", "qualifier", "value")


def replace_table(spark: SparkSession, root: str, table: str, column_families: list[str],
                  cells: DataFrame) -> None:
    """Drop the table if it exists, create it with its families and load the cells."""
    drop_table(spark, root, table)
    create_table(spark, root, table, column_families)
    load_cells(spark, root, table, cells)
