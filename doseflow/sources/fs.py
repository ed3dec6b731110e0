"""Small file-system helpers on Hadoop's FileSystem API.

Going through Hadoop's API (rather than Python's ``os``) keeps the helpers
correct on every file system a cluster uses: HDFS, object stores, local.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str, dirs_only: bool = True) -> list[str]:
    """Names (not paths) of the entries of a folder; empty if it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p)
                  if (s.isDirectory() or not dirs_only))


def write_empty_file(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
