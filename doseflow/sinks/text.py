"""Result folders of headerless delimited part files, ';' reports, and reading them back.

Writes use ``mode('overwrite')``: Spark replaces the whole folder, so a rerun
never leaves files of an earlier run behind.  Reading back with a declared
schema is how later jobs consume a stored result without recomputing it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doseflow.sources.delimited import ROWS_PER_FILE


def write_result_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Replace ``path`` with headerless delimited part files.

    Texts with separators, quotes or line breaks are quoted, and :func:`read_result_dir`
    returns them unchanged.  A file is read by one task, so its rows are bounded.
    """
    (df.write.mode("overwrite")
       .option("header", False).option("sep", sep).option("escape", '"')
       .option("maxRecordsPerFile", ROWS_PER_FILE).option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def write_result_lines(lines: DataFrame, path: str) -> None:
    """Replace ``path`` with part files of already rendered text lines (one string column)."""
    lines.write.mode("overwrite").text(path)


def write_report(df: DataFrame, path: str, order: str, columns: list[str], headers: list[str],
                 sep: str = ";") -> None:
    """Replace ``path`` with one UTF-8 report file: a header line, then the rows in order.

    ``order`` (e.g. a line number) fixes the row order and is not written;
    ``columns`` are written under ``headers``.  A report is a final, small
    result (its size is fixed by dimensions such as months x areas), so it is
    gathered into one partition to become one file.
    """
    (df.repartition(1).sortWithinPartitions(order)
       .select(*[df[c].alias(h) for c, h in zip(columns, headers)])
       .write.mode("overwrite")
       .option("header", True).option("sep", sep).option("escape", '"').option("encoding", "UTF-8")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_result_dir(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                    header: bool = False) -> DataFrame:
    """Read every part file of a result folder with a declared schema.

    Hidden files (``_SUCCESS``, ``.crc``) and plain subfolders are skipped;
    Quoted texts may span lines.  ``FAILFAST`` makes a malformed line an error instead of a silent null row.
    """
    return (spark.read.schema(schema)
            .option("header", header).option("sep", sep).option("mode", "FAILFAST")
            .option("escape", '"').option("multiLine", True).option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("recursiveFileLookup", False)
            .csv(path))


def read_report(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";") -> DataFrame:
    """Read a report written by :func:`write_report`, header skipped."""
    return read_result_dir(spark, path, schema, sep=sep, header=True)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text part files as one ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def render_lines(df: DataFrame, cols: list[str], sep: str = ",") -> DataFrame:
    """One text line per row: the columns as text joined by ``sep``, without quoting."""
    return df.select(F.concat_ws(sep, *[F.col(c).cast("string") for c in cols]).alias("value"))
