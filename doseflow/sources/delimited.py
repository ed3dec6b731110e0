"""Delimited text inputs read with a declared schema.

Quote-aware and strict: a line that does not fit the schema stops the read
(``FAILFAST``) instead of becoming a silent row of nulls, so a malformed
delivery is noticed at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scan_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True,
             sep: str = ",", date_format: str = "yyyy-MM-dd",
             multi_line: bool = False, null_text: str = "") -> DataFrame:
    """Read comma-separated files (a file, a folder or a glob) with a declared schema.

    ``multi_line`` allows quoted fields that span lines (each file is then read
    by one task, so keep it off for large single files).  All fields are parsed, also
    those that a query does not use, so that no short or long line passes unnoticed.
    """
    rows = (spark.read.schema(schema)
            .option("header", header).option("sep", sep).option("quote", '"')
            .option("escape", '"').option("mode", "FAILFAST")
            .option("dateFormat", date_format).option("multiLine", multi_line)
            .option("lineSep", "\n").option("nullValue", null_text).option("columnPruning", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
    # A generator needs whole rows, so every field is parsed, whatever the query uses.
    return rows.select(F.inline(F.array(F.struct(*schema.fieldNames()))))


# Text files have no null: it is written as \\N, and a text's own leading backslash is doubled.
NULL_TEXT = "\\N"
ROWS_PER_FILE = 1_000_000


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Replace ``path`` with delimited files that :func:`read_csv` turns back into the same rows.

    Quoted fields may span lines, so a file is read by one task; ``ROWS_PER_FILE`` bounds it.
    """
    texts = {f.name: F.regexp_replace(f.name, r"^\\", r"\\\\") for f in df.schema if f.dataType == T.StringType()}
    (df.withColumns(texts).write.mode("overwrite")
       .option("header", True).option("sep", sep).option("escape", '"').option("nullValue", NULL_TEXT)
       .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("maxRecordsPerFile", ROWS_PER_FILE).csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",") -> DataFrame:
    """Read files of :func:`write_csv`: nulls, blanks, quotes and line breaks come back unchanged."""
    rows = scan_csv(spark, path, schema, sep=sep, multi_line=True, null_text=NULL_TEXT)
    return rows.withColumns({f.name: F.regexp_replace(f.name, r"^\\\\", r"\\") for f in schema
                             if f.dataType == T.StringType()})


def scan_csv_dropping_headers(spark: SparkSession, path: str, schema: T.StructType,
                              sep: str = ",", date_format: str = "yyyy-MM-dd") -> DataFrame:
    """Read delimited files whose header line may recur anywhere, dropping every copy.

    The header is the first line of the input (files of one delivery share it);
    every line equal to it is removed, then the rest is parsed strictly with the
    declared schema.  Only that one line is read on the driver.  The reading is
    line based, so a quoted field must not span lines (:func:`scan_csv` with
    ``multi_line=True`` reads such files).
    """
    lines = spark.read.text(path)
    first = lines.first()
    if first is None:
        return spark.createDataFrame([], schema)
    body = lines.where(F.col("value") != F.lit(first["value"]))
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "FAILFAST",
               "dateFormat": date_format}
    parsed = body.select(F.from_csv("value", schema.simpleString(), options).alias("_r"))
    return parsed.select("_r.*")
