"""Delimited files give back every value, and a line that does not fit stops the read."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from doseflow.sources.delimited import read_csv, scan_csv, write_csv

SCHEMA = "id long, text string, day date, at timestamp"


def test_odd_texts_survive_the_round_trip(spark):
    # Invented texts that delimited files often lose.
    texts = [None, "", " ", " a ", '"', 'a "b", c', "line\nbreak", "cr\r\nlf", "\r", ",", "\\N", "\\\\N", "\\", "a\\",
             "null", "#x", "é", "\t", '""', "'", "x\n"]
    at = dt.datetime(2021, 3, 4, 5, 6, 7, 89)
    rows = [(i, t, dt.date(2021, 1, 2), at) for i, t in enumerate(texts)] + [(None, None, None, None)] * 2
    folder = tempfile.mkdtemp(prefix="csv-test-")
    df = spark.createDataFrame(rows, SCHEMA)
    write_csv(df, folder)
    assert Counter(map(tuple, read_csv(spark, folder, df.schema).collect())) == Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("line", ["1", "1,a,2021-01-02,2021-01-02T00:00:00Z,more", "x,a,2021-01-02,2021-01-02T00:00:00Z"])
def test_a_line_that_does_not_fit_stops_the_read(spark, line):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    spark.createDataFrame([("id,text,day,at\n" + line,)], "value string").coalesce(1).write.mode("overwrite").text(folder)
    schema = spark.createDataFrame([], SCHEMA).schema
    with pytest.raises(Exception, match="(?i)malformed"):
        scan_csv(spark, folder, schema).agg(F.max("text")).collect()
