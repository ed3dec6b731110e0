"""Raw feed lines with every kind of dirt; the lines are invented for the tests."""

from __future__ import annotations

import datetime as dt

from doseflow.plans.feed import (feed_drop_headers, feed_file_summary, feed_project_positions,
                                 feed_quarantine, ingest_daily_feed, parse_feed_dates)
from doseflow.sources.feed import FEED_HEADER

LINES = [
    ("f1", 1, "﻿" + FEED_HEADER),
    ("f1", 2, "2021-01-04,AAA,10,4,6,7,3,11,Alpha"),
    ("f1", 3, "2021-01-04,AAA,10,4,6,7,3,11,Alpha\r"),
    ("f1", 4, '2021-01-04,BBB,5,2,3,4,1,12,"Beta, sede distaccata"'),
    ("f1", 5, "2021-01-04,BBB,5,2,3,4,1,12,Beta,"),
    ("f1", 6, "04/01/2021,AAA,10,4,6,7,3,11,Alpha"),
    ("f1", 7, "2021-02-30,AAA,10,4,6,7,3,11,Alpha"),
    ("f1", 8, "2021-01-04,AAA,,4,6,7,3,11,Alpha"),
    ("f1", 9, "2021-01-04,AAA,10a,4,6,7,3,11,Alpha"),
    ("f1", 10, "2021-01-04,AAA,99999999999999999999,4,6,7,3,11,Alpha"),
    ("f1", 11, "2021-01-04,AAA,10,4,6,7,3"),
    ("f1", 12, "2021-01-04,AAA,11,4,6,7,3,11,Alpha"),
    ("f1", 13, ""),
    ("f1", 14, FEED_HEADER),
    ("f1", 15, "2021-01-04,AAA,10,4,6,7,3,11,Alpha"),
    ("f2", 1, FEED_HEADER),
    ("f2", 2, "\r"),
    ("f2", 3, FEED_HEADER),
]


def lines_df(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no long, line string")


def test_ingest_accepts_exactly_the_valid_lines(spark):
    got = {(r.source_file, r.line_no): r for r in ingest_daily_feed(lines_df(spark)).collect()}
    assert sorted(got) == [("f1", 2), ("f1", 3), ("f1", 4), ("f1", 5), ("f1", 15)]
    assert got[("f1", 4)].area_name == "Beta, sede distaccata"
    assert got[("f1", 5)].area_name == "Beta"
    assert got[("f1", 2)].report_day == dt.date(2021, 1, 4) and got[("f1", 2)].office_id == 11


def test_quarantine_gives_the_first_broken_rule(spark):
    got = {r.line_no: r.reason for r in feed_quarantine(lines_df(spark)).collect()}
    assert got == {6: "bad_date", 7: "bad_date", 8: "bad_number", 9: "bad_number",
                   10: "bad_number", 11: "bad_field_count", 12: "inconsistent_total"}


def test_file_summary_adds_up(spark):
    got = {r.source_file: r for r in feed_file_summary(lines_df(spark)).collect()}
    f1, f2 = got["f1"], got["f2"]
    assert (f1.lines, f1.headers, f1.blanks, f1.accepted, f1.rejected, f1.repeats) == \
        (15, 2, 1, 5, 7, 1)
    assert (f2.lines, f2.headers, f2.blanks, f2.accepted, f2.rejected) == (3, 2, 1, 0, 0)


def test_header_drop_uses_each_files_own_first_line(spark):
    kept = {(r.source_file, r.line_no) for r in feed_drop_headers(lines_df(spark)).collect()}
    # f1's first line carries a byte-order mark, so the plain header at line 14 stays.
    assert ("f1", 1) not in kept and ("f1", 14) in kept
    assert kept >= {("f2", 2)} and ("f2", 1) not in kept and ("f2", 3) not in kept


def test_positional_projection_ignores_quotes(spark):
    got = {(r.source_file, r.line_no): r for r in feed_project_positions(lines_df(spark)).collect()}
    assert ("f2", 2) not in got and ("f1", 13) not in got
    assert got[("f1", 4)].area_name == ' sede distaccata"'
    assert got[("f1", 5)].area_name == "Beta"
    assert got[("f1", 8)].total is None and got[("f1", 10)].total is None
    assert got[("f1", 11)].area_name == "3"
    odd = [("f3", 0, "header"), ("f3", 1, "\r\r"), ("f3", 2, "2021-01-04,AAA,3\r,x"), ("f3", 3, "2021-01-04,AAA,7\n,Nord\r\r"),
           ("f3", 4, "2021-01-04,AAA,3\r")]
    df = spark.createDataFrame(odd, "source_file string, line_no long, line string")
    picked = {r.line_no: (r.day_text, r.total, r.area_name) for r in feed_project_positions(df).collect()}
    assert picked == {1: ("\r", None, "\r"), 2: ("2021-01-04", None, "x"), 3: ("2021-01-04", None, "Nord\r"),
                      4: ("2021-01-04", 3, "3")}
    dates = {(r.source_file, r.line_no): r for r in parse_feed_dates(lines_df(spark)).collect()}
    assert dates[("f1", 7)].day is None and not dates[("f1", 6)].valid
    assert dates[("f1", 2)].day == dt.date(2021, 1, 4)


def test_exactly_one_carriage_return_is_removed(spark):
    odd = [("f", 1, "2021-01-04,AAA,10,4,6,7,3,11,Nord\r\r"), ("f", 2, "2021-01-04,AAA,10,4,6,7,3\r,11,Nord"),
           ("f", 3, "2021-01-04\n,AAA,10,4,6,7,3,11,Nord"), ("f", 4, "\r\r"), ("f", 5, "\r")]
    df = spark.createDataFrame(odd, "source_file string, line_no long, line string")
    assert [(r.line_no, r.area_name) for r in ingest_daily_feed(df).collect()] == [(1, "Nord\r")]
    assert {r.line_no: r.reason for r in feed_quarantine(df).collect()} == {
        2: "bad_number", 3: "bad_date", 4: "bad_field_count"}
