"""Every pipeline stage on made-up documents with nulls, repeats, clashing columns, and none at all."""

from __future__ import annotations

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, score string"
PROSE = " ".join(f"The {i} small boats came home before the rain and nobody was late." for i in range(12))
ROWS = [(1, PROSE, "en", "a", len(PROSE), "x", None), (2, PROSE, "en", "a", len(PROSE), "x", "s"), (3, None, None, None, None, None, None),
        (4, "", "en", "b", 0, "", ""), (None, PROSE + " End.", "en", "b", 1, "", ""),
        (6, "password = hunter2hunter2", "en", "b", 25, "", ""), (6, "password = hunter2hunter2", "en", "b", 25, "", "")]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES, ids=[s[0] for s in corpus_pipeline.STAGES])
def test_stage_takes_odd_tables(spark, sf0001, name, stage):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    done = stage(spark, docs, sf0001)
    ids = sorted(str(r.doc_id) for r in done.collect())
    every = sorted(str(r[0]) for r in ROWS)
    if name == "near_duplicates":
        every.remove("2")  # a copy of 1; rows without a doc_id stay
    assert set(ids) <= set(every) if name == "quality" else ids == every
    assert name == "tokens" or done.columns == docs.columns
    if name == "secrets":
        assert {r.text for r in done.where("doc_id = 6").collect()} == {"[secret]"}
    assert stage(spark, docs.limit(0), sf0001).count() == 0
