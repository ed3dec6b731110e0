"""Small notes that a micro-batch leaves for the next one, one JSON file per batch."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from doseflow.sources import fs


def note_before(spark: SparkSession, folder: str, batch_id: int) -> dict:
    """The note of the latest batch before this one; a replayed batch does not see its own."""
    earlier = [int(name) for name in fs.list_children(spark, folder, dirs_only=False) if name.isdigit() and int(name) < batch_id]
    return json.loads(fs.read_text_file(spark, f"{folder}/{max(earlier)}")) if earlier else {}


def write_note(spark: SparkSession, folder: str, batch_id: int, note: dict) -> None:
    fs.write_text_file(spark, f"{folder}/{batch_id}", json.dumps(note))
