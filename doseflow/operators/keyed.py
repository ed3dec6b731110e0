"""Row-keyed cells: build, upsert, scan and regroup (row key, family, qualifier) -> value.

A keyed table is held as a long DataFrame of string cells.  Every operator is
an aggregate or a filter, so the last-write-wins merge aggregates partially
on the map side and a much-written cell never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doseflow.operators.relational import latest_per_key
from doseflow.session import ensure_checkpoint_dir

CELL_KEY = ["table_name", "row_key", "family", "qualifier"]


def keyed_cells(df: DataFrame, key_cols: Sequence[str], family: str,
                value_cols: dict[str, Column | str]) -> DataFrame:
    """(row_key, family, qualifier, value): one string cell per value column.

    The row key joins ``key_cols`` with single spaces; ``value_cols`` maps a
    qualifier to the column (or expression) whose text becomes the value.
    """
    row_key = F.concat_ws(" ", *[F.col(c).cast("string") for c in key_cols])
    cells = F.array(*[
        F.struct(F.lit(q).alias("qualifier"),
                 (F.col(v) if isinstance(v, str) else v).cast("string").alias("value"))
        for q, v in value_cols.items()])
    return (df.select(row_key.alias("row_key"), F.explode(cells).alias("_cell"))
            .select("row_key", F.lit(family).alias("family"), "_cell.qualifier", "_cell.value"))


def upsert_cells(current: DataFrame, writes: DataFrame) -> DataFrame:
    """Last write wins per cell: greatest written_at, then greatest write_id.

    Both inputs hold (table_name, row_key, family, qualifier, value, write_id,
    written_at).  Cells absent from ``writes`` stay; applying the same writes
    again, or in any split and order, gives the same cells.
    """
    cols = [*CELL_KEY, "value", "write_id", "written_at"]
    merged = current.select(*cols).unionByName(writes.select(*cols))
    return latest_per_key(merged, CELL_KEY, ["written_at", "write_id"])


def scan_cells(cells: DataFrame, table: str | None = None, family: str | None = None,
               qualifier: str | None = None) -> DataFrame:
    """Cells of a table, a family or one column; a qualifier without a family is ignored."""
    out = cells
    if table is not None and "table_name" in cells.columns:
        out = out.where(F.col("table_name") == table)
    if family is not None:
        out = out.where(F.col("family") == family)
        if qualifier is not None:
            out = out.where(F.col("qualifier") == qualifier)
    return out


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Number rows 1..N in a global order without funnelling them through one task.

    The sorted rows get monotonically increasing ids (partition index in the
    high bits) and are checkpointed, so the per-partition counts and the rows
    come from the same stored partitions.  The counts (one row per partition)
    are turned into offsets and joined back as a broadcast of bounded size.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ids = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_id", 33)
    counts = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part", (F.sum("_n").over(_by_part()) - F.col("_n")).alias("_offset"))
    local = F.col("_id") - F.shiftleft(F.col("_part"), 33)
    return (ids.withColumn("_part", part).join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
            .drop("_id", "_part", "_offset"))


def _by_part():
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def row_view(cells: DataFrame) -> DataFrame:
    """(table_name, row_key, cells, n_cells): all cells of a row as a 'family:qualifier' map."""
    entry = F.struct(F.concat_ws(":", "family", "qualifier").alias("k"), F.col("value").alias("v"))
    return (cells.groupBy("table_name", "row_key")
            .agg(F.map_from_entries(F.collect_list(entry)).alias("cells"))
            .withColumn("n_cells", F.size("cells").cast("int")))


def write_conflicts(writes: DataFrame) -> DataFrame:
    """Cells whose latest instant carries two or more writes.

    First aggregate per (cell, instant): writes, distinct values, largest
    write_id; then keep each cell's latest instant with ``max_by``.  Both
    steps aggregate map-side, with no join back to the raw log.
    """
    per_instant = writes.groupBy(*CELL_KEY, "written_at").agg(
        F.count(F.lit(1)).alias("writes"),
        F.count_distinct("value").alias("distinct_values"),
        F.max("write_id").alias("winner_id"))
    latest = per_instant.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("written_at", "writes", "distinct_values", "winner_id"),
                 "written_at").alias("_l"))
    return (latest.select(*CELL_KEY, "_l.*").where(F.col("writes") >= 2)
            .select(*CELL_KEY, "written_at", "writes", "distinct_values", "winner_id"))
