"""Tables for publication in which small counts can't be worked out from the totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doseflow.functions.calendar import month_start
from doseflow.operators.relational import distinct_rows, top_n_per_group
from doseflow.plans.activity import row_doses
from doseflow.sources.tables import Tables

SMALLEST_SHOWN = 5
ALL = "all"


def count_tables(admin: DataFrame) -> DataFrame:
    """(month, area_code, site, all_bands, age_band, doses): every cell of each month's and area's table.

    A table has a line per site and a column per age band found in it, and totals of both.
    Resent rows count once; cells without rows are 0.
    """
    table = ["month", "area_code"]
    sums = (row_doses(distinct_rows(admin))
            .groupBy(month_start("admin_day").alias("month"), "area_code", F.col("site_id").cast("string").alias("site"), "age_band")
            .agg(F.sum("doses").alias("doses")))
    lines = F.explode(F.array("site", F.lit(ALL)))
    columns = F.explode(F.array(F.struct(F.lit(False).alias("all_bands"), "age_band"),
                                F.struct(F.lit(True).alias("all_bands"), F.lit(ALL).alias("age_band"))))
    cells = sums.select(*table, lines.alias("line"), columns.alias("column"), "doses").groupBy(
        *table, "line", "column").agg(F.sum("doses").alias("doses"))
    grid = cells.select(*table, "line").distinct().join(cells.select(*table, "column").distinct(), table)
    return grid.join(cells, [*table, "line", "column"], "left").select(
        *table, F.col("line").alias("site"), "column.all_bands", "column.age_band", F.coalesce("doses", F.lit(0)).alias("doses"))


def hide_small_counts(cells: DataFrame, smallest: int = SMALLEST_SHOWN) -> DataFrame:
    """The cells of :func:`count_tables` with null ``doses`` where a count must not be shown.

    Counts below ``smallest``, except 0, are hidden.  A hidden cell follows from the shown
    ones exactly if it lies on no closed path of hidden cells that turns from line to column
    and back.  So each small count gets three partners that close such a path: the same
    columns in another line.  All small counts of a table share these lines and columns,
    those with most small counts first, so few further cells are lost.
    """
    table, line, column = ["month", "area_code"], ["site"], ["all_bands", "age_band"]
    small = F.col("doses").between(1, smallest - 1) | (F.col("doses") < 0)

    def partners(of: list[str], name: str) -> DataFrame:
        counts = cells.groupBy(*table, *of).agg(F.count_if(small).alias("small"))
        total = F.col("all_bands") if "all_bands" in of else F.col("site") == ALL
        two = top_n_per_group(counts, table, [F.desc("small"), total, *map(F.col, of)], 2)
        return two.groupBy(*table).agg(F.array_sort(F.collect_list(F.struct("rank", F.struct(*of).alias("of")))).alias(name))

    def other(name: str, own: Column) -> Column:
        return F.when(F.get(name, F.lit(0))["of"] == own, F.get(name, F.lit(1))["of"]).otherwise(F.get(name, F.lit(0))["of"])

    own_line, own_column = F.struct(*line), F.struct(*column)
    paired = (cells.where(small).join(partners(line, "lines"), table).join(partners(column, "columns"), table)
              .select(*table, own_line.alias("line"), own_column.alias("column"),
                      other("lines", own_line).alias("other_line"), other("columns", own_column).alias("other_column")))
    corners = F.array(*(F.struct(F.col(a).alias("line"), F.col(b).alias("column"))
                        for a in ("line", "other_line") for b in ("column", "other_column")))
    hidden = (paired.select(*table, F.explode(corners).alias("at"))
              .select(*table, "at.line.*", "at.column.*").distinct().withColumn("hidden", F.lit(True)))
    return cells.join(hidden, [*table, *line, *column], "left").select(
        *table, *line, *column, F.when(F.col("hidden").isNull(), F.col("doses")).alias("doses"))


def publishable_small_counts(admin: DataFrame) -> DataFrame:
    """Monthly doses per site and age band with all totals, small counts safely hidden."""
    return hide_small_counts(count_tables(admin))


def run_publishable_small_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return publishable_small_counts(Tables(spark, data_dir).administrations)
