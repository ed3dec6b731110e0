"""Generic relational operators: ranges, keyed counts, joins, ranking, dedup.

Every operator is a plain ``DataFrame -> DataFrame`` function over column
names, so Catalyst sees one declarative plan: filters reach the Parquet scan,
unused columns are pruned, and aggregations run as partial + final hash
aggregates (map-side combine), which keeps a hot key from landing whole on
one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str
ROWS_PER_TASK = 500_000


def _c(col: ColumnLike) -> Column:
    return F.col(col) if isinstance(col, str) else col


def filter_date_range(df: DataFrame, day: str, start: str, end: str) -> DataFrame:
    """Rows whose ``day`` lies in [start, end], both inclusive (ISO dates)."""
    return df.where(F.col(day).between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def count_by_key(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key; repeated rows count and keys compare exactly."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def join_unit_counts(facts: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Attach a per-key count; facts whose key has no count drop out (inner join).

    ``counts`` has one row per key; while it is small the facts are not shuffled.
    """
    return facts.join(bounded_broadcast(counts), on=key, how="inner")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[ColumnLike],
                   name: str = "_latest") -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, all columns kept.

    Expressed as ``max_by`` over a struct of the whole row, so it aggregates
    partially on the map side: even a key holding a third of the table sends
    one record per map task through the shuffle.
    """
    other = [c for c in df.columns if c not in keys]
    order_struct = F.struct(*[_c(o) for o in order])
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in other]), order_struct).alias(name))
    return picked.select(*keys, *[F.col(f"{name}.{c}").alias(c) for c in other]).select(*df.columns)


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order``; ``rank_col`` numbers them 1..n.

    ``row_number() <= n`` is planned as a partial ``WindowGroupLimit`` before
    the shuffle, so only up to n rows per group and map task are moved.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def number_bounded_rows(df: DataFrame, order: Sequence[Column], name: str = "line_no") -> DataFrame:
    """Number rows 1..N in a global order, for small final reports.

    A global window runs in one task, so this is only used on results whose
    size is bounded by dimension sizes (months x areas, dates x bands x 5).
    """
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def spread_by_rows(df: DataFrame, keys: Sequence[str] = (), rows: int | None = None) -> DataFrame:
    """Deal rows by ``keys`` (default: all columns) to tasks of about ``ROWS_PER_TASK`` rows.

    For aggregates that keep nearly every row in memory: a larger table gets more tasks and
    not larger ones.  Later groups whose keys include ``keys`` need no other shuffle.
    ``rows`` saves the count where the number of rows is known.
    """
    return df.repartition((df.count() if rows is None else rows) // ROWS_PER_TASK + 1, *(keys or df.columns))


def distinct_rows(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One copy of every row, all columns compared and nulls equal; ``keys`` as in ``spread_by_rows``."""
    return spread_by_rows(df, keys).distinct()


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """rows, distinct_rows and repeated (= rows - distinct_rows) of one table.

    Count the copies of each distinct row, then add the copies up and count
    the groups.
    """
    copies = spread_by_rows(df).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (copies.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
                    (F.col("rows") - F.col("distinct_rows")).alias("repeated")))


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000,
                      max_chars: int = 1 << 27) -> DataFrame:
    """Broadcast-hint ``df`` only after checking its rows and the length of their text.

    Meant for dimension tables (areas, residents).  The check reads at most
    ``max_rows + 1`` rows; a larger input is returned unhinted, so the join
    falls back to a shuffle join (which AQE may still convert at runtime).
    """
    width = F.length(F.concat_ws("", *[F.col(c).cast("string") for c in df.columns]))
    rows, chars = (df.limit(max_rows + 1).select(width.alias("width"))
                   .agg(F.count(F.lit(1)), F.sum("width")).first())
    return F.broadcast(df) if rows <= max_rows and (chars or 0) <= max_chars else df


def with_neighbour(df: DataFrame, keys: Sequence[str], order: str, part: str, value: str,
                   name: str, following: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the row before (or after) in ``order`` within each key.

    ``part`` cuts a key's rows into runs of consecutive ``order`` values, such as
    the day of an instant.  Each run is sorted on its own and the runs are linked
    by one row each, so a key with a large share of all rows never lands in one task.
    """
    step = -1 if following else 1
    edge = (F.min_by if following else F.max_by)(value, order)
    edges = (df.groupBy(*keys, part).agg(edge.alias("_edge"))
             .withColumn("_edge", F.lag("_edge", step).over(Window.partitionBy(*keys).orderBy(part))))
    inside = F.lag(value, step).over(Window.partitionBy(*keys, part).orderBy(order))
    return (df.withColumn("_inside", inside).join(edges, [*keys, part])
            .withColumn(name, F.coalesce("_inside", "_edge")).drop("_inside", "_edge"))
