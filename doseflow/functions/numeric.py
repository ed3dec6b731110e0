"""Numeric expressions: null-safe dose sums and the exact integer trend forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def null_as_zero_sum(*cols: Column | str) -> Column:
    """Row-wise sum in which a null counts as 0."""
    return reduce(lambda a, b: a + b, [F.coalesce(_c(c), F.lit(0)) for c in cols])


def trend_sums(x: Column | str, y: Column | str) -> list[Column]:
    """Aggregates n, Σx, Σy, Σx², Σxy of a least-squares fit, as 64-bit sums.

    They merge map-side (partial aggregation), so a fit over billions of
    points shuffles one small record per group and map task.
    """
    xc, yc = _c(x).cast("long"), _c(y).cast("long")
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(xc).alias("sx"),
        F.sum(yc).alias("sy"),
        F.sum(xc * xc).alias("sxx"),
        F.sum(xc * yc).alias("sxy"),
    ]


def exact_intercept(n: str = "n", sx: str = "sx", sy: str = "sy", sxx: str = "sxx",
                    sxy: str = "sxy") -> Column:
    """Value at x = 0 of the least-squares line, in exact integer arithmetic.

    forecast = (Σy·Σx² − Σx·Σxy) div (n·Σx² − (Σx)²), truncated toward zero,
    and 0 when the divisor is 0 (all x equal, e.g. a single point).  The
    products are taken in DECIMAL(38,0) so they cannot overflow 64 bits, and
    Spark's integral ``div`` truncates the exact quotient, so no floating
    point rounding can move the result by one.  Arguments are column names.
    """
    def w(name: str) -> str:
        return f"CAST(`{name}` AS {WIDE})"

    den = f"({w(n)} * {w(sxx)} - {w(sx)} * {w(sx)})"
    num = f"({w(sy)} * {w(sxx)} - {w(sx)} * {w(sxy)})"
    return F.expr(f"CASE WHEN {den} = 0 THEN CAST(0 AS BIGINT) "
                  f"ELSE CAST({num} div {den} AS BIGINT) END")


def truncating_div(num: str, den: str) -> Column:
    """``num div den`` on 64-bit integers, truncated toward zero; null when den is 0."""
    return F.expr(f"CASE WHEN `{den}` = 0 THEN CAST(NULL AS BIGINT) "
                  f"ELSE CAST(`{num}` AS BIGINT) div CAST(`{den}` AS BIGINT) END")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; null when den is 0 or null."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def truncate_to_long(col: Column | str) -> Column:
    """A double truncated toward zero as a 64-bit integer; NaN, infinities and null give 0."""
    c = _c(col).cast("double")
    finite = ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
    return F.when(c.isNotNull() & finite, c.cast("long")).otherwise(F.lit(0).cast("long"))
