"""Least-squares trends and forecasts per group.

A fit is reduced to the mergeable sums n, Σx, Σy, Σx², Σxy, so it runs as an
ordinary partial + final aggregate.  Truncated forecasts use the exact integer
intercept (see :func:`doseflow.functions.numeric.exact_intercept`); untruncated
slope and intercept come from Spark's ``regr_slope`` / ``regr_intercept``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doseflow.functions.calendar import month_start, next_month_start
from doseflow.functions.numeric import exact_intercept, trend_sums


def linear_trend(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """(keys, n, slope, intercept) of the unweighted least-squares line per group.

    slope and intercept are null when all x are equal (e.g. one point).
    """
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(F.col(y).cast("double"), F.col(x).cast("double")).alias("slope"),
        F.regr_intercept(F.col(y).cast("double"), F.col(x).cast("double")).alias("intercept"),
    )


def exact_forecast(df: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """(keys, n, sy, forecast) with forecast the exact truncated value at x = 0."""
    sums = df.groupBy(*keys).agg(*trend_sums(x, y))
    return sums.select(*keys, "n", "sy", exact_intercept().alias("forecast"))


def with_next_month_axis(df: DataFrame, day: str) -> DataFrame:
    """Add month, target_day (first day of next month) and x = day - target_day."""
    return (df.withColumn("month", month_start(day))
              .withColumn("target_day", next_month_start(day))
              .withColumn("x", F.datediff(F.col(day), F.col("target_day"))))


def forecast_next_month(daily: DataFrame, keys: Sequence[str], day: str, value: str,
                        min_days: int = 1) -> DataFrame:
    """Per (month, keys): the exact truncated forecast for the next month's first day.

    Each month is fitted on its observed days only (missing days are not
    filled); groups with fewer than ``min_days`` observed days are dropped.
    ``daily`` must hold one row per (day, keys).
    """
    axis = with_next_month_axis(daily, day)
    fitted = exact_forecast(axis, ["month", "target_day", *keys], "x", value)
    if min_days > 1:
        fitted = fitted.where(F.col("n") >= min_days)
    return fitted


def forecast_at_date(points: DataFrame, keys: Sequence[str], day: str, value: str,
                     target: str) -> DataFrame:
    """Per group: n, total = Σy and the exact truncated forecast at ``target``.

    Every row is its own point (rows of one day are not summed first).
    """
    axis = points.withColumn("x", F.datediff(F.col(day), F.lit(target).cast("date")))
    return (exact_forecast(axis, keys, "x", value)
            .withColumnRenamed("sy", "total"))
