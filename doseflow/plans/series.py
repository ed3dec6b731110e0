"""Curves and shifts of daily doses: level shifts, uptake that never falls, forecast ranges.

Each job first sums the rows per day; only those sums, one per day of the calendar, meet
in the task that fits a series.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from doseflow.functions.calendar import next_month_start
from doseflow.functions.numeric import safe_ratio
from doseflow.operators.series import LineCosts, median_line, redrawn_forecasts, rising_fit, split_into_lines
from doseflow.operators.relational import distinct_rows, filter_date_range
from doseflow.plans.activity import row_doses
from doseflow.plans.coverage import TARGET_DAY, WINDOW_END as REPORTS_END, WINDOW_START as REPORTS_START
from doseflow.plans.forecasts import next_month_forecasts, window_daily_female_doses
from doseflow.sources.tables import Tables

LEAST_DAYS = 14
DRAWS, SEED, LEAST_RANGE_DAYS = 2000, 1, 10


def dealt(df: DataFrame, keys: list[str]) -> DataFrame:
    """The rows by key in as many tasks as a shuffle has: series are small, but take time to fit."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def every_day(daily: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    """One row per key and day from the key's first to its last day; missing days have value 0."""
    days = daily.groupBy(*keys).agg(F.explode(F.sequence(F.min(day), F.max(day))).alias(day))
    return days.join(daily, [*keys, day], "left").fillna(0, [value])


def dose_level_shifts(admin: DataFrame, least_days: int = LEAST_DAYS) -> DataFrame:
    """(area_code, first_day, last_day, level, pace, jump): stretches of steady growth per area.

    The stretches fit the daily doses best with as few splits as the noise allows: each
    split must save more than three times the variance of day-to-day changes, times the
    logarithm of the number of days.  ``level`` and ``pace`` are the stretch's line on its
    first day and per day, ``jump`` how far it starts from where the stretch before leads.
    """
    daily = row_doses(admin).groupBy("area_code", "admin_day").agg(F.sum("doses").alias("doses"))

    def split(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("admin_day")
        doses, n = part["doses"].to_numpy(dtype=np.int64), len(part)
        noise = float((np.diff(doses).astype(float) ** 2).sum()) / (2 * max(n - 1, 1))
        starts = split_into_lines(doses, least_days, 3 * noise * math.log(n))
        ends = [*starts[1:], n]
        lines = LineCosts(doses)
        fits = [[float(v) for v in lines.fit(a, b)[1:]] for a, b in zip(starts, ends)]
        jumps = [None] + [level - (before[0] + before[1] * (start - start_before)) for before, (level, _), start_before, start
                          in zip(fits, fits[1:], starts, starts[1:])]
        days = part["admin_day"].to_numpy()
        return pd.DataFrame({"area_code": part["area_code"].iloc[0], "first_day": days[starts],
                             "last_day": days[np.array(ends) - 1], "level": [f[0] for f in fits],
                             "pace": [f[1] for f in fits], "jump": jumps})

    return every_day(daily, ["area_code"], "admin_day", "doses").groupBy("area_code").applyInPandas(
        split, "area_code string, first_day date, last_day date, level double, pace double, jump double")


def monotone_uptake(admin: DataFrame, band_residents: DataFrame) -> DataFrame:
    """(area_code, age_band, admin_day, given, fitted, uptake): cumulative doses that never fall.

    Resent rows count once, and band 16-19 as 12-19.  ``given`` follows negative corrections
    down; ``fitted`` is the nearest curve that does not.  ``uptake`` relates it to residents.
    """
    pair = ["area_code", "age_band"]
    band = F.when(F.col("age_band") == "16-19", "12-19").otherwise(F.col("age_band"))
    daily = (row_doses(distinct_rows(admin)).withColumn("age_band", band)
             .groupBy(*pair, "admin_day").agg(F.sum("doses").alias("given")))
    so_far = Window.partitionBy(*pair).orderBy("admin_day")
    curve = every_day(daily, pair, "admin_day", "given").withColumn("given", F.sum("given").over(so_far))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("admin_day")
        return part.assign(fitted=rising_fit(part["given"].to_numpy()))

    fitted = curve.select(*pair, "admin_day", "given").groupBy(*pair).applyInPandas(
        fit, "area_code string, age_band string, admin_day date, given long, fitted double")
    people = band_residents.groupBy(*pair).agg(F.max("population").alias("population"))
    return fitted.join(people, pair, "left").select(
        *pair, "admin_day", "given", "fitted", safe_ratio("fitted", "population").alias("uptake"))


def forecast_intervals(admin: DataFrame, draws: int = DRAWS, seed: int = SEED) -> DataFrame:
    """(target_day, age_band, area, n, forecast, low, high): next-month forecasts with a 90 % range.

    The range shows how far a forecast depends on its days: the observed days are redrawn
    ``draws`` times with random weights and fitted again.  Groups of fewer than ten days have
    none.  The draws depend only on the seed and the group, so reruns agree.
    """
    group = ["target_day", "age_band", "area"]

    def redraw(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("before")
        key = part[group].iloc[0]
        low = high = None
        if len(part) >= LEAST_RANGE_DAYS:
            found = redrawn_forecasts(part["before"].to_numpy(float), part["female_doses"].to_numpy(float), draws,
                                      [seed, zlib.crc32("|".join(map(str, key)).encode())])
            low, high = np.quantile(found, [0.05, 0.95])
        return pd.DataFrame([[*key, low, high]], columns=[*group, "low", "high"])

    target = next_month_start("admin_day")
    days = window_daily_female_doses(admin).select(
        target.alias("target_day"), "age_band", "area", F.datediff("admin_day", target).alias("before"), "female_doses")
    ranges = dealt(days, group).groupBy(*group).applyInPandas(
        redraw, "target_day date, age_band string, area string, low double, high double")
    return next_month_forecasts(admin).join(ranges, group, "left")


def robust_area_trend(daily: DataFrame, start: str = REPORTS_START, end: str = REPORTS_END,
                      target: str = TARGET_DAY) -> DataFrame:
    """(area, n, slope, forecast): the trend of reported doses that a few wrong reports can't distort.

    The slope is the median over all pairs of reports, the forecast the median of what the
    slope leaves, at ``target``.  Both are null if all reports are of one day.  Equal reports
    are counted first, so an area brings its days times their different totals to its task,
    not its reports.
    """
    before = F.datediff("report_day", F.lit(target).cast("date"))
    points = (filter_date_range(daily, "report_day", start, end).where(F.col("total").isNotNull())
              .groupBy(F.col("area_name").alias("area"), before.alias("day"), "total").agg(F.count(F.lit(1)).alias("copies")))

    def fit(part: pd.DataFrame) -> pd.DataFrame:
        day, total, copies = (part[c].to_numpy(np.int64) for c in ("day", "total", "copies"))
        slope, forecast = median_line(day, total, copies) or (None, None)
        return pd.DataFrame({"area": part["area"].iloc[:1], "n": copies.sum(), "slope": slope, "forecast": forecast})

    return dealt(points, ["area"]).groupBy("area").applyInPandas(fit, "area string, n long, slope double, forecast double")


def run_robust_area_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return robust_area_trend(Tables(spark, data_dir).daily_totals)


def run_dose_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dose_level_shifts(Tables(spark, data_dir).administrations)


def run_monotone_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return monotone_uptake(t.administrations, t.band_residents)


def run_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_intervals(Tables(spark, data_dir).administrations)
