"""Declared schemas of the input tables and a reader that enforces them.

Reading with a declared schema (instead of trusting whatever the files say)
keeps every job's types stable, lets Parquet prune columns and push filters,
and makes a drifted file fail loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampType()

AREAS = _schema(("area_code", S), ("area_name", S), ("macro_area", S), ("nuts2_code", S),
                ("stat_code", I))
BAND_RESIDENTS = _schema(("area_code", S), ("age_band", S), ("population", L), ("census_year", I))
RESIDENTS = _schema(("area_name", S), ("population", L), ("census_year", I))
SITES = _schema(("site_id", L), ("area_code", S), ("site_name", S), ("site_kind", S),
                ("opened_on", D), ("closed_on", D), ("notes", S))
ADMINISTRATIONS = _schema(
    ("admin_day", D), ("supplier", S), ("area_code", S), ("age_band", S),
    ("male_doses", L), ("female_doses", L), ("first_doses", L), ("second_doses", L),
    ("prior_infection", L), ("booster_doses", L), ("site_id", L), ("loaded_at", TS),
    ("batch_note", S), ("area_name", S))
DAILY_TOTALS = _schema(
    ("report_day", D), ("area_code", S), ("total", L), ("male", L), ("female", L),
    ("first_doses", L), ("second_doses", L), ("office_id", L), ("received_at", TS),
    ("area_name", S))
FEED_LINES = _schema(("source_file", S), ("line_no", L), ("line", S))
CELL_WRITES = _schema(("write_id", L), ("table_name", S), ("row_key", S), ("family", S),
                      ("qualifier", S), ("value", S), ("written_at", TS))

SCHEMAS: dict[str, T.StructType] = {
    "areas": AREAS,
    "residents": RESIDENTS,
    "band_residents": BAND_RESIDENTS,
    "sites": SITES,
    "administrations": ADMINISTRATIONS,
    "daily_totals": DAILY_TOTALS,
    "feed_lines": FEED_LINES,
    "cell_writes": CELL_WRITES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
