"""Export of results to row-keyed tables, the write-log upsert and its read-back.

Result rows become string cells (row key, family, qualifier, value).  Row
keys default to the full grain of each result (date, age band and area for
forecasts), so no two result rows share a key; ``export_key_collisions``
shows what a shorter key would lose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from doseflow.functions.render import long_text, render_members, shortest_double
from doseflow.operators.keyed import (keyed_cells, number_rows, row_view, scan_cells,
                                      upsert_cells, write_conflicts)
from doseflow.plans.clusters import ALGORITHMS, coverage_clusters
from doseflow.plans.coverage import area_coverage
from doseflow.plans.forecasts import (TOP_AREA_FORECASTS_REPORT_SQL, top_area_forecasts,
                                      top_area_forecasts_report)
from doseflow.plans.monthly import (MONTHLY_SITE_AVERAGE_REPORT_SQL, MONTHLY_SITE_AVERAGE_SQL,
                                    monthly_site_average, monthly_site_average_report)
from doseflow.session import dataset_dir
from doseflow.sinks import keyed, snapshots
from doseflow.sources.tables import CELL_WRITES, Tables

FAMILY = "Administrations"
CLUSTER_FAMILY = "Clusters"
UPSERTED_SCHEMA = T.StructType([CELL_WRITES[c] for c in
                                ["table_name", "row_key", "family", "qualifier", "value",
                                 "write_id", "written_at"]])


def keyed_cells_monthly(report: DataFrame) -> DataFrame:
    """One 'AVG Vaccinations' cell per monthly report row, keyed 'Month Area'."""
    return keyed_cells(report, ["month_label", "area"], FAMILY,
                       {"AVG Vaccinations": long_text("avg_vaccinations")})


def keyed_cells_forecasts(report: DataFrame) -> DataFrame:
    """'Age' and '#Vaccinations' cells per forecast report row, keyed 'Date Age Area'."""
    return keyed_cells(report, ["date_label", "age_band", "area"], FAMILY,
                       {"Age": F.col("age_band"), "#Vaccinations": long_text("forecast")})


def published_average_audit(cells: DataFrame, averages: DataFrame) -> DataFrame:
    """(row_key, published, expected, status): published monthly averages against newly computed ones.

    ``cells`` are the current cells of all keyed tables, ``averages`` the monthly site average.
    status is match, differs, missing (not published) or surplus (no longer backed by data).
    """
    published = scan_cells(cells, "monthly_site_average", FAMILY, "AVG Vaccinations").select(
        "row_key", F.struct("value").alias("p"))
    expected = keyed_cells(averages, ["month", "area"], FAMILY, {"AVG Vaccinations": "avg_per_site"}).select(
        "row_key", F.struct("value").alias("e"))
    status = (F.when(F.col("p").isNull(), "missing").when(F.col("e").isNull(), "surplus")
              .when(F.col("p.value").eqNullSafe(F.col("e.value")), "match").otherwise("differs"))
    return published.join(expected, "row_key", "full").select(
        "row_key", F.col("p.value").alias("published"), F.col("e.value").alias("expected"), status.alias("status"))


def replace_and_scan(spark: SparkSession, root: str,
                     tables: dict[str, tuple[list[str], DataFrame]]) -> DataFrame:
    """Drop, recreate and load each table, then scan all of them back with their names."""
    scans = []
    for name, (families, cells) in tables.items():
        keyed.replace_table(spark, root, name, families, cells)
        scans.append(keyed.scan_table(spark, root, name)
                     .select(F.lit(name).alias("table_name"), "row_key", "family", "qualifier",
                             "value"))
    out = scans[0]
    for s in scans[1:]:
        out = out.unionByName(s)
    return out


def cluster_cells(assignments: DataFrame) -> DataFrame:
    """'Clusters', 'Evaluation' and 'Processing Time' cells per (k, cluster), keyed 'k cluster'."""
    per_cluster = (assignments.groupBy("k", "cluster")
                   .agg(F.sort_array(F.collect_list(F.struct("coverage", "area"))).alias("_m"),
                        F.first("silhouette").alias("silhouette"),
                        F.first("fit_ms").alias("fit_ms"))
                   .withColumn("members", F.transform(
                       "_m", lambda m: F.struct(m["area"].alias("area"),
                                                m["coverage"].alias("coverage")))))
    return keyed_cells(per_cluster, ["k", "cluster"], CLUSTER_FAMILY, {
        "Clusters": render_members("members"),
        "Evaluation": shortest_double("silhouette"),
        "Processing Time": F.format_string("%.1f ms", F.col("fit_ms").cast("double")),
    })


def scan_by_column(spark: SparkSession, root: str,
                   columns: dict[str, list[tuple[str, str]]]) -> DataFrame:
    """Scan each (family, qualifier) column of each table back, in row-key order per column."""
    scans = [keyed.scan_table(spark, root, table, family, qualifier)
             .select(F.lit(table).alias("table_name"), "row_key", "family", "qualifier", "value")
             for table, cols in columns.items() for family, qualifier in cols]
    out = scans[0]
    for s in scans[1:]:
        out = out.unionByName(s)
    return out


# ---------------------------------------------------------------- runners


def _monthly_report(t: Tables) -> DataFrame:
    return monthly_site_average_report(monthly_site_average(t.sites, t.daily_totals))


def _forecast_report(t: Tables) -> DataFrame:
    return top_area_forecasts_report(top_area_forecasts(t.administrations))


def run_keyed_cells_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_cells_monthly(_monthly_report(Tables(spark, data_dir)))


def run_keyed_cells_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_cells_forecasts(_forecast_report(Tables(spark, data_dir)))


def run_keyed_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the two deterministic keyed tables and return the scan of both."""
    t = Tables(spark, data_dir)
    return replace_and_scan(spark, dataset_dir(spark, data_dir, "keyed"), {
        "monthly_site_average": ([FAMILY], keyed_cells_monthly(_monthly_report(t))),
        "top_area_forecasts": ([FAMILY], keyed_cells_forecasts(_forecast_report(t))),
    })


def run_publish_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the four result sets to keyed tables (replacing old ones), scan them by column.

    Tables: the monthly site average, the top-five forecasts, and one table per
    clustering algorithm keyed by 'k cluster'.
    """
    t = Tables(spark, data_dir)
    coverage = area_coverage(t.daily_totals, t.residents)
    tables = {
        "monthly_site_average": ([FAMILY], keyed_cells_monthly(_monthly_report(t))),
        "top_area_forecasts": ([FAMILY], keyed_cells_forecasts(_forecast_report(t))),
    }
    for algorithm in ALGORITHMS:
        sweep = coverage_clusters(coverage, algorithm)
        tables[f"coverage_clusters_{algorithm}"] = ([CLUSTER_FAMILY], cluster_cells(sweep))
    root = dataset_dir(spark, data_dir, "keyed")
    for name, (families, cells) in tables.items():
        keyed.replace_table(spark, root, name, families, cells)
    columns = {
        "monthly_site_average": [(FAMILY, "AVG Vaccinations")],
        "top_area_forecasts": [(FAMILY, "Age"), (FAMILY, "#Vaccinations")],
        **{f"coverage_clusters_{a}": [(CLUSTER_FAMILY, "Clusters"), (CLUSTER_FAMILY, "Evaluation"),
                                      (CLUSTER_FAMILY, "Processing Time")] for a in ALGORITHMS},
    }
    return scan_by_column(spark, root, columns)


def run_keyed_upsert_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the write log to the stored cells and return the cells after it.

    The merged cells are written as a new version of the store, never over the one
    being read; untouched cells stay.
    """
    store = dataset_dir(spark, data_dir, "tables", "keyed_cells")
    current = snapshots.read_latest(spark, store, UPSERTED_SCHEMA)
    snapshots.write_next(upsert_cells(current, Tables(spark, data_dir).cell_writes), store)
    return snapshots.read_latest(spark, store, UPSERTED_SCHEMA)


def _upserted(spark: SparkSession, data_dir: str) -> DataFrame:
    writes = Tables(spark, data_dir).cell_writes
    return upsert_cells(spark.createDataFrame([], UPSERTED_SCHEMA), writes)


def run_keyed_scan_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """The '#Vaccinations' column of the forecast table, numbered in row-key order."""
    cells = _upserted(spark, data_dir).where(
        (F.col("table_name") == "top_area_forecasts") & (F.col("family") == FAMILY)
        & (F.col("qualifier") == "#Vaccinations"))
    return number_rows(cells.select("row_key", "value"), ["row_key"]).select(
        "position", "row_key", "value")


def run_keyed_row_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return row_view(_upserted(spark, data_dir))


def run_cell_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_conflicts(Tables(spark, data_dir).cell_writes)


def run_published_average_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return published_average_audit(_upserted(spark, data_dir), monthly_site_average(t.sites, t.daily_totals))


# ---------------------------------------------------------------- reference SQL
# Independent statements of the same results in plain SQL (DuckDB dialect, tables
# as views under their names); tests compare the jobs above with them.

_LATEST_CELLS_CTE = """
latest AS (
  SELECT table_name, row_key, family, qualifier, value, write_id, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name, row_key, family, qualifier
                                 ORDER BY written_at DESC, write_id DESC) AS r
    FROM cell_writes) WHERE r = 1)
"""

KEYED_UPSERT_CELLS_SQL = "WITH " + _LATEST_CELLS_CTE + """
SELECT * REPLACE (written_at AT TIME ZONE 'UTC' AS written_at) FROM latest
"""

KEYED_SCAN_FAMILY_SQL = "WITH " + _LATEST_CELLS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY row_key) AS INTEGER) AS position, row_key, value
FROM latest
WHERE table_name = 'top_area_forecasts' AND family = 'Administrations'
  AND qualifier = '#Vaccinations'
"""

KEYED_ROW_VIEW_SQL = "WITH " + _LATEST_CELLS_CTE + """
SELECT table_name, row_key, map_from_entries(list({'k': family || ':' || qualifier, 'v': value}))
         AS cells,
       CAST(count(*) AS INTEGER) AS n_cells
FROM latest GROUP BY table_name, row_key
"""

CELL_WRITE_CONFLICTS_SQL = """
WITH m AS (SELECT table_name, row_key, family, qualifier, max(written_at) AS written_at
           FROM cell_writes GROUP BY ALL)
SELECT w.table_name, w.row_key, w.family, w.qualifier,
       w.written_at AT TIME ZONE 'UTC' AS written_at, count(*) AS writes,
       count(DISTINCT w.value) AS distinct_values, max(w.write_id) AS winner_id
FROM cell_writes w JOIN m USING (table_name, row_key, family, qualifier, written_at)
GROUP BY ALL HAVING count(*) >= 2
"""

KEYED_CELLS_MONTHLY_SQL = """
SELECT month_label || ' ' || area AS row_key, 'Administrations' AS family,
       'AVG Vaccinations' AS qualifier, CAST(avg_vaccinations AS VARCHAR) AS value
FROM (""" + MONTHLY_SITE_AVERAGE_REPORT_SQL + ")"

KEYED_CELLS_FORECASTS_SQL = """
WITH rep AS (""" + TOP_AREA_FORECASTS_REPORT_SQL + """)
SELECT date_label || ' ' || age_band || ' ' || area AS row_key, 'Administrations' AS family,
       'Age' AS qualifier, age_band AS value FROM rep
UNION ALL
SELECT date_label || ' ' || age_band || ' ' || area, 'Administrations', '#Vaccinations',
       CAST(forecast AS VARCHAR) FROM rep
"""

KEYED_TABLE_REPLACE_SQL = """
SELECT 'monthly_site_average' AS table_name, * FROM (""" + KEYED_CELLS_MONTHLY_SQL + """)
UNION ALL
SELECT 'top_area_forecasts', * FROM (""" + KEYED_CELLS_FORECASTS_SQL + ")"

PUBLISHED_AVERAGE_AUDIT_SQL = "WITH " + _LATEST_CELLS_CTE + """,
p AS (SELECT row_key, value FROM latest WHERE table_name = 'monthly_site_average'
      AND family = 'Administrations' AND qualifier = 'AVG Vaccinations'),
e AS (SELECT strftime(month, '%Y-%m-%d') || ' ' || area AS row_key, CAST(avg_per_site AS VARCHAR) AS value
      FROM (""" + MONTHLY_SITE_AVERAGE_SQL + """))
SELECT row_key, p.value AS published, e.value AS expected,
       CASE WHEN p.value = e.value THEN 'match' WHEN p.value IS NULL THEN 'missing'
            WHEN e.value IS NULL THEN 'surplus' ELSE 'differs' END AS status
FROM p FULL JOIN e USING (row_key)
"""
