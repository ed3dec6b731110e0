"""The physical plans are the ones intended: pushed filters, pruned columns, no Python UDFs."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from doseflow.operators import relational
from doseflow.plans import activity, curation, feed, forecasts, monthly, quality
from doseflow.sources.tables import Tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filters_reach_the_parquet_scan(spark, sf001):
    t = Tables(spark, sf001)
    text = plan(monthly.monthly_site_average(t.sites, t.daily_totals))
    assert "PushedFilters: [IsNotNull(report_day), GreaterThanOrEqual(report_day" in text
    assert "ReadSchema: struct<report_day:date,area_code:string,total:bigint,area_name:string>" \
        in text


def test_top_five_uses_a_partial_group_limit(spark, sf001):
    text = plan(forecasts.top_area_forecasts(Tables(spark, sf001).administrations))
    assert "WindowGroupLimit" in text


def test_no_python_in_batch_jobs(spark, sf001):
    t = Tables(spark, sf001)
    for df in [monthly.monthly_site_average(t.sites, t.daily_totals),
               forecasts.top_area_forecasts(t.administrations),
               activity.cumulative_area_doses(t.administrations),
               quality.validate_administrations(t.administrations, t.sites, t.areas)]:
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_small_sides_do_not_shuffle_the_facts(spark, sf001):
    t = Tables(spark, sf001)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in [monthly.daily_with_site_counts(t.daily_totals, t.sites), feed.feed_drop_headers(t.feed_lines)]:
            assert "BroadcastHashJoin" in plan(df) and "SortMergeJoin" not in plan(df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_backtest_reads_only_its_target_days(spark, sf001):
    text = plan(forecasts.forecast_backtest(Tables(spark, sf001).administrations))
    assert "In(admin_day, [2021-03-01,2021-04-01,2021-05-01,2021-06-01])" in text


def test_library_names_no_data_folder():
    root = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "doseflow")
    for folder, _, files in os.walk(root):
        for name in files:
            if name.endswith(".py"):
                with open(os.path.join(folder, name), encoding="utf-8") as fh:
                    assert os.environ["TEST_DATA_DIR"].rstrip("/") not in fh.read()


def test_larger_tables_get_more_tasks_to_remove_repeats(spark, sf0001, monkeypatch):
    monkeypatch.setattr(relational, "ROWS_PER_TASK", 500)
    admin = Tables(spark, sf0001).administrations.limit(6000).localCheckpoint()
    clean, _ = curation.curated_site_day_doses(admin.unionAll(admin))
    for rows in (quality.dedupe_administrations(admin.unionAll(admin)), clean):
        sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
        assert len(sizes) > 8 and max(sizes) < 1000
    assert quality.dedupe_administrations(admin.unionAll(admin)).count() == admin.distinct().count()
