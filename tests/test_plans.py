"""Physical plans: filters and projections reach the Parquet scan, the gold
views run without Python, and wide operators pre-aggregate."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from marqlake.operators import gate, market, serving, watchlists
from marqlake.plans import feed, reports
from marqlake.sources import tables
from same_rows import assert_same_rows, duck


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_year_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(market.year_leaders(tables.bronze_history(spark, small_dir), 2023, 10))
    assert "PushedFilters: [IsNotNull(Year), EqualTo(Year,2023)]" in plan
    assert "TakeOrderedAndProject" in plan
    growth = _plan(market.year_growth_ranking(tables.bronze_history(spark, small_dir), 2023, 20))
    assert "In(Year, [2022,2023])" in growth


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.monthly_trend(spark, small_dir))
    assert "ReadSchema: struct<Year:bigint,Month:bigint,Make:string,Quantity:bigint>" in plan


def test_request_status_does_not_expand_items(spark, small_dir):
    status = serving.lookup_status(tables.lookup_requests(spark, small_dir), tables.operational_items(spark, small_dir))
    plan = _plan(status)
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_watchlist_trend_limits_each_make_first(spark, small_dir):
    plan = _plan(watchlists.watchlist_trend(tables.watchlists(spark, small_dir), tables.bronze_history(spark, small_dir)))
    assert "WindowGroupLimit" in plan


def test_watchlist_trend_orders_no_rows_for_each_list(spark, small_dir):
    plan = _plan(watchlists.watchlist_trend(tables.watchlists(spark, small_dir), tables.bronze_history(spark, small_dir)))
    per_list = [line for line in plan.splitlines() if "windowspecdefinition(list_id" in line]
    assert per_list and not any("quantity" in line for line in per_list)


def test_watchlist_elements_are_spread_over_tasks(spark, small_dir):
    overview = reports.watchlist_overview(spark, small_dir)
    assert overview.select(F.spark_partition_id()).distinct().count() > 1


def test_lines_of_a_file_are_shuffled_in_blocks(spark, small_dir, monkeypatch):
    plan = _plan(gate.content_prints(tables.feed_rows(spark, small_dir)))
    assert not re.search(r"hashpartitioning\([^)]*bad_line", plan)
    monkeypatch.setattr(gate, "BLOCK_LINES", 3)
    assert_same_rows(feed.resent_files(spark, small_dir), duck(small_dir), gate.RESENT_FILES_SQL)
