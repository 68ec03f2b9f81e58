"""Gold views and market reports on a small hand-made history with a rank
tie, a skipped year, a zero prior year, a make that leaves and a repeated
key.  The rows are made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marqlake.operators import keyed, market, serving
from marqlake.sources import tables

ROWS = [
    (2014, 1, "Alpha", 60, 60.0, "20240101", 1),
    (2014, 1, "Beta", 30, 30.0, "20240101", 1),
    (2014, 1, "Gamma", 10, 10.0, "20240101", 1),
    (2015, 1, "Alpha", 50, 50.0, "20240101", 1),
    (2015, 1, "Beta", 50, 50.0, "20240101", 1),
    (2015, 1, "Nova", 0, 0.0, "20240101", 1),
    (2016, 1, "Alpha", 40, 40.0, "20240101", 1),
    (2016, 1, "Gamma", 20, 20.0, "20240101", 1),
    (2016, 1, "Nova", 40, 40.0, "20240101", 1),
    (2016, 2, "Alpha", 40, 100.0, "20240101", 1),
    (2016, 2, "Alpha", 60, 100.0, "20240102", 2),
]

LEADERS_AND_GROWTH = {
    (2014, "Alpha"): (60, 60.0, 1, None, None),
    (2014, "Beta"): (30, 30.0, 2, None, None),
    (2014, "Gamma"): (10, 10.0, 3, None, None),
    (2015, "Alpha"): (50, 50.0, 1, 60, -16.67),
    (2015, "Beta"): (50, 50.0, 1, 30, 66.67),
    (2015, "Nova"): (0, 0.0, 3, None, None),
    (2016, "Alpha"): (140, 240.0, 1, 50, 180.0),
    (2016, "Gamma"): (20, 20.0, 3, None, None),
    (2016, "Nova"): (40, 40.0, 2, 0, None),
}


@pytest.fixture(scope="module")
def silver(spark):
    return spark.createDataFrame(ROWS, tables.BRONZE)


def test_lookup_keys_and_kpis(spark, silver):
    items = keyed.operational_keys(silver)
    assert items.count() == 10
    alpha_feb = items.where((F.col("manufacturer") == "Alpha") & (F.col("year_month") == "2016-02")).first()
    assert alpha_feb["Quantity"] == 60
    kpi = serving.brand_kpis(items).where(F.col("manufacturer") == "Alpha").first()
    assert (kpi["total_units"], kpi["avg_share"], kpi["best_month"]) == (210, 62.5, "2014-01")


def test_operational_keys_are_unique(spark, small_dir):
    items = keyed.operational_keys(tables.bronze_history(spark, small_dir))
    assert items.count() == items.select("manufacturer", "year_month").distinct().count()


def test_top_k_reports_keep_ties_or_cut_them(silver):
    ties = market.leaders_with_ties(silver, 1).where(F.col("year") == 2015).collect()
    assert sorted(r["make"] for r in ties) == ["Alpha", "Beta"]
    top = market.year_leaders(silver, 2015, 1).collect()
    assert [r["make"] for r in top] == ["Alpha"]


def test_single_lookup_uses_prefix_and_pushes_filters(spark, small_dir):
    items = tables.operational_items(spark, small_dir)
    name = items.select("manufacturer").first()["manufacturer"]
    every = serving.lookup(items, name).collect()
    decade = serving.lookup(items, name, "201").collect()
    assert [r["year_month"] for r in every] == sorted(r["year_month"] for r in every)
    assert all(r["year_month"].startswith("201") for r in decade)
    assert len(decade) == sum(r["year_month"].startswith("201") for r in every)
    assert serving.lookup(items, name + " ").count() == 0
    plan = serving.lookup(items, name, "201")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(manufacturer," in plan and "StringStartsWith(y" in plan


def test_series_orders(spark, silver):
    years = [r["year"] for r in market.concentration_series(silver).collect()]
    assert years == [2016, 2015, 2014]
