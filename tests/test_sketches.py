"""Approximate aggregates against brute force, and the synthetic generator's
ranges and determinism."""

from __future__ import annotations

import json
import math

from pyspark.sql import functions as F

from marqlake.operators import keyed, makes, serving, sketches, synth
from marqlake.sources import tables


def test_heavy_hitters_meet_their_bounds(spark, small_dir):
    requests = tables.lookup_requests(spark, small_dir)
    n = requests.count()
    exact = {r["manufacturer"]: r["c"] for r in requests.groupBy("manufacturer").agg(F.count("*").alias("c")).collect()}
    found = {r["manufacturer"]: r["requests"] for r in sketches.heavy_hitters(requests, "manufacturer").collect()}
    for name, count in exact.items():
        if count >= 0.01 * n:
            assert name in found
    for name, estimate in found.items():
        assert exact[name] >= 0.005 * n
        assert abs(estimate - exact[name]) <= 0.005 * n


def test_heavy_hitters_on_a_skewed_column(spark):
    # made-up values: one item holds a third of the rows, the rest are unique
    rows = [("hot",)] * 3000 + [(f"v{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "manufacturer string").repartition(6)
    found = {r["manufacturer"]: r["requests"] for r in sketches.heavy_hitters(df, "manufacturer").collect()}
    assert set(found) == {"hot"}
    assert abs(found["hot"] - 3000) <= 0.005 * 9000


def test_synthetic_sales_are_seeded_and_in_range(spark, small_dir):
    bronze = tables.bronze_history(spark, small_dir)
    periods = bronze.where(F.col("Month").between(1, 12)).select("Year", "Month")
    a = synth.synth_sales(periods, bronze.select("Make"), seed=7)
    b = synth.synth_sales(periods, bronze.select("Make"), seed=7)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, b.collect()))
    assert len(rows) == periods.distinct().count() * bronze.select("Make").distinct().count()
    for r in rows:
        assert 8000 <= r["market_units"] <= 15000
        assert 100 <= r["Quantity"] <= r["market_units"] // 3
        assert r["Pct"] == round(100 * r["Quantity"] / r["market_units"] + 1e-12, 2)
    per_period = {(r["Year"], r["Month"]) for r in rows}
    markets = {(r["Year"], r["Month"], r["market_units"]) for r in rows}
    assert len(markets) == len(per_period)


def test_chaos_rows_are_all_rejected(spark, small_dir):
    import datetime as dt

    faults = synth.inject_faults(tables.bronze_history(spark, small_dir))
    rows = faults.select(
        F.lit(1).cast("long").alias("file_id"),
        F.monotonically_increasing_id().alias("line_no"),
        "Year",
        "Month",
        "Make",
        "Quantity",
        "Pct",
        F.lit(None).cast("string").alias("bad_line"),
    )
    files = spark.createDataFrame([(1, "chaos.csv", "hourly", dt.datetime(2025, 1, 1), "Year,Month,Make,Quantity,Pct")], tables.FEED_FILES)
    from marqlake.operators import gate

    verdicts = gate.validate_feed_rows(rows, files)
    assert verdicts.where("valid").count() == 0
    errors = {tuple(r["errors"]) for r in verdicts.collect()}
    assert errors == {("Make:not_string",), ("Quantity:negative",)}


def test_documents_parse_and_hold_every_month(spark, small_dir):
    items = tables.operational_items(spark, small_dir)
    counts = {r["manufacturer"]: r["months"] for r in serving.manufacturer_list(items).collect()}
    for r in serving.manufacturer_documents(items).collect():
        doc = json.loads(r["document"])
        assert doc["manufacturer"] == r["manufacturer"] and doc["count"] == r["item_count"] == counts[r["manufacturer"]]
        months = [s["year_month"] for s in doc["sales"]]
        assert months == sorted(months)
        assert all("Pct" in s for s in doc["sales"])


def test_fold_removes_case_and_accents():
    assert makes.fold_text("Ǻuremo") == makes.fold_text("AUREMO") == "auremo"
    assert makes.fold_text("Kórsa") == "korsa"


def test_lookup_keys_match_year_month_padding(spark):
    # made-up bronze rows with a three-digit month, which keeps its first two
    rows = [(2020, 123, "X", 1, None, "20240101", 1), (2020, 3, "X", 2, 1.0, "20240101", 1)]
    items = keyed.operational_keys(spark.createDataFrame(rows, tables.BRONZE)).collect()
    assert sorted(r["year_month"] for r in items) == ["2020-03", "2020-12"]
