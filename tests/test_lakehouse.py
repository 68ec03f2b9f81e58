"""Jobs that write: ingest, split, upserts, publishing, the quarantine table
and retention.  Each compares what it wrote with its DuckDB statement or
checks the law it promises."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from same_rows import assert_same_rows, close, duck
from marqlake import session
from marqlake.operators import gate, keyed
from marqlake.plans import ingest, lakehouse
from marqlake.sources import catalog, tables


def test_ingest_writes_both_sides_partitioned(spark, small_dir):
    out = session.run_dir(spark, "test-ingest")
    report, bronze = ingest.ingest(spark, small_dir, out)
    assert report.processed == report.valid + report.quarantined
    assert report.processed == tables.feed_rows(spark, small_dir).count()
    assert_same_rows(bronze, duck(small_dir), gate.INGEST_FEED_BATCH_SQL)
    assert_same_rows(ingest.read_quarantine(spark, report.quarantine_path), duck(small_dir), gate.QUARANTINE_FEED_ROWS_SQL)
    days = spark.read.parquet(report.bronze_path).select("ingestion_date").distinct().count()
    assert days == bronze.select("ingestion_date").distinct().count()


def test_empty_side_writes_nothing(spark, small_dir):
    out = session.run_dir(spark, "test-empty")
    rows = tables.feed_rows(spark, small_dir).where(F.col("bad_line").isNotNull())
    report = ingest.gate_and_write(rows, tables.feed_files(spark, small_dir), f"{out}/bronze", f"{out}/quarantine")
    assert report.valid == 0 and report.quarantined == rows.count()
    from marqlake.sources.lake import path_exists

    assert not path_exists(spark, f"{out}/bronze")


def test_split_twice_changes_nothing(spark, small_dir):
    bronze = tables.bronze_history(spark, small_dir)
    first = lakehouse.split(spark, bronze, tables.operational_items(spark, small_dir), session.run_dir(spark, "s1"))
    items = lakehouse.read_lookup(spark, first.lookup_path)
    assert_same_rows(items, duck(small_dir), keyed.SPLIT_BRONZE_SQL)
    assert items.count() == items.select("manufacturer", "year_month").distinct().count()
    silver = spark.table(lakehouse.SILVER_TABLE)
    assert silver.count() == bronze.count()
    second = lakehouse.split(spark, bronze, items, session.run_dir(spark, "s2"))
    again = lakehouse.read_lookup(spark, second.lookup_path)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, items.collect()), key=str)


def test_silver_year_filter_prunes_partitions(spark, small_dir):
    lakehouse.split(
        spark, tables.bronze_history(spark, small_dir), tables.operational_items(spark, small_dir), session.run_dir(spark, "s3")
    )
    plan = spark.table(lakehouse.SILVER_TABLE).where("Year = 2023")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Year" in plan


def test_feed_upsert_keeps_every_key(spark, small_dir):
    out = lakehouse.load_feed_to_operational(spark, small_dir)
    before = tables.operational_items(spark, small_dir).select("manufacturer", "year_month")
    assert before.join(out, ["manufacturer", "year_month"], "left_anti").count() == 0
    sql = keyed.load_feed_to_operational_sql(gate.INGEST_FEED_BATCH_SQL)
    assert_same_rows(out, duck(small_dir), sql)


def test_quarantine_table_finds_later_partitions(spark, small_dir):
    run = session.run_dir(spark, "test-quarantine")
    history = tables.quarantine_history(spark, small_dir)
    early = history.where(F.col("ingestion_date") < "20241101")
    lakehouse.load_quarantine(spark, early, run)
    n_early = spark.table(lakehouse.QUARANTINE_TABLE).count()
    late = history.where(F.col("ingestion_date") >= "20241101")
    late.write.mode("append").partitionBy("ingestion_date").parquet(f"{run}/quarantine")
    catalog.recover_partitions(spark, lakehouse.QUARANTINE_TABLE)
    assert n_early == early.count()
    assert spark.table(lakehouse.QUARANTINE_TABLE).count() == history.count()


def test_expiry_keeps_recent_partitions_and_is_repeatable(spark, small_dir):
    kept = lakehouse.expire_quarantine(spark, small_dir)
    assert_same_rows(kept, duck(small_dir), lakehouse.EXPIRE_QUARANTINE_SQL.format(as_of="2024-12-31", days=30))
    again = lakehouse.expire(kept, dt.date(2024, 12, 31), 30)
    assert again.count() == kept.count()


def test_expiry_deletes_its_files(spark, small_dir):
    kept = {f.split("ingestion_date=")[1][:8] for f in lakehouse.expire_quarantine(spark, small_dir).inputFiles()}
    folder = lakehouse.expire_quarantine(spark, small_dir).inputFiles()[0].split("/ingestion_date=")[0]
    left = {r["ingestion_date"] for r in spark.read.schema(tables.QUARANTINE).parquet(folder).select("ingestion_date").distinct().collect()}
    assert left == kept and min(left) > "20241201"


def test_daily_refresh_republishes_leaders(spark, small_dir):
    assert_same_rows(lakehouse.daily_refresh(spark, small_dir), duck(small_dir), lakehouse.DAILY_REFRESH_SQL)


def test_dedup_silver_one_row_per_period(spark, small_dir):
    assert_same_rows(lakehouse.dedup_silver(spark, small_dir), duck(small_dir), keyed.DEDUP_SILVER_SQL)
