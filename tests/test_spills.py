"""Steps whose memory must not grow with their rows sort few of them in a task."""

from __future__ import annotations

from pyspark.sql import functions as F

from marqlake import session
from marqlake.operators import keyed
from marqlake.sources import lake, tables


def test_rows_of_as_many_partitions_as_open_files_are_not_sorted(spark, spilled):
    out = session.run_dir(spark, "test-open-files")
    rows = spark.range(0, 12_000, 1, 1).withColumn("part", F.col("id") % 3)
    with lake.open_files(spark, 3):
        rows.write.partitionBy("part").parquet(out)
    assert spilled() == 0
    assert spark.read.parquet(out).count() == 12_000


def test_the_upsert_sorts_few_feed_rows_in_a_task(spark, spilled):
    valid = spark.range(0, 8_000, 1, 1).select(
        F.concat(F.lit("Make "), F.col("id") % 400).alias("Make"),
        F.lit(2025).cast("long").alias("Year"),
        F.lit(1).cast("long").alias("Month"),
        F.col("id").alias("Quantity"),
        F.lit(None).cast("double").alias("Pct"),
        F.timestamp_seconds(F.col("id")).alias("landed_at"),
        F.col("id").alias("file_id"),
        F.lit(2).cast("long").alias("line_no"),
        F.col("id").alias("batch_id"),
    )
    before = keyed.prior_state(spark.createDataFrame([("Make 0", "2025-01", 5, 1.0, 1), ("Old", "2025-01", 7, 2.0, 1)], tables.OPERATIONAL))
    got = keyed.delivery_state(before, valid, valid, 8_000).select("manufacturer", "Quantity").collect()
    assert spilled() == 0
    assert {tuple(r) for r in got} == {("Old", 7)} | {(f"Make {k}", 7_600 + k) for k in range(400)}
