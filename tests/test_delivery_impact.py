"""What each landed file changed equals the statement over all files, also when the
files land in parts and an epoch runs again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marqlake import session
from marqlake.operators import gate, keyed
from marqlake.sources import tables
from marqlake.streaming import feed as feed_stream
from marqlake.streaming import impact
from same_rows import assert_same_rows, canon, duck

SQL = keyed.delivery_impact_sql(gate.INGEST_FEED_BATCH_SQL)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_all_files_at_once(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    files = tables.feed_files(spark, tables_dir)
    valid = gate.valid_rows(gate.annotated_rows(tables.feed_rows(spark, tables_dir), files))
    assert_same_rows(keyed.delivery_impact(tables.operational_items(spark, tables_dir), valid, files), duck(tables_dir), SQL)


def test_files_in_two_parts_with_a_replay(spark, small_dir):
    run = session.run_dir(spark, "test-impact")
    files, initial = tables.feed_files(spark, small_dir), tables.operational_items(spark, small_dir)
    landed = files.drop("file_name").join(tables.feed_rows(spark, small_dir), "file_id", "left")
    micros = F.unix_micros("landed_at")
    cut = landed.agg(F.percentile(micros, 0.5)).first()[0]

    def start():
        stream = feed_stream.read_landed(spark, f"{run}/landing", 1000)
        impact.start_delivery_impact(stream, initial, f"{run}/lookup", f"{run}/report", f"{run}/ckpt").awaitTermination()

    for k, drop in enumerate((landed.where(micros <= cut), landed.where(micros > cut))):
        drop.write.mode("append").parquet(f"{run}/landing")
        start()
        commit = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{run}/ckpt/commits/{k}")
        assert commit.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(commit, False)
        start()  # without its commit the epoch runs again
    assert_same_rows(impact.read_delivery_impact(spark, f"{run}/report"), duck(small_dir), SQL)
    valid = gate.valid_rows(gate.annotated_rows(tables.feed_rows(spark, small_dir), files))
    want = keyed.upsert_by_delivery(initial, valid, files)
    assert canon(feed_stream.read_lookup_state(spark, f"{run}/lookup").collect()) == canon(want.collect())


def test_rows_that_know_their_landing_time_are_not_joined_again(spark, small_dir):
    files = tables.feed_files(spark, small_dir)
    valid = gate.valid_rows(gate.annotated_rows(tables.feed_rows(spark, small_dir), files), "landed_at")
    items = keyed.upsert_by_delivery(tables.operational_items(spark, small_dir), valid, files)
    assert items._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
