"""Streaming jobs end equal to their batch versions, across a restart and a
replayed epoch."""

from __future__ import annotations

from pyspark.sql import functions as F

from same_rows import canon
from marqlake import session
from marqlake.operators import gate, keyed
from marqlake.sources import tables
from marqlake.streaming import bronze as bronze_stream
from marqlake.streaming import feed as feed_stream
from marqlake.streaming import requests as request_stream
from marqlake.streaming.versioned import BucketedTable, VersionedTable


def _land_in_two_halves(df, order_col, landing, start):
    cut = df.approxQuantile(order_col, [0.5], 0.0)[0]
    for part in (df.where(F.col(order_col) <= cut), df.where(F.col(order_col) > cut)):
        part.write.mode("append").parquet(landing)
        start().awaitTermination()


def _landed(spark, small_dir):
    files = tables.feed_files(spark, small_dir).select("file_id", "landed_at", "header", "source")
    return tables.feed_rows(spark, small_dir).join(files, "file_id").withColumn("t", F.unix_micros("landed_at"))


def test_stream_ingest_equals_batch_after_restart(spark, small_dir):
    run = session.run_dir(spark, "test-stream-ingest")
    landed = _landed(spark, small_dir)
    _land_in_two_halves(
        landed.drop("t").withColumn("t", F.unix_micros("landed_at")),
        "t",
        f"{run}/landing",
        lambda: feed_stream.start_ingest(
            feed_stream.read_landed(spark, f"{run}/landing"), f"{run}/bronze", f"{run}/quarantine", f"{run}/ckpt"
        ),
    )
    files = tables.feed_files(spark, small_dir)
    annotated = gate.annotated_rows(tables.feed_rows(spark, small_dir), files)
    assert canon(feed_stream.read_lake_bronze(spark, f"{run}/bronze").collect()) == canon(gate.valid_rows(annotated).collect())
    assert canon(feed_stream.read_lake_quarantine(spark, f"{run}/quarantine").collect()) == canon(
        gate.rejected_rows(annotated).collect()
    )


def test_replayed_epoch_overwrites(spark, small_dir):
    run = session.run_dir(spark, "test-replay")
    batch = feed_stream.annotate_landed(_landed(spark, small_dir).drop("t"))
    for _ in range(2):
        feed_stream.write_gated(batch, f"{run}/bronze", f"{run}/quarantine", "replay", 0)
    assert feed_stream.read_lake_bronze(spark, f"{run}/bronze").count() == batch.where("valid").count()


def test_stream_lookup_equals_batch_upsert(spark, small_dir):
    run = session.run_dir(spark, "test-stream-lookup")
    initial = tables.operational_items(spark, small_dir)
    _land_in_two_halves(
        _landed(spark, small_dir),
        "t",
        f"{run}/landing",
        lambda: feed_stream.start_operational(
            feed_stream.read_landed(spark, f"{run}/landing"), initial, f"{run}/lookup", f"{run}/quarantine", f"{run}/ckpt"
        ),
    )
    files = tables.feed_files(spark, small_dir)
    valid = gate.valid_rows(gate.annotated_rows(tables.feed_rows(spark, small_dir), files))
    batch = keyed.upsert_by_delivery(initial, valid, files)
    assert canon(feed_stream.read_lookup_state(spark, f"{run}/lookup").collect()) == canon(batch.collect())


def test_request_counts_cover_late_rows(spark, small_dir):
    run = session.run_dir(spark, "test-stream-requests")
    requests = tables.lookup_requests(spark, small_dir)
    _land_in_two_halves(
        requests,
        "request_id",
        f"{run}/log",
        lambda: request_stream.start_lookup_counts(
            request_stream.read_request_stream(spark, f"{run}/log"), f"{run}/counts", f"{run}/ckpt"
        ),
    )
    want = requests.groupBy(F.date_trunc("hour", "requested_at").alias("hour"), "manufacturer").agg(
        F.count("*").alias("requests")
    )
    assert canon(request_stream.read_lookup_counts(spark, f"{run}/counts").collect()) == canon(want.collect())


def test_request_counts_do_not_depend_on_file_order_or_checkpoint(spark, small_dir):
    run = session.run_dir(spark, "test-stream-backlog")
    requests = tables.lookup_requests(spark, small_dir)
    requests.repartition(60).write.parquet(f"{run}/log")  # a backlog of 60 files of mixed times

    def start(log, checkpoint):
        stream = request_stream.read_request_stream(spark, f"{run}/{log}")
        request_stream.start_lookup_counts(stream, f"{run}/counts", f"{run}/{checkpoint}").awaitTermination()

    start("log", "one")
    assert request_stream.read_lookup_counts(spark, f"{run}/counts").agg(F.sum("requests")).first()[0] == requests.count()
    requests.write.parquet(f"{run}/more")
    start("more", "two")
    assert request_stream.read_lookup_counts(spark, f"{run}/counts").agg(F.sum("requests")).first()[0] == 2 * requests.count()


def test_new_checkpoint_keeps_earlier_rows(spark, small_dir):
    run = session.run_dir(spark, "test-stream-checkpoints")
    landed = _landed(spark, small_dir).drop("t")
    bronze = tables.bronze_history(spark, small_dir)
    initial = tables.operational_items(spark, small_dir)
    for k in range(2):
        landed.where(F.col("file_id") % 2 == k).write.parquet(f"{run}/landing{k}")
        stream = feed_stream.read_landed(spark, f"{run}/landing{k}")
        feed_stream.start_ingest(stream, f"{run}/bronze", f"{run}/quarantine", f"{run}/gate{k}").awaitTermination()
        bronze.where(F.col("batch_id") % 2 == k).write.parquet(f"{run}/batches{k}")
        stream = bronze_stream.read_bronze_stream(spark, f"{run}/batches{k}")
        bronze_stream.start_serving_refresh(stream, initial, f"{run}/silver", f"{run}/lookup", f"{run}/refresh{k}").awaitTermination()
    valid = gate.valid_rows(gate.annotated_rows(tables.feed_rows(spark, small_dir), tables.feed_files(spark, small_dir)))
    assert canon(feed_stream.read_lake_bronze(spark, f"{run}/bronze").collect()) == canon(valid.collect())
    assert canon(bronze_stream.read_stream_silver(spark, f"{run}/silver").collect()) == canon(bronze.collect())
    want = keyed.upsert_by_batch(initial, bronze)
    assert canon(bronze_stream.read_stream_lookup(spark, f"{run}/lookup").collect()) == canon(want.collect())


def test_versioned_table_repeats_a_replayed_epoch(spark):
    table = VersionedTable(session.run_dir(spark, "test-versions"), tables.OPERATIONAL)
    assert table.latest(spark) is None

    def add(last):
        before = 0 if last is None else last.first()["Quantity"]
        return spark.createDataFrame([("A", "2020-01", before + 1, None, 1)], tables.OPERATIONAL)

    for label in ("a.0", "a.1", "a.1", "b.0"):  # a.1 is replayed, then a new checkpoint starts
        table.update(spark, label, add)
    assert table.latest(spark).first()["Quantity"] == 3


def test_bucketed_table_repeats_a_replayed_epoch(spark):
    table = BucketedTable(session.run_dir(spark, "test-buckets"), tables.OPERATIONAL, "manufacturer")
    assert table.latest(spark) is None
    touched = spark.createDataFrame([("A",)], "manufacturer string")

    def add(before):
        quantity = sum(row["Quantity"] for row in before.collect())
        return spark.createDataFrame([("A", "2020-01", quantity + 1, None, 1)], tables.OPERATIONAL)

    for label in ("a.0", "a.1", "a.1", "b.0"):  # a.1 is replayed, then a new checkpoint starts
        table.update(touched, label, add)
    assert table.latest(spark).first()["Quantity"] == 3


def test_an_epoch_writes_only_the_buckets_of_its_makes(spark):
    root = session.run_dir(spark, "test-touched")
    table = BucketedTable(root, tables.OPERATIONAL, "manufacturer")
    items = [(f"make {k}", "2020-01", k, None, 1) for k in range(200)]
    table.start_from(spark.createDataFrame(items, tables.OPERATIONAL))
    files = lambda: spark.read.parquet(root).select("version", "bucket").distinct().collect()
    full = len(files())
    for k in range(4):
        bronze = spark.createDataFrame([("make 7", 2020, month, 1000 + k, None, 2 + k) for month in (1, 2)], "Make string, Year long, Month long, Quantity long, Pct double, batch_id long")
        table.update(bronze.select("Make"), f"a.{k}", lambda before: keyed.upsert_by_batch(before, bronze))
        # the newest bucket of that make and the one before it
        assert len(files()) == full + 1
    want = [item for item in items if item[0] != "make 7"] + [("make 7", f"2020-0{month}", 1003, None, 5) for month in (1, 2)]
    assert canon(table.latest(spark).collect()) == canon(want)


def test_a_gated_epoch_writes_one_file_for_each_run_date(spark, tmp_path, new_plans):
    landed = spark.range(400).repartition(4).selectExpr(
        "id as file_id", "1L as line_no", "'2024' as Year", "'3' as Month", "'Auremo' as Make",
        "if(id % 2 = 0, '5', 'x') as Quantity", "'1.5' as Pct", "cast(null as string) as bad_line",
        "timestamp'2024-03-01 12:00:00' + make_dt_interval(cast(id % 3 as int)) as landed_at",
        "'Year,Month,Make,Quantity,Pct' as header", "'api' as source",
    )
    counts = feed_stream.write_gated(feed_stream.annotate_landed(landed), f"{tmp_path}/bronze", f"{tmp_path}/quarantine", "s", 0)
    assert (counts["valid"], counts["quarantined"]) == (200, 200)
    for side in ("bronze", "quarantine"):
        assert len(list((tmp_path / side).rglob("part-*.parquet"))) == 3
    assert not any("Sort" in plan for plan in new_plans())  # sorting many rows would spill
