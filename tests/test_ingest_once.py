"""Each delivery is gated once: copies are skipped within a batch, after a restart
and when an epoch is replayed."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from marqlake import session
from marqlake.operators import gate
from marqlake.sources import tables
from marqlake.streaming import feed as feed_stream
from marqlake.streaming import once
from same_rows import canon

HEADER = "Year,Month,Make,Quantity,Pct"
CONTENT = [("2020", "1", "Kia", "5", "1.0"), ("2020", "1", "Kia", "x", None)]


def _file(spark, file_id: int, day: int, rows=CONTENT, header=HEADER):
    """A made-up delivery of two lines, the second one faulty."""
    landed = datetime(2024, 1, 1) + timedelta(days=day)
    records = [(file_id, n, *row, None, landed, header, "hourly") for n, row in enumerate(rows, 2)]
    return spark.createDataFrame(records, feed_stream.LANDED)


def _run(spark, run: str) -> None:
    landed = feed_stream.read_landed(spark, f"{run}/landing", 1000)
    once.start_ingest_once(landed, f"{run}/bronze", f"{run}/quarantine", f"{run}/deliveries", f"{run}/ckpt").awaitTermination()


def test_copies_are_skipped_also_after_a_restart(spark):
    run = session.run_dir(spark, "test-once")
    first = _file(spark, 7, 0).union(_file(spark, 3, 1)).union(_file(spark, 4, 1, header=HEADER + ",Note"))
    late = _file(spark, 1, 900).union(_file(spark, 2, 901, CONTENT[:1]))
    for drop in (first, late):
        drop.write.mode("append").parquet(f"{run}/landing")
        _run(spark, run)
    assert sorted(r.file_id for r in feed_stream.read_lake_bronze(spark, f"{run}/bronze").collect()) == [2, 4, 7]
    assert sorted(r.file_id for r in feed_stream.read_lake_quarantine(spark, f"{run}/quarantine").collect()) == [4, 7]
    skipped = once.read_skipped_files(spark, f"{run}/deliveries").collect()
    assert sorted(map(tuple, skipped)) == [(1, 7, 2), (3, 7, 2)]


def test_a_replayed_epoch_changes_nothing(spark):
    run = session.run_dir(spark, "test-once-replay")
    for k in range(2):
        _file(spark, k, k).write.mode("append").parquet(f"{run}/landing")
        _run(spark, run)
        # without its commit the epoch runs again
        commits = f"{run}/ckpt/commits".removeprefix("file:")
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        fs = path(commits).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        assert fs.delete(path(f"{commits}/{k}"), False)
        _run(spark, run)
    assert [r.file_id for r in feed_stream.read_lake_bronze(spark, f"{run}/bronze").collect()] == [0]
    assert [tuple(r) for r in once.read_skipped_files(spark, f"{run}/deliveries").collect()] == [(1, 0, 2)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_delivered_files(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows, files = tables.feed_rows(spark, tables_dir), tables.feed_files(spark, tables_dir)
    run = session.run_dir(spark, "test-once-files")
    landed = rows.join(files.select("file_id", "landed_at", "header", "source"), "file_id")
    micros = F.unix_micros("landed_at")
    cut = landed.agg(F.percentile(micros, 0.5)).first()[0]
    for drop in (landed.where(micros <= cut), landed.where(micros > cut)):
        drop.write.mode("append").parquet(f"{run}/landing")
        _run(spark, run)

    contents: dict[int, set] = {}
    for row in rows.collect():
        contents.setdefault(row.file_id, set()).add(tuple(row[c] for c in gate.CONTENT))
    seen: dict = {}
    for file in files.orderBy("landed_at", "file_id").collect():
        if file.file_id in contents:
            seen.setdefault((file.header, frozenset(contents[file.file_id])), file.file_id)
    first = spark.createDataFrame([(f,) for f in seen.values()], "file_id long")
    annotated = gate.annotated_rows(rows.join(first, "file_id", "left_semi"), files)
    assert canon(feed_stream.read_lake_bronze(spark, f"{run}/bronze").collect()) == canon(gate.valid_rows(annotated).collect())
    assert canon(feed_stream.read_lake_quarantine(spark, f"{run}/quarantine").collect()) == canon(gate.rejected_rows(annotated).collect())
    assert once.read_skipped_files(spark, f"{run}/deliveries").count() == len(contents) - len(seen)
