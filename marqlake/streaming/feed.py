"""Structured Streaming jobs over the landing folder of delivered feed files.

A landing record is one feed row together with its file's facts
(``file_id``, ``landed_at``, ``header``, ``source``), as a CSV reader writes
them when a file lands.  Each job reads the folder as a file stream with a
checkpoint, so a restart skips files already processed, and writes through
``foreachBatch`` in a replay-safe way:

* rows go into a ``stream_batch`` sub-partition named by the stream and the
  epoch, written with dynamic partition overwrite, so a replayed epoch
  replaces its own files instead of adding copies;
* the lookup table is kept in hash buckets, of which an epoch rewrites those it
  touches (``streaming.versioned``).

Gating is the batch gate (``functions.contract``), so the streamed result
equals the batch ingest over the same files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marqlake.functions import contract
from marqlake.functions.keys import batch_id, utc_date_key
from marqlake.operators import gate, gold, keyed
from marqlake.sources import lake, tables
from marqlake.streaming.versioned import BucketedTable, epoch_label, query_id, read_partials, write_partial

log = logging.getLogger("marqlake.streaming")

OPEN_FILES = 100  # of a write task

LANDED = T.StructType(
    list(tables.FEED_ROWS.fields)
    + [
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
        T.StructField("source", T.StringType()),
    ]
)

DELIVERY_STATE = T.StructType(
    list(tables.OPERATIONAL.fields[:2])
    + [
        T.StructField("fresh", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
    ]
    + list(tables.OPERATIONAL.fields[2:])
)

METRICS = T.StructType(
    [
        T.StructField("ingestion_date", T.StringType()),
        T.StructField("rejected_count", T.LongType()),
        T.StructField("quantity_errors", T.LongType()),
        T.StructField("make_errors", T.LongType()),
        T.StructField("year_errors", T.LongType()),
        T.StructField("month_errors", T.LongType()),
    ]
)


def read_landed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 50) -> DataFrame:
    """The landing folder as a stream, oldest files first."""
    return (
        spark.readStream.schema(LANDED)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def annotate_landed(landed: DataFrame) -> DataFrame:
    """Gate landing records: typed values, errors, run date and batch number."""
    with_facts = landed.withColumn("ingestion_date", utc_date_key("landed_at")).withColumn(
        "batch_id", batch_id("landed_at", "file_id")
    )
    return contract.annotate(with_facts)


def _tag(df: DataFrame, stream: str, epoch: int) -> DataFrame:
    return df.withColumn("stream_batch", F.lit(f"{stream}-{epoch:012d}"))


def _overwrite(df: DataFrame, path: str, rows: int) -> None:
    """Write by run date.  Rows are dealt out by it first, so that the number of files
    grows with the run dates and not with the tasks that gated them."""
    with lake.open_files(df.sparkSession, OPEN_FILES):
        (
            lake.dealt_by(df, "ingestion_date", rows)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("ingestion_date", "stream_batch")
            .parquet(path)
        )


def write_gated(annotated: DataFrame, bronze_path: str | None, quarantine_path: str, stream: str, epoch: int) -> dict:
    """Write one epoch's valid rows to bronze and rejects to the quarantine;
    returns the epoch's counts.  A side with no rows writes nothing.

    Without bronze only the rejects are kept between counting and writing."""
    processed = annotated.count()
    kept = (gate.gated_columns(annotated) if bronze_path else gate.rejected_rows(annotated)).persist()
    try:
        valid = kept.where("valid").count() if bronze_path else processed - kept.count()
        counts = {"epoch": epoch, "processed": processed, "valid": valid, "quarantined": processed - valid}
        if bronze_path and valid:
            _overwrite(_tag(gate.valid_rows(kept), stream, epoch), bronze_path, valid)
        if counts["quarantined"]:
            rejected = gate.rejected_rows(kept) if bronze_path else kept
            _overwrite(_tag(rejected, stream, epoch), quarantine_path, counts["quarantined"])
    finally:
        kept.unpersist()
    log.info("gate epoch %s: %s", epoch, counts)
    return counts


def start_ingest(
    landed: DataFrame, bronze_path: str, quarantine_path: str, checkpoint: str, stream: str = "ingest"
) -> StreamingQuery:
    """Gate files as they land into bronze and the quarantine, both
    partitioned by ingestion_date; runs until the landed files are done."""

    def each(batch: DataFrame, epoch: int) -> None:
        write_gated(batch, bronze_path, quarantine_path, f"{stream}-{query_id(batch.sparkSession)}", epoch)

    return (
        annotate_landed(landed)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_lake_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Bronze written by the streaming ingest, without the epoch column."""
    schema = T.StructType(lake.BRONZE_LAKE.fields + [T.StructField("stream_batch", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*gate.VALID_COLUMNS)


def read_lake_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine written by the streaming jobs, without the epoch column."""
    schema = T.StructType(lake.QUARANTINE_LAKE.fields + [T.StructField("stream_batch", T.StringType())])
    return spark.read.schema(schema).parquet(path).select(*gate.QUARANTINE_COLUMNS)


def start_operational(
    landed: DataFrame,
    initial: DataFrame,
    table_root: str,
    quarantine_path: str,
    checkpoint: str,
    stream: str = "lookup",
) -> StreamingQuery:
    """Keep the lookup table current as files land: each epoch upserts its
    valid rows (latest landed file, then file_id, then line_no winning) into
    the buckets of their makes, starting from ``initial``; rejects go to the
    quarantine."""
    table = BucketedTable(table_root, DELIVERY_STATE, "manufacturer")
    table.start_from(keyed.prior_state(initial))

    def each(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch = gate.gated_columns(batch, "landed_at").persist()
        try:
            counts = write_gated(batch, None, quarantine_path, f"{stream}-{query_id(spark)}", epoch)
            valid = gate.valid_rows(batch, "landed_at")
            files = batch.select("file_id", "landed_at").distinct()
            table.update(
                valid.select("Make"),
                epoch_label(spark, epoch),
                lambda before: keyed.delivery_state(before, valid, files, counts["valid"]),
            )
        finally:
            batch.unpersist()

    return (
        annotate_landed(landed)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_lookup_state(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The newest lookup table written by ``start_operational``."""
    latest = BucketedTable(table_root, DELIVERY_STATE, "manufacturer").latest(spark)
    return None if latest is None else latest.select(*keyed.ITEM_COLUMNS)


def start_quality_metrics(landed: DataFrame, metrics_root: str, checkpoint: str) -> StreamingQuery:
    """Reject metrics per ingestion date.  Each epoch writes those of its own
    files, so late files count for their own run date."""

    def each(batch: DataFrame, epoch: int) -> None:
        write_partial(gold.quality_metrics(contract.fence(batch).where("not valid")), metrics_root, epoch)

    return annotate_landed(landed).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()


def start_quarantine(landed: DataFrame, quarantine_path: str, checkpoint: str, stream: str = "quarantine") -> StreamingQuery:
    """Write the rejects of landing files to the quarantine as they land."""

    def each(batch: DataFrame, epoch: int) -> None:
        write_gated(batch, None, quarantine_path, f"{stream}-{query_id(batch.sparkSession)}", epoch)

    return (
        annotate_landed(landed)
        .writeStream.foreachBatch(each)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_quality_metrics(spark: SparkSession, metrics_root: str) -> DataFrame:
    """The metrics written by ``start_quality_metrics``, added up."""
    counts = [f.name for f in METRICS.fields if f.name != "ingestion_date"]
    return read_partials(spark, metrics_root, METRICS).groupBy("ingestion_date").agg(*(F.sum(c).alias(c) for c in counts))
