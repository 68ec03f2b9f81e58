"""Structured Streaming jobs that follow bronze as new batches are written.

Bronze is read as a file stream (new Parquet files as they are appended).
Nothing is dropped for lateness: a correction to an old month lands in the
month it belongs to, because every result is keyed by the sales period, not
by arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marqlake.operators import keyed
from marqlake.sources import tables
from marqlake.streaming.versioned import BucketedTable, epoch_label, read_partials, write_partial

MAKE_MONTH = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField("month", T.LongType()),
        T.StructField("make", T.StringType()),
        T.StructField("units", T.LongType()),
    ]
)


def read_bronze_stream(spark: SparkSession, bronze_dir: str, max_files_per_trigger: int = 20) -> DataFrame:
    """Bronze files as they are appended, oldest first."""
    return (
        spark.readStream.schema(tables.BRONZE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(bronze_dir)
    )


def start_serving_refresh(
    bronze: DataFrame,
    initial_items: DataFrame,
    silver_path: str,
    lookup_root: str,
    checkpoint: str,
    stream: str = "refresh",
) -> StreamingQuery:
    """Keep silver and the lookup table current with bronze.

    Each epoch writes its bronze rows into the Year partitions it touches,
    under a sub-partition named for the epoch (dynamic overwrite, so a
    replay replaces rather than repeats them), and upserts the lookup table
    (greatest (batch_id, Quantity, Pct) per key) in the buckets of its makes."""
    table = BucketedTable(lookup_root, tables.OPERATIONAL, "manufacturer")
    table.start_from(initial_items)

    def each(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        label = epoch_label(spark, epoch)
        batch = batch.persist()
        try:
            (
                batch.withColumn("stream_batch", F.lit(f"{stream}-{label}"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("Year", "stream_batch")
                .parquet(silver_path)
            )
            table.update(batch.select("Make"), label, lambda before: keyed.upsert_by_batch(before, batch))
        finally:
            batch.unpersist()

    return bronze.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(
        availableNow=True
    ).start()


def read_stream_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver written by ``start_serving_refresh``, in bronze's columns."""
    schema = T.StructType(tables.BRONZE.fields + [T.StructField("stream_batch", T.StringType())])
    return spark.read.schema(schema).parquet(silver_path).select(*[f.name for f in tables.BRONZE.fields])


def start_monthly_trend(bronze: DataFrame, state_root: str, checkpoint: str) -> StreamingQuery:
    """Write each epoch's units per (year, month, make).  The makes are kept, so
    that ``monthly_trend_from_state`` can count them exactly."""

    def each(batch: DataFrame, epoch: int) -> None:
        keys = [F.col(c).alias(c.lower()) for c in ("Year", "Month", "Make")]
        write_partial(batch.groupBy(*keys).agg(F.sum("Quantity").alias("units")), state_root, epoch)

    return bronze.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def monthly_trend_from_state(spark: SparkSession, state_root: str) -> DataFrame:
    return read_partials(spark, state_root, MAKE_MONTH).groupBy("year", "month").agg(
        F.sum("units").alias("total_market_units"), F.count_distinct("make").alias("active_brands")
    )


def read_stream_lookup(spark: SparkSession, lookup_root: str) -> DataFrame:
    """The newest lookup table written by ``start_serving_refresh``."""
    latest = BucketedTable(lookup_root, tables.OPERATIONAL, "manufacturer").latest(spark)
    return spark.createDataFrame([], tables.OPERATIONAL) if latest is None else latest
