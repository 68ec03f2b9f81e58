"""Readers and writers for the lake's own folders: bronze, quarantine,
silver and the lookup table.

Partitioned writes go through Spark's ``rebalance`` hint: adaptive execution
then cuts output partitions to an even size, splitting a huge run date or
year across several tasks and merging small ones, so neither a hot
partition value nor many small ones turn into one straggler task or
thousands of tiny files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BRONZE_LAKE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("Year", T.LongType()),
        T.StructField("Month", T.LongType()),
        T.StructField("Make", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("Pct", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("ingestion_date", T.StringType()),
    ]
)

QUARANTINE_LAKE = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("Year", T.StringType()),
        T.StructField("Month", T.StringType()),
        T.StructField("Make", T.StringType()),
        T.StructField("Quantity", T.StringType()),
        T.StructField("Pct", T.StringType()),
        T.StructField("validation_errors", T.StringType()),
        T.StructField("ingestion_date", T.StringType()),
    ]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet data under ``path``, or an empty frame when nothing was
    written there."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


SMALL_ROWS = 1_000_000


def dealt_by(df: DataFrame, column: str, rows: int | None = None) -> DataFrame:
    """Rows dealt out to tasks by ``column``, for evenly sized files partitioned by it.

    Give the number of ``rows`` if it is known: adaptive execution would merge few
    rows into one task, which then writes one partition after the other."""
    if rows is not None and rows < SMALL_ROWS:
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)
    return df.hint("rebalance", column)


@contextmanager
def open_files(spark: SparkSession, n: int) -> Iterator[None]:
    """Meanwhile a write task keeps the files of up to ``n`` partitions open, so it need
    not sort its rows by partition, which spills when they are many.  Only the rows of
    further partitions are sorted.  (Spark starts sorting with the last file that its
    setting allows, not after it.)"""
    writers = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(writers)
    spark.conf.set(writers, n + 1)
    try:
        yield
    finally:
        spark.conf.set(writers, before)


def append_partitioned(df: DataFrame, path: str, column: str, rows: int | None = None) -> None:
    """Append, partitioned by ``column`` (see ``dealt_by``)."""
    dealt_by(df, column, rows).write.mode("append").partitionBy(column).parquet(path)


def write_lookup_table(items: DataFrame, path: str) -> None:
    """Write the keyed lookup table clustered by manufacturer and sorted by
    year_month inside each file, so a lookup by manufacturer (and a
    year_month prefix) skips most row groups.

    A manufacturer holds at most one key per calendar month, so hashing on
    it cannot build a hot partition; unlike range partitioning it needs no
    sampling pass over the (possibly expensive) input."""
    (
        items.repartition("manufacturer")
        .sortWithinPartitions("manufacturer", "year_month")
        .write.mode("overwrite")
        .parquet(path)
    )


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job has written itself."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
