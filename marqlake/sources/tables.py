"""Schemas of the lakehouse tables and readers for a folder of Parquet tables.

Each table is read with its declared schema, so nothing is inferred and a
column projection reaches the Parquet scan as a pruned ``ReadSchema``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEED_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("header", T.StringType()),
    ]
)

FEED_ROWS = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("Year", T.StringType()),
        T.StructField("Month", T.StringType()),
        T.StructField("Make", T.StringType()),
        T.StructField("Quantity", T.StringType()),
        T.StructField("Pct", T.StringType()),
        T.StructField("bad_line", T.StringType()),
    ]
)

BRONZE = T.StructType(
    [
        T.StructField("Year", T.LongType()),
        T.StructField("Month", T.LongType()),
        T.StructField("Make", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("Pct", T.DoubleType()),
        T.StructField("ingestion_date", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("Year", T.StringType()),
        T.StructField("Month", T.StringType()),
        T.StructField("Make", T.StringType()),
        T.StructField("Quantity", T.StringType()),
        T.StructField("Pct", T.StringType()),
        T.StructField("validation_errors", T.StringType()),
        T.StructField("ingestion_date", T.StringType()),
    ]
)

OPERATIONAL = T.StructType(
    [
        T.StructField("manufacturer", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("Pct", T.DoubleType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

LOOKUP_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("year_filter", T.StringType()),
        T.StructField("client", T.StringType()),
    ]
)

WATCHLISTS = T.StructType(
    [
        T.StructField("list_id", T.LongType()),
        T.StructField("owner", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("brands", T.ArrayType(T.StringType())),
        T.StructField("year", T.LongType()),
    ]
)

CSV_FILES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("gated_at", T.TimestampType()),
    ]
)

CSV_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

LOOKUP_HISTORY = T.StructType(
    [
        T.StructField("manufacturer", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("valid_from", T.LongType()),
        T.StructField("valid_to", T.LongType()),
        T.StructField("Quantity", T.LongType()),
        T.StructField("Pct", T.DoubleType()),
    ]
)

SCHEMAS = {
    "feed_files": FEED_FILES,
    "feed_rows": FEED_ROWS,
    "bronze_history": BRONZE,
    "quarantine_history": QUARANTINE,
    "operational_items": OPERATIONAL,
    "lookup_requests": LOOKUP_REQUESTS,
    "watchlists": WATCHLISTS,
    "csv_files": CSV_FILES,
    "csv_lines": CSV_LINES,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of the folder with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def feed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_files")


def feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_rows")


def bronze_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bronze_history")


def quarantine_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "quarantine_history")


def operational_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed lookup table, one row per (manufacturer, year_month)."""
    return read_table(spark, tables_dir, "operational_items")


def lookup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lookup_requests")


def watchlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlists")


def csv_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_files")


def csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_lines")
