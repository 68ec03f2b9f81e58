"""Reports over the raw feed: the gate's verdicts, per-file counts, error
codes, header problems, lateness, duplicate lines and re-sent files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marqlake.operators import gate, gold
from marqlake.sources import csv_feed, tables


def validate_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.validate_feed_rows(tables.feed_rows(spark, tables_dir), tables.feed_files(spark, tables_dir))


def gate_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.gate_run_summary(tables.feed_rows(spark, tables_dir), tables.feed_files(spark, tables_dir))


def error_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.error_code_counts(validate_feed_rows(spark, tables_dir))


def missing_columns_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.missing_columns_by_file(tables.feed_rows(spark, tables_dir), tables.feed_files(spark, tables_dir))


def late_rows_by_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = tables.feed_files(spark, tables_dir)
    annotated = gate.annotated_rows(tables.feed_rows(spark, tables_dir), files)
    return gate.late_rows_by_lag(gate.valid_rows(annotated))


def feed_quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    annotated = gate.annotated_rows(tables.feed_rows(spark, tables_dir), tables.feed_files(spark, tables_dir))
    return gold.quality_metrics(gate.rejected_rows(annotated))


def feed_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.feed_duplicates(tables.feed_rows(spark, tables_dir))


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gate.resent_files(tables.feed_rows(spark, tables_dir), tables.feed_files(spark, tables_dir))


def csv_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of all delivered CSV lines."""
    return csv_feed.feed_rows_of(tables.csv_lines(spark, tables_dir))


def csv_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed rows of all delivered CSV lines, where a quoted cell can go on in the next line."""
    return csv_feed.feed_records_of(tables.csv_lines(spark, tables_dir))
