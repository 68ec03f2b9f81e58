"""Batch ingest: gate delivered feed rows into bronze and the quarantine.

The rows are gated once, and each side is appended to its folder partitioned
by run date.  A side with no rows writes nothing.  The writes go through Spark's committer, so a task lost with an
executor is re-run without leaving partial files behind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marqlake import session
from marqlake.operators import gate
from marqlake.sources import csv_feed, lake, tables


@dataclass(frozen=True)
class GateReport:
    """Counts of one gate run and where its two sides were written."""

    processed: int
    valid: int
    quarantined: int
    bronze_path: str
    quarantine_path: str


def gate_and_write(rows: DataFrame, files: DataFrame, bronze_path: str, quarantine_path: str) -> GateReport:
    """Gate ``rows`` (joined to their ``files``) and append both sides.

    The gate runs once, into a staging folder that both sides are written from.  A
    side without rows writes nothing."""
    spark = rows.sparkSession
    staged = session.run_dir(spark, "gated")
    gated = gate.gated_columns(gate.annotated_rows(rows, files))
    gated.write.partitionBy("valid").parquet(staged)
    gated = spark.read.schema(gated.schema).parquet(staged)
    counts = {row.valid: row["count"] for row in gated.groupBy("valid").count().collect()}
    valid, rejected = counts.get(True, 0), counts.get(False, 0)
    if valid:
        lake.append_partitioned(gate.valid_rows(gated.where("valid")), bronze_path, "ingestion_date", valid)
    if rejected:
        lake.append_partitioned(gate.rejected_rows(gated.where("not valid")), quarantine_path, "ingestion_date", rejected)
    return GateReport(valid + rejected, valid, rejected, bronze_path, quarantine_path)


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return lake.read_or_empty(spark, path, lake.BRONZE_LAKE).select(*gate.VALID_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return lake.read_or_empty(spark, path, lake.QUARANTINE_LAKE).select(*gate.QUARANTINE_COLUMNS)


def ingest(
    spark: SparkSession, tables_dir: str, out_dir: str, source: str | None = None
) -> tuple[GateReport, DataFrame]:
    """Gate the delivered files (optionally only those of one ``source``)
    into ``out_dir``/bronze and ``out_dir``/quarantine; returns the report
    and the bronze rows written."""
    files = tables.feed_files(spark, tables_dir)
    rows = tables.feed_rows(spark, tables_dir)
    if source is not None:
        files = files.where(files["source"] == source)
        rows = rows.join(files.select("file_id"), "file_id", "left_semi")
    report = gate_and_write(rows, files, f"{out_dir}/bronze", f"{out_dir}/quarantine")
    return report, read_bronze(spark, report.bronze_path)


def ingest_feed_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every delivered file; returns the valid rows appended to bronze."""
    report, bronze = ingest(spark, tables_dir, session.run_dir(spark, "ingest"))
    _log(spark, "ingest", report)
    return bronze


def backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Historical bootstrap: gate only the backfill deliveries."""
    report, bronze = ingest(spark, tables_dir, session.run_dir(spark, "backfill"), source="backfill")
    _log(spark, "backfill", report)
    return bronze


def quarantine_feed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate every delivered file; returns the quarantine as written."""
    report, _ = ingest(spark, tables_dir, session.run_dir(spark, "quarantine"))
    _log(spark, "quarantine", report)
    return read_quarantine(spark, report.quarantine_path)


GATED_FILES = "file_id long, processed long, valid long, quarantined long, units long"


def ingest_new(spark: SparkSession, files: DataFrame, lines: DataFrame, lake_dir: str) -> DataFrame:
    """Gate the CSV files that no run has gated and append their rows to the
    lake; returns one row of counts per new file.

    Gated files are recorded in the lake once both sides are written.  A run that
    follows an interrupted one leaves out the lines that the lake already holds."""
    runs = f"{lake_dir}/gated_files"
    known = spark.read.schema(GATED_FILES).parquet(f"{runs}/*") if lake.path_exists(spark, runs) else spark.createDataFrame([], GATED_FILES)
    new = files.where("gated_at is null").join(known, "file_id", "left_anti")
    lines = lines.join(new.select("file_id"), "file_id", "left_semi")
    headers = csv_feed.headers_of(lines).select("file_id", csv_feed.header_text(F.col("names")).alias("header"))
    new = new.join(headers, "file_id", "left").withColumn("source", F.lit(None).cast("string"))
    annotated = gate.annotated_rows(csv_feed.feed_rows_of(lines), new)
    key = ["ingestion_date", "file_id"]
    ids = gate.file_facts(new).select(*key)

    bronze, quarantine = f"{lake_dir}/bronze", f"{lake_dir}/quarantine"
    for side, read, path in ((gate.valid_rows, read_bronze, bronze), (gate.rejected_rows, read_quarantine, quarantine)):
        held = read(spark, path).join(ids, key, "left_semi").select(*key, "line_no").distinct()
        lake.append_partitioned(side(annotated).join(held, [*key, "line_no"], "left_anti"), path, "ingestion_date")

    valid = read_bronze(spark, bronze).join(ids, key, "left_semi").groupBy("file_id").agg(F.count("*").alias("valid"), F.sum("Quantity").alias("units"))
    rejected = read_quarantine(spark, quarantine).join(ids, key, "left_semi").groupBy("file_id").agg(F.count("*").alias("quarantined"))
    counts = ids.select("file_id").join(valid, "file_id", "left").join(rejected, "file_id", "left").na.fill(0)
    run = session.new_folder(runs)
    counts.select("file_id", (F.col("valid") + F.col("quarantined")).alias("processed"), "valid", "quarantined", "units").write.parquet(run)
    return spark.read.schema(GATED_FILES).parquet(run)


def ingest_new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly ingest of the delivered CSV files into a lake of its own."""
    files, lines = tables.csv_files(spark, tables_dir), tables.csv_lines(spark, tables_dir)
    return ingest_new(spark, files, lines, session.run_dir(spark, "new-files"))


def _log(spark: SparkSession, label: str, report: GateReport) -> None:
    logger = spark.sparkContext._jvm.org.apache.log4j.LogManager.getLogger("marqlake")
    logger.info(
        f"{label}: processed={report.processed} valid={report.valid} quarantined={report.quarantined}"
    )
