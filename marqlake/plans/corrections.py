"""Jobs that put the lake right after the fact: take a load out again, replay the
quarantine under a more lenient contract, and give every make one spelling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marqlake import session
from marqlake.functions import contract
from marqlake.operators import gate, makes
from marqlake.plans import ingest, lakehouse
from marqlake.sources import catalog, lake, tables
from marqlake.streaming.versioned import VersionedTable

BRONZE_TABLE = "bronze"


def load_bronze(spark: SparkSession, bronze: DataFrame, out_dir: str) -> None:
    """Write bronze to ``out_dir`` by run date and register it as a table."""
    path = catalog.new_version(f"{out_dir}/bronze")
    lake.append_partitioned(bronze.select(*lakehouse.BRONZE_COLUMNS), path, "ingestion_date")
    catalog.register_table(spark, BRONZE_TABLE, path, tables.BRONZE, "ingestion_date")


def latest_batches(bronze: DataFrame) -> DataFrame:
    """The batches with rows of the latest run date."""
    last = bronze.agg(F.max("ingestion_date").alias("ingestion_date"))
    return bronze.join(last, "ingestion_date", "left_semi").select("batch_id").distinct()


def withdraw(spark: SparkSession, batches: DataFrame, items: DataFrame, out_dir: str) -> lakehouse.SplitResult:
    """Take batches (batch_id) out of the bronze table, silver and the lookup table.

    Only run dates with rows of these batches are written anew, and their
    partitions then point to the new files.  Silver and the lookup table are
    rebuilt from what is left, so a key goes back to its best other candidate and a
    key without one disappears.  Withdrawing the same batches again changes nothing."""
    bronze = spark.table(BRONZE_TABLE)
    batches.write.parquet(f"{out_dir}/withdrawn")
    batches = spark.read.parquet(f"{out_dir}/withdrawn")
    touched = bronze.join(batches, "batch_id", "left_semi").select("ingestion_date").distinct()
    rest = bronze.join(touched, "ingestion_date", "left_semi").join(batches, "batch_id", "left_anti")
    path = catalog.new_version(f"{out_dir}/bronze")
    lake.append_partitioned(rest.select(*lakehouse.BRONZE_COLUMNS), path, "ingestion_date")
    for row in touched.collect():  # run dates
        partition = f"PARTITION (ingestion_date = '{row.ingestion_date}')"
        folder = f"{path}/ingestion_date={row.ingestion_date}"
        change = f"{partition} SET LOCATION '{folder}'" if lake.path_exists(spark, folder) else f"DROP IF EXISTS {partition}"
        spark.sql(f"ALTER TABLE {BRONZE_TABLE} {change}")
    spark.catalog.refreshTable(BRONZE_TABLE)
    return lakehouse.split(spark, spark.table(BRONZE_TABLE), items.join(batches, "batch_id", "left_anti"), out_dir)


def withdraw_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Undo the load of the latest run date; returns the lookup table without it."""
    run = session.run_dir(spark, "withdraw")
    load_bronze(spark, tables.bronze_history(spark, tables_dir), run)
    batches = latest_batches(spark.table(BRONZE_TABLE))
    result = withdraw(spark, batches, tables.operational_items(spark, tables_dir), run)
    return lakehouse.read_lookup(spark, result.lookup_path)


WITHDRAW_LOAD_SQL = """
WITH gone AS (SELECT DISTINCT batch_id FROM bronze_history WHERE ingestion_date = (SELECT MAX(ingestion_date) FROM bronze_history)),
c AS (
  SELECT manufacturer, year_month, Quantity, Pct, batch_id FROM operational_items
  UNION ALL
  SELECT Make, CAST(Year AS VARCHAR) || '-' || LPAD(CAST(Month AS VARCHAR), 2, '0'), Quantity, Pct, batch_id FROM bronze_history),
w AS (SELECT manufacturer, year_month,
             arg_max({'q': Quantity, 'p': Pct, 'b': batch_id}, (batch_id, Quantity, Pct IS NOT NULL, Pct)) AS w
      FROM c WHERE batch_id NOT IN (SELECT batch_id FROM gone) GROUP BY 1, 2)
SELECT manufacturer, year_month, w.q AS Quantity, w.p AS Pct, w.b AS batch_id FROM w
"""


class DeadLetters:
    """A quarantine whose rows can move to bronze.

    The quarantine is kept in complete versions; it holds a month of rejects at
    most, so a version is small.  A replay first writes the recovered rows to a
    folder and then the version that lacks them, both under one label.  The rows
    count as bronze once that version is complete.  A run that breaks off before has
    changed nothing, and the next one writes the same folder again."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.quarantine = VersionedTable(f"{folder}/quarantine", lake.QUARANTINE_LAKE)

    def add(self, rejected: DataFrame, label: str) -> None:
        """Add rejected rows; the same label again replaces what it added."""
        self.quarantine.update(self.spark, label, lambda last: rejected if last is None else last.unionByName(rejected))

    def rows(self) -> DataFrame:
        rows = self.quarantine.latest(self.spark)
        return self.spark.createDataFrame([], lake.QUARANTINE_LAKE) if rows is None else rows

    def recovered(self) -> DataFrame:
        """All rows that have moved to bronze."""
        done = [f"{self.folder}/recovered/{label}" for label in self.quarantine.labels(self.spark) if label.startswith("replay-")]
        parts = [ingest.read_bronze(self.spark, path) for path in done]
        return reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], lake.BRONZE_LAKE).select(*gate.VALID_COLUMNS))

    def replay(self, files: DataFrame, leniency: contract.Leniency = contract.RELAXED) -> DataFrame:
        """Gate the quarantined rows again; returns those that pass now.

        ``files`` gives the rows' headers and batch numbers.  A malformed line has
        no cells and stays."""
        label = f"replay-{len(self.quarantine.labels(self.spark))}"
        facts = gate.file_facts(files).drop("ingestion_date")
        rows = self.rows().withColumnRenamed("validation_errors", "reasons").join(facts, "file_id", "left")
        rows = rows.withColumn("bad_line", F.when(F.col("reasons") == contract.MALFORMED_MESSAGE, F.lit("")))
        judged = contract.fence(contract.annotate(rows, leniency=leniency))
        path = f"{self.folder}/recovered/{label}"
        passed = gate.valid_rows(judged)
        passed.hint("rebalance", "ingestion_date").write.mode("overwrite").partitionBy("ingestion_date").parquet(path)
        rest = judged.where(~F.col("valid")).select(*(F.col("reasons").alias(c) if c == "validation_errors" else c for c in gate.QUARANTINE_COLUMNS))
        self.quarantine.update(self.spark, label, lambda last: rest)
        return ingest.read_bronze(self.spark, path)


def replay_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate all feed rows, then replay the rejects under the relaxed contract;
    returns the rows that this moved from the quarantine to bronze."""
    files = tables.feed_files(spark, tables_dir)
    letters = DeadLetters(spark, session.run_dir(spark, "replay"))
    letters.add(gate.rejected_rows(gate.annotated_rows(tables.feed_rows(spark, tables_dir), files)), "gate")
    return letters.replay(files)


def conformed_makes(silver: DataFrame) -> DataFrame:
    """For each make as written: its group's most frequent spelling and its own
    rows.  Names belong together if they differ in letter case and accents only; of
    equally frequent ones the first in binary order is taken."""
    names = silver.groupBy("Make").agg(F.count("*").alias("rows")).withColumn("folded", makes.fold_make("Make"))
    first = F.min_by("Make", F.struct(-F.col("rows"), F.col("Make"))).alias("conformed_make")
    chosen = names.groupBy("folded").agg(first)
    return names.join(chosen, "folded", "left").select(F.col("Make").alias("make"), "conformed_make", "rows")


def conform(silver: DataFrame, names: DataFrame) -> DataFrame:
    """Every row with its make in the conformed spelling.  Only names that change
    are joined."""
    changed = names.where("make != conformed_make").select(F.col("make").alias("Make"), "conformed_make")
    rows = silver.join(changed, "Make", "left")
    return rows.withColumn("Make", F.coalesce("conformed_make", "Make")).select(*silver.columns)


def conform_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver with one spelling for each make; returns the spellings."""
    run = session.run_dir(spark, "conform")
    bronze = tables.bronze_history(spark, tables_dir)
    conformed_makes(bronze).write.parquet(f"{run}/spellings")
    names = spark.read.parquet(f"{run}/spellings")
    lakehouse.publish_silver(spark, conform(bronze, names), run)
    return names
