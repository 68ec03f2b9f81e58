"""The history of the lookup table: which figures each key showed, from which load
to which.

Figures that are still valid and figures that were replaced are kept apart.  A new
load adds to the replaced ones and writes the valid ones anew, which are as many as
the lookup table has keys; older history is never read or written again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marqlake import session
from marqlake.functions.keys import year_month
from marqlake.operators import sketches
from marqlake.operators.keyed import KEY
from marqlake.sources import tables
from marqlake.streaming.versioned import VersionedTable

COLUMNS = [f.name for f in tables.LOOKUP_HISTORY.fields]


def intervals(current: DataFrame, bronze: DataFrame) -> DataFrame:
    """Carry the valid figures (``valid_to`` NULL) on through the loads in ``bronze``.

    A load shows a key's greatest (Quantity, Pct).  It ends the interval before it
    only if the figures differ, NULL being equal to NULL.  Each load is one row for
    each key before the window, however often it repeats."""
    figures = F.max(F.struct("Quantity", "Pct")).alias("figures")
    loads = bronze.select(F.col("Make").alias("manufacturer"), year_month("Year", "Month").alias("year_month"), F.col("batch_id").alias("valid_from"), "Quantity", "Pct")
    shown = loads.groupBy(*KEY, "valid_from").agg(figures)
    shown = shown.unionByName(current.select(*KEY, "valid_from", F.struct("Quantity", "Pct").alias("figures")))
    by_load = Window.partitionBy(*KEY).orderBy("valid_from")
    first = F.row_number().over(by_load) == 1
    changes = shown.withColumn("changed", first | ~F.col("figures").eqNullSafe(F.lag("figures").over(by_load))).where("changed")
    return changes.withColumn("valid_to", F.lead("valid_from").over(by_load)).select(*KEY, "valid_from", "valid_to", "figures.*")


class LookupHistory:
    """The stored history under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self.valid = VersionedTable(f"{folder}/valid", tables.LOOKUP_HISTORY)

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], tables.LOOKUP_HISTORY)

    def add(self, bronze: DataFrame, label: str) -> None:
        """Add loads that are later than all before.

        What they replace goes to a folder of its own, which counts once the new
        version of the valid figures is complete, so a broken run can be repeated."""
        latest = self.valid.latest(self.spark)
        found = intervals(self._empty() if latest is None else latest, bronze)
        found.write.mode("overwrite").parquet(f"{self.folder}/added/{label}")
        found = self.spark.read.schema(tables.LOOKUP_HISTORY).parquet(f"{self.folder}/added/{label}")
        self.valid.update(self.spark, label, lambda last: found.where("valid_to is null"))

    def rows(self) -> DataFrame:
        labels = self.valid.labels(self.spark)
        if not labels:
            return self._empty()
        replaced = self.spark.read.schema(tables.LOOKUP_HISTORY).parquet(*(f"{self.folder}/added/{label}" for label in labels))
        return replaced.where("valid_to is not null").unionByName(self.valid.latest(self.spark)).select(*COLUMNS)


def as_of(history: DataFrame, batch: int) -> DataFrame:
    """What the lookup table showed after a load."""
    valid = (F.col("valid_from") <= batch) & (F.col("valid_to").isNull() | (F.col("valid_to") > batch))
    return history.where(valid).select(*KEY, "Quantity", "Pct")


def lookup_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the history of all loads but those of the last run date, and add these."""
    bronze = tables.bronze_history(spark, tables_dir)
    last = bronze.where(F.col("ingestion_date") == F.lit(bronze.agg(F.max("ingestion_date")).first()[0])).agg(F.min("batch_id")).first()[0]
    history = LookupHistory(spark, session.run_dir(spark, "history"))
    history.add(bronze.where(F.col("batch_id") < F.lit(last)), "earlier")
    history.add(bronze.where(F.col("batch_id") >= F.lit(last)), "latest")
    return history.rows()


LOOKUP_HISTORY_SQL = """
WITH s AS (SELECT Make AS manufacturer, CAST(Year AS VARCHAR) || '-' || LPAD(CAST(Month AS VARCHAR), 2, '0') AS year_month,
                  batch_id, arg_max({'q': Quantity, 'p': Pct}, (Quantity, Pct IS NOT NULL, Pct)) AS f
           FROM bronze_history GROUP BY 1, 2, 3),
c AS (SELECT *, LAG(f) OVER k AS before, ROW_NUMBER() OVER k AS n FROM s WINDOW k AS (PARTITION BY manufacturer, year_month ORDER BY batch_id))
SELECT manufacturer, year_month, batch_id AS valid_from,
       LEAD(batch_id) OVER (PARTITION BY manufacturer, year_month ORDER BY batch_id) AS valid_to, f.q AS Quantity, f.p AS Pct
FROM c WHERE n = 1 OR f.q IS DISTINCT FROM before.q OR f.p IS DISTINCT FROM before.p
"""


def active_makes_trailing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The makes reported within the last week, month and year of every run date.

    Each run date's summary is stored once, in a folder of its own date; a new date
    adds only its own."""
    folder = session.run_dir(spark, "daily-makes")
    sketches.daily_makes(tables.bronze_history(spark, tables_dir)).write.partitionBy("ingestion_date").parquet(folder)
    daily = spark.read.schema("rows long, makes binary, ingestion_date string").parquet(folder)
    return sketches.trailing_makes(daily)
