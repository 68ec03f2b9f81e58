"""Gold views kept as stored tables and refreshed after a load.

Above a terabyte of silver, views that are computed on every read cost more than
tables.  A refresh reads only those years of silver that the load touches:
leaders, trend and concentration of a year depend on that year alone, and growth
also on the year before.  Emerging makes follow from the stored growth table, which
has one row for each make and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marqlake import session
from marqlake.operators import gold
from marqlake.sources import tables

BY_YEAR = {
    "market_leaders": gold.market_leaders,
    "monthly_trend": gold.monthly_trend,
    "brand_concentration": gold.brand_concentration,
}


class GoldTables:
    """The five gold views over silver, stored under ``folder`` by year."""

    def __init__(self, spark: SparkSession, folder: str, cutoff: int = gold.DEFAULT_EMERGING_CUTOFF) -> None:
        self.spark, self.folder, self.cutoff = spark, folder, cutoff

    def read(self, name: str) -> DataFrame:
        rows = self.spark.read.parquet(f"{self.folder}/{name}")
        return rows.withColumn("year", F.col("year").cast("long"))

    def _replace(self, name: str, rows: DataFrame) -> None:
        """Replace the years that ``rows`` has; the others stay as they are."""
        years = rows.hint("rebalance", "year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        years.partitionBy("year").parquet(f"{self.folder}/{name}")

    def refresh(self, silver: DataFrame, years: DataFrame) -> None:
        """Bring all tables up to date with silver, which has changed in the given
        years (one column, Year)."""
        following = years.union(years.select(F.col("Year") + 1)).distinct()
        for name, view in BY_YEAR.items():
            self._replace(name, view(silver.join(years, "Year", "left_semi")))
        needed = following.union(following.select(F.col("Year") - 1)).distinct()
        grown = gold.yoy_growth(silver.join(needed, "Year", "left_semi"))
        self._replace("yoy_growth", grown.join(following.withColumnRenamed("Year", "year"), "year", "left_semi"))
        self._replace("emerging_brands", gold.emerging_from_growth(self.read("yoy_growth"), self.cutoff))

    def changed_leaders(self, silver: DataFrame, years: DataFrame) -> DataFrame:
        """What a refresh will change in the published units and ranks."""
        new = gold.market_leaders(silver.join(years, "Year", "left_semi"))
        new = new.select("year", "make", F.col("total_units").alias("new_units"), F.col("ranking").alias("new_ranking"))
        old = self.read("market_leaders").select("year", "make", F.col("total_units").alias("old_units"), F.col("ranking").alias("old_ranking"))
        same = F.col("old_units").eqNullSafe(F.col("new_units")) & F.col("old_ranking").eqNullSafe(F.col("new_ranking"))
        return new.join(old, ["year", "make"], "left").where(~same).select("year", "make", "old_units", "new_units", "old_ranking", "new_ranking")


def refresh_gold_tables(spark: SparkSession, tables_dir: str, since: str = "20241201") -> DataFrame:
    """Store the gold tables of all loads before ``since`` (a run date), refresh them
    with the later ones, and return the leaders whose units or rank changed."""
    run = session.run_dir(spark, "gold")
    silver = tables.bronze_history(spark, tables_dir)
    earlier, later = silver.where(F.col("ingestion_date") < since), silver.where(F.col("ingestion_date") >= since)
    stored = GoldTables(spark, f"{run}/tables")
    stored.refresh(earlier, earlier.select("Year").distinct())
    later.select("Year").distinct().write.parquet(f"{run}/years")
    years = spark.read.parquet(f"{run}/years")
    stored.changed_leaders(silver, years).write.parquet(f"{run}/changes")
    stored.refresh(silver, years)
    return spark.read.parquet(f"{run}/changes")


REFRESH_GOLD_TABLES_SQL = """
WITH n AS (SELECT Year AS year, Make AS make, SUM(Quantity) AS u, RANK() OVER (PARTITION BY Year ORDER BY SUM(Quantity) DESC) AS r
           FROM bronze_history GROUP BY 1, 2),
o AS (SELECT Year AS year, Make AS make, SUM(Quantity) AS u, RANK() OVER (PARTITION BY Year ORDER BY SUM(Quantity) DESC) AS r
      FROM bronze_history WHERE ingestion_date < '{since}' GROUP BY 1, 2)
SELECT n.year, n.make, CAST(o.u AS BIGINT) AS old_units, CAST(n.u AS BIGINT) AS new_units, o.r AS old_ranking, n.r AS new_ranking
FROM n LEFT JOIN o ON n.year = o.year AND n.make = o.make WHERE o.u IS DISTINCT FROM n.u OR o.r IS DISTINCT FROM n.r
"""
