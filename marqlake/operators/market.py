"""Market reports built on the gold views: rankings, shares, concentration.

All reports read silver (every bronze row; repeats and restatements add up)
and compare makes exactly.  Per-group totals are joined back as a small
aggregate rather than computed with a window over a whole year or month, so
no single task has to hold a year's makes; adaptive execution broadcasts the
totals when their measured size allows.  Top-k reports end in
``orderBy(...).limit(n)`` (planned as ``TakeOrderedAndProject``) or in a
rank filter (planned with a map-side ``WindowGroupLimit``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marqlake.functions.keys import pct_of, round2
from marqlake.operators import gold


def year_leaders(silver: DataFrame, year: int = 2023, n: int = 10) -> DataFrame:
    """A year's leaders by rank, ties broken by make in binary order.

    Ranks within a year only depend on that year, so silver is filtered to
    it first and the filter reaches the Parquet scan."""
    one_year = silver.where(F.col("Year") == year)
    return gold.market_leaders(one_year).orderBy("ranking", "make").limit(n)


YEAR_LEADERS_SQL = """
SELECT * FROM ({leaders}) WHERE year = {year} ORDER BY ranking, make LIMIT {n}
""".replace("{leaders}", gold.MARKET_LEADERS_SQL)


def leaders_with_ties(silver: DataFrame, k: int = 10) -> DataFrame:
    """Every year's makes ranked k or better; ties at the cut are all kept."""
    return gold.market_leaders(silver).where(F.col("ranking") <= k)


LEADERS_WITH_TIES_SQL = "SELECT * FROM ({leaders}) WHERE ranking <= {k}".replace(
    "{leaders}", gold.MARKET_LEADERS_SQL
)


def year_growth_ranking(silver: DataFrame, year: int = 2023, n: int = 20) -> DataFrame:
    """A year's fastest-growing makes, unknown growth last.

    Growth needs only the year and the one before, so silver is filtered to
    both before aggregating."""
    two_years = silver.where(F.col("Year").isin(year - 1, year))
    return (
        gold.yoy_growth(two_years)
        .where(F.col("year") == year)
        .orderBy(F.desc_nulls_last("yoy_growth_pct"), "make")
        .limit(n)
    )


def growth_leaders_by_year(silver: DataFrame, n: int = 10) -> DataFrame:
    """The n fastest-growing makes of every year, with their position."""
    order = Window.partitionBy("year").orderBy(F.desc_nulls_last("yoy_growth_pct"), "make")
    return (
        gold.yoy_growth(silver)
        .withColumn("position", F.row_number().over(order).cast("long"))
        .where(F.col("position") <= n)
        .select("year", "position", "make", "total_units", "prev_year_units", "yoy_growth_pct")
    )


def top_emerging(silver: DataFrame, year: int = 2023, cutoff: int = 2015, n: int = 8) -> DataFrame:
    """A year's biggest emerging makes by units."""
    return (
        gold.emerging_brands(silver, cutoff)
        .where(F.col("year") == year)
        .orderBy(F.desc("total_units"), "make")
        .limit(n)
    )


def recent_trend(silver: DataFrame, n: int = 24) -> DataFrame:
    """The latest n months that have data, newest first."""
    return gold.monthly_trend(silver).orderBy(F.desc("year"), F.desc("month")).limit(n)


RECENT_TREND_SQL = "SELECT * FROM ({trend}) ORDER BY year DESC, month DESC LIMIT {n}".replace(
    "{trend}", gold.MONTHLY_TREND_SQL
)


def rank_changes(silver: DataFrame) -> DataFrame:
    """Each make's rank against its rank in the previous calendar year."""
    prev_year = Window.partitionBy("make").orderBy("year").rangeBetween(-1, -1)
    return (
        gold.market_leaders(silver)
        .select("year", "make", "ranking")
        .withColumn("prev_ranking", F.max("ranking").over(prev_year))
        .withColumn("rank_change", F.col("prev_ranking") - F.col("ranking"))
    )


RANK_CHANGES_SQL = """
WITH l AS ({leaders})
SELECT c.year, c.make, c.ranking, p.ranking AS prev_ranking, p.ranking - c.ranking AS rank_change
FROM l c LEFT JOIN l p ON c.make = p.make AND c.year = p.year + 1
""".replace("{leaders}", gold.MARKET_LEADERS_SQL)


def concentration_bands(silver: DataFrame) -> DataFrame:
    """Labels each year's HHI: competitive below 1500, moderate from 1500 to
    2500 inclusive, concentrated above."""
    hhi = F.col("hhi_index")
    band = (
        F.when(hhi < 1500, "competitive")
        .when(hhi <= 2500, "moderate")
        .when(hhi > 2500, "concentrated")
    )
    return gold.brand_concentration(silver).select("year", "hhi_index", band.alias("band"))


def concentration_change(silver: DataFrame) -> DataFrame:
    """Year-over-year change of the HHI and of the number of makes."""
    cur = gold.brand_concentration(silver).select("year", "hhi_index", "total_brands")
    prev = cur.select(
        (F.col("year") + 1).alias("year"),
        F.col("hhi_index").alias("prev_hhi_index"),
        F.col("total_brands").alias("prev_brands"),
    )
    return cur.join(prev, "year", "left").select(
        "year",
        "hhi_index",
        "total_brands",
        "prev_hhi_index",
        round2(F.col("hhi_index") - F.col("prev_hhi_index")).alias("hhi_change"),
        (F.col("total_brands") - F.col("prev_brands")).alias("brands_change"),
    )


def yearly_market_share(silver: DataFrame) -> DataFrame:
    """Each make's true share of its year's units."""
    yearly = gold.yearly_units(silver)
    totals = yearly.groupBy("year").agg(F.sum("total_units").alias("year_units"))
    return yearly.join(totals, "year").select(
        "year", "make", "total_units", pct_of("total_units", "year_units").alias("share_pct")
    )


YEARLY_MARKET_SHARE_SQL = """
WITH y AS (SELECT Year AS year, Make AS make, CAST(SUM(Quantity) AS BIGINT) AS total_units
           FROM bronze_history GROUP BY 1, 2)
SELECT year, make, total_units,
       total_units * 100.0 / NULLIF(SUM(total_units) OVER (PARTITION BY year), 0) AS share_pct
FROM y
"""


def _monthly_make_units(silver: DataFrame) -> DataFrame:
    return silver.groupBy(
        F.col("Year").alias("year"), F.col("Month").alias("month"), F.col("Make").alias("make")
    ).agg(F.sum("Quantity").alias("units"), F.sum("Pct").alias("reported_pct"))


def monthly_market_share(silver: DataFrame) -> DataFrame:
    """Each make's share of its month's units, next to the reported shares."""
    month_total = F.sum("units").over(Window.partitionBy("year", "month"))  # one row per make by now
    return _monthly_make_units(silver).select(
        "year", "month", "make", "units", pct_of("units", month_total).alias("share_pct"), "reported_pct"
    )


MONTHLY_MARKET_SHARE_SQL = """
WITH m AS (SELECT Year AS year, Month AS month, Make AS make, CAST(SUM(Quantity) AS BIGINT) AS units,
                  SUM(Pct) AS reported_pct
           FROM bronze_history GROUP BY 1, 2, 3)
SELECT year, month, make, units,
       units * 100.0 / NULLIF(SUM(units) OVER (PARTITION BY year, month), 0) AS share_pct, reported_pct
FROM m
"""


def monthly_leaders(silver: DataFrame) -> DataFrame:
    """The make(s) with the most units in each month; ties all kept."""
    monthly = _monthly_make_units(silver)
    best = monthly.groupBy("year", "month").agg(
        F.max("units").alias("best"), F.sum("units").alias("month_total")
    )
    return (
        monthly.join(best, ["year", "month"])
        .where(F.col("units") == F.col("best"))
        .select("year", "month", "make", "units", "month_total", pct_of("units", "month_total").alias("share_pct"))
    )


MONTHLY_LEADERS_SQL = """
WITH m AS (SELECT Year AS year, Month AS month, Make AS make, CAST(SUM(Quantity) AS BIGINT) AS units
           FROM bronze_history GROUP BY 1, 2, 3),
t AS (SELECT year, month, MAX(units) AS best, CAST(SUM(units) AS BIGINT) AS month_total FROM m GROUP BY 1, 2)
SELECT m.year, m.month, m.make, m.units, t.month_total, m.units * 100.0 / NULLIF(t.month_total, 0) AS share_pct
FROM m JOIN t USING (year, month) WHERE m.units = t.best
"""


ERROR_TYPES = ("rejected_count", "quantity_errors", "make_errors", "year_errors", "month_errors")


def error_summary(quarantine: DataFrame) -> DataFrame:
    """Total rejects and totals per error bucket over the whole quarantine,
    one row per bucket; an empty quarantine gives five zero rows."""
    totals = gold.quality_metrics(quarantine).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ERROR_TYPES]
    )
    return totals.unpivot([], list(ERROR_TYPES), "error_type", "count")


def concentration_series(silver: DataFrame, ascending: bool = False) -> DataFrame:
    """The HHI by year, newest first (oldest first when ``ascending``)."""
    order = F.asc("year") if ascending else F.desc("year")
    return gold.brand_concentration(silver).orderBy(order)


def reject_history(quarantine: DataFrame) -> DataFrame:
    """Reject metrics per run date, newest first."""
    return gold.quality_metrics(quarantine).orderBy(F.desc("ingestion_date"))
