"""Synthetic sales and chaos rows for exercising the gate and the views.

Values are a pure function of a seed and the row key (``xxhash64``), so a
rerun with the same seed gives identical rows on any cluster layout.  The
distribution follows the mock source: a market of 8,000 to 15,000 units per
period, each make selling 100 to a third of the market, and the share
``100 * units / market`` rounded to two places (shares need not sum to 100).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marqlake.functions.keys import round2

MARKET_MIN, MARKET_MAX = 8000, 15000
QUANTITY_MIN = 100


def _uniform(low: F.Column | int, high: F.Column | int, *key: F.Column) -> F.Column:
    """An integer from low to high inclusive, fixed by the key."""
    low_c, high_c = F.lit(low) if isinstance(low, int) else low, F.lit(high) if isinstance(high, int) else high
    return low_c + F.pmod(F.xxhash64(*key), high_c - low_c + 1)


def synth_sales(periods: DataFrame, makes: DataFrame, seed: int = 42) -> DataFrame:
    """One row per (period, make).

    ``periods`` has Year and Month, ``makes`` has Make.  The periods are
    attached to every make as an array (a period list is bounded by twelve
    per calendar year), so the product is an explode, not a join."""
    seeded = F.lit(seed)
    market = _uniform(MARKET_MIN, MARKET_MAX, seeded, F.lit("market"), F.col("p.Year"), F.col("p.Month"))
    listed = periods.select("Year", "Month").distinct().orderBy("Year", "Month").collect()
    period_array = F.array(*[F.struct(F.lit(r["Year"]).alias("Year"), F.lit(r["Month"]).alias("Month")) for r in listed])
    per_make = makes.select("Make").distinct().withColumn("p", F.explode(period_array))
    with_market = per_make.withColumn("market_units", market)
    quantity = _uniform(
        QUANTITY_MIN,
        F.floor(F.col("market_units") / 3).cast("long"),
        seeded,
        F.lit("units"),
        F.col("p.Year"),
        F.col("p.Month"),
        F.col("Make"),
    )
    return with_market.select(
        F.col("p.Year").alias("Year"),
        F.col("p.Month").alias("Month"),
        "Make",
        quantity.alias("Quantity"),
        "market_units",
    ).select(
        "Year",
        "Month",
        "Make",
        "Quantity",
        round2(F.col("Quantity") * 100.0 / F.col("market_units")).alias("Pct"),
        "market_units",
    )


def inject_faults(periods: DataFrame) -> DataFrame:
    """Two rows per distinct period as CSV text that the gate must reject:
    an empty make (500 units, 5.0 share) and a negative quantity for
    'GhostBrand' (-150 units, -1.5 share)."""
    p = periods.select(F.col("Year").cast("string").alias("Year"), F.col("Month").cast("string").alias("Month")).distinct()
    empty_make = p.select("Year", "Month", F.lit("").alias("Make"), F.lit("500").alias("Quantity"), F.lit("5.0").alias("Pct"))
    negative = p.select(
        "Year", "Month", F.lit("GhostBrand").alias("Make"), F.lit("-150").alias("Quantity"), F.lit("-1.5").alias("Pct")
    )
    return empty_make.unionByName(negative)


INJECT_FAULTS_SQL = """
WITH p AS (SELECT DISTINCT CAST(Year AS VARCHAR) AS Year, CAST(Month AS VARCHAR) AS Month FROM bronze_history)
SELECT Year, Month, '' AS Make, '500' AS Quantity, '5.0' AS Pct FROM p
UNION ALL
SELECT Year, Month, 'GhostBrand', '-150', '-1.5' FROM p
"""
