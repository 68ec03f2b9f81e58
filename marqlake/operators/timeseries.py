"""Per-make monthly time series: rolling and year-to-date units, growth,
lifecycles, gaps, exits, seasonality and restatements.

Raw rows are first summed to one row per (make, year, month), which bounds
every later window partition by the number of calendar months a make has,
whatever its raw row count.  Only months 1 to 12 are periods; periods are
numbered consecutively (``year * 12 + month - 1``) so calendar gaps are
range frames, not row offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marqlake.functions.keys import pct_change, period_index, year_month


def monthly_units(silver: DataFrame) -> DataFrame:
    """Units per (make, year, month) over calendar months only, with the
    period number ``p``."""
    return (
        silver.where(F.col("Month").between(1, 12))
        .groupBy(F.col("Make").alias("make"), F.col("Year").alias("year"), F.col("Month").alias("month"))
        .agg(F.sum("Quantity").alias("month_units"))
        .withColumn("p", period_index("year", "month"))
    )


MONTHLY_UNITS_SQL = """
SELECT Make AS make, Year AS year, Month AS month, CAST(SUM(Quantity) AS BIGINT) AS month_units,
       Year * 12 + Month - 1 AS p
FROM bronze_history WHERE Month BETWEEN 1 AND 12 GROUP BY 1, 2, 3
"""


def rolling_twelve_month_units(silver: DataFrame) -> DataFrame:
    """Trailing twelve-calendar-month units at every month a make sold."""
    last_12 = Window.partitionBy("make").orderBy("p").rangeBetween(-11, 0)
    return monthly_units(silver).select(
        "make", "year", "month", "month_units", F.sum("month_units").over(last_12).alias("rolling_units")
    )


ROLLING_TWELVE_MONTH_UNITS_SQL = """
WITH m AS ({monthly})
SELECT make, year, month, month_units,
       CAST(SUM(month_units) OVER (PARTITION BY make ORDER BY p RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
            AS BIGINT) AS rolling_units
FROM m
""".replace("{monthly}", MONTHLY_UNITS_SQL)


def ytd_units(silver: DataFrame) -> DataFrame:
    """Year-to-date cumulative units at every month a make sold."""
    to_date = Window.partitionBy("make", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly_units(silver).select(
        "make", "year", "month", "month_units", F.sum("month_units").over(to_date).alias("ytd_units")
    )


YTD_UNITS_SQL = """
WITH m AS ({monthly})
SELECT make, year, month, month_units,
       CAST(SUM(month_units) OVER (PARTITION BY make, year ORDER BY month) AS BIGINT) AS ytd_units
FROM m
""".replace("{monthly}", MONTHLY_UNITS_SQL)


def mom_growth(silver: DataFrame) -> DataFrame:
    """Month-over-month growth against the previous calendar month."""
    prev_month = Window.partitionBy("make").orderBy("p").rangeBetween(-1, -1)
    return (
        monthly_units(silver)
        .withColumn("prev_month_units", F.max("month_units").over(prev_month))
        .select(
            "make",
            "year",
            "month",
            "month_units",
            "prev_month_units",
            pct_change("month_units", "prev_month_units").alias("mom_growth_pct"),
        )
    )


MOM_GROWTH_SQL = """
WITH m AS ({monthly})
SELECT c.make, c.year, c.month, c.month_units, p.month_units AS prev_month_units,
       ROUND(CAST(c.month_units - p.month_units AS DOUBLE) / NULLIF(p.month_units, 0) * 100, 2) AS mom_growth_pct
FROM m c LEFT JOIN m p ON c.make = p.make AND c.p = p.p + 1
""".replace("{monthly}", MONTHLY_UNITS_SQL)


def seasonality_index(silver: DataFrame) -> DataFrame:
    """Each calendar month's units against an average month (12 * units / total).

    The month totals have at most twelve rows, so the grand total is a
    window over that tiny result."""
    by_month = (
        silver.where(F.col("Month").between(1, 12))
        .groupBy(F.col("Month").alias("month"))
        .agg(F.sum("Quantity").alias("units"))
    )
    total = F.sum("units").over(Window.partitionBy(F.lit(1)))
    return by_month.select("month", "units", F.try_divide(F.col("units") * 12.0, total).alias("index"))


SEASONALITY_INDEX_SQL = """
WITH m AS (SELECT Month AS month, CAST(SUM(Quantity) AS BIGINT) AS units FROM bronze_history
           WHERE Month BETWEEN 1 AND 12 GROUP BY 1)
SELECT month, units, units * 12.0 / NULLIF(SUM(units) OVER (), 0) AS index FROM m
"""


def _period_text(p: F.Column) -> F.Column:
    return year_month(F.floor(p / 12).cast("long"), (p % 12 + 1).cast("long"))


def brand_lifecycle(silver: DataFrame) -> DataFrame:
    """First and last month sold, active months, gap months and units."""
    m = monthly_units(silver)
    life = m.groupBy("make").agg(
        F.min("p").alias("first_p"),
        F.max("p").alias("last_p"),
        F.count("*").alias("active_months"),
        F.sum("month_units").alias("total_units"),
    )
    return life.select(
        "make",
        _period_text(F.col("first_p")).alias("first_month"),
        _period_text(F.col("last_p")).alias("last_month"),
        "active_months",
        (F.col("last_p") - F.col("first_p") + 1 - F.col("active_months")).alias("gap_months"),
        "total_units",
    )


BRAND_LIFECYCLE_SQL = """
WITH m AS ({monthly}),
l AS (SELECT make, MIN(p) AS a, MAX(p) AS b, COUNT(*) AS active_months, SUM(month_units) AS total_units
      FROM m GROUP BY make)
SELECT make,
       CAST(a // 12 AS VARCHAR) || '-' || LPAD(CAST(a % 12 + 1 AS VARCHAR), 2, '0') AS first_month,
       CAST(b // 12 AS VARCHAR) || '-' || LPAD(CAST(b % 12 + 1 AS VARCHAR), 2, '0') AS last_month,
       CAST(active_months AS BIGINT) AS active_months, CAST(b - a + 1 - active_months AS BIGINT) AS gap_months,
       CAST(total_units AS BIGINT) AS total_units
FROM l
""".replace("{monthly}", MONTHLY_UNITS_SQL)


def missing_months(silver: DataFrame) -> DataFrame:
    """Calendar months strictly inside a make's lifetime with no row.

    Each period is compared with the make's next one, and only the gap
    between the two is expanded."""
    present = silver.where(F.col("Month").between(1, 12)).select(
        F.col("Make").alias("make"), period_index("Year", "Month").alias("p")
    ).distinct()
    following = F.lead("p").over(Window.partitionBy("make").orderBy("p"))
    gaps = present.withColumn("next", following).where(F.col("next") - F.col("p") >= 2)
    return gaps.select("make", F.explode(F.sequence(F.col("p") + 1, F.col("next") - 1)).alias("p")).select(
        "make", F.floor(F.col("p") / 12).cast("long").alias("year"), (F.col("p") % 12 + 1).cast("long").alias("month")
    )


MISSING_MONTHS_SQL = """
WITH present AS (SELECT DISTINCT Make AS make, Year * 12 + Month - 1 AS p FROM bronze_history
                 WHERE Month BETWEEN 1 AND 12),
spans AS (SELECT make, MIN(p) AS a, MAX(p) AS b FROM present GROUP BY make),
cand AS (SELECT make, UNNEST(range(a + 1, b)) AS p FROM spans WHERE b - a >= 2)
SELECT make, CAST(p // 12 AS BIGINT) AS year, CAST(p % 12 + 1 AS BIGINT) AS month
FROM cand WHERE NOT EXISTS (SELECT 1 FROM present x WHERE x.make = cand.make AND x.p = cand.p)
"""


def brand_exits(silver: DataFrame) -> DataFrame:
    """Makes whose last year with sales is before the latest year overall."""
    from marqlake.operators.gold import yearly_units

    yearly = yearly_units(silver)
    last = yearly.groupBy("make").agg(F.max(F.struct("year", "total_units")).alias("last"))
    latest = silver.agg(F.max("Year")).scalar()
    return last.where(F.col("last.year") < latest).select(
        "make", F.col("last.year").alias("last_year"), F.col("last.total_units").alias("last_year_units")
    )


BRAND_EXITS_SQL = """
WITH y AS (SELECT Make AS make, Year AS year, SUM(Quantity) AS u FROM bronze_history GROUP BY 1, 2),
l AS (SELECT make, MAX(year) AS last_year FROM y GROUP BY make)
SELECT l.make, l.last_year, CAST(y.u AS BIGINT) AS last_year_units
FROM l JOIN y ON l.make = y.make AND l.last_year = y.year
WHERE l.last_year < (SELECT MAX(Year) FROM bronze_history)
"""


def restated_periods(silver: DataFrame) -> DataFrame:
    """Periods whose units were restated across batches, with their range."""
    return (
        silver.groupBy("Year", "Month", "Make")
        .agg(
            F.count_distinct("batch_id").alias("batches"),
            F.min("Quantity").alias("min_quantity"),
            F.max("Quantity").alias("max_quantity"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("last_batch"),
            F.max(F.struct("batch_id", "Quantity"))["Quantity"].alias("latest_quantity"),
        )
        .where(F.col("min_quantity") != F.col("max_quantity"))
    )


RESTATED_PERIODS_SQL = """
SELECT Year, Month, Make, CAST(COUNT(DISTINCT batch_id) AS BIGINT) AS batches, MIN(Quantity) AS min_quantity,
       MAX(Quantity) AS max_quantity, MIN(batch_id) AS first_batch, MAX(batch_id) AS last_batch,
       arg_max(Quantity, (batch_id, Quantity)) AS latest_quantity
FROM bronze_history GROUP BY Year, Month, Make HAVING MIN(Quantity) <> MAX(Quantity)
"""

