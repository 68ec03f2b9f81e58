"""Dashboard figures for saved watchlists (lists of makes).

A list's items are, for each element in list order, the lookup-table rows
of that exact manufacturer; NULL elements match nothing and a repeated name
counts its items again.  Items are first summed per manufacturer, so a list
joins to one small row per element instead of expanding every item of
every list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marqlake.functions.keys import pct_of, year_month


def _elements(lists: DataFrame) -> DataFrame:
    return lists.select("list_id", F.explode("brands").alias("manufacturer")).where(F.col("manufacturer").isNotNull())


def _per_manufacturer(items: DataFrame) -> DataFrame:
    return items.groupBy("manufacturer").agg(
        F.sum("Quantity").alias("units"),
        F.sum("Pct").alias("pct_sum"),
        F.count("Pct").alias("pct_n"),
    )


def _list_manufacturers(lists: DataFrame, items: DataFrame) -> DataFrame:
    """(list_id, manufacturer) with units, Pct sum and Pct count, counting a
    repeated element once per repetition.

    Elements take little room in a shuffle and much in an aggregation.  Hence their
    number of tasks is fixed, not left to adaptive execution, and the join sorts none."""
    tasks = int(lists.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        _elements(lists)
        .join(_per_manufacturer(items).hint("shuffle_hash"), "manufacturer")
        .repartition(tasks, "list_id")
        .groupBy("list_id", "manufacturer")
        .agg(F.sum("units").alias("units"), F.sum("pct_sum").alias("pct_sum"), F.sum("pct_n").alias("pct_n"))
    )


def watchlist_overview(lists: DataFrame, items: DataFrame) -> DataFrame:
    """Per list with items: total units, leading make (smallest name on a
    tie) and the mean share over the items."""
    per = _list_manufacturers(lists, items)
    leader = F.min_by("manufacturer", F.struct((-F.col("units")).alias("u"), F.col("manufacturer")))
    return per.groupBy("list_id").agg(
        F.sum("units").alias("total_units"),
        leader.alias("leader"),
        F.try_divide(F.sum("pct_sum"), F.sum("pct_n")).alias("avg_share"),
    )


WATCHLIST_OVERVIEW_SQL = """
WITH i AS (SELECT DISTINCT * FROM operational_items),
e AS (SELECT list_id, UNNEST(brands) AS manufacturer FROM watchlists),
x AS (SELECT e.list_id, i.* FROM e JOIN i ON e.manufacturer = i.manufacturer),
m AS (SELECT list_id, manufacturer, SUM(Quantity) AS u FROM x GROUP BY 1, 2)
SELECT x.list_id, CAST(SUM(Quantity) AS BIGINT) AS total_units,
       (SELECT arg_min(manufacturer, (-u, manufacturer)) FROM m WHERE m.list_id = x.list_id) AS leader,
       AVG(Pct) AS avg_share
FROM x GROUP BY x.list_id
"""


def watchlist_distribution(lists: DataFrame, items: DataFrame) -> DataFrame:
    """Units per make within each list and its share of the list's total."""
    per = _list_manufacturers(lists, items)
    totals = per.groupBy("list_id").agg(F.sum("units").alias("list_units"))
    return per.join(totals, "list_id").select(
        "list_id", "manufacturer", "units", pct_of("units", "list_units").alias("share_pct")
    )


WATCHLIST_DISTRIBUTION_SQL = """
WITH i AS (SELECT DISTINCT * FROM operational_items),
e AS (SELECT list_id, UNNEST(brands) AS manufacturer FROM watchlists),
m AS (SELECT e.list_id, i.manufacturer, SUM(i.Quantity) AS u FROM e JOIN i ON e.manufacturer = i.manufacturer
      GROUP BY 1, 2)
SELECT list_id, manufacturer, CAST(u AS BIGINT) AS units,
       u * 100.0 / NULLIF(SUM(u) OVER (PARTITION BY list_id), 0) AS share_pct
FROM m
"""


def watchlist_trend(lists: DataFrame, silver: DataFrame, n: int = 300) -> DataFrame:
    """For each list, its first n raw silver rows by (year_month,
    manufacturer, quantity).

    A list never needs more than a make's own first n rows.  Those are kept as one
    sorted array per make and month.  Lists meet only the sizes of the arrays, which
    tell how many rows of which month each list takes, and then just these rows."""
    rows = silver.select(
        F.col("Make").alias("manufacturer"), year_month("Year", "Month").alias("year_month"), F.col("Quantity").alias("quantity")
    )
    own_first = F.row_number().over(Window.partitionBy("manufacturer").orderBy("year_month", "quantity"))
    months = (
        rows.withColumn("k", own_first)
        .where(F.col("k") <= n)
        .groupBy("manufacturer", "year_month")
        .agg(F.sort_array(F.collect_list(F.struct("quantity"))).alias("quantities"))
    )
    sizes = months.select("manufacturer", "year_month", F.size("quantities").alias("rows"))
    before = Window.partitionBy("list_id").orderBy("year_month", "manufacturer").rowsBetween(Window.unboundedPreceding, -1)
    taken = (
        _elements(lists)
        .distinct()
        .join(sizes, "manufacturer")
        .withColumn("open", n - F.coalesce(F.sum("rows").over(before), F.lit(0)))
        .where(F.col("open") > 0)
    )
    return taken.join(months, ["manufacturer", "year_month"]).select(
        "list_id", "year_month", "manufacturer", F.inline(F.slice("quantities", F.lit(1), F.col("open").cast("int")))
    )


WATCHLIST_TREND_SQL = """
WITH e AS (SELECT DISTINCT list_id, manufacturer FROM (SELECT list_id, UNNEST(brands) AS manufacturer FROM watchlists)
           WHERE manufacturer IS NOT NULL),
r AS (SELECT e.list_id, CAST(b.Year AS VARCHAR) || '-' || LPAD(CAST(b.Month AS VARCHAR), 2, '0') AS year_month,
             b.Make AS manufacturer, b.Quantity AS quantity
      FROM e JOIN bronze_history b ON b.Make = e.manufacturer)
SELECT list_id, year_month, manufacturer, quantity FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY list_id ORDER BY year_month, manufacturer, quantity) AS k FROM r)
WHERE k <= {n}
"""
