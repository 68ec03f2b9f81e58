"""Approximate aggregates for very large histories and request logs.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx`` (a
mergeable quantile summary) are Spark built-ins with partial aggregation.
So is ``approx_top_k``, a summary of frequent items with a fixed number of
counters, whose error is at most 3.5 / counters of the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_monthly_trend(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Monthly market units (exact) and approximate distinct makes."""
    return silver.groupBy(F.col("Year").alias("year"), F.col("Month").alias("month")).agg(
        F.sum("Quantity").alias("total_market_units"),
        F.approx_count_distinct("Make", rsd).alias("active_brands"),
    )


def approx_units_percentiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per year: row count and approximate 50th, 90th and 99th percentiles of
    Quantity; each is a value of the data whose rank is within n/accuracy
    of the exact rank."""
    q = F.percentile_approx("Quantity", [0.5, 0.9, 0.99], accuracy)
    return (
        silver.groupBy(F.col("Year").alias("year"))
        .agg(F.count("*").alias("rows"), q.alias("q"))
        .select("year", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Values of ``column`` whose share of rows is at least ``share``, found
    in one scan.

    The summary's estimates are within error * N of the true counts, N being
    the number of rows.  A value is reported when its estimate reaches
    (share - error) * N: every value with the given share is reported, none
    below share - 2 * error.
    """
    most = math.ceil(1 / (share - 2 * error)) + 1  # so many values can be reported; one more for NULL
    top = F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(max(most, math.ceil(3.5 / error))))
    found = df.agg(top.alias("top"), F.count("*").alias("n")).select(F.inline("top"), "n")
    return found.where(F.col("item").isNotNull() & (F.col("count") >= (share - error) * F.col("n"))).select(
        F.col("item").alias(column), F.col("count").alias("requests")
    )


SKETCH_BITS = 14  # a standard error of 0.8 %


def daily_makes(bronze: DataFrame) -> DataFrame:
    """A summary for each run date: its rows and a mergeable sketch of its makes."""
    return bronze.groupBy("ingestion_date").agg(F.count("*").alias("rows"), F.hll_sketch_agg("Make", F.lit(SKETCH_BITS)).alias("makes"))


def trailing_makes(daily: DataFrame, days: tuple[int, ...] = (7, 30, 365)) -> DataFrame:
    """Rows and about how many makes the last ``days`` calendar days had, for every
    run date.  Reads one small row for each run date, never bronze."""
    daily = daily.withColumn("day", F.unix_date(F.to_date("ingestion_date", "yyyyMMdd")))
    windows = []
    for n in days:
        past = Window.orderBy("day").rangeBetween(1 - n, 0)
        makes = F.hll_sketch_estimate(F.hll_union_agg("makes").over(past))
        windows.append(F.struct(F.lit(n).cast("long").alias("days"), F.sum("rows").over(past).alias("rows"), makes.alias("active_makes")))
    found = daily.select("ingestion_date", F.array(*windows).alias("windows"))
    return found.select("ingestion_date", F.inline("windows"))
