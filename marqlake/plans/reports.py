"""Read-only reports over a folder of lakehouse tables.

Each function takes a session and the folder holding the tables
(``bronze_history.parquet``, ``operational_items.parquet``, ...) and returns
a lazy DataFrame; nothing is computed until the caller acts on it.  Silver
is bronze as delivered: every row, repeats and restatements included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marqlake.operators import gold, keyed, makes, market, serving, sketches, synth, timeseries, watchlists
from marqlake.sources import tables


def _silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.bronze_history(spark, tables_dir)


# gold views
def market_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.market_leaders(_silver(spark, tables_dir))


def yoy_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.yoy_growth(_silver(spark, tables_dir))


def monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.monthly_trend(_silver(spark, tables_dir))


def brand_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.brand_concentration(_silver(spark, tables_dir))


def emerging_brands(spark: SparkSession, tables_dir: str, cutoff: int = gold.DEFAULT_EMERGING_CUTOFF) -> DataFrame:
    return gold.emerging_brands(_silver(spark, tables_dir), cutoff)


def quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gold.quality_metrics(tables.quarantine_history(spark, tables_dir))


# market reports
def year_leaders(spark: SparkSession, tables_dir: str, year: int = 2023, n: int = 10) -> DataFrame:
    return market.year_leaders(_silver(spark, tables_dir), year, n)


def leaders_with_ties(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return market.leaders_with_ties(_silver(spark, tables_dir), k)


def year_growth_ranking(spark: SparkSession, tables_dir: str, year: int = 2023, n: int = 20) -> DataFrame:
    return market.year_growth_ranking(_silver(spark, tables_dir), year, n)


def growth_leaders_by_year(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return market.growth_leaders_by_year(_silver(spark, tables_dir), n)


def top_emerging(
    spark: SparkSession, tables_dir: str, year: int = 2023, cutoff: int = 2015, n: int = 8
) -> DataFrame:
    return market.top_emerging(_silver(spark, tables_dir), year, cutoff, n)


def recent_trend(spark: SparkSession, tables_dir: str, n: int = 24) -> DataFrame:
    return market.recent_trend(_silver(spark, tables_dir), n)


def rank_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.rank_changes(_silver(spark, tables_dir))


def concentration_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.concentration_bands(_silver(spark, tables_dir))


def concentration_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.concentration_change(_silver(spark, tables_dir))


def yearly_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.yearly_market_share(_silver(spark, tables_dir))


def monthly_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.monthly_market_share(_silver(spark, tables_dir))


def monthly_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.monthly_leaders(_silver(spark, tables_dir))


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.error_summary(tables.quarantine_history(spark, tables_dir))


# time series
def rolling_twelve_month_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.rolling_twelve_month_units(_silver(spark, tables_dir))


def ytd_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.ytd_units(_silver(spark, tables_dir))


def mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.mom_growth(_silver(spark, tables_dir))


def seasonality_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.seasonality_index(_silver(spark, tables_dir))


def brand_lifecycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.brand_lifecycle(_silver(spark, tables_dir))


def missing_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.missing_months(_silver(spark, tables_dir))


def brand_exits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.brand_exits(_silver(spark, tables_dir))


def restated_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeseries.restated_periods(_silver(spark, tables_dir))


# keyed lookup table
def operational_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.operational_keys(_silver(spark, tables_dir))


def serving_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.serving_drift(_silver(spark, tables_dir), tables.operational_items(spark, tables_dir))


def manufacturer_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.manufacturer_list(tables.operational_items(spark, tables_dir))


def brand_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.brand_kpis(tables.operational_items(spark, tables_dir))


def brand_year_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.brand_year_kpis(tables.operational_items(spark, tables_dir))


def brand_kpi_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.brand_kpi_labels(tables.operational_items(spark, tables_dir))


def manufacturer_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.manufacturer_documents(tables.operational_items(spark, tables_dir))


# HTTP lookups
def answer_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.answer_lookups(tables.lookup_requests(spark, tables_dir), tables.operational_items(spark, tables_dir))


def lookup_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.lookup_status(tables.lookup_requests(spark, tables_dir), tables.operational_items(spark, tables_dir))


def lookup_traffic_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return serving.lookup_traffic_daily(
        tables.lookup_requests(spark, tables_dir), tables.operational_items(spark, tables_dir)
    )


def top_requested_makes(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return serving.top_requested_makes(
        tables.lookup_requests(spark, tables_dir), tables.operational_items(spark, tables_dir), n
    )


# watchlists
def watchlist_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlists.watchlist_overview(tables.watchlists(spark, tables_dir), tables.operational_items(spark, tables_dir))


def watchlist_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlists.watchlist_distribution(
        tables.watchlists(spark, tables_dir), tables.operational_items(spark, tables_dir)
    )


def watchlist_trend(spark: SparkSession, tables_dir: str, n: int = 300) -> DataFrame:
    return watchlists.watchlist_trend(tables.watchlists(spark, tables_dir), _silver(spark, tables_dir), n)


# saved queries
def concentration_series(spark: SparkSession, tables_dir: str, ascending: bool = False) -> DataFrame:
    return market.concentration_series(_silver(spark, tables_dir), ascending)


def reject_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market.reject_history(tables.quarantine_history(spark, tables_dir))


# approximate aggregates
def approx_monthly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_monthly_trend(_silver(spark, tables_dir))


def approx_units_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_units_percentiles(_silver(spark, tables_dir))


def heavy_hitter_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitters(tables.lookup_requests(spark, tables_dir), "manufacturer")


# make names and test rows
def make_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return makes.make_spelling_variants(_silver(spark, tables_dir))


def suggest_makes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return makes.suggest_makes(tables.lookup_requests(spark, tables_dir), tables.operational_items(spark, tables_dir))


def inject_faults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return synth.inject_faults(_silver(spark, tables_dir))
