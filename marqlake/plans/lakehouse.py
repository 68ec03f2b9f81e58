"""Jobs that maintain the lake's tables: the split, deduplicated silver, the
feed upsert, gold view publication, the quarantine table and its retention,
and the daily refresh that chains them.

Each job writes under a folder it is given (``out_dir``); the
``(spark, tables_dir)`` wrappers take a fresh run folder under the shared
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marqlake import session
from marqlake.operators import gate, gold, keyed, synth
from marqlake.plans import ingest as ingest_plan
from marqlake.sources import catalog, lake, tables

SILVER_TABLE = "silver"
LOOKUP_TABLE = "lookup_items"
QUARANTINE_TABLE = "quarantine_records"
BRONZE_COLUMNS = [f.name for f in tables.BRONZE.fields]


@dataclass(frozen=True)
class SplitResult:
    silver_version: str
    lookup_path: str


def publish_silver(spark: SparkSession, bronze: DataFrame, out_dir: str) -> tuple[str, DataFrame]:
    """Replace silver by all of bronze, partitioned by ``Year``; returns the
    version's table name and the rows as written."""
    silver_dir = catalog.new_version(f"{out_dir}/silver")
    bronze.select(*BRONZE_COLUMNS).hint("rebalance", "Year").write.partitionBy("Year").parquet(silver_dir)
    version = catalog.publish_version(spark, SILVER_TABLE, silver_dir, tables.BRONZE, "Year")
    return version, spark.read.schema(tables.BRONZE).parquet(silver_dir)


def split(spark: SparkSession, bronze: DataFrame, existing: DataFrame, out_dir: str) -> SplitResult:
    """The split: one bronze scan feeds both outputs.

    Silver is replaced in full and published under ``silver``.  The lookup table
    is upserted from the written silver, of which it needs a few columns only
    (greatest (batch_id, Quantity, Pct) per key, no key deleted), and written
    clustered by manufacturer and sorted by year_month."""
    version, silver = publish_silver(spark, bronze, out_dir)
    lookup_dir = catalog.new_version(f"{out_dir}/lookup")
    lake.write_lookup_table(keyed.upsert_by_batch(existing, silver), lookup_dir)
    catalog.publish_version(spark, LOOKUP_TABLE, lookup_dir, tables.OPERATIONAL)
    return SplitResult(version, lookup_dir)


def read_lookup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(tables.OPERATIONAL).parquet(path)


def split_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the split over ``bronze_history`` and ``operational_items``;
    returns the upserted lookup table."""
    result = split(
        spark,
        tables.bronze_history(spark, tables_dir),
        tables.operational_items(spark, tables_dir),
        session.run_dir(spark, "split"),
    )
    return read_lookup(spark, result.lookup_path)


def dedup_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the deduplicated silver (one row per period and make, latest
    batch winning), partitioned by Year; returns it as written."""
    out = catalog.new_version(session.run_dir(spark, "dedup") + "/silver_dedup")
    keyed.dedup_silver(tables.bronze_history(spark, tables_dir)).hint("rebalance", "Year").write.partitionBy(
        "Year"
    ).parquet(out)
    return spark.read.schema(tables.BRONZE).parquet(out).select(*BRONZE_COLUMNS)


def load_feed_to_operational(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the valid feed rows into the lookup table, the newest delivery
    winning and no key deleted; returns the rewritten table."""
    files = tables.feed_files(spark, tables_dir)
    valid = gate.valid_rows(gate.annotated_rows(tables.feed_rows(spark, tables_dir), files), "landed_at")
    items = keyed.upsert_by_delivery(tables.operational_items(spark, tables_dir), valid, files)
    out = catalog.new_version(session.run_dir(spark, "load") + "/lookup")
    lake.write_lookup_table(items, out)
    catalog.publish_version(spark, LOOKUP_TABLE, out, tables.OPERATIONAL)
    return read_lookup(spark, out)


def publish_views(spark: SparkSession, cutoff: int = 2015) -> DataFrame:
    """Create or replace the six gold views in the catalog, over the published
    silver and quarantine tables; returns (view_name, rows) per view.

    The views follow these tables: after the next split or ingest, every session
    of the catalog reads the new rows through them."""
    counts = []
    for name, definition in gold.view_definitions(SILVER_TABLE, QUARANTINE_TABLE, cutoff).items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {definition}")
        counts.append(spark.table(name).agg(F.count("*").alias("rows")).select(F.lit(name).alias("view_name"), "rows"))
    return reduce(DataFrame.unionByName, counts)


def publish_gold_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver, the quarantine and the six gold views over them."""
    run = session.run_dir(spark, "publish")
    publish_silver(spark, tables.bronze_history(spark, tables_dir), run)
    load_quarantine(spark, tables.quarantine_history(spark, tables_dir), run)
    return publish_views(spark)


def load_quarantine(spark: SparkSession, quarantine: DataFrame, out_dir: str) -> str:
    """Append quarantine rows to the lake folder ``out_dir``/quarantine,
    partitioned by ingestion_date, and (re)register the quarantine table
    over it with every partition discovered."""
    path = f"{out_dir}/quarantine"
    lake.append_partitioned(quarantine.select(*[f.name for f in tables.QUARANTINE.fields]), path, "ingestion_date")
    catalog.register_table(spark, QUARANTINE_TABLE, path, tables.QUARANTINE, "ingestion_date")
    return path


def register_quarantine_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expose the quarantine as a table partitioned by ingestion_date and
    count the rows of every discovered partition."""
    load_quarantine(spark, tables.quarantine_history(spark, tables_dir), session.run_dir(spark, "quarantine"))
    return spark.table(QUARANTINE_TABLE).groupBy("ingestion_date").agg(F.count("*").alias("rows"))


def expire(quarantine: DataFrame, as_of: date, days: int) -> DataFrame:
    """Rows of partitions whose run date is later than ``as_of - days``."""
    run_date = F.to_date("ingestion_date", "yyyyMMdd")
    return quarantine.where(run_date > F.date_sub(F.lit(as_of), days))


def expire_quarantine(
    spark: SparkSession, tables_dir: str, as_of: date = date(2024, 12, 31), days: int = 30
) -> DataFrame:
    """Retention: drop the quarantine partitions that are ``days`` or more older
    than ``as_of``, with their files; the others stay as they are.

    The job works on the quarantine table that it has loaded into its own run
    folder, so the files it deletes are files it has written itself."""
    path = load_quarantine(spark, tables.quarantine_history(spark, tables_dir), session.run_dir(spark, "expire"))
    run_dates = spark.table(QUARANTINE_TABLE).select("ingestion_date").distinct()
    kept = expire(run_dates, as_of, days)
    for row in run_dates.subtract(kept).collect():  # one row for each run date
        spark.sql(f"ALTER TABLE {QUARANTINE_TABLE} DROP IF EXISTS PARTITION (ingestion_date = '{row.ingestion_date}')")
        lake.delete_folder(spark, f"{path}/ingestion_date={row.ingestion_date}")
    spark.catalog.refreshTable(QUARANTINE_TABLE)
    return spark.table(QUARANTINE_TABLE)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily run: gate new feed files into bronze and the quarantine, run
    the split over all of bronze, recover quarantine partitions and republish
    the gold views; returns the new gold market leaders."""
    run = session.run_dir(spark, "daily")
    report, new_bronze = ingest_plan.ingest(spark, tables_dir, run)
    bronze = tables.bronze_history(spark, tables_dir).unionByName(new_bronze.select(*BRONZE_COLUMNS))
    split(spark, bronze, tables.operational_items(spark, tables_dir), run)
    history = tables.quarantine_history(spark, tables_dir)
    load_quarantine(spark, history, run)
    catalog.recover_partitions(spark, QUARANTINE_TABLE)
    publish_views(spark)
    return spark.table("gold_market_leaders")


def gold_view_sql(spark: SparkSession, tables_dir: str, year: int = 2023) -> DataFrame:
    """Ad hoc SQL over silver and the gold views.  Silver is a table
    partitioned by Year, so a year filter in the query prunes partitions;
    the example asks for one year's leaders with a bound parameter."""
    publish_gold_views(spark, tables_dir)
    return run_sql(
        spark,
        "SELECT year, make, total_units, total_market_share, ranking FROM gold_market_leaders "
        "WHERE year = :year ORDER BY ranking, make",
        {"year": year},
    )


def run_sql(spark: SparkSession, text: str, args: dict | None = None) -> DataFrame:
    """Run a parameterised query over the published tables and views."""
    return spark.sql(text, args=args or {})


def synth_sales(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Seeded synthetic sales for every make and calendar period of bronze,
    written as CSV with the raw feed's header; returns the generated rows."""
    bronze = tables.bronze_history(spark, tables_dir)
    periods = bronze.where(F.col("Month").between(1, 12)).select("Year", "Month")
    rows = synth.synth_sales(periods, bronze.select("Make"), seed)
    out = session.run_dir(spark, "synth") + "/feed_csv"
    rows.select("Year", "Month", "Make", "Quantity", "Pct").write.option("header", True).csv(out)
    return rows


REGISTER_QUARANTINE_PARTITIONS_SQL = """
SELECT ingestion_date, CAST(COUNT(*) AS BIGINT) AS rows FROM quarantine_history GROUP BY 1
"""

EXPIRE_QUARANTINE_SQL = """
SELECT Year, Month, Make, Quantity, Pct, validation_errors, ingestion_date FROM quarantine_history
WHERE CAST(strptime(ingestion_date, '%Y%m%d') AS DATE) > DATE '{as_of}' - INTERVAL {days} DAY
"""

DAILY_REFRESH_SQL = """
WITH v AS ({valid}),
s AS (SELECT Year, Month, Make, Quantity, Pct FROM bronze_history UNION ALL
      SELECT Year, Month, Make, Quantity, Pct FROM v)
SELECT Year AS year, Make AS make, CAST(SUM(Quantity) AS BIGINT) AS total_units,
       ROUND(SUM(Pct), 2) AS total_market_share,
       CAST(RANK() OVER (PARTITION BY Year ORDER BY SUM(Quantity) DESC) AS BIGINT) AS ranking
FROM s GROUP BY Year, Make
""".replace("{valid}", gate.INGEST_FEED_BATCH_SQL)

GOLD_VIEW_SQL_SQL = """
SELECT * FROM ({leaders}) WHERE year = {year} ORDER BY ranking, make
""".replace("{leaders}", gold.MARKET_LEADERS_SQL)


def write_mock_feed(spark: SparkSession, bronze: DataFrame, out: str, seed: int = 42, chaos: bool = True) -> str:
    """Write seeded synthetic sales for every make and calendar period of
    ``bronze`` as delivered CSV files (header ``Year,Month,Make,Quantity,Pct``),
    with the two chaos rows per period when ``chaos`` is set."""
    periods = bronze.where(F.col("Month").between(1, 12)).select("Year", "Month")
    rows = synth.synth_sales(periods, bronze.select("Make"), seed).select(
        *[F.col(c).cast("string").alias(c) for c in ("Year", "Month", "Make", "Quantity", "Pct")]
    )
    if chaos:
        rows = rows.unionByName(synth.inject_faults(periods))
    rows.write.option("header", True).csv(out)
    return out


def mock_feed_ingest(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """The mock run with chaos: generate synthetic CSV deliveries, read them
    back binding cells by header name, gate them into bronze and the
    quarantine, and report processed, valid and quarantined rows per file."""
    from marqlake.sources import csv_feed

    run = session.run_dir(spark, "mock")
    landing = write_mock_feed(spark, tables.bronze_history(spark, tables_dir), f"{run}/landing", seed)
    rows, files = csv_feed.feed_tables(csv_feed.read_landed_csv(spark, landing))
    ingest_plan.gate_and_write(rows, files, f"{run}/bronze", f"{run}/quarantine")
    return gate.gate_run_summary(rows, files)
