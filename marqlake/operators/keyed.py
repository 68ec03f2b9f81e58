"""The keyed lookup table: one row per (manufacturer, year_month).

Keys are case-sensitive.  Choosing a key's row is a max over an ordering
struct, which Spark aggregates partially on the map side, so a key with many
candidate rows (a hot make, a replayed batch) is reduced before the shuffle
and no group is ever collected.  Keys are never deleted by an upsert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marqlake.functions.keys import year_month

KEY = ["manufacturer", "year_month"]
ITEM_COLUMNS = ["manufacturer", "year_month", "Quantity", "Pct", "batch_id"]


def operational_keys(bronze: DataFrame) -> DataFrame:
    """Project bronze into the lookup shape; per key, the row with the
    greatest (batch_id, Quantity, Pct) wins, a NULL Pct ranking lowest."""
    projected = bronze.select(
        F.col("Make").alias("manufacturer"),
        year_month("Year", "Month").alias("year_month"),
        "Quantity",
        "Pct",
        "batch_id",
    )
    return latest_per_key(projected)


OPERATIONAL_KEYS_SQL = """
WITH w AS (
  SELECT Make AS manufacturer, CAST(Year AS VARCHAR) || '-' || LPAD(CAST(Month AS VARCHAR), 2, '0') AS year_month,
         arg_max({'q': Quantity, 'p': Pct, 'b': batch_id}, (batch_id, Quantity, Pct IS NOT NULL, Pct)) AS w
  FROM bronze_history GROUP BY 1, 2)
SELECT manufacturer, year_month, w.q AS Quantity, w.p AS Pct, w.b AS batch_id FROM w
"""


def latest_per_key(items: DataFrame) -> DataFrame:
    """One row per key: the greatest (batch_id, Quantity, Pct)."""
    best = F.max(F.struct("batch_id", "Quantity", "Pct")).alias("w")
    return items.groupBy(*KEY).agg(best).select(
        *KEY, F.col("w.Quantity").alias("Quantity"), F.col("w.Pct").alias("Pct"), F.col("w.batch_id").alias("batch_id")
    )


def upsert_by_batch(existing: DataFrame, bronze: DataFrame) -> DataFrame:
    """The split's upsert: candidates for a key are its existing item and its
    bronze rows; the greatest (batch_id, Quantity, Pct) wins.  Keys found only
    in ``existing`` keep their row."""
    candidates = bronze.select(
        F.col("Make").alias("manufacturer"), year_month("Year", "Month").alias("year_month"), "Quantity", "Pct", "batch_id"
    )
    return latest_per_key(existing.select(*ITEM_COLUMNS).unionByName(candidates))


DELIVERY_ORDER = ["fresh", "landed_at", "file_id", "line_no"]
SORTED_ROWS = 500_000  # of a task, on average


def prior_state(items: DataFrame) -> DataFrame:
    """Items from before the first delivery, which any feed row replaces."""
    return items.select(
        *KEY,
        F.lit(0).alias("fresh"),
        F.lit(None).cast("timestamp").alias("landed_at"),
        F.lit(None).cast("long").alias("file_id"),
        F.lit(None).cast("long").alias("line_no"),
        "Quantity",
        "Pct",
        "batch_id",
    )


def _landed(valid: DataFrame, files: DataFrame) -> DataFrame:
    """Valid rows with their ``landed_at``.  Those that have it already don't meet
    ``files`` again."""
    return valid if "landed_at" in valid.columns else valid.join(files.select("file_id", "landed_at"), "file_id")


def _latest_delivery(candidates: DataFrame) -> DataFrame:
    """One row per key: the greatest in delivery order."""
    order = F.struct(*DELIVERY_ORDER, "Quantity", "Pct", "batch_id")
    return candidates.groupBy(*KEY).agg(F.max(order).alias("w")).select(
        *KEY, *[F.col(f"w.{c}").alias(c) for c in DELIVERY_ORDER + ["Quantity", "Pct", "batch_id"]]
    )


def _dealt_by_key(candidates: DataFrame, rows: int | None) -> DataFrame:
    """Rows dealt out to tasks by key, to more tasks the more ``rows`` there are."""
    if rows is None:
        return candidates.repartition(*KEY)
    tasks = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return candidates.repartition(max(tasks, rows // SORTED_ROWS + 1), *KEY)


def delivery_state(existing: DataFrame, valid: DataFrame, files: DataFrame, rows: int | None = None) -> DataFrame:
    """The upsert of valid feed rows, keeping the delivery order of each
    key's winner (``fresh``, ``landed_at``, ``file_id``, ``line_no``) so that
    later upserts compare against it.

    Spark sorts rows to find the greatest struct, and a sort spills once its rows
    outgrow the task's memory.  So the feed rows are dealt out first; give the number
    of valid ``rows`` if it is known."""
    fresh = _landed(valid, files).select(
        F.col("Make").alias("manufacturer"),
        year_month("Year", "Month").alias("year_month"),
        F.lit(1).alias("fresh"),
        "landed_at",
        "file_id",
        "line_no",
        "Quantity",
        "Pct",
        "batch_id",
    )
    newest = _latest_delivery(_dealt_by_key(fresh, rows))
    return _latest_delivery(existing.select(*fresh.columns).unionByName(newest))


def upsert_by_delivery(existing: DataFrame, valid: DataFrame, files: DataFrame) -> DataFrame:
    """Upsert valid feed rows: a key with candidates takes the one from the
    latest landed file, then the greatest file_id, then the greatest line_no;
    other keys keep their existing row."""
    return delivery_state(prior_state(existing), valid, files).select(*ITEM_COLUMNS)


def delivery_impact(before: DataFrame, valid: DataFrame, files: DataFrame) -> DataFrame:
    """What each file changes in the lookup table when files are upserted one after
    the other, by landed_at and then file_id.

    ``before`` holds the items before the first file.  Per file: ``inserted`` new
    keys, ``changed`` keys with other figures, ``confirmed`` keys with the same, and
    ``units_change``, the table's units afterwards less those before.  A file
    without valid rows has zeros."""
    own = [F.col("Make").alias("manufacturer"), year_month("Year", "Month").alias("year_month")]
    last_line = F.max(F.struct("line_no", "Quantity", "Pct")).alias("w")
    figures = _landed(valid, files).groupBy(*own, "landed_at", "file_id").agg(last_line)
    figures = figures.select(*KEY, "landed_at", "file_id", "w.Quantity", "w.Pct")
    # items from before come first: nulls sort lowest
    known = before.select(*KEY, F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("long").alias("file_id"), "Quantity", "Pct")
    last = F.lag(F.struct("Quantity", "Pct")).over(Window.partitionBy(*KEY).orderBy("landed_at", "file_id"))
    steps = known.union(figures).withColumn("last", last).where("file_id is not null")
    new = F.col("last").isNull()
    same = F.col("Quantity").eqNullSafe(F.col("last.Quantity")) & F.col("Pct").eqNullSafe(F.col("last.Pct"))
    impact = steps.groupBy("file_id").agg(
        F.count_if(new).alias("inserted"),
        F.count_if(~new & ~same).alias("changed"),
        F.count_if(~new & same).alias("confirmed"),
        F.sum(F.col("Quantity") - F.coalesce("last.Quantity", F.lit(0))).alias("units_change"),
    )
    return files.select("file_id").join(impact, "file_id", "left").na.fill(0)


def delivery_impact_sql(valid_rows: str) -> str:
    """The statement of ``delivery_impact`` over the valid rows of another one."""
    return f"""
WITH v AS ({valid_rows}),
steps AS (
  SELECT manufacturer, year_month, NULL AS landed_at, NULL AS file_id, Quantity AS q, Pct AS p FROM operational_items
  UNION ALL
  SELECT Make, CAST(Year AS VARCHAR) || '-' || LPAD(CAST(Month AS VARCHAR), 2, '0'), landed_at, file_id,
         arg_max(Quantity, line_no), arg_max({{'p': Pct}}, line_no).p
  FROM v JOIN feed_files USING (file_id) GROUP BY ALL),
told AS (
  SELECT *, LAG(q) OVER k AS lq, LAG(p) OVER k AS lp, ROW_NUMBER() OVER k = 1 AS new
  FROM steps WINDOW k AS (PARTITION BY manufacturer, year_month ORDER BY landed_at NULLS FIRST, file_id))
SELECT f.file_id, COUNT(*) FILTER (t.file_id IS NOT NULL AND new) AS inserted,
       COUNT(*) FILTER (t.file_id IS NOT NULL AND NOT new AND (q <> lq OR p IS DISTINCT FROM lp)) AS changed,
       COUNT(*) FILTER (t.file_id IS NOT NULL AND NOT new AND q = lq AND p IS NOT DISTINCT FROM lp) AS confirmed,
       CAST(COALESCE(SUM(q - COALESCE(lq, 0)), 0) AS BIGINT) AS units_change
FROM feed_files f LEFT JOIN told t ON f.file_id = t.file_id GROUP BY 1
"""


def dedup_silver(silver: DataFrame) -> DataFrame:
    """One row per (Year, Month, Make): the whole row with the greatest
    (batch_id, Quantity, Pct); exact repeats collapse."""
    best = F.max(F.struct("batch_id", "Quantity", "Pct", "ingestion_date")).alias("w")
    return silver.groupBy("Year", "Month", "Make").agg(best).select(
        "Year", "Month", "Make", "w.Quantity", "w.Pct", "w.ingestion_date", "w.batch_id"
    )


def serving_drift(silver: DataFrame, items: DataFrame) -> DataFrame:
    """Keys where silver's summed units and the lookup table's units differ
    or one side is missing."""
    silver_units = silver.groupBy(
        F.col("Make").alias("manufacturer"), year_month("Year", "Month").alias("year_month")
    ).agg(F.sum("Quantity").alias("silver_units"))
    ops = items.select(*KEY, F.col("Quantity").alias("operational_units"))
    return silver_units.join(ops, KEY, "full").where(
        ~F.col("silver_units").eqNullSafe(F.col("operational_units"))
    ).select(*KEY, "silver_units", "operational_units")


SERVING_DRIFT_SQL = """
WITH s AS (SELECT Make AS manufacturer,
                  CAST(Year AS VARCHAR) || '-' || LPAD(CAST(Month AS VARCHAR), 2, '0') AS year_month,
                  CAST(SUM(Quantity) AS BIGINT) AS silver_units
           FROM bronze_history GROUP BY 1, 2),
o AS (SELECT DISTINCT manufacturer, year_month, Quantity AS operational_units FROM operational_items)
SELECT COALESCE(s.manufacturer, o.manufacturer) AS manufacturer, COALESCE(s.year_month, o.year_month) AS year_month,
       s.silver_units, o.operational_units
FROM s FULL JOIN o ON s.manufacturer = o.manufacturer AND s.year_month = o.year_month
WHERE s.silver_units IS DISTINCT FROM o.operational_units
"""


SPLIT_BRONZE_SQL = """
WITH c AS (
  SELECT manufacturer, year_month, Quantity, Pct, batch_id FROM (SELECT DISTINCT * FROM operational_items)
  UNION ALL
  SELECT Make, CAST(Year AS VARCHAR) || '-' || LPAD(CAST(Month AS VARCHAR), 2, '0'), Quantity, Pct, batch_id
  FROM bronze_history),
w AS (SELECT manufacturer, year_month,
             arg_max({'q': Quantity, 'p': Pct, 'b': batch_id}, (batch_id, Quantity, Pct IS NOT NULL, Pct)) AS w
      FROM c GROUP BY 1, 2)
SELECT manufacturer, year_month, w.q AS Quantity, w.p AS Pct, w.b AS batch_id FROM w
"""

DEDUP_SILVER_SQL = """
WITH w AS (SELECT Year, Month, Make,
                  arg_max({'q': Quantity, 'p': Pct, 'd': ingestion_date, 'b': batch_id},
                          (batch_id, Quantity, Pct IS NOT NULL, Pct)) AS w
           FROM bronze_history GROUP BY 1, 2, 3)
SELECT Year, Month, Make, w.q AS Quantity, w.p AS Pct, w.d AS ingestion_date, w.b AS batch_id FROM w
"""


def load_feed_to_operational_sql(valid_rows_sql: str) -> str:
    """DuckDB statement of the feed upsert, given the valid-rows statement."""
    return f"""
WITH v AS ({valid_rows_sql}),
c AS (
  SELECT manufacturer, year_month, 0 AS fresh, NULL::TIMESTAMPTZ AS landed_at, NULL::BIGINT AS file_id,
         NULL::BIGINT AS line_no, Quantity, Pct, batch_id
  FROM (SELECT DISTINCT * FROM operational_items)
  UNION ALL
  SELECT v.Make, CAST(v.Year AS VARCHAR) || '-' || LPAD(CAST(v.Month AS VARCHAR), 2, '0'), 1, f.landed_at,
         v.file_id, v.line_no, v.Quantity, v.Pct, v.batch_id
  FROM v JOIN feed_files f USING (file_id)),
w AS (SELECT manufacturer, year_month,
             arg_max({{'q': Quantity, 'p': Pct, 'b': batch_id}}, (fresh, landed_at, file_id, line_no)) AS w
      FROM c GROUP BY 1, 2)
SELECT manufacturer, year_month, w.q AS Quantity, w.p AS Pct, w.b AS batch_id FROM w
"""
