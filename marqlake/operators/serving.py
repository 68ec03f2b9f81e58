"""Serving queries over the keyed lookup table: the HTTP lookups, their
statuses and traffic, per-make explorer figures and response documents.

A lookup is an equi-join of requests to items on the exact manufacturer
text.  Counting a request's matches does not expand its items: every item
contributes one row per prefix of its ``year_month`` (at most its length),
those are counted per (manufacturer, prefix), and each request joins to
exactly one count row.  Only ``answer_lookups``, whose result is the
expansion, joins requests to items; a hot manufacturer there is split by
adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marqlake.functions.keys import utc_wall_clock

ITEM_COLUMNS = ["manufacturer", "year_month", "Quantity", "Pct"]


def manufacturer_list(items: DataFrame) -> DataFrame:
    """Distinct manufacturers in order, with the number of months each has."""
    counts = items.groupBy("manufacturer").agg(F.count_distinct("year_month").alias("months"))
    return counts.orderBy("manufacturer")


MANUFACTURER_LIST_SQL = """
SELECT manufacturer, CAST(COUNT(DISTINCT year_month) AS BIGINT) AS months FROM operational_items GROUP BY 1
"""


def _kpis(items: DataFrame, keys: list, share: Column | str = "Pct") -> DataFrame:
    best = F.min_by("year_month", F.struct((-F.col("Quantity")).alias("q"), F.col("year_month")))
    return items.groupBy(*keys).agg(
        F.sum("Quantity").alias("total_units"),
        F.avg(share).alias("avg_share"),
        best.alias("best_month"),
    )


def brand_kpis(items: DataFrame) -> DataFrame:
    """Per manufacturer: total units, mean share (NULLs skipped) and the month
    with the most units, the earliest on a tie."""
    return _kpis(items, ["manufacturer"])


BRAND_KPIS_SQL = """
SELECT manufacturer, CAST(SUM(Quantity) AS BIGINT) AS total_units, AVG(Pct) AS avg_share,
       arg_min(year_month, (-Quantity, year_month)) AS best_month
FROM (SELECT DISTINCT * FROM operational_items) GROUP BY 1
"""


def brand_year_kpis(items: DataFrame) -> DataFrame:
    """The per-manufacturer figures for every single year."""
    return _kpis(items.withColumn("year", F.substring("year_month", 1, 4)), ["manufacturer", "year"])


BRAND_YEAR_KPIS_SQL = """
SELECT manufacturer, substr(year_month, 1, 4) AS year, CAST(SUM(Quantity) AS BIGINT) AS total_units,
       AVG(Pct) AS avg_share, arg_min(year_month, (-Quantity, year_month)) AS best_month
FROM (SELECT DISTINCT * FROM operational_items) GROUP BY 1, 2
"""


def brand_kpi_labels(items: DataFrame) -> DataFrame:
    """Display labels: units with thousands separators, share with two
    decimals (half to even) and a percent sign.

    The share is averaged as an exact decimal here, so a mean that lies on a
    rounding tie (such as 0.935) is labelled the same whatever order the
    rows are summed in."""
    share_text = F.format_string("%.2f%%", F.bround("avg_share", 2).cast("double"))
    return _kpis(items, ["manufacturer"], F.col("Pct").cast("decimal(30,10)")).select(
        "manufacturer",
        F.format_number("total_units", 0).alias("units_label"),
        F.when(F.col("avg_share").isNotNull(), share_text).alias("share_label"),
        "best_month",
    )


def manufacturer_documents(items: DataFrame) -> DataFrame:
    """One JSON response document per manufacturer with its full month
    history, months in ascending order.  A manufacturer's months are bounded
    by the calendar, so collecting them per group is safe."""
    entry = F.struct("manufacturer", "year_month", "Quantity", "Pct")
    grouped = items.groupBy("manufacturer").agg(
        F.count("*").alias("item_count"),
        F.sort_array(F.collect_list(F.struct("year_month", entry.alias("e")))).alias("s"),
    )
    doc = F.struct(
        F.col("manufacturer"),
        F.col("item_count").alias("count"),
        F.transform("s", lambda x: x["e"]).alias("sales"),
    )
    return grouped.select(
        "manufacturer", "item_count", F.to_json(doc, {"ignoreNullFields": "false"}).alias("document")
    )


def _item_prefixes(items: DataFrame) -> DataFrame:
    """(manufacturer, prefix, items): how many of a manufacturer's items have
    a year_month starting with each non-empty prefix."""
    lengths = F.sequence(F.lit(1), F.length("year_month"))
    return (
        items.where(F.length("year_month") > 0)
        .select("manufacturer", F.explode(F.transform(lengths, lambda n: F.substring("year_month", 1, n))).alias("prefix"))
        .groupBy("manufacturer", "prefix")
        .agg(F.count("*").alias("items"))
    )


def _has_filter() -> F.Column:
    return F.col("year_filter").isNotNull() & (F.col("year_filter") != "")


def answer_lookups(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Every (request, matching item): exact manufacturer text, and when a
    year filter is given, a ``year_month`` that starts with it literally."""
    asked = requests.where(F.col("manufacturer") != "").select("request_id", "manufacturer", "year_filter")
    matched = asked.join(items.select(*ITEM_COLUMNS), "manufacturer")
    keep = ~_has_filter() | F.col("year_month").startswith(F.col("year_filter"))
    return matched.where(keep).select("request_id", "manufacturer", "year_month", "Quantity", "Pct")


ANSWER_LOOKUPS_SQL = """
SELECT r.request_id, r.manufacturer, i.year_month, i.Quantity, i.Pct
FROM lookup_requests r JOIN (SELECT DISTINCT * FROM operational_items) i ON r.manufacturer = i.manufacturer
WHERE r.manufacturer <> '' AND (r.year_filter IS NULL OR r.year_filter = '' OR starts_with(i.year_month, r.year_filter))
"""


def lookup_status(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Route, HTTP status and item count of every logged request."""
    return _with_status(requests.select("request_id", "manufacturer", "year_filter"), items).select(
        "request_id", "route", "status", "items"
    )


def _with_status(r: DataFrame, items: DataFrame) -> DataFrame:
    """The requests with their route, status and item count added."""
    per_brand = items.groupBy("manufacturer").agg(F.count("*").alias("all_items"))
    per_prefix = _item_prefixes(items)
    listing = items.select("manufacturer").distinct().agg(F.count("*")).scalar()
    brand = r.where(F.col("manufacturer") != "")
    unfiltered = (
        brand.where(~_has_filter())
        .join(per_brand, "manufacturer", "left")
        .select(*r.columns, F.coalesce("all_items", F.lit(0)).alias("items"))
    )
    filtered = (
        brand.where(_has_filter())
        .join(per_prefix, (brand["manufacturer"] == per_prefix["manufacturer"]) & (brand["year_filter"] == per_prefix["prefix"]), "left")
        .select(*(brand[name] for name in r.columns), F.coalesce("items", F.lit(0)).alias("items"))
    )
    brand_rows = unfiltered.unionByName(filtered).select(
        *r.columns,
        F.lit("brand").alias("route"),
        F.when(F.col("items") > 0, 200).otherwise(404).alias("status"),
        F.col("items").cast("long"),
    )
    list_rows = r.where(F.col("manufacturer") == "").select(
        *r.columns, F.lit("list").alias("route"), F.lit(200).alias("status"), listing.cast("long").alias("items")
    )
    return brand_rows.unionByName(list_rows)


LOOKUP_STATUS_SQL = """
WITH i AS (SELECT DISTINCT * FROM operational_items),
a AS ({answers}),
c AS (SELECT request_id, COUNT(*) AS n FROM a GROUP BY 1)
SELECT r.request_id,
       CASE WHEN r.manufacturer = '' THEN 'list' ELSE 'brand' END AS route,
       CAST(CASE WHEN r.manufacturer = '' THEN 200 WHEN COALESCE(c.n, 0) > 0 THEN 200 ELSE 404 END AS INTEGER) AS status,
       CAST(CASE WHEN r.manufacturer = '' THEN (SELECT COUNT(DISTINCT manufacturer) FROM i) ELSE COALESCE(c.n, 0) END
            AS BIGINT) AS items
FROM lookup_requests r LEFT JOIN c USING (request_id)
""".replace("{answers}", ANSWER_LOOKUPS_SQL)


def lookup_traffic_daily(requests: DataFrame, items: DataFrame) -> DataFrame:
    """Requests, distinct manufacturer texts and 404s per UTC day."""
    day = F.to_date(utc_wall_clock("requested_at"))
    return (
        _with_status(requests.select("manufacturer", "year_filter", day.alias("day")), items)
        .groupBy("day")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("manufacturer").alias("manufacturers"),
            F.count_if(F.col("status") == 404).alias("not_found"),
        )
    )


def top_requested_makes(requests: DataFrame, items: DataFrame, n: int = 20) -> DataFrame:
    """The n most requested manufacturer texts, and whether each is known."""
    counts = (
        requests.where(F.col("manufacturer") != "").groupBy("manufacturer").agg(F.count("*").alias("requests"))
    )
    known = items.select("manufacturer").distinct().withColumn("known", F.lit(True))
    return (
        counts.join(known, "manufacturer", "left")
        .select("manufacturer", "requests", F.coalesce("known", F.lit(False)).alias("known"))
        .orderBy(F.desc("requests"), "manufacturer")
        .limit(n)
    )


TOP_REQUESTED_MAKES_SQL = """
SELECT manufacturer, CAST(COUNT(*) AS BIGINT) AS requests,
       manufacturer IN (SELECT manufacturer FROM operational_items) AS known
FROM lookup_requests WHERE manufacturer <> '' GROUP BY 1 ORDER BY requests DESC, manufacturer LIMIT {n}
"""


BRAND_KPI_LABELS_SQL = """
WITH k AS ({kpis})
SELECT manufacturer, format('{:,}', total_units) AS units_label,
       CASE WHEN avg_share IS NOT NULL THEN printf('%.2f', round_even(avg_share, 2)) || '%' END AS share_label,
       best_month
FROM k
""".replace("{kpis}", BRAND_KPIS_SQL)

LOOKUP_TRAFFIC_DAILY_SQL = """
WITH s AS ({status})
SELECT CAST(timezone('UTC', r.requested_at) AS DATE) AS day, CAST(COUNT(*) AS BIGINT) AS requests,
       CAST(COUNT(DISTINCT r.manufacturer) AS BIGINT) AS manufacturers,
       CAST(COUNT(*) FILTER (WHERE s.status = 404) AS BIGINT) AS not_found
FROM lookup_requests r JOIN s USING (request_id) GROUP BY 1
""".replace("{status}", LOOKUP_STATUS_SQL)


def lookup(items: DataFrame, manufacturer: str, year_filter: str | None = None) -> DataFrame:
    """One manufacturer's months in month order, optionally narrowed to
    year_months starting with ``year_filter`` (a text prefix, so ``201``
    matches a decade; an empty filter is ignored).  The equality and prefix
    filters reach the Parquet scan, and the lookup table is sorted by key, so
    row groups of other manufacturers are skipped.  No match gives an empty
    frame."""
    hit = items.where(F.col("manufacturer") == manufacturer)
    if year_filter:
        hit = hit.where(F.col("year_month").startswith(year_filter))
    return hit.select(*ITEM_COLUMNS).orderBy("year_month")
