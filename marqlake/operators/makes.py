"""Make-name hygiene: spellings that split one make's figures, and known makes for
misspelt lookups.

Folding a name (Unicode NFKD decomposition, combining marks removed, lower
case) has no Spark built-in, so it is a vectorised pandas UDF.  It runs only
on the distinct make names, after bronze has been summed per name, so the
Python step sees one row per name however many sales rows there are.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marqlake.functions import contract


def fold_text(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def fold_make(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else fold_text(s))


def make_spelling_variants(silver: DataFrame) -> DataFrame:
    """Folded forms shared by two or more distinct make names, with the
    names (binary order), their rows and their units."""
    per_name = silver.groupBy("Make").agg(F.count("*").alias("rows"), F.sum("Quantity").alias("units"))
    folded = per_name.withColumn("folded", fold_make("Make"))
    return (
        folded.groupBy("folded")
        .agg(
            F.sort_array(F.collect_list("Make")).alias("variants"),
            F.sum("rows").alias("rows"),
            F.sum("units").alias("units"),
        )
        .where(F.size("variants") >= 2)
    )


# DuckDB's accent stripping stands in for NFKD folding; the two agree on
# names that carry no compatibility characters.
MAKE_SPELLING_VARIANTS_SQL = """
WITH n AS (SELECT Make, COUNT(*) AS r, SUM(Quantity) AS u FROM bronze_history GROUP BY 1)
SELECT lower(strip_accents(Make)) AS folded, list_sort(list(Make)) AS variants, CAST(SUM(r) AS BIGINT) AS rows,
       CAST(SUM(u) AS BIGINT) AS units
FROM n GROUP BY 1 HAVING COUNT(*) >= 2
"""


def suggest_makes(requests: DataFrame, items: DataFrame, max_distance: int = 2) -> DataFrame:
    """For every requested name that no item has, the known make spelled most like it.

    Names are compared folded, with ``%20`` as a space and without outer white
    space.  The known make with the fewest edits wins, the first in binary order on
    a tie; beyond ``max_distance`` edits there is no suggestion.

    Pairs are found without comparing all names: cut into ``max_distance + 1``
    pieces, a known name shares at least one piece with any name within that
    distance, moved by at most that many places."""
    form = F.btrim(fold_make(F.replace("manufacturer", F.lit("%20"), F.lit(" "))), F.lit(contract.WHITESPACE_CHARS))
    known = items.select("manufacturer").distinct()
    asked = requests.where("manufacturer != ''").groupBy("manufacturer").agg(F.count("*").alias("requests"))
    missed = asked.join(known, "manufacturer", "left_anti").withColumn("form", form)
    makes = known.withColumn("make_form", form).groupBy("make_form").agg(F.min("manufacturer").alias("suggestion"))

    pieces = max_distance + 1
    start, end = F.floor(F.col("size") * F.col("piece") / pieces), F.floor(F.col("size") * (F.col("piece") + 1) / pieces)
    each_piece = F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("piece")
    parts = makes.select("*", F.length("make_form").alias("size"), each_piece)
    parts = parts.withColumn("part", F.substring("make_form", (start + 1).cast("int"), (end - start).cast("int")))

    length = F.length("form")
    sizes = F.explode(F.sequence(F.greatest(length - max_distance, F.lit(0)), length + max_distance)).alias("size")
    probes = missed.select("form").distinct().select("form", sizes).select("*", each_piece)
    probes = probes.withColumn("at", F.explode(F.sequence(F.greatest(start - max_distance, F.lit(0)), start + max_distance)))
    probes = probes.withColumn("part", F.substring("form", (F.col("at") + 1).cast("int"), (end - start).cast("int"))).drop("at").distinct()

    pairs = probes.join(parts, ["size", "piece", "part"]).select("form", "make_form", "suggestion").distinct()
    near = pairs.withColumn("distance", F.levenshtein("form", "make_form").cast("long")).where(F.col("distance") <= max_distance)
    best = near.groupBy("form").agg(F.min(F.struct("distance", "suggestion")).alias("best"))
    return missed.join(best, "form", "left").select("manufacturer", "requests", "best.suggestion", "best.distance")
