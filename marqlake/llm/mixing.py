"""Mixing sources to target weights.

Sources are the leaves of a tree, such as domain, language, source.  A token
budget is handed down the tree by weight.  A leaf can give its tokens a limited
number of times; what it cannot give goes to its siblings first, and to the
siblings of its ancestors only when all of them are exhausted.  A leaf is read
in epochs, each in its own seeded order, and gives the prefix that fills its
budget: some whole epochs and the beginning of the next one.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Path = tuple[str | None, ...]
SLOTS = 4096  # parts of an epoch's order that are summed before the exact cut is sought
# how often a leaf is taken whole, and how many tokens remain to be taken then
_PLAN = pa.schema({"leaf": pa.string(), "whole": pa.int64(), "rest": pa.int64()})


def share_out(budget: int, weights: Sequence[float], limits: Sequence[int]) -> list[int]:
    """Split a budget by weight so that no part exceeds its limit.

    What full parts cannot take is split among the others by their weights.  A
    part of weight 0 gets nothing.  Rounding favours earlier parts."""
    given = [0] * len(weights)
    open_parts = [k for k, w in enumerate(weights) if w > 0 and limits[k] > 0]
    while open_parts and budget > 0:
        total = sum(weights[k] for k in open_parts)
        full = [k for k in open_parts if budget * weights[k] / total >= limits[k]]
        if not full:
            exact = [budget * weights[k] / total for k in open_parts]
            for k, x in zip(open_parts, exact):
                given[k] = int(x)
            for k in open_parts[: budget - sum(int(x) for x in exact)]:
                given[k] = min(limits[k], given[k] + 1)
            break
        for k in full:
            given[k] = limits[k]
            budget -= limits[k]
        taken = set(full)
        open_parts = [k for k in open_parts if k not in taken]
    return given


def leaf_budgets(limits: Mapping[Path, int], budget: int, weights: Mapping[Path, float]) -> dict[Path, int]:
    """Tokens for each leaf.  ``weights`` holds weights relative to siblings, by
    the path of a node at any level; a node without one weighs 1."""
    children: dict[Path, set[Path]] = {}
    reach: Counter[Path] = Counter()  # what the leaves below a node can give, without those of weight 0
    for leaf, n in limits.items():
        for depth in range(len(leaf)):
            children.setdefault(leaf[:depth], set()).add(leaf[: depth + 1])
        for depth in range(len(leaf), -1, -1):
            if weights.get(leaf[:depth], 1) <= 0:
                break
            reach[leaf[:depth]] += n
    given = {(): min(budget, reach[()])}
    nodes = [()]
    for node in nodes:  # grows while it is read
        below = sorted(children.get(node, ()), key=json.dumps)
        given |= zip(below, share_out(given[node], [weights.get(c, 1) for c in below], [reach[c] for c in below]))
        nodes += below
    return {leaf: given[leaf] for leaf in limits}


def _measured(df: DataFrame) -> DataFrame:
    """A table with one row for each leaf, as rows whose size Spark knows.  Joins
    then broadcast it if that size allows, before anything else is shuffled."""
    return df.sparkSession.createDataFrame(df.toArrow())


def mix(docs: DataFrame, levels: Sequence[Column], tokens: Column, weights: Mapping[Path, float], budget: int | None = None, max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Repeat, keep or leave out rows so that the leaves' tokens follow the weights.

    ``levels`` give a row's path in the tree (null is a name like any other) and
    ``tokens`` its size (null: 0).  Without a ``budget``, as many tokens are drawn
    as there are.  Returns the rows with two columns added or replaced: ``epoch``
    (from 0) and ``taken_tokens``; the last row of a leaf may be taken in part.
    Rows without tokens are taken whenever their place in the order is.  Equal
    rows stand at the same place and are taken together."""
    spark = docs.sparkSession
    leaf, size = F.to_json(F.array(*(x.cast("string") for x in levels))), F.coalesce(tokens.cast("long"), F.lit(0))
    rows = docs.select(F.struct("*").alias("row"), leaf.alias("leaf"), size.alias("size"))
    found = rows.groupBy("leaf").agg(F.sum("size").alias("n")).collect()  # one row for each leaf
    have = {tuple(json.loads(r.leaf)): r.n for r in found}
    budget = sum(have.values()) if budget is None else budget
    given = leaf_budgets({path: n * max_epochs for path, n in have.items()}, budget, weights)
    plan = [dict(zip(_PLAN.names, (r.leaf, *divmod(given[path], max(1, r.n))))) for r, path in zip(found, have)]
    plan = spark.createDataFrame(pa.Table.from_pylist(plan, _PLAN))

    # the last epoch's order, and where each leaf's budget ends in it: first the slot, then the place in the slot
    place = F.xxhash64(F.lit(seed), "whole", "row.doc_id", F.xxhash64("row.text"))
    rows = rows.join(plan, "leaf").withColumn("place", place).withColumn("slot", F.shiftright("place", 64 - SLOTS.bit_length() + 1))
    cut = _crossing(rows.where("rest > 0").groupBy("leaf", "rest", "slot").agg(F.sum("size").alias("size")), ["leaf"], "slot", F.col("rest"))
    cut = _measured(cut.select("leaf", F.col("slot").alias("cut_slot"), (F.col("rest") - F.col("before")).alias("in_slot")))
    last = rows.join(cut, "leaf").where("slot = cut_slot").groupBy("leaf", "in_slot", "place").agg(F.sum("size").alias("size"))
    last = _crossing(last, ["leaf"], "place", F.col("in_slot"))
    last = _measured(last.select("leaf", F.col("place").alias("end"), (F.col("in_slot") - F.col("before")).alias("part")))

    rows = rows.join(last, "leaf", "left")
    epochs = F.col("whole") + F.when(F.col("place") <= F.col("end"), 1).otherwise(0)
    rows = rows.where(epochs > 0).withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), epochs - 1)))
    partial = (F.col("epoch") == F.col("whole")) & (F.col("place") == F.col("end"))
    rows = rows.withColumn("taken", F.when(partial, F.least("part", "size")).otherwise(F.col("size")))
    return rows.select("row.*", F.col("epoch").alias("_epoch"), "taken").withColumns({"epoch": F.col("_epoch"), "taken_tokens": F.col("taken")}).drop("_epoch", "taken")


def _crossing(sizes: DataFrame, by: list[str], order: str, goal: Column) -> DataFrame:
    """The row in which the running total of ``size`` reaches the goal, with the
    total ``before`` it."""
    upto = F.sum("size").over(Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
    return sizes.withColumn("before", upto - F.col("size")).where((F.col("before") < goal) & (F.col("before") + F.col("size") >= goal))
