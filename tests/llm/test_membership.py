"""The bitmap holds back most other rows and none of its own."""

from __future__ import annotations

from pyspark.sql import functions as F

from marqlake.llm.membership import maybe_in


def test_no_own_row_is_held_back(spark):
    ids = spark.range(0, 200_000, 7)
    passed = spark.range(200_000).where(maybe_in(F.col("id"), ids))
    assert passed.join(ids, "id", "left_semi").count() == ids.count()
    assert passed.count() < 1.01 * ids.count()
    assert spark.range(10).where(maybe_in(F.col("id"), ids.limit(0))).count() == 0
