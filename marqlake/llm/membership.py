"""A fixed-size bitmap that spares most rows a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
_GROUP = 32_768  # bits in one row of Spark's bitmap aggregate


def bitmap(slots: DataFrame) -> np.ndarray:
    """A bitmap of 8 MB with the bits of the given slots (one long column, any
    value modulo ``BITS``)."""
    found = slots.select((F.pmod(F.col(slots.columns[0]), F.lit(BITS)) + 1).alias("slot"))
    found = found.groupBy(F.bitmap_bucket_number("slot").alias("group")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    table = np.zeros((BITS // _GROUP, _GROUP // 8), np.uint8)
    for row in found.collect():  # at most 2,048 rows of 4 KB
        table[row.group - 1] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def held(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Whether the bits of some slots below ``BITS`` are set."""
    return (table[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def maybe_in(column: Column, ids: DataFrame) -> Column:
    """Whether a value may be among the ids (one long column).

    True for each of them and for a few others, so use it before a join that is
    exact.  The bitmap takes 8 MB however many ids there are; the more there
    are, the fewer rows it holds back."""
    table = bitmap(ids.select(F.xxhash64(ids.columns[0])))

    @F.arrow_udf("boolean")
    def check(slots: pa.Array) -> pa.Array:
        return pa.array(held(table, slots.to_numpy(zero_copy_only=False)))

    return check(F.pmod(F.xxhash64(column), F.lit(BITS)))
