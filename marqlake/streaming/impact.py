"""Keep the lookup table current as files land and report what each file changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marqlake.operators import gate, keyed
from marqlake.streaming.feed import DELIVERY_STATE, annotate_landed
from marqlake.streaming.versioned import BucketedTable, epoch_label, read_partials, write_partial

IMPACT = T.StructType([T.StructField(c, T.LongType()) for c in ("file_id", "inserted", "changed", "confirmed", "units_change")])


def start_delivery_impact(landed: DataFrame, initial: DataFrame, table_root: str, report_root: str, checkpoint: str) -> StreamingQuery:
    """Upsert the valid rows of landing files into the lookup table, starting from
    ``initial``, and write one row of changes per file.

    A file must land whole, and files in the order in which they count.  A file
    without lines lands as one record without a line number.  A replayed epoch finds
    the table as it was before and overwrites its own part of both."""
    table = BucketedTable(table_root, DELIVERY_STATE, "manufacturer")
    table.start_from(keyed.prior_state(initial))

    def each(batch: DataFrame, epoch: int) -> None:
        files = batch.select("file_id", "landed_at").distinct()
        valid = gate.valid_rows(annotate_landed(batch.where("line_no is not null")), "landed_at").persist()

        def merge(before: DataFrame) -> DataFrame:
            write_partial(keyed.delivery_impact(before, valid, files), report_root, epoch)
            return keyed.delivery_state(before, valid, files, valid.count())

        try:
            table.update(valid.select("Make"), epoch_label(batch.sparkSession, epoch), merge)
        finally:
            valid.unpersist()

    return landed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_delivery_impact(spark: SparkSession, report_root: str) -> DataFrame:
    return read_partials(spark, report_root, IMPACT)
