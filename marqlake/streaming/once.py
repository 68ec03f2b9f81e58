"""Gate each delivery once, however often and however late it is sent again.

A delivery is known by its header and a fingerprint of its content.  The register
of deliveries keeps one row for every landed file, with the first file of its
delivery; files that are not the first are skipped.  The register is a table and
not stream state, because a copy can land after any time.

Each epoch first writes its part of the register and then its rows, both under its
own label.  A replayed epoch leaves out its own part, so it decides as before and
overwrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marqlake.operators import gate
from marqlake.streaming import feed
from marqlake.streaming.versioned import epoch_label, query_id, read_labelled, read_partials, write_partial

DELIVERY = ["header", "lines", "s1", "s2"]

REGISTER = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("first_file_id", T.LongType()),
        T.StructField("header", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("s1", T.DecimalType(38, 0)),
        T.StructField("s2", T.DecimalType(38, 0)),
    ]
)


def register_deliveries(landed: DataFrame, known: DataFrame) -> DataFrame:
    """One register row for each file of ``landed``.  The first file of a delivery
    is the ``known`` one, else the first to land, then the smallest file_id."""
    files = landed.select("file_id", "landed_at", F.coalesce("header", F.lit("")).alias("header")).distinct()
    arrived = gate.content_prints(landed).join(files, "file_id")
    first = arrived.groupBy(*DELIVERY).agg(F.min(F.struct("landed_at", "file_id"))["file_id"].alias("first_here"))
    earlier = known.where("file_id = first_file_id").select(*DELIVERY, F.col("file_id").alias("first_known"))
    decided = arrived.join(first.join(earlier, DELIVERY, "left"), DELIVERY)
    return decided.withColumn("first_file_id", F.coalesce("first_known", "first_here")).select(*REGISTER.names)


def start_ingest_once(
    landed: DataFrame, bronze_path: str, quarantine_path: str, register_path: str, checkpoint: str, stream: str = "once"
) -> StreamingQuery:
    """Gate the first file of every delivery into bronze and the quarantine, both
    partitioned by ingestion_date; runs until the landed files are done.

    A file must land whole, and files in the order in which they count."""

    def each(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        own = F.col("part") == epoch_label(spark, epoch)
        known = read_labelled(spark, register_path, REGISTER).where(~own)
        write_partial(register_deliveries(batch, known), register_path, epoch)
        first = read_labelled(spark, register_path, REGISTER).where(own & (F.col("file_id") == F.col("first_file_id")))
        new = batch.join(first.select("file_id"), "file_id", "left_semi")
        feed.write_gated(feed.annotate_landed(new), bronze_path, quarantine_path, f"{stream}-{query_id(spark)}", epoch)

    return landed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_skipped_files(spark: SparkSession, register_path: str) -> DataFrame:
    """The files that were skipped, each with the file that it repeats."""
    skipped = read_partials(spark, register_path, REGISTER).where("file_id != first_file_id")
    return skipped.select("file_id", F.col("first_file_id").alias("original_file_id"), "lines")
