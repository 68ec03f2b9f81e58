"""Structured Streaming over the HTTP request log: lookups per manufacturer
per hour.

Some requests are logged days late, and a backlog can be read in any order.
Each epoch therefore writes only the counts of its own requests, and reading
adds them up, so a request counts in its own hour however late it comes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marqlake.sources import tables
from marqlake.streaming.versioned import read_partials, write_partial

HOURLY = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]
)


def read_request_stream(spark: SparkSession, log_dir: str, max_files_per_trigger: int = 20) -> DataFrame:
    return (
        spark.readStream.schema(tables.LOOKUP_REQUESTS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", "false")
        .parquet(log_dir)
    )


def start_lookup_counts(requests: DataFrame, counts_root: str, checkpoint: str) -> StreamingQuery:
    def each(batch: DataFrame, epoch: int) -> None:
        hour = F.window("requested_at", "1 hour")["start"].alias("hour")
        write_partial(batch.groupBy(hour, "manufacturer").agg(F.count("*").alias("requests")), counts_root, epoch)

    return requests.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_lookup_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    return read_partials(spark, counts_root, HOURLY).groupBy("hour", "manufacturer").agg(F.sum("requests").alias("requests"))


LOOKUP_COUNTS_SQL = """
SELECT CAST(date_trunc('hour', timezone('UTC', requested_at)) AS TIMESTAMP) AS hour, manufacturer,
       CAST(COUNT(*) AS BIGINT) AS requests
FROM lookup_requests GROUP BY 1, 2
"""
