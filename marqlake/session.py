"""Spark session settings and the shared scratch folder.

Jobs that write (ingest, split, publish, streaming) put their output under a
folder they are given.  When a job has to pick one itself, it takes a fresh
sub-folder of the shared folder the cluster names in ``spark.checkpoint.dir``,
so that every executor sees the same files and a lost executor loses nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every marqlake job relies on.  AQE re-plans joins at run time:
# it broadcasts a side only when its measured size is under the threshold and
# splits skewed partitions of sort-merge joins.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "marqlake",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the settings above plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide scratch folder: ``spark.checkpoint.dir``, else the
    session's checkpoint folder, else a folder inside the warehouse
    (``spark.sql.warehouse.dir``), which a cluster also keeps on shared
    storage."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = warehouse.rstrip("/") + "/marqlake-scratch"
    return folder.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one job run."""
    return f"{shared_dir(spark)}/marqlake-runs/{label}-{uuid.uuid4().hex[:12]}"


def new_folder(parent: str) -> str:
    """A new, unique folder path under a given one."""
    return f"{parent}/{uuid.uuid4().hex[:12]}"
