"""Catalog registration: tables over lake folders, and versioned replacement.

A table is replaced by writing a complete new version into its own folder,
registering that folder as a version table, and then replacing the public
view over it in one catalog operation.  A reader resolves either the old or
the new version, never a half-written one.  Filters on the view reach the
version table's partition pruning.  Superseded version folders are left for
the storage's lifecycle rules to expire; only their catalog entries are
dropped.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def new_version(root: str) -> str:
    """A fresh version folder under ``root``."""
    return f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession, name: str, location: str, schema: T.StructType, partition_by: str | None = None
) -> None:
    """Create (or re-create) the external table ``name`` over ``location``
    and discover its partitions.  Dropping an external table keeps its files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    parts = f"PARTITIONED BY (`{partition_by}`)" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet {parts} LOCATION '{location}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partitions written since the table was created."""
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)


def publish_version(
    spark: SparkSession, name: str, location: str, schema: T.StructType, partition_by: str | None = None
) -> str:
    """Point the public view ``name`` at a fully written version folder.

    Returns the version table's name."""
    version = f"{name}__v{uuid.uuid4().hex[:12]}"
    register_table(spark, version, location, schema, partition_by)
    older = [t.name for t in spark.catalog.listTables() if re.fullmatch(rf"{re.escape(name)}__v[0-9a-f]+", t.name)]
    columns = ", ".join(f"`{f.name}`" for f in schema.fields)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {columns} FROM {version}")
    for old in older:
        if old != version:
            spark.sql(f"DROP TABLE IF EXISTS {old}")
    return version
