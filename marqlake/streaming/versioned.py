"""What streaming jobs write, safe against replayed epochs and new checkpoints.

An epoch's number is unique only within its checkpoint, so everything that an
epoch writes is named by ``epoch_label``: the query's id, which the checkpoint
keeps, and the epoch.  A replayed epoch finds its own label and overwrites the
same rows; a new checkpoint never meets old labels.

* Sums are kept as partial results, one folder for each epoch, and added up on
  read.  Nothing is held as state, and no row can come too late.
* ``VersionedTable`` keeps a table as complete versions, each merged from the one
  before it.
* ``BucketedTable`` keeps a keyed table in hash buckets.  An epoch merges its rows
  into the buckets that they touch and leaves the others alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marqlake.sources.lake import delete_folder


def query_id(spark: SparkSession) -> str:
    """The id of the streaming query whose epoch is being written."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "manual"


def epoch_label(spark: SparkSession, epoch: int) -> str:
    return f"{query_id(spark)}.{epoch:012d}"


def write_partial(df: DataFrame, root: str, epoch: int) -> None:
    """Write one epoch's partial results."""
    df.write.mode("overwrite").parquet(f"{root}/part={epoch_label(df.sparkSession, epoch)}")


def read_labelled(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The partial results of all epochs, each with its epoch's label as ``part``."""
    path, fs = _fs(spark, root)
    with_part = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
    return spark.read.schema(with_part).parquet(root) if fs.exists(path) else spark.createDataFrame([], with_part)


def read_partials(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The partial results of all epochs, to be added up."""
    return read_labelled(spark, root, schema).drop("part")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


class _Versions:
    """Folders ``version=<number>.<label>``.  A version counts once Spark's
    ``_SUCCESS`` marker is there."""

    def __init__(self, root: str, schema: T.StructType):
        self.root = root.rstrip("/")
        self.schema = schema

    def _committed(self, spark: SparkSession) -> list[tuple[int, str]]:
        root, fs = _fs(spark, self.root)
        if not fs.exists(root):
            return []
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        names = [s.getPath() for s in fs.listStatus(root) if s.getPath().getName().startswith("version=")]
        found = (p.getName().removeprefix("version=").split(".", 1) for p in names if fs.exists(path(p, "_SUCCESS")))
        return sorted((int(number), label) for number, label in found)

    def _place(self, spark: SparkSession, label: str) -> tuple[int, list[tuple[int, str]]]:
        """The number of the version with this label, which for a replay is the one
        it had the first time, and the versions before it."""
        versions = self._committed(spark)
        number = next((n for n, own in versions if own == label), versions[-1][0] + 1 if versions else 0)
        return number, [v for v in versions if v[0] < number]

    def _path(self, number: int, label: str) -> str:
        return f"{self.root}/version={number:012d}.{label}"

    def labels(self, spark: SparkSession) -> list[str]:
        """The labels of all versions, in order."""
        return [label for _, label in self._committed(spark)]


class VersionedTable(_Versions):
    """A table in complete versions."""

    def _read(self, spark: SparkSession, version: tuple[int, str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(self._path(*version))

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """The newest version, or None when there is none."""
        versions = self._committed(spark)
        return self._read(spark, versions[-1]) if versions else None

    def update(self, spark: SparkSession, label: str, merge: Callable[[DataFrame | None], DataFrame]) -> None:
        """Write the version of the epoch with this label: ``merge`` gets the
        version before it, which for a replay is the one it got the first time."""
        number, earlier = self._place(spark, label)
        merge(self._read(spark, earlier[-1]) if earlier else None).write.mode("overwrite").parquet(self._path(number, label))


class BucketedTable(_Versions):
    """A keyed table in hash buckets of one of its columns.

    Each epoch writes a version with a complete folder ``bucket=<k>`` for every
    bucket it touches.  The table is the newest folder of each bucket.  The one before
    is kept too, for a replay and for readers that have just started; older ones are
    deleted by the run that wrote them."""

    def __init__(self, root: str, schema: T.StructType, key: str, buckets: int = 64):
        super().__init__(root, schema)
        self.key = key
        self.buckets = buckets
        self._written: set[tuple[int, str]] = set()

    def _bucket(self, key: str) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _own_buckets(self, spark: SparkSession, version: tuple[int, str]) -> dict[int, str]:
        root, fs = _fs(spark, self._path(*version))
        names = [s.getPath().getName() for s in fs.listStatus(root)]
        return {int(name.removeprefix("bucket=")): f"{self._path(*version)}/{name}" for name in names if name.startswith("bucket=")}

    def _newest(self, spark: SparkSession, versions: list[tuple[int, str]]) -> dict[int, str]:
        """Each bucket's newest folder among versions in order."""
        return {bucket: path for version in versions for bucket, path in self._own_buckets(spark, version).items()}

    def _read(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def _write(self, rows: DataFrame, version: tuple[int, str]) -> None:
        dealt = rows.select(*self.schema.names, self._bucket(self.key)).repartition("bucket").sortWithinPartitions("bucket", self.key)
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(self._path(*version))
        self._written.add(version)

    def latest(self, spark: SparkSession) -> DataFrame | None:
        """The whole table, or None when nothing was written yet."""
        versions = self._committed(spark)
        return self._read(spark, list(self._newest(spark, versions).values())) if versions else None

    def start_from(self, initial: DataFrame) -> None:
        """Fill the table with these rows unless it has been written before."""
        if not self._committed(initial.sparkSession):
            self._write(initial, (0, "initial"))

    def update(self, touched: DataFrame, label: str, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the buckets of the keys in ``touched`` (one column) for the epoch
        with this label.  ``merge`` gets the rows of these buckets before the epoch,
        for a replay the same as the first time, and returns them afterwards."""
        spark = touched.sparkSession
        number, earlier = self._place(spark, label)
        before = self._newest(spark, earlier)
        hit = [row.bucket for row in touched.select(self._bucket(touched.columns[0])).distinct().collect()]
        self._write(merge(self._read(spark, [before[b] for b in hit if b in before])), (number, label))
        self._delete_old(spark, earlier, set(before.values()))

    def _delete_old(self, spark: SparkSession, earlier: list[tuple[int, str]], needed: set[str]) -> None:
        for version in earlier:
            if version in self._written:
                own = set(self._own_buckets(spark, version).values())
                if not own & needed:
                    delete_folder(spark, self._path(*version))
                    self._written.remove(version)
                else:
                    for path in own - needed:
                        delete_folder(spark, path)
