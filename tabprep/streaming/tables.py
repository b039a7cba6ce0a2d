"""Versioned target tables for micro-batch results and merges.

Each micro-batch writes a new version of its target, named by the batch id;
the previous version is the newest complete one with a smaller batch id.
Replaying a batch after a failure rebuilds the same version from the same
predecessor, so no row is lost or applied twice, and readers only ever see
complete versions (Spark's commit protocol publishes a version's files and
``_SUCCESS`` marker only when its job succeeds).

``VersionedTable`` writes the whole table each time, which suits small results.
``BucketedTable`` rewrites only the hash buckets that a batch touches.
"""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.session import delete_folder
from tabprep.sources.files import is_complete_table

_VERSION = re.compile(r"v(\d{12})")


def _children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in files.listStatus(folder)] if files.exists(folder) else []


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._known: list[int] | None = None   # complete versions seen by this process

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:012d}"

    def versions(self) -> list[int]:
        """Batch ids of the complete versions, ascending.

        Listed from storage once per process, each confirmed by its marker,
        then kept up to date by ``write``.
        """
        if self._known is None:
            found = map(_VERSION.fullmatch, _children(self.spark, self.root))
            self._known = sorted(v for v in (int(m[1]) for m in found if m) if is_complete_table(self.spark, self.path(v)))
        return list(self._known)

    def read(self, version: int) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path(version))

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def before(self, batch_id: int) -> DataFrame:
        """The newest complete version older than ``batch_id`` (empty if none)."""
        older = [v for v in self.versions() if v < batch_id]
        return self.read(older[-1]) if older else self.empty()

    def current(self) -> DataFrame:
        vs = self.versions()
        return self.read(vs[-1]) if vs else self.empty()

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.select(*[f.name for f in self.schema.fields]).write.mode("overwrite").parquet(
            self.path(batch_id))
        known = self.versions()
        self._known = sorted(set(known) | {batch_id})


class BucketedTable:
    """A table that micro-batches merge into by ``key``.

    Rows lie in ``buckets`` hash buckets.  A batch reads and writes only those that hold its keys, and an
    index of one row per bucket names the version that wrote each bucket last.  A version is complete once its
    index is.  The number of buckets is fixed by the first batch; a later wish for another one is ignored.

    Of each bucket, the present state and the one before stay; older ones go if this object wrote them.
    """

    _INDEX = T.StructType([T.StructField("bucket", T.IntegerType()), T.StructField("version", T.LongType()),
                           T.StructField("buckets", T.IntegerType())])

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int):
        self.spark, self.root, self.schema, self.key = spark, root.rstrip("/"), schema, key
        self.index = VersionedTable(spark, f"{self.root}/index", self._INDEX)
        stored = self.index.current().select("buckets").first()
        self.buckets = stored.buckets if stored else buckets
        self._written: dict[int, list[str]] = defaultdict(list)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def _path(self, version: int, bucket: int | None = None) -> str:
        return f"{self.root}/rows/v{version:012d}" + ("" if bucket is None else f"/bucket={bucket}")

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets of the keys in ``rows``."""
        return sorted(r.bucket for r in rows.select(self._bucket().alias("bucket")).distinct().collect())

    def _rows(self, index: DataFrame, buckets: list[int] | None) -> DataFrame:
        paths = [self._path(r.version, r.bucket) for r in index.collect() if buckets is None or r.bucket in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def before(self, batch_id: int, buckets: list[int]) -> DataFrame:
        """Rows of some buckets before the batch."""
        return self._rows(self.index.before(batch_id), buckets)

    def read(self, version: int, buckets: list[int]) -> DataFrame:
        return self._rows(self.index.read(version), buckets)

    def current(self) -> DataFrame:
        return self._rows(self.index.current(), None)

    def write(self, df: DataFrame, batch_id: int, buckets: list[int]) -> None:
        """Replace the rows of ``buckets`` by ``df``, which holds keys of these buckets only."""
        if buckets:
            # Rebalancing gives a bucket to one task, and splits it among several if it is large.
            (df.select(*self.schema.names).withColumn("bucket", self._bucket()).hint("rebalance", F.col("bucket"))
             .write.mode("overwrite").partitionBy("bucket").parquet(self._path(batch_id)))
        names = set(_children(self.spark, self._path(batch_id))) if buckets else set()
        kept = [(r.bucket, r.version) for r in self.index.before(batch_id).collect() if r.bucket not in buckets]
        # A bucket that lost all its rows has no folder.
        new = [(b, batch_id) for b in buckets if f"bucket={b}" in names]
        self.index.write(self.spark.createDataFrame([(*row, self.buckets) for row in kept + new], self._INDEX).coalesce(1), batch_id)
        for bucket, version in new:
            written, path = self._written[bucket], self._path(version, bucket)
            if path not in written:  # a batch may be written again
                written.append(path)
            while len(written) > 2:
                delete_folder(self.spark, written.pop(0))
