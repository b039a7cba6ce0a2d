"""Session helpers: reliable checkpoint storage and lineage cutting."""

from __future__ import annotations

import functools
import os
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Whether Spark deletes a query's shuffle files as soon as the query ends, not when its DataFrame is collected as garbage.
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables stored so far by the innermost running operator that releases its tables.
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir`` (or a directory already
    set on the SparkContext).  Only a local-mode session without one gets a
    private temporary folder; a cluster session without one is an error,
    because a machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder (HDFS, S3, ...) for this cluster session"
            )
        configured = tempfile.mkdtemp(prefix="tabprep-ckpt-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    got = sc._jsc.sc().getCheckpointDir()
    return got.get() if got.isDefined() else configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` as a parquet table in the checkpoint folder.

    Multi-pass operators (sequential outlier fences, k-means, splits) and
    long pipelines read their input many times.  A written table avoids
    recomputing upstream joins, keeps later plans short, and lets a lost
    executor's work be re-read from reliable storage instead of recomputed.
    Being columnar, later passes read only the columns they use.

    The shuffle files behind it are deleted once it is written, so the steps
    of a long job don't pile up on the executors' disks.

    The table stays until the session's owner clears the folder, unless an
    operator marked with ``releases_tables`` runs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    made = _stored.get()
    if made is not None:
        made.append(path)
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.unset(CLEANUP_CONF) if before is None else spark.conf.set(CLEANUP_CONF, before)
    return spark.read.parquet(path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has written in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def releases_tables(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark an operator whose stored tables are deleted once its result is stored.

    Only tables that this very call has stored with ``materialize`` go, by
    their recorded names, also if the call fails.  The result is a stored table too.  If the call
    belongs to another marked operator, its result goes with that one's tables; else it stays.
    """
    @functools.wraps(operator)
    def run(*args, **options) -> DataFrame:
        outer, made = _stored.get(), []
        token = _stored.set(made)
        spark, result = SparkSession.active(), None
        try:
            stored = materialize(operator(*args, **options), operator.__name__.strip("_"))
            result = made.pop()
        finally:
            _stored.reset(token)
            for path in made:
                delete_folder(spark, path)
            if outer is not None and result:
                outer.append(result)
        return stored
    return run


def table_path(base: str, name: str) -> str:
    """Path of the parquet table ``name`` in the folder ``base``."""
    return os.path.join(base, f"{name}.parquet")
