"""Compression of vectors to short codes: one codebook per part of the vector, learned by k-means.

Parts live with the entry that they are assigned to.  The partitions that
hold an entry's members sum them up where they are, and after each round only
parts that have changed their entry move on.  All arithmetic is on whole
numbers, so results don't depend on order or partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.session import materialize, table_path

#: Shares into which the members of an entry are dealt, so that an entry with very many of them fills no partition.
SALTS = 64
#: Scaled components stay below this size; sums of their squared differences are then exact in doubles.
LARGEST = 1 << 22


def _sound(x: Column, scale: int) -> Column:
    """Whether a vector has components, and each is a finite number of moderate size."""
    return F.coalesce((F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST / scale)), F.lit(False))


def _points(vectors: pa.Array, scale: int) -> np.ndarray:
    """The vectors of a column without nulls as a matrix of whole numbers, in doubles."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * scale).reshape(len(vectors), -1)


def nearest(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each point by squared distance; ties go to the lower index."""
    entries = entries.astype(np.float64)
    out = np.zeros(len(points), np.int64)
    for k in range(0, len(points), 8192):
        out[k:k + 8192] = ((entries ** 2).sum(axis=1) - 2 * points[k:k + 8192].astype(np.float64) @ entries.T).argmin(axis=1)
    return out


def _home(members: np.ndarray, partitions: int) -> np.ndarray:
    """The partition that keeps the members of a (position, entry, salt)."""
    owner = (members["position"].astype(np.uint64) << np.uint64(32)) | (members["entry"].astype(np.uint64) << np.uint64(16)) | members["salt"]
    return ((owner * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)).astype(np.int64) % partitions


def _by_home(members: np.ndarray, partitions: int) -> Iterator[tuple[int, np.ndarray]]:
    home = _home(members, partitions)
    order = np.argsort(home, kind="stable")
    found, first = np.unique(home[order], return_index=True)
    yield from zip(found.tolist(), np.split(members[order], first[1:]))


def _own(partition: int) -> int:
    return partition


def _first_homes(codebooks: list[np.ndarray], scale: int, partitions: int):
    """Assign the parts of all vectors, and pack them by the partition they belong to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            points = _points(batch.column(1), scale)
            for k, (part, book) in enumerate(zip(np.split(points, len(codebooks), axis=1), codebooks)):
                members = np.zeros(len(part), _member(part.shape[1]))
                members["position"], members["entry"], members["part"] = k, nearest(part, book), part
                members["salt"] = batch.column(0).to_numpy()
                packed = list(_by_home(members, partitions))
                yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in packed], pa.int64()),
                                                  pa.array([m.tobytes() for _, m in packed], pa.binary())], ["home", "members"])
    return run


def _member(width: int) -> np.dtype:
    return np.dtype([("position", "u1"), ("entry", "u2"), ("salt", "u1"), ("part", "i4", (width,))])


def _sums(entries: int):
    """Count and sum of the resident members of each (position, entry)."""
    def run(held: Iterable[tuple[int, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
        for _, members in held:
            owner = members["position"].astype(np.int64) * entries + members["entry"]
            order = np.argsort(owner, kind="stable")
            found, first = np.unique(owner[order], return_index=True)
            sums = np.add.reduceat(members["part"][order].astype(np.int64), first, axis=0)
            counts = np.diff([*first, len(order)])
            yield from zip(found.tolist(), np.column_stack([counts, sums]))
    return run


def _reassign(codebooks: list[np.ndarray], partitions: int):
    """Give each resident member its nearest entry, and pack those whose entry lives elsewhere."""
    def run(held: Iterable[tuple[int, np.ndarray]]) -> Iterator[tuple[int, np.ndarray]]:
        for _, members in held:
            members = members.copy()
            for k, book in enumerate(codebooks):
                at = np.flatnonzero(members["position"] == k)
                members["entry"][at] = nearest(members["part"][at], book)
            yield from _by_home(members, partitions)
    return run


def _split(stay: bool):
    return lambda partition, held: ((home, members) for home, members in held if (home == partition) == stay)


def _moved(members: RDD, codebooks: list[np.ndarray], partitions: int) -> tuple[RDD, RDD]:
    """Members after the next assignment.  Only those with a new home are shuffled; the second result is to be released."""
    assigned = members.mapPartitions(_reassign(codebooks, partitions), preservesPartitioning=True).persist(StorageLevel.MEMORY_AND_DISK)
    stay = assigned.mapPartitionsWithIndex(_split(True), preservesPartitioning=True)
    move = assigned.mapPartitionsWithIndex(_split(False)).partitionBy(partitions, _own)
    return stay.union(move), assigned


def learn_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> list[np.ndarray]:
    """Learn one codebook of at most ``entries`` rows for each of ``parts`` equal consecutive parts of the vectors.

    A component x counts as ``floor(scale * x)``.  The vectors of smallest id are the first entries.  Each of ``rounds``
    rounds assigns every part to its nearest entry and replaces each entry by the floored mean of its parts; an entry without
    parts stays.  Vectors that are null or hold null, non-finite or huge components (``scale * x`` of 2**22
    or more) take no part, and neither do those of another length than the first entry.  Without vectors the codebooks are empty.

    The driver sees the codebooks and one sum per entry.
    """
    x = F.col(vector_col)
    sound = vectors.where(_sound(x, scale)).select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    first = sound.orderBy("id", "vector").limit(entries).collect()
    if not first:
        return [np.zeros((0, 0), np.int64)] * parts
    size = len(first[0].vector)
    if size % parts or entries > 1 << 16 or parts > 255:
        raise ValueError(f"vectors of {size} components don't divide into {parts} codebooks of {entries} entries")
    start = np.floor(np.array([r.vector for r in first if len(r.vector) == size]) * scale).astype(np.int64)
    codebooks = np.split(start, parts, axis=1)

    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = _member(size // parts)
    packed = (sound.where(F.size("vector") == size)
              .select(F.pmod(F.xxhash64("id", F.monotonically_increasing_id()), F.lit(SALTS)).cast("int").alias("salt"), "vector")
              .mapInArrow(_first_homes(codebooks, scale, partitions), "home long, members binary"))
    members = packed.rdd.map(lambda r: (r.home, np.frombuffer(r.members, kind))).partitionBy(partitions, _own)
    held: list[RDD] = []
    for left in range(rounds - 1, -1, -1):
        totals = members.mapPartitions(_sums(entries)).reduceByKey(np.add).collect()
        codebooks = [book.copy() for book in codebooks]
        for owner, (count, *sums) in totals:
            codebooks[owner // entries][owner % entries] = np.array(sums) // count
        if left:
            members, assigned = _moved(members, codebooks, partitions)
            held.append(assigned)
            if len(held) > 2:  # the last two hold what the next sums read
                held.pop(0).unpersist()
    for assigned in held:
        assigned.unpersist()
    return codebooks


def encode(vectors: DataFrame, codebooks: list[np.ndarray], scale: int = 1024, vector_col: str = "embedding") -> DataFrame:
    """The rows of ``vectors`` that have a code, with the columns __code and __error appended.

    The code holds the index of the nearest entry for each part, two hex digits each (four for codebooks of more than 256 entries);
    the error is the squared distance to these entries.  Vectors that can't be learned from have no code.
    """
    size, digits = sum(book.shape[1] for book in codebooks), 2 if len(codebooks[0]) <= 256 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _points(batch.column(batch.schema.get_field_index(vector_col)), scale) if len(batch) else np.zeros((0, size))
            codes, error = np.zeros((len(points), len(codebooks)), f">u{digits // 2}"), np.zeros(len(points))
            for k, (part, book) in enumerate(zip(np.split(points, len(codebooks), axis=1), codebooks)):
                codes[:, k] = at = nearest(part, book)
                error += ((part - book[at]) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([row.tobytes().hex() for row in codes], pa.string()),
                                              pa.array(error.astype(np.int64))], [*batch.schema.names, "__code", "__error"])

    schema = vectors.schema.add("__code", "string").add("__error", "long") if size else None
    if schema is None:
        return vectors.limit(0).withColumns({"__code": F.lit(""), "__error": F.lit(0).cast("long")})
    kept = vectors.where(_sound(F.col(vector_col), scale) & (F.size(vector_col) == size))
    return kept.mapInArrow(run, schema)


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers by codebook, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(v) for book in codebooks for v in book.ravel().tolist()).encode()).hexdigest()


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", **options) -> DataFrame:
    """Codes of all vectors from codebooks learned on them, with their errors.

    Returns (vec_id, code, error, label_error, codebooks_sha256).  ``label_error`` sums the errors of all vectors with the
    same label, nulls together.  Rows with the same id are coded each on its own.  ``options`` go to ``learn_codebooks``.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding"), F.col(label_col).alias("label"))
    codebooks = learn_codebooks(rows, **options)
    coded = materialize(encode(rows, codebooks, options.get("scale", 1024)).select("vec_id", "label", "__code", "__error"), "codes")
    by_label = coded.groupBy(F.col("label").alias("name")).agg(F.sum("__error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("name"))).select(
        "vec_id", F.col("__code").alias("code"), F.col("__error").alias("error"), "label_error",
        F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes of four bytes for all embeddings."""
    return compress(spark.read.parquet(table_path(base, "embeddings")))
