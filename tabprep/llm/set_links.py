"""Exact links between sets of shingles: the sets themselves, and their comparison block against block."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.llm.components import connected_components
from tabprep.llm.words import few_rows, mix, shingle_sets
from tabprep.session import materialize, releases_tables

#: Shingles that a block of sets holds on average when pairs are verified block against block.
BLOCK_SHINGLES = 50_000


def least_common(n, percent: int):
    """The smallest intersection that a set of n shingles can have with a similar one."""
    return -(-n * percent // 100)


def set_key(shingles: np.ndarray) -> tuple[int, int]:
    """A 128-bit key of a set; equal sets have equal keys."""
    halves = (mix(shingles), mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))
    return tuple(int(half.sum(dtype=np.uint64).view(np.int64)) for half in halves)


def sets_of_shingles(width: int):
    """Per document: its set of shingles in ascending order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sets = [found.view(np.int64) for found in shingle_sets(batch.column(1), width)]
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(
                    pa.array(ends), pa.array(np.concatenate([*sets, np.zeros(0, np.int64)])))], ["id", "shingles"])
    return run


def _links_of_blocks(percent: int):
    """Links between sets of two blocks that lie in different components so far, reduced to a forest."""
    def incidence(sets: list[np.ndarray], terms: np.ndarray, rows: int) -> np.ndarray:
        out = np.zeros((rows, len(terms)), np.float32)
        for row, found in enumerate(sets):
            at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
            out[row, at[terms[at] == found]] = 1
        return out

    def shared(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """Common shingles of each set of a and each of b; only shingles on both sides count."""
        terms = np.intersect1d(np.unique(np.concatenate(a)), np.unique(np.concatenate(b)), assume_unique=True)
        out = np.zeros((len(a), len(b)), np.float32)
        step = max(1, 8_000_000 // (len(a) + len(b)))
        for k in range(0, len(terms), step):
            part = terms[k:k + step]
            out += incidence(a, part, len(a)) @ incidence(b, part, len(b)).T
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for left, right in zip(batch.column(0), batch.column(1)):
                sides = []
                for side in (left.values, right.values):
                    ids, groups, sets = (side.field(k) for k in range(3))
                    ends = sets.offsets.to_numpy()
                    flat = sets.values.to_numpy()
                    sides.append((ids.to_numpy(), groups.to_numpy(), [flat[p:q] for p, q in zip(ends[:-1], ends[1:])]))
                (ids, groups, a), (ids2, groups2, b) = sides
                maybe = groups[:, None] != groups2[None, :]
                for last in (False, True):
                    if maybe.any():
                        cut = [[s[least_common(len(s), percent) - 1:] if last else s[:len(s) - least_common(len(s), percent) + 1]
                                for s in side] for side in (a, b)]
                        maybe &= shared(*cut) > 0
                if not maybe.any():
                    continue
                common = shared(a, b)
                sizes = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None, :]
                root: dict[int, int] = {}
                for i, j in np.argwhere(maybe & (100 * common >= percent * (sizes - common))).tolist():
                    ends = []
                    for node in (int(groups[i]), int(groups2[j])):
                        while root.get(node, node) != node:
                            node = root[node]
                        ends.append(node)
                    if ends[0] != ends[1]:
                        root[max(ends)] = min(ends)
                        out.append((int(ids[i]), int(ids2[j])))
            yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in out], pa.int64()),
                                              pa.array([q for _, q in out], pa.int64())], ["a", "b"])
    return run


@releases_tables
def links_between_groups(index: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links between different groups among sets that share an index shingle.

    Sets that are candidates of each other, directly or through others, form
    families, and each family is dealt to blocks of bounded size.  Two blocks meet
    once if any shingle occurs in both.  Rows grow with the number of blocks and not of pairs of sets.
    """
    marked = index.join(groups, F.col("id") == F.col("node"), "left").select(
        "shingle", "id", "n", F.coalesce("component", "id").alias("grp"))
    mixed = (marked.groupBy("shingle").agg(F.min("grp").alias("low"), F.max("grp").alias("high"), F.min("id").alias("least"))
             .where("low <> high").select("shingle", "least"))
    marked = materialize(marked.join(mixed, "shingle"), "mixed")
    families = connected_components(marked.select("id", "least")).toDF("id", "family")
    members = marked.select("id", "n", "grp").distinct().join(families, "id")
    parts = members.groupBy("family").agg(F.ceil(F.sum("n") / BLOCK_SHINGLES).alias("parts"))
    members = materialize(members.join(parts, "family").select(
        "id", "grp", "family", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part")), "members")
    blocks = materialize(members.join(sets, "id").groupBy("family", "part")
                         .agg(F.collect_list(F.struct("id", "grp", "shingles")).alias("sets")), "blocks")

    places = marked.select("shingle", "id").join(members, "id").select("shingle", "family", "part").distinct()
    meetings = (places.join(places.select("shingle", F.col("part").alias("part2")), "shingle")
                .where("part <= part2").select("family", "part", "part2").distinct())
    return (meetings.join(blocks.withColumnRenamed("sets", "x"), ["family", "part"])
            .join(blocks.select("family", F.col("part").alias("part2"), F.col("sets").alias("y")), ["family", "part2"])
            .select("x", "y").mapInArrow(_links_of_blocks(percent), "a long, b long"))
