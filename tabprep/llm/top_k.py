"""Exact search for the highest inner products with a ball tree per shard.

Vectors are integers, so scores are exact.  A shard's vectors are ordered
into a balanced binary tree whose nodes know the centre and radius of what
they hold.  ``q . centre + |q| * radius`` bounds every inner product below a node.
A search goes down only where that bound reaches the query's current k-th
score, which it takes along from shard to shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.session import materialize, table_path

#: Vectors in a shard, in a leaf of its tree, and queries searched together, on average.
SHARD_ROWS = 8192
LEAF_ROWS = 64
BLOCK_QUERIES = 256

_TREE = "dim int, shard int, ids binary, points binary, centres binary, radii binary"
_BLOCK = "dim int, block int, query_ids binary, queries binary, floors binary"
_FOUND = "query_id long, vec_id long, score long, floor double"


def build_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the points, and centres and radii of the nodes of a complete binary tree over that order.

    Children of node i are 2i + 1 and 2i + 2; a node's points are halved along the coordinate of their largest spread.
    """
    depth = max(0, int(np.ceil(np.log2(max(1, len(points)) / LEAF_ROWS))))
    order, parts = np.arange(len(points)), [np.arange(len(points))]
    centres, radii = [], []
    for level in range(depth + 1):
        for part in parts:
            held = points[part]
            centre = held.mean(axis=0) if len(part) else np.zeros(points.shape[1])
            centres.append(centre)
            radii.append(np.sqrt(((held - centre) ** 2).sum(axis=1).max()) if len(part) else 0.0)
        order = np.concatenate(parts)
        if level < depth:
            halves = []
            for part in parts:
                held = points[part]
                axis = int(np.ptp(held, axis=0).argmax()) if len(part) and points.shape[1] else 0
                by = np.argsort(held[:, axis], kind="stable") if points.shape[1] else np.arange(len(part))
                halves += [part[by[:len(part) // 2]], part[by[len(part) // 2:]]]
            parts = halves
    return order, np.array(centres), np.array(radii)


def _leaf_bounds(count: int, leaves: int) -> np.ndarray:
    """Where each leaf's points begin in the tree's order, given how halves are taken."""
    sizes = np.array([count])
    while len(sizes) < leaves:
        sizes = np.stack([sizes // 2, sizes - sizes // 2], axis=1).ravel()
    return np.concatenate([[0], np.cumsum(sizes)])


def search_tree(tree: tuple, queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, k: int):
    """The best scores of each query in one tree that reach its floor: arrays of query row, vector id and score.

    ``floors`` are k-th scores already known, and are raised in place.
    """
    ids, points, centres, radii = tree
    leaves = (len(radii) + 1) // 2
    starts = _leaf_bounds(len(ids), leaves)
    lengths = np.sqrt((queries ** 2).sum(axis=1))
    # Rounding may lower a bound by a little; no score that counts may be lost by that.
    slack = 1e-9 * lengths * (np.sqrt((centres[0] ** 2).sum()) + radii[0]) * max(1, queries.shape[1]) + 1e-9

    # Go down level by level, with the pairs of query and node whose bound reaches the floor.
    rows, nodes = np.arange(len(queries)), np.zeros(len(queries), np.int64)
    while True:
        bounds = np.einsum("ij,ij->i", queries[rows], centres[nodes]) + lengths[rows] * radii[nodes] + slack[rows]
        keep = bounds >= floors[rows]
        rows, nodes, bounds = rows[keep], nodes[keep], bounds[keep]
        if not len(rows) or nodes[0] >= leaves - 1:
            break
        rows, nodes = np.repeat(rows, 2), np.stack([2 * nodes + 1, 2 * nodes + 2], axis=1).ravel()

    # Each query visits its leaves from the highest bound down and stops below its k-th score.
    found_ids = [np.zeros(0, np.int64)] * len(queries)
    found = [np.zeros(0)] * len(queries)
    order = np.lexsort((-bounds, rows))
    rows, nodes, bounds = rows[order], nodes[order] - (leaves - 1), bounds[order]
    edges = np.searchsorted(rows, np.arange(len(queries) + 1))
    for q in range(len(queries)):
        for at in range(edges[q], edges[q + 1]):
            if bounds[at] < floors[q]:
                break
            a, b = starts[nodes[at]], starts[nodes[at] + 1]
            scores = points[a:b] @ queries[q]
            good = (scores >= floors[q]) & (ids[a:b] != query_ids[q])
            if good.any():
                scores, names = np.concatenate([found[q], scores[good]]), np.concatenate([found_ids[q], ids[a:b][good]])
                best = np.lexsort((names, -scores))[:k]
                found[q], found_ids[q] = scores[best], names[best]
                if len(best) == k:
                    floors[q] = max(floors[q], found[q][-1])
    return np.repeat(np.arange(len(queries)), [len(f) for f in found]), np.concatenate(found_ids), np.concatenate(found)


def _matrix(values: pd.Series, dim: int) -> np.ndarray:
    return np.array(values.tolist(), np.float64).reshape(len(values), dim)


def _tree(rows: pd.DataFrame) -> pd.DataFrame:
    dim = int(rows["dim"].iloc[0])
    rows = rows.sort_values("id")
    points = _matrix(rows["vector"], dim)
    order, centres, radii = build_tree(points)
    return pd.DataFrame([{"dim": dim, "shard": rows["shard"].iloc[0], "ids": rows["id"].to_numpy(np.int64)[order].tobytes(),
                          "points": points[order].tobytes(), "centres": centres.tobytes(), "radii": radii.tobytes()}])


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    dim = int(rows["dim"].iloc[0])
    return pd.DataFrame([{"dim": dim, "block": rows["block"].iloc[0], "query_ids": rows["id"].to_numpy(np.int64).tobytes(),
                          "queries": _matrix(rows["vector"], dim).tobytes(), "floors": rows["floor"].to_numpy(np.float64).tobytes()}])


def _search(k: int):
    """Search blocks of queries in trees.  Each tree comes before the blocks that it has to answer, so one is held at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = here = None
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                dim = row["dim"]
                if row["ids"] is not None:
                    ids, radii = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["radii"])
                    tree = (ids, np.frombuffer(row["points"]).reshape(len(ids), dim), np.frombuffer(row["centres"]).reshape(len(radii), dim), radii)
                    here = (dim, row["shard"])
                elif here == (dim, row["shard"]):  # else no vector of this length lies in the shard
                    query_ids, floors = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["floors"]).copy()
                    queries = np.frombuffer(row["queries"]).reshape(len(query_ids), dim)
                    rows, names, scores = search_tree(tree, queries, query_ids, floors, k)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(query_ids[rows]), pa.array(names), pa.array(scores.astype(np.int64)), pa.array(floors[rows])],
                        ["query_id", "vec_id", "score", "floor"])
    return run


def top_products(vectors: DataFrame, is_query, k: int = 5, scale: int = 256,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    Components x count as ``floor(scale * x)``.  ``is_query`` is a condition
    on the columns of ``vectors``.  Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id, and a
    query with fewer others gets them all.  A vector that is null or holds a null or a value
    that is not finite takes no part.  Only vectors of the same length are compared.  Ids must be distinct and not null.
    Scores are exact while they and their partial sums stay below 2**53.

    Queries go in blocks to every shard, and each shard is one task.  First each block searches one shard, and
    its k-th scores then serve as floors in all others.
    """
    x = F.col(vector_col)
    sound = x.isNotNull() & ~F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = materialize(vectors.where(sound).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asked"), F.size(x).alias("dim"),
        F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector")), "vectors")
    counts = rows.agg(F.count(F.lit(1)).alias("all"), F.count_if("asked").alias("asked")).first()
    shards, blocks = -(-counts["all"] // SHARD_ROWS) or 1, -(-counts["asked"] // BLOCK_QUERIES) or 1
    spread = F.xxhash64("id")
    trees = materialize(rows.withColumn("shard", F.pmod(spread, F.lit(shards)).cast("int")).groupBy("dim", "shard")
                        .applyInPandas(_tree, _TREE), "trees")
    asked = rows.where("asked").withColumn("block", F.pmod(spread, F.lit(blocks)).cast("int"))
    home = F.pmod("block", F.lit(shards)).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.lit(shards - 1)), lambda shard: shard != home)

    def search(queries: DataFrame, where: Column) -> DataFrame:
        """Search each block of queries in the shards of the array ``where``."""
        packed = queries.groupBy("dim", "block").applyInPandas(_block, _BLOCK).withColumn("shard", F.explode(where))
        return (trees.unionByName(packed, allowMissingColumns=True).repartitionById(shards, F.col("shard"))
                .sortWithinPartitions("dim", F.col("block").asc_nulls_first()).mapInArrow(_search(k), _FOUND))

    first = materialize(search(asked.withColumn("floor", F.lit(float("-inf"))), F.array(home)), "first-scores")
    known = first.groupBy("query_id").agg(F.max("floor").alias("floor"))
    raised = asked.join(known, F.col("id") == F.col("query_id"), "left").withColumn(
        "floor", F.coalesce("floor", F.lit(float("-inf"))))
    found = first.union(search(raised, others))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five highest scores of every fiftieth vector against all others."""
    return top_products(spark.read.parquet(table_path(base, "embeddings")), F.col("vec_id") % 50 == 0)
