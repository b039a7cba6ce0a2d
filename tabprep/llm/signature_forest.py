"""Near-copy groups of documents by an LSH forest over MinHash signatures.

Every tree of the forest sorts the documents by its own sequence of MinHash
values.  Documents that share a long prefix of it lie next to each other, and
these neighbours are compared first.  How long a prefix must be depends on the
region: it grows where many documents lie together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.components import connected_components
from tabprep.llm.set_links import links_between_groups, set_key, sets_of_shingles
from tabprep.llm.words import mix, shingle_sets
from tabprep.session import materialize, releases_tables, table_path

#: Trees, and the shortest and longest prefix that a region may have.  A pair of similarity s shares a region with probability
#: 1 - (1 - s**depth)**TREES.  For 0.85 that is over 0.9999 in sparse regions and 0.994 in the most crowded ones; for 0.9, 0.9999 there.
TREES, SHORTEST, LONGEST = 16, 4, 8
#: Documents in a region beyond which its prefix grows.
CROWD = 500
#: Shingles hashed at a time.
_CHUNK = 4096
_SEEDS = mix(np.arange(1, TREES * LONGEST + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a set of hashed shingles, tree by tree, scrambled to 32 bits."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), _CHUNK):
        least = np.minimum(least, ((shingles[k:k + _CHUNK, None] ^ (_SEEDS >> np.uint64(7))) * _SEEDS).min(axis=0))
    return (mix(least) >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _signed(width: int):
    """Per document: its set's size, a 128-bit key of the set, and the set's signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, found = [], [], []
            for shingles in shingle_sets(batch.column(1), width):
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                found.append(signature(shingles))
            values = pa.array(np.concatenate([*found, np.zeros(0, np.int32)]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array([key[k] for key in keys], pa.int64()) for k in range(2)),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * len(_SEEDS)), values)],
                ["id", "n", "key", "key2", "signature"])
    return run


def forest_regions(signed: DataFrame) -> DataFrame:
    """Places (region, id, n, path) of documents in regions that they share with others.

    ``signed`` has columns id, n and signature.  A region holds all documents
    with the same first values in one tree: the fewest values, from SHORTEST on, with which it has at most CROWD
    documents, or LONGEST values.  ``path`` holds the tree's values, by which the region is sorted.
    """
    def shared(places: DataFrame) -> DataFrame:
        sizes = places.groupBy("region").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
        return places.join(sizes, "region")

    trees = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.alias("tree"), F.slice("signature", t * LONGEST + 1, F.lit(LONGEST)).alias("path"))))
    places = signed.select("id", "n", trees.alias("at")).select(
        F.xxhash64("at.tree", F.slice("at.path", 1, SHORTEST)).alias("region"), "id", "n", "at.tree", "at.path")
    met = materialize(shared(places), "met")
    deeper = met.where(F.col("held") > CROWD).select(
        "id", "n", "tree", "path", F.explode(F.sequence(F.lit(SHORTEST + 1), F.lit(LONGEST))).alias("depth")).select(
        F.xxhash64("tree", "depth", F.slice("path", F.lit(1), F.col("depth"))).alias("region"), "id", "n", "tree", "path", "depth")
    fitting = shared(deeper).where((F.col("held") <= CROWD) | (F.col("depth") == LONGEST))
    # All documents of a region agree on the depth, as a shorter prefix holds them all.
    first = fitting.groupBy("id", "tree").agg(F.min_by(F.struct("region", "n", "path", "held"), "depth").alias("at"))
    return met.where(F.col("held") <= CROWD).select("region", "id", "n", "path", "held").union(
        first.select("at.region", "id", "at.n", "at.path", "at.held"))


def _neighbours(places: DataFrame) -> DataFrame:
    """Pairs (a, b) to compare first: each document with two others at most.

    One is the neighbour in sorted order with the longest common prefix over all trees, the other the smallest id
    that any of its regions holds.  Documents of a crowded region agree in all values, so any of them serves as neighbour.
    """
    order = Window.partitionBy("region").orderBy("path", "id")
    common = F.size(F.filter(F.sequence(F.lit(1), F.lit(LONGEST)), lambda k: F.slice("path", F.lit(1), k) == F.slice("before", F.lit(1), k)))
    sparse = (places.where(F.col("held") <= CROWD)
              .withColumns({"other": F.lag("id").over(order), "before": F.lag("path").over(order),
                            "least": F.min("id").over(Window.partitionBy("region"))})
              .select("id", "least", "other", F.when(F.col("other").isNotNull(), common).alias("common")))
    crowded = places.where(F.col("held") > CROWD)
    least = crowded.groupBy("region").agg(F.min("id").alias("least"))
    both = sparse.union(crowded.join(least, "region").select("id", "least", F.col("least").alias("other"), F.lit(LONGEST)))
    best = both.groupBy("id").agg(F.min("least").alias("least"), F.max_by("other", F.struct("common", -F.col("other"))).alias("other"))
    return (best.select("id", F.explode(F.array("least", "other")).alias("other")).where("id <> other")
            .select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct())


@releases_tables
def forest_near_copies(docs: DataFrame, width: int = 5, percent: int = 85,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns (``id_col``, n_shingles, component_id, kept) for every row of ``docs``; ``component_id`` is
    the smallest id reachable over links, and ``kept`` marks the document that has it.
    Words are lower-cased.  A text with fewer words is one shingle; a text that is null or has no words has
    none and stands alone.  Ids must be distinct and not null.  Every link is confirmed on the full sets.

    Equal sets count once.  Neighbours in the forest are compared first, which completes most groups.  Where a
    region still spans several groups, its documents are compared block by block, so no document has a limit of partners.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(source.mapInArrow(_signed(width), "id long, n long, key long, key2 long, signature array<int>"), "signed")
    same = ["n", "key", "key2"]
    classes = materialize(signed.where("n > 0").groupBy(*same).agg(F.min_by(F.struct("id", "signature"), "id").alias("first"))
                          .select(*same, "first.id", "first.signature"), "classes")
    places = materialize(forest_regions(classes.select("id", "n", "signature")), "places")
    wanted = places.select("id").distinct()
    sets = materialize(source.join(wanted, "id", "left_semi").mapInArrow(sets_of_shingles(width), "id long, shingles array<long>"), "sets")

    shared = F.size(F.array_intersect("x", "y"))
    links = (_neighbours(places).join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
             .where(100 * F.least(F.size("x"), F.size("y")) >= percent * F.greatest(F.size("x"), F.size("y")))
             .where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b"))
    groups = connected_components(links)
    more = links_between_groups(places.select(F.col("region").alias("shingle"), "id", "n"), sets, groups, percent)
    groups = connected_components(groups.union(more))

    roots = classes.join(groups, F.col("id") == F.col("node"), "left").select(*same, F.coalesce("component", "id").alias("root"))
    component = F.coalesce("root", "id")
    return signed.select("id", *same).join(roots, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), (F.col("id") == component).alias("kept"))


def forest_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-copy groups of all documents: five-word shingles, similarity 0.85 or more."""
    return forest_near_copies(spark.read.parquet(table_path(base, "documents")))
