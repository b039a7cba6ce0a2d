"""Near-copy groups of documents by exact Jaccard similarity of word shingles.

The join filters by several global orders of the shingles.  If two sets are
similar enough, then under every order of all shingles each set's first few
must contain a common one.  Three orders are used: rarest first, by hash, and
by hash backwards.  Pairs that pass all three are verified exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.components import connected_components
from tabprep.llm.set_links import least_common, links_between_groups, set_key, sets_of_shingles
from tabprep.llm.words import few_rows, shingle_sets
from tabprep.session import materialize, releases_tables, table_path

#: A set's share of shingles, beyond the shortest prefix, that the first screen reads.
SPARE = 0.07
#: Ids broadcast at most to pick documents (16 MB); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000


def _heads(width: int, percent: int):
    """Per document: its set's size, a 128-bit key of the set, and the set's first shingles by hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            sizes, keys, heads = [], [], []
            for found in shingle_sets(batch.column(1), width):
                n = len(found)
                sizes.append(n)
                keys.append(set_key(found))
                heads.append(found[:n - least_common(n, percent) + max(1, int(SPARE * n))].view(np.int64))
            ends = np.cumsum([0, *map(len, heads)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array([key[k] for key in keys], pa.int64()) for k in range(2)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*heads, np.zeros(0, np.int64)])))],
                ["id", "n", "key", "key2", "head"])
    return run


def _repeated(postings: DataFrame, owner: str) -> DataFrame:
    """Postings of shingles that several owners have, with the number of postings as ``df``.

    An aggregate joined back, not a window: adaptive execution can split the
    rows of a very common shingle.
    """
    common = (postings.groupBy("shingle").agg(F.min(owner).alias("low"), F.max(owner).alias("high"),
                                              F.count(F.lit(1)).alias("df"))
              .where("low <> high").select("shingle", "df"))
    return postings.join(common, "shingle")


def _similar(percent: int):
    """Verified similarity of the sets in columns x and y, after the two orders by hash."""
    def prefix(c: str, last: bool):
        size = F.size(c)
        length = size - F.ceil(size * percent / F.lit(100.0)).cast("int") + 1
        return F.slice(c, size - length + 1 if last else F.lit(1), length)

    common = F.size(F.array_intersect("x", "y"))
    return (F.arrays_overlap(prefix("x", False), prefix("y", False))
            & F.arrays_overlap(prefix("x", True), prefix("y", True))
            & (100 * common >= percent * (F.size("x") + F.size("y") - common)))


@releases_tables
def near_copies(docs: DataFrame, width: int = 5, percent: int = 80,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Returns (``id_col``, n_shingles, component_id) for every row of ``docs``.
    Two documents link when ``100 * intersection >= percent * union`` of
    their distinct shingles of ``width`` lower-case words.  ``component_id``
    is the smallest id reachable over links.  A text with fewer words is one shingle; a text that is null or has
    no words has 0 shingles and stands alone.  Ids must be distinct and not null.  No
    link is lost: equal sets count once, and everything else is an exact filter.

    1. A set joins the search only if enough of its first shingles by hash occur in other sets.
    2. Of the remaining sets all shingles are counted, and each is indexed under its rarest ones.
    3. Sets that share an index shingle are compared with one of them; most groups are complete then.
    4. Where a shingle still spans several groups, its sets are compared block by block.
    """
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    heads = materialize(source.mapInArrow(_heads(width, percent),
                                          "id long, n long, key long, key2 long, head array<long>"), "heads")
    same = ["n", "key", "key2"]
    classes = materialize(heads.where("n > 0").groupBy(*same).agg(F.min("id").alias("first_id"),
                                                                 F.count(F.lit(1)).alias("copies")), "classes")

    postings = heads.select("key", F.explode("head").alias("shingle"))
    needed = F.ceil(F.col("n") * percent / F.lit(100.0))
    # The smallest similar set has `needed` shingles, so at least its spare ones are common too.
    spare = F.greatest(F.lit(1), F.floor(SPARE * needed))
    chosen = (_repeated(postings, "key").groupBy("key").agg(F.count(F.lit(1)).alias("hits"))
              .join(classes, "key").where(F.col("hits") >= spare * F.col("copies"))
              .select(F.col("first_id").alias("id")))
    chosen = materialize(chosen, "chosen")
    side = F.broadcast(chosen) if chosen.count() <= BROADCAST_IDS else chosen
    sets = materialize(source.join(side, "id", "left_semi").mapInArrow(sets_of_shingles(width), "id long, shingles array<long>"),
                       "sets")

    counted = _repeated(sets.select("id", F.size("shingles").cast("long").alias("n"), F.explode("shingles").alias("shingle")), "id")
    rarest = (counted.groupBy("id", "n").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("found"))
              .where(F.size("found") >= needed)
              .select("id", "n", F.explode(F.slice("found", F.lit(1), (F.size("found") - needed + 1).cast("int"))).alias("one")))
    index = materialize(rarest.select("id", "n", F.col("one.shingle").alias("shingle")), "index")

    centres = index.groupBy("shingle").agg(F.min(F.struct(F.xxhash64("id", "shingle"), "id", "n")).alias("least")).select(
        "shingle", F.col("least.id").alias("centre"), F.col("least.n").alias("centre_n"))
    pairs = (index.join(centres, "shingle").where("id <> centre")
             .where(100 * F.least("n", "centre_n") >= percent * F.greatest("n", "centre_n"))
             .select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct())
    links = materialize(
        pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        .where(_similar(percent)).select("a", "b"), "links")
    groups = connected_components(links)
    more = links_between_groups(index, sets, groups, percent)
    groups = connected_components(groups.select("node", "component").union(more))

    classes = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        *same, F.coalesce("component", "first_id").alias("component_id"))
    return heads.select("id", *same).join(classes, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def near_copy_groups(spark: SparkSession, base: str) -> DataFrame:
    """Near-copy groups of all documents: four-word shingles, similarity 0.85 or more."""
    return near_copies(spark.read.parquet(table_path(base, "documents")), width=4, percent=85)
