"""Mixing of document sources to target weights by entropy balancing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.session import materialize, releases_tables, table_path

#: Rates are summed as whole multiples of this fraction, so that sums don't depend on their order.
RATE_UNIT = 1 << 20
#: Documents of each source and class of size (powers of two) that may get or lose a copy to close the source's gap.
MOVABLE = 8

WORDS = r"[^\x20\x09-\x0D]+"


def capped_shares(sizes: list[int], weights: list[float], cap: float) -> list[float]:
    """Share the sum of sizes by weight, at most ``cap`` times its size for each; the excess is shared anew."""
    out, open_ones, left = [0.0] * len(sizes), list(range(len(sizes))), float(sum(sizes))
    while open_ones:
        unit = left / sum(weights[k] for k in open_ones)
        full = [k for k in open_ones if weights[k] * unit > cap * sizes[k]]
        for k in full or open_ones:
            out[k] = float(cap * sizes[k]) if full else weights[k] * unit
            left -= out[k] if full else 0
        open_ones = [k for k in open_ones if full and k not in set(full)]
    return out


def _tilts(sized: DataFrame, sources: DataFrame, cap: float) -> DataFrame:
    """Solve the dual of the entropy problem: ``sources`` with the log factor (tilt) that meets each target.

    Minimises the rates' relative entropy to the documents' base rates, weighted by size.  The
    solution multiplies the base rates of a source by one factor and clips them
    at the cap.  Newton steps start from factors of one.  Each is one aggregation over the words per source and base rate.
    """
    words = materialize(sized.where("size > 0").groupBy("source", "base").agg(F.sum("size").alias("words")), "words")
    free = F.col("base") * F.exp("tilt")
    gap, close = F.col("target") - F.col("taken"), F.col("target") * 1e-7
    # The curve bends where rates reach the cap.  So steps are damped, and one that leaves the range between
    # the nearest tilts known to be too low and too high goes to its middle instead.
    step = F.when(F.col("slope") > 0, F.greatest(F.lit(-2.0), F.least(F.lit(2.0), gap / F.col("slope")))).otherwise(2.0 * F.signum(gap))
    low, high = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
    there = F.col("tilt") + step
    following = F.when((there > low) & (there < high), there).otherwise((low + high) / 2)
    now = sources.withColumns({"tilt": F.lit(0.0), "low": F.lit(float("-inf")), "high": F.lit(float("inf"))})
    for _ in range(100):
        taken = (words.join(now.select("name", "tilt"), F.col("source").eqNullSafe(F.col("name")))
                 .groupBy("name").agg(F.sum(F.col("words") * F.least(free, F.lit(cap))).alias("taken"),
                                      F.sum(F.when(free < cap, F.col("words") * free).otherwise(0.0)).alias("slope"))
                 .withColumnRenamed("name", "met"))
        now = materialize(now.join(taken, F.col("name").eqNullSafe(F.col("met"))).select(
            *sources.columns, F.when(F.abs(gap) > close, following).otherwise(F.col("tilt")).alias("tilt"),
            low.alias("low"), high.alias("high"), (F.abs(gap) > close).alias("open")), "tilts")
        if now.where("open").isEmpty():
            return now.drop("open")
        now = now.drop("open")
    raise ArithmeticError("the mix did not converge; its targets may lie above what the cap allows")


def _moves(cap: int):
    """Copies to add or take away so that a source's words come as near to its target as pairs of changes bring them."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id"], ascending=[False, True], ignore_index=True)
        sizes, copies, gap = rows["size"].to_numpy(np.int64), rows["copies"].to_numpy(np.int64), float(rows["gap"].iloc[0])
        change, count = np.zeros(len(rows), np.int64), len(rows)
        # The last move changes nothing, so single changes are pairs too.
        owner = np.append(np.tile(np.arange(count), 2), count)
        sign = np.concatenate([np.ones(count, np.int64), -np.ones(count, np.int64), [0]])
        words = sign * np.append(np.tile(sizes, 2), 0)
        same = owner[:, None] == owner
        while True:
            after = np.append(copies + change, 0)[owner] + sign
            allowed = (after >= 0) & (after <= cap)
            left = np.abs(gap - words[:, None] - words)
            left[same | ~allowed[:, None] | ~allowed] = np.inf
            x, y = np.unravel_index(left.argmin(), left.shape)
            if left[x, y] >= abs(gap) - 1e-6:
                break
            for move in (x, y):
                if sign[move]:
                    change[owner[move]] += sign[move]
            gap -= words[x] + words[y]
        return pd.DataFrame({"moved_id": rows["doc_id"], "change": change})[change != 0]
    return run


@releases_tables
def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), cap: int = 3, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", base_rate: str | None = None) -> DataFrame:
    """How often each document enters a mix of the same size in words.

    Returns doc_id, size (words), source_size, target (words of its source
    in the mix), copies and taken (copies * size) for every document.  Sources in code-point order,
    null last, get the weights in turn, repeating.  No document is taken more
    than ``cap`` times.  ``base_rate`` names a column of positive rates that
    documents of a source should keep relative to each other.  Ids must be distinct and not null.

    Fractional rates become whole copies along the documents of a source in order of size.  That misses the
    target by one long document at most, and a few documents of every size then get or lose a copy to
    close this gap.  Reruns agree.  Documents without words take part with size 0 and are never taken if
    their whole source has none.  Only a name and a size per source come to the driver.
    """
    sized = materialize(docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORDS)), F.lit(0)).cast("long").alias("size"),
        (F.col(base_rate) if base_rate else F.lit(1.0)).cast("double").alias("base")), "sized")
    found = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    found.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = capped_shares([r.source_size for r in found], [weights[k % len(weights)] for k in range(len(found))], cap)
    # A stored table has a known size in bytes, by which Spark chooses how to join it.
    sources = materialize(docs.sparkSession.createDataFrame(
        [(r.source, k, r.source_size, t) for k, (r, t) in enumerate(zip(found, targets))],
        "name string, source_no int, source_size long, target double").coalesce(1), "sources")
    filled = _tilts(sized, sources.where("target > 0"), cap).select(F.col("source_no").alias("no"), "tilt")
    tilted = materialize(sources.join(filled, F.col("source_no") == F.col("no"), "left").drop("no"), "tilted")
    numbered = sized.join(tilted, F.col("source").eqNullSafe(F.col("name"))).drop("name", "source")
    rate = F.least(F.lit(cap * RATE_UNIT), F.round(F.col("base") * F.coalesce(F.exp("tilt"), F.lit(0.0)) * RATE_UNIT).cast("long"))

    # Running sums over any number of documents: within ranges of the order, and over the ranges' totals.
    order = ["source_no", "size", "lot", "doc_id"]
    ranged = materialize(numbered.withColumns({"rate": rate, "lot": F.xxhash64("doc_id")}).repartitionByRange(*order)
                         .withColumn("part", F.spark_partition_id()), "ranged")
    parts = ranged.groupBy("source_no", "part").agg(F.sum("rate").alias("total"))
    parts = parts.withColumn("before", F.coalesce(F.sum("total").over(
        Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    up_to = F.col("before") + F.sum("rate").over(
        Window.partitionBy("source_no", "part").orderBy("size", "lot", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    half = RATE_UNIT // 2
    counted = materialize(
        ranged.join(parts.drop("total"), ["source_no", "part"]).withColumn("up_to", up_to)
        .withColumn("copies", F.expr(f"(up_to + {half}) div {RATE_UNIT} - (up_to - rate + {half}) div {RATE_UNIT}"))
        .select("doc_id", "source_no", "size", "source_size", "target", "lot", "copies"), "counted")

    gaps = counted.groupBy("source_no").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    drawn = Window.partitionBy("source_no", "class").orderBy("lot", "doc_id")
    movable = (counted.where("size > 0").select("source_no", F.floor(F.log2("size")).alias("class"), "lot", "doc_id", "size", "copies")
               .withColumn("place", F.row_number().over(drawn)).where(F.col("place") <= MOVABLE))
    changes = materialize(movable.join(gaps, "source_no").groupBy("source_no").applyInPandas(_moves(cap), "moved_id long, change long"), "changes")
    copies = F.col("copies") + F.coalesce("change", F.lit(0))
    return counted.join(changes, F.col("doc_id") == F.col("moved_id"), "left").select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: each document as many times as ``mix`` says, with the columns of ``docs``."""
    copies = mix.where("copies > 0").select(F.col("doc_id").alias("__mixed_id"), F.col("copies").alias("__copies"))
    return (docs.join(copies, F.col(id_col) == F.col("__mixed_id"))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int")))).select(*(docs[c] for c in docs.columns)))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Mix all documents with source weights 5, 2, 1 and at most three copies of each."""
    return mix_sources(spark.read.parquet(table_path(base, "documents"))).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
