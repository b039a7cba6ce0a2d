"""Exact quantiles by distributed selection.

Linearly interpolated quantiles (position ``p*(n-1)`` of the n sorted values)
need the values at two adjacent exact ranks.  Spark's ``percentile`` finds them
by merging a map of every distinct value into one task, which does not survive
continuous columns at scale.  Here each pass counts values in a bounded number
of ordered bins and keeps, for every wanted rank, the one bin that holds it:

1. All values are binned by sign and magnitude.
2. While a bin with a wanted rank holds several distinct values, only its values
   are read again, in ``BINS`` equal parts between its least and greatest value.

Every pass is a partial aggregation, so a hot value or group costs a counter.
Two or three passes are usual.  The bins of whole columns are few, so the driver looks up their
ranks; those of groups stay in Spark.  Nulls and NaN are missing values.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import accumulate
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.session import materialize

#: Parts into which a bin is divided when it is read again.
BINS = 2000
#: Bins of the first pass between two powers of two.
BINS_IN_OCTAVE = 64
#: Added to a binary exponent to make it positive.
EXPONENT_SHIFT = 1100


def _long(df: DataFrame, cols: dict[int, str], group: str | None = None) -> DataFrame:
    """(c, g, v) rows: column number, group value and value as double, without missing values."""
    g = (F.col(group) if group else F.lit(0)).alias("g")
    if len(cols) == 1:
        (number, name), = cols.items()
        out = df.select(F.lit(number).alias("c"), g, F.col(name).cast("double").alias("v"))
    else:
        numbers = F.array(*[F.lit(n) for n in cols])
        out = (df.select(g, F.posexplode(F.array(*[F.col(c).cast("double") for c in cols.values()])).alias("at", "v"))
               .select(F.get(numbers, "at").alias("c"), "g", "v"))
    return out.where(F.col("v").isNotNull() & ~F.isnan("v"))


def _first_bin() -> Column:
    """Bins by sign and magnitude."""
    size = F.signum("v") * (EXPONENT_SHIFT + F.log2(F.abs("v")))
    return F.floor(F.coalesce(size, F.lit(0.0)) * BINS_IN_OCTAVE)


def _part(lo: str, hi: str) -> Column:
    """Equal parts between the least and greatest value of a bin."""
    return F.floor((F.col("v") - F.col(lo)) / (F.col(hi) - F.col(lo)) * BINS)


def _count_bins(values: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Per bin: its least and greatest value, its rows and the rows of the same key before it."""
    bins = values.groupBy(*keys, "bin").agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi"), *more)
    so_far = F.sum("n").over(Window.partitionBy(*keys).orderBy("bin"))
    return bins.withColumn("before", so_far - F.col("n"))


def _first_ranks(long: DataFrame, probs: Sequence[float]) -> DataFrame:
    """The bin of every wanted rank; targets 2i and 2i + 1 are the ranks around probability i."""
    bins = _count_bins(long.withColumn("bin", _first_bin()), ["c", "g"])
    bins = bins.withColumn("total", F.sum("n").over(Window.partitionBy("c", "g")))
    at = [F.lit(float(p)) * (F.col("total") - 1) for p in probs]
    ranks = F.array(*[side(x).cast("long") for x in at for side in (F.floor, F.ceil)])
    return (bins.select("*", F.posexplode(ranks).alias("target", "wanted"))
            .where("wanted >= before and wanted < before + n")
            .select("c", "g", "target", "total", (F.col("wanted") - F.col("before")).alias("rank"), "lo", "hi"))


def _narrowed(long: DataFrame, ranks: DataFrame) -> DataFrame:
    """``ranks`` with every bin of several values replaced by the part that holds the rank."""
    inside = ranks.where("lo < hi").groupBy(F.col("c").alias("kc"), F.col("g").alias("kg"), "lo", "hi").agg(
        F.collect_list(F.struct("target", "total", "rank")).alias("wanted"))
    found = long.join(inside, (F.col("c") == F.col("kc")) & F.col("g").eqNullSafe(F.col("kg")) & F.col("v").between(F.col("lo"), F.col("hi")))
    keys = ["c", "g", "was"]
    bins = _count_bins(found.select("c", "g", F.col("lo").alias("was"), "v", "wanted", _part("lo", "hi").alias("bin")), keys, F.first("wanted").alias("wanted"))
    inner = (bins.select("c", "g", "lo", "hi", "n", "before", F.inline("wanted")).where("rank >= before and rank < before + n")
             .select("c", "g", "target", "total", (F.col("rank") - F.col("before")).alias("rank"), "lo", "hi"))
    return ranks.where("lo = hi").union(inner)


def _between(low: float, high: float, p: float, total: int) -> float:
    x = p * (total - 1)
    return low if low == high else low + (x - int(x)) * (high - low)


def _held_by(bins: Iterable, ranks: Iterable[int]) -> list[tuple[int, float, float]]:
    """For each rank the bin that holds it: rank within the bin, least and greatest value."""
    ordered = sorted(bins, key=lambda r: r["bin"])
    ends = list(accumulate(r["n"] for r in ordered))
    at = [bisect_right(ends, rank) for rank in ranks]
    return [(rank - ends[k] + ordered[k]["n"], ordered[k]["lo"], ordered[k]["hi"]) for rank, k in zip(ranks, at)]


def column_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Exact quantiles per column; a column without values has None for each probability.

    Each pass is one aggregation.  The driver sees the counts of a bounded number of bins: those of the first
    pass, and then ``BINS`` for every bin that holds a wanted rank.
    """
    counts = F.count(F.lit(1)).alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")
    by_column = defaultdict(list)
    for r in _long(df, dict(enumerate(cols))).groupBy("c", _first_bin().alias("bin")).agg(*counts).collect():
        by_column[r["c"]].append(r)
    totals = {c: sum(r["n"] for r in bins) for c, bins in by_column.items()}
    found = {}
    for c, bins in by_column.items():
        ranks = [int(side(p * (totals[c] - 1))) for p in probs for side in (floor, ceil)]
        found |= {(c, k): held for k, held in enumerate(_held_by(bins, ranks))}
    while unsettled := sorted({(c, lo, hi) for (c, _), (_, lo, hi) in found.items() if lo < hi}):
        ranges = df.sparkSession.createDataFrame([(k, *r) for k, r in enumerate(unsettled)], "k int, kc int, least double, most double")
        long = _long(df, {c: cols[c] for c in sorted({c for c, _, _ in unsettled})})
        inside = long.join(F.broadcast(ranges), (F.col("c") == F.col("kc")) & F.col("v").between(F.col("least"), F.col("most")))
        parts = defaultdict(list)
        for r in inside.groupBy("k", _part("least", "most").alias("bin")).agg(*counts).collect():
            parts[unsettled[r["k"]]].append(r)
        found |= {(c, k): _held_by(parts[c, lo, hi], [rank])[0] for (c, k), (rank, lo, hi) in found.items() if lo < hi}
    return {name: [_between(found[c, 2 * i][1], found[c, 2 * i + 1][1], p, totals[c]) if c in totals else None
                   for i, p in enumerate(probs)] for c, name in enumerate(cols)}


def group_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: str | Sequence[str]) -> DataFrame:
    """(``by``, rows, q): per group the number of its values and their exact quantiles as an array.

    ``by`` names one key column or several.  A group without values has no row.
    Ranks of all groups stay in a stored table, so the number of groups is not limited.
    """
    if not isinstance(by, str):
        keyed = df.select(F.struct(*by).alias("__key"), value)
        return group_quantiles(keyed, value, probs, "__key").select("__key.*", "rows", "q")
    long = _long(df, {0: value}, by)
    ranks = materialize(_first_ranks(long, probs), "ranks")
    while not ranks.where("lo < hi").isEmpty():
        ranks = materialize(_narrowed(long, ranks), "ranks")
    ends = ranks.groupBy("g").agg(F.first("total").alias("rows"), F.sort_array(F.collect_list(F.struct("target", "lo"))).alias("at"))

    def interpolated(i: int, p: float):
        low, high = F.col("at")[2 * i]["lo"], F.col("at")[2 * i + 1]["lo"]
        x = F.lit(float(p)) * (F.col("rows") - 1)
        return F.when(low == high, low).otherwise(low + (x - F.floor(x)) * (high - low))

    return ends.select(F.col("g").alias(by), "rows", F.array(*[interpolated(i, p) for i, p in enumerate(probs)]).alias("q"))
