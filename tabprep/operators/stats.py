"""Column statistics: quantiles, modes and min/max fits.

Each function batches its columns into as few Spark jobs as it can and
returns small driver-side results (a handful of numbers per column).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.operators.quantiles import column_quantiles

# Relative accuracy of the approximate quantile sketch: rank error <= n / ACCURACY.
APPROX_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict[str, list]:
    """Linearly interpolated quantiles (position ``p*(n-1)``), nulls and NaN skipped.

    Matches the usual "type 7" definition: 1, 2, 4, 8 give quartiles 1.75
    and 5.  A column without values gives ``None`` for every probability.
    """
    return column_quantiles(df, cols, probs) if cols else {}


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     accuracy: int = APPROX_ACCURACY) -> dict[str, list]:
    """Sketch-based quantiles: each is an actual value whose rank is within
    ``n / accuracy`` of ``p * n``.  Memory is bounded by the accuracy, not by
    the number of distinct values, so this scales to any input size."""
    if not cols:
        return {}
    arr = F.array(*[F.lit(float(p)) for p in probs])
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), arr, accuracy).alias(f"q{i}")
                   for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        vals = row[f"q{i}"]
        out[c] = list(vals) if vals is not None else [None] * len(probs)
    return out


def quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
              exact: bool = True, accuracy: int = APPROX_ACCURACY) -> dict[str, list]:
    return exact_quantiles(df, cols, probs) if exact else approx_quantiles(df, cols, probs, accuracy)


def value_frequencies(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> DataFrame:
    """(column, value, count) for every non-null value of each column.

    The columns are unpivoted into one (column, value) stream and counted with
    a partial aggregate, so a hot value costs one map-side counter, never a
    large group in one task.
    """
    values = F.array(*[F.col(c).cast(value_type) for c in cols])
    names = F.array(*[F.lit(c) for c in cols])
    return (df.select(F.posexplode(values).alias("pos", "value"))
            .where(F.col("value").isNotNull())
            .groupBy("pos", "value").agg(F.count(F.lit(1)).alias("count"))
            .select(F.element_at(names, F.col("pos") + 1).alias("column"), "value", "count"))


def top_values(freq: DataFrame) -> DataFrame:
    """Per column of a ``value_frequencies`` frame: the most frequent value
    (ties to the smallest) with its count.  Works on the aggregated
    frequencies only, whose size is the number of distinct values."""
    best = freq.groupBy("column").agg(F.max("count").alias("best"))
    return (freq.join(best, "column")
            .where(F.col("count") == F.col("best"))
            .groupBy("column")
            .agg(F.min("value").alias("mode"), F.first("best").alias("mode_count")))


def modes(df: DataFrame, cols: Sequence[str], value_type: str = "double") -> dict[str, tuple]:
    """Most frequent non-null value of each column (ties to the smallest) and its count.

    A column without any value is an error, as there is no mode to fill with.
    """
    rows = {r["column"]: (r["mode"], r["mode_count"])
            for r in top_values(value_frequencies(df, cols, value_type)).collect()}
    missing = [c for c in cols if c not in rows]
    if missing:
        raise ValueError(f"no non-null value to take a mode of in: {', '.join(missing)}")
    return {c: rows[c] for c in cols}


def min_max(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple]:
    """(min, max) of the non-null values of each column, one job for all."""
    if not cols:
        return {}
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(c).cast("double")).alias(f"lo{i}"),
                 F.max(F.col(c).cast("double")).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: (row[f"lo{i}"], row[f"hi{i}"]) for i, c in enumerate(cols)}
