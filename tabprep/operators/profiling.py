"""Profiling and chart-data operators.

Each returns a DataFrame and batches its statistics into as few jobs as it
can: the number of jobs does not grow with the number of columns.  Per-column
results are unpivoted with ``inline`` so they stay lazy Spark tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.expressions import null_count
from tabprep.operators.quantiles import group_quantiles
from tabprep.operators.stats import min_max, quantiles, top_values, value_frequencies
from tabprep.session import materialize

NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType, T.FloatType,
           T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _unpivot(row_df: DataFrame, structs: list[Column]) -> DataFrame:
    return row_df.select(F.inline(F.array(*structs)))


# --------------------------------------------------------------------------- shapes and nulls

def shape(df: DataFrame, by: str | None = None, columns: int | None = None) -> DataFrame:
    """Row and column counts, overall or per value of ``by``."""
    ncols = columns if columns is not None else len([c for c in df.columns if c != by])
    if by is None:
        return df.agg(F.count(F.lit(1)).alias("rows")).withColumn("columns", F.lit(ncols).cast("long"))
    return (df.groupBy(by).agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("columns", F.lit(ncols).cast("long")))


def column_info(df: DataFrame) -> DataFrame:
    """Position (1-based), name, Spark SQL type and non-null count per column."""
    counts = df.agg(*[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
                        F.lit(f.dataType.simpleString()).alias("type"),
                        F.col(f"c{i}").alias("non_null"))
               for i, f in enumerate(df.schema.fields)]
    return _unpivot(counts, structs)


def nulls_by_column(df: DataFrame) -> DataFrame:
    """Null count and null fraction (0..1) per column."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)]
    counts = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"c{i}").alias("null_count"),
                        (F.col(f"c{i}") / F.col("__rows")).alias("null_fraction"))
               for i, c in enumerate(df.columns)]
    return _unpivot(counts, structs)


def nulls_by_row(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """How many rows miss how many of their values: (n_missing, percent_missing, rows)."""
    cols = list(cols if cols is not None else df.columns)
    return (df.select(null_count(cols).alias("n_missing"))
            .groupBy("n_missing").agg(F.count(F.lit(1)).alias("rows"))
            .select("n_missing", (F.col("n_missing") / F.lit(len(cols))).alias("percent_missing"),
                    "rows"))


def null_patterns(df: DataFrame, cols: Sequence[str], suffix: str = "_missing") -> DataFrame:
    """Row count per combination of null flags over ``cols``."""
    return (df.groupBy(*[F.col(c).isNull().alias(f"{c}{suffix}") for c in cols])
            .agg(F.count(F.lit(1)).alias("rows")))


def group_mean(df: DataFrame, keys: Sequence[str], col: str, name: str | None = None) -> DataFrame:
    """Mean of ``col`` per key, skipping null keys and null values (partial
    aggregation before the shuffle)."""
    data = df.na.drop("any", subset=list(keys))
    return data.groupBy(*keys).agg(F.avg(col).alias(name or f"mean_{col}"))


def value_counts(df: DataFrame, cols: Sequence[str], name: str = "rows") -> DataFrame:
    """Frequency of each non-null value (or tuple) of ``cols``."""
    return df.na.drop("any", subset=list(cols)).groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


# --------------------------------------------------------------------------- statistics

def quartile_table(df: DataFrame, cols: Sequence[str] | None = None,
                   probs: Sequence[float] = (0.25, 0.75), names: Sequence[str] = ("q25", "q75"),
                   exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """One row per numeric column with a value: its quantiles at ``probs``.

    Exact quantiles interpolate linearly; ``exact=False`` returns sketch
    values whose rank is within ``n / accuracy`` of ``p * n``.
    """
    cols = list(cols if cols is not None else numeric_columns(df))
    q = quantiles(df, cols, probs, exact=exact, accuracy=accuracy)
    rows = [(c, *[float(v) for v in q[c]]) for c in cols if q[c][0] is not None]
    schema = "column string, " + ", ".join(f"{n} double" for n in names)
    return df.sparkSession.createDataFrame(rows, schema)


def overview(df: DataFrame, exact: bool = True) -> DataFrame:
    """Shape, type, non-null count and summary statistics of every column.

    Numbers: mean, sample std, min, quartiles and max.  Strings: distinct
    count, top value (ties to the smallest) and its count.  Two jobs: one
    aggregate for all numeric statistics and one frequency count for the
    string columns.
    """
    fields = df.schema.fields
    num = set(numeric_columns(df))
    strs = string_columns(df)
    probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
    # Exact quartiles come from their own jobs and are plugged in as literals;
    # the wide aggregate keeps only cheap statistics.
    in_agg = not exact
    fitted = {} if in_agg else quantiles(df, [c for c in df.columns if c in num],
                                         [0.25, 0.5, 0.75])
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, f in enumerate(fields):
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"n{i}"))
        if f.name in num:
            x = c.cast("double")
            aggs += [F.avg(x).alias(f"mean{i}"), F.stddev_samp(x).alias(f"std{i}"),
                     F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
            if in_agg:
                aggs.append(F.percentile_approx(x, probs, 10_000).alias(f"q{i}"))
    stats = df.agg(*aggs)
    if not in_agg:
        stats = stats.withColumns({
            f"q{i}": F.array(*[F.lit(v).cast("double") for v in fitted[f.name]])
            for i, f in enumerate(fields) if f.name in num})
    null_d = F.lit(None).cast("double")
    structs = []
    for i, f in enumerate(fields):
        is_num = f.name in num
        structs.append(F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col("__rows").alias("rows"), F.col(f"n{i}").alias("non_null"),
            (F.col(f"mean{i}") if is_num else null_d).alias("mean"),
            (F.col(f"std{i}") if is_num else null_d).alias("std"),
            (F.col(f"min{i}") if is_num else null_d).alias("min"),
            (F.col(f"q{i}")[0] if is_num else null_d).alias("q25"),
            (F.col(f"q{i}")[1] if is_num else null_d).alias("q50"),
            (F.col(f"q{i}")[2] if is_num else null_d).alias("q75"),
            (F.col(f"max{i}") if is_num else null_d).alias("max"),
        ))
    out = _unpivot(stats, structs)
    if strs:
        freq = value_frequencies(df, strs, "string")
        distinct = freq.groupBy("column").agg(F.count(F.lit(1)).alias("distinct"))
        tops = top_values(freq).select("column", F.col("mode").alias("top"),
                                       F.col("mode_count").alias("top_count"))
        # Both sides hold one row per string column: tiny by construction.
        text = distinct.join(tops, "column")
        out = out.join(F.broadcast(text), "column", "left")
    else:
        out = (out.withColumn("distinct", F.lit(None).cast("long"))
               .withColumn("top", F.lit(None).cast("string"))
               .withColumn("top_count", F.lit(None).cast("long")))
    cols = ["position", "column", "type", "rows", "non_null", "mean", "std", "min", "q25", "q50",
            "q75", "max", "distinct", "top", "top_count"]
    return out.select(*cols).orderBy("position")


# --------------------------------------------------------------------------- chart data

def _bin_expr(v: Column, lo: float, hi: float, bins: int) -> Column:
    """Equal-width bin of ``v`` in ``[lo, hi]``: floor((v - lo) / width), the
    maximum in the last bin, a constant axis all in bin 0."""
    if hi == lo:
        return F.when(v.isNotNull(), F.lit(0))
    width = (hi - lo) / bins
    b = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int")
    # greatest/least skip nulls, so a null value must stay null explicitly.
    return F.when(v.isNotNull(), F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1)))


def histogram(df: DataFrame, cols: Sequence[str] | None = None, bins: int = 10) -> DataFrame:
    """Equal-width histograms of the numeric columns and value counts of the
    string columns: (column, bin, lower, upper, value, rows).

    Bin b covers [lower, upper), the last bin also holds the maximum; a
    constant column spans value - 0.5 to value + 0.5.  Every bin appears,
    empty ones with 0.  Two jobs: a min/max pass, then one shuffle over the
    unpivoted (column, bin) pairs.
    """
    spark = df.sparkSession
    cols = list(cols if cols is not None else df.columns)
    num = [c for c in numeric_columns(df) if c in cols]
    strs = [c for c in string_columns(df) if c in cols]
    parts = []
    if num:
        ranges = {c: r for c, r in min_max(df, num).items() if r[0] is not None}
        spans = {}
        for c, (lo, hi) in ranges.items():
            if lo == hi:
                lo, hi = lo - 0.5, hi + 0.5
            spans[c] = (lo, hi)
        if spans:
            # Unpivot plain bin numbers by position; names are attached after
            # the partial aggregation, on one row per (column, bin).
            names = list(spans)
            binned = F.array(*[_bin_expr(F.col(c).cast("double"), lo, hi, bins)
                               for c, (lo, hi) in spans.items()])
            counts = (df.select(F.posexplode(binned).alias("pos", "bin"))
                      .where(F.col("bin").isNotNull())
                      .groupBy("pos", "bin").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.element_at(F.array(*[F.lit(c) for c in names]),
                                           F.col("pos") + 1).alias("column"), "bin", "rows"))
            # The bin grid is (numeric columns x bins) rows, known on the driver.
            grid_rows = [(c, b, lo + b * (hi - lo) / bins, lo + (b + 1) * (hi - lo) / bins)
                         for c, (lo, hi) in spans.items() for b in range(bins)]
            grid = spark.createDataFrame(grid_rows, "column string, bin int, lower double, upper double")
            parts.append(grid.join(counts, ["column", "bin"], "left")
                         .select("column", "bin", "lower", "upper",
                                 F.lit(None).cast("string").alias("value"),
                                 F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
    if strs:
        freq = value_frequencies(df, strs, "string")
        parts.append(freq.select("column", F.lit(None).cast("int").alias("bin"),
                                 F.lit(None).cast("double").alias("lower"),
                                 F.lit(None).cast("double").alias("upper"),
                                 "value", F.col("count").alias("rows")))
    if not parts:
        return spark.createDataFrame([], "column string, bin int, lower double, upper double, "
                                         "value string, rows long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def box_stats(df: DataFrame, value: str, by: str, whis: float = 1.5) -> DataFrame:
    """Box-plot statistics of ``value`` per non-null ``by``.

    rows, q1, median, q3, whiskers (the extreme values within the inclusive
    fences) and the count outside them.  Rows with a null group or value are
    skipped.  The per-group quartiles are joined back to the rows; there is
    one row per group on that side.
    """
    data = df.select(by, value).where(F.col(by).isNotNull() & F.col(value).isNotNull())
    quart = (group_quantiles(data, value, [0.25, 0.5, 0.75], by)
             .select(by, "rows", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3")))
    spread = F.lit(whis) * (F.col("q3") - F.col("q1"))
    quart = materialize(quart.withColumns({"__lo": F.col("q1") - spread, "__hi": F.col("q3") + spread}), "quartiles")
    fences = quart.select(by, "__lo", "__hi")
    v = F.col(value)
    whiskers = (data.join(fences, by)
                .groupBy(by)
                .agg(F.min(F.when(v >= F.col("__lo"), v)).alias("lower_whisker"),
                     F.max(F.when(v <= F.col("__hi"), v)).alias("upper_whisker"),
                     F.count_if((v < F.col("__lo")) | (v > F.col("__hi"))).alias("outliers")))
    return (quart.join(whiskers, by)
            .select(by, "rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"))


def scatter_grid(df: DataFrame, x: Column, y: Column, bins: int = 50,
                 hue: Column | None = None, hue_name: str = "hue",
                 size: Column | None = None, size_name: str = "mean_size") -> DataFrame:
    """Point count per equal-width (x, y) cell and hue, optionally the mean of ``size``.

    Rows with a null x or y are left out.  Two jobs: a min/max pass over the
    axes, then one grouped aggregation (partial aggregation before the
    shuffle, so a dense cell is just a counter).
    """
    pts = df.select(x.cast("double").alias("__x"), y.cast("double").alias("__y"),
                    *([hue.alias(hue_name)] if hue is not None else []),
                    *([size.cast("double").alias("__s")] if size is not None else []))
    pts = pts.where(F.col("__x").isNotNull() & F.col("__y").isNotNull())
    if size is not None:
        pts = pts.where(F.col("__s").isNotNull())
    r = min_max(pts, ["__x", "__y"])
    (xl, xh), (yl, yh) = r["__x"], r["__y"]
    if xl is None:
        xl = xh = yl = yh = 0.0
    keys = [_bin_expr(F.col("__x"), xl, xh, bins).alias("x_bin"),
            _bin_expr(F.col("__y"), yl, yh, bins).alias("y_bin")]
    if hue is not None:
        keys.append(F.col(hue_name))
    aggs = [F.count(F.lit(1)).alias("points")]
    if size is not None:
        aggs.append(F.avg("__s").alias(size_name))
    return pts.groupBy(*keys).agg(*aggs)


def head(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order (a top-k, not a full sort)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in order_by]).limit(n)
