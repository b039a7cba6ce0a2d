"""Cleaning: sparse-data drop, interquartile outlier fences and null filling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.expressions import non_null_count
from tabprep.operators.stats import modes, quantiles


def half_even(x: float) -> int:
    """Round half to even, as Python's ``round`` does (Spark's ``round`` is half up)."""
    return int(round(x))


# --------------------------------------------------------------------------- sparse drop

@dataclass(frozen=True)
class SparsePlan:
    """Thresholds and per-column outcome of a sparse-data drop."""

    rows: int                     # rows of the input
    row_required: int             # non-null values a row needs
    column_required: int          # non-null values (among kept rows) a column needs
    column_counts: dict           # column -> non-null count among kept rows
    kept_columns: list


def row_screen(df: DataFrame, prop_row: float, cols: Sequence[str] | None = None,
               alias: str = "non_null") -> tuple[DataFrame, int]:
    """Adds each row's non-null count over ``cols`` and returns the row threshold,
    ``round(len(cols) * prop_row)`` with halves to even."""
    cols = list(cols if cols is not None else df.columns)
    required = half_even(len(cols) * prop_row)
    return df.withColumn(alias, non_null_count(cols)), required


def plan_sparse_drop(df: DataFrame, prop_column: float, prop_row: float,
                     cols: Sequence[str] | None = None) -> SparsePlan:
    """Fit the sparse-data drop in one aggregation job.

    Rows with fewer than ``round(len(cols) * prop_row)`` non-null values go
    first; then columns with fewer than ``round(N * prop_column)`` non-null
    values among the surviving rows go, where N is the input row count.
    Both thresholds use the input shape.
    """
    cols = list(cols if cols is not None else df.columns)
    scored, row_required = row_screen(df, prop_row, cols, "__nn")
    keep = F.col("__nn") >= F.lit(row_required)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count(F.when(keep, F.col(c))).alias(f"c{i}") for i, c in enumerate(cols)]
    row = scored.agg(*aggs).first()
    n = row["__rows"]
    column_required = half_even(n * prop_column)
    counts = {c: row[f"c{i}"] for i, c in enumerate(cols)}
    kept = [c for c in cols if counts[c] >= column_required]
    return SparsePlan(n, row_required, column_required, counts, kept)


def drop_sparse(df: DataFrame, prop_column: float = 0.5, prop_row: float = 0.5,
                cols: Sequence[str] | None = None, keep_always: Sequence[str] = ()) -> DataFrame:
    """Drop too-sparse rows, then too-sparse columns (see ``plan_sparse_drop``).

    ``cols`` are the columns that count and may be dropped; ``keep_always``
    (such as a row key added by this library) are carried through untouched.
    """
    cols = list(cols if cols is not None else [c for c in df.columns if c not in keep_always])
    plan = plan_sparse_drop(df, prop_column, prop_row, cols)
    out = df.where(non_null_count(cols) >= F.lit(plan.row_required))
    keep = set(plan.kept_columns) | set(keep_always)
    return out.select(*[c for c in df.columns if c in keep])


# --------------------------------------------------------------------------- outliers

@dataclass(frozen=True)
class Fence:
    column: str
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None

    def keep(self) -> Column:
        """Strictly inside the fences; a null value, or a column with no
        quartiles, fails."""
        if self.lower is None or self.upper is None:
            return F.lit(False)
        c = F.col(self.column)
        return F.coalesce((c > F.lit(self.lower)) & (c < F.lit(self.upper)), F.lit(False))


def fit_fences(df: DataFrame, cols: Sequence[str], k: float = 1.5,
               exact: bool = True) -> list[Fence]:
    """Sequential interquartile fences: each column's quartiles are taken over
    the rows that survived the previous columns' fences, so order matters.

    Only the fence columns are read, persisted once (memory, spilling to
    disk) for the one quantile job per column; the fences come back as
    literals.
    """
    narrow = df.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fences: list[Fence] = []
        cond: Column = F.lit(True)
        for c in cols:
            q1, q3 = quantiles(narrow.where(cond), [c], [0.25, 0.75], exact=exact)[c]
            if q1 is None or q3 is None:
                fence = Fence(c, q1, q3, None, None)
            else:
                iqr = q3 - q1
                fence = Fence(c, q1, q3, q1 - k * iqr, q3 + k * iqr)
            fences.append(fence)
            cond = cond & fence.keep()
        return fences
    finally:
        narrow.unpersist()


def discard_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5,
                     exact: bool = True) -> DataFrame:
    """Keep rows with ``q1 - k*iqr < x < q3 + k*iqr`` for every column in turn.

    Nulls fail, and a zero spread removes every row.  With ``exact=False`` the
    quartiles come from a bounded-memory sketch.  The result is ``df`` under
    one filter of literal fences.
    """
    cond: Column = F.lit(True)
    for f in fit_fences(df, cols, k, exact=exact):
        cond = cond & f.keep()
    return df.where(cond)


# --------------------------------------------------------------------------- filling

def fill_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Replace nulls by each column's mode (most frequent value, ties to the
    smallest).  A column without values is an error."""
    fitted = modes(df, cols)
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(fitted[c][0]).cast(df.schema[c].dataType))
                           for c in cols})


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    return df.na.fill(values)


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null in any (or any of ``subset``) column; infinities stay."""
    return df.na.drop("any", subset=list(subset) if subset else None)
