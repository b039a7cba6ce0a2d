"""Min-max scaling fitted on one split and applied to all of them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.stats import min_max


@dataclass(frozen=True)
class MinMaxModel:
    """Fitted (min, max) per column.

    ``transform`` maps x to ``(x - min) / (max - min)``, with a zero range
    taken as 1 so a constant column scales to 0.  Values are not clipped, so
    held-out rows may fall outside 0..1; nulls stay null.
    """

    ranges: dict  # column -> (min, max)

    def expr(self, col: str):
        lo, hi = self.ranges[col]
        if lo is None:
            return F.lit(None).cast("double")
        span = (hi - lo) or 1.0
        return (F.col(col).cast("double") - F.lit(float(lo))) / F.lit(float(span))

    def transform(self, df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
        cols = list(cols or self.ranges)
        return df.withColumns({c: self.expr(c) for c in cols})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """The fitted state as a small (column, min, max) table."""
        rows = [(c, None if lo is None else float(lo), None if hi is None else float(hi))
                for c, (lo, hi) in self.ranges.items()]
        return spark.createDataFrame(rows, "column string, min double, max double")


def fit_minmax(df: DataFrame, cols: Sequence[str]) -> MinMaxModel:
    """Fit min and max of each column's non-null values in one job."""
    return MinMaxModel(min_max(df, cols))


def minmax_scale(df: DataFrame, cols: Sequence[str], fit_on: DataFrame | None = None) -> DataFrame:
    """Scale ``cols`` of ``df`` with min and max fitted on ``fit_on`` (default ``df``)."""
    return fit_minmax(fit_on if fit_on is not None else df, cols).transform(df, cols)
