"""Least-squares models from co-moments, which one aggregation finds for any number of groups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Least share of a direction in the features' correlations, and least spread of a feature beside its mean, that counts as variation.
SMALLEST_SHARE = 1e-11
SMALLEST_SPREAD = 1e-13


@dataclass(frozen=True)
class Moments:
    """Number of rows, means, and sums of products of deviations from the means."""

    rows: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        """The moments of both sets of rows together."""
        if not self.rows or not other.rows:
            return self if self.rows else other
        rows, gap = self.rows + other.rows, other.means - self.means
        return Moments(rows, self.means + gap * (other.rows / rows),
                       self.products + other.products + np.outer(gap, gap) * (self.rows * other.rows / rows))


def moment_columns(columns: Sequence[str]) -> list[Column]:
    """Aggregates that ``read_moments`` turns into Moments.  Deviations are taken from running means, so large values lose no digits."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    return [F.count(F.lit(1)).alias("rows"), F.array(*[F.avg(c) for c in columns]).alias("means"),
            F.array(*[F.covar_pop(columns[i], columns[j]) for i, j in pairs]).alias("covariances")]


def read_moments(row: Row) -> Moments:
    width = len(row["means"])
    if not row["rows"]:
        return Moments(0, np.zeros(width), np.zeros((width, width)))
    products = np.zeros((width, width))
    products[np.triu_indices(width)] = np.array(row["covariances"]) * row["rows"]
    return Moments(row["rows"], np.array(row["means"]), np.triu(products) + np.triu(products, 1).T)


@dataclass(frozen=True)
class LinearModel:
    """``base + sum(slope * (feature - mean))``; ``unique`` tells whether no other function has as small an error."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    slopes: tuple[float, ...]
    base: float | None
    unique: bool

    def predict(self) -> Column:
        """The expected value; null where a feature is null, or if the model has seen no rows."""
        return linear_value(F.lit(self.base).cast("double"), self.features, [F.lit(s) for s in self.slopes], [F.lit(m) for m in self.means])


def linear_value(base: Column, features: Sequence[str], slopes: Sequence[Column], means: Sequence[Column]) -> Column:
    return reduce(add, [slope * (F.col(f).cast("double") - mean) for f, slope, mean in zip(features, slopes, means)], base)


def solve(moments: Moments, features: Sequence[str]) -> LinearModel:
    """The least-squares model of the last column of ``moments`` by the others.

    Features are brought to one scale first, so units don't matter.  Directions in which the features don't vary, as with
    constant or repeated features, get no slope.
    """
    count = len(features)
    if not moments.rows:
        return LinearModel(tuple(features), (0.0,) * count, (0.0,) * count, None, False)
    spread = np.sqrt(np.diag(moments.products)[:count] / moments.rows)
    varies = spread > SMALLEST_SPREAD * np.abs(moments.means[:count])
    scale = np.where(varies, spread, 1.0) * np.sqrt(moments.rows)
    correlations = np.where(np.outer(varies, varies), moments.products[:count, :count] / np.outer(scale, scale), 0.0)
    shares, directions = np.linalg.eigh(correlations)
    used = shares > SMALLEST_SHARE
    along = directions[:, used].T @ np.where(varies, moments.products[:count, count] / scale, 0.0)
    slopes = directions[:, used] @ (along / shares[used]) / scale
    return LinearModel(tuple(features), tuple(moments.means[:count].tolist()), tuple(slopes.tolist()), float(moments.means[count]), bool(used.all()))


def fit_linear(df: DataFrame, features: Sequence[str], target: str) -> LinearModel:
    """Fit ``target`` on the rows where no feature nor the target is null."""
    columns = [*features, target]
    clean = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).na.drop("any")
    return solve(read_moments(clean.agg(*moment_columns(columns)).first()), features)


def backtest(df: DataFrame, period: str, features: Sequence[str], target: str) -> DataFrame:
    """How well a model learned from all earlier periods predicts each period's rows.

    Returns (period, learned_from, rows, model_error, baseline_error), both errors being means of absolute errors; the baseline
    predicts the earlier rows' mean.  The first period has no row.  ``model_error`` is null where the earlier rows
    don't determine the model.  Rows with a null in any column are left out.

    One aggregation finds the moments of all periods, and the driver adds them up in order.  Periods are
    calendar periods, so they are few.
    """
    columns = [*features, target]
    clean = df.select(F.col(period).alias("period"), *[F.col(c).cast("double").alias(c) for c in columns]).na.drop("any")
    found = sorted(clean.groupBy("period").agg(*moment_columns(columns)).collect(), key=lambda r: r["period"])
    models, earlier = [], None
    for row in found:
        if earlier:
            model = solve(earlier, features)
            models.append((row["period"], earlier.rows, list(model.slopes) if model.unique else None, list(model.means), model.base))
        earlier = earlier + read_moments(row) if earlier else read_moments(row)
    kind = dict(clean.dtypes)["period"]
    table = df.sparkSession.createDataFrame(models, f"period {kind}, learned_from long, slopes array<double>, means array<double>, base double")
    model = linear_value(F.col("base"), features, *[[F.get(side, F.lit(k)) for k in range(len(features))] for side in ("slopes", "means")])
    return (clean.join(F.broadcast(table), "period").groupBy("period", "learned_from")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(F.col(target) - model)).alias("model_error"),
                 F.avg(F.abs(F.col(target) - F.col("base"))).alias("baseline_error")))
