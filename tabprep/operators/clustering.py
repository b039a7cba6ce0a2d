"""Euclidean k-means, its within-cluster sum of squares and elbow curves.

Points are first reduced to distinct points with weights (one grouped
aggregation), which is exact for k-means and shrinks inputs full of repeated
points, such as indicator flags, to a handful of rows.

* At most ``EXACT_POINTS`` distinct points: the least achievable WCSS is
  found by enumerating every partition of the distinct points.  Copies of a
  point never need to be split, so this is the true optimum.
* Otherwise a bounded set of weighted candidate points stands for all points.
  Many k-means++ runs over the candidates give the best few starts for each k,
  and Lloyd iterations over all points move them until no point changes its
  group.  One aggregation per iteration serves every k and every start.

Clusters are numbered by sorted centroid, so labels do not depend on the
solver's internal order.  Rows are assigned to centroids with a plain
projection (distances to k literal centres), never a join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.session import materialize

EXACT_POINTS = 8
#: Candidate points at most, and iterations that settle them.
CANDIDATES, CANDIDATE_ITERATIONS = 400, 3
#: Runs over the candidates for each k, and how many of the best are continued over all points.
RESTARTS, POLISHED = 100, 3
#: Iterations after which a fit that still moves is an error.
POLISH_ITERATIONS = 1000


@dataclass(frozen=True)
class KMeansFit:
    features: tuple
    centers: tuple          # sorted lexicographically; index = cluster number
    wcss: float

    @property
    def k(self) -> int:
        return len(self.centers)

    def assign(self) -> Column:
        """Index of the nearest centre (first on ties) for each row's features."""
        return nearest(self.features, self.centers)

    def transform(self, df: DataFrame, name: str = "cluster") -> DataFrame:
        return df.withColumn(name, self.assign())


def _sq_dist(features: Sequence[str], center: Sequence[float]) -> Column:
    total = None
    for f, c in zip(features, center):
        d = F.col(f).cast("double") - F.lit(float(c))
        total = d * d if total is None else total + d * d
    return total


def nearest(features: Sequence[str], centers: Sequence[Sequence[float]]) -> Column:
    if len(centers) == 1:
        return F.lit(0)
    dists = F.array(*[_sq_dist(features, c) for c in centers])
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def weighted_points(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Distinct feature tuples with their multiplicity ``__w``; null features rejected."""
    clean = df.select(*[F.col(f).cast("double").alias(f) for f in features])
    for f in features:
        clean = clean.where(F.col(f).isNotNull())
    return clean.groupBy(*features).agg(F.count(F.lit(1)).cast("double").alias("__w"))


def _wcss_of_groups(points: list[tuple], groups: list[list[int]]) -> float:
    total = 0.0
    dim = len(points[0][0])
    for g in groups:
        w = sum(points[i][1] for i in g)
        for d in range(dim):
            s = sum(points[i][1] * points[i][0][d] for i in g)
            mean = s / w
            total += sum(points[i][1] * (points[i][0][d] - mean) ** 2 for i in g)
    return total


def _partitions(n: int, k: int):
    """Set partitions of range(n) into at most k blocks (restricted growth strings)."""
    labels = [0] * n

    def rec(i, used):
        if i == n:
            yield [[j for j in range(n) if labels[j] == b] for b in range(used)]
            return
        for b in range(min(used + 1, k)):
            labels[i] = b
            yield from rec(i + 1, max(used, b + 1))

    yield from rec(0, 0)


def _centers_of(points, groups):
    out = []
    dim = len(points[0][0])
    for g in groups:
        w = sum(points[i][1] for i in g)
        out.append(tuple(sum(points[i][1] * points[i][0][d] for i in g) / w for d in range(dim)))
    return out


def exact_small(points: list[tuple], k: int) -> tuple[list, float]:
    """Optimal centres and WCSS for a few weighted distinct points."""
    best, best_cost = None, math.inf
    for groups in _partitions(len(points), k):
        cost = _wcss_of_groups(points, groups)
        if cost < best_cost - 1e-12:
            best, best_cost = groups, cost
    return _centers_of(points, best), max(best_cost, 0.0)


def _candidates(points: DataFrame, features: Sequence[str], seed: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``CANDIDATES`` weighted points that stand for all: centres of a fine k-means|| clustering."""
    rows = points.limit(CANDIDATES + 1).collect()
    if len(rows) > CANDIDATES:
        vectors = VectorAssembler(inputCols=list(features), outputCol="__v").transform(points)
        model = KMeans(k=CANDIDATES, seed=seed, maxIter=CANDIDATE_ITERATIONS, featuresCol="__v", weightCol="__w",
                       predictionCol="__c").fit(vectors)
        rows = (model.transform(vectors).groupBy("__c")
                .agg(F.sum("__w").alias("__w"), *[F.sum(F.col("__w") * F.col(f)).alias(f"__s{i}") for i, f in enumerate(features)])
                .select("__w", *[(F.col(f"__s{i}") / F.col("__w")).alias(f) for i, f in enumerate(features)]).collect())
    found = np.array(sorted((*[float(r[f]) for f in features], float(r["__w"])) for r in rows))
    return found[:, :-1], found[:, -1]


def _starts(points: np.ndarray, weights: np.ndarray, k: int, seed: int) -> list[list[tuple]]:
    """The best different centre sets of many k-means++ runs over a few weighted points."""
    rng = np.random.default_rng(seed)

    def distances(centers: np.ndarray) -> np.ndarray:
        return ((points[None, :, None, :] - centers[:, None, :, :]) ** 2).sum(-1)

    centers = points[rng.choice(len(points), (RESTARTS, 1), p=weights / weights.sum())]
    while centers.shape[1] < k:
        odds = np.cumsum(distances(centers).min(-1) * weights, axis=1)
        drawn = (odds < rng.random((RESTARTS, 1)) * odds[:, -1:]).sum(1).clip(max=len(points) - 1)
        centers = np.concatenate([centers, points[drawn][:, None]], axis=1)
    before = None
    while True:
        nearest_one = distances(centers).argmin(-1)
        if before is not None and (nearest_one == before).all():
            break
        before = nearest_one
        member = (nearest_one[:, :, None] == np.arange(k)) * weights[None, :, None]
        total = member.sum(1)[:, :, None]
        means = np.einsum("rnk,nd->rkd", member, points) / np.where(total > 0, total, 1)
        centers = np.where(total > 0, means, centers)
    cost = (distances(centers).min(-1) * weights).sum(1)
    best: dict[float, list[tuple]] = {}
    for run in np.argsort(cost, kind="stable"):
        best.setdefault(float(f"{cost[run]:.9g}"), [tuple(c) for c in centers[run].tolist()])
        if len(best) == POLISHED:
            break
    return list(best.values())


def _polish(points: DataFrame, features: Sequence[str], starts: list[list[tuple]]) -> list[tuple[list[tuple], float]]:
    """Move all centre sets to the means of their groups until no point changes its group.

    Each iteration is one aggregation for all sets that still move.  Returns
    the final centres and WCSS of each.
    """
    w, width = F.col("__w"), max(map(len, starts))
    nowhere = (math.inf,) * len(features)
    now = [list(s) for s in starts]
    before: list[list[tuple]] = [[] for _ in starts]
    cost = [math.inf] * len(starts)
    moving = list(range(len(starts)))

    def centres(i: int, side: str, found: list[tuple]) -> list[Column]:
        """All coordinates of a set, filled up to ``width`` centres that are nearest to nothing."""
        padded = found + [nowhere] * (width - len(found))
        return [F.lit(x).alias(f"__{side}{j}_{d}") for j, c in enumerate(padded) for d, x in enumerate(c)]

    def distances(side: str) -> Column:
        return F.array(*[reduce(add, [(F.col(f) - F.col(f"__{side}{j}_{d}")) * (F.col(f) - F.col(f"__{side}{j}_{d}"))
                                      for d, f in enumerate(features)]) for j in range(width)])

    for _ in range(POLISH_ITERATIONS):
        fits = F.array(*[F.struct(F.lit(i).alias("__fit"), *centres(i, "now", now[i]), *centres(i, "was", before[i])) for i in moving])
        rows = (points.select("__w", *features, F.inline(fits))
                .select("__fit", "__w", *features, distances("now").alias("__now"), distances("was").alias("__was"))
                .withColumns({"__d": F.array_min("__now"), "__c": F.array_position("__now", F.array_min("__now")).cast("int") - 1,
                              "__b": F.array_position("__was", F.array_min("__was")).cast("int") - 1})
                .groupBy("__fit", "__c")
                .agg(F.sum(w).alias("w"), F.max(F.col("__c") != F.col("__b")).alias("moved"), F.sum(w * F.col("__d")).alias("cost"),
                     *[F.sum(w * F.col(f)).alias(f"s{i}") for i, f in enumerate(features)]).collect())
        for i in list(moving):
            groups = [r for r in rows if r["__fit"] == i]
            last, cost[i] = cost[i], math.fsum(r["cost"] for r in groups)
            # Without a gain only points at equal distance to two centres still move.
            if before[i] and (cost[i] >= last or not any(r["moved"] for r in groups)):
                moving.remove(i)
                continue
            before[i], now[i] = now[i], list(now[i])
            for r in groups:
                now[i][r["__c"]] = tuple(r[f"s{j}"] / r["w"] for j in range(len(features)))
        if not moving:
            return list(zip(now, cost))
    raise RuntimeError(f"k-means has not settled after {POLISH_ITERATIONS} iterations")


def fit_many(df: DataFrame, features: Sequence[str], ks: Sequence[int], seed: int = 123) -> list[KMeansFit]:
    """One k-means fit for each number of clusters in ``ks`` on the non-null rows of ``features``.

    Points are read by all fits together.  With fewer distinct points than
    clusters, each point is its own centre.
    """
    points = materialize(weighted_points(df, features), "points")
    few = [(tuple(r[f] for f in features), r["__w"]) for r in points.limit(max(EXACT_POINTS, *ks) + 1).collect()]
    if not few:
        raise ValueError("no complete rows to cluster")
    found: dict[int, tuple[list, float]] = {}
    for k in set(ks):
        if len(few) <= k:
            found[k] = [p for p, _ in few], 0.0
        elif len(few) <= EXACT_POINTS:
            found[k] = exact_small(few, k)
    rest = sorted(set(ks) - set(found))
    if rest:
        candidates, weights = _candidates(points, features, seed)
        starts = [s for k in rest for s in _starts(candidates, weights, k, seed)]
        for centers, cost in _polish(points, features, starts):
            k = len(centers)
            if k not in found or cost < found[k][1]:
                found[k] = centers, cost
    return [KMeansFit(tuple(features), tuple(sorted(found[k][0])), found[k][1]) for k in ks]


def fit_kmeans(df: DataFrame, features: Sequence[str], k: int, seed: int = 123) -> KMeansFit:
    """Fit k-means on the non-null rows of ``features`` (see the module notes)."""
    return fit_many(df, features, [k], seed)[0]


def elbow_curve(df: DataFrame, features: Sequence[str], ks: Sequence[int] = range(1, 7),
                seed: int = 123) -> list[tuple[int, float]]:
    """(k, wcss) for each k in ascending order.

    The curve never rises: any split into fewer groups can be divided further
    without a loss, so the smallest WCSS so far also bounds the next one.
    """
    out, least = [], math.inf
    for fit, k in zip(fit_many(df, features, sorted(ks), seed), sorted(ks)):
        least = min(least, fit.wcss)
        out.append((k, least))
    return out
