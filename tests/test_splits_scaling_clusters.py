"""Invariants of the split, the scaler and k-means."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import sf
from tabprep.operators.clustering import elbow_curve, fit_kmeans
from tabprep.plans.places import MIXED, place_elbow, points
from tabprep.operators.scaling import fit_minmax
from tabprep.operators.splitting import fit_split, split, split_sizes


@pytest.mark.parametrize("n,expected", [(7, (3, 2, 2)), (200, (112, 48, 40)),
                                        (1500, (840, 360, 300)), (1, (0, 0, 1)), (0, (0, 0, 0))])
def test_split_sizes(n, expected):
    s = split_sizes(n)
    assert (s["train"], s["validate"], s["test"]) == expected


@pytest.mark.parametrize("n", [7, 200, 1500])
def test_split_is_exact_and_independent_of_partitioning(spark, n):
    df = spark.range(n).withColumnRenamed("id", "key").withColumn("v", F.rand(1))
    a = {r.key: r.split for r in split(df, "key").collect()}
    b = {r.key: r.split for r in split(df.repartition(13).orderBy("v"), "key").collect()}
    assert a == b
    sizes = split_sizes(n)
    for name in ("train", "validate", "test"):
        assert sum(1 for s in a.values() if s == name) == sizes[name]


def test_split_refines_large_boundary_buckets(spark, monkeypatch):
    import tabprep.operators.splitting as splitting
    monkeypatch.setattr(splitting, "EXACT_BUCKET_ROWS", 3)
    df = spark.range(5000).withColumnRenamed("id", "key")
    model = fit_split(df, "key")
    counts = {r.split: r["count"] for r in model.transform(df).groupBy("split").count().collect()}
    assert counts == {"train": 2800, "validate": 1200, "test": 1000}


def test_scaler_fits_on_train_only(spark):
    rows = [("train", 0.0, 5.0), ("train", 10.0, 5.0), ("test", 15.0, 5.0), ("test", None, 7.0)]
    df = spark.createDataFrame(rows, "split string, x double, c double")
    model = fit_minmax(df.where(F.col("split") == "train"), ["x", "c"])
    got = [(r.split, r.x, r.c) for r in model.transform(df).collect()]
    assert got == [("train", 0.0, 0.0), ("train", 1.0, 0.0), ("test", 1.5, 0.0), ("test", None, 2.0)]


def brute_force_wcss(points, k):
    best = math.inf
    n = len(points)
    for labels in itertools.product(range(k), repeat=n):
        total = 0.0
        for g in range(k):
            members = [points[i] for i in range(n) if labels[i] == g]
            if not members:
                continue
            mean = [sum(p[d] for p in members) / len(members) for d in range(len(points[0]))]
            total += sum(sum((p[d] - mean[d]) ** 2 for d in range(len(mean))) for p in members)
        best = min(best, total)
    return best


def test_elbow_on_four_points(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 2.0), (10.0, 0.0), (10.0, 2.0)], "x double, y double")
    curve = dict(elbow_curve(df, ["x", "y"], range(1, 7)))
    assert curve[1] == pytest.approx(104.0)
    assert curve[2] == pytest.approx(4.0)
    assert all(curve[k] == pytest.approx(0.0) for k in range(4, 7))


def test_small_point_sets_reach_the_optimum(spark):
    pts = [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0), (5.0, 5.0), (6.0, 5.0), (9.0, 1.0)]
    df = spark.createDataFrame(pts, "x double, y double")
    for k in (2, 3):
        assert fit_kmeans(df, ["x", "y"], k).wcss == pytest.approx(brute_force_wcss(pts, k))


def test_kmeans_is_a_fixed_point_with_sorted_labels(spark):
    # Three well-separated made-up blobs, with repeated points.
    rows = []
    for cx, cy in [(50.0, 10.0), (-25.0, 135.0), (45.0, -100.0)]:
        for i in range(40):
            rows.append((cx + (i % 7) * 0.1, cy + (i % 5) * 0.1))
    df = spark.createDataFrame(rows, "lat double, lon double")
    fit = fit_kmeans(df, ["lat", "lon"], 3)
    assert [round(c[0]) for c in fit.centers] == [-25, 45, 50]
    out = fit.transform(df).collect()
    for r in out:
        d = [(r.lat - c[0]) ** 2 + (r.lon - c[1]) ** 2 for c in fit.centers]
        assert d[r.cluster] == min(d)
    for g, c in enumerate(fit.centers):
        members = [(r.lat, r.lon) for r in out if r.cluster == g]
        assert sum(m[0] for m in members) / len(members) == pytest.approx(c[0])


@pytest.mark.parametrize("table", ["odd", "sf0.001", "sf0.01"])
def test_elbow_is_within_one_percent_of_many_restarts(spark, table):
    """Made to fail on fits from few starts, which end up to 60% above the best split."""
    rng = np.random.default_rng(5)
    base = sf(table)
    rows = np.array(points(spark, base).select(*MIXED).dropna().collect(), float)
    distinct, copies = np.unique(rows, axis=0, return_counts=True)
    curve = [r.wcss for r in place_elbow(spark, base).orderBy("k").collect()]
    assert curve == sorted(curve, reverse=True)
    for k in range(2, 7):
        best = np.inf
        for _ in range(40):
            centers = distinct[rng.choice(len(distinct), 1)]
            while len(centers) < k:
                odds = ((distinct[:, None] - centers) ** 2).sum(-1).min(1) * copies
                centers = np.vstack([centers, distinct[rng.choice(len(distinct), p=odds / odds.sum())]])
            for _ in range(60):
                group = ((distinct[:, None] - centers) ** 2).sum(-1).argmin(1)
                centers = np.array([np.average(distinct[group == g], axis=0, weights=copies[group == g])
                                    if (group == g).any() else centers[g] for g in range(k)])
            best = min(best, (((distinct[:, None] - centers) ** 2).sum(-1).min(1) * copies).sum())
        assert curve[k - 1] <= 1.01 * best
