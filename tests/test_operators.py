"""Edge cases of the operators on small frames built here, with literal
expected values (and brute-force checks where the value is not obvious)."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.functions.expressions import cut, ratio
from tabprep.operators.cleaning import discard_outliers, drop_sparse, fill_mode
from tabprep.operators.profiling import histogram, nulls_by_column, nulls_by_row
from tabprep.operators.relational import latest_per_key
from tabprep.operators.selection import f_scores, select_k_best
from tabprep.operators.stats import exact_quantiles, modes
from tabprep.plans.features import fit_qcut_edges, one_hot


def col_frame(spark, values, name="x", kind="double"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {kind}")


def test_quantiles_interpolate_linearly(spark):
    q = exact_quantiles(col_frame(spark, [1.0, 2.0, 4.0, 8.0, None]), ["x"], [0.25, 0.75])
    assert q["x"] == [1.75, 5.0]


def test_mode_ties_go_to_the_smallest(spark):
    assert modes(col_frame(spark, [3.0, 3.0, 1.0, 1.0, 2.0, None]), ["x"])["x"] == (1.0, 2)


def test_mode_of_an_empty_column_is_an_error(spark):
    with pytest.raises(ValueError):
        fill_mode(col_frame(spark, [None, None]), ["x"])


def test_fill_mode_replaces_nulls_only(spark):
    out = fill_mode(col_frame(spark, [3.0, 3.0, 1.0, None]), ["x"])
    assert sorted(r.x for r in out.collect()) == [1.0, 3.0, 3.0, 3.0]


def test_outlier_fence_is_strict(spark):
    out = discard_outliers(col_frame(spark, [1.0, 2.0, 3.0, 4.0, 7.0]), ["x"])
    assert sorted(r.x for r in out.collect()) == [1.0, 2.0, 3.0, 4.0]


def test_zero_spread_removes_every_row(spark):
    assert discard_outliers(col_frame(spark, [1.0, 1.0, 1.0, 1.0, 9.0]), ["x"]).count() == 0


def test_outlier_order_matters(spark):
    rows = [(1.0, 1.0), (2.0, 2.0), (3.0, 3.0), (4.0, 4.0), (5.0, 8.0), (100.0, 100.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    assert discard_outliers(df, ["a", "b"]).count() == 4
    assert discard_outliers(df, ["b", "a"]).count() == 5


def test_outlier_null_drops_the_row(spark):
    assert discard_outliers(col_frame(spark, [1.0, 2.0, 3.0, None]), ["x"]).count() == 3


def sparse_table(spark):
    pattern = ["abc", "abcd", "ab", "d", "e"]
    rows = [tuple(1.0 if c in p else None for c in "abcde") for p in pattern]
    return spark.createDataFrame(rows, "a double, b double, c double, d double, e double")


def test_drop_sparse_rows_then_columns(spark):
    out = drop_sparse(sparse_table(spark), 0.5, 0.5)
    assert out.columns == ["a", "b", "c"]
    assert out.count() == 3
    assert drop_sparse(sparse_table(spark), 0.6, 0.5).columns == ["a", "b"]


def test_null_profiles(spark):
    df = sparse_table(spark)
    counts = {r.column: r.null_count for r in nulls_by_column(df).collect()}
    assert [counts[c] for c in "abcde"] == [2, 2, 3, 3, 4]
    rows = {(r.n_missing, r.percent_missing): r.rows for r in nulls_by_row(df).collect()}
    assert rows == {(1, 0.2): 1, (2, 0.4): 1, (3, 0.6): 1, (4, 0.8): 2}


def test_histogram_counts_and_last_bin(spark):
    out = histogram(col_frame(spark, [0.0, 1.0, 5.0, 10.0, None]))
    counts = [r.rows for r in out.orderBy("bin").collect()]
    assert counts == [1, 1, 0, 0, 0, 1, 0, 0, 0, 1]


def test_histogram_constant_column_is_widened(spark):
    out = histogram(col_frame(spark, [3.0, 3.0])).orderBy("bin").collect()
    assert out[0].lower == 2.5 and out[-1].upper == 3.5
    assert sum(r.rows for r in out) == 2


def test_ratio_by_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (-1.0, 0.0), (3.0, 2.0), (None, 1.0)],
                               "n double, d double")
    got = [r.r for r in df.select(ratio("n", "d").alias("r")).collect()]
    assert got[0] == math.inf and got[1] is None and got[2] == -math.inf
    assert got[3] == 1.5 and got[4] is None


def test_cut_is_right_closed(spark):
    df = col_frame(spark, [0.0, 1.0, 5.0, 5.1, 10.0, 11.0, None])
    got = [r.b for r in df.select(cut("x", [0, 5, 10], [0, 1]).alias("b")).collect()]
    assert got == [None, 0, 0, 1, 1, None, None]


def test_cut_interval_labels(spark):
    df = col_frame(spark, [-0.1, 0.3])
    got = [r.b for r in df.select(cut("x", [-5, -.2, -.05, .05, .2, 4]).alias("b")).collect()]
    assert got == ["(-0.2, -0.05]", "(0.2, 4.0]"]


def test_qcut_rejects_repeated_edges(spark):
    with pytest.raises(ValueError):
        fit_qcut_edges(col_frame(spark, [0.0, 0.0, 0.0, 0.0, 0.0, 1.0]), "x", 3)


def test_one_hot_drop_first(spark):
    df = col_frame(spark, ["b", "a", None, "c"], "k", "string")
    out = one_hot(df, "k", drop_first=True)
    assert out.columns == ["k", "k_b", "k_c"]
    rows = {r.k: (r.k_b, r.k_c) for r in out.collect()}
    assert rows["a"] == (False, False) and rows[None] == (False, False)
    assert rows["b"] == (True, False) and rows["c"] == (False, True)


def test_latest_per_key_keeps_ties_and_skips_nulls(spark):
    d = dt.date
    rows = [(1, 1, d(2017, 6, 1)), (2, 1, d(2017, 6, 1)), (3, 1, d(2017, 1, 1)),
            (4, 2, d(2017, 3, 1)), (5, 2, d(2018, 1, 5)), (6, 3, None), (7, None, d(2017, 1, 1))]
    df = spark.createDataFrame(rows, "id long, parcelid long, transactiondate date")
    got = sorted(r.id for r in latest_per_key(df, ["parcelid"], "transactiondate").collect())
    assert got == [1, 2, 5]
    cut_off = latest_per_key(df, ["parcelid"], "transactiondate", "m",
                             F.col("m") <= F.lit(d(2017, 12, 31)))
    assert sorted(r.id for r in cut_off.collect()) == [1, 2]


def test_f_scores_and_selection(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (3.0, 2.0, 5.0),
                                (4.0, 5.0, 5.0), (5.0, 4.0, 5.0)], "x double, y double, c double")
    scores = dict(f_scores(df, ["x", "c"], "y"))
    assert math.isclose(scores["x"], 16 / 3)
    assert scores["c"] == 0.0
    assert select_k_best([("a", 1.0), ("b", 2.0), ("c", 2.0), ("d", 0.5)], 2) == [False, True,
                                                                                    True, False]


def test_distributed_selection_refines_and_handles_a_hot_value(spark, monkeypatch):
    import tabprep.operators.quantiles as q

    monkeypatch.setattr(q, "BINS", 4)
    monkeypatch.setattr(q, "BINS_IN_OCTAVE", 1)
    # A third of the rows share one value; the rest are distinct.
    values = [7.0] * 500 + [float(i) * 0.37 for i in range(1000)] + [None] * 10 + [math.nan]
    rows = [(v, i % 3 or None) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "x double, g long")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]

    def want(of):
        return pytest.approx(np.quantile([v for v in of if v is not None and not math.isnan(v)], probs).tolist())

    assert exact_quantiles(df, ["x"], probs)["x"] == want(values)
    grouped = {r.g: r for r in q.group_quantiles(df, "x", probs, "g").collect()}
    assert set(grouped) == {None, 1, 2}
    for g, r in grouped.items():
        of = [v for v, h in rows if h == g]
        assert r.q == want(of)
        assert r.rows == sum(v is not None and not math.isnan(v) for v in of)


def test_quantiles_of_infinite_negative_and_equal_values(spark):
    df = spark.createDataFrame([(-math.inf, 3.0, None), (-2.0, 3.0, None), (0.0, 3.0, None), (5e-324, 3.0, None), (math.inf, 3.0, None)],
                               "x double, y double, z double")
    got = exact_quantiles(df, ["x", "y", "z"], [0.0, 0.25, 0.5, 0.75, 1.0])
    assert got == {"x": [-math.inf, -2.0, 0.0, 5e-324, math.inf], "y": [3.0] * 5, "z": [None] * 5}


def test_column_operators(spark):
    from tabprep.operators.columns import (
        append_columns, cast_columns, dedupe_columns, drop_columns, rename_columns,
        select_columns, sort_rows,
    )

    df = spark.createDataFrame([(1.7, -1.7, True, "a"), (None, 2.2, False, "b")],
                               "x double, y double, z boolean, s string")
    assert select_columns(df, slice(1, 3)).columns == ["y", "z"]
    assert select_columns(df, [True, False, False, True]).columns == ["x", "s"]
    assert select_columns(df, ["s", "x"]).columns == ["s", "x"]
    with pytest.raises(ValueError):
        drop_columns(df, ["nope"])
    assert drop_columns(df, ["z"]).columns == ["x", "y", "s"]
    assert rename_columns(df, {"x": "a", "nope": "b"}).columns == ["a", "y", "z", "s"]
    casted = cast_columns(df, {"x": "bigint", "y": "bigint", "z": "int"}).collect()
    assert [(r.x, r.y, r.z) for r in casted] == [(1, -1, 1), (None, 2, 0)]
    twice = df.select("x", "y", F.col("s").alias("x"))
    assert dedupe_columns(twice).collect()[0] == (1.7, -1.7)
    assert append_columns(df, {"w": F.col("y") * 2}).columns[-1] == "w"
    assert [r.x for r in sort_rows(df, ["x"]).collect()] == [1.7, None]


def test_binary_encode(spark):
    from tabprep.functions.expressions import binary_encode

    # Made-up gender values with case, spacing and spelling variants.
    df = col_frame(spark, ["Female", "female", " Female", "Male", "M", None], "g", "string")
    flags = [r.f for r in df.select(binary_encode("g", "Female").alias("f")).collect()]
    assert flags == [True, False, False, False, False, False]
    codes = [r.f for r in df.select(binary_encode("g", "Female", "Male").alias("f")).collect()]
    assert codes == [1, None, None, 0, None, None]


def test_one_hot_refuses_too_many_categories(spark):
    df = spark.range(20).select(F.col("id").cast("string").alias("k"))
    with pytest.raises(ValueError):
        one_hot(df, "k", max_categories=10)
