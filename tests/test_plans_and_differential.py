"""Plan shape of every job, and differential tests of the statistics against
numpy and pandas on generated inputs."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tabprep.functions.expressions import cut
from tabprep.operators.cleaning import drop_incomplete
from tabprep.operators.stats import exact_quantiles, modes

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas")


finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), finite), min_size=1, max_size=40),
       probs=st.lists(st.floats(min_value=0, max_value=1), min_size=1, max_size=4))
def test_quantiles_match_numpy(spark, values, probs):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_quantiles(df, ["x"], probs)["x"]
    present = np.array([v for v in values if v is not None])
    if len(present) == 0:
        assert got == [None] * len(probs)
        return
    want = np.quantile(present, probs, method="linear")
    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(got, want))


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5).map(float)), min_size=1, max_size=40))
def test_mode_matches_pandas(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    s = pd.Series(values, dtype="float64")
    if s.dropna().empty:
        with pytest.raises(ValueError):
            modes(df, ["x"])
        return
    assert modes(df, ["x"])["x"][0] == s.mode().iloc[0]


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.floats(-20, 20, allow_nan=False)), min_size=1,
                       max_size=40))
def test_cut_matches_pandas(spark, values):
    edges = [-10, -2.5, 0, 3, 10]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")
    got = [r.b for r in df.select(cut("x", edges, [0, 1, 2, 3]).alias("b")).orderBy("i").collect()]
    want = pd.cut(pd.Series(values, dtype="float64"), edges, labels=[0, 1, 2, 3])
    assert got == [None if pd.isna(w) else int(w) for w in want]


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), finite), st.one_of(st.none(), st.text(max_size=3))),
                     max_size=30))
def test_drop_incomplete_matches_pandas(spark, rows):
    df = spark.createDataFrame(rows, "x double, s string")
    got = sorted(tuple(r) for r in drop_incomplete(df).collect())
    pdf = pd.DataFrame(rows, columns=["x", "s"]).dropna()
    want = sorted(tuple(r) for r in pdf.itertuples(index=False))
    assert got == want


@SETTINGS
@given(keys=st.sets(st.integers(-10**12, 10**12), min_size=0, max_size=60),
       parts=st.integers(1, 7))
def test_split_sizes_are_exact_for_any_keys(spark, keys, parts):
    from pyspark.sql import functions as F

    from tabprep.operators.splitting import split, split_sizes

    df = spark.createDataFrame([(k,) for k in keys], "key long")
    a = {r.key: r.split for r in split(df, "key").collect()}
    b = {r.key: r.split for r in split(df.repartition(parts, F.rand(3)), "key").collect()}
    assert a == b
    sizes = split_sizes(len(keys))
    assert {s: sum(1 for v in a.values() if v == s) for s in sizes} == sizes


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-50, 50).map(float), finite), min_size=1,
                       max_size=60),
       probs=st.lists(st.floats(min_value=0, max_value=1), min_size=1, max_size=3))
def test_distributed_selection_matches_percentile(spark, monkeypatch, values, probs):
    import tabprep.operators.quantiles as q

    monkeypatch.setattr(q, "BINS", 3)
    df = spark.createDataFrame([(v, i % 2) for i, v in enumerate(values)], "x double, g long")
    got = exact_quantiles(df, ["x"], probs)["x"]
    want = df.agg(F.percentile("x", F.array(*[F.lit(p) for p in probs]))).first()[0]
    if want is None:
        assert got == [None] * len(probs)
    else:
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6) for a, b in zip(got, want))
