"""Operators on skewed input: one key, value or group holds a third of all
rows.  Results are compared with brute force in pandas."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from tabprep.operators.profiling import box_stats
from tabprep.operators.relational import latest_per_key
from tabprep.operators.stats import modes


@pytest.fixture(scope="module")
def skewed(spark):
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            # The hot parcel: a third of the rows, half of them on its latest day.
            parcel, day = 1, dt.date(2017, 6, 1 + (i % 2))
        else:
            parcel, day = 100 + i % 400, dt.date(2017, 1 + i % 12, 1 + i % 28)
        value = 7.0 if i % 3 == 1 else float(i % 97)
        rows.append((i, parcel, day, value))
    df = spark.createDataFrame(rows, "id long, parcelid long, transactiondate date, v double")
    return df.repartition(8), pd.DataFrame(rows, columns=["id", "parcelid", "transactiondate", "v"])


def test_latest_per_key_with_a_hot_key(skewed):
    df, pdf = skewed
    got = sorted(r.id for r in latest_per_key(df, ["parcelid"], "transactiondate").collect())
    latest = pdf.groupby("parcelid").transactiondate.transform("max")
    assert got == sorted(pdf[pdf.transactiondate == latest].id)
    assert sum(1 for i in got if i % 3 == 0) == 500


def test_mode_with_a_hot_value(skewed):
    df, pdf = skewed
    assert modes(df, ["v"])["v"] == (7.0, int((pdf.v == 7.0).sum()))


def test_box_stats_with_a_hot_group(skewed):
    df, pdf = skewed
    out = {r.parcelid: r for r in box_stats(df, "v", "parcelid").collect()}
    hot = pdf[pdf.parcelid == 1].v
    q1, med, q3 = hot.quantile([0.25, 0.5, 0.75])
    r = out[1]
    assert (r.rows, r.q1, r.median, r.q3) == (len(hot), q1, med, q3)
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert r.outliers == int(((hot < lo) | (hot > hi)).sum())
