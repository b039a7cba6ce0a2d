"""Least squares, the t distribution, and the sales questions built on them, against numpy and literal values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import duck, sf
from tabprep.functions.distributions import student_t_p_value
from tabprep.operators.linear import backtest, fit_linear
from tabprep.operators.quantiles import group_quantiles
from tabprep.plans.acquisition import acquired_columns
from tabprep.plans.forecasts import FEATURES, forecast_errors, log_error_backtest, parcel_log_error_forecast
from tabprep.plans.sales import differing_groups, sale_outcomes, significant_zip_codes

# Published two-sided critical values: degrees of freedom, t, probability.
T_TABLE = [(1, 12.706, .05), (1, 63.657, .01), (2, 4.303, .05), (5, 2.571, .05), (10, 2.228, .05), (10, 3.169, .01), (30, 2.042, .05),
           (60, 2.000, .05), (120, 1.980, .05), (1_000_000, 1.960, .05), (1_000_000, 2.576, .01)]


def test_p_values_match_the_published_table(spark):
    df = spark.createDataFrame(T_TABLE, "n long, t double, p double")
    for r in df.withColumn("got", student_t_p_value(F.col("t"), F.col("n"))).collect():
        assert r.got == pytest.approx(r.p, rel=3e-3), r
    odd = spark.createDataFrame([(0.0, 4), (-1.0, 1), (float("inf"), 3), (None, 3), (1e-9, 9), (300.0, 400), (1.0, 0)], "t double, n long")
    got = [r[0] for r in odd.select(student_t_p_value(F.col("t"), F.col("n"))).collect()]
    assert got[:4] == [1.0, pytest.approx(0.5), 0.0, None] and got[4] == pytest.approx(1) and 0 <= got[5] < 1e-200 and got[6] is None


def test_model_copes_with_constant_and_repeated_features(spark):
    rng = np.random.default_rng(2)
    a, b = rng.normal(3e7, 50, 400), rng.normal(0, 1e-3, 400)
    y = 2 + 0.01 * (a - 3e7) - 40 * b + rng.normal(0, 0.1, 400)
    rows = [(float(p), float(q), 5.5, float(-3 * p), float(t)) for p, q, t in zip(a, b, y)] + [(None, 1.0, 5.5, 1.0, 9.0), (1.0, 1.0, 5.5, 1.0, None)]
    df = spark.createDataFrame(rows, "a double, b double, same double, again double, y double")
    design = np.column_stack([np.ones(400), a - 3e7, b])
    want = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    for features, unique in ((["a", "b"], True), (["a", "b", "same"], False), (["a", "again", "b", "same"], False)):
        model = fit_linear(df, features, "y")
        got = [r[0] for r in df.select(model.predict()).collect()]
        assert np.allclose(got[:400], want, atol=1e-7) and got[400] is None and model.unique is unique
    nothing = fit_linear(df.where("a < 0"), ["a", "b"], "y")
    assert df.select(nothing.predict()).distinct().collect() == [(None,)]


def test_backtest_learns_from_earlier_periods_only(spark):
    rows = [(1, 0.0, 1.0), (1, 1.0, 3.0), (2, 2.0, 5.0), (2, 3.0, 6.0), (4, 1.0, 0.0), (5, 1.0, None), (None, 1.0, 1.0)]
    got = backtest(spark.createDataFrame(rows, "month int, x double, y double"), "month", ["x"], "y").orderBy("period").collect()
    slope = np.polyfit([0, 1, 2, 3], [1, 3, 5, 6], 1)
    assert [tuple(r) for r in got] == [(2, 2, 2, pytest.approx(0.5), pytest.approx(3.5)),
                                       (4, 4, 1, pytest.approx(np.polyval(slope, 1)), pytest.approx(3.75))]
    first = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 2.0)], "month int, x double, y double")
    assert [tuple(r) for r in backtest(first, "month", ["x"], "y").collect()] == [(2, 1, 1, None, 1.0)]


def _least_squares(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    x, y = rows[:, :-1], rows[:, -1]
    means, spread = x.mean(axis=0), x.std(axis=0)
    design = np.column_stack([np.ones(len(x)), (x - means) / spread])
    return means, spread, np.linalg.lstsq(design, y, rcond=None)[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_of_every_parcel(spark, folder):
    base = sf(folder)
    complete = acquired_columns(spark, base, *FEATURES, "logerror", "transactiondate").na.drop("any").toPandas()
    means, spread, beta = _least_squares(complete[[*FEATURES, "logerror"]].to_numpy(float))
    got = parcel_log_error_forecast(spark, base).toPandas().set_index("parcelid")["expected_log_error"]
    roll = duck(base).execute(f"SELECT parcelid, {', '.join(FEATURES)} FROM parcel_properties").df().set_index("parcelid")
    want = beta[0] + ((roll - means) / spread) @ beta[1:]
    assert len(got) == len(roll) and np.allclose(got.loc[roll.index].to_numpy(float), want.to_numpy(float), atol=1e-8, equal_nan=True)
    errors = {r.split: r for r in forecast_errors(spark, base).collect()}
    assert set(errors) == {"train", "validate", "test"} and sum(r.sales for r in errors.values()) == len(complete)
    assert errors["train"].model_rmse <= errors["train"].baseline_rmse + 1e-12

    months = complete["transactiondate"].map(lambda d: d.replace(day=1))
    for r in log_error_backtest(spark, base).collect():
        earlier, own = (complete[side][[*FEATURES, "logerror"]].to_numpy(float) for side in (months < r.month, months == r.month))
        assert (r.learned_from, r.sales) == (len(earlier), len(own))
        assert r.baseline_error == pytest.approx(np.abs(own[:, -1] - earlier[:, -1].mean()).mean())
        if len(earlier) > 20:
            means, spread, beta = _least_squares(earlier)
            predicted = beta[0] + (own[:, :-1] - means) / spread @ beta[1:]
            assert r.model_error == pytest.approx(np.abs(own[:, -1] - predicted).mean(), rel=1e-7)


def test_groups_that_differ(spark):
    rows = [("up", 1.0 + k % 3 / 10) for k in range(9)] + [("down", -1.0 - k % 2 / 10) for k in range(8)]
    rows += [("like", v) for v in (-1.0, 1.0, 0.1)] + [("one", 9.0), ("equal", 2.0), ("equal", 2.0), (None, -3.0), ("up", None)]
    got = {r["g"]: r for r in differing_groups(spark.createDataFrame(rows, "g string, v double"), "g", "v").collect()}
    overall = np.mean([v for _, v in rows if v is not None])
    up = np.array([v for g, v in rows if g == "up" and v is not None])
    assert set(got) == {"up", "down"} and got["up"].rows == 9 and got["down"].t < 0
    assert got["up"].t == pytest.approx((up.mean() - overall) / (up.std(ddof=1) / 3))


def test_significant_zip_codes(spark):
    base = sf("sf0.01")
    rows = acquired_columns(spark, base, "regionidzip", "logerror").toPandas().dropna(subset=["logerror"])
    per = rows.groupby("regionidzip")["logerror"].agg(["count", "mean", "std"])
    per["t"] = (per["mean"] - rows["logerror"].mean()) / (per["std"] / np.sqrt(per["count"]))
    per = per[(per["count"] > 1) & (per["std"] > 0)]
    got = {r.regionidzip: r for r in significant_zip_codes(spark, base).collect()}
    # Beyond 12.8 every count is significant, below 1.95 none is.
    assert set(per.index[per["t"].abs() > 12.8]) <= set(got) <= set(per.index[per["t"].abs() > 1.95])
    for zip_code, r in got.items():
        want = per.loc[zip_code]
        assert (r.sales, r.direction) == (want["count"], "higher" if want["t"] > 0 else "lower")
        assert math.isclose(r.t, want["t"], rel_tol=1e-7)


def test_every_sale_outcome(spark):
    day = dt.date(2017, 5, 1)
    sales = [(1, 10, day), (2, 10, day), (3, 10, dt.date(2016, 1, 1)), (4, 10, None), (5, 11, dt.date(2018, 2, 1)), (6, 11, day),
             (7, 12, day), (8, 13, day), (9, 14, day), (10, None, day), (11, 99, None)]
    homes = spark.createDataFrame([(10, 1), (11, 1), (12, 2), (13, None), (14, 77)], "parcelid long, propertylandusetypeid long")
    uses = spark.createDataFrame([(1, "Townhouse"), (2, "Townhouse ")], "propertylandusetypeid long, propertylandusedesc string")
    got = sale_outcomes(spark.createDataFrame(sales, "id long, parcelid long, transactiondate date"), homes, uses)
    assert {r.sale_id: r.outcome for r in got.collect()} == {
        1: "acquired", 2: "acquired", 3: "superseded", 4: "no date", 5: "after cutoff", 6: "superseded", 7: "other land use",
        8: "other land use", 9: "other land use", 10: "unknown parcel", 11: "no date"}


def test_medians_by_two_keys(spark):
    rows = [("a", 1, 1.0), ("a", 1, 2.0), ("a", 2, None), (None, 1, 5.0), (None, 1, 7.0), (None, 1, 9.0)]
    got = group_quantiles(spark.createDataFrame(rows, "g string, h int, v double"), "v", [0.5], ["g", "h"])
    assert sorted(map(tuple, got.collect()), key=str) == [("a", 1, 2, [1.5]), (None, 1, 3, [7.0])]
