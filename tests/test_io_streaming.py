"""Stored tables, CSV round trips, approximate statistics, stream resume and
plan shape."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd

from compare import assert_same, duck
from compare import sf
from tabprep.operators.profiling import quartile_table
from tabprep.plans import profiles, properties
from tabprep.plans.acquisition import acquisition_plan
from tabprep.plans.reference_sql import reference_sql
from tabprep.sources.files import read_csv, stored_table, write_csv
from tabprep.sources.tables import PREDICTIONS as PREDICTION_SCHEMA
from tabprep.sources.tables import read_table, read_tables
from tabprep.streaming import sales as streams


def test_stored_table_is_reused_unless_refreshed(spark, scratch):
    path = os.path.join(scratch, "t")
    first = stored_table(spark, path, lambda: spark.range(3))
    assert first.count() == 3
    again = stored_table(spark, path, lambda: spark.range(5))
    assert again.count() == 3
    assert stored_table(spark, path, lambda: spark.range(5), refresh=True).count() == 5


def test_csv_round_trip_keeps_awkward_strings(spark, scratch):
    # Made-up strings covering spaces, separators, quotes, empties and line breaks.
    rows = [(1, " lead", "trail ", 1.5, dt.date(2017, 1, 2)),
            (2, "a,b", 'say "hi"', None, None),
            (3, "", None, -0.1, dt.date(2016, 12, 31)),
            (4, "x" * 5000, "two\nlines", 1e300, dt.date(2018, 9, 30))]
    df = spark.createDataFrame(rows, "k long, s string, t string, v double, d date")
    path = os.path.join(scratch, "csv")
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_approx_quartiles_are_within_rank_error(spark):
    base = sf("odd")
    df = read_table(spark, base, "parcel_properties")
    got = {r.column: r for r in profiles.approx_property_quartiles(spark, base).collect()}
    pdf = pd.read_parquet(os.path.join(base, "parcel_properties.parquet"))
    for column, r in got.items():
        values = pdf[column].dropna().sort_values().to_numpy()
        n = len(values)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            lo = (values < v).sum() + 1
            hi = (values <= v).sum()
            assert lo <= hi, f"{column}: {v} is not a value of the column"
            target = p * n
            # Ranks are whole numbers, so a tiny column can only get within one rank.
            allowed = max(0.01 * n, 1.0)
            assert min(abs(lo - target), abs(hi - target), 0 if lo <= target <= hi else n) <= allowed
    assert set(got) == {r.column for r in quartile_table(df).collect()}


def test_approx_outliers_stay_close_to_exact(spark):
    base = sf("odd")
    exact = {r.parcelid for r in properties.discard_property_outliers(spark, base).collect()}
    approx = {r.parcelid for r in properties.approx_discard_outliers(spark, base).collect()}
    n = read_table(spark, base, "parcel_properties").count()
    assert len(exact ^ approx) <= 0.01 * n


def test_approx_tertiles_stay_ordered(spark):
    base = sf("odd")
    out = properties.approx_tax_value_tertiles(spark, base).toPandas()
    exact = properties.tax_value_tertiles(spark, base).toPandas()
    merged = out.merge(exact, on="parcelid")
    assert (merged.tax_value_binned_x != merged.tax_value_binned_y).mean() <= 0.005
    lo, med, hi = (out[out.tax_value_binned == b].tax_value for b in ("Low", "Med", "High"))
    assert lo.max() <= med.min() and med.max() <= hi.min()


def land(spark, df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_latest_sale_stream_resumes_without_loss_or_repeats(spark, scratch):
    base = sf("odd")
    sales = read_table(spark, base, "parcel_predictions")
    first, second = sales.randomSplit([0.5, 0.5], seed=7)
    source = os.path.join(scratch, "landing")
    run = streams.StreamRun(source, os.path.join(scratch, "ckpt"), os.path.join(scratch, "target"),
                            max_files_per_trigger=2)
    land(spark, first, source, 3)
    streams.latest_sale_upsert(spark, run)
    land(spark, second, source, 3)
    out = streams.latest_sale_upsert(spark, run)
    expected = duck(base).execute(reference_sql()["latest_sale_per_parcel"]).fetchall()
    assert_same([tuple(r) for r in out.collect()], expected)
    # A restart with no new files changes nothing.
    again = streams.latest_sale_upsert(spark, run)
    assert again.count() == out.count()


def test_acquired_merge_stream_matches_batch_acquisition(spark, scratch):
    base = sf("sf0.001")
    sales = read_table(spark, base, "parcel_predictions")
    source = os.path.join(scratch, "landing")
    land(spark, sales, source, 4)
    run = streams.StreamRun(source, os.path.join(scratch, "ckpt"), os.path.join(scratch, "target"),
                            max_files_per_trigger=1)
    out = streams.acquired_merge(spark, run, read_tables(spark, base))
    expected = acquisition_plan(read_tables(spark, base))
    assert sorted(out.collect()) == sorted(expected.collect())


def test_aggregate_streams_match_batch(spark, scratch):
    base = sf("odd")
    source = os.path.join(scratch, "landing")
    land(spark, read_table(spark, base, "parcel_predictions"), source, 5)
    con = duck(base)
    months = streams.monthly_sales(spark, streams.StreamRun(
        source, os.path.join(scratch, "c1"), os.path.join(scratch, "t1"), 2))
    assert_same([tuple(r) for r in months.collect()], con.execute(
        "SELECT date_trunc('month', transactiondate)::DATE, count(*), avg(logerror) "
        "FROM parcel_predictions WHERE transactiondate IS NOT NULL GROUP BY 1").fetchall())
    counties = streams.county_error(spark, streams.StreamRun(
        source, os.path.join(scratch, "c2"), os.path.join(scratch, "t2"), 2),
        read_table(spark, base, "parcel_properties"))
    assert_same([tuple(r) for r in counties.collect()], con.execute(
        "SELECT CASE fips WHEN 6037 THEN 'LA' WHEN 6059 THEN 'OC' ELSE 'VC' END, count(*), "
        "avg(logerror) FROM parcel_predictions JOIN parcel_properties USING (parcelid) "
        "WHERE fips IN (6037, 6059, 6111) AND logerror IS NOT NULL GROUP BY 1").fetchall())


def test_acquisition_plan_broadcasts_lookups_and_uses_no_python(spark):
    plan = acquisition_plan(read_tables(spark, sf("sf0.001")))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "LessThanOrEqual(transactiondate,2017-12-31)" in text


def test_csv_null_tokens_and_type_recovery(spark, scratch):
    path = os.path.join(scratch, "tokens")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as f:
        f.write("a,b,c\n1.5,NA,x\nnull,2,None\n3,,y\n")
    df = read_csv(spark, path, null_tokens=["", "NA", "null", "None", "NaN"])
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["double", "double", "string"]
    assert [tuple(r) for r in df.collect()] == [(1.5, None, "x"), (None, 2.0, None), (3.0, None, "y")]


def test_group_mean_and_linear_combination(spark):
    from tabprep.functions.expressions import linear_combination
    from tabprep.operators.profiling import group_mean

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", None), (None, 9.0), ("b", 2.0)],
                               "k string, v double")
    assert dict(group_mean(df, ["k"], "v").collect()) == {"a": 2.0, "b": 2.0}
    ages = df.select(linear_combination({"v": -1}, 2017).alias("age")).collect()
    assert [r.age for r in ages] == [2016.0, 2014.0, None, 2008.0, 2015.0]


def test_incomplete_stream_versions_are_ignored(spark, scratch):
    from tabprep.streaming.tables import VersionedTable

    table = VersionedTable(spark, os.path.join(scratch, "t"), PREDICTION_SCHEMA)
    sales = read_table(spark, sf("sf0.001"), "parcel_predictions")
    table.write(sales.limit(3), 0)
    # A version whose job never committed: data files but no success marker.
    sales.limit(5).write.parquet(table.path(1))
    os.remove(os.path.join(table.path(1), "_SUCCESS"))
    fresh = VersionedTable(spark, table.root, PREDICTION_SCHEMA)
    assert fresh.versions() == [0]
    assert fresh.before(2).count() == 3
    assert fresh.current().count() == 3
