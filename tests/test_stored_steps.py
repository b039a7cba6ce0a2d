"""Steps of the jobs besides their result: stored tables, fitted scalers, narrow scans, exact files."""

from __future__ import annotations

import os

import pytest

from compare import sf
from tabprep.plans import customers, properties
from tabprep.plans.acquisition import acquired_columns
from tabprep.sources.files import read_csv, write_csv


def test_rerun_returns_the_stored_acquisition_until_refreshed(spark):
    base = sf("sf0.001")
    first = properties.acquire_properties_job(spark, base, refresh=True).inputFiles()
    assert properties.acquire_properties_job(spark, base).inputFiles() == first
    assert properties.acquire_properties_job(spark, base, refresh=True).inputFiles() != first
    other = properties.acquire_properties_job(spark, sf("odd")).inputFiles()
    assert not {os.path.dirname(p) for p in other} & {os.path.dirname(p) for p in first}


def test_narrow_acquisition_scans_only_needed_columns(spark):
    plan = acquired_columns(spark, sf("sf0.001"), "fips")._jdf.queryExecution().sparkPlan().toString()
    scans = " ".join(line.split("FileScan parquet [")[1].split("]")[0] for line in plan.splitlines() if "FileScan parquet [" in line)
    assert "fips" in scans and "taxamount" not in scans and "logerror" not in scans


def test_fitted_scaler_is_stored_beside_the_splits(spark, scratch):
    for name, job in (("all", properties.scale_property_splits), ("county", properties.county_scaled_split_tables)):
        store = os.path.join(scratch, name)
        scaled = job(spark, sf("sf0.001"), store)
        fitted = {r.column: (r.min, r.max) for r in spark.read.parquet(f"{store}-scaler").collect()}
        assert set(fitted) == set(properties.SCALED_COLUMNS)
        assert all(lo <= hi for lo, hi in fitted.values())
        assert {d for d in os.listdir(store) if "=" in d} == {f"split={r.split}" for r in scaled.select("split").distinct().collect()}


def test_shopper_splits_are_separate_tables(spark, scratch):
    store = os.path.join(scratch, "shoppers")
    whole = customers.customer_modeling_data(spark, sf("sf0.001"), store)
    for name in ("train", "validate", "test"):
        assert spark.read.parquet(os.path.join(store, f"split={name}")).count() == whole.where(f"split = '{name}'").count() > 0


def test_csv_without_line_breaks_can_be_split(spark, scratch):
    path = os.path.join(scratch, "csv")
    write_csv(spark.range(50_000).coalesce(1).selectExpr("id", "repeat('x', 50) s"), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        back = read_csv(spark, path, multi_line=False)
        assert back.count() == 50_000 and back.selectExpr("spark_partition_id() p").distinct().count() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
