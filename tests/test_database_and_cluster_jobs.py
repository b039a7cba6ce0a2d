"""Stored query results, shopper segments, cluster maps and chart tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same, duck, sf
from tabprep.plans.customers import customer_modeling_data_scaled, customer_segments, database_customers
from tabprep.plans.places import place_cluster_maps
from tabprep.plans.preparation import prepare_properties_basic, train_split_charts
from tabprep.sources.queries import query_store

ROWS = [(1, "Female", 30, 50, 7), (2, "", 999, None, 1), (3, None, None, 15, 100), (4, " female ", 0, 20, 3)]


def test_stored_copy_of_a_query(spark, scratch):
    """A folder of parquet files stands in for the database."""
    schema = "customer_id long, gender string, age long, annual_income long, spending_score long"
    table = f"{scratch}/shoppers.parquet"
    spark.createDataFrame(ROWS, schema).write.parquet(table)
    first = database_customers(spark, scratch)
    assert sorted(map(tuple, first.collect())) == ROWS and first.schema.simpleString() == "struct<" + schema.replace(", ", ",").replace(" long", ":bigint").replace(" string", ":string") + ">"
    spark.createDataFrame(ROWS[:1], schema).write.mode("overwrite").parquet(table)
    assert database_customers(spark, scratch).count() == 4, "a rerun returns the stored copy"
    narrow = "SELECT * FROM shoppers WHERE age < 100"
    assert database_customers(spark, scratch, narrow).count() == 1, "another query has another copy"
    assert database_customers(spark, scratch, refresh=True).count() == 1
    assert len({query_store(spark, d, q, "x") for d in ("a", "b") for q in ("a", "b")}) == 4
    assert not [t for t in spark.catalog.listTables() if t.name == "shoppers"], "the caller's views are left alone"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_segments(spark, folder):
    df = customer_segments(spark, sf(folder))
    assert df.dtypes[-1] == ("cluster", "int")
    scaled = customer_modeling_data_scaled(spark, sf(folder))
    assert_same(df.drop("cluster").collect(), scaled.select(df.columns[:-1]).collect())
    rows = df.toPandas()
    features = ["annual_income", "spending_score", "age"]
    points, cluster = rows[features].to_numpy(float), rows["cluster"].to_numpy(float)
    known = ~np.isnan(points).any(axis=1)
    assert (np.isnan(cluster) == ~known).all()
    train = known & (rows["split"] == "train").to_numpy()
    means = np.array([points[train & (cluster == k)].mean(axis=0) for k in range(5)])
    far = ((points[known][:, None] - means[None]) ** 2).sum(axis=2)
    assert (far[np.arange(len(far)), cluster[known].astype(int)] <= far.min(axis=1) + 1e-9).all()
    assert means.tolist() == sorted(means.tolist())


def test_place_cluster_maps(spark):
    base = sf("odd")
    got = place_cluster_maps(spark, base)
    cells = """SELECT CAST(least(floor((longitude + 180) / 5), 71) AS INT) AS x_bin, CAST(least(floor((latitude + 90) / 5), 35) AS INT) AS y_bin"""
    inside = "FROM geo_points WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
    spoken = "language IN ('English', 'French', 'German')"
    for fit, where in (("coordinates", "true"), ("mixed", spoken), ("language", spoken)):
        want = duck(base).execute(f"{cells}, count(*) {inside} AND {where} GROUP BY ALL").fetchall()
        found = got.where(F.col("fit") == fit).groupBy("x_bin", "y_bin").agg(F.sum("points"))
        assert_same([tuple(r) for r in found.collect()], want)
    assert got.where("fit = 'language'").select("cluster").distinct().count() == 3


def test_train_split_charts(spark):
    base = sf("sf0.01")
    train = prepare_properties_basic(spark, base).where("split = 'train'")
    got = {}
    for r in train_split_charts(spark, base).collect():
        got.setdefault((r.chart, r.measure), []).append(r.value)
    sales = train.count()
    assert sum(got["box_bedrooms", "rows"]) == train.where("bedrooms is not null and log_error is not null").count()
    assert sum(got["grid_area", "points"]) == train.where("area is not null and log_error is not null").count() <= sales
    assert {chart for chart, _ in got} == {"box_bedrooms", "box_bathrooms", "box_county", "grid_location", "grid_tax_value", "grid_area",
                                           "grid_year_built", "histogram"}
