"""Clustering of map points on coordinates and a coded language."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.expressions import recode
from tabprep.operators.clustering import elbow_curve, fit_kmeans
from tabprep.plans.constants import LANGUAGE_CODES
from tabprep.sources.tables import read_table

COORDINATES = ["latitude", "longitude"]
MIXED = ["latitude", "longitude", "language_code"]


def points(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "geo_points")
    return df.withColumn("language_code", recode("language", LANGUAGE_CODES).cast("int"))


def cluster_points(df: DataFrame, features: list[str], k: int, seed: int = 123) -> DataFrame:
    """Rows with all ``features`` non-null, with their k-means ``cluster``."""
    used = df
    for f in features:
        used = used.where(F.col(f).isNotNull())
    fit = fit_kmeans(used, features, k, seed)
    return fit.transform(used)


def place_coordinate_clusters(spark: SparkSession, base: str) -> DataFrame:
    df = points(spark, base)
    return cluster_points(df, COORDINATES, 3).select("place", "latitude", "longitude", "language",
                                                     "cluster")


def place_language_clusters(spark: SparkSession, base: str) -> DataFrame:
    df = points(spark, base)
    return cluster_points(df, ["language_code"], 3).select(
        "place", "latitude", "longitude", "language", "language_code", "cluster")


def place_mixed_clusters(spark: SparkSession, base: str) -> DataFrame:
    df = points(spark, base)
    return cluster_points(df, MIXED, 2).select(
        "place", "latitude", "longitude", "language", "language_code", "cluster")


def place_elbow(spark: SparkSession, base: str) -> DataFrame:
    curve = elbow_curve(points(spark, base), MIXED, range(1, 7))
    return spark.createDataFrame(curve, "k int, wcss double")


def place_cluster_maps(spark: SparkSession, base: str, degrees: int = 5) -> DataFrame:
    """Number of map points per cell of the world map and cluster, for each of the three fits."""
    fits = {"coordinates": place_coordinate_clusters, "language": place_language_clusters, "mixed": place_mixed_clusters}
    rows = reduce(DataFrame.union, [fit(spark, base).select(F.lit(name).alias("fit"), "latitude", "longitude", "cluster") for name, fit in fits.items()])

    def cell(axis: str, limit: int):
        return F.least(F.floor((F.col(axis) + limit) / degrees), F.lit(2 * limit // degrees - 1)).cast("int")

    on_map = rows.where(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90))
    return on_map.groupBy("fit", cell("longitude", 180).alias("x_bin"), cell("latitude", 90).alias("y_bin"), "cluster").agg(F.count(F.lit(1)).alias("points"))
