"""Shopper preparation: gender encoding, seeded split and train-fitted scaling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.expressions import binary_encode
from tabprep.operators.cleaning import drop_incomplete
from tabprep.operators.clustering import fit_kmeans
from tabprep.operators.scaling import MinMaxModel, fit_minmax
from tabprep.operators.splitting import SPLITS, fit_split, split_frames
from tabprep.plans.constants import SHOPPER_SCALED, SPLIT_SEED, TEST_SHARE, VALIDATE_SHARE
from tabprep.session import materialize, scratch_path
from tabprep.sources.files import write_divided
from tabprep.sources.queries import stored_query
from tabprep.sources.tables import SHOPPERS, read_table

KEY = "customer_id"
ENCODED_COLUMNS = ["customer_id", "is_female", "age", "annual_income", "spending_score"]


def shoppers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "shoppers")


def encode_female(df: DataFrame) -> DataFrame:
    """Replace ``gender`` by boolean ``is_female``: true only for exactly 'Female'."""
    return df.withColumn("is_female", binary_encode("gender", "Female")).select(
        *[c if c != "gender" else "is_female" for c in df.columns])


def gender_codes(df: DataFrame) -> DataFrame:
    """Keep ``gender`` and add integer ``is_female``: 1 Female, 0 Male, else null."""
    return df.withColumn("is_female", binary_encode("gender", "Female", "Male"))


def labelled(df: DataFrame) -> DataFrame:
    """Shoppers with their exact-size seeded split (membership depends only on
    the customer id and the seed)."""
    return fit_split(df, KEY, TEST_SHARE, VALIDATE_SHARE, SPLIT_SEED).transform(df)


def modeling_data(df: DataFrame, scale: bool = False) -> tuple[DataFrame, MinMaxModel | None]:
    """Encoded shoppers with a ``split`` column; optionally min-max scaled with
    a scaler fitted on the train split only."""
    out = labelled(encode_female(df))
    if not scale:
        return out, None
    model = fit_minmax(out.where(F.col("split") == "train"), SHOPPER_SCALED)
    return model.transform(out, SHOPPER_SCALED), model


def modeling_splits(df: DataFrame, scale: bool = False) -> dict[str, DataFrame]:
    """The three (optionally scaled) splits as separate tables."""
    out, _ = modeling_data(df, scale)
    return split_frames(out)


# --------------------------------------------------------------------------- jobs

def customer_exploration_data(spark: SparkSession, base: str) -> DataFrame:
    df = shoppers(spark, base)
    return labelled(df).where(F.col("split") == "train").drop("split")


def customer_modeling_data(spark: SparkSession, base: str, store: str | None = None, scale: bool = False) -> DataFrame:
    """Encoded shoppers; each split is a table of its own in ``<store>/split=<name>``."""
    out, _ = modeling_data(shoppers(spark, base), scale)
    return write_divided(out, store or scratch_path(spark, "shopper-splits"), "split").select(*ENCODED_COLUMNS, "split")


def customer_modeling_data_scaled(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """As ``customer_modeling_data``, min-max scaled by the train split."""
    return customer_modeling_data(spark, base, store, scale=True)


def customer_scaler(spark: SparkSession, base: str) -> DataFrame:
    _, model = modeling_data(shoppers(spark, base), scale=True)
    return model.to_frame(spark)


def customer_gender_codes(spark: SparkSession, base: str) -> DataFrame:
    return gender_codes(shoppers(spark, base)).select("customer_id", "gender", "is_female")


def customer_split_shapes(spark: SparkSession, base: str) -> DataFrame:
    out, _ = modeling_data(shoppers(spark, base))
    counts = out.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
    every = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    return (every.join(counts, "split", "left")
            .select("split", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                    F.lit(len(ENCODED_COLUMNS)).cast("long").alias("columns")))


def complete_customers(spark: SparkSession, base: str) -> DataFrame:
    return drop_incomplete(shoppers(spark, base))


def customer_segments(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """Scaled shoppers with one of ``k`` segments, learned on the train split only.

    Segments are numbered by mean income, then spending score, then age.  A shopper with a missing value has none.
    """
    features = ["annual_income", "spending_score", "age"]
    scaled = materialize(modeling_data(shoppers(spark, base), scale=True)[0], "scaled-shoppers")
    fit = fit_kmeans(scaled.where(F.col("split") == "train"), features, k)
    return fit.transform(scaled).select(*ENCODED_COLUMNS, "split", "cluster")


def database_customers(spark: SparkSession, database: str, query: str = "SELECT * FROM shoppers", refresh: bool = False, **options) -> DataFrame:
    """The shopper register from a database through any query that returns its columns.

    ``database`` is a JDBC URL, or a folder with an export of the table.  A rerun of the same query returns the stored
    copy unless ``refresh`` is asked for.  ``options`` hold connection properties and the like, see ``read_jdbc_table``.
    """
    return stored_query(spark, database, query, KEY, "database-customers", SHOPPERS, refresh, **options)
