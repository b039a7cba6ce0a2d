"""Profiles of the parcel roll: shape, types, nulls, statistics, modes and
histograms, plus the two halves of the sparse-data drop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.expressions import non_null_count
from tabprep.operators.cleaning import drop_sparse, half_even, plan_sparse_drop
from tabprep.operators.profiling import (
    column_info, head, histogram, null_patterns, nulls_by_column, nulls_by_row, overview,
    quartile_table,
)
from tabprep.operators.stats import top_values, value_frequencies
from tabprep.plans.constants import LOOKUP_KEYS, MODE_FILL_COLUMNS
from tabprep.sources.tables import read_table


def roll(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "parcel_properties")


def property_overview(spark: SparkSession, base: str) -> DataFrame:
    return overview(roll(spark, base))


def property_column_info(spark: SparkSession, base: str) -> DataFrame:
    return column_info(roll(spark, base))


def property_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return nulls_by_column(roll(spark, base))


def property_row_null_profile(spark: SparkSession, base: str) -> DataFrame:
    return nulls_by_row(roll(spark, base))


def lookup_key_null_patterns(spark: SparkSession, base: str) -> DataFrame:
    return null_patterns(roll(spark, base), LOOKUP_KEYS)


def property_quartiles(spark: SparkSession, base: str) -> DataFrame:
    return quartile_table(roll(spark, base))


def approx_property_quartiles(spark: SparkSession, base: str) -> DataFrame:
    return quartile_table(roll(spark, base), probs=(0.25, 0.5, 0.75), names=("q25", "q50", "q75"),
                          exact=False)


def property_column_modes(spark: SparkSession, base: str) -> DataFrame:
    """Mode (ties to the smallest) and its count for the four mode-filled columns."""
    df = roll(spark, base)
    tops = top_values(value_frequencies(df, MODE_FILL_COLUMNS, "double"))
    found = {r["column"] for r in tops.select("column").collect()}
    missing = [c for c in MODE_FILL_COLUMNS if c not in found]
    if missing:
        raise ValueError(f"no non-null value to take a mode of in: {', '.join(missing)}")
    return tops.select("column", "mode", "mode_count")


def property_histograms(spark: SparkSession, base: str) -> DataFrame:
    return histogram(roll(spark, base))


def first_parcels(spark: SparkSession, base: str) -> DataFrame:
    return head(roll(spark, base), ["parcelid"], 5)


# --------------------------------------------------------------------------- sparse drop

def sparse_row_screen(spark: SparkSession, base: str, prop_row: float = 0.5) -> DataFrame:
    df = roll(spark, base)
    required = half_even(len(df.columns) * prop_row)
    nn = non_null_count(df.columns)
    return df.select("parcelid", nn.alias("non_null"), (nn >= F.lit(required)).alias("kept"))


def sparse_column_screen(spark: SparkSession, base: str, prop_column: float = 0.5,
                         prop_row: float = 0.5) -> DataFrame:
    df = roll(spark, base)
    plan = plan_sparse_drop(df, prop_column, prop_row)
    rows = [(i + 1, c, plan.column_counts[c], plan.column_required,
             plan.column_counts[c] >= plan.column_required) for i, c in enumerate(df.columns)]
    return spark.createDataFrame(
        rows, "position int, column string, non_null long, required long, kept boolean")


def drop_sparse_properties(spark: SparkSession, base: str) -> DataFrame:
    return drop_sparse(roll(spark, base), 0.5, 0.5)
