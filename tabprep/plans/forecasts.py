"""Linear models of log error learned from the acquired sales."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.linear import backtest, fit_linear
from tabprep.operators.splitting import split
from tabprep.plans.constants import SPLIT_SEED, TEST_SHARE, VALIDATE_SHARE
from tabprep.plans.preparation import SELECTION_SOURCES
from tabprep.plans.properties import stored_columns
from tabprep.sources.tables import read_table

FEATURES = tuple(SELECTION_SOURCES.values())
TARGET = "logerror"

log = logging.getLogger(__name__)


def forecast_errors(spark: SparkSession, base: str) -> DataFrame:
    """How far a model learned from the train split alone is off on each split.

    Returns (split, sales, model_error, baseline_error, model_rmse, baseline_rmse): means of absolute errors and roots of mean squared
    errors, the baseline being the train split's mean log error for every sale.
    """
    sales = split(stored_columns(spark, base, "sale_id", TARGET, *FEATURES), "sale_id", TEST_SHARE, VALIDATE_SHARE, SPLIT_SEED).na.drop("any")
    model = fit_linear(sales.where("split = 'train'"), FEATURES, TARGET)
    gaps = {"model": F.col(TARGET) - model.predict(), "baseline": F.col(TARGET) - F.lit(model.base).cast("double")}
    return sales.groupBy("split").agg(F.count(F.lit(1)).alias("sales"), *[F.avg(F.abs(gap)).alias(f"{name}_error") for name, gap in gaps.items()],
                                      *[F.sqrt(F.avg(gap * gap)).alias(f"{name}_rmse") for name, gap in gaps.items()])


def parcel_log_error_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The expected log error of every parcel of the roll, from all acquired sales.

    The errors on held-out sales go to the log first; ``forecast_errors`` returns them as a table.
    """
    for row in forecast_errors(spark, base).orderBy("split").collect():
        log.info("log error forecast, %s", ", ".join(f"{k} {v}" for k, v in row.asDict().items()))
    model = fit_linear(stored_columns(spark, base, TARGET, *FEATURES), FEATURES, TARGET)
    return read_table(spark, base, "parcel_properties").select("parcelid", model.predict().alias("expected_log_error"))


def log_error_backtest(spark: SparkSession, base: str) -> DataFrame:
    """Per month of sale, the error of a model learned from all earlier months, beside that of the earlier mean."""
    sales = stored_columns(spark, base, "transactiondate", TARGET, *FEATURES).withColumn("month", F.trunc("transactiondate", "month"))
    return backtest(sales, "month", FEATURES, TARGET).select(
        F.col("period").alias("month"), "learned_from", F.col("rows").alias("sales"), "model_error", "baseline_error")
