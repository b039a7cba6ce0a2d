"""Questions about recorded sales: what became of each, where errors differ, and how values move over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.distributions import student_t_p_value
from tabprep.operators.quantiles import group_quantiles
from tabprep.plans.acquisition import acquired_columns, residential
from tabprep.plans.constants import SALE_CUTOFF
from tabprep.plans.properties import stored_columns, with_county
from tabprep.session import materialize
from tabprep.sources.tables import read_table

#: Probability below which a zip code's mean counts as different from the overall mean.
SIGNIFICANCE = 0.05


def sale_outcomes(sales: DataFrame, properties: DataFrame, landuse: DataFrame, cutoff=SALE_CUTOFF) -> DataFrame:
    """Why each sale is or isn't acquired: (sale_id, parcelid, outcome), one row per sale.

    The first that applies: 'no date'; 'superseded' by a later sale of the parcel; 'unknown parcel'; 'other land
    use'; 'after cutoff'; else 'acquired'.  What holds for a parcel is found once per parcel and joined to its sales, so a parcel
    with very many sales is never sorted, and adaptive execution can split its rows.
    """
    last = sales.where(F.col("parcelid").isNotNull()).groupBy("parcelid").agg(F.max("transactiondate").alias("last_sale"))
    homes = residential(properties.select("parcelid", "propertylandusetypeid"), landuse).select("parcelid", F.lit(True).alias("home"))
    known = properties.select("parcelid", F.lit(True).alias("known"))
    parcels = last.join(known, "parcelid", "left").join(homes, "parcelid", "left")
    date = F.col("transactiondate")
    outcome = (F.when(date.isNull(), "no date").when(date < F.col("last_sale"), "superseded")
               .when(F.col("known").isNull(), "unknown parcel").when(F.col("home").isNull(), "other land use")
               .when(date > F.lit(cutoff), "after cutoff").otherwise("acquired"))
    return sales.join(parcels, "parcelid", "left").select(F.col("id").alias("sale_id"), "parcelid", outcome.alias("outcome"))


def acquisition_audit(spark: SparkSession, base: str) -> DataFrame:
    return sale_outcomes(*(read_table(spark, base, name) for name in ("parcel_predictions", "parcel_properties", "propertylandusetype")))


def differing_groups(rows: DataFrame, by: str, value: str, below: float = SIGNIFICANCE) -> DataFrame:
    """Groups whose mean differs from the overall mean by a two-sided one-sample t test.

    Returns (``by``, rows, mean, t, p_value) for groups with a p-value under ``below``.  Rows without a value don't count; those with
    a null group count in the overall mean only.  Groups of one row or of equal values can't be tested.
    """
    v = F.col(value)
    groups = materialize(rows.where(v.isNotNull()).groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(v).alias("mean"), F.when(F.min(v) < F.max(v), F.stddev_samp(v)).alias("spread")), "groups")
    overall = groups.agg(F.sum(F.col("rows") * F.col("mean")) / F.sum("rows")).first()[0]
    t = (F.col("mean") - F.lit(overall)) / (F.col("spread") / F.sqrt("rows"))
    tested = groups.where(F.col(by).isNotNull() & F.col("spread").isNotNull()).withColumn("t", t)
    return (tested.withColumn("p_value", student_t_p_value(F.col("t"), F.col("rows") - 1))
            .where(F.col("p_value") < below).select(by, "rows", "mean", "t", "p_value"))


def significant_zip_codes(spark: SparkSession, base: str) -> DataFrame:
    """Zip codes whose mean log error is significantly higher or lower than that of all acquired sales."""
    found = differing_groups(acquired_columns(spark, base, "regionidzip", "logerror"), "regionidzip", "logerror")
    return found.select("regionidzip", F.col("rows").alias("sales"), F.col("mean").alias("mean_log_error"), "t",
                        F.when(F.col("t") > 0, "higher").otherwise("lower").alias("direction"))


def property_value_by_county_month(spark: SparkSession, base: str) -> DataFrame:
    """Number of acquired sales and median structure value per county and calendar month."""
    value, keys = "structuretaxvaluedollarcnt", ["county", "month"]
    rows = (with_county(stored_columns(spark, base, "fips", "transactiondate", value)).where(F.col("county").isNotNull())
            .withColumn("month", F.trunc("transactiondate", "month")))
    medians = group_quantiles(rows, value, [0.5], keys).select(*keys, F.col("q")[0].alias("median_value"))
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("sales")).join(medians, keys, "left").select(*keys, "sales", "median_value")
