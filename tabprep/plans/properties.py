"""Jobs over the property tables: acquisition views, chart data, cleaning,
features, splits and scaling.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
source tables, and returns a DataFrame.  Jobs that store intermediate tables
write them under the session's checkpoint folder, a fresh folder per run
unless a store is reused on purpose.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.cleaning import discard_outliers
from tabprep.operators.profiling import box_stats, scatter_grid, value_counts
from tabprep.operators.relational import attach_lookups, latest_per_key
from tabprep.operators.scaling import MinMaxModel, fit_minmax
from tabprep.operators.splitting import fit_split
from tabprep.plans import features as feat
from tabprep.plans.acquisition import (
    ACQUIRED_COLUMNS, acquire_properties, acquire_trimmed, acquired_columns, acquisition_store,
    residential,
)
from tabprep.plans.constants import (
    BASIC_OUTLIER_SOURCE_COLUMNS, FULL_OUTLIER_COLUMNS, LOT_SIZE_CAP, SPLIT_SEED, TEST_SHARE,
    VALIDATE_SHARE,
)
from tabprep.session import materialize, scratch_path
from tabprep.sources.files import write_divided
from tabprep.sources.tables import LOOKUPS, read_table


def acquired(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The stored acquisition for ``base`` (a fresh store unless one is given)."""
    return acquire_properties(spark, base, store or scratch_path(spark, "acquired"))


def stored_columns(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Named columns of the acquisition, stored for jobs that read them several times."""
    return materialize(acquired_columns(spark, base, *columns), "acquired-columns")


# --------------------------------------------------------------------------- acquisition views

def acquire_properties_job(spark: SparkSession, base: str, refresh: bool = False) -> DataFrame:
    """The acquired table; a rerun over unchanged source files returns the stored copy."""
    return acquire_properties(spark, base, acquisition_store(spark, base, "acquired"), refresh)


def acquire_properties_trimmed_job(spark: SparkSession, base: str, refresh: bool = False) -> DataFrame:
    """The trimmed acquisition, stored and reused like the whole one."""
    return acquire_trimmed(spark, base, acquisition_store(spark, base, "trimmed"),
                           acquisition_store(spark, base, "acquired"), refresh)


def latest_sale_per_parcel(spark: SparkSession, base: str) -> DataFrame:
    sales = read_table(spark, base, "parcel_predictions")
    return latest_per_key(sales, ["parcelid"], "transactiondate").select(*sales.columns)


def parcel_last_sale_dates(spark: SparkSession, base: str) -> DataFrame:
    sales = read_table(spark, base, "parcel_predictions")
    return sales.groupBy("parcelid").agg(F.max("transactiondate").alias("last_sale"),
                                         F.count(F.lit(1)).alias("sales"))


def parcel_descriptions(spark: SparkSession, base: str) -> DataFrame:
    props = read_table(spark, base, "parcel_properties")
    lookups = [(read_table(spark, base, name), key) for name, (key, _) in LOOKUPS.items()]
    out = attach_lookups(props.select("parcelid", *[k for _, k in lookups]), lookups)
    return out.select("parcelid", *[desc for _, desc in LOOKUPS.values()])


def residential_parcels(spark: SparkSession, base: str) -> DataFrame:
    props = read_table(spark, base, "parcel_properties").select("parcelid", "propertylandusetypeid")
    return residential(props, read_table(spark, base, "propertylandusetype")).select(
        "parcelid", "propertylandusetypeid", "propertylandusedesc")


# --------------------------------------------------------------------------- counts and charts

def with_county(df: DataFrame) -> DataFrame:
    return df.withColumn("county", feat.county("fips"))


def county_value_counts(spark: SparkSession, base: str) -> DataFrame:
    return value_counts(with_county(acquired_columns(spark, base, "fips")), ["county"])


def mean_log_error_by_county(spark: SparkSession, base: str) -> DataFrame:
    """Mean log error per county after the lot-size cap and the sequential
    outlier fences on the six basic columns."""
    df = with_county(stored_columns(spark, base, "fips", "logerror", *BASIC_OUTLIER_SOURCE_COLUMNS)).where(F.col("lotsizesquarefeet") < LOT_SIZE_CAP)
    kept = discard_outliers(df, BASIC_OUTLIER_SOURCE_COLUMNS)
    return (kept.where(F.col("county").isNotNull())
            .groupBy("county")
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("logerror").alias("mean_log_error")))


def log_error_box_by_bedrooms(spark: SparkSession, base: str) -> DataFrame:
    return box_stats(stored_columns(spark, base, "logerror", "bedroomcnt"), "logerror", "bedroomcnt")


def log_error_box_by_bathrooms(spark: SparkSession, base: str) -> DataFrame:
    return box_stats(stored_columns(spark, base, "logerror", "bathroomcnt"), "logerror", "bathroomcnt")


def log_error_box_by_county(spark: SparkSession, base: str) -> DataFrame:
    return box_stats(with_county(stored_columns(spark, base, "logerror", "fips")), "logerror", "county")


def location_error_grid(spark: SparkSession, base: str) -> DataFrame:
    df = stored_columns(spark, base, "logerror", "fips", "longitude", "latitude").where(F.col("logerror").isNotNull())
    return scatter_grid(df, F.col("longitude") / F.lit(1e6), F.col("latitude") / F.lit(1e6),
                        50, hue=feat.county("fips"), hue_name="county",
                        size=F.abs(F.col("logerror")), size_name="mean_abs_error")


def tax_value_error_grid(spark: SparkSession, base: str) -> DataFrame:
    return scatter_grid(stored_columns(spark, base, "logerror", "fips", "structuretaxvaluedollarcnt"),
                        F.col("structuretaxvaluedollarcnt"),
                        F.col("logerror"), 50, hue=feat.county("fips"), hue_name="county")


def area_error_grid(spark: SparkSession, base: str) -> DataFrame:
    return scatter_grid(stored_columns(spark, base, "logerror", "fips", "calculatedfinishedsquarefeet"),
                        F.col("calculatedfinishedsquarefeet"),
                        F.col("logerror"), 50, hue=feat.county("fips"), hue_name="county")


def year_built_error_grid(spark: SparkSession, base: str) -> DataFrame:
    return scatter_grid(stored_columns(spark, base, "logerror", "yearbuilt"),
                        F.col("yearbuilt"), F.col("logerror"), 50,
                        hue=feat.year_built_binned("yearbuilt"), hue_name="year_built_binned")


# --------------------------------------------------------------------------- cleaning

def discard_property_outliers(spark: SparkSession, base: str, exact: bool = True) -> DataFrame:
    props = read_table(spark, base, "parcel_properties")
    cols = ["parcelid", *BASIC_OUTLIER_SOURCE_COLUMNS]
    return discard_outliers(props.select(*cols), BASIC_OUTLIER_SOURCE_COLUMNS,
                            exact=exact).select("parcelid")


def approx_discard_outliers(spark: SparkSession, base: str) -> DataFrame:
    return discard_property_outliers(spark, base, exact=False)


def discard_sale_outliers_full(spark: SparkSession, base: str) -> DataFrame:
    df = stored_columns(spark, base, "sale_id", *FULL_OUTLIER_COLUMNS)
    return discard_outliers(df, FULL_OUTLIER_COLUMNS).select("sale_id")


# --------------------------------------------------------------------------- derived columns

def property_features(spark: SparkSession, base: str) -> DataFrame:
    props = read_table(spark, base, "parcel_properties")
    return feat.property_features(props).select("parcelid", *feat.FEATURE_COLUMNS)


def county_flags(spark: SparkSession, base: str) -> DataFrame:
    props = read_table(spark, base, "parcel_properties").select("parcelid", "fips")
    return feat.county_flags(props)


def county_one_hot(spark: SparkSession, base: str) -> DataFrame:
    props = with_county(read_table(spark, base, "parcel_properties").select("parcelid", "fips"))
    out = feat.one_hot(props, "county", drop_first=True)
    return out.drop("fips", "county")


def property_basic_derivations(spark: SparkSession, base: str) -> DataFrame:
    props = read_table(spark, base, "parcel_properties")
    return feat.basic_derivations(props).select(
        "parcelid", "county", "latitude", "longitude", "census_tract", "bed_and_bath",
        "year_built_binned", "pw_build", "pw_build_encoded")


def sale_error_features(spark: SparkSession, base: str) -> DataFrame:
    sales = read_table(spark, base, "parcel_predictions")
    return feat.sale_error_features(sales).select("id", "abs_logerror", "transaction_date",
                                                  "logerror_bins")


def tax_value_tertiles(spark: SparkSession, base: str, exact: bool = True) -> DataFrame:
    props = read_table(spark, base, "parcel_properties").select("parcelid",
                                                                "structuretaxvaluedollarcnt")
    return feat.tax_value_tertiles(props, exact=exact).select(
        "parcelid", "tax_value", "tax_value_binned", "tax_value_encoded")


def approx_tax_value_tertiles(spark: SparkSession, base: str) -> DataFrame:
    return tax_value_tertiles(spark, base, exact=False)


# --------------------------------------------------------------------------- splits and scaling

SCALED_COLUMNS = ["bedrooms", "bathrooms", "area", "year_built", "lot_size", "latitude",
                  "longitude", "bed_and_bath"]


def scaled_sources() -> dict:
    """The eight scaled columns as expressions over source names."""
    return {
        "bedrooms": F.col("bedroomcnt"),
        "bathrooms": F.col("bathroomcnt"),
        "area": F.col("calculatedfinishedsquarefeet"),
        "year_built": F.col("yearbuilt"),
        "lot_size": F.col("lotsizesquarefeet"),
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "bed_and_bath": F.col("bedroomcnt") + F.col("bathroomcnt"),
    }


def split_acquired(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The acquired rows with their exact-size seeded split, written with the
    rows to ``store`` and read back."""
    acq = acquired(spark, base)
    model = fit_split(acq, "sale_id", TEST_SHARE, VALIDATE_SHARE, SPLIT_SEED)
    path = store or scratch_path(spark, "acquired-split")
    model.transform(acq).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def property_split(spark: SparkSession, base: str) -> DataFrame:
    return split_acquired(spark, base).select("sale_id", "split")


def property_split_shapes(spark: SparkSession, base: str) -> DataFrame:
    labelled = split_acquired(spark, base)
    return (labelled.groupBy("split").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("columns", F.lit(len(ACQUIRED_COLUMNS)).cast("long")))


def scaled_splits(spark: SparkSession, base: str) -> tuple[DataFrame, MinMaxModel]:
    """The eight scaled columns of every acquired row, with the scaler fitted
    on the train split only."""
    labelled = split_acquired(spark, base)
    frame = labelled.select("sale_id", "split", "fips",
                            *[e.cast("double").alias(n) for n, e in scaled_sources().items()])
    model = fit_minmax(frame.where(F.col("split") == "train"), SCALED_COLUMNS)
    return model.transform(frame), model


def scale_property_splits(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    """The scaled splits, a folder each; the fitted min and max per column are
    stored beside them in ``<store>-scaler``."""
    scaled, model = scaled_splits(spark, base)
    path = store or scratch_path(spark, "scaled-splits")
    model.to_frame(spark).write.mode("overwrite").parquet(f"{path}-scaler")
    return write_divided(scaled.drop("fips"), path, "split").select("sale_id", "split", *SCALED_COLUMNS)


def county_split_tables(spark: SparkSession, base: str, store: str | None = None) -> DataFrame:
    labelled = with_county(split_acquired(spark, base)).where(F.col("county").isNotNull())
    path = store or scratch_path(spark, "county-splits")
    return write_divided(labelled, path, "split", "county").select("sale_id", "split", "county")


def county_scaled_split_tables(spark: SparkSession, base: str,
                               store: str | None = None) -> DataFrame:
    """The scaled splits, a folder per split and county; the fitted min and max
    per column are stored beside them in ``<store>-scaler``."""
    scaled, model = scaled_splits(spark, base)
    scaled = with_county(scaled).where(F.col("county").isNotNull()).drop("fips")
    path = store or scratch_path(spark, "county-scaled-splits")
    model.to_frame(spark).write.mode("overwrite").parquet(f"{path}-scaler")
    return write_divided(scaled, path, "split", "county").select("sale_id", "split", "county", *SCALED_COLUMNS)


def fill_property_modes(spark: SparkSession, base: str) -> DataFrame:
    """Nulls of the four mode-filled columns replaced by each column's mode."""
    from tabprep.operators.cleaning import fill_mode
    from tabprep.plans.constants import MODE_FILL_COLUMNS

    props = read_table(spark, base, "parcel_properties").select("parcelid", *MODE_FILL_COLUMNS)
    return fill_mode(props, MODE_FILL_COLUMNS)


def zip_log_error_tests(spark: SparkSession, base: str) -> DataFrame:
    """Welch's t statistic of each zip code's mean log error against all other
    acquired sales, with its Welch-Satterthwaite degrees of freedom.

    Over acquired rows with a zip code and a log error.  The overall count,
    mean and sum of squared deviations come back as three literals; per zip
    the same statistics are a partial aggregate, and the rest of the table's
    statistics follow from the exact parallel-variance identity.  Zips (or
    rests) with fewer than two sales get a null statistic.
    """
    rows = (stored_columns(spark, base, "regionidzip", "logerror").withColumnRenamed("regionidzip", "zip_code")
            .where(F.col("zip_code").isNotNull() & F.col("logerror").isNotNull()))
    total = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("logerror").alias("m"),
                     (F.var_pop("logerror") * F.count(F.lit(1))).alias("m2")).first()
    n_all, mean_all, m2_all = total["n"], total["m"], total["m2"]
    if not n_all:
        return spark.createDataFrame([], "zip_code double, sales bigint, mean_log_error double, "
                                         "rest_mean_log_error double, t_stat double, dof double")
    per = rows.groupBy("zip_code").agg(F.count(F.lit(1)).alias("sales"),
                                       F.avg("logerror").alias("mean_log_error"),
                                       (F.var_pop("logerror") * F.count(F.lit(1))).alias("m2"))
    n, mean, m2 = F.col("sales").cast("double"), F.col("mean_log_error"), F.col("m2")
    n_rest = F.lit(float(n_all)) - n
    mean_rest = (F.lit(float(n_all) * mean_all) - n * mean) / n_rest
    m2_rest = F.lit(m2_all) - m2 - (mean_rest - mean) ** 2 * n * n_rest / F.lit(float(n_all))
    a = (m2 / (n - 1)) / n
    b = (F.greatest(m2_rest, F.lit(0.0)) / (n_rest - 1)) / n_rest
    valid = (n >= 2) & (n_rest >= 2) & ((a + b) > 0)
    t = F.when(valid, (mean - mean_rest) / F.sqrt(a + b))
    dof = F.when(valid, (a + b) ** 2 / (a ** 2 / (n - 1) + b ** 2 / (n_rest - 1)))
    return per.select("zip_code", "sales", "mean_log_error",
                      F.when(n_rest > 0, mean_rest).alias("rest_mean_log_error"),
                      t.alias("t_stat"), dof.alias("dof"))
