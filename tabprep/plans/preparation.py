"""The basic and fuller preparations of the acquired sales, end-to-end
wrangling, and the basic exploration (clusters, elbow, feature scores).

Both preparations fit their fences, modes and tertiles on all rows before
the split, so those fits see the held-out rows; the split and the scaler do
not.  Every prepared row carries ``sale_id`` as its key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.expressions import flag, rescale
from tabprep.operators.cleaning import discard_outliers, drop_incomplete, drop_sparse, fill_mode
from tabprep.operators.clustering import elbow_curve, fit_kmeans
from tabprep.operators.profiling import box_stats, histogram, scatter_grid, value_counts
from tabprep.operators.scaling import fit_minmax
from tabprep.operators.selection import f_scores, score_table, select_k_best
from tabprep.operators.splitting import fit_split
from tabprep.operators.stats import min_max
from tabprep.plans import features as feat
from tabprep.plans.acquisition import acquire_properties, acquired_columns, trimmed
from tabprep.plans.constants import (
    BASIC_OUTLIER_COLUMNS, BASIC_RENAMES, BASIC_SCALED, FULL_OUTLIER_COLUMNS, FULL_RENAMES,
    FULL_SCALED,
    LOT_SIZE_CAP, SELECTION_FEATURES, SPLIT_SEED, TEST_SHARE, VALIDATE_SHARE,
)
from tabprep.session import materialize, scratch_path
from tabprep.sources.files import write_divided
from tabprep.sources.tables import read_table

KEY = "sale_id"


def _split(df: DataFrame) -> DataFrame:
    return fit_split(df, KEY, TEST_SHARE, VALIDATE_SHARE, SPLIT_SEED).transform(df)


# --------------------------------------------------------------------------- basic preparation

def prepare_basic(acquired: DataFrame) -> DataFrame:
    """Basic preparation: renames, county names and dummies, derived columns,
    lot-size cap, post-war flag, outlier fences, sparse drop and split."""
    df = acquired.withColumnsRenamed(BASIC_RENAMES)
    df = df.withColumns({
        "county": feat.county("county"),
        "latitude": rescale("latitude", 1e6),
        "longitude": rescale("longitude", 1e6),
        "census_tract": rescale("census_tract", 1e6),
        "bed_and_bath": F.col("bedrooms") + F.col("bathrooms"),
        "year_built_binned": feat.year_built_binned("year_built"),
    })
    df = feat.one_hot(df, "county", drop_first=True)
    df = df.where(F.col("lot_size") < LOT_SIZE_CAP)
    pw = feat.post_war("year_built")
    df = df.withColumns({"pw_build": pw, "pw_build_encoded": pw.cast("int")})
    df = discard_outliers(df, BASIC_OUTLIER_COLUMNS)
    df = drop_sparse(df, 0.5, 0.5, keep_always=[KEY])
    return _split(materialize(df, "basic-prepared"))


# --------------------------------------------------------------------------- fuller preparation

NEEDED_AFTER_SPARSE_DROP = ["unitcnt", "yearbuilt", "regionidzip", "regionidcounty",
                            "structuretaxvaluedollarcnt", "logerror", "max_transactiondate",
                            "regionidcity", "fips", "latitude", "longitude",
                            "rawcensustractandblock", *FULL_OUTLIER_COLUMNS]


def prepare_full(trimmed: DataFrame) -> DataFrame:
    """Fuller preparation: county flags, the twelve features, sparse drop,
    outlier fences with log error, mode fills, renames, value tertiles,
    casts, complete rows only, and split."""
    df = feat.county_flags(trimmed)
    df = feat.property_features(df)
    df = drop_sparse(df, 0.5, 0.5, keep_always=[KEY])
    lost = [c for c in dict.fromkeys(NEEDED_AFTER_SPARSE_DROP) if c not in df.columns]
    if lost:
        raise ValueError(f"the sparse-data drop removed columns needed later: {', '.join(lost)}")
    df = materialize(discard_outliers(df, FULL_OUTLIER_COLUMNS), "full-cleaned")
    df = fill_mode(df, ["unitcnt"])
    df = df.where(F.col("unitcnt") == 1.0)
    df = fill_mode(df, ["yearbuilt"])
    df = df.withColumn("logerror_bins", feat.logerror_bins("logerror"))
    df = df.withColumnsRenamed(FULL_RENAMES)
    df = df.withColumns({
        "county": feat.county("county"),
        "latitude": rescale("latitude", 1e6),
        "longitude": rescale("longitude", 1e6),
        "census_tract": rescale("census_tract", 1e6),
        "bed_and_bath": F.col("bedrooms") + F.col("bathrooms"),
        "tax_value": F.coalesce(F.col("tax_value"), F.lit(0.0)),
    })
    edges = feat.fit_qcut_edges(df, "tax_value", 3)
    binned = feat.qcut("tax_value", edges, feat.TERTILE_LABELS)
    pw = feat.post_war("year_built")
    df = df.withColumns({
        "tax_value_binned": binned,
        "tax_value_encoded": F.when(binned == "Low", 0).when(binned == "Med", 1)
                              .when(binned == "High", 2).cast("int"),
        "pw_build": pw,
        "pw_build_encoded": pw.cast("int"),
    })
    df = fill_mode(df, ["zip_code", "region_id_county"])
    df = df.withColumns({
        "transaction_date": F.to_timestamp_ntz(F.col("transaction_date").cast("string")),
        "abs_logerror": F.abs(F.col("logerror")),
    })
    df = drop_incomplete(df)
    df = df.withColumns({"region_id_city": F.col("region_id_city").cast("long"),
                         "zip_code": F.col("zip_code").cast("long")})
    return _split(materialize(df, "full-prepared"))


# --------------------------------------------------------------------------- jobs

def prepare_properties_basic(spark: SparkSession, base: str) -> DataFrame:
    acq = acquire_properties(spark, base, scratch_path(spark, "acquired"))
    return prepare_basic(acq)


def prepare_properties_full(spark: SparkSession, base: str) -> DataFrame:
    # The trimmed columns are a projection of the stored acquisition.
    acq = acquire_properties(spark, base, scratch_path(spark, "acquired"))
    return prepare_full(trimmed(acq, keep_key=True))


def _write_splits(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(spark, name)
    return write_divided(df, path, "split")


def wrangle_properties_basic(spark: SparkSession, base: str) -> DataFrame:
    """Acquire, prepare and store the basic train, validate and test splits
    (one folder per split); returns the stored rows with their split."""
    return _write_splits(spark, prepare_properties_basic(spark, base), "basic-splits")


def wrangle_properties_full(spark: SparkSession, base: str) -> DataFrame:
    """Acquire, fully prepare and store the splits; the unsplit prepared table
    is the union of the three folders."""
    return _write_splits(spark, prepare_properties_full(spark, base), "full-splits")


# --------------------------------------------------------------------------- clustering and selection

def county_points(df: DataFrame, fips: str = "fips") -> DataFrame:
    """(OC, VC) indicator point of each row; a null FIPS is (0, 0)."""
    return df.withColumns({"OC": flag(F.col(fips) == F.lit(6059.0), as_int=True),
                           "VC": flag(F.col(fips) == F.lit(6111.0), as_int=True)})


def county_flag_elbow(spark: SparkSession, base: str) -> DataFrame:
    pts = county_points(read_table(spark, base, "parcel_properties").select("parcelid", "fips"))
    return spark.createDataFrame(elbow_curve(pts, ["OC", "VC"], range(1, 7)), "k int, wcss double")


def county_flag_clusters(spark: SparkSession, base: str) -> DataFrame:
    pts = county_points(read_table(spark, base, "parcel_properties").select("parcelid", "fips"))
    fit = fit_kmeans(pts, ["OC", "VC"], 2)
    return fit.transform(pts).select("parcelid", "cluster")


def parcel_cluster_map(spark: SparkSession, base: str, bins: int = 50) -> DataFrame:
    """Number of parcels per cell of a map grid and county-flag cluster.

    The clusters are learned from all parcels; those without coordinates aren't on the map.
    """
    pts = county_points(read_table(spark, base, "parcel_properties").select("fips", "longitude", "latitude"))
    on_map = fit_kmeans(pts, ["OC", "VC"], 2).transform(pts).na.drop(subset=["longitude", "latitude"])
    ranges = min_max(on_map, ["longitude", "latitude"])

    def cell(axis: str):
        low, high = ranges[axis]
        if low is None or low == high:
            return F.lit(0)
        return F.least(F.floor(F.lit(bins) * (F.col(axis) - F.lit(low)) / F.lit(high - low)), F.lit(bins - 1)).cast("int")

    return on_map.groupBy(cell("longitude").alias("x_bin"), cell("latitude").alias("y_bin"), "cluster").agg(F.count(F.lit(1)).alias("points"))


def train_split_charts(spark: SparkSession, base: str) -> DataFrame:
    """The tables behind the exploration's charts of the basic preparation's train split, as one long table.

    ``chart`` names the chart: box_bedrooms, box_bathrooms and box_county (log error per group, one row per
    statistic), grid_location, grid_tax_value, grid_area and grid_year_built (points per cell, and mean absolute log error for
    the location), and histogram (rows per bin or value of each column).  ``item`` is the group, county or column, ``x`` and
    ``y`` the cell or bin, ``measure`` what ``value`` holds.
    """
    prepared = materialize(prepare_properties_basic(spark, base), "basic-preparation")
    train = prepared.where(F.col("split") == "train").drop("split", KEY)
    none = F.lit(None).cast("int")

    def rows(df: DataFrame, chart: str, item, x, y, measures: dict) -> DataFrame:
        values = F.explode(F.create_map(*[part for name, column in measures.items() for part in (F.lit(name), column.cast("double"))]))
        return df.select(F.lit(chart).alias("chart"), item.cast("string").alias("item"), x.cast("int").alias("x"), y.cast("int").alias("y"),
                         values.alias("measure", "value"))

    parts = []
    for by in ("bedrooms", "bathrooms", "county"):
        if by in train.columns:
            box = box_stats(train, "log_error", by)
            parts.append(rows(box, f"box_{by}", F.col(by), none, none, {c: F.col(c) for c in box.columns if c != by}))
    for name, x, y in (("location", "longitude", "latitude"), ("tax_value", "tax_value", "log_error"),
                       ("area", "area", "log_error"), ("year_built", "year_built", "log_error")):
        if {x, y} <= set(train.columns):
            size = F.abs("log_error") if name == "location" else None
            grid = scatter_grid(train, F.col(x), F.col(y), 50, hue=F.col("county"), hue_name="county", size=size, size_name="mean_abs_error")
            parts.append(rows(grid, f"grid_{name}", F.col("county"), F.col("x_bin"), F.col("y_bin"),
                              {c: F.col(c) for c in ("points", "mean_abs_error") if c in grid.columns}))
    bars = histogram(train)
    parts.append(rows(bars, "histogram", F.concat_ws("=", "column", "value"), F.col("bin"), none, {c: F.col(c) for c in ("rows", "lower", "upper")}))
    return reduce(DataFrame.union, parts).where(F.col("value").isNotNull())


SELECTION_SOURCES = {"year_built": "yearbuilt", "area": "calculatedfinishedsquarefeet",
                     "bedrooms": "bedroomcnt", "bathrooms": "bathroomcnt",
                     "latitude": "latitude", "longitude": "longitude"}


def log_error_feature_scores(spark: SparkSession, base: str) -> DataFrame:
    sources = [SELECTION_SOURCES[n] for n in SELECTION_FEATURES]
    acq = materialize(acquired_columns(spark, base, "logerror", *sources), "acquired-columns")
    return score_table(spark, acq, sources, "logerror", names=SELECTION_FEATURES, k=3)


def explore_properties_basic(spark: SparkSession, base: str) -> DataFrame:
    """Exploration of the basic splits, as a (section, name, value) report.

    Divides the splits by county, scales the eight basic columns with one
    scaler fitted on the whole train split, and on the train split computes:
    the county-flag elbow and its two-cluster fit, the log-error F scores of
    the six features (with the top three marked), mean log error and row
    counts per county, and the box-plot statistics of log error per county.
    """
    prepared = materialize(prepare_properties_basic(spark, base))
    train = prepared.where(F.col("split") == "train")
    scaled_cols = [c for c in BASIC_SCALED if c in prepared.columns]
    model = fit_minmax(train, scaled_cols)
    scaled = model.transform(prepared, scaled_cols)
    rows: list[tuple[str, str, float]] = []
    for c, (lo, hi) in model.ranges.items():
        rows += [("scaler_min", c, lo), ("scaler_max", c, hi)]
    for r in value_counts(scaled, ["split", "county"]).collect():
        rows.append(("split_county_rows", f"{r['split']}/{r['county']}", float(r["rows"])))
    flags = [c for c in ("county_OC", "county_VC") if c in train.columns]
    if flags:
        pts = train.select(*[F.col(c).cast("int").alias(c) for c in flags])
        for k, w in elbow_curve(pts, flags, range(1, 7)):
            rows.append(("elbow_wcss", str(k), w))
        fit = fit_kmeans(pts, flags, 2)
        for r in fit.transform(pts).groupBy("cluster").count().collect():
            rows.append(("cluster_rows", str(r["cluster"]), float(r["count"])))
    feats = [c for c in SELECTION_FEATURES if c in train.columns]
    if feats and "log_error" in train.columns:
        scores = f_scores(train, feats, "log_error")
        mask = select_k_best(scores, 3)
        for (name, s), chosen in zip(scores, mask):
            rows.append(("f_score", name, s))
            rows.append(("selected", name, 1.0 if chosen else 0.0))
    for r in (train.where(F.col("county").isNotNull()).groupBy("county")
              .agg(F.avg("log_error").alias("m")).collect()):
        rows.append(("train_mean_log_error", r["county"], r["m"]))
    # The box chart of log error by county, as its statistics.
    for r in box_stats(train, "log_error", "county").collect():
        for stat in ("rows", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"):
            rows.append((f"box_{stat}", r["county"], float(r[stat])))
    return spark.createDataFrame(rows, "section string, name string, value double")


def scaled_full_splits(spark: SparkSession, base: str) -> DataFrame:
    """The fuller preparation's seventeen scaled columns, min-max fitted on its
    train split only, stored per split and county (one scaler for all
    counties).  Rows with no county name are left out of the stored folders."""
    prepared = prepare_properties_full(spark, base)
    cols = list(FULL_SCALED)
    if missing := [c for c in cols if c not in prepared.columns]:
        raise ValueError(f"too sparse to be kept by the preparation: {', '.join(missing)}")
    model = fit_minmax(prepared.where(F.col("split") == "train"), cols)
    scaled = model.transform(prepared.select(KEY, "split", "county", *cols), cols)
    path = scratch_path(spark, "full-scaled-splits")
    return write_divided(scaled.where(F.col("county").isNotNull()), path, "split", "county").select(KEY, "split", "county", *cols)
