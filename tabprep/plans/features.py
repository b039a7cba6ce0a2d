"""Derived property columns: county names and flags, basic derivations, the
twelve engineered features, sale-error features and value tertiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.expressions import (
    cut, flag, linear_combination, parse_datetime, ratio, recode, rescale,
)
from tabprep.operators.stats import approx_quantiles, exact_quantiles, min_max
from tabprep.plans.constants import (
    ACRES_BINS, AGE_BINS, AGE_YEAR, CITY_OF_LA, COUNTY_FLAGS, COUNTY_NAMES, LOGERROR_EDGES,
    LOT_DOLLAR_SQFT_BINS, POST_WAR_YEAR, SQFT_BINS, STRUCTURE_DOLLAR_SQFT_BINS, YEAR_BUILT_BINS,
)


def county(fips: str | Column = "fips") -> Column:
    """LA, OC or VC for FIPS 6037, 6059 or 6111, else null."""
    return recode(fips, COUNTY_NAMES)


def county_flags(df: DataFrame, fips: str = "fips") -> DataFrame:
    """Add boolean LA, Orange and Ventura columns; a null FIPS is false in all three."""
    return df.withColumns({name: flag(F.col(fips) == F.lit(code))
                           for name, code in COUNTY_FLAGS.items()})


MAX_CATEGORIES = 1000


def one_hot(df: DataFrame, col: str, prefix: str | None = None, drop_first: bool = False,
            categories: Sequence | None = None, max_categories: int = MAX_CATEGORIES) -> DataFrame:
    """One boolean column per sorted category of ``col`` (null is false in all).

    Without ``categories`` they are the observed non-null values, found with
    one distinct-values job; more than ``max_categories`` of them is an
    error rather than thousands of columns.
    """
    if categories is None:
        found = (df.where(F.col(col).isNotNull()).select(col).distinct()
                 .limit(max_categories + 1).collect())
        if len(found) > max_categories:
            raise ValueError(f"{col} has more than {max_categories} categories")
        categories = sorted(r[0] for r in found)
    cats = list(categories)[1:] if drop_first else list(categories)
    prefix = col if prefix is None else prefix
    return df.withColumns({f"{prefix}_{v}": flag(F.col(col) == F.lit(v)) for v in cats})


def year_built_binned(c: str | Column = "yearbuilt") -> Column:
    edges, labels = YEAR_BUILT_BINS
    return cut(c, edges, labels).cast("long")


def post_war(c: str | Column = "yearbuilt") -> Column:
    return flag((F.col(c) if isinstance(c, str) else c) > F.lit(POST_WAR_YEAR))


def basic_derivations(df: DataFrame, names: dict | None = None) -> DataFrame:
    """Add the basic preparation's derived columns over source names.

    county (replacing nothing; named ``county``), latitude and longitude in
    degrees, census_tract, bed_and_bath, year_built_binned, pw_build and
    pw_build_encoded.
    """
    n = {"fips": "fips", "latitude": "latitude", "longitude": "longitude",
         "tract": "rawcensustractandblock", "beds": "bedroomcnt", "baths": "bathroomcnt",
         "year": "yearbuilt", **(names or {})}
    pw = post_war(n["year"])
    return df.withColumns({
        "county": county(n["fips"]),
        "latitude": rescale(n["latitude"], 1e6),
        "longitude": rescale(n["longitude"], 1e6),
        "census_tract": rescale(n["tract"], 1e6),
        "bed_and_bath": linear_combination({n["beds"]: 1, n["baths"]: 1}),
        "year_built_binned": year_built_binned(n["year"]),
        "pw_build": pw,
        "pw_build_encoded": pw.cast("int"),
    })


def property_features(df: DataFrame) -> DataFrame:
    """Add the twelve engineered features (over source column names)."""
    feats = {
        "age": linear_combination({"yearbuilt": -1}, AGE_YEAR),
        "tax_rate": ratio("taxamount", "taxvaluedollarcnt", 100),
        "acres": rescale("lotsizesquarefeet", 43560),
        "structure_dollar_per_sqft": ratio("structuretaxvaluedollarcnt",
                                           "calculatedfinishedsquarefeet"),
        "land_dollar_per_sqft": ratio("landtaxvaluedollarcnt", "lotsizesquarefeet"),
        "bath_bed_ratio": ratio("bathroomcnt", "bedroomcnt"),
        "cola": flag(F.col("regionidcity") == F.lit(CITY_OF_LA), as_int=True),
    }
    df = df.withColumns(feats)
    return df.withColumns({
        "age_bin": cut("age", *AGE_BINS).cast("double"),
        "acres_bin": cut("acres", *ACRES_BINS).cast("double"),
        "sqft_bin": cut("calculatedfinishedsquarefeet", *SQFT_BINS).cast("double"),
        "structure_dollar_sqft_bin": cut("structure_dollar_per_sqft",
                                         *STRUCTURE_DOLLAR_SQFT_BINS).cast("double"),
        "lot_dollar_sqft_bin": cut("land_dollar_per_sqft", *LOT_DOLLAR_SQFT_BINS).cast("double"),
    })


FEATURE_COLUMNS = ["age", "age_bin", "tax_rate", "acres", "acres_bin", "sqft_bin",
                   "structure_dollar_per_sqft", "structure_dollar_sqft_bin",
                   "land_dollar_per_sqft", "lot_dollar_sqft_bin", "bath_bed_ratio", "cola"]


def logerror_bins(c: str | Column = "logerror") -> Column:
    return cut(c, LOGERROR_EDGES)


def sale_error_features(df: DataFrame, logerror: str = "logerror",
                        date: str = "transactiondate") -> DataFrame:
    return df.withColumns({
        "abs_logerror": F.abs(F.col(logerror)),
        "transaction_date": parse_datetime(date),
        "logerror_bins": logerror_bins(logerror),
    })


# --------------------------------------------------------------------------- quantile bins

TERTILE_LABELS = ("Low", "Med", "High")


def fit_qcut_edges(df: DataFrame, col: str, q: int, exact: bool = True) -> list[float]:
    """Quantile edges at 0, 1/q, ..., 1; repeated edges are an error.

    With ``exact=False`` the inner edges come from a bounded-memory sketch
    while the outer edges are the exact min and max.
    """
    probs = [i / q for i in range(q + 1)]
    if exact:
        edges = exact_quantiles(df, [col], probs)[col]
    else:
        inner = approx_quantiles(df, [col], probs[1:-1])[col]
        lo, hi = min_max(df, [col])[col]
        edges = [lo, *inner, hi]
    if any(e is None for e in edges):
        raise ValueError(f"no values to cut in {col}")
    if any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError(f"repeated quantile edges in {col}: {edges}")
    return [float(e) for e in edges]


def qcut(col: str | Column, edges: Sequence[float], labels: Sequence) -> Column:
    """First bin ``[e0, e1]``, later bins ``(e[i], e[i+1]]``; outside is null."""
    c = F.col(col) if isinstance(col, str) else col
    expr = F.when(c.isNull() | (c < F.lit(edges[0])) | (c > F.lit(edges[-1])), F.lit(None))
    for hi, label in zip(edges[1:], labels):
        expr = expr.when(c <= F.lit(hi), F.lit(label))
    return expr


def tax_value_tertiles(df: DataFrame, value: str = "structuretaxvaluedollarcnt",
                       exact: bool = True) -> DataFrame:
    """Zero-filled structure value cut into Low, Med and High tertiles, coded 0, 1, 2."""
    filled = df.withColumn("tax_value", F.coalesce(F.col(value).cast("double"), F.lit(0.0)))
    edges = fit_qcut_edges(filled, "tax_value", 3, exact=exact)
    binned = qcut("tax_value", edges, TERTILE_LABELS)
    return filled.withColumns({
        "tax_value_binned": binned,
        "tax_value_encoded": recode(binned, {"Low": 0, "Med": 1, "High": 2}).cast("int"),
    })
