"""Declared schemas of the property, sale, code, shopper and map-point tables.

Reading with a declared schema (instead of inferring it) keeps column types
stable across files and lets Spark skip schema inference on large inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tabprep.session import table_path

L, D, S, DT = T.LongType(), T.DoubleType(), T.StringType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The parcel roll: one row per parcel, 44 columns in table order.
PROPERTIES = _schema(
    ("parcelid", L), ("id", L), ("airconditioningtypeid", L), ("architecturalstyletypeid", L),
    ("basementsqft", D), ("bathroomcnt", D), ("bedroomcnt", D), ("buildingclasstypeid", L),
    ("buildingqualitytypeid", D), ("calculatedbathnbr", D), ("calculatedfinishedsquarefeet", D),
    ("finishedsquarefeet12", D), ("fips", D), ("fireplacecnt", D), ("fullbathcnt", D),
    ("garagecarcnt", D), ("heatingorsystemtypeid", L), ("latitude", D), ("longitude", D),
    ("lotsizesquarefeet", D), ("numberofstories", D), ("poolcnt", D),
    ("propertycountylandusecode", S), ("propertylandusetypeid", L), ("propertyzoningdesc", S),
    ("rawcensustractandblock", D), ("regionidcity", D), ("regionidcounty", D), ("regionidzip", D),
    ("roomcnt", D), ("storytypeid", L), ("threequarterbathnbr", D), ("typeconstructiontypeid", L),
    ("unitcnt", D), ("yardbuildingsqft17", D), ("yearbuilt", D), ("structuretaxvaluedollarcnt", D),
    ("taxvaluedollarcnt", D), ("assessmentyear", D), ("landtaxvaluedollarcnt", D), ("taxamount", D),
    ("taxdelinquencyflag", S), ("taxdelinquencyyear", D), ("censustractandblock", D),
)

# Recorded sales: one row per sale, possibly several per parcel.
PREDICTIONS = _schema(("id", L), ("parcelid", L), ("logerror", D), ("transactiondate", DT))

# The seven code tables: (code key, description), in join order.
LOOKUPS: dict[str, tuple[str, str]] = {
    "airconditioningtype": ("airconditioningtypeid", "airconditioningdesc"),
    "architecturalstyletype": ("architecturalstyletypeid", "architecturalstyledesc"),
    "buildingclasstype": ("buildingclasstypeid", "buildingclassdesc"),
    "heatingorsystemtype": ("heatingorsystemtypeid", "heatingorsystemdesc"),
    "storytype": ("storytypeid", "storydesc"),
    "typeconstructiontype": ("typeconstructiontypeid", "typeconstructiondesc"),
    "propertylandusetype": ("propertylandusetypeid", "propertylandusedesc"),
}

SHOPPERS = _schema(
    ("customer_id", L), ("gender", S), ("age", L), ("annual_income", L), ("spending_score", L)
)

GEO_POINTS = _schema(("place", S), ("latitude", D), ("longitude", D), ("language", S))

SCHEMAS: dict[str, T.StructType] = {
    "parcel_properties": PROPERTIES,
    "parcel_predictions": PREDICTIONS,
    "shoppers": SHOPPERS,
    "geo_points": GEO_POINTS,
    **{name: _schema((key, L), (desc, S)) for name, (key, desc) in LOOKUPS.items()},
}

SOURCE_TABLES = ("parcel_properties", "parcel_predictions", *LOOKUPS)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, names=SOURCE_TABLES) -> dict[str, DataFrame]:
    """Read several tables of folder ``base`` into a name -> DataFrame dict."""
    return {n: read_table(spark, base, n) for n in names}
