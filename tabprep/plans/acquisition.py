"""Acquisition of the residential property sales.

One plan over the nine source tables:

1. Latest sale date per parcel: a partial aggregate over the sales, filtered
   to parcels whose latest date is on or before the cutoff, joined back to
   the sales on ``parcelid`` (every sale on that date is kept, ties
   included).  The cutoff is applied after the maximum, so a parcel last sold
   later vanishes.
2. Residential parcels: the land-use code table filtered to the ten
   residential uses, joined to the parcel scan (small, so Spark broadcasts it and the
   filter comes before any shuffle).
3. Parcels joined to their latest sales on ``parcelid``.  Adaptive execution
   splits a parcel with very many same-day sales.
4. The six other code tables left-joined; Spark broadcasts them by their size.

A job that needs only some columns takes them from ``acquired_columns``, which
reads just these and stores nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.relational import latest_per_key
from tabprep.plans.constants import RESIDENTIAL_USES, SALE_CUTOFF, TRIMMED_DROPS
from tabprep.session import table_path
from tabprep.sources.files import source_store, stored_table
from tabprep.sources.tables import LOOKUPS, PROPERTIES, SOURCE_TABLES, read_tables

SALE_COLUMNS = ["sale_id", "logerror", "transactiondate", "max_transactiondate"]
DESCRIPTION_COLUMNS = [desc for _, desc in LOOKUPS.values()]
ACQUIRED_COLUMNS = [f.name for f in PROPERTIES.fields] + SALE_COLUMNS + DESCRIPTION_COLUMNS


def latest_sales(predictions: DataFrame, cutoff=SALE_CUTOFF) -> DataFrame:
    """Every sale on its parcel's latest date, for parcels last sold by ``cutoff``.

    Columns: parcelid, sale_id, logerror, transactiondate, max_transactiondate.
    """
    sales = predictions.select(F.col("id").alias("sale_id"), "parcelid", "logerror",
                               "transactiondate")
    max_filter = None if cutoff is None else F.col("max_transactiondate") <= F.lit(cutoff)
    return latest_per_key(sales, ["parcelid"], "transactiondate", "max_transactiondate", max_filter)


def residential(properties: DataFrame, landuse: DataFrame) -> DataFrame:
    """Parcels whose land use is exactly one of the ten residential uses, with
    the land-use description attached."""
    uses = landuse.where(F.col("propertylandusedesc").isin(list(RESIDENTIAL_USES)))
    return properties.join(uses, "propertylandusetypeid", "inner")


def acquisition_plan(tables: dict[str, DataFrame], cutoff=SALE_CUTOFF) -> DataFrame:
    """The lazy acquisition plan over the nine tables (see the module notes)."""
    return attach_sales(tables, latest_sales(tables["parcel_predictions"], cutoff))


def acquired_columns(spark: SparkSession, base: str, *columns: str) -> DataFrame:
    """Named columns of the acquisition over folder ``base``, as a lazy plan."""
    return acquisition_plan(read_tables(spark, base)).select(*columns)


def attach_sales(tables: dict[str, DataFrame], sales: DataFrame, parcels: DataFrame | None = None) -> DataFrame:
    """Residential parcels joined to ``sales`` (parcelid, sale_id, logerror,
    transactiondate, max_transactiondate) with the seven descriptions.

    ``parcels`` is the result of ``residential`` if the caller has it already."""
    if parcels is None:
        parcels = residential(tables["parcel_properties"], tables["propertylandusetype"])
    df = parcels.join(sales, "parcelid", "inner")
    for name, (key, _) in LOOKUPS.items():
        if name == "propertylandusetype":
            continue
        df = df.join(tables[name], key, "left")
    return df.select(*ACQUIRED_COLUMNS)


def acquire_properties(spark: SparkSession, base: str, store: str, refresh: bool = False,
                       cutoff=SALE_CUTOFF, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Acquire the residential sales into the stored table at ``store``.

    Reads the nine tables of folder ``base`` with declared schemas (or the
    given ``tables``), writes the result, and on a rerun returns the stored
    table unless ``refresh`` is asked for.
    """
    def build():
        return acquisition_plan(tables if tables is not None else read_tables(spark, base), cutoff)

    return stored_table(spark, store, build, refresh)


def acquisition_store(spark: SparkSession, base: str, name: str) -> str:
    """Folder for a table built from the nine tables in ``base``; it changes when they do."""
    return source_store(spark, [table_path(base, t) for t in SOURCE_TABLES], name)


def trimmed(acquired: DataFrame, keep_key: bool = False) -> DataFrame:
    """The acquisition as the fuller preparation receives it: the first of any
    repeated column name, without the identifier and redundant columns.  The
    sale date stays as ``max_transactiondate``; ``keep_key`` carries
    ``sale_id`` last, as a row key for later splits."""
    first = {}
    for i, c in enumerate(acquired.columns):
        first.setdefault(c, i)
    # Positional renames make repeated names addressable; keep first occurrences.
    tagged = acquired.toDF(*[f"__c{i}" for i in range(len(acquired.columns))])
    drops = set(TRIMMED_DROPS) | {"sale_id"}
    cols = [F.col(f"__c{i}").alias(c) for c, i in first.items() if c not in drops]
    if keep_key:
        cols.append(F.col(f"__c{first['sale_id']}").alias("sale_id"))
    return tagged.select(*cols)


def acquire_trimmed(spark: SparkSession, base: str, store: str, acquired_store: str,
                    refresh: bool = False, keep_key: bool = False) -> DataFrame:
    """Store and return the trimmed acquisition (``keep_key`` also carries
    ``sale_id`` as a row key for later splits)."""
    def build():
        return trimmed(acquire_properties(spark, base, acquired_store, refresh), keep_key)

    return stored_table(spark, store, build, refresh)
