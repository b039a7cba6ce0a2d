"""Structured Streaming jobs over sale records.

Every job reads the sales as a file stream with the declared schema,
records its progress in a checkpoint folder and can be stopped and resumed
from it: the file source remembers which files each batch read, and every
sink writes an idempotent version per batch.  The two merges rewrite only the
hash buckets of parcels that a batch touches (``BucketedTable``).

* ``latest_sale_upsert``: keeps, per parcel, every sale on its latest date.
  Each batch is first reduced to its own latest sales per parcel; only the
  parcels it touches are re-merged with the current table.
* ``acquired_merge``: keeps the acquired residential table current.  It
  keeps the per-parcel latest sales as its state (parcels last sold after the
  cutoff must be remembered, or an older sale arriving later would wrongly
  let them back in) and re-derives the acquired rows of touched parcels only.
* ``county_error``: running count and mean log error per county, a
  stream-static join followed by a streaming aggregation.
* ``monthly_sales``: count and mean log error per calendar month.  Late and
  out-of-order rows must still count, so no watermark drops them; the state
  holds one small row per month, which stays bounded however long the stream
  runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.operators.relational import latest_per_key
from tabprep.plans.acquisition import ACQUIRED_COLUMNS, attach_sales, residential
from tabprep.plans.constants import SALE_CUTOFF
from tabprep.plans.features import county
from tabprep.sources.tables import PREDICTIONS
from tabprep.streaming.tables import BucketedTable, VersionedTable

SALE_COLUMNS = [f.name for f in PREDICTIONS.fields]


@dataclass
class StreamRun:
    """Where a stream job reads, keeps its progress and writes."""

    source: str
    checkpoint: str
    target: str
    max_files_per_trigger: int | None = None
    #: Hash buckets of a new merge target.  A batch rewrites whole buckets, so large targets need more.
    buckets: int = 32


def read_sales_stream(spark: SparkSession, run: StreamRun) -> DataFrame:
    reader = spark.readStream.schema(PREDICTIONS)
    if run.max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", run.max_files_per_trigger)
    return reader.parquet(run.source)


def _run(stream: DataFrame, run: StreamRun, handle, output_mode: str = "append") -> None:
    """Process everything available now, then stop (resumable from the checkpoint)."""
    query = (stream.writeStream.outputMode(output_mode)
             .option("checkpointLocation", run.checkpoint)
             .foreachBatch(handle)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --------------------------------------------------------------------------- latest sale upsert

def merge_latest(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of sales into a latest-sales table by parcel.

    A later date replaces a parcel's rows, a same-day sale joins them, an
    earlier one is ignored and null dates never enter.  Parcels the batch
    does not touch are carried over unchanged.
    """
    incoming = latest_per_key(batch, ["parcelid"], "transactiondate").select(*SALE_COLUMNS)
    touched = incoming.select("parcelid").distinct()
    untouched = current.join(touched, "parcelid", "left_anti")
    contenders = current.join(touched, "parcelid", "left_semi").unionByName(incoming)
    merged = latest_per_key(contenders, ["parcelid"], "transactiondate").select(*SALE_COLUMNS)
    return untouched.select(*SALE_COLUMNS).unionByName(merged)


def _dated(batch: DataFrame) -> DataFrame:
    """Sales that can enter a latest-sales table."""
    return batch.where(F.col("parcelid").isNotNull() & F.col("transactiondate").isNotNull())


def latest_sale_upsert(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Run the upsert stream to the end of the available input; return the table."""
    target = BucketedTable(spark, run.target, PREDICTIONS, "parcelid", run.buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        touched = target.touched(_dated(batch))
        target.write(merge_latest(target.before(batch_id, touched), batch), batch_id, touched)

    _run(read_sales_stream(spark, run), run, handle)
    return target.current()


# --------------------------------------------------------------------------- acquired merge

def acquired_merge(spark: SparkSession, run: StreamRun, tables: dict[str, DataFrame],
                   cutoff=SALE_CUTOFF) -> DataFrame:
    """Keep the acquired table current as sales stream in; return it.

    ``tables`` holds the static parcel roll and the seven code tables.  The
    residential parcels are dealt out by parcel once and kept for the run, so a
    batch moves its sales to them and not the roll to its sales.
    """
    roll = residential(tables["parcel_properties"], tables["propertylandusetype"]).repartition(
        int(spark.conf.get("spark.sql.shuffle.partitions")), "parcelid").persist()
    state = BucketedTable(spark, f"{run.target}/latest_sales", PREDICTIONS, "parcelid", run.buckets)
    probe = attach_sales(tables, _acquired_sales(spark.createDataFrame([], PREDICTIONS), cutoff))
    acquired_schema = probe.select(*ACQUIRED_COLUMNS).schema
    target = BucketedTable(spark, f"{run.target}/acquired", acquired_schema, "parcelid", state.buckets)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parcels = _dated(batch).select("parcelid").distinct()
        touched = state.touched(parcels)
        state.write(merge_latest(state.before(batch_id, touched), batch), batch_id, touched)
        latest = state.read(batch_id, touched).join(parcels, "parcelid", "left_semi")
        fresh = attach_sales(tables, _acquired_sales(latest, cutoff), roll)
        kept = target.before(batch_id, touched).join(parcels, "parcelid", "left_anti")
        target.write(kept.unionByName(fresh.select(*ACQUIRED_COLUMNS)), batch_id, touched)

    try:
        _run(read_sales_stream(spark, run), run, handle)
    finally:
        roll.unpersist()
    return target.current()


def _acquired_sales(latest: DataFrame, cutoff) -> DataFrame:
    """Latest-sales rows in the acquisition's sale columns, cut off by date."""
    out = latest.select(F.col("id").alias("sale_id"), "parcelid", "logerror", "transactiondate",
                        F.col("transactiondate").alias("max_transactiondate"))
    return out if cutoff is None else out.where(F.col("max_transactiondate") <= F.lit(cutoff))


# --------------------------------------------------------------------------- running aggregates

COUNTY_RESULT = T.StructType([T.StructField("county", T.StringType()),
                              T.StructField("sales", T.LongType()),
                              T.StructField("mean_log_error", T.DoubleType())])
MONTH_RESULT = T.StructType([T.StructField("month", T.DateType()),
                             T.StructField("sales", T.LongType()),
                             T.StructField("mean_log_error", T.DoubleType())])


def county_error(spark: SparkSession, run: StreamRun, properties: DataFrame) -> DataFrame:
    """Running count and mean log error of sales per county (stream-static join)."""
    counties = (properties.select("parcelid", county("fips").alias("county"))
                .where(F.col("county").isNotNull()))
    sales = read_sales_stream(spark, run).where(F.col("logerror").isNotNull())
    agg = (sales.join(counties, "parcelid", "inner").groupBy("county")
           .agg(F.count("logerror").alias("sales"), F.avg("logerror").alias("mean_log_error")))
    target = VersionedTable(spark, run.target, COUNTY_RESULT)
    _run(agg, run, lambda df, bid: target.write(df, bid), output_mode="complete")
    return target.current()


def monthly_sales(spark: SparkSession, run: StreamRun) -> DataFrame:
    """Sales count and mean log error per calendar month of sale."""
    sales = read_sales_stream(spark, run).where(F.col("transactiondate").isNotNull())
    agg = (sales.groupBy(F.trunc("transactiondate", "month").alias("month"))
           .agg(F.count(F.lit(1)).alias("sales"), F.avg("logerror").alias("mean_log_error")))
    target = VersionedTable(spark, run.target, MONTH_RESULT)
    _run(agg, run, lambda df, bid: target.write(df, bid), output_mode="complete")
    return target.current()
