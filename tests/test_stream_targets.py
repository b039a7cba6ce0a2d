"""Merge targets of the sales streams: which files a batch rewrites, replays, and resumption of every stream."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from compare import sf
from tabprep.plans.acquisition import acquisition_plan
from tabprep.sources.tables import read_table, read_tables
from tabprep.streaming import sales as streams
from tabprep.streaming.tables import BucketedTable


def _files(table: BucketedTable) -> dict[str, float]:
    return {path: os.path.getmtime(path) for path in glob.glob(f"{table.root}/rows/*/*/*.parquet")}


def test_a_batch_rewrites_only_the_buckets_it_touches(spark, scratch):
    rows = spark.range(100).select(F.col("id").alias("k"), F.lit("old").alias("v"))
    table = BucketedTable(spark, f"{scratch}/t", rows.schema, "k", 8)
    every = table.touched(rows)
    assert every == list(range(8))
    table.write(rows, 0, every)
    first = _files(table)

    one = rows.where("k = 7")
    touched = table.touched(one)
    assert len(touched) == 1
    there = table.before(1, touched)
    assert 0 < there.count() < 100
    changed = there.withColumn("v", F.when(F.col("k") == 7, "new").otherwise(F.col("v")))
    for _ in range(2):  # a replay gives the same table
        table.write(changed, 1, touched)
        assert {r.k: r.v for r in table.current().collect()} == {k: "new" if k == 7 else "old" for k in range(100)}
    assert all(_files(table)[path] == time for path, time in first.items())

    # A new process finds the table as it is, with its own number of buckets, and a bucket can lose all its rows.
    again = BucketedTable(spark, table.root, rows.schema, "k", 3)
    assert again.buckets == 8
    lost = {r.k for r in again.before(2, touched).collect()}
    again.write(rows.limit(0), 2, touched)
    assert {r.k for r in again.current().collect()} == set(range(100)) - lost
    again.write(rows.limit(0), 3, [])
    assert again.current().count() == 100 - len(lost)


def test_only_the_last_two_states_of_a_bucket_stay(spark, scratch):
    rows = spark.range(20).select(F.col("id").alias("k"))
    table = BucketedTable(spark, f"{scratch}/t", rows.schema, "k", 1)
    for batch in range(4):
        table.write(rows.where(F.col("k") <= batch), batch, [0])
    assert table.current().count() == 4 and table.before(3, [0]).count() == 3
    assert {path.split("/rows/")[1][:13] for path in _files(table)} == {"v000000000002", "v000000000003"}


@pytest.mark.parametrize("name", ["latest_sale_upsert", "acquired_merge", "county_error", "monthly_sales"])
def test_streams_resume_as_if_never_stopped(spark, scratch, name):
    base = sf("odd")
    sales, tables = read_table(spark, base, "parcel_predictions"), read_tables(spark, base)
    more = {"acquired_merge": [tables], "county_error": [tables["parcel_properties"]]}.get(name, [])

    def run(folder: str, parts: list) -> list:
        where = streams.StreamRun(*(os.path.join(scratch, folder, k) for k in ("landing", "progress", "target")), buckets=4)
        for part in parts:
            part.coalesce(1).write.mode("append").parquet(where.source)
            out = getattr(streams, name)(spark, where, *more)
        rounded = [F.round(c, 9).alias(c) if c == "mean_log_error" else c for c in out.columns]
        return sorted(map(repr, out.select(*rounded).collect()))

    odd = F.xxhash64("id") % 2 == 0
    stopped = run("stopped", [sales.where(odd), sales.where(~odd | odd.isNull())])
    assert stopped == run("whole", [sales]) and stopped
    if name == "acquired_merge":
        assert len(stopped) == acquisition_plan(tables).count()


def test_the_parcel_roll_is_read_once_for_all_batches(spark, scratch):
    base = sf("odd")
    tables, read = read_tables(spark, base), spark.sparkContext.accumulator(0)
    roll = tables["parcel_properties"]

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    where = streams.StreamRun(*(os.path.join(scratch, k) for k in ("landing", "progress", "target")), max_files_per_trigger=1, buckets=4)
    read_table(spark, base, "parcel_predictions").repartition(3, "id").write.parquet(where.source)
    out = streams.acquired_merge(spark, where, tables | {"parcel_properties": roll.mapInArrow(counted, roll.schema)})
    assert sorted(map(repr, out.collect())) == sorted(map(repr, acquisition_plan(tables).select(*out.columns).collect()))
    assert read.value == roll.count()
