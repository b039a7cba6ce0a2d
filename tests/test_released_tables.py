"""Stored steps that are deleted once an operator's result is stored."""

from __future__ import annotations

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from tabprep.session import CLEANUP_CONF, checkpoint_root, materialize, releases_tables


def _folders(spark) -> set[str]:
    return set(glob.glob(os.path.join(checkpoint_root(spark).removeprefix("file:"), "*")))


@releases_tables
def _doubled(df):
    step = materialize(df, "step")
    return materialize(step.union(step), "step")


@releases_tables
def _doubled_twice(df, fail=False):
    out = _doubled(_doubled(df))
    if fail:
        raise ValueError("made to fail")
    return out


def test_only_the_result_and_given_tables_stay(spark):
    before = _folders(spark)
    given = materialize(spark.range(3), "given")
    with_given = _folders(spark)
    assert len(with_given - before) == 1
    result = _doubled_twice(given)
    assert result.count() == 12 and given.count() == 3
    assert len(_folders(spark) - with_given) == 1
    with pytest.raises(ValueError, match="made to fail"):
        _doubled_twice(given, fail=True)
    assert len(_folders(spark) - with_given) == 1
    assert materialize(result, "later").count() == 12
    assert len(_folders(spark) - with_given) == 2, "outside such an operator tables stay"


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {name for name in files.split("\n") if "shuffle_" in name}


def test_a_stored_step_leaves_no_shuffle_files(spark):
    before, setting = _shuffle_files(spark), spark.conf.get(CLEANUP_CONF, None)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    assert materialize(counts, "counts").count() == 10 == counts.count()
    assert spark.conf.get(CLEANUP_CONF, None) == setting
    kept = _shuffle_files(spark) - before
    materialize(counts, "counts")
    until = time.time() + 10
    while (left := _shuffle_files(spark) - before - kept) and time.time() < until:
        time.sleep(0.1)
    assert not left
