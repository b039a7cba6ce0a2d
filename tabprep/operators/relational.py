"""Relational operators: latest record per key, lookups and membership filters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_max(df: DataFrame, keys: Sequence[str], col: str, alias: str | None = None) -> DataFrame:
    """Maximum of ``col`` per key (partial aggregation runs before the shuffle)."""
    return df.groupBy(*keys).agg(F.max(col).alias(alias or f"max_{col}"))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str,
                   max_alias: str | None = None, max_filter: Column | None = None) -> DataFrame:
    """Every row whose ``order_col`` equals its key's maximum, ties included.

    Rows with a null key or null ``order_col`` never qualify.  The maximum is a
    partial aggregate joined back on the keys: unlike a window, a key holding
    a large share of the rows is not sorted in one task, and adaptive
    execution can split its join partition.  ``max_filter`` (over the column ``max_alias``) filters keys by
    their maximum before the join.
    """
    alias = max_alias or f"max_{order_col}"
    clean = df.where(F.col(order_col).isNotNull())
    for k in keys:
        clean = clean.where(F.col(k).isNotNull())
    maxima = group_max(clean, keys, order_col, alias)
    if max_filter is not None:
        maxima = maxima.where(max_filter)
    return clean.join(maxima, list(keys), "inner").where(F.col(order_col) == F.col(alias))


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose ``col`` is exactly one of ``values`` (case and spaces matter)."""
    return df.where(F.col(col).isin(list(values)))


def attach_lookups(df: DataFrame, lookups: Sequence[tuple[DataFrame, str]]) -> DataFrame:
    """Left-join each (table, key) lookup; an unmatched or null code gets nulls.

    Lookup keys must be unique, so the row count is unchanged.  Spark
    broadcasts those below ``spark.sql.autoBroadcastJoinThreshold`` bytes and
    shuffles for the others.
    """
    for table, key in lookups:
        df = df.join(table, key, "left")
    return df
