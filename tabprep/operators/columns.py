"""Column-level operators: projection, renaming, de-duplication and casts.

All are projections (no shuffle); they keep the column order of the input
except where a selector gives its own order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_columns(df: DataFrame, selector) -> DataFrame:
    """Project by names, a positional ``slice`` or a boolean mask over the columns."""
    cols = df.columns
    if isinstance(selector, slice):
        chosen = cols[selector]
    elif isinstance(selector, str):
        chosen = [selector]
    else:
        items = list(selector)
        if items and all(isinstance(x, bool) for x in items):
            if len(items) != len(cols):
                raise ValueError("a column mask needs one flag per column")
            chosen = [c for c, keep in zip(cols, items) if keep]
        else:
            chosen = items
    return df.select(*chosen)


def drop_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Remove named columns; naming a column that does not exist is an error."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {', '.join(missing)}")
    return df.drop(*cols)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename in bulk; names not in the frame are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each repeated name (addressed by position)."""
    names = df.columns
    first = {}
    for i, c in enumerate(names):
        first.setdefault(c, i)
    tagged = df.toDF(*[f"__c{i}" for i in range(len(names))])
    return tagged.select(*[F.col(f"__c{i}").alias(c) for c, i in first.items()])


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; a fractional value cast to an integer type is truncated
    toward zero and a boolean becomes 0 or 1."""
    out = {}
    for c, t in types.items():
        target = T._parse_datatype_string(t)
        col = F.col(c)
        if isinstance(target, _INTEGRAL) and isinstance(df.schema[c].dataType,
                                                        (T.DoubleType, T.FloatType, T.DecimalType)):
            col = F.when(col >= 0, F.floor(col)).otherwise(F.ceil(col))
        out[c] = col.cast(target)
    return df.withColumns(out)


def append_columns(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Attach derived columns to the same rows (a projection, never a join)."""
    return df.withColumns(dict(exprs))


def sort_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sort ascending by a key tuple, nulls last (a range-partitioned sort)."""
    return df.orderBy(*[F.asc_nulls_last(c) for c in cols])
