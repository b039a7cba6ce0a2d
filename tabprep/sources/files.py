"""File sinks and sources: stored tables, CSV export and import."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from tabprep.session import CHECKPOINT_CONF, checkpoint_root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store).

    Creating a file-source DataFrame lists the path without running a job and
    fails when it is missing.
    """
    try:
        spark.read.format("binaryFile").load(path)
        return True
    except AnalysisException:
        return False


def is_complete_table(spark: SparkSession, path: str) -> bool:
    """A folder written by a successful Spark job carries a ``_SUCCESS`` marker."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def check_unique_names(df: DataFrame) -> None:
    seen, dup = set(), []
    for c in df.columns:
        if c in seen:
            dup.append(c)
        seen.add(c)
    if dup:
        raise ValueError(f"column names appear twice: {', '.join(sorted(set(dup)))}")


def stored_table(spark: SparkSession, path: str, build: Callable[[], DataFrame],
                 refresh: bool = False, fmt: str = "parquet",
                 schema: T.StructType | None = None) -> DataFrame:
    """Return the table stored at ``path``; build, write and re-read it when it
    is missing or ``refresh`` is asked for.

    A hit and a miss return the same table: both read the stored copy, which
    also cuts the lineage of whatever ``build`` computed.
    """
    if refresh or not is_complete_table(spark, path):
        df = build()
        check_unique_names(df)
        schema = schema or df.schema
        if fmt == "csv":
            write_csv(df, path)
        else:
            df.write.mode("overwrite").format(fmt).save(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def source_store(spark: SparkSession, sources: Sequence[str], name: str) -> str:
    """Folder for a table built from the files or folders ``sources``.

    Its name holds a hash of the files' paths, sizes and times, so changed
    sources get a new folder.  It lies in the folder set as
    ``spark.checkpoint.dir`` and outlives the session.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(sources))
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    mark = files.agg(F.count(F.lit(1)).alias("n"), F.bit_xor("h").alias("h")).first()
    private = checkpoint_root(spark)
    root = spark.conf.get(CHECKPOINT_CONF, None) or private
    return f"{root.rstrip('/')}/{name}-{mark.n}-{(mark.h or 0) % 2**64:016x}"


def write_divided(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Write a folder of parquet files per value of ``keys`` and return them read back."""
    df.write.mode("overwrite").partitionBy(*keys).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Null marker in CSV files: distinct from the empty string, which is written quoted.
CSV_NULL = "\\N"
# Strings that look like the marker, with any number of backslashes, are written with one more.
LIKE_NULL = r"^\\+N$"


def _strings(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any string of ``df`` holds a line break (ends at the first one found)."""
    tests = [F.col(f"`{c}`").rlike(r"[\r\n]") for c in _strings(df)]
    return bool(tests) and not df.where(F.coalesce(F.array_contains(F.array(*tests), True), F.lit(False))).isEmpty()


def write_csv(df: DataFrame, path: str) -> None:
    """Write a CSV folder with one header line and no row index, replacing any
    earlier copy.  Nulls are written as ``\\N`` and empty strings as ``""``;
    strings keep their spaces, and commas and quotes are quoted.  A string
    ``\\N`` gets another backslash, which ``read_csv`` takes off."""
    check_unique_names(df)
    marked = {c: F.when(F.col(f"`{c}`").rlike(LIKE_NULL), F.concat(F.lit("\\"), F.col(f"`{c}`"))).otherwise(F.col(f"`{c}`")) for c in _strings(df)}
    (df.withColumns(marked).write.mode("overwrite")
     .option("header", True)
     .option("nullValue", CSV_NULL)
     .option("emptyValue", '""')
     .option("quoteAll", False)
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             null_tokens: Sequence[str] | None = None, multi_line: bool = True) -> DataFrame:
    """Read a CSV folder written by ``write_csv``, or any headed CSV.

    With a schema the types are declared.  Without one, types are inferred.
    ``null_tokens`` (such as ``["", "NA", "null", "None", "NaN"]``) are read
    as missing values.  Columns are then read as text, the tokens become
    null, and each column is cast to its declared type, or to a number when
    every remaining value is numeric (one checking job for all columns).

    ``multi_line=False`` lets Spark split large files among tasks; strings
    must then hold no line breaks.
    """
    reader = (spark.read.option("header", True)
              .option("escape", '"')
              .option("multiLine", multi_line)
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False)
              .option("mode", "FAILFAST")
              .option("dateFormat", "yyyy-MM-dd"))
    if null_tokens is None:
        reader = reader.option("nullValue", CSV_NULL).option("emptyValue", "")
        read = (reader.schema(schema) if schema is not None else reader.option("inferSchema", True)).csv(path)
        return read.withColumns({c: F.when(F.col(f"`{c}`").rlike(LIKE_NULL), F.substr(f"`{c}`", F.lit(2))).otherwise(F.col(f"`{c}`"))
                                 for c in _strings(read)})
    tokens = list(null_tokens)
    text = reader.option("inferSchema", False).csv(path)
    cleaned = text.select(*[F.when(F.col(c).isin(tokens) | F.col(c).isNull(), F.lit(None))
                            .otherwise(F.col(c)).alias(c) for c in text.columns])
    if schema is not None:
        return cleaned.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    bad = cleaned.agg(*[F.count_if(F.col(c).isNotNull() & F.col(c).try_cast("double").isNull())
                        .alias(c) for c in cleaned.columns]).first()
    return cleaned.select(*[(F.col(c).cast("double") if bad[c] == 0 else F.col(c)).alias(c)
                            for c in cleaned.columns])
