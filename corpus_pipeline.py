"""Pipeline from raw documents to training sequences.

Five stages run in turn over all documents that the stage before has kept.
Each is a function of (spark, docs, base) and returns a DataFrame, which is
stored and read again before the next stage.  A null text counts as an empty one.  ``base`` is the folder of the
source tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.line_dedup import dedupe_lines
from tabprep.llm.mixing import mix_sources, repeat_documents
from tabprep.llm.ngram_join import near_copies
from tabprep.llm.packing import pack_documents
from tabprep.llm.quality import fit_quality, held_out, quality_score
from tabprep.session import releases_tables, table_path


def keep_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents to which the quality classifier gives a score below 0.3."""
    labels = spark.read.parquet(table_path(base, "labels")).where(~held_out())
    score = quality_score(fit_quality(docs, labels))
    return docs.where(score("text") >= 0.3)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one of each group of similar lines, and drop documents that had lines and lose all of them."""
    left = dedupe_lines(docs).where(~((F.col("lines_removed") > 0) & ~F.col("text").rlike(r"\S")))
    text = F.col("text")
    changed = F.when(F.col("lines_removed") > 0, F.char_length(text)).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the document of smallest id in each group of similarity 0.8 or more on five-word shingles."""
    groups = near_copies(docs, width=5, percent=80)
    dropped = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    return repeat_documents(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix),
    ("packing", pack),
]


@releases_tables
def _after(spark: SparkSession, base: str, count: int) -> DataFrame:
    """What the first ``count`` stages make of the table documents.  An earlier stage's result is deleted once the next one is stored."""
    docs = _after(spark, base, count - 1) if count > 1 else spark.read.parquet(table_path(base, "documents"))
    return STAGES[count - 1][1](spark, docs, base)


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table documents in ``base``.  Every stage's result is stored, and the last one stays."""
    return _after(spark, base, len(STAGES))
