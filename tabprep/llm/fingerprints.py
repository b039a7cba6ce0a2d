"""Document fingerprints over terms of medium rarity (I-Match), with several randomised lexicons.

A document keeps its terms whose document frequency lies in a chosen band.
The sorted distinct terms are hashed once as a whole and once for each of many random
subsets of the lexicon.  Small edits change few of these codes, so
the share of equal codes tells how alike two documents are.

Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.session import materialize, table_path

#: Shares of all documents between which a lexicon term's document frequency lies.  The lower share bounds the
#: lexicon: at 0.01 it holds at most 100 times as many terms as a document on average.
BAND = (0.01, 0.03)
#: Random subsets: bits that must match (a subset holds a term in 2**bits) and the number of subsets.
SUBSETS = ((3, 4), (5, 8), (6, 16))
#: Documents with neighbouring ids are grouped by their ids without this many low bits.
GROUP_BITS = 8
#: Rows broadcast at most; more are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def term_hashes(text: Column) -> Column:
    """Distinct 64-bit hashes of the terms between a text's spaces."""
    return F.array_distinct(F.transform(F.split(text, " "), lambda w: F.xxhash64(w)))


def build_lexicon(texts: DataFrame, text_col: str = "text", band: tuple[float, float] = BAND) -> list[int]:
    """Hashes of the terms whose document frequency lies in the band, ascending.

    Every document counts.  A term that only one document has is never in the lexicon.
    """
    count = texts.count()
    # The outer form, as an inner one would compute the array twice to drop empty ones first.
    terms = texts.select(F.explode_outer(term_hashes(F.col(text_col))).alias("term"))
    chosen = (terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
              .where(F.col("term").isNotNull() & F.col("df").between(max(2, band[0] * count), max(2, band[1] * count))).select("term").collect())
    return sorted(row.term for row in chosen)


def codes(text: Column, lexicon: list[int]) -> Column:
    """The fingerprint as an array of hashes: of all lexicon terms, then of each subset (null without a term).

    A text without lexicon terms is represented by all its terms.
    """
    terms = term_hashes(text)
    # As SQL text, since a literal column for each term would take seconds to build.
    known = F.call_function("filter", terms, F.expr(f"h -> h in ({', '.join(f'{h}L' for h in lexicon) or 'null'})"))
    chosen = F.sort_array(F.when(F.size(known) > 0, known).otherwise(terms))
    subsets, shift = [], 0
    for bits, number in SUBSETS:
        subsets += [(((1 << bits) - 1) << shift, value << shift) for value in range(number)]
        shift += bits
    empty = F.xxhash64(F.array().cast("array<bigint>"))

    def code(terms: Column, mask: int = 0, value: int = 0) -> Column:
        return F.nullif(F.xxhash64(F.filter(terms, lambda h: h.bitwiseAND(mask) == value)), empty)

    # A lambda binds the terms once, so they aren't computed anew for every subset.
    return F.flatten(F.transform(F.array(chosen), lambda terms: F.array(code(terms), *[code(terms, *one) for one in subsets])))


def fingerprint(code: Column) -> Column:
    """Codes as text: four hexadecimal digits each, and ---- for a subset without a term."""
    return F.array_join(F.transform(code, lambda c: F.coalesce(F.right(F.lpad(F.hex(c), 16, "0"), F.lit(4)), F.lit("----"))), "")


def likeness(a: Column, b: Column) -> Column:
    """Equal codes as a share of those that either side has, from 0 to 1; 1 if neither has any."""
    same = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal))
    either = F.size(F.filter(F.zip_with(a, b, lambda x, y: F.coalesce(x, y)), lambda c: c.isNotNull()))
    return F.when(either > 0, same / either).otherwise(1.0)


def _first_of_next_group(docs: DataFrame) -> DataFrame:
    """For each group of ids, the smallest id after the group; after the last group, the smallest of all.

    Groups are ordered within ranges, one for each partition, and these ranges among each other.
    """
    groups = docs.groupBy(F.shiftright("doc_id", GROUP_BITS).alias("grp")).agg(F.min("doc_id").alias("first_id"))
    groups = materialize(groups.repartitionByRange("grp").withColumn("area", F.spark_partition_id()), "groups")
    areas = groups.groupBy("area").agg(F.min("first_id").alias("area_first"))
    areas = areas.select("area", F.lead("area_first").over(Window.orderBy("area")).alias("after"),
                         F.min("area_first").over(Window.partitionBy()).alias("smallest"))
    following = F.lead("first_id").over(Window.partitionBy("area").orderBy("grp"))
    return groups.withColumn("following", following).join(areas, "area").select(
        "grp", F.coalesce("following", "after", "smallest").alias("next_id"), F.coalesce("following", "after").isNull().alias("wraps"))


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add next_<column> of the document with the next larger doc_id; the last one is followed by the first.

    Only one row in each group of ids is copied to the group before it, and texts are shuffled once.
    """
    docs = docs.select("doc_id", *columns)
    borders = materialize(_first_of_next_group(docs.select("doc_id")), "borders")
    side = F.broadcast(borders) if borders.count() <= BROADCAST_ROWS else borders
    copied = docs.join(side, F.col("doc_id") == F.col("next_id")).select(
        "doc_id", *columns, "grp", F.lit(False).alias("own"), "wraps")
    rows = docs.select("doc_id", *columns, F.shiftright("doc_id", GROUP_BITS).alias("grp"),
                       F.lit(True).alias("own"), F.lit(False).alias("wraps")).union(copied)
    order = Window.partitionBy("grp").orderBy("wraps", "doc_id")
    return rows.select("doc_id", "own", *columns, *[F.lead(c).over(order).alias(f"next_{c}") for c in columns]).where("own").drop("own")


def edited_text(text: Column, following: Column) -> Column:
    """The text with its last half replaced by the beginning of another."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half), F.substring(following, F.lit(1), half))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of half-replaced versions of them, and how alike they are.

    A null text is an empty one.  Equal texts have equal fingerprints.
    """
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = build_lexicon(docs)
    rows = with_next(docs.withColumn("codes", codes(F.col("text"), lexicon)), ["text", "codes"])
    rows = rows.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), "codes", "next_codes",
                       edited_text(F.col("text"), F.col("next_text")).alias("edited"))
    rows = rows.withColumn("edited_codes", codes(F.col("edited"), lexicon))
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint(F.col("codes")).alias("fingerprint"),
                       fingerprint(F.col("edited_codes")).alias("edited_fingerprint"),
                       likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
                       likeness(F.col("codes"), F.col("next_codes")).alias("near_next"))
