"""Removal of repeated lines, exact and fuzzy, across all documents.

Lines are compared by MinHash over the shingles at every byte: bands of hashes find
candidates, their exact Jaccard similarity decides, and one line of each
connected group stays.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.components import connected_components
from tabprep.session import materialize, releases_tables, table_path

#: Least hashes that stand for a line.
HASHES = 24
#: Bands of four hashes: runs, and columns and diagonals of four rows of six.  Lines of similarity s meet in one with a probability of 0.997 at 0.8 and over 0.9995 at 0.85.
BANDS = ([[4 * b + k for k in range(4)] for b in range(6)]
         + [[6 * k + (b + step * k) % 6 for k in range(4)] for step in (0, 5) for b in range(6)])
#: Hashes of this many bits are cut from one of 64 bits.
HASH_BITS = 21
#: Four bits of each hash are kept, and candidates differ in those of this many hashes at most: over 0.999 of the pairs of
#: similarity 0.8 that meet in a band do, and one in fourteen at 0.3.
MOST_DIFFERENT = 10
#: Bytes in a shingle.
SHINGLE = 5
#: Band keys of more lines than this are crowded: their lines are compared with two others there, and meet again by longer bands.
CROWD = 40
#: Rows and columns of the least hashes of lines in crowded keys, and the steps of the diagonals that are their bands, one hash of each row.
#: Lines of similarity 0.8 meet in one of the 49 bands with a probability of 0.998.
GRID, STEPS = 7, 7
#: Numbers of 64 bits in a line's parities of shingles.
PARITIES = 16
#: Pairs of lines of one key that are compared in one task, on average.
BLOCK_WEIGHT = 200_000
#: Rows broadcast at most; more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000
#: Documents that lose lines are broadcast if they are this few and lose this many lines at most (about 24 MB).
BROADCAST_DOCUMENTS, BROADCAST_LINES = 200_000, 2_000_000


def _side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast if it is small enough.  It must be stored, as it is counted."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: doc_id, its number from 0, text and hash."""
    # The outer form, as an inner one would split the text twice to drop empty arrays first.
    return (docs.select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("number", "line"))
            .where(F.ltrim("line", F.lit(" \t\n\x0b\f\r")) != "").withColumn("line_hash", F.xxhash64("line")))


def _starts(data: Column) -> Column:
    """Positions of all shingles in binary data; data shorter than a shingle is one."""
    return F.sequence(F.lit(1), F.greatest(F.lit(1), F.octet_length(data) - (SHINGLE - 1)))


def _shingle(data: Column, start: Column) -> Column:
    return F.xxhash64(F.substring(data, start, F.lit(SHINGLE)))


def _shingles(line: Column) -> Column:
    """Distinct hashes of a line's shingles."""
    # A lambda binds the line's bytes once, so they aren't copied anew for every shingle.
    return F.array_distinct(F.flatten(F.transform(F.array(line.cast("binary")), lambda data: F.transform(
        _starts(data), lambda k: _shingle(data, k)))))


def _least_hashes(lines: DataFrame, count: int) -> DataFrame:
    """The least of each of ``count`` hashes, m0 and on, over all shingles of every distinct line."""
    data, lanes = F.col("data"), 64 // HASH_BITS
    hashes = [F.xxhash64("h", F.lit(k)).alias(f"x{k}") for k in range(-(-count // lanes))]
    # Rows, not arrays, as only these run as generated code.
    return (lines.select("line_hash", F.col("line").cast("binary").alias("data"))
            .select("line_hash", "data", F.explode_outer(_starts(data)).alias("start"))
            .select("line_hash", _shingle(data, F.col("start")).alias("h")).select("line_hash", *hashes)
            .groupBy("line_hash").agg(*[
                F.min(F.shiftrightunsigned(f"x{k // lanes}", HASH_BITS * (k % lanes)).bitwiseAND((1 << HASH_BITS) - 1)).cast("int").alias(f"m{k}")
                for k in range(count)]))


def _long_keys(least: DataFrame, step: int) -> DataFrame:
    """Keys of the longer bands of one step, from the least hashes of lines: (line_hash, grp, key)."""
    keys = [F.xxhash64(F.lit(f"{step} {b}"), *[f"m{GRID * k + (b + step * k) % GRID}" for k in range(GRID)]) for b in range(GRID)]
    return least.select("line_hash", "grp", F.explode(F.array(*keys)).alias("key"))


def _with_bits(least: DataFrame) -> DataFrame:
    """The least hashes of lines, and a few bits of each as one column."""
    def packed(hashes: range) -> Column:
        """Four bits of each of these hashes, side by side."""
        return functools.reduce(Column.bitwiseOR, (F.shiftleft(F.col(f"m{k}").bitwiseAND(15).cast("long"), 4 * at) for at, k in enumerate(hashes)))

    half = HASHES // 2
    return least.select("*", F.struct(packed(range(half)).alias("low"), packed(range(half, HASHES)).alias("high")).alias("bits"))


def _with_keys(least: DataFrame) -> DataFrame:
    """Band keys and bits of lines from their least hashes."""
    keys = [F.xxhash64(F.lit(b), *[f"m{k}" for k in band]) for b, band in enumerate(BANDS)]
    return least.select("line_hash", "bits", F.array(*keys).alias("keys"))


def _signatures(lines: DataFrame) -> DataFrame:
    """Band keys and a few bits of each hash for every distinct line, from all its shingles."""
    return _with_keys(_with_bits(_least_hashes(lines, HASHES)))


def _alike(p: Column, q: Column, percent: int) -> Column:
    """Whether two sets of shingles have a Jaccard similarity of ``percent`` or more."""
    n, m = F.size(p), F.size(q)
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & ((100 + percent) * F.size(F.array_intersect(p, q)) >= percent * (n + m)))


def _differing(p: Column, q: Column) -> Column:
    """For how many hashes two signatures' bits differ."""
    def count(part: str) -> Column:
        bits = p[part].bitwiseXOR(q[part])
        pairs = bits.bitwiseOR(F.shiftright(bits, 1))
        return F.bit_count(pairs.bitwiseOR(F.shiftright(pairs, 2)).bitwiseAND(0x1111_1111_1111))

    return count("low") + count("high")


def _likely(pairs: DataFrame) -> DataFrame:
    """Distinct pairs (a, b, differ), the smaller hash first, of those (p, q) whose signatures differ little.  Both have line_hash and bits."""
    p, q = F.col("p"), F.col("q")
    return (pairs.where(_differing(p["bits"], q["bits"]) <= MOST_DIFFERENT)
            .select(F.least(p["line_hash"], q["line_hash"]).alias("a"), F.greatest(p["line_hash"], q["line_hash"]).alias("b"),
                    _differing(p["bits"], q["bits"]).alias("differ")).distinct())


def _parities(lines: DataFrame) -> DataFrame:
    """For every distinct line: the number of distinct shingles, and for each of 64 * PARITIES bins whether it holds an odd number of them."""
    shingles = lines.select("line_hash", F.explode(_shingles(F.col("line"))).alias("h"))
    odd = [F.expr(f"bit_xor(if((shiftrightunsigned(h, 6) & {PARITIES - 1}) = {k}, shiftleft(1L, cast(h & 63 AS int)), 0L))") for k in range(PARITIES)]
    return shingles.groupBy("line_hash").agg(F.count(F.lit(1)).alias("size"), *[o.alias(f"odd{k}") for k, o in enumerate(odd)]).select(
        "line_hash", F.struct("size", *[f"odd{k}" for k in range(PARITIES)]).alias("sketch"))


def _may_be_alike(p: Column, q: Column, percent: int) -> Column:
    """False if the parities of two lines rule out a similarity of ``percent``.

    Two sets differ in at least as many shingles as bins have another parity, so no similar pair is lost.
    """
    differ = functools.reduce(Column.__add__, (F.bit_count(p[f"odd{k}"].bitwiseXOR(q[f"odd{k}"])) for k in range(PARITIES)))
    return (100 + percent) * differ <= (100 - percent) * (p["size"] + q["size"])


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets of shingles are similar."""
    compared = pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
    return (compared.select("a", "b", F.array(F.struct(_shingles(F.col("x")).alias("p"), _shingles(F.col("y")).alias("q"))).alias("both"))
            .where(F.exists("both", lambda s: _alike(s["p"], s["q"], percent))).select("a", "b"))


def _with_group(lines: DataFrame, groups: DataFrame, column: str, name: str) -> DataFrame:
    """``lines`` with the group of the line in ``column``, which is the line itself if it has none."""
    found = groups.select(F.col("node").alias(column), F.col("component").alias("found"))
    return lines.join(found, column, "left").withColumn(name, F.coalesce("found", column)).drop("found")


def _joined(pairs: DataFrame, lines: DataFrame, groups: DataFrame | None, percent: int) -> DataFrame:
    """Groups after all similar ones of the stored pairs (a, b, differ) are linked.

    Each line is first compared with the one whose signature is most like its own.  That completes most groups, and
    only pairs between different groups are left to compare.
    """
    wanted = materialize(pairs.select(F.explode(F.array("a", "b")).alias("line_hash")).distinct(), "wanted")
    texts = materialize(lines.join(_side(wanted), "line_hash", "left_semi").groupBy("line_hash").agg(F.min("line").alias("line")), "lines")
    ends = pairs.select("a", "b", "differ").union(pairs.select("b", "a", "differ"))
    nearest = (ends.groupBy("a").agg(F.min(F.struct("differ", "b")).alias("near"))
               .select(F.least("a", "near.b").alias("a"), F.greatest("a", "near.b").alias("b")).distinct())
    links = _confirmed(nearest, texts, percent)
    groups = connected_components(groups.union(links) if groups else links)
    apart = _with_group(_with_group(pairs.join(nearest, ["a", "b"], "left_anti"), groups, "a", "grp_a"), groups, "b", "grp_b")
    more = materialize(_confirmed(apart.where("grp_a <> grp_b").select("a", "b"), texts, percent), "links")
    return groups if more.isEmpty() else connected_components(groups.union(more))


def _pairs_between_groups(members: DataFrame) -> DataFrame:
    """Pairs (p, q) of lines of one key and different groups.  ``members`` is a stored table of key, line_hash, grp and what else is compared.

    Lines of a key's largest group are met by the others only, so a large group costs no pairs of its own.  The others are
    dealt to parts, and each part meets all lines of the key.
    """
    sizes = members.groupBy("key", "grp").agg(F.count(F.lit(1)).alias("n"))
    largest = (sizes.groupBy("key").agg(F.max(F.struct("n", "grp")).alias("most"), F.sum("n").alias("n")).where("most.n < n")
               .select("key", F.col("most.grp").alias("main"), F.ceil((F.col("n") - F.col("most.n")) * F.col("n") / BLOCK_WEIGHT).alias("parts")))
    mixed = members.join(largest, "key").select("key", "main", "parts", F.struct(*[c for c in members.columns if c != "key"]).alias("p"))
    others = mixed.where("p.grp <> main").select("key", F.pmod(F.xxhash64("p.line_hash"), F.col("parts")).alias("part"), "p")
    all_ = mixed.select("key", "main", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.col("p").alias("q"))
    return others.join(all_, ["key", "part"]).where("p.grp <> q.grp AND (q.grp = main OR p.line_hash < q.line_hash)")


@releases_tables
def similar_lines(lines: DataFrame, percent: int = 80) -> DataFrame:
    """Groups (node, component) of distinct lines, by hash, that links of Jaccard similarity ``percent`` or more join.

    ``lines`` has columns line and line_hash.  Lines that share a band key are compared, but in a crowded key
    only with the two of smallest and largest hash.  Where a crowded key still spans several groups, its
    lines are given longer bands, and those that share one are compared unless they are in one group.
    """
    # The hashes take far less room than the keys made of them.
    signatures = _with_keys(materialize(_with_bits(_least_hashes(lines, HASHES)), "signatures"))
    bits = signatures.select("line_hash", "bits")
    same = Window.partitionBy("key")
    least, most = (f("line_hash").over(same) for f in (F.min, F.max))

    def meetings(first: int) -> DataFrame:
        """Lines that share the keys of a third of the bands."""
        bands = signatures.select("line_hash", F.explode(F.slice("keys", first + 1, len(BANDS) // 3)).alias("key"))
        return (bands.select("*", least.alias("low"), most.alias("high"), F.count(F.lit(1)).over(same).alias("n")).where("low <> high")
                .select("key", "line_hash", (F.col("n") > CROWD).alias("crowded"), F.expr("line_hash IN (low, high)").alias("end")))

    # One third after the other, as the keys of all lines take more room than the lines' signatures.
    met = functools.reduce(DataFrame.union, [materialize(meetings(k), "met") for k in range(0, len(BANDS), len(BANDS) // 3)])
    line, crowded = F.struct("line_hash", "bits"), met.where("crowded")
    few = met.where("NOT crowded").select("key", "line_hash").join(bits, "line_hash")
    together = few.select("key", line.alias("p")).join(few.select("key", line.alias("q")), "key").where("p.line_hash < q.line_hash")
    ends = crowded.where("end").join(bits, "line_hash").select("key", line.alias("q"))
    with_ends = crowded.join(bits, "line_hash").select("key", line.alias("p")).join(ends, "key").where("p.line_hash <> q.line_hash")
    groups = _joined(materialize(_likely(together.select("p", "q").union(with_ends.select("p", "q"))), "pairs"), lines, None, percent)

    placed = materialize(_with_group(crowded.select("key", "line_hash"), groups, "line_hash", "grp"), "crowded")
    mixed = placed.groupBy("key").agg(F.min("grp").alias("least"), F.max("grp").alias("most")).where("least <> most").select("key")
    again = materialize(placed.join(mixed, "key").select("line_hash", "grp").distinct(), "again")
    if again.isEmpty():
        return groups
    texts = materialize(lines.join(_side(again), "line_hash", "left_semi").groupBy("line_hash").agg(F.min("line").alias("line")), "texts")
    hashes = materialize(_least_hashes(texts, GRID * GRID).join(_side(again), "line_hash"), "hashes")

    def spread(steps: range) -> DataFrame:
        """Lines of different groups that share the keys of these steps."""
        keys = functools.reduce(DataFrame.union, [_long_keys(hashes, step) for step in steps])
        return (keys.select("*", F.min("grp").over(same).alias("least"), F.max("grp").over(same).alias("most"))
                .where("least <> most").select("key", "line_hash", "grp"))

    meeting = functools.reduce(DataFrame.union, [materialize(spread(range(k, min(k + 3, STEPS))), "spread") for k in range(0, STEPS, 3)])
    compared = meeting.select("line_hash").distinct()
    sketches = _parities(texts.join(compared, "line_hash", "left_semi")).join(bits, "line_hash")
    members = materialize(meeting.join(sketches, "line_hash"), "members")
    # Most pairs of a large family are ruled out where they meet, so they never become rows.
    likely = _pairs_between_groups(members).where(_may_be_alike(F.col("p.sketch"), F.col("q.sketch"), percent))
    return _joined(materialize(_likely(likely), "pairs"), texts, groups, percent)


@releases_tables
def repeated_lines(source: DataFrame, percent: int) -> DataFrame:
    """Numbers of the lines that each document (doc_id, text) loses: (id, removed)."""
    lines = _lines(source)
    places = materialize(lines.select("doc_id", "number", "line_hash"), "places")
    groups = similar_lines(lines.select("line", "line_hash"), percent)
    first = places.groupBy("line_hash").agg(F.min(F.struct("doc_id", "number")).alias("first"), F.count(F.lit(1)).alias("times"))
    grouped = first.join(groups, F.col("line_hash") == F.col("node"), "left").withColumn("grp", F.coalesce("component", "line_hash"))
    kept = grouped.groupBy("grp").agg(F.min("first").alias("kept"), F.sum("times").alias("times")).where("times > 1")
    repeated = grouped.select("line_hash", "grp").join(kept, "grp").select("line_hash", "kept")
    return (places.join(repeated, "line_hash").where(F.struct("doc_id", "number") != F.col("kept"))
            .groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("number").alias("removed")))


def dedupe_lines(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep one line of each group of equal or similar lines over all documents.

    Returns the columns of ``docs`` with the text shortened, and lines_removed.
    The line in the document of smallest id stays, and there the first one.
    Blank lines stay where they are.  A null text stays null, and a document that loses
    all lines has an empty text.  Rows with the same id count as the same document.  A column lines_removed
    of the input is replaced.
    """
    removed = repeated_lines(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), percent).toDF("__removed_id", "__removed")
    size = removed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("__removed")), F.lit(0))).first()
    if size[0] <= BROADCAST_DOCUMENTS and size[1] <= BROADCAST_LINES:
        removed = F.broadcast(removed)
    split = F.split(docs[text_col], "\n")
    left = F.sort_array(F.array_except(F.sequence(F.lit(0), F.size(split) - 1), F.col("__removed")))
    text = F.when(F.col("__removed").isNull(), docs[text_col]).otherwise(
        F.element_at(F.transform(F.array(split), lambda parts: F.array_join(F.transform(left, lambda k: F.get(parts, k)), "\n")), 1))
    return (docs.join(removed, docs[id_col] == F.col("__removed_id"), "left")
            .select(*[text.alias(c) if c == text_col else docs[c] for c in docs.columns if c != "lines_removed"],
                    F.coalesce(F.size("__removed"), F.lit(0)).alias("lines_removed")))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents with each repeated or nearly repeated line kept once."""
    return dedupe_lines(spark.read.parquet(table_path(base, "documents")).select("doc_id", "text"))
