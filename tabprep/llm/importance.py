"""Selection of documents that resemble a target text collection, by importance resampling.

Runs of words are counted in hashed buckets, in all documents and in the
target.  A document's weight is the mean log ratio of its runs' frequencies;
Gumbel noise turns the highest scores into a sample without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.substring_crc import append_byte, prefix_remainders, substring_crcs
from tabprep.llm.words import blocks, text_bytes
from tabprep.session import materialize, table_path

_SPACE = 0x20
#: Each byte as it enters the scan: letters in lower case, digits and all bytes beyond ASCII as they are, others a space.
_NORMAL = np.full(256, _SPACE, np.uint8)
for _first, _last in ((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF)):
    _NORMAL[_first:_last + 1] = np.arange(_first, _last + 1)
_NORMAL[0x41:0x5B] = _NORMAL[0x61:0x7B]


def run_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Buckets of all runs of 1 to ``longest`` words, for some texts at a time.

    Yields the n + 1 offsets that divide the words by text, and per length of run an array with the
    bucket of the run that begins at each word, or -1 where the text ends before the run does.
    """
    data, bounds = text_bytes(texts)
    for first, last in blocks(bounds):
        sizes = np.diff(bounds[first:last + 1])
        ends = np.cumsum(sizes + 1)
        spaced = np.full(ends[-1], _SPACE, np.uint8)  # every text ends with a space of its own
        spaced[np.arange(sizes.sum()) + np.repeat(np.arange(len(sizes)), sizes)] = _NORMAL[data[bounds[first]:bounds[last]]]
        keep = spaced != _SPACE
        keep[1:] |= keep[:-1]
        word_ends = np.flatnonzero(keep & (spaced == _SPACE))
        by_text = np.concatenate([[0], np.searchsorted(word_ends, ends)])
        scanned = spaced[keep]
        stops = np.flatnonzero(scanned == _SPACE)
        count = len(stops)
        if not count:
            yield by_text, [np.zeros(0, np.int64)] * longest
            continue
        after = prefix_remainders(scanned, stops)
        before = np.concatenate([np.zeros(1, np.uint32), append_byte(after[:-1], _SPACE)])
        starts = np.concatenate([[0], stops[:-1] + 1])
        limit = np.repeat(by_text[1:], np.diff(by_text))
        found = []
        for length in range(1, longest + 1):
            out = np.full(count, -1, np.int64)
            run = np.flatnonzero(np.arange(count) + length <= limit)
            final = run + length - 1
            out[run] = substring_crcs(before[run], after[final], stops[final] - starts[run]) % buckets
            found.append(out)
        yield by_text, found


def _counts(longest: int, buckets: int):
    """Runs per bucket over a whole partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, found in run_buckets(batch.column(0), longest, buckets):
                for at in found:
                    total += np.bincount(at[at >= 0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "runs"])
    return run


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Number of runs in each bucket over all rows of the one text column ``texts``."""
    found = texts.mapInArrow(_counts(longest, buckets), "bucket long, runs long").groupBy("bucket").agg(F.sum("runs").alias("runs"))
    out = np.zeros(buckets, np.int64)
    for row in found.collect():  # one row per bucket at most
        out[row.bucket] = row.runs
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed frequency in the target to that in the source."""
    n, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([floor(1000 * log((t + 1.0) * (all_source + n) / ((s + 1.0) * (all_target + n))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weights(gains: np.ndarray, longest: int):
    """Per document: id, words, runs and the floored mean gain of its runs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        padded = np.append(gains, 0)  # -1 marks a run that isn't there
        for batch in batches:
            words, runs, sums = [], [], []
            for by_text, found in run_buckets(batch.column(1), longest, len(gains)):
                totals = [np.concatenate([[0], np.cumsum(padded[at])]) for at in found]
                held = np.diff(by_text)
                words.append(held)
                runs.append(sum(np.maximum(held - k, 0) for k in range(longest)))
                sums.append(sum(np.diff(t[by_text]) for t in totals))
            words, runs, sums = (np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (words, runs, sums))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(words), pa.array(runs), pa.array(sums // np.maximum(runs, 1))],
                ["doc_id", "words", "n_features", "weight"])
    return run


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents so that their words resemble the texts of ``target``.

    Returns (doc_id, n_features, weight, score, rank) for every row of ``docs``; rank is null for rows
    that aren't drawn.  Only documents with ``least_words`` words or more are drawn, and the share is of their number.
    Words are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case.
    A null text has no words, and a document without words weighs 0.  Score ties go to the smaller id,
    a null id before all others.  Rows with the same id get the same noise, and each counts.

    Two passes read the texts: one counts, one weighs.  The driver sees a number per bucket and per
    distinct score, and both are bounded: scores are whole thousandths of logarithms.
    """
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    gains = bucket_gains(bucket_counts(source.select("text"), longest, buckets),
                         bucket_counts(target.select(text_col), longest, buckets))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((draw.cast("double") + 0.5) / 4294967296.0)))
    scored = materialize(
        source.mapInArrow(_weights(gains, longest), "doc_id long, words long, n_features long, weight long")
        .select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("words") >= least_words).alias("eligible")), "scored")

    levels = sorted(scored.where("eligible").groupBy("score").count().collect(), reverse=True)
    above = [0, *accumulate(n for _, n in levels)]
    drawn = percent * above[-1] // 100
    table = docs.sparkSession.createDataFrame([(score, n) for (score, _), n in zip(levels, above) if n < drawn], "score long, above long")
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", "eligible").orderBy("doc_id"))
    return (scored.join(F.broadcast(table), "score", "left").withColumn("place", place)
            .select("doc_id", "n_features", "weight", "score", F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place")).cast("long").alias("rank")))


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """A quarter of all documents of 20 words or more, drawn to resemble the benchmark texts."""
    return resample(spark.read.parquet(table_path(base, "documents")), spark.read.parquet(table_path(base, "benchmark")))
