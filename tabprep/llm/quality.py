"""Quality classifier: histogram gradient-boosted trees over statistics of a document's text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tabprep.llm.words import blocks, text_bytes, word_hashes
from tabprep.session import table_path

FEATURES = ("log_words", "word_length", "upper", "digits", "exclamations", "stops", "symbols", "other_bytes",
            "distinct_words", "top_word", "repeated_next", "line_length", "distinct_lines")
#: Labelled documents that a model is fitted on at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000

_UPPER, _DIGIT, _EXCLAIM, _STOP, _SYMBOL, _OTHER, _BREAK = range(1, 8)
_KINDS = np.zeros(256, np.uint8)
for _kind, _chars in ((_UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (_DIGIT, b"0123456789"), (_EXCLAIM, b"!?"),
                      (_STOP, b".,;:'\"()-"), (_SYMBOL, b"#$%&*+/<=>@[\\]^_`{|}~"), (_BREAK, b"\n")):
    _KINDS[list(_chars)] = _kind
_KINDS[128:] = _OTHER


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of FEATURES per text; an empty or null text has zeros."""
    data, bounds = text_bytes(texts)
    out = [np.zeros((0, len(FEATURES)), np.float32)]
    for first, last in blocks(bounds):
        cut = bounds[first:last + 1] - bounds[first]
        part = data[bounds[first]:bounds[last]]
        sizes = np.maximum(np.diff(cut), 1)
        kinds = _KINDS[part]
        words, by_text = word_hashes(part, cut)
        rows = np.zeros((last - first, len(FEATURES)), np.float32)
        counts = np.diff(by_text)
        rows[:, 0] = np.log1p(counts)
        rows[:, 1] = np.diff(cut) / np.maximum(counts, 1)
        for k, kind in enumerate((_UPPER, _DIGIT, _EXCLAIM, _STOP, _SYMBOL, _OTHER)):
            before = np.concatenate([[0], np.cumsum(kinds == kind)])
            rows[:, 2 + k] = (before[cut[1:]] - before[cut[:-1]]) / sizes
        same_next = np.concatenate([[0], np.cumsum(words[1:] == words[:-1]), [0]])
        for k, (a, b) in enumerate(zip(by_text[:-1].tolist(), by_text[1:].tolist())):
            if b > a:
                _, often = np.unique(words[a:b], return_counts=True)
                # Long texts repeat more words; the root makes texts of all lengths comparable.
                rows[k, 8] = len(often) / (b - a) ** 0.8
                rows[k, 9] = often.max() / (b - a)
                rows[k, 10] = (same_next[b - 1] - same_next[a]) / (b - a)
        breaks = np.flatnonzero(kinds == _BREAK)
        by_line = np.searchsorted(breaks, cut)
        rows[:, 11] = np.log1p(sizes / (np.diff(by_line) + 1))
        for k in np.flatnonzero(np.diff(by_line)):
            lines = part[cut[k]:cut[k + 1]].tobytes().split(b"\n")
            rows[k, 12] = 1 - len(set(lines)) / len(lines)
        rows[np.diff(cut) == 0] = 0
        out.append(rows)
    return np.concatenate(out)


@dataclass
class BoostedTrees:
    """Complete binary trees of one depth in flat arrays: children of node i are 2i + 1 and 2i + 2."""

    base: float
    feature: np.ndarray  #: trees x inner nodes
    threshold: np.ndarray  #: trees x inner nodes; values above go right
    value: np.ndarray  #: trees x leaves

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 per row."""
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
              bins: int = 64, smoothing: float = 5.0) -> BoostedTrees:
    """Fit trees to labels 0 and 1 by Newton boosting on histograms of binned features.

    Without rows every score is 0.5.
    """
    rate0 = (y.sum() + 0.5) / (len(y) + 1)
    inner, count = 2 ** depth - 1, x.shape[1]
    model = BoostedTrees(float(np.log(rate0 / (1 - rate0))), np.zeros((trees, inner), np.int64),
                         np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    if not len(y):
        return model
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(count)]
    binned = np.stack([np.searchsorted(e, x[:, f], "left") for f, e in enumerate(edges)], axis=1)
    slots = binned + bins * np.arange(count)
    total = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for level in range(depth):
            start, width = 2 ** level - 1, 2 ** level
            at = ((node - start)[:, None] * (count * bins) + slots).ravel()
            g, h = (np.bincount(at, np.repeat(v, count), width * count * bins).reshape(width, count, bins).cumsum(axis=2)
                    for v in (slope, curve))
            gain = (g ** 2 / (h + smoothing) + (g[..., -1:] - g) ** 2 / (h[..., -1:] - h + smoothing)
                    - g[..., -1:] ** 2 / (h[..., -1:] + smoothing))
            for f, e in enumerate(edges):
                gain[:, f, len(e):] = 0
            best = gain.reshape(width, -1).argmax(axis=1)
            for k, cut in enumerate(best):
                f, b = divmod(int(cut), bins)
                if gain[k, f, b] > 1e-6:
                    model.feature[t, start + k], model.threshold[t, start + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.feature[t, node]] > model.threshold[t, node])
        leaf = node - inner
        g, h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, curve, inner + 1)
        model.value[t] = rate * g / (h + smoothing)
        total += model.value[t, leaf]
    return model


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_statistics(batch.column(0))
        yield pa.RecordBatch.from_pydict({"x": pa.array(list(rows), pa.list_(pa.float32())), "y": batch.column(1).cast(pa.int32())})


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> BoostedTrees:
    """Fit the classifier on labelled documents.

    At most ``max_rows`` labels are used, those whose ids have the smallest
    hashes; this bounds what is broadcast and what comes to the driver.
    Labels other than 0 and 1, and those without a document, are passed over.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("label_id"), F.col(label_col).alias("y"))
              .orderBy(F.xxhash64("label_id"), "label_id", "y").limit(max_rows))
    rows = (docs.select(F.col(id_col).alias("label_id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "label_id")
            .select("text", "y").mapInArrow(_statistics, "x array<float>, y int").toPandas())
    x = np.array(rows["x"].tolist(), np.float32).reshape(-1, len(FEATURES))
    y = rows["y"].to_numpy(float)
    order = np.lexsort((y, *x.T))  # rows arrive in any order; sums shouldn't depend on it
    return fit_trees(x[order], y[order])


def quality_score(model: BoostedTrees):
    """A column function: the probability from 0 to 1 that a text has label 1, for null and empty texts too."""
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(text_statistics(texts)), pa.float64())
    return score


def held_out(id_col: str = "doc_id"):
    """A fifth of all documents, by a checksum of their ids, from which labels are never learned."""
    return F.crc32(F.col(id_col).cast("string")) % 5 == 0


def document_quality(spark: SparkSession, base: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document by a classifier learned from the labels that aren't held out."""
    docs = spark.read.parquet(table_path(base, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(base, "labels"))
    score = quality_score(fit_quality(docs, labels.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
