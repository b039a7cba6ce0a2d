"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A trigram's vector is the
product of its letters' vectors, each permuted by its place.  A text's vector
is the sum over its trigrams, and a language's prototype the sum over its
texts.  The prototype with the highest cosine names a text's language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tabprep.llm.tokens import text_slices
from tabprep.session import table_path

DIMENSIONS = 1024
UNKNOWN = "und"
#: Trigram vectors held at a time.
TRIGRAMS = 4096
#: Cells of the table of texts by trigrams; more texts are taken in parts.
CELLS = 2_000_000

_SYMBOLS = 128
_vectors: list[np.ndarray] = []
_symbols: list[np.ndarray] = []


def _letter_vectors() -> list[np.ndarray]:
    """The letters' vectors as permuted for the first, second and third place of a trigram."""
    if not _vectors:
        base = np.random.default_rng(20).choice(np.array([-1, 1], np.int8), (_SYMBOLS, DIMENSIONS))
        _vectors.extend(np.roll(base, shift, axis=1) for shift in (2, 1, 0))
    return _vectors


def _symbol_table() -> np.ndarray:
    """A symbol for each code point: 0 for all that are no letters, own symbols for Latin letters; others share."""
    if not _symbols:
        table = np.zeros(0x110000, np.uint8)
        for code in range(0x110000):
            if chr(code).isalpha():
                table[code] = (code - 0x60 if 0x61 <= code <= 0x7A else code - 0xDF + 27 if 0xDF <= code <= 0xFF
                               else 60 + code % (_SYMBOLS - 60))
        _symbols.append(table)
    return _symbols[0]


def _trigrams(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' trigrams as codes, and the text of each; a run of other characters is one word boundary."""
    lower = [(text or "").lower() for text in texts]
    codes = np.frombuffer((" " + " ".join(lower) + " ").encode("utf-32-le", "replace"), np.uint32)
    symbols = _symbol_table()[codes]
    owner = np.repeat(np.arange(len(texts)), np.fromiter((len(t) + 1 for t in lower), np.int64, len(lower)))
    kept = np.flatnonzero((symbols[1:] > 0) | (symbols[:-1] > 0)) + 1
    symbols, owner = np.concatenate([[0], symbols[kept]]).astype(np.int64), np.concatenate([[0], owner[kept - 1]])
    grams = symbols[:-2] << 14 | symbols[1:-1] << 7 | symbols[2:]
    inside = symbols[1:-1] > 0
    return grams[inside], owner[1:-1][inside]


def text_vectors(texts: list[str | None], group: np.ndarray | None = None, groups: int = 0) -> np.ndarray:
    """The vector of each text, or of each group of texts; a text without letters has the zero vector."""
    grams, owner = _trigrams(texts)
    if group is not None:
        owner = group[owner]
    rows = groups if group is not None else len(texts)
    present = np.flatnonzero(np.bincount(grams, minlength=1))
    if group is None and rows > 1 and rows * len(present) > CELLS:
        return np.concatenate([text_vectors(texts[:rows // 2]), text_vectors(texts[rows // 2:])])
    place = np.zeros(present[-1] + 1 if len(present) else 1, np.int64)
    place[present] = np.arange(len(present))
    counts = np.bincount(owner * max(1, len(present)) + place[grams], minlength=rows * len(present))
    counts = counts.reshape(rows, len(present)).astype(np.float32)
    first, second, third = _letter_vectors()
    out = np.zeros((rows, DIMENSIONS), np.float32)
    for k in range(0, len(present), TRIGRAMS):
        part = present[k:k + TRIGRAMS]
        out += counts[:, k:k + TRIGRAMS] @ (first[part >> 14] * second[part >> 7 & 127] * third[part & 127]).astype(np.float32)
    return out


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One sum of vectors per language in each partition."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column(1).to_pylist()
        for first, texts in text_slices(batch.column(0)):
            names, group = np.unique(np.array(langs[first:first + len(texts)], object), return_inverse=True)
            for name, vector in zip(names, text_vectors(texts, group, len(names))):
                sums[name] = sums.get(name, 0) + vector.astype(np.float64)
    yield pa.RecordBatch.from_pydict({"lang": pa.array(list(sums), pa.string()),
                                      "bundle": pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))})


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A unit prototype for every language of ``labelled``.

    Every labelled text counts.  Rows without a text or language are passed
    over.  Only one vector per language comes to the driver.
    """
    sums = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
            .mapInArrow(_bundle, "lang string, bundle array<double>")
            .select("lang", F.posexplode("bundle").alias("place", "value"))
            .groupBy("lang", "place").agg(F.sum("value").alias("value"))
            .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("bundle")))
    out = {}
    for row in sums.orderBy("lang").collect():
        vector = np.array([value for _, value in row.bundle])
        if vector.any():
            out[row.lang] = vector / np.linalg.norm(vector)
    return out


def predict_language(docs: DataFrame, prototypes: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add lang_pred and score, the cosine with the language's prototype (0 at least).

    A text that is null or has no letters is ``und`` with score 0, as is every text
    if no language was learned.  A tie goes to the language that sorts first.
    """
    names = np.array([*prototypes, UNKNOWN], object)
    matrix = np.array([*prototypes.values(), np.zeros(DIMENSIONS)], np.float32).T

    @arrow_udf("lang_pred string, score double")
    def predict(column: pa.Array) -> pa.Array:
        best, scores = [], []
        for _, texts in text_slices(column):
            vectors = text_vectors(texts)
            lengths = np.linalg.norm(vectors, axis=1)
            cosines = vectors @ matrix / np.maximum(lengths, 1e-9)[:, None]
            cosines[:, -1] = -2
            cosines[lengths == 0, -1] = 2
            best.append(cosines.argmax(axis=1))
            scores.append(np.where(lengths == 0, 0, cosines.max(axis=1)))
        best, scores = np.concatenate([*best, np.zeros(0, int)]), np.concatenate([*scores, np.zeros(0)])
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(np.clip(scores, 0, 1), pa.float64())],
                                          ["lang_pred", "score"])

    found = docs.withColumn("__found", predict(F.col(text_col)))
    return found.withColumns({"lang_pred": F.col("__found.lang_pred"), "score": F.col("__found.score")}).drop("__found")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from three quarters of them and marked where held out."""
    docs = spark.read.parquet(table_path(base, "documents")).select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    prototypes = learn_languages(docs.where("not held_out"))
    return predict_language(docs.drop("lang"), prototypes).select("doc_id", "held_out", "lang_pred", "score")
