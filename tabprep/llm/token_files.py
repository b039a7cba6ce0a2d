"""Token ids in files of directly addressable codes.

An id is split into 8-bit chunks.  Level 0 holds the lowest chunk of every
id and a bitmap that tells which ids go on; the next level holds the next
chunk of those only, and so on.  A directory of ranks, the number of set bits before each
block of 512, leads from a position in one level to its position in the
next.  Any token is read with a few small reads, without decoding a block.

Layout (all little-endian): ``TOKDAC01``, the number of documents, tokens and
levels as int64, then for each section its length in bytes as int64, then the
sections: document ids, document bounds, and per level chunks, bitmap, ranks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabprep.llm.files import locate, new_file
from tabprep.llm.tokens import encoder, text_slices
from tabprep.session import materialize, scratch_path, table_path

MAGIC = b"TOKDAC01"
#: Bits between two entries of a rank directory.
RANK_BLOCK = 512
#: Tokens in a file at most, but for a longer single document.
FILE_TOKENS = 4_000_000


def write_tokens(path: str, docs: np.ndarray, bounds: np.ndarray, ids: np.ndarray) -> None:
    """Write documents' ids; ``bounds`` are the n + 1 offsets that divide ``ids`` by document."""
    sections = [docs.astype("<i8"), bounds.astype("<i8")]
    levels, rest = 0, ids.astype(np.uint32)
    while levels == 0 or len(rest):
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK)) if len(more) else np.zeros(0, np.int64)
        sections += [rest.astype(np.uint8), bits, np.concatenate([[0], np.cumsum(counts)]).astype("<i8")]
        rest = rest[more] >> np.uint32(8)
        levels += 1
    store, name = locate(path)
    with store.open_output_stream(name) as out:
        out.write(MAGIC + np.array([len(docs), len(ids), levels, *(s.nbytes for s in sections)], "<i8").tobytes())
        for section in sections:
            out.write(section.tobytes())


class TokenFile:
    """Reads a token file: single tokens, ranges and documents by position."""

    def __init__(self, path: str) -> None:
        store, name = locate(path)
        self._file = store.open_input_file(name)
        if self._file.read_at(8, 0) != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.documents, self.tokens, self._levels = np.frombuffer(self._file.read_at(24, 8), "<i8").tolist()
        sizes = np.frombuffer(self._file.read_at(8 * (2 + 3 * self._levels), 32), "<i8")
        self._at = 32 + sizes.nbytes + np.concatenate([[0], np.cumsum(sizes)])

    def _section(self, k: int, dtype: str, first: int = 0, count: int | None = None) -> np.ndarray:
        width = np.dtype(dtype).itemsize
        end = self._at[k + 1] if count is None else min(self._at[k + 1], self._at[k] + (first + count) * width)
        start = self._at[k] + first * width
        return np.frombuffer(self._file.read_at(int(max(0, end - start)), int(start)), dtype)

    def doc_ids(self) -> np.ndarray:
        return self._section(0, "<i8")

    def bounds(self) -> np.ndarray:
        return self._section(1, "<i8")

    def read(self, first: int, count: int) -> np.ndarray:
        """The ids at positions ``first`` to ``first + count``."""
        count = max(0, min(count, self.tokens - first))
        out = np.zeros(count, np.uint32)
        where = np.arange(count)
        for level in range(self._levels):
            if not count:
                break
            chunks = self._section(2 + 3 * level, "u1", first, count)
            block = first // RANK_BLOCK
            start = block * RANK_BLOCK
            packed = self._section(3 + 3 * level, "u1", start // 8, (first + count - start + 7) // 8)
            bits = np.unpackbits(packed, count=first + count - start, bitorder="little").astype(bool)
            rank = int(self._section(4 + 3 * level, "<i8", block, 1)[0]) + int(bits[:first - start].sum())
            out[where] |= chunks.astype(np.uint32) << np.uint32(8 * level)
            where = where[bits[first - start:]]
            first, count = rank, len(where)
        return out

    def __getitem__(self, position: int) -> int:
        if not 0 <= position < self.tokens:
            raise IndexError(position)
        return int(self.read(position, 1)[0])

    def close(self) -> None:
        self._file.close()


def _write(tokenizer: str, end: int, folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(tokenizer)
        docs: list[int] = []
        ids: list[np.ndarray] = []
        lengths: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            path = new_file(folder, ".tok")
            bounds = np.concatenate([[0], np.cumsum(np.concatenate(lengths))])
            write_tokens(path, np.array(docs), bounds, np.concatenate(ids))
            row = {"path": [path], "first_id": [docs[0]], "documents": [len(docs)], "tokens": [int(bounds[-1])]}
            for kept in (docs, ids, lengths):
                kept.clear()
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            names = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1)):
                found, bounds = tokens.encode(texts, end)
                docs += names[first:first + len(texts)]
                ids.append(found.astype(np.uint32))
                lengths.append(np.diff(bounds))
                if sum(map(len, ids)) >= FILE_TOKENS:
                    yield flush()
        if docs:
            yield flush()
    return run


def write_token_files(docs: DataFrame, tokenizer: str, end: int = 1, folder: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write all documents' ids to token files in ascending order of their ids.

    Returns the table of files: path, first_id, documents, tokens and start
    (tokens in all files before).  ``folder`` is a shared folder; by default
    a new one under the session's checkpoint folder.  ``end`` follows each document, so a
    null or empty text has one token.  Document ids must be distinct and not null.
    """
    folder = folder or scratch_path(docs.sparkSession, "tokens")
    store, path = locate(folder)
    store.create_dir(path, recursive=True)
    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("id").sortWithinPartitions("id"))
    files = materialize(ordered.mapInArrow(_write(tokenizer, end, folder),
                                           "path string, first_id long, documents long, tokens long"), "token-files")
    # One row per file, so this running total stays small.
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("long")))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            source = TokenFile(path)
            docs, bounds = source.doc_ids(), source.bounds()
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + 500_000, "right")) - 1)
                last = min(last, len(docs))
                cut = bounds[first:last + 1]
                ids = source.read(int(cut[0]), int(cut[-1] - cut[0])).astype("<u4")
                ends = ((cut - cut[0]) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(docs[first:last]), pa.array(start + cut[:-1]), pa.array(np.diff(cut)),
                     pa.BinaryArray.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(ends), pa.py_buffer(ids)])],
                    ["doc_id", "start", "n_tokens", "ids"])
                first = last
            source.close()


def read_token_files(files: DataFrame) -> DataFrame:
    """Read token files back: doc_id, start (tokens of all documents before), n_tokens and ids (binary, unsigned 32-bit)."""
    count = max(1, files.count())
    return files.select("path", "start").repartition(count).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids binary")


def token_file_documents(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the word-level token ids of all documents to files, and read each document's span and checksum back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(spark.read.parquet(table_path(base, "documents")), path)
    return read_token_files(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
