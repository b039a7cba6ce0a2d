"""Packing of tokenised documents into training sequences of one length with balanced cost."""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tokens import encoder, text_slices
from tabprep.session import table_path

#: Attention cost of a pair of tokens in one piece, relative to the linear cost of a token.
PAIR_COST = 1 / 2048
#: Text bytes packed together, which bounds a task's memory.
WINDOW_BYTES = 1_500_000

_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def balanced(lengths: list[int], size: int) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Fill sequences of ``size`` tokens exactly with documents of the given lengths.

    Returns the sequences and the rest, which has fewer than ``size`` tokens,
    as lists of (document, start, length).  Whole sequences are cut off long
    documents first.  What remains goes, longest first, to the sequence of the lowest cost that has
    room for it; where none has, it is cut to fill the cheapest one.
    """
    full = [[(k, at, size)] for k, n in enumerate(lengths) for at in range(0, n - size + 1, size)]
    pieces = sorted(((n % size, k) for k, n in enumerate(lengths) if n % size), key=lambda p: (-p[0], p[1]))
    count = sum(n for n, _ in pieces) // size
    sequences: list[list[tuple[int, int, int]]] = [[] for _ in range(count)]
    room = [size] * count
    order = [(0.0, s) for s in range(count)]  # a heap by cost of the sequences with room
    rest = []
    for n, k in pieces:
        at = lengths[k] - n
        while n and order:
            passed = []
            while order and room[order[0][1]] < n:
                passed.append(heapq.heappop(order))
            cost, s = heapq.heappop(order) if order else passed.pop(0)
            part = min(n, room[s])
            sequences[s].append((k, at, part))
            room[s], at, n = room[s] - part, at + part, n - part
            if room[s]:
                passed.append((cost + part + PAIR_COST * part * part, s))
            for entry in passed:
                heapq.heappush(order, entry)
        if n:
            rest.append((k, at, n))
    return full + sequences, rest


def _pack(path: str, size: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = encoder(path)
        number = TaskContext.get().partitionId() << 36
        #: Pieces not yet in a sequence: document, its start and ids, and the document's length.
        open_pieces: list[tuple[int, int, np.ndarray, int]] = []

        def rows(sequences) -> pa.RecordBatch:
            nonlocal number
            out: list[list] = [[] for _ in range(7)]
            for sequence in sequences:
                offset = 0
                for k, at, n in sequence:
                    doc, start, ids, total = open_pieces[k]
                    for column, value in zip(out, (doc, start + at, n, total, number, offset, ids[at:at + n].tobytes())):
                        column.append(value)
                    offset += n
                number += 1
            return pa.RecordBatch.from_arrays(
                [*(pa.array(c, pa.int64()) for c in out[:6]), pa.array(out[6], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        for batch in batches:
            docs = batch.column(0).to_pylist()
            for first, texts in text_slices(batch.column(1), WINDOW_BYTES):
                ids, bounds = tokens.encode(texts, end)
                open_pieces += [(docs[first + k], 0, ids[a:b], b - a)
                                for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()))]
                sequences, rest = balanced([len(p[2]) for p in open_pieces], size)
                yield rows(sequences)
                open_pieces = [(doc, start + at, ids[at:at + n].copy(), total)
                               for (doc, start, ids, total), at, n in ((open_pieces[k], at, n) for k, at, n in rest)]
        # The last tokens fill sequences whose lengths are powers of two.
        yield rows(_powers_of_two([len(p[2]) for p in open_pieces]))
    return run


def _powers_of_two(lengths: list[int]) -> list[list[tuple[int, int, int]]]:
    sequences, total = [], sum(lengths)
    pieces = [(k, 0, n) for k, n in enumerate(lengths)][::-1]
    while total:
        room = 1 << (total.bit_length() - 1)
        total -= room
        sequences.append([])
        while room:
            k, at, n = pieces.pop()
            part = min(n, room)
            sequences[-1].append((k, at, part))
            room -= part
            if n > part:
                pieces.append((k, at + part, n - part))
    return sequences


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise documents and pack them into sequences of ``size`` tokens.

    Returns a row per piece: doc_id, start (tokens of the document before
    it), length, doc_tokens (the document's tokens with the end id),
    sequence_id, offset (in the sequence) and ids (little-endian unsigned
    32-bit integers).  ``tokenizer`` is the path of a tokenizers file on every machine.  ``end`` follows each document;
    a null or empty text has only that token.

    Each task packs its own part of the input in windows of bounded size, so
    nothing is shuffled and a very common text needs no special care.  Every
    sequence is full, but for the last few of a task, whose lengths are
    powers of two.  Sequence ids depend on how the input is divided into
    partitions and are stable for the same files.
    """
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        _pack(tokenizer, size, end), _SCHEMA)


def packed_sequences(spark: SparkSession, base: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 byte-level tokens, with a checksum of each piece's ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(spark.read.parquet(table_path(base, "documents")), path)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
