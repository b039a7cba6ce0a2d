"""Vector codes against a plain numpy version of the same k-means.  All vectors are made up for the tests."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from math import isfinite

import numpy as np
import pytest

from tabprep.llm.vector_codes import _moved, _own, compress, embedding_codes, learn_codebooks, _member

SCHEMA = "vec_id long, embedding array<float>, label int, code string, entry int"


def _expected(rows: list[tuple], entries: int = 256) -> dict:
    kept = sorted((r for r in rows if r[1] and all(v is not None and isfinite(v) for v in r[1])), key=lambda r: r[0])
    x = np.floor(np.array([np.array(r[1], np.float32) for r in kept]).astype(np.float64) * 1024).astype(np.int64)
    parts = np.split(x, 4, axis=1)
    books = [p[:entries].copy() for p in parts]

    def assign():
        return [((p[:, None, :] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books)]

    for _ in range(4):
        for p, b, d in zip(parts, books, assign()):
            at = d.argmin(axis=1)
            for k in set(at.tolist()):
                b[k] = p[at == k].sum(axis=0) // (at == k).sum()
    far = assign()
    codes = np.stack([d.argmin(axis=1) for d in far], axis=1)
    errors = sum(d.min(axis=1) for d in far)
    by_label = defaultdict(int)
    for row, error in zip(kept, errors):
        by_label[row[2]] += int(error)
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel().tolist()).encode()).hexdigest()
    return {r[0]: ("".join(f"{v:02x}" for v in c), int(e), by_label[r[2]], digest) for r, c, e in zip(kept, codes, errors)}


def test_equals_plain_version_with_odd_and_repeated_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(2 * k - 50, rng.normal(0, 0.2, 12).round(4).tolist(), [None, 1, 2][k % 3]) for k in range(900)]
    rows += [(10_000 + k, [0.25] * 12, 1) for k in range(700)]  # one vector holds much of the table
    rows += [(-99, None, 1), (-98, [0.1, None] * 6, 1), (-97, [float("nan")] * 12, 1), (-96, [float("inf")] * 12, None), (-95, [], 2)]
    df = spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA).repartition(6)
    for entries in (256, 16):
        got = {r[0]: tuple(r[1:]) for r in compress(df, entries=entries).collect()}
        assert got == _expected(rows, entries)


def test_only_parts_that_change_entry_are_shuffled(spark):
    members = np.zeros(40, _member(2))
    members["part"] = [[0, 0]] * 20 + [[9, 9]] * 20
    members["salt"] = np.arange(40)
    held = spark.sparkContext.parallelize([(0, members)]).partitionBy(4, _own)
    state, _ = _moved(held, [np.array([[0, 0], [9, 9]])], 4)
    settled, assigned = _moved(state, [np.array([[0, 0], [9, 9]])], 4)
    assert settled.getNumPartitions() == 4, "what stays isn't dealt anew"
    assert sum(len(m) for _, m in settled.collect()) == 40
    assert assigned.mapPartitionsWithIndex(lambda k, held: (home != k for home, _ in held)).sum() == 0


def test_few_or_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert compress(empty).collect() == []
    few = spark.createDataFrame([(1, [0.5] * 4, None, "", 0), (1, [0.5] * 4, None, "", 0), (2, [0.1] * 8, 1, "", 0)], SCHEMA)
    assert [(r.vec_id, r.code, r.error, r.label_error) for r in compress(few).collect()] == [(1, "00000000", 0, 0)] * 2
    with pytest.raises(ValueError, match="don't divide"):
        learn_codebooks(spark.createDataFrame([(1, [0.5] * 5, None, "", 0)], SCHEMA))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_codes_of_all_embeddings(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(base):
        pytest.skip(f"no {folder} tables")
    got = embedding_codes(spark, base)
    assert got.dtypes == [("vec_id", "bigint"), ("code", "string"), ("error", "bigint"), ("label_error", "bigint"), ("codebooks_sha256", "string")]
    table = [tuple(r) for r in spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected(table)
