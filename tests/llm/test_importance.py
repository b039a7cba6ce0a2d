"""Importance resampling against a plain Python version.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from tabprep.llm.importance import benchmark_like_documents, resample
from tabprep.llm.substring_crc import prefix_remainders, substring_crcs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _runs(text: str | None) -> tuple[int, list[int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def _expected(docs: list[tuple], target: list[str | None], least_words: int = 20) -> dict:
    found = {doc_id: _runs(text) for doc_id, text in docs}
    s, t = Counter(b for _, runs in found.values() for b in runs), Counter(b for text in target for b in _runs(text)[1])
    all_s, all_t = sum(s.values()), sum(t.values())
    gain = {b: floor(1000 * log((t[b] + 1) * (all_s + 10_000) / ((s[b] + 1) * (all_t + 10_000)))) for b in s}
    out = {}
    for doc_id, (words, runs) in found.items():
        weight = sum(gain[b] for b in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(runs), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), None]
    order = sorted((d for d in out if found[d][0] >= least_words), key=lambda d: (-out[d][2], d))
    for rank, doc_id in enumerate(order[:25 * len(order) // 100], 1):
        out[doc_id][3] = rank
    return {k: tuple(v) for k, v in out.items()}


def test_substring_crcs_equal_zlib():
    rng = np.random.default_rng(1)
    data = rng.integers(0, 256, 9000, np.uint8)
    a = np.concatenate([rng.integers(1, 4000, 300), [1, 1, 63, 64]])
    b = np.concatenate([a[:300] + rng.integers(0, 5000, 300), [1, 9000, 64, 127]])
    crcs = substring_crcs(prefix_remainders(data, a), prefix_remainders(data, b), b - a)
    assert crcs.tolist() == [zlib.crc32(data[i:j].tobytes()) for i, j in zip(a, b)]


def test_equals_plain_version(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeé中") for _ in range(rng.randint(1, 6))) for _ in range(200)]
    texts = [None, "", " -\n", "One", "x" * 100_000 + " y", "A_b-C 9é\x00中 " * 9000]
    texts += [rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(300)]
    docs = [(3 * k - 7, text) for k, text in enumerate(texts)]
    target = [" ".join(rng.choices(words[:40], k=60)) for _ in range(5)] + [None]
    df = spark.createDataFrame([(*row, "x", 1.5) for row in docs], "doc_id long, text string, above string, score double").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in resample(df, spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    assert got == _expected(docs, target)


def test_empty_tables_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resample(empty, empty).count() == 0
    same = spark.createDataFrame([(1, "a b c")] * 8 + [(None, "a b")], "doc_id long, text string")
    rows = resample(same, empty, least_words=1).collect()
    assert len(rows) == 9 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_documents_drawn_for_the_benchmark(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs, target = (spark.read.parquet(f"{base}/{name}.parquet") for name in ("documents", "benchmark"))
    got = benchmark_like_documents(spark, base)
    assert got.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected(
        [tuple(r) for r in docs.select("doc_id", "text").collect()], [r.text for r in target.select("text").collect()])
