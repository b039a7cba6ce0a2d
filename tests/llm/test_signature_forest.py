"""The signature forest against all pairs in plain Python.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re

import pytest

import tabprep.llm.signature_forest as forest
from tabprep.llm.signature_forest import forest_copy_groups, forest_near_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _expected(rows: list[tuple], width: int = 5, percent: int = 85) -> dict:
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
    holders, root = {}, {doc_id: doc_id for doc_id in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for doc_id in sorted(sets):
        near = {other for shingle in sets[doc_id] for other in holders.get(shingle, ())}
        for other in near:
            both = len(sets[doc_id] & sets[other])
            if 100 * both >= percent * (len(sets[doc_id]) + len(sets[other]) - both):
                a, b = sorted((find(doc_id), find(other)))
                root[b] = a
        for shingle in sets[doc_id]:
            holders.setdefault(shingle, []).append(doc_id)
    return {d: (len(s), find(d), find(d) == d) for d, s in sets.items()}


def _family(rng: random.Random, size: int, words: int, changes: int) -> list[str]:
    """Texts that differ from one base in a few words each."""
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(words)]
    out = []
    for _ in range(size):
        text = base.copy()
        for at in rng.sample(range(words), rng.randint(0, changes)):
            text[at] = f"x{rng.randrange(10 ** 6)}"
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("crowd", [500, 5])
def test_equals_all_pairs(spark, monkeypatch, crowd):
    monkeypatch.setattr(forest, "CROWD", crowd)
    rng = random.Random(8)
    texts = [None, "", " \n", "one", "One", "two words", "a b c d e", "word " * 30_000]
    for size, words, changes in ((60, 150, 3), (25, 400, 12), (2, 60, 0), (2, 9000, 90), (40, 80, 2)):
        texts += _family(rng, size, words, changes)
    texts += [texts[20]] * 300 + [texts[20].upper(), texts[20] + " more words here"]
    rows = [(5 * k - 11, text) for k, text in enumerate(texts)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(*r, 1, "x", 2) for r in rows], "doc_id long, text string, n int, region string, component int")
    assert {r[0]: tuple(r[1:]) for r in forest_near_copies(df.repartition(5)).collect()} == _expected(rows)


def test_empty_table(spark):
    assert forest_near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_groups_of_all_documents(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = forest_copy_groups(spark, base)
    assert got.dtypes == [("doc_id", "bigint"), ("n_shingles", "bigint"), ("component_id", "bigint"), ("kept", "boolean")]
    rows = [tuple(r) for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _expected(rows)
