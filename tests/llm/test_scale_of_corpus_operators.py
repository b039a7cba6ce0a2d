"""Shards, parts, sparse ids and rounding: what only matters with more data, forced here on small tables against brute force."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import tabprep.llm.language as language
import tabprep.llm.top_k as top_k
from tabprep.llm.fingerprints import build_lexicon, codes, term_hashes, with_next
from tabprep.llm.mixing import capped_shares, mix_sources, source_mix
from tabprep.llm.ngram_join import _heads
from tabprep.llm.set_links import sets_of_shingles


def test_sources_come_within_one_percent_of_their_targets(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = {r.doc_id: r for r in spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "source", "text").collect()}
    sizes = {k: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for k, r in docs.items()}
    by_source = defaultdict(int)
    for k, r in docs.items():
        by_source[r.source] += sizes[k]
    names = sorted(by_source, key=lambda name: (name is None, name or ""))
    targets = dict(zip(names, capped_shares([by_source[name] for name in names], [(5, 2, 1)[k % 3] for k in range(len(names))], 3)))
    mix, taken = source_mix(spark, base).collect(), defaultdict(int)
    for r in mix:
        source = docs[r.doc_id].source
        assert (r["size"], r.source_size) == (sizes[r.doc_id], by_source[source]) and r.target == pytest.approx(targets[source])
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source] += r.taken
    assert len(mix) == len(docs)
    assert all(abs(taken[name] - targets[name]) <= 0.01 * targets[name] for name in names)


def test_base_rates_hold_within_a_source_and_reruns_agree(spark):
    rows = [(k, "ab"[k % 2], "w " * (5 + k % 7), 4.0 if k % 4 < 2 else 1.0) for k in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, wish double")
    mix = mix_sources(docs, weights=(1, 3), base_rate="wish")
    copies = {r.doc_id: r.copies for r in mix.collect()}
    for low in (0, 1):  # the cap of three copies binds for neither source
        often, seldom = (sum(copies[k] for k, *_, wish in rows if k % 2 == low and wish == w) for w in (4.0, 1.0))
        assert often / seldom == pytest.approx(4, rel=0.1)
    again = mix_sources(docs.repartition(7), weights=(1, 3), base_rate="wish")
    assert {r.doc_id: r.copies for r in again.collect()} == copies


def test_a_target_just_below_the_cap_is_met(spark):
    rows = [(k, "a" if k < 100 else "b", "w " * 10) for k in range(580)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights=(1, 1)).collect()
    assert sum(r.taken for r in mix if r.doc_id < 100) == sum(r.taken for r in mix if r.doc_id >= 100) == 2900


def test_lexicon_holds_exactly_the_terms_in_the_band(spark):
    rng = random.Random(2)
    texts = [" ".join(f"t{int(rng.paretovariate(0.6))}" for _ in range(60)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = Counter(word for text in texts for word in set(text.split(" ")))
    wanted = [word for word, n in found.items() if 3 <= n <= 9]
    hashes = spark.createDataFrame([(w,) for w in wanted], "w string").select(F.explode(term_hashes(F.col("w")))).collect()
    lexicon = build_lexicon(docs)
    assert lexicon == sorted(r[0] for r in hashes) and lexicon
    # Words outside the lexicon don't change the codes of a text that has a term inside.
    got = spark.createDataFrame([(wanted[0],), (f"{wanted[0]} unseen t1",), ("unseen",)], "text string").select(codes(F.col("text"), lexicon)).collect()
    assert got[0] == got[1] != got[2]


def test_next_document_with_sparse_ids(spark):
    rng = random.Random(3)
    ids = sorted({rng.randrange(-2**63, 2**63) for _ in range(500)} | {5, 6, 7, 900})
    docs = spark.createDataFrame([(k, str(k)) for k in ids], "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.next_text for r in with_next(docs, ["text"]).collect()} == {a: str(b) for a, b in zip(ids, ids[1:] + ids[:1])}


def test_search_over_many_shards_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 50)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(4)
    rows = [(k, rng.normal(size=3 if k % 40 == 7 else 5).round(2).tolist()) for k in range(400)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {(r.query_id, r.rank, r.vec_id, r.score) for r in top_k.top_products(table, F.col("vec_id") % 9 == 7).collect()}
    whole = [(k, np.floor(256 * np.array(v))) for k, v in rows]
    assert found == {(q, rank + 1, k, -s) for q, x in whole if q % 9 == 7 for rank, (s, k) in enumerate(
        sorted((-int(x @ y), k) for k, y in whole if k != q and len(x) == len(y))[:5])}


def test_text_vectors_in_parts_are_the_same(monkeypatch):
    rng = random.Random(6)
    texts = [None, "", *("".join(rng.choice("abcdefghij klmnop") for _ in range(rng.randrange(90))) for _ in range(60))]
    whole = language.text_vectors(texts)
    monkeypatch.setattr(language, "CELLS", 3000)
    assert (language.text_vectors(texts) == whole).all()


@pytest.mark.parametrize("sets", [_heads(5, 80), sets_of_shingles(5)])
def test_sets_of_a_large_batch_are_held_in_parts(sets):
    batch = pa.RecordBatch.from_pydict({"id": list(range(2500)), "text": [f"a b c d {k}" if k % 7 else None for k in range(2500)]})
    parts = list(sets(iter([batch])))
    assert [part.num_rows for part in parts] == [1000, 1000, 500]
    alone = [next(sets(iter([batch.slice(k, 1)]))) for k in range(995, 1005)]
    assert pa.Table.from_batches(parts).slice(995, 10).to_pylist() == pa.Table.from_batches(alone).to_pylist()
