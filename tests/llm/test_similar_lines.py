"""Removal of similar lines against all pairs in plain Python, and what the pipeline leaves behind.  All texts are made up for the tests."""

from __future__ import annotations

import glob
import os
import random

import pytest

import tabprep.llm.line_dedup as line_dedup
from tabprep.llm.line_dedup import dedupe_lines
from tabprep.session import checkpoint_root

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def _shingles(line: str) -> set[bytes]:
    data = line.encode()
    return {data[k:k + 5] for k in range(max(1, len(data) - 4))}


def _kept(docs: list[tuple]) -> dict[int, str]:
    """Keep the first line of each group of lines that similarity 0.8 connects."""
    places = [(d, k, line) for d, text in sorted(docs) if text for k, line in enumerate(text.split("\n")) if line.strip()]
    distinct = list({line: None for _, _, line in places})
    sets, root = [_shingles(line) for line in distinct], list(range(len(distinct)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if 10 * both >= 8 * (len(a) + len(sets[j]) - both):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    group, seen, gone = {line: find(k) for k, line in enumerate(distinct)}, set(), set()
    for d, k, line in places:
        (gone.add((d, k)) if group[line] in seen else seen.add(group[line]))
    return {d: text and "\n".join(line for k, line in enumerate(text.split("\n")) if (d, k) not in gone) for d, text in docs}


@pytest.mark.parametrize("block_weight", [200_000, 5_000])
def test_equals_all_pairs(spark, monkeypatch, block_weight):
    monkeypatch.setattr(line_dedup, "BLOCK_WEIGHT", block_weight)
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8)))
    lines = []
    for _ in range(25):
        base = [word() for _ in range(40)]
        for _ in range(rng.choice([1, 2, 30])):
            changed = base.copy()
            changed[rng.randrange(40)] = word()
            lines.append(" ".join(changed))
    lines += ["ab", "ab", "", "  ", "-" * 10, "-" * 26, "日本語の文章がここにあります。" * 4, "本日本語の文章がここにあります。" * 4, "x" * 200_000]
    rng.shuffle(lines)
    docs = [(7 * k - 9, "\n".join(lines[k::40])) for k in range(40)] + [(-99, None), (-98, "")]
    df = spark.createDataFrame([(*d, "n", 5) for d in docs], "doc_id long, text string, key string, lines_removed int")
    got = dedupe_lines(df.repartition(4))
    assert got.columns == ["doc_id", "text", "key", "lines_removed"]
    assert {r.doc_id: r.text for r in got.collect()} == _kept(docs)


def test_crowded_keys_equal_all_pairs(spark, monkeypatch):
    """Made-up families of lines near the threshold, in keys that count as crowded."""
    monkeypatch.setattr(line_dedup, "CROWD", 3)
    monkeypatch.setattr(line_dedup, "BLOCK_WEIGHT", 500)
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(5))
    lines = []
    for _ in range(3):
        base = [word() for _ in range(60)]
        for _ in range(40):
            changed = base.copy()
            for k in rng.sample(range(60), rng.choice([1, 3, 6])):
                changed[k] = word()
            lines.append(" ".join(changed))
    docs = [(k, "\n".join(lines[k::30])) for k in range(30)]
    got = dedupe_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == _kept(docs)


def test_a_large_group_is_not_compared_with_itself(spark):
    rows = [(1, k, (0, 0), 0 if k < 1000 else k) for k in range(1003)] + [(2, k, (0, 0), 0) for k in range(1000)]
    members = spark.createDataFrame(rows, "key long, line_hash long, bits struct<low: long, high: long>, grp long")
    assert line_dedup._pairs_between_groups(members).count() == 3 * 1000 + 3


def test_pairs_below_the_threshold_never_become_rows(spark, monkeypatch):
    """Made-up lines of one template: all share keys, but none is similar enough to another one."""
    monkeypatch.setattr(line_dedup, "CROWD", 3)
    likely, made = line_dedup._likely, []

    def counted(pairs):
        made.append(likely(pairs).count())
        return likely(pairs)

    monkeypatch.setattr(line_dedup, "_likely", counted)
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(5))
    base, lines = [word() for _ in range(60)], []
    for _ in range(120):
        changed = base.copy()
        for k in rng.sample(range(60), 9):
            changed[k] = word()
        lines.append((" ".join(changed),))
    found = line_dedup.similar_lines(spark.createDataFrame(lines, "line string").selectExpr("line", "xxhash64(line) AS line_hash"))
    assert found.isEmpty()
    assert len(made) == 2 and made[1] < 120


def test_few_unrelated_lines_share_a_band_key(spark):
    """Made-up lines of few syllables have many shingles in common; pairs that share a key are compared, so these must be few."""
    rng = random.Random(8)
    parts = ["".join(rng.choice("abcdefghij") for _ in range(3)) for _ in range(30)]
    rows = [(k, "".join(rng.choice(parts) for _ in range(80))) for k in range(1500)]
    keys = line_dedup._signatures(spark.createDataFrame(rows, "line_hash long, line string")).selectExpr("explode(keys) AS key")
    pairs = keys.groupBy("key").count().selectExpr("sum(count * (count - 1) / 2)").first()[0]
    assert pairs < 300


def test_pipeline_leaves_only_its_result(spark):
    folder = checkpoint_root(spark).removeprefix("file:")
    before = set(glob.glob(f"{folder}/*"))
    result = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    assert result.count() > 0
    assert len(set(glob.glob(f"{folder}/*")) - before) == 1
