"""Each corpus operator on small tables with odd rows, against brute force, exact round trips or held-out labels.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.llm.components import connected_components
from tabprep.llm.fingerprints import build_lexicon, codes, edited_text, likeness, with_next
from tabprep.llm.language import learn_languages, predict_language
from tabprep.llm.line_dedup import dedupe_lines, similar_lines
from tabprep.llm.mixing import capped_shares, mix_sources, repeat_documents
from tabprep.llm.ngram_join import near_copies
from tabprep.llm.packing import balanced, pack_documents
from tabprep.llm.quality import fit_quality, quality_score
from tabprep.llm.token_files import TokenFile, read_token_files, write_token_files
from tabprep.llm.top_k import top_products
from tabprep.llm.warc import read_archives, write_archives

# The columns after source clash with names that operators use inside.
SCHEMA = "doc_id long, text string, source string, id long, size long, grp string, part int"


def _words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(count))


def _texts() -> list[str | None]:
    base, long = _words(1, 120), _words(2, 9000)
    near = base.split()
    near[60] = "changed"
    return [None, "", "  \n ", "one", "One", "two words", base, base, " ".join(near), base.upper(), long, long + " end",
            _words(3, 50) + "\n" + _words(4, 40), _words(3, 50) + "\nother line here", "İß é \x1c x\n\ny  z", _words(5, 100)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(3 * k - 5, text, [None, "a", "b", "B"][k % 4], 7, 7, "x", 1) for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {**{k: 0 for k in range(21)}, **{k: 100 for k in range(100, 140)}}


@pytest.mark.parametrize("width,percent", [(4, 85), (2, 60)])
def test_near_copies_equal_brute_force(docs, width, percent):
    sets, root = {}, {}
    for row in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        root[row.doc_id] = row.doc_id
    for _ in sets:  # as often as the longest chain could need
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(docs, width, percent).collect()}
    assert found == {k: (len(sets[k]), root[k]) for k in sets}


def test_near_copies_of_a_large_family(spark):
    """Many versions of one text, some too far from all others, come out as by brute force."""
    rng, rows = random.Random(7), []
    for k in range(150):
        words = _words(9, 60).split()
        for at in rng.sample(range(60), rng.randint(0, 4)):
            words[at] = f"new{k}x{at}"
        rows.append((k, " ".join(words)))
    sets = {k: {tuple(t.split()[i:i + 4]) for i in range(57)} for k, t in rows}
    root = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in range(a):
                if root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    found = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert {r.doc_id: r.component_id for r in found} == root


def test_token_files_round_trip_and_random_access(docs, tokenizer):
    from tokenizers import Tokenizer

    plain, start = Tokenizer.from_file(tokenizer), 0
    files = write_token_files(docs, tokenizer)
    found = {r.doc_id: r for r in read_token_files(files).collect()}
    for row in docs.orderBy("doc_id").collect():
        ids = np.array([*plain.encode(row.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[row.doc_id].start, found[row.doc_id].n_tokens, bytes(found[row.doc_id].ids)) == (start, len(ids), ids.tobytes())
        start += len(ids)
    one = TokenFile(files.orderBy("start").first().path)
    assert [one[k] for k in range(0, one.tokens, 501)] == one.read(0, one.tokens)[::501].tolist()


def test_packing_keeps_every_token_once(docs, tokenizer):
    pieces = pack_documents(docs, tokenizer, size=256).collect()
    by_doc, lengths = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == by_doc.get(p.doc_id, 0) and len(p.ids) == 4 * p.length
        by_doc[p.doc_id] = p.start + p.length
        lengths[p.sequence_id] = lengths.get(p.sequence_id, 0) + p.length
    assert by_doc == {p.doc_id: p.doc_tokens for p in pieces} and len(by_doc) == docs.count()
    assert all(n == 256 or n & (n - 1) == 0 for n in lengths.values())


def test_balanced_sequences_are_full():
    sequences, rest = balanced([5, 300, 90, 90, 90, 1, 64], 100)
    assert all(sum(n for *_, n in s) == 100 for s in sequences) and sum(n for *_, n in rest) == 640 % 100


def test_language_of_held_out_texts(spark):
    vocabulary = {"x": ["the", "and", "with", "thing"], "y": ["der", "und", "nicht", "schein"]}
    rng = random.Random(1)
    rows = [(k, " ".join(rng.choices(vocabulary[lang], k=20)), lang) for k in range(20) for lang in "xy"] + [(90, None, "x"), (91, "12 !", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict_language(table, learn_languages(table.where("doc_id < 10"))).collect()
    assert all(r.lang_pred == ("und" if r.doc_id >= 90 else r.lang) and 0 <= r.score <= 1 for r in found)


def test_quality_of_held_out_texts(spark):
    rows = [(k, _words(k, 80) if k % 2 else "BUY!! " * 40, k % 2) for k in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(table.drop("quality"), table.where("doc_id < 100"))
    found = table.select("quality", quality_score(model)("text").alias("score")).collect()
    assert all((r.score > 0.5) == (r.quality == 1) for r in found)
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(quality_score(model)("text").alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)


def test_archives_round_trip(spark):
    big = "<p>é" + "x" * 2000
    pages = [(1, "http://a/\n", big), (2, None, big), (9, "http://b", big), (4, "http://c", None), (5, "", "small"), (6, "u", "small")]
    found = {r.page_id: r for r in read_archives(write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 9), 2: ("revisit", 9), 9: ("response", None), 4: ("response", None), 5: ("response", None), 6: ("response", None)}
    assert found[1].payload_bytes == found[9].payload_bytes == len(big.encode()) and bytes(found[9].payload) == big.encode()


def test_fingerprints(docs):
    lexicon = build_lexicon(docs, band=(0.0, 0.5))
    rows = with_next(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), ["text"])
    got = {r.doc_id: r for r in rows.select("doc_id", "text", "next_text", edited_text(F.col("text"), F.col("next_text")).alias("edited"),
                                            codes(F.col("text"), lexicon).alias("codes"),
                                            likeness(codes(F.col("text"), lexicon), codes(F.col("text"), lexicon)).alias("same")).collect()}
    ids = sorted(got)
    for here, after in zip(ids, ids[1:] + ids[:1]):
        text, following = got[here].text, got[after].text
        half = len(text) // 2
        assert got[here].next_text == following and got[here].edited == text[:len(text) - half] + following[:half] and got[here].same == 1
    # A word that only one document has is no lexicon term, so changing one word for it keeps most codes.
    texts = {r.text: r.codes for r in got.values() if r.text}
    base, near, other = (texts[t] for t in (_texts()[6], _texts()[8], _texts()[15]))
    equal = [sum(x is not None and x == y for x, y in zip(base, c)) for c in (near, other)]
    assert equal[0] > equal[1]


def test_mix_meets_targets(docs):
    assert capped_shares([10, 100, 0], [5, 2, 1], 3) == [30, 80, 0]
    mix = mix_sources(docs).collect()
    by_source = {}
    for r in mix:
        by_source.setdefault((r.source_size, r.target), []).append(r)
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r["size"]
    for (_, target), rows in by_source.items():
        assert abs(sum(r.taken for r in rows) - target) <= max(r["size"] for r in rows) + 1e-6
    assert repeat_documents(docs, mix_sources(docs)).count() == sum(r.copies for r in mix)


def similar_groups(spark, rows: list[tuple[int, str]]) -> dict[int, int]:
    """The group of each line by its number."""
    lines = spark.createDataFrame(rows, "k long, line string").withColumn("line_hash", F.xxhash64("line"))
    groups = similar_lines(lines.select("line", "line_hash"))
    joined = lines.join(groups, F.col("line_hash") == F.col("node"), "left")
    return {r.k: r.grp for r in joined.select("k", F.coalesce("component", "line_hash").alias("grp")).collect()}


def test_lines_are_kept_once(spark):
    line = _words(11, 30)
    rows = [(2, line + "\nown text of two\n\n" + line, "k"), (1, "first\n" + line, "k"), (3, line[:-1] + "z", "k"), (4, None, "k"), (5, "", "k")]
    found = {r.doc_id: (r.text, r.lines_removed) for r in dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string, line_hash string")).collect()}
    assert found == {1: ("first\n" + line, 0), 2: ("own text of two\n", 2), 3: ("", 1), 4: (None, 0), 5: ("", 0)}


def test_similar_lines_without_spaces_and_short_ones_are_found(spark):
    """Made-up lines that differ from their partner only in the first character."""
    rng = random.Random(5)
    lines = ["".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(31)) for _ in range(30)] + [_words(500 + k, 8) for k in range(30)]
    rows = [(k, line) for k, line in enumerate(lines)] + [(100 + k, "Z" + line[1:]) for k, line in enumerate(lines)]
    found = {r.doc_id: r.lines_removed for r in dedupe_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {k: int(k >= 100) for k, _ in rows}


def test_similar_pairs_in_a_large_family_of_lines_are_found(spark):
    """Made-up lines of one template: pairs differ in one letter, and the pairs among each other in several words."""
    rng, template, rows = random.Random(8), _words(21, 24).split(), []
    for k in range(1000):
        words = list(template)
        for at in rng.sample(range(23), 4):
            words[at] = f"{rng.randrange(10**6):06}"
        rows += [(2 * k, " ".join(words) + " a"), (2 * k + 1, " ".join(words) + " b")]
    found = similar_groups(spark, rows)
    assert all(found[a] == found[b] for (a, _), (b, _) in zip(rows[::2], rows[1::2])) and len(set(found.values())) > 900


def test_lines_of_equal_shingles_and_other_lengths_are_similar(spark):
    found = similar_groups(spark, [(1, "-" * 10), (2, "-" * 26), (3, "=" * 10)])
    assert found[1] == found[2] != found[3]


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(size=6).round(1).tolist(), 1) for k in range(120)] + [(200, None, 1), (201, [None] * 6, 1), (202, [float("nan")] * 6, 1)]
    rows += [(300 + k, rows[5][1], 1) for k in range(8)]  # equal scores
    found = {(r.query_id, r.rank, r.vec_id, r.score) for r in top_products(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, dim int"), F.col("vec_id") % 10 == 0).collect()}
    sound = [(k, np.floor(256 * np.array(v))) for k, v, _ in rows if not 200 <= k < 300]
    want = {(q, rank + 1, k, -s) for q, x in sound if q % 10 == 0
            for rank, (s, k) in enumerate(sorted((-int(x @ y), k) for k, y in sound if k != q)[:5])}
    assert found == want


def test_empty_tables(spark, empty, tokenizer):
    assert near_copies(empty).isEmpty() and dedupe_lines(empty).isEmpty() and mix_sources(empty).isEmpty()
    assert pack_documents(empty, tokenizer).isEmpty() and read_token_files(write_token_files(empty, tokenizer)).isEmpty()
    assert learn_languages(empty.withColumn("lang", F.lit("x"))) == {}
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).isEmpty()
    assert top_products(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).isEmpty()
    assert with_next(empty, ["text"]).isEmpty() and build_lexicon(empty) == []
