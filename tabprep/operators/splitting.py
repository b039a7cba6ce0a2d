"""Seeded train / validate / test split with exact sizes.

Rows are ordered by ``(md5("<seed>:<key>"), key)``: a pseudo-random order
that depends only on the key and the seed, never on partitioning, row order
or values.  The first ``ceil(test * n)`` rows in that order are test, the
next ``ceil(validate * (n - test))`` validate, the rest train.

No global sort is needed.  One job counts rows per 4-hex-digit hash prefix
(at most 65,536 small groups); only the prefixes that hold a cut point are
refined, with 4 more hex digits per round, until a boundary bucket is small
enough to read exactly.  The split itself is then a plain projection that
compares each row's hash with the two cut points.
"""

from __future__ import annotations

import math
from fractions import Fraction
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = ("train", "validate", "test")

# A boundary bucket with at most this many rows is read to the driver to
# place the cut exactly; larger ones are refined by more hash digits first.
EXACT_BUCKET_ROWS = 50_000


def split_hash(key: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_sizes(n: int, test: float = 0.2, validate: float = 0.3) -> dict[str, int]:
    n_test = math.ceil(Fraction(str(test)) * n)
    n_val = math.ceil(Fraction(str(validate)) * (n - n_test))
    return {"test": n_test, "validate": n_val, "train": n - n_test - n_val}


@dataclass(frozen=True)
class SplitModel:
    """Fitted cut points: rows ordered before ``test_cut`` are test, before
    ``validate_cut`` validate, the rest train.  A cut is (hash, key) or None
    (no row on that side)."""

    key: str
    seed: int
    sizes: dict
    test_cut: tuple | None
    validate_cut: tuple | None

    def label(self) -> Column:
        h, k = split_hash(self.key, self.seed), F.col(self.key)

        def before(cut):
            if cut is None:
                return F.lit(False)
            ch, ck = cut
            return (h < F.lit(ch)) | ((h == F.lit(ch)) & (k <= F.lit(ck)))

        return (F.when(before(self.test_cut), F.lit("test"))
                .when(before(self.validate_cut), F.lit("validate"))
                .otherwise(F.lit("train")))

    def transform(self, df: DataFrame, name: str = "split") -> DataFrame:
        return df.withColumn(name, self.label())


def _prefix_counts(scope: DataFrame, width: int) -> list:
    return (scope.groupBy(F.substring("h", 1, width).alias("b"))
            .agg(F.count(F.lit(1)).alias("n")).collect())


def _hashed(df: DataFrame, key: str, seed: int) -> DataFrame:
    return df.select(split_hash(key, seed).alias("h"), F.col(key).alias("k"))


def _kth(df: DataFrame, key: str, seed: int, ranks: list[int],
         first_counts: list | None = None) -> dict[int, tuple]:
    """The (hash, key) pair at each 1-based rank of the hash order."""
    found: dict[int, tuple] = {}
    pending = {r: ("", 0) for r in ranks if r > 0}   # rank -> (known prefix, rows before it)
    hashed = _hashed(df, key, seed)
    digits = 4
    while pending:
        prefixes = sorted({p for p, _ in pending.values()})
        scope = hashed
        if prefixes != [""]:
            scope = hashed.where(F.substring("h", 1, len(prefixes[0])).isin(prefixes))
        width = len(prefixes[0]) + digits
        if prefixes == [""] and first_counts is not None:
            counts = first_counts
        else:
            counts = _prefix_counts(scope, width)
        by_prefix: dict[str, list] = {}
        for r in counts:
            by_prefix.setdefault(r["b"][: width - digits], []).append((r["b"], r["n"]))
        exact_reads: dict[str, list[int]] = {}
        next_pending = {}
        for rank, (prefix, before) in pending.items():
            acc = before
            for b, n in sorted(by_prefix.get(prefix, [])):
                if acc + n >= rank:
                    if n <= EXACT_BUCKET_ROWS or width >= 32:
                        exact_reads.setdefault(b, []).append(rank)
                        next_pending[rank] = (b, acc)
                    else:
                        next_pending[rank] = (b, acc)
                    break
                acc += n
        reads = {}
        if exact_reads:
            rows = (hashed.where(F.substring("h", 1, width).isin(list(exact_reads)))
                    .select("h", "k").collect())
            for r in rows:
                reads.setdefault(r["h"][:width], []).append((r["h"], r["k"]))
        pending = {}
        for rank, (b, acc) in next_pending.items():
            if b in exact_reads:
                ordered = sorted(reads[b])
                found[rank] = ordered[rank - acc - 1]
            else:
                pending[rank] = (b, acc)
    return found


def fit_split(df: DataFrame, key: str, test: float = 0.2, validate: float = 0.3,
              seed: int = 123, n: int | None = None) -> SplitModel:
    """Fit exact-size cut points for ``df`` keyed by the unique column ``key``."""
    first = None
    if n is None:
        # The row count comes from the first round of prefix counts.
        first = _prefix_counts(_hashed(df, key, seed), 4)
        n = sum(r["n"] for r in first)
    sizes = split_sizes(n, test, validate)
    t, v = sizes["test"], sizes["test"] + sizes["validate"]
    cuts = _kth(df, key, seed, sorted({t, v} - {0}), first)
    return SplitModel(key, seed, sizes, cuts.get(t), cuts.get(v))


def split(df: DataFrame, key: str, test: float = 0.2, validate: float = 0.3,
          seed: int = 123, name: str = "split") -> DataFrame:
    """Add a ``split`` column (train, validate or test) with exact sizes."""
    return fit_split(df, key, test, validate, seed).transform(df, name)


def split_frames(df: DataFrame, name: str = "split") -> dict[str, DataFrame]:
    """The three splits of a labelled frame as lazy filtered views."""
    return {s: df.where(F.col(name) == s).drop(name) for s in SPLITS}
