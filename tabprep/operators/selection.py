"""Univariate feature scoring and top-k selection against a numeric target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def f_scores(df: DataFrame, features: Sequence[str], target: str) -> list[tuple[str, float]]:
    """Regression F score of each feature against ``target`` over complete rows.

    ``F = r^2 / (1 - r^2) * (n - 2)`` with r the Pearson correlation; a
    constant feature (or target) scores 0 and a perfect fit scores +infinity.
    One aggregation job with numerically stable co-moments (``regr_sxx`` and
    friends), so the score does not change when a feature is rescaled.
    """
    clean = df.select(*[F.col(c).cast("double").alias(c) for c in [*features, target]])
    for c in [*features, target]:
        clean = clean.where(F.col(c).isNotNull())
    y = F.col(target)
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        x = F.col(f)
        aggs += [F.regr_sxx(y, x).alias(f"sxx{i}"), F.regr_syy(y, x).alias(f"syy{i}"),
                 F.regr_sxy(y, x).alias(f"sxy{i}")]
    row = clean.agg(*aggs).first()
    n = row["n"]
    out = []
    for i, f in enumerate(features):
        sxx, syy, sxy = row[f"sxx{i}"], row[f"syy{i}"], row[f"sxy{i}"]
        if not n or n < 3 or not sxx or not syy:
            out.append((f, 0.0))
            continue
        r2 = min(sxy * sxy / (sxx * syy), 1.0)
        score = float("inf") if r2 >= 1.0 else r2 / (1.0 - r2) * (n - 2)
        out.append((f, float(score)))
    return out


def select_k_best(scores: Sequence[tuple[str, float]], k: int = 3) -> list[bool]:
    """Mask of the k highest scores in input order; ties go to the earlier feature."""
    order = sorted(range(len(scores)), key=lambda i: (-scores[i][1], i))
    chosen = set(order[:k])
    return [i in chosen for i in range(len(scores))]


def score_table(spark: SparkSession, df: DataFrame, features: Sequence[str], target: str,
                names: Sequence[str] | None = None, k: int = 3) -> DataFrame:
    """(feature, position, f_score, selected) for each feature, in input order."""
    scores = f_scores(df, features, target)
    mask = select_k_best(scores, k)
    names = list(names or features)
    rows = [(names[i], i + 1, s, mask[i]) for i, (_, s) in enumerate(scores)]
    return spark.createDataFrame(rows, "feature string, position int, f_score double, selected boolean")
