"""Tail probabilities as column expressions, for tests over any number of groups."""

from __future__ import annotations

from math import pi

from pyspark.sql import Column
from pyspark.sql import functions as F


def _gamma_ratio(a: Column) -> Column:
    """Gamma(a + 1/2) / Gamma(a) for a > 0, without the loss of digits that two large logarithms would bring."""
    far = a + 12
    series = 1 - 1 / (8 * far) + 1 / (128 * far ** 2) + 5 / (1024 * far ** 3) - 21 / (32768 * far ** 4) - 399 / (262144 * far ** 5)
    ratio = F.sqrt(far) * series
    for k in range(12):
        ratio = ratio * (a + k) / (a + k + 0.5)
    return ratio


def _away_from_zero(x: Column) -> Column:
    return F.when(F.abs(x) < 1e-300, F.lit(1e-300)).otherwise(x)


def _beta_fraction(a: Column, b: Column, x: Column) -> Column:
    """Continued fraction of the incomplete beta function.  The terms needed grow with the root of a and b."""
    def step(state: Column, j: Column) -> Column:
        m = F.floor(j / 2).cast("double")
        factor = F.when(j % 2 == 0, m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))).otherwise(
            -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1)))
        c, d = _away_from_zero(1 + factor / state["c"]), 1 / _away_from_zero(1 + factor * state["d"])
        return F.struct(c.alias("c"), d.alias("d"), (state["h"] * c * d).alias("h"))

    d = 1 / _away_from_zero(1 - (a + b) * x / (a + 1))
    terms = (80 + 8 * F.sqrt(F.greatest(a, b))).cast("int")
    start = F.struct(F.lit(1.0).alias("c"), d.alias("d"), d.alias("h"))
    return F.aggregate(F.sequence(F.lit(2), terms), start, step)["h"]


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Two-sided p-value of ``t`` under Student's t distribution with ``dof`` degrees of freedom.

    Null if either is null or there are no degrees of freedom; 0 for an infinite t.
    """
    t, n = t.cast("double"), F.when(dof > 0, dof).cast("double")
    square = t * t
    x, rest = n / (n + square), square / (n + square)
    front = F.exp(-(n + 1) / 2 * F.log1p(square / n)) * F.abs(t) / F.sqrt(n) * _gamma_ratio(n / 2) / F.lit(pi ** 0.5)
    # The fraction converges quickly on one side of the distribution's mean, so the other side is turned round.
    near = x < (n / 2 + 1) / (n / 2 + 2.5)
    # Arguments are bound once by a lambda, as each is used many times in every term.
    a, b = F.when(near, n / 2).otherwise(0.5), F.when(near, F.lit(0.5)).otherwise(n / 2)
    given = F.array(F.struct(a.alias("a"), b.alias("b"), F.when(near, x).otherwise(rest).alias("x")))
    tail = front * F.element_at(F.transform(given, lambda g: _beta_fraction(g["a"], g["b"], g["x"]) / g["a"]), 1)
    p = F.when(near, tail).otherwise(1 - tail)
    return (F.when(t.isNull() | n.isNull() | F.isnan(t), F.lit(None).cast("double"))
            .when(F.abs(t) == float("inf"), 0.0).when(t == 0, 1.0).otherwise(p))
