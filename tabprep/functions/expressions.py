"""Column expressions for recoding, binning and arithmetic.

Everything here returns a ``Column`` built from Spark's native functions, so
it stays inside whole-stage code generation; nothing calls back into Python
per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: ColumnOrName, mapping: Mapping, otherwise=None) -> Column:
    """Map values through a dictionary; unmapped values and null give ``otherwise``.

    Matching is exact (no trimming or case folding).
    """
    c = _col(c)
    expr = None
    for key, value in mapping.items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if expr is None:
        return F.lit(otherwise)
    return expr.otherwise(F.lit(otherwise))


def flag(predicate: Column, as_int: bool = False) -> Column:
    """Indicator of ``predicate`` where a null predicate counts as false (or 0)."""
    out = F.coalesce(predicate, F.lit(False))
    return out.cast("int") if as_int else out


def ratio(num: ColumnOrName, den: ColumnOrName, scale: float = 1.0) -> Column:
    """``num / den * scale`` with IEEE semantics for a zero denominator.

    ``x / 0`` is +infinity for ``x > 0`` and -infinity for ``x < 0``; ``0 / 0``
    is null (a missing value), as is any null input.  Infinity is a value, not
    a missing one, so ``drop_incomplete`` keeps such rows.
    """
    n, d = _col(num).cast("double"), _col(den).cast("double")
    inf = F.lit(float("inf"))
    by_zero = F.when(n > 0, inf).when(n < 0, -inf)
    out = F.when(d == 0, by_zero).otherwise(F.try_divide(n, d))
    return out * F.lit(float(scale)) if scale != 1 else out


def rescale(c: ColumnOrName, divisor: float) -> Column:
    """Unit conversion by a constant divisor (degrees times 10^6, square feet per acre)."""
    return _col(c).cast("double") / F.lit(float(divisor))


def cut(c: ColumnOrName, edges: Sequence[float], labels: Sequence | None = None) -> Column:
    """Right-closed fixed bins ``(e[i], e[i+1]]``.

    Values at or below the lowest edge, above the highest edge, and nulls give
    null.  Without labels the bin is named by its interval text, such as
    ``(-0.2, -0.05]``.
    """
    if len(edges) < 2:
        raise ValueError("cut needs at least two edges")
    if any(b <= a for a, b in zip(edges, edges[1:])):
        raise ValueError("cut edges must increase")
    if labels is None:
        labels = [interval_label(a, b) for a, b in zip(edges, edges[1:])]
    if len(labels) != len(edges) - 1:
        raise ValueError("cut needs one label per bin")
    c = _col(c)
    expr = F.when(c.isNull() | (c <= F.lit(edges[0])) | (c > F.lit(edges[-1])), F.lit(None))
    for hi, label in zip(edges[1:], labels):
        expr = expr.when(c <= F.lit(hi), F.lit(label))
    return expr


def interval_label(lo: float, hi: float) -> str:
    """Text of the right-closed interval ``(lo, hi]`` with both ends as floats."""
    return f"({float(lo)!r}, {float(hi)!r}]"


def linear_combination(weights: Mapping[str, float], offset: float = 0.0) -> Column:
    """``offset + sum(weight * column)``; a null in any column gives null
    (for example ``{"yearbuilt": -1}, 2017`` for building age)."""
    total = F.lit(float(offset))
    for c, w in weights.items():
        total = total + F.lit(float(w)) * F.col(c)
    return total


def absolute(c: ColumnOrName) -> Column:
    return F.abs(_col(c))


def parse_datetime(c: ColumnOrName) -> Column:
    """A date or text column as a timestamp without time zone (midnight for dates)."""
    return F.to_timestamp_ntz(_col(c).cast("string"))


def non_null_count(cols: Sequence[str]) -> Column:
    """Number of non-null values among ``cols`` in the row."""
    if not cols:
        return F.lit(0).cast("long")
    total = None
    for c in cols:
        term = F.col(c).isNotNull().cast("long")
        total = term if total is None else total + term
    return total


def null_count(cols: Sequence[str]) -> Column:
    """Number of null values among ``cols`` in the row."""
    return F.lit(len(cols)).cast("long") - non_null_count(cols)


def binary_encode(c: ColumnOrName, positive, negative=None) -> Column:
    """Encode a two-valued text column.

    Without ``negative``: a boolean that is true exactly for ``positive`` and
    false for anything else, null included.  With ``negative``: 1 for
    ``positive``, 0 for ``negative`` and null for any other value.
    """
    c = _col(c)
    if negative is None:
        return flag(c == F.lit(positive))
    return recode(c, {positive: 1, negative: 0}).cast("int")
