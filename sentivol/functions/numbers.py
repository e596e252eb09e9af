"""Strict numeric parsing of vendor text fields and small math helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentivol.functions.text import SPACE

# Optional sign, digits with an optional decimal point, optional exponent.
_NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_INTEGER = r"[+-]?\d+"


def _stripped(c: Column) -> Column:
    return F.regexp_replace(c, f"^[{SPACE}]+|[{SPACE}]+$", "")


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def strict_double(c: Column) -> Column:
    """Text to a finite double; empty, NaN, inf, words and thousands separators give null."""
    s = _stripped(c)
    v = F.when(s.rlike(f"^{_NUMBER}$"), s.try_cast("double"))
    return F.when(is_finite(v), v)


def strict_long(c: Column) -> Column:
    """Integer text to a long; anything else, or a value out of range, gives null."""
    s = _stripped(c)
    return F.when(s.rlike(f"^{_INTEGER}$"), s.try_cast("long"))


def finite_or_null(c: Column) -> Column:
    return F.when(is_finite(c), c)


def round_half_even_ratio(num: Column, den: Column, decimals: int) -> Column:
    """``num / den`` rounded to ``decimals`` places, exact halves to even, 0.0 when den is 0.

    Uses integer arithmetic on non-negative longs so that a ratio that is an
    exact half is recognised exactly, as with rational numbers.
    """
    scale = 10 ** decimals
    n = num.cast("long") * F.lit(scale)
    d = den.cast("long")
    q = F.when(d > 0, F.floor(n / d).cast("long"))
    r = n - q * d
    rounded = (F.when(r * 2 > d, q + 1)
               .when((r * 2 == d) & (q % 2 == 1), q + 1)
               .otherwise(q))
    return F.when(d > 0, rounded.cast("double") / F.lit(float(scale))).otherwise(F.lit(0.0))
