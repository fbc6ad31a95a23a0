"""Decimal rounding of doubles, as plain column expressions.

Two rounding rules appear in pricing:

* ``round_exact(x, d)`` rounds the *exact binary value* of ``x`` to ``d``
  decimals, ties to even. This is what Python's ``round(x, d)`` does: 2.675 is
  stored as 2.67499999..., so it rounds to 2.67. Spark's ``round`` (half up on
  the shortest decimal string) and ``bround`` both differ on such values.
* ``round_float(x, d)`` scales in floating point and rounds the scaled double
  to the nearest integer, ties to even (``rint(x * 10^d) / 10^d``), which is
  what NumPy and pandas do.

``round_exact`` recovers the rounding error of ``x * 10^d`` exactly with
Dekker's product splitting (Dekker, 1971): when the scaled double lands on an
exact half, the sign of the lost error says which way the true value lies.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**27 + 1, the Veltkamp splitting constant for 53-bit doubles.
_SPLITTER = 134217729.0


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_float(x, decimals: int) -> Column:
    """NumPy-style rounding: ``rint(x * 10^d) / 10^d``."""
    scale = float(10 ** decimals)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def _round_scaled(x: Column, scale: Column) -> Column:
    y = x * scale
    c = x * F.lit(_SPLITTER)
    high = c - (c - x)
    err = (high * scale - y) + (x - high) * scale
    # An exact half lies 0.5 from the even integer rint picks; rint stays a
    # double, so nothing here can overflow.
    tie = F.abs(y - F.rint(y)) == F.lit(0.5)
    rounded = (
        F.when(tie & (err > 0), y + F.lit(0.5))
        .when(tie & (err < 0), y - F.lit(0.5))
        .otherwise(F.rint(y))
    )
    return rounded / scale


def round_exact(x, decimals: int) -> Column:
    """Round the exact value of double ``x`` to ``decimals`` places, ties to even.

    Apply it to a column reference rather than a large expression: the argument
    appears several times in the generated expression. Where ``x * 10^d`` would
    leave the range of exactly representable integers, the nearest integer is
    split off first and only the remainder is scaled, so huge values (such as
    curve coefficients) round like small ones.
    """
    x = _col(x)
    scale = F.lit(float(10 ** decimals))
    large = F.abs(x) >= F.lit(float(2 ** 52) / float(10 ** decimals))
    whole = F.rint(x)
    infinite = F.abs(x) == F.lit(float("inf"))
    return (
        F.when(infinite, x)
        .when(large, whole + _round_scaled(x - whole, scale))
        .otherwise(_round_scaled(x, scale))
    )
