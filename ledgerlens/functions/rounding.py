"""Exact half-up rounding for money and ratios.

Sums are taken in decimals and rounded once, half away from zero, before
becoming doubles at the output.  Ratios (averages, shares) are rounded from
the exact fraction with integer division, so a mean that lies exactly on a
half is never pushed the wrong way by an intermediate rounding step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any sum of line totals while leaving room for the scaling
# below without Spark trimming decimal places.
_EXACT = "decimal(32,10)"


def round_half_up(value: Column, places: int) -> Column:
    """Round an exact (decimal or integral) value half-up and return a double."""
    return F.round(value, places).cast("double")


def _dec_lit(value: int) -> Column:
    return F.lit(value).cast(f"decimal({len(str(value))},0)")


def ratio_half_up(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half-up to ``places``, as a double.

    Both inputs must be exact (decimal or integral).  The quotient is computed
    as ``(2|n|·10^p + |d|) div (2|d|)``, which is exact, and NULL when the
    denominator is zero or NULL.
    """
    n = numerator.cast(_EXACT)
    d = denominator.cast(_EXACT)
    units = F.call_function(
        "div", F.abs(n) * _dec_lit(2 * 10 ** places) + F.abs(d), F.abs(d) * _dec_lit(2))
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    return F.when(d != 0, sign * units.cast("double") / F.lit(float(10 ** places)))
