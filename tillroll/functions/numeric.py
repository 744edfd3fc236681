"""Exact rounding of ratios.

Spark's decimal division keeps a bounded number of places and then rounds, so
rounding its result again can round twice and miss the exact answer once the
denominator is large.  These helpers round ``factor * num / den`` half away
from zero with integer arithmetic on ``decimal(38,0)`` values, which stays
exact for any magnitude that money sums and row counts reach.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT38 = "decimal(38,0)"


def _as_units(col: Column, scale: int) -> Column:
    """``col`` times 10^scale as an integer-valued decimal(38,0) (exact)."""
    if scale == 0:
        return col.cast(_INT38)
    return (col * F.lit(10 ** scale)).cast(_INT38)


def _quotient(a: Column, b: Column) -> Column:
    """Exact integer quotient of non-negative integer decimals ``a`` and ``b``.

    ``a - a % b`` is a multiple of ``b``, so the decimal division is an exact
    integer and no rounding or overflow of an intermediate long can occur.
    """
    return ((a - a % b) / b).cast(_INT38)


def round_ratio(num: Column, den: Column, places: int, *, num_scale: int = 0,
                den_scale: int = 0, factor: int = 1, precision: int = 20) -> Column:
    """``factor * num / den`` rounded half away from zero to ``places`` decimals.

    ``num_scale`` and ``den_scale`` are the decimal scales of the inputs
    (2 for money, 0 for counts).  NULL when either input is NULL or ``den`` is
    zero.  The result type is ``decimal(precision, places)``.
    """
    a = _as_units(num, num_scale)
    b = _as_units(den, den_scale)
    if den_scale > num_scale:
        a = (a * F.lit(10 ** (den_scale - num_scale))).cast(_INT38)
    elif num_scale > den_scale:
        b = (b * F.lit(10 ** (num_scale - den_scale))).cast(_INT38)
    if factor != 1:
        a = (a * F.lit(factor)).cast(_INT38)
    negative = (a < 0) != (b < 0)
    abs_a, abs_b = F.abs(a), F.abs(b)
    whole = _quotient(abs_a, abs_b)
    rest = (abs_a % abs_b).cast(_INT38)
    unit = 10 ** places
    # Half away from zero on the scaled remainder: floor((2*rest*unit + b) / (2*b)).
    frac = _quotient((rest * F.lit(2 * unit) + abs_b).cast(_INT38), (abs_b * F.lit(2)).cast(_INT38))
    carry = _quotient(frac, F.lit(unit).cast(_INT38))
    whole = (whole + carry).cast(_INT38)
    frac = (frac % F.lit(unit)).cast(_INT38)
    text = whole.cast("string")
    if places > 0:
        text = F.concat(text, F.lit("."), F.lpad(frac.cast("string"), places, "0"))
    text = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), text)
    return F.when(b != 0, text.cast("decimal(%d,%d)" % (precision, places)))


def percent(part: Column, whole: Column, places: int, *, scale: int = 0,
            precision: int = 10) -> Column:
    """``100 * part / whole`` rounded half away from zero; NULL when ``whole`` is 0."""
    return round_ratio(part, whole, places, num_scale=scale, den_scale=scale,
                       factor=100, precision=precision)


def exact_mean(total: Column, count: Column, places: int, *, scale: int = 0,
               precision: int = 20) -> Column:
    """``total / count`` rounded half away from zero to ``places`` decimals."""
    return round_ratio(total, count, places, num_scale=scale, den_scale=0, precision=precision)
