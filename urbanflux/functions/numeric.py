"""Exact rounding and null-safe statistics as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_quotient(num: Column, den: Column) -> Column:
    """``num / den`` rounded half to even to an integer, in exact integer arithmetic.

    Both arguments are integral; the result is null unless ``den`` is positive.
    Ratios and means of counts are rounded this way so that no floating-point
    error can move a value across a rounding tie: 1/16 to 3 decimals is
    ``half_even_quotient(1000, 16) = 62`` (0.062), 249/2500 gives 100 (0.100).
    """
    n = num.cast("long")
    d = den.cast("long")
    r = F.pmod(n, d)
    q = F.call_function("div", n - r, d)
    twice = r * 2
    bump = F.when(twice > d, F.lit(1)).when(twice == d, F.pmod(q, F.lit(2))).otherwise(F.lit(0))
    return F.when(d > 0, q + bump)


def half_even_fraction(num: Column, den: Column, decimals: int) -> Column:
    """``num / den`` as a double rounded half to even to ``decimals`` places, exactly."""
    scale = 10 ** decimals
    return half_even_quotient(num.cast("long") * scale, den) / F.lit(float(scale))


def rint_round(x: Column, decimals: int) -> Column:
    """Round a double half to even after scaling: ``rint(x * 10^d) / 10^d``.

    Matches rounding a scaled float to the nearest even integer, the rule the
    indicator tables use for values that are already floating point.
    """
    scale = float(10 ** decimals)
    return F.rint(x * scale) / scale


def safe_corr(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both values are present.

    Null (instead of an error or NaN) when fewer than two such rows exist or
    either variable is constant over them.
    """
    both = x.isNotNull() & y.isNotNull()
    return F.when(varies(F.when(both, x)) & varies(F.when(both, y)),
                  F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))))


def varies(x: Column) -> Column:
    """True when a group holds at least two different values.

    Sums of squares can't tell: over many partitions those of a constant may miss zero.
    """
    return F.min(x) < F.max(x)


def tenths(x: Column) -> Column:
    """A measure stored with one decimal (temperature, wind, pressure, rain) as an exact integer count of tenths."""
    return F.rint(x * 10.0).cast("long")
