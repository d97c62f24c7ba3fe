"""Exact arithmetic for deviation tests.

Amounts are ``DECIMAL(10,2)``; the tests work in whole cents with scale-0
decimals so no rounding ever decides a flag.  With ``x`` the amount and
``n``, ``S``, ``Q`` the count, sum and sum of squares of the baseline amounts,
"more than k population standard deviations from the mean" is

    (n*x - S)^2 > k^2 * (n*Q - S^2)

and a fractional ``k = p/q`` is compared as ``q^2 (n x - S)^2 > p^2 (n Q - S^2)``.
38 decimal digits hold this for about 10^8 maximum-size amounts per group.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE = "decimal(38,0)"
# Cents; ten times the greatest amount.
_BEYOND_AMOUNTS = 1e11


def cents(amount: Column) -> Column:
    """An amount with two decimals as a whole number of cents."""
    return (amount * F.lit(100)).cast(WIDE)


def cents_squared(amount: Column) -> Column:
    c = cents(amount)
    return (c * c).cast(WIDE)


def multiplier_ratio(k: float) -> tuple[int, int]:
    """``k`` as an exact ratio of integers (1.5 -> (3, 2)); at most nine digits each."""
    frac = Fraction(str(k))
    if max(abs(frac.numerator), frac.denominator) >= 10**9:
        raise ValueError(f"the multiplier {k} has too many digits")
    return frac.numerator, frac.denominator


def outside_band(x_cents: Column, n: Column, s: Column, q: Column, k: float = 2.0) -> Column:
    """Strictly more than ``k`` population deviations from the mean, decided exactly.

    A distance whose square has over 38 digits is beyond any band that fits them.
    """
    p, d = multiplier_ratio(k)
    n_wide = n.cast(WIDE)
    distance = ((n_wide * x_cents - s).cast(WIDE) * F.lit(d)).cast(WIDE)
    band = ((n_wide * q - s * s).cast(WIDE) * F.lit(p * p).cast("decimal(18,0)")).cast(WIDE)
    return F.when(F.abs(distance) >= F.lit(str(10**19)).cast(WIDE), F.lit(True)).otherwise((distance * distance).cast(WIDE) > band)


def band_limits(n: Column, s: Column, q: Column, k: float = 2.0) -> tuple[Column, Column]:
    """Smallest and greatest whole number of cents that ``outside_band`` leaves inside.

    No amount lies between them when the band holds no whole number.  Each limit is
    estimated to the nearest cent, and the exact test decides whether that cent is inside.
    """
    n_wide = n.cast(WIDE)
    middle = s.cast("double") / n
    reach = F.sqrt((n_wide * q - s * s).cast(WIDE).cast("double")) * F.lit(float(k)) / n

    def nearest(limit: Column) -> Column:
        return F.round(F.greatest(F.least(limit, F.lit(_BEYOND_AMOUNTS)), F.lit(-_BEYOND_AMOUNTS))).cast("long")

    def inward(cent: Column, step: int) -> Column:
        return cent + F.when(outside_band(cent.cast(WIDE), n, s, q, k), F.lit(step)).otherwise(F.lit(0))

    return inward(nearest(middle - reach), 1), inward(nearest(middle + reach), -1)


def above_band(x_cents: Column, n: Column, s: Column, q: Column, k: float) -> Column:
    """Strictly more than ``k`` population deviations above the mean, decided exactly."""
    n_wide = n.cast(WIDE)
    spread = (n_wide * x_cents - s).cast(WIDE)
    return (spread > 0) & outside_band(x_cents, n, s, q, k)
