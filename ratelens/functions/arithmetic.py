"""NULL-safe arithmetic for rates, ratios, growth and rounding.

Division never raises and never yields infinity: a NULL operand or a zero
divisor gives NULL.  Two rounding modes are offered because published
figures use both: SQL-style half away from zero, and half to even as in
Python and pandas.  Both scale by a power of ten first, so that, for
example, 1.005 rounds to 1.0 as it does on the stored binary value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PER_100K = 100000.0


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either is NULL or ``den`` is 0."""
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def rate(events: Column, population: Column, per: float = PER_100K) -> Column:
    """Events per ``per`` population; NULL when population is NULL or 0."""
    return safe_ratio(events, population) * F.lit(per)


def growth_pct(first: Column, last: Column) -> Column:
    """``(last - first) / first * 100``; NULL if either is NULL or ``first`` is 0."""
    return safe_ratio(last - first, first) * F.lit(100.0)


def relative_change_pct(value: Column, base: Column) -> Column:
    """``(value / base - 1) * 100``; NULL if either is NULL or ``base`` is 0."""
    return (safe_ratio(value, base) - F.lit(1.0)) * F.lit(100.0)


def round_half_away(x: Column, places: int = 2) -> Column:
    """Round half away from zero, as SQL ``round`` does."""
    scale = float(10**places)
    return F.round(x * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def round_half_even(x: Column, places: int = 2) -> Column:
    """Round half to even, as Python and pandas do."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def rising(change: Column) -> Column:
    """True when the change is above zero; zero and NULL are not rising."""
    return F.coalesce(change > F.lit(0), F.lit(False))
