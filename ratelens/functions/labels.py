"""Status and display labels derived from values, NULL-aware."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelens.functions.arithmetic import round_half_even


def status(x: Column, missing: str = "Not available", present: str = "Shown") -> Column:
    """``missing`` when the value is NULL, else ``present``."""
    return F.when(x.isNull(), F.lit(missing)).otherwise(F.lit(present))


def one_decimal(x: Column) -> Column:
    """The value rounded half to even to one decimal, printed with one decimal."""
    return F.format_string("%.1f", round_half_even(x, 1))


def signed_one_decimal(x: Column) -> Column:
    """One-decimal text with its real sign: ``+3.0``, ``-1.2``, ``+0.0``."""
    r = round_half_even(x, 1)
    return F.concat(F.when(r < 0, F.lit("-")).otherwise(F.lit("+")), F.format_string("%.1f", F.abs(r)))


def series_name(left: Column, right: Column) -> Column:
    """``left — right`` with an em dash, as used for per-area series labels."""
    return F.concat_ws(" — ", left, right)
