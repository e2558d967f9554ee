"""Parsing of text cells from statistical exports and workbook sheets.

Published tables mix numbers with thousands separators, padding, footnote
markers and suppression markers such as ``<10``, ``.``, ``--`` or ``--*``.
Every parser here is a Spark ``Column`` expression, so it runs inside
whole-stage codegen: a cell that does not match the pattern becomes NULL
instead of raising, and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction,
# or a bare fraction.  No exponent, no separators, no inf/nan.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"
# A plain whole number: optional sign and digits only.
PLAIN_WHOLE = r"^[+-]?[0-9]+\z"
# Markers that publishers use for cells that are withheld or not available.
MISSING_MARKERS = (".", "--", "--*", "<10")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Cell text with leading and trailing spaces removed."""
    return F.trim(_col(c))


def without_commas(c: Column | str) -> Column:
    """Trimmed cell text with thousands commas deleted."""
    return F.regexp_replace(trimmed(c), ",", "")


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)


def is_plain_whole(text: Column) -> Column:
    return text.rlike(PLAIN_WHOLE)


def decimal_value(c: Column | str) -> Column:
    """Trimmed text as a double when it is a plain decimal number, else NULL.

    Used for rates: ``.``, ``--``, blanks and footnote text give NULL.
    """
    t = trimmed(c)
    return F.when(is_plain_decimal(t), t.try_cast("double"))


def whole_value(c: Column | str) -> Column:
    """Trimmed text without commas as a bigint when it is a plain whole number."""
    t = without_commas(c)
    return F.when(is_plain_whole(t), t.try_cast("bigint"))


def count_value(c: Column | str) -> Column:
    """Trimmed text without commas, any plain number, rounded half away from zero.

    ``"1,234"`` gives 1234, ``"123.0"`` gives 123, ``"<10"`` gives NULL.
    Whole numbers are cast directly so large counts stay exact.
    """
    t = without_commas(c)
    return (
        F.when(is_plain_whole(t), t.try_cast("bigint"))
        .when(is_plain_decimal(t), F.round(t.try_cast("double"), 0).try_cast("bigint"))
    )


def year_value(c: Column | str) -> Column:
    """Trimmed plain decimal number truncated toward zero, as an int year."""
    t = trimmed(c)
    return F.when(is_plain_decimal(t), t.try_cast("double").try_cast("int"))


def whole_year_value(c: Column | str) -> Column:
    """Trimmed text as an int year only when it is a plain whole number."""
    t = trimmed(c)
    return F.when(is_plain_whole(t), t.try_cast("int"))


def empty_to_null(c: Column | str) -> Column:
    """The cell unchanged, except that an empty string becomes NULL."""
    col = _col(c)
    return F.when(col != F.lit(""), col)


def is_known_missing(c: Column | str) -> Column:
    """True for cells that are empty, NULL, a plain number or a missing marker.

    Commas are deleted first, so ``"1,234"`` counts as a number.
    """
    t = without_commas(c)
    return (
        t.isNull()
        | (t == F.lit(""))
        | is_plain_decimal(t)
        | t.isin(*MISSING_MARKERS)
    )


def strict_decimal(c: Column | str, what: str = "cell") -> Column:
    """Trimmed plain decimal number as a double; any other non-NULL text fails the job.

    For inputs that must be clean, where a silent NULL would hide an error.
    """
    t = trimmed(c)
    return F.when(t.isNull(), F.lit(None).cast("double")).when(
        is_plain_decimal(t), t.try_cast("double")
    ).otherwise(F.raise_error(F.concat(F.lit(f"not a number in {what}: "), t)))
