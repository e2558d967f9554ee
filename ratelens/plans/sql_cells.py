"""DuckDB SQL text for the cell parsers and rounding rules.

The jobs carry SQL statements that state their results over the input
tables (registered as views under their table names).  These helpers spell
the parsing rules of :mod:`ratelens.functions.cells` and the rounding of
:mod:`ratelens.functions.arithmetic` in DuckDB's dialect, so each statement
states the same rule in one place.
"""

from __future__ import annotations

DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)"
WHOLE_PATTERN = "[+-]?[0-9]+"


def no_commas(c: str) -> str:
    return f"replace(trim({c}), ',', '')"


def dec(c: str) -> str:
    """Trimmed plain decimal number as DOUBLE, else NULL."""
    return f"(CASE WHEN regexp_full_match(trim({c}), '{DECIMAL_PATTERN}') THEN TRY_CAST(trim({c}) AS DOUBLE) END)"


def whole(c: str) -> str:
    """Trimmed, comma-free plain whole number as BIGINT, else NULL."""
    t = no_commas(c)
    return f"(CASE WHEN regexp_full_match({t}, '{WHOLE_PATTERN}') THEN TRY_CAST({t} AS BIGINT) END)"


def count(c: str) -> str:
    """Trimmed, comma-free plain number rounded half away from zero, as BIGINT."""
    t = no_commas(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{WHOLE_PATTERN}') THEN TRY_CAST({t} AS BIGINT)"
        f" WHEN regexp_full_match({t}, '{DECIMAL_PATTERN}') THEN CAST(round(TRY_CAST({t} AS DOUBLE)) AS BIGINT) END)"
    )


def year(c: str) -> str:
    """Trimmed plain decimal number truncated toward zero, as INTEGER."""
    return f"(CASE WHEN regexp_full_match(trim({c}), '{DECIMAL_PATTERN}') THEN CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS INTEGER) END)"


def whole_year(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '{WHOLE_PATTERN}') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def ratio(a: str, b: str) -> str:
    """``a / b`` as DOUBLE, NULL when either is NULL or ``b`` is 0."""
    return f"(CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0))"


def round_away(x: str, places: int = 2) -> str:
    scale = 10**places
    return f"(round(({x}) * {scale}) / {scale} + 0.0)"


def round_even(x: str, places: int = 2) -> str:
    scale = 10**places
    return f"(round_even(({x}) * {scale}, 0) / {scale} + 0.0)"


def utc_year(ts: str) -> str:
    return f"year(timezone('UTC', {ts}))"


def sex_of_file(file_name: str) -> str:
    tokens = f"string_split(regexp_replace({file_name}, '\\.[^.]*$', ''), '-')"
    return (
        f"(CASE WHEN list_has_any({tokens}, ['men', 'male']) THEN 'male'"
        f" WHEN list_has_any({tokens}, ['women', 'female']) THEN 'female' END)"
    )
