"""Column expressions: cell parsing, NULL-safe arithmetic, labels, calendar."""

from ratelens.functions.arithmetic import (
    PER_100K,
    growth_pct,
    rate,
    relative_change_pct,
    rising,
    round_half_away,
    round_half_even,
    safe_ratio,
)
from ratelens.functions.calendar import days_in_year, utc_date, utc_month_index, utc_year
from ratelens.functions.cells import (
    count_value,
    decimal_value,
    empty_to_null,
    is_known_missing,
    strict_decimal,
    trimmed,
    whole_value,
    whole_year_value,
    year_value,
)
from ratelens.functions.labels import one_decimal, series_name, signed_one_decimal, status

__all__ = [
    "PER_100K",
    "count_value",
    "days_in_year",
    "decimal_value",
    "empty_to_null",
    "growth_pct",
    "is_known_missing",
    "one_decimal",
    "rate",
    "relative_change_pct",
    "rising",
    "round_half_away",
    "round_half_even",
    "safe_ratio",
    "series_name",
    "signed_one_decimal",
    "status",
    "strict_decimal",
    "trimmed",
    "utc_date",
    "utc_month_index",
    "utc_year",
    "whole_value",
    "whole_year_value",
    "year_value",
]
