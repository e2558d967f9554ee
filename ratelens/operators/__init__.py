"""Reusable DataFrame operators composed by the jobs in ``ratelens.plans``."""

from ratelens.operators.aggregate import first_by, last_by, pooled_rate, sum_or_zero
from ratelens.operators.joins import attach_code, distinct_keys, members_of
from ratelens.operators.latest import latest_per_key
from ratelens.operators.quality import duplicate_keys, null_counts
from ratelens.operators.ranking import top_and_bottom_k
from ratelens.operators.window import carried_pct_change

__all__ = [
    "attach_code",
    "carried_pct_change",
    "distinct_keys",
    "duplicate_keys",
    "first_by",
    "last_by",
    "latest_per_key",
    "members_of",
    "null_counts",
    "pooled_rate",
    "sum_or_zero",
    "top_and_bottom_k",
]
