"""Clusters equal a search of every window, and released records never stand out; all records are made up."""

from __future__ import annotations

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import pytest

from ratelens.plans.clusters import MAX_DAYS, clusters_frame, leading_windows
from ratelens.plans.release import released_frame


def every_window(events: list[tuple[int, date]], first: date, days: int) -> dict[int, tuple]:
    """The best window of each district among all that begin within ``days`` days."""
    found, total = {}, len(events)
    for district in {d for d, _ in events}:
        own = [(when - first).days for d, when in events if d == district]
        everyone = [(when - first).days for _, when in events]
        for low in range(days):
            for high in range(low, min(low + MAX_DAYS, days)):
                inside = sum(low <= x <= high for x in own)
                expected = len(own) * sum(low <= x <= high for x in everyone) / total
                if inside >= 2 and inside > expected:
                    rest = (total - inside) * math.log((total - inside) / (total - expected)) if inside < total else 0
                    key = (round(inside * math.log(inside / expected) + rest, 9), low - high, -low)
                    found[district] = max(found.get(district, key), key)
    return {
        district: (first + timedelta(-minus_low), first + timedelta(-minus_low - minus_length), score)
        for district, (score, minus_length, minus_low) in found.items()
    }


def test_clusters_equal_a_search_of_all_windows(spark):
    draw, first = random.Random(5), date(2001, 1, 1)
    events = [(d, first + timedelta(draw.randrange(110))) for d in (1, 2, 3) for _ in range(14)]
    events += [(2, first + timedelta(40 + k % 3)) for k in range(6)] + [(4, first)]
    rows = [(d, datetime(when.year, when.month, when.day, tzinfo=timezone.utc)) for d, when in events]
    unlisted = [(9, rows[0][1]), (None, rows[0][1]), (1, datetime(2024, 1, 1, tzinfo=timezone.utc))]
    districts = spark.createDataFrame([(d, f"s{d}") for d in (1, 2, 3, 4, 5)], "district_id long, state string")
    found = clusters_frame(spark.createDataFrame(rows + unlisted, "district_id long, event_date timestamp"), districts).collect()
    wanted = every_window(events, first, 110)
    assert {row["district_id"]: (row["first_day"], row["last_day"]) for row in found} == {d: x[:2] for d, x in wanted.items()}
    assert {row["district_id"]: row["score"] for row in found} == pytest.approx({d: x[2] for d, x in wanted.items()})
    assert not any(row["significant"] for row in found)


def test_few_windows_are_compared(spark):
    draw = random.Random(7)
    # Made-up districts with events on most of 2,000 days, so about 70 windows begin on each.
    rows = [(district, 12000 + day, draw.choice((1, 1, 2, 3))) for district in (1, 2, 3) for day in range(2000) if draw.random() < 0.8]
    compared = leading_windows(spark.createDataFrame(rows, "district_id long, day int, n long"))
    assert {row["district_id"] for row in compared.select("district_id").distinct().collect()} == {1, 2, 3}
    assert compared.count() < len(rows)


def test_released_records_have_company(spark):
    groups = [
        (12, "M", "a", "0-17", "AA"),
        (6, "F", "a", "0-17", "AA"), (5, "F", "a", "0-17", None),
        (4, "F", "b", "0-17", "AA"), (7, "F", "b", "75+", "BB"), (20, "F", "b", "75+", "CC"),
        (9, None, "b", "75+", "CC"),
    ]
    rows = [(2020, *group) for count, *group in groups for _ in range(count)]
    schema = "year int, sex string, cohort string, age_group string, state_code string"
    found = Counter(tuple(row)[1:] for row in released_frame(spark.createDataFrame(rows, schema)).collect())
    assert found == {
        ("M", "a", "0-17", "AA"): 12,
        ("F", "a", "0-17", "*"): 11,
        ("F", "b", "75+", "CC"): 20,
        ("F", "b", "*", "*"): 11,
    }
