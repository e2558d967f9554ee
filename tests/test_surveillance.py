"""Alerts, nowcasts, releases, year ranges and withheld counts, worked out by hand on made-up records."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import DataFrame

from ratelens.plans.areas import rates_of_all_ranges_frame
from ratelens.plans.publish import withhold_small_counts
from ratelens.plans.surveillance import excess_alerts_frame, nowcast_frame, nowcast_months, release_changes_frame
from ratelens.sources.tables import DEATH_RECORDS, SCHEMAS


def day(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def records(spark, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[DEATH_RECORDS])


def test_alert_only_above_the_limit(spark):
    districts = spark.createDataFrame([(1, "A", "X", True), (2, "B", "Y", True)], "district_id long, district_name string, state string, urban boolean")

    def in_march(events: int, spread: list[int]) -> DataFrame:
        """Events in March 2020, after Marches with the given counts and nothing beside them."""
        counts = [(2020, events), *zip(range(2015, 2020), spread)]
        dates = [day(f"{year}-03-31") for year, count in counts for _ in range(count)]
        rows = [{"record_id": k, "district_id": 1, "event_date": when, "revision": 1} for k, when in enumerate(dates)]
        rows.append({"record_id": -1, "district_id": 9, "event_date": day("2020-03-01"), "revision": 1})
        found = excess_alerts_frame(records(spark, rows), districts, (2020, 2020)).collect()
        assert len(found) == 24 and sum(row["events"] for row in found) == events
        return next(row for row in found if row["state"] == "X" and row["month"] == date(2020, 3, 1))

    # Five counts of 3 and ten of 0: mean 1, variance (45 - 15) / 14.
    row = in_march(4, [3] * 5)
    assert row["baseline_mean"] == 1 and row["baseline_sd"] == pytest.approx((30 / 14) ** 0.5) and row["alert"]
    assert not in_march(3, [3] * 5)["alert"]
    # Nothing before and nothing now is exactly at the limit; a first event is above it.
    assert not in_march(0, [0] * 5)["alert"] and in_march(1, [0] * 5)["alert"]


def test_nowcast_by_hand():
    # Months of age 2, 1 and 0; of ten events each, six are registered at once.
    registered = {(2, 0): 6, (2, 1): 3, (2, 2): 1, (1, 0): 6, (1, 1): 3, (0, 0): 6}
    found = nowcast_months(registered, 3)
    assert found[2] == (2, 10, 10.0, 1.0)
    assert found[1] == (1, 9, pytest.approx(10.0), pytest.approx(0.9))
    assert found[0] == (0, 6, pytest.approx(10.0), pytest.approx(0.6))
    assert nowcast_months({}, 2) == [(0, 0, 0.0, None), (1, 0, 0.0, None)]


def test_nowcast_uses_what_was_known_then(spark):
    rows = [
        # Registered before its event: no delay.  The later revision moves the event, the first registration counts.
        {"record_id": 1, "revision": 1, "event_date": day("2001-01-15"), "registered_at": day("2001-01-10")},
        {"record_id": 2, "revision": 1, "event_date": day("2001-01-15"), "registered_at": day("2001-01-31")},
        {"record_id": 2, "revision": 2, "event_date": day("2001-02-15"), "registered_at": day("2001-02-20")},
        {"record_id": 2, "revision": 3, "event_date": day("2001-01-15"), "registered_at": day("2001-03-01")},
        {"record_id": 3, "revision": 1, "event_date": day("2001-01-01"), "registered_at": day("2001-02-28")},
    ]
    found = nowcast_frame(records(spark, rows), "2001-03-01").orderBy("month").collect()
    # January: one at once and one a month later, so February's event counts double.
    assert [tuple(row) for row in found] == [(date(2001, 1, 1), 2, 2.0, 1.0), (date(2001, 2, 1), 1, 2.0, 0.5)]


def test_release_changes_by_hand(spark):
    def version(record: int, revision: int, year: int, cohort: str | None, registered: str) -> dict:
        return {"record_id": record, "revision": revision, "event_date": day(f"{year}-06-01"), "cohort": cohort, "registered_at": day(registered)}

    rows = [
        version(1, 1, 2020, "a", "2020-07-01"),
        version(1, 1, 2020, "a", "2020-07-01"),
        version(2, 1, 2020, "a", "2020-07-01"),
        version(2, 2, 2021, "a", "2023-05-01"),
        version(3, 1, 2020, None, "2023-01-01"),
        version(4, 1, 2020, None, "2022-12-31"),
        version(4, 2, 2020, "unknown", "2023-02-01"),
        version(5, 1, 2020, "a", "2024-01-01"),
        # The lower revision was registered later and decides nothing.
        version(6, 2, 2019, "b", "2020-01-01"),
        version(6, 1, 2018, "b", "2023-03-01"),
    ]
    found = {tuple(row)[:2]: tuple(row)[2:] for row in release_changes_frame(records(spark, rows)).collect()}
    assert found == {
        (2020, "a"): (2, 1, 0, 0, 1),
        (2021, "a"): (0, 1, 0, 1, 0),
        (2020, "unknown"): (1, 2, 1, 0, 0),
        (2019, "b"): (1, 1, 0, 0, 0),
    }


def test_withheld_counts_cannot_be_worked_out(spark):
    counts = [
        (2001, "A", 5, 100), (2001, "B", 20, 200), (2001, "C", 20, 300), (2001, "D", 30, 0),
        (2002, "A", 5, 100), (2002, "B", 6, 100), (2002, "C", 10, 100),
        (2003, "A", 50, 0), (2004, "A", 3, 10),
    ]
    frame = spark.createDataFrame(counts, "year int, state string, events long, population long")
    found = {(row["year"], row["state"]): (row["events"], row["crude_rate"], row["withheld"]) for row in withhold_small_counts(frame).collect()}
    assert found == {
        # B goes with A, as the total would tell A's count; of equal counts the first area goes.
        (2001, "A"): (None, None, True), (2001, "B"): (None, None, True), (2001, "C"): (20, pytest.approx(20 / 300 * 1e5), False),
        (2001, "D"): (30, None, False), (2001, "Total"): (75, pytest.approx(75 / 600 * 1e5), False),
        (2002, "A"): (None, None, True), (2002, "B"): (None, None, True), (2002, "C"): (10, pytest.approx(1e4), False),
        (2002, "Total"): (21, pytest.approx(7000), False),
        (2003, "A"): (50, None, False), (2003, "Total"): (50, None, False),
        (2004, "A"): (None, None, True), (2004, "Total"): (None, None, True),
    }


def test_ranges_and_ranks_by_hand(spark):
    panel = [
        ("w", 2001, "r", "A", 10, 1000), ("w", 2003, "r", "A", 30, 1000), ("w", 2001, "r", "B", 20, 1000),
        ("w", 2002, None, "B", 99, 1000), ("w", 2002, "r", "Total", 9, 9),
    ]
    frame = spark.createDataFrame(panel, "workbook string, year int, region string, state string, deaths long, population long")
    codes = spark.createDataFrame([("A", "AA"), ("B", "BB")], "state string, abbrev string")
    rows = rates_of_all_ranges_frame(frame, codes).collect()
    found = {(row["first_year"], row["last_year"], row["state"]): (row["events"], row["crude_rate"], row["high_rank"], row["low_rank"]) for row in rows}
    assert found == {
        (2001, 2001, "A"): (10, 1000.0, 2, 1), (2001, 2001, "B"): (20, 2000.0, 1, 2),
        (2001, 2002, "A"): (10, 1000.0, 2, 1), (2001, 2002, "B"): (20, 2000.0, 1, 2),
        # Equal rates over all three years: names decide.
        (2001, 2003, "A"): (40, 2000.0, 1, 2), (2001, 2003, "B"): (20, 2000.0, 2, 1),
        (2002, 2003, "A"): (30, 3000.0, 1, 1), (2003, 2003, "A"): (30, 3000.0, 1, 1),
    }
    assert {(row["rate_min"], row["rate_max"]) for row in rows if row["first_year"] == 2001 and row["last_year"] == 2001} == {(1000.0, 2000.0)}
