"""Disclosure, shared-out events and smoothed ratios, worked out by hand on made-up rows."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from ratelens.plans.adjustments import allocated_events_frame, smoothed_risk_frame
from ratelens.plans.disclosure import withheld_bounds_frame


def withheld(spark, **counts: str | list[str]) -> dict[str, tuple]:
    """Bounds of the withheld cells of one area and year, by sex."""
    cells = [(sex, text) for sex, texts in counts.items() for text in ([texts] if isinstance(texts, str) else texts)]
    rows = [("w", 4 + k, "2020", None, None, f" {sex.title()} ", text) for k, (sex, text) in enumerate(cells)]
    rows += [("w", 1, "2020", None, None, "Male", "<10"), ("w", 90, "note", None, None, "Male", "<10"), ("v", 4, "2020", None, None, "total", "3")]
    schema = "workbook string, row_no int, year string, region string, state string, sex string, deaths string"
    found = withheld_bounds_frame(spark.createDataFrame(rows, schema)).collect()
    return {row["sex"]: (row["lowest"], row["highest"], row["disclosed"]) for row in found}


def test_withheld_counts_by_hand(spark):
    assert withheld(spark, male="50", female="<10", total="53") == {"female": (3, 3, True)}
    assert withheld(spark, male="<10", female=" <10 ", total="12") == {"male": (3, 9, False), "female": (3, 9, False)}
    assert withheld(spark, male="<10", female="<10", total="18") == {"male": (9, 9, True), "female": (9, 9, True)}
    assert withheld(spark, male="<10", total="4") == {"male": (0, 4, False)}
    assert withheld(spark, male="7", female="1", total="<10") == {"total": (8, 8, True)}
    assert withheld(spark, male="9", total="<10") == {"total": (9, 9, True)}
    assert withheld(spark, male="<10", female=".", unknown="5") == {"male": (0, 9, False)}
    # A second row of the same sex tells the count; impossible counts tell nothing.
    assert withheld(spark, male=["<10", "6"]) == {"male": (6, 6, True)}
    assert withheld(spark, male=["<10", "12"]) == {"male": (None, None, False)}
    assert withheld(spark, male="50", female="<10", total="70") == {"female": (None, None, False)}
    assert withheld(spark, male=["5", "6"], female="<10") == {"female": (None, None, False)}


def test_unknown_attributes_are_shared_out(spark):
    def records(count: int, *cell) -> list[tuple]:
        return [cell] * count

    rows = [
        *records(3, 2020, "AA", "M", "0-17", "a"),
        *records(1, 2020, "AA", "F", "0-17", "a"),
        *records(2, 2020, "BB", "F", "0-17", "a"),
        # Four records of unknown sex in AA: three to one.
        *records(4, 2020, "AA", None, "0-17", "a"),
        # Three women of whom nothing else is known: one to two.
        *records(3, 2020, None, "F", None, None),
        # Nobody complete is like these.
        *records(2, 2020, "CC", None, "0-17", "a"),
        *records(1, 2021, None, None, None, None),
    ]
    found = allocated_events_frame(spark.createDataFrame(rows, "year int, state_code string, sex string, age_group string, cohort string"))
    assert {tuple(row)[:3]: tuple(row)[5:] for row in found.collect()} == {
        (2020, "AA", "M"): (3, pytest.approx(6)),
        (2020, "AA", "F"): (1, pytest.approx(3)),
        (2020, "BB", "F"): (2, pytest.approx(4)),
        (2020, "CC", None): (2, 2),
        (2021, None, None): (1, 1),
    }


def test_small_districts_are_drawn_to_the_mean(spark):
    cells = "district_id long, year int, sex string, age_group string, cohort string"
    people = [(1, 9000), (2, 900), (3, 100), (4, None)]
    events = [(1, 90), (2, 0), (3, 10), (5, 50)]
    estimates = spark.createDataFrame([(d, 2020, "M", "0-17", "vha_user", p) for d, p in people], f"{cells}, population long")
    counted = [(d, 2021, "F", "0-17", "other_veteran", n) for d, n in events] + [(1, 2020, "M", None, "vha_user", 7), (1, 2018, "M", "0-17", "vha_user", 7)]
    r = SimpleNamespace(area_estimates=lambda: estimates, cells=spark.createDataFrame(counted, f"{cells}, events long"))
    found = {row["district_id"]: row for row in smoothed_risk_frame(r).collect()}
    # A hundred events among ten thousand people: 90, 9 and 1 expected.
    assert {d: (row["observed"], row["ratio"]) for d, row in found.items()} == {
        1: (90, pytest.approx(1)), 2: (0, 0), 3: (10, pytest.approx(10)), 4: (0, None)
    }
    spread = (9 * 1 + 1 * 81) / 100 - 3 / 100
    assert found[3]["smoothed_ratio"] == pytest.approx(1 + 9 * spread / (spread + 1))
    assert found[2]["smoothed_ratio"] == pytest.approx(1 - spread / (spread + 1 / 9))
    assert found[4]["smoothed_ratio"] is None and found[4]["expected"] == 0
