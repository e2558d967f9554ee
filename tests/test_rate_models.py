"""Models of rates: adjusted ratios, gap decomposition and trend breaks, on small tables with known answers.

All figures are made up for the tests.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from ratelens.plans.rate_models import (
    adjusted_rate_ratios,
    gap_decomposition_frame,
    model_cells,
    rate_ratios,
    trend_breaks,
    trend_breaks_frame,
)
from ratelens.plans.record_rates import RecordRates, age_standardised_rates
from ratelens.sources.tables import DEATH_RECORDS, DISTRICTS, POPULATION_ESTIMATES, SCHEMAS, STANDARD_POPULATION, Inputs


def cell(events: int, population: int, year: int = 2001, **levels: str) -> dict:
    usual = {"sex": "M", "age_group": "35-54", "cohort": "non_veteran", "urban": "true"}
    return usual | levels | {"year": year, "events": events, "population": population}


def by_level(rows: list[tuple]) -> dict[str, tuple]:
    return {level: figures for _, level, *figures in rows}


def test_two_groups_have_the_ratio_of_their_rates():
    found = by_level(rate_ratios([cell(40, 1000), cell(90, 1500, sex="F")]))
    # 90/1500 over 40/1000, with the variance of its logarithm 1/40 + 1/90.
    error = math.sqrt(1 / 40 + 1 / 90)
    assert found["F"] == pytest.approx([1.5, 1.5 * math.exp(-1.96 * error), 1.5 * math.exp(1.96 * error)], rel=1e-9)
    # One year says nothing about the trend.
    assert found["per year"] == [None, None, None]


def test_trend_and_confounded_groups():
    # Rates grow by a tenth a year and are three times as high for rural districts, which have most of the late years.
    cells = [cell(round(1e6 * 1.1**k * (3 if rural else 1)), 10**8 // (1 if rural else 2) * 2, 2001 + k, urban=str(not rural).lower())
             for k in range(5) for rural in (False, True)]
    for row in cells:
        row["population"] = 10**8
    found = by_level(rate_ratios(cells))
    assert found["false"][0] == pytest.approx(3, rel=1e-5) and found["per year"][0] == pytest.approx(1.1, rel=1e-5)


def test_levels_without_events():
    cells = [cell(10, 1000), cell(0, 500, cohort="vha_user"), cell(30, 1000, sex="F"), cell(0, 10, sex="F", cohort="vha_user")]
    found = by_level(rate_ratios(cells))
    assert found["vha_user"] == [0.0, None, None] and found["F"][0] == pytest.approx(3)
    assert by_level(rate_ratios([cell(0, 5), cell(0, 5, sex="F")])) == {"per year": [None] * 3, "F": [0.0, None, None]}
    # Without events at the level that the others are compared with there is no ratio.
    assert by_level(rate_ratios([cell(0, 5), cell(3, 5, sex="F")]))["F"] == [None, None, None]
    assert rate_ratios([]) == [("year", "per year", None, None, None)]


def test_fit_meets_the_observed_totals(spark, data_root):
    """At the maximum, expected events equal observed ones for each level and weighted by year."""
    source = os.path.join(data_root, "sf0.01")
    rows = adjusted_rate_ratios(spark, source).collect()
    ratios = {(row["factor"], row["level"]): row["rate_ratio"] for row in rows}
    cells = [row.asDict() for row in model_cells(RecordRates(Inputs(spark, source))).collect()]
    factors = ["sex", "age_group", "cohort", "urban"]
    weight = np.array([
        row["population"] * ratios["year", "per year"] ** (row["year"] - 2001) * math.prod(ratios.get((f, row[f]), 1.0) for f in factors)
        for row in cells
    ])
    events, years = np.array([row["events"] for row in cells]), np.array([row["year"] for row in cells])
    expected = weight * events.sum() / weight.sum()
    assert (expected @ years) == pytest.approx(events @ years, rel=1e-9)
    for factor in factors:
        for level in {row[factor] for row in cells}:
            here = np.array([row[factor] == level for row in cells])
            assert expected[here].sum() == pytest.approx(events[here].sum(), rel=1e-7)
    assert all(row["lower"] < row["rate_ratio"] < row["upper"] for row in rows) and len(rows) == 9


def write(spark, folder: str, name: str, rows: list[dict]) -> None:
    spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def test_decomposition_by_hand(spark, scratch):
    write(spark, scratch, STANDARD_POPULATION, [
        {"age_group": "young", "age_lo": 0, "age_hi": 49, "std_population": 1},
        {"age_group": "old", "age_lo": 50, "age_hi": None, "std_population": 1},
    ])
    write(spark, scratch, DISTRICTS, [{"district_id": 1, "district_name": "A", "state": "X", "urban": True}])
    people = {("vha_user", "young"): 200, ("other_veteran", "old"): 800, ("non_veteran", "young"): 600, ("non_veteran", "old"): 400}
    write(spark, scratch, POPULATION_ESTIMATES, [
        {"district_id": 1, "year": year, "sex": "M", "age_group": age, "cohort": cohort, "population": count, "vintage": 1}
        for year in (2001, 2002) for (cohort, age), count in people.items() if (year, cohort, age) != (2002, "vha_user", "young")
    ])
    from datetime import datetime, timezone

    events = {("vha_user", 30): 2, ("vha_user", 60): 16, ("non_veteran", 30): 3, ("non_veteran", 60): 4}
    who = [(cohort, age) for (cohort, age), count in events.items() for _ in range(count)]
    write(spark, scratch, DEATH_RECORDS, [
        {"record_id": k, "district_id": 1, "event_date": datetime(2001, 5, 1, tzinfo=timezone.utc), "sex": "M", "age": age, "cohort": cohort, "revision": 1}
        for k, (cohort, age) in enumerate(who)
    ])
    rows = {row["year"]: row for row in gap_decomposition_frame(RecordRates(Inputs(spark, scratch))).collect()}
    # Rates per 100,000: veterans 1000 and 2000, others 500 and 1000; shares 0.2 and 0.8, 0.6 and 0.4.
    assert rows[2001]["crude_gap"] == pytest.approx(1800 - 700)
    assert rows[2001]["rate_part"] == pytest.approx(500 * 0.4 + 1000 * 0.6)
    assert rows[2001]["age_part"] == pytest.approx(-0.4 * 750 + 0.4 * 1500)
    # In 2002 no young veterans are left to compare.
    assert rows[2002]["crude_gap"] is None and rows[2002]["rate_part"] is None and rows[2002]["age_part"] is None


def brute_force_break(years: list[int], rates: list[float]) -> tuple | None:
    x, y, best = np.array(years, float), np.array(rates), None
    for b in sorted(years):
        if (x < b).sum() < 2 or (x > b).sum() < 2:
            continue
        design = np.column_stack([np.ones(len(x)), np.minimum(x - b, 0), np.maximum(x - b, 0)])
        values = np.linalg.lstsq(design, y)[0]
        squares = ((y - design @ values) ** 2).sum()
        if best is None or squares < best[0]:
            best = (squares, b, *values)
    line = np.polyfit(x - x.mean(), y, 1)
    return (best[1], *best[2:], 1 - best[0] / ((y - np.polyval(line, x - x.mean())) ** 2).sum()) if best else None


def test_breaks_equal_least_squares(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    series: dict[str, dict[int, float]] = {}
    for row in age_standardised_rates(spark, source).filter("adj_rate IS NOT NULL").collect():
        series.setdefault(row["state"], {})[row["year"]] = row["adj_rate"]
    found = {row["state"]: tuple(row)[1:] for row in trend_breaks(spark, source).collect()}
    assert found.keys() == series.keys() and len(found) > 10
    for state, rates in series.items():
        wanted = brute_force_break(list(rates), list(rates.values()))
        assert found[state][0] == len(rates)
        assert found[state][1:] == (pytest.approx(wanted, rel=1e-6, abs=1e-9) if wanted else (None,) * 5)


def test_breaks_by_hand(spark):
    bent = [("bent", 2001 + k, 10.0 + 2 * min(k - 4, 0) - max(k - 4, 0)) for k in range(9)]
    straight = [("straight", 2001 + k, 5.0 + 0.1 * k) for k in range(7)]
    flat = [("zero", 2001 + k, 0.0) for k in range(5)]
    few = [("few", 2001 + k, 1.0) for k in range(4)] + [("few", 2010, None), ("none", 2001, None)]
    frame = spark.createDataFrame(bent + straight + flat + few, "state string, year int, adj_rate double")
    found = {row["state"]: row for row in trend_breaks_frame(frame).collect()}
    assert tuple(found["bent"])[1:] == (9, 2005, pytest.approx(10), pytest.approx(2), pytest.approx(-1), pytest.approx(1))
    # All years fit a straight line equally well: the first candidate counts, and nothing is gained.
    assert found["straight"]["break_year"] == 2003 and found["straight"]["fit_gain"] is None
    assert found["zero"]["break_year"] == 2003 and found["zero"]["slope_after"] == 0
    assert tuple(found["few"]) == ("few", 4, None, None, None, None, None) and "none" not in found
