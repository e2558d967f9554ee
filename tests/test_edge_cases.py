"""Hand-worked small tables with known results, including odd rows.

All values are invented for the tests.  Inputs are written as Parquet
tables in a fresh folder and the jobs run on them end to end.
"""

from __future__ import annotations

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratelens.functions import cells, round_half_away, round_half_even
from ratelens.plans import areas, audits, compare, trends
from ratelens.plans.ingest import COHORT_MEASURES
from ratelens.sources.tables import SCHEMAS, Inputs

BLANK = {m: None for m in COHORT_MEASURES}


def _cohort_row(sheet, row_no, year, population=None, total=None, male=None, female=None):
    row = {"workbook": "book-a.xlsx", "sheet": sheet, "row_no": row_no, "year": year, **BLANK}
    row.update(total_population=population, total_adj_rate=total, male_adj_rate=male, female_adj_rate=female)
    row.update(total_crude_rate=total, male_crude_rate=male, female_crude_rate=female)
    return row


def _header(sheet):
    return [
        _cohort_row(sheet, 1, "Table 1. Rates"),
        _cohort_row(sheet, 2, None),
        _cohort_row(sheet, 3, "Year", "Population", "Adjusted Rate"),
    ]


def _export(file_name, line_no, label, adjusted):
    return {
        "file_name": file_name,
        "line_no": line_no,
        "key_name": "Year",
        "key_label": label,
        "deaths": "1,000",
        "population": "2,000,000",
        "crude_rate": adjusted,
        "age_adjusted_rate": adjusted,
        "ypll": "",
    }


@pytest.fixture(scope="module")
def cohort_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("cohort"))
    veteran = _header("Veteran") + [
        _cohort_row("Veteran", 4, "2000", "2,000,000", "19.0", "21.0", "7.0"),
        _cohort_row("Veteran", 5, "2001", "2000000", "20.0", "22.0", "8.0"),
        _cohort_row("Veteran", 6, "2001", "1000000", "99.0", "99.0", "99.0"),
        _cohort_row("Veteran", 7, " 2002.0 ", "2000000", " . ", "0", "9.0"),
        _cohort_row("Veteran", 8, "2003", "2000000", "25.0", "27.5", "."),
        _cohort_row("Veteran", 9, "Note: rates per 100,000"),
    ]
    in_care = _header("Recent Veteran VHA User") + [
        _cohort_row("Recent Veteran VHA User", 4, "2001", "2000000", "40.0"),
        _cohort_row("Recent Veteran VHA User", 5, "2003", "2000000", "45.0"),
    ]
    other = _header("Other Veteran") + [
        _cohort_row("Other Veteran", 4, "2001", "2000000", "8.0"),
        _cohort_row("Other Veteran", 5, "2003", "2000000", "11.0"),
    ]
    sheets = pd.DataFrame(veteran + in_care + other).astype({"row_no": "int32"})
    sheets.to_parquet(os.path.join(folder, "cohort_sheet_rows.parquet"))
    men, women = "reports-yearly-men-export-1.csv", "reports-yearly-women-export-2.csv"
    exports = [
        _export(men, 2, "2001", "18.0"),
        _export(men, 3, "2002", "18.5"),
        _export(men, 4, "Total", "18.2"),
        _export(women, 2, "2001", "4.0"),
        _export(women, 3, "2002", "0.0"),
        _export(women, 4, "Total", "2.0"),
    ]
    pd.DataFrame(exports).astype({"line_no": "int32"}).to_parquet(os.path.join(folder, "export_rows.parquet"))
    return folder


def _by_year(df, *columns):
    return {r["year"]: tuple(r[c] for c in columns) for r in df.collect()}


def test_rate_gap_filters_and_gaps(spark, cohort_dir):
    result = _by_year(compare.rate_gap(spark, cohort_dir), "male_gap", "female_gap")
    assert result == {2001: (4.0, 4.0), 2002: (-18.5, 9.0), 2003: (None, None)}


def test_sex_ratio_nulls_on_zero_divisor(spark, cohort_dir):
    result = _by_year(compare.sex_ratio(spark, cohort_dir), "female_to_male_ratio")
    assert result[2001][0] == pytest.approx(8.0 / 22.0)
    assert result[2002] == (None,) and result[2003] == (None,)


def test_yoy_change_carries_forward(spark, cohort_dir):
    result = _by_year(trends.yoy_change(spark, cohort_dir), "yoy_pct", "rising")
    assert result == {2001: (None, False), 2002: (0.0, False), 2003: (25.0, True)}


def test_headline_change(spark, cohort_dir):
    row = trends.headline_change(spark, cohort_dir).collect()[0]
    assert (row.latest_year, row.latest_rate, row.base_rate, row.delta) == (2003, 25.0, 20.0, 5.0)


def test_excess_ratio_in_chosen_year(spark, cohort_dir):
    row = compare.excess_ratio(spark, cohort_dir, year=2001).collect()[0]
    assert row.ratio == 2.0 and row.ratio_status == "Shown"
    row = compare.excess_ratio(spark, cohort_dir, year=2002).collect()[0]
    assert row.ratio is None and row.ratio_status == "Not available" and row.comparison_status == "Shown"


def test_cohort_gap_and_growth_round_half_even(spark, cohort_dir):
    gaps = _by_year(compare.cohort_gap(spark, cohort_dir), "access_gap")
    assert gaps == {2001: (-32.0,), 2003: (-34.0,)}
    row = trends.cohort_growth(spark, cohort_dir).collect()[0]
    assert (row.vha_growth_pct, row.other_growth_pct, row.growth_gap_pts) == (12.0, 38.0, 26.0)


AREA_ROWS = [
    ("2019", "West", "Alaska", "20", "50000", "40.0"),
    ("2020", "West", "Alaska", "<10", "50000", "--"),
    ("2019", "South", "Texas", "300", "1,000,000", "30.0"),
    ("2020", "South", "Texas", "330", "1000000", "33.0"),
    ("2019", "Northeast", "Vermont", "<10", "40000", "--"),
    ("2020", "Northeast", "Vermont", "<10", "40000", "."),
    ("2020", "All", "Total", "345", "1090000", "31.7"),
    ("2020", None, "Ohio", "100", "500000", "20.0"),
]


@pytest.fixture(scope="module")
def area_dir(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("area"))
    head = [("Events by area", None, None, None, None, None), (None,) * 6, ("Year", "Region", "State", "Events", "Population", "Crude Rate")]
    rows = head + AREA_ROWS + [("Note: <10 means fewer than ten events", None, None, None, None, None)]
    frame = pd.DataFrame(rows, columns=["year", "region", "state", "deaths", "population", "crude_rate"])
    frame.insert(0, "row_no", pd.Series(range(1, len(frame) + 1), dtype="int32"))
    frame.insert(0, "workbook", "area-book.xlsx")
    frame.to_parquet(os.path.join(folder, "area_panel_rows.parquet"))
    codes = pd.DataFrame({"state": ["Alaska", "Texas", "Vermont", "Ohio"], "abbrev": ["AK", "TX", "VT", "OH"]})
    codes.to_parquet(os.path.join(folder, "area_codes.parquet"))
    return folder


def _rates(df):
    return {r["state"]: r["crude_rate"] for r in df.collect()}


def test_pooled_area_rate_understates_suppressed(spark, area_dir):
    assert _rates(areas.pooled_area_rate(spark, area_dir)) == {"Texas": 31.5, "Alaska": 20.0, "Vermont": 0.0}


def test_pooled_rate_bounds(spark, area_dir):
    rows = {r.state: (r.rate_low, r.rate_high) for r in areas.pooled_area_rate_bounds(spark, area_dir).collect()}
    # Alaska: 20 events plus one suppressed cell of up to 9 over 100000 people.
    assert rows["Alaska"] == (20.0, 29.0)
    assert rows["Vermont"] == (0.0, 22.5) and rows["Texas"] == (31.5, 31.5)


def test_pooled_area_rate_excluding_suppressed(spark, area_dir):
    rates = _rates(areas.pooled_area_rate_excluding_suppressed(spark, area_dir))
    assert rates == {"Texas": 31.5, "Alaska": 40.0, "Vermont": None}


def test_region_highlight_bounds_over_all_areas(spark, area_dir):
    rows = areas.region_highlight(spark, area_dir, regions=["West"]).collect()
    assert [(r.state, r.rate_min, r.rate_max) for r in rows] == [("Alaska", 0.0, 31.5)]


def test_national_rate_counts_every_row(spark, area_dir):
    result = {r.year: r.national_rate for r in areas.national_rate(spark, area_dir).collect()}
    assert result[2019] == pytest.approx(29.3578, abs=1e-4)
    assert result[2020] == pytest.approx(28.9179, abs=1e-4)


def test_national_rate_restricted_to_coded_areas(spark, area_dir):
    from ratelens.plans.ingest import typed_area_panel

    panel = typed_area_panel(spark.read.parquet(os.path.join(area_dir, "area_panel_rows.parquet")))
    codes = spark.read.parquet(os.path.join(area_dir, "area_codes.parquet"))
    result = {r.year: r.national_rate for r in areas.national_rate_frame(panel, codes).collect()}
    # 2020 without the Total row: (330 + 100) / (50000 + 1000000 + 40000 + 500000)
    assert result[2020] == pytest.approx(430 / 1590000 * 100000)


def test_area_snapshot_labels(spark, area_dir):
    rows = {r.state: r for r in trends.area_snapshot(spark, area_dir).collect()}
    texas = rows["Texas"]
    assert (texas.latest_rate, texas.change, texas.rate_label, texas.change_label) == (
        33.0,
        3.0,
        "33.0 per 100K",
        "+3.0 since 2019",
    )
    assert rows["Alaska"].status == "Suppressed" and rows["Alaska"].rate_label == "Suppressed"
    assert rows["Vermont"].change_label is None


def test_area_extremes_overlap(spark, area_dir):
    rows = areas.area_extremes(spark, area_dir, k=2).collect()
    high = [r.state for r in sorted(rows, key=lambda r: r.rank) if r.side == "highest"]
    low = [r.state for r in sorted(rows, key=lambda r: r.rank) if r.side == "lowest"]
    assert high == ["Texas", "Alaska"] and low == ["Vermont", "Alaska"]


def test_scalar_parsers(spark):
    texts = [" 12 ", "1,234", ".", "<10", "--*", "", "2005.0", "-3", "1e5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(
        "t",
        cells.decimal_value("t").alias("rate"),
        cells.whole_value("t").alias("whole"),
        cells.count_value("t").alias("count"),
        cells.year_value("t").alias("year"),
    ).collect()
    got = {r["t"]: (r["rate"], r["whole"], r["count"], r["year"]) for r in rows}
    assert got[" 12 "] == (12.0, 12, 12, 12)
    assert got["1,234"] == (None, 1234, 1234, None)
    for missing in [".", "<10", "--*", "", "1e5", None]:
        assert got[missing] == (None, None, None, None)
    assert got["2005.0"] == (2005.0, None, 2005, 2005)
    assert got["-3"] == (-3.0, -3, -3, -3)


def test_rounding_modes(spark):
    df = spark.createDataFrame([(0.125,), (1.005,), (-0.125,), (2.5,)], "x double")
    rows = df.select(
        round_half_away(F.col("x"), 2).alias("away"),
        round_half_even(F.col("x"), 2).alias("even"),
        round_half_even(F.col("x"), 0).alias("whole"),
    ).collect()
    assert [(r.away, r.even) for r in rows[:3]] == [(0.13, 0.12), (1.0, 1.0), (-0.13, -0.12)]
    assert rows[3].whole == 2.0


def test_hot_record_copies_collapse(spark, data_root, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from ratelens.plans import record_rates, records

    source = os.path.join(data_root, "odd")
    raw = pq.read_table(os.path.join(source, "death_records.parquet"))
    # Made up for the test: a third of all rows become copies of one record version.
    hot = raw.slice(0, 1)
    copies = pa.concat_tables([hot] * (raw.num_rows // 2))
    folder = str(tmp_path)
    pq.write_table(pa.concat_tables([raw, copies]), os.path.join(folder, "death_records.parquet"))
    for name in ("population_estimates", "districts", "standard_population", "area_codes"):
        pq.write_table(pq.read_table(os.path.join(source, f"{name}.parquet")), os.path.join(folder, f"{name}.parquet"))
    with_copies = record_rates.national_rate_from_records(spark, folder).orderBy("year").collect()
    plain = record_rates.national_rate_from_records(spark, source).orderBy("year").collect()
    assert with_copies == plain
    assert records.merge_death_records(spark, folder).count() == raw.group_by("record_id").aggregate([]).num_rows


def test_record_years_do_not_depend_on_session_time_zone(spark, data_root):
    from ratelens.plans import record_rates, records

    source = os.path.join(data_root, "sf0.001")
    previous = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Pacific/Kiritimati"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append(
                [
                    sorted(map(tuple, job(spark, source).collect()))
                    for job in (records.late_registration_profile, records.registration_completeness, record_rates.events_per_day)
                ]
            )
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert results[0] == results[1] == results[2]


def test_unparsable_cells_name_workbook_and_sheet(spark, tmp_path):
    folder = str(tmp_path)
    sheets = [row for sheet in ("Veteran", "Other Veteran") for row in [*_header(sheet), _cohort_row(sheet, 4, "2001", "12 or so", "1.5")]]
    inputs = Inputs(spark, folder)
    for name, rows in {"cohort_sheet_rows": sheets, "area_panel_rows": [], "area_sex_rows": [], "export_rows": []}.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))
    found = {tuple(row) for row in audits.unparsable_cells_frame(inputs).collect()}
    assert found == {
        ("cohort_sheet_rows", f"book-a.xlsx | {sheet}", 4, "total_population", "12 or so") for sheet in ("Veteran", "Other Veteran")
    }
