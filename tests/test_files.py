"""Round trips through published file formats: CSV exports and workbooks.

Every file here is made up for the test: it imitates the layout of the
published exports (byte-order mark, quoted fields, a Total line, a blank
line and notes with commas) and of the workbooks (title, blank and header
rows, suppressed counts, note rows).
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ratelens.plans.ingest import (
    AREA_PANEL_SHEET,
    AREA_SEX_SHEET,
    ingested_tables,
    load_files,
    typed_area_panel,
    FileSources,
)
from ratelens.sources import storage
from ratelens.sources.exports import read_export_lines
from ratelens.sources.workbooks import read_sheet_rows
from tests.xlsx import write_workbook

EXPORT_LINES = [
    ["Year", "Deaths", "Population", "Crude Rate", "Age-Adjusted Rate", "Years of Potential Life Lost"],
    ["2022", "4,321", "98,765,432", "4.38", "4.02", "10,203"],
    ["2021", " 1 234 ", "160,000", "--*", ".", ""],
    ["Total", "4,322", "98,925,432", "4.37", "4.01", "10,203"],
    ["", "", "", "", "", ""],
    ["Data Years: 2021 to 2022, see notes"],
    ["--* Rates based on fewer than 20 deaths are unreliable"],
]


def _write_export(path: str, lines: list[list[str]]) -> None:
    text = "\n".join(",".join('"' + cell.replace('"', '""') + '"' for cell in line) for line in lines)
    with open(path, "w", encoding="utf-8-sig", newline="") as f:
        f.write(text)


def test_export_lines_keep_numbers_text_and_line_numbers(spark, scratch):
    path = os.path.join(scratch, "reports-yearly-men-export.csv")
    _write_export(path, EXPORT_LINES)
    rows = read_export_lines(spark, [path]).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [2, 3, 4, 5, 6, 7]
    assert {r.key_name for r in rows} == {"Year"}
    assert rows[0].key_label == "2022" and rows[0].deaths == "4,321" and rows[0].population == "98,765,432"
    assert rows[1].deaths == " 1 234 " and rows[1].crude_rate == "--*"
    assert rows[3].key_label == "" and rows[3].ypll == ""
    assert rows[4].key_label == "Data Years: 2021 to 2022, see notes" and rows[4].deaths == ""
    assert rows[0].file_name == "reports-yearly-men-export.csv"


def _workbooks(folder: str) -> tuple[str, str]:
    head = [["Table 1. Event counts and rates"], [], ["Year", "Deaths", "Population", "Crude Rate", "Adjusted Rate"]]
    cohort = os.path.join(folder, "cohort-book.xlsx")
    write_workbook(
        cohort,
        {
            "Veteran": head + [[2005, "4,332", 18241311, 23.7, 22.7, 4195], ["2006.0", "<10", "17,905,137", ".", "24.4"], ["Rates per 100,000"]],
            "Recent Veteran VHA User": head + [[2005, 900, 1500000, 60.0, 58.5]],
            "Other Veteran": head + [[2005, 3432, 16741311, 20.5, 20.1]],
        },
    )
    area = os.path.join(folder, "area-book.xlsx")
    area_head = [["Events by area and year"], [], ["Year", "Region", "State", "Events", "Population", "Crude Rate"]]
    write_workbook(
        area,
        {
            AREA_PANEL_SHEET: area_head
            + [[2019, "West", "Alaska", 20, 50000, 40.0], ["2020", None, "Alaska ", "<10", "n/a", "--"], ["Note: small counts withheld"]],
            AREA_SEX_SHEET: area_head[:2] + [["Year", "Region", "State", "Sex", "Events"], [2019, "West", "Alaska", "Male", 15], [2019, "West", "Alaska", "female", "<10"]],
        },
    )
    return cohort, area


def test_workbooks_and_exports_load_twice_to_the_same_tables(spark, scratch):
    cohort, area = _workbooks(scratch)
    export = os.path.join(scratch, "reports-yearly-women-export.csv")
    _write_export(export, EXPORT_LINES)
    warehouse = os.path.join(scratch, "warehouse")
    first = {r.table_name: r.row_count for r in load_files(spark, warehouse, [cohort], [area], [export]).collect()}
    snapshot = {name: sorted(storage.read_table(spark, warehouse, name).collect()) for name in first}
    second = {r.table_name: r.row_count for r in load_files(spark, warehouse, [cohort], [area], [export]).collect()}
    assert first == second
    assert {name: sorted(storage.read_table(spark, warehouse, name).collect()) for name in first} == snapshot
    assert first["cohort_all"] == 2 and first["cohort_in_care"] == 1 and first["area_panel"] == 2
    assert first["area_sex_panel"] == 2 and first["comparison_yearly"] == 6

    veteran = storage.read_table(spark, warehouse, "cohort_all").orderBy("row_no").collect()
    assert [(r.year, r.total_deaths, r.total_population) for r in veteran] == [(2005, "4,332", "18241311"), (2006, "<10", "17,905,137")]
    assert veteran[0].female_adj_rate is None
    panel = storage.read_table(spark, warehouse, "area_panel").orderBy("row_no").collect()
    assert [(r.year, r.state, r.deaths, r.population, r.crude_rate) for r in panel] == [
        (2019, "Alaska", 20, 50000, 40.0),
        (2020, "Alaska ", None, None, None),
    ]
    yearly = storage.read_table(spark, warehouse, "comparison_yearly").filter(F.col("line_no") == 2).collect()[0]
    assert yearly.sex == "female" and yearly.year_text == "2022" and yearly.deaths == "4,321"


def test_file_sources_match_table_shapes(spark, scratch):
    cohort, area = _workbooks(scratch)
    sources = FileSources(spark, [cohort], [area], [])
    typed = typed_area_panel(sources.area_panel_rows)
    assert typed.columns == ["workbook", "row_no", "year", "region", "state", "deaths", "population", "crude_rate"]
    assert sources.cohort_sheet_rows.columns[:4] == ["workbook", "sheet", "row_no", "year"]
    assert set(ingested_tables(FileSources(spark, [cohort], [area], [])).keys()) >= {"area_panel", "cohort_all"}


def test_rich_text_and_inline_strings(spark, scratch):
    import zipfile

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    path = os.path.join(scratch, "rich.xlsx")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            f'<Relationship Id="rId1" Type="{rel}/worksheet" Target="/xl/worksheets/one.xml"/></Relationships>',
        )
        z.writestr(
            "xl/sharedStrings.xml",
            f'<sst xmlns="{main}"><si><r><t>Year</t></r><r><t> total</t></r><rPh><t>hint</t></rPh></si></sst>',
        )
        z.writestr(
            "xl/worksheets/one.xml",
            f'<worksheet xmlns="{main}"><sheetData><row r="2"><c r="A2" t="s"><v>0</v></c>'
            f'<c r="C2" t="inlineStr"><is><t>&lt;10</t></is></c><c r="D2"><v>12.5</v></c></row></sheetData></worksheet>',
        )
    rows = read_sheet_rows(spark, [path]).collect()
    assert [(r.sheet, r.row_no, r.cells) for r in rows] == [("S", 2, ["Year total", None, "<10", "12.5"])]


def test_line_numbers_stay_exact_across_splits(spark, scratch):
    lines = [EXPORT_LINES[0]] + [[str(1000 + i), f"{i},000", "1", "2.5", "2.4", ""] for i in range(400)] + EXPORT_LINES[3:]
    path = os.path.join(scratch, "reports-state-male-export.csv")
    _write_export(path, lines)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = read_export_lines(spark, [path]).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_line = {r.line_no: r for r in rows}
    assert sorted(by_line) == list(range(2, len(lines) + 1))
    assert all(by_line[i + 2].key_label == str(1000 + i) and by_line[i + 2].deaths == f"{i},000" for i in range(400))
    assert by_line[402].key_label == "Total" and {r.key_name for r in rows} == {"Year"}


def test_several_workbooks_in_one_batch_leave_in_pieces(spark, tmp_path):
    wanted = set()
    for book in range(3):
        # More rows than a piece holds, and a sheet without any.
        rows = [[2000 + book, k, None if k % 2 else f"text {k}"] for k in range(5200)]
        write_workbook(str(tmp_path / f"book-{book}.xlsx"), {"State": rows, "Empty": []})
        wanted |= {(f"book-{book}.xlsx", "State", k + 1, str(k)) for k in range(len(rows))}
    found = read_sheet_rows(spark, [str(tmp_path)]).coalesce(1)
    assert found.count() == len(wanted)
    assert {(row["workbook"], row["sheet"], row["row_no"], row["cells"][1]) for row in found.collect()} == wanted
