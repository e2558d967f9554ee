"""Ingestion: type raw sheet rows and export lines into analysis tables.

Inputs keep every cell as text.  Sheet inputs hold one row per spreadsheet
row (rows 1-3 are title, blank and header); export inputs hold one row per
CSV line after the header.  These jobs are narrow transformations (filter
and per-column expressions), so they need no shuffle and scale with the
number of input files.  Each ``ingest_*`` job writes its table(s) to the
warehouse, replacing the earlier version atomically, and returns the
written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.cells import (
    count_value,
    decimal_value,
    empty_to_null,
    trimmed,
    whole_value,
    year_value,
)
from ratelens.plans import sql_cells as _q
from ratelens.sources import storage
from ratelens.sources.exports import read_export_lines
from ratelens.sources.tables import Inputs
from ratelens.sources.workbooks import name_cells, read_sheet_rows

HEADER_ROWS = 3

# Sheets of a national cohort workbook and the table each one is loaded into.
COHORT_SHEET_TABLES = {
    "Veteran": "cohort_all",
    "Recent Veteran VHA User": "cohort_in_care",
    "Other Veteran": "cohort_other",
}
ALL_SHEET = "Veteran"
IN_CARE_SHEET = "Recent Veteran VHA User"
OTHER_SHEET = "Other Veteran"

# The twelve measure cells of a cohort sheet, by position after the year.
COHORT_MEASURES = [
    f"{group}_{measure}"
    for group in ("total", "male", "female")
    for measure in ("deaths", "population", "crude_rate", "adj_rate")
]

# Category labels kept from pooled category exports, matched exactly.
ALLOWED_CATEGORIES = [
    "White",
    "Black",
    "American Indian / Alaska Native",
    "Asian / HI Native / Pac. Islander",
]

# Hyphen-separated file-name tokens that name the sex of an export.
MALE_TOKENS = ["men", "male"]
FEMALE_TOKENS = ["women", "female"]

# Sheets of an area workbook, and the cells of each by position.
AREA_PANEL_SHEET = "Veteran Suicides by State"
AREA_SEX_SHEET = "Veteran Suicides by Sex"
AREA_PANEL_CELLS = ["year", "region", "state", "deaths", "population", "crude_rate"]
AREA_SEX_CELLS = ["year", "region", "state", "sex", "deaths"]

EXPORT_TEXT_CELLS = ["key_label", "deaths", "population", "crude_rate", "age_adjusted_rate", "ypll"]
EXPORT_MEASURES = ["deaths", "population", "crude_rate", "age_adjusted_rate", "ypll"]


# ---------------------------------------------------------------- sheets


def sheet_data_rows(rows: DataFrame, year_cell: str = "year") -> DataFrame:
    """Rows after the header block whose year cell is a plain number.

    ``year`` becomes that number truncated toward zero; title, header,
    label, note and empty rows drop out.
    """
    year = year_value(year_cell)
    return rows.filter(F.col("row_no") > HEADER_ROWS).withColumn("year", year).filter(F.col("year").isNotNull())


def typed_cohort_sheets(rows: DataFrame) -> DataFrame:
    """National cohort sheet rows with a typed year and the measures as text."""
    return sheet_data_rows(rows).select("workbook", "sheet", "row_no", "year", *COHORT_MEASURES)


def typed_area_panel(rows: DataFrame) -> DataFrame:
    """Area-by-year sheet rows, typed; suppressed counts and missing rates NULL."""
    return sheet_data_rows(rows).select(
        "workbook",
        "row_no",
        "year",
        "region",
        "state",
        count_value("deaths").alias("deaths"),
        count_value("population").alias("population"),
        decimal_value("crude_rate").alias("crude_rate"),
    )


def typed_area_sex_panel(rows: DataFrame) -> DataFrame:
    """Area-by-year-by-sex sheet rows, typed; every sex label kept."""
    return sheet_data_rows(rows).select(
        "workbook",
        "row_no",
        "year",
        "region",
        "state",
        "sex",
        count_value("deaths").alias("deaths"),
    )


# --------------------------------------------------------------- exports


def sex_from_file_name(file_name: Column) -> Column:
    """``male`` or ``female`` from a whole hyphen-separated token of the name."""
    stem = F.regexp_replace(file_name, r"\.[^.]*$", "")
    tokens = F.split(stem, "-")

    def has_any(words: list[str]) -> Column:
        return F.exists(tokens, lambda t: t.isin(*words))

    return F.when(has_any(MALE_TOKENS), F.lit("male")).when(has_any(FEMALE_TOKENS), F.lit("female"))


def _non_empty(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != F.lit(""))


def export_row_kind(key_name: Column | None = None) -> Column:
    """``blank``, ``total``, ``data`` or ``note`` for an export line."""
    key_name = F.col("key_name") if key_name is None else key_name
    label = trimmed("key_label")
    blank = ~F.greatest(*[_non_empty(c) for c in EXPORT_TEXT_CELLS])
    has_measure = F.greatest(*[_non_empty(c) for c in EXPORT_MEASURES])
    year_ok = (key_name != F.lit("Year")) | label.rlike(r"^[+-]?[0-9]+\z")
    return (
        F.when(blank, F.lit("blank"))
        .when(label == F.lit("Total"), F.lit("total"))
        .when(_non_empty("key_label") & has_measure & year_ok, F.lit("data"))
        .otherwise(F.lit("note"))
    )


def classified_exports(rows: DataFrame) -> DataFrame:
    """Every export line with its kind and typed measures."""
    return rows.select(
        "file_name",
        "line_no",
        "key_name",
        F.col("key_label").alias("label"),
        export_row_kind().alias("row_kind"),
        whole_value("deaths").alias("deaths"),
        whole_value("population").alias("population"),
        decimal_value("crude_rate").alias("crude_rate"),
        decimal_value("age_adjusted_rate").alias("age_adjusted_rate"),
        whole_value("ypll").alias("ypll"),
    )


def yearly_by_sex(rows: DataFrame) -> DataFrame:
    """Yearly comparison export lines of both sexes, stacked, cells unchanged."""
    return rows.filter(F.col("key_name") == "Year").select(
        "file_name",
        "line_no",
        empty_to_null("key_label").alias("year_text"),
        *[empty_to_null(c).alias(c) for c in EXPORT_MEASURES],
        sex_from_file_name(F.col("file_name")).alias("sex"),
    )


def category_exports(rows: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Pooled category export lines of the allowed labels, typed."""
    allowed = ALLOWED_CATEGORIES if allowed is None else allowed
    return rows.filter((F.col("key_name") == "Race") & F.col("key_label").isin(*allowed)).select(
        "file_name",
        "line_no",
        F.col("key_label").alias("category"),
        whole_value("deaths").alias("deaths"),
        whole_value("population").alias("population"),
        decimal_value("crude_rate").alias("crude_rate"),
        decimal_value("age_adjusted_rate").alias("age_adjusted_rate"),
    )


def area_by_sex_exports(rows: DataFrame) -> DataFrame:
    """Pooled area export lines of both sexes, typed; total and note lines kept."""
    return rows.filter(F.col("key_name") == "State").select(
        "file_name",
        "line_no",
        empty_to_null("key_label").alias("state"),
        sex_from_file_name(F.col("file_name")).alias("sex"),
        whole_value("deaths").alias("deaths"),
        whole_value("population").alias("population"),
        decimal_value("crude_rate").alias("crude_rate"),
        decimal_value("age_adjusted_rate").alias("age_adjusted_rate"),
    )


# ----------------------------------------------------------------- jobs


class FileSources:
    """The four raw inputs read from published files instead of tables.

    ``cohort_workbooks`` hold the three national cohort sheets,
    ``area_workbooks`` the area-by-year and area-by-year-by-sex sheets, and
    ``export_files`` the CSV exports.  Each attribute has the shape of the
    corresponding input table, so every job runs unchanged on files.
    """

    def __init__(
        self,
        spark: SparkSession,
        cohort_workbooks: list[str],
        area_workbooks: list[str],
        export_files: list[str],
    ):
        self.spark = spark
        self.cohort_workbooks = cohort_workbooks
        self.area_workbooks = area_workbooks
        self.export_files = export_files

    @property
    def cohort_sheet_rows(self) -> DataFrame:
        rows = read_sheet_rows(self.spark, self.cohort_workbooks, list(COHORT_SHEET_TABLES))
        return name_cells(rows, ["year", *COHORT_MEASURES])

    @property
    def area_panel_rows(self) -> DataFrame:
        rows = read_sheet_rows(self.spark, self.area_workbooks, [AREA_PANEL_SHEET])
        return name_cells(rows, AREA_PANEL_CELLS, keep_sheet=False)

    @property
    def area_sex_rows(self) -> DataFrame:
        rows = read_sheet_rows(self.spark, self.area_workbooks, [AREA_SEX_SHEET])
        return name_cells(rows, AREA_SEX_CELLS, keep_sheet=False)

    @property
    def export_rows(self) -> DataFrame:
        return read_export_lines(self.spark, self.export_files)


def ingested_tables(inputs: Inputs | FileSources) -> dict[str, DataFrame]:
    """The eight typed tables, by table name, as lazy DataFrames."""
    cohort = typed_cohort_sheets(inputs.cohort_sheet_rows)
    exports = inputs.export_rows
    tables = {name: cohort.filter(F.col("sheet") == sheet) for sheet, name in COHORT_SHEET_TABLES.items()}
    tables.update(
        {
            "comparison_yearly": yearly_by_sex(exports),
            "comparison_category": category_exports(exports),
            "comparison_area_sex": area_by_sex_exports(exports),
            "area_panel": typed_area_panel(inputs.area_panel_rows),
            "area_sex_panel": typed_area_sex_panel(inputs.area_sex_rows),
        }
    )
    return tables


def _write_and_read(spark: SparkSession, source_dir: str, name: str, df: DataFrame) -> DataFrame:
    root = storage.warehouse_dir(spark, source_dir)
    storage.replace_table(df, root, name)
    return storage.read_table(spark, root, name)


def ingest_cohort_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the three cohort sheets into one table per sheet; return their union."""
    root = storage.warehouse_dir(spark, source_dir)
    tables = ingested_tables(Inputs(spark, source_dir))
    names = list(COHORT_SHEET_TABLES.values())
    storage.write_tables(spark, root, {name: tables[name] for name in names})
    result = None
    for name in names:
        part = storage.read_table(spark, root, name)
        result = part if result is None else result.unionByName(part)
    return result


def ingest_yearly_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stack yearly comparison exports of both sexes, tagging sex from the file name."""
    return _write_and_read(spark, source_dir, "comparison_yearly", yearly_by_sex(Inputs(spark, source_dir).export_rows))


def ingest_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load pooled category exports, keeping the allowed labels, typed."""
    df = category_exports(Inputs(spark, source_dir).export_rows)
    return _write_and_read(spark, source_dir, "comparison_category", df)


def ingest_area_by_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stack pooled area exports of both sexes into one typed table."""
    df = area_by_sex_exports(Inputs(spark, source_dir).export_rows)
    return _write_and_read(spark, source_dir, "comparison_area_sex", df)


def ingest_area_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every area-by-year sheet into the typed area panel."""
    df = typed_area_panel(Inputs(spark, source_dir).area_panel_rows)
    return _write_and_read(spark, source_dir, "area_panel", df)


def ingest_area_sex_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load every area-by-year-by-sex sheet into the typed area-sex panel."""
    df = typed_area_sex_panel(Inputs(spark, source_dir).area_sex_rows)
    return _write_and_read(spark, source_dir, "area_sex_panel", df)


def classify_export_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Label every export line as data, total, blank or note and type its measures."""
    return classified_exports(Inputs(spark, source_dir).export_rows)


def load_files(
    spark: SparkSession,
    warehouse: str,
    cohort_workbooks: list[str],
    area_workbooks: list[str],
    export_files: list[str],
) -> DataFrame:
    """Ingest published workbooks and CSV exports into the eight typed tables.

    Returns ``(table_name, row_count)`` per written table; each table is
    replaced as a whole new version under ``warehouse``.
    """
    sources = FileSources(spark, cohort_workbooks, area_workbooks, export_files)
    return storage.write_tables(spark, warehouse, ingested_tables(sources))


def load_all_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every ingestion job; report ``(table_name, row_count)`` per written table.

    Each table is replaced as a whole new version, so a run stopped midway
    and rerun never leaves a table mixed.
    """
    root = storage.warehouse_dir(spark, source_dir)
    return storage.write_tables(spark, root, ingested_tables(Inputs(spark, source_dir)))


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the input tables that state each job's result.


_NON_EMPTY = "coalesce({c}, '') <> ''"

TYPED_COHORT_SHEETS_SQL = f"""
SELECT workbook, sheet, row_no, {_q.year('year')} AS year, {', '.join(COHORT_MEASURES)}
FROM cohort_sheet_rows
WHERE row_no > {HEADER_ROWS} AND {_q.year('year')} IS NOT NULL
"""

TYPED_AREA_PANEL_SQL = f"""
SELECT workbook, row_no, {_q.year('year')} AS year, region, state,
       {_q.count('deaths')} AS deaths, {_q.count('population')} AS population,
       {_q.dec('crude_rate')} AS crude_rate
FROM area_panel_rows
WHERE row_no > {HEADER_ROWS} AND {_q.year('year')} IS NOT NULL
"""

TYPED_AREA_SEX_PANEL_SQL = f"""
SELECT workbook, row_no, {_q.year('year')} AS year, region, state, sex, {_q.count('deaths')} AS deaths
FROM area_sex_rows
WHERE row_no > {HEADER_ROWS} AND {_q.year('year')} IS NOT NULL
"""

YEARLY_BY_SEX_SQL = f"""
SELECT file_name, line_no, NULLIF(key_label, '') AS year_text,
       {', '.join(f"NULLIF({c}, '') AS {c}" for c in EXPORT_MEASURES)},
       {_q.sex_of_file('file_name')} AS sex
FROM export_rows WHERE key_name = 'Year'
"""

CATEGORY_EXPORTS_SQL = f"""
SELECT file_name, line_no, key_label AS category,
       {_q.whole('deaths')} AS deaths, {_q.whole('population')} AS population,
       {_q.dec('crude_rate')} AS crude_rate, {_q.dec('age_adjusted_rate')} AS age_adjusted_rate
FROM export_rows
WHERE key_name = 'Race' AND key_label IN ({', '.join("'" + c + "'" for c in ALLOWED_CATEGORIES)})
"""

AREA_BY_SEX_EXPORTS_SQL = f"""
SELECT file_name, line_no, NULLIF(key_label, '') AS state, {_q.sex_of_file('file_name')} AS sex,
       {_q.whole('deaths')} AS deaths, {_q.whole('population')} AS population,
       {_q.dec('crude_rate')} AS crude_rate, {_q.dec('age_adjusted_rate')} AS age_adjusted_rate
FROM export_rows WHERE key_name = 'State'
"""

EXPORT_ROW_KIND_SQL = f"""
CASE
  WHEN NOT ({' OR '.join(_NON_EMPTY.format(c=c) for c in EXPORT_TEXT_CELLS)}) THEN 'blank'
  WHEN trim(key_label) = 'Total' THEN 'total'
  WHEN {_NON_EMPTY.format(c='key_label')}
       AND ({' OR '.join(_NON_EMPTY.format(c=c) for c in EXPORT_MEASURES)})
       AND (key_name <> 'Year' OR regexp_full_match(trim(key_label), '{_q.WHOLE_PATTERN}')) THEN 'data'
  ELSE 'note'
END
"""

CLASSIFIED_EXPORTS_SQL = f"""
SELECT file_name, line_no, key_name, key_label AS label, {EXPORT_ROW_KIND_SQL} AS row_kind,
       {_q.whole('deaths')} AS deaths, {_q.whole('population')} AS population,
       {_q.dec('crude_rate')} AS crude_rate, {_q.dec('age_adjusted_rate')} AS age_adjusted_rate,
       {_q.whole('ypll')} AS ypll
FROM export_rows
"""

LOADED_TABLE_SIZES_SQL = f"""
WITH cohort AS ({TYPED_COHORT_SHEETS_SQL})
SELECT 'cohort_all' AS table_name, count(*) AS row_count FROM cohort WHERE sheet = '{ALL_SHEET}'
UNION ALL SELECT 'cohort_in_care', count(*) FROM cohort WHERE sheet = '{IN_CARE_SHEET}'
UNION ALL SELECT 'cohort_other', count(*) FROM cohort WHERE sheet = '{OTHER_SHEET}'
UNION ALL SELECT 'comparison_yearly', count(*) FROM ({YEARLY_BY_SEX_SQL})
UNION ALL SELECT 'comparison_category', count(*) FROM ({CATEGORY_EXPORTS_SQL})
UNION ALL SELECT 'comparison_area_sex', count(*) FROM ({AREA_BY_SEX_EXPORTS_SQL})
UNION ALL SELECT 'area_panel', count(*) FROM ({TYPED_AREA_PANEL_SQL})
UNION ALL SELECT 'area_sex_panel', count(*) FROM ({TYPED_AREA_SEX_PANEL_SQL})
"""
