"""Audits of the loaded tables: duplicate keys, missing values, stacked
sub-tables, export totals and cells that are neither numbers nor known
missing markers.  Each audit returns its findings as rows; clean input
gives few or none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.cells import MISSING_MARKERS, count_value, is_known_missing
from ratelens.operators.aggregate import sum_or_zero
from ratelens.operators.quality import duplicate_keys, null_counts
from ratelens.plans.compare import MIN_POPULATION
from ratelens.plans.ingest import (
    COHORT_MEASURES,
    EXPORT_MEASURES,
    classified_exports,
    export_row_kind,
    sheet_data_rows,
    typed_area_panel,
    typed_area_sex_panel,
    typed_cohort_sheets,
)
from ratelens.plans import sql_cells as _q
from ratelens.plans.ingest import (
    CLASSIFIED_EXPORTS_SQL,
    EXPORT_ROW_KIND_SQL,
    TYPED_AREA_PANEL_SQL,
    TYPED_AREA_SEX_PANEL_SQL,
    TYPED_COHORT_SHEETS_SQL,
)
from ratelens.sources import storage
from ratelens.sources.tables import AREA_PANEL_ROWS, AREA_SEX_ROWS, COHORT_SHEET_ROWS, EXPORT_ROWS, Inputs

# Key of each typed sheet table, in the order the parts are reported.
SHEET_TABLE_KEYS = {
    "cohort_sheets": ["workbook", "sheet", "year"],
    "area_panel": ["workbook", "year", "state"],
    "area_sex_panel": ["workbook", "year", "state", "sex"],
}


def _typed_sheet_tables(inputs: Inputs) -> dict[str, DataFrame]:
    return {
        "cohort_sheets": typed_cohort_sheets(inputs.cohort_sheet_rows),
        "area_panel": typed_area_panel(inputs.area_panel_rows),
        "area_sex_panel": typed_area_sex_panel(inputs.area_sex_rows),
    }


def _union_all(frames: list[DataFrame]) -> DataFrame:
    result = frames[0]
    for frame in frames[1:]:
        result = result.unionByName(frame)
    return result


def duplicate_year_report_frame(typed_cohort: DataFrame, min_population: int = MIN_POPULATION) -> DataFrame:
    """Years occurring more than once in a sheet, and how many pass the filter."""
    over = count_value("total_population") > F.lit(min_population)
    return (
        typed_cohort.groupBy("workbook", "sheet", "year")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(over).alias("rows_over_threshold"))
        .filter(F.col("rows") > 1)
    )


def total_reconciliation_frame(classified: DataFrame) -> DataFrame:
    """Per export file, the sum of its data lines against its Total line."""
    data = F.col("row_kind") == "data"
    total = F.struct(F.col("deaths").alias("deaths"), F.col("population").alias("population"))
    return (
        classified.groupBy("file_name")
        .agg(
            F.count_if(data).alias("data_lines"),
            F.count_if(data & F.col("deaths").isNull()).alias("unparsed_lines"),
            sum_or_zero(F.when(data, F.col("deaths"))).alias("data_deaths"),
            sum_or_zero(F.when(data, F.col("population"))).alias("data_population"),
            F.min_by(total, F.when(F.col("row_kind") == "total", F.col("line_no"))).alias("_total"),
        )
        .select(
            "file_name",
            "data_lines",
            "unparsed_lines",
            "data_deaths",
            F.col("_total.deaths").alias("total_deaths"),
            (F.col("_total.deaths") - F.col("data_deaths")).alias("deaths_diff"),
            "data_population",
            F.col("_total.population").alias("total_population"),
            (F.col("_total.population") - F.col("data_population")).alias("population_diff"),
        )
    )


def _cells(rows: DataFrame, source: str, origin: str | Column, row_no: str, columns: list[str]) -> DataFrame:
    """One row per measure cell: source, origin, row number, column and raw text."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in columns])
    ).alias("cell")
    return rows.select(
        F.lit(source).alias("source"),
        (F.col(origin) if isinstance(origin, str) else origin).alias("origin"),
        F.col(row_no).alias("row_no"),
        cells,
    ).select("source", "origin", "row_no", "cell.column_name", "cell.raw_text")


def unparsable_cells_frame(inputs: Inputs) -> DataFrame:
    """Measure cells of data rows that are neither a number nor a missing marker."""
    exports = inputs.export_rows.filter(export_row_kind() == F.lit("data"))
    frames = [
        _cells(exports, EXPORT_ROWS, "file_name", "line_no", EXPORT_MEASURES),
        _cells(sheet_data_rows(inputs.area_panel_rows), AREA_PANEL_ROWS, "workbook", "row_no",
               ["deaths", "population", "crude_rate"]),
        _cells(sheet_data_rows(inputs.area_sex_rows), AREA_SEX_ROWS, "workbook", "row_no", ["deaths"]),
        # Each sheet of a cohort workbook numbers its own rows.
        _cells(sheet_data_rows(inputs.cohort_sheet_rows), COHORT_SHEET_ROWS, F.concat_ws(" | ", "workbook", "sheet"), "row_no",
               COHORT_MEASURES),
    ]
    return _union_all(frames).filter(~is_known_missing(F.col("raw_text")))


# ----------------------------------------------------------------- jobs


def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values occurring more than once in the typed sheet tables."""
    tables = _typed_sheet_tables(Inputs(spark, source_dir))
    return _union_all(
        [
            duplicate_keys(tables[name], keys).select(F.lit(name).alias("table_name"), "key_text", "occurrences")
            for name, keys in SHEET_TABLE_KEYS.items()
        ]
    )


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per column of the typed sheet tables."""
    tables = _typed_sheet_tables(Inputs(spark, source_dir))
    return _union_all(
        [
            null_counts(df).select(F.lit(name).alias("table_name"), "column_name", "null_count")
            for name, df in tables.items()
        ]
    )


def duplicate_year_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Years occurring more than once in a cohort sheet."""
    return duplicate_year_report_frame(typed_cohort_sheets(Inputs(spark, source_dir).cohort_sheet_rows))


def total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per export file, compare the data lines' sum with the published Total line."""
    return total_reconciliation_frame(classified_exports(Inputs(spark, source_dir).export_rows))


def quarantine_unparsable_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write unparsable measure cells to a quarantine table and return it."""
    root = storage.warehouse_dir(spark, source_dir)
    storage.replace_table(unparsable_cells_frame(Inputs(spark, source_dir)), root, "quarantine_cells")
    return storage.read_table(spark, root, "quarantine_cells")


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the input tables that state each job's result.

_SQL_TABLES = {
    "cohort_sheets": TYPED_COHORT_SHEETS_SQL,
    "area_panel": TYPED_AREA_PANEL_SQL,
    "area_sex_panel": TYPED_AREA_SEX_PANEL_SQL,
}
_SQL_COLUMNS = {
    "cohort_sheets": ["workbook", "sheet", "row_no", "year", *COHORT_MEASURES],
    "area_panel": ["workbook", "row_no", "year", "region", "state", "deaths", "population", "crude_rate"],
    "area_sex_panel": ["workbook", "row_no", "year", "region", "state", "sex", "deaths"],
}

DUPLICATE_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, concat_ws(' | ', {', '.join(f'CAST({k} AS VARCHAR)' for k in keys)}) AS key_text,
       count(*) AS occurrences
FROM ({_SQL_TABLES[name]}) WHERE {' AND '.join(f'{k} IS NOT NULL' for k in keys)}
GROUP BY {', '.join(keys)} HAVING count(*) > 1"""
    for name, keys in SHEET_TABLE_KEYS.items()
)

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, count_if({c} IS NULL) AS null_count FROM ({_SQL_TABLES[name]})"
    for name in _SQL_TABLES
    for c in _SQL_COLUMNS[name]
)

DUPLICATE_YEAR_REPORT_SQL = f"""
SELECT workbook, sheet, year, count(*) AS rows,
       count_if({_q.count('total_population')} > {MIN_POPULATION}) AS rows_over_threshold
FROM ({TYPED_COHORT_SHEETS_SQL}) GROUP BY workbook, sheet, year HAVING count(*) > 1
"""

TOTAL_RECONCILIATION_SQL = f"""
WITH g AS (
  SELECT file_name,
    count_if(row_kind = 'data') AS data_lines,
    count_if(row_kind = 'data' AND deaths IS NULL) AS unparsed_lines,
    CAST(coalesce(sum(CASE WHEN row_kind = 'data' THEN deaths END), 0) AS BIGINT) AS data_deaths,
    CAST(coalesce(sum(CASE WHEN row_kind = 'data' THEN population END), 0) AS BIGINT) AS data_population,
    arg_min_null(deaths, CASE WHEN row_kind = 'total' THEN line_no END) AS total_deaths,
    arg_min_null(population, CASE WHEN row_kind = 'total' THEN line_no END) AS total_population
  FROM ({CLASSIFIED_EXPORTS_SQL}) GROUP BY file_name
)
SELECT file_name, data_lines, unparsed_lines, data_deaths, total_deaths, total_deaths - data_deaths AS deaths_diff,
       data_population, total_population, total_population - data_population AS population_diff
FROM g
"""


def _cells_sql(source: str, origin: str, row_no: str, columns: list[str], where: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{source}' AS source, {origin} AS origin, {row_no} AS row_no, '{c}' AS column_name, {c} AS raw_text"
        f" FROM {source} WHERE {where}"
        for c in columns
    )


def _known_sql(c: str) -> str:
    t = _q.no_commas(c)
    return (
        f"({t} IS NULL OR {t} = '' OR regexp_full_match({t}, '{_q.DECIMAL_PATTERN}')"
        f" OR {t} IN ({', '.join(repr(m) for m in MISSING_MARKERS)}))"
    )


_SHEET_WHERE = f"row_no > 3 AND {_q.year('year')} IS NOT NULL"

UNPARSABLE_CELLS_SQL = f"""
SELECT * FROM (
{_cells_sql(EXPORT_ROWS, 'file_name', 'line_no', EXPORT_MEASURES, f"({EXPORT_ROW_KIND_SQL}) = 'data'")}
UNION ALL
{_cells_sql(AREA_PANEL_ROWS, 'workbook', 'row_no', ['deaths', 'population', 'crude_rate'], _SHEET_WHERE)}
UNION ALL
{_cells_sql(AREA_SEX_ROWS, 'workbook', 'row_no', ['deaths'], _SHEET_WHERE)}
UNION ALL
{_cells_sql(COHORT_SHEET_ROWS, "workbook || ' | ' || sheet", 'row_no', COHORT_MEASURES, _SHEET_WHERE)}
)
WHERE NOT {_known_sql('raw_text')}
"""
