"""Comparisons of national cohort rates: against a comparison population,
between sexes, and between the in-care and other cohorts.

Each comparison exists on two bases.  ``adjusted`` uses the publisher's
age-adjusted rates and keeps only rows whose total population exceeds a
threshold (this drops small sub-tables stacked in the same sheet).
``crude`` uses crude rates without that filter, as the published model
tables do.  Rates never pool: each output row is one sheet row.

Plans: the comparison side is aggregated to one row per year before the
join (partial aggregation, then a join against at most one row per year),
so repeated cohort rows never multiply it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.arithmetic import round_half_away, safe_ratio
from ratelens.functions.cells import count_value, decimal_value, whole_year_value
from ratelens.functions.labels import status
from ratelens.plans.ingest import (
    ALL_SHEET,
    IN_CARE_SHEET,
    OTHER_SHEET,
    typed_cohort_sheets,
    yearly_by_sex,
)
from ratelens.plans import sql_cells as _q
from ratelens.plans.ingest import TYPED_COHORT_SHEETS_SQL
from ratelens.sources.tables import Inputs

FIRST_YEAR = 2001
LAST_YEAR = 2023
MIN_POPULATION = 1_000_000

RATE_CELL = {"adjusted": "adj_rate", "crude": "crude_rate"}
COMPARISON_RATE = {"adjusted": "age_adjusted_rate", "crude": "crude_rate"}


def cohort_rows(
    typed: DataFrame,
    sheet: str,
    years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR),
    min_population: int | None = MIN_POPULATION,
) -> DataFrame:
    """Rows of one sheet in the year range, optionally above a population threshold."""
    rows = typed.filter((F.col("sheet") == sheet) & F.col("year").between(*years))
    if min_population is not None:
        rows = rows.filter(count_value("total_population") > F.lit(min_population))
    return rows


def comparison_by_year(yearly: DataFrame, basis: str = "adjusted") -> DataFrame:
    """Largest parsed comparison rate per year and sex, pivoted to two columns.

    Lines whose year text is not a whole number (totals, notes) drop out.
    """
    value = decimal_value(COMPARISON_RATE[basis])
    return (
        yearly.withColumn("year", whole_year_value("year_text"))
        .filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(
            F.max(F.when(F.col("sex") == "male", value)).alias("civilian_rate_male"),
            F.max(F.when(F.col("sex") == "female", value)).alias("civilian_rate_female"),
        )
    )


def rate_gap_frame(
    cohort_sheet_rows: DataFrame,
    export_rows: DataFrame,
    basis: str = "adjusted",
    years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR),
    min_population: int | None = MIN_POPULATION,
) -> DataFrame:
    """Cohort rates by sex beside the comparison population's, with gaps."""
    cell = RATE_CELL[basis]
    cohort = cohort_rows(typed_cohort_sheets(cohort_sheet_rows), ALL_SHEET, years, min_population).select(
        "workbook",
        "row_no",
        "year",
        decimal_value(f"total_{cell}").alias("veteran_rate_all"),
        decimal_value(f"male_{cell}").alias("veteran_rate_male"),
        decimal_value(f"female_{cell}").alias("veteran_rate_female"),
    )
    comparison = comparison_by_year(yearly_by_sex(export_rows), basis)
    return cohort.join(comparison, "year", "left").select(
        "workbook",
        "row_no",
        "year",
        "veteran_rate_all",
        "veteran_rate_male",
        "veteran_rate_female",
        "civilian_rate_male",
        "civilian_rate_female",
        round_half_away(F.col("veteran_rate_male") - F.col("civilian_rate_male"), 2).alias("male_gap"),
        round_half_away(F.col("veteran_rate_female") - F.col("civilian_rate_female"), 2).alias("female_gap"),
    )


def sex_ratio_frame(
    cohort_sheet_rows: DataFrame,
    basis: str = "adjusted",
    years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR),
    min_population: int | None = MIN_POPULATION,
) -> DataFrame:
    """Female rate over male rate of the cohort, per sheet row, unrounded."""
    cell = RATE_CELL[basis]
    rows = cohort_rows(typed_cohort_sheets(cohort_sheet_rows), ALL_SHEET, years, min_population)
    return rows.select(
        "workbook",
        "row_no",
        "year",
        decimal_value(f"female_{cell}").alias("veteran_female_rate"),
        decimal_value(f"male_{cell}").alias("veteran_male_rate"),
    ).withColumn("female_to_male_ratio", safe_ratio(F.col("veteran_female_rate"), F.col("veteran_male_rate")))


def cohort_pairs(
    cohort_sheet_rows: DataFrame,
    basis: str = "adjusted",
    years: tuple[int, int] = (FIRST_YEAR, LAST_YEAR),
    min_population: int | None = MIN_POPULATION,
) -> DataFrame:
    """In-care rows left-joined to other-cohort rows of the same workbook and year.

    Keeps ``other_row_no`` so that callers can order pairs fully.
    """
    cell = RATE_CELL[basis]
    typed = typed_cohort_sheets(cohort_sheet_rows)

    def side(sheet: str, prefix: str, row_name: str) -> DataFrame:
        return cohort_rows(typed, sheet, years, min_population).select(
            "workbook",
            "year",
            F.col("row_no").alias(row_name),
            decimal_value(f"total_{cell}").alias(f"{prefix}_rate"),
            decimal_value(f"male_{cell}").alias(f"{prefix}_rate_male"),
            decimal_value(f"female_{cell}").alias(f"{prefix}_rate_female"),
        )

    in_care = side(IN_CARE_SHEET, "vha", "in_care_row_no")
    other = side(OTHER_SHEET, "other", "other_row_no")
    return in_care.join(other, ["workbook", "year"], "left").withColumn(
        "access_gap", round_half_away(F.col("other_rate") - F.col("vha_rate"), 2)
    )


COHORT_GAP_COLUMNS = [
    "workbook",
    "in_care_row_no",
    "year",
    "vha_rate",
    "vha_rate_male",
    "vha_rate_female",
    "other_rate",
    "other_rate_male",
    "other_rate_female",
    "access_gap",
]


def cohort_gap_frame(cohort_sheet_rows: DataFrame, basis: str = "adjusted", **kwargs) -> DataFrame:
    return cohort_pairs(cohort_sheet_rows, basis, **kwargs).select(*COHORT_GAP_COLUMNS)


def excess_ratio_frame(rate_gap: DataFrame, year: int = 2022) -> DataFrame:
    """Female cohort rate over the female comparison rate in one year, with statuses.

    The cohort's female rate is the same parsed cell in the rate-gap and
    sex-ratio comparisons, so no join between them is needed.
    """
    rows = rate_gap.filter(F.col("year") == F.lit(year)).select(
        "workbook",
        "row_no",
        "year",
        F.col("veteran_rate_female").alias("female_rate"),
        F.col("civilian_rate_female").alias("comparison_rate"),
    )
    ratio = safe_ratio(F.col("female_rate"), F.col("comparison_rate"))
    return rows.withColumn("ratio", ratio).select(
        "*",
        status(F.col("female_rate")).alias("female_status"),
        status(F.col("comparison_rate")).alias("comparison_status"),
        status(F.col("ratio")).alias("ratio_status"),
    )


# ----------------------------------------------------------------- jobs


def rate_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age-adjusted cohort rates beside the comparison population, with sex gaps."""
    inputs = Inputs(spark, source_dir)
    return rate_gap_frame(inputs.cohort_sheet_rows, inputs.export_rows)


def rate_gap_crude(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rate gap on crude rates, without the population filter."""
    inputs = Inputs(spark, source_dir)
    return rate_gap_frame(inputs.cohort_sheet_rows, inputs.export_rows, basis="crude", min_population=None)


def sex_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Female over male age-adjusted cohort rate per year."""
    return sex_ratio_frame(Inputs(spark, source_dir).cohort_sheet_rows)


def sex_ratio_crude(spark: SparkSession, source_dir: str) -> DataFrame:
    """Female over male crude cohort rate per year, without the population filter."""
    return sex_ratio_frame(Inputs(spark, source_dir).cohort_sheet_rows, basis="crude", min_population=None)


def cohort_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age-adjusted rates of the in-care cohort beside the other cohort, with the gap."""
    return cohort_gap_frame(Inputs(spark, source_dir).cohort_sheet_rows)


def cohort_gap_crude(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cohort gap on crude rates, without the population filter."""
    return cohort_gap_frame(Inputs(spark, source_dir).cohort_sheet_rows, basis="crude", min_population=None)


def excess_ratio(spark: SparkSession, source_dir: str, year: int = 2022) -> DataFrame:
    """Female cohort rate against the female comparison rate for one year."""
    inputs = Inputs(spark, source_dir)
    return excess_ratio_frame(rate_gap_frame(inputs.cohort_sheet_rows, inputs.export_rows), year)


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the input tables that state each job's result.


def _cohort_sql(sheet: str, min_population: int | None) -> str:
    population = "" if min_population is None else f" AND {_q.count('total_population')} > {min_population}"
    return (
        f"SELECT * FROM ({TYPED_COHORT_SHEETS_SQL}) WHERE sheet = '{sheet}'"
        f" AND year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}{population}"
    )


def _rate_gap_sql(basis: str, min_population: int | None) -> str:
    cell, comparison = RATE_CELL[basis], COMPARISON_RATE[basis]
    male_gap = _q.round_away("veteran_rate_male - civilian_rate_male")
    female_gap = _q.round_away("veteran_rate_female - civilian_rate_female")
    return f"""
WITH cohort AS (
  SELECT workbook, row_no, year, {_q.dec(f'total_{cell}')} AS veteran_rate_all,
         {_q.dec(f'male_{cell}')} AS veteran_rate_male, {_q.dec(f'female_{cell}')} AS veteran_rate_female
  FROM ({_cohort_sql(ALL_SHEET, min_population)})
),
comparison AS (
  SELECT {_q.whole_year('key_label')} AS year,
         max(CASE WHEN {_q.sex_of_file('file_name')} = 'male' THEN {_q.dec(comparison)} END) AS civilian_rate_male,
         max(CASE WHEN {_q.sex_of_file('file_name')} = 'female' THEN {_q.dec(comparison)} END) AS civilian_rate_female
  FROM export_rows
  WHERE key_name = 'Year' AND {_q.whole_year('key_label')} IS NOT NULL
  GROUP BY 1
)
SELECT workbook, row_no, year, veteran_rate_all, veteran_rate_male, veteran_rate_female,
       civilian_rate_male, civilian_rate_female, {male_gap} AS male_gap, {female_gap} AS female_gap
FROM cohort LEFT JOIN comparison USING (year)
"""


def _sex_ratio_sql(basis: str, min_population: int | None) -> str:
    cell = RATE_CELL[basis]
    return f"""
SELECT workbook, row_no, year, veteran_female_rate, veteran_male_rate,
       {_q.ratio('veteran_female_rate', 'veteran_male_rate')} AS female_to_male_ratio
FROM (
  SELECT workbook, row_no, year, {_q.dec(f'female_{cell}')} AS veteran_female_rate,
         {_q.dec(f'male_{cell}')} AS veteran_male_rate
  FROM ({_cohort_sql(ALL_SHEET, min_population)})
)
"""


def _cohort_pairs_sql(basis: str, min_population: int | None) -> str:
    cell = RATE_CELL[basis]

    def side(sheet: str, prefix: str, row_name: str) -> str:
        return (
            f"SELECT workbook, year, row_no AS {row_name}, {_q.dec(f'total_{cell}')} AS {prefix}_rate,"
            f" {_q.dec(f'male_{cell}')} AS {prefix}_rate_male, {_q.dec(f'female_{cell}')} AS {prefix}_rate_female"
            f" FROM ({_cohort_sql(sheet, min_population)})"
        )

    return f"""
SELECT i.workbook, i.in_care_row_no, o.other_row_no, i.year, vha_rate, vha_rate_male, vha_rate_female,
       other_rate, other_rate_male, other_rate_female, {_q.round_away('other_rate - vha_rate')} AS access_gap
FROM ({side(IN_CARE_SHEET, 'vha', 'in_care_row_no')}) i
LEFT JOIN ({side(OTHER_SHEET, 'other', 'other_row_no')}) o ON i.workbook = o.workbook AND i.year = o.year
"""


RATE_GAP_SQL = _rate_gap_sql("adjusted", MIN_POPULATION)
RATE_GAP_CRUDE_SQL = _rate_gap_sql("crude", None)
SEX_RATIO_SQL = _sex_ratio_sql("adjusted", MIN_POPULATION)
SEX_RATIO_CRUDE_SQL = _sex_ratio_sql("crude", None)
COHORT_PAIRS_SQL = _cohort_pairs_sql("adjusted", MIN_POPULATION)
COHORT_GAP_SQL = f"SELECT {', '.join(COHORT_GAP_COLUMNS)} FROM ({COHORT_PAIRS_SQL})"
COHORT_GAP_CRUDE_SQL = f"SELECT {', '.join(COHORT_GAP_COLUMNS)} FROM ({_cohort_pairs_sql('crude', None)})"

EXCESS_RATIO_2022_SQL = f"""
SELECT workbook, row_no, year, female_rate, comparison_rate, ratio,
       CASE WHEN female_rate IS NULL THEN 'Not available' ELSE 'Shown' END AS female_status,
       CASE WHEN comparison_rate IS NULL THEN 'Not available' ELSE 'Shown' END AS comparison_status,
       CASE WHEN ratio IS NULL THEN 'Not available' ELSE 'Shown' END AS ratio_status
FROM (
  SELECT workbook, row_no, year, veteran_rate_female AS female_rate, civilian_rate_female AS comparison_rate,
         {_q.ratio('veteran_rate_female', 'civilian_rate_female')} AS ratio
  FROM ({RATE_GAP_SQL}) WHERE year = 2022
)
"""
