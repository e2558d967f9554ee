"""Trends over years: year-over-year change, change since a base year,
growth between the first and last year, and long-form trend series.

Series are ordered by year, then sheet row, so the lag is by row and not by
calendar year.  Every window is partitioned by its series key (workbook, or
workbook and area), so no window gathers all rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.arithmetic import growth_pct, round_half_even
from ratelens.functions.labels import one_decimal, signed_one_decimal
from ratelens.operators.aggregate import first_by, last_by
from ratelens.operators.window import carried_pct_change
from ratelens.plans.compare import cohort_pairs, rate_gap_frame
from ratelens.plans.ingest import typed_area_panel
from ratelens.plans import sql_cells as _q
from ratelens.plans.compare import COHORT_PAIRS_SQL, RATE_GAP_SQL
from ratelens.plans.ingest import TYPED_AREA_PANEL_SQL
from ratelens.sources.tables import Inputs

BASE_YEAR = 2001


def yoy_change_frame(rate_gap: DataFrame) -> DataFrame:
    """Percent change of the overall cohort rate against the previous row."""
    return carried_pct_change(rate_gap, ["workbook"], ["year", "row_no"], "veteran_rate_all").select(
        "workbook", "row_no", "year", "yoy_pct", "rising"
    )


def headline_change_frame(rate_gap: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Latest overall rate per workbook and its change since ``base_year``."""
    year, row_no, value = F.col("year"), F.col("row_no"), F.col("veteran_rate_all")
    in_base = year == F.lit(base_year)
    return (
        rate_gap.groupBy("workbook")
        .agg(
            F.max(year).alias("latest_year"),
            last_by(value, year, -row_no).alias("latest_rate"),
            F.min_by(value, F.when(in_base, row_no)).alias("base_rate"),
        )
        .withColumn("delta", F.col("latest_rate") - F.col("base_rate"))
    )


def cohort_growth_frame(pairs: DataFrame) -> DataFrame:
    """Per workbook, each cohort's growth between its first and last year.

    The difference of growths uses the already rounded whole percents.
    """
    year = F.col("year")
    rates = F.struct(F.col("vha_rate").alias("vha"), F.col("other_rate").alias("other"))
    first = first_by(rates, year, F.col("in_care_row_no"), F.col("other_row_no"))
    last = first_by(rates, -year, F.col("in_care_row_no"), F.col("other_row_no"))
    grouped = pairs.groupBy("workbook").agg(
        F.min(year).alias("first_year"),
        F.max(year).alias("last_year"),
        first.alias("_first"),
        last.alias("_last"),
    )
    vha_growth = round_half_even(growth_pct(F.col("_first.vha"), F.col("_last.vha")), 0)
    other_growth = round_half_even(growth_pct(F.col("_first.other"), F.col("_last.other")), 0)
    return grouped.select(
        "workbook",
        "first_year",
        "last_year",
        F.col("_first.vha").alias("vha_first"),
        F.col("_last.vha").alias("vha_last"),
        F.col("_first.other").alias("other_first"),
        F.col("_last.other").alias("other_last"),
        vha_growth.alias("vha_growth_pct"),
        other_growth.alias("other_growth_pct"),
    ).withColumn("growth_gap_pts", F.col("other_growth_pct") - F.col("vha_growth_pct"))


def trend_series_frame(rate_gap: DataFrame, pairs: DataFrame) -> DataFrame:
    """The sex gap, cohort access and female excess trends as named series.

    The sex-ratio rates are the same parsed cells as the rate-gap rates of
    the same sheet rows, so all rate-gap and sex-gap series come from one
    pass over the rate-gap rows.
    """
    from_rate_gap = rate_gap.select(
        "workbook",
        F.col("row_no").alias("source_row_no"),
        "year",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(comparison).alias("comparison"), F.lit(series).alias("series"), F.col(column).alias("rate"))
                    for comparison, series, column in [
                        ("rate_gap", "veteran_rate_male", "veteran_rate_male"),
                        ("rate_gap", "veteran_rate_female", "veteran_rate_female"),
                        ("rate_gap", "civilian_rate_male", "civilian_rate_male"),
                        ("rate_gap", "civilian_rate_female", "civilian_rate_female"),
                        ("sex_gap", "veteran_female_rate", "veteran_rate_female"),
                        ("sex_gap", "veteran_male_rate", "veteran_rate_male"),
                        ("sex_gap", "civilian_rate_female", "civilian_rate_female"),
                    ]
                ]
            )
        ).alias("s"),
    )
    from_pairs = pairs.select(
        "workbook",
        F.col("in_care_row_no").alias("source_row_no"),
        "year",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit("cohort_gap").alias("comparison"), F.lit(c).alias("series"), F.col(c).alias("rate"))
                    for c in ("vha_rate", "other_rate")
                ]
            )
        ).alias("s"),
    )
    columns = ["s.comparison", "s.series", "workbook", "source_row_no", "year", "s.rate"]
    return from_rate_gap.select(*columns).unionByName(from_pairs.select(*columns))


def area_yoy_change_frame(panel: DataFrame) -> DataFrame:
    """Percent change of each area's published crude rate, all series at once."""
    rows = panel.filter(F.col("state").isNotNull())
    return carried_pct_change(rows, ["workbook", "state"], ["year", "row_no"], "crude_rate").select(
        "workbook", "row_no", "state", "year", "yoy_pct", "rising"
    )


def area_snapshot_frame(panel: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Latest published rate of each chosen area and its change since its first year."""
    rows = panel.filter(F.col("state").isNotNull())
    if states is not None:
        rows = rows.filter(F.col("state").isin(*states))
    year, row_no = F.col("year"), F.col("row_no")
    point = F.struct(year.alias("year"), F.col("crude_rate").alias("rate"))
    snap = rows.groupBy("workbook", "state").agg(
        first_by(point, year, row_no).alias("_first"), last_by(point, year, row_no).alias("_last")
    )
    latest, change = F.col("latest_rate"), F.col("change")
    return (
        snap.select(
            "workbook",
            "state",
            F.col("_first.year").alias("first_year"),
            F.col("_last.year").alias("latest_year"),
            F.col("_first.rate").alias("first_rate"),
            F.col("_last.rate").alias("latest_rate"),
        )
        .withColumn("change", latest - F.col("first_rate"))
        .withColumn("status", F.when(latest.isNull(), F.lit("Suppressed")).otherwise(F.lit("Shown")))
        .withColumn(
            "rate_label",
            F.when(latest.isNull(), F.lit("Suppressed")).otherwise(F.concat(one_decimal(latest), F.lit(" per 100K"))),
        )
        .withColumn(
            "change_label",
            F.when(
                change.isNotNull(),
                F.concat(signed_one_decimal(change), F.lit(" since "), F.col("first_year").cast("string")),
            ),
        )
    )


# ----------------------------------------------------------------- jobs


def yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year percent change of each workbook's overall cohort rate."""
    inputs = Inputs(spark, source_dir)
    return yoy_change_frame(rate_gap_frame(inputs.cohort_sheet_rows, inputs.export_rows))


def headline_change(spark: SparkSession, source_dir: str, base_year: int = BASE_YEAR) -> DataFrame:
    """Latest overall cohort rate per workbook and its change since a base year."""
    inputs = Inputs(spark, source_dir)
    return headline_change_frame(rate_gap_frame(inputs.cohort_sheet_rows, inputs.export_rows), base_year)


def cohort_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth of the in-care and other cohort rates between first and last year."""
    return cohort_growth_frame(cohort_pairs(Inputs(spark, source_dir).cohort_sheet_rows))


def trend_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three trend comparisons in one long table of named series."""
    inputs = Inputs(spark, source_dir)
    rows = inputs.cohort_sheet_rows
    return trend_series_frame(rate_gap_frame(rows, inputs.export_rows), cohort_pairs(rows))


def area_yoy_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Year-over-year percent change of every area's published crude rate."""
    return area_yoy_change_frame(typed_area_panel(Inputs(spark, source_dir).area_panel_rows))


def area_snapshot(spark: SparkSession, source_dir: str, states: list[str] | None = None) -> DataFrame:
    """Per workbook and area, the latest published rate and its change, or Suppressed."""
    return area_snapshot_frame(typed_area_panel(Inputs(spark, source_dir).area_panel_rows), states)


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the input tables that state each job's result.


def _pct_change_sql(source: str, series: str, value: str, columns: str) -> str:
    order = f"PARTITION BY {series} ORDER BY year, row_no"
    change = f"(({_q.ratio('f', 'prev_f')}) - 1) * 100"
    return f"""
SELECT {columns}, {_q.round_even(change)} AS yoy_pct, coalesce({change} > 0, false) AS rising
FROM (
  SELECT *, lag(f) OVER ({order}) AS prev_f
  FROM (
    SELECT *, last_value({value} IGNORE NULLS) OVER ({order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM ({source})
  )
)
"""


YOY_CHANGE_SQL = _pct_change_sql(RATE_GAP_SQL, "workbook", "veteran_rate_all", "workbook, row_no, year")
AREA_YOY_CHANGE_SQL = _pct_change_sql(
    f"SELECT * FROM ({TYPED_AREA_PANEL_SQL}) WHERE state IS NOT NULL",
    "workbook, state",
    "crude_rate",
    "workbook, row_no, state, year",
)

HEADLINE_CHANGE_SQL = f"""
SELECT workbook, max(year) AS latest_year,
       arg_max_null(veteran_rate_all, (year, -row_no)) AS latest_rate,
       arg_min_null(veteran_rate_all, CASE WHEN year = {BASE_YEAR} THEN row_no END) AS base_rate,
       arg_max_null(veteran_rate_all, (year, -row_no)) - arg_min_null(veteran_rate_all, CASE WHEN year = {BASE_YEAR} THEN row_no END) AS delta
FROM ({RATE_GAP_SQL}) GROUP BY workbook
"""

COHORT_GROWTH_SQL = f"""
WITH ends AS (
  SELECT workbook, min(year) AS first_year, max(year) AS last_year,
         arg_min_null(vha_rate, (year, in_care_row_no, coalesce(other_row_no, -1))) AS vha_first,
         arg_min_null(other_rate, (year, in_care_row_no, coalesce(other_row_no, -1))) AS other_first,
         arg_min_null(vha_rate, (-year, in_care_row_no, coalesce(other_row_no, -1))) AS vha_last,
         arg_min_null(other_rate, (-year, in_care_row_no, coalesce(other_row_no, -1))) AS other_last
  FROM ({COHORT_PAIRS_SQL}) GROUP BY workbook
)
SELECT workbook, first_year, last_year, vha_first, vha_last, other_first, other_last,
       {_q.round_even(f"{_q.ratio('vha_last - vha_first', 'vha_first')} * 100", 0)} AS vha_growth_pct,
       {_q.round_even(f"{_q.ratio('other_last - other_first', 'other_first')} * 100", 0)} AS other_growth_pct,
       {_q.round_even(f"{_q.ratio('other_last - other_first', 'other_first')} * 100", 0)}
         - {_q.round_even(f"{_q.ratio('vha_last - vha_first', 'vha_first')} * 100", 0)} AS growth_gap_pts
FROM ends
"""

TREND_SERIES_SQL = f"""
WITH rg AS ({RATE_GAP_SQL}), cp AS ({COHORT_PAIRS_SQL})
SELECT 'rate_gap' AS comparison, 'veteran_rate_male' AS series, workbook, row_no AS source_row_no, year, veteran_rate_male AS rate FROM rg
UNION ALL SELECT 'rate_gap', 'veteran_rate_female', workbook, row_no, year, veteran_rate_female FROM rg
UNION ALL SELECT 'rate_gap', 'civilian_rate_male', workbook, row_no, year, civilian_rate_male FROM rg
UNION ALL SELECT 'rate_gap', 'civilian_rate_female', workbook, row_no, year, civilian_rate_female FROM rg
UNION ALL SELECT 'sex_gap', 'veteran_female_rate', workbook, row_no, year, veteran_rate_female FROM rg
UNION ALL SELECT 'sex_gap', 'veteran_male_rate', workbook, row_no, year, veteran_rate_male FROM rg
UNION ALL SELECT 'sex_gap', 'civilian_rate_female', workbook, row_no, year, civilian_rate_female FROM rg
UNION ALL SELECT 'cohort_gap', 'vha_rate', workbook, in_care_row_no, year, vha_rate FROM cp
UNION ALL SELECT 'cohort_gap', 'other_rate', workbook, in_care_row_no, year, other_rate FROM cp
"""

AREA_SNAPSHOT_SQL = f"""
WITH s AS (
  SELECT workbook, state,
         arg_min_null(year, (year, row_no)) AS first_year, arg_max_null(year, (year, row_no)) AS latest_year,
         arg_min_null(crude_rate, (year, row_no)) AS first_rate, arg_max_null(crude_rate, (year, row_no)) AS latest_rate
  FROM ({TYPED_AREA_PANEL_SQL}) WHERE state IS NOT NULL GROUP BY workbook, state
)
SELECT workbook, state, first_year, latest_year, first_rate, latest_rate, latest_rate - first_rate AS change,
       CASE WHEN latest_rate IS NULL THEN 'Suppressed' ELSE 'Shown' END AS status,
       CASE WHEN latest_rate IS NULL THEN 'Suppressed'
            ELSE printf('%.1f', {_q.round_even('latest_rate', 1)}) || ' per 100K' END AS rate_label,
       CASE WHEN latest_rate - first_rate IS NOT NULL THEN
            (CASE WHEN {_q.round_even('latest_rate - first_rate', 1)} < 0 THEN '-' ELSE '+' END)
            || printf('%.1f', abs({_q.round_even('latest_rate - first_rate', 1)})) || ' since ' || CAST(first_year AS VARCHAR)
       END AS change_label
FROM s
"""
