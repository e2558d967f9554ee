"""Pooled category exports: each category's share of events and its rate
against the export's own Total line.

The category table keeps four allowed labels; the Total line of the same
file is the denominator, so shares need not add to 100 when other labels
(unknown, multiple categories) hold events.  The Total line of every file
is found by an aggregate that combines on the map side, then joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelens.functions.arithmetic import safe_ratio
from ratelens.plans import sql_cells as _q
from ratelens.plans.ingest import (
    ALLOWED_CATEGORIES,
    CLASSIFIED_EXPORTS_SQL,
    classified_exports,
    sex_from_file_name,
)
from ratelens.sources.tables import Inputs


def category_rate_shares_frame(export_rows: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Per category file and allowed category: counts, rate, share of the Total line."""
    allowed = ALLOWED_CATEGORIES if allowed is None else allowed
    lines = classified_exports(export_rows).filter(F.col("key_name") == "Race")
    total = F.struct(F.col("deaths").alias("deaths"), F.col("crude_rate").alias("crude_rate"))
    # One row per file, combined on the map side, so a very large export
    # never gathers in one task.
    totals = lines.groupBy("file_name").agg(
        F.min_by(total, F.when(F.col("row_kind") == "total", F.col("line_no"))).alias("_total")
    )
    kept = lines.filter(F.col("label").isin(*allowed)).join(totals, "file_name", "inner")
    return kept.select(
        "file_name",
        "line_no",
        sex_from_file_name(F.col("file_name")).alias("sex"),
        F.col("label").alias("category"),
        "deaths",
        "population",
        "crude_rate",
        F.col("_total.deaths").alias("total_deaths"),
        (safe_ratio(F.col("deaths"), F.col("_total.deaths")) * F.lit(100.0)).alias("deaths_share_pct"),
        safe_ratio(F.col("crude_rate"), F.col("_total.crude_rate")).alias("rate_ratio_to_total"),
    )


def category_rate_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each allowed category's share of events and rate relative to its file's Total line."""
    return category_rate_shares_frame(Inputs(spark, source_dir).export_rows)


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the input tables that state each job's result.

CATEGORY_RATE_SHARES_SQL = f"""
WITH lines AS (SELECT * FROM ({CLASSIFIED_EXPORTS_SQL}) WHERE key_name = 'Race'),
totals AS (
  SELECT file_name, arg_min_null(deaths, CASE WHEN row_kind = 'total' THEN line_no END) AS total_deaths,
         arg_min_null(crude_rate, CASE WHEN row_kind = 'total' THEN line_no END) AS total_rate
  FROM lines GROUP BY file_name
)
SELECT l.file_name, l.line_no, {_q.sex_of_file('l.file_name')} AS sex, l.label AS category, l.deaths, l.population,
       l.crude_rate, t.total_deaths, {_q.ratio('l.deaths', 't.total_deaths')} * 100 AS deaths_share_pct,
       {_q.ratio('l.crude_rate', 't.total_rate')} AS rate_ratio_to_total
FROM lines l JOIN totals t USING (file_name)
WHERE l.label IN ({', '.join("'" + c + "'" for c in ALLOWED_CATEGORIES)})
"""
