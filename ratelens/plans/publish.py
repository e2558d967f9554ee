"""Publishing: write comparison results as named tables for other users.

Each table is replaced as a whole new version (see
:mod:`ratelens.sources.storage`), so a failed run leaves every table wholly
old or wholly new, and republishing unchanged input gives the same tables.
Each table is also a name in the catalog, readable as
``spark.table("<database>.<table>")``.  The report lists each written table
with its row count, gathered while writing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.arithmetic import rate
from ratelens.operators.aggregate import sum_or_zero
from ratelens.plans.areas import male_female_rows
from ratelens.plans.areas import AREA_SEX_PANEL_SQL
from ratelens.plans.compare import (
    COHORT_GAP_CRUDE_SQL,
    COHORT_GAP_SQL,
    RATE_GAP_CRUDE_SQL,
    RATE_GAP_SQL,
    SEX_RATIO_CRUDE_SQL,
    SEX_RATIO_SQL,
    cohort_gap_frame,
    rate_gap_frame,
    sex_ratio_frame,
)
from ratelens.plans.ingest import TYPED_AREA_PANEL_SQL, typed_area_panel, typed_area_sex_panel
from ratelens.plans.record_rates import SUPPRESSION_THRESHOLD
from ratelens.plans.records import (
    FIRST_YEAR,
    LAST_YEAR,
    LATEST_ESTIMATES_SQL,
    QUARANTINED_RECORDS_SQL,
    STANDARDISED_RECORDS_SQL,
    VETERAN_COHORTS,
    latest_estimates_frame,
    standardised_records,
    validated_frame,
    write_quarantine,
)
from ratelens.sources import storage
from ratelens.sources.tables import Inputs

TOTAL_LABEL = "Total"
PUBLISHED_AREA_TABLE = "published_area_table"


def mart_tables(inputs: Inputs) -> dict[str, DataFrame]:
    """The three crude-rate comparisons, by published table name."""
    rows = inputs.cohort_sheet_rows
    return {
        "mart_rate_gap": rate_gap_frame(rows, inputs.export_rows, basis="crude", min_population=None),
        "mart_sex_ratio": sex_ratio_frame(rows, basis="crude", min_population=None),
        "mart_cohort_gap": cohort_gap_frame(rows, basis="crude", min_population=None),
    }


def dashboard_tables(inputs: Inputs) -> dict[str, DataFrame]:
    """The five data sets the dashboard displays, by table name."""
    rows = inputs.cohort_sheet_rows
    return {
        "dash_rate_gap": rate_gap_frame(rows, inputs.export_rows),
        "dash_sex_ratio": sex_ratio_frame(rows),
        "dash_cohort_gap": cohort_gap_frame(rows),
        "dash_area_panel": typed_area_panel(inputs.area_panel_rows),
        "dash_area_sex_panel": male_female_rows(typed_area_sex_panel(inputs.area_sex_rows)),
    }


def withhold_small_counts(counts: DataFrame, threshold: int = SUPPRESSION_THRESHOLD) -> DataFrame:
    """Withhold counts below ``threshold``, so that no withheld area can be worked out from the year's total.

    ``counts`` has ``year, state, events, population`` per area; a Total row
    per year is added.  Where a year would withhold a single area, the one with
    the fewest events among the others is withheld too.
    """
    totals = counts.groupBy("year").agg(F.sum("events").alias("events"), F.sum("population").alias("population"))
    small = F.col("events") < threshold
    in_year = Window.partitionBy("year")
    next_smallest = F.row_number().over(in_year.orderBy(small, "events", "state")) == 1
    areas = counts.withColumns({"_single": F.count_if(small).over(in_year) == 1, "_next": next_smallest & ~small})
    areas = areas.withColumn("withheld", small | (F.col("_single") & F.col("_next"))).drop("_single", "_next")
    rows = areas.unionByName(totals.withColumns({"state": F.lit(TOTAL_LABEL), "withheld": small}))
    published = F.when(~F.col("withheld"), F.col("events"))
    return rows.select(
        "year", "state", published.alias("events"), "population", rate(published, F.col("population")).alias("crude_rate"), "withheld"
    )


def publish_area_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish veterans' events and rates by area and year from valid records, with small counts withheld.

    Invalid records go to a quarantine table with their reasons.
    """
    inputs, root = Inputs(spark, source_dir), storage.warehouse_dir(spark, source_dir)
    veteran, in_years = F.col("cohort").isin(*VETERAN_COHORTS), F.col("year").between(FIRST_YEAR, LAST_YEAR)
    checked = validated_frame(standardised_records(inputs), inputs.districts, inputs.area_codes)
    # Read by both tables; rows are computed again if an executor that holds them is lost.
    checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_quarantine(checked, root)
        codes = inputs.area_codes.select("state", F.col("abbrev").alias("state_code"))
        valid = checked.filter((F.size("reasons") == 0) & veteran).groupBy("year", "state_code").agg(F.count(F.lit(1)).alias("events"))
        estimates = latest_estimates_frame(inputs.population_estimates).filter(veteran & in_years)
        population = estimates.join(inputs.districts.select("district_id", "state"), "district_id").groupBy("year", "state")
        areas = population.agg(sum_or_zero("population").alias("population")).join(codes, "state")
        counts = areas.join(valid, ["year", "state_code"], "left").withColumn("events", F.coalesce("events", F.lit(0)))
        storage.replace_table(withhold_small_counts(counts.drop("state_code")), root, PUBLISHED_AREA_TABLE)
    finally:
        checked.unpersist()
    return storage.read_table(spark, root, PUBLISHED_AREA_TABLE)


def publish_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the crude-rate comparisons as named tables; report their sizes."""
    return storage.publish_tables(spark, source_dir, mart_tables(Inputs(spark, source_dir)))


def refresh_dashboard_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute and write the five dashboard data sets; report their sizes."""
    return storage.publish_tables(spark, source_dir, dashboard_tables(Inputs(spark, source_dir)))


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the input tables that state each job's result.


def _sizes_sql(tables: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in tables.items()
    )


MART_SIZES_SQL = _sizes_sql(
    {"mart_rate_gap": RATE_GAP_CRUDE_SQL, "mart_sex_ratio": SEX_RATIO_CRUDE_SQL, "mart_cohort_gap": COHORT_GAP_CRUDE_SQL}
)
DASHBOARD_SIZES_SQL = _sizes_sql(
    {
        "dash_rate_gap": RATE_GAP_SQL,
        "dash_sex_ratio": SEX_RATIO_SQL,
        "dash_cohort_gap": COHORT_GAP_SQL,
        "dash_area_panel": TYPED_AREA_PANEL_SQL,
        "dash_area_sex_panel": AREA_SEX_PANEL_SQL,
    }
)

_VETERAN_SQL = "cohort IN ('vha_user', 'other_veteran')"
PUBLISHED_AREA_TABLE_SQL = f"""
WITH valid AS (
  SELECT year, state_code, count(*) AS events FROM ({STANDARDISED_RECORDS_SQL})
  WHERE {_VETERAN_SQL} AND record_id NOT IN (SELECT record_id FROM ({QUARANTINED_RECORDS_SQL})) GROUP BY ALL
),
areas AS (
  SELECT p.year, a.state, a.abbrev, CAST(sum(coalesce(p.population, 0)) AS BIGINT) AS population
  FROM ({LATEST_ESTIMATES_SQL}) p JOIN districts d USING (district_id) JOIN area_codes a ON a.state = d.state
  WHERE p.{_VETERAN_SQL} AND p.year BETWEEN {FIRST_YEAR} AND {LAST_YEAR} GROUP BY ALL
),
counts AS (
  SELECT a.year, a.state, coalesce(v.events, 0) AS events, a.population
  FROM areas a LEFT JOIN valid v ON v.year = a.year AND v.state_code = a.abbrev
),
small AS (SELECT year, count(*) AS areas FROM counts WHERE events < {SUPPRESSION_THRESHOLD} GROUP BY year),
second AS (SELECT DISTINCT ON (year) year, state FROM counts WHERE events >= {SUPPRESSION_THRESHOLD} ORDER BY year, events, state),
marked AS (
  SELECT *, events < {SUPPRESSION_THRESHOLD}
            OR ((year, state) IN (SELECT (year, state) FROM second) AND year IN (SELECT year FROM small WHERE areas = 1)) AS withheld
  FROM counts
  UNION ALL
  SELECT year, '{TOTAL_LABEL}', sum(events), CAST(sum(population) AS BIGINT), sum(events) < {SUPPRESSION_THRESHOLD} FROM counts GROUP BY year
)
SELECT year, state, CASE WHEN NOT withheld THEN CAST(events AS BIGINT) END AS events, population,
       CASE WHEN NOT withheld THEN CAST(events AS DOUBLE) / NULLIF(population, 0) * 100000 END AS crude_rate, withheld
FROM marked
"""
