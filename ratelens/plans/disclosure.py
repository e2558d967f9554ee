"""Withheld counts that readers of a published sheet can work out.

Sheets by sex withhold counts under ten, but male and female add up to the
total.  Each count of an area and year is known to lie within bounds; the sum
narrows them, and a withheld count is disclosed when one value is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.cells import count_value, trimmed
from ratelens.plans import sql_cells as _q
from ratelens.plans.ingest import HEADER_ROWS, sheet_data_rows
from ratelens.sources.tables import Inputs

WITHHELD = "<10"
MOST_WITHHELD = 9
PUBLISHED_SEXES = ["male", "female", "total"]


def withheld_bounds_frame(rows: DataFrame) -> DataFrame:
    """Least and greatest value that each withheld cell of area-by-sex sheet rows can have.

    Rows of one workbook, year and area belong together, null areas included.
    Where their counts contradict each other, the bounds are NULL and nothing
    is disclosed.
    """
    cells = sheet_data_rows(rows).select(
        "workbook",
        "row_no",
        "year",
        "state",
        F.lower(trimmed("sex")).alias("sex"),
        count_value("deaths").cast("decimal(20,0)").alias("known"),
        F.coalesce(trimmed("deaths") == WITHHELD, F.lit(False)).alias("withheld"),
    )
    together = Window.partitionBy("workbook", "year", "state")

    # An upper bound of NULL is none; greatest and least pass over NULLs.
    def lower(sex: str) -> Column:
        return F.greatest(F.max(F.when(F.col("sex") == sex, F.col("known"))).over(together), F.lit(0).cast("decimal(20,0)"))

    def upper(sex: str) -> Column:
        most = F.when(F.col("withheld"), F.lit(MOST_WITHHELD).cast("decimal(20,0)"))
        of_sex = F.col("sex") == sex
        return F.least(F.min(F.when(of_sex, F.col("known"))).over(together), F.min(F.when(of_sex, most)).over(together))

    bounds = {f"{sex}_{name}": bound(sex) for sex in PUBLISHED_SEXES for name, bound in (("low", lower), ("high", upper))}
    found = cells.filter(F.col("sex").isin(*PUBLISHED_SEXES)).withColumns(bounds).filter("withheld")
    male_low, male_high, female_low, female_high, total_low, total_high = (F.col(name) for name in bounds)
    possible = (
        F.coalesce(male_low <= male_high, F.lit(True))
        & F.coalesce(female_low <= female_high, F.lit(True))
        & F.coalesce(total_low <= total_high, F.lit(True))
        & F.coalesce(male_low + female_low <= total_high, F.lit(True))
        & F.coalesce(male_high + female_high >= total_low, F.lit(True))
    )

    def of_cell(male: Column, female: Column, total: Column) -> Column:
        value = F.when(F.col("sex") == "male", male).when(F.col("sex") == "female", female).otherwise(total)
        return F.when(possible, value).cast("bigint")

    lowest = of_cell(
        F.greatest(male_low, total_low - female_high),
        F.greatest(female_low, total_low - male_high),
        F.greatest(total_low, male_low + female_low),
    )
    highest = of_cell(
        F.least(male_high, total_high - female_low),
        F.least(female_high, total_high - male_low),
        F.least(total_high, male_high + female_high),
    )
    found = found.select("workbook", "row_no", "year", "state", "sex", lowest.alias("lowest"), highest.alias("highest"))
    return found.withColumn("disclosed", F.coalesce(F.col("lowest") == F.col("highest"), F.lit(False)))


def withheld_count_disclosure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Withheld counts of the area-by-sex sheets, with the values that the other counts leave open."""
    return withheld_bounds_frame(Inputs(spark, source_dir).area_sex_rows)


# ------------------------------------------------------------ SQL statement
# Tries every value from 0 to 9 for withheld male, female and total counts.

WITHHELD_COUNT_DISCLOSURE_SQL = f"""
WITH r AS (
  SELECT workbook, row_no, {_q.year('year')} AS year, state, lower(trim(sex)) AS sex, {_q.count('deaths')} AS known,
         coalesce(trim(deaths) = '{WITHHELD}', false) AS withheld
  FROM area_sex_rows
  WHERE row_no > {HEADER_ROWS} AND {_q.year('year')} IS NOT NULL AND lower(trim(sex)) IN ('male', 'female', 'total')
),
s AS (
  SELECT workbook, year, state, sex, min(known) AS least, max(known) AS most, bool_or(withheld) AS withheld FROM r GROUP BY ALL
),
g AS (
  SELECT workbook, year, state,
         {", ".join(f"max(CASE WHEN sex = '{x}' THEN least END) AS {x}_least, max(CASE WHEN sex = '{x}' THEN most END) AS {x}_most, "
                    f"coalesce(bool_or(sex = '{x}' AND withheld), false) AS {x}_withheld" for x in PUBLISHED_SEXES)}
  FROM s GROUP BY ALL
),
-- A count that is neither known nor withheld follows from the others or is free.
m AS (SELECT *, unnest(CASE WHEN male_withheld THEN range(0, 10) ELSE [male_least] END) AS male FROM g),
f AS (SELECT *, unnest(CASE WHEN female_withheld THEN range(0, 10) ELSE [female_least] END) AS female FROM m),
t AS (SELECT *, unnest(CASE WHEN total_withheld THEN range(0, 10) ELSE [total_least] END) AS total FROM f),
possible AS (
  SELECT workbook, year, state, male, female, total FROM t
  WHERE {" AND ".join(f"coalesce({x} = {x}_least AND {x} = {x}_most, true) AND coalesce({x} >= 0, true)" for x in PUBLISHED_SEXES)}
    AND coalesce(male + female = total, coalesce(male, 0) + coalesce(female, 0) <= total, true)
),
b AS (
  SELECT workbook, year, state, {", ".join(f"min({x}) AS {x}_low, max({x}) AS {x}_high" for x in PUBLISHED_SEXES)}
  FROM possible GROUP BY ALL
),
o AS (
  SELECT r.workbook, r.row_no, r.year, r.state, r.sex,
         CASE r.sex WHEN 'male' THEN male_low WHEN 'female' THEN female_low ELSE total_low END AS lowest,
         CASE r.sex WHEN 'male' THEN male_high WHEN 'female' THEN female_high ELSE total_high END AS highest
  FROM r LEFT JOIN b ON b.workbook = r.workbook AND b.year = r.year AND b.state IS NOT DISTINCT FROM r.state
  WHERE r.withheld
)
SELECT *, coalesce(lowest = highest, false) AS disclosed FROM o
"""
