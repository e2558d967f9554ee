"""Figures adjusted for what the records leave out or what small numbers blur.

Events of unknown area, sex, age or cohort are shared out over the known
ones; ratios of small districts are drawn towards the national mean; and
published cohort rates stand beside those computed from records.  All of it
runs on counts, taken right after the record versions are merged.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.arithmetic import rate
from ratelens.functions.cells import count_value, decimal_value
from ratelens.operators.aggregate import sum_or_zero
from ratelens.plans import sql_cells as _q
from ratelens.plans.compare import MIN_POPULATION
from ratelens.plans.ingest import ALL_SHEET, IN_CARE_SHEET, OTHER_SHEET, TYPED_COHORT_SHEETS_SQL, typed_cohort_sheets
from ratelens.plans.record_rates import POOL_YEARS, RecordRates, is_veteran
from ratelens.plans.records import (
    FIRST_YEAR,
    LAST_YEAR,
    LATEST_ESTIMATES_SQL,
    STANDARDISED_RECORDS_SQL,
    VETERAN_COHORTS,
    standardised_records,
)
from ratelens.sources.tables import Inputs

ATTRIBUTES = ["state_code", "sex", "age_group", "cohort"]
# The cohorts that each national sheet reports on.
SHEET_COHORTS = {ALL_SHEET: VETERAN_COHORTS, IN_CARE_SHEET: ["vha_user"], OTHER_SHEET: ["other_veteran"]}


# ------------------------------------------------------ unknown attributes


def allocated_events_frame(standardised: DataFrame) -> DataFrame:
    """Events per year and combination of attributes, with those of unknown attributes shared out.

    An incomplete record goes to the combinations of complete records of its
    year that agree with what is known of it, in proportion to their records.
    Where none agrees, it stays in its own combination.
    """
    counts = standardised.groupBy("year", *ATTRIBUTES).agg(F.count(F.lit(1)).alias("events"))
    known = F.lit(True)
    for name in ATTRIBUTES:
        known = known & F.col(name).isNotNull()
    complete, incomplete = counts.filter(known), counts.filter(~known)

    # Each combination under every pattern in which some of its attributes are unknown.
    patterns = [
        F.struct(*[(F.col(name) if kept else F.lit(None).cast("string")).alias(f"as_{name}") for name, kept in zip(ATTRIBUTES, keeps)])
        for keeps in product([True, False], repeat=len(ATTRIBUTES))
        if not all(keeps)
    ]
    agreeing = complete.select(
        F.col("year").alias("as_year"),
        F.struct(*ATTRIBUTES).alias("combination"),
        F.col("events").alias("complete"),
        F.explode(F.array(*patterns)).alias("pattern"),
    ).select("as_year", "combination", "complete", "pattern.*")
    same = F.col("year") == F.col("as_year")
    for name in ATTRIBUTES:
        same = same & F.col(name).eqNullSafe(F.col(f"as_{name}"))
    of_cell = Window.partitionBy("year", *ATTRIBUTES)
    share = F.col("events") * F.col("complete") / F.sum("complete").over(of_cell)
    spread = incomplete.join(agreeing, same, "left").select(
        "year",
        F.coalesce("combination", F.struct(*ATTRIBUTES)).alias("combination"),
        F.when(F.col("combination").isNull(), F.col("events")).otherwise(0).alias("recorded"),
        F.coalesce(share, F.col("events").cast("double")).alias("estimated"),
    )
    own = complete.select(
        "year", F.struct(*ATTRIBUTES).alias("combination"), F.col("events").alias("recorded"), F.col("events").cast("double").alias("estimated")
    )
    return (
        own.unionByName(spread)
        .select("year", "combination.*", "recorded", "estimated")
        .groupBy("year", *ATTRIBUTES)
        .agg(F.sum("recorded").alias("recorded_events"), F.sum("estimated").alias("estimated_events"))
    )


# --------------------------------------------------------- smoothed ratios


def smoothed_risk_frame(r: RecordRates, years: tuple[int, int] = POOL_YEARS) -> DataFrame:
    """Veterans' observed over expected events per district, raw and drawn towards the national mean.

    Expected events follow from national rates by age group.  A ratio keeps
    the part of its distance from the mean that chance does not explain, given
    how many events the district was to expect.
    """
    chosen = is_veteran(F.col("cohort")) & F.col("year").between(*years)
    keys = ["district_id", "age_group"]
    population = r.area_estimates().filter(chosen).groupBy(*keys).agg(sum_or_zero("population").alias("population"))
    events = r.cells.filter(chosen & F.col("age_group").isNotNull()).groupBy(*keys).agg(F.sum("events").alias("events"))
    none = F.lit(0).cast("bigint")
    both = population.withColumns({"events": none, "estimated": F.lit(True)}).unionByName(
        events.withColumns({"population": none, "estimated": F.lit(False)})
    )
    ages = both.groupBy(*keys).agg(
        F.sum("population").alias("population"), F.sum("events").alias("events"), F.max("estimated").alias("estimated")
    )
    in_district = Window.partitionBy("district_id")
    ages = ages.withColumn("estimated", F.max("estimated").over(in_district)).filter("estimated")
    national = ages.groupBy("age_group").agg(
        F.coalesce(F.try_divide(F.sum("events"), F.sum("population")), F.lit(0.0)).alias("national")
    )
    districts = (
        ages.join(national, "age_group")
        .groupBy("district_id")
        .agg(F.sum("events").alias("observed"), F.sum(F.col("population") * F.col("national")).alias("expected"))
        .withColumn("ratio", F.try_divide("observed", "expected"))
    )
    weight, ratio = F.col("expected"), F.col("ratio")
    mean = F.sum("observed") / F.sum(weight)
    variance = F.sum(weight * ratio * ratio) / F.sum(weight) - mean * mean
    beyond_chance = F.greatest(variance - mean / F.avg(weight), F.lit(0.0))
    spread = districts.filter(weight > 0).select(F.struct(mean.alias("mean"), beyond_chance.alias("beyond_chance")))
    m, a = F.col("spread.mean"), F.col("spread.beyond_chance")
    smoothed = m + (ratio - m) * F.try_divide(a, a + F.try_divide(m, weight))
    return districts.withColumn("spread", spread.scalar()).select(
        "district_id", "observed", "expected", "ratio", smoothed.alias("smoothed_ratio")
    )


# ------------------------------------------------ published cohort rates


def published_and_recorded_frame(typed_sheets: DataFrame, r: RecordRates) -> DataFrame:
    """Every published national cohort rate beside the one that records and estimates give."""
    sheets = F.array(*[F.when(F.col("cohort").isin(*cohorts), F.lit(sheet)) for sheet, cohorts in SHEET_COHORTS.items()])

    def per_sheet(df: DataFrame, measure: Column, name: str) -> DataFrame:
        per_cohort = df.filter(is_veteran(F.col("cohort"))).groupBy("year", "cohort").agg(measure.alias(name))
        return per_cohort.select("year", F.explode(sheets).alias("sheet"), name).filter("sheet IS NOT NULL").groupBy("year", "sheet").agg(
            F.sum(name).cast("bigint").alias(name)
        )

    events = per_sheet(r.counted(), F.sum("events"), "record_events")
    population = per_sheet(r.estimates, sum_or_zero("population"), "record_population")
    published = typed_sheets.filter(
        F.col("year").between(FIRST_YEAR, LAST_YEAR)
        & F.col("sheet").isin(*SHEET_COHORTS)
        & (count_value("total_population") > MIN_POPULATION)
    ).select("workbook", "sheet", "row_no", "year", decimal_value("total_crude_rate").alias("published_rate"))
    found = published.join(events, ["year", "sheet"], "left").join(population, ["year", "sheet"], "left")
    found = found.na.fill(0, ["record_events", "record_population"])
    found = found.withColumn("record_rate", rate(F.col("record_events"), F.col("record_population")))
    return found.select(
        "workbook", "sheet", "row_no", "year", "published_rate", "record_events", "record_population", "record_rate",
        (F.col("published_rate") - F.col("record_rate")).alias("difference"),
    )


# ----------------------------------------------------------------- jobs


def allocate_unknown_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events by year, area, sex, age group and cohort, with those of unknown attributes shared out."""
    return allocated_events_frame(standardised_records(Inputs(spark, source_dir)))


def smoothed_district_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Veterans' risk by district, steadied where few events are expected."""
    return smoothed_risk_frame(RecordRates(Inputs(spark, source_dir)))


def cohort_rate_from_sheets_vs_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published national cohort rates beside those computed from records."""
    inputs = Inputs(spark, source_dir)
    return published_and_recorded_frame(typed_cohort_sheets(inputs.cohort_sheet_rows), RecordRates(inputs))


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the input tables that state each job's result.

_AGREES = " AND ".join(f"(i.{name} IS NULL OR i.{name} = c.{name})" for name in ATTRIBUTES)
_SAME = " AND ".join(f"i.{name} IS NOT DISTINCT FROM t.{name}" for name in ATTRIBUTES)
_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in ATTRIBUTES)
_OF_CELL = ", ".join(f"i.{name}" for name in ATTRIBUTES)
_OF_COMBINATION = ", ".join(f"c.{name}" for name in ATTRIBUTES)

ALLOCATE_UNKNOWN_ATTRIBUTES_SQL = f"""
WITH n AS (SELECT year, {', '.join(ATTRIBUTES)}, count(*) AS events FROM ({STANDARDISED_RECORDS_SQL}) GROUP BY ALL),
c AS (SELECT * FROM n WHERE {_COMPLETE}),
i AS (SELECT * FROM n WHERE NOT ({_COMPLETE})),
t AS (SELECT i.year, {_OF_CELL}, sum(c.events) AS agreeing FROM i JOIN c ON c.year = i.year AND {_AGREES} GROUP BY ALL),
shares AS (
  SELECT c.year, {_OF_COMBINATION}, 0 AS recorded, i.events * c.events / t.agreeing AS estimated
  FROM i JOIN t ON t.year = i.year AND {_SAME} JOIN c ON c.year = i.year AND {_AGREES}
  UNION ALL SELECT year, {', '.join(ATTRIBUTES)}, events, events FROM c
  UNION ALL SELECT i.year, {_OF_CELL}, i.events, i.events FROM i ANTI JOIN t ON t.year = i.year AND {_SAME}
)
SELECT year, {', '.join(ATTRIBUTES)}, CAST(sum(recorded) AS BIGINT) AS recorded_events, CAST(sum(estimated) AS DOUBLE) AS estimated_events
FROM shares GROUP BY ALL
"""

SMOOTHED_DISTRICT_RISK_SQL = f"""
WITH p AS (
  SELECT district_id, age_group, sum(coalesce(population, 0)) AS p FROM ({LATEST_ESTIMATES_SQL}) SEMI JOIN districts USING (district_id)
  WHERE cohort IN ('vha_user', 'other_veteran') AND year BETWEEN {POOL_YEARS[0]} AND {POOL_YEARS[1]} GROUP BY ALL
),
o AS (
  SELECT district_id, age_group, count(*) AS o FROM ({STANDARDISED_RECORDS_SQL}) SEMI JOIN p USING (district_id)
  WHERE cohort IN ('vha_user', 'other_veteran') AND year BETWEEN {POOL_YEARS[0]} AND {POOL_YEARS[1]} AND age_group IS NOT NULL GROUP BY ALL
),
n AS (
  SELECT age_group, coalesce((SELECT sum(o) FROM o WHERE o.age_group = p.age_group) / NULLIF(sum(p), 0), 0) AS national FROM p GROUP BY age_group
),
d AS (
  SELECT p.district_id, coalesce((SELECT sum(o) FROM o WHERE o.district_id = p.district_id), 0) AS observed, sum(p.p * n.national) AS expected
  FROM p JOIN n USING (age_group) GROUP BY p.district_id
),
x AS (SELECT *, observed / expected AS ratio FROM d WHERE expected > 0),
m AS (SELECT sum(observed) / sum(expected) AS m, avg(expected) AS e FROM x),
a AS (SELECT m, greatest(sum(expected * (ratio - m) * (ratio - m)) / sum(expected) - m / any_value(e), 0) AS a FROM x CROSS JOIN m GROUP BY m)
SELECT d.district_id, CAST(d.observed AS BIGINT) AS observed, CAST(d.expected AS DOUBLE) AS expected, x.ratio,
       m + (x.ratio - m) * a / (a + m / x.expected) AS smoothed_ratio
FROM d LEFT JOIN x USING (district_id) LEFT JOIN a ON true
"""

COHORT_RATE_FROM_SHEETS_VS_RECORDS_SQL = f"""
WITH k(sheet, cohort) AS (
  VALUES {', '.join(f"('{sheet}', '{cohort}')" for sheet, cohorts in SHEET_COHORTS.items() for cohort in cohorts)}
),
e AS (SELECT k.sheet, r.year, count(*) AS events FROM ({STANDARDISED_RECORDS_SQL}) r SEMI JOIN districts USING (district_id)
      JOIN k USING (cohort) GROUP BY ALL),
p AS (SELECT k.sheet, l.year, sum(coalesce(population, 0)) AS population FROM ({LATEST_ESTIMATES_SQL}) l JOIN k USING (cohort) GROUP BY ALL),
f AS (
  SELECT s.workbook, s.sheet, s.row_no, s.year, {_q.dec('s.total_crude_rate')} AS published_rate,
         CAST(coalesce(e.events, 0) AS BIGINT) AS record_events, CAST(coalesce(p.population, 0) AS BIGINT) AS record_population
  FROM ({TYPED_COHORT_SHEETS_SQL}) s LEFT JOIN e ON e.sheet = s.sheet AND e.year = s.year LEFT JOIN p ON p.sheet = s.sheet AND p.year = s.year
  WHERE s.year BETWEEN {FIRST_YEAR} AND {LAST_YEAR} AND {_q.count('s.total_population')} > {MIN_POPULATION}
)
SELECT *, {_q.ratio('record_events', 'record_population')} * 100000 AS record_rate,
       published_rate - {_q.ratio('record_events', 'record_population')} * 100000 AS difference
FROM f
"""
