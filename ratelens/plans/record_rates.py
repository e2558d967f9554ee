"""Rates computed from event records over population estimates.

All jobs here start from two small aggregates: event counts per cell
(:func:`ratelens.plans.records.event_cells`) and the latest population
estimate per cell.  Both are keyed by district, year, sex, age group and
cohort, so areas, groups and age standardisation are further grouping of
small frames.  Records are read and merged once per job: each task keeps
its own latest version per record, then one shuffle on ``record_id``
finishes the merge.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.arithmetic import rate, relative_change_pct, round_half_away, safe_ratio
from ratelens.functions.calendar import days_in_year
from ratelens.operators.aggregate import sum_or_zero
from ratelens.plans.ingest import typed_area_panel
from ratelens.plans.records import (
    COHORTS,
    FIRST_YEAR,
    LAST_YEAR,
    SEXES,
    VETERAN_COHORTS,
    district_areas,
    event_cells,
    latest_estimates_frame,
    standardised_frame,
    standardised_records,
)
from ratelens.plans import sql_cells as _q
from ratelens.plans.ingest import TYPED_AREA_PANEL_SQL
from ratelens.plans.records import LATEST_ESTIMATES_SQL, STANDARDISED_RECORDS_SQL
from ratelens.sources import storage
from ratelens.sources.tables import Inputs

POOL_YEARS = (2019, 2023)
TOP_DISTRICTS = 3
FORECAST_YEAR = 2024
MIN_TREND_POINTS = 3
SUPPRESSION_THRESHOLD = 10
ROLLING_YEARS = 3


class RecordRates:
    """The two cell-level aggregates and the dimensions, for one source folder.

    ``current`` may pass the current-records table (for example the table
    :func:`ratelens.plans.records.merge_death_records` maintains), so that
    repeated analyses over a large record history skip the merge shuffle.
    """

    def __init__(self, inputs: Inputs, current: DataFrame | None = None):
        self.inputs = inputs
        self.current = current

    @cached_property
    def cells(self) -> DataFrame:
        """Event counts per cell from current records (NULL fields kept as groups)."""
        if self.current is None:
            standardised = standardised_records(self.inputs)
        else:
            standardised = standardised_frame(self.current, self.inputs.standard_population)
        return event_cells(standardised)

    @cached_property
    def estimates(self) -> DataFrame:
        """Latest population estimate per cell."""
        return latest_estimates_frame(self.inputs.population_estimates)

    @cached_property
    def areas(self) -> DataFrame:
        """``(district_id, state)`` of the districts table."""
        return district_areas(self.inputs.districts)

    def counted(self, years: tuple[int, int] | None = (FIRST_YEAR, LAST_YEAR)) -> DataFrame:
        """Event cells of districts in ``districts`` (with their area), in the year range."""
        cells = self.cells.join(self.areas, "district_id", "inner")
        return cells if years is None else cells.filter(F.col("year").between(*years))

    def area_estimates(self) -> DataFrame:
        """Latest estimates of districts in ``districts``, with their area."""
        return self.estimates.join(self.areas, "district_id", "inner")

    def weights(self) -> DataFrame:
        """Standard-population weight of each age group, and the number of groups."""
        std = self.inputs.standard_population.select("age_group", "std_population")
        total = std.select(F.sum("std_population")).scalar()
        bands = std.select(F.count(F.lit(1))).scalar()
        return std.select("age_group", (F.col("std_population") / total).alias("weight"), bands.alias("bands"))


def standardised_rates(events_g: DataFrame, population_g: DataFrame, weights: DataFrame, keys: list[str]) -> DataFrame:
    """Direct age standardisation per ``keys``.

    ``events_g`` and ``population_g`` hold ``events`` and ``population`` per
    ``keys`` and ``age_group``.  The rate is the weighted sum of age-specific
    rates per 100,000, NULL when any standard age group has no population.
    Rows come from ``population_g``.
    """
    joined = (
        population_g.join(events_g, [*keys, "age_group"], "left")
        .join(weights, "age_group", "inner")
        .withColumn("events", F.coalesce(F.col("events"), F.lit(0)))
    )
    complete = F.count_if(F.col("population") > 0) == F.max("bands")
    specific = F.col("weight") * safe_ratio(F.col("events"), F.col("population"))
    adjusted = F.when(complete, F.sum(specific) * F.lit(100000.0))
    return joined.groupBy(*keys).agg(
        F.sum("events").cast("bigint").alias("events"),
        F.sum("population").cast("bigint").alias("population"),
        adjusted.alias("adj_rate"),
    )


def _population(estimates: DataFrame, keys: list[str], where: Column | None = None) -> DataFrame:
    rows = estimates if where is None else estimates.filter(where)
    return rows.groupBy(*keys).agg(sum_or_zero("population").cast("bigint").alias("population"))


def _events(cells: DataFrame, keys: list[str], where: Column | None = None) -> DataFrame:
    rows = cells if where is None else cells.filter(where)
    return rows.groupBy(*keys).agg(F.sum("events").cast("bigint").alias("events"))


def _with_rate(population: DataFrame, events: DataFrame, keys: list[str], name: str) -> DataFrame:
    return (
        population.join(events, keys, "left")
        .withColumn("events", F.coalesce(F.col("events"), F.lit(0)).cast("bigint"))
        .withColumn(name, rate(F.col("events"), F.col("population")))
    )


def is_veteran(cohort: Column) -> Column:
    return cohort.isin(*VETERAN_COHORTS)


def is_comparison(cohort: Column) -> Column:
    return cohort == F.lit("non_veteran")


def _cohort_group(c: Column) -> Column:
    return F.when(is_veteran(c), F.lit("veteran")).when(is_comparison(c), F.lit("comparison"))


# ------------------------------------------------------------- frames


def crude_rates_frame(r: RecordRates) -> DataFrame:
    keys = ["state", "year", "cohort"]
    return _with_rate(
        _population(r.area_estimates(), keys), _events(r.counted(None), keys), keys, "crude_rate"
    ).select("state", "year", "cohort", "events", "population", "crude_rate")


def national_rate_records_frame(r: RecordRates) -> DataFrame:
    return _with_rate(_population(r.estimates, ["year"]), _events(r.counted(), ["year"]), ["year"], "national_rate").select(
        "year", "events", "population", "national_rate"
    )


def age_standardised_frame(r: RecordRates) -> DataFrame:
    keys = ["state", "year"]
    events = _events(r.counted(None), [*keys, "age_group"], F.col("age_group").isNotNull())
    population = _population(r.area_estimates(), [*keys, "age_group"])
    std = standardised_rates(events, population, r.weights(), keys)
    return std.select(
        "state", "year", "events", "population", rate(F.col("events"), F.col("population")).alias("crude_rate"), "adj_rate"
    )


def rate_gap_records_frame(r: RecordRates) -> DataFrame:
    keys = ["year", "sex", "group"]
    cells = r.counted().filter(F.col("sex").isin(*SEXES) & F.col("age_group").isNotNull())
    events = _events(cells.withColumn("group", _cohort_group(F.col("cohort"))), [*keys, "age_group"], F.col("group").isNotNull())
    # Rows of other cohorts stay (group NULL) so that every year and sex of
    # the estimates gets a row from one pass over them.
    estimates = r.estimates.withColumn("group", _cohort_group(F.col("cohort")))
    population = _population(estimates, [*keys, "age_group"])
    std = standardised_rates(events, population, r.weights(), keys)
    per_sex = std.groupBy("year", "sex").agg(
        F.max(F.when(F.col("group") == "veteran", F.col("adj_rate"))).alias("veteran_rate"),
        F.max(F.when(F.col("group") == "comparison", F.col("adj_rate"))).alias("comparison_rate"),
    )
    return per_sex.withColumn(
        "gap", round_half_away(F.col("veteran_rate") - F.col("comparison_rate"), 2)
    )


def cohort_gap_records_frame(r: RecordRates) -> DataFrame:
    cohort = F.col("cohort")
    population = r.estimates.groupBy("year").agg(
        sum_or_zero(F.when(cohort == "vha_user", F.col("population"))).alias("vha_population"),
        sum_or_zero(F.when(cohort == "other_veteran", F.col("population"))).alias("other_population"),
    )
    events = r.counted().groupBy("year").agg(
        sum_or_zero(F.when(cohort == "vha_user", F.col("events"))).alias("vha_events"),
        sum_or_zero(F.when(cohort == "other_veteran", F.col("events"))).alias("other_events"),
    )
    joined = population.join(events, "year", "left")
    vha = rate(F.coalesce(F.col("vha_events"), F.lit(0)), F.col("vha_population"))
    other = rate(F.coalesce(F.col("other_events"), F.lit(0)), F.col("other_population"))
    return joined.select("year", vha.alias("vha_rate"), other.alias("other_rate")).withColumn(
        "access_gap", round_half_away(F.col("other_rate") - F.col("vha_rate"), 2)
    )


def relative_excess_frame(r: RecordRates, base_year: int = FIRST_YEAR) -> DataFrame:
    group = _cohort_group(F.col("cohort"))
    keys = ["year", "sex"]
    cells = r.counted().filter(F.col("sex").isin(*SEXES) & F.col("cohort").isNotNull())
    events = cells.groupBy(*keys).agg(
        sum_or_zero(F.when(group == "veteran", F.col("events"))).alias("veteran_events"),
        sum_or_zero(F.when(group == "comparison", F.col("events"))).alias("comparison_events"),
    )
    population = r.estimates.groupBy(*keys).agg(
        sum_or_zero(F.when(group == "veteran", F.col("population"))).alias("veteran_population"),
        sum_or_zero(F.when(group == "comparison", F.col("population"))).alias("comparison_population"),
    )
    joined = population.join(events, keys, "left").select(
        *keys,
        rate(F.coalesce(F.col("veteran_events"), F.lit(0)), F.col("veteran_population")).alias("veteran_rate"),
        rate(F.coalesce(F.col("comparison_events"), F.lit(0)), F.col("comparison_population")).alias("comparison_rate"),
    )
    joined = joined.withColumn("excess_ratio", safe_ratio(F.col("veteran_rate"), F.col("comparison_rate")))
    base = F.max(F.when(F.col("year") == F.lit(base_year), F.col("excess_ratio"))).over(Window.partitionBy("sex"))
    # Growth is undefined when either ratio is zero, not only the base.
    current = F.nullif(F.col("excess_ratio"), F.lit(0.0))
    return joined.withColumn("growth_pct", relative_change_pct(current, base))


def subgroup_frame(r: RecordRates, base_year: int = FIRST_YEAR) -> DataFrame:
    keys = ["year", "age_group"]
    veteran = F.col("cohort").isin(*VETERAN_COHORTS)
    counted = r.counted().filter(veteran & F.col("age_group").isNotNull())
    # Every counted record falls in one (year, age group) row, so the year's
    # total is a window sum over those rows.
    events = _events(counted, keys).withColumn("year_events", F.sum("events").over(Window.partitionBy("year")))
    population = _population(r.estimates, keys, veteran)
    year_events = F.max("year_events").over(Window.partitionBy("year"))
    rows = (
        population.join(events, keys, "left")
        .withColumn("year_events", year_events)
        .withColumn("events", F.coalesce(F.col("events"), F.lit(0)).cast("bigint"))
        .withColumn("rate", rate(F.col("events"), F.col("population")))
        .withColumn("share_pct", safe_ratio(F.col("events"), F.col("year_events")) * F.lit(100.0))
    )
    base = F.max(F.when(F.col("year") == F.lit(base_year), F.col("rate"))).over(Window.partitionBy("age_group"))
    return rows.withColumn("growth_pct", relative_change_pct(F.col("rate"), base)).select(
        "year", "age_group", "events", "population", "rate", "share_pct", "growth_pct"
    )


def events_per_day_frame(r: RecordRates) -> DataFrame:
    cells = r.cells.filter(F.col("year").between(FIRST_YEAR, LAST_YEAR))
    cohort = F.col("cohort")
    groups = F.filter(
        F.array(
            F.when(cohort.isin(*COHORTS), cohort),
            F.when(cohort.isin(*VETERAN_COHORTS), F.lit("veteran")),
            F.lit("all"),
        ),
        lambda g: g.isNotNull(),
    )
    counts = (
        cells.select("year", "events", F.explode(groups).alias("cohort_group"))
        .groupBy("cohort_group", "year")
        .agg(F.sum("events").cast("bigint").alias("events"))
    )
    w = Window.partitionBy("cohort_group").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("events").over(w))
    return counts.select(
        "cohort_group",
        "year",
        "events",
        (F.col("events") / days_in_year(F.col("year"))).alias("per_day"),
        (F.col("events") - prior).alias("change_from_prior"),
    )


def rolling_pooled_frame(r: RecordRates, span: int = ROLLING_YEARS) -> DataFrame:
    keys = ["state", "year"]
    per_year = _population(r.area_estimates(), keys).join(_events(r.counted(), keys), keys, "left")
    window = Window.partitionBy("state").orderBy("year").rangeBetween(-(span - 1), 0)
    rolled = per_year.select(
        "state",
        F.col("year").alias("end_year"),
        F.sum(F.coalesce(F.col("events"), F.lit(0))).over(window).cast("bigint").alias("events"),
        F.sum("population").over(window).cast("bigint").alias("population"),
        F.count(F.lit(1)).over(window).alias("_years"),
    )
    return rolled.filter(
        (F.col("_years") == span) & F.col("end_year").between(FIRST_YEAR + span - 1, LAST_YEAR)
    ).select("state", "end_year", "events", "population", rate(F.col("events"), F.col("population")).alias("pooled_rate"))


def district_rates(r: RecordRates, years: tuple[int, int] = POOL_YEARS) -> DataFrame:
    """Pooled crude rate per district of ``districts`` over ``years``; population 0 left out."""
    population = _population(r.estimates.filter(F.col("year").between(*years)), ["district_id"])
    events = _events(r.cells.filter(F.col("year").between(*years)), ["district_id"])
    districts = r.inputs.districts.select("district_id", "district_name", "state")
    return (
        districts.join(population, "district_id", "inner")
        .join(events, "district_id", "left")
        .withColumn("events", F.coalesce(F.col("events"), F.lit(0)).cast("bigint"))
        .filter(F.col("population") > 0)
        .withColumn("crude_rate", rate(F.col("events"), F.col("population")))
    )


def district_rank_frame(r: RecordRates, k: int = TOP_DISTRICTS, years: tuple[int, int] = POOL_YEARS) -> DataFrame:
    w = Window.partitionBy("state").orderBy(F.desc_nulls_last("crude_rate"), F.asc("district_id"))
    return (
        district_rates(r, years)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("state", F.col("rank").cast("int"), "district_id", "district_name", "events", "population", "crude_rate")
    )


def rate_quantiles_frame(r: RecordRates, years: tuple[int, int] = POOL_YEARS, accuracy: int = 10000) -> DataFrame:
    q = F.percentile_approx("crude_rate", [0.5, 0.9], accuracy)
    return (
        district_rates(r, years)
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("districts"), q.alias("_q"))
        .select("state", "districts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def smr_frame(r: RecordRates, years: tuple[int, int] = POOL_YEARS) -> DataFrame:
    """Observed over expected events per area, expected at national age-specific rates.

    Population and events per area, year and age group are fully outer
    joined once; national rates are window sums over year and age group of
    that small frame, so records and estimates are each aggregated once.
    """
    keys = ["state", "year", "age_group"]
    population = _population(r.area_estimates().filter(F.col("year").between(*years)), keys)
    events = _events(r.counted(years), keys, F.col("age_group").isNotNull())
    cells = population.join(events, keys, "full")
    national_window = Window.partitionBy("year", "age_group")
    national = F.coalesce(
        safe_ratio(F.sum(F.coalesce(F.col("events"), F.lit(0))).over(national_window), F.sum("population").over(national_window)),
        F.lit(0.0),
    )
    per_area = (
        cells.withColumn("national_rate", national)
        .groupBy("state")
        .agg(
            F.sum(F.coalesce(F.col("events"), F.lit(0))).cast("bigint").alias("observed"),
            F.sum(F.col("population") * F.col("national_rate")).alias("expected"),
            F.count("population").alias("_estimate_cells"),
        )
        .filter(F.col("_estimate_cells") > 0)
    )
    return per_area.select(
        "state",
        "observed",
        F.coalesce(F.col("expected"), F.lit(0.0)).alias("expected"),
    ).withColumn("smr", safe_ratio(F.col("observed"), F.col("expected")))


def trend_forecast_frame(age_standardised: DataFrame, forecast_year: int = FORECAST_YEAR) -> DataFrame:
    """Least-squares line through each area's yearly adjusted rates, and its forecast."""
    points = age_standardised.filter(F.col("adj_rate").isNotNull())
    year = F.col("year").cast("double")
    fitted = points.groupBy("state").agg(
        F.count(F.lit(1)).alias("points"),
        F.regr_slope(F.col("adj_rate"), year).alias("_slope"),
        F.regr_intercept(F.col("adj_rate"), year).alias("_intercept"),
    )
    enough = F.col("points") >= MIN_TREND_POINTS
    slope = F.when(enough, F.col("_slope"))
    intercept = F.when(enough & slope.isNotNull(), F.col("_intercept"))
    return fitted.select(
        "state",
        "points",
        slope.alias("slope"),
        intercept.alias("intercept"),
        F.lit(forecast_year).alias("forecast_year"),
        (intercept + slope * F.lit(float(forecast_year))).alias("forecast"),
    )


def small_cell_frame(r: RecordRates, threshold: int = SUPPRESSION_THRESHOLD) -> DataFrame:
    counts = _events(r.counted().filter(F.col("sex").isin(*SEXES)), ["state", "year", "sex"])
    withheld = F.col("events") < F.lit(threshold)
    return counts.select(
        "state", "year", "sex", F.when(~withheld, F.col("events")).alias("published_events"), withheld.alias("suppressed")
    )


def reconcile_frame(r: RecordRates, panel: DataFrame) -> DataFrame:
    veteran = _events(r.counted(None).filter(F.col("cohort").isin(*VETERAN_COHORTS)), ["state", "year"])
    rows = panel.filter(F.col("state").isNotNull() & (F.col("state") != F.lit("Total")))
    return rows.join(veteran, ["state", "year"], "left").select(
        "workbook",
        "row_no",
        "year",
        "state",
        F.col("deaths").alias("published_events"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("record_events"),
    ).withColumn("diff", F.col("published_events") - F.col("record_events"))


def published_vs_records_frame(r: RecordRates, panel: DataFrame) -> DataFrame:
    """Published area crude rates beside veteran crude rates from records.

    The record side is the in-care and other veteran cohorts of the area's
    districts: current records over the latest estimates, per area and
    year.  Panel rows without state or with the Total label drop out.
    """
    keys = ["state", "year"]
    veteran = F.col("cohort").isin(*VETERAN_COHORTS)
    population = _population(r.area_estimates(), keys, veteran)
    events = _events(r.counted(None), keys, veteran)
    from_records = _with_rate(population, events, keys, "records_rate").select(
        *keys, F.col("events").alias("record_events"), F.col("population").alias("record_population"), "records_rate"
    )
    rows = panel.filter(F.col("state").isNotNull() & (F.col("state") != F.lit("Total")))
    return rows.join(from_records, keys, "left").select(
        "workbook",
        "row_no",
        "year",
        "state",
        F.col("crude_rate").alias("published_rate"),
        "record_events",
        "record_population",
        "records_rate",
        (F.col("crude_rate") - F.col("records_rate")).alias("rate_diff"),
    )


# ----------------------------------------------------------------- jobs


def published_vs_records_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published area crude rates beside veteran rates computed from records."""
    inputs = Inputs(spark, source_dir)
    return published_vs_records_frame(RecordRates(inputs), typed_area_panel(inputs.area_panel_rows))


def _rates(spark: SparkSession, source_dir: str) -> RecordRates:
    return RecordRates(Inputs(spark, source_dir))


def crude_rates_from_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crude rates per area, year and cohort from current records and latest estimates."""
    return crude_rates_frame(_rates(spark, source_dir))


def national_rate_from_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """National crude rate per year from current records and latest estimates."""
    return national_rate_records_frame(_rates(spark, source_dir))


def age_standardised_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Directly age-standardised rates per area and year."""
    return age_standardised_frame(_rates(spark, source_dir))


def rate_gap_from_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Age-standardised veteran and comparison rates per year and sex, with the gap."""
    return rate_gap_records_frame(_rates(spark, source_dir))


def cohort_gap_from_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crude rates of the in-care and other veteran cohorts per year, with the gap."""
    return cohort_gap_records_frame(_rates(spark, source_dir))


def relative_excess_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Veteran over comparison crude rate per year and sex, and its growth since 2001."""
    return relative_excess_frame(_rates(spark, source_dir))


def subgroup_rate_share_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Veteran rate, share of events and growth per age group and year."""
    return subgroup_frame(_rates(spark, source_dir))


def events_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Events per year and per day by cohort group, with the change from the prior year."""
    return events_per_day_frame(_rates(spark, source_dir))


def rolling_pooled_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Three-year pooled crude rate per area, moving by one year."""
    return rolling_pooled_frame(_rates(spark, source_dir))


def district_rank_within_state(spark: SparkSession, source_dir: str, k: int = TOP_DISTRICTS) -> DataFrame:
    """The k districts with the highest pooled crude rate in each area."""
    return district_rank_frame(_rates(spark, source_dir), k)


def approx_rate_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of district rates per area."""
    return rate_quantiles_frame(_rates(spark, source_dir))


def standardised_mortality_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed over expected events per area at national age-specific rates."""
    return smr_frame(_rates(spark, source_dir))


def rate_trend_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Straight-line trend of each area's adjusted rates and next year's forecast."""
    return trend_forecast_frame(age_standardised_frame(_rates(spark, source_dir)))


def small_cell_suppression(spark: SparkSession, source_dir: str, threshold: int = SUPPRESSION_THRESHOLD) -> DataFrame:
    """Write publishable counts by area, year and sex with small counts withheld."""
    root = storage.warehouse_dir(spark, source_dir)
    storage.replace_table(small_cell_frame(_rates(spark, source_dir), threshold), root, "published_event_counts")
    return storage.read_table(spark, root, "published_event_counts")


def reconcile_records_with_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published area-year veteran counts beside the counts of veteran records."""
    inputs = Inputs(spark, source_dir)
    return reconcile_frame(RecordRates(inputs), typed_area_panel(inputs.area_panel_rows))


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the input tables that state each job's result.

_BASE_SQL = f"""
WITH std AS ({STANDARDISED_RECORDS_SQL}),
latest AS ({LATEST_ESTIMATES_SQL}),
counted AS (
  SELECT std.*, d.state FROM std JOIN districts d USING (district_id)
),
area_latest AS (SELECT latest.*, d.state FROM latest JOIN districts d USING (district_id)),
weights AS (
  SELECT age_group, std_population / sum(std_population) OVER () AS weight, count(*) OVER () AS bands
  FROM standard_population
)
"""
_IN_YEARS = f"year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"


def _standardised_sql(events: str, population: str, keys: str) -> str:
    """Direct standardisation of ``events`` and ``population`` relations per ``keys``."""
    return f"""
SELECT {keys}, CAST(sum(events) AS BIGINT) AS events, CAST(sum(population) AS BIGINT) AS population,
       CASE WHEN count_if(population > 0) = max(bands)
            THEN sum(weight * {_q.ratio('events', 'population')}) * 100000 END AS adj_rate
FROM (
  SELECT p.*, coalesce(e.events, 0) AS events, w.weight, w.bands
  FROM ({population}) p LEFT JOIN ({events}) e USING ({keys}, age_group) JOIN weights w USING (age_group)
)
GROUP BY {keys}
"""


CRUDE_RATES_FROM_RECORDS_SQL = f"""{_BASE_SQL}
SELECT p.state, p.year, p.cohort, CAST(coalesce(e.events, 0) AS BIGINT) AS events, p.population,
       {_q.ratio('coalesce(e.events, 0)', 'p.population')} * 100000 AS crude_rate
FROM (SELECT state, year, cohort, CAST(sum(coalesce(population, 0)) AS BIGINT) AS population FROM area_latest GROUP BY ALL) p
LEFT JOIN (SELECT state, year, cohort, count(*) AS events FROM counted GROUP BY ALL) e USING (state, year, cohort)
"""

NATIONAL_RATE_FROM_RECORDS_SQL = f"""{_BASE_SQL}
SELECT p.year, CAST(coalesce(e.events, 0) AS BIGINT) AS events, p.population,
       {_q.ratio('coalesce(e.events, 0)', 'p.population')} * 100000 AS national_rate
FROM (SELECT year, CAST(sum(coalesce(population, 0)) AS BIGINT) AS population FROM latest GROUP BY year) p
LEFT JOIN (SELECT year, count(*) AS events FROM counted WHERE {_IN_YEARS} GROUP BY year) e USING (year)
"""

AGE_STANDARDISED_RATES_SQL = f"""{_BASE_SQL}
SELECT state, year, events, population, {_q.ratio('events', 'population')} * 100000 AS crude_rate, adj_rate
FROM ({_standardised_sql(
    "SELECT state, year, age_group, count(*) AS events FROM counted WHERE age_group IS NOT NULL GROUP BY ALL",
    "SELECT state, year, age_group, sum(coalesce(population, 0)) AS population FROM area_latest GROUP BY ALL",
    "state, year",
)})
"""

_GROUP_SQL = "CASE WHEN cohort IN ('vha_user', 'other_veteran') THEN 'veteran' WHEN cohort = 'non_veteran' THEN 'comparison' END"

# Population (vp, cp) and events (ve, ce) of veterans and the comparison group.
RATE_GAP_COUNTS_SQL = f"""{_BASE_SQL},
group_population AS (
  SELECT year, sex, age_group, sum(CASE WHEN {_GROUP_SQL} = 'veteran' THEN coalesce(population, 0) ELSE 0 END) AS vp,
         sum(CASE WHEN {_GROUP_SQL} = 'comparison' THEN coalesce(population, 0) ELSE 0 END) AS cp
  FROM latest GROUP BY ALL
),
group_events AS (
  SELECT year, sex, age_group, count_if({_GROUP_SQL} = 'veteran') AS ve, count_if({_GROUP_SQL} = 'comparison') AS ce
  FROM counted WHERE sex IN ('M', 'F') AND age_group IS NOT NULL AND {_IN_YEARS} GROUP BY ALL
)"""

RATE_GAP_FROM_RECORDS_SQL = f"""{_BASE_SQL},
g AS ({_standardised_sql(
    f"SELECT year, sex, {_GROUP_SQL} AS grp, age_group, count(*) AS events FROM counted"
    f" WHERE sex IN ('M', 'F') AND age_group IS NOT NULL AND {_IN_YEARS} AND {_GROUP_SQL} IS NOT NULL GROUP BY ALL",
    f"SELECT year, sex, {_GROUP_SQL} AS grp, age_group, sum(coalesce(population, 0)) AS population FROM latest"
    f" WHERE {_GROUP_SQL} IS NOT NULL GROUP BY ALL",
    "year, sex, grp",
)})
SELECT year, sex, veteran_rate, comparison_rate, {_q.round_away('veteran_rate - comparison_rate')} AS gap
FROM (SELECT DISTINCT year, sex FROM latest) ys
LEFT JOIN (
  SELECT year, sex, max(CASE WHEN grp = 'veteran' THEN adj_rate END) AS veteran_rate,
         max(CASE WHEN grp = 'comparison' THEN adj_rate END) AS comparison_rate
  FROM g GROUP BY year, sex
) USING (year, sex)
"""

COHORT_GAP_FROM_RECORDS_SQL = f"""{_BASE_SQL}
SELECT year, vha_rate, other_rate, {_q.round_away('other_rate - vha_rate')} AS access_gap
FROM (
  SELECT p.year,
         {_q.ratio('coalesce(e.vha_events, 0)', 'p.vha_population')} * 100000 AS vha_rate,
         {_q.ratio('coalesce(e.other_events, 0)', 'p.other_population')} * 100000 AS other_rate
  FROM (SELECT year, sum(CASE WHEN cohort = 'vha_user' THEN coalesce(population, 0) ELSE 0 END) AS vha_population,
               sum(CASE WHEN cohort = 'other_veteran' THEN coalesce(population, 0) ELSE 0 END) AS other_population
        FROM latest GROUP BY year) p
  LEFT JOIN (SELECT year, count_if(cohort = 'vha_user') AS vha_events, count_if(cohort = 'other_veteran') AS other_events
             FROM counted WHERE {_IN_YEARS} GROUP BY year) e USING (year)
)
"""

RELATIVE_EXCESS_GROWTH_SQL = f"""{_BASE_SQL},
r AS (
  SELECT p.year, p.sex,
         {_q.ratio('coalesce(e.vet_events, 0)', 'p.vet_population')} * 100000 AS veteran_rate,
         {_q.ratio('coalesce(e.cmp_events, 0)', 'p.cmp_population')} * 100000 AS comparison_rate
  FROM (SELECT year, sex, sum(CASE WHEN {_GROUP_SQL} = 'veteran' THEN coalesce(population, 0) ELSE 0 END) AS vet_population,
               sum(CASE WHEN {_GROUP_SQL} = 'comparison' THEN coalesce(population, 0) ELSE 0 END) AS cmp_population
        FROM latest GROUP BY year, sex) p
  LEFT JOIN (SELECT year, sex, count_if({_GROUP_SQL} = 'veteran') AS vet_events, count_if({_GROUP_SQL} = 'comparison') AS cmp_events
             FROM counted WHERE sex IN ('M', 'F') AND cohort IS NOT NULL AND {_IN_YEARS} GROUP BY year, sex) e USING (year, sex)
),
x AS (SELECT *, {_q.ratio('veteran_rate', 'comparison_rate')} AS excess_ratio FROM r)
SELECT year, sex, veteran_rate, comparison_rate, excess_ratio,
       ({_q.ratio('NULLIF(excess_ratio, 0)', f"max(CASE WHEN year = {FIRST_YEAR} THEN excess_ratio END) OVER (PARTITION BY sex)")} - 1) * 100 AS growth_pct
FROM x
"""

SUBGROUP_RATE_SHARE_GROWTH_SQL = f"""{_BASE_SQL},
c AS (SELECT * FROM counted WHERE cohort IN ('vha_user', 'other_veteran') AND age_group IS NOT NULL AND {_IN_YEARS}),
p AS (SELECT year, age_group, CAST(sum(coalesce(population, 0)) AS BIGINT) AS population FROM latest
      WHERE cohort IN ('vha_user', 'other_veteran') GROUP BY ALL),
j AS (
  SELECT p.year, p.age_group, CAST(coalesce(e.events, 0) AS BIGINT) AS events, p.population,
         {_q.ratio('coalesce(e.events, 0)', 'p.population')} * 100000 AS rate,
         {_q.ratio('coalesce(e.events, 0)', 'y.year_events')} * 100 AS share_pct
  FROM p
  LEFT JOIN (SELECT year, age_group, count(*) AS events FROM c GROUP BY ALL) e USING (year, age_group)
  LEFT JOIN (SELECT year, count(*) AS year_events FROM c GROUP BY year) y USING (year)
)
SELECT year, age_group, events, population, rate, share_pct,
       ({_q.ratio('rate', f"max(CASE WHEN year = {FIRST_YEAR} THEN rate END) OVER (PARTITION BY age_group)")} - 1) * 100 AS growth_pct
FROM j
"""

EVENTS_PER_DAY_SQL = f"""
WITH s AS (SELECT * FROM ({STANDARDISED_RECORDS_SQL}) WHERE {_IN_YEARS}),
g AS (
  SELECT cohort AS cohort_group, year, count(*) AS events FROM s WHERE cohort IN ('vha_user', 'other_veteran', 'non_veteran') GROUP BY ALL
  UNION ALL SELECT 'veteran', year, count(*) FROM s WHERE cohort IN ('vha_user', 'other_veteran') GROUP BY year
  UNION ALL SELECT 'all', year, count(*) FROM s GROUP BY year
)
SELECT g.cohort_group, g.year, CAST(g.events AS BIGINT) AS events,
       g.events / (CASE WHEN (g.year % 4 = 0 AND g.year % 100 <> 0) OR g.year % 400 = 0 THEN 366 ELSE 365 END) AS per_day,
       CAST(g.events - p.events AS BIGINT) AS change_from_prior
FROM g LEFT JOIN g p ON p.cohort_group = g.cohort_group AND p.year = g.year - 1
"""

ROLLING_POOLED_RATE_SQL = f"""{_BASE_SQL},
py AS (SELECT state, year, sum(coalesce(population, 0)) AS population FROM area_latest GROUP BY ALL),
ey AS (SELECT state, year, count(*) AS events FROM counted WHERE {_IN_YEARS} GROUP BY ALL)
SELECT e.state, e.year AS end_year, CAST(sum(coalesce(ey.events, 0)) AS BIGINT) AS events, CAST(sum(py.population) AS BIGINT) AS population,
       {_q.ratio('sum(coalesce(ey.events, 0))', 'sum(py.population)')} * 100000 AS pooled_rate
FROM py e
JOIN py ON py.state = e.state AND py.year BETWEEN e.year - 2 AND e.year
LEFT JOIN ey ON ey.state = py.state AND ey.year = py.year
WHERE e.year BETWEEN {FIRST_YEAR + 2} AND {LAST_YEAR}
GROUP BY e.state, e.year HAVING count(*) = 3
"""

_DISTRICT_RATES_SQL = f"""{_BASE_SQL},
dr AS (
  SELECT d.state, d.district_id, d.district_name, CAST(coalesce(e.events, 0) AS BIGINT) AS events, p.population,
         {_q.ratio('coalesce(e.events, 0)', 'p.population')} * 100000 AS crude_rate
  FROM districts d
  JOIN (SELECT district_id, CAST(sum(coalesce(population, 0)) AS BIGINT) AS population FROM latest
        WHERE year BETWEEN {POOL_YEARS[0]} AND {POOL_YEARS[1]} GROUP BY district_id) p USING (district_id)
  LEFT JOIN (SELECT district_id, count(*) AS events FROM std WHERE year BETWEEN {POOL_YEARS[0]} AND {POOL_YEARS[1]}
             GROUP BY district_id) e USING (district_id)
  WHERE p.population > 0
)"""

DISTRICT_RANK_WITHIN_STATE_SQL = f"""{_DISTRICT_RATES_SQL}
SELECT state, CAST(rank AS INTEGER) AS rank, district_id, district_name, events, population, crude_rate
FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY crude_rate DESC NULLS LAST, district_id) AS rank FROM dr)
WHERE rank <= {TOP_DISTRICTS}
"""

STANDARDISED_MORTALITY_RATIO_SQL = f"""{_BASE_SQL},
p AS (SELECT state, year, age_group, sum(coalesce(population, 0)) AS population FROM area_latest
      WHERE year BETWEEN {POOL_YEARS[0]} AND {POOL_YEARS[1]} GROUP BY ALL),
e AS (SELECT state, year, age_group, count(*) AS events FROM counted
      WHERE age_group IS NOT NULL AND year BETWEEN {POOL_YEARS[0]} AND {POOL_YEARS[1]} GROUP BY ALL),
n AS (
  SELECT p.year, p.age_group, coalesce({_q.ratio('coalesce(sum(e.events), 0)', 'sum(p.population)')}, 0) AS national_rate
  FROM p LEFT JOIN e USING (state, year, age_group) GROUP BY p.year, p.age_group
),
x AS (SELECT p.state, sum(p.population * coalesce(n.national_rate, 0)) AS expected FROM p LEFT JOIN n USING (year, age_group) GROUP BY p.state)
SELECT x.state, CAST(coalesce(o.observed, 0) AS BIGINT) AS observed, x.expected,
       {_q.ratio('coalesce(o.observed, 0)', 'x.expected')} AS smr
FROM x LEFT JOIN (SELECT state, sum(events) AS observed FROM e GROUP BY state) o USING (state)
"""

RATE_TREND_FORECAST_SQL = f"""
WITH a AS ({AGE_STANDARDISED_RATES_SQL}),
f AS (
  SELECT state, count(*) AS points, regr_slope(adj_rate, year) AS s, regr_intercept(adj_rate, year) AS i
  FROM a WHERE adj_rate IS NOT NULL GROUP BY state
)
SELECT state, points, CASE WHEN points >= {MIN_TREND_POINTS} THEN s END AS slope,
       CASE WHEN points >= {MIN_TREND_POINTS} AND s IS NOT NULL THEN i END AS intercept,
       {FORECAST_YEAR} AS forecast_year,
       CASE WHEN points >= {MIN_TREND_POINTS} AND s IS NOT NULL THEN i + s * {FORECAST_YEAR} END AS forecast
FROM f
"""

SMALL_CELL_SUPPRESSION_SQL = f"""{_BASE_SQL}
SELECT state, year, sex, CASE WHEN n >= {SUPPRESSION_THRESHOLD} THEN n END AS published_events, n < {SUPPRESSION_THRESHOLD} AS suppressed
FROM (SELECT state, year, sex, count(*) AS n FROM counted WHERE sex IN ('M', 'F') AND {_IN_YEARS} GROUP BY ALL)
"""

RECONCILE_RECORDS_WITH_PANEL_SQL = f"""{_BASE_SQL}
SELECT p.workbook, p.row_no, p.year, p.state, p.deaths AS published_events,
       CAST(coalesce(v.events, 0) AS BIGINT) AS record_events, p.deaths - coalesce(v.events, 0) AS diff
FROM ({TYPED_AREA_PANEL_SQL}) p
LEFT JOIN (SELECT state, year, count(*) AS events FROM counted WHERE cohort IN ('vha_user', 'other_veteran') GROUP BY ALL) v
  ON v.state = p.state AND v.year = p.year
WHERE p.state IS NOT NULL AND p.state <> 'Total'
"""

PUBLISHED_VS_RECORDS_RATES_SQL = f"""{_BASE_SQL},
v AS (
  SELECT p.state, p.year, CAST(coalesce(e.events, 0) AS BIGINT) AS record_events, p.population AS record_population,
         {_q.ratio('coalesce(e.events, 0)', 'p.population')} * 100000 AS records_rate
  FROM (SELECT state, year, CAST(sum(coalesce(population, 0)) AS BIGINT) AS population FROM area_latest
        WHERE cohort IN ('vha_user', 'other_veteran') GROUP BY ALL) p
  LEFT JOIN (SELECT state, year, count(*) AS events FROM counted WHERE cohort IN ('vha_user', 'other_veteran') GROUP BY ALL) e
  USING (state, year)
)
SELECT a.workbook, a.row_no, a.year, a.state, a.crude_rate AS published_rate, v.record_events, v.record_population,
       v.records_rate, a.crude_rate - v.records_rate AS rate_diff
FROM ({TYPED_AREA_PANEL_SQL}) a LEFT JOIN v ON v.state = a.state AND v.year = a.year
WHERE a.state IS NOT NULL AND a.state <> 'Total'
"""
