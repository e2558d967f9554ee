"""Area analyses over the typed area panels: pooled and national rates,
rankings, selections, reconciliations and domains.

Pooled rates are ratios of sums computed with map-side partial
aggregation, so an area holding a large share of rows costs one partial row
per task.  The area-code lookup is joined after aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.arithmetic import rate, round_half_even, safe_ratio
from ratelens.functions.labels import series_name
from ratelens.operators.aggregate import sum_or_zero
from ratelens.operators.joins import attach_code, distinct_keys, members_of
from ratelens.operators.ranking import top_and_bottom_k
from ratelens.plans.ingest import typed_area_panel, typed_area_sex_panel
from ratelens.plans import sql_cells as _q
from ratelens.plans.ingest import TYPED_AREA_PANEL_SQL, TYPED_AREA_SEX_PANEL_SQL
from ratelens.sources.tables import Inputs

POOL_YEARS = (2019, 2023)
TOTAL_LABEL = "Total"
SEXES = ["Male", "Female"]
# Published rates carry one decimal; larger differences are findings.
RATE_TOLERANCE = 0.0501


def ordered_panel(panel: DataFrame) -> DataFrame:
    """The panel in presentation order: workbook, year, state, NULLs last."""
    return panel.orderBy(
        F.asc_nulls_last("workbook"), F.asc_nulls_last("year"), F.asc_nulls_last("state"), "row_no"
    )


def male_female_rows(sex_panel: DataFrame) -> DataFrame:
    """Rows whose sex is exactly ``Male`` or ``Female``."""
    return sex_panel.filter(F.col("sex").isin(*SEXES)).select(
        "workbook", "row_no", "year", "state", "sex", "deaths"
    )


def dimension_domains_frame(panel: DataFrame) -> DataFrame:
    """Distinct regions and areas, and the first and last year, as text."""
    labels = (
        panel.select(
            F.explode(
                F.array(
                    F.struct(F.lit("region").alias("dimension"), F.col("region").alias("value")),
                    F.struct(F.lit("state").alias("dimension"), F.col("state").alias("value")),
                )
            ).alias("d")
        )
        .select("d.dimension", "d.value")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    bounds = panel.agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
    years = bounds.unpivot([], ["first_year", "last_year"], "dimension", "year").select(
        "dimension", F.col("year").cast("string").alias("value")
    ).filter(F.col("value").isNotNull())
    return labels.unionByName(years)


def pooled_area_rate_frame(
    panel: DataFrame,
    codes: DataFrame,
    years: tuple[int, int] = POOL_YEARS,
    suppressed: str = "include",
) -> DataFrame:
    """Pooled crude rate per workbook, area and region over a year range.

    ``suppressed="include"`` keeps suppressed cells' population (the rate is
    understated); ``"exclude"`` leaves those cells out of both sums.
    """
    rows = panel.filter(
        F.col("year").between(*years) & F.col("state").isNotNull() & F.col("region").isNotNull()
    )
    is_suppressed = F.col("deaths").isNull()
    population = F.col("population")
    if suppressed == "exclude":
        population = F.when(~is_suppressed, population)
    elif suppressed != "include":
        raise ValueError("suppressed must be 'include' or 'exclude'")
    pooled = rows.groupBy("workbook", "state", "region").agg(
        sum_or_zero("deaths").alias("events"),
        sum_or_zero(population).alias("population"),
        F.count_if(is_suppressed).alias("suppressed_cells"),
    )
    pooled = pooled.withColumn("crude_rate", round_half_even(rate(F.col("events"), F.col("population")), 2))
    return attach_code(pooled, codes).select(
        "workbook", "state", "region", "events", "population", "suppressed_cells", "crude_rate", "abbrev"
    )


def rates_of_all_ranges_frame(panel: DataFrame, codes: DataFrame) -> DataFrame:
    """Pooled rates of every area for every range of a workbook's years, with ranks within each range.

    Sums over a range are differences of running sums, so panel rows are
    summed once, however many ranges hold their year.  An area has a row for
    each range that holds one of its own years.
    """
    keys, measures = ["workbook", "state", "region"], ["events", "population", "rows"]
    areas = attach_code(panel.filter(F.col("region").isNotNull()), codes)
    yearly = areas.groupBy(*keys, "abbrev", "year").agg(
        sum_or_zero("deaths").alias("events"), sum_or_zero("population").alias("population"), F.count(F.lit(1)).alias("rows")
    )
    years = panel.select("workbook", "year").distinct()
    every_year = yearly.select(*keys, "abbrev").distinct().join(years, "workbook").join(yearly, [*keys, "abbrev", "year"], "left")
    up_to = Window.partitionBy(*keys, "abbrev").orderBy("year")
    through = {m: F.coalesce(F.sum(m).over(up_to), F.lit(0)) for m in measures}
    before = {f"{m}_before": F.col(m) - F.coalesce(f"{m}_own", F.lit(0)) for m in measures}
    running = every_year.withColumns({f"{m}_own": F.col(m) for m in measures}).withColumns(through).withColumns(before)
    # One entry for each year of the workbook.
    listed = running.groupBy(*keys, "abbrev").agg(F.collect_list(F.struct("year", *measures, *before)).alias("years"))
    ranges = listed.select("*", F.explode("years").alias("last")).select(
        *keys, "abbrev", "last", F.explode(F.filter("years", lambda y: y["year"] <= F.col("last.year"))).alias("first")
    )
    sums = ranges.select(
        *keys,
        "abbrev",
        F.col("first.year").alias("first_year"),
        F.col("last.year").alias("last_year"),
        *[(F.col(f"last.{m}") - F.col(f"first.{m}_before")).alias(m) for m in measures],
    ).filter(F.col("rows") > 0)
    rates = sums.withColumn("crude_rate", round_half_even(rate(F.col("events"), F.col("population")), 2))
    one_range = Window.partitionBy("workbook", "first_year", "last_year")
    high = F.row_number().over(one_range.orderBy(F.desc_nulls_last("crude_rate"), "state", "region"))
    return rates.select(
        "workbook",
        "first_year",
        "last_year",
        "state",
        "region",
        "events",
        "population",
        "crude_rate",
        "abbrev",
        high.alias("high_rank"),
        (F.count(F.lit(1)).over(one_range).cast("int") + 1 - high).alias("low_rank"),
        F.min("crude_rate").over(one_range).alias("rate_min"),
        F.max("crude_rate").over(one_range).alias("rate_max"),
    )


def region_highlight_frame(pooled: DataFrame, panel: DataFrame, regions: list[str] | None = None) -> DataFrame:
    """Pooled rates of areas in chosen regions, with bounds over all areas."""
    bounds = Window.partitionBy("workbook")
    with_bounds = pooled.select(
        "workbook",
        "state",
        "region",
        "crude_rate",
        "abbrev",
        F.min("crude_rate").over(bounds).alias("rate_min"),
        F.max("crude_rate").over(bounds).alias("rate_max"),
    )
    if not regions:
        return with_bounds
    members = members_of(panel.filter(F.col("state").isNotNull()), ["workbook", "state"], "region", regions)
    return with_bounds.join(members, ["workbook", "state"], "left_semi")


def national_rate_frame(panel: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Pooled rate over every panel row per workbook and year, unrounded.

    By default every row counts, Total rows and uncoded areas included, as
    the published national figure does.  With ``codes``, only rows of areas
    that have a code count, matching the mapped per-area results.
    """
    if codes is not None:
        known = distinct_keys(codes, "state")
        panel = panel.join(known, "state", "left_semi")
    return (
        panel.groupBy("workbook", "year")
        .agg(sum_or_zero("deaths").alias("_events"), sum_or_zero("population").alias("_population"))
        .select("workbook", "year", rate(F.col("_events"), F.col("_population")).alias("national_rate"))
    )


def _chosen(rows: DataFrame, states: list[str] | None) -> DataFrame:
    rows = rows.filter(F.col("state").isNotNull())
    return rows if states is None else rows.filter(F.col("state").isin(*states))


def area_vs_national_frame(panel: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Published crude rates of chosen areas beside the national pooled rate."""
    areas = _chosen(panel, states).select(
        "workbook", F.col("state").alias("series"), "year", F.col("crude_rate").alias("rate")
    )
    national = national_rate_frame(panel).select(
        "workbook", F.lit("National").alias("series"), "year", F.col("national_rate").alias("rate")
    )
    return areas.unionByName(national)


def area_sex_series_frame(sex_panel: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Male and female event counts of chosen areas as labelled series."""
    return _chosen(male_female_rows(sex_panel), states).select(
        "workbook",
        "row_no",
        series_name(F.col("state"), F.col("sex")).alias("series"),
        "year",
        F.col("deaths").alias("events"),
    )


def area_extremes_frame(pooled: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest and ``k`` lowest pooled rates per workbook."""
    order = [F.desc_nulls_last("crude_rate"), F.asc_nulls_last("state"), F.asc_nulls_last("region")]
    reverse = [F.asc_nulls_first("crude_rate"), F.desc_nulls_first("state"), F.desc_nulls_first("region")]
    return top_and_bottom_k(pooled, ["workbook"], order, reverse, k).select(
        "workbook", "side", F.col("rank").cast("int"), "state", "region", "crude_rate"
    )


def _area_rows(panel: DataFrame) -> DataFrame:
    return panel.filter(F.col("state").isNotNull() & (F.col("state") != F.lit(TOTAL_LABEL)))


def suppression_summary_frame(panel: DataFrame) -> DataFrame:
    """Suppressed area cells and the population they hold, per workbook and year."""
    suppressed = F.col("deaths").isNull()
    return (
        _area_rows(panel)
        .groupBy("workbook", "year")
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.count_if(suppressed).alias("suppressed_cells"),
            sum_or_zero(F.when(suppressed, F.col("population"))).alias("suppressed_population"),
        )
        .withColumn("suppressed_share", F.col("suppressed_cells") / F.col("cells"))
    )


def unmapped_areas_frame(panel: DataFrame, codes: DataFrame) -> DataFrame:
    """Area labels without an exactly equal coded area, with their row counts."""
    known = distinct_keys(codes, "state")
    return (
        panel.filter(F.col("state").isNotNull())
        .join(known, "state", "left_anti")
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("workbook").alias("workbooks"))
    )


def panel_total_reconciliation_frame(panel: DataFrame) -> DataFrame:
    """The panel's Total row beside the sum of its area rows, per workbook and year."""
    is_total = F.col("state") == F.lit(TOTAL_LABEL)
    is_area = F.coalesce(~is_total, F.lit(True))
    total = F.struct(F.col("deaths").alias("events"), F.col("population").alias("population"))
    return (
        panel.groupBy("workbook", "year")
        .agg(
            sum_or_zero(F.when(is_area, F.col("deaths"))).alias("area_events"),
            sum_or_zero(F.when(is_area, F.col("population"))).alias("area_population"),
            F.count_if(is_area & F.col("deaths").isNull()).alias("suppressed_rows"),
            F.min_by(total, F.when(is_total, F.col("row_no"))).alias("_total"),
        )
        .select(
            "workbook",
            "year",
            "area_events",
            "area_population",
            "suppressed_rows",
            F.col("_total.events").alias("total_events"),
            F.col("_total.population").alias("total_population"),
        )
        .withColumn("events_diff", F.col("total_events") - F.col("area_events"))
        .withColumn("population_diff", F.col("total_population") - F.col("area_population"))
    )


def published_rate_consistency_frame(panel: DataFrame, tolerance: float = RATE_TOLERANCE) -> DataFrame:
    """Rows whose published crude rate disagrees with their events and population."""
    rows = panel.filter(
        F.col("deaths").isNotNull()
        & F.col("crude_rate").isNotNull()
        & F.col("population").isNotNull()
        & (F.col("population") > 0)
    ).withColumn("recomputed_rate", rate(F.col("deaths"), F.col("population")))
    return rows.filter(F.abs(F.col("recomputed_rate") - F.col("crude_rate")) > F.lit(tolerance)).select(
        "workbook", "row_no", "year", "state", "deaths", "population", "crude_rate", "recomputed_rate"
    )


def area_sex_ratio_frame(sex_panel: DataFrame) -> DataFrame:
    """Female over male event counts per workbook, area and year.

    Sums over the exactly labelled ``Male`` and ``Female`` rows; a sex whose
    every count is suppressed has a NULL sum, and the ratio is then NULL.
    """
    rows = male_female_rows(sex_panel).filter(F.col("state").isNotNull())
    male, female = F.col("sex") == "Male", F.col("sex") == "Female"
    return (
        rows.groupBy("workbook", "state", "year")
        .agg(
            F.sum(F.when(male, F.col("deaths"))).alias("male_events"),
            F.sum(F.when(female, F.col("deaths"))).alias("female_events"),
            F.count_if(F.col("deaths").isNull()).alias("suppressed_rows"),
        )
        .withColumn("female_to_male", safe_ratio(F.col("female_events"), F.col("male_events")))
    )


# Suppressed cells hold fewer than this many events.
SUPPRESSED_BELOW = 10


def pooled_rate_bounds_frame(pooled: DataFrame, suppressed_below: int = SUPPRESSED_BELOW) -> DataFrame:
    """Lowest and highest pooled rate the suppressed cells allow.

    Each suppressed cell holds between 0 and ``suppressed_below - 1``
    events, and keeps its population in the pooled sums, so the published
    pooled rate is the lower bound.
    """
    most = F.col("events") + F.col("suppressed_cells") * F.lit(suppressed_below - 1)
    return pooled.select(
        "workbook",
        "state",
        "region",
        "abbrev",
        "suppressed_cells",
        round_half_even(rate(F.col("events"), F.col("population")), 2).alias("rate_low"),
        round_half_even(rate(most, F.col("population")), 2).alias("rate_high"),
    )


# ----------------------------------------------------------------- jobs


def pooled_area_rate_bounds(spark: SparkSession, source_dir: str, years: tuple[int, int] = POOL_YEARS) -> DataFrame:
    """Per workbook and coded area, the pooled rate's range given its suppressed cells."""
    inputs = Inputs(spark, source_dir)
    return pooled_rate_bounds_frame(pooled_area_rate_frame(typed_area_panel(inputs.area_panel_rows), inputs.area_codes, years))


def area_rates_all_year_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pooled area rates with their ranks for every year range that a user can choose."""
    inputs = Inputs(spark, source_dir)
    return rates_of_all_ranges_frame(typed_area_panel(inputs.area_panel_rows), inputs.area_codes)


def area_sex_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    """Female over male event counts per workbook, area and year."""
    return area_sex_ratio_frame(typed_area_sex_panel(Inputs(spark, source_dir).area_sex_rows))


def _panel(spark: SparkSession, source_dir: str) -> DataFrame:
    return typed_area_panel(Inputs(spark, source_dir).area_panel_rows)


def area_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The typed area-by-year panel, ordered by workbook, year and area."""
    return ordered_panel(_panel(spark, source_dir))


def area_sex_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Male and female event counts by area and year."""
    return male_female_rows(typed_area_sex_panel(Inputs(spark, source_dir).area_sex_rows))


def dimension_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions, areas and the year span a user can choose from."""
    return dimension_domains_frame(_panel(spark, source_dir))


def pooled_area_rate(spark: SparkSession, source_dir: str, years: tuple[int, int] = POOL_YEARS) -> DataFrame:
    """Per workbook, each coded area's pooled crude rate over a year range."""
    inputs = Inputs(spark, source_dir)
    return pooled_area_rate_frame(typed_area_panel(inputs.area_panel_rows), inputs.area_codes, years)


def pooled_area_rate_excluding_suppressed(
    spark: SparkSession, source_dir: str, years: tuple[int, int] = POOL_YEARS
) -> DataFrame:
    """Pooled area rates with suppressed cells out of both sums."""
    inputs = Inputs(spark, source_dir)
    return pooled_area_rate_frame(typed_area_panel(inputs.area_panel_rows), inputs.area_codes, years, "exclude")


def region_highlight(
    spark: SparkSession, source_dir: str, regions: list[str] | None = None, years: tuple[int, int] = POOL_YEARS
) -> DataFrame:
    """Pooled area rates of chosen regions over a year range, with bounds over all areas."""
    inputs = Inputs(spark, source_dir)
    panel = typed_area_panel(inputs.area_panel_rows)
    return region_highlight_frame(pooled_area_rate_frame(panel, inputs.area_codes, years), panel, regions)


def national_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per workbook and year, the pooled rate over every panel row."""
    return national_rate_frame(_panel(spark, source_dir))


def area_vs_national(spark: SparkSession, source_dir: str, states: list[str] | None = None) -> DataFrame:
    """Published crude rates of chosen areas beside the national rate."""
    return area_vs_national_frame(_panel(spark, source_dir), states)


def area_sex_series(spark: SparkSession, source_dir: str, states: list[str] | None = None) -> DataFrame:
    """Male and female event counts of chosen areas as labelled series."""
    return area_sex_series_frame(typed_area_sex_panel(Inputs(spark, source_dir).area_sex_rows), states)


def area_extremes(
    spark: SparkSession, source_dir: str, k: int = 5, years: tuple[int, int] = POOL_YEARS
) -> DataFrame:
    """Per workbook, the k highest and k lowest pooled area rates over a year range."""
    inputs = Inputs(spark, source_dir)
    pooled = pooled_area_rate_frame(typed_area_panel(inputs.area_panel_rows), inputs.area_codes, years)
    return area_extremes_frame(pooled, k)


def suppression_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per workbook and year, suppressed area cells and their population."""
    return suppression_summary_frame(_panel(spark, source_dir))


def unmapped_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area labels without a code, which drop out of mapped results."""
    inputs = Inputs(spark, source_dir)
    return unmapped_areas_frame(typed_area_panel(inputs.area_panel_rows), inputs.area_codes)


def panel_total_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per workbook and year, the Total row against the sum of area rows."""
    return panel_total_reconciliation_frame(_panel(spark, source_dir))


def published_rate_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Panel rows whose published rate disagrees with their own counts."""
    return published_rate_consistency_frame(_panel(spark, source_dir))


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the input tables that state each job's result.

AREA_PANEL_SQL = TYPED_AREA_PANEL_SQL

AREA_SEX_PANEL_SQL = f"""
SELECT workbook, row_no, year, state, sex, deaths FROM ({TYPED_AREA_SEX_PANEL_SQL}) WHERE sex IN ('Male', 'Female')
"""

DIMENSION_DOMAINS_SQL = f"""
WITH p AS ({TYPED_AREA_PANEL_SQL})
SELECT DISTINCT 'region' AS dimension, region AS value FROM p WHERE region IS NOT NULL
UNION ALL SELECT DISTINCT 'state', state FROM p WHERE state IS NOT NULL
UNION ALL SELECT 'first_year', CAST(min(year) AS VARCHAR) FROM p HAVING count(*) > 0
UNION ALL SELECT 'last_year', CAST(max(year) AS VARCHAR) FROM p HAVING count(*) > 0
"""


def _pooled_sql(suppressed: str) -> str:
    population = "population" if suppressed == "include" else "CASE WHEN deaths IS NOT NULL THEN population END"
    return f"""
WITH pooled AS (
  SELECT workbook, state, region, coalesce(sum(deaths), 0) AS events,
         coalesce(sum({population}), 0) AS population, count_if(deaths IS NULL) AS suppressed_cells
  FROM ({TYPED_AREA_PANEL_SQL})
  WHERE year BETWEEN {POOL_YEARS[0]} AND {POOL_YEARS[1]} AND state IS NOT NULL AND region IS NOT NULL
  GROUP BY workbook, state, region
)
SELECT workbook, state, region, CAST(events AS BIGINT) AS events, CAST(population AS BIGINT) AS population,
       CAST(suppressed_cells AS BIGINT) AS suppressed_cells,
       {_q.round_even(f"{_q.ratio('events', 'population')} * 100000")} AS crude_rate, abbrev
FROM pooled JOIN area_codes USING (state)
"""


POOLED_AREA_RATE_SQL = _pooled_sql("include")
POOLED_AREA_RATE_EXCLUDING_SUPPRESSED_SQL = _pooled_sql("exclude")

AREA_RATES_ALL_YEAR_RANGES_SQL = f"""
WITH p AS ({TYPED_AREA_PANEL_SQL}),
y AS (SELECT DISTINCT workbook, year FROM p),
r AS (
  SELECT a.workbook, a.year AS first_year, b.year AS last_year, p.state, p.region,
         CAST(coalesce(sum(p.deaths), 0) AS BIGINT) AS events, CAST(coalesce(sum(p.population), 0) AS BIGINT) AS population
  FROM y a JOIN y b ON b.workbook = a.workbook AND a.year <= b.year
  JOIN p ON p.workbook = a.workbook AND p.year BETWEEN a.year AND b.year
  WHERE p.state IS NOT NULL AND p.region IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT r.*, {_q.round_even(_q.ratio('events', 'population') + ' * 100000')} AS crude_rate, k.abbrev
  FROM r JOIN (SELECT DISTINCT ON (state) state, abbrev FROM area_codes) k USING (state)
)
SELECT workbook, first_year, last_year, state, region, events, population, crude_rate, abbrev,
  CAST(row_number() OVER (w ORDER BY crude_rate DESC NULLS LAST, state, region) AS INTEGER) AS high_rank,
  CAST(row_number() OVER (w ORDER BY crude_rate ASC NULLS FIRST, state DESC, region DESC) AS INTEGER) AS low_rank,
  min(crude_rate) OVER w AS rate_min, max(crude_rate) OVER w AS rate_max
FROM c WINDOW w AS (PARTITION BY workbook, first_year, last_year)
"""

REGION_HIGHLIGHT_ALL_SQL = f"""
SELECT workbook, state, region, crude_rate, abbrev,
       min(crude_rate) OVER (PARTITION BY workbook) AS rate_min, max(crude_rate) OVER (PARTITION BY workbook) AS rate_max
FROM ({POOLED_AREA_RATE_SQL})
"""

NATIONAL_RATE_SQL = f"""
SELECT workbook, year, {_q.ratio('coalesce(sum(deaths), 0)', 'coalesce(sum(population), 0)')} * 100000 AS national_rate
FROM ({TYPED_AREA_PANEL_SQL}) GROUP BY workbook, year
"""

AREA_VS_NATIONAL_SQL = f"""
SELECT workbook, state AS series, year, crude_rate AS rate FROM ({TYPED_AREA_PANEL_SQL}) WHERE state IS NOT NULL
UNION ALL SELECT workbook, 'National', year, national_rate FROM ({NATIONAL_RATE_SQL})
"""

AREA_SEX_SERIES_SQL = f"""
SELECT workbook, row_no, state || ' — ' || sex AS series, year, deaths AS events
FROM ({AREA_SEX_PANEL_SQL}) WHERE state IS NOT NULL
"""

AREA_EXTREMES_SQL = f"""
WITH ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY workbook ORDER BY crude_rate DESC NULLS LAST, state ASC NULLS LAST, region ASC NULLS LAST) AS hi,
    row_number() OVER (PARTITION BY workbook ORDER BY crude_rate ASC NULLS FIRST, state DESC NULLS FIRST, region DESC NULLS FIRST) AS lo
  FROM ({POOLED_AREA_RATE_SQL})
)
SELECT workbook, 'highest' AS side, CAST(hi AS INTEGER) AS rank, state, region, crude_rate FROM ranked WHERE hi <= 5
UNION ALL SELECT workbook, 'lowest', CAST(lo AS INTEGER), state, region, crude_rate FROM ranked WHERE lo <= 5
"""

SUPPRESSION_SUMMARY_SQL = f"""
SELECT workbook, year, count(*) AS cells, count_if(deaths IS NULL) AS suppressed_cells,
       CAST(coalesce(sum(CASE WHEN deaths IS NULL THEN population END), 0) AS BIGINT) AS suppressed_population,
       count_if(deaths IS NULL) / count(*) AS suppressed_share
FROM ({TYPED_AREA_PANEL_SQL}) WHERE state IS NOT NULL AND state <> '{TOTAL_LABEL}'
GROUP BY workbook, year
"""

UNMAPPED_AREAS_SQL = f"""
SELECT state, count(*) AS rows, count(DISTINCT workbook) AS workbooks
FROM ({TYPED_AREA_PANEL_SQL})
WHERE state IS NOT NULL AND state NOT IN (SELECT state FROM area_codes WHERE state IS NOT NULL)
GROUP BY state
"""

PANEL_TOTAL_RECONCILIATION_SQL = f"""
WITH g AS (
  SELECT workbook, year,
    CAST(coalesce(sum(CASE WHEN state IS DISTINCT FROM '{TOTAL_LABEL}' THEN deaths END), 0) AS BIGINT) AS area_events,
    CAST(coalesce(sum(CASE WHEN state IS DISTINCT FROM '{TOTAL_LABEL}' THEN population END), 0) AS BIGINT) AS area_population,
    count_if(state IS DISTINCT FROM '{TOTAL_LABEL}' AND deaths IS NULL) AS suppressed_rows,
    arg_min_null(deaths, CASE WHEN state = '{TOTAL_LABEL}' THEN row_no END) AS total_events,
    arg_min_null(population, CASE WHEN state = '{TOTAL_LABEL}' THEN row_no END) AS total_population
  FROM ({TYPED_AREA_PANEL_SQL}) GROUP BY workbook, year
)
SELECT workbook, year, area_events, area_population, suppressed_rows, total_events, total_population,
       total_events - area_events AS events_diff, total_population - area_population AS population_diff
FROM g
"""

PUBLISHED_RATE_CONSISTENCY_SQL = f"""
SELECT workbook, row_no, year, state, deaths, population, crude_rate, recomputed_rate
FROM (
  SELECT *, CAST(deaths AS DOUBLE) / population * 100000 AS recomputed_rate
  FROM ({TYPED_AREA_PANEL_SQL})
  WHERE deaths IS NOT NULL AND population IS NOT NULL AND crude_rate IS NOT NULL AND population > 0
)
WHERE abs(recomputed_rate - crude_rate) > {RATE_TOLERANCE}
"""

AREA_SEX_RATIO_SQL = f"""
SELECT workbook, state, year, male_events, female_events, suppressed_rows,
       {_q.ratio('female_events', 'male_events')} AS female_to_male
FROM (
  SELECT workbook, state, year,
         sum(CASE WHEN sex = 'Male' THEN deaths END) AS male_events,
         sum(CASE WHEN sex = 'Female' THEN deaths END) AS female_events,
         count_if(deaths IS NULL) AS suppressed_rows
  FROM ({AREA_SEX_PANEL_SQL}) WHERE state IS NOT NULL GROUP BY workbook, state, year
)
"""

POOLED_AREA_RATE_BOUNDS_SQL = f"""
SELECT workbook, state, region, abbrev, suppressed_cells,
       {_q.round_even(f"{_q.ratio('events', 'population')} * 100000")} AS rate_low,
       {_q.round_even(f"{_q.ratio(f'events + suppressed_cells * {SUPPRESSED_BELOW - 1}', 'population')} * 100000")} AS rate_high
FROM ({POOLED_AREA_RATE_SQL})
"""
