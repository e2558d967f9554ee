"""What lies behind differences of rates: adjustment for other factors, age structure, breaks in a trend.

Records and estimates are first summed to cells of year, sex, age group, cohort
and urban or rural district.  Their number does not grow with the data, so
models are fitted to them directly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.arithmetic import PER_100K
from ratelens.operators.aggregate import sum_or_zero
from ratelens.plans.record_rates import (
    RATE_GAP_COUNTS_SQL,
    RecordRates,
    age_standardised_frame,
    is_comparison,
    is_veteran,
)
from ratelens.plans.records import FIRST_YEAR, LAST_YEAR, SEXES
from ratelens.sources.tables import Inputs

# The level of each factor that the others are compared with.
REFERENCE_LEVELS = {"sex": "M", "age_group": "35-54", "cohort": "non_veteran", "urban": "true"}
YEAR_FACTOR = "year"
# Half the width of a 95 % interval, in standard errors.
INTERVAL = 1.96
MIN_BREAK_POINTS = 5
# Sums of squared residuals below this share of the squared values are rounding error.
ROUNDING_SHARE = 1e-20


# ------------------------------------------------------- adjusted ratios


def fit_poisson(design: np.ndarray, population: np.ndarray, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood effects of ``events ~ Poisson(population * exp(design @ effects))`` and their standard errors.

    Effects that the cells cannot tell apart are NaN.  The first column of
    ``design`` is the constant.
    """
    effects = np.zeros(design.shape[1])
    effects[0] = np.log(events.sum() / population.sum())

    def likelihood(at: np.ndarray) -> float:
        return float(events @ (design @ at) - population @ np.exp(design @ at))

    for _ in range(100):
        expected = population * np.exp(design @ effects)
        information = design.T @ (expected[:, None] * design)
        step = np.linalg.pinv(information, hermitian=True) @ (design.T @ (events - expected))
        before, size = likelihood(effects), 1.0
        while size > 1e-9 and likelihood(effects + size * step) < before - 1e-12 * abs(before):
            size /= 2
        effects = effects + size * step
        if np.abs(size * step).max() < 1e-12:
            break
    expected = population * np.exp(design @ effects)
    information = design.T @ (expected[:, None] * design)
    inverse = np.linalg.pinv(information, hermitian=True)
    known = np.isclose(np.diag(inverse @ information), 1, atol=1e-6)
    return np.where(known, effects, np.nan), np.where(known, np.sqrt(np.abs(np.diag(inverse))), np.nan)


def rate_ratios(cells: list[dict], first_year: int = FIRST_YEAR) -> list[tuple[str, str, float | None, float | None, float | None]]:
    """Rate ratio and its bounds for every level but the reference ones, and per year.

    Each of ``cells`` has the factors as text, ``year``, ``population`` above 0
    and ``events``.  A level without events has ratio 0 and no bounds, and its
    cells leave the fit.  A ratio that the cells do not determine is None.
    """
    levels = {factor: sorted({cell[factor] for cell in cells}) for factor in REFERENCE_LEVELS}
    happened = {(factor, cell[factor]) for cell in cells if cell["events"] for factor in levels}
    used = [cell for cell in cells if all((factor, cell[factor]) in happened for factor in levels)]
    effects = [(factor, level) for factor in levels for level in levels[factor] if level != REFERENCE_LEVELS[factor]]
    fitted = [effect for effect in effects if effect in happened]
    found = {effect: (0.0, None, None) for effect in effects if effect not in happened}
    if used:
        columns = [[1.0] * len(used), [cell["year"] - first_year for cell in used]]
        columns += [[float(cell[factor] == level) for cell in used] for factor, level in fitted]
        population, events = (np.array([cell[name] for cell in used], float) for name in ("population", "events"))
        values, errors = fit_poisson(np.array(columns, float).T, population, events)
        for effect, value, error in zip([(YEAR_FACTOR, "per year"), *fitted], values[1:], errors[1:]):
            bounds = np.exp([value, value - INTERVAL * error, value + INTERVAL * error])
            found[effect] = tuple(None if np.isnan(bound) else float(bound) for bound in bounds)
    return [(*effect, *found.get(effect, (None, None, None))) for effect in [(YEAR_FACTOR, "per year"), *effects]]


def model_cells(r: RecordRates) -> DataFrame:
    """Events and population per year, sex, age group, cohort and urban flag; cells without population left out."""
    keys = ["year", "sex", "age_group", "cohort", "urban"]
    urban = r.inputs.districts.select("district_id", F.col("urban").cast("string").alias("urban"))
    in_years = F.col("year").between(FIRST_YEAR, LAST_YEAR)
    events = r.cells.filter(in_years).join(urban, "district_id").groupBy(*keys).agg(F.sum("events").alias("events"))
    population = r.estimates.filter(in_years).join(urban, "district_id").groupBy(*keys).agg(sum_or_zero("population").alias("population"))
    cells = population.filter(F.col("population") > 0).join(events, keys, "left")
    return cells.withColumn("events", F.coalesce("events", F.lit(0)))


def adjusted_ratios_frame(r: RecordRates) -> DataFrame:
    cells = [row.asDict() for row in model_cells(r).collect()]
    return r.inputs.spark.createDataFrame(
        rate_ratios(cells), "factor string, level string, rate_ratio double, lower double, upper double"
    )


# --------------------------------------------------------- decomposition


def gap_decomposition_frame(r: RecordRates) -> DataFrame:
    """The crude rate gap between veterans and others per year and sex, split into a rate and an age part.

    Each part weighs the difference of one by the mean of the other, so the two
    add up to the gap.  All are NULL when a group has no population in some age
    group.
    """
    keys = ["year", "sex", "age_group"]

    def per_group(df: DataFrame, measure: str) -> DataFrame:
        veteran = sum_or_zero(F.when(is_veteran(F.col("cohort")), F.col(measure))).cast("double")
        comparison = sum_or_zero(F.when(is_comparison(F.col("cohort")), F.col(measure))).cast("double")
        return df.groupBy(*keys).agg(veteran.alias(f"v_{measure}"), comparison.alias(f"c_{measure}"))

    weights = r.weights().select("age_group", "bands")
    in_years = F.col("year").between(FIRST_YEAR, LAST_YEAR)
    ages = per_group(r.estimates.filter(in_years), "population").join(weights, "age_group", "left")
    ages = ages.join(per_group(r.counted().filter(F.col("sex").isin(*SEXES)), "events"), keys, "left").na.fill(0.0, ["v_events", "c_events"])
    standard = F.col("bands").isNotNull()
    ages = ages.withColumns({name: F.when(standard, F.col(name)) for name in ("v_population", "c_population", "v_events", "c_events")})
    everyone = Window.partitionBy("year", "sex")

    def share_and_rate(group: str) -> tuple[Column, Column, Column]:
        events, population = F.col(f"{group}_events"), F.col(f"{group}_population")
        all_events, all_population = F.sum(events).over(everyone), F.sum(population).over(everyone)
        return (
            F.try_divide(population, all_population),
            F.try_divide(events, population) * PER_100K,
            F.try_divide(all_events, all_population) * PER_100K,
        )

    (v_share, v_rate, v_crude), (c_share, c_rate, c_crude) = share_and_rate("v"), share_and_rate("c")
    parts = ages.select(
        "year",
        "sex",
        "bands",
        (F.least("v_population", "c_population") > 0).alias("peopled"),
        (v_crude - c_crude).alias("gap"),
        ((v_rate - c_rate) * (v_share + c_share) / 2).alias("by_rate"),
        ((v_share - c_share) * (v_rate + c_rate) / 2).alias("by_age"),
    )
    complete = F.count_if("peopled") == F.max("bands")
    return parts.groupBy("year", "sex").agg(
        F.when(complete, F.max("gap")).alias("crude_gap"),
        F.when(complete, F.sum("by_rate")).alias("rate_part"),
        F.when(complete, F.sum("by_age")).alias("age_part"),
    )


# ---------------------------------------------------------- trend breaks


def trend_breaks_frame(age_standardised: DataFrame) -> DataFrame:
    """Per area, the year where two joined lines fit its yearly rates best, and their slopes.

    Every year with two points on each side is tried.  The best lines for it
    follow from sums over the area's points, of which there is one a year.
    """
    point = F.struct(F.col("year").cast("double").alias("x"), F.col("adj_rate").alias("y"))
    x, y = F.col("year").cast("double"), F.col("adj_rate")
    areas = (
        age_standardised.filter(y.isNotNull())
        .groupBy("state")
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.collect_list(point).alias("line"),
            F.struct(F.avg(x).alias("x"), F.avg(y).alias("y"), F.regr_slope(y, x).alias("slope")).alias("straight"),
        )
    )

    def total(of) -> Column:
        return F.aggregate(F.transform("line", of), F.lit(0.0), lambda sum, value: sum + value)

    def before(p: Column) -> Column:
        return F.least(p["x"] - F.col("b"), F.lit(0.0))

    def after(p: Column) -> Column:
        return F.greatest(p["x"] - F.col("b"), F.lit(0.0))

    def straight_residual(p: Column) -> Column:
        return p["y"] - F.col("straight.y") - F.col("straight.slope") * (p["x"] - F.col("straight.x"))

    tried = areas.withColumns({"squares": total(lambda p: p["y"] * p["y"]), "straight_sum": total(lambda p: straight_residual(p) ** 2)})
    tried = tried.select("*", F.explode("line.x").alias("b"))
    for name, side in (("u", before), ("v", after)):
        tried = tried.withColumns(
            {
                f"n{name}": total(lambda p: (side(p) != 0).cast("double")),
                f"s{name}": total(side),
                f"s{name}{name}": total(lambda p: side(p) * side(p)),
                f"s{name}y": total(lambda p: side(p) * p["y"]),
            }
        )
    enough = (F.col("nu") >= 2) & (F.col("nv") >= 2)
    u, v = F.try_divide("su", "suu"), F.try_divide("sv", "svv")
    level = F.try_divide(total(lambda p: p["y"]) - u * F.col("suy") - v * F.col("svy"), F.col("points") - u * F.col("su") - v * F.col("sv"))
    tried = tried.withColumn("level", level)
    tried = tried.withColumns(
        {
            "slope_before": F.try_divide(F.col("suy") - F.col("level") * F.col("su"), F.col("suu")),
            "slope_after": F.try_divide(F.col("svy") - F.col("level") * F.col("sv"), F.col("svv")),
        }
    )
    bent = total(lambda p: (p["y"] - F.col("level") - F.col("slope_before") * before(p) - F.col("slope_after") * after(p)) ** 2)
    share = F.coalesce(F.try_divide(bent, F.col("squares")), F.lit(0.0))
    # Fits that differ by rounding error only are equally good, and the earliest year wins.
    rank = F.struct(F.rint(share / ROUNDING_SHARE), F.col("b"))
    gain = F.when(F.col("straight_sum") > F.col("squares") * ROUNDING_SHARE, F.lit(1.0) - bent / F.col("straight_sum"))
    found = F.struct(F.col("b").cast("int").alias("break_year"), "level", "slope_before", "slope_after", gain.alias("fit_gain"))
    best = F.min_by(found, F.when(enough & (F.col("points") >= MIN_BREAK_POINTS), rank)).alias("best")
    return tried.groupBy("state", "points").agg(best).select("state", "points", "best.*")


# ----------------------------------------------------------------- jobs


def adjusted_rate_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate ratios of cohorts, sexes, age groups and rural districts, each adjusted for the others and the trend."""
    return adjusted_ratios_frame(RecordRates(Inputs(spark, source_dir)))


def rate_gap_decomposition(spark: SparkSession, source_dir: str) -> DataFrame:
    """The crude rate gap between veterans and others, split into age structure and rates."""
    return gap_decomposition_frame(RecordRates(Inputs(spark, source_dir)))


def trend_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area, the year in which the trend of the age-standardised rate changed most."""
    return trend_breaks_frame(age_standardised_frame(RecordRates(Inputs(spark, source_dir))))


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the input tables that state each job's result.

RATE_GAP_DECOMPOSITION_SQL = f"""{RATE_GAP_COUNTS_SQL},
a AS (
  SELECT k.year, k.sex, s.age_group, coalesce(p.vp, 0) AS vp, coalesce(p.cp, 0) AS cp, coalesce(e.ve, 0) AS ve, coalesce(e.ce, 0) AS ce
  FROM (SELECT DISTINCT year, sex FROM latest WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}) k CROSS JOIN standard_population s
  LEFT JOIN group_population p ON p.year = k.year AND p.sex = k.sex AND p.age_group = s.age_group
  LEFT JOIN group_events e ON e.year = k.year AND e.sex = k.sex AND e.age_group = s.age_group
),
t AS (SELECT year, sex, sum(vp) AS tvp, sum(cp) AS tcp, sum(ve) AS tve, sum(ce) AS tce, min(least(vp, cp)) AS fewest FROM a GROUP BY ALL),
x AS (
  SELECT year, sex, fewest, (tve / tvp - tce / tcp) * 100000 AS gap, ve / vp * 100000 AS vr, ce / cp * 100000 AS cr,
         vp / tvp AS vs, cp / tcp AS cs
  FROM a JOIN t USING (year, sex)
)
SELECT year, sex, CASE WHEN fewest > 0 THEN max(gap) END AS crude_gap,
       CASE WHEN fewest > 0 THEN sum((vr - cr) * (vs + cs) / 2) END AS rate_part,
       CASE WHEN fewest > 0 THEN sum((vs - cs) * (vr + cr) / 2) END AS age_part
FROM x GROUP BY year, sex, fewest
"""
