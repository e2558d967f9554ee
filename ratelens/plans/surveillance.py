"""Watching recent events: alerts against the season, estimates of what is still to be registered, changes between releases.

All jobs merge the record versions once and count them by month or year right
after, so everything but that merge runs on counts that have at most a row per
area and month.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.calendar import SECONDS_PER_DAY, utc_month_index, utc_year
from ratelens.plans import sql_cells as _q
from ratelens.plans.records import CURRENT_RECORDS_SQL, FIRST_YEAR, LAST_YEAR, current_records, district_areas, record_timeline
from ratelens.sources.tables import Inputs

ALERT_YEARS = (2007, 2023)
BASELINE_YEARS = 5
AS_OF = "2024-01-01"
PREVIOUS_RELEASE = "2023-01-01"
NO_COHORT = "unknown"


def _midnight(day: str) -> Column:
    """The UTC instant at which ``day`` (``YYYY-MM-DD``) begins."""
    days = (date.fromisoformat(day) - date(1970, 1, 1)).days
    return F.timestamp_seconds(F.lit(days * SECONDS_PER_DAY))


def _first_day(month_index: Column) -> Column:
    return F.make_date(F.floor(month_index / 12).cast("int"), (month_index % 12 + 1).cast("int"), F.lit(1))


# -------------------------------------------------------------- alerts


def excess_alerts_frame(
    current: DataFrame, districts: DataFrame, years: tuple[int, int] = ALERT_YEARS, baseline_years: int = BASELINE_YEARS
) -> DataFrame:
    """Events per area and month against the same season of the years before.

    The baseline of a month holds the same calendar month of each earlier year
    and the months beside it.  An alert is raised above the baseline's mean plus
    two standard deviations; that is decided in whole numbers, so a count
    exactly at the limit never raises one.
    """
    areas = district_areas(districts)
    counts = (
        current.select("district_id", utc_month_index(F.col("event_date")).alias("at"))
        .join(areas, "district_id")
        .groupBy("state", "at")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    first = (years[0] - baseline_years) * 12 - 1
    calendar = F.explode(F.sequence(F.lit(first), F.lit(years[1] * 12 + 11))).alias("at")
    dense = areas.select("state").distinct().select("state", calendar).join(counts, ["state", "at"], "left")
    dense = dense.withColumn("events", F.coalesce("events", F.lit(0)))
    by_month = Window.partitionBy("state").orderBy("at")
    before = [F.lag("events", 12 * year + beside).over(by_month) for year in range(1, baseline_years + 1) for beside in (-1, 0, 1)]
    n = len(before)
    rows = dense.withColumn("before", F.array(*before)).filter(F.col("at") >= years[0] * 12)

    def total(of) -> Column:
        return F.aggregate("before", F.lit(0).cast("decimal(38,0)"), lambda sum, x: (sum + of(x)).cast("decimal(38,0)"))

    rows = rows.withColumns({"s": total(lambda x: x), "q": total(lambda x: x * x)})
    # n squared times the variance, with divisor n - 1, is spread * n / (n - 1).
    spread = F.lit(n) * F.col("q") - F.col("s") * F.col("s")
    above = F.lit(n) * F.col("events") - F.col("s")
    mean = F.col("s").cast("double") / n
    deviation = F.sqrt(spread.cast("double") / (n * (n - 1)))
    return rows.select(
        "state",
        _first_day(F.col("at")).alias("month"),
        "events",
        mean.alias("baseline_mean"),
        deviation.alias("baseline_sd"),
        (mean + F.lit(2.0) * deviation).alias("upper_limit"),
        ((above > 0) & (above * above * (n - 1) > spread * 4 * n)).alias("alert"),
    )


# ---------------------------------------------------------- nowcasting


def nowcast_months(registered: dict[tuple[int, int], int], months: int) -> list[tuple[int, int, float, float | None]]:
    """Estimate the events of each month that will have been registered in the end.

    ``registered`` counts the events of months of each age (0 is the latest of
    ``months`` months) by the months until their registration.  Where a month
    is too young to show what comes after ``d`` months, it is taken to grow by
    the factor that older months grew by from ``d`` to ``d + 1``.  Returns
    ``(age, registered, estimated, completeness)`` per month.
    """
    by_delay, by_age = np.zeros(months + 1, np.int64), np.zeros(months, np.int64)
    for (age, delay), events in registered.items():
        by_delay[delay] += events
        by_age[age] += events
    # Events registered within d months, over the months older than d.
    within = np.cumsum(by_delay[:-1] - by_age)
    growth = 1 + np.divide(by_delay[1:], within, out=np.zeros(months), where=within > 0)
    # A month's remaining growth is the product of the factors from its age on.
    remaining = np.append(np.cumprod(growth[: months - 1][::-1])[::-1], 1.0)
    estimated = by_age * remaining
    complete = [float(events / whole) if whole else None for events, whole in zip(by_age, estimated)]
    return list(zip(range(months), by_age.tolist(), estimated.tolist(), complete))


def nowcast_frame(records: DataFrame, as_of: str = AS_OF, first_year: int = FIRST_YEAR) -> DataFrame:
    """Registered and estimated events of every month up to ``as_of``, from rows registered before it.

    The records are counted by month and delay in Spark; what reaches the
    driver has a row per pair of months at most.
    """
    latest = date.fromisoformat(as_of) - timedelta(days=1)
    last = latest.year * 12 + latest.month - 1
    known = record_timeline(records.filter(F.col("registered_at") < _midnight(as_of)))
    month, registered = utc_month_index(F.col("event_date")), utc_month_index(F.col("first_registered"))
    delay = F.greatest(registered - month, F.lit(0))
    counted = known.filter(month.between(first_year * 12, last)).groupBy((F.lit(last) - month).alias("age"), delay.alias("delay")).count()
    found = nowcast_months({(row["age"], row["delay"]): row["count"] for row in counted.collect()}, last - first_year * 12 + 1)
    rows = [(date((last - age) // 12, (last - age) % 12 + 1, 1), *figures) for age, *figures in found]
    return records.sparkSession.createDataFrame(
        rows, "month date, registered_events bigint, estimated_events double, completeness double"
    )


# ------------------------------------------------------------- releases


def release_changes_frame(records: DataFrame, previous: str = PREVIOUS_RELEASE, current: str = AS_OF) -> DataFrame:
    """Events per year and cohort in two releases, and the records that came or moved between them.

    A release holds the highest revision of each record registered before its
    date.  Records are counted by where they were and where they are, so the
    comparison runs on a few hundred rows.
    """
    cell = F.struct(utc_year(F.col("event_date")).alias("year"), F.coalesce("cohort", F.lit(NO_COHORT)).alias("cohort"))
    in_previous = F.col("registered_at") < _midnight(previous)
    moves = (
        records.filter(F.col("registered_at") < _midnight(current))
        .groupBy("record_id")
        .agg(F.max_by(cell, F.when(in_previous, F.col("revision"))).alias("was"), F.max_by(cell, "revision").alias("now"))
        .groupBy("was", "now")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    is_new, stays = F.col("was").isNull(), F.col("was").eqNullSafe(F.col("now"))
    before = F.when(~is_new, F.struct("was.*", F.lit(True).alias("previous"), (~stays).alias("moved"), F.lit(False).alias("new")))
    after = F.struct("now.*", F.lit(False).alias("previous"), (~stays & ~is_new).alias("moved"), is_new.alias("new"))
    sides = moves.select("records", F.explode(F.array(before, after)).alias("side")).filter("side IS NOT NULL").select("records", "side.*")

    def counted(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("records"))), F.lit(0))

    previous_side, moved = F.col("previous"), F.col("moved")
    return sides.groupBy("year", "cohort").agg(
        counted(previous_side).alias("previous_events"),
        counted(~previous_side).alias("current_events"),
        counted(F.col("new")).alias("new_records"),
        counted(~previous_side & moved).alias("moved_in"),
        counted(previous_side & moved).alias("moved_out"),
    )


# ----------------------------------------------------------------- jobs


def monthly_excess_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas and months with unusually many events for the season."""
    inputs = Inputs(spark, source_dir)
    current = current_records(inputs.death_records, ["record_id", "district_id", "event_date", "revision"])
    return excess_alerts_frame(current, inputs.districts)


def nowcast_recent_events(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Events of each month registered so far, and how many there will be in the end."""
    return nowcast_frame(Inputs(spark, source_dir).death_records, as_of)


def release_changes(
    spark: SparkSession, source_dir: str, previous: str = PREVIOUS_RELEASE, current: str = AS_OF
) -> DataFrame:
    """How event counts changed between two releases: new records, and records moved by revisions."""
    return release_changes_frame(Inputs(spark, source_dir).death_records, previous, current)


# ------------------------------------------------------------ SQL statements
# DuckDB statements over the input tables that state each job's result.

MONTHLY_EXCESS_ALERTS_SQL = f"""
WITH events AS (
  SELECT d.state, CAST(date_trunc('month', timezone('UTC', r.event_date)) AS DATE) AS month, count(*) AS events
  FROM ({CURRENT_RECORDS_SQL}) r JOIN districts d USING (district_id) GROUP BY ALL
),
months AS (SELECT CAST(unnest(generate_series(DATE '2001-01-01', DATE '2023-12-01', INTERVAL 1 MONTH)) AS DATE) AS month),
dense AS (
  SELECT a.state, m.month, coalesce(e.events, 0) AS events
  FROM (SELECT DISTINCT state FROM districts) a CROSS JOIN months m LEFT JOIN events e ON e.state = a.state AND e.month = m.month
),
baseline AS (
  SELECT x.state, x.month, x.events, sum(b.events) AS s, sum(b.events * b.events) AS q
  FROM dense x
  CROSS JOIN (SELECT 12 * y + k AS back FROM range(1, 6) t(y), range(-1, 2) u(k)) o
  JOIN dense b ON b.state = x.state AND b.month = x.month - to_months(CAST(o.back AS INTEGER))
  WHERE x.month >= DATE '{ALERT_YEARS[0]}-01-01'
  GROUP BY ALL
)
SELECT state, month, events, s / 15 AS baseline_mean, sqrt((15 * q - s * s) / 210) AS baseline_sd,
       s / 15 + 2 * sqrt((15 * q - s * s) / 210) AS upper_limit,
       15 * events > s AND 7 * (15 * events - s) * (15 * events - s) > 30 * (15 * q - s * s) AS alert
FROM baseline
"""

RELEASE_CHANGES_SQL = f"""
WITH cells AS (
  SELECT record_id, revision, registered_at, {_q.utc_year('event_date')} AS year, coalesce(cohort, '{NO_COHORT}') AS cohort
  FROM death_records
),
p AS (SELECT record_id, year, cohort FROM cells WHERE registered_at < TIMESTAMPTZ '{PREVIOUS_RELEASE} 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revision DESC) = 1),
c AS (SELECT record_id, year, cohort FROM cells WHERE registered_at < TIMESTAMPTZ '{AS_OF} 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY revision DESC) = 1),
k AS (SELECT year, cohort FROM p UNION SELECT year, cohort FROM c)
SELECT k.year, k.cohort,
  (SELECT count(*) FROM p WHERE p.year = k.year AND p.cohort = k.cohort) AS previous_events,
  (SELECT count(*) FROM c WHERE c.year = k.year AND c.cohort = k.cohort) AS current_events,
  (SELECT count(*) FROM c ANTI JOIN p USING (record_id) WHERE c.year = k.year AND c.cohort = k.cohort) AS new_records,
  (SELECT count(*) FROM c JOIN p USING (record_id)
   WHERE c.year = k.year AND c.cohort = k.cohort AND (p.year, p.cohort) <> (c.year, c.cohort)) AS moved_in,
  (SELECT count(*) FROM c JOIN p USING (record_id)
   WHERE p.year = k.year AND p.cohort = k.cohort AND (p.year, p.cohort) <> (c.year, c.cohort)) AS moved_out
FROM k
"""

NOWCAST_RECENT_EVENTS_SQL = f"""
WITH r AS (
  SELECT record_id, timezone('UTC', arg_max(event_date, revision)) AS e, timezone('UTC', min(registered_at)) AS g
  FROM death_records WHERE registered_at < TIMESTAMPTZ '{AS_OF} 00:00:00+00' GROUP BY record_id
),
n AS (
  SELECT year(e) * 12 + month(e) - 1 AS m, greatest((year(g) - year(e)) * 12 + month(g) - month(e), 0) AS delay
  FROM r WHERE year(e) BETWEEN {FIRST_YEAR} AND {LAST_YEAR}
),
months AS (SELECT m, {LAST_YEAR} * 12 + 11 - m AS age FROM range({FIRST_YEAR * 12}, {LAST_YEAR * 12 + 12}) t(m)),
c AS (SELECT months.m, months.age, d, count(n.m) AS events
      FROM months CROSS JOIN range(0, {(LAST_YEAR - FIRST_YEAR + 1) * 12 + 1}) t(d) LEFT JOIN n ON n.m = months.m AND n.delay <= d GROUP BY ALL),
f AS (SELECT a.d, coalesce(sum(b.events) / NULLIF(sum(a.events), 0), 1) AS factor
      FROM c a JOIN c b ON b.m = a.m AND b.d = a.d + 1 WHERE a.age > a.d GROUP BY a.d),
e AS (
  SELECT c.m, c.events, c.events * coalesce((SELECT product(factor) FROM f WHERE f.d >= c.age), 1) AS estimated
  FROM c WHERE c.d = c.age
)
SELECT make_date(m // 12, m % 12 + 1, 1) AS month, events AS registered_events, CAST(estimated AS DOUBLE) AS estimated_events,
       events / NULLIF(estimated, 0) AS completeness
FROM e
"""
