"""Days in which a district's events cluster, compared with the country at that time.

A scan statistic compares every run of consecutive days of every district with
the events that the country's course lets expect there.  A best window begins
and ends on days with events, so only such windows are scored: at most
``MAX_DAYS`` for each district and day.  The longest windows of a district, one
for each day, are scored first.  Only windows that reach the best of them can be
the district's best, so few are left to be compared.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratelens.functions.calendar import SECONDS_PER_DAY
from ratelens.plans.records import CURRENT_RECORDS_SQL, FIRST_YEAR, LAST_YEAR, current_records, district_areas
from ratelens.sources.tables import Inputs

MAX_DAYS = 90
SIGNIFICANCE = 20
# More than the rounding error of a score.
ROUNDING = 1e-6
_EPOCH = date(1970, 1, 1)
FIRST_DAY = (date(FIRST_YEAR, 1, 1) - _EPOCH).days
LAST_DAY = (date(LAST_YEAR, 12, 31) - _EPOCH).days
# Windows of each district: one for each length and day it can begin on.
DISTRICT_WINDOWS = sum(LAST_DAY - FIRST_DAY + 2 - length for length in range(1, MAX_DAYS + 1))


def _national_course(daily: DataFrame) -> DataFrame:
    """Per day, the country's events on it (``in_country``), up to it (``country``) and in all (``all``)."""
    by_day = daily.groupBy("day").agg(F.sum("n").alias("in_country")).withColumn("year", F.year(F.date_from_unix_date("day")))
    totals = by_day.groupBy(F.col("year").alias("of")).agg(F.sum("in_country").alias("total"))
    years = totals.withColumn("year", F.explode(F.sequence(F.lit(FIRST_YEAR), F.lit(LAST_YEAR))))
    earlier = F.sum(F.when(F.col("of") < F.col("year"), F.col("total")).otherwise(0))
    years = years.groupBy("year").agg(earlier.alias("earlier"), F.sum("total").alias("all"))
    in_year = F.sum("in_country").over(Window.partitionBy("year").orderBy("day"))
    return by_day.join(years, "year").select("day", "in_country", (F.col("earlier") + in_year).alias("country"), "all")


def _window_columns(last: str, so_far: str, country: str) -> dict[str, Column]:
    """The days and events of the window from a row's day to another, given the counts up to that one."""
    return {
        "last": F.col(last),
        "events": F.col(so_far) - F.col("so_far") + F.col("n"),
        "meanwhile": F.col(country) - F.col("country") + F.col("in_country"),
    }


def _score() -> Column:
    """The likelihood ratio of a window with enough events, more than expected; others have none."""
    wide = "decimal(19,0)"
    exact = F.col("events").cast(wide) * F.col("all").cast(wide) > F.col("whole").cast(wide) * F.col("meanwhile").cast(wide)
    # Only close cases need whole numbers of many digits.
    apart = F.abs(F.col("events") - F.col("expected")) > F.col("expected") * 1e-9
    more = F.when(apart, F.col("events") > F.col("expected")).otherwise(exact)
    outside = F.col("all") - F.col("events")
    rest = F.when(outside > 0, outside * F.log(outside / (F.col("all") - F.col("expected")))).otherwise(0.0)
    return F.when((F.col("events") >= 2) & more, F.col("events") * F.log(F.col("events") / F.col("expected")) + rest)


def leading_windows(daily: DataFrame) -> DataFrame:
    """Windows with their ``score`` that may be the best of their district: at least as good as its best longest one.

    ``daily`` has the events ``n`` of each district and day that has any.
    """
    in_district = Window.partitionBy("district_id")
    by_day = in_district.orderBy("day")
    ahead = by_day.rangeBetween(0, MAX_DAYS - 1)
    expected = F.col("whole").cast("double") * F.col("meanwhile") / F.col("all")
    # The country has a row a day, so it is small however many events there are.
    days = daily.join(F.broadcast(_national_course(daily)), "day").withColumns(
        {"so_far": F.sum("n").over(by_day), "whole": F.sum("n").over(in_district)}
    )
    longest = days.withColumns({f"end_{name}": F.last(name).over(ahead) for name in ("day", "so_far", "country")})
    longest = longest.withColumns(_window_columns("end_day", "end_so_far", "end_country")).withColumn("expected", expected)
    least = F.coalesce(F.max(_score()).over(in_district), F.lit(-1.0)) - ROUNDING
    starts = longest.select(*days.columns, least.alias("least"))
    ends = F.collect_list(F.struct("day", "so_far", "country")).over(ahead)
    windows = starts.withColumn("end", ends).withColumn("end", F.explode("end"))
    windows = windows.withColumns(_window_columns("end.day", "end.so_far", "end.country")).withColumn("expected", expected)
    return windows.withColumn("score", _score()).filter(F.col("score") >= F.col("least")).withColumnRenamed("day", "first")


def clusters_frame(current: DataFrame, districts: DataFrame) -> DataFrame:
    """The window of each district whose events exceed the expected ones most clearly by likelihood ratio.

    Windows need two events and more than expected.  Of equal windows the
    shortest, then the earliest counts.
    """
    areas = district_areas(districts)
    day = F.floor(F.unix_timestamp("event_date") / SECONDS_PER_DAY).cast("int")
    daily = (
        current.select("district_id", day.alias("day"))
        .filter(F.col("day").between(FIRST_DAY, LAST_DAY))
        .join(areas, "district_id", "left_semi")
        .groupBy("district_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    scored = leading_windows(daily)
    rank = F.struct("score", F.col("first") - F.col("last"), -F.col("first"))
    best = F.max_by(F.struct("first", "last", "events", "expected", "score"), rank).alias("best")
    number = areas.select(F.count(F.lit(1))).scalar()
    return scored.groupBy("district_id").agg(best).select(
        "district_id",
        F.date_from_unix_date("best.first").alias("first_day"),
        F.date_from_unix_date("best.last").alias("last_day"),
        "best.events",
        "best.expected",
        "best.score",
        (F.col("best.score") > F.log(number.cast("double")) + math.log(SIGNIFICANCE * DISTRICT_WINDOWS)).alias("significant"),
    )


def event_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per district, the days in which events cluster most, and whether chance can explain it."""
    inputs = Inputs(spark, source_dir)
    current = current_records(inputs.death_records, ["record_id", "district_id", "event_date", "revision"])
    return clusters_frame(current, inputs.districts)


# ------------------------------------------------------------ SQL statement

EVENT_CLUSTERS_SQL = f"""
WITH r AS (
  SELECT district_id, CAST(timezone('UTC', event_date) AS DATE) AS day FROM ({CURRENT_RECORDS_SQL}) SEMI JOIN districts USING (district_id)
  WHERE timezone('UTC', event_date) >= DATE '{FIRST_YEAR}-01-01' AND timezone('UTC', event_date) < DATE '{LAST_YEAR + 1}-01-01'
),
n AS (SELECT count(*) AS n FROM r),
w AS (SELECT district_id, count(*) AS whole FROM r GROUP BY ALL),
d AS (
  SELECT district_id, day, count(*) AS events, sum(count(*)) OVER (PARTITION BY district_id ORDER BY day) AS until FROM r
  GROUP BY district_id, day
),
c AS (SELECT day, sum(count(*)) OVER (ORDER BY day) AS until, count(*) AS here FROM r GROUP BY day),
p AS (
  SELECT a.district_id, a.day AS first_day, b.day AS last_day, b.until - a.until + a.events AS events
  FROM d a JOIN d b ON b.district_id = a.district_id AND b.day BETWEEN a.day AND a.day + {MAX_DAYS - 1}
),
x AS (
  SELECT p.*, n, whole * (f.until - e.until + e.here) / n AS expected
  FROM p JOIN w USING (district_id) JOIN c e ON e.day = first_day JOIN c f ON f.day = last_day CROSS JOIN n
),
s AS (
  SELECT *, events * ln(events / expected) + CASE WHEN events = n THEN 0 ELSE (n - events) * ln((n - events) / (n - expected)) END AS score
  FROM x WHERE events >= 2 AND events > expected
)
SELECT district_id, first_day, last_day, CAST(events AS BIGINT) AS events, CAST(expected AS DOUBLE) AS expected, score,
       score > ln({SIGNIFICANCE} * CAST({DISTRICT_WINDOWS} AS DOUBLE) * (SELECT count(*) FROM districts)) AS significant
FROM s
QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY score DESC, last_day - first_day, first_day) = 1
"""
