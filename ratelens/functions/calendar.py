"""Calendar helpers that do not depend on the session time zone.

Event timestamps are instants.  Their calendar year is taken in UTC through
whole days since the epoch, so the result is the same whatever
``spark.sql.session.timeZone`` a caller uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int"))


def utc_year(ts: Column) -> Column:
    """The UTC calendar year of a timestamp, as int."""
    return F.year(utc_date(ts))


def utc_month_index(ts: Column) -> Column:
    """Months since year 0 of the UTC date: ``year * 12 + month - 1``."""
    d = utc_date(ts)
    return F.year(d) * F.lit(12) + F.month(d) - F.lit(1)


def days_in_year(year: Column) -> Column:
    """365 or 366 for a Gregorian calendar year."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return F.when(leap, F.lit(366)).otherwise(F.lit(365))
