"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelane.functions.logic import flag

SECONDS_PER_DAY = 86_400
SATURDAY = 5


def calendar_parts(date: Column) -> dict[str, Column]:
    """Extract the date parts that affect rates. Weeks are ISO weeks, and Monday is day 0."""
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "dayofweek": F.weekday(date),
        "weekofyear": F.weekofyear(date),
        "quarter": F.quarter(date),
        "is_weekend": flag(F.weekday(date) >= SATURDAY),
    }


def year_month(date: Column) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring_index(date.cast("string"), "-", 2)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
