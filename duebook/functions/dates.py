"""Date arithmetic that is independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def month_start(day: Column | str) -> Column:
    """Return the first day of the month. Grouping by this and formatting afterwards is much cheaper."""
    return F.trunc(day, "month")


def month_key(day: Column | str) -> Column:
    """Format a date as ``YYYY-MM``. Null input returns null."""
    return F.date_format(day, "yyyy-MM")


def month_number(day: Column | str) -> Column:
    """Return the month as a ``YYYYMM`` integer, for use as a partition key."""
    return F.year(day) * 100 + F.month(day)


def month_number_range(start_date: date, end_date: date) -> range:
    """Return a range covering every ``month_number`` from ``start_date`` to ``end_date``, inclusive."""
    return range(
        start_date.year * 100 + start_date.month,
        end_date.year * 100 + end_date.month + 1,
    )


def calendar_months_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (F.year(end_date) - F.year(start_date)) * 12
        + F.month(end_date)
        - F.month(start_date)
    )


def month_ends(start_date: date, end_date: date) -> Column:
    """Return an array of the month-end dates from ``start_date`` to ``end_date``, inclusive."""
    offsets = F.sequence(
        F.lit(0), calendar_months_between(F.lit(start_date), F.lit(end_date))
    )
    dates = F.transform(
        offsets, lambda offset: F.last_day(F.add_months(F.lit(start_date), offset))
    )
    return F.filter(dates, lambda month_end: month_end.between(start_date, end_date))


def days_overdue(placement_date: Column | str, as_of: date) -> Column:
    """Return the number of days from placement to ``as_of``; negative if the debt was placed later."""
    return F.datediff(F.lit(as_of), placement_date).cast("bigint")


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )
