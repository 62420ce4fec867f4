"""Calendar parts of a timestamp."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlayer.functions._col import as_col


def date_of(c: "Column | str") -> Column:
    return F.to_date(as_col(c))


def year_of(c: "Column | str") -> Column:
    return F.year(as_col(c))


def month_of(c: "Column | str") -> Column:
    """Month, 1-12."""
    return F.month(as_col(c))


def weekday_of(c: "Column | str") -> Column:
    """Day of week, 1 = Sunday to 7 = Saturday."""
    return F.dayofweek(as_col(c))


def wall_clock_seconds(c: "Column | str") -> Column:
    """Seconds since 1970-01-01 00:00 of a wall-clock ``timestamp_ntz``, with its fraction.

    Built from the calendar date and the time of day, which involve no time zone, so differences
    are the same in every session zone (Spark's ``timestamp_diff`` applies the session zone)."""
    x = as_col(c)
    return (
        F.unix_date(F.to_date(x)).cast("double") * 86400.0
        + F.hour(x) * 3600.0
        + F.minute(x) * 60.0
        + F.extract(F.lit("SECOND"), x).cast("double")
    )


def seconds_between(start: "Column | str", end: "Column | str") -> Column:
    """``end - start`` in seconds (fractional), on wall-clock values; NULL if either is NULL."""
    return wall_clock_seconds(end) - wall_clock_seconds(start)


def days_between(start: "Column | str", end: "Column | str") -> Column:
    """``end - start`` in days (fractional)."""
    return seconds_between(start, end) / F.lit(86400.0)


def month_start(c: "Column | str") -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(as_col(c)), "month")
