"""Calendar attributes that are independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatebook import labels
from gatebook.functions.arithmetic import as_column

_SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def day_type(weekday: Column | str) -> Column:
    """Map the day names Friday to Sunday to 'Weekend' and all else, including null, to 'Weekday'."""
    is_weekend = as_column(weekday).isin(*labels.WEEKEND_DAYS)
    return F.when(is_weekend, labels.WEEKEND).otherwise(labels.WEEKDAY)


def day_name(date: Column | str) -> Column:
    """Return the English day-of-week name for a date."""
    return F.date_format(date, "EEEE")


def format_month_day(date: Column | str) -> Column:
    """Format a date as month and day, such as 'Feb 03'."""
    return F.date_format(date, "MMM dd")


def year_month_key(date: Column | str) -> Column:
    """Return a date's year and month as a sortable integer, such as 202402."""
    return F.year(date) * 100 + F.month(date)


def is_theme_night(game_type: Column | str) -> Column:
    """Return whether a game is a theme night; false if the game type is null."""
    return F.coalesce(as_column(game_type) != labels.REGULAR_SEASON, F.lit(False))


def in_date_range(date: Column, start: Column, end: Column) -> Column:
    """Return whether a date is within an inclusive range; a null ``end`` means no upper bound."""
    return (date >= start) & (end.isNull() | (date <= end))
