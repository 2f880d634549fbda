"""Date and time-of-day parsing plus calendar helpers, all as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.text import strip
from blotter.schema import DATE_FORMATS, TIME_FORMATS



def parse_occurrence_date(col: Column, stripped: bool = False) -> Column:
    """Day of a raw date text in one of the feed layouts, or null.

    The stripped text must wholly match one layout (two-digit month and day,
    four-digit year) and name a real calendar day; a time part is discarded.
    """
    s = col if stripped else strip(col)
    parsed = [
        F.when(s.rlike(rx), F.to_date(F.try_to_timestamp(s, F.lit(fmt))))
        for fmt, rx in DATE_FORMATS
    ]
    return F.coalesce(*parsed)


def parse_time_of_day(col: Column, stripped: bool = False) -> Column:
    """Time of day of a raw time text as a timestamp on 1970-01-01, or null when unreadable.

    Accepted, after stripping, wholly: HH:mm:ss, HH:mm, h:mm a, h:mm:ss a
    (AM/PM in any case) and HHmm; hour 0-23 (1-12 with AM/PM), minute and
    second 0-59.  Spark's strict datetime patterns enforce the ranges.
    """
    s = col if stripped else strip(col)
    # The shape check is cheap and sends each text to at most one parser, so
    # failed parses (which cost an exception each) stay rare.
    return F.coalesce(*[F.when(s.rlike(rx), F.try_to_timestamp(s, F.lit(fmt))) for fmt, rx in TIME_FORMATS])


def combine_date_time(date_col: Column, tod: Column) -> Column:
    """Timestamp (no time zone) of a day at a parsed time of day, midnight when the time is null.

    Midnight of the day plus the time's offset from 1970-01-01 00:00: each
    parsed input is referenced once, which keeps generated code small.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    offset = F.coalesce(tod.cast("timestamp_ntz") - epoch, F.expr("INTERVAL '0' SECOND"))
    return F.to_timestamp_ntz(date_col) + offset


def time_period(hour: Column) -> Column:
    """Night 22-3, Morning 4-9, Afternoon 10-15, Evening 16-21 (and for a null hour)."""
    return (F.when((hour >= 22) | (hour < 4), "Night")
            .when(hour < 10, "Morning")
            .when(hour < 16, "Afternoon")
            .otherwise("Evening"))


def weekday_monday0(d: Column) -> Column:
    """Day of week with Monday = 0 .. Sunday = 6."""
    return F.weekday(d)


def week_end_sunday(d: Column) -> Column:
    """The Sunday that ends the Monday-to-Sunday week of ``d``."""
    return F.date_add(F.to_date(F.date_trunc("week", d)), 6)


def quarter_end(d: Column) -> Column:
    """Last day of the calendar quarter of ``d``."""
    return F.last_day(F.add_months(F.trunc(d, "quarter"), 2))


def year_end(d: Column) -> Column:
    """December 31 of the year of ``d``."""
    return F.make_date(F.year(d), F.lit(12), F.lit(31))
