"""Event-time columns.

``ts`` travels as text holding epoch milliseconds.  The event time ``t`` is
exact: the text must be a whole number, and the instant must fall in years
1 to 9999, otherwise ``t`` is NULL (never an error, so one bad message cannot
stop a stream).  Calendar labels are UTC; jobs pin the session time zone.

Hours are labelled 1 to 24: the clock hour plus one, without rolling the date,
so 23:30 on the 5th is day 5, hour 24.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.999 UTC.
MIN_MILLIS = -62135596800000
MAX_MILLIS = 253402300799999


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(ts: Column | str) -> Column:
    """Epoch-millisecond text to a timestamp; NULL unless a whole number in range."""

    def parsed(text: Column) -> Column:
        millis = F.when(text.rlike(r"^-?[0-9]{1,19}$"), text.try_cast("long"))
        return F.when(millis.between(F.lit(MIN_MILLIS), F.lit(MAX_MILLIS)), F.timestamp_millis(millis))

    # Bound once: ``ts`` can hold a whole JSON parse, which would be repeated.
    return F.transform(F.array(_col(ts).cast("string")), parsed)[0]


def event_year(t: Column | str) -> Column:
    return F.year(_col(t))


def event_month_name(t: Column | str) -> Column:
    """Three-letter English month name, ``Jan`` .. ``Dec``."""
    return F.date_format(_col(t), "MMM")


def event_month(t: Column | str) -> Column:
    return F.month(_col(t))


def event_day(t: Column | str) -> Column:
    return F.dayofmonth(_col(t))


def event_hour(t: Column | str) -> Column:
    """Hour label 1..24: the clock hour plus one."""
    return F.hour(_col(t)) + F.lit(1)


def timestamp_text(t: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus the fraction without trailing zeros."""
    return _col(t).cast("string")


def event_date(t: Column | str) -> Column:
    """UTC calendar date of an event time."""
    return F.to_date(_col(t))


def hour_start(t: Column | str) -> Column:
    """First instant of the clock hour holding ``t``."""
    return F.date_trunc("hour", _col(t))


def label_hour_start(year: Column, month: Column, day: Column, hour: Column) -> Column:
    """Start of the clock hour that an hour label (1..24) stands for; NULL for
    impossible labels."""
    return F.try_make_timestamp(
        year.cast("int"), month.cast("int"), day.cast("int"),
        (hour - F.lit(1)).cast("int"), F.lit(0), F.lit(0),
    )


MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
               "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_number(name: Column | str) -> Column:
    """1..12 for a three-letter month name; NULL for anything else."""
    mapping = F.create_map(*[x for i, m in enumerate(MONTH_NAMES)
                             for x in (F.lit(m), F.lit(i + 1))])
    return mapping[_col(name)]
