"""Calendar columns and the month names of reports.

Everything works on calendar dates, so no time zone enters.  Labels come from
a fixed list instead of the JVM's locale, so they are the same on every
machine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month names, January to December, capitalised as printed in reports.
ITALIAN_MONTHS = ["Gennaio", "Febbraio", "Marzo", "Aprile", "Maggio", "Giugno",
                  "Luglio", "Agosto", "Settembre", "Ottobre", "Novembre", "Dicembre"]

GERMAN_MONTHS = ["Januar", "Februar", "März", "April", "Mai", "Juni",
                 "Juli", "August", "September", "Oktober", "November", "Dezember"]

DAY_MICROS = 86_400_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(day: Column | str) -> Column:
    """First day of the day's month (a month is represented by its first day)."""
    return F.trunc(_c(day), "month")


def days_in_month(day: Column | str) -> Column:
    """Calendar length of the day's month (28 in February 2021)."""
    return F.dayofmonth(F.last_day(_c(day)))


def next_month_start(day: Column | str) -> Column:
    """First day of the following month (January after December)."""
    return F.add_months(F.trunc(_c(day), "month"), 1)


def day_number(day: Column | str) -> Column:
    """Days since 1970-01-01."""
    return F.unix_date(_c(day))


def week_start(day: Column | str) -> Column:
    """The Monday on or before the day."""
    d = _c(day)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_name(day: Column | str, names: list[str]) -> Column:
    """The name of the day's month, from a list of twelve."""
    return F.element_at(F.array(*[F.lit(m) for m in names]), F.month(_c(day)))


def italian_month_name(day: Column | str) -> Column:
    """'Gennaio' ... 'Dicembre' for the day's month."""
    return month_name(day, ITALIAN_MONTHS)


def italian_day_label(day: Column | str) -> Column:
    """Day number, a space and the Italian month name, e.g. '1 Marzo'."""
    d = _c(day)
    return F.concat_ws(" ", F.dayofmonth(d).cast("string"), italian_month_name(d))


def utc_day(ts: Column | str) -> Column:
    """Calendar day of an instant in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(DAY_MICROS)).cast("int"))


def midnight_micros(day: Column | str, plus_days: int = 0) -> Column:
    """Microseconds since the epoch of the day's midnight UTC, shifted by whole days."""
    return (F.unix_date(_c(day)).cast("long") + plus_days) * F.lit(DAY_MICROS)


def whole_days_between(day: Column | str, ts: Column | str) -> Column:
    """Whole days from the day's midnight UTC to a timestamp, rounded down."""
    return F.floor((F.unix_micros(_c(ts)) - midnight_micros(day)) / F.lit(DAY_MICROS)).cast("int")
