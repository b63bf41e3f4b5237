"""Date and time expressions: labels, checked day arithmetic, strict parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day numbers (days since 1970-01-01) of the first and last representable dates.
FIRST_DAY = (dt.date(1, 1, 1) - dt.date(1970, 1, 1)).days
LAST_DAY = (dt.date(9999, 12, 31) - dt.date(1970, 1, 1)).days


def lit_date(day) -> Column:
    if isinstance(day, Column):
        return day
    return F.lit(dt.date.fromisoformat(str(day)))


def lit_ts(ts) -> Column:
    if isinstance(ts, Column):
        return ts
    return F.lit(str(ts)).cast("timestamp_ntz")  # from text, so no time zone takes part


def days_until(due: Column, today) -> Column:
    """Signed whole days from ``today`` to ``due``."""
    return F.datediff(due, lit_date(today))


def is_due(due: Column, today) -> Column:
    return due <= lit_date(today)


def section(due: Column, today) -> Column:
    """'now' for due tasks, 'backlog' for the rest."""
    return F.when(is_due(due, today), F.lit("now")).otherwise(F.lit("backlog"))


def due_label(days: Column) -> Column:
    """Relative due text for a signed day difference."""
    n = days.cast("string")
    return (F.when(days.isNull(), F.lit(None).cast("string"))
            .when(days == -1, F.lit("Due yesterday"))
            .when(days == 0, F.lit("Due today"))
            .when(days == 1, F.lit("Due tomorrow"))
            .when(days < -1, F.concat(F.lit("Due "), (-days.cast("long")).cast("string"), F.lit(" days ago")))
            .otherwise(F.concat(F.lit("Due in "), n, F.lit(" days"))))


def cooldown_label(days: Column) -> Column:
    """'Cooldown: N days', the same for 1, 0 and negative N."""
    return F.concat(F.lit("Cooldown: "), days.cast("string"), F.lit(" days"))


def day_number(day: Column) -> Column:
    return F.datediff(day, F.lit(dt.date(1970, 1, 1))).cast("long")


def in_date_range(day: Column, add_days: Column) -> Column:
    """True when ``day`` plus ``add_days`` stays within 0001-01-01..9999-12-31."""
    n = day_number(day) + add_days.cast("long")
    return n.between(FIRST_DAY, LAST_DAY)


def add_days_checked(day: Column, add_days: Column) -> Column:
    """``day + add_days``, or null when the result leaves 0001-01-01..9999-12-31."""
    return F.when(in_date_range(day, add_days), F.date_add(day, add_days.cast("int")))


def plus_one_day(ts: Column) -> Column:
    return ts + F.expr("INTERVAL 1 DAY")


# An optional sign and one or more ASCII digits, nothing else.
STRICT_INT_PATTERN = r"\A[+-]?[0-9]+\z"

# Lenient year-month-day text: optional white space, a year of 1-4 digits or a
# signed digit run, '-', a 1-2 digit month, '-', a 1-2 digit day, with white
# space allowed before the month, before the day and at the end.
LENIENT_DATE_PATTERN = (
    r"\A\p{IsWhite_Space}*([0-9]{1,4}|[+-][0-9]+)-\p{IsWhite_Space}*([0-9]{1,2})"
    r"-\p{IsWhite_Space}*([0-9]{1,2})\p{IsWhite_Space}*\z"
)


def strict_int(text: Column) -> Column:
    """Signed 32-bit integer of ``text``, or null unless the whole text is a number."""
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("int"))


def lenient_date(text: Column) -> Column:
    """Date of a lenient year-month-day text, or null for impossible or out-of-range dates.

    Every step is null-safe (``try_`` casts and parses), because Spark may
    evaluate shared sub-expressions before the guarding condition.
    """
    ok = text.rlike(LENIENT_DATE_PATTERN)
    year = F.regexp_extract(text, LENIENT_DATE_PATTERN, 1).try_cast("long")
    month = F.regexp_extract(text, LENIENT_DATE_PATTERN, 2).try_cast("int")
    day = F.regexp_extract(text, LENIENT_DATE_PATTERN, 3).try_cast("int")
    canonical = F.format_string("%04d-%02d-%02d", year, month, day)
    return F.when(ok & year.between(1, 9999), F.try_to_date(canonical, "yyyy-MM-dd"))
