"""Date and age expressions.

Ages follow the registry's calendar rules rather than ``months_between``,
which overcounts at month ends: completed years drop one when the as-of
(month, day) precedes the birthday; completed months drop one when the as-of
day of month precedes the birth day. All helpers return Column expressions.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Card months divide elapsed days by the mean month length used on vaccination cards.
CARD_MONTH_DAYS = 30.44

ISO_DATETIME = "yyyy-MM-dd'T'HH:mm:ss"
DMY_DATETIME = "dd/MM/yyyy HH:mm"


def as_date(value) -> Column:
    """A date literal from a ``date``, ISO string or Column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value[:10])
    return F.lit(value)


def as_timestamp(value) -> Column:
    """A ``timestamp_ntz`` literal; a date-only value means midnight."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value) if "T" in value or " " in value \
            else _dt.datetime.combine(_dt.date.fromisoformat(value), _dt.time())
    elif isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime.combine(value, _dt.time())
    return F.lit(value).cast("timestamp_ntz")


def completed_years(birth: Column, as_of) -> Column:
    """Whole years from ``birth`` to ``as_of``."""
    a = as_date(as_of)
    before_birthday = (F.month(a) < F.month(birth)) | (
        (F.month(a) == F.month(birth)) & (F.dayofmonth(a) < F.dayofmonth(birth)))
    return (F.year(a) - F.year(birth) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def completed_months(birth: Column, as_of) -> Column:
    """Whole calendar months from ``birth`` to ``as_of``."""
    a = as_date(as_of)
    return (12 * (F.year(a) - F.year(birth)) + F.month(a) - F.month(birth)
            - F.when(F.dayofmonth(a) < F.dayofmonth(birth), 1).otherwise(0)).cast("int")


def card_months(birth: Column, as_of) -> Column:
    """Months as printed on a vaccination card: ``floor(days / 30.44)``."""
    return F.floor(F.datediff(as_date(as_of), birth) / F.lit(CARD_MONTH_DAYS)).cast("int")


def midnight_days_before(as_of, days: int) -> Column:
    """Midnight that starts the day ``days`` days before ``as_of``."""
    return F.date_sub(as_date(as_of), days).cast("timestamp_ntz")


def parse_visit_time(text: Column) -> Column:
    """ISO ``YYYY-MM-DDTHH:MM:SS`` or ``DD/MM/YYYY HH:MM``; otherwise NULL."""
    iso = F.try_to_timestamp(text, F.lit(ISO_DATETIME))
    dmy = F.try_to_timestamp(text, F.lit(DMY_DATETIME))
    return F.coalesce(
        F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}$"), iso),
        F.when(text.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"), dmy),
    ).cast("timestamp_ntz")


def parse_iso_date(text: Column) -> Column:
    """A valid ``YYYY-MM-DD`` calendar date, else NULL (``2019-02-31`` is NULL)."""
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.try_to_date(text, "yyyy-MM-dd"))


def parse_dmy_date(text: Column) -> Column:
    """A valid ``D/M/YYYY`` date (one or two digit day and month), else NULL."""
    return F.when(text.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"),
                  F.try_to_date(text, "d/M/yyyy"))


def month_start(ts: Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(ts.cast("date"), "month")
