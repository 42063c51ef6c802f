"""UTC time helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000
MS_PER_HOUR = 3_600_000
# A timestamp exactly as yyyy-MM-dd HH:mm:ss.
DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# A date exactly as yyyy-MM-dd.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def epoch_ms(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP."""
    return F.unix_millis(ts)


def utc_date_of_ms(ms: Column) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def utc_hour_of_ms(ms: Column) -> Column:
    """The two-digit UTC hour, '00' to '23', of epoch milliseconds."""
    hour = F.floor(F.pmod(ms, F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR))
    return F.lpad(hour.cast("string"), 2, "0")


def utc_ms_of_datetime(text: Column) -> Column:
    """Epoch milliseconds of a valid ``yyyy-MM-dd HH:mm:ss`` text, read as UTC."""
    day = F.unix_date(F.to_date(F.substring(text, 1, 10))).cast("bigint")
    hour, minute, second = (F.substring(text, at, 2).cast("int") for at in (12, 15, 18))
    return day * F.lit(MS_PER_DAY) + ((hour * 60 + minute) * 60 + second) * 1000


def valid_datetime_text(text: Column) -> Column:
    """True when ``text`` is exactly yyyy-MM-dd HH:mm:ss with a real date and time."""
    shaped = F.coalesce(text.rlike(DATETIME_TEXT), F.lit(False))
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
    return shaped & parsed


def strict_date(text: Column) -> Column:
    """The DATE written as exactly yyyy-MM-dd, or null when it is not a real date."""
    shaped = F.coalesce(text.rlike(DATE_TEXT), F.lit(False))
    return F.when(shaped, F.try_to_date(text, "yyyy-MM-dd"))


def age_in_years(birthday: Column, as_of: Column) -> Column:
    """Whole days from ``birthday`` to ``as_of`` divided by 365, truncated toward zero.

    This is not calendar age: born 2004-01-20, as of 2024-01-15, gives 20.
    Null when the birthday is not a valid yyyy-MM-dd date.
    """
    days = F.datediff(as_of, strict_date(birthday))
    # Casting the quotient to int truncates toward zero, as integer division does.
    return (days / F.lit(365)).cast("int")
