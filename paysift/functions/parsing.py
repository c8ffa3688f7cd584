"""Typed readings of raw field text. Unreadable values become NULL, never errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"

# A payment time: yyyy-mm-dd, optionally T or space and hh:mm, optional seconds
# and fraction, then an optional Z or +hh:mm / -hh:mm offset.
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?\z"


def amount_value(text: Column) -> Column:
    """Amount as decimal(12,2): every comma read as a dot, rounded half-up to cents.

    NULL when the text is not a decimal number (an exponent is allowed, NaN is
    not) or needs more than ten integer digits.
    """
    return F.regexp_replace(text, ",", ".").try_cast(AMOUNT_TYPE)


def event_time_value(text: Column) -> Column:
    """Payment time as a timestamp; NULL unless the text is a full ISO date-time.

    A missing zone means UTC (the session zone) and a missing time midnight.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def parse_amount(df, column: str = "amount", out: str = "amount_clean"):
    """Add the repaired decimal amount of ``column`` as ``out``."""
    return df.withColumn(out, amount_value(F.col(column)))


def parse_event_time(df, column: str = "event_ts", out: str = "event_ts_clean"):
    """Add the parsed payment time of ``column`` as ``out``."""
    return df.withColumn(out, event_time_value(F.col(column)))


def utc_date(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC (the session zone is kept at UTC)."""
    return F.to_date(ts)


def date_key(d: Column) -> Column:
    """yyyymmdd integer of a date."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))
