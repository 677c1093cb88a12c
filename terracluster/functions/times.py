"""Times written as text, read without regard to the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def local_date(text: Column) -> Column:
    """The date of a text ``yyyy-MM-dd HH:mm:ss``, null unless it is a real date and time."""
    return F.when(text.rlike(TIME_PATTERN), F.substring(text, 1, 10).try_cast("date"))


def local_seconds(text: Column) -> Column:
    """Seconds from 1970-01-01 00:00:00 of the same clock to a text ``yyyy-MM-dd HH:mm:ss``.

    Subtract the clock's offset from UTC to get epoch seconds.  Null unless the text is a
    real date and time.
    """
    part = lambda start: F.substring(text, start, 2).try_cast("int")
    return F.unix_date(local_date(text)) * F.lit(86400).cast("long") + part(12) * 3600 + part(15) * 60 + part(18)
