"""Day arithmetic on zone-less timestamps.

Ages are whole days floored on the exact time difference, so one second
before birth is day -1 while one second after is day 0. ``datediff`` alone
would give 0 for both, which flips flags that test ``days < 0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _micros_of_day(ts: Column) -> Column:
    return (F.hour(ts).cast("long") * 3_600_000_000
            + F.minute(ts).cast("long") * 60_000_000
            + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long"))


def floor_days(start: Column, end: Column) -> Column:
    """floor((end - start) / 1 day) as bigint; null if either side is null.

    Works on calendar dates and time of day separately, so it does not depend on
    the session time zone.
    """
    whole = F.datediff(F.to_date(end), F.to_date(start)).cast("long")
    borrow = F.when(_micros_of_day(end) < _micros_of_day(start), 1).otherwise(0)
    return whole - borrow
