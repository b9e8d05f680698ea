"""Time expressions that do not depend on the session time zone.

Instants are turned into a UTC wall clock with pure arithmetic on a
TIMESTAMP_NTZ, then moved to the wanted zone with ``convert_timezone``; the
session's own zone is never consulted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The crawler's local zone (UTC+8, no daylight saving).
LOCAL_ZONE = "Asia/Shanghai"



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_wall_clock_from_millis(millis: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ wall clock in ``zone``."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = F.timestamp_add("MILLISECOND", _col(millis), epoch)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def millis_of(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP (time-zone independent)."""
    return F.unix_millis(_col(ts))


def format_millis(millis: Column | str, pattern: str, zone: str = LOCAL_ZONE) -> Column:
    """Format epoch milliseconds with a date pattern in ``zone``."""
    return F.date_format(local_wall_clock_from_millis(millis, zone), pattern)


def local_day_from_millis(millis: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """``yyyy-MM-dd`` of epoch milliseconds in ``zone``."""
    return format_millis(millis, "yyyy-MM-dd", zone)


def local_day(ts: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """``yyyy-MM-dd`` of a TIMESTAMP in ``zone``."""
    return local_day_from_millis(millis_of(ts), zone)


_DAY_SHAPES = {"yyyyMMdd": r"^[0-9]{8}$", "yyyy-MM-dd": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"}


def parse_day(text: Column | str, pattern: str) -> Column:
    """A valid calendar date written exactly in ``pattern`` as DATE, else null."""
    c = _col(text)
    shape = _DAY_SHAPES.get(pattern)
    parsed = F.try_to_date(c, pattern)
    return F.when(c.rlike(shape), parsed) if shape else parsed


def day_number(date: Column) -> Column:
    """Days since 1970-01-01, for calendar-range windows."""
    return F.unix_date(date)
