"""Local calendar dates and clock times of UTC timestamps.

Stored timestamps carry no zone and are read as UTC.  Users see them in
the library's zone, which has had different offsets over the years, so
the conversion goes through the zone database rather than a fixed offset:
1998-07-01 20:30 UTC is already 2 July in Moscow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..model import LOCAL_ZONE


def local_time(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` of a zone-less UTC timestamp."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts)


def local_date(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    return F.to_date(local_time(ts, zone))


def local_month(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """First day of the local calendar month."""
    return F.trunc(local_date(ts, zone), "month")


def local_text(ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """``DD.MM.YYYY, HH:MM:SS`` on a 24-hour clock."""
    return F.date_format(local_time(ts, zone), "dd.MM.yyyy, HH:mm:ss")


def start_of_day(day: dt.date, zone: str = LOCAL_ZONE) -> Column:
    """The zone-less UTC timestamp at which the local calendar date ``day`` starts."""
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), F.lit(day.isoformat()).cast("timestamp_ntz"))
