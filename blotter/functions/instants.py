"""Zone-free conversion between wall-clock TIMESTAMP_NTZ and TIMESTAMP instants.

Event-time watermarks need TIMESTAMP values.  Reading the wall-clock time as
if it were UTC keeps every hour, including those a daylight-saving change
would skip or repeat, whatever the session time zone.  Spark's
``timestamp_diff``/``timestamp_add`` and ``date_trunc`` consult the session
zone even for TIMESTAMP_NTZ, so these conversions go through calendar fields
and an explicit UTC marker instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY_US = 86_400_000_000
_HOUR_US = 3_600_000_000
_MINUTE_US = 60_000_000


def wall_clock_instant(ts_ntz: Column) -> Column:
    """The instant at which a UTC clock shows ``ts_ntz``."""
    return F.concat(ts_ntz.cast("string"), F.lit("Z")).cast("timestamp")


def instant_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as TIMESTAMP_NTZ."""
    us = F.unix_micros(ts)
    days = F.floor(us / _DAY_US)
    rest = us - days * _DAY_US
    day = F.date_add(F.lit("1970-01-01").cast("date"), days.cast("int"))
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.dayofmonth(day), F.floor(rest / _HOUR_US).cast("int"),
        F.floor((rest % _HOUR_US) / _MINUTE_US).cast("int"),
        ((rest % _MINUTE_US) / 1_000_000).cast("decimal(8,6)"))


def hour_start(ts_ntz: Column) -> Column:
    """Start of the wall-clock hour holding ``ts_ntz``, still TIMESTAMP_NTZ."""
    return F.make_timestamp_ntz(F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz), F.hour(ts_ntz),
                                F.lit(0), F.lit(0))
