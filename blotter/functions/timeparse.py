"""Parsing of the export's 12-hour occurrence text into wall-clock values.

All parsing is built from JVM expressions (a regular expression to validate
the layout, then ``try_make_timestamp_ntz`` to build the value), so it stays
inside whole-stage code generation, never raises on bad text under ANSI mode
and never depends on the session time zone: a time is kept exactly as
written, with no daylight-saving shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict layout: MM/dd/yyyy hh:mm:ss AM|PM, two-digit fields, hour 01-12.
STRICT_PATTERN = r"^\d{2}/\d{2}/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d (AM|PM)\z"

# Lenient layout: one- or two-digit fields, one or more spaces, any-case marker, a time that exists.
LENIENT_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} +(0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d +[AaPp][Mm]\z"


def _to_24h(hour12: Column, marker: Column) -> Column:
    return (hour12 % 12) + F.when(F.upper(marker) == "PM", 12).otherwise(0)


def parse_export_time(text: Column) -> Column:
    """Strictly parse ``MM/dd/yyyy hh:mm:ss AM`` text to TIMESTAMP_NTZ.

    Anything else (unpadded fields, ISO text, impossible dates, hour 13 or
    00, surrounding spaces, lower-case marker) gives null.
    """
    def part(pos: int, n: int) -> Column:
        return F.substring(text, pos, n).cast("int")

    ts = F.try_make_timestamp_ntz(
        part(7, 4), part(1, 2), part(4, 2),
        _to_24h(part(12, 2), F.substring(text, 21, 2)), part(15, 2),
        F.substring(text, 18, 2).cast("decimal(8,6)"),
    )
    return F.when(text.rlike(STRICT_PATTERN), ts)


def parse_export_date_lenient(text: Column) -> Column:
    """Leniently read the calendar date of 12-hour occurrence text.

    Accepts one- or two-digit month, day, hour, minute and second, a
    four-digit year, runs of spaces and an any-case marker; the hour must be
    1 to 12 and the date and time real.  Other text gives null.
    """
    # The pattern vouches for the time of day, so only the date is cut out.
    month, day = F.substring_index(text, "/", 1), F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring(F.substring_index(text, "/", -1), 1, 4)
    midnight = F.try_make_timestamp_ntz(year.cast("int"), month.cast("int"), day.cast("int"),
                                        F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"))
    return F.when(text.rlike(LENIENT_PATTERN), F.to_date(midnight))


def calendar_columns(ts: Column) -> dict[str, Column]:
    """Year, month, day of week (Sunday 1 .. Saturday 7) and hour of a timestamp."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day_of_week": F.dayofweek(ts),
        "hour": F.hour(ts),
    }


# Reference SQL (DuckDB dialect) for the strict and lenient parses of a text
# column ``t``; '%I' maps 12 AM to hour 0.
STRICT_SQL = (
    "CASE WHEN regexp_full_match({t}, '\\d{{2}}/\\d{{2}}/\\d{{4}} (0[1-9]|1[0-2]):[0-5]\\d:[0-5]\\d (AM|PM)') "
    "THEN try_strptime({t}, '%m/%d/%Y %I:%M:%S %p') END"
)

LENIENT_SQL = (
    "CASE WHEN regexp_full_match({t}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}} +\\d{{1,2}}:\\d{{1,2}}:\\d{{1,2}} +[AaPp][Mm]') "
    "THEN CAST(try_strptime("
    "lpad(split_part(regexp_replace({t}, '[/: ]+', ' ', 'g'), ' ', 1), 2, '0') || '/' || "
    "lpad(split_part(regexp_replace({t}, '[/: ]+', ' ', 'g'), ' ', 2), 2, '0') || '/' || "
    "split_part(regexp_replace({t}, '[/: ]+', ' ', 'g'), ' ', 3) || ' ' || "
    "lpad(split_part(regexp_replace({t}, '[/: ]+', ' ', 'g'), ' ', 4), 2, '0') || ':' || "
    "lpad(split_part(regexp_replace({t}, '[/: ]+', ' ', 'g'), ' ', 5), 2, '0') || ':' || "
    "lpad(split_part(regexp_replace({t}, '[/: ]+', ' ', 'g'), ' ', 6), 2, '0') || ' ' || "
    "upper(split_part(regexp_replace({t}, '[/: ]+', ' ', 'g'), ' ', 7)), "
    "'%m/%d/%Y %I:%M:%S %p') AS DATE) END"
)
