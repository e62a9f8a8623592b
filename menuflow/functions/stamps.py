"""Batch stamps, file names and audit-record fields."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed batch stamp: 8 digits, underscore, 6 digits.
STAMP_TEXT = r"^[0-9]{8}_[0-9]{6}\z"
# Audit times: yyyy-MM-dd HH:mm:ss, local, no zone.
RUN_TIME_TEXT = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
JOB_ID_TEXT = r"^([0-9]{4}):([0-9]{2}):([0-9]{2}):([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"


def base_name(path: Column) -> Column:
    """Text after the last slash."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def filedate_from_path(path: Column) -> Column:
    """The 15 characters starting 19 from the end: ``x_20230511_165700.csv`` -> ``20230511_165700``."""
    return F.substring(path, -19, 15)


def is_valid_stamp(stamp: Column) -> Column:
    """True when the stamp is 8 digits, underscore, 6 digits forming a real date and time."""
    parsed = F.try_make_timestamp_ntz(
        F.substring(stamp, 1, 4).try_cast("int"),
        F.substring(stamp, 5, 2).try_cast("int"),
        F.substring(stamp, 7, 2).try_cast("int"),
        F.substring(stamp, 10, 2).try_cast("int"),
        F.substring(stamp, 12, 2).try_cast("int"),
        F.substring(stamp, 14, 2).try_cast("int"),
    )
    # Making a timestamp carries second 60 over to the next minute.
    real = parsed.isNotNull() & (F.substring(stamp, 14, 2) < "60")
    return F.coalesce(stamp.rlike(STAMP_TEXT) & real, F.lit(False))


def _parse_fields(text: Column, pattern: str) -> Column:
    parts = [F.regexp_extract(text, pattern, i).try_cast("int") for i in range(1, 7)]
    return F.when(text.rlike(pattern), F.try_make_timestamp_ntz(*parts))


def parse_run_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as a zone-less timestamp; NULL if it does not match."""
    return _parse_fields(text, RUN_TIME_TEXT)


def parse_job_id(text: Column) -> Column:
    """``yyyy:MM:dd:HH:mm:ss`` as a zone-less timestamp; NULL if unreadable."""
    return _parse_fields(text, JOB_ID_TEXT)


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session and process zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


EPOCH_NTZ = dt.datetime(1970, 1, 1)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less timestamp (floor)."""
    micros = F.timestamp_diff("MICROSECOND", ntz_literal(EPOCH_NTZ), ts.cast("timestamp_ntz"))
    return F.floor(micros / F.lit(1_000_000))


def truncate_to_second(ts: Column) -> Column:
    """A zone-less timestamp with its fraction of a second removed."""
    return F.timestamp_add("SECOND", epoch_seconds(ts), ntz_literal(EPOCH_NTZ))


def truncate_to_hour(ts: Column) -> Column:
    """A zone-less timestamp truncated to the hour."""
    hours = F.floor(epoch_seconds(ts) / F.lit(3600))
    return F.timestamp_add("HOUR", hours, ntz_literal(EPOCH_NTZ))


def format_fields(ts: Column, template: str) -> Column:
    """Format a zone-less timestamp from its own fields, whatever the session zone.

    ``template`` takes year, month, day, hour, minute and second in order.
    """
    return F.format_string(
        template, F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.second(ts)
    )


STAMP_TEMPLATE = "%04d%02d%02d_%02d%02d%02d"
JOB_ID_TEMPLATE = "%04d:%02d:%02d:%02d:%02d:%02d"


def stamp_after(run_ts: dt.datetime, seconds: Column) -> Column:
    """``run_ts`` plus a number of seconds, formatted as a batch stamp."""
    return format_fields(F.timestamp_add("SECOND", seconds.cast("bigint"), ntz_literal(run_ts)), STAMP_TEMPLATE)


def job_id(started: Column) -> Column:
    """Audit job id derived from the start instant (``yyyy:MM:dd:HH:mm:ss``)."""
    ts = started.cast("timestamp_ntz")
    return F.when(ts.isNotNull(), format_fields(ts, JOB_ID_TEMPLATE))
