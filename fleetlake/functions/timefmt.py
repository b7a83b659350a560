"""Parsing and formatting of instants, independent of the session time zone.

Times in the landing zone are ISO text. A *real time* matches the pattern below and names an
existing calendar instant (month 1-12, a day the month has, hour 0-23, minute and second 0-59).
Zone-less text is read as UTC. Formatting and calendar fields are computed from epoch
microseconds, so results do not depend on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Date, T or space, time, optional fraction of up to six digits, optional Z or +hh:mm zone.
ISO_LENIENT = r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
# The same with the zone required.
ISO_STRICT = r"^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

BATCH_ID_PATTERN = r"^\d{8}T\d{6}Z\z"


def has_zone(s: Column) -> Column:
    """Whether the text of a real time ends with a zone; of no use for other text."""
    return s.endswith("Z") | F.substring(s, -6, 1).isin("+", "-")


def parse_instant(s: Column, zone_required: bool = False) -> Column:
    """The instant named by ISO text, or null when it is not a real time."""
    pattern = ISO_STRICT if zone_required else ISO_LENIENT
    zoned = F.when(has_zone(s), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(pattern), zoned.try_cast("timestamp"))


def floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("long")


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_hour(ts: Column) -> Column:
    """UTC hour (0-23) of an instant."""
    return floor_div(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(m - F.pmod(m, F.lit(MICROS_PER_HOUR)))


def format_batch_id(ts: Column) -> Column:
    """``YYYYMMDDTHHMMSSZ`` of an instant in UTC."""
    m = F.unix_micros(ts)
    sod = floor_div(F.pmod(m, F.lit(MICROS_PER_DAY)), MICROS_PER_SECOND)
    text = F.format_string("%sT%02d%02d%02dZ", F.date_format(utc_date(ts), "yyyyMMdd"),
                           floor_div(sod, 3600), F.pmod(floor_div(sod, 60), F.lit(60)), F.pmod(sod, F.lit(60)))
    return F.when(ts.isNotNull(), text)


def batch_id_instant(batch_id: Column) -> Column:
    """The UTC instant named by a ``YYYYMMDDTHHMMSSZ`` batch id, or null."""
    iso = F.concat(F.substring(batch_id, 1, 4), F.lit("-"), F.substring(batch_id, 5, 2), F.lit("-"),
                   F.substring(batch_id, 7, 2), F.lit("T"), F.substring(batch_id, 10, 2), F.lit(":"),
                   F.substring(batch_id, 12, 2), F.lit(":"), F.substring(batch_id, 14, 2), F.lit("Z"))
    return F.when(batch_id.rlike(BATCH_ID_PATTERN), iso.try_cast("timestamp"))


def add_seconds(ts: Column, seconds) -> Column:
    """Instant plus a (possibly fractional) number of seconds, to the microsecond."""
    micros = (seconds * MICROS_PER_SECOND).cast("long") if isinstance(seconds, Column) else F.lit(round(seconds * MICROS_PER_SECOND))
    return F.timestamp_micros(F.unix_micros(ts) + micros)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def format_iso(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffffZ`` of an instant in UTC."""
    m = F.unix_micros(ts)
    sod_us = F.pmod(m, F.lit(MICROS_PER_DAY))
    sod = floor_div(sod_us, MICROS_PER_SECOND)
    text = F.format_string("%sT%02d:%02d:%02d.%06dZ", F.date_format(utc_date(ts), "yyyy-MM-dd"),
                           floor_div(sod, 3600), F.pmod(floor_div(sod, 60), F.lit(60)), F.pmod(sod, F.lit(60)),
                           F.pmod(sod_us, F.lit(MICROS_PER_SECOND)))
    return F.when(ts.isNotNull(), text)


def format_iso_millis(ts: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.fffZ`` of an instant in UTC (whole milliseconds)."""
    full = format_iso(ts)
    return F.concat(F.substring(full, 1, 23), F.lit("Z"))
