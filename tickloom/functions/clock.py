"""Exchange time. Every expression takes an instant and ignores the session's own time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"
MARKET_OPEN = "09:30"
MARKET_CLOSE = "16:00"

_DAY_SECONDS = 86_400
_DAY_MICROS = 86_400_000_000


def minutes(clock_time: str) -> int:
    """Minutes after midnight of ``HH:mm``."""
    hour, minute = clock_time.split(":")
    return 60 * int(hour) + int(minute)


def _local_seconds(ts: Column | str, zone: str) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(ts, zone))


def local_date(ts: Column | str, zone: str = NEW_YORK, shift_hours: int = 0) -> Column:
    """The calendar date of the local clock time plus ``shift_hours``."""
    return F.date_from_unix_date(
        F.floor((_local_seconds(ts, zone) + 3600 * shift_hours) / _DAY_SECONDS).cast(
            "int"
        )
    )


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY_SECONDS).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """The first day of the UTC calendar month."""
    return F.trunc(utc_date(ts), "month")


def minute_of_day(ts: Column | str, zone: str = NEW_YORK) -> Column:
    """Whole minutes on the local clock since midnight."""
    return (F.pmod(_local_seconds(ts, zone), F.lit(_DAY_SECONDS)) / 60).cast("int")


def at_local_time(
    date: Column | str, minute: Column | int = 0, zone: str = NEW_YORK
) -> Column:
    """The instant at which the local clock shows ``minute`` minutes after midnight of ``date``."""
    return F.to_utc_timestamp(
        F.timestamp_seconds(
            F.unix_date(date).cast("long") * _DAY_SECONDS + minute * 60
        ),
        zone,
    )


def floor_time(ts: Column | str, every_minutes: int, origin_minutes: int = 0) -> Column:
    """The start of the bucket of ``every_minutes`` that holds an instant."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(
        seconds - F.pmod(seconds - 60 * origin_minutes, F.lit(60 * every_minutes))
    )


def plus_minutes(ts: Column | str, count: Column | int) -> Column:
    """An instant ``count`` elapsed minutes later."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(60_000_000).cast("long") * count
    )


def minus_utc_months(ts: Column | str, months: int) -> Column:
    """The same UTC time of day, ``months`` calendar months earlier."""
    day = F.unix_date(F.add_months(utc_date(ts), -months))
    return F.timestamp_micros(
        day * _DAY_MICROS + F.pmod(F.unix_micros(ts), F.lit(_DAY_MICROS))
    )


def parse_utc(text: Column | str, pattern: str) -> Column:
    """Clock text read as UTC; null if unreadable."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(pattern + "X"))


def parse_local(text: Column | str, zone: str = NEW_YORK) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as local time; null if unreadable.

    A time that occurs twice means the earlier instant, and a skipped one moves forward.
    """
    return F.to_utc_timestamp(parse_utc(text, "yyyy-MM-dd HH:mm:ss"), zone)


def format_local(ts: Column | str, zone: str = NEW_YORK) -> Column:
    """An instant as local ``yyyy-MM-dd HH:mm:ss`` text."""
    second = F.pmod(_local_seconds(ts, zone), F.lit(_DAY_SECONDS))
    parts = (
        local_date(ts, zone).cast("string"),
        F.floor(second / 3600),
        F.floor(second / 60) % 60,
        second % 60,
    )
    return F.when(second.isNotNull(), F.format_string("%s %02d:%02d:%02d", *parts))


def in_time_range(
    minute: Column, start: str = MARKET_OPEN, end: str = MARKET_CLOSE
) -> Column:
    """Whether a minute of the day lies from ``start`` up to but excluding ``end``."""
    return (minute >= minutes(start)) & (minute < minutes(end))


def in_trading_window(
    ts: Column | str, buffer_minutes: int = 15, zone: str = NEW_YORK
) -> Column:
    """Monday to Friday within regular hours trimmed by a buffer at both ends, which are included."""
    micros = F.pmod(F.unix_micros(F.from_utc_timestamp(ts, zone)), F.lit(_DAY_MICROS))
    first = (minutes(MARKET_OPEN) + buffer_minutes) * 60_000_000
    last = (minutes(MARKET_CLOSE) - buffer_minutes) * 60_000_000
    return (F.weekday(local_date(ts, zone)) < 5) & micros.between(first, last)
