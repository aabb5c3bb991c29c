"""Time and calendar features, the only features that are known in advance."""

from __future__ import annotations

import math

from tickloom.functions import clock
from tickloom.functions.numeric import literal
from tickloom.functions.windows import Formulas


def _cyclical_encoding(name: str, value: str, period: int) -> dict[str, str]:
    """Encode an integer expression as sine and cosine, using constant lookup arrays rounded to 12 decimals."""
    angles = [2 * math.pi * step / period for step in range(period)]
    return {
        f"{name}_{function.__name__}": f"{literal([round(function(angle), 12) + 0.0 for angle in angles])}[{value}]"
        for function in (math.sin, math.cos)
    }


def utc_time_features() -> Formulas:
    """Build the cyclical UTC time-of-day encoding of ``ts``, rounded to 12 decimals, and ``weekday`` (Monday is 0)."""
    angle = "2 * pi() * (pmod(unix_seconds(ts), 86400) div 60) / 1440"
    weekday = {
        "weekday": "weekday(date_from_unix_date(int(floor(unix_seconds(ts) / 86400))))"
    }
    return Formulas(
        [
            {
                f"tod_{function}": f"round({function}({angle}), 12)"
                for function in ("sin", "cos")
            }
            | weekday
        ]
    )


def calendar(zone: str = clock.NEW_YORK) -> Formulas:
    """Build local time features, session flags and cyclical encodings from ``ts``. Monday is day 0."""

    def in_range(start: str, end: str) -> str:
        return f"_minute >= {clock.minutes(start)} AND _minute < {clock.minutes(end)}"

    seconds = f"unix_seconds(from_utc_timestamp(ts, {literal(zone)}))"
    date = f"date_from_unix_date(int(floor({seconds} / 86400)))"
    day_angle = "2 * pi() * _minute / 1440"
    return Formulas(
        [
            {
                "_minute": f"int(pmod({seconds}, 86400) div 60)",
                "day_of_week": f"weekday({date})",
            },
            {
                "hour_of_day": "int(_minute div 60)",
                "minute_of_hour": "_minute % 60",
                "is_morning": in_range("09:00", "12:00"),
                "is_afternoon": in_range("12:00", "16:00"),
                "is_lunch": in_range("12:00", "13:30"),
                "is_first_30min": in_range("00:00", "10:00"),
                "is_last_30min": in_range("15:30", "24:00"),
                "minutes_since_open": f"greatest(_minute - {clock.minutes(clock.MARKET_OPEN)}, 0)",
            },
            {
                **_cyclical_encoding("hour", "hour_of_day", 24),
                **_cyclical_encoding("minute", "minute_of_hour", 60),
                **_cyclical_encoding("day", "day_of_week", 7),
                "time_of_day_sin": f"sin({day_angle})",
                "time_of_day_cos": f"cos({day_angle})",
            },
        ]
    )
