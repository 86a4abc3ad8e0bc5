"""Column expressions shared by the pipelines.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
Times are handled as epoch numbers: calendar parts are derived in UTC from the
epoch value itself, so results never depend on the session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rounded_ratio(a: str | Column, b: str | Column, digits: int = 3) -> Column:
    """``a / b`` rounded half to even; null when ``b`` is 0 or either is null.

    ``rint`` rounds half to even on the binary value, which is how NumPy
    rounds; ``bround`` on the decimal text differs on a few values.
    """
    scale = float(10**digits)
    return F.rint(F.try_divide(col(a).cast("double"), col(b).cast("double")) * scale) / scale


def safe_ratio(a: str | Column, b: str | Column) -> Column:
    """Unrounded ``a / b``; null when ``b`` is 0 or either is null."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def played(playback: str | Column = "video_playback_time") -> Column:
    """Played means playback is not 0; a missing playback counts as played."""
    return ~col(playback).eqNullSafe(F.lit(0.0))


def completion(
    playback: str | Column = "video_playback_time",
    duration: str | Column = "video_duration",
) -> Column:
    """Share of the video watched, three decimals; may exceed 1 on replays."""
    return rounded_ratio(playback, duration)


def epoch_day(seconds: str | Column) -> Column:
    """Whole days since 1970-01-01 of an epoch-seconds value (UTC)."""
    return F.floor(col(seconds) / SECONDS_PER_DAY)


def utc_date(seconds: str | Column) -> Column:
    """The UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(epoch_day(seconds).cast("int"))


def utc_hour(seconds: str | Column) -> Column:
    return F.pmod(F.floor(col(seconds) / 3600), F.lit(24)).cast("int")


def utc_minute(seconds: str | Column) -> Column:
    return F.pmod(F.floor(col(seconds) / 60), F.lit(60)).cast("int")


def utc_second(seconds: str | Column) -> Column:
    return F.pmod(F.floor(col(seconds)), F.lit(60)).cast("int")


def utc_weekday(seconds: str | Column) -> Column:
    """Weekday with Monday 0; 1970-01-01 was a Thursday (3)."""
    return F.pmod(epoch_day(seconds) + 3, F.lit(7)).cast("int")


def utc_day(seconds: str | Column) -> Column:
    return F.dayofmonth(utc_date(seconds)).cast("int")


def utc_month(seconds: str | Column) -> Column:
    return F.month(utc_date(seconds)).cast("int")


def calendar_parts(seconds: str | Column, prefix: str = "") -> list[Column]:
    """Month, day, weekday (Monday 0), hour, minute and second in UTC."""
    s = col(seconds)
    return [
        utc_month(s).alias(f"{prefix}month"),
        utc_day(s).alias(f"{prefix}day"),
        utc_weekday(s).alias(f"{prefix}weekday"),
        utc_hour(s).alias(f"{prefix}hour"),
        utc_minute(s).alias(f"{prefix}minute"),
        utc_second(s).alias(f"{prefix}second"),
    ]


def clock_hour(seconds: str | Column) -> Column:
    """Fractional hour of day: hour + minute / 60."""
    return utc_hour(seconds) + utc_minute(seconds) / 60.0


def hour_angle(tm_hour: str | Column) -> Column:
    """Angle of a clock hour on the daily circle, noon at 0."""
    return F.lit(2 * math.pi) * (col(tm_hour) - 12) / 24


def day_angle(tm_day: str | Column) -> Column:
    """Angle of a fractional day of month on a 30-day circle."""
    return F.lit(2 * math.pi) * (col(tm_day) - 30) / 30


def tag_list(tag: str | Column = "tag") -> Column:
    """Tags of a ``a$b$`` text, every empty token dropped; null for a null or empty text."""
    return F.when(F.length(col(tag)) > 0, F.array_remove(F.split(col(tag), r"\$"), ""))


def tag_count(tag: str | Column = "tag") -> Column:
    """Number of ``$`` separators; null for a null or empty tag text."""
    t = col(tag)
    n = (F.length(t) - F.length(F.regexp_replace(t, r"\$", ""))).cast("int")
    return F.when(t.isNotNull() & (F.length(t) > 0), n)


def first_argmax(values: list[Column]) -> Column:
    """Zero-based index of the largest value, the first winning ties."""
    arr = F.array(*[F.coalesce(v, F.lit(0)).cast("long") for v in values])
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")


def first_argmin(values: list[Column]) -> Column:
    """Zero-based index of the smallest value, the first winning ties."""
    arr = F.array(*[F.coalesce(v, F.lit(0)).cast("long") for v in values])
    return (F.array_position(arr, F.array_min(arr)) - 1).cast("int")


def flag(cond: Column) -> Column:
    """0/1 integer flag of a condition; null stays null."""
    return F.when(cond, 1).when(~cond, 0).cast("int")


def snake_case(text: str) -> str:
    """``United States`` -> ``united_states`` for output column names."""
    out = []
    for ch in text.strip().lower():
        out.append(ch if ch.isalnum() else "_")
    return "_".join(p for p in "".join(out).split("_") if p)
