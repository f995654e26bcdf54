"""Time arithmetic in UTC.

Spark's calendar functions depend on the session time zone. These helpers use epoch microseconds
instead, so buckets, dates and labels are the same in every session.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_from_unix_date,
    day,
    floor,
    from_utc_timestamp,
    instr,
    lit,
    month,
    pmod,
    repeat,
    substring_index,
    timestamp_micros,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

from haulwatch.errors import SetupError

SECOND = 1
MINUTE = 60
HOUR = 3_600
DAY = 86_400
GRAINS = {"second": SECOND, "minute": MINUTE, "hour": HOUR, "day": DAY}
# How often the detector polls for new rows.
POLL_SECONDS = 5

MICROS_PER_SECOND = 1_000_000
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# A four-digit year, then month, day, hour, minute and second with optional padding and fraction.
_TIME_TEXT = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-5]?[0-9](\.[0-9]+)?\z"


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def to_micros(dt: datetime) -> int:
    """Convert ``dt`` to microseconds since the Unix epoch."""
    return (as_utc(dt) - EPOCH) // timedelta(microseconds=1)


def from_micros(micros: int | None) -> datetime | None:
    """Convert epoch microseconds to a UTC datetime, passing None through."""
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def add_seconds_clamped(dt: datetime, seconds: float) -> datetime:
    """Add ``seconds`` to ``dt``, clamping at ``datetime.max`` so far-future sentinel values do not overflow."""
    return dt + min(timedelta(seconds=seconds), datetime.max.replace(tzinfo=UTC) - dt)


def timestamp_literal(dt: datetime) -> Column:
    """Return ``dt`` as a timestamp literal that supports predicate pushdown."""
    return timestamp_micros(lit(to_micros(dt)))


def floor_time(time: Column | str, seconds: int, origin: datetime = EPOCH) -> Column:
    """Round ``time`` down to the start of its period, with periods aligned to ``origin``."""
    micros = unix_micros(time)
    offset_micros = pmod(micros - to_micros(origin), lit(seconds * MICROS_PER_SECOND))
    return timestamp_micros(micros - offset_micros)


def add_seconds(time: Column | str, seconds: int) -> Column:
    """Add a fixed number of seconds to ``time``, regardless of daylight saving transitions."""
    return timestamp_micros(unix_micros(time) + seconds * MICROS_PER_SECOND)


def period_end(time: Column | str, seconds: int) -> Column:
    """Return the first multiple of ``seconds`` strictly after ``time``."""
    return add_seconds(floor_time(time, seconds), seconds)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY).cast("int"))


def week_start(time: Column | str) -> Column:
    """Return the Monday of the UTC week containing ``time``."""
    return trunc(utc_date(time), "week")


def time_label(time: Column | str) -> Column:
    """Format ``time`` as the unpadded UTC label used in documents, such as ``2024-10-7 9:5:3``."""
    date = utc_date(time)
    day_seconds = pmod(unix_seconds(time), lit(DAY))
    return concat_ws(
        " ",
        concat_ws("-", year(date), month(date), day(date)),
        concat_ws(
            ":",
            floor(day_seconds / HOUR),
            floor(day_seconds % HOUR / MINUTE),
            day_seconds % MINUTE,
        ),
    )


def parse_time(text: Column) -> Column:
    """Parse a padded or unpadded UTC timestamp, dropping fractional seconds. Return null if invalid."""
    utc_text = concat(substring_index(text, ".", 1), lit("Z"))
    return when(text.rlike(_TIME_TEXT), utc_text.try_cast("timestamp"))


def parse_label(label: Column) -> Column:
    """Parse a label produced by ``time_label``, in which even the year is unpadded."""
    return parse_time(concat(repeat(lit("0"), 5 - instr(label, "-")), label))


def to_local_time(time: Column | str, zone: str) -> Column:
    """Shift ``time`` so that its UTC value matches the wall-clock time in ``zone``.

    The other functions in this module then return local buckets, dates and labels. Raises SetupError
    unless ``zone`` is an id from the time zone database, such as ``Europe/Paris``.
    """
    if zone == "UTC":
        return col(time) if isinstance(time, str) else time
    if (
        not SparkSession.active()
        .sparkContext._jvm.java.time.ZoneId.getAvailableZoneIds()
        .contains(zone)
    ):
        raise SetupError(f"{zone!r} is not a known time zone")
    return from_utc_timestamp(time, zone)
