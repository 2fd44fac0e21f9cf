"""Time conversions for change messages, as column expressions.

All results are naive UTC ``timestamp_ntz`` values computed without the session
time zone: epochs are added to the 1970 epoch, and ISO-8601 text is parsed as
local wall-clock time and shifted by its own offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then optionally T or a space and HH:mm[:ss[.fraction]], then
# optionally Z or an offset +HH:MM / -HH:MM.
ISO_DATETIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)

# Representable range of timestamps (years 0001 to 9999), in epoch units.
_MIN_MS, _MAX_MS = -62135596800000, 253402300799999
_MIN_US, _MAX_US = _MIN_MS * 1000, _MAX_MS * 1000 + 999


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def epoch_ms_in_range(ms: Column) -> Column:
    return ms.between(_MIN_MS, _MAX_MS)


def epoch_us_in_range(us: Column) -> Column:
    return us.between(_MIN_US, _MAX_US)


def from_epoch_ms(ms: Column) -> Column:
    """Epoch milliseconds to naive UTC; NULL when NULL or out of range."""
    return F.when(epoch_ms_in_range(ms), F.timestamp_add("MILLISECOND", ms, _epoch()))


def from_epoch_us(us: Column) -> Column:
    """Epoch microseconds to naive UTC; NULL when NULL or out of range."""
    return F.when(epoch_us_in_range(us), F.timestamp_add("MICROSECOND", us, _epoch()))


def to_epoch_ms(ts: Column) -> Column:
    """Naive UTC timestamp to epoch milliseconds (fractions dropped)."""
    return F.timestamp_diff("MILLISECOND", _epoch(), ts)


def iso_to_utc(text: Column) -> Column:
    """ISO-8601 text to naive UTC, applying its offset (Z or none means UTC).

    NULL when the text does not follow the pattern or names an impossible
    date or time (month 13, February 30, hour 24). The pattern is checked once;
    the text, with midnight added when it has no time and Z when it has no
    zone, is then read as an instant by Spark's own timestamp cast, and the
    instant's epoch microseconds give the naive UTC value, whatever the session
    time zone."""
    has_time = F.substring(text, 11, 1).isin("T", " ")
    zoned = F.when(
        has_time, (F.substring(text, -1, 1) == "Z") | F.substring(text, -6, 1).isin("+", "-")
    ).otherwise(F.length(text) > 10)
    with_time = F.when(has_time, text).otherwise(
        F.concat(F.substring(text, 1, 10), F.lit("T00:00"), F.substring(text, 11, 6))
    )
    # Spark's cast needs seconds before a zone.
    with_time = F.when(F.substring(with_time, 17, 1) == ":", with_time).otherwise(
        F.concat(F.substring(with_time, 1, 16), F.lit(":00"), F.substring(with_time, 17, 6))
    )
    instant = F.concat(with_time, F.when(zoned, F.lit("")).otherwise(F.lit("Z"))).try_cast(
        "timestamp"
    )
    return F.when(text.rlike(ISO_DATETIME), from_epoch_us(F.unix_micros(instant)))


def iso_utc_text(ts: Column) -> Column:
    """Naive UTC timestamp as ISO-8601 text with six fraction digits and Z."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
