"""Event-time expressions. All use Unix time arithmetic, so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions import ColumnOrName, as_column

MINUTE = 60
HOUR = 3_600
DAY = 86_400
MICROS_PER_SECOND = 1_000_000

# The range of a 64-bit nanosecond timestamp: the years 1677 to 2262. A timestamp sent in
# milliseconds is out of range, so it is dropped instead of being read as the year 56,000.
MAX_SECONDS = 9_223_372_036

# An ASCII decimal number with optional sign, fraction, exponent and surrounding spaces.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def to_number(text: ColumnOrName) -> Column:
    """Parse `text` as a decimal number; null if invalid. "NaN", "Infinity" and "1d" are rejected."""
    text = as_column(text)
    return F.when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_valid_time(seconds: ColumnOrName = "timestamp") -> Column:
    """Check whether `seconds` is a valid Unix time: false for NaN and out-of-range values, null for null."""
    return as_column(seconds).between(float(-MAX_SECONDS), float(MAX_SECONDS))


def epoch_micros(seconds: ColumnOrName = "timestamp") -> Column:
    """Convert `seconds` to the nearest whole microsecond; null if the time is invalid.

    The fractional part is scaled separately from the whole seconds. Scaling them together, as
    Spark's `timestamp_seconds` does before truncating, can be off by one microsecond.
    """
    seconds = as_column(seconds)
    whole_seconds = F.floor(seconds)
    fractional_micros = F.floor((seconds - whole_seconds) * MICROS_PER_SECOND + 0.5)
    return F.when(
        is_valid_time(seconds), whole_seconds * MICROS_PER_SECOND + fractional_micros
    )


def to_event_time(seconds: ColumnOrName = "timestamp") -> Column:
    """Convert `seconds` to a timestamp; null if the time is invalid."""
    return F.timestamp_micros(epoch_micros(seconds))


def floor_seconds(seconds: ColumnOrName = "timestamp") -> Column:
    """Round `seconds` down to a whole second; null if the time is invalid."""
    return F.when(is_valid_time(seconds), F.floor(seconds))


def bucket_start(seconds: ColumnOrName, width: int) -> Column:
    """Return the start of the `width`-second bucket containing `seconds`; null if the time is invalid.

    Buckets are start-inclusive and end-exclusive. They align with UTC midnight provided that
    `width` divides a day evenly.
    """
    if width <= 0:
        raise ValueError(f"a bucket must last at least a second, not {width}")
    return F.timestamp_seconds(F.floor(floor_seconds(seconds) / width) * width)


def utc_day(seconds: ColumnOrName = "timestamp") -> Column:
    """Return the UTC date of `seconds`; null if the time is invalid."""
    return F.date_from_unix_date(F.floor(floor_seconds(seconds) / DAY).cast("int"))


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp column to the start of its UTC hour."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(HOUR)))
