"""UTC date and time arithmetic on epoch values, independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import as_column

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US

# Maximum tolerated clock skew between the platform's hosts.
CLOCK_SKEW_S = 60

_EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)

# The first and last millisecond of the years 1 to 9999.
_MIN_EPOCH_MS = -62_135_596_800_000
_MAX_EPOCH_MS = 253_402_300_799_999

_RECEIPT_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{6})?\+00:00\z"


def floor_to(value: Column | str, step: int | Column) -> Column:
    """Round ``value`` down to a multiple of ``step``. Negative values also round towards negative infinity."""
    return as_column(value) - F.pmod(value, F.lit(step))


def ceil_to(value: Column | str, step: int) -> Column:
    """Round ``value`` up to a multiple of ``step``."""
    return floor_to(as_column(value) + (step - 1), step)


def _floor_div(value: Column | str, divisor: int) -> Column:
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))


def is_valid_epoch_ms(ms: Column | str) -> Column:
    """Check whether ``ms`` falls within the years 1 to 9999, to catch timestamps sent in the wrong unit."""
    return as_column(ms).between(_MIN_EPOCH_MS, _MAX_EPOCH_MS)


def is_future(timestamp: Column | str, now: datetime.datetime | None = None) -> Column:
    """Check whether a timestamp is later than ``now`` (default: current time) plus the tolerated clock skew."""
    cutoff = (now or datetime.datetime.now(datetime.UTC)) + datetime.timedelta(
        seconds=CLOCK_SKEW_S
    )
    return as_column(timestamp) > cutoff


def epoch_us(dt: datetime.datetime) -> int:
    """Convert a timezone-aware datetime to epoch microseconds."""
    return (dt - _EPOCH) // datetime.timedelta(microseconds=1)


def instant(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp. Out-of-range values return null instead of raising an error."""
    return F.when(is_valid_epoch_ms(ms), F.timestamp_millis(ms))


def utc_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.when(
        is_valid_epoch_ms(ms), F.date_from_unix_date(_floor_div(ms, DAY_MS).cast("int"))
    )


def utc_hour(ms: Column | str) -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch milliseconds."""
    return _floor_div(F.pmod(ms, F.lit(DAY_MS)), HOUR_MS).cast("int")


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_micros(floor_to(F.unix_micros(timestamp), HOUR_US))


def utc_text(ms: Column | str) -> Column:
    """Format epoch milliseconds as a UTC string such as ``2025-02-27 08:05:00``."""
    timestamp_ntz = F.timestamp_add(
        "SECOND", _floor_div(ms, SECOND_MS), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    return F.when(is_valid_epoch_ms(ms), timestamp_ntz.cast("string"))


def format_receipt_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 (``2025-02-27T08:05:00.123456+00:00``), omitting the fraction if zero."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(SECOND_US))
    fraction = F.when(
        micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    ).otherwise("")
    iso_datetime = F.replace(utc_text(F.unix_millis(timestamp)), F.lit(" "), F.lit("T"))
    return F.concat(iso_datetime, fraction, F.lit("+00:00"))


def parse_receipt_ms(text: Column | str) -> Column:
    """Parse a string in the exact ``format_receipt_time`` format to epoch milliseconds; otherwise return null."""
    text = as_column(text)
    return F.when(
        text.rlike(_RECEIPT_TIME_PATTERN), F.unix_millis(text.try_cast("timestamp"))
    )
