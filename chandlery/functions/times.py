"""UTC date and time helpers that are independent of the session time zone.

Analytics jobs represent time as epoch milliseconds, so bucketing by hour or day is integer arithmetic, and convert
to timestamps on output.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from chandlery.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Duration in milliseconds of each timeframe for which the exchanges provide historical data.
TIMEFRAME_MS = {
    "1m": MINUTE,
    "3m": 3 * MINUTE,
    "5m": 5 * MINUTE,
    "15m": 15 * MINUTE,
    "30m": 30 * MINUTE,
    "1h": HOUR,
    "2h": 2 * HOUR,
    "4h": 4 * HOUR,
    "6h": 6 * HOUR,
    "8h": 8 * HOUR,
    "12h": 12 * HOUR,
    "1d": DAY,
}

# Timestamps overflow about 292,000 years from 1970. This is a round number just below that limit.
MAX_EPOCH_MS = 9 * 10**15

_ISO_WITH_OFFSET = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)\z"


def timestamp_of(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC TIMESTAMP_NTZ, clamping the input to +/- `MAX_EPOCH_MS`."""
    return F.timestamp_add("MILLISECOND", _clamp_epoch_ms(ms), timestamp_literal(EPOCH))


def date_of(ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(period_number(_clamp_epoch_ms(ms), DAY).cast("int"))


def floor_to_period(ms: ColumnOrName, period_ms: int | Column) -> Column:
    """Round `ms` down to a multiple of `period_ms`. Periods are aligned to UTC midnight."""
    return as_column(ms) - F.pmod(ms, F.lit(period_ms))


def period_number(ms: ColumnOrName, period_ms: int) -> Column:
    """Return the index of the period containing `ms`, `floor(ms / period_ms)`."""
    return F.call_function("div", floor_to_period(ms, period_ms), F.lit(period_ms))


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Convert a UTC TIMESTAMP_NTZ to epoch microseconds."""
    elapsed_seconds = (as_column(timestamp) - timestamp_literal(EPOCH)).cast(
        "decimal(18, 6)"
    )
    return (elapsed_seconds * 1_000_000).cast("bigint")


def epoch_ms_ceiling(timestamp: ColumnOrName) -> Column:
    """Convert `timestamp` to epoch milliseconds, rounding up."""
    return period_number(epoch_micros(timestamp) + 999, 1_000)


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a Python datetime to naive UTC. Naive input is assumed to be UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def datetime_to_ms(dt: datetime) -> int:
    """Convert a Python datetime to epoch milliseconds."""
    return (to_naive_utc(dt) - EPOCH) // timedelta(milliseconds=1)


def ms_to_datetime(ms: int) -> datetime:
    """Convert epoch milliseconds to a naive Python datetime in UTC."""
    return EPOCH + timedelta(milliseconds=ms)


def timestamp_literal(dt: datetime) -> Column:
    """Convert a Python datetime to a UTC TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{to_naive_utc(dt).isoformat()}'")


def is_on_dates(time_col: ColumnOrName, dates: list[str]) -> Column:
    """Return whether a date or timestamp falls on one of the given ISO dates."""
    return as_column(time_col).cast("date").cast("string").isin(dates)


def timeframe_length(timeframe: ColumnOrName) -> Column:
    """Return a timeframe's duration in milliseconds, defaulting to one minute for unknown timeframes."""
    duration_map = F.create_map(
        *[F.lit(item) for entry in TIMEFRAME_MS.items() for item in entry]
    )
    return F.coalesce(F.try_element_at(duration_map, timeframe), F.lit(MINUTE))


def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 string with an offset into a UTC timestamp, returning null for any other input."""
    instant = F.when(
        as_column(text).rlike(_ISO_WITH_OFFSET),
        as_column(text).try_cast("timestamp_ltz"),
    )
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_literal(EPOCH)
    )


def format_iso(timestamp: ColumnOrName) -> Column:
    """Format a UTC timestamp as an ISO-8601 string with an offset."""
    return F.concat(
        F.translate(as_column(timestamp).cast("string"), " ", "T"), F.lit("+00:00")
    )


def _clamp_epoch_ms(ms: ColumnOrName) -> Column:
    ms = as_column(ms)
    return (
        F.when(ms > MAX_EPOCH_MS, MAX_EPOCH_MS)
        .when(ms < -MAX_EPOCH_MS, -MAX_EPOCH_MS)
        .otherwise(ms)
    )
