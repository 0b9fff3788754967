"""UTC calendar buckets that don't depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

MINUTE_MICROS = 60_000_000
HOUR_MICROS = 60 * MINUTE_MICROS
DAY_MICROS = 24 * HOUR_MICROS


def period_start(timestamp: Column | str, period_micros: int) -> Column:
    """Return the start of the fixed-length period containing ``timestamp``, in epoch microseconds."""
    micros = unix_micros(timestamp)
    return micros - pmod(micros, lit(period_micros))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return timestamp_micros(period_start(timestamp, HOUR_MICROS))


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return date_from_unix_date(
        (period_start(timestamp, DAY_MICROS) / DAY_MICROS).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC calendar month."""
    return trunc(utc_day(timestamp), "month")
