"""Shared arithmetic, aggregate and date expressions that keep results consistent across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86_400


def value_change(current: Column, previous: Column) -> Column:
    """Return the signed, unrounded difference, or null if either input is null."""
    return current - previous


def gap_days(current: Column | str, previous: Column | str) -> Column:
    """Return the number of calendar days between two dates, e.g. 3 from Friday to Monday."""
    return F.datediff(current, previous)


def comparable(value: Column) -> Column:
    """Round a double to six decimal places so floating-point error does not affect comparisons."""
    return F.round(value, 6)


def wide_sum(value: Column) -> Column:
    """Sum 64-bit integers as a 38-digit decimal to avoid overflow."""
    return F.sum(value.cast("decimal(28, 0)"))


def exact_sum(value: Column) -> Column:
    """Sum 64-bit integers, returning null if the total overflows a bigint.

    ``try_sum`` returns null when a partial sum overflows, so its result depends on row order.
    """
    return wide_sum(value).try_cast("bigint")


def set_fingerprint(element: Column) -> Column:
    """Aggregate a set of strings into an order-independent fingerprint: a row count and a 120-bit digest."""
    digest = F.sha2(element, 256)
    digest_parts = [
        F.conv(F.substring(digest, start, 15), 16, 10).cast("bigint")
        for start in (1, 16)
    ]
    return F.concat_ws(":", F.count("*"), *map(wide_sum, digest_parts))


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")
