"""Trading calendar lookups, restricted to the range of valid snapshot dates.

``trading_days`` has one row per date. Date tokens cover the years 2000 to 2099, so at most 36,525
calendar rows can join to a snapshot, which makes the filtered calendar safe to broadcast.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexfeed.functions import month_start

FIRST_SNAPSHOT_DAY = date(2000, 1, 1)
LAST_SNAPSHOT_DAY = date(2099, 12, 31)


def get_open_days(trading_days: DataFrame) -> DataFrame:
    """Return the ``trade_date`` of every open day within the valid snapshot date range."""
    is_in_range = F.col("trade_date").between(FIRST_SNAPSHOT_DAY, LAST_SNAPSHOT_DAY)
    return trading_days.filter(F.col("is_open") & is_in_range).select("trade_date")


def build_month_end_lookback(trading_days: DataFrame, max_age_days: int) -> DataFrame:
    """Pair each month's last open day (``as_of_date``) with every ``snapshot_date`` in its lookback window.

    Produces at most ``max_age_days + 1`` rows for each of about 1,200 months.
    """
    month_ends = (
        trading_days.filter("is_open")
        .groupBy(month_start("trade_date"))
        .agg(F.max("trade_date").alias("as_of_date"))
    )
    is_in_range = F.col("as_of_date").between(
        FIRST_SNAPSHOT_DAY, LAST_SNAPSHOT_DAY + timedelta(days=max_age_days)
    )
    lookback_dates = F.sequence(
        F.date_sub("as_of_date", max_age_days), F.col("as_of_date")
    )
    return month_ends.filter(is_in_range).select(
        "as_of_date", F.explode(lookback_dates).alias("snapshot_date")
    )
