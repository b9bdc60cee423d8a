"""Feed monitoring: hourly load volume and per-index gaps between loads."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, TimestampType

from indexfeed.feed import DEFAULT_FEED, FeedSpec
from indexfeed.functions import gap_days, month_start, utc_day
from indexfeed.operators.holdings import parse_raw_rows
from indexfeed.operators.joins import null_safe_semi_join, null_safe_anti_join
from indexfeed.schemas import build_schema
from indexfeed.sources.partitioned import PartitionedTable
from indexfeed.storage import staged
from indexfeed.streaming.runner import BucketedTable, open_bucketed_table, start_stream

# Slightly longer than Friday evening to Tuesday evening, so a long weekend is not reported as an outage.
INACTIVITY_THRESHOLD = timedelta(hours=100)

LOAD_VOLUME_SCHEMA = build_schema(
    hour_start=TimestampType(),
    row_count=LongType(),
    total_rows=LongType(),
    late_rows=LongType(),
    unusable_rows=LongType(),
    max_delay_days=IntegerType(),
    month=DateType(),
)

LOAD_GAPS_SCHEMA = build_schema(
    index_code=StringType(),
    silent_from=TimestampType(),
    silent_until=TimestampType(),
    silent_seconds=LongType(),
)

_ACTIVITY_SCHEMA = build_schema(
    index_code=StringType(),
    period_start=TimestampType(),
    first_load=TimestampType(),
    last_load=TimestampType(),
)


def load_volume_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark, path, LOAD_VOLUME_SCHEMA, ["month"], sort_by=["hour_start"]
    )


def silences_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> BucketedTable:
    return open_bucketed_table(
        spark, path, LOAD_GAPS_SCHEMA, ["index_code", "silent_from"], buckets
    )


def start_load_volume(
    raw: DataFrame,
    path: str,
    checkpoint_path: str,
    spec: FeedSpec = DEFAULT_FEED,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that counts all rows, summary (total) rows, late rows and unusable rows per UTC load hour.

    A row is late if its load date is after its snapshot date, and unusable if it lacks a code or a
    parseable date, quantity or weight. The streaming state grows by one row per hour.
    """
    table = load_volume_table(raw.sparkSession, path)
    delay_days = gap_days(utc_day("loaded_at"), "snapshot_date")
    is_unusable = (
        F.isnull("symbol")
        | F.isnull("snapshot_date")
        | F.isnull("quantity")
        | F.isnull("weight_pct")
    )
    hourly_metrics = (
        parse_raw_rows(raw, spec)
        .groupBy(F.window("loaded_at", "1 hour"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("symbol") == spec.total_label).alias("total_rows"),
            F.count_if(delay_days > 0).alias("late_rows"),
            F.count_if(is_unusable).alias("unusable_rows"),
            F.max(F.greatest(delay_days, F.lit(0))).alias("max_delay_days"),
        )
        .withColumns(
            {
                "hour_start": F.col("window.start"),
                "month": month_start(utc_day("window.start")),
            }
        )
        .select(LOAD_VOLUME_SCHEMA.names)
    )

    def write_batch(batch: DataFrame) -> None:
        with staged(batch, table.spark) as updates:
            table.upsert(updates, ["hour_start"])

    return start_stream(
        hourly_metrics, write_batch, checkpoint_path, interval, "update"
    )


def start_silences(
    raw: DataFrame,
    path: str,
    checkpoint_path: str,
    longest_pause: timedelta = INACTIVITY_THRESHOLD,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a stream that tracks gaps longer than ``longest_pause`` between consecutive loads of an index.

    Such a gap cannot fit inside a tumbling window of length ``longest_pause``, so the state holds only the
    first and last load time per index and window. An out-of-order row can update those bounds, which
    shortens, splits or removes the gap it falls in.
    """
    spark = raw.sparkSession
    table = silences_table(spark, path, buckets)
    activity_table = open_bucketed_table(
        spark,
        f"{path}/_activity/periods",
        _ACTIVITY_SCHEMA,
        ["index_code", "period_start"],
        table.buckets,
    )
    threshold_micros = longest_pause // timedelta(microseconds=1)
    activity_windows = (
        raw.groupBy(
            "index_code", F.window("loaded_at", f"{threshold_micros} microseconds")
        )
        .agg(
            F.min("loaded_at").alias("first_load"),
            F.max("loaded_at").alias("last_load"),
        )
        .select(
            "index_code",
            F.col("window.start").alias("period_start"),
            "first_load",
            "last_load",
        )
    )

    def write_batch(batch: DataFrame) -> None:
        table.recover()
        with staged(table.with_bucket(batch), spark) as updates:
            activity_table.upsert(updates, ["index_code", "period_start"])
            affected_buckets = activity_table.partitions_of(updates)
            gaps = _find_load_gaps(
                null_safe_semi_join(
                    activity_table.read(affected_buckets), updates, ["index_code"]
                ),
                threshold_micros,
            )
            unchanged = null_safe_anti_join(
                table.read(affected_buckets), updates, ["index_code"]
            )
            table.rewrite(
                unchanged.unionByName(gaps.select(unchanged.columns)), affected_buckets
            )

    return start_stream(
        activity_windows, write_batch, checkpoint_path, interval, "update"
    )


def _find_load_gaps(activity: DataFrame, threshold_micros: int) -> DataFrame:
    index_window = Window.partitionBy("index_code").orderBy("period_start")
    gap_micros = F.unix_micros("silent_until") - F.unix_micros("silent_from")
    return (
        activity.withColumn("silent_from", F.lag("last_load").over(index_window))
        .withColumnRenamed("first_load", "silent_until")
        .filter(gap_micros > threshold_micros)
        .withColumn("silent_seconds", F.floor(gap_micros / 1_000_000))
    )
