"""Per-holding serving tables: statistics, latest positions and weight changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

from indexfeed.feed import DEFAULT_FEED, FeedSpec
from indexfeed.functions import gap_days, value_change
from indexfeed.operators.holdings import (
    select_preferred_positions,
    get_latest_positions,
    observations,
    positions,
    usable_observations,
    with_still_held,
)
from indexfeed.operators.joins import (
    lookup_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from indexfeed.operators.sizing import estimate_task_count
from indexfeed.operators.snapshots import with_previous_position
from indexfeed.operators.statistics import compute_key_stats
from indexfeed.schemas import POSITION_KEYS, SERIES_KEYS, build_schema
from indexfeed.sources.partitioned import PartitionedTable
from indexfeed.storage import staged
from indexfeed.streaming.runner import BucketedTable, open_bucketed_table, start_stream

SERIES_STATS_SCHEMA = build_schema(
    index_code=StringType(),
    symbol=StringType(),
    obs_count=LongType(),
    quantity_sum=LongType(),
    quantity_max=LongType(),
    quantity_min=LongType(),
    last_date=DateType(),
)

CURRENT_POSITIONS_SCHEMA = build_schema(
    index_code=StringType(),
    symbol=StringType(),
    snapshot_date=DateType(),
    weight_pct=DoubleType(),
    quantity=LongType(),
    loaded_at=TimestampType(),
    still_held=BooleanType(),
)

WEIGHT_CHANGES_SCHEMA = build_schema(
    index_code=StringType(),
    symbol=StringType(),
    snapshot_date=DateType(),
    weight_pct=DoubleType(),
    prev_date=DateType(),
    prev_weight_pct=DoubleType(),
    weight_change=DoubleType(),
    gap_days=IntegerType(),
    loaded_at=TimestampType(),
)


def series_stats_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> BucketedTable:
    return open_bucketed_table(spark, path, SERIES_STATS_SCHEMA, SERIES_KEYS, buckets)


def current_positions_table(
    spark: SparkSession, path: str, buckets: int | None = None
) -> BucketedTable:
    return open_bucketed_table(
        spark, path, CURRENT_POSITIONS_SCHEMA, SERIES_KEYS, buckets
    )


def weight_changes_table(spark: SparkSession, path: str) -> PartitionedTable:
    return PartitionedTable(
        spark,
        path,
        WEIGHT_CHANGES_SCHEMA,
        ["snapshot_date"],
        sort_by=["symbol", "index_code"],
    )


def start_series_stats(
    raw: DataFrame,
    path: str,
    checkpoint_path: str,
    spec: FeedSpec = DEFAULT_FEED,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a stream that maintains all-time quantity statistics and the latest date for each series.

    The state store holds one small row per series and emits only updated aggregates. These are
    upserted into the table, so a replayed batch is not double-counted.
    """
    table = series_stats_table(raw.sparkSession, path, buckets)
    stats = compute_key_stats(
        observations(raw, spec),
        SERIES_KEYS,
        "quantity",
        last_date=F.max("snapshot_date"),
    )

    def write_batch(batch: DataFrame) -> None:
        with staged(table.with_bucket(batch), table.spark) as updates:
            table.upsert(updates, SERIES_KEYS)

    return start_stream(stats, write_batch, checkpoint_path, interval, "update")


def start_current_positions(
    raw: DataFrame,
    path: str,
    checkpoint_path: str,
    spec: FeedSpec = DEFAULT_FEED,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a stream that tracks each series' latest position and whether it is in its index's latest snapshot.

    Late rows for older dates have no effect, while a newer load of the same date replaces the position.
    """
    table = current_positions_table(raw.sparkSession, path, buckets)

    def write_batch(batch: DataFrame) -> None:
        with staged(
            get_latest_positions(usable_observations(batch, spec)), table.spark
        ) as updates:
            _upsert_current_positions(table, updates)

    return start_stream(raw, write_batch, checkpoint_path, interval)


def start_weight_changes(
    raw: DataFrame,
    path: str,
    checkpoint_path: str,
    spec: FeedSpec = DEFAULT_FEED,
    interval: str | None = None,
    buckets: int | None = None,
) -> StreamingQuery:
    """Start a stream that maintains each position's weight change, recomputing it for late or revised data.

    Each series is recomputed only from its earliest date in the batch onward. An on-time batch reads no
    existing date partitions: its previous values come from an auxiliary table of latest positions.
    """
    table = weight_changes_table(raw.sparkSession, path)
    latest_table = current_positions_table(
        raw.sparkSession, f"{path}/_latest/positions", buckets
    )

    def write_batch(batch: DataFrame) -> None:
        table.recover()
        latest_table.recover()
        with staged(positions(batch, spec=spec), table.spark) as updates:
            batch_dates = table.partitions_of(updates)
            if batch_dates:
                with staged(
                    _get_changed_rows(table, latest_table, updates, min(batch_dates))
                ) as changed_rows:
                    table.upsert(changed_rows, POSITION_KEYS)
                _upsert_current_positions(latest_table, updates)

    return start_stream(raw, write_batch, checkpoint_path, interval)


def _upsert_current_positions(table: BucketedTable, updates: DataFrame) -> None:
    """Idempotently merge ``updates`` into the table, keeping the latest position for each series.

    Only the indexes in ``updates`` are recomputed. Other rows in the same buckets are copied unchanged.
    """
    table.recover()
    affected_buckets = table.partitions_of(table.with_bucket(updates))
    existing = table.read(affected_buckets)
    affected_indexes = updates.select("index_code").distinct()
    latest_positions = get_latest_positions(
        null_safe_semi_join(existing, affected_indexes, ["index_code"])
        .select(updates.columns)
        .unionByName(updates)
    )
    unchanged = null_safe_anti_join(existing, affected_indexes, ["index_code"])
    table.rewrite(
        unchanged.unionByName(table.with_bucket(with_still_held(latest_positions))),
        affected_buckets,
    )


def _read_partitions_since(table: PartitionedTable, earliest: str) -> DataFrame:
    return table.read({day for day in table.partitions() if day >= earliest})


def _stored_since(
    table: PartitionedTable, touched: DataFrame, earliest: str
) -> DataFrame:
    """Read each series in ``touched`` from its ``since`` date onward, pruning partitions before ``earliest``."""
    return lookup_join(
        _read_partitions_since(table, earliest), touched, SERIES_KEYS
    ).filter(F.col("snapshot_date") >= F.col("since"))


def _get_changed_rows(
    table: PartitionedTable,
    latest_table: PartitionedTable,
    updates: DataFrame,
    earliest: str,
) -> DataFrame:
    """Return the rows to insert or update for ``updates``, which must have no dates before ``earliest``."""
    affected_series = updates.groupBy(*SERIES_KEYS).agg(
        F.min("snapshot_date").alias("since")
    )
    existing = _stored_since(table, affected_series, earliest)
    # Seed each series with its last position before `since`. This comes from the prev_* columns of its
    # first existing row on or after that date or, if there is none, from its latest position.
    prev_positions = existing.select(
        *SERIES_KEYS, "prev_date", "prev_weight_pct", "since"
    ).toDF(*POSITION_KEYS, "weight_pct", "since")
    latest_positions = (
        latest_table.read()
        .join(affected_series, SERIES_KEYS)
        .select(prev_positions.columns)
    )
    seed_rows = (
        prev_positions.union(latest_positions)
        .filter(F.col("snapshot_date") < F.col("since"))
        .drop("since")
    )

    columns = [*POSITION_KEYS, "weight_pct", "loaded_at"]
    candidates = (
        updates.select(columns)
        .union(existing.select(columns))
        .unionByName(seed_rows, allowMissingColumns=True)
    )
    # Each series has only a few candidates per date, so deduplication and the window can share one shuffle.
    num_partitions = estimate_task_count(
        updates, _read_partitions_since(table, earliest)
    )
    by_series = (
        candidates.repartition(num_partitions, *SERIES_KEYS)
        if num_partitions
        else candidates.repartition(*SERIES_KEYS)
    )
    recomputed = (
        with_previous_position(select_preferred_positions(by_series, carry=()))
        # Drop the seed rows, which are the only ones with a null loaded_at.
        .filter(F.col("loaded_at").isNotNull())
        .withColumnRenamed("seen_before", "prev_date")
        .withColumns(
            {
                "weight_change": value_change(
                    F.col("weight_pct"), F.col("prev_weight_pct")
                ),
                "gap_days": gap_days("snapshot_date", "prev_date"),
            }
        )
    )
    return null_safe_anti_join(recomputed, existing, WEIGHT_CHANGES_SCHEMA.names)
