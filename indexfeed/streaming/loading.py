"""Streaming ingestion: convert files as they land and deduplicate raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from indexfeed.feed import DEFAULT_FEED, FeedSpec
from indexfeed.operators import sizing
from indexfeed.operators.joins import null_safe_join, null_safe_anti_join
from indexfeed.operators.skew import estimate_skewed_row_count
from indexfeed.plans.ingest import ingest
from indexfeed.schemas import LINE_FIELDS, RAW_SCHEMA, SNAPSHOT_KEYS
from indexfeed.sources.partitioned import PartitionedTable
from indexfeed.streaming.runner import start_stream

DISTINCT_LINES_SCHEMA = StructType(
    [RAW_SCHEMA[name] for name in [*SNAPSHOT_KEYS, *LINE_FIELDS]]
)


def start_ingest(
    deliveries: DataFrame,
    archive_path: str,
    raw_path: str,
    checkpoint_path: str,
    spec: FeedSpec = DEFAULT_FEED,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that runs the batch ingest on each micro-batch of deliveries.

    The raw table's ledger prevents an out-of-order delivery from overwriting a newer one, and
    records rejected file names (see :func:`indexfeed.plans.ingest.read_rejected_files`).
    """

    def ingest_batch(batch: DataFrame) -> None:
        ingest(batch.sparkSession, batch, archive_path, raw_path, spec)

    return start_stream(deliveries, ingest_batch, checkpoint_path, interval)


def distinct_lines_table(spark: SparkSession, path: str) -> PartitionedTable:
    partition_cols = ["snapshot_date"]
    return PartitionedTable(
        spark,
        path,
        DISTINCT_LINES_SCHEMA,
        partition_cols,
        sort_by=["index_code", "code"],
        never_null=partition_cols,
    )


def start_distinct_lines(
    raw: DataFrame, path: str, checkpoint_path: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that appends raw lines, deduplicated regardless of file name or arrival time.

    Duplicates can arrive arbitrarily late, so ``dropDuplicates`` would hold the full history in the state store.
    Instead, each batch is compared with the matching date partitions of the target table. A large batch uses one
    shuffle for both the comparison and the write, unless it is so skewed by duplicates that they are best dropped first.
    """
    dedup_keys = DISTINCT_LINES_SCHEMA.names

    def append_new_lines(batch: DataFrame) -> None:
        table = distinct_lines_table(batch.sparkSession, path)
        existing = table.read(table.partitions_of(batch))
        num_partitions = sizing.estimate_task_count(batch, existing)
        if num_partitions and not estimate_skewed_row_count(
            batch, [*SNAPSHOT_KEYS, "code"]
        ):
            table.append(
                _get_new_lines_by_day(
                    batch.select(dedup_keys), existing, num_partitions
                ),
                gathered=True,
            )
        else:
            table.append(
                null_safe_anti_join(
                    batch.select(dedup_keys).distinct(), existing, dedup_keys
                )
            )

    return start_stream(raw, append_new_lines, checkpoint_path, interval)


def _get_new_lines_by_day(
    lines: DataFrame, existing: DataFrame, tasks: int
) -> DataFrame:
    """Return the distinct lines not in ``existing``, with each date in as few partitions as its size allows."""
    combined = lines.withColumn("_stored", F.lit(False)).unionByName(
        existing.withColumn("_stored", F.lit(True))
    )
    salt_counts = combined.groupBy("snapshot_date").agg(
        F.ceil(F.count("*") / sizing.TASK_ROWS).alias("_parts")
    )
    with_salt_counts = null_safe_join(
        combined, F.broadcast(salt_counts), ["snapshot_date"], "inner"
    )
    salted = with_salt_counts.select(
        *combined.columns, F.pmod(F.xxhash64(*lines.columns), "_parts").alias("_part")
    )
    grouped = salted.repartition(tasks, "snapshot_date", "_part").groupBy(
        *lines.columns, "_part"
    )
    return (
        grouped.agg(F.bool_or("_stored").alias("_stored"))
        .filter(~F.col("_stored"))
        .select(lines.columns)
    )
