"""Shared helpers for starting streaming queries and opening tables bucketed by index."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from indexfeed.sources.partitioned import PartitionedTable
from indexfeed.storage import Folder, scratch_scope

# Tables with few rows per index are hash-partitioned by index, so a batch covering a few indexes
# leaves most files unchanged. The number of write tasks per bucket scales with its size.
INDEX_BUCKETS = 16

# Process a backlog in micro-batches of about this size, so a restart reprocesses at most one of them.
MAX_BATCH_BYTES = 32 << 30


@dataclass(frozen=True)
class BucketedTable(PartitionedTable):
    """A table partitioned by ``bucket``, a hash of ``index_code``."""

    buckets: int = INDEX_BUCKETS

    def with_bucket(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "bucket", F.pmod(F.xxhash64("index_code"), F.lit(self.buckets)).cast("int")
        )


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream Parquet files as they are added to a folder. Each micro-batch contains at least one whole file."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def start_stream(
    stream: DataFrame,
    on_batch: Callable[[DataFrame], None],
    checkpoint_path: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``on_batch`` on each micro-batch, triggering every ``interval`` or with ``availableNow`` if unset."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}

    def process_batch(batch: DataFrame, _: int) -> None:
        with scratch_scope():
            on_batch(batch)

    return (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .trigger(**trigger)
        .start()
    )


def open_bucketed_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sort_by: Sequence[str],
    buckets: int | None = None,
) -> BucketedTable:
    """Open a bucketed table with the given schema, persisting the bucket count the first time it is specified.

    The count cannot change afterwards, since lookups for existing rows would go to the wrong buckets.
    """
    folder = Folder(spark, path)
    if folder.has("_buckets"):
        existing_buckets = int(folder.read_names("_buckets")[0])
    else:
        existing_buckets = (
            INDEX_BUCKETS if folder.exists() and folder.first_name("bucket=*") else None
        )
    if buckets and existing_buckets and buckets != existing_buckets:
        raise ValueError(f"{path} has {existing_buckets} buckets, not {buckets}")
    if buckets and not existing_buckets:
        folder.write_names("_buckets", [str(buckets)])
    bucket_field = StructField("bucket", IntegerType())
    table_schema = StructType([*schema, bucket_field])
    return BucketedTable(
        spark,
        path,
        table_schema,
        [bucket_field.name],
        sort_by,
        buckets or existing_buckets or INDEX_BUCKETS,
    )
