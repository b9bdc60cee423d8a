"""DataFrame helpers shared by the corpus operators."""

import gc
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from indexfeed.storage import materialize

# ``monotonically_increasing_id`` stores the per-partition row index in this many low bits, and the partition id above.
_ROW_INDEX_BITS = 33


def unique_column_name(df: DataFrame, wanted: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{wanted}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Add struct fields as top-level columns, overwriting existing columns with the same names."""
    struct_col = unique_column_name(df, "fields")
    return (
        df.withColumn(struct_col, struct)
        .withColumns({name: F.col(struct_col)[name] for name in names})
        .drop(struct_col)
    )


def left_join_lookup(df: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` column and add its other columns, which are null for unmatched rows.

    Skewed keys are left to adaptive query execution, which splits them across tasks.
    """
    value_cols = [name for name in lookup_df.columns if name != "key"]
    key_col = unique_column_name(df, "key")
    struct_col = unique_column_name(df, "found")
    packed = lookup_df.select(
        F.col("key").alias(key_col), F.struct(*value_cols).alias(struct_col)
    )
    joined = df.withColumn(key_col, key).join(packed, key_col, "left")
    return with_struct_fields(joined, F.col(struct_col), value_cols).drop(
        key_col, struct_col
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize the result of an expensive step and free its shuffle files before the next step starts."""
    materialized = materialize(df)
    free_shuffle_files(df.sparkSession)
    return materialized


def free_shuffle_files(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection to clean up unused shuffle files.

    Spark deletes shuffle files only when their handle is garbage collected, which by default can take 30 minutes.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def estimate_group_count(spark: SparkSession, total: int, per_group: int) -> int:
    """Return the number of groups of about ``per_group`` needed to cover ``total``, with at least one per core."""
    return max(-(-total // per_group), spark.sparkContext.defaultParallelism)


def with_running_total(
    df: DataFrame, order_by: Sequence[str], weight_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``weight_col`` over all preceding rows, and ``total``, its sum over all rows.

    Rows are range-partitioned and materialized to keep the boundaries stable. Each partition then computes its
    running sum in its own task, starting from a single offset: the total of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id())
    )
    partition_sums = dict(partitioned.groupBy("range").agg(F.sum(weight_col)).collect())
    offsets = [0]
    for partition_id in range(max(partition_sums, default=0) + 1):
        offsets.append(offsets[-1] + (partition_sums.get(partition_id) or 0))
    preceding_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = long_array_literal(offsets)[F.col("range")] + F.coalesce(
        F.sum(weight_col).over(preceding_window), F.lit(0)
    )
    return partitioned.withColumns(
        {"before": running_total, "total": F.lit(offsets[-1]).cast("long")}
    ).drop("range")


def add_row_index(
    df: DataFrame, order_by: Sequence[Column], index_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with a consecutive zero-based ``index_col`` ordered by ``order_by``, and the row count.

    Rows are range-partitioned, sorted and materialized so their local indices are stable; one count per partition is
    collected. Ties are broken by source partition id, so a skewed sort key spreads across several partitions.
    """
    source_partition_col = unique_column_name(df, "origin")
    order_by = [*order_by, F.col(source_partition_col)]
    partitioned = (
        df.withColumn(source_partition_col, F.spark_partition_id())
        .repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
    )
    materialized = materialize(
        partitioned.drop(source_partition_col).withColumn(
            index_col, F.monotonically_increasing_id()
        )
    )
    partition_id = F.shiftright(index_col, _ROW_INDEX_BITS).cast("int")
    counts = dict(materialized.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (counts.get(i, 0) for i in range(max(counts, default=0) + 1)), initial=0
        )
    )
    return (
        materialized.withColumn(
            index_col,
            long_array_literal(offsets)[partition_id]
            + F.col(index_col) % (1 << _ROW_INDEX_BITS),
        ),
        offsets[-1],
    )


def long_array_literal(values: Sequence[int]) -> Column:
    """Build a constant ``array<long>`` column in a single call, regardless of its length."""
    return F.from_json(F.lit(str([int(value) for value in values])), "array<long>")
