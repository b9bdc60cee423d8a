"""Cluster documents along a Hilbert curve over their metadata so that a filter on any dimension skips most shards."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.llm.frames import add_row_index, with_running_total, unique_column_name
from indexfeed.llm.texts import encode_utf8
from indexfeed.storage import materialize, scratch_scope


def assign_shards(
    docs: DataFrame, dimensions: Mapping[str, Column], num_shards: int, bits: int = 6
) -> DataFrame:
    """Add ``curve`` (the Hilbert index), ``shard`` and ``slot`` (the contiguous, zero-based position in the shard).

    Each dimension, of any sortable type, is split into ``2 ** bits`` quantile bins based on exact counts. Rows
    are sorted by the Hilbert index of their bins and split into ranges whose sizes differ by at most one; some
    shards are empty if there are fewer rows than shards. Nulls go in a dimension's lowest bin. Ties are broken by
    ``doc_id`` (nulls first), then by text hash. Duplicate rows get consecutive positions. A skewed bin or heavily
    duplicated row is spread across tasks and shards like any other range of the curve.

    Rows are shuffled once and materialized in curve order, so writing them needs no further shuffle.
    A very long text still counts as one row. Empty input gives empty output, and existing columns with the output
    names are overwritten.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) <= 62:
        raise ValueError(
            "there must be a shard, and between 1 and 62 bits over all dimensions"
        )
    dim_cols = list(dimensions.values())
    num_dims = len(dim_cols)
    with scratch_scope():
        dim_values = materialize(
            docs.select(*(col.alias(f"d{axis}") for axis, col in enumerate(dim_cols)))
        )
        bin_cols = [
            _find_bin(col, _compute_quantile_bins(dim_values, f"d{axis}", bits)).cast(
                "long"
            )
            for axis, col in enumerate(dim_cols)
        ]

    def compute_curve_index(coordinates: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(
                coordinates.flatten().to_numpy().reshape(-1, num_dims).T, bits
            )
        )

    curve_col = unique_column_name(docs, "curve")
    rank_col = unique_column_name(docs, "rank")
    indexed = docs.withColumn(
        curve_col, F.arrow_udf(compute_curve_index, "long")(F.array(*bin_cols))
    )
    ranked, num_rows = add_row_index(
        indexed,
        [F.col(curve_col), F.col("doc_id"), F.xxhash64(encode_utf8()), *dim_cols],
        rank_col,
    )
    shard_expr = f"{rank_col} * {num_shards} div {max(num_rows, 1)}"
    first_rank = F.expr(
        f"(({shard_expr}) * {num_rows} + {num_shards - 1}) div {num_shards}"
    )
    output_cols = {
        "curve": F.col(curve_col),
        "shard": F.expr(shard_expr).cast("int"),
        "slot": F.col(rank_col) - first_rank,
    }
    return ranked.withColumns(output_cols).drop(curve_col, rank_col)


def sort_by_curve_index(sharded_docs: DataFrame) -> DataFrame:
    """Sort rows within each partition. Partitions from :func:`assign_shards` are contiguous ranges of the curve."""
    return sharded_docs.sortWithinPartitions("shard", "slot")


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard. A large shard is written by multiple tasks."""
    sort_by_curve_index(sharded_docs).write.partitionBy("shard").parquet(path)


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Compute each point's Hilbert index following Skilling (2004). ``coordinates`` has one row per axis."""
    axes = coordinates.astype(np.int64)
    for bit in (1 << level for level in range(bits - 1, 0, -1)):
        for axis in axes:
            should_invert = (axis & bit) > 0
            swap_mask = np.where(should_invert, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(should_invert, bit - 1, swap_mask)
            axis ^= swap_mask
    np.bitwise_xor.accumulate(axes, axis=0, out=axes)
    gray_code_mask = np.zeros(axes.shape[1], np.int64)
    for level in range(1, bits):
        gray_code_mask ^= (axes[-1] >> level & 1) * ((1 << level) - 1)
    index = np.zeros(axes.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (axis ^ gray_code_mask) >> level & 1
    return index


def _compute_quantile_bins(
    df: DataFrame, col_name: str, bits: int
) -> list[tuple[int, object]]:
    """Return each bin's index and lower bound. A value is assigned to the bin containing the midpoint of its rows."""
    counts = (
        df.groupBy(F.col(col_name).alias("value"))
        .agg(F.count("*").alias("rows"))
        .filter("value IS NOT NULL")
    )
    bin_idx = F.expr(f"(2 * before + rows) * {1 << bits} div (2 * total)")
    lower_bounds = (
        with_running_total(counts, ["value"], "rows")
        .groupBy(bin_idx.alias("cell"))
        .agg(F.min("value").alias("lowest"))
    )
    return sorted(lower_bounds.collect()) or [(0, None)]


def _find_bin(value: Column, bins: list[tuple[int, object]]) -> Column:
    """Build a binary search as nested ``when`` expressions. Nulls fail every comparison and go in the first bin."""
    if len(bins) == 1:
        return F.lit(bins[0][0])
    mid = len(bins) // 2
    upper = _find_bin(value, bins[mid:])
    lower = _find_bin(value, bins[:mid])
    return F.when(value >= F.lit(bins[mid][1]), upper).otherwise(lower)
