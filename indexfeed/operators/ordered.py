"""Skew-aware window operators for lags, ranks, running sums and group totals.

A window function processes each group in a single task. These operators first check for skewed groups
(see :mod:`indexfeed.operators.skew`) and use a regular window if there are none. Skewed groups are
range-partitioned into consecutive slices; the window runs per slice, and the last row of each slice
supplies the carry-over values for later slices.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from indexfeed.operators.joins import (
    lookup_join,
    null_safe_join,
    null_safe_semi_join,
    null_safe_anti_join,
)
from indexfeed.operators.skew import (
    MAX_GROUP_ROWS,
    find_skewed_groups,
    estimate_skewed_row_count,
)
from indexfeed.storage import materialize

Order = Sequence[Column | str]

# Maximum slice count; beyond it, slices get larger. Together with the limit on skewed groups, this
# bounds the size of every table broadcast in this module.
MAX_SLICES = 50_000


@dataclass(frozen=True)
class _SlicedWindowSpec:
    """Definition of window columns that can be computed per slice and then merged.

    Attributes:
        within: Builds the output columns over an ordered window of rows.
        across: Builds each column's carry-over from earlier slices, over a window of the slices' last rows.
            Those rows hold their slice-local results in the ``_local`` struct.
        mend: Merges a row's slice-local value with the carry-over to produce its final value.
    """

    within: Callable[[WindowSpec], dict[str, Column]]
    across: Callable[[WindowSpec], dict[str, Column]]
    mend: Callable[[Column, Column], Column]


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    columns: Mapping[str, str],
    *,
    totals: Mapping[str, Column] | None = None,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add values from the previous row in each group, or null for the first row.

    Args:
        columns: Mapping of each output column to the source column to lag.
        totals: Group-level aggregates to add in the same shuffle.
    """

    def build_lags(window: WindowSpec) -> dict[str, Column]:
        return {
            target: F.lag(source).over(window) for target, source in columns.items()
        }

    lag_spec = _SlicedWindowSpec(
        build_lags,
        build_lags,
        lambda local, carry: F.when(F.col("_opens"), carry).otherwise(local),
    )
    return _apply_window_by_group(
        df, keys, order_by, lag_spec, totals or {}, df, max_rows
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    sums: Mapping[str, Column],
    *,
    totals: Mapping[str, Column] | None = None,
    sized_like: DataFrame | None = None,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add running sums of non-null expressions within each group, including the current row.

    Args:
        order_by: Sort order, which must have no ties within a group.
        totals: Group-level aggregates to add as well.
        sized_like: DataFrame to use for skew detection if ``df`` is expensive to compute twice. It must
            have the same keys and groups at least as large.
    """

    def build_local_sums(row_window: WindowSpec) -> dict[str, Column]:
        cumulative_window = row_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            name: F.sum(value).over(cumulative_window) for name, value in sums.items()
        }

    def build_slice_offsets(slice_window: WindowSpec) -> dict[str, Column]:
        preceding_window = slice_window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: F.sum(F.col("_local")[name]).over(preceding_window) for name in sums
        }

    sum_spec = _SlicedWindowSpec(
        build_local_sums,
        build_slice_offsets,
        lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )
    return _apply_window_by_group(
        df,
        keys,
        order_by,
        sum_spec,
        totals or {},
        df if sized_like is None else sized_like,
        max_rows,
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], order_by: Order, rank_column: str, **options
) -> DataFrame:
    """Add a 1-based bigint row number within each group. Accepts the options of :func:`with_running_sums`."""
    return with_running_sums(df, keys, order_by, {rank_column: F.lit(1)}, **options)


def with_totals(
    df: DataFrame,
    keys: Sequence[str],
    totals: Mapping[str, Column],
    *,
    sized_like: DataFrame | None = None,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add group-level aggregates to each row, using a join instead of a window if any group is skewed."""
    if not estimate_skewed_row_count(
        df if sized_like is None else sized_like, keys, max_rows
    ):
        return df.withColumns(
            {
                name: total.over(Window.partitionBy(*keys))
                for name, total in totals.items()
            }
        )
    keyed_df = df.withColumn("_group", F.struct(*keys))
    return lookup_join(
        keyed_df, keyed_df.groupBy("_group").agg(*_alias_columns(totals)), ["_group"]
    ).drop("_group")


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    For ``n`` below 1,000, Spark limits each group to ``n`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, rank).filter(F.col(rank_column) <= n)


def _apply_window_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    spec: _SlicedWindowSpec,
    totals: Mapping[str, Column],
    sizing_df: DataFrame,
    max_rows: int,
) -> DataFrame:
    """Apply a sliced window to the groups that are skewed in ``sizing_df`` and a regular window to the rest."""
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = spec.within(window) | {
        name: total.over(unbounded_window) for name, total in totals.items()
    }
    skewed_row_count = estimate_skewed_row_count(sizing_df, keys, max_rows)
    if not skewed_row_count:
        return df.withColumns(window_columns)
    skewed_keys_df = F.broadcast(
        materialize(find_skewed_groups(sizing_df, keys, max_rows))
    )
    sliced_df = _range_partition(
        null_safe_semi_join(df, skewed_keys_df, keys),
        keys,
        order_by,
        min(math.ceil(skewed_row_count / max_rows), MAX_SLICES),
    )
    non_skewed_df = null_safe_anti_join(df, skewed_keys_df, keys).withColumns(
        window_columns
    )
    return non_skewed_df.unionByName(
        _apply_window_by_slice(sliced_df, keys, order_by, spec, totals).select(
            non_skewed_df.columns
        )
    )


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: Order, num_slices: int
) -> DataFrame:
    """Range-partition rows into one slice per task, recording the slice ID in ``_slice``.

    Exact duplicates tie on every column, so the input partition ID is the tiebreaker. Unlike a random
    number, it is stable across task retries. Duplicates also compress so well that AQE would coalesce
    their slices again without the explicit repartition by ID.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_slices, *keys, *order_by, "_origin")
        .withColumn("_slice", F.spark_partition_id())
        .drop("_origin")
        .repartitionById(num_slices, "_slice")
    )


def _apply_window_by_slice(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    spec: _SlicedWindowSpec,
    totals: Mapping[str, Column],
) -> DataFrame:
    """Evaluate the window within each slice, then merge in the carry-over values from earlier slices."""
    slice_keys = [*keys, "_slice"]
    local_window = Window.partitionBy(*slice_keys).orderBy(*order_by)
    local_columns = spec.within(local_window)
    boundary_flags = {
        "_opens": F.lag("_slice").over(local_window).isNull(),
        "_closes": F.lead("_slice").over(local_window).isNull(),
    }
    # Range boundaries are sampled, so materialize the slices to keep them consistent across the steps below.
    windowed_df = materialize(
        sliced_df.withColumns(
            {"_local": F.struct(*_alias_columns(local_columns)), **boundary_flags}
        )
    )

    carry_struct = F.struct(
        *_alias_columns(spec.across(Window.partitionBy(*keys).orderBy("_slice")))
    )
    carry_df = windowed_df.filter("_closes").select(
        *slice_keys, carry_struct.alias("_carried")
    )
    if totals:
        carry_df = null_safe_join(
            carry_df,
            windowed_df.groupBy(*keys).agg(*_alias_columns(totals)),
            keys,
            "inner",
        )
    merged_columns = {
        name: spec.mend(F.col("_local")[name], F.col("_carried")[name])
        for name in local_columns
    }
    return null_safe_join(
        windowed_df, F.broadcast(carry_df), slice_keys, "inner"
    ).withColumns(merged_columns)


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
