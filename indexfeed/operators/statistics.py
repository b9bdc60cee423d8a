"""Compute per-key count, sum, max and min statistics and join them back to the source rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.functions import wide_sum
from indexfeed.operators.joins import null_safe_join
from indexfeed.operators.skew import MAX_GROUP_ROWS, filter_skewed_groups
from indexfeed.operators.slices import Total


def build_stat_aggregates(value_col: str) -> dict[str, Column]:
    """Build unaliased count, sum, max and min aggregates that can also be used over a window.

    Apply :func:`cast_sum_to_bigint` to the aggregated DataFrame.
    """
    return {
        "obs_count": F.count("*"),
        f"{value_col}_sum": wide_sum(F.col(value_col)),
        f"{value_col}_max": F.max(value_col),
        f"{value_col}_min": F.min(value_col),
    }


def build_stat_totals(value_col: str) -> dict[str, Total]:
    """Pair each aggregate from :func:`build_stat_aggregates` with the function that merges its partial results."""
    merge_funcs = {
        "obs_count": F.sum,
        f"{value_col}_sum": F.sum,
        f"{value_col}_max": F.max,
        f"{value_col}_min": F.min,
    }
    return {
        name: Total(aggregate, merge_funcs[name])
        for name, aggregate in build_stat_aggregates(value_col).items()
    }


def cast_sum_to_bigint(df: DataFrame, value_col: str) -> DataFrame:
    """Cast the sum from :func:`build_stat_aggregates` to bigint, or null on overflow."""
    return df.withColumn(
        f"{value_col}_sum", F.col(f"{value_col}_sum").try_cast("bigint")
    )


def compute_key_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, **extra_aggs: Column
) -> DataFrame:
    """Return one row per key with ``obs_count`` and the sum, max and min of an integer column.

    ``obs_count`` includes rows with a null value. ``extra_aggs`` adds further named aggregates.
    """
    aggregates = [
        column.alias(name)
        for name, column in {**build_stat_aggregates(value_col), **extra_aggs}.items()
    ]
    return cast_sum_to_bigint(df.groupBy(*keys).agg(*aggregates), value_col)


def attach_stats(
    df: DataFrame,
    stats: DataFrame,
    keys: Sequence[str],
    *,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Left-join the result of :func:`compute_key_stats` to its source rows. Null keys never match.

    Skewed keys are salted in proportion to their row count in ``stats``: their rows are distributed
    across several salt buckets, and their statistics are replicated to each bucket.
    """
    skewed_keys = filter_skewed_groups(stats, keys, "obs_count", max_rows)
    salts_per_key = F.broadcast(
        skewed_keys.select(*keys, F.ceil(F.col("obs_count") / max_rows).alias("_salts"))
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    salted = null_safe_join(df, salts_per_key, keys, "left").withColumn(
        "_salt", F.spark_partition_id() % salt_count
    )
    replicated_stats = null_safe_join(stats, salts_per_key, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated_stats.drop("_salts"), [*keys, "_salt"], "left")
        .drop("_salt")
    )
