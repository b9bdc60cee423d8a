"""Join helpers that keep tasks balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Target number of left rows per block. Each block is joined to all right rows with the same key.
PAIR_BLOCK_ROWS = 1_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, allowing Spark to split hot keys across tasks.

    No broadcast hint is used: Spark broadcasts ``lookup_df`` automatically if it is below the size
    threshold. Above it, adaptive query execution (AQE) splits skewed partitions, but only if the
    inputs are shuffled solely for the join and no downstream operator relies on its partitioning.
    Joining an aggregate back to its source rows violates both conditions. Adding a hash of the key
    as an extra join column restores them, since no other operator is partitioned by it.
    """
    key_hash = F.xxhash64(*keys)
    joined_df = df.withColumn("_key_hash", key_hash).join(
        lookup_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined_df.drop("_key_hash")


def block_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    spread_by: str,
    block_rows: int = PAIR_BLOCK_ROWS,
) -> DataFrame:
    """Perform a salted inner join for keys that may have many rows on both sides.

    Such keys are small in bytes but expensive to join, so AQE does not detect the skew. Left rows are
    salted into blocks by hashing ``spread_by``, and right rows are replicated to each block of their key.
    The join strategy and partition count are fixed so that Spark does not coalesce or broadcast the blocks.
    """
    block_counts_df = left_df.groupBy(key).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    salted_df = lookup_join(left_df, block_counts_df, [key]).withColumn(
        "_block", F.pmod(F.xxhash64(spread_by), "_blocks")
    )
    replicated_df = lookup_join(right_df, block_counts_df, [key]).withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    )
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = (
        salted_df.drop("_blocks")
        .repartition(num_partitions, key, "_block")
        .hint("merge")
    )
    return partitioned_df.join(replicated_df.drop("_blocks"), [key, "_block"]).drop(
        "_block"
    )


def null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def null_safe_semi_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the left rows with a matching key in ``right_df``, treating nulls as equal."""
    return null_safe_join(left_df, right_df.select(*keys), keys, "left_semi")


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the left rows with no matching key in ``right_df``, treating nulls as equal."""
    return null_safe_join(left_df, right_df.select(*keys), keys, "left_anti")
