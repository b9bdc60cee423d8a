"""Detect skewed groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Groups with more rows than this are considered skewed.
MAX_GROUP_ROWS = 500_000

# Caps the list of skewed groups so that it can be broadcast. Any group beyond the cap is treated as
# non-skewed, which gives the same results, and holds less than 1 / MAX_SKEWED_GROUPS of all rows.
MAX_SKEWED_GROUPS = 20_000

# Expected sample size for a group at the skew threshold, which estimates its size to within about 10%.
_SAMPLED_ROWS = 100


def filter_skewed_groups(
    groups_df: DataFrame,
    keys: Sequence[str],
    size_column: str,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Filter a table with one row per group to the largest groups whose ``size_column`` exceeds ``max_rows``."""
    return (
        groups_df.filter(F.col(size_column) > max_rows)
        .orderBy(F.desc(size_column), *keys)
        .limit(MAX_SKEWED_GROUPS)
    )


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return the keys of skewed groups with their estimated row counts in ``_rows``.

    Only the key columns are read, and only a small sample is shuffled. Sampling affects how rows
    are partitioned, never which rows appear in a result.
    """
    fraction = min(_SAMPLED_ROWS / max_rows, 1.0)
    sample_df = df.select(*keys).sample(fraction, seed=0)
    return filter_skewed_groups(
        sample_df.groupBy(*keys).agg((F.count("*") / fraction).alias("_rows")),
        keys,
        "_rows",
        max_rows,
    )


def estimate_skewed_row_count(
    df: DataFrame, keys: Sequence[str], max_rows: int = MAX_GROUP_ROWS
) -> int:
    """Estimate the total number of rows in skewed groups, or return 0 if there are none."""
    return round(
        find_skewed_groups(df, keys, max_rows).agg(F.sum("_rows")).collect()[0][0] or 0
    )
