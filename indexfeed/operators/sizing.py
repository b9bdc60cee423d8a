"""Choose the number of shuffle partitions from row counts.

Adaptive query execution sizes tasks by compressed bytes and never exceeds the session's shuffle partition count.
Holdings compress well, so each task would receive millions of rows, and more as the history grows.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

# A task can sort and group this many rows in a few hundred megabytes.
TASK_ROWS = 500_000


def estimate_task_count(*dfs: DataFrame) -> int | None:
    """Return the task count for the combined rows, or None if one suffices. Reads no columns from stored tables."""
    required_tasks = math.ceil(sum(df.count() for df in dfs) / TASK_ROWS)
    return (
        max(
            required_tasks,
            int(dfs[0].sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        if required_tasks > 1
        else None
    )


def repartition_if_needed(
    df: DataFrame, keys: Sequence[Column | str], tasks: int | None
) -> DataFrame:
    """Repartition by ``keys`` using the count from :func:`estimate_task_count`; no-op if ``tasks`` is None."""
    return df.repartition(tasks, *keys) if tasks else df
