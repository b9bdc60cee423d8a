"""Approximate aggregations using mergeable sketches, where exact results would shuffle every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexfeed.functions import month_start
from indexfeed.operators.snapshots import compute_weight_change, with_previous_position
from indexfeed.schemas import SERIES_KEYS

# A theta sketch keeps the 2^14 smallest hashes: exact below that count, 0.8% standard error above.
SKETCH_SIZE_LOG2 = 14

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def estimate_distinct_counts(observations: DataFrame) -> DataFrame:
    """Estimate distinct ticker, index and series counts per ``day``, per ``month`` and over ``all`` dated rows.

    Daily sketches are built once and then rolled up. A merged sketch depends only on the set of
    values, so duplicates and row order do not affect the estimates.
    """
    keys_by_metric = {
        "symbol_count": ["symbol"],
        "index_count": ["index_code"],
        "series_count": SERIES_KEYS,
    }
    daily_sketches = (
        observations.filter(F.col("snapshot_date").isNotNull())
        .groupBy("snapshot_date")
        .agg(
            F.count("*").alias("obs_count"),
            *(
                F.theta_sketch_agg(F.xxhash64(*keys), SKETCH_SIZE_LOG2).alias(name)
                for name, keys in keys_by_metric.items()
            ),
        )
    )
    level = (
        F.when(F.col("snapshot_date").isNotNull(), "day")
        .when(F.col("month").isNotNull(), "month")
        .otherwise("all")
    )
    return (
        daily_sketches.withColumn("month", month_start("snapshot_date"))
        .rollup("month", "snapshot_date")
        .agg(
            F.sum("obs_count").alias("obs_count"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, SKETCH_SIZE_LOG2)
                ).alias(name)
                for name in keys_by_metric
            ),
        )
        .filter(F.col("obs_count") > 0)
        .withColumns(
            {"row_level": level, "period_start": F.coalesce("snapshot_date", "month")}
        )
        .select("row_level", "period_start", "obs_count", *keys_by_metric)
    )


def estimate_change_quantiles(positions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of absolute weight changes, for setting alert thresholds.

    Returns one row per index, plus an overall row with a null ``index_code``.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    changes = (
        with_previous_position(positions)
        .select("index_code", F.abs(compute_weight_change()).alias("change"))
        .dropna()
    )
    return (
        changes.rollup("index_code")
        .agg(
            F.count("*").alias("change_count"),
            F.max("change").alias("max_change"),
            F.percentile_approx(
                "change", list(quantiles.values()), PERCENTILE_ACCURACY
            ).alias("estimates"),
        )
        .filter(F.col("change_count") > 0)
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(quantiles)})
        .drop("estimates")
    )
