"""Sketch estimates stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from indexfeed.definitions import get_sql_definition
from indexfeed.reports import queries
from indexfeed.reports.sketches import estimate_distinct_counts
from tests.builders import collect_multiset
from tests.comparison import connect

DATASET_FIXTURES = ["sample_dir", "awkward_dir"]


@pytest.mark.parametrize("dataset", DATASET_FIXTURES)
def test_distinct_counts_are_exact_at_low_cardinality(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact_counts = connect(data_dir).sql(f"""
        SELECT CASE grouping(day, month) WHEN 1 THEN 'day' WHEN 2 THEN 'month' ELSE 'all' END, coalesce(day, month),
               count(*), count(DISTINCT symbol), count(DISTINCT index_code), count(DISTINCT (index_code, symbol))
        FROM (
            SELECT *, snapshot_date AS day, date_trunc('month', day)::DATE AS month
            FROM ({get_sql_definition("observations")})
        )
        WHERE day IS NOT NULL
        GROUP BY GROUPING SETS (day, month, ())
    """)
    assert collect_multiset(
        queries.approx_distinct_counts(spark, data_dir)
    ) == dict.fromkeys(exact_counts.fetchall(), 1)


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    observations_df = spark.range(300_000).select(
        (F.col("id") % 50_000).cast("string").alias("index_code"),
        (F.col("id") % 100_001).cast("string").alias("symbol"),
        F.date_add(
            F.lit("2025-01-31").cast("date"), (F.col("id") / 150_000).cast("int")
        ).alias("snapshot_date"),
    )
    estimate_columns = ["symbol_count", "index_count", "series_count"]
    result_df = estimate_distinct_counts(observations_df)
    for row in result_df.collect():
        assert [row[name] for name in estimate_columns] == pytest.approx(
            [100_001, 50_000, row.obs_count], rel=0.05
        )
    result_with_duplicates_df = estimate_distinct_counts(
        observations_df.union(observations_df.repartition(3))
    )
    comparison_columns = ["row_level", "period_start", *estimate_columns]
    assert collect_multiset(
        result_with_duplicates_df, *comparison_columns
    ) == collect_multiset(result_df, *comparison_columns)


@pytest.mark.parametrize("dataset", DATASET_FIXTURES)
def test_change_quantile_rank_error_is_within_half_a_percent(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    exact_changes = connect(data_dir).sql(f"""
        SELECT index_code, list(round(abs(weight_pct - prev_weight_pct), 6) ORDER BY abs(weight_pct - prev_weight_pct))
        FROM ({get_sql_definition("position_steps")}) WHERE prev_date IS NOT NULL GROUP BY ROLLUP (index_code)
    """)
    changes_by_index = dict(exact_changes.fetchall())
    rows = queries.approx_change_quantiles(spark, data_dir).collect()
    assert sorted(str(row.index_code) for row in rows) == sorted(
        map(str, changes_by_index)
    )
    for row in rows:
        sorted_changes = changes_by_index[row.index_code]
        count = len(sorted_changes)
        assert (row.change_count, row.max_change) == (count, sorted_changes[-1])
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count) + 1
            assert (
                sorted_changes[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_changes[min(max_rank, count) - 1]
            )
