"""Value checks for the raw table: parse failures, duplicates, unlisted symbols and mismatched totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.feed import DEFAULT_FEED, FeedSpec
from indexfeed.functions import comparable, wide_sum
from indexfeed.operators.holdings import (
    drop_summary_rows,
    build_parsed_columns,
    build_dedup_order,
)
from indexfeed.operators.joins import lookup_join
from indexfeed.operators.ordered import with_totals
from indexfeed.schemas import POSITION_KEYS, SNAPSHOT_KEYS
from indexfeed.storage import materialize

# Weights are published with three decimals, so each may be off by half a unit in the last place.
WEIGHT_ROUNDING_ERROR = 0.0005

_LOWER_CASE = "abcdefghijklmnopqrstuvwxyz"


def _get_unparseable_text(spec: FeedSpec) -> dict[str, Column]:
    """Map each typed field to an expression that returns its raw text if parsing fails, otherwise null."""
    return {
        field: F.when(parsed.isNull(), F.col(field))
        for field, parsed in build_parsed_columns(spec).items()
    }


def unreadable_rows(raw: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Return the unmodified holdings rows with a value that the refine job would silently parse as null."""
    holdings = drop_summary_rows(raw, "code", spec.summary_labels)
    return holdings.filter(
        F.coalesce(*_get_unparseable_text(spec).values()).isNotNull()
    )


def quarantine_unparseable_rows(
    raw: DataFrame, path: str, spec: FeedSpec = DEFAULT_FEED
) -> DataFrame:
    """Overwrite the quarantine table at ``path`` with the result of :func:`unreadable_rows` and read it back."""
    unreadable_rows(raw, spec).hint("rebalance").write.mode("overwrite").parquet(path)
    return raw.sparkSession.read.schema(raw.schema).parquet(path)


def summarise_parse_failures(
    unparseable_rows: DataFrame, spec: FeedSpec = DEFAULT_FEED
) -> DataFrame:
    """Aggregate the result of :func:`unreadable_rows` by index, field and raw value, for fixing upstream."""
    failures = [
        F.struct(F.lit(field).alias("field"), text.alias("raw_value"))
        for field, text in _get_unparseable_text(spec).items()
    ]
    return (
        unparseable_rows.select(
            "index_code", "file_name", "loaded_at", F.inline(F.array(*failures))
        )
        .filter(F.col("raw_value").isNotNull())
        .groupBy("index_code", "field", "raw_value")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
    )


def summarise_position_duplicates(usable_observations: DataFrame) -> DataFrame:
    """Return each deduplicated position with its row count, file count and a flag for conflicting duplicates.

    Duplicates conflict exactly when their min and max values differ, so no group is collected in memory.
    """
    values = F.struct("weight_pct", "quantity")
    return (
        usable_observations.groupBy(*POSITION_KEYS)
        .agg(
            F.max(build_dedup_order()).alias("best"),
            F.count("*").alias("copy_count"),
            F.count_distinct("file_name").alias("file_count"),
            (F.min(values) != F.max(values)).alias("conflicting"),
        )
        .select(
            *POSITION_KEYS,
            "best.weight_pct",
            "best.quantity",
            "best.loaded_at",
            "copy_count",
            "file_count",
            "conflicting",
        )
    )


def find_restatements(usable_observations: DataFrame) -> DataFrame:
    """Return positions whose latest weight or quantity differs from their first load.

    A query run between ``first_loaded_at`` and ``loaded_at`` saw different values than a backtest
    sees today. Duplicates within one load are resolved by the usual deduplication order.
    """
    values = F.struct("weight_pct", "quantity")
    return (
        usable_observations.groupBy(*POSITION_KEYS)
        .agg(
            F.max(
                F.struct(
                    -F.unix_micros("loaded_at"), values.alias("values"), "loaded_at"
                )
            ).alias("first"),
            F.max(F.struct("loaded_at", values.alias("values"))).alias("last"),
        )
        .filter(F.col("first.values") != F.col("last.values"))
        .select(
            *POSITION_KEYS,
            F.col("first.loaded_at").alias("first_loaded_at"),
            F.col("first.values.weight_pct").alias("first_weight_pct"),
            F.col("first.values.quantity").alias("first_quantity"),
            "last.loaded_at",
            "last.values.*",
        )
    )


def reconcile_totals(raw: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Reconcile each file's holdings with its total row.

    ``status`` is ``no_total``, ``many_totals``, ``quantity_mismatch``, ``weight_mismatch`` or ``ok``,
    whichever applies first. Quantities must match exactly, and weights within the rounding tolerance.
    """
    parsed_columns = build_parsed_columns(spec)
    quantity = F.col("quantity")
    weight = F.col("weight")
    is_total = F.col("code") == spec.total_label
    is_holding = ~F.col("code").isin(*spec.summary_labels)
    has_single_total = F.count_if(is_total) == 1
    file_totals = (
        raw.withColumns(
            {"quantity": parsed_columns["quantity"], "weight": parsed_columns["weight"]}
        )
        .groupBy(*SNAPSHOT_KEYS, "file_name")
        .agg(
            F.count_if(is_holding).alias("holding_count"),
            F.count_if(is_total).alias("total_rows"),
            F.coalesce(wide_sum(F.when(is_holding, quantity)), F.lit(0))
            .try_cast("bigint")
            .alias("quantity_sum"),
            F.coalesce(F.sum(F.when(is_holding, weight)), F.lit(0.0)).alias(
                "weight_sum"
            ),
            F.when(has_single_total, F.max(F.when(is_total, quantity))).alias(
                "stated_quantity"
            ),
            F.when(has_single_total, F.max(F.when(is_total, weight))).alias(
                "stated_weight"
            ),
        )
    )
    quantities_match = F.col("quantity_sum") == F.col("stated_quantity")
    weight_diff = F.abs(F.col("stated_weight") - F.col("weight_sum"))
    weights_match = comparable(weight_diff) <= comparable(
        F.col("holding_count") * WEIGHT_ROUNDING_ERROR
    )
    status = (
        F.when(F.col("total_rows") == 0, "no_total")
        .when(F.col("total_rows") > 1, "many_totals")
        .when(quantities_match & weights_match, "ok")
        .when(quantities_match, "weight_mismatch")
        .otherwise("quantity_mismatch")
    )
    return file_totals.withColumn("status", status)


def find_misplaced_commas(raw: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Return holdings whose weight, divided by ten, would reconcile their file with its total row.

    Only files whose quantities reconcile are checked, since they have no missing or duplicated lines.
    Unlike a comparison with earlier snapshots, this works on a holding's first day and suggests a
    correction. ``suspect_count`` is the number of candidate rows in the file; the correction is safe
    to apply when it is 1.
    """
    file_keys = [*SNAPSHOT_KEYS, "file_name"]
    excess = F.col("weight_sum") - F.col("stated_weight")
    overweight_files = reconcile_totals(raw, spec).filter(
        (F.col("status") == "weight_mismatch") & (excess > 0)
    )
    holdings = drop_summary_rows(raw, "code", spec.summary_labels).select(
        *file_keys, "code", "weight"
    )
    weight = build_parsed_columns(spec)["weight"]
    fixes_total = comparable(F.abs(excess - weight * 0.9)) <= comparable(
        F.col("holding_count") * WEIGHT_ROUNDING_ERROR
    )
    candidates = materialize(
        lookup_join(holdings, overweight_files, file_keys)
        .filter(fixes_total)
        .select(
            *file_keys,
            "code",
            weight.alias("weight_pct"),
            (weight / 10).alias("repaired_pct"),
        )
    )
    return with_totals(candidates, file_keys, {"suspect_count": F.count("*")})


def find_unlisted_symbols(
    observations: DataFrame, listings: DataFrame, ticker_changes: DataFrame
) -> DataFrame:
    """Return observed symbols that match no listed ticker, with hints for resolving them.

    ``former_ticker`` is true if a ticker change retired the code. ``suggested_code`` is the listed
    ticker that matches the symbol after trimming it and uppercasing its ASCII letters.
    """
    symbol_stats = observations.groupBy("symbol").agg(
        F.count("*").alias("obs_count"),
        F.count_distinct("index_code").alias("index_count"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
    )
    listed = listings.select(F.col("code").alias("symbol"))
    retired = ticker_changes.select(
        F.col("old_code").alias("symbol"), F.lit(True).alias("retired")
    ).distinct()
    suggestions = listings.select(F.col("code").alias("suggested_code"))
    normalised_symbol = F.translate(F.trim("symbol"), _LOWER_CASE, _LOWER_CASE.upper())
    return (
        symbol_stats.join(listed, "symbol", "left_anti")
        .join(retired, "symbol", "left")
        .join(suggestions, normalised_symbol == F.col("suggested_code"), "left")
        .select(
            *symbol_stats.columns,
            F.col("retired").isNotNull().alias("former_ticker"),
            "suggested_code",
        )
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each string column's null count, exact distinct count, length range and most frequent value.

    All columns are profiled in one scan. Value counts are partially aggregated before the shuffle.
    """
    value_counts = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count placeholder row per column, so every column is reported even if the table is empty.
    column_names = F.explode(F.array(*map(F.lit, columns))).alias("column_name")
    placeholders = df.sparkSession.range(1).select(
        column_names, F.lit(0).alias("count")
    )
    value, count = F.col("value"), F.col("count")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-count).alias("negated"), value))
    )
    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(value.isNull(), count)).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.min(F.length(value)).alias("min_length"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["negated"], F.lit(0)).alias("top_count"),
        )
    )
