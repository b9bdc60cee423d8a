"""Parse raw text rows into typed holdings.

All downstream processing builds on three views of the raw table:

* **Observations** are the typed holding rows, including duplicates and null values.
* **Positions** are observations deduplicated by index, ticker and date. A position series has at
  most one row per calendar day, so a window over it is bounded regardless of input skew.
* **Portfolios** are the positions on each index's latest date.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.feed import DEFAULT_FEED, FeedSpec
from indexfeed.functions import parse_date, parse_decimal, parse_grouped_int
from indexfeed.operators.joins import lookup_join
from indexfeed.operators.sizing import estimate_task_count
from indexfeed.operators.skew import MAX_GROUP_ROWS, estimate_skewed_row_count
from indexfeed.schemas import POSITION_KEYS, SERIES_KEYS

TYPED_COLUMN_NAMES = {"code": "symbol", "weight": "weight_pct"}


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns. Unlike ``withColumnsRenamed``, raise ``ValueError`` if a column is missing."""
    missing = [name for name in mapping if name not in df.columns]
    if missing:
        raise ValueError(f"cannot rename missing columns: {', '.join(missing)}")
    return df.withColumnsRenamed(dict(mapping))


def drop_summary_rows(df: DataFrame, key: str, labels: Sequence[str]) -> DataFrame:
    """Drop rows whose key is null or exactly matches one of ``labels``."""
    return df.filter(F.col(key).isNotNull() & ~F.col(key).isin(*labels))


def build_parsed_columns(spec: FeedSpec = DEFAULT_FEED) -> dict[str, Column]:
    """Return a parsing expression for each raw numeric or date column. Invalid values become null."""
    return {
        "quantity": parse_grouped_int("quantity", spec.thousands_mark),
        "weight": parse_decimal("weight", spec.decimal_mark),
        "snapshot_date": parse_date("snapshot_date", spec.date_format),
    }


def parse_raw_rows(raw: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Parse all raw rows, including summary rows, and apply the refined column names."""
    return rename_columns(
        raw.withColumns(build_parsed_columns(spec)), TYPED_COLUMN_NAMES
    )


def observations(raw: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Return the parsed holding rows, excluding summary rows and null symbols."""
    return drop_summary_rows(parse_raw_rows(raw, spec), "symbol", spec.summary_labels)


def usable_observations(raw: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Return the observations with a non-null date and weight, from which positions are selected."""
    dated_df = observations(raw, spec).filter(F.col("snapshot_date").isNotNull())
    # Predicate pushdown would move the weight filter below the projection and parse each weight twice.
    # A generator blocks that pushdown. Filters on all other columns still reach the scan.
    parsed_df = dated_df.withColumn("weight_pct", F.explode(F.array("weight_pct")))
    return parsed_df.filter(F.col("weight_pct").isNotNull())


def has_heavy_group(
    raw: DataFrame, keys: Sequence[str], *, max_rows: int = MAX_GROUP_ROWS
) -> bool:
    """Check whether any series or snapshot has too many raw rows for one task. Reads only the key columns."""
    keyed_df = raw.filter(F.col("code").isNotNull()).withColumnRenamed("code", "symbol")
    return estimate_skewed_row_count(keyed_df, keys, max_rows) > 0


def clustered(
    rows: DataFrame,
    raw: DataFrame,
    keys: Sequence[str],
    *,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Repartition observations by a subset of the position key, unless ``raw`` is skewed on that subset.

    A single shuffle then serves both the aggregation by position and later per-series or per-snapshot
    steps. With skew, later steps handle their own partitioning, and a large table is repartitioned by the
    full position key. If that key is also skewed, repartitioning is skipped so that partial aggregation
    combines duplicates within each task first. The task count scales with the size of ``raw``.
    """
    tasks = estimate_task_count(raw)
    if not has_heavy_group(raw, keys, max_rows=max_rows):
        return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)
    if tasks and not has_heavy_group(raw, POSITION_KEYS, max_rows=max_rows):
        return rows.repartition(tasks, *POSITION_KEYS)
    return rows


def build_dedup_order(carry: Sequence[str] = ("quantity",)) -> Column:
    """Build the sort key for deduplicating a position's observations; the maximum is kept.

    Compares load time, then weight, then the ``carry`` columns in order. Nulls sort lowest.
    """
    return F.struct("loaded_at", "weight_pct", *carry)


def select_preferred_positions(
    usable_df: DataFrame, carry: Sequence[str] = ("quantity",)
) -> DataFrame:
    """Deduplicate by index, ticker and date, keeping the preferred ``loaded_at``, ``weight_pct`` and ``carry``."""
    return (
        usable_df.groupBy(*POSITION_KEYS)
        .agg(F.max(build_dedup_order(carry)).alias("_best"))
        .select(*POSITION_KEYS, "_best.*")
    )


def positions(
    raw: DataFrame,
    carry: Sequence[str] = ("quantity",),
    spec: FeedSpec = DEFAULT_FEED,
    by: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Build deduplicated positions from a raw table. Extra columns are read only if listed in ``carry``.

    Set ``by`` to the downstream grouping keys to save a shuffle. It does not affect the resulting rows.
    """
    return select_preferred_positions(
        clustered(usable_observations(raw, spec), raw, by), carry
    )


def get_latest_positions(
    usable_df: DataFrame,
    group_keys: Sequence[str] = ("index_code",),
    carry: Sequence[str] = ("quantity",),
) -> DataFrame:
    """Return each ticker's latest position per group without computing earlier positions."""
    latest = F.max(F.struct("snapshot_date", "loaded_at", "weight_pct", *carry)).alias(
        "_latest"
    )
    return (
        usable_df.groupBy(*group_keys, "symbol")
        .agg(latest)
        .select(*group_keys, "symbol", "_latest.*")
    )


def with_still_held(
    latest_df: DataFrame, group_keys: Sequence[str] = ("index_code",)
) -> DataFrame:
    """Add a ``still_held`` flag marking the latest positions that fall on their group's latest date."""
    max_dates_df = latest_df.groupBy(*group_keys).agg(
        F.max("snapshot_date").alias("_last_day")
    )
    is_held = F.col("snapshot_date") == F.col("_last_day")
    return (
        lookup_join(latest_df, max_dates_df, group_keys)
        .withColumn("still_held", is_held)
        .drop("_last_day")
    )


def portfolios(
    usable_df: DataFrame,
    group_keys: Sequence[str] = ("index_code",),
    carry: Sequence[str] = ("quantity",),
) -> DataFrame:
    """Return the positions on each group's latest date. The history is read and shuffled once."""
    return (
        with_still_held(get_latest_positions(usable_df, group_keys, carry), group_keys)
        .filter("still_held")
        .drop("still_held")
    )
