"""Ticker-level reports across all indexes: exposure, attribute history, share splits and ticker changes."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from indexfeed.functions import comparable, exact_sum
from indexfeed.operators.graphs import find_chain_ends
from indexfeed.operators.joins import lookup_join
from indexfeed.operators.ordered import with_running_sums
from indexfeed.operators.sizing import repartition_if_needed
from indexfeed.operators.snapshots import (
    find_membership_changes,
    with_previous_position,
)
from indexfeed.schemas import SERIES_KEYS, SNAPSHOT_KEYS, TICKER_DAY_KEYS
from indexfeed.storage import materialize

# A split changes the quantity by a factor of roughly two or more while the weight ratio stays within these bounds.
SPLIT_RATIO = 1.9
REVERSE_SPLIT_RATIO = 0.55
STABLE_WEIGHT_RATIO_BOUNDS = (0.8, 1.25)


def _ticker_window() -> WindowSpec:
    """Return a per-ticker window ordered by date, for tables with one row per ticker and day."""
    return Window.partitionBy("symbol").orderBy("snapshot_date")


def compute_index_exposure(positions: DataFrame) -> DataFrame:
    """Compute each ticker's daily index count, weight statistics and the index where its weight is highest."""
    daily_exposure = positions.groupBy(*TICKER_DAY_KEYS).agg(
        F.count("*").alias("index_count"),
        F.avg("weight_pct").alias("mean_weight"),
        F.max("weight_pct").alias("max_weight"),
        F.min(F.struct(-F.col("weight_pct"), "index_code"))["index_code"].alias(
            "top_index"
        ),
        exact_sum(F.col("quantity")).alias("quantity_sum"),
    )
    return daily_exposure.withColumn(
        "index_count_change",
        F.col("index_count") - F.lag("index_count").over(_ticker_window()),
    )


def build_attribute_history(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ticker's company name and share class.

    Each day uses its most frequent name and share class pair, so a typo in one file does not create
    a new version. ``valid_to`` is exclusive, and null on the current version.
    """
    complete_rows = observations.dropna(subset=["snapshot_date", "name", "share_class"])
    modal_label = F.min(
        F.struct(-F.col("count"), F.struct("name", "share_class").alias("label"))
    )["label"]
    labels = (
        complete_rows.groupBy(*TICKER_DAY_KEYS, "name", "share_class")
        .count()
        .groupBy(*TICKER_DAY_KEYS)
        .agg(modal_label.alias("label"))
    )
    has_changed = ~F.col("label").eqNullSafe(F.lag("label").over(_ticker_window()))
    return (
        labels.withColumn("changed", has_changed)
        .filter("changed")
        .select(
            "symbol",
            F.row_number().over(_ticker_window()).alias("version_no"),
            "label.*",
            F.col("snapshot_date").alias("valid_from"),
            F.lead("snapshot_date").over(_ticker_window()).alias("valid_to"),
        )
    )


def find_split_candidates(positions: DataFrame, tasks: int | None = None) -> DataFrame:
    """Find dates on which a ticker's quantity changed sharply in an index while its weight stayed stable.

    ``step_count`` is the number of indexes compared, ``jump_count`` the number showing the jump, and
    ``median_ratio`` the exact median quantity ratio of the latter. The median uses cumulative counts over
    the sorted ratios to avoid collecting them for widely held tickers. If given, ``tasks`` sets the
    parallelism of each stage.
    """
    value_cols = ["quantity", "weight_pct", "prev_quantity", "prev_weight_pct"]
    lagged_positions = with_previous_position(
        repartition_if_needed(positions, SERIES_KEYS, tasks), ["quantity", "weight_pct"]
    )
    lagged_positions = lagged_positions.filter(
        " AND ".join(f"{name} > 0" for name in value_cols)
    )
    ratio = F.col("quantity") / F.col("prev_quantity")
    is_split = is_split_candidate(ratio, F.col("weight_pct") / F.col("prev_weight_pct"))
    ratios = repartition_if_needed(
        lagged_positions.select(
            *TICKER_DAY_KEYS, F.when(is_split, ratio).alias("ratio")
        ),
        TICKER_DAY_KEYS,
        tasks,
    )
    ratio_counts = materialize(ratios.groupBy(*TICKER_DAY_KEYS, "ratio").count())

    count = F.col("count")
    running_count = F.col("through")
    jump_count = F.col("jump_count")
    jumps = F.when(F.col("ratio").isNotNull(), count).otherwise(0)
    totals = {"step_count": F.sum(count), "jump_count": F.sum(jumps)}
    partitioned_counts = repartition_if_needed(ratio_counts, TICKER_DAY_KEYS, tasks)
    cumulative_counts = with_running_sums(
        partitioned_counts,
        TICKER_DAY_KEYS,
        ["ratio"],
        {"through": jumps},
        totals=totals,
        sized_like=ratio_counts,
    )
    is_median_row = (2 * running_count >= jump_count) & (
        2 * (running_count - count) <= jump_count
    )
    return (
        cumulative_counts.filter(F.col("ratio").isNotNull() & is_median_row)
        .groupBy(*TICKER_DAY_KEYS, "step_count", "jump_count")
        .agg(F.avg("ratio").alias("median_ratio"))
    )


def detect_ticker_changes(
    positions: DataFrame, calendar: DataFrame, ticker_changes: DataFrame
) -> DataFrame:
    """Infer ticker changes from snapshots where one symbol exits and another enters with the same quantity.

    Quantities shared by multiple exits or entries are ambiguous and skipped, so no pairwise matching
    is needed. ``announced`` indicates whether a change notice exists for the same old and new codes.
    """
    is_exit = F.col("event") == "exit"
    matches = (
        find_membership_changes(positions, calendar, "quantity")
        .filter(F.col("quantity") > 0)
        .groupBy(*SNAPSHOT_KEYS, "quantity")
        .agg(
            F.count("*").alias("movers"),
            F.max(F.when(is_exit, F.col("symbol"))).alias("old_code"),
            F.max(F.when(~is_exit, F.col("symbol"))).alias("new_code"),
        )
        .filter(F.col("movers") == 2)
        .dropna(subset=["old_code", "new_code"])
    )
    join_keys = ["old_code", "new_code"]
    notices = ticker_changes.select(
        *join_keys, F.lit(True).alias("announced")
    ).distinct()
    return (
        matches.groupBy(*join_keys)
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.count_distinct("index_code").alias("index_count"),
        )
        .join(notices, join_keys, "left")
        .fillna({"announced": False})
    )


def resolve_changes(ticker_changes: DataFrame) -> DataFrame:
    """Resolve each ticker change transitively to its ``final_code``; ``hops`` counts the notices in the chain.

    A notice's successor is the earliest strictly later notice for its new code, with ties broken by the
    largest ``change_id``. Dates strictly increase, so reverting to an old code cannot create a cycle.
    Delistings are ignored.
    """
    notices = ticker_changes.filter(F.col("new_code").isNotNull())
    chain_ends = find_chain_ends(_find_next_notices(notices))
    final_codes = notices.select(
        F.col("change_id").alias("last"),
        F.col("new_code").alias("final_code"),
        F.col("effective_on").alias("final_on"),
    )
    return (
        lookup_join(chain_ends, final_codes, ["last"])
        .join(notices, F.col("node") == F.col("change_id"))
        .select(
            "change_id",
            "old_code",
            "final_code",
            "final_on",
            (F.col("steps") + 1).alias("hops"),
        )
    )


def build_symbol_mapping(ticker_changes: DataFrame) -> DataFrame:
    """Map each historical ``symbol`` to its current symbol for dates from ``valid_from`` until ``valid_to``.

    Codes can be reused, so the mapping is effective-dated. ``valid_from`` is null on a symbol's first
    row and ``valid_to`` is exclusive; after its last interval a symbol maps to itself.
    """
    notices = ticker_changes.filter(F.col("new_code").isNotNull())
    final_codes = resolve_changes(ticker_changes).select("change_id", "final_code")
    code_window = Window.partitionBy("old_code").orderBy("effective_on")
    return (
        _deduplicate_notices(notices)
        .join(final_codes, "change_id")
        .select(
            F.col("old_code").alias("symbol"),
            F.lag("effective_on").over(code_window).alias("valid_from"),
            F.col("effective_on").alias("valid_to"),
            F.col("final_code").alias("current_symbol"),
        )
    )


def with_security(
    df: DataFrame,
    symbol_mapping: DataFrame,
    date_col: str = "snapshot_date",
    dated_like: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add ``security``, the current code of the security that each row's ``symbol`` identified on ``date_col``.

    ``symbol_mapping`` comes from :func:`build_symbol_mapping`. The lookup runs once per distinct ticker and date,
    so the range join is not repeated for every index holding a ticker. ``dated_like`` is a cheaper table to scan
    that covers at least the same tickers and dates. If given, ``tasks`` sets the parallelism of the lookup.
    """
    join_keys = ["symbol", date_col]
    ticker_dates = repartition_if_needed(
        (df if dated_like is None else dated_like).select(join_keys), join_keys, tasks
    ).distinct()
    in_period = (
        F.col("valid_from").isNull() | (F.col("valid_from") <= F.col(date_col))
    ) & (F.col(date_col) < F.col("valid_to"))
    lookup = materialize(
        ticker_dates.join(symbol_mapping, "symbol")
        .filter(in_period)
        .select("symbol", date_col, "current_symbol")
    )
    joined = (
        repartition_if_needed(df, join_keys, tasks).join(lookup, join_keys, "left")
        if tasks
        else lookup_join(df, lookup, join_keys, "left")
    )
    return joined.withColumn("security", F.coalesce("current_symbol", "symbol")).drop(
        "current_symbol"
    )


def is_split_candidate(quantity_ratio: Column, weight_ratio: Column) -> Column:
    """Return whether the quantity ratio reaches a split threshold while the weight stays stable."""
    ratio = comparable(quantity_ratio)
    meets_threshold = (ratio >= SPLIT_RATIO) | (ratio <= REVERSE_SPLIT_RATIO)
    return (
        (quantity_ratio != 1)
        & meets_threshold
        & comparable(weight_ratio).between(*STABLE_WEIGHT_RATIO_BOUNDS)
    )


def summarise_security_history(
    positions: DataFrame,
    ticker_changes: DataFrame,
    observations: DataFrame | None = None,
) -> DataFrame:
    """Compute all-time statistics per index and security, combining former codes under the current one.

    If given, the ``observations`` underlying the positions are used as a cheaper source of tickers and dates.
    """
    snapshot_date = F.col("snapshot_date")
    mapped_positions = with_security(
        positions, build_symbol_mapping(ticker_changes), dated_like=observations
    )
    return mapped_positions.groupBy(
        "index_code", F.col("security").alias("current_symbol")
    ).agg(
        F.count("*").alias("position_count"),
        F.count_distinct("symbol").alias("symbol_count"),
        F.min(snapshot_date).alias("first_date"),
        F.max(snapshot_date).alias("last_date"),
        F.max("quantity").alias("quantity_max"),
        F.min("quantity").alias("quantity_min"),
    )


def _deduplicate_notices(notices: DataFrame) -> DataFrame:
    """Keep the largest ``change_id`` for each old code and effective date."""
    return notices.groupBy("old_code", "effective_on").agg(
        F.max("change_id").alias("change_id")
    )


def _find_next_notices(notices: DataFrame) -> DataFrame:
    """Link each notice (``node``) to its successor (``next``) with an as-of join on code and date.

    The dates on which a code is assigned or retired are unioned into one timeline per code, with
    one row per date regardless of how many notices reference the code.
    """
    retired_codes = _deduplicate_notices(notices).withColumnRenamed(
        "old_code", "new_code"
    )
    assigned_codes = notices.select("new_code", "effective_on")
    timeline = (
        retired_codes.unionByName(assigned_codes, allowMissingColumns=True)
        .groupBy("new_code", "effective_on")
        .agg(F.max("change_id").alias("change_id"))
    )
    later_dates_window = (
        Window.partitionBy("new_code")
        .orderBy(F.desc("effective_on"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_notices = timeline.select(
        "new_code",
        "effective_on",
        F.last("change_id", ignorenulls=True).over(later_dates_window).alias("next"),
    )
    return lookup_join(notices, next_notices, ["new_code", "effective_on"]).select(
        F.col("change_id").alias("node"), "next"
    )
