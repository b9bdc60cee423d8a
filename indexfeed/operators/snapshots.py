"""Compare each index snapshot with the previous one, regardless of the gap between them.

The broadest index can account for a large share of a day's rows, so no step here shuffles a whole
snapshot to one task. Instead, positions are linked within their own series, and each link is then
checked to see whether it connects consecutive snapshots of the index.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from indexfeed.functions import comparable, gap_days, value_change
from indexfeed.operators.joins import lookup_join
from indexfeed.schemas import SERIES_KEYS, SNAPSHOT_KEYS


def series_window() -> WindowSpec:
    """Return a date-ordered window per position series. A series has at most one row per calendar day."""
    return Window.partitionBy(*SERIES_KEYS).orderBy("snapshot_date")


def index_window() -> WindowSpec:
    """Return a date-ordered window per index. Use only on tables with a bounded number of rows per snapshot."""
    return Window.partitionBy("index_code").orderBy("snapshot_date")


def with_previous_position(
    positions_df: DataFrame, columns: Sequence[str] = ("weight_pct",)
) -> DataFrame:
    """Add the date of the series' previous position as ``seen_before`` and its values as ``prev_*``."""
    lag_columns = {
        f"prev_{name}": F.lag(name).over(series_window()) for name in columns
    }
    return positions_df.withColumns(
        {"seen_before": F.lag("snapshot_date").over(series_window()), **lag_columns}
    )


def compute_weight_change() -> Column:
    """Compute the weight change for rows from :func:`with_previous_position`, without floating-point noise."""
    return comparable(value_change(F.col("weight_pct"), F.col("prev_weight_pct")))


def with_adjacent_snapshots(df: DataFrame) -> DataFrame:
    """Add ``prev_date`` and ``next_date``, the index's adjacent snapshot dates within ``df``.

    The table must have a bounded number of rows per snapshot.
    """
    epoch_day = F.unix_date("snapshot_date")
    base_window = Window.partitionBy("index_code")
    preceding_window = base_window.orderBy(epoch_day).rangeBetween(
        Window.unboundedPreceding, -1
    )
    following_window = base_window.orderBy(epoch_day.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    return df.withColumns(
        {
            "prev_date": F.max("snapshot_date").over(preceding_window),
            "next_date": F.min("snapshot_date").over(following_window),
        }
    )


def snapshot_calendar(usable_df: DataFrame) -> DataFrame:
    """Return one row per snapshot with the index's previous and next snapshot dates.

    Positions give the same result, but passing usable observations avoids a full shuffle.
    """
    return (
        usable_df.select(*SNAPSHOT_KEYS)
        .distinct()
        .withColumns(
            {
                "prev_date": F.lag("snapshot_date").over(index_window()),
                "next_date": F.lead("snapshot_date").over(index_window()),
            }
        )
    )


def find_membership_boundaries(
    positions_df: DataFrame, calendar_df: DataFrame
) -> DataFrame:
    """Return the positions that start (``opens``) or end (``closes``) a continuous period of index membership.

    The result includes ``prev_date`` and ``next_date`` from :func:`snapshot_calendar`, the series'
    ``seen_before``, and ``position_no``, the row number within the series.
    """
    linked_df = with_previous_position(positions_df, ()).withColumns(
        {
            "seen_after": F.lead("snapshot_date").over(series_window()),
            "position_no": F.row_number().over(series_window()),
        }
    )
    # A position also held on both adjacent days cannot be a boundary, so most rows skip the calendar join shuffle.
    is_boundary_candidate = ~gap_days("seen_after", "seen_before").eqNullSafe(2)
    candidates_df = lookup_join(
        linked_df.filter(is_boundary_candidate), calendar_df, SNAPSHOT_KEYS
    )
    flagged_df = candidates_df.withColumns(
        {"opens": ~_is_in_previous_snapshot(), "closes": ~_is_in_next_snapshot()}
    )
    return flagged_df.filter(F.col("opens") | F.col("closes"))


def find_membership_changes(
    positions_df: DataFrame, calendar_df: DataFrame, *value_columns: str
) -> DataFrame:
    """Return one ``event``, with ``value_columns``, per symbol present in only one of two consecutive snapshots.

    The event is ``entry``, ``re_entry`` or ``exit``, dated on the later snapshot.
    """
    entry_type = F.when(F.col("seen_before").isNull(), "entry").otherwise("re_entry")
    events = F.array(
        F.struct(
            "snapshot_date",
            "prev_date",
            F.when(F.col("opens"), entry_type).alias("event"),
        ),
        F.struct(
            F.col("next_date").alias("snapshot_date"),
            F.col("snapshot_date").alias("prev_date"),
            F.when(F.col("closes"), "exit").alias("event"),
        ),
    )
    changes_df = find_membership_boundaries(positions_df, calendar_df).select(
        *SERIES_KEYS, F.inline(events), *value_columns
    )
    return changes_df.dropna(subset=["event", "snapshot_date", "prev_date"])


def compare_snapshots(
    positions_df: DataFrame,
    columns: Sequence[str] = ("weight_pct",),
    *,
    common: Mapping[str, Column],
) -> DataFrame:
    """Return one row per snapshot, including each index's first, with the changes since the previous snapshot.

    The result includes ``prev_date`` and ``position_count``, plus ``entry_*`` and ``exit_*`` columns for
    ``count``, total ``weight_pct`` and ``exposure`` (the sum of absolute weights). Each ``common``
    expression is summed over the symbols present in both snapshots, and can reference the previous
    values of ``columns`` as ``prev_*``.

    Positions are pre-aggregated into cohorts with the same previous and next dates. An index has few
    cohorts regardless of its size, which avoids joining the calendar to individual positions.
    """
    linked_df = with_previous_position(positions_df, columns).withColumn(
        "seen_after", F.lead("snapshot_date").over(series_window())
    )
    metrics = {
        "count": F.lit(1),
        "weight_pct": F.col("weight_pct"),
        "exposure": F.abs("weight_pct"),
    }
    cohorts_df = linked_df.groupBy(*SNAPSHOT_KEYS, "seen_before", "seen_after").agg(
        *(F.sum(value).alias(name) for name, value in {**metrics, **common}.items())
    )

    def sum_if(name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

    snapshots_df = (
        with_adjacent_snapshots(cohorts_df)
        .groupBy(*SNAPSHOT_KEYS, "prev_date")
        .agg(
            F.sum("count").alias("position_count"),
            *(
                sum_if(name, ~_is_in_previous_snapshot()).alias(f"entry_{name}")
                for name in metrics
            ),
            *(
                sum_if(name, ~_is_in_next_snapshot()).alias(f"exit_{name}")
                for name in metrics
            ),
            *(sum_if(name, _is_in_previous_snapshot()).alias(name) for name in common),
        )
    )
    # Shift exit metrics forward, since an exit is reported on the first snapshot without the symbol.
    return snapshots_df.withColumns(
        {f"exit_{name}": F.lag(f"exit_{name}").over(index_window()) for name in metrics}
    )


def _is_in_previous_snapshot() -> Column:
    return F.coalesce(F.col("seen_before") == F.col("prev_date"), F.lit(False))


def _is_in_next_snapshot() -> Column:
    return F.coalesce(F.col("seen_after") == F.col("next_date"), F.lit(False))
