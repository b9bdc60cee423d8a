"""Index composition reports: rankings, concentration, weight caps and breakdowns by share class, sector and issuer."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexfeed.functions import comparable
from indexfeed.operators.calendar import build_month_end_lookback
from indexfeed.operators.holdings import portfolios
from indexfeed.operators.joins import lookup_join, null_safe_join
from indexfeed.operators.ordered import get_top_n_per_group, with_running_sums
from indexfeed.operators.snapshots import (
    with_adjacent_snapshots,
    with_previous_position,
)
from indexfeed.operators.sizing import repartition_if_needed
from indexfeed.schemas import POSITION_KEYS, SNAPSHOT_KEYS
from indexfeed.storage import materialize

# Weight cap, in percent, for indexes that do not define one.
DEFAULT_CAP_PCT = 10


def order_by_weight_desc() -> list[Column]:
    """Return sort columns that order positions by descending weight, breaking ties by symbol."""
    return [F.desc("weight_pct"), F.asc("symbol")]


def with_listing(
    positions: DataFrame, listings: DataFrame, how: str = "left"
) -> DataFrame:
    """Add ``issuer_id`` and ``sector`` to each position by joining listings on the ticker."""
    listing_lookup = listings.select(
        F.col("code").alias("symbol"), "issuer_id", "sector"
    )
    return lookup_join(positions, listing_lookup, ["symbol"], how)


def rank_portfolio_positions(portfolios: DataFrame) -> DataFrame:
    """Return each index's positions with a 1-based ``weight_rank`` and the cumulative weight through that rank."""
    holdings = materialize(portfolios.select(*POSITION_KEYS, "quantity", "weight_pct"))
    sum_exprs = {"weight_rank": F.lit(1), "cumulative_pct": F.col("weight_pct")}
    ranked = with_running_sums(
        holdings, ["index_code"], order_by_weight_desc(), sum_exprs
    )
    return ranked.withColumn("weight_rank", F.col("weight_rank").cast("int"))


def get_month_end_portfolios(
    usable_observations: DataFrame, trading_days: DataFrame, max_age_days: int = 10
) -> DataFrame:
    """Return each index's latest full snapshot as of the last trading day of each month.

    An index is excluded for a month if its latest snapshot is more than ``max_age_days`` old on that day.
    Rows outside the lookback period are filtered out before any shuffle.
    """
    recent = usable_observations.join(
        F.broadcast(build_month_end_lookback(trading_days, max_age_days)),
        "snapshot_date",
    )
    return portfolios(recent, ["as_of_date", "index_code"]).select(
        "as_of_date", *POSITION_KEYS, "quantity", "weight_pct"
    )


def top_holdings(positions: DataFrame, n: int = 10) -> DataFrame:
    """Return each snapshot's top ``n`` positions by weight, with their rank in the index's previous snapshot.

    ``prev_rank`` may exceed ``n`` and is null if the symbol was absent from the previous snapshot. To avoid
    ranking entire snapshots, each task keeps a local top ``n``, and the previous rank is computed as one plus
    the number of higher-ranked positions. The same plan therefore works for snapshots of any size.
    """
    holdings = positions.select(*POSITION_KEYS, "weight_pct")
    top_n = with_adjacent_snapshots(
        get_top_n_per_group(
            with_previous_position(holdings),
            SNAPSHOT_KEYS,
            order_by_weight_desc(),
            n,
            "weight_rank",
        )
    )
    in_prev_snapshot = F.col("seen_before") == F.col("prev_date")
    holding_struct = F.struct(
        "weight_rank",
        "symbol",
        "weight_pct",
        F.when(in_prev_snapshot, F.col("prev_weight_pct")).alias("was"),
    )
    top_by_snapshot = top_n.groupBy(*SNAPSHOT_KEYS, "prev_date").agg(
        F.sort_array(F.collect_list(holding_struct)).alias("top")
    )

    def count_ranked_above(offset: int) -> Column:
        holding = F.get("top", offset)
        weight = F.col("weight_pct")
        return F.count_if(
            (weight > holding["was"])
            | (weight == holding["was"]) & (F.col("symbol") < holding["symbol"])
        )

    prev_snapshot_keys = ["index_code", "prev_date"]
    rank_targets = top_by_snapshot.select(
        "index_code", F.col("prev_date").alias("snapshot_date"), "top"
    )
    # A regular join would push a not-null filter down into only this branch, causing positions to be read twice.
    counts = null_safe_join(
        holdings, rank_targets, SNAPSHOT_KEYS, "inner"
    ).withColumnRenamed("snapshot_date", "prev_date")
    counts = counts.groupBy(prev_snapshot_keys).agg(
        F.array(*map(count_ranked_above, range(n))).alias("heavier")
    )
    prev_rank = F.when(
        F.col("was").isNotNull(), F.get("heavier", F.col("weight_rank") - 1) + 1
    )
    ranked = null_safe_join(top_by_snapshot, counts, prev_snapshot_keys, "left").select(
        *SNAPSHOT_KEYS, "heavier", F.inline("top")
    )
    return ranked.select(
        *SNAPSHOT_KEYS,
        "weight_rank",
        "symbol",
        "weight_pct",
        prev_rank.cast("int").alias("prev_rank"),
    )


def get_top_holdings_by_rank(positions: DataFrame, n: int = 10) -> DataFrame:
    """Return the same result as :func:`top_holdings` without its join. Each snapshot must fit in one task."""
    rank = F.row_number().over(
        Window.partitionBy(*SNAPSHOT_KEYS).orderBy(*order_by_weight_desc())
    )
    ranked = positions.select(*POSITION_KEYS, "weight_pct", rank.alias("weight_rank"))
    top_n = with_adjacent_snapshots(
        with_previous_position(ranked, ["weight_rank"]).filter(
            F.col("weight_rank") <= n
        )
    )
    prev_rank = F.when(
        F.col("seen_before") == F.col("prev_date"), F.col("prev_weight_rank")
    )
    return top_n.select(
        *SNAPSHOT_KEYS,
        "weight_rank",
        "symbol",
        "weight_pct",
        prev_rank.alias("prev_rank"),
    )


def compute_concentration(positions: DataFrame) -> DataFrame:
    """Compute concentration metrics from each snapshot's positive weights, normalised to sum to 1.

    ``hhi`` is the Herfindahl-Hirschman index, the sum of squared normalised weights. Its inverse is
    the number of equally weighted holdings that would give the same concentration.
    """
    weight = F.col("weight_pct")
    holdings = positions.filter(weight > 0)
    snapshot_totals = holdings.groupBy(*SNAPSHOT_KEYS).agg(
        F.count("*").alias("holding_count"),
        F.sum(weight).alias("total"),
        F.sum(weight * weight).alias("squares"),
    )
    top_weights = (
        get_top_n_per_group(holdings, SNAPSHOT_KEYS, [weight.desc()], 5, "rank")
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.max(weight).alias("largest"), F.sum(weight).alias("top_five"))
    )
    total = F.col("total")
    sum_of_squares = F.col("squares")
    return snapshot_totals.join(top_weights, SNAPSHOT_KEYS).select(
        *SNAPSHOT_KEYS,
        "holding_count",
        F.try_divide(sum_of_squares, total * total).alias("hhi"),
        F.try_divide(total * total, sum_of_squares).alias("effective_holdings"),
        (F.col("largest") / total).alias("largest_share"),
        (F.col("top_five") / total).alias("top_five_share"),
    )


def compute_share_class_mix(positions: DataFrame) -> DataFrame:
    """Compute each snapshot's weight in common shares (ON), preferred shares (PN...), units (UNT) and others.

    Only the first token of ``share_class`` is used, because the trailing markers change over time.
    """
    share_type = F.substring_index(F.ltrim("share_class"), " ", 1)
    category = (
        F.when(share_type == "ON", "common")
        .when(share_type.startswith("PN"), "preferred")
        .when(share_type == "UNT", "unit")
        .otherwise("other")
    )
    weight_aggs = [
        F.sum(F.when(F.col("kind") == name, F.col("weight_pct")).otherwise(0.0)).alias(
            f"{name}_pct"
        )
        for name in ("common", "preferred", "unit", "other")
    ]
    return (
        positions.withColumn("kind", category)
        .groupBy(*SNAPSHOT_KEYS)
        .agg(F.count("*").alias("holding_count"), *weight_aggs)
    )


def sector_weights(
    positions: DataFrame, listings: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Aggregate holding count, issuer count and weight by snapshot and sector, with a subtotal per snapshot.

    ``row_level`` distinguishes the subtotal (``index``) from the unknown-sector row (``sector``), as both
    have a null sector. ``num_partitions`` is used to repartition by snapshot before aggregating.
    """
    enriched = repartition_if_needed(
        with_listing(positions, listings), SNAPSHOT_KEYS, num_partitions
    )
    # Exploding each row into both levels preserves the partitioning by snapshot, which grouping sets would lose.
    exploded = enriched.withColumn("row_level", F.explode(F.lit(["sector", "index"])))
    sector = F.when(F.col("row_level") == "sector", F.col("sector"))
    return exploded.groupBy(*SNAPSHOT_KEYS, "row_level", sector.alias("sector")).agg(
        F.count("*").alias("holding_count"),
        F.count_distinct("issuer_id").alias("issuer_count"),
        F.sum("weight_pct").alias("weight_pct"),
    )


def find_issuer_cap_breaches(
    positions: DataFrame, listings: DataFrame, definitions: DataFrame
) -> DataFrame:
    """Find the days on which a listed issuer's total weight across share classes exceeded an index's cap."""
    caps = definitions.filter(F.col("cap_pct").isNotNull()).select(
        "index_code", "cap_pct"
    )
    return (
        with_listing(lookup_join(positions, caps, ["index_code"]), listings, "inner")
        .groupBy(*SNAPSHOT_KEYS, "issuer_id", "cap_pct")
        .agg(
            F.sum("weight_pct").alias("issuer_weight_pct"),
            F.count("*").alias("symbol_count"),
        )
        .filter(comparable(F.col("issuer_weight_pct")) > F.col("cap_pct"))
        .select(
            *SNAPSHOT_KEYS, "issuer_id", "issuer_weight_pct", "cap_pct", "symbol_count"
        )
    )


def compute_capped_weights(
    portfolios: DataFrame, definitions: DataFrame, default_cap: int = DEFAULT_CAP_PCT
) -> DataFrame:
    """Rescale each index's positive weights to sum to 100, applying its cap and redistributing the excess.

    Iterative capping and redistribution converges to ``min(cap, factor * weight)``. If exactly the
    ``m`` largest weights were capped, the factor would be ``(100 - m * cap)`` divided by the sum of
    the remaining weights. The true factor is the maximum of these candidates, so no iteration is needed.
    An index with too few holdings to reach 100 under its cap is weighted equally.
    """
    weight = F.col("weight_pct")
    cap = F.col("cap")
    holding_count = F.col("size")
    holdings = materialize(
        portfolios.filter(weight > 0).select(*POSITION_KEYS, "weight_pct")
    )
    ranked_asc = with_running_sums(
        holdings,
        ["index_code"],
        [weight, "symbol"],
        {"rank": F.lit(1), "uncapped": weight},
        totals={"size": F.count("*")},
    )
    capped_count = holding_count - F.col("rank")
    scale_factors = (
        # A cap is at least 1%, so fewer than 100 positions can be capped.
        ranked_asc.filter(capped_count < 100)
        .join(definitions.select("index_code", "cap_pct"), "index_code", "left")
        .withColumn(
            "cap",
            F.when(F.col("cap_pct") > 0, F.col("cap_pct"))
            .otherwise(default_cap)
            .cast("double"),
        )
        .groupBy("index_code", "cap", "size")
        .agg(F.max((100 - capped_count * cap) / F.col("uncapped")).alias("factor"))
    )
    capped_weight = F.when(holding_count * cap <= 100, 100 / holding_count).otherwise(
        F.least(cap, F.col("factor") * weight)
    )
    return lookup_join(holdings, scale_factors, ["index_code"]).select(
        *POSITION_KEYS, "weight_pct", capped_weight.alias("capped_pct")
    )
