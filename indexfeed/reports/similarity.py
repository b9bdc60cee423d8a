"""Similarity between indexes and correlations between the top holdings of each index."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexfeed.operators.joins import lookup_join
from indexfeed.operators.neighbours import SearchConfig, find_nearest_neighbours
from indexfeed.operators.ordered import get_top_n_per_group, with_totals
from indexfeed.operators.set_similarity import cluster_similar_sets, find_similar_pairs
from indexfeed.operators.snapshots import compute_weight_change, with_previous_position
from indexfeed.reports.composition import order_by_weight_desc
from indexfeed.schemas import POSITION_KEYS, SERIES_KEYS, SNAPSHOT_KEYS, TICKER_DAY_KEYS
from indexfeed.storage import materialize

# Minimum Jaccard similarity of their member sets for two indexes to count as near duplicates.
NEAR_DUPLICATE_THRESHOLD = Fraction(4, 5)

# Correlations below this magnitude are treated as floating-point noise.
_CORRELATION_EPSILON = 1e-9


def find_near_duplicate_indexes(
    portfolios: DataFrame, threshold: Fraction = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Return index pairs whose current members have an unweighted Jaccard similarity of at least ``threshold``."""
    union_size = F.col("size_a") + F.col("size_b") - F.col("shared_count")
    return (
        find_similar_pairs(_get_members(portfolios), threshold)
        .withColumnsRenamed({"a": "index_a", "b": "index_b"})
        .withColumn("similarity", F.col("shared_count") / union_size)
    )


def cluster_indexes(
    portfolios: DataFrame, threshold: Fraction = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Group near-duplicate indexes into connected components, each identified by its smallest index code."""
    clusters = cluster_similar_sets(_get_members(portfolios), threshold).toDF(
        "index_code", "family_code"
    )
    cluster_sizes = clusters.groupBy("family_code").agg(
        F.count("*").alias("family_size")
    )
    return lookup_join(clusters, cluster_sizes, ["family_code"]).select(
        "index_code", "family_code", "family_size"
    )


def find_nearest_indexes(
    portfolios: DataFrame, k: int = 5, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each index's approximate ``k`` nearest neighbours by cosine similarity of positive current weights."""
    vectors = (
        portfolios.filter(F.col("weight_pct") > 0)
        .select(*SERIES_KEYS, "weight_pct")
        .toDF("id", "item", "value")
    )
    return find_nearest_neighbours(vectors, k, config).toDF(
        "index_code", "neighbor_code", "similarity", "neighbor_rank"
    )


def compute_parent_overlap(
    positions: DataFrame, definitions: DataFrame, observations: DataFrame | None = None
) -> DataFrame:
    """Compute the weight overlap between each index and its parent on dates when both have a snapshot.

    Positive weights are normalised to sum to 1, and ``overlap`` sums the smaller weight of each common
    symbol. The join key includes the symbol, so a parent with many children is partitioned by symbol
    rather than replicated for each child. If given, the ``observations`` underlying the positions are
    used as a cheaper source for detecting skewed snapshots.
    """
    totals = {"holding_count": F.count("*"), "total": F.sum("weight_pct")}
    holdings = with_totals(
        positions.filter(F.col("weight_pct") > 0),
        SNAPSHOT_KEYS,
        totals,
        sized_like=observations,
    )
    weights = materialize(
        holdings.select(
            *POSITION_KEYS,
            "holding_count",
            (F.col("weight_pct") / F.col("total")).alias("share")
        )
    )
    hierarchy = definitions.select("index_code", "parent_code")

    sizes = weights.select(*SNAPSHOT_KEYS, "holding_count").distinct()
    parent_sizes = sizes.toDF("parent_code", "snapshot_date", "parent_count")
    pairs = lookup_join(
        sizes.join(hierarchy, "index_code"),
        parent_sizes,
        ["parent_code", "snapshot_date"],
    )

    parent_weights = weights.select(
        F.col("index_code").alias("parent_code"),
        *TICKER_DAY_KEYS,
        F.col("share").alias("rival")
    )
    parent_weights = lookup_join(
        parent_weights,
        hierarchy.select("parent_code").distinct(),
        ["parent_code"],
        "left_semi",
    )
    overlaps = (
        lookup_join(
            lookup_join(weights, hierarchy, ["index_code"]),
            parent_weights,
            ["parent_code", *TICKER_DAY_KEYS],
        )
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.count("*").alias("common_count"),
            F.least(F.sum(F.least("share", "rival")), F.lit(1.0)).alias("overlap"),
        )
    )
    return (
        pairs.join(overlaps, SNAPSHOT_KEYS, "left")
        .select(
            *SNAPSHOT_KEYS,
            "parent_code",
            "holding_count",
            "parent_count",
            "common_count",
            "overlap"
        )
        .fillna(0, ["common_count", "overlap"])
    )


def compute_top_holding_correlations(
    positions: DataFrame,
    calendar: DataFrame,
    portfolios: DataFrame,
    n: int = 10,
    min_days: int = 20,
) -> DataFrame:
    """Compute pairwise Pearson correlations of weight changes for each index's top ``n`` symbols by weight.

    Only changes between consecutive snapshots are used, and a pair needs at least ``min_days`` of them
    in common. The correlation is null if either symbol's change is constant. Filtering to the top
    ``n`` symbols before pairing bounds the number of pairs per snapshot.
    """
    top_holdings = get_top_n_per_group(
        portfolios, ["index_code"], order_by_weight_desc(), n, "rank"
    ).select(*SERIES_KEYS)
    lagged_positions = with_previous_position(
        positions.join(top_holdings, SERIES_KEYS, "left_semi")
    )
    changes = (
        lagged_positions.join(calendar, SNAPSHOT_KEYS)
        .filter(F.col("seen_before") == F.col("prev_date"))
        .groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.collect_list(
                F.struct("symbol", compute_weight_change().alias("change"))
            ).alias("changes")
        )
    )
    pairs = (
        changes.select("index_code", "changes", F.explode("changes").alias("a"))
        .select("index_code", "a", F.explode("changes").alias("b"))
        .filter(F.col("a.symbol") < F.col("b.symbol"))
    )
    x, y = F.col("a.change"), F.col("b.change")
    # Detect constant series with min/max: merging partial aggregates leaves rounding error in their stddev.
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.when(
        both_vary, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
    return (
        pairs.groupBy(
            "index_code",
            F.col("a.symbol").alias("symbol_a"),
            F.col("b.symbol").alias("symbol_b"),
        )
        .agg(
            F.count("*").cast("int").alias("day_count"),
            F.when(F.abs(correlation) < _CORRELATION_EPSILON, 0.0)
            .otherwise(correlation)
            .alias("correlation"),
        )
        .filter(F.col("day_count") >= min_days)
    )


def _get_members(portfolios: DataFrame) -> DataFrame:
    return portfolios.select(*SERIES_KEYS).toDF("id", "item")
