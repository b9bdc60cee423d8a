"""Cluster indexes into peer groups by the sector weights of their current portfolios.

Runs k-means initialized by grouping indexes on their largest sector. Iterations never increase the cost,
so the result is at least as good as that grouping and needs no random restarts. Sector weights and
centroids are sparse tables with one row per sector present, so any number of sectors is supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.functions import comparable
from indexfeed.operators.joins import lookup_join
from indexfeed.operators.ordered import with_rank
from indexfeed.reports.composition import with_listing
from indexfeed.storage import materialize, release, scratch_scope

UNKNOWN_SECTOR = "?"

# Stop iterating when at most this fraction of the indexes would be reassigned.
CONVERGENCE_THRESHOLD = 0.005


def cluster_sector_peers(portfolios: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the ``top_sector`` and peer group ``cluster_id`` of each index with a positive weight."""
    with scratch_scope() as scope:
        sector_weights = materialize(_compute_sector_weights(portfolios, listings))
        top_sector = F.min(F.struct(-comparable(F.col("share")), "sector"))["sector"]
        # Each cluster is labelled with the sector it was initialized from.
        assignments = sector_weights.groupBy("index_code").agg(
            top_sector.alias("top_sector"), top_sector.alias("cluster")
        )
        assignments = checkpoint = materialize(assignments)
        while True:
            with scratch_scope() as iteration_scope:
                nearest_clusters = iteration_scope.keep(
                    _with_nearest_cluster(assignments, sector_weights)
                )
            release(checkpoint)
            assignments = checkpoint = nearest_clusters
            reassigned_count, total_count = nearest_clusters.agg(
                F.count_if(F.col("nearest") != F.col("cluster")), F.count("*")
            ).first()
            if reassigned_count <= CONVERGENCE_THRESHOLD * total_count:
                break
            assignments = nearest_clusters.withColumn("cluster", F.col("nearest"))
        cluster_ids = with_rank(
            assignments.select("cluster", F.lit(0).alias("all")).distinct(),
            ["all"],
            ["cluster"],
            "number",
        )
        clustered = lookup_join(assignments, cluster_ids, ["cluster"])
        return scope.keep(
            clustered.select(
                "index_code",
                "top_sector",
                F.col("number").cast("int").alias("cluster_id"),
            )
        )


def _compute_sector_weights(portfolios: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the ``share`` of each index's total weight held in each ``sector``."""
    weights = (
        with_listing(portfolios.filter(F.col("weight_pct") > 0), listings)
        .groupBy(
            "index_code", F.coalesce("sector", F.lit(UNKNOWN_SECTOR)).alias("sector")
        )
        .agg(F.sum("weight_pct").alias("weight"))
    )
    weights = materialize(weights)
    totals = weights.groupBy("index_code").agg(F.sum("weight").alias("total"))
    share = (F.col("weight") / F.col("total")).alias("share")
    return lookup_join(weights, totals, ["index_code"]).select(
        "index_code", "sector", share
    )


def _with_nearest_cluster(
    assignments: DataFrame, sector_weights: DataFrame
) -> DataFrame:
    """Add ``nearest``, the cluster with the closest centroid to each index. Ties keep the current cluster.

    Up to a per-index constant, squared distance is the centroid's squared norm minus twice the dot product. An index
    is joined only to centroids it shares a sector with; of the rest, the one with the smallest norm is closest.
    """
    assignments = assignments.select("index_code", "top_sector", "cluster")
    sector_sums = (
        sector_weights.join(assignments, "index_code")
        .groupBy("cluster", "sector")
        .agg(F.sum("share").alias("sum"))
    )
    cluster_sizes = assignments.groupBy("cluster").count()
    centroids = sector_sums.join(cluster_sizes, "cluster").select(
        "cluster", "sector", (F.col("sum") / F.col("count")).alias("mean")
    )
    centroids = materialize(centroids.withColumnRenamed("cluster", "rival"))
    squared_norms = centroids.groupBy("rival").agg(
        F.sum(F.pow("mean", 2)).alias("length")
    )
    min_norm_centroid = squared_norms.agg(F.min(F.struct("length", "rival"))).first()[
        0
    ] or (None, None)
    dot_products = lookup_join(sector_weights, centroids, ["sector"]).groupBy(
        "index_code", "rival"
    )
    dot_products = dot_products.agg(
        F.sum(F.col("share") * F.col("mean")).alias("product")
    )
    candidates = lookup_join(dot_products, squared_norms, ["rival"]).join(
        assignments, "index_code"
    )

    def build_candidate(distance: Column, cluster: Column) -> Column:
        # Round off floating-point noise, which could make an index oscillate between two equal centroids.
        is_reassignment = cluster != F.col("cluster")
        return F.struct(
            F.round(distance, 12).alias("distance"),
            is_reassignment.alias("moves"),
            cluster.alias("rival"),
        )

    overlap_candidate = build_candidate(
        F.col("length") - 2 * F.col("product"), F.col("rival")
    )
    min_norm_candidate = build_candidate(
        F.lit(min_norm_centroid[0]).cast("double"),
        F.lit(min_norm_centroid[1]).cast("string"),
    )
    return candidates.groupBy(assignments.columns).agg(
        F.min(F.least(overlap_candidate, min_norm_candidate))["rival"].alias("nearest")
    )
