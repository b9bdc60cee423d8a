"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared scratch storage, replacing the previous one, so query plans
stay short and losing an executor costs at most the current iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexfeed.operators.joins import lookup_join
from indexfeed.storage import materialize, replace_materialized


def find_chain_ends(edges: DataFrame) -> DataFrame:
    """Given acyclic ``(node, next)`` edges, return each node's terminal node (``last``) and hop count (``steps``).

    ``next`` is null at the end of a chain. Uses pointer jumping: each iteration advances unfinished
    nodes to their target's target, doubling the distance covered.
    """
    state = materialize(
        edges.select(
            "node",
            F.coalesce("next", "node").alias("last"),
            F.col("next").isNotNull().cast("int").alias("steps"),
            F.col("next").isNull().alias("done"),
        )
    )
    while not (unfinished := state.filter(~F.col("done"))).isEmpty():
        targets = state.select(
            F.col("node").alias("last"),
            F.struct("last", "steps", "done").alias("ahead"),
        )
        updated = lookup_join(unfinished, targets, ["last"]).select(
            "node",
            "ahead.last",
            (F.col("steps") + F.col("ahead.steps")).alias("steps"),
            "ahead.done",
        )
        state = replace_materialized(state, state.filter("done").unionByName(updated))
    return state.drop("done")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected ``(a, b)`` edges, label each connected ``node`` with the smallest node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond", until every component is a star. A node's neighbours are only
    aggregated to their minimum, never collected, and the number of edges does not grow.
    """
    directed_edges = edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")
    )
    star_edges = materialize(
        directed_edges.filter(F.col("node") != F.col("lower")).distinct()
    )
    while not _is_star_forest(star_edges):
        star_edges = replace_materialized(
            star_edges, _small_star(_large_star(star_edges))
        )
    return (
        star_edges.select(
            F.explode(F.array("node", "lower")).alias("node"),
            F.col("lower").alias("component"),
        )
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = edges.groupBy(F.col("node").alias("lower")).agg(
        F.min("lower").alias("smallest")
    )
    joined = lookup_join(edges, min_neighbours, ["lower"], "left")
    return joined.select("node", F.coalesce("smallest", "lower").alias("lower"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("smallest"))
    source_node = F.when(F.col("lower") == F.col("smallest"), F.col("node")).otherwise(
        F.col("lower")
    )
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.select(
        source_node.alias("node"), F.col("smallest").alias("lower")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or connected to exactly one centre."""
    endpoints = edges.select(
        F.posexplode(F.array("lower", "node")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("points_down").alias("down"), F.count("*").alias("all")
    )
    return degrees.filter((F.col("down") > 0) & (F.col("all") > 1)).isEmpty()
