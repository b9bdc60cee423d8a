"""Linear-time approximate nearest neighbour search over sparse positive vectors by cosine similarity.

Vectors are stored as ``(id, item, value)`` rows. A self-join on item would be quadratic, because one
item can appear in most vectors. Instead, items are sampled from each vector in proportion to their
squared values, using shared random numbers so that similar vectors tend to get the same signature.
Vectors that are adjacent when sorted by signature form the initial neighbour graph. NN-Descent then
refines it by evaluating neighbours of neighbours (Dong et al., "Efficient K-Nearest Neighbor Graph
Construction for Generic Similarity Measures"). All returned cosine similarities are exact.

Recall is measured against the exact neighbours of a sample, and the search is widened until it
reaches the target.

Duplicate vectors need no search, since they are each other's nearest neighbours. The search includes
only enough of them to serve as neighbours of the other vectors.
"""

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.functions import set_fingerprint
from indexfeed.operators.joins import lookup_join
from indexfeed.operators.ordered import get_top_n_per_group, with_rank
from indexfeed.storage import materialize, scratch_scope, replace_materialized

# Unit vectors that match to this many decimal places are treated as duplicates.
SIMILARITY_DECIMALS = 12


@dataclass(frozen=True)
class SearchConfig:
    """Initial search parameters and recall target for the nearest neighbour search.

    Attributes:
        orderings: Number of independent orderings per round.
        draws: Number of items sampled per ordering.
        block_size: Number of vectors compared within a block. Doubles with each additional round.
        spare_neighbours: Extra neighbours kept beyond ``k`` to help discover further candidates.
        settled_share: Convergence threshold. A round ends once a pass updates at most this fraction of edges.
        sample_size: Number of vectors whose exact neighbours are computed to measure recall.
        recall: Minimum fraction of the sample's close neighbours that must be matched.
        close: Minimum similarity for an exact neighbour to count towards recall.
        tolerance: Maximum similarity shortfall relative to the exact neighbour at the same rank.
    """

    orderings: int = 16
    draws: int = 3
    block_size: int = 12
    spare_neighbours: int = 3
    settled_share: float = 0.1
    sample_size: int = 300
    recall: float = 0.95
    close: float = 0.5
    tolerance: float = 0.05


def find_nearest_neighbours(
    vectors_df: DataFrame, k: int, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to ``k`` neighbours per vector as ``(id, neighbour, similarity, rank)``; rank 1 is the nearest."""
    with scratch_scope() as scope:
        unit = materialize(_normalise_vectors(vectors_df))
        duplicate_edges_df = materialize(_link_excess_duplicates(unit, k))
        if not duplicate_edges_df.isEmpty():
            unit = replace_materialized(
                unit,
                unit.join(
                    duplicate_edges_df.filter(F.col("rank") == 1), "node", "left_anti"
                ),
            )
        edges_df = duplicate_edges_df.unionByName(
            _neighbour_graph(unit, k, search).filter(F.col("rank") <= k).drop("new")
        )
        return scope.keep(
            edges_df.select(
                "node.id", F.col("other.id").alias("neighbour"), "similarity", "rank"
            )
        )


def _normalise_vectors(vectors_df: DataFrame) -> DataFrame:
    """L2-normalise the vectors. ``node`` is a ``(size, id)`` struct, so vectors with fewer items sort first."""
    vectors_df = materialize(vectors_df)
    norms_df = vectors_df.groupBy("id").agg(
        F.count("*").alias("size"), F.sqrt(F.sum(F.pow("value", 2))).alias("norm")
    )
    return lookup_join(vectors_df, norms_df, ["id"]).select(
        F.struct("size", "id").alias("node"),
        "item",
        F.try_divide("value", "norm").alias("value"),
    )


def _link_excess_duplicates(unit: DataFrame, k: int) -> DataFrame:
    """Link each duplicate of a vector beyond the first ``k + 1`` to the first ``k``."""
    element = F.concat_ws(":", F.round("value", SIMILARITY_DECIMALS), "item")
    fingerprints_df = unit.groupBy("node").agg(set_fingerprint(element).alias("shape"))
    retained_df = get_top_n_per_group(
        fingerprints_df, ["shape"], ["node"], k + 1, "rank"
    )
    neighbours_df = retained_df.filter(F.col("rank") <= k).withColumnRenamed(
        "node", "other"
    )
    excess_df = fingerprints_df.join(retained_df, "node", "left_anti")
    return lookup_join(excess_df, neighbours_df, ["shape"]).select(
        "node", "other", F.lit(1.0).alias("similarity"), "rank"
    )


def _neighbour_graph(unit: DataFrame, k: int, search: SearchConfig) -> DataFrame:
    """Build the neighbour graph, doubling the block size each round until the sample meets the recall target."""
    ground_truth_df = materialize(_sample_exact_neighbours(unit, k, search))
    degree = k + search.spare_neighbours
    graph_df = None
    for round_no in count():
        with scratch_scope() as scope:
            candidates_df = _block_mates(unit, search, round_no)
            graph_df = (
                _update_graph(graph_df, candidates_df, unit, degree)
                if graph_df
                else materialize(_best(_score_pairs(candidates_df, unit), degree))
            )
            graph_df = scope.keep(
                _run_nn_descent(graph_df, unit, degree, search.settled_share)
            )
        comparison_df = ground_truth_df.join(graph_df, ["node", "rank"], "left")
        within_tolerance = F.col("similarity") >= F.col("true") - search.tolerance
        matched_count, expected_count = comparison_df.agg(
            F.count_if(within_tolerance), F.count("*")
        ).first()
        if matched_count >= search.recall * expected_count:
            return graph_df


def _run_nn_descent(
    graph_df: DataFrame, unit: DataFrame, degree: int, settled_share: float
) -> DataFrame:
    """Refine the graph with two-hop neighbours until the fraction of ``new`` edges is at most ``settled_share``."""
    while True:
        next_hop_df = graph_df.select(F.col("node").alias("via"), "other")
        two_hop_df = lookup_join(
            graph_df.select("node", F.col("other").alias("via")), next_hop_df, ["via"]
        )
        graph_df = _update_graph(
            graph_df, _get_distinct_pairs(two_hop_df), unit, degree
        )
        new_edge_count, edge_count = graph_df.agg(
            F.count_if("new"), F.count("*")
        ).first()
        if new_edge_count <= settled_share * edge_count:
            return graph_df


def _update_graph(
    graph_df: DataFrame, pairs_df: DataFrame, unit: DataFrame, degree: int
) -> DataFrame:
    new_pairs_df = pairs_df.join(
        _get_distinct_pairs(graph_df), ["node", "other"], "left_anti"
    )
    existing_edges_df = graph_df.withColumn("new", F.lit(False)).drop("rank")
    return replace_materialized(
        graph_df,
        _best(_score_pairs(new_pairs_df, unit).unionByName(existing_edges_df), degree),
    )


def _sample_exact_neighbours(
    unit: DataFrame, k: int, search: SearchConfig
) -> DataFrame:
    """Compute the ``true`` similarity at each ``rank`` for a bounded node sample, if at least ``search.close``."""
    sample_df = (
        unit.select("node")
        .distinct()
        .orderBy(F.xxhash64("node"), "node")
        .limit(search.sample_size)
    )
    queries_df = materialize(unit.join(F.broadcast(sample_df), "node"))
    products_df = lookup_join(
        unit.toDF("other", "item", "other_value"), queries_df, ["item"]
    ).filter("node != other")
    similarities_df = products_df.groupBy("node", "other").agg(
        F.sum(F.col("value") * F.col("other_value")).alias("true")
    )
    return get_top_n_per_group(
        similarities_df.filter(F.col("true") >= search.close),
        ["node"],
        [F.desc("true")],
        k,
        "rank",
    ).drop("other")


def _draw(number: int) -> Column:
    """Build an aggregate that samples one item hash, weighted by squared value, using exponential random keys."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64("item", "ordering", F.lit(number)), 11) + 1
    ) / 2.0**53
    return F.min_by(
        F.xxhash64("item"), F.try_divide(-F.log(uniform), F.pow("value", 2))
    )


def _block_mates(unit: DataFrame, search: SearchConfig, round_no: int) -> DataFrame:
    """Generate candidate pairs: bucket by the first sampled hash, sort by the rest and pair within small blocks."""
    signature_columns = [f"draw_{number}" for number in range(search.draws)]
    first_ordering = round_no * search.orderings + 1
    block_size = search.block_size << round_no
    signatures_df = materialize(
        unit.withColumn(
            "ordering",
            F.explode(
                F.sequence(
                    F.lit(first_ordering), F.lit(first_ordering + search.orderings - 1)
                )
            ),
        )
        .groupBy("node", "ordering")
        .agg(
            *(
                _draw(number).alias(name)
                for number, name in enumerate(signature_columns)
            )
        )
        .withColumn("shuffled", F.xxhash64("node", "ordering"))
    )
    bucket_keys = ["ordering", signature_columns[0]]
    ranked_df = with_rank(
        signatures_df,
        bucket_keys,
        [*signature_columns[1:], "shuffled", "node"],
        "place",
        totals={"crowd": F.count("*")},
    )
    block_id = F.floor(
        (F.col("place") - 1) / F.col("crowd") * F.ceil(F.col("crowd") / block_size)
    )
    blocks_df = ranked_df.groupBy(*bucket_keys, block_id).agg(
        F.collect_list("node").alias("nodes")
    )
    members_df = blocks_df.select(F.explode("nodes").alias("node"), "nodes")
    return _get_distinct_pairs(
        members_df.select("node", F.explode("nodes").alias("other"))
    )


def _get_distinct_pairs(edges_df: DataFrame) -> DataFrame:
    """Deduplicate node pairs and drop self-pairs, putting the vector with fewer items first."""
    ordered_df = edges_df.select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return ordered_df.filter(F.col("node") != F.col("other")).distinct()


def _score_pairs(pairs_df: DataFrame, unit: DataFrame) -> DataFrame:
    """Compute cosine similarity over each pair's sparser vector and emit positive scores in both directions."""
    other_vectors_df = unit.toDF("other", "item", "other_value")
    products_df = lookup_join(
        lookup_join(pairs_df, unit, ["node"]), other_vectors_df, ["other", "item"]
    )
    cosine = F.least(F.sum(F.col("value") * F.col("other_value")), F.lit(1.0))
    reverse_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return (
        products_df.groupBy("node", "other")
        .agg(cosine.alias("similarity"))
        .filter(F.col("similarity") > 0)
        .select(
            F.inline(F.array(F.struct("node", "other"), reverse_edge)),
            "similarity",
            F.lit(True).alias("new"),
        )
    )


def _best(edges_df: DataFrame, n: int) -> DataFrame:
    """Return each node's top ``n`` edges by similarity. Ties break per node so duplicates do not form hubs."""
    return get_top_n_per_group(
        edges_df,
        ["node"],
        [F.desc("similarity"), "new", F.xxhash64("node", "other")],
        n,
        "rank",
    )
