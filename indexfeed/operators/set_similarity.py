"""Find all pairs of near-duplicate sets without an all-pairs comparison.

Sets are stored as ``(id, item)`` rows and compared by Jaccard similarity. Identical sets are first
deduplicated to one representative. Each set's items are then sorted by ascending frequency: two sets
that meet the threshold must share one of their first few items (prefix filtering, as in Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection"). Very common items therefore rarely appear
in a prefix or generate candidates. Candidates are verified by counting shared items.

The threshold is a fraction and all comparisons use integer arithmetic, so borderline pairs are exact.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.functions import set_fingerprint
from indexfeed.operators.graphs import connected_components
from indexfeed.operators.joins import block_join, lookup_join
from indexfeed.operators.ordered import with_rank
from indexfeed.storage import materialize

# When clustering, items that appear in more prefixes than this are handled by comparing against a pivot set.
FREQUENT_ITEM_THRESHOLD = 200


@dataclass(frozen=True)
class _Sets:
    """Materialized intermediate results shared by pair search and clustering.

    Attributes:
        copies: ``(id, representative, size)``; the representative is the smallest id among identical sets.
        items: ``(id, item, size, rank)`` for representatives only, ranked by ascending item frequency.
    """

    copies: DataFrame
    items: DataFrame
    threshold: Fraction

    @classmethod
    def prepare(cls, members_df: DataFrame, threshold: Fraction) -> "_Sets":
        if not 0 < threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1: {threshold}"
            )
        members_df = materialize(members_df.select("id", "item"))
        copies_df = materialize(_group_identical_sets(members_df))
        representatives_df = copies_df.filter(
            F.col("id") == F.col("representative")
        ).select("id", "size")
        deduplicated_df = lookup_join(members_df, representatives_df, ["id"])
        frequencies_df = members_df.groupBy("item").agg(F.count("*").alias("frequency"))
        items_df = lookup_join(deduplicated_df, frequencies_df, ["item"])
        ranked_df = with_rank(items_df, ["id"], ["frequency", "item"], "rank")
        return cls(copies_df, materialize(ranked_df.drop("frequency")), threshold)

    def prefixes(self) -> DataFrame:
        """Return each set's prefix: the leading items that must include its first match with any similar set."""
        remaining = F.col("size") - F.col("rank") + 1
        return self.items.filter(
            remaining * self.threshold.denominator
            >= F.col("size") * self.threshold.numerator
        )

    def candidates(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Return the pairs that could reach the threshold, assuming the joined prefix item is their first match."""
        joined_df = block_join(
            _add_side_suffix(left_df, "a"),
            _add_side_suffix(right_df, "b"),
            "item",
            spread_by="a",
        )
        max_overlap = (
            F.least(
                F.col("size_a") - F.col("rank_a"), F.col("size_b") - F.col("rank_b")
            )
            + 1
        )
        return joined_df.filter(
            (F.col("a") != F.col("b")) & self._reaches_threshold(max_overlap)
        )

    def all_candidates(self) -> DataFrame:
        """Return candidate pairs across all sets, with ``a`` as the smaller set and ties broken by id.

        Matching a set of equal or greater size requires more overlap, so a shorter prefix suffices for ``a``.
        """
        prefixes_df = self.prefixes()
        remaining = F.col("size") - F.col("rank") + 1
        min_union_size = 2 * F.col("size") - remaining
        short_prefixes_df = prefixes_df.filter(
            remaining * self.threshold.denominator
            >= min_union_size * self.threshold.numerator
        )
        a, b = (
            F.struct(F.col(f"size_{side}").alias("size"), F.col(side).alias("id"))
            for side in "ab"
        )
        return self.candidates(short_prefixes_df, prefixes_df).filter(a < b)

    def verified(self, candidates_df: DataFrame) -> DataFrame:
        """Return the distinct candidates that meet the threshold, with ``a < b`` and their ``shared_count``."""
        a, b = (
            F.struct(F.col(side).alias("id"), F.col(f"size_{side}").alias("size"))
            for side in "ab"
        )
        pairs_df = candidates_df.select(*_build_ordered_pair(a, b)).distinct()
        items_a_df = self.items.select(F.col("id").alias("a"), "item")
        items_b_df = self.items.select(F.col("id").alias("b"), "item")
        shared_items_df = lookup_join(
            lookup_join(pairs_df, items_a_df, ["a"]), items_b_df, ["b", "item"]
        )
        overlaps_df = shared_items_df.groupBy("a", "b", "size_a", "size_b").agg(
            F.count("*").alias("shared_count")
        )
        return overlaps_df.filter(self._reaches_threshold(F.col("shared_count")))

    def _reaches_threshold(self, shared_count: Column) -> Column:
        union_size = F.col("size_a") + F.col("size_b") - shared_count
        return (
            shared_count * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )


def find_similar_pairs(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs ``a < b`` at or above the threshold, with ``size_a``, ``size_b`` and ``shared_count``."""
    sets = _Sets.prepare(members_df, threshold)
    edges_df = sets.verified(sets.all_candidates())
    self_edges_df = sets.copies.filter(F.col("id") != F.col("representative")).select(
        F.col("representative").alias("a"),
        F.col("representative").alias("b"),
        F.col("size").alias("shared_count"),
    )
    edges_df = materialize(
        edges_df.select("a", "b", "shared_count").unionByName(self_edges_df.distinct())
    )

    def select_copies(side: str) -> DataFrame:
        return sets.copies.select(
            F.col("representative").alias(side),
            F.struct("id", "size").alias(f"copy_{side}"),
        )

    # Expand each edge between representatives into all pairs of the sets they represent.
    expanded_df = block_join(
        lookup_join(edges_df, select_copies("a"), ["a"]),
        select_copies("b"),
        "b",
        spread_by="copy_a",
    )
    unique_pairs_df = expanded_df.filter(
        (F.col("a") != F.col("b")) | (F.col("copy_a") < F.col("copy_b"))
    )
    return unique_pairs_df.select(
        *_build_ordered_pair(F.col("copy_a"), F.col("copy_b")), "shared_count"
    )


def cluster_similar_sets(
    members_df: DataFrame,
    threshold: Fraction,
    frequent_item_threshold: int = FREQUENT_ITEM_THRESHOLD,
) -> DataFrame:
    """Return each set's ``id`` and ``group``, the smallest id in its connected component of similar sets.

    A large cluster of near-duplicates has quadratically many similar pairs, but needs only enough to
    stay connected. Sets that share a frequent prefix item are therefore first compared with one pivot
    set. Those that match the pivot are already connected and are not paired with each other on that item.
    """
    sets = _Sets.prepare(members_df, threshold)
    prefixes_df = sets.prefixes()
    pivot = F.min(F.struct(F.xxhash64("id", "item"), "id", "size")).alias("pivot")
    pivots_df = (
        prefixes_df.groupBy("item")
        .agg(F.count("*").alias("sets"), pivot)
        .filter(F.col("sets") > frequent_item_threshold)
    )
    if pivots_df.isEmpty():
        edges_df = sets.verified(sets.all_candidates())
    else:
        pivots_df = pivots_df.select(
            "item", F.col("pivot.id").alias("b"), F.col("pivot.size").alias("size_b")
        )
        pivot_candidates_df = lookup_join(
            _add_side_suffix(prefixes_df, "a"), pivots_df, ["item"]
        ).filter(F.col("a") != F.col("b"))
        pivot_edges_df = materialize(sets.verified(pivot_candidates_df))
        symmetric_edges_df = pivot_edges_df.select("a", "b").union(
            pivot_edges_df.select("b", "a")
        )
        matched_df = lookup_join(
            pivot_candidates_df, symmetric_edges_df, ["a", "b"], "left_semi"
        ).select(F.col("a").alias("id"), "item")
        unmatched_df = materialize(
            prefixes_df.join(matched_df, ["id", "item"], "left_anti")
        )
        edges_df = pivot_edges_df.unionByName(
            sets.verified(sets.candidates(unmatched_df, prefixes_df))
        )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "representative"
    )
    assignments_df = lookup_join(sets.copies, components_df, ["representative"], "left")
    return assignments_df.select(
        "id", F.coalesce("component", "representative").alias("group")
    )


def _group_identical_sets(members_df: DataFrame) -> DataFrame:
    """Return each set's size and representative, the smallest id among identical sets."""
    fingerprint = set_fingerprint(F.col("item").cast("string"))
    sets_df = members_df.groupBy("id").agg(
        F.count("*").alias("size"), fingerprint.alias("fingerprint")
    )
    representatives_df = sets_df.groupBy("fingerprint").agg(
        F.min("id").alias("representative")
    )
    return lookup_join(sets_df, representatives_df, ["fingerprint"]).select(
        "id", "representative", "size"
    )


def _build_ordered_pair(left: Column, right: Column) -> list[Column]:
    """Flatten two ``(id, size)`` structs into the columns ``a``, ``b``, ``size_a`` and ``size_b``, with ``a < b``."""
    a = F.least(left, right)
    b = F.greatest(left, right)
    return [
        a["id"].alias("a"),
        b["id"].alias("b"),
        a["size"].alias("size_a"),
        b["size"].alias("size_b"),
    ]


def _add_side_suffix(items_df: DataFrame, side: str) -> DataFrame:
    return items_df.withColumnsRenamed(
        {"id": side, "size": f"size_{side}", "rank": f"rank_{side}"}
    )
