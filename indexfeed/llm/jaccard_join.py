"""Cluster near-duplicates using an exact, size-aware heavy-light similarity join of shingle sets.

With shingles ordered rarest first, two sets that meet the threshold share ``c`` shingles within short prefixes.
Following Deng, Tao and Li, "Overlap Set Similarity Joins with Theoretical Guarantees":

- A *small* set enumerates the size-``c`` subsets of its prefix and is compared only with sets that share a subset.
- A *large* set would have too many subsets, so it scans the posting list of each shingle in its prefix.
- The size boundary between them is chosen to minimize estimated cost.

A subset or a posting list's shingle is a *signature*, and sets that share one are candidates. Candidate pairs are never
materialized. Instead, related sets are co-located in *blocks*, which splits each signature's posting list into
*parts*, one or two per block. When two parts could contain a match, their sets are assigned to that *block pair*.
Each block pair receives an assigned set once, computes all overlaps on the full sets, and emits at most one edge per set.

Parts that are already connected are not compared, so the work for a near-duplicate cluster is linear in its size,
without missing any edge that could change a connected component.
"""

from fractions import Fraction
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from indexfeed.llm.frames import left_join_lookup, with_running_total, settle
from indexfeed.llm.overlaps import label_components, overlaps
from indexfeed.llm.shingle_sets import build_shingle_sets
from indexfeed.llm.texts import text_key, encode_utf8
from indexfeed.operators.graphs import connected_components
from indexfeed.operators.joins import lookup_join
from indexfeed.storage import materialize, scratch_scope, replace_materialized

SUBSET_SIZE = 2
# Cost of scanning and verifying one posting list entry, relative to shuffling one signature.
SCAN_COST = 0.005
# Pair all unresolved parts once that replicates each entry to at most this many block pairs on average.
CELLS_PER_ENTRY = 3
# Maximum sets per block, and maximum shingles per block excluding its last set.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1 << 19
# Approximate number of parts per band. A task pairs one band of a posting list with another.
BAND_PARTS = 32


def find_near_duplicate_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.75,
    boundary: int | None = None,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the row's connected component.

    A document's shingle set holds its distinct n-grams of ``words`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Two documents match if their Jaccard similarity is at least
    ``threshold``. ``boundary`` overrides the cost-based maximum size of a small set and does not affect results.

    Text that is null or has no words gives an empty set and matches nothing. Rows are keyed by text, so null
    and duplicate ids are safe; a component with only null ids gets a null ``component_id``. A task needs memory
    for about 30 times the size of a very long text. Empty input stays empty, and existing columns with the output
    names are overwritten.
    """
    with scratch_scope() as scope:
        texts = _cluster_distinct_texts(docs, words, threshold, boundary)
        component_ids = texts.groupBy("component").agg(
            F.min("first.doc_id").alias("component_id")
        )
        component_lookup = lookup_join(texts, component_ids, ["component"]).select(
            "key", F.col("size").alias("n_shingles"), "component_id"
        )
        component_lookup = scope.keep(component_lookup)
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return left_join_lookup(docs, text_key(), component_lookup).withColumn(
        "component_id", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each component, with its columns unchanged.

    A row with a null id is kept only if its component has no non-null id. Rows without words match nothing, so
    they are kept. Rows with the same id and text are deduplicated to one.
    """
    with scratch_scope() as scope:
        texts = _cluster_distinct_texts(docs, words, threshold, None)
        representatives = (
            texts.filter("size > 0")
            .groupBy("component")
            .agg(F.min(F.struct("first", "key")).alias("best"))
        )
        representative_keys = representatives.select("best.key", "best.first.doc_id")
        empty_doc_keys = docs.select(text_key().alias("key"), "doc_id").join(
            texts.filter("size = 0"), "key", "left_semi"
        )
        retained_keys = scope.keep(
            representative_keys.unionByName(empty_doc_keys.distinct()).select(
                F.struct("key", "doc_id").alias("identity")
            )
        )
    rows = docs.select(
        F.struct(text_key().alias("key"), "doc_id").alias("identity"),
        F.struct("*").alias("row"),
    )
    row_number = F.row_number().over(
        Window.partitionBy("identity").orderBy(F.xxhash64(F.to_json("row")))
    )
    return (
        rows.join(retained_keys, "identity", "left_semi")
        .withColumn("copy", row_number)
        .filter("copy = 1")
        .select("row.*")
    )


def choose_size_boundary(sets: DataFrame, threshold: Fraction) -> int:
    """Return the set size limit for subset enumeration that minimizes total cost, estimated per size bucket."""
    prefix_length = _prefix_length(threshold, SUBSET_SIZE).cast("double")
    subset_count = F.lit(1.0)
    for i in range(SUBSET_SIZE):
        subset_count = subset_count * (prefix_length - i) / (i + 1)
    scan_cost = _prefix_length(threshold, 1) + SCAN_COST * F.col("list_entries")
    costs_by_size = sets.groupBy(F.ceil(8 * F.log2("size"))).agg(
        F.max("size"), F.sum(subset_count), F.sum(scan_cost)
    )
    buckets = [row[1:] for row in costs_by_size.collect()]

    def estimate_cost(boundary: int) -> float:
        min_indexed_size = _min_indexed_set_size(boundary, threshold)
        return sum(
            light_cost * (size <= boundary) + heavy_cost * (size >= min_indexed_size)
            for size, light_cost, heavy_cost in buckets
        )

    return min([0, *sorted(size for size, _, _ in buckets)], key=estimate_cost)


def _cluster_distinct_texts(
    docs: DataFrame, words: int, threshold: float, boundary: int | None
) -> DataFrame:
    """Return the ``key``, ``size``, ``component`` and ``first`` row of each distinct text."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    id_sort_key = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id")
    rows = docs.select(
        text_key().alias("key"),
        id_sort_key.alias("first"),
        F.length(encode_utf8()).alias("bytes"),
    )
    texts = materialize(
        rows.groupBy("key").agg(
            F.min("first").alias("first"), F.max("bytes").alias("bytes")
        )
    )
    sets = build_shingle_sets(
        docs, texts.agg(F.sum("bytes")).first()[0] or 0, words, exact_threshold
    )
    candidates = sets.filter("size(shared) > 0").drop("key")
    components = _find_components(
        candidates,
        exact_threshold,
        (
            choose_size_boundary(candidates, exact_threshold)
            if boundary is None
            else boundary
        ),
    )
    labelled = _with_component_labels(sets.select("key", "size", "set_id"), components)
    return materialize(
        labelled.join(texts, "key").select("key", "size", "component", "first")
    )


def _find_components(sets: DataFrame, threshold: Fraction, boundary: int) -> DataFrame:
    """Return the ``component`` of every ``set_id`` that has at least one match.

    While many candidates are unresolved, each part is paired only with its signature's pivots, which connects large
    clusters and resolves most candidates. A final pass pairs all remaining parts when few are left or progress stalls.
    It also runs if there is a task for every block pair, since any pass takes at least one wave of tasks.
    """
    small_sets = sets.filter(F.col("size") <= boundary)
    is_tiny = F.col("size") <= floor((SUBSET_SIZE - 1) / threshold**2)
    indexed_sets = sets.filter(
        (F.col("size") >= _min_indexed_set_size(boundary, threshold)) | is_tiny
    )
    entries = _generate_signatures(small_sets, threshold, SUBSET_SIZE).unionByName(
        _generate_signatures(indexed_sets, threshold, 1)
    )
    entries = materialize(
        _filter_unresolved_entries(entries.withColumn("component", F.col("set_id")))
    )
    components = sets.sparkSession.createDataFrame([], "set_id long, component long")
    final_pass_budget = CELLS_PER_ENTRY * entries.count()
    previous_cost = float("inf")
    while not entries.isEmpty():
        with scratch_scope() as scope:
            blocks = materialize(_assign_blocks(entries, threshold))
            parts = materialize(_split_posting_lists(entries, blocks))
            cost = _compute_posting_list_sizes(parts).agg(F.sum("seats")).first()[0]
            is_final_pass = (
                cost <= final_pass_budget
                or 2 * cost > previous_cost
                or _count_block_pairs(blocks) <= _get_task_count(blocks)
            )
            assignments = _assign_sets_to_block_pairs(
                _pair_all_parts(parts)
                if is_final_pass
                else _pair_parts_with_pivots(parts)
            )
            edges = settle(
                _verified(assignments, sets.join(blocks, "set_id"), threshold)
            )
            merged = scope.keep(connected_components(edges))
        remapped = lookup_join(
            components, merged.toDF("component", "into"), ["component"], "left"
        )
        remapped = remapped.select(
            "set_id", F.coalesce("into", "component").alias("component")
        )
        updated_components = (
            remapped.union(merged)
            .groupBy("set_id")
            .agg(F.min("component").alias("component"))
        )
        components = replace_materialized(components, updated_components)
        if is_final_pass:
            break
        relabelled = _with_component_labels(
            entries.select("signature", "set_id", "weight", "slack"), components
        )
        entries = replace_materialized(entries, _filter_unresolved_entries(relabelled))
        previous_cost = cost
    return components


def _min_indexed_set_size(boundary: int, threshold: Fraction) -> int:
    """Return the minimum set size in the inverted index, which covers large sets and small ones that could match them."""
    return floor(threshold * (boundary + 1))


def _prefix_length(threshold: Fraction, subset_size: int) -> Column:
    """Return the length of the ``shared`` prefix that contains the first ``subset_size`` shingles of any match's overlap."""
    min_overlap = F.expr(
        f"(size * {threshold.numerator} + {threshold.denominator - 1}) div {threshold.denominator}"
    )
    return F.least(F.size("shared") - min_overlap + subset_size, F.size("shared")).cast(
        "int"
    )


def _generate_signatures(
    sets: DataFrame, threshold: Fraction, subset_size: int
) -> DataFrame:
    """Generate one row per subset of each set's prefix. Single-shingle subsets form the inverted index.

    If a signature starts a pair's overlap, only the shingles after it can extend that overlap. This positional
    filter and the length filter reduce to one condition: each set's ``slack`` is at least the other's ``weight``.
    """
    rows = sets.select(
        "set_id",
        "size",
        F.lit(subset_size).cast("long").alias("signature"),
        F.size("shared").alias("after"),
        F.slice("shared", 1, _prefix_length(threshold, subset_size)).alias("rest"),
    )
    for _ in range(subset_size):
        rows = rows.select(
            "*", F.posexplode("rest").alias("skipped", "shingle")
        ).select(
            "set_id",
            "size",
            F.xxhash64("signature", "shingle").alias("signature"),
            (F.col("after") - F.col("skipped") - 1).alias("after"),
            F.slice("rest", F.col("skipped") + 2, F.size("rest")).alias("rest"),
        )
    weight = F.col("size") * threshold.numerator
    slack = (F.col("after").cast("long") + subset_size) * (
        threshold.numerator + threshold.denominator
    ) - weight
    return rows.select(
        "signature", "set_id", weight.alias("weight"), slack.alias("slack")
    )


def _with_component_labels(df: DataFrame, components: DataFrame) -> DataFrame:
    labelled = lookup_join(df, components, ["set_id"], "left")
    return labelled.withColumn("component", F.coalesce("component", "set_id"))


def _filter_unresolved_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries that could match a different component with the same signature.

    Adds ``entries``, the signature's entry count, and ``home``, its main component (the one with the most entries).
    """
    component_stats = entries.groupBy("signature", "component").agg(
        F.count("*").alias("entries"),
        F.min("weight").alias("weight"),
        F.max("slack").alias("slack"),
    )
    signature_stats = component_stats.groupBy("signature").agg(
        F.count("*").alias("parts"),
        F.sum("entries").alias("entries"),
        F.max_by("component", F.struct("entries", "component")).alias("home"),
        F.min("weight").alias("least_weight"),
        F.max("slack").alias("most_slack"),
    )
    joined = lookup_join(
        entries,
        signature_stats.filter("parts > 1 AND most_slack >= least_weight"),
        ["signature"],
    )
    candidates = joined.filter("slack >= least_weight AND most_slack >= weight")
    return candidates.select(
        "signature", "set_id", "component", "weight", "slack", "entries", "home"
    )


def _assign_blocks(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``component`` and assigned ``block`` of each unresolved set.

    Sets are sorted by their longest posting list so that each list spans few blocks. Lists with the same main component
    are co-located, as are the sets outside it, which are the only ones its many members still need to be compared with.
    """
    longest_list = F.max(F.struct("entries", "home", "signature")).alias("longest")
    sets = (
        entries.groupBy("set_id", "component", "weight")
        .agg(longest_list)
        .select("*", "longest.*")
    )
    load = F.greatest(
        F.expr(f"weight div {threshold.numerator}"),
        F.lit(-(-BLOCK_SHINGLES // BLOCK_SETS)),
    )
    sets = sets.select(
        "set_id",
        "component",
        "home",
        "signature",
        _is_outside_main_component(),
        load.alias("load"),
    )
    sets_with_offsets = with_running_total(
        sets, ["home", "away", "component", "signature", "set_id"], "load"
    )
    return sets_with_offsets.select(
        "set_id", "component", F.expr(f"before div {BLOCK_SHINGLES}").alias("block")
    )


def _count_block_pairs(blocks: DataFrame) -> int:
    num_blocks = blocks.agg(F.max("block")).first()[0] + 1
    return num_blocks * (num_blocks + 1) // 2


def _is_outside_main_component() -> Column:
    return (F.col("component") != F.col("home")).alias("away")


def _split_posting_lists(entries: DataFrame, blocks: DataFrame) -> DataFrame:
    """Split posting lists into parts by block and ``away`` flag, each with its ``members`` and their loosest bounds."""
    entries_with_blocks = lookup_join(entries, blocks.drop("component"), ["set_id"])
    return entries_with_blocks.groupBy(
        "signature", "block", _is_outside_main_component()
    ).agg(
        F.collect_list("set_id").alias("members"),
        F.min("component").alias("lowest"),
        F.max("component").alias("highest"),
        F.min("weight").alias("weight"),
        F.max("slack").alias("slack"),
        F.max(F.col("slack") - F.col("weight")).alias("room"),
    )


def _part_struct() -> Column:
    return F.struct("block", "away", "members", "lowest", "highest", "weight", "slack")


def _compute_posting_list_sizes(parts: DataFrame) -> DataFrame:
    """Count each signature's ``parts``, ``away_parts`` and ``seats``, an upper bound on its block pair assignments."""
    num_parts = F.count("*")
    num_outside_parts = F.count_if("away")
    num_entries = F.sum(F.size("members"))
    num_outside_entries = F.sum(F.size("members") * F.col("away").cast("int"))
    max_assignments = (
        num_outside_entries.cast("double") * num_parts
        + (num_entries - num_outside_entries).cast("double") * num_outside_parts
    )
    return parts.groupBy("signature").agg(
        num_parts.alias("parts"),
        num_outside_parts.alias("away_parts"),
        max_assignments.alias("seats"),
    )


def _pair_parts_with_pivots(parts: DataFrame) -> DataFrame:
    """Pair each part with two pivots: the part with the largest slack margin, and one sampled outside the main component.

    Sampling favours large parts and hashes only the block, so that a cluster's signatures agree on the pivot.
    """
    sample_key = F.when(
        F.col("away"), F.pmod(F.xxhash64("block"), F.lit(1 << 32)) / F.size("members")
    )
    max_margin_part = F.max_by(_part_struct(), F.struct("room", "block", "away"))
    pivots = parts.groupBy("signature").agg(
        F.array(max_margin_part, F.min_by(_part_struct(), sample_key)).alias("pivots")
    )
    return lookup_join(parts, pivots, ["signature"]).select(
        _part_struct().alias("one"), F.explode("pivots").alias("other")
    )


def _pair_all_parts(parts: DataFrame) -> DataFrame:
    """Pair each part outside the main component with every part of its posting list.

    For long lists, both sides of the join are salted into bands.
    """
    parts_with_sizes = lookup_join(
        parts, _compute_posting_list_sizes(parts), ["signature"]
    )
    band_counts = {
        "one": F.ceil(F.col("away_parts") / BAND_PARTS),
        "other": F.ceil(F.col("parts") / BAND_PARTS),
    }

    def salt_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        hashed_band = F.pmod(F.xxhash64("block"), band_counts[side]).alias(
            f"{side}_band"
        )
        replicated_band = F.explode(
            F.sequence(F.lit(0), band_counts[other_side] - 1)
        ).alias(f"{other_side}_band")
        return df.select(
            "signature", hashed_band, replicated_band, _part_struct().alias(side)
        )

    join_keys = ["signature", "one_band", "other_band"]
    salted_parts = salt_join_side(
        parts_with_sizes.filter("away_parts > 0"), "other", "one"
    ).repartition(_get_task_count(parts), *join_keys)
    part_pairs = salted_parts.hint("merge").join(
        salt_join_side(parts_with_sizes.filter("away"), "one", "other"), join_keys
    )
    return part_pairs.filter("NOT other.away OR one.block >= other.block")


def _assign_sets_to_block_pairs(part_pairs: DataFrame) -> DataFrame:
    """Return one row per ``set_id`` and block pair (``first``, ``second``) in which it could have a match."""
    candidates = part_pairs.filter(
        "least(one.lowest, other.lowest) < greatest(one.highest, other.highest)"
        " AND one.slack >= other.weight AND other.slack >= one.weight"
    )
    block_pairs = candidates.select(
        F.least("one.block", "other.block").alias("first"),
        F.greatest("one.block", "other.block").alias("second"),
        F.array_union("one.members", "other.members").alias("members"),
    )
    partitioned = block_pairs.repartition(
        _get_task_count(part_pairs), "first", "second"
    )
    return partitioned.select(
        "first", "second", F.explode("members").alias("set_id")
    ).distinct()


def _get_task_count(df: DataFrame) -> int:
    """Return an explicit partition count for small but compute-heavy stages, which AQE would otherwise coalesce."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _verified(
    assignments: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return component edges (``a``, ``b``) that connect all sets meeting the threshold within each block pair."""

    def verify_block_pair(key: tuple, group: pa.Table) -> pa.Table:
        left_indices, right_indices = (
            np.flatnonzero(group["block"].to_numpy() == block.as_py()) for block in key
        )
        overlap_counts = overlaps(
            group["shared"].take(left_indices), group["shared"].take(right_indices)
        )
        weights = group["size"].to_numpy() * threshold.numerator
        min_scaled_overlap = weights[left_indices, None] + weights[right_indices]
        row, column = np.nonzero(
            overlap_counts * (threshold.numerator + threshold.denominator)
            >= min_scaled_overlap
        )
        components, node_ids = np.unique(
            group["component"].to_numpy(), return_inverse=True
        )
        merged_components = components[
            label_components(
                len(components),
                node_ids[left_indices[row]],
                node_ids[right_indices[column]],
            )
        ]
        return pa.table({"a": components, "b": merged_components}).filter(
            components != merged_components
        )

    assigned_sets = lookup_join(
        assignments,
        sets.select("set_id", "block", "component", "size", "shared"),
        ["set_id"],
    )
    return (
        assigned_sets.drop("set_id")
        .groupBy("first", "second")
        .applyInArrow(verify_block_pair, "a long, b long")
    )
