"""Cluster near-duplicates by SimHash fingerprint, using an exact join on deletion variants.

If fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, some segment differs in at most
one bit (Zhang et al., "HmSearch"). Each segment is therefore indexed as is, and once per bit with that bit as a
wildcard. Fingerprints that share a variant are candidate pairs and are verified on all 64 bits. For ``k = 3`` this
gives two 32-bit segments, which yield far fewer false positives than the four 16-bit segments exact matching needs.

Fingerprints under a hot variant are not paired directly. Matches still differ in at most ``k`` of the remaining bits,
so those bits are split and indexed recursively until no hot variants remain. No matching pair is lost.
"""

from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.llm.texts import apply_text_udf
from indexfeed.operators.graphs import connected_components
from indexfeed.operators.joins import lookup_join
from indexfeed.storage import materialize, scratch_scope

FINGERPRINT_BITS = 64
SEED = 42
# Maximum number of fingerprints to compare pairwise under one variant.
VARIANT_ENTRIES = 1_000

# Maximum number of salts per join key. A single fingerprint may account for a third of all rows.
_NUM_SALTS = 4_096
_SHINGLES_PER_BATCH = 1 << 16


def with_fingerprint(docs: DataFrame, words: int = 3) -> DataFrame:
    """Add the SimHash ``fingerprint`` of each full text as a signed 64-bit integer, without a shuffle.

    Text is split on ASCII whitespace and A-Z is lowercased. Every shingle of ``words`` words, including duplicates, is
    joined with spaces and hashed with XXH64; a shorter text is a single shingle. A bit is set if more than half the
    hashes have it set, so a tie leaves it unset. Null texts and texts without words get fingerprint zero. Shingles of
    a very long text are hashed in batches, but its words must fit in task memory.
    """
    return docs.withColumn(
        "fingerprint",
        apply_text_udf(partial(_compute_fingerprints, words=words), "long"),
    )


def as_hex(fingerprint: Column | str = "fingerprint") -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def find_simhash_components(
    docs: DataFrame,
    words: int = 3,
    max_distance: int = 3,
    variant_entries: int = VARIANT_ENTRIES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Two documents are connected if their fingerprints (see :func:`with_fingerprint`) differ in at most ``max_distance``
    bits, so all texts without words share a component. Texts are read once and never shuffled, and fingerprints are
    deduplicated before the join. Duplicate rows are preserved, and null or duplicate IDs are allowed; a component with
    only null IDs has a null ``component_id``. Other columns are not read, and empty input gives empty output.
    """
    with scratch_scope() as scope:
        doc_fingerprints = materialize(
            with_fingerprint(docs.select("doc_id", "text"), words).drop("text")
        )
        distinct_fingerprints = materialize(
            doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
        )
        components = connected_components(
            find_hamming_pairs(distinct_fingerprints, max_distance, variant_entries)
        )
        component_col = F.coalesce("component", "fingerprint").alias("component")
        labelled = distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        labelled = materialize(labelled.select("fingerprint", "first", component_col))
        min_doc_ids = labelled.groupBy("component").agg(
            F.min("first").alias("component_id")
        )
        component_lookup = _salted_join(
            labelled, min_doc_ids, "component", "fingerprint"
        ).select("fingerprint", "component_id")
        doc_components = _salted_join(
            doc_fingerprints, component_lookup, "fingerprint", "doc_id"
        )
        return scope.keep(
            doc_components.select("doc_id", "fingerprint", "component_id")
        )


def drop_simhash_duplicates(
    docs: DataFrame, words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each component from :func:`find_simhash_components`.

    Columns are unchanged. Documents are filtered by ID, so texts are hashed only once. Rows that share an ID are kept
    or dropped together, and are kept if it is the smallest in any component. Rows with a null ID are kept. Null and
    empty texts are duplicates of each other. A very long text's words must fit in task memory, and empty input gives
    empty output.
    """
    with scratch_scope() as scope:
        components = find_simhash_components(docs, words, max_distance)
        canonical_flags = components.groupBy("doc_id").agg(
            F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
        )
        ids_to_drop = scope.keep(canonical_flags.filter("NOT leads").select("doc_id"))
    packed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup_join(packed_docs, ids_to_drop, ["doc_id"], "left_anti").select(
        "row.*"
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = 3,
    variant_entries: int = VARIANT_ENTRIES,
) -> DataFrame:
    """Return all pairs ``a < b`` of the distinct ``fingerprint`` values within Hamming distance ``max_distance``."""
    if not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be from 0 to {FINGERPRINT_BITS - 1}")
    num_segments = max_distance // 2 + 1
    # A variant is defined by its ``fixed`` and ``wild`` (wildcard) bitmasks. All other bits are free.
    entries = fingerprints.select(
        "fingerprint",
        *(F.lit(0).cast("long").alias(name) for name in ("fixed", "wild")),
    )
    free_bits = F.expr("~(fixed | wild)")
    free_masks = [-1]
    pair_dfs = []
    while free_masks:
        candidates = materialize(
            _filter_candidate_entries(
                _expand_variants(entries, free_masks, num_segments)
            )
        )
        should_split = (F.col("entries") > variant_entries) & (
            F.bit_count(free_bits) >= num_segments
        )
        pair_dfs.append(_verified(candidates.filter(~should_split), max_distance))
        entries = candidates.filter(should_split)
        free_masks = [row[0] for row in entries.select(free_bits).distinct().collect()]
    return reduce(DataFrame.union, pair_dfs).distinct()


def _compute_fingerprints(texts: pa.Array, words: int) -> pa.Array:
    from xxhash import xxh64_intdigest

    majority_bits = np.zeros((len(texts), FINGERPRINT_BITS), bool)
    for row, text in enumerate(texts.to_pylist()):
        tokens = text.lower().split()
        shingle_size = min(words, len(tokens))
        shingles = map(
            b" ".join,
            zip(
                *(islice(tokens, offset, None) for offset in range(shingle_size)),
                strict=False,
            ),
        )
        hashes = map(xxh64_intdigest, shingles, repeat(SEED))
        bit_counts = 0
        while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, FINGERPRINT_BITS)
                .sum(axis=0, dtype=np.int32)
            )
        majority_bits[row] = bit_counts > (len(tokens) - shingle_size + 1) // 2
    return pa.array(np.packbits(majority_bits, axis=1).view("<i8").ravel())


def _build_variant_masks(free_mask: int, num_segments: int) -> list[tuple[int, int]]:
    """Split the bits of ``free_mask`` into segments and return each variant's fixed and wildcard masks."""
    bits = [
        1 << bit if bit < FINGERPRINT_BITS - 1 else -(1 << bit)
        for bit in range(FINGERPRINT_BITS)
        if free_mask >> bit & 1
    ]
    segments = [
        bits[len(bits) * i // num_segments : len(bits) * (i + 1) // num_segments]
        for i in range(num_segments)
    ]
    return [
        (sum(segment) - wildcard, wildcard)
        for segment in segments
        for wildcard in (0, *segment)
    ]


def _expand_variants(
    entries: DataFrame, free_masks: list[int], num_segments: int
) -> DataFrame:
    """Explode each entry into one row per variant of its free bits (one of ``free_masks``) and add the signature."""

    def build_variants_sql(mask: int) -> str:
        return ", ".join(
            f"struct({fixed}L, {wildcard}L)"
            for fixed, wildcard in _build_variant_masks(mask, num_segments)
        )

    when_clauses = " ".join(
        f"WHEN {mask}L THEN array({build_variants_sql(mask)})" for mask in free_masks
    )
    return (
        entries.select(
            "*",
            F.inline(F.expr(f"CASE ~(fixed | wild) {when_clauses} END")).alias(
                "more_fixed", "more_wild"
            ),
        )
        .selectExpr(
            "fingerprint", "fixed | more_fixed AS fixed", "wild | more_wild AS wild"
        )
        .withColumn("signature", F.expr("xxhash64(fixed, wild, fingerprint & fixed)"))
    )


def _filter_candidate_entries(entries: DataFrame) -> DataFrame:
    """Keep the entries that can form a candidate pair, adding their signature's row count as ``entries``.

    Fingerprints that agree on a wildcard bit already match under the variant without that wildcard. A wildcard variant
    therefore only needs to pair those that differ there, which avoids pairing a common segment again for every bit.
    """
    distinguishing_bits = F.expr("if(wild = 0, fingerprint, fingerprint & wild)")
    bits_differ = (F.min(distinguishing_bits) != F.max(distinguishing_bits)).alias(
        "differ"
    )
    signature_counts = entries.groupBy("signature").agg(
        F.count("*").alias("entries"), bits_differ
    )
    return lookup_join(
        entries,
        materialize(signature_counts.filter("differ").drop("differ")),
        ["signature"],
    )


def _verified(entries: DataFrame, max_distance: int) -> DataFrame:
    left = entries.selectExpr(
        "signature", "fingerprint & wild AS wildcards", "fingerprint AS a"
    )
    right = entries.selectExpr(
        "signature", "~fingerprint & wild AS wildcards", "fingerprint AS b"
    )
    candidates = left.join(right, ["signature", "wildcards"])
    return candidates.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Salt a many-to-one join to handle skew. Each ``lookup`` row is replicated once per salt used by its key."""
    salted = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(_NUM_SALTS)))
    salts_by_key = salted.groupBy(key).agg(F.collect_set("salt").alias("salts"))
    replicated_lookup = (
        lookup.join(salts_by_key, key)
        .withColumn("salt", F.explode("salts"))
        .drop("salts")
    )
    return salted.join(replicated_lookup, [key, "salt"]).drop("salt")
