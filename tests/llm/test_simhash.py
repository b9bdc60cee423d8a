import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from indexfeed.llm import simhash
from indexfeed.llm.simhash import (
    as_hex,
    find_hamming_pairs,
    drop_simhash_duplicates,
    find_simhash_components,
    with_fingerprint,
)
from tests.builders import make_df
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    NON_WHITESPACE_PATTERN,
    create_documents_df,
    sort_rows,
    edge_case_rows,
    with_conflicting_columns,
    words,
)


def compute_fingerprint(text):
    tokens = NON_WHITESPACE_PATTERN.findall(
        (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    shingles = (
        [" ".join(tokens[i : i + 3]) for i in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_clusters(rows):
    fingerprints = [compute_fingerprint(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (
            labels[a] != labels[b]
            and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_doc_ids = {}
    for (doc_id, _), label in zip(rows, labels, strict=True):
        if doc_id is not None:
            min_doc_ids[label] = min(doc_id, min_doc_ids.get(label, doc_id))
    return sort_rows(
        (row[0], f"{fingerprint:016x}", min_doc_ids.get(label))
        for row, fingerprint, label in zip(rows, fingerprints, labels, strict=True)
    )


def create_fingerprints_df(spark, fingerprints):
    return make_df(spark, [(value,) for value in fingerprints], "fingerprint long")


def flip_random_bits(rng, centre, bits, max_flips):
    value = centre ^ sum(
        1 << bit for bit in rng.sample(bits, rng.randint(0, max_flips))
    )
    return value - (value >> 63 << 64)


def brute_force_pairs(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(sorted(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def test_components_match_brute_force_on_chains_duplicates_and_edge_cases(spark):
    rng = random.Random(21)
    edited_words = words(rng, 400)
    texts = ["a b", "A\tB", "a b c d", "É b", "é b", "go " * 50, "a b c d"]
    for _ in range(40):
        edited_words[rng.randrange(400)] = "edited"
        texts += [" ".join(edited_words)] * rng.randint(1, 2)
    rows = [
        *enumerate(texts + [" ".join(words(rng, 60)) for _ in range(20)]),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["fingerprint", "component", "salt", "first"]
    )
    actual = sort_rows(
        find_simhash_components(docs)
        .select("doc_id", as_hex(), "component_id")
        .collect()
    )
    assert actual == brute_force_clusters(rows)
    assert len({row[1] for row in actual}) > len({row[2] for row in actual}) + 10
    assert {row for row in actual if row[1] == "0" * 16} == {
        (doc_id, "0" * 16, 9000) for doc_id in (9000, 9001, 9002, None)
    }


def test_single_shingle_fingerprint_equals_its_hash_and_tied_bits_are_zero(spark):
    fingerprints_df = with_fingerprint(
        create_documents_df(spark, [(1, " One\ntwo  É "), (2, "a b c d")])
    )
    common_bits = F.xxhash64(F.lit("a b c")).bitwiseAND(F.xxhash64(F.lit("b c d")))
    expected = F.when(F.col("doc_id") == 1, F.xxhash64(F.lit("one two É"))).otherwise(
        common_bits
    )
    assert fingerprints_df.filter(F.col("fingerprint") == expected).count() == 2


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_hamming_pairs_match_brute_force_for_any_bit_positions(spark, distance):
    rng = random.Random(22)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    fingerprints = {
        flip_random_bits(rng, centre, bits, 4)
        for centre in centres
        for bits in [range(64), (0, 31, 32, 63)] * 20
    }
    actual = find_hamming_pairs(
        create_fingerprints_df(spark, fingerprints), distance
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_pairs(fingerprints, distance)


def test_oversized_variant_buckets_are_split_without_losing_pairs(spark, monkeypatch):
    max_bucket_sizes = []
    original_verified = simhash._verified

    def record_bucket_size(entries, distance):
        max_bucket_sizes.append(entries.agg(F.max("entries")).first()[0] or 0)
        return original_verified(entries, distance)

    monkeypatch.setattr(simhash, "_verified", record_bucket_size)
    rng = random.Random(23)
    fingerprints = {
        flip_random_bits(rng, 0x0123456789ABCDEF, bits, 5)
        for bits in [range(31, 64), range(47, 64), range(64)] * 120
    }
    actual = find_hamming_pairs(
        create_fingerprints_df(spark, fingerprints), variant_entries=30
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_pairs(fingerprints, 3)
    assert len(max_bucket_sizes) >= 3 and max(max_bucket_sizes) <= 30


def test_deduplication_keeps_first_document_per_component_unchanged(spark):
    text = " ".join(words(random.Random(24), 3_000))
    rows = [
        (7, text),
        (3, f"{text} more"),
        (5, text),
        (8, text),
        (8, "alone"),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["row", "leads", "component_id", "_key_hash"]
    )
    representative_ids = {
        component_id for _, _, component_id in brute_force_clusters(rows)
    } | {None}
    assert representative_ids & {3, 5, 7, 8, 9000, 9001} == {3, 8, 9000}
    deduplicated_df = drop_simhash_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sort_rows(deduplicated_df.collect()) == sort_rows(
        row for row in docs.collect() if row.doc_id in representative_ids
    )


def test_handles_empty_input(spark):
    assert (
        find_simhash_components(create_documents_df(spark, [])).collect()
        == drop_simhash_duplicates(create_documents_df(spark, [])).collect()
        == []
    )
