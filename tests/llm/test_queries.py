"""Tests for the named queries and the corpus pipeline on the sample dataset."""

import os
import random
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from indexfeed.definitions import get_sql_definition
from indexfeed.llm import queries
from indexfeed.llm.recipe import read_table
from indexfeed.llm.sharding import hilbert_index
from tests.comparison import assert_matches_sql
from tests.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
    write_dataset,
)
from tests.llm.test_quality_rules import brute_force_counts as counts_by_brute_force
from tests.llm.test_repeats import brute_force_remove_repeats as repeats_by_brute_force
from tests.llm.test_simhash import brute_force_clusters as classes_by_brute_force


@pytest.fixture(scope="module")
def sample(spark, sample_dir):
    """Return the sample documents ordered by doc_id."""
    return (
        read_table(spark, sample_dir, "documents")
        .fillna("", ["text"])
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.common_lines,
        queries.benchmark_overlap,
        queries.near_duplicate_components,
    ],
)
def test_queries_match_sql_definitions(spark, sample_dir, query):
    assert (
        assert_matches_sql(
            query(spark, sample_dir), get_sql_definition(query.__name__), sample_dir
        )
        > 0
    )


def test_repeated_passages_match_brute_force(spark, sample_dir, sample):
    sizes = {row.doc_id: len(row.text.encode()) for row in sample}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in repeats_by_brute_force(
            [(row.doc_id, row.text) for row in sample], 400
        )
    ]
    assert sort_rows(
        queries.remove_repeated_passages(spark, sample_dir).collect()
    ) == sort_rows(expected)


def test_hilbert_shards_match_in_memory_sort(spark, sample_dir, sample):
    def compute_rank_buckets(column):
        values = sorted(row[column] for row in sample)
        rank_sums = [
            bisect_left(values, row[column]) + bisect_right(values, row[column])
            for row in sample
        ]
        return [64 * rank_sum // (2 * len(values)) for rank_sum in rank_sums]

    hilbert_keys = hilbert_index(
        np.array(
            [compute_rank_buckets(column) for column in ("source", "lang", "n_chars")]
        ),
        6,
    ).tolist()
    expected, shard_sizes = [], Counter()
    for rank, (hilbert_key, row) in enumerate(
        sorted(zip(hilbert_keys, sample, strict=True), key=lambda pair: pair[0])
    ):
        shard = rank * 16 // len(sample)
        data = row.text.encode()
        expected.append(
            (
                row.doc_id,
                len(data) + 1,
                zlib.crc32(data),
                "rows",
                shard,
                shard_sizes[shard],
                None,
                hilbert_key,
            )
        )
        shard_sizes[shard] += 1
    assert sort_rows(queries.hilbert_shards(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_token_digests_match_direct_tokenization(spark, sample_dir, sample):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )
    expected, start = [], 0
    for row in sample:
        ids = [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert sort_rows(
        queries.token_record_digests(spark, sample_dir).collect()
    ) == sort_rows(expected)


def test_source_mix_meets_targets_and_preserves_language_distribution(
    spark, sample_dir, sample
):
    docs_by_id = {row.doc_id: row for row in sample}
    sizes = Counter()
    for row in sample:
        sizes.update({row.source: len(NON_WHITESPACE_PATTERN.findall(row.text))})
    weights, capped_sources = {
        source: i % 3 + 1 for i, source in enumerate(sorted(sizes))
    }, set()
    for _ in sizes:
        scale = (
            sizes.total() - sum(3 * sizes[source] for source in capped_sources)
        ) / sum(weights[source] for source in sizes.keys() - capped_sources)
        capped_sources |= {
            source for source in sizes if weights[source] * scale > 3 * sizes[source]
        }
    targets = {
        source: min(weights[source] * scale, 3 * sizes[source]) for source in sizes
    }

    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    lang_drift = Counter()
    for row in queries.source_mix(spark, sample_dir).collect():
        doc = docs_by_id.pop(row.doc_id)
        assert (row.size, row.source_size) == (
            len(NON_WHITESPACE_PATTERN.findall(doc.text)),
            sizes[doc.source],
        )
        assert row.target == pytest.approx(targets[doc.source]) and row.taken in range(
            0, 4 * row.size, row.size
        )
        sampled_sizes[doc.source] += row.taken
        max_doc_sizes[doc.source] = max(max_doc_sizes[doc.source], row.size)
        lang_drift[doc.lang] += (row.rate - 1) * row.size / sizes.total()
    assert not docs_by_id and all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
    assert max(map(abs, lang_drift.values())) < 1e-5


def test_quality_rules_match_brute_force_and_agree_with_labels(
    spark, sample_dir, sample
):
    results_by_id = {
        row.doc_id: row
        for row in queries.evaluate_quality_rules(spark, sample_dir).collect()
    }
    for doc in sample:
        counts, row = counts_by_brute_force(doc.text), results_by_id[doc.doc_id]
        assert row[1:7] == (
            *counts,
            counts[0] < 50 or 2 * counts[4] > counts[0],
        ) and not (row.kept and row.base_failed)
    labels = read_table(spark, sample_dir, "labels").collect()
    confusion_matrix = Counter(
        (row.quality, results_by_id[row.doc_id].kept)
        for row in labels
        if not results_by_id[row.doc_id].base_failed
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, False] >= 3 * confusion_matrix[0, True]
    )


def test_simhash_components_match_brute_force(spark, sample_dir, sample):
    expected = classes_by_brute_force([(row.doc_id, row.text) for row in sample])
    assert (
        sort_rows(queries.simhash_components(spark, sample_dir).collect()) == expected
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_held_out_accuracy(spark, sample_dir, query, label):
    rows = (
        query(spark, sample_dir)
        .join(read_table(spark, sample_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (row[label], row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion_matrix[0, 0] >= 5 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    )
    assert (
        confusion_matrix[0, 0] + confusion_matrix[1, 1]
        >= 0.95 * confusion_matrix.total()
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(18)
    benchmark_text = generate_prose(rng, 30)
    original = generate_prose(rng, 200)
    clean_rows = [
        (n, generate_prose(rng, rng.randint(60, 200)), "en", "abc"[n % 3])
        for n in range(120)
    ]
    low_quality_rows = [
        (200 + n, generate_prose(rng, 100).upper().replace(" ", "!! "), "en", "a")
        for n in range(40)
    ]
    duplicate_rows = [
        (300, original, "en", "c"),
        (301, original, "en", "c"),
        (302, original + " Amen.", "en", "c"),
    ]
    rows = [
        *clean_rows,
        *low_quality_rows,
        *duplicate_rows,
        (400, f"{generate_prose(rng, 80)} {benchmark_text}", "en", "c"),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows),
        ["score", "key", "row", "copies", "shard", "items"],
    )
    dataset_dir = write_dataset(
        tmp_path,
        documents=docs,
        labels=spark.createDataFrame(
            [(row[0], int(row[0] < 200)) for row in clean_rows + low_quality_rows],
            "doc_id long, quality int",
        ),
        benchmark=spark.createDataFrame(
            [(1, benchmark_text)], "item_id long, text string"
        ),
    )
    result = corpus_pipeline.run(spark, dataset_dir)
    assert result.columns == [*docs.columns, "curve", "slot"]
    output_rows = result.collect()
    doc_counts = Counter(row.doc_id for row in output_rows)
    assert not doc_counts.keys() & {
        301,
        302,
        400,
        *(row[0] for row in low_quality_rows),
    }
    # The long edge-case document puts the three clean sources below their target share, so each is upsampled.
    assert {doc_counts[row[0]] for row in [*clean_rows, duplicate_rows[0]]} == {3}
    assert len({(row.shard, row.slot) for row in output_rows}) == len(output_rows)
    assert {row.shard for row in output_rows} == set(range(16))
    assert {row["copies"] for row in output_rows} == {"mine"}


@pytest.mark.parametrize(
    ("stage", "gone", "added"),
    [
        (corpus_pipeline.keep_good_quality, [], []),
        (corpus_pipeline.keep_one_of_near_copies, [9020], []),
        (corpus_pipeline.drop_benchmark_leaks, [9006], []),
        (corpus_pipeline.mix_sources, [9000, 9001, 9002, None], []),
        (corpus_pipeline.shard_along_curve, [], ["curve", "shard", "slot"]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, gone, added
):
    rows = [(doc_id, text, None, None) for doc_id, text in edge_case_rows()]
    longest_text_suffix = " ".join(rows[6][1].split()[-10:])
    dataset_dir = write_dataset(
        tmp_path,
        labels=spark.createDataFrame(
            [(9020, 1), (None, 0)], "doc_id long, quality int"
        ),
        benchmark=spark.createDataFrame(
            [(1, longest_text_suffix), (None, None)], "item_id long, text string"
        ),
    )
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["score", "key", "row", "copies", "items"]
    )
    result = stage(spark, docs, dataset_dir)
    assert result.columns == docs.columns + added
    assert Counter(row.doc_id for row in result.collect()) == Counter(
        row[0] for row in rows
    ) - Counter(gone)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    labels_df, benchmark_df = (
        spark.createDataFrame([], schema)
        for schema in ("doc_id long, quality int", "item_id long, text string")
    )
    dataset_dir = write_dataset(
        tmp_path,
        documents=create_documents_df(spark, []),
        labels=labels_df,
        benchmark=benchmark_df,
    )
    assert corpus_pipeline.run(spark, dataset_dir).count() == 0
