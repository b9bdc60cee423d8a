"""Queries that run each corpus operator on a dataset directory and return one row of metrics or digests per document.

The directory contains ``documents`` and, for some queries, ``labels`` or ``benchmark``, each as ``<name>.parquet``.
"""

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexfeed.llm import mixing, quality_rules, token_records
from indexfeed.llm.decontamination import find_benchmark_passages
from indexfeed.llm.jaccard_join import find_near_duplicate_components
from indexfeed.llm.labelled import is_held_out
from indexfeed.llm.line_dedup import drop_common_lines
from indexfeed.llm.quality_model import fit_quality
from indexfeed.llm.recipe import (
    NUM_PRESERVED_LANGUAGES,
    MAX_RATE,
    QUALITY_THRESHOLD,
    NUM_SHARDS,
    TOXICITY_THRESHOLD,
    compute_mix_targets,
    read_table,
    shard_dimensions,
    read_training_labels,
)
from indexfeed.llm.repeats import remove_repeats
from indexfeed.llm.sharding import assign_shards
from indexfeed.llm.simhash import as_hex, find_simhash_components
from indexfeed.llm.suffix_index import SuffixIndex
from indexfeed.llm.texts import encode_utf8
from indexfeed.llm.toxicity import fit_toxicity
from indexfeed.storage import materialize, new_scratch_path

_INDEX_BATCHES = 3


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained without the 20% held-out fold."""
    docs = _read_texts(spark, sf_dir)
    return _select_predictions(
        fit_toxicity(docs, read_training_labels(spark, sf_dir)).score(docs),
        TOXICITY_THRESHOLD,
    )


def remove_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index the documents in batches by ascending ID and remove every duplicated 400-byte substring."""
    docs = _read_texts(spark, sf_dir)
    index = SuffixIndex(spark, new_scratch_path(spark), min_length=400)
    batch_bounds = docs.approxQuantile(
        "doc_id", [batch / _INDEX_BATCHES for batch in range(1, _INDEX_BATCHES)], 0.01
    )
    remaining_docs = docs
    for upper_bound in map(int, batch_bounds):
        index.add(remaining_docs.filter(F.col("doc_id") <= upper_bound))
        remaining_docs = docs.filter(
            (F.col("doc_id") > upper_bound) | F.col("doc_id").isNull()
        )
    index.add(remaining_docs)
    num_bytes = F.length(encode_utf8()).cast("long")
    return remove_repeats(docs, index).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count along a Hilbert curve over source, language and length."""
    return assign_shards(
        read_table(spark, sf_dir, "documents"), shard_dimensions(), NUM_SHARDS
    ).select(
        "doc_id",
        (F.length(encode_utf8()).cast("long") + 1).alias("size"),
        F.crc32(encode_utf8()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )


def token_record_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write each document's token IDs as records, read them back, and return token counts and checksums.

    The ``TOKENIZER_DIR`` environment variable must point to the directory containing the tokenizer file.
    """
    path = new_scratch_path(spark)
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_records.write_records(
        _read_texts(spark, sf_dir), path, tokenizer_path, end_id=1, by_word=True
    )
    index = token_records.read_index(spark, path)
    return token_records.map_records(
        index,
        path,
        _compute_token_digests,
        "doc_id long, start long, n_tokens long, ids_crc32 long",
    )


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters shared by at least three documents, keeping them only in the last one."""
    cleaned = drop_common_lines(
        _read_texts(spark, sf_dir), min_documents=3, min_length=20
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's contamination from the word 10-grams it shares with benchmark items."""
    matches = find_benchmark_passages(
        _read_texts(spark, sf_dir), read_table(spark, sf_dir, "benchmark"), window=10
    )
    return matches.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for quality, using a model trained without the 20% held-out fold."""
    docs = _read_texts(spark, sf_dir)
    return _select_predictions(
        fit_quality(docs, read_training_labels(spark, sf_dir)).score(docs),
        QUALITY_THRESHOLD,
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mixture with source weights cycling through 1, 2 and 3.

    The largest languages keep their share of the word count, as far as the per-source targets allow.
    """
    docs = read_table(spark, sf_dir, "documents")
    size = F.col("size")
    doc_sizes = materialize(
        docs.select("doc_id", "source", "lang", mixing.word_count().alias("size"))
    )
    lang_constraints = mixing.build_share_constraints(
        doc_sizes, size, F.col("lang"), NUM_PRESERVED_LANGUAGES
    )
    mixture = mixing.compute_mixture(
        doc_sizes,
        size,
        compute_mix_targets(doc_sizes, size),
        MAX_RATE,
        lang_constraints,
        strict=False,
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixture.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    components = find_near_duplicate_components(
        _read_texts(spark, sf_dir), words=5, threshold=0.75
    )
    return components.select("doc_id", "n_shingles", "component_id")


def evaluate_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for length, diversity, and fit to a language's character and word profile."""
    docs = read_table(spark, sf_dir, "documents")
    common_words = quality_rules.learn_common_words(docs)
    metrics = materialize(
        quality_rules.compute_quality_metrics(docs, common_words).select(
            "doc_id", *quality_rules.METRIC_COLUMNS
        )
    )
    results = quality_rules.apply_quality_rules(
        metrics, quality_rules.fit_language_profiles(metrics, common_words)
    )
    result_cols = [
        "base_failed",
        "kept",
        "nearest_lang",
        "class_distance",
        "word_distance",
    ]
    return results.select("doc_id", *quality_rules.COUNT_COLUMNS, *result_cols)


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find connected components of documents whose three-word-shingle SimHashes are within Hamming distance 3."""
    components = find_simhash_components(
        _read_texts(spark, sf_dir), words=3, max_distance=3
    )
    return components.select("doc_id", as_hex().alias("fingerprint"), "component_id")


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents").select("doc_id", "text")


def _select_predictions(scored_docs: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def _compute_token_digests(records: pa.RecordBatch) -> pa.RecordBatch:
    token_ids = [np.asarray(ids.values, "<u4") for ids in records["ids"]]
    counts, checksums = (
        pa.array([func(ids) for ids in token_ids], pa.int64())
        for func in (len, zlib.crc32)
    )
    return (
        records.drop_columns("ids")
        .append_column("n_tokens", counts)
        .append_column("ids_crc32", checksums)
    )
