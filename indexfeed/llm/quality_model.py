"""Score text quality with gradient-boosted trees over character, word and line features."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from indexfeed.llm.arrays import (
    HashLookup,
    lengths_to_row_indices,
    row_sums,
    mark_run_starts,
)
from indexfeed.llm.boosting import Forest, fit_forest
from indexfeed.llm.labelled import sample_training_documents
from indexfeed.llm.languages import COMMON_WORDS
from indexfeed.llm.texts import (
    WHITESPACE_DELIMITED,
    flatten_bytes,
    apply_text_udf,
    hash_shingles,
    split_words,
)

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digits": string.digits,
    "sentence_ends": ".?",
    "exclamations": "!",
    "pauses": ",;:",
    "symbols": "#*$%&<>",
    "bars": "|",
    "other_marks": "\"'()+-/=@[\\]^_`{}~",
    "spaces": " \t",
    "line_ends": "\n",
}
_BYTE_CLASS_TABLE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES.values())
            if chr(code) in chars
        ),
        len(_BYTE_CLASSES),
    )
    for code in range(256)
)
# Makes newline the only separator, so splitting with this table yields lines instead of words.
_LINE_TRANSLATION_TABLE = bytes.maketrans(b" \n", b"\t ")
_NGRAM_SIZES = (1, 2, 3, 5)

FEATURE_NAMES = (
    *(f"share_of_{name}" for name in (*_BYTE_CLASSES, "other_bytes")),
    "bytes",
    "words",
    "lines",
    "bytes_per_word",
    "words_per_line",
    "share_of_short_words",
    "share_of_long_words",
    "share_of_common_words",
    "share_of_repeated_lines",
    *(
        f"share_of_{metric}_{size}_grams"
        for size in _NGRAM_SIZES
        for metric in ("repeated", "commonest")
    ),
)


@dataclass(frozen=True)
class QualityModel:
    forest: Forest

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability that each document is high quality, based on its full text. Does not shuffle.

        Null text is scored as empty text, whose features are all zero. Rows are scored independently, so duplicates
        get the same score and empty input produces empty output. A very long text needs roughly 30 times its size in
        task memory. An existing ``output_col`` column is overwritten.
        """
        return docs.withColumn(output_col, self._scores())

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, preserving the input columns."""
        return docs.filter(self._scores() >= threshold)

    def _scores(self) -> Column:
        return apply_text_udf(
            lambda texts: pa.array(self.forest.probabilities(extract_features(texts))),
            "double",
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 50_000,
    trees: int = 80,
) -> QualityModel:
    """Train a model on at most ``max_documents`` labelled documents. With no training data, every text scores 0.5.

    Features are extracted from the full texts on the executors. Only labels and feature vectors (see
    :data:`FEATURE_NAMES`) are collected to the driver.
    """
    packed_features = apply_text_udf(
        lambda texts: pa.array(
            [row.tobytes() for row in extract_features(texts)], pa.binary()
        ),
        "binary",
    )
    training_df = sample_training_documents(docs, labels, label, max_documents).select(
        "label", packed_features.alias("row")
    )
    examples = (
        training_df.limit(max_documents)
        .toArrow()
        .sort_by([("row", "ascending"), ("label", "ascending")])
    )
    features = np.frombuffer(b"".join(examples["row"].to_pylist()), np.float32).reshape(
        len(examples), len(FEATURE_NAMES)
    )
    return QualityModel(fit_forest(features, examples["label"].to_numpy(), trees))


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in :data:`FEATURE_NAMES` order."""
    data, offsets = flatten_bytes(texts)
    words = split_words(texts, WHITESPACE_DELIMITED)
    lines = split_words(texts, _LINE_TRANSLATION_TABLE)
    byte_counts = np.diff(offsets)
    word_counts = np.maximum(words.counts, 1)
    num_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(
        np.arange(len(texts)) * num_classes, byte_counts
    ) + np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    class_counts = np.bincount(bin_indices, minlength=len(texts) * num_classes).reshape(
        len(texts), num_classes
    )
    common_hashes = split_words(
        pa.array([" ".join(word_list) for word_list in COMMON_WORDS.values()]),
        WHITESPACE_DELIMITED,
    ).hashes
    is_common = np.zeros(len(words.hashes), bool)
    is_common[HashLookup(np.unique(common_hashes)).find(words.hashes)[0]] = True
    columns = [
        *(class_counts.T / np.maximum(byte_counts, 1)),
        byte_counts,
        words.counts,
        lines.counts,
        row_sums(words.lengths, words.offsets) / word_counts,
        words.counts / np.maximum(lines.counts, 1),
        row_sums(words.lengths <= 3, words.offsets) / word_counts,
        row_sums(words.lengths >= 15, words.offsets) / word_counts,
        row_sums(is_common, words.offsets) / word_counts,
        _compute_repetition_ratios(lines.hashes, lines.counts)[0],
        *(
            ratio
            for ngram_size in _NGRAM_SIZES
            for ratio in _compute_repetition_ratios(*hash_shingles(words, ngram_size))
        ),
    ]
    return np.stack(columns, axis=1).astype(np.float32)


def _compute_repetition_ratios(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that duplicate an earlier one and the most frequent item's share."""
    row_bits = np.uint64(max(len(counts).bit_length(), 1))
    hash_bits = np.uint64(64) - row_bits
    keys = np.sort(
        lengths_to_row_indices(counts).view(np.uint64) << hash_bits | hashes >> row_bits
    )
    run_starts = np.flatnonzero(mark_run_starts(keys))
    row_indices = (keys[run_starts] >> hash_bits).view(np.int64)
    max_counts = np.zeros(len(counts), np.int64)
    np.maximum.at(max_counts, row_indices, np.diff(run_starts, append=len(keys)))
    totals = np.maximum(counts, 1)
    return (
        counts - np.bincount(row_indices, minlength=len(counts))
    ) / totals, max_counts / totals
