"""Score toxicity with a bag-of-subwords model: embeddings are averaged over a text and fed to a linear softmax.

Each word is represented by itself and its character n-grams, so an unseen misspelling shares most of its embeddings
with the correctly spelled word. Subwords are hashed into an embedding table, which is trained jointly with the output
layer. Executors compute word counts for a bounded sample and run inference. The counts are staged, then loaded one
partition at a time as sparse bags for mini-batch training in numpy.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexfeed.llm.arrays import (
    list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    struct_array,
)
from indexfeed.llm.labelled import sample_training_documents
from indexfeed.llm.texts import (
    ALPHANUMERIC,
    flatten_bytes,
    hash_ngrams,
    hash_spans,
    apply_text_udf,
    iter_text_slices,
    split_words,
)
from indexfeed.storage import staged

NGRAM_SIZES = range(3, 7)
BUCKET_BITS = 21
# Number of neutral words added to each text's average, so one spurious match cannot dominate a short text.
PADDING_WORDS = 20
# Subword frequencies are expressed per this many words, which puts an informative subword's value near 1.
_BAG_SCALE = 100
_MAX_SLICE_BYTES = 2 << 20
_MIN_STEP_SCALE = 1e-6
# Number of documents held in memory at a time during training.
_DOCUMENTS_PER_PART = 1_000


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for :func:`train`.

    Attributes:
        rate: Initial learning rate. Decays linearly to zero.
        smoothing: Pseudo-count added to each subword, split by the class prior, to dampen noise from rare subwords.
        contrast: Exponent applied to a subword's log-count ratio to scale its learning rate.
    """

    dimensions: int = 4
    batch_documents: int = 128
    min_steps: int = 100
    rate: float = 0.4
    smoothing: float = 2.0
    contrast: int = 6


@dataclass(frozen=True)
class Bags:
    """Sparse representation of texts as bags of words, and of their distinct words as bags of subwords.

    Text ``t`` contains the words ``word[i]`` with weights ``share[i]``, for ``offsets[t] <= i < offsets[t + 1]``.
    Likewise, ``subword_offsets`` delimits each word's slice of ``subword``, which holds embedding table row indices.
    """

    offsets: np.ndarray
    word: np.ndarray
    share: np.ndarray
    subword_offsets: np.ndarray
    subword: np.ndarray

    @staticmethod
    def of(word_counts: pa.Array) -> "Bags":
        """Build bags from the output of :func:`count_words`."""
        lengths = pc.list_value_length(word_counts).to_numpy()
        entries = word_counts.flatten()
        words = entries.field("word").dictionary_encode()
        term_counts = entries.field("times").to_numpy()
        words_per_text = np.bincount(
            lengths_to_row_indices(lengths), term_counts, len(lengths)
        )
        weights = (
            _BAG_SCALE
            * term_counts
            / np.repeat(words_per_text + PADDING_WORDS, lengths)
        )
        chunks = [
            _hash_subwords(words.dictionary[span])
            for span in iter_text_slices(words.dictionary, 1 << 16)
        ]
        counts, subword_ids = (
            np.concatenate([np.zeros(0, np.int32), *(chunk[i] for chunk in chunks)])
            for i in (0, 1)
        )
        return Bags(
            lengths_to_offsets(lengths),
            words.indices.to_numpy(),
            weights,
            lengths_to_offsets(counts),
            subword_ids,
        )

    def take(self, texts: np.ndarray) -> "Bags":
        lengths = self.offsets[texts + 1] - self.offsets[texts]
        entry_indices = ranges(self.offsets[texts], lengths)
        unique_words, word_ids = np.unique(
            self.word[entry_indices], return_inverse=True
        )
        counts = (
            self.subword_offsets[unique_words + 1] - self.subword_offsets[unique_words]
        )
        subword_ids = self.subword[ranges(self.subword_offsets[unique_words], counts)]
        return Bags(
            lengths_to_offsets(lengths),
            word_ids,
            self.share[entry_indices],
            lengths_to_offsets(counts),
            subword_ids,
        )

    def average(self, subword_values: np.ndarray) -> np.ndarray:
        """Return the weighted average of ``subword_values`` for each text."""
        word_values = np.add.reduceat(
            subword_values[self.subword], self.subword_offsets[:-1]
        )
        return np.bincount(
            lengths_to_row_indices(np.diff(self.offsets)),
            self.share * word_values[self.word],
            len(self.offsets) - 1,
        )

    def gather(self, text_values: np.ndarray) -> np.ndarray:
        """Return the weighted sum of ``text_values`` for each subword (the transpose of :meth:`average`)."""
        counts = np.diff(self.subword_offsets)
        weighted = self.share * np.repeat(text_values, np.diff(self.offsets))
        word_values = np.bincount(self.word, weighted, len(counts))
        return np.bincount(
            self.subword, np.repeat(word_values, counts), 1 << BUCKET_BITS
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Classifier with one ``embeddings`` row per hash bucket and one ``output`` column per class (clean, toxic)."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @property
    def leanings(self) -> np.ndarray:
        """Each embedding's contribution to the logit margin (toxic minus clean), which determines the softmax."""
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0]).astype(
            self.embeddings.dtype
        )

    def probabilities(self, bags: Bags) -> np.ndarray:
        return _toxic_probability(self._margins(bags))

    def gradients(
        self, bags: Bags, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the active embedding rows and the summed cross-entropy gradients for those rows, output and bias."""
        error_sign = 1 - 2 * labels
        class_signs = np.array([-1.0, 1.0])
        # Compute the wrong-class probability directly, as 1 - P(correct) would round small errors to zero.
        error = error_sign * _toxic_probability(error_sign * self._margins(bags))
        subword_errors = bags.gather(error)
        rows = np.flatnonzero(subword_errors != 0)
        embedding_grad = np.outer(subword_errors[rows], self.output @ class_signs)
        output_grad = np.outer(
            subword_errors[rows] @ self.embeddings.take(rows, axis=0), class_signs
        )
        return rows, embedding_grad, output_grad, error.sum() * class_signs

    def score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace ``output_col`` with the toxicity probability of each full text, without a shuffle.

        Null or empty texts are scored from the bias alone. Rows are scored independently, so duplicates get the same
        score and empty input gives empty output. A very long text needs about 30 times its size in task memory.
        """
        score_fn = partial(
            _scores, leanings=self.leanings, bias=self.bias[1] - self.bias[0]
        )
        return docs.withColumn(
            output_col, apply_text_udf(score_fn, "double", _MAX_SLICE_BYTES)
        )

    def _margins(self, bags: Bags) -> np.ndarray:
        return bags.average(self.leanings) + self.bias[1] - self.bias[0]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_documents: int = 20_000,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` labelled documents, using their full texts and all subwords.

    A null text is treated as an example with no words, and duplicate rows count once. With no training examples, every
    text scores just under 0.5.
    """

    def count_words_decoded(texts: pa.Array) -> pa.Array:
        return count_words(texts).cast(
            pa.list_(pa.struct({"word": pa.binary(), "times": pa.int32()}))
        )

    counts = apply_text_udf(
        count_words_decoded, "array<struct<word: binary, times: int>>"
    ).alias("counts")
    num_partitions = max(
        -(-min(labels.count(), max_documents) // _DOCUMENTS_PER_PART), 1
    )
    sample = sample_training_documents(docs, labels, label, max_documents).withColumn(
        "turn", F.xxhash64("doc_id", "text")
    )
    partitioned = sample.withColumn(
        "part", F.pmod("turn", F.lit(num_partitions)).cast("int")
    ).repartition(num_partitions, "part")
    with staged(
        partitioned.dropDuplicates(["part", "turn"]).select(
            "part", "turn", "label", counts
        )
    ) as staged_examples:

        @lru_cache(maxsize=1)
        def load_partition(partition_id: int) -> tuple[Bags, np.ndarray]:
            examples = (
                staged_examples.filter(F.col("part") == partition_id)
                .toArrow()
                .sort_by("turn")
            )
            return (
                Bags.of(examples["counts"].combine_chunks()),
                examples["label"].to_numpy(),
            )

        return train(load_partition, num_partitions, training)


def train(
    load_partition: Callable[[int], tuple[Bags, np.ndarray]],
    num_partitions: int = 1,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Jointly fit the embeddings, output layer and bias with mini-batch gradient descent.

    Subwords far outnumber texts, so a uniform learning rate would overfit. Following Wang and Manning, "Baselines and
    Bigrams", each embedding's step size is scaled by its subword's log-count ratio, whichever class it favours.

    Args:
        load_partition: Returns the bags and labels for one of the sample's ``num_partitions`` partitions.
    """
    rng = np.random.default_rng(0)
    num_buckets = 1 << BUCKET_BITS

    def iter_batches(epochs: int) -> Iterator[tuple[Bags, np.ndarray]]:
        for partition_id in list(range(num_partitions)) * epochs:
            bags, labels = load_partition(partition_id)
            if num_batches := -(-len(labels) // training.batch_documents):
                for batch_indices in np.array_split(
                    rng.permutation(len(labels)), num_batches
                ):
                    yield bags.take(batch_indices), labels[batch_indices]

    subword_counts = np.zeros((2, num_buckets), np.float32)
    class_counts = np.array([0.501, 0.499])
    steps_per_epoch = 0
    for batch, batch_labels in iter_batches(1):
        binary_batch = replace(batch, share=np.ones(len(batch.share)))
        for label in (0, 1):
            subword_counts[label] += binary_batch.gather(batch_labels == label)
        class_counts += np.bincount(batch_labels, minlength=2)
        steps_per_epoch += 1
    prior = class_counts / class_counts.sum()
    output = rng.normal(size=(training.dimensions, 2))
    output /= np.linalg.norm(output[:, 1] - output[:, 0])
    embeddings = np.zeros((num_buckets, training.dimensions), np.float32)
    model = ToxicityModel(embeddings, output, np.log(prior))
    if not steps_per_epoch:
        return model

    clean_counts, toxic_counts = (
        subword_counts[label] / float(prior[label]) + training.smoothing
        for label in (0, 1)
    )
    step_scale = (
        np.abs(np.log(toxic_counts / clean_counts)) ** training.contrast
        + _MIN_STEP_SCALE
    )

    epochs = -(-training.min_steps // steps_per_epoch)
    squared_grad_sums = np.zeros(3)
    for step, (batch, batch_labels) in enumerate(iter_batches(epochs)):
        rows, embedding_grad, output_grad, bias_grad = model.gradients(
            batch, batch_labels
        )
        scaled_grad = step_scale[rows, None] * embedding_grad
        squared_grad_sums = 0.9 * squared_grad_sums + [
            np.vdot(scaled_grad, embedding_grad),
            np.vdot(output_grad, output_grad),
            bias_grad @ bias_grad,
        ]
        learning_rates = (
            training.rate
            * (1 - step / (epochs * steps_per_epoch))
            / np.sqrt(squared_grad_sums + 1)
        )
        embeddings[rows] -= learning_rates[0] * scaled_grad
        model.output[:] -= learning_rates[1] * output_grad
        model.bias[:] -= learning_rates[2] * bias_grad
    return model


def count_words(texts: pa.Array) -> pa.Array:
    """Return a list of structs per text, holding each distinct ``word`` and its occurrence count, ``times``."""
    words = split_words(texts, ALPHANUMERIC)
    encoded = pa.array(words.hashes).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    vocab_size = len(encoded.dictionary)
    token_indices = np.zeros(vocab_size, np.int64)
    token_indices[word_ids] = np.arange(len(word_ids))
    vocab_bytes = np.frombuffer(words.data, np.uint8)[
        ranges(words.starts[token_indices], words.lengths[token_indices])
    ]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(words.lengths[token_indices]).astype(np.int32)),
        pa.py_buffer(vocab_bytes),
    ]
    pair_keys, term_counts = np.unique(
        lengths_to_row_indices(words.counts) * vocab_size + word_ids, return_counts=True
    )
    text_ids, word_ids = np.divmod(pair_keys, max(vocab_size, 1))
    word_array = pa.DictionaryArray.from_arrays(
        word_ids, pa.Array.from_buffers(pa.binary(), vocab_size, buffers)
    )
    return list_array(
        np.bincount(text_ids, minlength=len(texts)),
        struct_array(word=word_array, times=term_counts),
    )


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword count of each word and the subwords' embedding row indices, grouped by word."""
    # Spaces mark the word boundaries. N-grams are built from lowercase code points.
    data, offsets = flatten_bytes(words)
    joined_words = (
        np.insert(np.frombuffer(data, np.uint8), offsets, ord(" "))
        .tobytes()
        .decode(errors="replace")
        .lower()
    )
    code_points = np.frombuffer(
        (joined_words + " " * NGRAM_SIZES[-1]).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    word_ids = np.cumsum(code_points == ord(" "))
    num_positions = len(joined_words) - 1
    hashes, is_valid = (
        np.zeros((num_positions, 1 + len(NGRAM_SIZES)), dtype)
        for dtype in (np.uint64, bool)
    )
    is_valid[:, 0] = code_points[:num_positions] == ord(" ")
    hashes[is_valid[:, 0], 0] = hash_spans(data, offsets[:-1], np.diff(offsets))
    for column, size in enumerate(NGRAM_SIZES, start=1):
        hashes[:, column] = hash_ngrams(code_points, size)[:num_positions]
        is_valid[:, column] = (
            word_ids[:num_positions] == word_ids[size - 2 : size - 2 + num_positions]
        )
    counts = np.add.reduceat(
        is_valid.ravel(),
        np.flatnonzero(is_valid[:, 0]) * is_valid.shape[1],
        dtype=np.int32,
    )
    return counts, (hashes[is_valid] >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)


def _scores(texts: pa.Array, leanings: np.ndarray, bias: float) -> pa.Array:
    return pa.array(
        _toxic_probability(Bags.of(count_words(texts)).average(leanings) + bias)
    )


def _toxic_probability(margin: np.ndarray) -> np.ndarray:
    """Return the sigmoid of ``margin``, equivalent to a softmax over two logits that differ by ``margin``."""
    return np.exp(-np.logaddexp(0, -margin))
