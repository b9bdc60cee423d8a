"""Byte-level text processing within a task: size-bounded slicing, word splitting and shingling."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from indexfeed.llm.arrays import (
    ODD,
    iter_batch_slices,
    mix64,
    lengths_to_offsets,
    ranges,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
MAX_SLICE_BYTES = 1 << 20

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def _build_translation_table(is_separator: Callable[[bytes], bool]) -> bytes:
    """Build a translation table that lowercases A-Z and maps separators to spaces."""
    return b"".join(
        b" " if is_separator(bytes([code])) else bytes([code]).lower()
        for code in range(256)
    )


#: Splits words on ASCII whitespace.
WHITESPACE_DELIMITED = _build_translation_table(bytes.isspace)
#: Splits words on any non-alphanumeric ASCII character.
ALPHANUMERIC = _build_translation_table(
    lambda byte: byte.isascii() and not byte.isalnum()
)


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(
        (F.col(text) if isinstance(text, str) else text).cast("binary"), F.lit(b"")
    )


def text_key(text: Column | str = "text") -> Column:
    """Return a 128-bit hash of the text for use as a shuffle key, treating null as empty."""
    return F.substring(F.unhex(F.sha2(encode_utf8(text), 256)), 1, 16)


def iter_text_slices(
    texts: pa.Array, max_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts up to ``max_bytes`` each, so working memory does not grow with batch size."""
    return iter_batch_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> Column:
    """Apply a vectorized function to the bytes of the ``text`` column, one slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[text_slice])
                for text_slice in iter_text_slices(texts, max_bytes)
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into every filter and field that uses it.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(encode_utf8())


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def sliding_uint64_windows(data: bytes) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span."""
    windows = sliding_uint64_windows(data)
    hashes = (
        mix64(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * ODD
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        extra_blocks = (lengths[long_spans] - 1) // 8
        block_offsets = 8 * ranges(1, extra_blocks)
        block_lengths = np.minimum(
            np.repeat(lengths[long_spans], extra_blocks) - block_offsets, 8
        )
        block_hashes = mix64(
            mix64(
                windows[np.repeat(starts[long_spans], extra_blocks) + block_offsets]
                & _LOW_BYTE_MASKS[block_lengths]
            )
            + block_offsets.view(np.uint64) * ODD
        )
        hashes[long_spans] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_blocks)[:-1]
        )
    return mix64(hashes)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts. ``offsets`` delimits the other arrays by text; ``starts`` indexes ``data``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    data, offsets = flatten_bytes(texts)
    data = data.translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    return Words(
        data,
        starts,
        lengths,
        hash_spans(data, starts, lengths),
        np.searchsorted(starts, offsets),
    )


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every complete window of ``size`` consecutive values."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = np.full(num_ngrams, size, np.uint64)
    for shift in range(size):
        ngram_hashes *= ODD
        ngram_hashes += hashes[shift : shift + num_ngrams]
    return mix64(ngram_hashes)


def hash_shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word shingle hashes in order and the shingle count per text.

    A text with at least one word but fewer than ``size`` produces a single shingle.
    """
    word_counts = words.counts
    text_starts = words.offsets[:-1] + (size - 1) * np.arange(len(word_counts))
    padded = np.zeros(len(words.hashes) + (size - 1) * len(word_counts), np.uint64)
    padded[ranges(text_starts, word_counts)] = words.hashes
    shingle_counts = np.where(word_counts > 0, np.maximum(word_counts - size + 1, 1), 0)
    return (
        hash_ngrams(padded, size)[ranges(text_starts, shingle_counts)],
        shingle_counts,
    )
