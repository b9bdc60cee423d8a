"""A size-bounded Bloom filter for dropping most non-matching rows before a join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BYTES = 16 << 20

# The upper 32 bits of a hash select a 64-bit word. The 6-bit fields at these offsets select the bits to set in it.
_BIT_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray

    @staticmethod
    def of(hashes: DataFrame, max_bytes: int = MAX_BYTES) -> "BloomFilter":
        """Build a filter from a single column of 64-bit hashes. The ``max_bytes`` cap only adds false positives."""
        hashes = hashes.toDF("hash")
        num_words = 1 << min(
            hashes.count().bit_length(), max(max_bytes // 8, 1).bit_length() - 1
        )
        word_index = F.expr(
            f"int(shiftrightunsigned(hash, 32) & {num_words - 1})"
        ).alias("word")
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        nonzero_words = (
            hashes.groupBy(word_index)
            .agg(F.expr(f"bit_or({bitmask_sql})").alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return BloomFilter(words)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of hashes that might be in the filter. There are no false negatives."""
        hashes = hashes.view(np.int64)
        words = self.words[hashes >> 32 & len(self.words) - 1]
        indices = np.flatnonzero(words >> (hashes & 63) & 1 > 0)
        for shift in _BIT_SHIFTS[1:]:
            indices = indices[words[indices] >> (hashes[indices] >> shift & 63) & 1 > 0]
        return indices
