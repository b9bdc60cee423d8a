"""Group spelling variants under their canonical form, using blocked Gram matrices of letter counts.

A substitution moves a word's letter-count vector by a squared distance of two, and an insertion by one. Words of two
adjacent lengths are therefore assigned to blocks, one matrix product gives all squared distances in a block, and the
few candidate pairs within a squared distance of two are verified letter by letter.

Lengths with more words get more blocks, which keeps the work proportional to the vocabulary size. The alphabet is
partitioned into a few classes, and a word's blocking keys are its per-class counts with one letter deleted. A word one
substitution away shares such a key, and a word one deletion away has exactly those counts, so no pair is missed.
Blocks that are still too large, such as blocks of anagrams, are multiplied tile by tile across many tasks.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.llm.arrays import lengths_to_row_indices, ranges
from indexfeed.operators.graphs import find_chain_ends
from indexfeed.operators.joins import lookup_join
from indexfeed.storage import materialize, scratch_scope

#: Word characters: ASCII letters and the upper quarter of Latin-1 (U+00C0 to U+00FF).
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
BLOCK_WORDS = 1_024

_LETTER_CLASSES = 8
# Maximum number of code points per tile and per comparison batch.
_TILE_POINTS = 1 << 22
_PAIR_SCHEMA = "word string, n long, other string, other_n long"


def find_spelling_variants(
    docs: DataFrame, min_length: int = 6, min_count: int = 5, min_ratio: float = 5
) -> DataFrame:
    """Count the words in the full texts (:func:`count_words`) and map them to canonical forms (:func:`group_variants`)."""
    return group_variants(count_words(docs, min_length, min_count), min_ratio)


def count_words(
    docs: DataFrame,
    min_length: int = 6,
    min_count: int = 5,
    letter_pattern: str = LETTER_PATTERN,
) -> DataFrame:
    """Return each ``word`` of at least ``min_length`` code points with a total count of ``n >= min_count``.

    A word is a maximal run of ``letter_pattern``, of any length, with A-Z lowercased. Null and empty texts have no
    words, and duplicate rows are counted again. Only ``text`` is read. Counts are pre-aggregated before the shuffle.
    """
    tokens = docs.select(
        F.explode(
            F.regexp_extract_all("text", F.lit(f"{letter_pattern}{{{min_length},}}"), 0)
        ).alias("run")
    )
    is_ascii = F.length("run") == F.octet_length("run")
    ascii_lowercased = F.translate(
        "run", string.ascii_uppercase, string.ascii_lowercase
    )
    word = F.when(is_ascii, F.lower("run")).otherwise(ascii_lowercased)
    return (
        tokens.groupBy(word.alias("word"))
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )


def group_variants(
    word_counts: DataFrame, min_ratio: float = 5, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each of the distinct words in ``word_counts``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. A word's ``form`` is
    its neighbour with the largest ``n`` (ties broken in code point order) if that is at least ``min_ratio`` times as
    frequent, and null otherwise. ``root`` is the end of the chain of forms, or the word itself if it has no form.
    Rows without a word or a positive count are dropped, and empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must be above 1, or forms could lead in a circle")
    with scratch_scope() as scope:
        words = materialize(
            word_counts.filter("word != '' AND n > 0").select(
                "word", F.col("n").cast("long")
            )
        )
        symmetric_pairs_expr = (
            "stack(2, word, -other_n, other, other, -n, word) AS (word, rank, other)"
        )
        neighbours = find_single_edit_pairs(words, block_words).selectExpr(
            symmetric_pairs_expr
        )
        top_neighbours = neighbours.groupBy("word").agg(
            F.count("*").alias("n_near"), F.min(F.struct("rank", "other")).alias("best")
        )
        meets_min_ratio = -F.col("best.rank") >= min_ratio * F.col("n")
        word_forms = words.join(top_neighbours, "word", "left").select(
            "word",
            F.when(meets_min_ratio, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(meets_min_ratio, -F.col("best.rank")).alias("form_n"),
        )
        word_forms = materialize(word_forms)
        roots = find_chain_ends(
            word_forms.selectExpr("word AS node", "form AS next")
        ).selectExpr("node AS word", "last AS root")
        return scope.keep(
            word_forms.join(roots, "word").select(
                "word", "form", "root", "n", "n_near", "form_n"
            )
        )


def find_single_edit_pairs(
    words: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each pair of distinct, non-empty words at edit distance 1 once, as ``word``, ``n``, ``other``, ``other_n``."""

    def compare_tiles(key: tuple, tiles: pa.Table) -> pa.Table:
        length, _, left_tile, right_tile = (field.as_py() for field in key)
        return _find_pairs_in_tiles(tiles, length, left_tile, right_tile)

    tiled_words = _assign_tiles(_assign_blocks(words, block_words), 2 * block_words)
    return (
        tiled_words.groupBy("length", "block", "first", "second")
        .applyInArrow(compare_tiles, _PAIR_SCHEMA)
        .distinct()
    )


def _assign_blocks(words: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to its blocks. Each ``block`` contains words of ``length`` and ``length - 1`` code points."""
    word_length = F.length("word")
    entries = F.stack(
        F.lit(2),
        word_length,
        F.least(word_length, F.lit(_LETTER_CLASSES)),
        word_length + 1,
        F.lit(1),
    )
    by_length = words.select(entries.alias("length", "entries")).groupBy("length")
    block_counts = by_length.agg(F.ceil(F.sum("entries") / block_words).alias("blocks"))
    # Collects only one row per length that needs more than one block.
    block_count_literals = [
        F.lit(value)
        for row in block_counts.filter("blocks > 1").collect()
        for value in row
    ]

    def build_block_key(length: Column, signature: Column) -> Column:
        num_blocks = (
            F.coalesce(F.create_map(*block_count_literals)[length], F.lit(1))
            if block_count_literals
            else F.lit(1)
        )
        return F.struct(
            length.alias("length"),
            F.pmod(F.xxhash64(signature), num_blocks).alias("block"),
        )

    # Each letter class has a pseudorandom weight, so a word's total weight is a signature of its per-class counts.
    weights = F.transform(
        F.split("word", ""),
        lambda letter: F.hash(F.ascii(letter) % _LETTER_CLASSES).cast("long"),
    )
    weighted = words.withColumn("weights", weights)
    weighted = weighted.withColumn(
        "total", F.aggregate("weights", F.lit(0).cast("long"), lambda acc, x: acc + x)
    )
    deletion_keys = F.transform(
        F.array_distinct("weights"),
        lambda weight: build_block_key(word_length, F.col("total") - weight),
    )
    block_keys = F.array_append(
        F.array_distinct(deletion_keys),
        build_block_key(word_length + 1, F.col("total")),
    )
    return materialize(weighted.select("word", "n", block_keys.alias("blocks"))).select(
        "word", "n", F.inline("blocks")
    )


def _assign_tiles(blocked_words: DataFrame, words_per_tile: int) -> DataFrame:
    """Split large blocks into tiles and replicate each word to every (``first``, ``second``) pair containing its tile."""
    word_count = F.count("*")
    num_tiles = (
        F.ceil(
            F.greatest(
                word_count / words_per_tile, word_count * F.col("length") / _TILE_POINTS
            )
        )
        .cast("int")
        .alias("tiles")
    )
    large_blocks = materialize(
        blocked_words.groupBy("length", "block").agg(num_tiles).filter("tiles > 1")
    )
    with_tile_counts = lookup_join(
        blocked_words, large_blocks, ["length", "block"], "left"
    ).fillna(1, ["tiles"])
    tile = F.pmod(F.hash("word"), "tiles").alias("tile")
    replicated = with_tile_counts.select(
        "*", tile, F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("partner")
    )
    tile_pair = F.least("tile", "partner").alias("first"), F.greatest(
        "tile", "partner"
    ).alias("second")
    return replicated.select("length", "block", *tile_pair, "tile", "word", "n")


def _find_pairs_in_tiles(
    tiles: pa.Table, length: int, left_tile: int, right_tile: int
) -> pa.Table:
    """Find single-edit pairs between two tiles, or within one, where at least one word has the full ``length``."""
    lengths = pc.utf8_length(tiles["word"]).to_numpy()
    code_points = np.frombuffer(
        "".join(tiles["word"].to_numpy()).encode("utf-32-le"), np.int32
    )
    alphabet, letter_idx = np.unique(code_points, return_inverse=True)
    word_idx = lengths_to_row_indices(lengths)
    positions = ranges(0, lengths)
    letter_counts = np.bincount(
        word_idx * len(alphabet) + letter_idx, minlength=len(lengths) * len(alphabet)
    )
    letter_counts = letter_counts.reshape(len(lengths), len(alphabet))

    left_rows, right_rows = (
        np.flatnonzero(tiles["tile"].to_numpy() == tile)
        for tile in (left_tile, right_tile)
    )
    row_idx, col_idx = np.nonzero(
        squared_distances(letter_counts[left_rows], letter_counts[right_rows]) <= 2
    )
    left, right = left_rows[row_idx], right_rows[col_idx]
    is_candidate = (np.maximum(lengths[left], lengths[right]) == length) & (
        (left_tile != right_tile) | (left < right)
    )
    left, right = left[is_candidate], right[is_candidate]

    # Two words are one edit apart if their common prefix and common suffix cover all but one letter.
    forward_and_reversed = np.full((2, len(lengths), length), -1, np.int32)
    forward_and_reversed[0, word_idx, positions] = forward_and_reversed[
        1, word_idx, lengths[word_idx] - 1 - positions
    ] = code_points
    match_lengths = np.zeros(len(left), np.int64)
    batch_size = _TILE_POINTS // length + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        match_lengths[batch] = (
            (
                forward_and_reversed[:, left[batch]]
                != forward_and_reversed[:, right[batch]]
            )
            .argmax(axis=2)
            .sum(axis=0)
        )
    left, right = left[match_lengths >= length - 1], right[match_lengths >= length - 1]

    is_ascending = pc.less(
        tiles["word"].take(left), tiles["word"].take(right)
    ).to_numpy()
    sides = [
        tiles.take(np.where(is_ascending, a, b))
        for a, b in ((left, right), (right, left))
    ]
    return pa.table(
        {
            "word": sides[0]["word"],
            "n": sides[0]["n"],
            "other": sides[1]["word"],
            "other_n": sides[1]["n"],
        }
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between two blocks of count vectors from their Gram matrix.

    The floating-point precision is chosen to keep the results exact.
    """
    squared_norms = [(block * block).sum(axis=1) for block in (left, right)]
    dtype = (
        np.float32
        if max(norm.max(initial=0) for norm in squared_norms) < 1 << 22
        else np.float64
    )
    distances = (-2 * left).astype(dtype) @ right.astype(dtype).T
    distances += squared_norms[0].astype(dtype)[:, None]
    distances += squared_norms[1].astype(dtype)
    return distances
