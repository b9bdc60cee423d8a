import random
import re
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from indexfeed.llm import spelling
from indexfeed.llm.spelling import (
    group_variants,
    find_single_edit_pairs,
    find_spelling_variants,
    squared_distances,
)
from tests.builders import make_df
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    create_documents_df,
    sort_rows,
    edge_case_rows,
    with_conflicting_columns,
    words,
)

WORD_PATTERN = re.compile("[A-Za-zÀ-ÿ]+")


def build_vocabulary(tokens):
    counts = Counter(token.translate(ASCII_LOWERCASE_TABLE) for token in tokens)
    return {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}


def find_edit_neighbours(vocabulary):
    """Find each word's neighbours at edit distance 1 by trying every deletion and substitution."""
    neighbours = defaultdict(set)
    alphabet = set("".join(vocabulary))
    for word in vocabulary:
        for i, letter in product(range(len(word)), ["", *alphabet]):
            candidate = word[:i] + letter + word[i + 1 :]
            if candidate != word and candidate in vocabulary:
                neighbours[word].add(candidate)
                neighbours[candidate].add(word)
    return neighbours


def brute_force_corrections(counts):
    neighbours = find_edit_neighbours(counts)
    corrections = {}
    expected = []
    for word, n in counts.items():
        most_frequent = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = (
            most_frequent if most_frequent and counts[most_frequent] >= 5 * n else None
        )
    for word, n in counts.items():
        root = word
        while corrections[root]:
            root = corrections[root]
        expected.append(
            (
                word,
                corrections[word],
                root,
                n,
                len(neighbours[word]),
                counts.get(corrections[word]),
            )
        )
    return sort_rows(expected)


def create_word_counts_df(spark, counts):
    return make_df(spark, counts.items(), "word string, n long")


def test_corrections_ties_and_chains_match_hand_computed_results(spark):
    counts = {
        "colour": 625,
        "color": 125,
        "colr": 25,
        "clr": 5,
        "colors": 26,
        "clour": 126,
        "ocolur": 1,
    }
    counts |= {"tie": 1, "tié": 5, "tiz": 5, "": 9, None: 9, "ti": None}
    assert sort_rows(
        group_variants(create_word_counts_df(spark, counts)).collect()
    ) == sort_rows(
        [
            ("colour", None, "colour", 625, 2, None),
            ("color", "colour", "colour", 125, 3, 625),
            ("colr", "color", "colour", 25, 2, 125),
            ("clr", "colr", "colour", 5, 1, 25),
            ("colors", None, "colors", 26, 1, None),
            ("clour", None, "clour", 126, 1, None),
            ("ocolur", None, "ocolur", 1, 0, None),
            ("tie", "tiz", "tiz", 1, 2, 5),
            ("tié", None, "tié", 5, 2, None),
            ("tiz", None, "tiz", 5, 2, None),
        ]
    )


def test_variants_match_brute_force_on_edge_case_documents(spark):
    texts = [
        "Received,RECEIVED_received " * 9,
        "recived1" * 5,
        "Éclair éclair ×÷ÿÀ×÷ " * 5,
        "shortāshort five " * 9,
    ]
    rows = [
        *enumerate(texts),
        (7, "twicex twicex twicex"),
        (7, "twicex twicex twicex"),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["word", "n", "run"]
    )
    actual = sort_rows(find_spelling_variants(docs).collect())
    assert actual == brute_force_corrections(
        build_vocabulary(
            token for _, text in rows for token in WORD_PATTERN.findall(text or "")
        )
    )
    assert {
        ("recived", "received", "received", 5, 1, 27),
        ("Éclair", None, "Éclair", 5, 1, None),
    } <= set(actual)


def test_finds_all_pairs_when_anagrams_span_many_blocks_and_tiles(spark):
    rng = random.Random(24)
    vocabulary = {
        "".join(letters) for size in (1, 7, 8) for letters in product("ai", repeat=size)
    }
    vocabulary |= {
        *words(rng, 700),
        "\U0001f600\U0001f601",
        "\U0001f600",
        "a\x00",
        "aa",
    }
    actual = (
        find_single_edit_pairs(
            create_word_counts_df(spark, dict.fromkeys(vocabulary, 1)), block_words=24
        )
        .select("word", "other")
        .collect()
    )
    expected = [
        (word, neighbour)
        for word, neighbours in find_edit_neighbours(vocabulary).items()
        for neighbour in neighbours
        if word < neighbour
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_pairwise_comparisons_scale_linearly_with_vocabulary_size(spark):
    def count_comparisons_per_word(vocab_size):
        word = F.translate(
            F.substring(F.md5(F.col("id").cast("string")), 1, 10),
            "0123456789",
            "ghijklmnop",
        )
        vocabulary_df = spark.range(vocab_size).select(
            word.alias("word"), F.lit(1).alias("n")
        )
        block_sizes_df = (
            spelling._assign_blocks(vocabulary_df, 256)
            .groupBy("length", "block")
            .count()
        )
        return block_sizes_df.agg(F.sum(F.col("count") ** 2)).first()[0] / vocab_size

    assert count_comparisons_per_word(20_000) < 1.5 * count_comparisons_per_word(2_000)


def test_very_long_words_are_compared_exactly(spark):
    stem = "y" * 70_000
    vocabulary = [stem, stem + "y", stem + "z", "zz" + stem[1:]]
    actual = (
        find_single_edit_pairs(
            create_word_counts_df(spark, {word: n for n, word in enumerate(vocabulary)})
        )
        .select("n", "other_n")
        .collect()
    )
    assert sorted(map(tuple, actual)) == list(combinations(range(3), 2))


@pytest.mark.parametrize("most", [4, 50_000])
def test_gram_matrix_squared_distances_match_direct_computation(most):
    rows, columns = np.random.default_rng(1).integers(most - 4, most, (2, 30, 9))
    assert (
        squared_distances(rows, columns) == ((rows[:, None] - columns) ** 2).sum(axis=2)
    ).all()


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    assert find_spelling_variants(create_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError, match="above 1"):
        find_spelling_variants(create_documents_df(spark, []), min_ratio=1)
