"""Tests for graph algorithms and similarity search, checked against brute-force results."""

import itertools
import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from indexfeed.operators import neighbours, set_similarity
from indexfeed.operators.graphs import find_chain_ends, connected_components
from indexfeed.operators.neighbours import find_nearest_neighbours
from indexfeed.operators.set_similarity import cluster_similar_sets, find_similar_pairs
from indexfeed.reports.queries import approx_nearest_indexes
from indexfeed.sources.dataset import Dataset
from tests.builders import collect_multiset, make_df


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_random_sets(seed):
    """Generate variations of a few base sets, including exact duplicates, tiny sets and an item common to most sets."""
    rng = random.Random(seed)
    base_sets = [
        set(rng.sample(range(1, 60), rng.randint(1, 20))) | {0} for _ in range(12)
    ]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(60), rng.choice([0, 0, 1, 2, 4])))
        for _ in range(150)
    ]
    return {
        f"s{i:03}": items for i, items in enumerate([*sets, {0}, {0}, {0, 1}]) if items
    }


def create_set_members_df(spark, sets):
    return make_df(
        spark,
        [(set_id, str(item)) for set_id, items in sets.items() for item in items],
        "id string, item string",
    )


def brute_force_pairs(sets, threshold):
    return {
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])) >= threshold
    }


def test_find_chain_ends_resolves_long_and_merging_chains(spark):
    successors = {node: node + 1 for node in range(70)} | {
        70: None,
        100: 35,
        101: 35,
        200: None,
    }
    expected = {node: (70, 70 - node) for node in range(71)} | {
        100: (70, 36),
        101: (70, 36),
        200: (200, 0),
    }
    chain_ends = find_chain_ends(
        make_df(spark, successors.items(), "node long, next long")
    ).collect()
    assert sorted((row.node, (row.last, row.steps)) for row in chain_ends) == sorted(
        expected.items()
    )


def test_connected_components_of_paths_stars_and_cycles(spark):
    rng = random.Random(5)
    path = rng.sample(range(1000), 120)
    edges = [*itertools.pairwise(path), *((2000, leaf) for leaf in range(1900, 1950))]
    edges += [(rng.randint(3000, 3080), rng.randint(3000, 3080)) for _ in range(60)] + [
        (5, 5),
        (4001, 4000),
    ] * 2
    connected_nodes = {node for a, b in edges if a != b for node in (a, b)}
    expected = find_connected_components(
        connected_nodes, [(a, b) for a, b in edges if a != b]
    )
    assert collect_multiset(
        connected_components(make_df(spark, edges, "a int, b int"))
    ) == dict.fromkeys(expected.items(), 1)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_similar_pairs_match_brute_force_without_duplicates(spark, threshold):
    sets = generate_random_sets(1)
    assert collect_multiset(
        find_similar_pairs(create_set_members_df(spark, sets), threshold)
    ) == dict.fromkeys(brute_force_pairs(sets, threshold), 1)


@pytest.mark.parametrize("crowd", [2, 1000])
def test_clusters_match_connected_components_of_similar_pairs(spark, crowd):
    sets = generate_random_sets(2)
    expected = find_connected_components(
        sets, [pair[:2] for pair in brute_force_pairs(sets, Fraction(4, 5))]
    )
    assert collect_multiset(
        cluster_similar_sets(create_set_members_df(spark, sets), Fraction(4, 5), crowd)
    ) == dict.fromkeys(expected.items(), 1)


def test_clusters_many_near_duplicates_without_all_pairs_comparison(spark, monkeypatch):
    sets = {f"s{i:04}": {*range(20), 1000 + i} for i in range(600)}
    candidate_counts = []
    original_verified = set_similarity._Sets.verified

    def capture_candidate_count(self, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verified(self, candidates_df)

    monkeypatch.setattr(set_similarity._Sets, "verified", capture_candidate_count)
    assert collect_multiset(
        cluster_similar_sets(create_set_members_df(spark, sets), Fraction(4, 5)),
        "group",
    ) == {("s0000",): 600}
    assert sum(candidate_counts) < 10 * len(sets)


def create_vectors_df(spark, vectors):
    rows = [
        (vector_id, item, value)
        for vector_id, vector in vectors.items()
        for item, value in vector.items()
    ]
    return make_df(spark, rows, "id string, item int, value double")


def assert_neighbour_accuracy(neighbour_rows, vectors, k=5):
    """Assert that cosine similarities are correct, ranks are consecutive and recall is at least 90%.

    Recall covers the true top-k neighbours with similarity of at least 0.5. Each counts as a hit if the
    similarity returned at the same rank is within 0.05 of the exact value.
    """
    norms = {
        vector_id: math.hypot(*vector.values()) for vector_id, vector in vectors.items()
    }

    def cosine_similarity(a, b):
        return (
            sum(value * vectors[b].get(item, 0) for item, value in vectors[a].items())
            / norms[a]
            / norms[b]
        )

    similarities_by_id = {vector_id: [] for vector_id in vectors}
    for vector_id, neighbour_id, similarity, rank in sorted(
        neighbour_rows, key=lambda row: row[3]
    ):
        assert (
            similarity == pytest.approx(cosine_similarity(vector_id, neighbour_id))
            and similarity > 0
            and neighbour_id != vector_id
        )
        similarities_by_id[vector_id].append(similarity)
        assert rank == len(similarities_by_id[vector_id]) <= k
    assert len({row[:2] for row in neighbour_rows}) == len(neighbour_rows)
    hits = []
    for vector_id, similarities in similarities_by_id.items():
        assert similarities == sorted(similarities, reverse=True)
        exact_top_k = sorted(
            (
                cosine_similarity(vector_id, other_id)
                for other_id in vectors
                if other_id != vector_id
            ),
            reverse=True,
        )[:k]
        hits += [
            actual >= expected - 0.05
            for expected, actual in zip(
                exact_top_k, similarities + [0] * k, strict=False
            )
            if expected >= 0.5
        ]
    assert sum(hits) >= 0.9 * len(hits) > 0


def test_nearest_neighbours_for_many_vectors_with_common_item(spark):
    rng = random.Random(4)
    zipf_weights = [1 / rank for rank in range(1, 2001)]
    vectors = {
        f"v{i}": {
            item: rng.lognormvariate(0, 1)
            for item in [0, *rng.choices(range(2000), zipf_weights, k=12)]
        }
        for i in range(500)
    }
    vectors |= {f"copy{i}": vectors["v0"] for i in range(250)} | {"alone": {-1: 1.0}}
    assert_neighbour_accuracy(
        find_nearest_neighbours(create_vectors_df(spark, vectors), 5).collect(), vectors
    )


def test_undersized_search_expands_until_recall_target_is_met(spark, monkeypatch):
    rng = random.Random(5)
    cluster_items = [rng.sample(range(1, 20_000), 6) for _ in range(2_500)]
    vectors = [
        {item: rng.lognormvariate(0, 0.6) for item in [0, *cluster_items[n % 2_500]]}
        for n in range(20_000)
    ]
    search_rounds = []
    original_block_mates = neighbours._block_mates
    monkeypatch.setattr(
        neighbours,
        "_block_mates",
        lambda *args: search_rounds.append(args[-1]) or original_block_mates(*args),
    )
    search_config = neighbours.SearchConfig(
        orderings=2, block_size=2, spare_neighbours=0, settled_share=1, sample_size=60
    )
    neighbours_df = find_nearest_neighbours(
        create_vectors_df(spark, {str(n): vector for n, vector in enumerate(vectors)}),
        2,
        search_config,
    )
    actual_similarities = {
        (int(row.id), row.rank): row.similarity
        for row in neighbours_df.filter("int(id) % 199 = 0").collect()
    }

    norms = [math.hypot(*vector.values()) for vector in vectors]
    hits = []
    for n in range(0, len(vectors), 199):
        dot_products = (
            sum(value * other.get(item, 0) for item, value in vectors[n].items())
            for other in vectors
        )
        exact_similarities = sorted(
            (
                dot_product / norms[n] / norm
                for dot_product, norm in zip(dot_products, norms, strict=True)
            ),
            reverse=True,
        )
        hits += [
            actual_similarities.get((n, rank), 0) >= exact_similarities[rank] - 0.05
            for rank in (1, 2)
            if exact_similarities[rank] >= 0.5
        ]
    assert len(search_rounds) > 1 and sum(hits) >= 0.9 * len(hits) > 100


def test_excess_duplicate_vectors_bypass_neighbour_search(spark, monkeypatch):
    vectors = {f"copy{i}": {1: 3.0 * i, 2: 4.0 * i} for i in range(1, 400)} | {
        "near": {1: 1.0}
    }
    searched_node_counts = []
    original_neighbour_graph = neighbours._neighbour_graph

    def capture_node_count(unit_vectors_df, *args):
        searched_node_counts.append(unit_vectors_df.select("node").distinct().count())
        return original_neighbour_graph(unit_vectors_df, *args)

    monkeypatch.setattr(neighbours, "_neighbour_graph", capture_node_count)
    neighbour_rows = find_nearest_neighbours(
        create_vectors_df(spark, vectors), 5
    ).collect()
    assert_neighbour_accuracy(neighbour_rows, vectors)
    assert (len(neighbour_rows), searched_node_counts) == (5 * len(vectors), [7])


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_nearest_indexes(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    vectors = {}
    for row in (
        Dataset(spark, data_dir).portfolios().filter(F.col("weight_pct") > 0).collect()
    ):
        vectors.setdefault(row.index_code, {})[row.symbol] = row.weight_pct
    assert_neighbour_accuracy(
        approx_nearest_indexes(spark, data_dir).collect(), vectors
    )
