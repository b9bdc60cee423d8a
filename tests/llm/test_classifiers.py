import random
import string

import numpy as np
import pyarrow as pa
import pytest

from indexfeed.llm.boosting import fit_forest
from indexfeed.llm.labelled import sample_training_documents
from indexfeed.llm.quality_model import FEATURE_NAMES, fit_quality, extract_features
from indexfeed.llm.texts import hash_ngrams, hash_spans
from indexfeed.llm.toxicity import (
    BUCKET_BITS,
    Bags,
    ToxicityModel,
    count_words,
    fit_toxicity,
    train,
)
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
# Synthetic placeholders for toxic words.
TOXIC_WORDS = ["grobnitz", "zwergulf", "plumkovy"]


def generate_toxic_text(rng, toxic_words):
    tokens = generate_prose(rng, 120).split()
    for _ in range(4):
        tokens[rng.randrange(len(tokens))] = rng.choice(toxic_words)
    return " ".join(tokens)


def test_unseen_misspellings_of_toxic_words_score_as_toxic(spark):
    rng = random.Random(12)
    train_rows = [
        (
            n,
            (
                generate_toxic_text(rng, TOXIC_WORDS)
                if n % 5 == 0
                else generate_prose(rng, 120)
            ),
        )
        for n in range(300)
    ]
    labels_df = spark.createDataFrame(
        [(n, 1, int(n % 5 == 0)) for n, _ in train_rows], LABELS_SCHEMA
    )
    model = fit_toxicity(create_documents_df(spark, train_rows), labels_df)
    misspellings = ["grobnitzz", "Zwergullf", "xplumkovy"]
    test_rows = [
        (
            n,
            (
                generate_toxic_text(rng, misspellings)
                if n % 2
                else generate_prose(rng, 120)
            ),
        )
        for n in range(60)
    ]
    assert all(
        (row.score >= 0.5) == bool(row.doc_id % 2)
        for row in model.score(create_documents_df(spark, test_rows)).collect()
    )
    toxic_suffix_rows = [(0, generate_prose(rng, 3000) + " grobnitz" * 120)]
    assert (
        model.score(create_documents_df(spark, toxic_suffix_rows)).first().score > 0.5
    )


def build_bags_of_words(texts):
    return Bags.of(
        count_words(pa.array([text.encode() for text in texts], pa.binary()))
    )


def test_toxicity_model_learns_hundreds_of_distinct_toxic_words():
    rng = random.Random(19)
    # Generate synthetic toxic words from random letters.
    toxic_words = [
        "".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(400)
    ]
    labels = (np.arange(5000) % 4 == 0).astype(int)
    bags = build_bags_of_words(
        generate_toxic_text(rng, toxic_words) if is_toxic else generate_prose(rng, 120)
        for is_toxic in labels
    )
    train_bags = bags.take(np.arange(4000))
    test_bags = bags.take(np.arange(4000, 5000))
    model = train(lambda _: (train_bags, labels[:4000]))
    flagged = model.probabilities(test_bags) >= 0.5
    assert (
        flagged[labels[4000:] == 1].mean() >= 0.99
        and not flagged[labels[4000:] == 0].any()
    )
    assert model.embeddings[np.unique(train_bags.subword)].any(axis=1).mean() > 0.99


def test_forward_pass_matches_reference_and_gradients_match_finite_differences():
    sample_normal = np.random.default_rng(3).normal
    model = ToxicityModel(
        sample_normal(0, 0.02, (1 << BUCKET_BITS, 2)),
        sample_normal(size=(2, 2)),
        sample_normal(size=2),
    )
    texts = ["a cat, a Café", "", "cats scatter"]
    labels = np.array([1, 0, 0])

    def compute_probabilities(text):
        tokens = text.lower().replace(",", "").split()
        embedding_sum = np.zeros(2)
        for word in tokens:
            padded_chars = np.array([ord(char) for char in f" {word} "], np.uint64)
            hashes = [
                *hash_spans(
                    word.encode(), np.array([0]), np.array([len(word.encode())])
                )
            ]
            for size in range(3, 7):
                hashes += [
                    hash_ngrams(padded_chars[start : start + size], size)[0]
                    for start in range(len(padded_chars) - size + 1)
                ]
            embedding_sum += sum(
                model.embeddings[int(hash_value) >> (64 - BUCKET_BITS)]
                for hash_value in hashes
            )
        exp_logits = np.exp(
            100 * embedding_sum / (len(tokens) + 20) @ model.output + model.bias
        )
        return exp_logits / exp_logits.sum()

    def compute_loss():
        return -sum(
            np.log(compute_probabilities(text)[label])
            for text, label in zip(texts, labels, strict=True)
        )

    assert model.probabilities(build_bags_of_words(texts)) == pytest.approx(
        [compute_probabilities(text)[1] for text in texts]
    )
    buckets, embedding_grad, output_grad, bias_grad = model.gradients(
        build_bags_of_words(texts), labels
    )
    embedding_checks = [
        (model.embeddings, (buckets[n], n % 2), embedding_grad[n, n % 2])
        for n in range(0, len(buckets), 5)
    ]
    for weights, index, gradient in [
        *embedding_checks,
        (model.output, (1, 0), output_grad[1, 0]),
        (model.bias, 1, bias_grad[1]),
    ]:
        base_loss = compute_loss()
        weights[index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient, rel=1e-3, abs=1e-6
        )
        weights[index] -= 1e-7


def test_tree_splits_match_exhaustive_search():
    rng = np.random.default_rng(4)
    rows = rng.integers(0, 8, (600, 3)).astype(np.float32)
    labels = (rows @ [1, -0.7, 0.4] + rng.normal(size=600) > 2).astype(int)
    forest = fit_forest(rows, labels, trees=1, depth=2)
    prior = 1 / (1 + np.exp(-forest.base))

    def compute_leaf_score(mask):
        return (prior - labels[mask]).sum() ** 2 / (
            mask.sum() * prior * (1 - prior) + 1
        )

    node_masks = [np.ones(600, bool)]
    for node in range(3):
        node_mask = node_masks[node]
        candidate_splits = [
            rows[:, feature] > threshold
            for feature in range(3)
            for threshold in range(7)
        ]
        best_split = max(
            candidate_splits,
            key=lambda right: compute_leaf_score(node_mask & right)
            + compute_leaf_score(node_mask & ~right),
        )
        actual_split = rows[:, forest.features[0, node]] > forest.thresholds[0, node]
        assert (actual_split == best_split)[node_mask].all()
        node_masks += [node_mask & ~best_split, node_mask & best_split]


def test_forest_learns_feature_interaction_and_vectorized_traversal_matches_loop():
    rows = np.random.default_rng(0).normal(size=(3000, 4)).astype(np.float32)
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)).astype(int)
    forest = fit_forest(rows[:2000], labels[:2000], trees=40)
    assert ((forest.probabilities(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.97
    for row in rows[:5]:
        margin = forest.base
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves, strict=True
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert forest.probabilities(row[None])[0] == pytest.approx(
            1 / (1 + np.exp(-margin))
        )


def test_extracted_features_match_hand_computed_values():
    features = extract_features(pa.array([b"The cat\nthe CAT\n# 1", b""]))
    actual = dict(zip(FEATURE_NAMES, features[0].tolist(), strict=True))
    expected = {
        "bytes": 19,
        "words": 6,
        "lines": 3,
        "share_of_upper_case": 4 / 19,
        "share_of_common_words": 2 / 6,
    }
    expected |= {
        "share_of_repeated_1_grams": 2 / 6,
        "share_of_commonest_2_grams": 2 / 5,
        "share_of_symbols": 1 / 19,
    }
    assert {name: actual[name] for name in expected} == pytest.approx(expected)
    assert not features[1].any()


def test_quality_filter_drops_low_quality_text_and_keeps_prose(spark):
    rng = random.Random(13)
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", "### "),
        lambda text: (text[:9] + " ") * 60,
    ]
    rows = [
        (
            n,
            (
                corruptions[n % 3](generate_prose(rng, 90))
                if n % 4 == 0
                else generate_prose(rng, rng.randint(40, 200))
            ),
        )
        for n in range(400)
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 4 > 0), 0) for n in range(300)], LABELS_SCHEMA
    )
    docs_df = create_documents_df(spark, rows)
    filtered_df = fit_quality(docs_df, labels_df).keep(
        docs_df.filter("doc_id >= 300"), 0.3
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n in range(300, 400) if n % 4
    ]


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(9003, 1, 1)],
        [(9000, 0, 1), (9001, None, None), (9020, 1, 0), (9020, 0, 0), (None, 1, 1)],
    ],
)
def test_scoring_handles_edge_case_rows_and_labels(spark, fit, labels):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, edge_case_rows()), ["label", "score", "row", "bag"]
    )
    model = fit(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    rows = model.score(docs_df).collect()
    assert len(rows) == len(edge_case_rows()) and all(
        0 <= row.score <= 1 and row.label == "mine" for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert model.score(docs_df.limit(0)).count() == 0


@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_empty_training_set_yields_neutral_score(spark, fit):
    model = fit(
        create_documents_df(spark, []),
        spark.createDataFrame([(1, 1, 1)], LABELS_SCHEMA),
    )
    assert model.score(
        create_documents_df(spark, [(1, "some text")])
    ).first().score == pytest.approx(0.5, abs=0.01)


def test_training_sample_is_bounded_and_deterministic(spark):
    docs_df = create_documents_df(spark, [(n, "text") for n in range(100)])
    labels_df = spark.createDataFrame([(n, 1, 0) for n in range(100)], LABELS_SCHEMA)
    first, second = (
        sorted(sample_training_documents(docs_df, df, "toxic", 10).collect())
        for df in (labels_df, labels_df.repartition(5))
    )
    assert len(first) == 10 and first == second
