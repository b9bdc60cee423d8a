import random
from collections import Counter

import numpy as np
import pytest

from indexfeed.llm.languages import COMMON_WORDS
from indexfeed.llm.quality_rules import (
    QualityThresholds,
    fit_language_profiles,
    apply_quality_rules,
    learn_common_words,
    compute_quality_metrics,
)
from tests.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force_counts(text):
    words = NON_WHITESPACE_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if NON_WHITESPACE_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def judged(docs):
    common_words = learn_common_words(docs)
    metrics_df = compute_quality_metrics(docs, common_words)
    return apply_quality_rules(
        metrics_df, fit_language_profiles(metrics_df, common_words)
    )


def generate_low_quality_texts(rng):
    """Return three kinds of low-quality text that pass the base rules."""
    no_common_words = " ".join(
        word for word in generate_prose(rng, 500).split() if len(word) > 4
    )
    return [
        generate_prose(rng, 200).upper(),
        generate_prose(rng, 200).replace(" ", "$$$ "),
        no_common_words,
    ]


def test_counts_match_brute_force(spark):
    texts = [
        "a a a a",
        "a b c x a b c",
        "a b",
        "ab c d a bc d",
        "A b c a b c",
        "x\n \nx\n \nx \nx",
        "<#>|$%&*\r\n" * 2,
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    actual = (
        compute_quality_metrics(create_documents_df(spark, rows), {})
        .select("doc_id", *COUNT_COLUMNS)
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_counts(text or "")) for doc_id, text in rows
    )


def test_computes_histograms_and_jensen_shannon_distances(spark):
    rng = random.Random(14)
    rows = [
        (0, "The cat, of the. für É 12! #"),
        *((n, generate_prose(rng, 100)) for n in range(1, 9)),
    ]
    metrics_df = compute_quality_metrics(create_documents_df(spark, rows), COMMON_WORDS)
    profiles = fit_language_profiles(metrics_df, COMMON_WORDS)
    row = apply_quality_rules(metrics_df, profiles).filter("doc_id = 0").first()
    assert row.class_counts == [2, 2, 2, 1, 1, 13]
    assert sorted(count for count in row.word_counts if count) == [1, 1, 2, 4]
    cases = [
        (row.class_counts, profiles[0].classes, row.class_distance),
        ([2, 1, *[0] * 18, 5], profiles[0].words, row.word_distance),
    ]
    for counts, reference_probs, distance in cases:
        p, q = np.array(counts) / sum(counts), np.array(reference_probs)
        divergence = (
            sum(
                (probs * np.log2(np.where(probs > 0, 2 * probs / (p + q), 1))).sum()
                for probs in (p, q)
            )
            / 2
        )
        assert distance == pytest.approx(divergence**0.5)


def test_keeps_prose_and_rejects_low_quality_text_that_passes_base_rules(spark):
    rng = random.Random(15)
    rows = [
        (n, generate_prose(rng, rng.randint(50, 400)), "en" if n % 4 else None, "web")
        for n in range(80)
    ]
    low_quality_texts = [
        *generate_low_quality_texts(rng),
        generate_prose(rng, 49),
        "a b c " * 40,
    ]
    result = judged(
        create_documents_df(
            spark,
            rows
            + [
                (100 + n, text, "en", "web") for n, text in enumerate(low_quality_texts)
            ],
        )
    ).collect()
    assert sorted(row.doc_id for row in result if not row.kept) == [
        100,
        101,
        102,
        103,
        104,
    ]
    assert sorted(row.doc_id for row in result if row.base_failed) == [103, 104]


@pytest.mark.parametrize("tags", [("en", "ru"), (None, None)])
def test_learns_non_latin_language_with_or_without_tags(spark, tags):
    rng = random.Random(17)
    latin = "abcdefghijklmnopqrstuvwxyzé"
    cyrillic = "абцдефгхийклмнопярстувшжызэ"
    translation_tables = [
        {},
        str.maketrans(latin + latin.upper(), cyrillic + cyrillic.upper()),
    ]
    texts = [
        *generate_low_quality_texts(rng),
        *(generate_prose(rng, rng.randint(50, 400)) for _ in range(80)),
    ]
    rows = [
        (n, text.translate(translation_tables[lang_idx]), tags[lang_idx], "web")
        for lang_idx in (0, 1)
        for n, text in enumerate(texts)
    ]
    rejected = judged(create_documents_df(spark, rows)).filter("NOT kept").collect()
    assert sorted(row.doc_id for row in rejected) == [0, 0, 1, 1, 2, 2]


def test_ties_resolve_to_first_language_and_rare_tags_get_no_profile(spark):
    rng = random.Random(18)
    texts = [
        generate_prose(rng, 200).replace(" of ", " ßen ").replace(" in ", " Ssen ")
        for _ in range(6)
    ]
    rows = [
        (n, text, tag, "web")
        for tag in ("second", "first")
        for n, text in enumerate(texts)
    ]
    docs = create_documents_df(
        spark, [*rows, (9, generate_low_quality_texts(rng)[2], "rare", "web")]
    )
    assert {
        (row.nearest_lang, row.kept == (row.doc_id < 9))
        for row in judged(docs).collect()
    } == {("first", True)}
    with pytest.raises(ValueError, match="max_languages"):
        learn_common_words(docs, max_languages=1)


def test_class_distance_is_ignored_for_text_below_min_chars(spark):
    rng = random.Random(16)
    metrics_df = compute_quality_metrics(
        create_documents_df(
            spark,
            [(0, "THE END!"), *((n, generate_prose(rng, 100)) for n in range(1, 9))],
        ),
        COMMON_WORDS,
    )
    profiles = fit_language_profiles(metrics_df, COMMON_WORDS)
    threshold_configs = [
        QualityThresholds(min_words=1, min_chars=chars, word_distance=1)
        for chars in (100, 1)
    ]
    kept_flags = [
        apply_quality_rules(metrics_df, profiles, thresholds)
        .filter("doc_id = 0")
        .first()
        .kept
        for thresholds in threshold_configs
    ]
    assert kept_flags == [True, False]


def test_handles_edge_cases_without_python_udfs_or_shuffles(spark, tmp_path):
    assert judged(create_documents_df(spark, [])).count() == 0
    rows = [(doc_id, text, None, None) for doc_id, text in edge_case_rows()]
    with_conflicting_columns(
        create_documents_df(spark, rows), ["kept", "n_words", "_fields"]
    ).write.parquet(str(tmp_path / "docs"))
    result = judged(spark.read.parquet(str(tmp_path / "docs")))
    assert all(
        row.kept == (not row.base_failed) and row["_fields"] == "mine"
        for row in result.collect()
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
