import random
from collections import Counter

import pytest

from indexfeed.llm import suffix_index
from indexfeed.llm.repeats import remove_repeats
from indexfeed.llm.suffix_index import SuffixIndex
from tests.events import recorded
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def brute_force_remove_repeats(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(text[offset : offset + length])
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    expected = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        spans = []
        for offset in range(len(text) - length + 1):
            if counts[hash(text[offset : offset + length])] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= offset else offset
                spans.append((start, offset + length))
        bounds = [0, *(bound for span in spans for bound in span), len(text)]
        expected.append(
            (
                doc_id,
                spans,
                b"".join(
                    text[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
                ),
            )
        )
    return sort_rows(expected)


def run_repeat_removal(docs, index, **options):
    rows = remove_repeats(docs, index, **options).collect()
    return sort_rows(
        (row.doc_id, [tuple(span) for span in row.removed], bytes(row.kept))
        for row in rows
    )


def generate_rows_with_repeats(length):
    rng = random.Random(1)
    passage = generate_prose(rng, 300)
    doubled_passage = generate_prose(rng, 150)
    min_repeat = "".join(rng.choices("abcdefgh", k=length))
    texts = [
        generate_prose(rng, rng.randint(1, 60))
        + passage[rng.randint(0, 300) :]
        + generate_prose(rng, 30)
        for _ in range(25)
    ]
    texts += [
        f"1{min_repeat}2",
        f"3{min_repeat}4",
        f"5{min_repeat[::-1][1:]}6",
        f"7{min_repeat[::-1][1:]}8",
        f"{doubled_passage} | {doubled_passage}",
    ]
    texts += [
        "ab" * length,
        "z" * length,
        "w" * (length + 1),
        "spam eggs " * 300,
        "é" * length + "è",
        "é" * 3,
    ]
    # An occurrence that spans a document boundary must not count as a repeat.
    unsplit_text = generate_prose(rng, 200)[: length + 20]
    texts += [unsplit_text[: length // 2], unsplit_text[length // 2 :], unsplit_text]
    for _ in range(6):
        edited = list(doubled_passage + passage)
        edited[rng.randrange(len(edited))] = "#"
        texts.append("".join(edited))
    return list(enumerate(texts))


@pytest.mark.parametrize(("length", "slice_contexts"), [(400, 12_000), (60, 3)])
def test_repeat_removal_with_incremental_index_matches_brute_force(
    spark, tmp_path, length, slice_contexts
):
    rows = generate_rows_with_repeats(length) + edge_case_rows()
    index = SuffixIndex(spark, str(tmp_path / "index"), length)
    for batch in range(3):
        index.add(create_documents_df(spark, rows[batch::3]))
    assert run_repeat_removal(
        create_documents_df(spark, rows), index, slice_contexts=slice_contexts
    ) == brute_force_remove_repeats(rows, length)


def test_levels_merge_like_a_binary_counter_and_persist_after_reopening(
    spark, tmp_path
):
    rng = random.Random(2)
    passage = generate_prose(rng, 120)
    rows = [
        (0, passage + "!"),
        *((doc_id, generate_prose(rng, 100)) for doc_id in (1, 2, 3)),
        (4, "?" + passage),
    ]
    ranks = []
    for row in rows:
        index = SuffixIndex(spark, str(tmp_path))
        index.add(create_documents_df(spark, [row], partitions=1))
        ranks.append(index.ranks)
    assert ranks == [[0], [1], [1, 0], [2], [2, 0]]
    assert run_repeat_removal(
        create_documents_df(spark, rows), SuffixIndex(spark, str(tmp_path))
    ) == brute_force_remove_repeats(rows, 400)
    with pytest.raises(ValueError, match="400 bytes"):
        SuffixIndex(spark, str(tmp_path), min_length=100)


def test_batch_shuffle_size_is_independent_of_index_size_and_range_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        suffix_index, "RANGE_ENTRIES", 1200 // spark.sparkContext.defaultParallelism
    )
    rng = random.Random(4)
    text = generate_prose(rng, 2000)
    batches = [
        [(0, text)],
        [(doc_id, generate_prose(rng, 2000)) for doc_id in range(1, 25)],
        [(25, text)],
    ]
    index = SuffixIndex(spark, str(tmp_path / "index"))
    shuffle_stats = []
    for rows in batches:
        with recorded(spark, tmp_path) as metrics:
            index.add(create_documents_df(spark, rows))
        # Exclude the one row per range that is shuffled to start its task.
        shuffle_stats.append(
            (metrics.rows_shuffled - index._levels[-1].ranges, index._levels[-1].ranges)
        )
    (
        (first_shuffle_rows, first_range_count),
        _,
        (last_shuffle_rows, last_range_count),
    ) = shuffle_stats
    assert (
        first_shuffle_rows == last_shuffle_rows and first_range_count < last_range_count
    )
    rows = sum(batches, [])
    assert run_repeat_removal(
        create_documents_df(spark, rows), index
    ) == brute_force_remove_repeats(rows, 400)


def test_index_returns_few_candidates_for_corpus_without_repeats(spark, tmp_path):
    rng = random.Random(3)
    index = SuffixIndex(spark, str(tmp_path))
    index.add(
        create_documents_df(
            spark, [(doc_id, generate_prose(rng, 2000)) for doc_id in range(30)]
        )
    )
    assert index.matches().count() < 40


def test_handles_empty_input_and_conflicting_columns(spark, tmp_path):
    index = SuffixIndex(spark, str(tmp_path))
    index.add(create_documents_df(spark, []))
    assert remove_repeats(create_documents_df(spark, []), index).count() == 0
    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "short")]),
        ["key", "spans", "_spans", "owner", "kept"],
    )
    index.add(docs)
    row = remove_repeats(docs, index).first()
    assert (row["key"], row["spans"], row["_spans"], row["a.b"], row["kept"]) == (
        "mine",
    ) * 4 + (b"short",)
