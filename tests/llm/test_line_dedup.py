import random
from collections import defaultdict

from indexfeed.llm.line_dedup import drop_common_lines
from tests.llm.corpus import (
    ASCII_LOWERCASE_TABLE,
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)

FOOTER = "All rights reserved by nobody"


def key(line):
    return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_TABLE)


def brute_force_line_dedup(rows):
    doc_ids_by_key = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_key[key(line)].add(-1 if doc_id is None else doc_id)
    expected = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            x
            for x in lines
            if len(key(x)) < 20
            or len(doc_ids_by_key[key(x)]) < 3
            or max(doc_ids_by_key[key(x)]) == doc_id
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return sort_rows(expected)


def run_line_dedup(spark, rows):
    return sort_rows(
        drop_common_lines(create_documents_df(spark, rows))
        .select("doc_id", "text", "n_lines", "n_dropped")
        .collect()
    )


def test_keeps_common_line_only_in_document_with_highest_id(spark):
    rows = [
        (1, f"a\n{FOOTER}\nb"),
        (2, f"\t{FOOTER.upper()} \r"),
        (3, f"{FOOTER}\n\n{FOOTER}\n"),
    ]
    assert run_line_dedup(spark, rows) == [
        (1, "a\nb", 3, 1),
        (2, "", 1, 1),
        (3, rows[2][1], 4, 0),
    ]


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(8)
    line_pool = [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "x" * 19,
        "X" * 20,
        " " + "x" * 20,
        " " + "x" * 20,
        "",
        FOOTER,
    ]
    line_pool += [generate_prose(rng, 8) for _ in range(40)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(1, 6))))
        for doc_id in range(50)
    ]
    rows += [
        *edge_case_rows(),
        (None, FOOTER),
        (7, FOOTER),
        (60, "\n".join([FOOTER, "own"] * 30_000)),
        (61, FOOTER),
    ]
    rows += [
        (70, "held by two documents only\n" * 3),
        (70, "held by two documents only"),
        (71, "held by two documents only"),
    ]
    assert run_line_dedup(spark, rows) == brute_force_line_dedup(rows)


def test_handles_empty_input_and_conflicting_columns(spark):
    assert run_line_dedup(spark, []) == []
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, "a")]), ["key", "_dropped", "line", "n_lines"]
    )
    row = drop_common_lines(docs_df).first()
    assert (row["key"], row["_dropped"], row["line"], row["a.b"], row["n_lines"]) == (
        "mine",
    ) * 4 + (1,)
