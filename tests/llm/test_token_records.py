import os
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from indexfeed.llm.token_records import (
    CorruptRecordError,
    _Encoder,
    frame,
    read_index,
    read_records,
    read_shuffled,
    iter_record_payloads,
    write_records,
)
from tests.llm.corpus import (
    create_documents_df,
    sort_rows,
    edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize(
    ("name", "by_word", "end_id"),
    [("word_bpe_49k.json", True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_record_files_round_trip_tokenizer_output(
    spark, tmp_path, name, by_word, end_id
):
    rng = random.Random(10)
    edge_case_texts = [
        "it's 'll  'S",
        "e ́ é ΟΔΟΣ Σ",
        "a<|endoftext|>b <|ENDOFTEXT|>",
        "a\x1cb\x85c　d 12,5",
        "\n lead",
    ]
    rows = [
        *enumerate(
            [
                *(generate_prose(rng, rng.randint(1, 200)) for _ in range(60)),
                *edge_case_texts,
            ],
            -5,
        ),
        *edge_case_rows(),
    ]
    rng.shuffle(rows)
    path = str(tmp_path / "set")
    docs = with_conflicting_columns(
        create_documents_df(spark, rows), ["start", "tie", "file"]
    )
    write_records(docs, path, get_tokenizer_path(name), end_id, by_word)

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in rows
    ]
    records = sorted(
        read_records(read_index(spark, path), path).collect(), key=lambda row: row.start
    )
    assert sort_rows((row.doc_id, row.ids) for row in records) == sort_rows(expected)
    assert [row.doc_id for row in records] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in records] == [
        sum(len(row.ids) for row in records[:i]) for i in range(len(records))
    ]

    files = sorted((tmp_path / "set" / "records").iterdir())
    bytes_per_token = 2 if end_id == 1 else 4
    assert len(files) > 1
    assert [
        len(payload) // bytes_per_token
        for file in files
        for payload in iter_record_payloads(file.read_bytes())
    ] == [len(row.ids) for row in records]
    shuffled = read_shuffled(spark, path, seed=1).collect()
    assert (
        shuffled != records and sorted(shuffled, key=lambda row: row.start) == records
    )


@given(st.lists(st.binary(max_size=40), min_size=1, max_size=4), st.data())
def test_detects_truncation_and_any_corrupt_byte(payloads, data):
    framed = bytearray(b"".join(map(frame, payloads)))
    assert list(iter_record_payloads(bytes(framed))) == payloads
    with pytest.raises(CorruptRecordError):
        list(iter_record_payloads(bytes(framed[:-1])))
    framed[data.draw(st.integers(0, len(framed) - 1))] ^= data.draw(st.integers(1, 255))
    with pytest.raises(CorruptRecordError):
        list(iter_record_payloads(bytes(framed)))


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    path = str(tmp_path / "set")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    write_records(create_documents_df(spark, []), path, tokenizer_path, 1)
    assert read_records(read_index(spark, path), path).count() == 0
    with pytest.raises(FileExistsError):
        write_records(create_documents_df(spark, []), path, tokenizer_path, 1)


def test_per_word_encoding_matches_full_text_encoding():
    with open(get_tokenizer_path("word_bpe_49k.json"), encoding="utf-8") as stream:
        tokenizer_json = stream.read()
    fragments = [
        *"aAbsStT'.,!#*)<1 \n\téÉßÿ×÷İΣ\u0301\u00a0\x00",
        "ll",
        "the",
        "<|endoftext|>",
        "ENDOFTEXT",
        "<|",
        "|>",
    ]
    rng = random.Random(17)
    texts = pa.array(
        [
            "".join(rng.choices(fragments, k=rng.randint(0, 12))).encode()
            for _ in range(20_000)
        ]
    )
    per_word_payloads, full_text_payloads = (
        _Encoder(tokenizer_json, 1, by_word).payloads(texts)
        for by_word in (True, False)
    )
    assert per_word_payloads == full_text_payloads


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark, tmp_path):
    with pytest.raises(ValueError, match="word by word"):
        write_records(
            create_documents_df(spark, []),
            str(tmp_path),
            get_tokenizer_path("byte_bpe_50k.json"),
            1,
            by_word=True,
        )
