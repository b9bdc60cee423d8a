"""Tests for parsing delimited files, including malformed lines, into rows of string fields."""

from indexfeed.feed import COMMON_NULL_TOKENS, FeedSpec
from indexfeed.operators.delimited import find_malformed_lines, read_delimited
from indexfeed.operators.deliveries import get_accepted_files
from indexfeed.schemas import LINE_FIELDS
from tests.builders import (
    TOTAL_LABEL,
    collect_multiset,
    make_delivery,
    make_deliveries_df,
    make_file_bytes,
    get_physical_plan,
)

# Synthetic test data with deliberately malformed lines.
MALFORMED_LINES = [
    'QUOT3;"A;B ""X""";ON;1.000;1,5;',
    "",
    "SHRT3;SHORT",
    "LONG3;LONG;ON;2.000;2,5;;extra",
    "JUNK3;JUNK;ON;abc;x,y",
    ";NO KEY;ON;3.000;3,5",
    "NA;N/A;ON;4.000;4,5",
    f"{TOTAL_LABEL};;;10.000;100,000",
    "Outro Rodapé;;;1.234,56;",
]


def create_delivery_df(spark, content):
    return make_deliveries_df(
        spark, [make_delivery(1, "DEMODia_04-02-25.csv", content)]
    )


def rows_of(spark, content, **settings):
    parsed_df = read_delimited(create_delivery_df(spark, content), FeedSpec(**settings))
    return [
        tuple(row) for row in parsed_df.orderBy("line_no").select(LINE_FIELDS).collect()
    ]


def test_each_line_is_padded_or_truncated_to_five_fields(spark):
    assert rows_of(spark, MALFORMED_LINES) == [
        ("QUOT3", 'A;B "X"', "ON", "1.000", "1,5"),
        ("SHRT3", "SHORT", None, None, None),
        ("LONG3", "LONG", "ON", "2.000", "2,5"),
        ("JUNK3", "JUNK", "ON", "abc", "x,y"),
        (None, "NO KEY", "ON", "3.000", "3,5"),
        ("NA", "N/A", "ON", "4.000", "4,5"),
        (TOTAL_LABEL, None, None, "10.000", "100,000"),
        ("Outro Rodapé", None, None, "1.234,56", None),
    ]


def test_line_endings_do_not_affect_parsing(spark):
    expected = rows_of(spark, MALFORMED_LINES)
    assert rows_of(spark, make_file_bytes(MALFORMED_LINES, "\r\n")) == expected
    assert rows_of(spark, make_file_bytes(MALFORMED_LINES).rstrip(b"\n")) == expected


def test_drop_mode_removes_only_lines_with_non_empty_extra_fields(spark):
    remaining_keys = [
        row[0] for row in rows_of(spark, MALFORMED_LINES, extra_fields="drop")
    ]
    assert remaining_keys == [
        "QUOT3",
        "SHRT3",
        "JUNK3",
        None,
        "NA",
        TOTAL_LABEL,
        "Outro Rodapé",
    ]


def test_malformed_lines_report_original_line_numbers(spark):
    malformed_df = find_malformed_lines(
        get_accepted_files(create_delivery_df(spark, MALFORMED_LINES))
    )
    assert collect_multiset(
        malformed_df, "line_no", "reason", "field_count", "line"
    ).keys() == {
        (5, "too_few", 2, "SHRT3;SHORT"),
        (6, "too_many", 7, "LONG3;LONG;ON;2.000;2,5;;extra"),
    }


def test_header_is_first_non_blank_line(spark):
    assert [
        row[0]
        for row in rows_of(spark, ["", "  ", "labels", "A", "B"], label_line=True)
    ] == ["A", "B"]
    assert rows_of(spark, ["", "labels"], label_line=True) == []
    assert rows_of(spark, b"title only", label_line=True) == []


def test_null_tokens_match_exactly_after_unquoting(spark):
    assert rows_of(spark, ['NA;"N/A"; NA;na;None'], null_tokens=COMMON_NULL_TOKENS) == [
        (None, None, " NA", "na", None)
    ]


def test_supports_custom_encoding_separator_and_skip_lines(spark):
    content = "A|Ação;1|ON|1|2\n".encode()
    rows = rows_of(spark, content, encoding="UTF-8", separator="|", skip_lines=0)
    assert rows == [("A", "Ação;1", "ON", "1", "2")]


def test_parsing_avoids_shuffle_and_decodes_each_file_once(spark, sample_dir):
    plan = get_physical_plan(
        read_delimited(spark.read.parquet(f"{sample_dir}/landing_files.parquet"))
    )
    assert "Exchange" not in plan
    assert plan.count("StringDecode.decode") == 1
