"""Tests that numbers, dates, file names and fields are parsed as documented."""

import csv
import io
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from indexfeed import functions as fn
from indexfeed.feed import FeedSpec
from tests.builders import make_df

few_examples = settings(max_examples=10, deadline=None, database=None)


def apply_expression(spark, expression, values, data_type="string"):
    df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def assert_parses_to(spark, expression, cases):
    assert (
        dict(zip(cases, apply_expression(spark, expression, cases), strict=True))
        == cases
    )


def test_parses_grouped_integers(spark):
    valid_cases = {
        "3.000.000.000": 3_000_000_000,
        "-1.200": -1200,
        "1.5": 15,
        " +7 ": 7,
        "007": 7,
    }
    valid_cases["-9.223.372.036.854.775.808"] = -(2**63)
    invalid_inputs = [
        "1.234,56",
        "9.223.372.036.854.775.808",
        "",
        ".",
        "-",
        "1 2",
        "\t1",
        "1\n",
        "٣",
        "1e3",
        None,
    ]
    assert_parses_to(
        spark, fn.parse_grouped_int, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_decimals(spark):
    valid_cases = {
        "12,500": 12.5,
        "1.5": 1.5,
        " -0,25 ": -0.25,
        ",5": 0.5,
        "5,": 5.0,
        "+3": 3.0,
    }
    invalid_inputs = [
        "1.234,5",
        "5%",
        "1e3",
        "NaN",
        "Infinity",
        "1d",
        "0x1p3",
        ",",
        "",
        "1,5\n",
        None,
    ]
    assert_parses_to(
        spark, fn.parse_decimal, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parses_dates_as_day_first_in_the_2000s(spark):
    valid_cases = {
        "03-02-25": date(2025, 2, 3),
        "29-02-24": date(2024, 2, 29),
        "01-02-99": date(2099, 2, 1),
    }
    invalid_inputs = [
        "31-02-25",
        "29-02-23",
        "00-00-00",
        "1-2-25",
        "03-02-2025",
        "03/02/25",
        " 03-02-25",
        "",
        None,
    ]
    assert_parses_to(spark, fn.parse_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_short_date_parsing_matches_try_to_date_on_every_token(spark):
    digits = F.lpad(F.col("id").cast("string"), 6, "0")
    token = F.concat_ws("-", *(F.substring(digits, start, 2) for start in (1, 3, 5)))
    tokens_df = (
        spark.range(330_000)
        .select(token.alias("token"))
        .filter("substring(token, 4, 2) <= '13'")
    )
    parsed_df = tokens_df.select(
        fn.parse_date("token").alias("fast"),
        F.try_to_date("token", "dd-MM-yy").alias("general"),
    )
    assert parsed_df.filter("NOT fast <=> general").count() == 0
    assert parsed_df.dropna().count() == 36_525


def test_parses_other_locale_formats(spark):
    assert apply_expression(
        spark, lambda text: fn.parse_grouped_int(text, ","), ["1,234", "1.5"]
    ) == [1234, None]
    assert apply_expression(
        spark, lambda text: fn.parse_decimal(text, "."), ["1.5", "1,5"]
    ) == [1.5, None]
    assert apply_expression(
        spark, lambda text: fn.parse_date(text, "yyyyMMdd"), ["20250203", "x"]
    ) == [date(2025, 2, 3), None]


@pytest.mark.parametrize(
    "parse", [fn.parse_grouped_int, fn.parse_decimal, fn.parse_date]
)
def test_strict_parsing_reports_invalid_value_and_allows_null(spark, parse):
    assert apply_expression(spark, lambda text: parse(text, strict=True), [None]) == [
        None
    ]
    with pytest.raises(SparkRuntimeException, match="unreadable .*: n/d"):
        apply_expression(spark, lambda text: parse(text, strict=True), ["n/d"])


@few_examples
@given(st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=50))
def test_formatted_integers_round_trip(spark, numbers):
    assert (
        apply_expression(
            spark,
            fn.parse_grouped_int,
            [f"{number:,}".replace(",", ".") for number in numbers],
        )
        == numbers
    )


@few_examples
@given(st.lists(st.decimals(-1000, 1000, places=3), min_size=1, max_size=50))
def test_formatted_decimals_round_trip(spark, numbers):
    texts = [f"{number:f}".replace(".", ",") for number in numbers]
    assert apply_expression(spark, fn.parse_decimal, texts) == [
        float(number) for number in numbers
    ]


def test_extracts_index_code_and_date_from_file_names(spark):
    valid_cases = {
        "DEMODia_03-02-25.csv": ("DEMO", "03-02-25"),
        "old_DEMO50Dia_99-99-99.csv": ("DEMO50", "99-99-99"),
        "ADia_01-01-25.csv_BDia_02-01-25.csv": ("A", "01-01-25"),
    }
    invalid_inputs = [
        "DEMODia_03-02-25 (1).csv",
        "DEMODia_03-02-2025.csv",
        "demoDia_03-02-25.csv",
        "DEMODia_03-02-25xcsv",
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs, (None, None))
    assert_parses_to(
        spark,
        lambda name: F.struct(fn.file_index_code(name), fn.file_date_token(name)),
        cases,
    )


@few_examples
@pytest.mark.parametrize("separator", [";", "|", "\t", "]", "^"])
@given(
    st.lists(
        st.lists(st.text(';|\t]^" a\\é', max_size=6), min_size=2, max_size=8),
        min_size=1,
        max_size=20,
    )
)
def test_csv_writer_fields_round_trip(spark, separator, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator, lineterminator="\n").writerows(records)

    def parse_fields(line):
        return F.transform(
            fn.split_fields(line, separator), lambda field: fn.field_value(field)
        )

    expected = [[field or None for field in record] for record in records]
    assert (
        apply_expression(spark, parse_fields, buffer.getvalue().splitlines())
        == expected
    )


def test_split_fields_handles_malformed_quotes_and_large_fields(spark):
    lines = ['A;"never closed;ON', 'A;"x"y;ON', '"', 'A;"' + 'x;""' * 50_000 + '";ON']
    assert apply_expression(
        spark, lambda line: F.size(fn.split_fields(line, ";")), lines
    ) == [3, 3, 1, 3]


def test_invalid_utf8_is_replaced(spark):
    content = "Ação\r\n".encode() + b"\xff"
    assert apply_expression(
        spark, lambda data: fn.decode_lines(data, "utf-8"), [content], "binary"
    ) == [["Ação", "�"]]


def test_exact_sum_is_null_only_if_final_total_overflows(spark):
    max_long = 2**63 - 1
    rows = [
        ("back", max_long),
        ("back", max_long),
        ("back", -max_long),
        ("over", max_long),
        ("over", 1),
    ]
    df = make_df(spark, rows, "k string, v long")
    assert dict(df.groupBy("k").agg(fn.exact_sum(F.col("v"))).collect()) == {
        "back": max_long,
        "over": None,
    }


def test_utc_day_ignores_the_session_time_zone(spark):
    timestamps = [
        datetime(2025, 2, 4, 0, 0, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC),
    ]
    assert apply_expression(spark, fn.utc_day, timestamps, "timestamp") == [
        date(2025, 2, 4),
        date(1969, 12, 31),
    ]


@pytest.mark.parametrize(
    "setting",
    [
        {"separator": ";;"},
        {"separator": '"'},
        {"skip_lines": -1},
        {"extra_fields": "x"},
    ],
)
def test_rejects_invalid_feed_settings(setting):
    with pytest.raises(ValueError):
        FeedSpec(**setting)
