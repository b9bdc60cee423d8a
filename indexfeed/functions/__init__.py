"""Column expressions that use only Spark built-in functions and run in the JVM."""

from indexfeed.functions.arithmetic import (
    comparable,
    exact_sum,
    gap_days,
    month_start,
    set_fingerprint,
    utc_day,
    value_change,
    wide_sum,
)
from indexfeed.functions.parsing import (
    is_decimal,
    parse_date,
    parse_decimal,
    parse_grouped_int,
)
from indexfeed.functions.text import (
    decode_lines,
    field_value,
    file_date_token,
    file_index_code,
    is_blank,
    line_fault,
    split_fields,
)

__all__ = [
    "comparable",
    "decode_lines",
    "exact_sum",
    "field_value",
    "file_date_token",
    "file_index_code",
    "gap_days",
    "is_blank",
    "is_decimal",
    "line_fault",
    "month_start",
    "parse_date",
    "parse_decimal",
    "parse_grouped_int",
    "set_fingerprint",
    "split_fields",
    "utc_day",
    "value_change",
    "wide_sum",
]
