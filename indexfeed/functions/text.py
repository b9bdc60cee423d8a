"""Parse file names, file contents and delimited lines."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from indexfeed.feed import DEFAULT_FEED

# Possessive quantifiers keep the regex engine from recursing on fields with thousands of characters.
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+"'


def file_index_code(
    file_name: Column | str, pattern: str = DEFAULT_FEED.name_pattern
) -> Column:
    """Extract the index code from a file name, or return null if the pattern does not match."""
    return F.nullif(F.regexp_extract(file_name, pattern, 1), F.lit(""))


def file_date_token(
    file_name: Column | str, pattern: str = DEFAULT_FEED.name_pattern
) -> Column:
    """Extract the date string from a file name, or return null if there is no match. Only the format is checked."""
    return F.nullif(F.regexp_extract(file_name, pattern, 2), F.lit(""))


def decode_lines(content: Column, encoding: str) -> Column:
    """Decode file content and split it on LF or CRLF. Invalid UTF-8 is replaced instead of raising an error."""
    if encoding.upper() == "UTF-8":
        text = F.make_valid_utf8(content.cast("string"))
    else:
        text = F.decode(content, encoding)
    return F.split(text, r"\r?\n")


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving quotes and ignoring separators inside them.

    Spark's CSV parser is not used because it does not report a line's field count.
    """
    escaped_sep = re.escape(separator)
    terminated_line = F.concat(line, F.lit(separator))
    quote_aware = F.regexp_extract_all(
        terminated_line,
        F.lit(f"({_QUOTED_FIELD_PATTERN}|[^{escaped_sep}]*+){escaped_sep}"),
        1,
    )
    return F.when(line.contains('"'), quote_aware).otherwise(F.split(line, escaped_sep))


def field_value(field: Column, null_tokens: Sequence[str] = ()) -> Column:
    """Return the unquoted field value, or null if it is empty or in ``null_tokens``."""
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(is_quoted, unquoted).otherwise(field)
    return F.when(~text.isin("", *null_tokens), text)


def line_fault(fields: Column, n_fields: int) -> Column:
    """Validate the field count: ``too_few``, ``too_many``, or null if valid. Extra empty fields are allowed."""
    extra_fields = F.slice(fields, n_fields + 1, F.size(fields))
    non_empty_extras = F.array_remove(F.array_remove(extra_fields, ""), '""')
    return F.when(F.size(fields) < n_fields, "too_few").when(
        F.size(non_empty_extras) > 0, "too_many"
    )
