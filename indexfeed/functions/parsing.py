"""Parse numbers and dates from locale-formatted strings.

Invalid input returns null, or raises with ``strict=True``. The format is validated before casting
because a cast alone would accept ``1e3``, ``NaN`` or a tab-padded number, and incurs the cost of an
exception for every value it rejects.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++) *+\z"
_SHORT_DATE_PATTERN = r"\A[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def parse_grouped_int(
    text: Column | str, thousands: str = ".", *, strict: bool = False
) -> Column:
    """Parse a bigint with thousands separators. Separator positions are not validated: ``1.5`` parses as 15."""
    digits = F.replace(text, F.lit(thousands), F.lit(""))
    parsed = F.when(digits.rlike(_INTEGER_PATTERN), digits.try_cast("bigint"))
    return _require_parsed(parsed, text, "integer") if strict else parsed


def is_decimal(text: Column | str, decimal: str = ",") -> Column:
    """Check whether :func:`parse_decimal` can parse the text. Use it in filters to avoid casting twice."""
    return _normalize_decimal_separator(text, decimal).rlike(_DECIMAL_PATTERN)


def parse_decimal(
    text: Column | str, decimal: str = ",", *, strict: bool = False
) -> Column:
    """Parse a double using ``decimal`` or a dot as the separator. Rejects digit grouping, exponents and units."""
    parsed = F.when(
        is_decimal(text, decimal),
        _normalize_decimal_separator(text, decimal).try_cast("double"),
    )
    return _require_parsed(parsed, text, "decimal number") if strict else parsed


def parse_date(
    text: Column | str, fmt: str = "dd-MM-yy", *, strict: bool = False
) -> Column:
    """Parse a valid calendar date in the given format. Two-digit years map to 2000-2099."""
    parsed = _parse_short_date(text) if fmt == "dd-MM-yy" else F.try_to_date(text, fmt)
    return _require_parsed(parsed, text, "date") if strict else parsed


def _normalize_decimal_separator(text: Column | str, decimal: str) -> Column:
    return F.replace(text, F.lit(decimal), F.lit("."))


def _parse_short_date(text: Column | str) -> Column:
    """Reorder ``dd-MM-yy`` to ISO format and cast it, which is twice as fast as using the date formatter."""
    iso_date = F.concat(
        F.lit("20"),
        F.substring(text, 7, 2),
        F.substring(text, 3, 4),
        F.substring(text, 1, 2),
    )
    return F.when(F.rlike(text, F.lit(_SHORT_DATE_PATTERN)), iso_date.try_cast("date"))


def _require_parsed(parsed: Column, text: Column | str, type_name: str) -> Column:
    parse_error = F.raise_error(F.concat(F.lit(f"unreadable {type_name}: "), text))
    return F.when(parsed.isNull() & F.isnotnull(text), parse_error).otherwise(parsed)
