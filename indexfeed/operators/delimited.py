"""Parse whole delimited files into rows of string fields.

Spark's CSV source cannot skip multiple lines per file or provide line numbers, so each file is
read as a single binary row and split within its partition, without a shuffle. Files are parsed in
parallel, but each must fit in one task's memory, and quoted fields cannot span lines.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexfeed.feed import DEFAULT_FEED, ExtraFields, FeedSpec
from indexfeed.functions import (
    decode_lines,
    field_value,
    is_blank,
    line_fault,
    split_fields,
)
from indexfeed.schemas import LINE_FIELDS, MALFORMED_LINES_SCHEMA, RAW_SCHEMA


def split_lines(files: DataFrame, encoding: str = DEFAULT_FEED.encoding) -> DataFrame:
    """Replace each file's ``content`` with ``lines``, an array of decoded strings."""
    return files.withColumn("lines", decode_lines(F.col("content"), encoding)).drop(
        "content"
    )


def skip_preamble(
    files: DataFrame, skip_lines: int = 2, has_header: bool = False
) -> DataFrame:
    """Return one row per non-blank ``line`` after each file's preamble, with its 1-based ``line_no``.

    If ``has_header`` is set, the preamble extends through the next non-blank line.
    """
    lines = F.col("lines")
    preamble_length = F.lit(skip_lines)
    if has_header:
        remaining_lines = F.slice(lines, skip_lines + 1, F.size(lines))
        preamble_length += F.array_position(
            F.transform(remaining_lines, is_blank), False
        ).cast("int")
    body = F.slice(lines, F.col("_preamble") + 1, F.size(lines))
    file_columns = [name for name in files.columns if name != "lines"]
    return (
        files.withColumn("_preamble", preamble_length)
        .select(*file_columns, "_preamble", F.posexplode(body).alias("_offset", "line"))
        .filter(~is_blank(F.col("line")))
        .select(
            *file_columns,
            (F.col("_preamble") + F.col("_offset") + 1).alias("line_no"),
            "line"
        )
    )


def data_lines(files: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Return one row per data line of each file, with ``line_no``, ``line`` and ``fields``."""
    lines = skip_preamble(
        split_lines(files, spec.encoding), spec.skip_lines, spec.label_line
    )
    return lines.withColumn("fields", split_fields(F.col("line"), spec.separator))


def filter_malformed(
    lines: DataFrame, n_fields: int = 5, extra_fields: ExtraFields = "truncate"
) -> DataFrame:
    """Drop lines with too many fields if ``extra_fields`` is ``drop``. Lines with too few are kept."""
    if extra_fields == "truncate":
        return lines
    return lines.filter(~line_fault(F.col("fields"), n_fields).eqNullSafe("too_many"))


def project_fields(
    lines: DataFrame, field_names: Sequence[str], null_tokens: Sequence[str] = ()
) -> DataFrame:
    """Map ``fields`` to named columns by position. Missing fields become null and extra fields are ignored."""
    columns = {
        name: field_value(F.get("fields", i), null_tokens)
        for i, name in enumerate(field_names)
    }
    return lines.withColumns(columns).drop("fields", "line")


def read_delimited(
    files: DataFrame,
    spec: FeedSpec = DEFAULT_FEED,
    field_names: Sequence[str] = LINE_FIELDS,
) -> DataFrame:
    """Return one row of untrimmed string fields per data line, keeping the file's other columns."""
    lines = filter_malformed(
        data_lines(files, spec), len(field_names), spec.extra_fields
    )
    return project_fields(lines, field_names, spec.null_tokens)


def build_raw_rows(
    accepted_files: DataFrame, spec: FeedSpec = DEFAULT_FEED
) -> DataFrame:
    """Build raw table rows from accepted files, using each file's ``landed_at`` as ``loaded_at``."""
    return (
        read_delimited(accepted_files, spec)
        .withColumnRenamed("landed_at", "loaded_at")
        .select(RAW_SCHEMA.names)
    )


def find_malformed_lines(
    accepted_files: DataFrame, spec: FeedSpec = DEFAULT_FEED
) -> DataFrame:
    """Return the data lines with too few or too many fields, along with their line numbers."""
    fields = F.col("fields")
    return (
        data_lines(accepted_files, spec)
        .withColumns(
            {
                "reason": line_fault(fields, len(LINE_FIELDS)),
                "field_count": F.size(fields),
            }
        )
        .filter(F.col("reason").isNotNull())
        .select(MALFORMED_LINES_SCHEMA.names)
    )
