"""Deduplicate boilerplate lines shared by many documents, such as menus, footers and licence notices."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from indexfeed.llm.frames import (
    left_join_lookup,
    unique_column_name,
    with_struct_fields,
)
from indexfeed.llm.texts import WHITE_SPACE
from indexfeed.operators.joins import lookup_join
from indexfeed.storage import materialize, scratch_scope


def drop_common_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Remove common lines from ``text``, and add ``n_lines`` (the original line count) and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A-Z. A line of at least ``min_length`` code
    points that appears in ``min_documents`` or more documents is kept only in the one with the largest
    ``doc_id``, which retains every occurrence. Null or empty text counts as one empty line and is returned as
    an empty string. Rows that share a ``doc_id`` count as one document, as do all rows with a null id, which
    sorts lowest. An executor needs heap space for twice the size of a very long text. Empty input stays empty, and
    existing columns with the output names are overwritten.
    """
    row_key = F.struct(F.col("doc_id"), F.xxhash64("text").alias("text"))
    with scratch_scope() as scope:
        lines = docs.select(
            row_key.alias("key"), F.posexplode(_split_lines()).alias("position", "line")
        )
        lines = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(
            F.length("line") >= min_length
        )
        line_hashes = materialize(
            lines.select(
                "key",
                "position",
                F.unhex(F.md5(_lower_ascii(F.col("line")))).alias("hash"),
            )
        )
        docs_by_hash = (
            line_hashes.select("hash", "key.doc_id").distinct().groupBy("hash")
        )
        line_stats = docs_by_hash.agg(
            F.count("*").alias("documents"), F.max("doc_id").alias("keeper")
        )
        duplicate_lines = lookup_join(
            line_hashes,
            line_stats.filter(F.col("documents") >= min_documents),
            ["hash"],
        )
        duplicate_lines = duplicate_lines.filter(
            ~F.col("key.doc_id").eqNullSafe(F.col("keeper"))
        )
        dropped_col = unique_column_name(docs, "dropped")
        dropped_by_row = scope.keep(
            duplicate_lines.groupBy("key").agg(
                F.collect_set("position").alias(dropped_col)
            )
        )

    lines_col = unique_column_name(docs, "lines")
    dropped_positions = F.coalesce(dropped_col, F.array().cast("array<int>"))
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), dropped_positions
    )
    result = F.struct(
        F.array_join(
            F.transform(
                retained_positions, lambda position: F.col(lines_col)[position]
            ),
            "\n",
        ).alias("text"),
        F.size(lines_col).cast("long").alias("n_lines"),
        F.size(dropped_positions).cast("long").alias("n_dropped"),
    )
    joined = left_join_lookup(docs, row_key, dropped_by_row).withColumn(
        lines_col, _split_lines()
    )
    return with_struct_fields(joined, result, ["text", "n_lines", "n_dropped"]).drop(
        dropped_col, lines_col
    )


def _split_lines() -> Column:
    return F.split(F.coalesce("text", F.lit("")), "\n")


def _lower_ascii(line: Column) -> Column:
    """Lowercase A-Z only. All-ASCII lines use ``lower``, which gives the same result and is much faster."""
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        translated
    )
