"""Validate landed files before conversion and reconcile archived files with the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indexfeed.feed import DEFAULT_FEED, FeedSpec
from indexfeed.functions import (
    decode_lines,
    field_value,
    file_date_token,
    file_index_code,
    is_blank,
    parse_date,
    split_fields,
    wide_sum,
)
from indexfeed.operators.delimited import build_raw_rows
from indexfeed.operators.deliveries import (
    get_accepted_files,
    arrival_order,
    filter_feed_files,
    split_by_file_date,
)
from indexfeed.operators.joins import lookup_join
from indexfeed.schemas import LINE_FIELDS, SNAPSHOT_KEYS
from indexfeed.storage import materialize

_UTF8_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_TITLE_DATE_PATTERN = "[0-9]{2}/[0-9]{2}/[0-9]{2}"


def classify_deliveries(files: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Label each delivery as accepted for ingest or with the reason it is skipped. File content is not shuffled.

    ``status`` is the first of ``subfolder``, ``replaced``, ``not_csv`` and ``no_date`` that applies,
    otherwise ``accepted``. A file with an invalid date is accepted with a null ``snapshot_date``.
    """
    in_subfolder = F.col("folder").isNotNull()
    latest_arrivals = (
        files.filter(~in_subfolder)
        .groupBy("file_name")
        .agg(F.max(arrival_order()).alias("winner"))
    )
    file_metadata = files.withColumn(
        "length", F.octet_length("content").cast("bigint")
    ).drop("content")
    date_token = file_date_token("file_name", spec.name_pattern)
    status = (
        F.when(in_subfolder, "subfolder")
        .when(arrival_order() < F.col("winner"), "replaced")
        .when(~F.col("file_name").endswith(spec.suffix), "not_csv")
        .when(date_token.isNull(), "no_date")
        .otherwise("accepted")
    )
    return lookup_join(file_metadata, latest_arrivals, ["file_name"], "left").select(
        "file_id",
        "file_name",
        "length",
        status.alias("status"),
        file_index_code("file_name", spec.name_pattern).alias("index_code"),
        date_token.alias("date_token"),
        parse_date(date_token, spec.date_format).alias("snapshot_date"),
    )


def check_layout(files: DataFrame, spec: FeedSpec = DEFAULT_FEED) -> DataFrame:
    """Check that each accepted file has the layout that positional parsing assumes.

    A changed encoding, mismatched title date, shifted header or missing total row would silently
    produce incorrect rows. The title is assumed to be the first line of the preamble and the header
    the last; if a line is missing, its flag is false.
    """
    lines, body = F.col("lines"), F.col("body")
    title_date = F.regexp_substr(F.get(lines, 0), F.lit(_TITLE_DATE_PATTERN))
    header = F.rtrim(F.get(lines, spec.skip_lines - 1), F.lit(spec.separator))
    has_total_row = F.exists(
        body,
        lambda line: line.contains(spec.total_label)
        & field_value(split_fields(line, spec.separator)[0]).eqNullSafe(
            spec.total_label
        ),
    )
    return (
        get_accepted_files(files, spec)
        .withColumn("lines", decode_lines(F.col("content"), spec.encoding))
        .withColumns(
            {
                "body": F.filter(
                    F.slice(lines, spec.skip_lines + 1, F.size(lines)),
                    lambda line: ~is_blank(line),
                ),
                "title_token": F.translate(title_date, "/", "-"),
            }
        )
        .select(
            "file_name",
            F.size(body).alias("data_lines"),
            (F.substring("content", 1, 3) == F.lit(_UTF8_BYTE_ORDER_MARK)).alias(
                "utf8_mark"
            ),
            header.eqNullSafe(spec.header).alias("header_ok"),
            "title_token",
            F.col("title_token").eqNullSafe(F.col("snapshot_date")).alias("title_ok"),
            has_total_row.alias("has_total"),
        )
    )


def find_duplicate_deliveries(files: DataFrame) -> DataFrame:
    """Return deliveries that duplicate earlier content, each paired with the first delivery of that content.

    Content is read once and compared by length and SHA-256 digest. Empty files are ignored.
    """
    digests = materialize(
        files.select(
            "file_id",
            "file_name",
            "landed_at",
            F.octet_length("content").cast("bigint").alias("length"),
            F.sha2("content", 256).alias("sha256"),
        ).filter(F.col("length") > 0)
    )
    originals = (
        digests.groupBy("length", "sha256")
        .agg(
            F.min(F.struct("landed_at", "file_id", "file_name")).alias("original"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )
    return (
        lookup_join(digests, originals, ["length", "sha256"])
        .filter(F.col("file_id") != F.col("original.file_id"))
        .select(
            "file_id",
            "file_name",
            F.col("original.file_id").alias("original_id"),
            F.col("original.file_name").alias("original_name"),
            "length",
            (F.col("file_name") == F.col("original.file_name")).alias("same_name"),
        )
    )


def diff_pending_corrections(
    files: DataFrame, raw: DataFrame, spec: FeedSpec = DEFAULT_FEED
) -> DataFrame:
    """Diff landed files against the raw rows already stored under the same file names.

    Returns one row per line whose occurrence count differs between the two versions, so an edited line
    appears as one removal and one addition. Fields are compared as strings and line order is ignored.
    """
    # Most deliveries are new files. Find the names on both sides first, so only their rows and content are shuffled.
    delivered = get_accepted_files(files, spec).select("file_name")
    common_names = materialize(
        lookup_join(raw.select("file_name").distinct(), delivered, ["file_name"]).hint(
            "rebalance"
        )
    )
    stored_rows = lookup_join(
        raw.select("file_name", *LINE_FIELDS), common_names, ["file_name"], "left_semi"
    )
    corrected_files = get_accepted_files(
        lookup_join(files, common_names, ["file_name"], "left_semi"), spec
    )
    landed_rows = build_raw_rows(corrected_files, spec).select(stored_rows.columns)
    is_stored = F.col("is_stored")
    return (
        stored_rows.withColumn("is_stored", F.lit(True))
        .unionByName(landed_rows.withColumn("is_stored", F.lit(False)))
        .groupBy(*stored_rows.columns)
        .agg(
            F.count_if(is_stored).alias("stored_count"),
            F.count_if(~is_stored).alias("landed_count"),
        )
        .filter(F.col("stored_count") != F.col("landed_count"))
    )


def audit_archive(
    archived: DataFrame, raw: DataFrame, spec: FeedSpec = DEFAULT_FEED
) -> DataFrame:
    """Check that each file's raw rows exactly match the rows parsed from its archived copy.

    ``status`` is ``not_archived``, ``damaged_copy`` (the content no longer matches its digest), ``ok``,
    ``not_loaded`` or ``differs``, whichever applies first. A rebuild fixes the last two, but would
    drop the rows of ``not_archived`` files. Rows are reduced to a checksum per file before the shuffle.
    """
    accepted, _ = split_by_file_date(
        filter_feed_files(archived, spec), spec.name_pattern
    )
    digest_checks = accepted.select(
        "file_name", F.sha2("content", 256).eqNullSafe(F.col("sha256")).alias("intact")
    )
    status = (
        F.when(F.col("intact").isNull(), "not_archived")
        .when(~F.col("intact"), "damaged_copy")
        .when(F.col("archived_checksum").eqNullSafe(F.col("stored_checksum")), "ok")
        .when(F.col("stored_checksum").isNull(), "not_loaded")
        .otherwise("differs")
    )
    return (
        digest_checks.join(
            _compute_file_checksums(build_raw_rows(accepted, spec), "archived"),
            "file_name",
            "left",
        )
        .join(_compute_file_checksums(raw, "stored"), "file_name", "full")
        .select("file_name", "archived_rows", "stored_rows", status.alias("status"))
        .fillna(0)
    )


def _compute_file_checksums(df: DataFrame, prefix: str) -> DataFrame:
    """Compute the row count and an order-independent checksum for each file."""
    fields = [*SNAPSHOT_KEYS, *LINE_FIELDS]
    # xxhash64 skips nulls, so also hash a null flag for each field.
    row_hash = F.xxhash64(*fields, *map(F.isnull, fields))
    return df.groupBy("file_name").agg(
        F.count("*").alias(f"{prefix}_rows"),
        wide_sum(row_hash).alias(f"{prefix}_checksum"),
    )
