"""Command-line interface. Cluster, catalog and scratch directory settings come from the Spark configuration."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from indexfeed.feed import FeedSpec
from indexfeed.plans.ingest import (
    IngestReport,
    archive_landing,
    ingest,
    rebuild_raw,
    restore_files,
)
from indexfeed.plans.publish import Publication, publish, roll_back, unpublish
from indexfeed.plans.refine import merge_refined, refine_table
from indexfeed.plans.workflow import run_daily, withdraw_closed_days
from indexfeed.quality.files import audit_archive
from indexfeed.quality.versions import version_changes
from indexfeed.registry import discover_queries
from indexfeed.schemas import (
    LANDING_SCHEMA,
    RAW_SCHEMA,
    REFINED_SCHEMA,
    TRADING_DAYS_SCHEMA,
)
from indexfeed.sources.archive import open_archive_table, read_archive
from indexfeed.sources.partitioned import TARGET_FILE_BYTES
from indexfeed.sources.raw import compact_raw, read_raw
from indexfeed.sources.refined import BY_DATE, read_previous, read_refined
from indexfeed.sources.versions import Versions
from indexfeed.storage import scratch_scope
from indexfeed.streaming import holdings, loading, monitoring, runner

Command = Callable[[SparkSession, argparse.Namespace], None]

_REQUIRED_OPTION_HELP = {
    "archive": "location of the archive table",
    "raw": "location of the raw table",
    "refined": "location of the refined table",
    "database": "database to publish in; created if missing",
    "table": "name to publish under",
    "location": "location of any table that these jobs write",
    "folder": "new folder for the files",
    "trading-days": "Parquet table with trade_date and is_open",
    "data": "dataset folder with raw_holdings.parquet and the other input tables",
    "source": "folder to which Parquet files of raw rows are added, and never changed",
    "target": "location of the table that the stream keeps current",
    "checkpoint": "where the stream records its progress; give the same again to resume",
}

_STREAMS = {
    "distinct-lines": loading.start_distinct_lines,
    "series-stats": holdings.start_series_stats,
    "current-positions": holdings.start_current_positions,
    "weight-changes": holdings.start_weight_changes,
    "load-volume": monitoring.start_load_volume,
    "silences": monitoring.start_silences,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("indexfeed").setLevel(logging.INFO)
    with scratch_scope():
        args.run(
            SparkSession.builder.appName(f"indexfeed {args.command}").getOrCreate(),
            args,
        )


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive an unmodified copy of every landing file."""
    archive_landing(
        spark,
        _resolve_landing_source(spark, args),
        args.archive,
        _build_feed_spec(args),
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive new feed files and load them into the raw table."""
    options = {
        "quarantine_path": args.quarantine,
        "reconvert": args.reconvert,
        "imported_history": args.imported,
    }
    _print_ingest_report(
        ingest(
            spark,
            _resolve_landing_source(spark, args),
            args.archive,
            args.raw,
            _build_feed_spec(args),
            **options,
        )
    )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the raw table from the archive, replacing its contents."""
    rebuild_raw(spark, args.archive, args.raw, _build_feed_spec(args))


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the original files from the archive table to a directory."""
    print(f"restored {restore_files(spark, args.archive, args.folder)} files")


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile the raw table with the archive, list mismatched files and fail if there are any."""
    audit_df = audit_archive(
        read_archive(spark, args.archive),
        read_raw(spark, args.raw),
        _build_feed_spec(args),
    )
    mismatch_count = 0
    for row in audit_df.filter(F.col("status") != "ok").toLocalIterator():
        print(f"{row.status}: {row.file_name}")
        mismatch_count += 1
    if mismatch_count:
        raise SystemExit(
            f"the raw table and the archive disagree on {mismatch_count} files"
        )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the small files left by repeated ingest runs in the raw table and, if specified, the archive."""
    print(
        f"compacted {len(compact_raw(spark, args.raw, args.target_bytes))} partitions of {args.raw}"
    )
    if args.archive:
        compacted_partitions = open_archive_table(spark, args.archive).compact(
            args.target_bytes
        )
        print(f"compacted {len(compacted_partitions)} partitions of {args.archive}")


def _refine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a full refresh of the refined table from all raw history."""
    refine_table(
        spark,
        args.raw,
        args.refined,
        _build_feed_spec(args),
        quarantine_path=args.quarantine,
        **_get_refine_options(args),
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the refined table, recomputing only series with recently loaded raw rows."""
    raw_df = read_raw(spark, args.raw)
    batch_df = raw_df.filter(F.col("loaded_at") >= args.loaded_since)
    merge_refined(
        raw_df,
        batch_df,
        args.refined,
        _build_feed_spec(args),
        keep_previous=args.keep_previous,
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the refined files as an external table."""
    _print_publication(publish(spark, args.refined, args.database, args.table))


def _rollback(spark: SparkSession, args: argparse.Namespace) -> None:
    """Roll back a table to its previously published version."""
    _print_publication(roll_back(spark, args.database, args.table))


def _unpublish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Drop a published table from the catalog and release any outdated version that it pinned."""
    unpublish(spark, args.refined, args.database, args.table)


def _list_versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the complete versions of the refined table and why each is retained."""
    for version in Versions(spark, args.refined).describe():
        reasons = ["current"] * version.is_current + [
            f"published as {name}" for name in version.published_as
        ]
        reasons += [f"kept for {name}" for name in version.kept_for]
        print(
            f"{version.location}: {', '.join(reasons) or 'stays until a version is published'}"
        )


def _list_retired(spark: SparkSession, args: argparse.Namespace) -> None:
    """List directories of superseded data from earlier runs. No job reads or deletes them."""
    for location in Versions(spark, args.location).retired():
        print(location)


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the snapshot dates that differ between the current and retained previous versions of the refined table."""
    changes_df = version_changes(
        read_previous(spark, args.refined), read_refined(spark, args.refined)
    )
    for row in (
        changes_df.filter("added + removed + restated > 0")
        .orderBy("snapshot_date")
        .toLocalIterator()
    ):
        print(
            f"{row.snapshot_date}: {row.added} added, {row.removed} removed, {row.restated} restated"
        )


def _daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest, refine and publish in one run."""
    targets = (args.archive, args.raw, args.refined, args.database, args.table)
    options = {**_get_refine_options(args), "imported_history": args.imported}
    report, publication = run_daily(
        spark,
        _resolve_landing_source(spark, args),
        *targets,
        _build_feed_spec(args),
        **options,
    )
    _print_ingest_report(report)
    _print_publication(publication)


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Remove non-trading days from the raw table."""
    trading_days_df = spark.read.schema(TRADING_DAYS_SCHEMA).parquet(args.trading_days)
    for date_token in withdraw_closed_days(
        spark, args.raw, trading_days_df, _build_feed_spec(args)
    ):
        print(f"withdrawn: {date_token}")


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming query that updates a serving or monitoring table as raw rows arrive."""
    start = _STREAMS[args.name]
    bucket_options = {"buckets": args.buckets} if args.buckets else {}
    if bucket_options and "buckets" not in inspect.signature(start).parameters:
        raise SystemExit(f"the table of {args.name} has no buckets")
    raw_df = runner.read_stream(spark, args.source, RAW_SCHEMA, args.max_batch_bytes)
    start(
        raw_df, args.target, args.checkpoint, interval=args.interval, **bucket_options
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query and show its first rows, or write the full result as Parquet."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _print_ingest_report(report: IngestReport) -> None:
    print(f"converted {report.converted_count} files")
    for row in report.rejected.toLocalIterator():
        print(f"rejected, no date in its name: {row.file_name}")


def _print_publication(publication: Publication) -> None:
    print(f"published {publication.row_count} rows as {publication.name}")
    print(publication.schema.treeString())


def _resolve_landing_source(
    spark: SparkSession, args: argparse.Namespace
) -> str | DataFrame:
    return args.landing or spark.read.schema(LANDING_SCHEMA).parquet(args.landing_table)


def _get_refine_options(args: argparse.Namespace) -> dict:
    return {
        "partition_by": args.partition_by,
        "strict": args.strict,
        "keep_previous": args.keep_previous,
    }


def _build_feed_spec(args: argparse.Namespace) -> FeedSpec:
    overrides = {
        field.name: getattr(args, field.name)
        for field in fields(FeedSpec)
        if hasattr(args, field.name)
    }
    return FeedSpec(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in overrides.items()
        }
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_feed_options_parser() -> argparse.ArgumentParser:
    """Build a parent parser with one option per :class:`FeedSpec` field. Omitted options use the field defaults."""
    parser = argparse.ArgumentParser(add_help=False, argument_default=argparse.SUPPRESS)
    group = parser.add_argument_group("feed format")
    for field in fields(FeedSpec):
        if isinstance(field.default, bool):
            option_kwargs = {"action": "store_true"}
        elif isinstance(field.default, tuple):
            option_kwargs = {"nargs": "+", "metavar": "TEXT"}
        else:
            option_kwargs = {"type": type(field.default), "metavar": "VALUE"}
        help_text = f"default: {field.default!r}".replace("%", "%%")
        group.add_argument(
            f"--{field.name.replace('_', '-')}", help=help_text, **option_kwargs
        )
    return parser


def _build_parser() -> argparse.ArgumentParser:
    feed_parser = _build_feed_options_parser()
    landing_parser = argparse.ArgumentParser(add_help=False)
    source_group = landing_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help="folder in which the files land")
    source_group.add_argument(
        "--landing-table", help="Parquet table of deliveries, instead of a folder"
    )
    ingest_parser = argparse.ArgumentParser(add_help=False, parents=[landing_parser])
    ingest_parser.add_argument(
        "--imported",
        action="store_true",
        help="the raw table has rows from another loader",
    )
    retention_parser = argparse.ArgumentParser(add_help=False)
    retention_parser.add_argument(
        "--keep-previous",
        action="store_true",
        help="keep the replaced version for a rollback",
    )
    refine_parser = argparse.ArgumentParser(add_help=False, parents=[retention_parser])
    refine_parser.add_argument(
        "--partition-by",
        nargs="+",
        default=BY_DATE,
        choices=REFINED_SCHEMA.names,
        metavar="COLUMN",
    )
    refine_parser.add_argument(
        "--strict", action="store_true", help="fail if a raw value cannot be read"
    )

    parser = argparse.ArgumentParser(prog="indexfeed", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Command,
        required_options: str,
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(run=handler)
        for option in required_options.split():
            command.add_argument(
                f"--{option}", required=True, help=_REQUIRED_OPTION_HELP[option]
            )
        return command

    add_command(
        "daily",
        _daily,
        "archive raw refined database table",
        ingest_parser,
        refine_parser,
        feed_parser,
    )
    command = add_command("ingest", _ingest, "archive raw", ingest_parser, feed_parser)
    command.add_argument(
        "--quarantine", help="location for the lines with too few or too many fields"
    )
    command.add_argument(
        "--reconvert",
        action="store_true",
        help="also convert the files of earlier runs",
    )
    command = add_command("refine", _refine, "raw refined", refine_parser, feed_parser)
    command.add_argument(
        "--quarantine", help="location for the rows with unreadable values"
    )
    add_command("publish", _publish, "refined database table")
    add_command("rollback", _rollback, "database table")
    add_command("unpublish", _unpublish, "refined database table")
    add_command("versions", _list_versions, "refined")
    add_command("retired", _list_retired, "location")
    add_command("compare", _compare, "refined")
    command = add_command("merge", _merge, "raw refined", retention_parser, feed_parser)
    command.add_argument(
        "--loaded-since",
        required=True,
        type=_parse_timestamp,
        help="ISO time, UTC unless it says otherwise",
    )
    add_command("archive", _archive, "archive", landing_parser, feed_parser)
    add_command("rebuild", _rebuild, "archive raw", feed_parser)
    add_command("restore", _restore, "archive folder")
    add_command("audit", _audit, "archive raw", feed_parser)
    command = add_command("compact", _compact, "raw")
    command.add_argument("--archive", help=_REQUIRED_OPTION_HELP["archive"])
    command.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size of a merged file",
    )
    add_command("withdraw", _withdraw, "raw trading-days", feed_parser)
    command = add_command("stream", _stream, "source target checkpoint")
    command.add_argument("name", choices=_STREAMS)
    command.add_argument(
        "--interval",
        help="such as '5 minutes'; without it the stream ends when it has caught up",
    )
    command.add_argument(
        "--max-batch-bytes",
        type=int,
        default=runner.MAX_BATCH_BYTES,
        help="input bytes in a batch",
    )
    command.add_argument(
        "--buckets", type=int, help="partitions of a new table with rows per index"
    )
    command = add_command("query", _query, "data")
    command.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="one of those that 'list' shows",
    )
    command.add_argument("--output", help="new location for the result as Parquet")
    subparsers.add_parser("list", help="List the named queries.")
    return parser
