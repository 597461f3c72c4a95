"""Command-line interface for running jobs and querying their output."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlake.ingest.calls import get_failed_calls
from viewlake.ingest.http_worker import TokenFile
from viewlake.ingest.live import LiveService
from viewlake.ingest.recorded import RecordedService
from viewlake.ingest.service import Service
from viewlake.ingest.watermarks import read_cursor_file
from viewlake.ingest.windows import PullOptions
from viewlake.lake import Lake
from viewlake.layers import Layers
from viewlake.learning import queries as learning_queries
from viewlake.model import queries as model_queries
from viewlake.model import silver
from viewlake.plans import export, incremental, ingest_stage, landing
from viewlake.plans.erasure import erase_visitors
from viewlake.plans.gold_stage import (
    ReconciliationError,
    register_gold,
    run_gold,
    write_model,
)
from viewlake.plans.ingest_stage import IngestError, run_ingest
from viewlake.plans.refresh import refresh
from viewlake.plans.repair import rewind_cursors
from viewlake.plans.silver_stage import MissingFeedError, compact_silver, run_silver
from viewlake.quality import queries as quality_queries
from viewlake.reports import queries as report_queries
from viewlake.session import build_session
from viewlake.sources import feeds
from viewlake.sources.archive import Archive
from viewlake.sources.pages import BATCH_BYTES
from viewlake.sources.tables import MissingTableError, TableStore
from viewlake.streaming import summaries
from viewlake.streaming.jobs import DefectCountJob, MergeJob, StreamJob
from viewlake.streaming.replay import record_stream

REPORTS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (report_queries, quality_queries, model_queries, learning_queries)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

# Event stream summaries. Each one requires the tracked media DataFrame.
EVENT_SUMMARIES = {
    "media-day-audience": summaries.media_day_audience,
    "hourly-watch-time": summaries.channel_hours,
    "visitor-activity": summaries.visitor_activity,
}
STREAMS = ("events", "event-defects", "monthly-totals", *EVENT_SUMMARIES)

# Write spreadsheet-compatible CSV and preserve whitespace. Other formats ignore these options.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class UsageError(ValueError):
    """Raised when arguments parse successfully but form an invalid combination."""


def _prepare_pull(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Service, DataFrame, PullOptions]:
    if args.recording:
        service = RecordedService(Archive(spark, args.recording).responses())
    elif args.token_file:
        service = LiveService(
            args.service_url, TokenFile(args.token_file), args.requests_per_minute
        )
    else:
        raise UsageError("--service-url needs --token-file")

    if args.media:
        ids_df = spark.range(1).select(F.explode(F.lit(args.media.split(","))))
    elif args.media_file:
        ids_df = spark.read.text(args.media_file)
    elif args.recording:
        ids_df = service.resources(feeds.MEDIA.name)
    else:
        raise UsageError("--service-url needs --media or --media-file")
    media_df = ids_df.select(F.trim(ids_df.columns[0]).alias("media_id")).filter(
        F.col("media_id") != ""
    )
    options = PullOptions(
        args.run_date,
        args.backfill,
        args.lookback_days,
        args.retention_days,
        args.max_pages,
    )
    return service, media_df, options


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.format, **_CSV_OPTIONS)
    else:
        df.show(args.rows, truncate=60)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the ingest, silver and gold stages for one run date."""
    options = {
        "full_rebuild": args.full_rebuild,
        "resume": not args.no_resume,
        "incremental": args.incremental,
    }
    print(
        json.dumps(
            refresh(Lake(spark, args.lake), *_prepare_pull(spark, args), **options)
        )
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest one day's feeds into bronze."""
    run_ingest(Lake(spark, args.lake), *_prepare_pull(spark, args))


def _silver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge one day's bronze pages into silver, or rebuild silver from all bronze pages."""
    print(
        json.dumps(run_silver(Lake(spark, args.lake), args.run_date, args.full_rebuild))
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact patches from previous merges into the silver tables to speed up reads."""
    compact_silver(Lake(spark, args.lake))


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase visitors from all three layers and list the obsolete folders that must then be deleted."""
    visitors_df = spark.read.text(args.visitors).filter(F.col("value") != "")
    for folder in erase_visitors(Lake(spark, args.lake), visitors_df, args.run_date):
        print(folder)


def _gold(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild or update gold, then reconcile and publish it; or update only the media-day fact table."""
    lake = Lake(spark, args.lake)
    if args.catch_up:
        print(
            json.dumps(
                dict(
                    incremental.catch_up_media_daily(lake)
                    .groupBy("change")
                    .count()
                    .collect()
                )
            )
        )
    else:
        print(
            json.dumps(
                run_gold(
                    lake,
                    args.run_date,
                    incremental.update_model if args.incremental else write_model,
                )
            )
        )


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the status of recent runs, one JSON line per stage."""
    for summary in Lake(spark, args.lake).recent_logs(args.runs):
        print(json.dumps(summary))


def _failures(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a run's requests that failed or returned no usable data, with the cause of each."""
    _write_or_show(
        get_failed_calls(
            Lake(spark, args.lake)
            .log(ingest_stage.STAGE, args.run_date)
            .details("calls")
        ),
        args,
    )


def _register(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the gold tables as permanent catalog views that track the latest published version."""
    print(json.dumps(register_gold(Lake(spark, args.lake), args.database)))


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the star schema or dashboard tables as plain Parquet for other tools."""
    if args.what == "gold" and (args.start or args.end):
        raise UsageError("only the dashboard takes a period")
    layers = Layers.open(spark, args.folder)
    if args.what == "gold":
        tables = export.gold_tables(layers)
    else:
        tables = export.dashboard_tables(layers, args.start, args.end)
    print(json.dumps(list(export.export(tables, args.output))))


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import external historical data into bronze. Run a full rebuild of silver afterwards."""
    lake = Lake(spark, args.lake)
    if args.archive:
        landing.land_archive(lake, Archive(spark, args.archive))
        landing.restore_cursors(lake, Archive(spark, args.archive))
    else:
        landing.land_page_files(lake, args.page_files)
    if args.cursor_file:
        lake.cursors().restore(read_cursor_file(spark, args.cursor_file))


def _rewind(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewind cursors that are ahead of the bronze data so the next run does not skip any days."""
    lake = Lake(spark, args.lake)
    _write_or_show(rewind_cursors(lake, lake.bronze()), args)


def _format_report_list() -> str:
    """Format each report's name and the first line of its docstring for the help text."""
    lines = [
        f"  {name:30}{inspect.getdoc(report).splitlines()[0]}"
        for name, report in REPORTS.items()
    ]
    return "\n".join(["reports:", *lines])


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, data quality check or model by name."""
    report = REPORTS[args.name]
    cli_options = {
        "start": args.start,
        "end": args.end,
        "cutoff": args.cutoff,
        "limit": args.limit,
        "media": args.media,
    }
    options = {name: value for name, value in cli_options.items() if value is not None}
    parameters = inspect.signature(report).parameters
    unsupported_options = options.keys() - parameters.keys()
    if unsupported_options:
        raise UsageError(
            f"{args.name} does not take --{', --'.join(sorted(unsupported_options))}"
        )
    for name in parameters.keys() - options.keys():
        if isinstance(parameters[name].default, date):
            raise UsageError(
                f"{args.name} needs --{name}, the first day that it does not learn from"
            )
    _write_or_show(report(spark, args.folder, **options), args)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run Spark SQL over the gold views."""
    Layers.open(spark, args.folder).create_views()
    _write_or_show(spark.sql(args.statement), args)


def _build_stream_job(spark: SparkSession, args: argparse.Namespace) -> StreamJob:
    if args.name == "events":
        return MergeJob(spark, args.folder, silver.EVENTS)
    if args.name == "event-defects":
        return DefectCountJob(spark, args.folder)
    if args.name == "monthly-totals":
        return MergeJob(
            spark, args.folder, silver.DAILY_STATS, summaries.monthly_media_summary()
        )
    if not args.media_from:
        raise UsageError(f"{args.name} needs --media-from")
    media_df = summaries.static_media(
        Layers.open(spark, args.media_from).media("channel", "duration_seconds")
    )
    return MergeJob(
        spark, args.folder, silver.EVENTS, EVENT_SUMMARIES[args.name](media_df)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Update a table or summary from a stream, or show its current state if no source is given."""
    job = _build_stream_job(spark, args)
    if args.inbox or args.lake:
        if args.inbox:
            stream_df = record_stream(spark, args.inbox, job.feed, args.batch_bytes)
        else:
            stream_df = (
                Lake(spark, args.lake)
                .bronze()
                .record_stream(job.feed, args.batch_bytes)
            )
        trigger = (
            {"processingTime": args.every} if args.every else {"availableNow": True}
        )
        job.writer(stream_df).trigger(**trigger).start().awaitTermination()
    _write_or_show(job.result(), args)


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List folders of superseded data, which are safe to delete while no job is running."""
    lake = Lake(spark, args.folder)
    for folder in (
        lake if lake.exists() else TableStore(spark, args.folder)
    ).unused_folders(args.keep_versions):
        print(folder)


def _add_run_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("lake", help="the lake's folder")
    today = datetime.now(timezone.utc).date()
    parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=today,
        help="default: today in UTC",
    )


def _add_pull_arguments(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--service-url", help="base address of the live service")
    source_group.add_argument(
        "--recording", help="an archive whose recorded answers stand in for the service"
    )
    parser.add_argument(
        "--token-file", help="file on every executor that holds the bearer token"
    )
    parser.add_argument(
        "--requests-per-minute", type=int, default=LiveService.requests_per_minute
    )
    media_group = parser.add_mutually_exclusive_group()
    media_group.add_argument("--media", help="media ids, separated by commas")
    media_group.add_argument(
        "--media-file", help="text files with one media id per line"
    )
    parser.add_argument(
        "--backfill", action="store_true", help="pull all history, ignoring the cursors"
    )
    parser.add_argument("--lookback-days", type=int, default=PullOptions.lookback_days)
    parser.add_argument(
        "--retention-days", type=int, default=PullOptions.retention_days
    )
    parser.add_argument(
        "--max-pages",
        type=int,
        default=0,
        help="end each paged list early; for trials only",
    )


def _add_output_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write the whole result to this new folder instead of showing its start",
    )
    parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewlake", description="Video-engagement analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *argument_adders: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_arguments in argument_adders:
            add_arguments(subparser)
        return subparser

    refresh_parser = add_command(
        "refresh", _refresh, _add_run_arguments, _add_pull_arguments
    )
    refresh_parser.add_argument(
        "--full-rebuild",
        action="store_true",
        help="rebuild silver from all landed pages",
    )
    refresh_parser.add_argument(
        "--no-resume",
        action="store_true",
        help="fetch again even after an interrupted run",
    )
    refresh_parser.add_argument(
        "--incremental",
        action="store_true",
        help="update gold instead of rebuilding it",
    )
    add_command("ingest", _ingest, _add_run_arguments, _add_pull_arguments)
    add_command("silver", _silver, _add_run_arguments).add_argument(
        "--full-rebuild", action="store_true"
    )
    gold_mode_group = add_command(
        "gold", _gold, _add_run_arguments
    ).add_mutually_exclusive_group()
    gold_mode_group.add_argument(
        "--incremental",
        action="store_true",
        help="compute only what silver has changed",
    )
    gold_mode_group.add_argument(
        "--catch-up",
        action="store_true",
        help="the same, but for the media-day fact alone",
    )

    add_command("compact", _compact).add_argument("lake")
    add_command("erase", _erase, _add_run_arguments).add_argument(
        "visitors", help="text files with one key per line"
    )

    add_command("failures", _failures, _add_run_arguments, _add_output_arguments)
    status_parser = add_command("status", _status)
    status_parser.add_argument("lake")
    status_parser.add_argument(
        "--runs", type=int, default=7, help="how many run dates to show"
    )

    register_parser = add_command("register", _register)
    register_parser.add_argument("lake")
    register_parser.add_argument("--database", default="gold")

    export_parser = add_command("export", _export)
    export_parser.add_argument("what", choices=("gold", "dashboard"))
    export_parser.add_argument("folder", help="a lake or an archive")
    export_parser.add_argument("output", help="a new folder")
    for date_flag in ("--start", "--end"):
        export_parser.add_argument(date_flag, type=date.fromisoformat)

    import_parser = add_command("import", _import)
    import_parser.add_argument("lake")
    import_source_group = import_parser.add_mutually_exclusive_group(required=True)
    import_source_group.add_argument("--archive", help="a folder of raw Parquet tables")
    import_source_group.add_argument(
        "--page-files", help="a tree of <feed>/ingest_date=D/media_id=M/page_N.json"
    )
    import_parser.add_argument(
        "--cursor-file", help="a JSON file with the cursors at which that history ends"
    )
    add_command("rewind", _rewind, _add_output_arguments).add_argument("lake")

    report_parser = add_command("report", _report, _add_output_arguments)
    report_parser.epilog, report_parser.formatter_class = (
        _format_report_list(),
        argparse.RawDescriptionHelpFormatter,
    )
    report_parser.add_argument(
        "name", choices=sorted(REPORTS), metavar="name", help="one of the reports below"
    )
    report_parser.add_argument("folder", help="a lake or an archive")
    for date_flag in ("--start", "--end", "--cutoff"):
        report_parser.add_argument(date_flag, type=date.fromisoformat)
    report_parser.add_argument("--limit", type=int)
    report_parser.add_argument("--media", help="the id of the media to drill down into")

    sql_parser = add_command("sql", _sql, _add_output_arguments)
    sql_parser.add_argument("folder", help="a lake or an archive")
    sql_parser.add_argument("statement")

    stream_parser = add_command("stream", _stream, _add_output_arguments)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "folder", help="where the job keeps its tables and checkpoint"
    )
    stream_source_group = stream_parser.add_mutually_exclusive_group()
    stream_source_group.add_argument(
        "--inbox", help="where Parquet files of raw records arrive"
    )
    stream_source_group.add_argument(
        "--lake", help="a lake whose landed pages are followed"
    )
    stream_parser.add_argument(
        "--every", help='keep running, such as "5 minutes"; default: catch up and stop'
    )
    stream_parser.add_argument(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the size of the files in one batch",
    )
    stream_parser.add_argument(
        "--media-from", help="the lake or archive that has the tracked media"
    )

    unused_parser = add_command("unused", _unused)
    unused_parser.add_argument(
        "folder", help="a lake, or the folder of a streaming job"
    )
    unused_parser.add_argument("--keep-versions", type=int, default=2)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the process's exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("viewlake").setLevel(logging.INFO)
    try:
        args.action(spark or build_session(), args)
    except (
        UsageError,
        IngestError,
        MissingFeedError,
        MissingTableError,
        ReconciliationError,
    ) as error:
        print(f"viewlake: {error}", file=sys.stderr)
        return 1
    return 0
