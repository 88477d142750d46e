"""Run gatebook's jobs and queries. Directories may be local paths or URIs accessible to Spark."""

from __future__ import annotations

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gatebook import scratch
from gatebook.jobs import (
    box_office,
    catalog,
    dashboard,
    incremental,
    key_numbers,
    load,
    query_pack,
    records,
    refresh,
    report,
    retention,
    scoring,
    summary,
)
from gatebook.operators import measures
from gatebook.operators.catalogue import MEASURES
from gatebook.operators.quality import ValidationError
from gatebook.plans.figures import compute_season_metrics
from gatebook.plans.season import PublishedSeason, RawSeason, SkipOptions, SeasonTables
from gatebook.queries.index import QUERIES
from gatebook.reports import standard
from gatebook.session import build_session
from gatebook.sources import exports
from gatebook.sources.editions import VersionedDirectory
from gatebook.sources.feeds import FeedReader
from gatebook.sources.keyed_table import Partitioning
from gatebook.streaming.base import StreamingTable, read_feed_stream
from gatebook.streaming.campaigns import CampaignFunnel
from gatebook.streaming.gates import SoldVsScanned
from gatebook.streaming.sales import FanProfiles, GameSales

log = logging.getLogger("gatebook")

Command = Callable[[SparkSession, Namespace], None]

_MAX_DISPLAY_ROWS = 60

_SLICER_FLAGS = {
    f"--{field.name.replace('_', '-')}": field.name
    for field in fields(dashboard.Slicers)
}

_ARGUMENTS = {
    **{
        flag: {"nargs": "+", "metavar": "LABEL", "help": "keep only these"}
        for flag in _SLICER_FLAGS
    },
    "input": {"help": "folder of raw feeds"},
    "tables": {"help": "folder of published tables: a load's <output>/tables"},
    "results": {"help": "folder that query-pack exported to"},
    "output": {"help": "folder to store the results in"},
    "folder": {"help": "folder that a job stored its results in"},
    "database": {"help": "name under which SQL finds the tables and views"},
    "--fans": {"nargs": "+", "default": [], "metavar": "ID", "help": "fans to fetch"},
    "--games": {"nargs": "+", "default": [], "metavar": "ID", "help": "games to fetch"},
    "inbox": {
        "help": "folder with a subfolder of arriving Parquet files for each feed"
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "model": {
        "choices": scoring.MODELS,
        "metavar": "model",
        "help": "one of: %(choices)s",
    },
    "measure": {
        "nargs": "+",
        "choices": MEASURES,
        "metavar": "measure",
        "help": "%(choices)s",
    },
    "--gate": {
        "type": load.Gate,
        "choices": list(load.Gate),
        "default": load.Gate.STRICT,
        "help": "whether a failed check stops the load (default: %(default)s)",
    },
    "--multiline": {
        "action": "store_true",
        "help": "CSV cells may contain line breaks",
    },
    "--sql": {"metavar": "FOLDER", "help": "folder of your own SQL reports"},
    "--stop-after": {"choices": refresh.STAGES, "default": refresh.STAGES[-1]},
    "--force": {
        "action": "store_true",
        "help": "also run the stages that are up to date",
    },
    "--by": {
        "nargs": "+",
        "default": [],
        "metavar": "TABLE.COLUMN",
        "help": "columns to group by",
    },
    "--across": {
        "metavar": "TABLE.COLUMN",
        "help": "cross-tabulate one measure by this column",
    },
    "--filter": {
        "nargs": "+",
        "action": "append",
        "default": [],
        "metavar": ("TABLE.COLUMN", "VALUE"),
        "help": "keep only these values; may be repeated",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "backfill: use only what was known when this UTC day began",
    },
    "--save": {
        "metavar": "PATH",
        "help": "write to a new .parquet, .csv or .json folder",
    },
    "--buckets": {
        "type": int,
        "default": Partitioning.buckets,
        "help": "hash the stored table into this many partitions (default: %(default)s)",
    },
    "--id-prefix": {
        "type": int,
        "help": "or partition by so many leading characters of ids",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '1 minute', say",
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files of each feed to take in one batch",
    },
}


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path is None:
        _show(df)
    elif path.endswith(".csv"):
        exports.write_csv(df, path)
    elif path.endswith(".json"):
        exports.write_json(df, path)
    else:
        df.write.parquet(path)


def _cmd_refresh(spark: SparkSession, args: Namespace) -> None:
    """Run all stages from raw feeds to report tables, resuming an interrupted run."""
    feeds = FeedReader(spark, args.input, args.multiline)
    refresh.RefreshPipeline(feeds, args.output, args.gate, args.sql).run(
        args.stop_after, args.force
    )


def _cmd_load(spark: SparkSession, args: Namespace) -> None:
    """Clean, validate and publish the season's tables, with a data quality report."""
    _show(
        load.run(FeedReader(spark, args.input, args.multiline), args.output, args.gate)
    )


def _cmd_publish(spark: SparkSession, args: Namespace) -> None:
    """Load the season and register its tables and summary views in a database."""
    _cmd_load(spark, args)
    _cmd_catalog(spark, args)


def _cmd_catalog(spark: SparkSession, args: Namespace) -> None:
    """Register an output directory's latest load as tables and views in a database."""
    season = PublishedSeason.open(spark, f"{args.output}/{load.TABLES_DIR}")
    script_path = catalog.run(season, args.output, args.database)
    log.info(
        "A process without a shared metastore restores the names from %s", script_path
    )
    _show(catalog.compute_control_totals(spark.newSession(), args.database))


def _cmd_lookup(spark: SparkSession, args: Namespace) -> None:
    """Fetch all sales, attendance records and campaign messages for the given fans and games."""
    season = PublishedSeason.open(spark, args.tables)
    _write_or_show(records.fetch_records(season, args.fans, args.games), args.save)


def _cmd_query_pack(spark: SparkSession, args: Namespace) -> None:
    """Run the standard SQL reports, or a directory of custom ones, and export them as CSV."""
    query_pack.run(PublishedSeason.open(spark, args.tables), args.output, args.sql)
    _show(query_pack.manifest(spark, args.output))


def _cmd_key_numbers(spark: SparkSession, args: Namespace) -> None:
    """Write the season's key metrics as a single JSON record."""
    key_numbers.run(
        compute_season_metrics(PublishedSeason.open(spark, args.tables)), args.output
    )


def _cmd_summary(spark: SparkSession, args: Namespace) -> None:
    """Write the executive summary."""
    season = PublishedSeason.open(spark, args.tables)
    summary.run(
        compute_season_metrics(season), standard.segment_value(season), args.output
    )


def _cmd_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the dashboard datasets. The options filter the retention list."""
    season = PublishedSeason.open(spark, args.tables)
    age_groups = args.age_groups or dashboard.RETENTION_AGE_GROUPS
    dashboard.run(season, args.output, args.cities, age_groups)
    _show(dashboard.manifest(spark, args.output))


def _cmd_slice_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Write dashboard pages 2 to 5, filtered by their slicers, to <output>/current."""
    slicers = dashboard.Slicers(
        **{name: getattr(args, name) for name in _SLICER_FLAGS.values()}
    )
    dashboard.run_sliced(PublishedSeason.open(spark, args.tables), args.output, slicers)
    _show(dashboard.control_totals(spark, args.output))


def _cmd_report(spark: SparkSession, args: Namespace) -> None:
    """Build the business report tables from exported query results."""
    report.run(spark, args.results, args.output)
    _show(report.read_weakest_games(spark, args.output))


def _cmd_measures(spark: SparkSession, args: Namespace) -> None:
    """Evaluate dashboard measures with optional grouping columns and filters."""
    tables = SeasonTables(PublishedSeason.open(spark, args.tables))
    filters = {column: values for column, *values in args.filter}
    if not args.across:
        df = measures.evaluate_measures(tables, args.measure, args.by, filters)
    elif len(args.measure) == 1:
        df = measures.pivot_measure(
            tables, args.measure[0], args.by, args.across, filters
        )
    else:
        raise ValueError("--across takes exactly one measure")
    _write_or_show(
        df.orderBy(*df.columns[: len(args.by)]) if args.by else df, args.save
    )


def _cmd_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on the raw feeds."""
    _write_or_show(QUERIES[args.name](spark, args.input), args.save)


def _cmd_fit(spark: SparkSession, args: Namespace) -> None:
    """Fit a model on the raw feeds, save it, and show its metrics or learned parameters."""
    model = scoring.MODELS[args.model]
    result_df = model.fit(spark, args.input, args.output)
    if args.save:
        _write_or_show(result_df, args.save)
    _show(model.report(spark, args.output))


def _cmd_score(spark: SparkSession, args: Namespace) -> None:
    """Score the original or newer raw feeds with a model saved by the fit command."""
    season = RawSeason.open(spark, args.input, SkipOptions.GATES | SkipOptions.HALVES)
    _write_or_show(scoring.MODELS[args.model].score(season, args.folder), args.save)


def _cmd_box_office(spark: SparkSession, args: Namespace) -> None:
    """Parse box office CSV lines into a typed sales table and quarantine malformed lines."""
    box_office.run(FeedReader(spark, args.input)["box_office_csv"], args.output)
    _show(box_office.read(spark, args.output).rejected.groupBy("status").count())


def _partitioning_from_args(args: Namespace) -> Partitioning:
    return Partitioning(args.buckets, args.id_prefix)


def _cmd_merge_sales(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of ticket_sales into the table of first-seen transactions."""
    table = incremental.get_sales_table(
        spark, args.output, _partitioning_from_args(args)
    )
    changed_df = incremental.merge_first_seen(
        table, FeedReader(spark, args.input)["ticket_sales"]
    )
    log.info("%d transactions inserted or replaced", changed_df.count())


def _cmd_upsert_segments(spark: SparkSession, args: Namespace) -> None:
    """Upsert recomputed segments into the segment table and count fans by segment transition."""
    table = incremental.get_segment_table(
        spark, args.output, _partitioning_from_args(args)
    )
    feeds = FeedReader(spark, args.input)
    season = RawSeason(spark, feeds, skip=SkipOptions.GATES | SkipOptions.HALVES)
    if args.as_of:
        season = incremental.get_season_as_of(feeds, args.as_of)
    transitions_df = incremental.upsert_segments(table, season.segments)
    group_cols = ["change", "old_segment", "segment"]
    _show(transitions_df.groupBy(*group_cols).count().orderBy(*group_cols))


def _run_streaming_job(job: StreamingTable, args: Namespace, *feed_names: str) -> None:
    streams = [
        read_feed_stream(job.spark, name, f"{args.inbox}/{name}", args.files_per_batch)
        for name in feed_names
    ]
    job.start(*streams, every=args.every).awaitTermination()
    _show(job.read())


def _cmd_live_games(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update per-game sales as ticket_sales files arrive."""
    games = PublishedSeason.open(spark, args.tables).games
    _run_streaming_job(
        GameSales(spark, args.output, games, _partitioning_from_args(args)),
        args,
        "ticket_sales",
    )


def _cmd_live_fans(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update buyer profiles as ticket_sales files arrive."""
    season = PublishedSeason.open(spark, args.tables)
    job = FanProfiles(
        spark, args.output, season.fans, season.games, _partitioning_from_args(args)
    )
    _run_streaming_job(job, args, "ticket_sales")


def _cmd_live_gates(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update tickets sold vs. scanned per game as sales and attendance arrive."""
    _run_streaming_job(
        SoldVsScanned(spark, args.output, _partitioning_from_args(args)),
        args,
        "ticket_sales",
        "attendance",
    )


def _cmd_live_funnel(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each campaign's daily funnel as campaign_responses files arrive."""
    _run_streaming_job(
        CampaignFunnel(spark, args.output, _partitioning_from_args(args)),
        args,
        "campaign_responses",
    )


def _cmd_current(spark: SparkSession, args: Namespace) -> None:
    """Print the path of a directory's current version."""
    print(VersionedDirectory(spark, args.folder).current())


def _cmd_pin(spark: SparkSession, args: Namespace) -> None:
    """Pin a directory's latest version to the fixed path <folder>/current for external readers."""
    print(VersionedDirectory(spark, args.folder).pin())


def _cmd_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the paths of superseded outputs under a directory."""
    for path in retention.find_superseded_paths(spark, args.folder):
        print(path)


_PARTITION_OPTIONS = ("--buckets", "--id-prefix")
_STREAM_OPTIONS = ("--every", "--files-per-batch", *_PARTITION_OPTIONS)

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {
    "refresh": (
        _cmd_refresh,
        (
            "input",
            "output",
            "--gate",
            "--multiline",
            "--sql",
            "--stop-after",
            "--force",
        ),
    ),
    "load": (_cmd_load, ("input", "output", "--gate", "--multiline")),
    "publish": (_cmd_publish, ("input", "output", "database", "--gate", "--multiline")),
    "catalog": (_cmd_catalog, ("output", "database")),
    "lookup": (_cmd_lookup, ("tables", "--fans", "--games", "--save")),
    "query-pack": (_cmd_query_pack, ("tables", "output", "--sql")),
    "key-numbers": (_cmd_key_numbers, ("tables", "output")),
    "summary": (_cmd_summary, ("tables", "output")),
    "dashboard": (_cmd_dashboard, ("tables", "output", "--cities", "--age-groups")),
    "slice-dashboard": (_cmd_slice_dashboard, ("tables", "output", *_SLICER_FLAGS)),
    "report": (_cmd_report, ("results", "output")),
    "measures": (
        _cmd_measures,
        ("tables", "measure", "--by", "--across", "--filter", "--save"),
    ),
    "query": (_cmd_query, ("name", "input", "--save")),
    "fit": (_cmd_fit, ("model", "input", "output", "--save")),
    "score": (_cmd_score, ("model", "input", "folder", "--save")),
    "box-office": (_cmd_box_office, ("input", "output")),
    "merge-sales": (_cmd_merge_sales, ("input", "output", *_PARTITION_OPTIONS)),
    "upsert-segments": (
        _cmd_upsert_segments,
        ("input", "output", "--as-of", *_PARTITION_OPTIONS),
    ),
    "live-games": (_cmd_live_games, ("inbox", "tables", "output", *_STREAM_OPTIONS)),
    "live-fans": (_cmd_live_fans, ("inbox", "tables", "output", *_STREAM_OPTIONS)),
    "live-gates": (_cmd_live_gates, ("inbox", "output", *_STREAM_OPTIONS)),
    "live-funnel": (_cmd_live_funnel, ("inbox", "output", *_STREAM_OPTIONS)),
    "current": (_cmd_current, ("folder",)),
    "pin": (_cmd_pin, ("folder",)),
    "superseded": (_cmd_superseded, ("folder",)),
}


def parse_args(argv: Sequence[str] | None = None) -> Namespace:
    """Parse the subcommand and its arguments."""
    parser = argparse.ArgumentParser(prog="gatebook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser.parse_args(argv)


def execute(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command in the given session and return its exit code."""
    try:
        args.command(spark, args)
    except (
        FileNotFoundError,
        ValueError,
        ValidationError,
        query_pack.ReportError,
        refresh.StageError,
    ) as error:
        log.error("%s", error)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a single command in its own Spark session."""
    args = parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    with build_session() as spark:
        try:
            return execute(spark, args)
        finally:
            scratch.release(spark)
