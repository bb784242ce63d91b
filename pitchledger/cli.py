"""Run the scouting jobs and queries from the command line."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from pitchledger.config import (
    CURRENT_SEASON,
    ForestSettings,
    HomeClub,
    ScrapeSettings,
    Season,
)
from pitchledger.operators.metrics import ALL_SEASONS, EACH_SEASON
from pitchledger.plans.consolidate import consolidate
from pitchledger.plans.export import export_reporting_table, sync_with_database
from pitchledger.plans.ingest import Crawl, ingest_pages
from pitchledger.plans.load import LoadError, load_warehouse
from pitchledger.plans.metrics import refresh_metrics
from pitchledger.plans.replay import replay_runs
from pitchledger.plans.restore import (
    load_backup,
    load_legacy_backup,
    rebuild_warehouse,
    restore_backups,
)
from pitchledger.plans.salaries import load_salaries
from pitchledger.plans.season import STAGES, refresh_season
from pitchledger.plans.valuation import (
    estimate_values,
    report_values,
    train_and_save_model,
)
from pitchledger.plans.warehouse import add_seasons, create_warehouse, import_warehouse
from pitchledger.queries.catalog import QUERIES
from pitchledger.session import build_session
from pitchledger.sources.database import Database
from pitchledger.sources.snapshots import Snapshot
from pitchledger.sources.tables import read_with_schema
from pitchledger.streaming import pages, runs
from pitchledger.streaming.runner import read_stream
from pitchledger.streaming.scoring import start_value_scores_stream
from pitchledger.streaming.warehouse import follow_warehouse


def _json_file(path: str) -> dict:
    return json.loads(Path(path).read_text())


_OPTIONS = {
    "warehouse": {"required": True, "help": "location of the warehouse"},
    "season": {
        "type": Season.parse,
        "default": CURRENT_SEASON,
        "help": f"default: {CURRENT_SEASON.label}",
    },
    "start-from": {"help": "folder with the five warehouse tables as <name>.parquet"},
    "pages": {"required": True, "help": "Parquet log of page fetches"},
    "clubs": {"required": True, "help": "Parquet list of target clubs"},
    "backup": {"required": True, "help": "location of the CSV backup"},
    "site": {
        "default": ScrapeSettings.site,
        "help": "address that squad links are relative to",
    },
    "arrival-terms": {
        "nargs": "+",
        "default": HomeClub.arrival_terms,
        "help": "parts of the home club's names",
    },
    "academy-terms": {
        "nargs": "+",
        "default": HomeClub.academy_terms,
        "help": "parts of its academy teams' names",
    },
    "batch": {"required": True, "help": "Parquet records of one scrape run"},
    "runs": {
        "required": True,
        "help": "Parquet log of records from several scrape runs",
    },
    "lines": {"required": True, "help": "Parquet table of the lines of old backups"},
    "files": {
        "required": True,
        "help": "Parquet table of the times at which the backup files were taken",
    },
    "seasons": {"required": True, "help": "Parquet season dimension"},
    "payroll": {"required": True, "help": "Parquet table of reported salaries"},
    "per-season": {
        "action": "store_true",
        "help": "take shares of each season's club output, not of all seasons'",
    },
    "trees": {"type": int, "default": ForestSettings.trees},
    "max-depth": {"type": int, "default": ForestSettings.max_depth},
    "skip-cross-validation": {
        "action": "store_true",
        "help": "fit one forest instead of five",
    },
    "stages": {"nargs": "+", "choices": STAGES, "default": STAGES},
    "model": {
        "required": True,
        "help": "location of a saved value model, such as a valued warehouse",
    },
    "output": {"required": True, "help": "location to write to"},
    "url": {"required": True, "help": "JDBC address"},
    "options-file": {
        "type": _json_file,
        "default": {},
        "help": "JSON file of JDBC options, such as user and password",
    },
    "sources-file": {
        "type": _json_file,
        "help": "JSON file that names the view or query behind each table",
    },
    "every": {
        "help": "keep running at this interval, such as '5 minutes'; default: stop when caught up"
    },
    "files-per-batch": {"type": int, "help": "the most input files in one micro-batch"},
    "name": {
        "required": True,
        "choices": QUERIES,
        "metavar": "NAME",
        "help": ", ".join(QUERIES),
    },
    "data": {
        "required": True,
        "help": "folder of <name>.parquet tables, or a warehouse",
    },
    "save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
}
_SCRAPE_OPTIONS = ("pages", "clubs", "season", "site", "arrival-terms", "academy-terms")
_FOREST_OPTIONS = ("trees", "max-depth")
_STREAM_OPTIONS = ("every", "files-per-batch")
_REPORTED_NOTES = (
    "clubs_without_players",
    "records_set_aside",
    "quarantine",
    "unlisted_files",
    "lost_files",
    "unmatched_salaries",
    "facts_analysed",
    "valuation",
)
_COMMANDS = {}


def _register_command(*options: str):
    def register(handler):
        _COMMANDS[handler.__name__.strip("_").replace("_", "-")] = (handler, options)
        return handler

    return register


def _build_scrape_settings(args: Namespace) -> ScrapeSettings:
    return ScrapeSettings(
        args.season,
        args.site,
        HomeClub(tuple(args.arrival_terms), tuple(args.academy_terms)),
    )


def _build_crawl(args: Namespace) -> Crawl:
    return Crawl(args.pages, args.clubs, args.backup, _build_scrape_settings(args))


def _build_forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(args.trees, args.max_depth)


@_register_command("warehouse", "start-from", "season")
def _init(spark: SparkSession, args: Namespace):
    """Create a warehouse that is ready for a season."""
    create_warehouse(spark, args.warehouse, args.start_from)
    return add_seasons(spark, args.warehouse, [args.season])


@_register_command("warehouse", "url", "options-file", "sources-file")
def _import(spark: SparkSession, args: Namespace):
    """Create a warehouse from the tables of a SQL database."""
    return import_warehouse(
        spark, Database(args.url, args.options_file), args.warehouse, args.sources_file
    )


@_register_command("warehouse", "season")
def _add_season(spark: SparkSession, args: Namespace):
    """Add a season to the warehouse so its data can be loaded."""
    return add_seasons(spark, args.warehouse, [args.season])


@_register_command("warehouse", *_SCRAPE_OPTIONS, "backup", "stages", *_FOREST_OPTIONS)
def _refresh(spark: SparkSession, args: Namespace):
    """Run ingest, metrics and valuation, resuming an interrupted run."""
    return refresh_season(
        spark,
        _build_crawl(args),
        args.warehouse,
        args.stages,
        _build_forest_settings(args),
    )


@_register_command("warehouse", *_SCRAPE_OPTIONS, "backup")
def _ingest(spark: SparkSession, args: Namespace):
    """Parse stored pages into records, back them up and load them."""
    return ingest_pages(spark, _build_crawl(args), args.warehouse)


@_register_command("warehouse", "batch", "season")
def _load(spark: SparkSession, args: Namespace):
    """Load one batch of player records."""
    return load_warehouse(spark, args.batch, args.warehouse, args.season)


@_register_command("warehouse", "runs", "season")
def _replay(spark: SparkSession, args: Namespace):
    """Load pending scrape runs in order."""
    return replay_runs(spark, args.runs, args.warehouse, args.season)


@_register_command("warehouse", "backup", "season")
def _load_backup(spark: SparkSession, args: Namespace):
    """Load records from a CSV backup."""
    return load_backup(spark, args.backup, args.warehouse, args.season)


@_register_command("warehouse", "backup", "season")
def _load_legacy_backup(spark: SparkSession, args: Namespace):
    """Load legacy CSV files with one record per line, and quarantine malformed lines."""
    return load_legacy_backup(spark, args.backup, args.warehouse, args.season)


@_register_command("warehouse", "payroll", "season")
def _load_salaries(spark: SparkSession, args: Namespace):
    """Merge payroll salaries into the staging and fact tables."""
    return load_salaries(spark, args.payroll, args.warehouse, args.season)


@_register_command("warehouse", "lines", "files", "seasons", "season")
def _rebuild(spark: SparkSession, args: Namespace):
    """Create a warehouse from legacy CSV backups, oldest first."""
    return rebuild_warehouse(
        spark, args.lines, args.files, args.seasons, args.warehouse, args.season
    )


@_register_command("warehouse", "per-season")
def _metrics(spark: SparkSession, args: Namespace):
    """Write the 14 player metrics to the fact table."""
    return refresh_metrics(
        spark, args.warehouse, EACH_SEASON if args.per_season else ALL_SEASONS
    )


@_register_command("warehouse", *_FOREST_OPTIONS, "skip-cross-validation")
def _value(spark: SparkSession, args: Namespace):
    """Train and evaluate the value model and write its estimates to the fact table."""
    return estimate_values(
        spark,
        args.warehouse,
        _build_forest_settings(args),
        not args.skip_cross_validation,
    )


@_register_command("warehouse")
def _report(spark: SparkSession, args: Namespace):
    """Show the errors, feature importances and shortlist of the latest valuation, without retraining."""
    report = report_values(spark, args.warehouse)
    shortlist_df = report.shortlist(3).select(
        "season_id", "place", "player_name", "market_value_eur", "value_gap_eur"
    )
    for df in (
        report.errors,
        report.fold_errors,
        report.importances,
        shortlist_df.orderBy("season_id", "place"),
    ):
        df.show(100, truncate=False)


@_register_command("warehouse", "model", *_FOREST_OPTIONS)
def _train(spark: SparkSession, args: Namespace):
    """Train the value model and save it for stream-scores."""
    return train_and_save_model(
        spark, args.warehouse, args.model, _build_forest_settings(args)
    )


@_register_command("warehouse", "output")
def _export(spark: SparkSession, args: Namespace):
    """Export the reporting table, partitioned by season."""
    return {"folder": export_reporting_table(spark, args.warehouse, args.output)}


@_register_command("warehouse", "url", "options-file")
def _sync(spark: SparkSession, args: Namespace):
    """Copy players and facts to a SQL database."""
    database = Database(args.url, args.options_file)
    return {
        "facts_read_back": sync_with_database(spark, args.warehouse, database).count()
    }


@_register_command("lines", "output")
def _restore(spark: SparkSession, args: Namespace):
    """Restore records from legacy CSV backups and quarantine malformed lines."""
    return restore_backups(spark, args.lines, args.output)


def _read_page_stream(spark: SparkSession, args: Namespace):
    return read_stream(spark, args.pages, "stored_pages", args.files_per_batch)


def _read_snapshot_stream(spark: SparkSession, args: Namespace):
    return read_stream(spark, args.runs, "player_snapshots", args.files_per_batch)


@_register_command("pages", "output", *_STREAM_OPTIONS)
def _stream_pages(spark: SparkSession, args: Namespace):
    """Maintain the current page for each URL."""
    pages.follow_current_pages(
        _read_page_stream(spark, args), args.output, args.every
    ).awaitTermination()


@_register_command("pages", "output", *_STREAM_OPTIONS)
def _stream_blocked(spark: SparkSession, args: Namespace):
    """Track the hourly share of blocked fetches."""
    pages.follow_blocked_fetches(
        _read_page_stream(spark, args), args.output, args.every
    ).awaitTermination()


@_register_command(*_SCRAPE_OPTIONS, "output", *_STREAM_OPTIONS)
def _stream_records(spark: SparkSession, args: Namespace):
    """Update player records as pages arrive."""
    clubs_df = read_with_schema(spark, args.clubs, "target_clubs")
    settings = _build_scrape_settings(args)
    pages.start_player_records_stream(
        _read_page_stream(spark, args), clubs_df, args.output, settings, args.every
    ).awaitTermination()


@_register_command("runs", "warehouse", "season", *_STREAM_OPTIONS)
def _stream_warehouse(spark: SparkSession, args: Namespace):
    """Load player records into the warehouse as they arrive."""
    follow_warehouse(
        _read_snapshot_stream(spark, args), args.warehouse, args.season, args.every
    ).awaitTermination()


@_register_command("runs", "output", *_STREAM_OPTIONS)
def _stream_club_output(spark: SparkSession, args: Namespace):
    """Maintain each club's totals per scrape run."""
    runs.follow_club_output(
        _read_snapshot_stream(spark, args), args.output, args.every
    ).awaitTermination()


@_register_command("runs", "output", *_STREAM_OPTIONS)
def _stream_changes(spark: SparkSession, args: Namespace):
    """Track club and market value changes between runs."""
    runs.follow_player_changes(
        _read_snapshot_stream(spark, args), args.output, args.every
    ).awaitTermination()


@_register_command("runs", "model", "output", *_STREAM_OPTIONS)
def _stream_scores(spark: SparkSession, args: Namespace):
    """Score incoming player records with a saved model."""
    start_value_scores_stream(
        _read_snapshot_stream(spark, args), args.model, args.output, args.every
    ).awaitTermination()


@_register_command("output")
def _consolidate(spark: SparkSession, args: Namespace):
    """Compact the changes appended by a stopped stream."""
    return consolidate(spark, args.output)


@_register_command("name", "data", "save")
def _query(spark: SparkSession, args: Namespace):
    """Run a predefined query without modifying its input."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchledger", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master; default: that of spark-submit, or all local cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report, if any, as JSON."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pitchledger").setLevel(logging.INFO)
    try:
        report = args.run(build_session(args.master), args)
    except LoadError as exc:
        raise SystemExit(f"load refused: {exc}") from exc
    if isinstance(report, Snapshot):
        notes = {
            name: report.notes[name] for name in _REPORTED_NOTES if name in report.notes
        }
        report = {"location": report.location, "version": report.version, **notes}
    if report:
        print(json.dumps(report, indent=2, ensure_ascii=False))
