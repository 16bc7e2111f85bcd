"""Command-line interface. Run ``python -m tabtrail COMMAND`` or pass ``__main__.py`` to ``spark-submit``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tabtrail import queries
from tabtrail.config import RunConfig, load_config
from tabtrail.errors import TabtrailError
from tabtrail.plans import batch, deliveries
from tabtrail.plans.dashboard import compute_headline_metrics
from tabtrail.plans.lake import Lake
from tabtrail.plans.resume import run_to_gold
from tabtrail.plans.scoring import run_scoring
from tabtrail.session import build_session
from tabtrail.sources.scratch import scratch_scope
from tabtrail.streaming.jobs import JOBS, start_job

Query = Callable[[SparkSession, str], DataFrame]


def get_builtin_queries() -> dict[str, Query]:
    """Return every public function in ``tabtrail.queries``, keyed by name."""
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = [importlib.import_module(module.name) for module in module_infos]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _show_status(spark: SparkSession, config: RunConfig) -> None:
    """Show the lake's headline metrics and the size of each table."""
    lake = Lake(spark, config.locations)
    compute_headline_metrics(lake).show()
    batch.build_manifest(lake).orderBy("layer", "dataset").show()


_BATCH_COMMANDS: dict[str, Callable[[SparkSession, RunConfig], object]] = {
    "run": batch.run_from_feeds,
    "run-exports": batch.run_from_exports,
    "to-gold": run_to_gold,
    "uploads": batch.run_upload_ingest,
    "score": run_scoring,
    "tune": batch.run_tuning,
    "forecast": batch.run_latest_forecast,
    "status": _show_status,
}
_SYNC_COMMANDS = {
    "sync-history": deliveries.deliver_exports,
    "sync-features": deliveries.deliver_feeds,
}


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tabtrail", description="Browsing and memory analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in _BATCH_COMMANDS.items():
        subparsers.add_parser(name, help=_get_docstring_summary(job)).add_argument(
            "config", help="a TOML file"
        )
    for name, job in _SYNC_COMMANDS.items():
        sync_parser = subparsers.add_parser(name, help=_get_docstring_summary(job))
        sync_parser.add_argument("config", help="a TOML file")
        sync_parser.add_argument(
            "folder", help="the folder with the newly delivered tables"
        )
    stream_parser = subparsers.add_parser(
        "stream", help="Keep a live table current from files as they land."
    )
    stream_parser.add_argument("job", choices=JOBS)
    stream_parser.add_argument("config", help="a TOML file")
    stream_parser.add_argument(
        "--interval",
        help='keep running, such as every "10 minutes"; by default catch up and end',
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work through a backlog in batches of this many files",
    )
    query_parser = subparsers.add_parser("query", help="Run one ready-made query.")
    query_parser.add_argument("name", choices=get_builtin_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="the folder with the input tables")
    query_parser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; by default its first rows are shown",
    )
    subparsers.add_parser("list", help="List the ready-made queries.")
    return parser


def _run_command(spark: SparkSession, args: argparse.Namespace) -> None:
    if args.command == "query":
        result_df = get_builtin_queries()[args.name](spark, args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=40)
    elif args.command == "stream":
        trigger_args = args.interval, args.files_per_batch
        start_job(
            spark, load_config(args.config), args.job, *trigger_args
        ).awaitTermination()
    elif args.command in _SYNC_COMMANDS:
        _SYNC_COMMANDS[args.command](spark, load_config(args.config), args.folder)
    else:
        _BATCH_COMMANDS[args.command](spark, load_config(args.config))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name:32} {_get_docstring_summary(query)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tabtrail").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with scratch_scope(spark):
            _run_command(spark, args)
    except TabtrailError as error:
        print(f"tabtrail: {error}", file=sys.stderr)
        return 1
    return 0
