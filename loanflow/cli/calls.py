"""CLI commands for the call table."""

import os
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanflow import schemas
from loanflow.cli.arguments import CommandGroup, Option, input_path, option, output_path
from loanflow.errors import ConfigurationError
from loanflow.operators.comparison import build_sync_changes
from loanflow.plans.calls import table as calls
from loanflow.plans.calls.dashboard import run_dashboard
from loanflow.plans.calls.history import CallHistory
from loanflow.plans.calls.source import CallSource, run_source_flow
from loanflow.sources.files import read_parquet, write_parquet

COMMANDS = CommandGroup()

_CALL_IMPORT_OPTIONS = (
    input_path("--input", "call lines"),
    option(
        "--format",
        "Parquet lines have import_seq",
        choices=("csv", "parquet"),
        default="csv",
    ),
    output_path("--table", "call table"),
    output_path(
        "--rejects", "folder for the invalid lines; a load replaces it, an upsert adds"
    ),
)


def _source(path_option: str) -> tuple[Option, ...]:
    """Return the options that configure the call table's data source."""
    pair_kwargs = {"nargs": 2, "action": "append", "default": []}
    return (
        input_path(
            path_option, "call table, or files in the given --format", required=False
        ),
        option("--catalog-table", "the call table's name in Spark's catalog"),
        option("--format", "any Spark source, such as jdbc or orc"),
        option(
            "--option",
            "reader option; may be repeated",
            metavar=("KEY", "VALUE"),
            **pair_kwargs,
        ),
        option(
            "--secret",
            "reader option from the environment",
            metavar=("KEY", "NAME"),
            **pair_kwargs,
        ),
    )


def _source_from_args(args: Namespace, path: str | None) -> CallSource:
    if missing_vars := [name for _, name in args.secret if name not in os.environ]:
        raise ConfigurationError(f"the environment lacks {', '.join(missing_vars)}")
    secrets = {key: os.environ[name] for key, name in args.secret}
    return CallSource(
        path, args.catalog_table, args.format, dict(args.option) | secrets
    )


def _read_call_records(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.format == "csv":
        return calls.read_call_csv(spark, args.input)
    return read_parquet(spark, args.input, schemas.CALL_IMPORT.names)


@COMMANDS.add("calls-load", *_CALL_IMPORT_OPTIONS)
def _calls_load(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the call table with a full load of the input records."""
    calls.run_load(_read_call_records(spark, args), args.table, args.rejects)


@COMMANDS.add("calls-upsert", *_CALL_IMPORT_OPTIONS)
def _calls_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert the input records into the call table."""
    calls.run_upsert(_read_call_records(spark, args), args.table, args.rejects)


@COMMANDS.add(
    "calls-copy", *_source("--source"), output_path("--target", "folder to replace")
)
def _calls_copy(spark: SparkSession, args: Namespace) -> None:
    """Copy the call table to plain Parquet and verify the copy."""
    calls.copy_calls(
        _source_from_args(args, args.source).read(spark, args.target), args.target
    )


@COMMANDS.add(
    "calls-dashboard", *_source("--table"), output_path("--output", "charts folder")
)
def _calls_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Refresh the datasets for the five dashboard charts."""
    run_dashboard(
        _source_from_args(args, args.table).read(spark, args.output), args.output
    )


@COMMANDS.add(
    "calls-flow", *_source("--source"), output_path("--output", "outputs' folder")
)
def _calls_flow(spark: SparkSession, args: Namespace) -> None:
    """Copy and reconcile the call table and refresh the dashboard in one run."""
    run_source_flow(spark, _source_from_args(args, args.source), args.output).show(
        truncate=False
    )


@COMMANDS.add(
    "calls-restore",
    input_path("--source", "plain copy"),
    output_path("--table", "call table"),
)
def _calls_restore(spark: SparkSession, args: Namespace) -> None:
    """Restore the full call table from a plain Parquet copy, ready for upserts."""
    calls.restore_calls(calls.read_calls(spark, args.source), args.table)


@COMMANDS.add(
    "calls-reconcile",
    *_source("--source"),
    input_path("--copy", "its copy"),
    output_path("--output", "folder to replace"),
)
def _calls_reconcile(spark: SparkSession, args: Namespace) -> None:
    """List the inserts, updates and deletes needed to sync a copy with its source."""
    source_df = _source_from_args(args, args.source).read(spark, args.output)
    copy_df = calls.read_calls(spark, args.copy)
    write_parquet(build_sync_changes(source_df, copy_df, "call_id"), args.output)


@COMMANDS.add(
    "calls-history",
    *_source("--source"),
    option(
        "--day",
        "day at whose end the table is read",
        type=date.fromisoformat,
        required=True,
    ),
    output_path("--history", "folder of the daily changes"),
)
def _calls_history(spark: SparkSession, args: Namespace) -> None:
    """Record one day's inserts, updates and deletes in the call table's change history."""
    source_df = _source_from_args(args, args.source).read(spark, args.history)
    CallHistory(spark, args.history).record(source_df, args.day)
