"""CLI commands for the application feed."""

import logging
from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanflow import schemas
from loanflow.cli.arguments import (
    CommandGroup,
    topic_from_args,
    input_path,
    option,
    output_path,
    topic_options,
)
from loanflow.plans.applications.batch import run_batch
from loanflow.plans.applications.corrections import DailyLayer
from loanflow.plans.applications.incremental import RegionMartHistory
from loanflow.plans.applications.quality import (
    MAX_BAD_PERCENT,
    quarantine_rows,
    run_quality_gate,
)
from loanflow.plans.applications.register import run_register
from loanflow.plans.applications.repairs import run_repair
from loanflow.plans.applications.warehouse import Warehouse
from loanflow.plans.customers.reach import DailySketches
from loanflow.plans.deliveries.audits import audit_deliveries
from loanflow.plans.deliveries.reading import accepted_rows
from loanflow.sources.deliveries import read_deliveries
from loanflow.sources.files import read_csv, read_parquet, write_parquet

COMMANDS = CommandGroup()

_LOG = logging.getLogger(__name__)
_CSV_INPUT_OPTIONS = (
    input_path("--input", "application CSV file or folder"),
    option("--multiline", "quoted fields may hold line breaks", action="store_true"),
)
_CLEANED_OPTION = input_path("--cleaned", "cleaned layer written by applications-batch")
_UPDATES_OPTION = input_path("--updates", "Parquet table of application updates")
_LAYER_OPTION = output_path("--layer", "cleaned layer stored by day")


def _read_raw_applications(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_csv(
        spark, args.input, schemas.APPLICATION_COLUMNS, multiline=args.multiline
    )


def _read_cleaned_applications(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.cleaned, schemas.CLEANED_APPLICATION.names)


def _read_updates(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_parquet(spark, args.updates, schemas.APPLICATION_UPDATE.names)


@COMMANDS.add(
    "applications-batch",
    *_CSV_INPUT_OPTIONS,
    output_path("--output", "folder for the five outputs"),
)
def _applications_batch(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the cleaned layer, three marts and the quality report from the application CSV."""
    run_batch(spark, args.input, args.output, multiline=args.multiline).show(
        truncate=False
    )


@COMMANDS.add(
    "applications-gate",
    _CLEANED_OPTION,
    output_path("--published", "folder for the rows of passing slices"),
    output_path("--held-back", "folder for the rows of failing slices"),
    option(
        "--max-bad-percent",
        "share of bad rows allowed",
        type=float,
        default=MAX_BAD_PERCENT,
    ),
)
def _applications_gate(spark: SparkSession, args: Namespace) -> None:
    """Publish the (day, channel) slices that pass the quality gate and hold back the rest."""
    cleaned_df = _read_cleaned_applications(spark, args)
    results_df = run_quality_gate(
        cleaned_df, args.published, args.held_back, args.max_bad_percent
    )
    _LOG.info(
        "Held back %d of %d slices",
        results_df.filter("NOT passed").count(),
        results_df.count(),
    )


@COMMANDS.add("applications-store", *_CSV_INPUT_OPTIONS, _LAYER_OPTION)
def _applications_store(spark: SparkSession, args: Namespace) -> None:
    """Load the application CSV into a date-partitioned cleaned layer that supports corrections."""
    DailyLayer(spark, args.layer).load(_read_raw_applications(spark, args))


@COMMANDS.add(
    "applications-merge",
    _UPDATES_OPTION,
    _LAYER_OPTION,
    output_path("--rejects", "folder for updates without an id"),
)
def _applications_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections and late-arriving applications into the date-partitioned layer."""
    rewritten_days = DailyLayer(spark, args.layer).merge(
        _read_updates(spark, args), args.rejects
    )
    _LOG.info("Rewrote %d days", len(rewritten_days))


@COMMANDS.add(
    "region-mart-refresh",
    _CLEANED_OPTION,
    _UPDATES_OPTION,
    output_path("--output", "the mart's history"),
    option("--through", "last delivery day to apply", type=date.fromisoformat),
)
def _region_mart_refresh(spark: SparkSession, args: Namespace) -> None:
    """Refresh the region mart for each delivery date from the application updates."""
    history = RegionMartHistory(spark, args.output)
    history.refresh(
        _read_cleaned_applications(spark, args),
        _read_updates(spark, args),
        args.through,
    )


@COMMANDS.add(
    "applications-quarantine",
    *_CSV_INPUT_OPTIONS,
    output_path("--output", "folder to replace"),
)
def _applications_quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine raw applications that fail validation, along with their failure reasons."""
    write_parquet(quarantine_rows(_read_raw_applications(spark, args)), args.output)


@COMMANDS.add(
    "customers-sketch",
    _CLEANED_OPTION,
    output_path("--output", "sketches stored by day"),
    option(
        "--delivery",
        "name under which the applications count once; by default their checksum",
    ),
)
def _customers_sketch(spark: SparkSession, args: Namespace) -> None:
    """Add a delivery of applications to the distinct-customer sketches per region and day."""
    DailySketches(spark, args.output).add(
        _read_cleaned_applications(spark, args), args.delivery
    )


@COMMANDS.add(
    "deliveries-audit",
    input_path("--input", "folder of delivered CSV files"),
    output_path("--output", "folder to replace"),
)
def _deliveries_audit(spark: SparkSession, args: Namespace) -> None:
    """Check delivered files for header drift, ragged rows and duplicates before loading them."""
    write_parquet(audit_deliveries(read_deliveries(spark, args.input)), args.output)


@COMMANDS.add(
    "applications-repair",
    *_CSV_INPUT_OPTIONS,
    input_path("--codes", "Parquet table of the allowed codes"),
    output_path(
        "--output", "folder for the mended applications and the log of repairs"
    ),
)
def _applications_repair(spark: SparkSession, args: Namespace) -> None:
    """Publish applications with repaired ids, codes, timestamps and values, logging each repair."""
    codes_df = read_parquet(spark, args.codes, schemas.ALLOWED_CODE.names)
    run_repair(_read_raw_applications(spark, args), codes_df, args.output)


@COMMANDS.add(
    "applications-register",
    *_CSV_INPUT_OPTIONS,
    input_path("--files", "folder of delivered CSV files"),
    topic_options,
    _UPDATES_OPTION,
    output_path("--output", "folder for the register and its two side outputs"),
)
def _applications_register(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the register, deduplicated to the latest state of each application."""
    deliveries_df = read_deliveries(spark, args.files)
    messages_df = topic_from_args(args).read(spark)
    run_register(
        _read_raw_applications(spark, args),
        deliveries_df,
        messages_df,
        _read_updates(spark, args),
        args.output,
    )


@COMMANDS.add(
    "warehouse-load",
    *_CSV_INPUT_OPTIONS,
    option(
        "--own-headers", "each file orders its columns as it likes", action="store_true"
    ),
    option(
        "--load-no",
        "a load counts once, however often it is run",
        type=int,
        required=True,
    ),
    output_path("--warehouse", "folder of the facts and dimensions"),
)
def _warehouse_load(spark: SparkSession, args: Namespace) -> None:
    """Load applications into the fact table and add new values to the dimension tables."""
    if args.own_headers:
        raw_df = accepted_rows(read_deliveries(spark, args.input))
    else:
        raw_df = _read_raw_applications(spark, args)
    Warehouse(spark, args.warehouse).load(raw_df, args.load_no)
