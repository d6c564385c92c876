"""Consolidate all four sources into a register with the latest version of each application."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    isnotnull,
    lit,
    struct,
)

from loanflow.errors import ReconciliationError
from loanflow.functions.parsing import parse_iso_time
from loanflow.operators.keyed import LookupTable
from loanflow.plans.applications.cleaning import clean_applications
from loanflow.plans.customers.identity import match_applications
from loanflow.plans.deliveries.reading import accepted_rows
from loanflow.plans.messages.codec import parseable_messages
from loanflow.sources.files import overwrite_parquet
from loanflow.sources.workspace import Store, scratch, write_and_count

# Sources in ascending priority, used to break ties between versions received at the same time.
SOURCE_NAMES = ("feed", "file", "message", "update")

_STATE_COLUMNS = (
    "event_ts",
    "customer_id",
    "region_code",
    "requested_amount",
    "term_months",
    "credit_score",
    "risk_level",
    "decision_status",
)


def run_register(
    feed: DataFrame,
    files: DataFrame,
    message_log: DataFrame,
    updates: DataFrame,
    output_path: str,
) -> DataFrame:
    """Overwrite the ``register``, the ``message_ids`` mapping and the ``without_id`` quarantine.

    Applications from the topic are merged with their match in the feed, if any. The most recently
    received version supplies every field. Returns the register after reconciling version counts.

    All versions are typed and materialized first, so that matching can reuse the feed rows and the
    id lookup can reuse the messages without parsing them again.
    """
    deliveries = LookupTable(files.select("file_name", "delivered_at"), ["file_name"])
    file_rows = deliveries.join(accepted_rows(files), "inner")
    delivered_at = col("delivered_at")
    sources = (
        _to_versions(clean_applications(feed), "feed", lit(None)),
        _to_versions(clean_applications(file_rows), "file", delivered_at),
        _message_versions(message_log),
        _to_versions(clean_applications(updates), "update", delivered_at, "update_seq"),
    )

    def make_writer(name: str) -> Store:
        return partial(overwrite_parquet, path=f"{output_path}/{name}")

    has_id = isnotnull("application_id")
    message_app_id = col("message_application_id")
    with scratch(feed.sparkSession, "versions") as store:
        versions, total_count = write_and_count(
            store, reduce(DataFrame.union, sources), F.count("*")
        )
        message_ids = match_applications(
            message_log, versions.filter(col("source") == "feed")
        ).select(
            message_app_id,
            coalesce("csv_application_id", message_app_id).alias("application_id"),
        )
        message_ids = make_writer("message_ids")(message_ids)
        _, null_id_count = write_and_count(
            make_writer("without_id"), versions.filter(~has_id), F.count("*")
        )
        latest = _newest(
            _map_to_register_ids(versions.filter(has_id), message_ids, store)
        )
        register, merged_count = write_and_count(
            make_writer("register"), latest, F.sum("version_count")
        )
    if merged_count + null_id_count != total_count:
        raise ReconciliationError(
            f"of {total_count} versions, {merged_count} count and {null_id_count} lie aside"
        )
    return register


def _to_versions(
    rows: DataFrame, source: str, received_at: Column, *order: str
) -> DataFrame:
    return rows.select(
        "application_id",
        *_STATE_COLUMNS,
        lit(source).alias("source"),
        received_at.cast("timestamp").alias("received_at"),
        array(*order).cast("array<long>").alias("place"),
    )


def _message_versions(message_log: DataFrame) -> DataFrame:
    shared_columns = (
        "customer_id",
        "region_code",
        "term_months",
        "risk_level",
        "decision_status",
    )
    messages = (
        parseable_messages(
            message_log,
            "application_id",
            "submitted_at",
            "amount",
            "score",
            *shared_columns,
        )
        .withColumnRenamed("score", "credit_score")
        .withColumn("event_ts", parse_iso_time(col("submitted_at")))
        .withColumn("requested_amount", col("amount").cast("double"))
    )
    return _to_versions(
        messages, "message", col("broker_ts"), "topic_partition", "log_offset"
    )


def _map_to_register_ids(
    versions: DataFrame, message_ids: DataFrame, store: Store
) -> DataFrame:
    """Return all versions, with each message's application id mapped to its register id."""
    is_message = col("source") == "message"
    join_key = "message_application_id"
    messages = versions.filter(is_message).withColumnRenamed("application_id", join_key)
    mapped = LookupTable(message_ids, [join_key]).join(messages)
    # A message removed from the topic before matching keeps its original id.
    mapped = mapped.withColumn("application_id", coalesce("application_id", join_key))
    # Materialize so that no task holds both the join's table and the next aggregation's sort buffer.
    return versions.filter(~is_message).unionByName(store(mapped.drop(join_key)))


def _newest(versions: DataFrame) -> DataFrame:
    """Return the latest version of each application, with its version and source counts.

    Uses a single aggregation so that skewed ids are partially aggregated before the shuffle.
    """
    source_priority = array_position(lit(list(SOURCE_NAMES)), col("source"))
    sort_key = struct(
        "received_at",
        source_priority.alias("source_no"),
        "place",
        *_STATE_COLUMNS,
        "source",
    )
    counts = {
        "version_count": F.count("*"),
        "source_count": bit_count(bit_or(F.pow(2, source_priority).cast("int"))),
    }
    latest_columns = (
        f"winner.{name}" for name in (*_STATE_COLUMNS, "source", "received_at")
    )
    return (
        versions.groupBy("application_id")
        .agg(
            F.max(sort_key).alias("winner"),
            *(count.alias(name) for name, count in counts.items()),
        )
        .select("application_id", *latest_columns, *counts)
    )
