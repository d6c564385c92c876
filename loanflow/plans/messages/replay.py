"""Dead-letter reprocessing: repair mistyped numeric fields and republish the messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    isnotnull,
    isnull,
    struct,
    transform,
    when,
)

from loanflow.functions.json_shapes import set_json_integers
from loanflow.functions.parsing import parse_whole_number
from loanflow.operators.keyed import LookupTable
from loanflow.operators.projection import with_column_once
from loanflow.plans.messages.audits import with_failure_reason
from loanflow.plans.messages.codec import (
    FIELD_PATHS,
    NUMBER_FIELDS,
    raw_number_values,
    parse_messages,
)
from loanflow.schemas import LOG_ORDER, LOG_POSITION
from loanflow.sources.files import overwrite_parquet
from loanflow.sources.topics import Topic
from loanflow.sources.versioned import KeyedTable
from loanflow.sources.workspace import Store, scratch

_KEY = ["application_id"]
_SENT_SCHEMA = "topic_partition INT, log_offset BIGINT"
_METADATA_COLUMNS = (*LOG_POSITION, "reason", *_KEY, "outcome")


def run_replay(log: DataFrame, target_topic: Topic, output_path: str) -> DataFrame:
    """Republish repairable dead letters, quarantine the rest, and return all with their outcome.

    A message superseded by a later one for the same application is never replayed. Delivery is
    at-least-once: offsets are recorded after publishing, so a rerun after a failure may publish
    duplicates, while a rerun after a completed run does not.
    """
    spark = log.sparkSession
    is_replayed = col("outcome") == "replayed"
    paths = [FIELD_PATHS[name] for name in NUMBER_FIELDS]
    repaired = set_json_integers(
        col("value").cast("string"), paths, col("numbers")
    ).alias("value")
    with scratch(spark, "dead-letters") as store:
        classified = store(_classify_dead_letters(log, store))
        quarantined = classified.filter(~is_replayed).select(
            *_METADATA_COLUMNS, "broker_ts", "value"
        )
        quarantined = overwrite_parquet(quarantined, f"{output_path}/parked")
        replayed = classified.filter(is_replayed).select(*_METADATA_COLUMNS, repaired)
        replayed = overwrite_parquet(replayed, f"{output_path}/replayed")

        sent_offsets = KeyedTable(spark, f"{output_path}/sent", _SENT_SCHEMA, keys=[])
        pending = store(
            replayed.join(sent_offsets.read(), list(LOG_POSITION), "left_anti")
        )
        target_topic.publish(pending)
        sent_offsets.upsert(pending.select(*LOG_POSITION))
    parsed = parse_messages(replayed, *NUMBER_FIELDS).select(
        *_METADATA_COLUMNS, *NUMBER_FIELDS, "value"
    )
    return parsed.unionByName(
        quarantined.select(*_METADATA_COLUMNS), allowMissingColumns=True
    )


def _classify_dead_letters(log: DataFrame, store: Store) -> DataFrame:
    """Return dead letters with their ``outcome`` and numeric fields as integer ``numbers``."""
    is_invalid = isnotnull("reason")
    sort_key = struct(*LOG_ORDER)
    messages = store(
        with_failure_reason(log).withColumn("value", when(is_invalid, col("value")))
    )
    mistyped = messages.filter(col("reason") == "bad_number").select(*_KEY).distinct()
    latest = (
        messages.groupBy(*_KEY)
        .agg(F.max(sort_key).alias("latest"))
        .join(mistyped, _KEY, "semi")
    )

    parse_failed = exists(
        "sent", lambda raw: raw.isNotNull() & parse_whole_number(raw).isNull()
    )
    outcome = (
        when(
            (col("reason") != "bad_number") | isnull(*_KEY) | parse_failed,
            "unrepairable",
        )
        .when(sort_key < col("latest"), "superseded")
        .otherwise("replayed")
    )
    dead_letters = LookupTable(store(latest), _KEY).join(messages.filter(is_invalid))
    return with_column_once(dead_letters, "sent", raw_number_values()).withColumns(
        {"outcome": outcome, "numbers": transform("sent", parse_whole_number)}
    )
