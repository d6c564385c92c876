"""Latest state and decision history of applications, derived from the message log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    count_if,
    desc,
    inline,
    lit,
    struct,
    transform,
    when,
)

from loanflow.operators.keyed import first_per_key
from loanflow.operators.ordered import assign_balanced_blocks, find_runs
from loanflow.plans.messages.codec import messages_with_id
from loanflow.schemas import LOG_ORDER
from loanflow.sources.workspace import materialize

DOCUMENT_STATUSES = ("verified", "pending", "rejected")


def latest_messages(log: DataFrame, *fields: str) -> DataFrame:
    """Return the ID and requested fields of each application's latest message in log order."""
    messages = messages_with_id(log, *fields)
    latest = first_per_key(
        messages, ["application_id"], [desc(name) for name in LOG_ORDER]
    )
    return latest.select("application_id", *fields)


def decision_history(log: DataFrame) -> DataFrame:
    """Build each application's SCD Type 2 decision history; ``valid_to`` is null if current."""

    def has_decision_changed(previous: Column, current: Column) -> Column:
        return ~previous["decision_status"].eqNullSafe(current["decision_status"])

    parsed = messages_with_id(log, "decision_status")
    decisions = materialize(
        parsed.select("application_id", "decision_status", *LOG_ORDER), "log"
    )
    runs = find_runs(
        decisions,
        keys=["application_id"],
        order=LOG_ORDER,
        block=assign_balanced_blocks(decisions, LOG_ORDER),
        carry=["broker_ts", "decision_status"],
        breaks=has_decision_changed,
    )
    return runs.select(
        "application_id",
        col("run_no").cast("int").alias("version_no"),
        "first.decision_status",
        col("before.decision_status").alias("previous_status"),
        col("first.broker_ts").alias("valid_from"),
        col("after.broker_ts").alias("valid_to"),
        col("size").alias("message_count"),
    )


def document_states(log: DataFrame) -> DataFrame:
    """Count applications and document statuses by type and decision, using the latest messages."""

    def make_entry(document_type: Column, counter: Column) -> Column:
        return struct(document_type.alias("document_type"), counter.alias("counter"))

    def make_status_entry(document: Column) -> Column:
        known_status = when(
            document["status"].isin(*DOCUMENT_STATUSES), document["status"]
        )
        return make_entry(document["type"], known_status.otherwise("other"))

    # Each application is a single row here, so its types can be deduplicated without a shuffle.
    types = array_distinct("documents.type")
    counter_entries = concat(
        transform(
            types, lambda document_type: make_entry(document_type, lit("applications"))
        ),
        transform("documents", make_status_entry),
    )
    counters = ("applications", *DOCUMENT_STATUSES, "other")
    return (
        latest_messages(log, "documents", "decision_status")
        .select(inline(counter_entries), "decision_status")
        .groupBy("document_type", "decision_status")
        .agg(
            *(
                count_if(col("counter") == name).alias(f"{name}_count")
                for name in counters
            )
        )
    )
