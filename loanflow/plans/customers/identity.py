"""Identity resolution: customer profiles, cross-source application matching and linked accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from loanflow.functions.lending import (
    ANSWERED,
    MAX_SCORE,
    client_person,
    customer_person,
    is_valid_score,
)
from loanflow.functions.parsing import parse_iso_time
from loanflow.functions.times import MINUTE, seconds_between
from loanflow.operators.asof import asof_join
from loanflow.operators.components import connected_components
from loanflow.operators.keyed import LookupTable, first_per_key, with_group_aggregate
from loanflow.plans.messages.codec import messages_with_id, parseable_messages
from loanflow.schemas import LOG_ORDER
from loanflow.sources.workspace import materialize


def customer_profiles(
    cleaned: DataFrame, log: DataFrame, calls: DataFrame
) -> DataFrame:
    """Build one profile row per person found in the CSV feed, the topic or the call table.

    Each source is aggregated to one row per person before the join.
    """
    score = col("credit_score")
    # Pack timestamp and score into one numeric sort key; a struct would prevent hash aggregation.
    recency_key = when(
        is_valid_score(score), unix_seconds("event_ts") * (MAX_SCORE + 1) + score
    )
    person_no = customer_person(col("customer_id")).alias("person_no")
    application_stats = cleaned.groupBy(person_no).agg(
        count("*").alias("applications_count"),
        F.sum("approved_amount").alias("total_approved_amount"),
        max_by(score, recency_key).alias("latest_credit_score"),
    )
    message_stats = (
        parseable_messages(log, "customer_id", "application_id")
        .groupBy(person_no)
        .agg(count_distinct("application_id").alias("message_applications_count"))
    )
    answered_at = when(col("call_status") == ANSWERED, parse_iso_time(col("call_time")))
    answer_struct = when(
        isnotnull("answered_at"), struct("answered_at", "call_id", "client_response")
    )
    call_stats = (
        calls.withColumn("answered_at", answered_at)
        .select(
            client_person(col("client_id")).alias("person_no"),
            answer_struct.alias("answer"),
        )
        .groupBy("person_no")
        .agg(
            count("*").alias("calls_count"),
            F.max("answer")["client_response"].alias("last_response"),
        )
    )
    return (
        application_stats.join(message_stats, "person_no", "full")
        .join(call_stats, "person_no", "full")
        .dropna(subset="person_no")
        .fillna(0, ["applications_count", "message_applications_count", "calls_count"])
    )


def match_applications(
    log: DataFrame, cleaned: DataFrame, max_seconds_apart: int = 5 * MINUTE
) -> DataFrame:
    """Match each application in the topic to the CSV feed record for the same loan, if any.

    The application's first message is joined on customer, amount and term to the record nearest
    in time.
    """
    join_keys = ["customer_id", "requested_amount", "term_months"]
    messages = messages_with_id(
        log, "customer_id", "amount", "term_months", "submitted_at"
    )
    submissions = first_per_key(messages, ["application_id"], LOG_ORDER).select(
        col("application_id").alias("message_application_id"),
        "customer_id",
        col("amount").cast("double").alias("requested_amount"),
        "term_months",
        parse_iso_time(col("submitted_at")).alias("submitted_ts"),
    )
    matched = asof_join(
        materialize(submissions, "submissions"),
        cleaned.dropna(subset="application_id").select(
            *join_keys, "event_ts", "application_id"
        ),
        join_keys,
        row_time="submitted_ts",
        event_time="event_ts",
        prefer=asc("application_id"),
        look_back=max_seconds_apart,
        look_ahead=max_seconds_apart,
    )
    return matched.select(
        "message_application_id",
        col("application_id").alias("csv_application_id"),
        seconds_between("submitted_ts", "event_ts").alias("seconds_apart"),
    )


def find_linked_customers(applications: DataFrame) -> DataFrame:
    """Group customer IDs into connected components, linked by shared applications.

    ``applications`` must have ``application_id`` and ``customer_id``. Each customer is linked only
    to the application's minimum customer ID, so the edge count grows linearly, not quadratically.
    """
    id_pairs = applications.select("application_id", "customer_id").dropna()
    # Group by the hash first because it sorts faster than IDs with a common prefix.
    shared_applications = (
        id_pairs.groupBy(xxhash64("application_id"), "application_id")
        .agg(
            F.min("customer_id").alias("first_holder"),
            F.max("customer_id").alias("last_holder"),
        )
        .filter(col("first_holder") != col("last_holder"))
        .select("application_id", "first_holder")
    )
    min_id_lookup = LookupTable(
        materialize(shared_applications, "shared-applications"), ["application_id"]
    )
    edges = min_id_lookup.join(id_pairs, "inner")
    components = connected_components(edges.select("customer_id", "first_holder"))
    groups = with_group_aggregate(
        components, ["component"], "members", F.sum, lit(1), ["node"]
    )
    customers = applications.select("customer_id").dropna().distinct()
    return customers.join(groups, col("customer_id") == col("node"), "left").select(
        "customer_id",
        coalesce("component", "customer_id").alias("group_id"),
        coalesce("members", lit(1)).alias("group_size"),
    )
