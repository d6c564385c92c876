"""Topic audits for issues the flat table hides: invalid messages, schema drift and offset gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lag,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    shiftright,
    size,
    zeroifnull,
)

from loanflow.functions.json_shapes import json_nodes, json_shape
from loanflow.functions.lending import risk_band
from loanflow.functions.measures import percent
from loanflow.operators.projection import with_column_once
from loanflow.operators.rules import Rule, first_violation
from loanflow.plans.messages.codec import (
    NUMBER_FIELDS,
    document_count,
    has_invalid_number,
    parse_messages,
    parseable_messages,
)

_MASKS_PER_BLOCK = 2**14


def value_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a null payload."""
    return coalesce(octet_length("value"), lit(0)).cast("long")


def with_failure_reason(log: DataFrame) -> DataFrame:
    """Add each message's ``application_id``, ``documents_count`` and first failed rule, ``reason``.

    Flattening drops messages that fail one of the first three rules and produces incomplete rows
    for those that fail the others.
    """
    rules = [
        Rule("empty_value", value_bytes() == 0),
        Rule("unreadable", ~col("is_readable")),
        Rule("no_documents", document_count() == 0),
        Rule("bad_number", has_invalid_number()),
        Rule("no_application_id", col("application_id").isNull()),
    ]
    parsed = parse_messages(log, "application_id", "documents", *NUMBER_FIELDS)
    return with_column_once(parsed, "reason", first_violation(rules)).select(
        *log.columns,
        "application_id",
        document_count().alias("documents_count"),
        "reason"
    )


def dead_letters(log: DataFrame) -> DataFrame:
    """Return invalid messages with their log position and raw payload for repair and replay."""
    return (
        with_failure_reason(log)
        .dropna(subset="reason")
        .withColumn("value_bytes", value_bytes())
    )


def profile_json_fields(log: DataFrame) -> DataFrame:
    """Report the message count and first and last seen times for every JSON path and type.

    Messages are grouped by JSON shape first, so only the few distinct shapes are traversed.
    """
    shapes = (
        parseable_messages(log)
        .groupBy(json_shape(col("value").cast("string")).alias("shape"))
        .agg(
            count("*").alias("message_count"),
            F.min("broker_ts").alias("first_seen"),
            F.max("broker_ts").alias("last_seen"),
        )
    )
    node = col("node")
    return (
        shapes.withColumn("node", explode(json_nodes(col("shape"))))
        .groupBy(node[0].alias("json_path"), node[1].alias("json_type"))
        .agg(
            F.sum("message_count").alias("message_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def risk_band_matrix(log: DataFrame) -> DataFrame:
    """Cross-tabulate the reported risk level against the risk band derived from the score."""
    band_total = F.sum("message_count").over(Window.partitionBy("score_band"))
    return (
        parseable_messages(log, "score", "risk_level")
        .groupBy(risk_band(col("score")).alias("score_band"), "risk_level")
        .agg(count("*").alias("message_count"))
        .withColumn("share_of_band_percent", percent(col("message_count"), band_total))
    )


def offset_audit(log: DataFrame) -> DataFrame:
    """Report the offset range, offset gaps, volume and time span of each topic partition.

    Messages are pre-aggregated into one bitmask per 64 offsets before the shuffle. The masks'
    ranges are merged within each block, then across blocks, so no task sorts a whole partition.
    """
    offset = col("log_offset")
    offset_bit = expr("shiftleft(1L, int(log_offset & 63))")
    inner_gaps = regexp_extract_all(F.bin("mask"), lit("(?<=1)(0++)(?=1)"))
    masks = (
        log.groupBy("topic_partition", shiftright(offset, 6).alias("mask_no"))
        .agg(
            bit_or(offset_bit).alias("mask"),
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            count("*").alias("message_count"),
            F.sum(value_bytes()).alias("value_bytes"),
            F.min("broker_ts").alias("first_broker_ts"),
            F.max("broker_ts").alias("last_broker_ts"),
        )
        .withColumns(
            {
                "block": floor(col("mask_no") / _MASKS_PER_BLOCK),
                "gap_count": size(inner_gaps),
                "largest_gap": length(array_max(inner_gaps)),
            }
        )
    )
    return _merge_ranges(
        _merge_ranges(masks, "topic_partition", "block"), "topic_partition"
    )


def _merge_ranges(ranges: DataFrame, *keys: str) -> DataFrame:
    previous_end = lag("last_offset").over(
        Window.partitionBy(*keys).orderBy("first_offset")
    )
    gap = col("gap_before")
    first = F.min("first_offset")
    last = F.max("last_offset")
    message_count = F.sum("message_count")
    return (
        ranges.withColumn(
            "gap_before", zeroifnull(col("first_offset") - previous_end - 1)
        )
        .groupBy(*keys)
        .agg(
            first.alias("first_offset"),
            last.alias("last_offset"),
            message_count.alias("message_count"),
            (F.sum("gap_count") + count_if(gap > 0)).alias("gap_count"),
            (last - first - message_count + 1).alias("missing_offsets"),
            F.max(greatest("largest_gap", gap)).alias("largest_gap"),
            F.sum("value_bytes").alias("value_bytes"),
            F.min("first_broker_ts").alias("first_broker_ts"),
            F.max("last_broker_ts").alias("last_broker_ts"),
        )
    )
