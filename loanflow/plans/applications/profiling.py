"""Data profiling for the raw feed: column statistics, code frequencies and audit sampling."""

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    length,
    lit,
    row_number,
    sha2,
    substring,
    when,
)

from loanflow.functions.parsing import normalize_text
from loanflow.operators.keyed import LookupTable, key_window
from loanflow.plans.applications.cleaning import (
    FIELD_PARSERS,
    NUMBER_PARSERS,
    select_raw_fields,
)
from loanflow.schemas import APPLICATION_COLUMNS
from loanflow.sources.workspace import materialize

APPLICATION_CODES = (
    "region_code",
    "product_type",
    "risk_level",
    "decision_status",
    "channel",
)
CALL_CODES = ("region_code", "campaign_type", "call_status", "client_response")

_STRATUM_COLUMNS = ("region_code", "decision_status")


def profile_columns(raw: DataFrame) -> DataFrame:
    """Return null, unparseable and distinct counts, maximum length and numeric range per field.

    Values are grouped and counted first, so each distinct string is parsed only once.
    """
    name = col("column_name")
    text = col("text")
    count = col("count")
    value_counts = (
        select_raw_fields(raw)
        .unpivot([], list(APPLICATION_COLUMNS), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    # Zero-count placeholders give every field an output row even if the feed is empty.
    placeholders = raw.sparkSession.range(1).select(
        explode(lit(list(APPLICATION_COLUMNS))).alias("column_name"),
        lit(0).alias("count"),
    )
    numeric_value = coalesce(
        *(when(name == field, parse(text)) for field, parse in NUMBER_PARSERS.items())
    )
    parses_to_null = coalesce(
        *(
            when(name == field, parse(text).isNull())
            for field, parse in FIELD_PARSERS.items()
        )
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .withColumn("number", numeric_value)
        .groupBy("column_name")
        .agg(
            count_rows_where(text.isNull()).alias("null_count"),
            count_rows_where(text.isNotNull() & parses_to_null).alias(
                "unreadable_count"
            ),
            count_if(count > 0).alias("distinct_count"),
            F.max(length(text)).alias("max_length"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )


def profile_codes(
    tables: Mapping[str, DataFrame], allowed_codes: DataFrame
) -> DataFrame:
    """Count rows per table, column and code, and validate each code against ``allowed_codes``.

    If a code differs from an allowed one only in ASCII case or surrounding spaces, the allowed
    code is suggested.
    """
    code = col("code")
    normalized_code = normalize_text(code).alias("spelling")
    unpivoted_tables = (
        table.unpivot([], table.columns, "field_name", "code").withColumn(
            "table_name", lit(name)
        )
        for name, table in tables.items()
    )
    code_counts = (
        reduce(DataFrame.unionByName, unpivoted_tables)
        .groupBy("table_name", "field_name", "code")
        .agg(F.count("*").alias("row_count"))
    )
    allowlist = allowed_codes.groupBy("field_name", normalized_code).agg(
        collect_set(code).alias("listed")
    )
    is_allowed = coalesce(array_contains("listed", code), lit(False))
    return (
        code_counts.select("*", normalized_code)
        .join(allowlist, ["field_name", "spelling"], "left")
        .select(
            *code_counts.columns,
            is_allowed.alias("is_allowed"),
            when(~is_allowed, array_min("listed")).alias("suggested_code"),
        )
    )


def draw_audit_sample(
    applications: DataFrame, sampling_interval: int = 100
) -> DataFrame:
    """Draw a deterministic sample of application IDs, stratified by region and decision.

    Each stratum contributes one in ``sampling_interval`` IDs (rounded up), chosen by lowest
    SHA-256, so an auditor can reproduce the sample from the IDs alone. To avoid sorting whole
    strata, IDs are counted per hash-prefix bucket and only buckets with sampled IDs are ranked.
    """
    ids = applications.select(*_STRATUM_COLUMNS, "application_id").dropna(
        subset="application_id"
    )
    digest = sha2("application_id", 256)
    # Use about sqrt(row count) buckets to keep both the size and the number of buckets small.
    prefix_length = max(round(math.log(applications.count() + 1, 16) / 2), 1)
    digest_prefix = substring(digest, 1, prefix_length).alias("digest_range")
    bucket_key = ["digest_range", *_STRATUM_COLUMNS]
    stratum_window = key_window(*_STRATUM_COLUMNS)
    bucket_offset = F.sum("count").over(stratum_window.orderBy("digest_range")) - col(
        "count"
    )
    sample_size = ceil(col("stratum_size") / sampling_interval)
    sampled_buckets = (
        ids.distinct()
        .groupBy(digest_prefix, *_STRATUM_COLUMNS)
        .count()
        .withColumns(
            {
                "stratum_size": F.sum("count").over(stratum_window),
                "ahead": bucket_offset,
            }
        )
        .filter(col("ahead") < sample_size)
    )
    rank_in_bucket = row_number().over(key_window(*bucket_key).orderBy(digest))
    return (
        LookupTable(materialize(sampled_buckets, "drawn-ranges"), bucket_key)
        .join(ids.select("*", digest_prefix), "inner")
        .distinct()
        .withColumn("draw_no", col("ahead") + rank_in_bucket)
        .filter(col("draw_no") <= sample_size)
        .select(
            *_STRATUM_COLUMNS,
            col("draw_no").cast("int"),
            "application_id",
            "stratum_size",
        )
    )
