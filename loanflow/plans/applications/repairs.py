"""Repair data quality issues reported by the audits when the correct value is unambiguous."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_join,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from loanflow.errors import ReconciliationError
from loanflow.functions.lending import (
    APPROVED,
    MANUAL_REVIEW,
    REJECTED,
    is_valid_score,
    risk_band,
)
from loanflow.functions.parsing import empty_to_null, parse_iso_time, normalize_text
from loanflow.functions.times import format_event_time
from loanflow.operators.keyed import LookupTable
from loanflow.operators.projection import with_column_once
from loanflow.plans.applications.cleaning import cleaned_column, select_raw_fields
from loanflow.schemas import APPLICATION_COLUMNS
from loanflow.sources.files import overwrite_parquet, write_parquet
from loanflow.sources.workspace import scratch

# Maps each output column to its raw source column.
_FIELDS = {name.replace("event_time", "event_ts"): name for name in APPLICATION_COLUMNS}
_CODE_COLUMNS = (
    "region_code",
    "product_type",
    "risk_level",
    "decision_status",
    "channel",
)
_KEY = ["application_id"]


def run_repair(raw: DataFrame, allowed_codes: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``applications`` and the ``repairs`` log, and return the repaired applications.

    Exact duplicates are collapsed into one row and counted in ``copies``. Unknown codes and
    inconsistent values are left unchanged. Rows that still share an id are flagged ``id_conflict``.
    """
    deduplicated = (
        select_raw_fields(raw)
        .groupBy(*APPLICATION_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    with scratch(raw.sparkSession, "repairs") as store:
        repaired = store(_repair_fields(deduplicated, allowed_codes))
        copy_count = repaired.agg(zeroifnull(F.sum("copies"))).first()[0]
        row_count = raw.count()
        if copy_count != row_count:
            raise ReconciliationError(
                f"{copy_count} copies do not add up to {row_count} input rows"
            )
        write_parquet(
            repaired.select(*_KEY, "copies", inline("repairs")),
            f"{output_path}/repairs",
        )

        duplicate_ids = (
            repaired.dropna(subset=_KEY).groupBy(*_KEY).count().filter(col("count") > 1)
        )
        with_id_counts = LookupTable(store(duplicate_ids), _KEY).join(repaired)
        applications = with_id_counts.select(
            *_FIELDS,
            "copies",
            array_join("repairs.column_name", ",").alias("repaired_columns"),
            isnotnull("count").alias("id_conflict"),
        )
        return overwrite_parquet(applications, f"{output_path}/applications")


def _repair_fields(raw: DataFrame, allowed_codes: DataFrame) -> DataFrame:
    typed = struct(*(cleaned_column(name).alias(name) for name in _FIELDS))
    rows = with_column_once(raw, "typed", typed).select(
        "typed.*", "typed", struct(*APPLICATION_COLUMNS).alias("raw"), "copies"
    )
    score = col("credit_score")
    status = col("decision_status")
    id_columns = ("application_id", "customer_id")
    amount_columns = ("requested_amount", "approved_amount")
    corrections = {
        **{name: empty_to_null(normalize_text(col(name))) for name in id_columns},
        **{name: when(col(name) >= 0, col(name)) for name in amount_columns},
        "event_ts": coalesce("event_ts", parse_iso_time(col("raw.event_time"))),
        "credit_score": when(is_valid_score(score), score),
    }
    imputed_amount = when(status == APPROVED, col("requested_amount"))
    imputed_amount = imputed_amount.when(status.isin(REJECTED, MANUAL_REVIEW), 0.0)
    imputations = {
        "risk_level": coalesce("risk_level", risk_band(score)),
        "approved_amount": coalesce("approved_amount", imputed_amount),
    }
    repair_log = array_compact(array(*map(_repair_log_entry, _FIELDS))).alias("repairs")
    repaired = (
        _normalise_codes(rows, allowed_codes)
        .withColumns(corrections)
        .withColumns(imputations)
    )
    return repaired.select(*_FIELDS, "copies", repair_log)


def _normalise_codes(rows: DataFrame, allowed_codes: DataFrame) -> DataFrame:
    """Correct codes that differ from an allowed code only in ASCII case or surrounding spaces."""
    grouped_codes = allowed_codes.groupBy(
        "field_name", normalize_text(col("code")).alias("plain")
    )
    lookup = LookupTable(
        grouped_codes.agg(collect_set("code").alias("listed")), ["field_name", "plain"]
    )
    for name in _CODE_COLUMNS:
        code = col(name)
        canonical = when(~array_contains("listed", code), array_min("listed"))
        keyed = rows.withColumns(
            {"field_name": lit(name), "plain": normalize_text(code)}
        )
        rows = (
            lookup.join(keyed)
            .withColumn(name, coalesce(canonical, code))
            .select(*rows.columns)
        )
    return rows


def _repair_log_entry(name: str) -> Column:
    """Return the repair log entry for a column, or null if its typed value is unchanged."""
    new_value = (
        format_event_time(name) if name == "event_ts" else col(name).cast("string")
    )
    entry = struct(
        lit(name).alias("column_name"),
        col("raw")[_FIELDS[name]].alias("raw_text"),
        new_value.alias("new_value"),
    )
    return when(~col(name).eqNullSafe(col("typed")[name]), entry)
