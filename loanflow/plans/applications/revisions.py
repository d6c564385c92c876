"""Track field-level changes to applications and detect duplicate submissions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, inline, lit, struct

from loanflow.functions.times import MINUTE, seconds_between
from loanflow.operators.comparison import find_duplicate_candidates
from loanflow.operators.keyed import LookupTable, first_per_key
from loanflow.operators.ordered import assign_balanced_blocks, with_lag_and_lead
from loanflow.plans.applications.cleaning import select_raw_fields
from loanflow.schemas import APPLICATION_COLUMNS
from loanflow.sources.workspace import materialize

LOAN_MATCH_KEYS = ("customer_id", "product_type", "requested_amount", "term_months")

_KEY = ["application_id"]
_FIELDS = [name for name in APPLICATION_COLUMNS if name not in _KEY]


def build_change_log(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Return one row per update and changed field, with the old and new raw values.

    Each update is compared with the previous update for its id, and the first with the feed row.
    Duplicate ids in the feed resolve to the greatest row, compared field by field. The first
    version of a late-arriving application logs no changes. Only feed rows with an updated id are
    shuffled.
    """
    versions = select_raw_fields(updates, "update_seq", "delivered_at").dropna(
        subset=_KEY
    )
    updated_ids = LookupTable(
        materialize(versions.select(*_KEY).distinct(), "updated-ids"), _KEY
    )
    originals = first_per_key(
        updated_ids.join(select_raw_fields(raw), "left_semi"),
        _KEY,
        [desc(name) for name in _FIELDS],
    )
    block = assign_balanced_blocks(updates, ["update_seq"])
    # Original rows have a null update_seq, so they sort before all updates.
    history = versions.unionByName(originals, allowMissingColumns=True)
    changes = (
        struct(
            lit(name).alias("column_name"),
            col("before")[name].alias("old_value"),
            col(name).alias("new_value"),
        )
        for name in _FIELDS
    )
    return (
        with_lag_and_lead(history, _KEY, ["update_seq"], block, _FIELDS)
        .dropna(subset="before")
        .select("update_seq", "delivered_at", *_KEY, inline(array(*changes)))
        .filter(~col("old_value").eqNullSafe(col("new_value")))
    )


def find_duplicate_submissions(
    cleaned: DataFrame, max_gap_seconds: int = 10 * MINUTE
) -> DataFrame:
    """Find resubmissions of the same loan under a different id within ``max_gap_seconds``.

    These are missed by duplicate id checks but inflate every mart. Each application is compared
    only with its predecessor, so a burst yields consecutive pairs rather than all pairs.
    """
    order = ["event_ts", "application_id"]
    candidates = find_duplicate_candidates(
        cleaned.select(*LOAN_MATCH_KEYS, *order).dropna(), LOAN_MATCH_KEYS
    )
    applications = materialize(candidates.distinct(), "repeated-loans")
    block = assign_balanced_blocks(applications, order)
    return (
        with_lag_and_lead(applications, LOAN_MATCH_KEYS, order, block, carry=order)
        .select(
            "application_id",
            *LOAN_MATCH_KEYS,
            "event_ts",
            col("before.application_id").alias("previous_application_id"),
            seconds_between("before.event_ts", "event_ts").alias("seconds_apart"),
        )
        .filter(col("previous_application_id") != col("application_id"))
        .filter(col("seconds_apart") <= max_gap_seconds)
    )
