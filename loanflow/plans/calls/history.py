"""Change history of the call table, derived from its daily full snapshots.

Each snapshot overwrites the previous one, losing old values and deleted calls. The history stores
only the daily changes and can reconstruct the table as of any day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lead,
    lit,
    struct,
    when,
)

from loanflow.errors import LateInputError, ReconciliationError
from loanflow.operators.keyed import first_per_key, key_window
from loanflow.schemas import CALL, CALL_COLUMNS
from loanflow.sources.versioned import VersionedFolder


class CallHistory:
    """Change log of inserted, updated and deleted calls, versioned by snapshot date."""

    def __init__(self, spark: SparkSession, path: str):
        self._days = VersionedFolder(
            spark, path, f"{CALL.toDDL()}, valid_from DATE, change STRING"
        )

    def record(self, calls: DataFrame, day: date) -> None:
        """Write the diff between a full end-of-day snapshot and the last recorded state.

        Values are compared exactly, and null is distinct from an empty string. Recording the same
        day again is a no-op. Days may be skipped but cannot be backfilled.
        """
        recorded_versions = self._days.versions()
        version = day.toordinal()
        if version in recorded_versions:
            return
        if version < max(recorded_versions, default=version):
            raise LateInputError(f"the history already goes past {day}")
        row_count, id_count = calls.agg(count("*"), count_distinct("call_id")).first()
        if row_count != id_count:
            raise ReconciliationError(
                f"{row_count} calls have only {id_count} distinct ids"
            )

        old, new = col("old"), col("new")
        change_type = (
            when(old.isNull(), "inserted")
            .when(new.isNull(), "deleted")
            .otherwise("updated")
        )
        changes = (
            _keyed(self.as_of(day), "old")
            .join(_keyed(calls.to(CALL), "new"), "call_id", "full")
            .filter(~old.eqNullSafe(new))
            .select(
                "call_id",
                "new.*",
                lit(day).alias("valid_from"),
                change_type.alias("change"),
            )
        )
        self._days.add(changes, version)

    def as_of(self, day: date) -> DataFrame:
        """Reconstruct the table as last recorded on or before ``day``.

        The initial snapshot is only anti-joined; deduplication applies just to later changes.
        """
        recorded_versions = self._days.versions(before=day.toordinal() + 1)
        initial = self._days.read(recorded_versions[:1])
        changes = self._days.read(recorded_versions[1:])
        latest = first_per_key(changes, ["call_id"], [desc("valid_from")])
        calls = initial.join(changes, "call_id", "left_anti").unionByName(latest)
        return calls.filter(col("change") != "deleted").select(*CALL_COLUMNS)

    def periods(self) -> DataFrame:
        """Return each call's versions as SCD Type 2 rows, with an exclusive ``valid_to``.

        A version is ``opened_by`` an insert or update and ``closed_by`` an update or delete. Both
        ``valid_to`` and ``closed_by`` are null for current versions. An id that reappears after a
        delete is treated as a new insert.
        """
        # A call has at most one change per day, so window partitions stay small.
        call_window = key_window("call_id").orderBy("valid_from")
        versions = self._days.read().select(
            *CALL_COLUMNS,
            "valid_from",
            lead("valid_from").over(call_window).alias("valid_to"),
            col("change").alias("opened_by"),
            lead("change").over(call_window).alias("closed_by"),
        )
        return versions.filter(col("opened_by") != "deleted")


def _keyed(calls: DataFrame, struct_name: str) -> DataFrame:
    return calls.select("call_id", struct(*CALL_COLUMNS[1:]).alias(struct_name))
