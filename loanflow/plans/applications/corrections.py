"""Upsert corrections and late applications into a cleaned layer partitioned by event day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit

from loanflow.functions.parsing import empty_to_null
from loanflow.functions.times import utc_date
from loanflow.operators.keyed import LookupTable, first_per_key
from loanflow.plans.applications.cleaning import clean_applications
from loanflow.schemas import CLEANED_APPLICATION
from loanflow.sources.files import append_unseen
from loanflow.sources.versioned import PartitionedTable
from loanflow.sources.workspace import materialize

UNDATED_PARTITION = "undated"

_KEY = ["application_id"]


class DailyLayer:
    """Cleaned applications partitioned by ``event_day``, each with its source ``update_seq``."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{CLEANED_APPLICATION.toDDL()}, update_seq BIGINT, event_day STRING"
        self.table = PartitionedTable(spark, path, schema, "event_day")

    def load(self, raw: DataFrame) -> None:
        """Overwrite the layer from ``raw``, including rows without a valid event time."""
        initial_rows = raw.withColumn("update_seq", lit(None).cast("long"))
        self.table.replace_all(_repartition_by_day(_to_layer_rows(initial_rows)))

    def read(self) -> DataFrame:
        """Return the current rows without the partition column."""
        return self.table.read().drop("event_day")

    def merge(self, updates: DataFrame, rejects_path: str) -> list[str]:
        """Upsert each ID's latest update, replacing all its rows, and return the rewritten days.

        An update is skipped if the stored ``update_seq`` is equal or higher, so batches can be
        replayed or arrive out of order. All affected partitions are replaced atomically.
        Updates without an ID are appended to ``rejects_path``.
        """
        has_id = empty_to_null(col("application_id")).isNotNull()
        append_unseen(updates.filter(~has_id), rejects_path)

        existing = self.table.read()
        upserts = materialize(
            _to_layer_rows(_get_newer_updates(updates.filter(has_id), existing)),
            "updates",
        )
        updated_ids = LookupTable(upserts.select(*_KEY), _KEY)
        superseded = updated_ids.join(existing, "left_semi")
        affected_partitions = (
            superseded.unionByName(upserts).select("event_day").distinct()
        )
        days = sorted(day for (day,) in affected_partitions.collect())
        if days:
            partition_rows = existing.filter(col("event_day").isin(days))
            unchanged = updated_ids.join(partition_rows, "left_anti")
            self.table.replace(
                _repartition_by_day(upserts).unionByName(unchanged), days
            )
        return days


def _to_layer_rows(raw: DataFrame) -> DataFrame:
    day = coalesce(utc_date("event_ts").cast("string"), lit(UNDATED_PARTITION)).alias(
        "event_day"
    )
    return clean_applications(raw).select(*CLEANED_APPLICATION.names, "update_seq", day)


def _repartition_by_day(df: DataFrame) -> DataFrame:
    """Rebalance by day to avoid small files while still splitting skewed days across tasks."""
    return df.hint("rebalance", "event_day")


def _get_newer_updates(updates: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest update per ID, unless the stored ``update_seq`` is equal or higher."""
    applied = existing.dropna(subset="update_seq").select(
        col("application_id").alias("applied_id"),
        col("update_seq").alias("applied_seq"),
    )
    is_stale = (col("applied_id") == col("application_id")) & (
        col("applied_seq") >= col("update_seq")
    )
    latest_updates = first_per_key(updates, _KEY, [desc("update_seq")])
    return latest_updates.join(applied, is_stale, "left_anti")
