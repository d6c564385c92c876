"""Retention purge of people who have been inactive in every feed since a cutoff.

The purge writes purged copies of the four tables and reconciles every row. It never modifies the
source tables: erasure is complete only after the table owner has migrated readers to the purged
copies and retired the originals.
"""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from loanflow.concurrency import run_concurrently
from loanflow.errors import ConfigurationError, MissingInputError, ReconciliationError
from loanflow.functions.lending import client_person, customer_person
from loanflow.functions.parsing import parse_event_time, parse_iso_time
from loanflow.operators.keyed import LookupTable
from loanflow.plans.messages.codec import parse_messages
from loanflow.sources.versioned import Check, VersionedFolder


class _FeedSpec(NamedTuple):
    """Defines how to derive the person key and activity timestamp from a feed's rows."""

    person: Callable[[Column], Column]
    id_column: str
    time_column: str
    read_time: Callable[[Column], Column] = lambda timestamp: timestamp
    expose_id: Callable[[DataFrame], DataFrame] = lambda df: df

    def with_person(self, df: DataFrame) -> DataFrame:
        return self.expose_id(df).withColumn(
            "_person", self.person(col(self.id_column))
        )


FEEDS = {
    "applications": _FeedSpec(
        customer_person, "customer_id", "event_time", parse_event_time
    ),
    "updates": _FeedSpec(customer_person, "customer_id", "delivered_at"),
    "messages": _FeedSpec(
        customer_person,
        "customer_id",
        "broker_ts",
        expose_id=lambda log: parse_messages(log, "customer_id"),
    ),
    "calls": _FeedSpec(client_person, "client_id", "call_time", parse_iso_time),
}


class RetentionPurge:
    """A retention purge for a single cutoff, written to a dedicated folder.

    A person expires if their latest valid timestamp across all tables is before the cutoff. All
    their rows are removed, including undated rows and duplicates. People with no valid timestamp
    and rows with no person key are retained.
    """

    def __init__(self, spark: SparkSession, folder: str, cutoff: datetime):
        if cutoff.tzinfo is None or cutoff.microsecond:
            raise ConfigurationError(
                "the cutoff must be a whole second with a time zone"
            )
        self._spark = spark
        self._folder = folder
        self._cutoff = int(cutoff.timestamp())
        if set(self._step("ledger").versions()) - {self._cutoff}:
            raise ConfigurationError(f"{folder} holds the purge of another cutoff")

    def run(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Purge the tables in ``FEEDS`` and return the expired people with removed row counts.

        A purged table is committed only if its row count and checksum match the control totals of
        the retained rows. Rerunning on the same tables after a failure resumes the remaining steps.
        """
        control_totals = self._once(
            "ledger", lambda: _build_control_totals(tables, self._cutoff)
        )
        expired = control_totals.dropna(subset="_person")
        retained = (
            control_totals.filter(isnull("_person"))
            .agg(*_control_total_columns())
            .first()
        )
        expired_lookup = LookupTable(expired.select("_person"), ["_person"])

        def purge_table(name: str) -> DataFrame:
            df = FEEDS[name].with_person(tables[name])
            return self._once(
                name,
                lambda: expired_lookup.join(df, "left_anti").select(
                    *tables[name].columns
                ),
                partial(_verify_purge, name, retained),
            )

        run_concurrently(
            self._spark, {name: partial(purge_table, name) for name in FEEDS}
        )
        self._once("counts", lambda: self._counts(control_totals))
        removed = (col(f"{name}_rows").alias(f"{name}_removed") for name in FEEDS)
        return expired.select(
            col("_person").alias("person_no"), "last_active_at", *removed
        )

    def read(self, name: str) -> DataFrame:
        """Read a purged table, or ``counts``: each table's location, removed and remaining rows."""
        return self._spark.read.parquet(self._location(name))

    def _step(self, name: str) -> VersionedFolder:
        # A purged table keeps its source's columns, so the schema is inferred from the files.
        return VersionedFolder(self._spark, f"{self._folder}/{name}", schema="")

    def _location(self, name: str) -> str:
        if not (folder := self._step(name).folders().get(self._cutoff)):
            raise MissingInputError(
                f"the purge at {self._folder} has not finished its {name}"
            )
        return folder

    def _once(
        self, name: str, compute: Callable[[], DataFrame], verify: Check | None = None
    ) -> DataFrame:
        if not self._step(name).versions():
            return self._step(name).add(compute(), self._cutoff, verify)
        return self.read(name)

    def _counts(self, totals: DataFrame) -> DataFrame:
        def summarize(name: str) -> Column:
            filters = {
                "removed_rows": isnotnull("_person"),
                "remaining_rows": isnull("_person"),
            }
            counts = (
                zeroifnull(F.sum(when(condition, col(f"{name}_rows")))).alias(metric)
                for metric, condition in filters.items()
            )
            location = lit(self._location(name)).alias("location")
            return struct(lit(name).alias("table_name"), *counts, location)

        return totals.agg(array(*map(summarize, FEEDS)).alias("lines")).select(
            inline("lines")
        )


def _build_control_totals(
    tables: Mapping[str, DataFrame], cutoff_seconds: int
) -> DataFrame:
    """Compute each table's row count and checksum per expired ``_person``.

    All retained rows are aggregated under a null ``_person``.
    """

    def select_activity(name: str, feed: _FeedSpec) -> DataFrame:
        return feed.with_person(tables[name]).select(
            "_person",
            feed.read_time(col(feed.time_column)).alias("last_active_at"),
            lit(1).alias(f"{name}_rows"),
            _checksum(tables[name]).alias(f"{name}_checksum"),
        )

    def agg_by_person(df: DataFrame) -> DataFrame:
        last_active_at = F.max("last_active_at").alias("last_active_at")
        return df.groupBy("_person").agg(last_active_at, *_control_total_columns())

    dfs = (select_activity(name, feed) for name, feed in FEEDS.items())
    totals = agg_by_person(
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    )
    expired_person = when(
        unix_seconds("last_active_at") < cutoff_seconds, col("_person")
    )
    return agg_by_person(totals.withColumn("_person", expired_person))


def _control_total_columns() -> list[Column]:
    names = (f"{name}_{measure}" for name in FEEDS for measure in ("rows", "checksum"))
    return [zeroifnull(F.sum(name)).alias(name) for name in names]


def _checksum(df: DataFrame) -> Column:
    return xxhash64(*df.columns).cast("decimal(20, 0)")


def _verify_purge(name: str, staying: Row, stored: DataFrame) -> None:
    count, checksum = stored.agg(
        F.count("*"), zeroifnull(F.sum(_checksum(stored)))
    ).first()
    expected = staying[f"{name}_rows"]
    if (count, checksum) != (expected, staying[f"{name}_checksum"]):
        raise ReconciliationError(
            f"the {count} purged {name} are not the {expected} that stay"
        )
