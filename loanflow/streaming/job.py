"""Shared streaming infrastructure: job directories, restartable queries and cross-batch state."""

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_micros
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from loanflow.errors import LateInputError
from loanflow.functions.times import HOUR, MICROS_PER_SECOND
from loanflow.sources import filesystem
from loanflow.sources.files import create_empty_df, overwrite_parquet
from loanflow.sources.versioned import KeyedTable

# For state keyed by application, which is too large to keep on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class CarriedRows:
    """State persisted between micro-batches, for logic that spans keys or depends on log order.

    Batches alternate between two directories, so a batch replayed after a restart can still read
    the previous batch's state. Every batch must save its state, even if nothing changed.
    """

    spark: SparkSession
    path: str
    schema: StructType | str

    def left_for(self, batch_id: int) -> DataFrame:
        """Load the state saved by the previous batch."""
        if batch_id == 0:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(self._folder(batch_id - 1))

    def save(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Save state for the next batch and return the stored data."""
        return overwrite_parquet(rows, self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{'odd' if batch_id % 2 else 'even'}"


@dataclass(frozen=True)
class EvictionWatermark:
    """The event time, in microseconds, before which the state needed for a row has been evicted."""

    spark: SparkSession
    path: str
    max_disorder: int

    def advance(self, batch_id: int, min_ts: int | None, max_ts: int | None) -> Column:
        """Advance the watermark from a batch's event-time range.

        Raises ``LateInputError`` on late data, failing the batch before it writes anything.
        """
        watermark = None
        if batch_id:
            watermark = json.loads(
                filesystem.read_bytes(self.spark, self._file(batch_id - 1))
            )
        if min_ts is not None:
            if watermark is not None and min_ts < watermark:
                raise LateInputError(
                    f"a message lies {(watermark - min_ts) / MICROS_PER_SECOND:g} s before what "
                    "this job remembers; rebuild it in a new folder with a larger max_disorder"
                )
            batch_watermark = max_ts - self.max_disorder * MICROS_PER_SECOND
            watermark = (
                batch_watermark
                if watermark is None
                else max(watermark, batch_watermark)
            )
        filesystem.write_bytes(
            self.spark, self._file(batch_id), json.dumps(watermark).encode()
        )
        return timestamp_micros(lit(watermark).cast("long"))

    def _file(self, batch_id: int) -> str:
        return f"{self.path}/{batch_id % 2}.json"


@dataclass
class StreamJob(ABC):
    """Base class for jobs with outputs, checkpoints and state under ``path`` on shared storage.

    Rerunning with the same path resumes from the checkpoint. A job processes all available data
    and exits, unless a trigger ``interval`` (such as ``"1 minute"``) keeps it running. Jobs that
    evict old state expect input to be at most ``max_disorder`` seconds out of order, and otherwise
    fail without committing the batch.
    """

    spark: SparkSession
    path: str
    interval: str | None = None
    max_disorder: int = HOUR

    # No output waits for a watermark to advance, so no-data micro-batches are unnecessary.
    settings: ClassVar[Mapping[str, str]] = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false"
    }

    @abstractmethod
    def writers(self, *streams: DataFrame) -> Mapping[str, DataStreamWriter]:
        """Return the job's stream writers by query name, ready to start."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the job's main output table."""

    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries in the background."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_dir = self.folder("checkpoints")
        with _default_settings(self.spark, self.settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, writer in self.writers(*streams).items()
            ]

    def run(self, *streams: DataFrame) -> DataFrame:
        """Run all queries to completion and return the main table. If one fails, stop them all."""
        queries = active_queries = self.start(*streams)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def folder(self, name: str) -> str:
        """Return the path of one of the job's tables."""
        return f"{self.path}/{name}"

    def _append_to(
        self, name: str, rows: DataFrame, *partition_by: str
    ) -> DataStreamWriter:
        """Build a writer for Spark's Parquet sink, whose commit log gives exactly-once output."""
        writer = rows.writeStream.format("parquet").option("path", self.folder(name))
        return writer.partitionBy(*partition_by)

    def _appended(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.folder(name))

    def _keyed(
        self, name: str, schema: str, *keys: str, sort_by: str | None = None
    ) -> KeyedTable:
        return KeyedTable(self.spark, self.folder(name), schema, keys, sort_by=sort_by)

    def _horizon(self) -> EvictionWatermark:
        return EvictionWatermark(self.spark, self.folder("horizon"), self.max_disorder)

    def _carried(self, name: str, schema: StructType | str) -> CarriedRows:
        return CarriedRows(self.spark, self.folder(name), schema)


def foreach_batch(
    rows: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer. ``process_batch`` must be idempotent per batch ID."""
    return rows.writeStream.outputMode(output_mode).foreachBatch(process_batch)


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings that are unset in the session. Started queries retain a copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
