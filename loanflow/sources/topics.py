"""Application message topics backed by Kafka or a Parquet directory.

Both implementations return the columns of ``schemas.MESSAGE_LOG``.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from loanflow.schemas import MESSAGE_LOG
from loanflow.sources import filesystem
from loanflow.sources.files import read_parquet, stream_parquet

_SCRAM_LOGIN_MODULE = "org.apache.kafka.common.security.scram.ScramLoginModule"
# monotonically_increasing_id() stores the per-partition row index in its lower 33 bits.
_ROWS_PER_TASK = 2**33


class Topic(Protocol):
    """A log of messages that jobs can read and publish to."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages from the earliest to the latest offset."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages starting from the earliest offset."""

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``value`` without a message key."""


@dataclass(frozen=True)
class ScramLogin:
    """A SCRAM-SHA-512 login over SASL_SSL. Its password is never printed."""

    username: str
    password: str = field(repr=False)

    def options(self) -> dict[str, str]:
        """Return the Kafka client authentication options."""
        login = f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)}"
        return {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "SCRAM-SHA-512",
            "kafka.sasl.jaas.config": f"{_SCRAM_LOGIN_MODULE} required {login};",
        }


def _quote_jaas_value(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka-0-10`` package on the cluster.

    ``options`` are passed through to the connector, e.g. for truststores or rate limits.
    Delivery is at-least-once: a retried task resends its messages.
    """

    servers: str
    name: str
    login: ScramLogin | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        options = self._read_options(spark, endingOffsets="latest")
        return _as_log(spark.read.load(format="kafka", **options))

    def stream(self, spark: SparkSession) -> DataFrame:
        return _as_log(
            spark.readStream.load(format="kafka", **self._read_options(spark))
        )

    def publish(self, messages: DataFrame) -> None:
        options = self._options(topic=self.name)
        messages.select("value").write.save(format="kafka", mode="append", **options)

    def _read_options(self, spark: SparkSession, **kwargs: str) -> dict[str, str]:
        # Without minPartitions, each of the topic's few partitions is read and parsed by one task.
        min_partitions = str(spark.sparkContext.defaultParallelism)
        return self._options(
            subscribe=self.name,
            startingOffsets="earliest",
            minPartitions=min_partitions,
            **kwargs,
        )

    def _options(self, **kwargs: str) -> dict[str, str]:
        auth_options = self.login.options() if self.login else {}
        return {
            "kafka.bootstrap.servers": self.servers,
            **kwargs,
            **auth_options,
            **self.options,
        }


def _as_log(records: DataFrame) -> DataFrame:
    return records.select("offset", "partition", "timestamp", "value").toDF(
        *MESSAGE_LOG.names
    )


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic for archives or test runs. Concurrent writers are not supported."""

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet(spark, self.path, MESSAGE_LOG.names)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE_LOG, self.files_per_batch)

    def publish(self, messages: DataFrame) -> None:
        """Append messages after the highest stored offset, with one topic partition per task."""
        row_index = monotonically_increasing_id() % _ROWS_PER_TASK
        messages.select(
            (row_index + self._next_offset(messages.sparkSession)).alias("log_offset"),
            spark_partition_id().alias("topic_partition"),
            current_timestamp().alias("broker_ts"),
            col("value").cast("binary"),
        ).write.mode("append").parquet(self.path)

    def _next_offset(self, spark: SparkSession) -> int:
        if not filesystem.exists(spark, self.path):
            return 0
        return (
            self.read(spark).agg(coalesce(F.max("log_offset") + 1, lit(0))).first()[0]
        )
