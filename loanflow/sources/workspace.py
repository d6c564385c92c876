"""Helpers for materializing and caching intermediate results that tolerate executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import zeroifnull

from loanflow.errors import ConfigurationError
from loanflow.sources.files import overwrite_parquet
from loanflow.sources.filesystem import resolve_path

Store = Callable[[DataFrame], DataFrame]

_CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that exists for the lifetime of this process."""
    return tempfile.TemporaryDirectory(prefix="loanflow-", ignore_cleanup_errors=True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(_CHECKPOINT_DIR_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {_CHECKPOINT_DIR_SETTING} to a folder all executors share"
        )
    return f"file://{_get_local_temp_dir().name}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``. Only local mode may leave that unset.

    All folders of one Spark application lie together, so that they can be expired together.
    """
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark)}/loanflow/{app_id}/{label}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession, label: str) -> str:
    """Create a directory at a ``new_scratch_path`` that is deleted when the application exits."""
    path = new_scratch_path(spark, label)
    fs, hadoop_path = resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to a temporary directory and read them back, truncating their lineage."""
    return _store(rows, create_temp_dir(rows.sparkSession, label))


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` whose output is deleted when the context exits."""
    scratch_dir = new_scratch_path(spark, label)
    counter = count()
    try:
        yield lambda rows: _store(rows, f"{scratch_dir}/{next(counter)}")
    finally:
        fs, hadoop_path = resolve_path(spark, scratch_dir)
        fs.delete(hadoop_path, True)


def _store(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` and clean up shuffle files eagerly instead of on garbage collection."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return overwrite_parquet(rows, path)
    finally:
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def write_and_count(
    write: Store, rows: DataFrame, count_expr: Column
) -> tuple[DataFrame, int]:
    """Write ``rows`` and return them with a count observed during the write, avoiding a scan."""
    observation = Observation()
    stored_df = write(rows.observe(observation, zeroifnull(count_expr).alias("count")))
    return stored_df, observation.get["count"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lineage is kept so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
