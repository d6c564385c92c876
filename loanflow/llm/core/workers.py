"""Helpers for running this package's functions over Arrow batches on executors."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

import loanflow
from loanflow.sources import filesystem
from loanflow.sources.workspace import create_temp_dir

Batches = Iterator[pa.RecordBatch]

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def encode_utf8(text: Column | str) -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_columns(
    func: Callable[..., pa.Array], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` to the given columns as a vectorized Arrow UDF."""
    _ship_library(SparkSession.active())
    # Marked nondeterministic only so Spark does not inline the UDF into filters and run it twice.
    udf = arrow_udf(lambda *arrays: func(*arrays), return_type).asNondeterministic()
    return udf(*columns)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow batches."""
    _ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: filter(len, func(batches)), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must keep group sizes bounded."""
    _ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def _ship_library(spark: SparkSession) -> None:
    """Ship the library source once per SparkContext so executors do not need it installed."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(loanflow.__file__).parent
    buffer = io.BytesIO()
    # A package that is not a directory was submitted as an archive, which Spark already shipped.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{create_temp_dir(spark, 'source')}/loanflow-source.zip"
        filesystem.write_bytes(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.as_uri(spark, path))
    _contexts_with_library.add(spark.sparkContext)
