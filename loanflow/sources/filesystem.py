"""Hadoop FileSystem helpers for operations that the DataFrame API does not provide."""

from contextlib import closing

from pyspark.sql import SparkSession

from loanflow.errors import ConfigurationError


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and fully qualified Path for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs, fs.makeQualified(hadoop_path)


def _as_directory_uri(spark: SparkSession, path: str) -> str:
    _, hadoop_path = resolve_path(spark, path)
    return hadoop_path.toString().rstrip("/") + "/"


def as_uri(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI that resolves consistently across processes and hosts."""
    _, hadoop_path = resolve_path(spark, path)
    return hadoop_path.toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file as bytes."""
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def require_disjoint_paths(spark: SparkSession, source: str, target: str) -> None:
    """Raise if the paths are equal or nested, as overwriting the target would corrupt the input."""
    source_uri = _as_directory_uri(spark, source)
    target_uri = _as_directory_uri(spark, target)
    if source_uri.startswith(target_uri) or target_uri.startswith(source_uri):
        raise ConfigurationError(f"the output {target} overlaps {source}")
