"""Run pipeline stages with checkpoints, so an interruption loses only the stage in progress.

Each stage attempt writes to a new directory, ``<stage>/<input>-<attempt>``, where ``input``
identifies the upstream attempt. A checkpoint is therefore reused only with the exact input that
produced it, and partial output from an interrupted attempt is never read and never blocks a retry.
"""

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from loanflow.llm.tables import read_table
from loanflow.sources import filesystem

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

_INPUT_TABLES = ("documents", "labels")
# Use a custom marker because Spark's _SUCCESS file can be disabled.
_COMPLETION_MARKER = "_COMPLETE"


def resume_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output_dir: str
) -> dict[str, str]:
    """Run the stages on the documents in ``data_dir`` and return each stage's Parquet directory.

    Stages with a complete checkpoint in ``output_dir`` are skipped, unless the document or label
    files have changed since it was written. Existing output is never deleted.
    """
    filesystem.require_disjoint_paths(spark, data_dir, output_dir)
    docs = read_table(spark, data_dir, "documents")
    input_id = _fingerprint_inputs(spark, data_dir)
    stage_dirs = {}
    for name, stage in stages:
        prefix = f"{output_dir}/{name}/{input_id}-"
        if markers := filesystem.glob_paths(spark, f"{prefix}*/{_COMPLETION_MARKER}"):
            attempt_id = (
                min(markers).removesuffix(f"/{_COMPLETION_MARKER}").rpartition("-")[2]
            )
        else:
            attempt_id = uuid.uuid4().hex
            stage(spark, docs, data_dir).write.parquet(prefix + attempt_id)
            filesystem.touch(spark, f"{prefix}{attempt_id}/{_COMPLETION_MARKER}")
        stage_dirs[name] = prefix + attempt_id
        docs = spark.read.parquet(stage_dirs[name])
        input_id = attempt_id
    return stage_dirs


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> str:
    """Hash the paths, sizes and modification times of the input files that contain rows."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    )
    file_hash = xxhash64(*metadata_cols).alias("file")
    table_hashes = [
        read_table(spark, data_dir, name)
        .select(file_hash)
        .distinct()
        .agg(bit_xor("file"))
        .first()[0]
        for name in _INPUT_TABLES
    ]
    return hashlib.sha256(repr(table_hashes).encode()).hexdigest()[:32]
