"""Reader for the operational call table, and the pipeline that builds its copy and dashboard."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from loanflow.errors import ConfigurationError, ReconciliationError
from loanflow.operators.comparison import diff_tables, find_diff_candidates
from loanflow.plans.calls.dashboard import read_charts, run_dashboard
from loanflow.plans.calls.table import copy_calls, read_calls
from loanflow.schemas import CALL, CALL_COLUMNS
from loanflow.sources.files import overwrite_parquet, select_required
from loanflow.sources.filesystem import require_disjoint_paths


@dataclass(frozen=True)
class CallSource:
    """A call source: a catalog ``table``, a Spark ``format`` with options, or a loanflow ``path``.

    The reader options may contain credentials, so they are excluded from the repr.
    """

    path: str | None = None
    table: str | None = None
    format: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        if bool(self.table) == bool(self.path or self.format):
            raise ConfigurationError(
                "name either a catalog table, or a path or a format"
            )

    def read(self, spark: SparkSession, output_path: str) -> DataFrame:
        """Read and cast calls to the ``CALL`` schema; fail if inputs overlap ``output_path``."""
        reader = spark.read.options(**self.options)
        if self.table:
            calls = reader.table(self.table)
        elif self.format:
            calls = reader.load(self.path, self.format)
        else:
            calls = read_calls(spark, self.path)
        for file in {
            file.rpartition("/")[0]: file for file in calls.inputFiles()
        }.values():
            require_disjoint_paths(spark, file, output_path)
        calls = select_required(
            calls, CALL_COLUMNS, self.table or self.path or "the source"
        )
        return calls.select(
            *(col(column.name).cast(column.dataType) for column in CALL)
        )


def run_source_flow(
    spark: SparkSession, source: CallSource, output_path: str
) -> DataFrame:
    """Overwrite ``copy``, ``differences`` and the five charts, and return metrics for each output.

    Charts are built directly from the source. If the copy differs from the source, the job fails
    before the charts are overwritten.
    """
    calls = source.read(spark, output_path)
    copy = copy_calls(calls, f"{output_path}/copy")
    differences = diff_tables(*find_diff_candidates(calls, copy, "call_id"), "call_id")
    differences = overwrite_parquet(differences, f"{output_path}/differences")
    if not differences.isEmpty():
        raise ReconciliationError(
            f"the copy is not faithful; see {output_path}/differences"
        )
    run_dashboard(calls, output_path)
    outputs = {
        "copy": copy,
        "differences": differences,
        **read_charts(spark, output_path),
    }
    return reduce(
        DataFrame.unionByName, map(_measure_output, outputs, outputs.values())
    )


def _measure_output(name: str, output: DataFrame) -> DataFrame:
    calls_count = (
        zeroifnull(F.sum("calls_count"))
        if "calls_count" in output.columns
        else count("*")
    )
    total_duration = F.sum("duration_sec") if name == "copy" else lit(None).cast("long")
    return output.agg(
        lit(name).alias("output_name"),
        count("*").alias("row_count"),
        calls_count.alias("calls_count"),
        total_duration.alias("total_duration_sec"),
    )
