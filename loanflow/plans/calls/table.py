"""Load, upsert and copy the call table, which is keyed by ``call_id``."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from loanflow.concurrency import run_concurrently
from loanflow.errors import ConfigurationError, MissingInputError, ReconciliationError
from loanflow.functions.parsing import empty_to_null, parse_uint32
from loanflow.operators.comparison import have_same_keys, reconcile_keys
from loanflow.operators.keyed import first_per_key
from loanflow.operators.rules import Rule, violates_any, first_violation
from loanflow.schemas import CALL, CALL_COLUMNS
from loanflow.sources import filesystem
from loanflow.sources.files import (
    append_unseen,
    overwrite_parquet,
    read_csv,
    read_parquet,
    with_row_digest,
)
from loanflow.sources.versioned import KeyedTable
from loanflow.sources.workspace import materialize

_LOG = logging.getLogger(__name__)


def _keyed_call_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, CALL.toDDL(), ["call_id"])


def call_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the new or existing call table at ``path``; fail if the path contains other data."""
    table = _keyed_call_table(spark, path)
    has_files = filesystem.is_file(spark, path) or filesystem.glob_paths(
        spark, f"{path}/*"
    )
    if has_files and not table.was_begun():
        raise ConfigurationError(
            f"{path} is not a call table; restore a plain copy to a new path"
        )
    return table


def read_calls(spark: SparkSession, path: str) -> DataFrame:
    """Read calls from a call table or a plain Parquet copy of one."""
    table = _keyed_call_table(spark, path)
    if not table.was_begun():
        return read_parquet(spark, path, CALL_COLUMNS)
    if not table.exists():
        raise MissingInputError(f"no load of the call table at {path} has finished")
    return table.read()


def read_call_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read call CSVs as import lines, with ``import_seq`` increasing by file path, then line."""
    lines = read_csv(spark, path, CALL_COLUMNS)
    file_metadata = lines.metadataColumn("_metadata")
    import_seq = struct(
        file_metadata["file_path"].alias("file"),
        file_metadata["file_block_start"].alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    return lines.select(import_seq.alias("import_seq"), *CALL_COLUMNS)


def _line_rules() -> list[Rule]:
    duration = col("duration_sec")
    return [
        Rule("missing_call_id", empty_to_null(col("call_id")).isNull()),
        Rule("invalid_duration", (duration != "") & parse_uint32(duration).isNull()),
    ]


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the raw import lines that fail validation, with a ``reason`` column."""
    return lines.withColumn("reason", first_violation(_line_rules())).dropna(
        subset="reason"
    )


def parse_valid_lines(lines: DataFrame) -> DataFrame:
    """Parse valid import lines into typed call records, retaining ``import_seq``."""
    parsers = {
        **dict.fromkeys(CALL_COLUMNS, empty_to_null),
        "duration_sec": parse_uint32,
    }
    return lines.filter(~violates_any(_line_rules())).select(
        *(parse(col(name)).alias(name) for name, parse in parsers.items()), "import_seq"
    )


def newest_calls(lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines by ``call_id``, keeping the highest ``import_seq``."""
    return first_per_key(parse_valid_lines(lines), ["call_id"], [desc("import_seq")])


def run_load(lines: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Overwrite the table with the latest record per call and return it; quarantine invalid lines.

    The loaded, superseded and rejected row counts must sum to the input count. Otherwise the
    load fails and readers continue to see the previous table version.
    """
    spark = lines.sparkSession
    valid_id = when(~violates_any(_line_rules()), col("call_id"))
    rejects = with_row_digest(invalid_lines(lines))
    steps = {
        "input": lines.agg(
            count("*"), count(valid_id) - count_distinct(valid_id)
        ).first,
        "invalid": lambda: overwrite_parquet(rejects, rejects_path).count(),
    }
    (input_count, superseded_count), invalid_count = run_concurrently(
        spark, steps
    ).values()

    def reconcile_counts(loaded: DataFrame) -> None:
        counts = {
            "loaded": loaded.count(),
            "superseded": superseded_count,
            "invalid": invalid_count,
        }
        if sum(counts.values()) != input_count:
            raise ReconciliationError(
                f"{counts} do not add up to {input_count} input lines"
            )
        _LOG.info("Of %d call lines: %s", input_count, counts)

    return call_table(spark, table_path).replace(
        newest_calls(lines).drop("import_seq"), reconcile_counts
    )


def run_upsert(lines: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """Upsert the import lines and return the full table with a ``merge_action`` column.

    Only existing calls whose IDs appear in the import are compared, and only new or changed calls
    are written. A small import therefore neither shuffles nor rewrites the table, and reruns are
    idempotent. Invalid lines are appended to the existing rejects.
    """
    spark = lines.sparkSession
    steps = {
        "newest": partial(materialize, newest_calls(lines), "newest-calls"),
        "rejects": partial(append_unseen, invalid_lines(lines), rejects_path),
    }
    incoming = run_concurrently(spark, steps)["newest"]

    table = call_table(spark, table_path)
    call_struct = struct(*CALL_COLUMNS)
    existing = table.read()
    matched = existing.join(incoming, "call_id", "left_semi").select(
        "call_id", call_struct.alias("stored")
    )
    merge_action = when(col("stored").isNull(), "inserted").otherwise("updated")
    changed = table.upsert(
        incoming.join(matched, "call_id", "left")
        .filter(~call_struct.eqNullSafe(col("stored")))
        .select(*CALL_COLUMNS, merge_action.alias("merge_action"))
    )
    unchanged = existing.join(changed, "call_id", "left_anti")
    return unchanged.withColumn("merge_action", lit("unchanged")).unionByName(changed)


def run_copy(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Overwrite the target with a verified plain Parquet copy of the source call table."""
    filesystem.require_disjoint_paths(spark, source_path, target_path)
    return copy_calls(read_calls(spark, source_path), target_path)


def copy_calls(calls: DataFrame, target_path: str) -> DataFrame:
    """Overwrite the target with calls from any source and return the written data.

    Raises ``ReconciliationError`` with mismatch counts if the row counts or keys differ.
    """
    copy = overwrite_parquet(calls, target_path)
    if not have_same_keys(calls, copy, "call_id"):
        counts = reconcile_keys(calls, copy, "call_id").first().asDict()
        raise ReconciliationError(f"{target_path} is not a full copy: {counts}")
    _LOG.info("Copied the calls to %s and verified their keys", target_path)
    return copy


def restore_calls(calls: DataFrame, table_path: str) -> DataFrame:
    """Overwrite the table with typed calls (e.g. a plain copy); IDs must be unique and non-null."""

    def validate_primary_key(restored: DataFrame) -> None:
        row_count, id_count = restored.agg(
            count("*"), count_distinct("call_id")
        ).first()
        if row_count != id_count:
            raise ReconciliationError(
                f"{row_count} calls have only {id_count} distinct ids"
            )

    return call_table(calls.sparkSession, table_path).replace(
        calls.to(CALL), validate_primary_key
    )
