"""Flatten messages to one row per document. Supports batch and streaming, without a shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, posexplode_outer

from loanflow.plans.messages.codec import FIELD_PATHS, parse_messages
from loanflow.schemas import FLAT_MESSAGE, LOG_POSITION

FLAT_COLUMNS = tuple(FLAT_MESSAGE.names)
DOCUMENT_POSITION = (*LOG_POSITION, "document_no")


def flatten_messages(
    log: DataFrame, columns: Sequence[str] = FLAT_COLUMNS
) -> DataFrame:
    """Explode each message into one row per document, dropping messages without documents.

    ``columns`` may also include ``document_no`` and columns of ``log``. Selecting fewer columns
    reduces parsing cost.
    """
    return _explode_documents(log, columns, posexplode)


def flatten_lossless(log: DataFrame) -> DataFrame:
    """Flatten messages with their log position; those without documents get ``document_no`` 0."""
    columns = (*DOCUMENT_POSITION, "is_readable", *FLAT_COLUMNS)
    return _explode_documents(log, columns, posexplode_outer)


def _explode_documents(
    log: DataFrame, columns: Sequence[str], explode_fn: Callable[[str], Column]
) -> DataFrame:
    fields = [name for name in columns if name in FIELD_PATHS]
    return (
        parse_messages(log, *fields, "documents")
        .select("*", explode_fn("documents").alias("place", "entry"))
        .withColumn("document_no", coalesce(col("place") + 1, lit(0)))
        .withColumns(
            {f"document_{field}": col("entry")[field] for field in ("type", "status")}
        )
        .select(*columns)
    )
