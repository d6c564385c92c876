"""Streaming ingestion of delivered CSV files into the cleaned layer."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from loanflow.operators.projection import select_once
from loanflow.plans.applications.cleaning import clean_applications
from loanflow.plans.deliveries.reading import filter_accepted_lines, read_files, refused
from loanflow.schemas import APPLICATION_COLUMNS, CLEANED_APPLICATION
from loanflow.streaming.job import StreamJob

_REJECTION_SCHEMA = "refusal STRUCT<delivered_at: TIMESTAMP, missing_columns: STRING>, is_refused BOOLEAN"


class IngestDeliveries(StreamJob):
    """Append each new file's typed rows to the cleaned layer, or record its rejection.

    Both outputs come from a single read and share one directory, partitioned by ``is_refused``.
    """

    def writers(self, files_df: DataFrame) -> Mapping[str, DataStreamWriter]:
        # Fusing field splitting with the casts would generate a method too large to JIT-compile.
        columns = ("file_name", *APPLICATION_COLUMNS, "refusal", "is_refused")
        cleaned_df = clean_applications(select_once(read_files(files_df), *columns))
        return {"cleaned": self._append_to("cleaned", cleaned_df, "is_refused")}

    def read(self) -> DataFrame:
        return filter_accepted_lines(self._stored())

    def read_refused(self) -> DataFrame:
        """Return the rejected files and the columns missing from their headers."""
        return refused(self._stored())

    def _stored(self) -> DataFrame:
        schema = f"file_name STRING, {CLEANED_APPLICATION.toDDL()}, {_REJECTION_SCHEMA}"
        return self._appended("cleaned", schema)
