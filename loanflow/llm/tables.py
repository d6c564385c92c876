"""Helpers for reading corpus tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

from loanflow.errors import ConfigurationError
from loanflow.sources.tables import table_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"

_TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full Parquet table, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get(_TOKENIZER_DIR_ENV_VAR)):
        raise ConfigurationError(
            f"set {_TOKENIZER_DIR_ENV_VAR} to the folder of {name}"
        )
    return os.path.join(folder, name)
