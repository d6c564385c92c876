"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output, and all but the last preserve the input columns.
Stages accept nulls, duplicate rows, extra columns and empty tables, as documented by the
underlying operators.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, size, struct, when

from loanflow.llm.core.stages import resume_stages
from loanflow.llm.dedup.repeats import remove_repeated_substrings
from loanflow.llm.dedup.simhash import SimHashConfig, drop_near_duplicates
from loanflow.llm.filters.language import LanguageModel
from loanflow.llm.filters.toxicity import ToxicityModel
from loanflow.llm.tables import PACKING_TOKENIZER, read_table, tokenizer_file
from loanflow.llm.tokens.packing import pack_documents
from loanflow.session import build_session
from loanflow.sources.workspace import materialize, scratch

MAX_TOXICITY = 0.5
MIN_LANGUAGE_SHARE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    train_docs = read_table(spark, sf_dir, "documents")
    labels = read_table(spark, sf_dir, "labels")
    return docs.filter(
        ToxicityModel.fit(train_docs, labels).judge("text")["score"] < MAX_TOXICITY
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, or where no language covers at least half of the words.

    The model is trained on the input's ``lang`` column. If no document is labelled, all are kept.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs
    return docs.filter(model.identify("text")["score"] >= MIN_LANGUAGE_SHARE)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate with SimHash, keeping the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs, SimHashConfig(shingle_words=3, max_distance=2))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated substrings, recompute ``n_chars``, and drop documents this leaves empty."""
    input_df = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("rest")
    )
    is_unchanged = size("removed") == 0
    text = when(is_unchanged, col("text")).otherwise(col("kept").cast("string"))
    row = (
        col("rest")
        .withField("text", text)
        .withField("n_chars", length(text).cast("long"))
    )
    deduped_df = remove_repeated_substrings(
        input_df, min_length=100, whole_characters=True
    )
    return (
        deduped_df.filter(is_unchanged | (length("kept") > 0))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed training sequences, with token ids and their checksum."""
    segments = pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_stage) = STAGES
    with scratch(spark, "corpus") as store:
        for _, stage in cleaning_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run any incomplete stages, then print each stage's row count and output path."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--data", required=True, help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder that keeps every stage's result"
    )
    args = parser.parse_args()
    with build_session("corpus pipeline", args.master) as spark:
        for name, stage_dir in resume_stages(
            spark, STAGES, args.data, args.output
        ).items():
            print(name, spark.read.parquet(stage_dir).count(), stage_dir, sep="\t")


if __name__ == "__main__":
    main()
