"""Queries that run the corpus operators on a data directory, reducing large outputs to digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    shiftright,
    size,
    zeroifnull,
)

from loanflow.llm import tables
from loanflow.llm.archives.warc import read_records, write_archive
from loanflow.llm.dedup.repeats import remove_repeated_substrings
from loanflow.llm.dedup.simhash import near_duplicate_groups
from loanflow.llm.filters.language import LanguageModel
from loanflow.llm.filters.toxicity import ToxicityModel
from loanflow.llm.search.neighbours import build_index, nearest_neighbours
from loanflow.llm.tables import read_table, tokenizer_file
from loanflow.llm.tokens.byte_pairs import BytePairCodec
from loanflow.llm.tokens.counting import count_tokens
from loanflow.llm.tokens.packing import pack_documents
from loanflow.sources.workspace import new_scratch_path

CONTEXT_TOKENS = 1024


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each chunk."""
    documents = read_table(spark, data_dir, "documents")
    chunks = pack_documents(documents, tokenizer_file(tables.PACKING_TOKENIZER))
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 1,024-token context."""
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(documents, tokenizer_file(tables.COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % 100 == 0)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _fold(5) == 0
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return documents.select("doc_id", model.judge("text").alias("verdict")).select(
        "doc_id",
        held_out.alias("held_out"),
        "verdict.score",
        (col("verdict.score") >= 0.5).cast("int").alias("predicted"),
        size("verdict.passages").alias("n_passages"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 100-byte substrings and return removal statistics per document."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = zeroifnull(octet_length("text")).cast("long")
    return remove_repeated_substrings(documents).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with byte-level BPE, returning token counts and digests."""
    documents = read_table(spark, data_dir, "documents")
    codec = BytePairCodec.for_corpus(documents, tokenizer_file(tables.BYTE_PAIR_RANKS))
    return codec.round_trip(documents).select(
        "doc_id",
        shiftright(octet_length("ids"), 2).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to a WARC archive and read back each page's record."""
    archive_dir = new_scratch_path(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_records(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _fold(3) == 1
    model = LanguageModel.fit(documents.filter(~held_out))
    return documents.select("doc_id", model.identify("text").alias("verdict")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("verdict.lang").alias("lang_pred"),
        "verdict.score",
        size("verdict.spans").alias("n_spans"),
    )


def _fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds
