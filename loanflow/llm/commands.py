"""CLI commands that run the corpus operators on Parquet input and write to a new directory."""

from argparse import Namespace
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from loanflow.cli.arguments import (
    CommandGroup,
    Handler,
    Option,
    input_path,
    option,
    output_path,
)
from loanflow.errors import ConfigurationError
from loanflow.llm.archives.warc import read_pages, write_archive
from loanflow.llm.dedup.multiset_hash import fingerprint
from loanflow.llm.dedup.repeats import remove_repeated_substrings
from loanflow.llm.dedup.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from loanflow.llm.filters import language, toxicity
from loanflow.llm.search.neighbours import (
    SEARCH_BEAM_WIDTH,
    SHARD_SIZE,
    build_index,
    nearest_neighbours,
)
from loanflow.llm.tokens.byte_pairs import BytePairCodec
from loanflow.llm.tokens.counting import count_tokens
from loanflow.llm.tokens.packing import Layout, assemble_sequences, pack_documents
from loanflow.sources import filesystem
from loanflow.sources.files import read_parquet, select_required

COMMANDS = CommandGroup()


def _int_option(name: str, help_text: str, default: int) -> Option:
    return option(name, f"{help_text} (default: {default})", type=int, default=default)


_DOCUMENTS_OPTION = input_path("--documents", "table with doc_id and text")
_TOKENIZER_OPTION = input_path("--tokenizer", "JSON file of the tokenizers library")
_SIMHASH_OPTIONS = (
    _int_option("--shingle-words", "words per shingle", SimHashConfig.shingle_words),
    _int_option(
        "--max-distance",
        "most bits in which linked texts differ",
        SimHashConfig.max_distance,
    ),
)
_TEXT_COLUMNS = ("doc_id", "text")
_VECTOR_COLUMNS = ("vec_id", "embedding")


def _register_command(name: str, *options: Option) -> Callable[[Handler], Handler]:
    """Register a command that takes an ``--output`` path and fails fast if it already exists."""

    def decorator(handler: Handler) -> Handler:
        @wraps(handler)
        def wrapper(spark: SparkSession, args: Namespace) -> None:
            if filesystem.exists(spark, args.output):
                raise ConfigurationError(f"the output {args.output} already exists")
            handler(spark, args)

        output_option = output_path(
            "--output", "folder for the result; it must not exist"
        )
        return COMMANDS.add(name, *options, output_option)(wrapper)

    return decorator


def _read_documents(
    spark: SparkSession, args: Namespace, *extra_columns: str
) -> DataFrame:
    return read_parquet(spark, args.documents, [*_TEXT_COLUMNS, *extra_columns])


@_register_command(
    "score-toxicity",
    _DOCUMENTS_OPTION,
    input_path(
        "--labels", "table with doc_id and toxic, 0 or 1, for some of the documents"
    ),
    _int_option(
        "--max-examples", "most documents to learn from", toxicity.MAX_EXAMPLES
    ),
)
def _score_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Score every document for toxicity and list its toxic passages."""
    documents = _read_documents(spark, args)
    labels = read_parquet(spark, args.labels, ["doc_id", "toxic"])
    model = toxicity.ToxicityModel.fit(documents, labels, args.max_examples)
    predictions = documents.select("doc_id", model.judge("text").alias("verdict"))
    predictions.select("doc_id", "verdict.*").write.parquet(args.output)


@_register_command(
    "identify-languages",
    input_path("--documents", "table with doc_id, text and, where it is known, lang"),
    _int_option(
        "--max-examples", "most documents to learn from", language.MAX_EXAMPLES
    ),
)
def _identify_languages(spark: SparkSession, args: Namespace) -> None:
    """Detect every document's primary language and where the language changes."""
    documents = _read_documents(spark, args, "lang")
    model = language.LanguageModel.fit(documents, args.max_examples)
    predictions = documents.select("doc_id", model.identify("text").alias("verdict"))
    predictions.select("doc_id", "verdict.*").write.parquet(args.output)


@_register_command("group-near-duplicates", _DOCUMENTS_OPTION, *_SIMHASH_OPTIONS)
def _group_near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Label every document with the smallest ID in its near-duplicate group."""
    config = SimHashConfig(args.shingle_words, args.max_distance)
    near_duplicate_groups(_read_documents(spark, args), config).write.parquet(
        args.output
    )


@_register_command("drop-near-duplicates", _DOCUMENTS_OPTION, *_SIMHASH_OPTIONS)
def _drop_near_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Keep one document per near-duplicate group, preserving all columns."""
    documents = spark.read.parquet(args.documents)
    select_required(documents, _TEXT_COLUMNS, args.documents)
    config = SimHashConfig(args.shingle_words, args.max_distance)
    drop_near_duplicates(documents, config).write.parquet(args.output)


@_register_command(
    "cut-repeats",
    _DOCUMENTS_OPTION,
    _int_option("--min-length", "fewest bytes of a repeat", 100),
)
def _remove_repeated_substrings(spark: SparkSession, args: Namespace) -> None:
    """Remove substrings that already occur earlier in the corpus."""
    deduped = remove_repeated_substrings(
        _read_documents(spark, args), args.min_length, whole_characters=True
    )
    text = col("kept").cast("string").alias("text")
    deduped.select("doc_id", text, "removed").write.parquet(args.output)


@_register_command("fingerprint", _DOCUMENTS_OPTION)
def _fingerprint(spark: SparkSession, args: Namespace) -> None:
    """Compute an order-independent fingerprint of every document's paragraphs."""
    fingerprint_col = fingerprint("text").alias("fingerprint")
    _read_documents(spark, args).select("doc_id", fingerprint_col).write.parquet(
        args.output
    )


@_register_command("count-tokens", _DOCUMENTS_OPTION, _TOKENIZER_OPTION)
def _count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Count every document's bytes and tokens."""
    count_tokens(_read_documents(spark, args), args.tokenizer).write.parquet(
        args.output
    )


@_register_command(
    "encode",
    _DOCUMENTS_OPTION,
    input_path("--ranks", ".tiktoken file with the merges' ranks"),
)
def _encode(spark: SparkSession, args: Namespace) -> None:
    """Encode every document with byte-level BPE."""
    documents = _read_documents(spark, args)
    codec = BytePairCodec.for_corpus(documents, args.ranks)
    documents.select("doc_id", codec.encode("text").alias("ids")).write.parquet(
        args.output
    )


@_register_command(
    "pack",
    _DOCUMENTS_OPTION,
    _TOKENIZER_OPTION,
    _int_option("--window", "tokens per sequence", Layout.window),
    _int_option("--end-id", "id that closes a document", Layout.end_id),
    _int_option("--pad-id", "id that fills a sequence", 0),
)
def _pack(spark: SparkSession, args: Namespace) -> None:
    """Pack documents into padded training sequences in ID order."""
    segments = pack_documents(
        _read_documents(spark, args), args.tokenizer, Layout(args.window, args.end_id)
    )
    assemble_sequences(segments, args.window, args.pad_id).write.parquet(args.output)


@_register_command(
    "index-vectors",
    input_path("--vectors", "table with vec_id and embedding"),
    _int_option("--shard-size", "vectors per graph", SHARD_SIZE),
)
def _index_vectors(spark: SparkSession, args: Namespace) -> None:
    """Build a graph index over all vectors."""
    vectors = read_parquet(spark, args.vectors, _VECTOR_COLUMNS)
    build_index(vectors, args.shard_size).write.parquet(args.output)


@_register_command(
    "search-vectors",
    input_path("--index", "result of index-vectors"),
    input_path("--queries", "table with vec_id and embedding"),
    _int_option("--neighbours", "vectors to find per query", 10),
    _int_option(
        "--beam",
        "vectors that a search keeps in view; more recall more",
        SEARCH_BEAM_WIDTH,
    ),
)
def _search_vectors(spark: SparkSession, args: Namespace) -> None:
    """Find each query's nearest neighbours in an index, excluding the query's own ID."""
    index = read_parquet(spark, args.index, ["dimension", "shard", "graph"])
    queries = read_parquet(spark, args.queries, _VECTOR_COLUMNS)
    nearest_neighbours(index, queries, args.neighbours, args.beam).write.parquet(
        args.output
    )


@_register_command("archive", input_path("--pages", "table with page_id, url and html"))
def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write pages to a web archive, deduplicating payloads."""
    write_archive(
        read_parquet(spark, args.pages, ["page_id", "url", "html"]), args.output
    )


@_register_command("unarchive", input_path("--archive", "result of archive"))
def _unarchive(spark: SparkSession, args: Namespace) -> None:
    """Restore all pages from a web archive."""
    read_pages(spark, args.archive).write.parquet(args.output)
