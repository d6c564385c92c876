"""End-to-end tests for every corpus command, with Parquet input and output."""

import re
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from loanflow.cli import parse_arguments, run_command
from loanflow.errors import ConfigurationError, MissingColumnsError
from loanflow.llm import commands, tables
from tests.llm.support import generate_text
from tests.llm.test_toxicity import labelled

TEXTS = [generate_text(0, 80), generate_text(1, 80, "bb"), generate_text(0, 80)]


@pytest.fixture
def new_path(tmp_path):
    return (str(tmp_path / str(index)) for index in count()).__next__


@pytest.fixture
def table(new_path):
    def write_parquet(**columns):
        pq.write_table(pa.table(columns), path := new_path())
        return path

    return write_parquet


@pytest.fixture
def run(spark, new_path):
    def run_corpus_command(name, **options):
        options = {"output": new_path(), **options}
        args = [f"--{key.replace('_', '-')}={value}" for key, value in options.items()]
        run_command(spark, parse_arguments([name, *args], "corpus", commands.COMMANDS))
        return options["output"]

    return run_corpus_command


@pytest.fixture
def documents(table):
    return table(doc_id=[0, 1, 2], text=TEXTS, lang=["aa", "bb", None])


def column(path, name, sort_key="doc_id"):
    return pq.read_table(path).sort_by(sort_key)[name].to_pylist()


def test_toxicity_scoring_includes_unlabelled_documents(run, table):
    ids, texts, toxic = map(list, zip(*map(labelled, range(200))))
    labels = table(doc_id=ids[:150], toxic=toxic[:150])
    scores_dir = run(
        "score-toxicity", documents=table(doc_id=ids, text=texts), labels=labels
    )
    assert [score >= 0.5 for score in column(scores_dir, "score")] == toxic


def test_fills_missing_language(run, documents):
    assert column(run("identify-languages", documents=documents), "lang") == [
        "aa",
        "bb",
        "aa",
    ]


def test_dedup_commands_detect_exact_duplicate(run, documents):
    assert column(
        run("group-near-duplicates", documents=documents), "component_id"
    ) == [0, 1, 0]
    assert column(run("drop-near-duplicates", documents=documents), "lang") == [
        "aa",
        "bb",
    ]
    assert column(run("cut-repeats", documents=documents), "text") == [*TEXTS[:2], ""]
    original, other, duplicate = column(
        run("fingerprint", documents=documents), "fingerprint"
    )
    assert original == duplicate != other


def test_counts_ids_and_sequences_match_tokenizer(run, documents):
    tokenizer_path, ranks_path = map(
        tables.tokenizer_file, (tables.COUNTING_TOKENIZER, tables.BYTE_PAIR_RANKS)
    )
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        TEXTS, add_special_tokens=False
    )
    expected_ids = [encoding.ids for encoding in encodings]

    counts_dir = run("count-tokens", documents=documents, tokenizer=tokenizer_path)
    assert column(counts_dir, "n_tokens") == list(map(len, expected_ids))
    encoded = column(run("encode", documents=documents, ranks=ranks_path), "ids")
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected_ids
    packed_dir = run(
        "pack",
        documents=documents,
        tokenizer=tokenizer_path,
        window=100,
        end_id=7,
        pad_id=60_000,
    )
    token_stream = np.frombuffer(
        b"".join(column(packed_dir, "ids", "sequence_id")), "<u4"
    )
    assert token_stream[token_stream != 60_000].tolist() == [
        token for ids in expected_ids for token in (*ids, 7)
    ]
    assert max(column(packed_dir, "n_tokens", "sequence_id")) <= 100


def test_persisted_index_serves_new_queries(run, table):
    vectors = table(
        vec_id=list(range(30)), embedding=[[float(n), 1.0] for n in range(30)]
    )
    index = run("index-vectors", vectors=vectors, shard_size=16)
    queries = table(vec_id=[99], embedding=[[7.2, 1.0]])
    results_dir = run("search-vectors", index=index, queries=queries, neighbours=3)
    assert column(results_dir, "vec_id", "rank") == [7, 8, 6]


def test_archive_round_trip_preserves_pages(run, table):
    pages = table(page_id=[0, 1, 2], url=["http://example.com/"] * 3, html=TEXTS)
    assert (
        column(run("unarchive", archive=run("archive", pages=pages)), "html", "page_id")
        == TEXTS
    )


def test_rejects_existing_output_and_missing_column(run, table, documents):
    id_only_path = table(doc_id=[5])
    with pytest.raises(ConfigurationError, match="already exists"):
        run("fingerprint", documents=documents, output=id_only_path)
    assert column(id_only_path, "doc_id") == [5]
    with pytest.raises(MissingColumnsError, match="text"):
        run("drop-near-duplicates", documents=id_only_path)


def test_every_command_is_documented():
    readme = Path(commands.__file__).with_name("README.md").read_text("utf-8")
    documented_commands = re.findall(r"^\| `([\w-]+)`", readme, re.MULTILINE)
    assert documented_commands == [command.name for command in commands.COMMANDS]
