"""Run operators with every input task failing once, and report whether results match a clean run.

Usage: ``python -m tests.llm.retried_tasks WORK_DIR``. Requires a dedicated Spark session that
retries failed tasks, as a cluster does.
"""

import json
import sys

from pyspark import TaskContext

from loanflow.llm import tables
from loanflow.llm.archives.warc import Bundling, read_pages, write_archive
from loanflow.llm.dedup.repeats import remove_repeated_substrings
from loanflow.llm.dedup.simhash import near_duplicate_groups
from loanflow.llm.tokens.counting import Chunking, count_tokens
from loanflow.llm.tokens.packing import Layout, pack_documents
from loanflow.session import build_session
from loanflow.sources.workspace import materialize, new_scratch_path
from tests.llm.support import corpus, generate_text, collect_sorted_rows
from tests.support import SHORT_RUN_JVM_OPTIONS


def archived(documents):
    spark = documents.sparkSession
    pages = documents.selectExpr("doc_id AS page_id", "'' AS url", "text AS html")
    write_archive(
        pages, archive_dir := new_scratch_path(spark, "archive"), Bundling(1000, 2000)
    )
    return read_pages(spark, archive_dir)


def counted(documents):
    return count_tokens(
        documents, tables.tokenizer_file(tables.COUNTING_TOKENIZER), Chunking(400)
    )


def packed(documents):
    tokenizer_path = tables.tokenizer_file(tables.PACKING_TOKENIZER)
    return pack_documents(
        documents, tokenizer_path, Layout(window=256), range_bytes=10_000
    )


def cut(documents):
    return remove_repeated_substrings(documents).select("doc_id", "kept")


OPERATORS = {
    operator.__name__: operator
    for operator in (archived, counted, packed, cut, near_duplicate_groups)
}


def compare_with_retries(spark):
    retries = spark.sparkContext.accumulator(0)

    def fail_first_attempt(batches):
        yield from batches
        if not TaskContext.get().attemptNumber():
            raise OSError("a failure made up for the test")
        retries.add(1)

    rows = [(doc_id, generate_text(doc_id % 30, 150)) for doc_id in range(40)]
    baseline_df = materialize(corpus(spark, rows, 2).select("doc_id", "text"), "corpus")
    failing_df = baseline_df.mapInArrow(fail_first_attempt, baseline_df.schema)
    for name, operator in OPERATORS.items():
        retries.value = 0
        expected = collect_sorted_rows(operator(baseline_df))
        actual = collect_sorted_rows(operator(failing_df))
        yield name, {
            "rows": len(actual),
            "retries": retries.value,
            "is_equal": actual == expected,
        }


if __name__ == "__main__":
    settings = {
        "spark.checkpoint.dir": sys.argv[1],
        "spark.driver.extraJavaOptions": SHORT_RUN_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": "4",
    }
    with build_session("retried tasks", "local[4,2]", settings) as session:
        session.sparkContext.setLogLevel("OFF")
        print(json.dumps(dict(compare_with_retries(session))))
