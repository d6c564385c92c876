"""Each corpus pipeline stage removes exactly the test documents seeded for it."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from loanflow.sources.workspace import materialize
from tests.llm.support import SCHEMA, corpus, generate_text
from tests.llm.test_toxicity import labelled

PASSAGE = generate_text("passage", 80, "cc")
OWN = generate_text("own", 200, "cc")
MIXED_LANGUAGE_TEXT = " ".join(
    generate_text("babel", 100, lang) for lang in ("aa", "bb", "cc")
)


def write_folder(data_dir, rows, labels):
    documents = pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )
    label_table = pa.Table.from_pylist(
        labels, pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    )
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(label_table, data_dir / "labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the input DataFrame followed by the output of each stage."""
    examples = list(map(labelled, range(200)))
    rows = [(doc_id, text, "aa") for doc_id, text, _ in examples]
    rows += [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["bb", "cc"] * 20, 200)
    ]
    rows += [(300, None, None), (301, "1 + 1", "aa"), (302, MIXED_LANGUAGE_TEXT, None)]
    rows += [(None, generate_text(0, 50), None)]
    rows += [(400, rows[1][1], "aa"), (401, rows[2][1].upper(), "aa"), rows[3]]
    rows += [
        (500, f"{generate_text('first', 200, 'cc')}({PASSAGE})", "cc"),
        (501, OWN + PASSAGE, "cc"),
    ]
    rows += [(502, PASSAGE, "cc")]
    labels = [{"doc_id": doc_id, "toxic": toxic} for doc_id, _, toxic in examples[:150]]
    data_dir = write_folder(tmp_path_factory.mktemp("corpus"), rows, labels)

    results = [corpus(spark, rows).withColumn("n_chars", length("text").cast("long"))]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    return results


def get_dropped_ids(outputs, stage_index):
    before_df, after_df = (
        df.select("doc_id") for df in outputs[stage_index : stage_index + 2]
    )
    return sorted(doc_id for (doc_id,) in before_df.exceptAll(after_df).collect())


def test_drops_toxic_documents(outputs):
    assert get_dropped_ids(outputs, 0) == list(range(0, 200, 5))


def test_drops_documents_without_dominant_language(outputs):
    assert get_dropped_ids(outputs, 1) == [300, 301, 302]


def test_drops_later_copies_and_duplicate_rows(outputs):
    assert get_dropped_ids(outputs, 2) == [3, 400, 401]


def test_removes_repeated_passage_from_later_documents(outputs):
    assert get_dropped_ids(outputs, 3) == [502]
    changed_df = outputs[4].exceptAll(outputs[3]).select("doc_id", "text", "n_chars")
    assert list(map(tuple, changed_df.collect())) == [(501, OWN, len(OWN))]


def test_preserves_schema_and_packs_all_remaining_documents(outputs):
    assert all(df.dtypes == outputs[0].dtypes for df in outputs[1:5])
    remaining_ids, packed_ids = (
        {row.doc_id for row in df.collect()} for df in outputs[4:]
    )
    assert packed_ids == remaining_ids


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_folder(tmp_path, [], [])).collect() == []
