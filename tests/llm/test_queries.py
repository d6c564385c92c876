"""Test the output columns and accuracy of the corpus queries on the sample data."""

import zlib

import numpy as np
import pandas as pd
import pytest

from loanflow.llm import queries


def sample(sample_dir, table_name):
    return pd.read_parquet(f"{sample_dir}/{table_name}.parquet")


def assign_folds(doc_ids, num_folds):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize(
    "query, columns",
    [
        (
            queries.packed_sequences,
            "start length ids_crc32 doc_tokens sequence_id offset",
        ),
        (queries.token_counts, "n_bytes n_tokens over_limit"),
        (queries.near_duplicates, "fingerprint component_id"),
        (queries.repeated_passages, "n_bytes n_removed n_spans kept_sha256"),
        (queries.byte_pair_round_trip, "n_tokens ids_sha256 decoded_sha256"),
        (
            queries.web_archive_round_trip,
            "payload_bytes payload_digest record_type refers_to",
        ),
    ],
)
def test_query_returns_expected_columns_and_all_input_keys(
    spark, sample_dir, query, columns
):
    result = query(spark, sample_dir).toPandas()
    key_column, *value_columns = result.columns
    table_name = {"doc_id": "documents", "page_id": "pages"}[key_column]
    assert value_columns == columns.split()
    assert set(result[key_column]) == set(sample(sample_dir, table_name)[key_column])


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, sample_dir
):
    result = queries.toxicity_scores(spark, sample_dir).toPandas()
    assert result.held_out.equals(assign_folds(result.doc_id, 5) == 0)
    held_out = result[result.held_out].merge(sample(sample_dir, "labels"))
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.8
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.02


def test_language_detection_accuracy_on_held_out_documents(spark, sample_dir):
    result = queries.document_languages(spark, sample_dir).toPandas()
    assert result.held_out.equals(assign_folds(result.doc_id, 3) == 1)
    held_out = result[result.held_out].merge(sample(sample_dir, "documents"))
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98


def test_nearest_embeddings_recall_at_10(spark, sample_dir):
    vectors = sample(sample_dir, "embeddings").set_index("vec_id").embedding
    result = queries.nearest_embeddings(spark, sample_dir).toPandas()
    recalls = []
    for query_id, neighbors in result.groupby("query_id"):
        candidates = vectors.drop(query_id)
        distances = np.linalg.norm(np.stack(candidates) - vectors[query_id], axis=1)
        recalls.append(
            candidates.index[distances.argsort()[:10]].isin(neighbors.vec_id).mean()
        )
    assert len(recalls) == (vectors.index % 100 == 0).sum()
    assert np.mean(recalls) >= 0.95
