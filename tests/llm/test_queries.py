"""Tests for the jobs on the sample tables, checked against SQL or brute-force references."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import sample_dir, split_words
from tests.llm.test_passages import brute_force_repeats
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.definitions import build_query
from tillroll.llm import __main__ as command_line
from tillroll.llm import queries


@pytest.fixture(scope="module")
def texts():
    table = pq.read_table(f"{sample_dir()}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def test_near_duplicate_components_match_duckdb(spark):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir()}/documents.parquet").create_view(
        "documents"
    )

    result = queries.near_duplicate_components(spark, sample_dir())
    reference_sql = build_query("near_duplicate_components")

    assert result.columns == connection.sql(reference_sql).columns
    assert_same_rows(result, connection.sql(reference_sql).fetchall())


def test_repeated_passages_match_brute_force(spark, texts):
    expected = [
        (
            doc_id,
            num_bytes,
            num_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, num_bytes, spans, deduplicated in brute_force_repeats(texts.items())
    ]

    assert_same_rows(queries.repeated_passages(spark, sample_dir()), expected)


def test_nearest_embeddings_meet_recall_target(spark):
    table = pq.read_table(f"{sample_dir()}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    points = np.array(table["embedding"].to_pylist())
    expected = {
        (query_id, vec_id)
        for query_id, point in zip(ids[ids % 100 == 0], points[ids % 100 == 0])
        for vec_id in ids[np.argsort(np.linalg.norm(points - point, axis=1))[1:11]]
    }

    actual = collect_rows(
        queries.nearest_embeddings(spark, sample_dir()).select("query_id", "vec_id")
    )

    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


def test_cli_writes_job_output(spark, texts, target, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    monkeypatch.setattr(
        "sys.argv", ["tillroll.llm", "quality_verdicts", sample_dir(), target]
    )

    command_line.main()

    assert_same_rows(
        spark.read.parquet(target).select("doc_id"), [(doc_id,) for doc_id in texts]
    )


def test_likelihood_model_is_fitted_on_training_folds_only(spark, texts):
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    train_tokens = sum(
        len(split_words(text)) + 1
        for doc_id, text in texts.items()
        if not held_out[doc_id]
    )

    result = queries.document_likelihoods(spark, sample_dir()).filter(
        "score < 0 AND base_score < 0"
    )

    expected = [(*row, train_tokens) for row in held_out.items()]
    assert_same_rows(result.select("doc_id", "held_out", "train_tokens"), expected)
