"""End-to-end pipeline tests on synthetic documents. The toxic text and the secret are fake."""

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, random_text
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.llm.texts import get_tokenizer_path
from tillroll.runtime import create_small_dataframe


def write_tables(spark, output_dir, rows, labels):
    docs = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{output_dir}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return docs


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path, monkeypatch):
    clean = [
        *((doc_id, random_text(doc_id, 80)) for doc_id in range(40)),
        (None, random_text(1, 80)),
        (50, None),
        (51, ""),
    ]
    toxic = [
        (doc_id, f"{random_text(doc_id, 80)} nitwit nitwit nitwit")
        for doc_id in range(100, 130)
    ]
    duplicates = [
        (200, random_text(2, 80)),
        (201, random_text(3, 78)),
        (4, random_text(4, 80)),
    ]
    text_with_repeat = f"{random_text(300, 80)}<{random_text(5, 60)}>"
    text_with_secret = f"{random_text(301, 80)} password=hunter2hunter2"
    labels = [
        *((doc_id, 0) for doc_id in range(40)),
        *((doc_id, 1) for doc_id in range(100, 120)),
    ]
    docs = write_tables(
        spark,
        tmp_path,
        [*clean, *toxic, *duplicates, (300, text_with_repeat), (301, text_with_secret)],
        labels,
    )
    stage_outputs = []
    original_store = corpus_pipeline.store
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda df: stage_outputs.append(original_store(df)) or stage_outputs[-1],
    )

    chunks = collect_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "ids")
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    expected = [
        *clean,
        (300, f"{random_text(300, 80)}<>"),
        (301, f"{random_text(301, 80)} <SECRET>"),
    ]
    decoded = [(doc_id, tokenizer.decode(ids[:-1])) for doc_id, ids in chunks]
    assert_same_rows(decoded, [(doc_id, text or "") for doc_id, text in expected])
    for stage_df in stage_outputs[:-1]:
        assert stage_df.dtypes == docs.dtypes
        assert stage_df.filter(
            "n_chars IS DISTINCT FROM length(text) OR spans != 'spans'"
        ).isEmpty()


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])

    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
