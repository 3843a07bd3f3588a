import pytest

import corpus_pipeline
from civic_metrics.storage import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    prose,
    with_extra_columns,
    write_corpus,
)

# Fake credential for testing redaction.
TOKEN = "9f3b7c1e5a2d8f4c6b0e7a1d"


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    passage = prose(1000, 80)
    clean_texts = [prose(seed, 200) for seed in range(100)] + [
        f"{prose(1001, 150)}\n{passage}",
        prose(1002, 100_000),
    ]
    low_quality_texts = [
        prose(seed, 60).replace(" ", "### ") for seed in range(2000, 2010)
    ]
    duplicate_texts = [
        clean_texts[0],
        clean_texts[1].upper(),
        clean_texts[2] + " One more sentence.",
    ]
    edits = {
        f"{prose(1003, 150)}\n{passage}": f"{prose(1003, 150)}\n",
        f"{prose(1004, 50)} token={TOKEN} end.": f"{prose(1004, 50)} token=[SECRET] end.",
    }
    texts = [
        *clean_texts,
        *edits,
        *low_quality_texts,
        *duplicate_texts,
        *EDGE_CASE_TEXTS,
    ]
    labels = [(doc_id, 1) for doc_id in range(90)] + [
        (texts.index(text), 0) for text in low_quality_texts[:5]
    ]
    corpus_dir = write_corpus(tmp_path, texts, labels)

    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    null_id_df = spark.createDataFrame(
        [(None, prose(1005, 50), None, None, None)], docs.schema
    )
    docs = input_df = with_extra_columns(
        docs.union(docs).union(null_id_df), "kept", "original", "removed", "doc", "a.b"
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir), "stage")
        assert docs.dtypes == input_df.dtypes
    rows = collect_by_id(docs)
    assert {doc_id: row.text for doc_id, row in rows.items()} == dict(
        enumerate([*clean_texts, *edits.values()])
    )
    assert all(
        (row.n_chars, row.kept, row.removed) == (len(row.text), "kept", "removed")
        for row in rows.values()
    )

    chunks = corpus_pipeline.pack_sequences(spark, docs, corpus_dir).collect()
    assert {chunk.doc_id for chunk in chunks} == rows.keys()
    assert sorted(corpus_pipeline.run(spark, corpus_dir).collect()) == sorted(chunks)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_empty_or_fully_filtered_corpus_returns_no_rows(spark, tmp_path, texts):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, texts)).collect() == []
