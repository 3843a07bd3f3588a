import random

import pytest

from civic_metrics.llm.manifest import Manifest, write_manifest
from civic_metrics.llm.merkle_forest import TreeShape
from civic_metrics.llm.queries import manifest_audit
from civic_metrics.llm.tables import read_corpus_table
from civic_metrics.session import temporary_settings
from tests.llm.by_hand import build_expected_audit, leaf_of, build_expected_manifest
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    read_table_rows,
    with_extra_columns,
)

# Source names sort differently in byte, UTF-16 and dictionary order. Row counts are near powers of three.
SOURCE_SIZES = {
    None: 10,
    "": 1,
    "-": 2,
    "Z": 3,
    "a": 4,
    "b": 9,
    "c": 27,
    "é": 28,
    "\uffff": 82,
    "😀": 250,
}


def make_skewed_rows() -> list[dict]:
    rng = random.Random(0)
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    fields = {
        "text": EDGE_CASE_TEXTS,
        "lang": [None, "", "aa"],
        "n_chars": [None, 0, -7],
    }
    return [
        {
            "doc_id": doc_id,
            "source": source,
            **{name: rng.choice(values) for name, values in fields.items()},
        }
        for doc_id, source in zip(rng.sample(range(-2000, 2000), len(sources)), sources)
    ]


def test_sample_matches_reference_merkle_tree(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    rows = read_table_rows(sample_dir, "documents")
    assert collect_by_id(manifest_audit(docs, docs)) == build_expected_audit(rows, rows)


@pytest.mark.parametrize(("stride", "heights"), [(2, [0, 2, 4, 6]), (5, [0, 5, 10])])
def test_proofs_from_strided_levels_match_full_tree(spark, tmp_path, stride, heights):
    rows = make_skewed_rows()
    docs = with_extra_columns(
        spark.createDataFrame(rows + rows[:50], DOCUMENT_SCHEMA),
        "tree",
        "index",
        "digest",
        "proof",
    )
    # Disable AQE coalescing so that large sources span multiple range partitions.
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_manifest(docs, str(tmp_path), TreeShape(3, stride))
    assert sorted(path.name for path in (tmp_path / "sources").iterdir()) == [
        f"level-{height:02d}" for height in heights
    ]
    proofs_df = Manifest.open(spark, str(tmp_path)).prove(
        docs.select("doc_id", "index", "proof")
    )
    assert proofs_df.columns == ["doc_id", "index", "proof", "leaf", "subroot", "root"]
    proofs_df = proofs_df.where("index = 'index'").select(
        "doc_id", "leaf", "subroot", "root", "proof"
    )
    assert collect_by_id(proofs_df) == build_expected_manifest(rows, 3)


def test_only_modified_rows_fail_verification(spark, tmp_path):
    docs = documents(
        spark, [None, "a", "b", "c", "x" * 3_000_000, "same", "same", "gone"]
    )
    manifest = write_manifest(docs, str(tmp_path))
    rows = [row.asDict() for row in docs.collect()]
    changes = [
        {"text": ""},
        {"lang": None},
        {"source": "site3"},
        {"n_chars": 11},
        {"text": "x" * 2_999_999 + "y"},
    ]
    current_docs = [
        row | change
        for row, change in zip(rows, [*changes, {}, {"doc_id": 99}, {"doc_id": None}])
    ]
    current_docs = spark.createDataFrame(current_docs, DOCUMENT_SCHEMA)
    verified_by_id = {
        doc_id: row.verified
        for doc_id, row in collect_by_id(manifest.verify(current_docs)).items()
    }
    assert verified_by_id == {
        0: False,
        1: False,
        2: False,
        3: False,
        4: False,
        5: True,
        99: False,
    }
    assert sorted(manifest.missing(current_docs).collect()) == [(6,), (7,)]


def test_single_leaf_is_root(spark, tmp_path):
    docs = documents(spark, ["alone"])
    leaf = leaf_of(docs.first().asDict())
    assert write_manifest(docs, str(tmp_path)).verify(docs).collect() == [
        (0, leaf, leaf, leaf, [], leaf, True)
    ]


def test_empty_table_has_no_root(spark, tmp_path):
    manifest = write_manifest(documents(spark, []), str(tmp_path))
    assert (manifest.root, manifest.verify(documents(spark, [])).collect()) == (
        None,
        [],
    )


def test_rejects_subtree_too_large_for_one_row():
    with pytest.raises(ValueError, match="subtree"):
        TreeShape(16, 5)
