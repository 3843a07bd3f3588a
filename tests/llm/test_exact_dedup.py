import re
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql.functions import length, lit

from civic_metrics.llm.exact_dedup import (
    aggregate_duplicates,
    drop_exact_duplicates,
    exact_duplicate_groups,
    sha256,
)
from civic_metrics.llm.queries import exact_duplicates
from civic_metrics.statements import load_statement
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_extra_columns,
)


def brute_force_exact_dedup(texts: list) -> dict:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (doc_id, ids[0], len(ids), doc_id == ids[0])
        for ids in groups.values()
        for doc_id in ids
    }


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(load_statement("exact_duplicates"))
        actual = exact_duplicates(spark, sample_dir)
        assert (actual.columns, sorted(actual.collect())) == (
            expected.columns,
            sorted(expected.fetchall()),
        )


@pytest.mark.parametrize(
    "digest", [sha256, lambda content: length(content) % 2], ids=["sha256", "colliding"]
)
def test_handles_edge_cases_skew_and_hash_collisions(spark, digest):
    long_text = prose(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a b",
        "a  b",
        "a\tb",
        "a \n b",
        "a\v\f\rb",
        " a b",
        "a b\n",
        "A b",
        "a\xa0b",
        "ab",
    ]
    texts += [
        long_text,
        long_text.replace("\n", "  "),
        long_text + "!",
        *["hot text", "hot\ntext", None] * 1000,
    ]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id < 12")).union(
        docs.where("doc_id = 9").withColumn("doc_id", lit(None))
    )
    docs = with_extra_columns(docs, "content", "digest", "salt", "kept")
    assert collect_by_id(
        exact_duplicate_groups(docs, digest=digest, salts=3).drop("digest")
    ) == brute_force_exact_dedup(texts)


def test_keeps_first_occurrence_unchanged(spark):
    docs = with_extra_columns(
        documents(spark, ["A\n b", "a b", "A b", None, ""]), "doc", "kept"
    )
    assert sorted(drop_exact_duplicates(docs).collect()) == [
        docs.collect()[i] for i in (0, 1, 3)
    ]


def test_aggregates_before_shuffle_and_groups_by_content_in_all_stages(spark):
    df = spark.range(900, numPartitions=6).selectExpr(
        "id AS doc_id", "id % 1 AS digest", "string(id % 2) AS content"
    )
    groups_df = aggregate_duplicates(df, salts=3)
    plan = groups_df._jdf.queryExecution().executedPlan().toString()
    stages = re.findall(r"Exchange|keys=\[[^]]*]", re.sub(r"#\d+L?", "", plan))[::-1]
    salted_keys = "keys=[digest, salt, content]"
    unsalted_keys = "keys=[digest, content]"
    assert stages == [
        salted_keys,
        "Exchange",
        salted_keys,
        unsalted_keys,
        "Exchange",
        unsalted_keys,
    ]
    assert sorted(groups_df.collect()) == [(0, "0", 0, 450), (0, "1", 1, 450)]


def test_empty_table(spark):
    assert exact_duplicate_groups(documents(spark, [])).collect() == []
