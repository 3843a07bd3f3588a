import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from civic_metrics.llm.language import identify_languages, learn_languages
from civic_metrics.llm.queries import document_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    prose,
    read_table_rows,
    with_extra_columns,
)


def make_training_df(spark, *extra_rows):
    rows = [(lang, prose(seed, 150, lang)) for lang in SYLLABLES for seed in range(6)]
    return spark.createDataFrame([*rows, *extra_rows], "lang string, text string")


def extract_char_ngrams(text: str) -> list[str]:
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    return [
        word[i : i + size]
        for word in padded
        for size in (2, 3, 4)
        for i in range(len(word) - size + 1)
    ]


def test_bloom_filters_match_exact_ngram_sets(spark):
    training_df = make_training_df(spark, ("aa", prose(9, 4, "bb")))
    counts_by_lang = defaultdict(Counter)
    for lang, text in training_df.collect():
        counts_by_lang[lang].update(extract_char_ngrams(text))
    profiles = {
        lang: {ngram: n / counts.total() for ngram, n in counts.items()}
        for lang, counts in sorted(counts_by_lang.items())
    }
    vocabs = {
        lang: {
            ngram
            for ngram, freq in profile.items()
            if all(freq >= 0.1 * other.get(ngram, 0) for other in profiles.values())
        }
        for lang, profile in profiles.items()
    }
    texts = [
        f"{prose(seed, seed, lang)} {prose(seed, 9, 'bb').upper()}"
        for lang in SYLLABLES
        for seed in range(10, 40)
    ]
    for row in identify_languages(
        documents(spark, texts), learn_languages(training_df)
    ).collect():
        scores = {
            lang: np.mean([ngram in vocab for ngram in extract_char_ngrams(row.text)])
            for lang, vocab in vocabs.items()
        }
        assert (row.lang_pred, row.score) == (
            max(scores, key=scores.get),
            pytest.approx(max(scores.values())),
        )


def test_accuracy_on_held_out_documents(spark, sample_dir):
    predicted = collect_by_id(document_languages(spark, sample_dir))
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    assert predicted.keys() == labels.keys()
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {doc_id for doc_id, row in predicted.items() if row.held_out} == held_out_ids
    assert (
        np.mean(
            [predicted[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predicted.values())


def test_handles_edge_cases(spark):
    model = learn_languages(
        make_training_df(
            spark, (None, "unlabelled"), ("aa", None), ("dd", "123"), ("aa", "")
        )
    )
    assert model.languages == ("aa", "bb", "cc")
    # The dominant language appears only in the latter part of the long text.
    long_text = prose(1, 50_000) + " " + prose(1, 300_000, "cc")
    docs = documents(
        spark, [*EDGE_CASE_TEXTS, long_text, prose(99, 8, "bb").upper(), "\u0301"]
    )
    docs = with_extra_columns(
        docs.union(docs).withColumn("lang", lit("wrong")), "score", "lang_pred", "gram"
    )
    result = identify_languages(docs, model).drop("text")
    assert result.count() == 22
    rows = collect_by_id(result.distinct())
    assert [doc_id for doc_id in sorted(rows) if rows[doc_id].lang_pred == "und"] == [
        0,
        1,
        2,
        5,
        10,
    ]
    assert (rows[0].score, rows[8].lang_pred, rows[9].lang_pred, rows[9].gram) == (
        0,
        "cc",
        "bb",
        "gram",
    )


def test_ties_resolve_to_first_language_with_multibyte_mask(spark):
    rows = [(f"l{i:02}", chr(0x3B1 + min(i, 10)) * 5) for i in range(12)]
    model = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    predicted = collect_by_id(
        identify_languages(documents(spark, [text for _, text in rows]), model)
    )
    assert [predicted[i].lang_pred for i in range(12)] == [
        lang for lang, _ in rows[:11]
    ] + ["l10"]


def test_scores_correct_for_false_positives_in_overloaded_filters(spark):
    model = learn_languages(make_training_df(spark), slots=2048)
    assert model.false_positive_rates.min() > 0.2
    unseen_lang_text = " ".join(chr(0x4E00 + i) + chr(0x5E00 + i) for i in range(2000))
    rows = collect_by_id(
        identify_languages(
            documents(spark, [unseen_lang_text, prose(50, 200, "bb")]), model
        )
    )
    assert rows[0].score < 0.05
    assert rows[1].lang_pred == "bb" and rows[1].score > 0.9


def test_empty_tables(spark):
    model = learn_languages(documents(spark, []))
    assert identify_languages(documents(spark, []), model).collect() == []
    assert (
        identify_languages(documents(spark, ["some words"]), model).first().lang_pred
        == "und"
    )
