import random
from collections import Counter
from math import comb, inf

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from civic_metrics.llm.binomial import clopper_pearson_upper_bound
from civic_metrics.llm.quality import (
    RULES,
    RiskLimits,
    QualityRule,
    _choose_cutoffs,
    apply_rules,
    calibrate_cutoffs,
    evaluate_documents,
)
from civic_metrics.llm.queries import quality_report
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_sample_texts,
    read_table_rows,
    with_extra_columns,
    split_words,
)

LABEL_SCHEMA = "doc_id long, quality int"
BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(start, start + 8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def extract_base_metrics(rows: dict) -> dict:
    return {
        doc_id: tuple(row[name] for name in BASE_COLUMNS)
        for doc_id, row in rows.items()
    }


@pytest.mark.parametrize(("failures", "trials"), [(0, 59), (1, 10), (7, 300)])
def test_clopper_pearson_upper_bound_is_exact(failures, trials):
    rate = clopper_pearson_upper_bound(failures, trials, 0.01)
    tail = sum(
        comb(trials, count) * rate**count * (1 - rate) ** (trials - count)
        for count in range(failures + 1)
    )
    assert tail == pytest.approx(0.01)
    assert (
        clopper_pearson_upper_bound(trials, trials, 0.01)
        == clopper_pearson_upper_bound(0, 0, 0.01)
        == 1
    )


def test_risk_guarantee_holds_across_simulated_holdouts():
    # The r-th candidate cutoff rejects 2r% of good documents. Bad documents bias selection towards the strictest cutoff.
    rule = QualityRule("any", "", "", tuple(range(10, 0, -1)))
    rng = np.random.default_rng(0)
    risks = []
    for _ in range(200):
        good_counts = rng.multinomial(400, [0.02] * 10 + [0.8])
        rows = [(True, [level], count) for level, count in enumerate(good_counts)] + [
            (False, [level], 999) for level in range(10)
        ]
        histogram = pd.DataFrame(rows, columns=["good", "rungs", "count"])
        calibration = _choose_cutoffs(histogram, [rule], RiskLimits(0.099), 0.05)
        risks.append(
            0.02 * sum(cutoff >= calibration["cutoffs"][0] for cutoff in rule.ladder)
        )
    assert np.mean(np.array(risks) > 0.099) <= 0.05
    assert np.median(risks) >= 0.06


def test_sample_report_matches_brute_force_and_rejects_low_quality_documents(
    spark, sample_dir
):
    rows = collect_by_id(quality_report(spark, sample_dir))
    assert extract_base_metrics(rows) == {
        doc_id: brute_force(text)
        for doc_id, text in read_sample_texts(sample_dir).items()
    }
    assert not any(row.kept and row.base_failed for row in rows.values())
    labelled_rows = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_table_rows(sample_dir, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled_rows
                if quality and not row.base_failed
            ]
        )
        >= 0.99
    )
    # Only the most common language in the sample has enough labels to calibrate any cutoff.
    calibrated_ids = {
        row["doc_id"]
        for row in read_table_rows(sample_dir, "documents")
        if row["lang"] == "en"
    }
    assert (
        np.mean(
            [
                row.kept
                for quality, row in labelled_rows
                if not quality and row.doc_id in calibrated_ids
            ]
        )
        <= 0.05
    )
    assert all(
        row.kept != row.base_failed
        for doc_id, row in rows.items()
        if doc_id not in calibrated_ids
    )


def test_cutoffs_are_calibrated_per_stratum(spark):
    def make_pipe_delimited_text(seed):
        return prose(seed, 30).replace(" ", " | ")

    rows = [("prose", prose(seed, 30), 1) for seed in range(200)] + [
        ("prose", make_pipe_delimited_text(seed), 0) for seed in range(20)
    ]
    rows += [("tables", make_pipe_delimited_text(seed), 1) for seed in range(200)] + [
        (None, prose(1, 30), 1),
        ("rare", make_pipe_delimited_text(1), 0),
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, text string, quality int"
    )
    edge_case_labels = spark.createDataFrame(
        [(0, 0), (1, None), (None, 1)], LABEL_SCHEMA
    )
    labels = docs.select("doc_id", "quality").union(edge_case_labels)
    cutoffs = calibrate_cutoffs(docs.union(docs), labels)
    strata = collect_by_id(cutoffs, "stratum")
    assert {name: row.n_good for name, row in strata.items()} == {
        "prose": 200,
        "tables": 200,
        None: 1,
        "rare": 0,
    }
    assert strata["prose"].risk_bound == pytest.approx(
        clopper_pearson_upper_bound(0, 200, 0.05 / 2)
    )
    assert strata[None].cutoffs == [inf] * len(RULES)
    assert sorted(collect_by_id(apply_rules(docs, cutoffs).where("NOT kept"))) == list(
        range(200, 220)
    )


def test_rare_language_is_not_calibrated_on_labels_from_other_languages(spark):
    rows = [(f"small{seed % 20}", prose(seed, 30), 1) for seed in range(600)]
    rows += [
        (lang, prose(seed, 30), 1) for lang in ("large", None) for seed in range(100)
    ]
    rows += [
        (lang, prose(seed, 30).upper(), 0)
        for lang in ("large", None, "small0")
        for seed in range(40)
    ]
    rows += [
        ("rare", prose(seed, 30).upper(), 1 if seed < 3 else None) for seed in range(50)
    ]
    rows += [("unlabelled", prose(1, 30).upper(), None)]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = spark.createDataFrame(
        rows_with_ids, "doc_id long, lang string, text string, quality int"
    )
    rejected = (
        evaluate_documents(docs, docs, ["doc_id", "lang", "quality"])
        .where("NOT kept")
        .collect()
    )
    assert Counter((row.lang, row.quality) for row in rejected) == {
        ("large", 0): 40,
        (None, 0): 40,
    }


def test_value_equal_to_cutoff_passes(spark):
    cutoffs = spark.createDataFrame(
        [("aa", [0.1])], "stratum string, cutoffs array<double>"
    )
    rows = collect_by_id(
        apply_rules(
            documents(spark, [prose(1, 20) + "##", prose(1, 20) + "###"]),
            cutoffs,
            rules=RULES[:1],
        )
    )
    assert (rows[0].kept, rows[1].kept, rows[1].failed_rules) == (
        True,
        False,
        ["symbols"],
    )


def test_filtering_on_kept_evaluates_udf_once(spark):
    cutoffs = spark.createDataFrame(
        [("aa", [0.5] * len(RULES))], "stratum string, cutoffs array<double>"
    )
    filtered_df = apply_rules(documents(spark, [prose(1, 30)]), cutoffs).where("kept")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_edge_case_rows_without_labels(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "é#\n", "\n", "\r\n"]
    repetitive_texts = [
        "".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        prose(1, 200_000),
        "a " * 4,
        "a " * 5,
        "a " * 8,
        "x" * 2_000_000,
    ]
    docs = documents(spark, texts)
    docs = docs.union(docs).withColumn("lang", lit(None))
    docs = with_extra_columns(docs, "kept", "n_words", "measures", "cutoffs", "doc")
    result = apply_rules(
        docs, calibrate_cutoffs(docs, spark.createDataFrame([], LABEL_SCHEMA))
    ).drop("text")
    rows = collect_by_id(result.distinct())
    assert result.count() == 2 * len(texts)
    assert extract_base_metrics(rows) == dict(enumerate(map(brute_force, texts)))
    assert all(
        row.kept != row.base_failed and row.cutoffs == "cutoffs"
        for row in rows.values()
    )


def test_empty_table(spark):
    docs = documents(spark, [])
    assert (
        apply_rules(
            docs, calibrate_cutoffs(docs, spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
        ).collect()
        == []
    )
