"""Quality rules with cutoffs calibrated on labelled documents to bound the false rejection rate per stratum.

Each rule has fixed candidate cutoffs, ordered from loose to strict, so the labels are a pure holdout set. Each stratum
tests these strictness levels in order, for all rules jointly, using an exact binomial bound on the false rejection
rate. Fixed-sequence testing needs no correction across levels, and a Bonferroni correction covers the strata. Looser
cutoffs reject a subset, so each rule can then be relaxed to its lowest-cost cutoff without weakening the guarantee.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    greatest,
    length,
    lit,
    size,
    struct,
    when,
)

from civic_metrics.llm.binomial import clopper_pearson_upper_bound
from civic_metrics.llm.frames import broadcast_if_small, extend_struct, steps
from civic_metrics.llm.text_measures import MEASURES, measure_text
from civic_metrics.operators.columns import compute_once
from civic_metrics.storage import materialize

# Thresholds for the base rules, which need no labels.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text when the ratio of its measures `part` / `whole` exceeds the cutoff chosen from `ladder`."""

    name: str
    part: str
    whole: str
    ladder: tuple[float, ...]

    def value(self, measures: Column) -> Column:
        return measures[self.part] / greatest(measures[self.whole], lit(1))


RULES = (
    QualityRule(
        "symbols", "n_symbols", "n_words", (1.0, 0.4, 0.25, 0.15, 0.1, 0.07, 0.05, 0.03)
    ),
    QualityRule(
        "duplicate_lines",
        "n_dup_lines",
        "n_lines",
        (0.9, 0.75, 0.6, 0.45, 0.4, 0.35, 0.3, 0.25),
    ),
    QualityRule(
        "duplicate_words",
        "n_dup_words",
        "n_words",
        (0.99, 0.97, 0.95, 0.93, 0.9, 0.87, 0.84, 0.8),
    ),
    QualityRule(
        "capitals",
        "n_capitals",
        "word_chars",
        (0.8, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2),
    ),
    QualityRule(
        "non_letters",
        "n_non_letters",
        "word_chars",
        (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3),
    ),
    QualityRule(
        "long_words",
        "word_chars",
        "n_words",
        (200.0, 100.0, 50.0, 30.0, 20.0, 15.0, 12.0, 10.0),
    ),
)


@dataclass(frozen=True)
class RiskLimits:
    """Limits the cutoffs' false rejection rate to `false_rejection` in all strata, with probability `confidence`.

    The rate covers good documents that pass the base rules, and assumes the labelled documents are a random sample.
    Within that limit, `rejection_cost` is the cost of rejecting a good document relative to keeping a bad one.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    rejection_cost: float = 5.0

    def __post_init__(self):
        if not (0 < self.false_rejection < 1 and 0 < self.confidence < 1):
            raise ValueError("false_rejection and confidence must lie between 0 and 1.")

    @property
    def fewest_labels(self) -> float:
        """The minimum number of good labels needed to certify the bound, even with zero false rejections."""
        return math.log(1 - self.confidence) / math.log(1 - self.false_rejection)


def calibrate_cutoffs(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    limits: RiskLimits = RiskLimits(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Calibrate cutoffs on all `labels`, where `quality` is 1 for a good `doc_id` and 0 for a bad one.

    Returns a materialized row per labelled `stratum`, including null, with `n_good`, the `risk_bound` certified by its
    labels, and `cutoffs` (one per rule, infinite if the rule is disabled). All rules are disabled in strata with too
    few labels to certify the bound. Null labels are ignored, documents with conflicting labels count as good, and
    duplicate rows count once.
    """
    with steps(docs.sparkSession, "measures") as save:
        return _calibrate(
            save(_with_measures(docs, stratum_col, ["doc_id"])), labels, limits, rules
        )


def apply_rules(
    docs: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Evaluate each row's full `text` against the base rules and its stratum's `cutoffs`, if any.

    Adds or replaces the text measures, `base_failed`, `failed_rules` (rule names) and `kept` (true if nothing failed).
    Null or empty text has no words and fails the base rules. A value equal to its cutoff passes, and duplicate rows
    are preserved.
    """
    return _apply_cutoffs(_with_measures(docs, stratum_col, ["*"]), cutoffs, rules)


def evaluate_documents(
    docs: DataFrame,
    labels: DataFrame,
    columns: Sequence[str] = ("doc_id",),
    stratum_col: str = "lang",
    limits: RiskLimits = RiskLimits(),
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Combine `calibrate_cutoffs` and `apply_rules`, measuring each text once and storing only `columns` of `docs`."""
    measured_docs = materialize(_with_measures(docs, stratum_col, columns), "measures")
    return _apply_cutoffs(
        measured_docs, _calibrate(measured_docs, labels, limits, rules), rules
    )


def _with_measures(
    docs: DataFrame, stratum_col: str, columns: Sequence[str]
) -> DataFrame:
    packed_docs = docs.select(
        struct(*columns).alias("doc"),
        col(stratum_col).cast("string").alias("stratum"),
        "text",
    )
    return compute_once(packed_docs, measures=measure_text("text")).drop("text")


def _calibrate(
    measured_docs: DataFrame,
    labels: DataFrame,
    limits: RiskLimits,
    rules: Sequence[QualityRule],
) -> DataFrame:
    measures = col("measures")
    levels_passed = array(
        *[
            sum((rule.value(measures) <= cutoff).cast("int") for cutoff in rule.ladder)
            for rule in rules
        ]
    )
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg((F.max("quality") > 0).alias("good"))
    )
    doc_levels = measured_docs.where(~_fails_base_rules(measures)).select(
        "doc.doc_id", "stratum", levels_passed.alias("rungs")
    )
    with steps(measured_docs.sparkSession, "calibration") as save:
        # Rows per stratum are bounded by the number of level combinations, however many documents are labelled.
        level_counts = save(
            doc_levels.join(doc_labels, "doc_id")
            .distinct()
            .groupBy("stratum", "good", "rungs")
            .count()
        )
        good_counts = (
            level_counts.where("good")
            .groupBy("stratum")
            .agg(F.sum("count").alias("n_good"))
        )
        # Strata too small to certify cannot be falsely certified, so exclude them from the correction (Tarone, 1990).
        significance = (1 - limits.confidence) / max(
            good_counts.where(col("n_good") >= limits.fewest_labels).count(), 1
        )

        def calibrate_stratum(key: tuple, stratum_counts: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame(
                [
                    {
                        "stratum": key[0],
                        **_choose_cutoffs(stratum_counts, rules, limits, significance),
                    }
                ]
            )

        schema = "stratum string, n_good long, risk_bound double, cutoffs array<double>"
        return materialize(
            level_counts.groupBy("stratum").applyInPandas(calibrate_stratum, schema),
            "cutoffs",
        )


def _apply_cutoffs(
    measured_docs: DataFrame, cutoffs: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    stratum_cutoffs = cutoffs.select(col("stratum").alias("calibrated"), "cutoffs")
    stratum_cutoffs = broadcast_if_small(
        stratum_cutoffs, length("calibrated") + 8 * len(rules)
    )
    measures = col("measures")
    failures = [
        when(rule.value(measures) > col("cutoffs")[i], rule.name)
        for i, rule in enumerate(rules)
    ]
    failed_rules = array_compact(array(*failures))
    return extend_struct(
        measured_docs.join(
            stratum_cutoffs, col("stratum").eqNullSafe(col("calibrated")), "left"
        ),
        "doc",
        **{name: measures[name] for name in MEASURES},
        base_failed=_fails_base_rules(measures),
        failed_rules=failed_rules,
        kept=~_fails_base_rules(measures) & (size(failed_rules) == 0),
    )


def _fails_base_rules(measures: Column) -> Column:
    n_words = measures["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * measures["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def _choose_cutoffs(
    level_counts: pd.DataFrame,
    rules: Sequence[QualityRule],
    limits: RiskLimits,
    significance: float,
) -> dict:
    """Choose a stratum's cutoffs from its document counts by label and `rungs`, the number of cutoffs passed per rule."""
    levels_passed = np.stack(level_counts["rungs"])
    is_good = level_counts["good"].to_numpy()
    counts = level_counts["count"].to_numpy()
    max_levels = np.array([len(rule.ladder) for rule in rules])
    n_good = int(counts[is_good].sum())

    def count_rejected(levels: np.ndarray, mask: np.ndarray) -> int:
        return int(counts[mask & (levels_passed < levels).any(axis=1)].sum())

    chosen_levels, risk_bound = np.zeros_like(max_levels), 0.0
    for level in range(1, max_levels.max() + 1):
        candidate_levels = np.minimum(max_levels, level)
        bound = clopper_pearson_upper_bound(
            count_rejected(candidate_levels, is_good), n_good, significance
        )
        if bound > limits.false_rejection:
            break
        chosen_levels, risk_bound = candidate_levels, bound

    for rule_index in range(len(rules)):
        candidates = [
            np.where(np.arange(len(rules)) == rule_index, level, chosen_levels)
            for level in range(chosen_levels[rule_index] + 1)
        ]
        costs = np.array(
            [
                limits.rejection_cost * count_rejected(levels, is_good)
                - count_rejected(levels, ~is_good)
                for levels in candidates
            ]
        )
        # Break ties with the middle cutoff to leave a margin from both the good and the bad documents.
        best_indices = np.flatnonzero(costs == costs.min())
        chosen_levels = candidates[best_indices[len(best_indices) // 2]]
    cutoffs = [
        float((np.inf, *rule.ladder)[level])
        for rule, level in zip(rules, chosen_levels)
    ]
    return {"n_good": n_good, "risk_bound": risk_bound, "cutoffs": cutoffs}
