"""Evaluate the models on held-out data."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import accumulate
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when

from civic_metrics.defaults import RUN_DAY
from civic_metrics.functions.geo import distance_km, is_valid_point
from civic_metrics.operators import clustering
from civic_metrics.operators.clustering import kmeans_segments
from civic_metrics.plans.cards.queries import municipality_adoption_segments
from civic_metrics.plans.catalogue.queries import software_reuse_model
from civic_metrics.plans.catalogue.reuse_model import score_reuse
from civic_metrics.plans.identity.forecast import forecast_issuance
from civic_metrics.plans.identity.queries import identity_issuance_forecast
from civic_metrics.plans.migration import geocoding
from civic_metrics.plans.migration.delays import predict_delays
from civic_metrics.plans.migration.jobs import read_state
from civic_metrics.plans.migration.queries import (
    geocode_gazetteer_places,
    migration_completion_outlook,
    migration_delay_model,
)
from civic_metrics.plans.territory.regions import REGIONS
from civic_metrics.sources.tables import SCHEMAS, read_table
from civic_metrics.statements import load_statement
from tests.support import by_hand
from tests.support.tables import assert_same_rows, read_raw_rows, run_sql

TRAINING_END = date(2021, 7, 1)


def _load_official_counts(input_dir: str) -> list[tuple]:
    rows = run_sql(input_dir, load_statement("identity_sample_reconciliation"))
    return sorted(
        (r["provider"], r["year"], r["week"], r["official"])
        for r in rows
        if r["official"] is not None
    )


def test_forecast_covers_every_week_of_the_year(spark, any_dir):
    rows = identity_issuance_forecast(spark, any_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        [row for row in _load_official_counts(any_dir) if row[1] >= 2022],
    )
    assert all(0 <= row.predicted < math.inf for row in rows)


def test_forecast_outperforms_previous_year_mean(spark, sample_dir):
    history = by_hand.group_by(
        (row for row in _load_official_counts(sample_dir) if row[1] < 2022),
        lambda row: row[0],
    )
    baseline = {
        provider: fmean(row[3] for row in weekly_rows[-52:])
        for provider, weekly_rows in history.items()
    }
    rows = identity_issuance_forecast(spark, sample_dir).collect()
    assert sum(abs(r.predicted - r.actual) for r in rows) < sum(
        abs(baseline[r.provider] - r.actual) for r in rows
    )


def test_forecast_extrapolates_trend_but_not_level_shift(spark):
    weeks = [
        (year, week, year + week / 54)
        for year in range(2017, 2023)
        for week in range(54)
    ]
    records = [
        {
            "series": "overall",
            "year": year,
            "week": week,
            "idp_1": seq * 10,
            "idp_2": 200 if time > 2020.7 else 100,
        }
        for seq, (year, week, time) in enumerate(weeks)
    ]
    rows = forecast_issuance(
        spark.createDataFrame(records, SCHEMAS["issuance_weekly"]), 2022
    ).collect()
    assert [row.predicted for row in rows] == pytest.approx(
        [row.actual for row in rows], rel=0.03
    )


def test_oldest_training_week_affects_forecast(spark):
    def run_forecast(oldest_count: int) -> list:
        weeks = [(year, week) for year in range(2014, 2023) for week in range(54)]
        counts = [
            oldest_count,
            *(
                round(1e6 * (2 + math.sin(week * math.tau / 54)))
                for _, week in weeks[1:]
            ),
        ]
        records = [
            {"series": "overall", "year": y, "week": w, "idp_1": count}
            for (y, w), count in zip(weeks, counts)
        ]
        return sorted(
            forecast_issuance(
                spark.createDataFrame(records, SCHEMAS["issuance_weekly"]), 2022
            ).collect()
        )

    assert run_forecast(2_000_000) != run_forecast(20_000_000)


def test_forecast_has_no_leakage_from_predicted_weeks(spark, sample_dir):
    weekly = read_table(spark, sample_dir, "issuance_weekly")
    altered = weekly.withColumn(
        "idp_1", when(col("year") >= 2022, 0).otherwise(col("idp_1"))
    )
    assert_same_rows(
        forecast_issuance(altered, 2022).drop("actual"),
        forecast_issuance(weekly, 2022).drop("actual"),
    )


def test_delay_model_covers_every_municipality_with_a_preferred_date(spark, any_dir):
    expected = []
    for place in by_hand.municipalities(any_dir):
        migration_date = place["data_subentro"]
        preferred_date = place["stima_data_subentro_preferita"]
        if preferred_date:
            split = (
                "pending"
                if not migration_date
                else "train" if migration_date < TRAINING_END else "test"
            )
            expected.append(
                (
                    place["codice_istat"],
                    split,
                    migration_date and (migration_date - preferred_date).days,
                )
            )
    rows = migration_delay_model(spark, any_dir).collect()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(math.isfinite(row.predicted_delay) for row in rows)


def test_delay_model_outperforms_vendor_mean(spark, sample_dir):
    vendor_by_code = {
        place["codice_istat"]: place["fornitore"]
        for place in by_hand.municipalities(sample_dir)
    }
    splits = by_hand.group_by(
        migration_delay_model(spark, sample_dir).collect(), lambda row: row.split
    )
    train_by_vendor = by_hand.group_by(
        splits["train"], lambda row: vendor_by_code[row.codice_istat]
    )

    def vendor_mean(code: str) -> float:
        return fmean(
            row.actual_delay
            for row in train_by_vendor[vendor_by_code[code]] or splits["train"]
        )

    baseline_mae = fmean(
        abs(vendor_mean(row.codice_istat) - row.actual_delay) for row in splits["test"]
    )
    assert (
        fmean(abs(row.predicted_delay - row.actual_delay) for row in splits["test"])
        < baseline_mae
    )


def test_delay_model_trains_only_on_migrations_before_cutoff(spark, sample_dir):
    state = read_state(spark, sample_dir)
    date_col = col("data_subentro")
    altered = state.withColumn(
        "data_subentro",
        when(date_col >= TRAINING_END, date_col + 500).otherwise(date_col),
    )
    assert_same_rows(
        *[
            predict_delays(df, TRAINING_END).drop("actual_delay")
            for df in (state, altered)
        ]
    )
    assert {
        row.predicted_delay for row in predict_delays(state, date(1990, 1, 1)).collect()
    } == {0.0}


def test_completion_outlook(spark, any_dir):
    predictions = predict_delays(read_state(spark, any_dir), RUN_DAY).collect()
    delays = {
        row.codice_istat: timedelta(days=round(row.predicted_delay))
        for row in predictions
    }
    regions = {name.lower(): name for name in REGIONS}
    migrations_by_region = defaultdict(list)
    for place in (
        place
        for place in by_hand.municipalities(any_dir)
        if place["regione"].lower() in regions
    ):
        planned = (
            place["stima_data_subentro_preferita"]
            or place["stima_ultima_data_subentro"]
        )
        if place["in_subentro"]:
            day, residents = (
                place["data_subentro"] or RUN_DAY,
                place["abitanti_subentro"],
            )
        else:
            day = planned and max(
                RUN_DAY, planned + delays.get(place["codice_istat"], timedelta())
            )
            residents = place["abitanti_presubentro"] or place["stima_abitanti"]
        migrations_by_region[regions[place["regione"].lower()]].append(
            (day, residents, place["in_subentro"])
        )

    expected = []
    for region, rows in migrations_by_region.items():
        total, dated = sum(row[1] for row in rows), sorted(
            row for row in rows if row[0]
        )
        curve = list(
            zip(
                (row[0] for row in dated),
                accumulate(row[1] for row in dated),
                strict=True,
            )
        )
        days = [
            next((day for day, n in curve if total and n / total >= target), None)
            for target in (0.5, 0.9, 1)
        ]
        migrated = sum(row[1] for row in rows if row[2])
        unplanned = sum(row[1] for row in rows if not row[0])
        expected.append((region, total, migrated, unplanned, *days))
    assert_same_rows(migration_completion_outlook(spark, any_dir), expected)


def _load_latest_software(input_dir: str) -> dict[str, dict]:
    return {
        row["slug"]: row
        for row in run_sql(input_dir, load_statement("catalogue_entries"))
        if row["is_latest"]
    }


def test_reuse_model_scores_all_software(spark, any_dir):
    rows = software_reuse_model(spark, any_dir).collect()
    latest = _load_latest_software(any_dir)
    expected = [
        (slug, "train" if entry["seq"] % 5 else "test", entry["is_reused"])
        for slug, entry in latest.items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= row.score <= 1 for row in rows)


def test_reuse_model_ranks_better_than_vitality_and_is_calibrated(spark, sample_dir):
    splits = by_hand.group_by(
        software_reuse_model(spark, sample_dir).collect(), lambda row: row.split
    )
    latest = _load_latest_software(sample_dir)
    by_label = by_hand.group_by(splits["test"], lambda row: row.reused)

    def roc_auc(score) -> float:
        return fmean(
            (np.sign(score(pos) - score(neg)) + 1) / 2
            for pos in by_label[True]
            for neg in by_label[False]
        )

    assert roc_auc(lambda row: row.score) > roc_auc(
        lambda row: latest[row.slug]["vitality"]
    )
    assert fmean(row.score - row.reused for row in splits["train"]) == pytest.approx(
        0, abs=0.01
    )


def test_reuse_model_has_no_leakage_from_test_labels(spark, sample_dir):
    catalogue = read_table(spark, sample_dir, "software_catalogue")
    publiccode = col("publiccode")
    masked_used_by = when(col("seq") % 5 != 0, publiccode["used_by"])
    altered = catalogue.withColumn(
        "publiccode", publiccode.withField("used_by", masked_used_by)
    )
    scores = [score_reuse(df, RUN_DAY).drop("reused") for df in (catalogue, altered)]
    assert_same_rows(*scores, tolerance=1e-6)


def test_segments_are_converged_kmeans_clusters(spark, any_dir):
    numeric_columns = ("popolazione", "carte_emesse", "minuti_per_emissione")
    valid_rows = [
        row
        for row in read_raw_rows(any_dir, "card_rollout")
        if row["stato_comune"] == "Installato"
        and None not in (row["codice_istat"], row["carte_emesse_3_mesi"])
        and all(0 < (row[name] or 0) < math.inf for name in numeric_columns)
    ]
    expected = [
        (
            code,
            fmean(row["carte_emesse"] / row["popolazione"] for row in group),
            fmean(row["carte_emesse_3_mesi"] / row["carte_emesse"] for row in group),
            fmean(row["minuti_per_emissione"] for row in group),
        )
        for code, group in by_hand.group_by(
            valid_rows, lambda row: row["codice_istat"]
        ).items()
    ]
    rows = municipality_adoption_segments(spark, any_dir).collect()
    assert_same_rows([row[:4] for row in rows], expected)
    if rows:
        points, segments = np.array([row[1:4] for row in rows]), np.array(
            [row.segment for row in rows]
        )
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        assert set(segments) == {0, 1, 2, 3}
        centroids = np.array(
            [points[segments == segment].mean(axis=0) for segment in range(4)]
        )
        assert (
            np.mean(
                np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
                == segments
            )
            >= 0.99
        )


def test_all_segments_are_used_when_one_point_dominates(spark):
    points = spark.range(5000).select(
        greatest(col("id") - 4980.0, lit(0.0)).alias("x"), lit(1.0).alias("y")
    )
    segments = kmeans_segments(points, ["x", "y"], 4).distinct().collect()
    assert len(segments) == 20
    assert {row.segment for row in segments} == {0, 1, 2, 3}


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(clustering, "MAX_ITERATIONS", 1)
    monkeypatch.setattr(clustering, "SEEDS", [1])
    with pytest.raises(RuntimeError, match="no settled grouping"):
        kmeans_segments(spark.range(100), ["id"], 4)


def _geocode(spark, mentions: list[tuple], geo_lookup) -> dict[str, tuple]:
    mentions_df = spark.createDataFrame(
        mentions, "codice_istat STRING, nome STRING, provincia STRING, order INT"
    )
    results = geocoding.geocode(mentions_df, geo_lookup).collect()
    return {row.codice_istat: (row.method, row.matched_address) for row in results}


def test_geocoding_methods(spark):
    # The place names are synthetic.
    gazetteer = [
        ("CITTÀ VELASCO AA LAZIO", 42.0, 12.0),
        ("SANTA MIRELLA AA", 42.1, 12.1),
        ("BORGO TORVANO AA", 42.2, 12.2),
        ("PRADELLO Italy", 42.3, 12.3),
        ("LONTANO", 46.0, 8.0),
        ("NULLANO AA", 0.0, 12.0),
        ("MONTE VENETO", 42.0, 12.4),
        ("SS. NOMI (centro) SS", 40.7, 8.5),
    ]
    entries = [(seq, "gazetteer", *entry) for seq, entry in enumerate(gazetteer)]
    geo_lookup = spark.createDataFrame(entries, SCHEMAS["geo_lookup"])
    cases = {
        ("Citta' Velasco\n(ex frazione)", "AA"): (
            "same_name",
            "CITTÀ VELASCO AA LAZIO",
        ),
        ("S. Mirella", "aa"): ("same_name", "SANTA MIRELLA AA"),
        ("Santi Nomi", "SS"): ("same_name", "SS. NOMI (centro) SS"),
        ("Pradello", "AA"): ("same_name", "PRADELLO Italy"),
        ("Monte Veneto", "AA"): ("same_name", "MONTE VENETO"),
        ("Città Velazco", "AA"): ("typing_error", "CITTÀ VELASCO AA LAZIO"),
        ("Pardello", "AA"): ("typing_error", "PRADELLO Italy"),
        ("Torvano al Mare", "AA"): ("main_word", "BORGO TORVANO AA"),
        ("Lontano", "AA"): ("province_centre", None),
        ("Nullano", "AA"): ("province_centre", None),
        ("", "AA"): ("province_centre", None),
        ("Città Velazco", "ZZ"): ("not_found", None),
    }
    mentions = [(str(case), *case, 0) for case in cases] + [
        ("new", "Altrove", "AA", 0),
        ("new", "PRADELLO", "AA", 1),
    ]
    expected = {str(case): result for case, result in cases.items()} | {
        "new": ("other_name", "PRADELLO Italy")
    }
    assert _geocode(spark, mentions, geo_lookup) == expected


def test_short_misspelt_name_matches_if_province_has_one_candidate(spark):
    names = ["MILANO MI", "PARMA PR", "PISA PI", "BARI BA", "BARO BA"]
    entries = [
        (seq, "gazetteer", name, 40.0 + seq, 10.0) for seq, name in enumerate(names)
    ]
    misspellings = {"Milno": "MI", "Prama": "PR", "Psa": "PI", "Bar": "BA"}
    mentions = [(name, name, province, 0) for name, province in misspellings.items()]
    assert _geocode(
        spark, mentions, spark.createDataFrame(entries, SCHEMAS["geo_lookup"])
    ) == {
        "Milno": ("typing_error", "MILANO MI"),
        "Prama": ("typing_error", "PARMA PR"),
        "Psa": ("typing_error", "PISA PI"),
        "Bar": ("province_centre", None),
    }


def test_geocoding_returns_one_row_per_municipality(spark, any_dir):
    codes = [(place["codice_istat"],) for place in by_hand.municipalities(any_dir)]
    assert_same_rows(
        geocode_gazetteer_places(spark, any_dir).select("codice_istat"), codes
    )


def test_geocoding_finds_misspelt_places_near_their_true_position(spark, sample_dir):
    # Inject a typo into each name. The ground truth is the migration plan's coordinates, which the geocoder never sees.
    rng = Random(3)

    def inject_typo(name: str) -> str:
        index = rng.randrange(len(name))
        return name[:index] + "q" + name[index + 1 :]

    places = [place for place in by_hand.municipalities(sample_dir) if place["nome"]]
    mentions = spark.createDataFrame(
        [
            (place["codice_istat"], inject_typo(place["nome"]), place["provincia"], 0)
            for place in places
        ],
        "codice_istat STRING, nome STRING, provincia STRING, order INT",
    )
    truth_df = (
        read_state(spark, sample_dir)
        .where(is_valid_point())
        .selectExpr("codice_istat", "lat AS y", "lon AS x")
    )

    def count_matched_and_correct(geocoded_df) -> tuple[int, int]:
        matches = geocoded_df.where(col("matched_address").isNotNull()).join(
            truth_df, "codice_istat"
        )
        return matches.agg(
            F.count("*"), count_if(distance_km("lat", "lon", "y", "x") < 5)
        ).first()

    matched, correct = count_matched_and_correct(
        geocoding.geocode(mentions, read_table(spark, sample_dir, "geo_lookup"))
    )
    baseline_matched, baseline_correct = count_matched_and_correct(
        geocode_gazetteer_places(spark, sample_dir)
    )
    gazetteer = by_hand.read_geo_lookup(sample_dir, "gazetteer")
    addresses = [key.upper() + " " for key, point in gazetteer.items() if all(point)]
    names = [
        place["nome"].upper() + " " for place in places if place["lat"] and place["lon"]
    ]
    in_gazetteer = sum(
        any(address.startswith(name) for address in addresses) for name in names
    )
    assert baseline_correct >= 0.99 * max(baseline_matched, in_gazetteer)
    assert correct >= 0.97 * matched and correct >= 0.9 * baseline_correct
