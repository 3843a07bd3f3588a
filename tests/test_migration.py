"""Test the registry migration queries against plain-Python reference implementations."""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from statistics import median

from pyspark.sql.functions import col, struct, to_json, when

from civic_metrics.plans.migration import queries
from civic_metrics.plans.quality.queries import xml_feed_cells
from civic_metrics.plans.territory.queries import regional_scorecard
from civic_metrics.statements import load_statement
from civic_metrics.streaming.queries import stream_migration_status
from tests.support import by_hand
from tests.support.tables import assert_same_rows, read_raw_rows, run_sql


def _municipality_key(place: dict) -> tuple:
    return place["codice_istat"], place["nome"], place["provincia"], place["regione"]


def _percent(part: int, total: int) -> float | None:
    return part * 100 / total if total else None


def _expected_forecast(input_dir: str) -> list[tuple[dict, date | None, int]]:
    points = []
    for place in by_hand.municipalities(input_dir):
        if place["in_subentro"]:
            points.append((place, place["data_subentro"], place["abitanti_subentro"]))
        elif place["stima_ultima_data_subentro"]:
            day = (
                place["stima_data_subentro_preferita"]
                or place["stima_ultima_data_subentro"]
            )
            points.append(
                (place, day, place["abitanti_presubentro"] or place["stima_abitanti"])
            )
    return points


def _expected_anomalies(input_dir: str) -> list[tuple]:
    text_fields = ("CODICEISTAT", "DENOMINAZIONE", "REGIONE")
    count_fields = (
        "NUMEROANOMALIE",
        "NUMEROABITANTIISTAT",
        "NUMEROSCHEDESOGGETTOINVIATE",
    )
    return [
        (
            seq,
            feed,
            *[cells.get(n, "") for n in text_fields],
            *[by_hand.count(cells.get(n) or "0", None) for n in count_fields],
        )
        for seq, feed, cells in by_hand.parse_feed_records(input_dir)
        if feed.endswith("anomalies")
    ]


def test_feed_cells(spark, any_dir):
    expected = [
        (seq, feed, *cell)
        for seq, feed, cells in by_hand.parse_feed_records(any_dir)
        for cell in cells.items()
    ]
    assert_same_rows(xml_feed_cells(spark, any_dir), expected)


def test_merged_state(spark, any_dir):
    assert_same_rows(
        queries.migration_status_job(spark, any_dir), by_hand.municipalities(any_dir)
    )


def test_vendor_progress(spark, any_dir):
    expected = []
    for vendor, places in by_hand.group_by(
        by_hand.municipalities(any_dir), lambda place: place["fornitore"]
    ).items():
        migrated = [p["abitanti_subentro"] for p in places if p["in_subentro"]]
        in_trial = [
            p["abitanti_presubentro"]
            for p in places
            if p["in_presubentro"] and not p["in_subentro"]
        ]
        inactive = [
            p["stima_abitanti"]
            for p in places
            if not p["in_presubentro"] and not p["in_subentro"]
        ]
        populations = migrated + in_trial + inactive
        totals = [
            agg(group)
            for agg in (len, sum)
            for group in (populations, migrated, in_trial)
        ]
        stages = (inactive, in_trial, migrated)
        shares = [
            _percent(agg(group), agg(populations))
            for agg in (len, sum)
            for group in stages
        ]
        expected.append((vendor, *totals, *shares))
    assert_same_rows(queries.migration_vendor_progress(spark, any_dir), expected)


def test_vendor_punctuality(spark, any_dir):
    migrations_by_vendor = defaultdict(list)
    for place in by_hand.municipalities(any_dir):
        actual, earliest, latest = (
            place[f"{prefix}data_subentro"]
            for prefix in ("", "stima_prima_", "stima_ultima_")
        )
        if actual and earliest and latest:
            status = (
                "late"
                if actual > latest
                else "early" if actual < earliest else "in_window"
            )
            residents = place["abitanti_subentro"] if status == "late" else 0
            migrations_by_vendor[place["fornitore"]].append(
                (status, (actual - latest).days, residents)
            )
    expected = []
    for vendor, rows in migrations_by_vendor.items():
        statuses, delays, late_residents = zip(*rows, strict=True)
        counts = [statuses.count(status) for status in ("early", "in_window", "late")]
        expected.append(
            (
                vendor,
                len(rows),
                *counts,
                float(median(delays)),
                max(delays),
                sum(late_residents),
            )
        )
    assert_same_rows(queries.migration_vendor_punctuality(spark, any_dir), expected)


def test_source_conflicts(spark, any_dir):
    def normalize_text(text: str) -> str:
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", text.lower())
            if not unicodedata.combining(c)
        )
        return " ".join(re.findall(r"[^\W_]+", unaccented))

    expected = []
    for code, sources in by_hand.group_stage_reports(any_dir).items():
        for field, cell in {
            "nome": "DENOMINAZIONE",
            "provincia": "PROVINCIA",
            "regione": "REGIONE",
        }.items():
            values = {
                normalize_text(record[cell])
                for records in sources.values()
                for record in records
            } - {""}
            if len(values) > 1:
                expected.append((code, field, len(values), min(values), max(values)))
    assert_same_rows(queries.migration_source_conflicts(spark, any_dir), expected)


def test_forecast_points(spark, any_dir):
    expected = [
        (*_municipality_key(place), day, residents)
        for place, day, residents in _expected_forecast(any_dir)
    ]
    assert_same_rows(queries.migration_forecast_points(spark, any_dir), expected)


def test_progress_curve(spark, any_dir):
    points = [
        (day, place["in_subentro"], residents)
        for place, day, residents in _expected_forecast(any_dir)
        if day
    ]
    total_residents = sum(residents for *_, residents in points)
    expected = []
    for day, day_points in by_hand.group_by(points, lambda point: point[0]).items():
        _, stages, residents = zip(*day_points, strict=True)
        to_date = [residents for point_day, _, residents in points if point_day <= day]
        share = sum(to_date) / total_residents if total_residents else None
        expected.append(
            (
                day,
                stages.count(True),
                stages.count(False),
                sum(residents),
                len(to_date),
                sum(to_date),
                share,
            )
        )
    assert_same_rows(queries.migration_progress_curve(spark, any_dir), expected)


def test_audit(spark, any_dir):
    deadlines = {
        "last_date_overdue": ("stima_ultima_data_subentro", "ultima data"),
        "preferred_date_overdue": ("stima_data_subentro_preferita", "data preferita"),
    }
    expected = []
    for place in by_hand.municipalities(any_dir):
        code, *names = _municipality_key(place)
        label = f"{', '.join(names)} (codice istat: {code})"
        if place["fornitore"] == "Fornitore non pervenuto":
            expected.append((code, "no_vendor", f"Comune senza fornitore: {label}"))
        for finding, (column, date_label) in deadlines.items():
            day = None if place["in_subentro"] else place[column]
            if day and datetime.combine(
                day + timedelta(8 - day.weekday()), time()
            ) < datetime(2022, 7, 1, 3, 30):
                expected.append(
                    (
                        code,
                        finding,
                        f"Superata {date_label} stimata per subentro ({day:%Y/%m/%d}): {label}",
                    )
                )
    assert_same_rows(queries.migration_audit(spark, any_dir), expected)


def test_geolocation(spark, any_dir):
    expected = [
        (layer, *_municipality_key(place), *point, source)
        for place, point, source in by_hand.geocode_municipalities(any_dir)
        for layer in ["subentro", "presubentro"][: 1 + place["in_presubentro"]]
    ]
    assert_same_rows(queries.migration_geolocation(spark, any_dir), expected)


def test_coordinate_cache(spark, any_dir):
    cached = by_hand.read_geo_lookup(any_dir, "cache")
    merged = {key: (*point, "kept") for key, point in cached.items()}
    geocoded = sorted(
        by_hand.geocode_municipalities(any_dir),
        key=lambda entry: entry[0]["codice_istat"],
        reverse=True,
    )
    for place, point, source in geocoded:
        if source in ("gazetteer", "fallback"):
            key = "_".join(_municipality_key(place)[1:])
            merged[key] = (*point, "updated" if key in cached else "inserted")
    assert_same_rows(
        queries.coordinate_cache_upsert(spark, any_dir),
        [(key, *entry) for key, entry in merged.items()],
    )


def test_anomaly_feeds(spark, any_dir):
    assert_same_rows(
        queries.migration_anomaly_feeds(spark, any_dir), _expected_anomalies(any_dir)
    )


def test_anomaly_ranking(spark, any_dir):
    latest = {
        (feed, code): rest
        for _, feed, code, *rest in _expected_anomalies(any_dir)
        if code
    }
    groups = defaultdict(list)
    for (feed, code), (name, region, anomalies, _, records_sent) in latest.items():
        if anomalies is not None and records_sent:
            groups[feed, region].append(
                (code, name, anomalies, records_sent, anomalies / records_sent)
            )
    expected = [
        (*group_key, rank, *entry)
        for group_key, entries in groups.items()
        for rank, entry in enumerate(
            sorted(entries, key=lambda entry: (-entry[-1], entry[0]))[:10], start=1
        )
    ]
    assert_same_rows(queries.migration_anomaly_ranking(spark, any_dir), expected)


def test_json_export_includes_all_fields(spark, any_dir):
    expected = {
        place["codice_istat"]: place
        | {
            key: f"{day}T00:00:00"
            for key, day in place.items()
            if isinstance(day, date)
        }
        for place in by_hand.municipalities(any_dir)
    }
    exported = [
        row.asDict() for row in queries.migration_json_export(spark, any_dir).collect()
    ]
    assert len(exported) == len(expected)
    for row in exported:
        document = json.loads(row.pop("document"))
        assert document == expected[row["codice_istat"]]
        assert row.items() <= document.items()


def test_dry_run_exports_five_tables_without_geocoding(spark, awkward_dir):
    def to_documents(df) -> list[dict]:
        options = {"dateFormat": "yyyy-MM-dd'T00:00:00'", "ignoreNullFields": "false"}
        json_df = df.select(to_json(struct("*"), options))
        return [json.loads(text) for text, in json_df.collect()]

    has_coords = col("located_by").isin("own", "cache")
    points = queries.migration_geolocation(spark, awkward_dir)
    points = points.withColumns(
        {
            name: when(has_coords, points[name]).otherwise(42.0)
            for name in ("lat", "lon")
        }
    )
    expected = {
        "state": queries.migration_status_job(spark, awkward_dir),
        "vendors": queries.migration_vendor_progress(spark, awkward_dir),
        "forecast": queries.migration_forecast_points(spark, awkward_dir),
        "subentro": points.where("layer = 'subentro'").drop("layer", "located_by"),
        "presubentro": points.where("layer = 'presubentro'").drop(
            "layer", "located_by"
        ),
    }
    exported = queries.migration_dry_run_job(spark, awkward_dir).collect()
    assert {
        (row.dataset, row.row_key): json.loads(row.document) for row in exported
    } == {
        (name, document.get("codice_istat", document.get("nome"))): document
        for name, df in expected.items()
        for document in to_documents(df)
    }
    assert any(row.lat == 42.0 for row in exported)


def test_plan_delivery_preserves_values(spark, any_dir):
    expected = [
        {name: value or "" for name, value in row.items()}
        for row in read_raw_rows(any_dir, "migration_plan")
    ]
    assert_same_rows(queries.migration_plan_delivery_job(spark, any_dir), expected)


def test_streaming_migration_status(spark, any_dir):
    fields_by_stage = {
        "migrated": ("DATA_SUBENTRO", "NUMERO_ABITANTI"),
        "trial": ("DATASUBENTRO", "NUMEROABITANTI"),
    }
    expected = []
    for code, sources in by_hand.group_stage_reports(any_dir).items():
        if record_count := len(sources["migrated"] + sources["trial"]):
            stage = "migrated" if sources["migrated"] else "trial"
            last = sources[stage][-1]
            day, residents = (last[name] for name in fields_by_stage[stage])
            expected.append(
                (
                    code,
                    stage,
                    by_hand.feed_date(day),
                    by_hand.count(residents),
                    last["seq"],
                    record_count,
                )
            )
    assert_same_rows(stream_migration_status(spark, any_dir), expected)


def test_regional_scorecard(spark, any_dir):
    def group_by_region(rows: list[dict]) -> dict:
        return by_hand.group_by(rows, lambda row: (row["regione"] or "").lower())

    def sum_column(rows: list[dict], column: str) -> int:
        return sum(row[column] or 0 for row in rows)

    rollout = group_by_region(read_raw_rows(any_dir, "card_rollout"))
    state = group_by_region(by_hand.municipalities(any_dir))
    details = read_raw_rows(any_dir, "issuance_details")
    expected = []
    for region in run_sql(any_dir, load_statement("catalogue_regions_job")):
        card_rows, places = (
            rollout[region["regione"].lower()],
            state[region["regione"].lower()],
        )
        codes = {row["codice_istat"] for row in card_rows} - {None}
        sampled = sum_column(
            [row for row in details if row["comune"] in codes], "id_rilasciate"
        )
        residents = sum_column(card_rows, "popolazione")
        cards = sum_column(card_rows, "carte_emesse")
        migrated = sum_column(places, "in_subentro")
        counts = (
            residents,
            cards,
            sampled,
            len(places),
            migrated,
            region["num_softwares"],
        )
        expected.append(
            (
                region["regione"],
                *counts,
                _percent(cards, residents),
                _percent(migrated, len(places)),
            )
        )
    assert_same_rows(regional_scorecard(spark, any_dir), expected)
