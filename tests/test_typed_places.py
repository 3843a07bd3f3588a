"""Tests for fuzzy matching of hand-typed places against the place register. All names and typos are synthetic."""

from __future__ import annotations

from itertools import product
from random import Random
from string import ascii_lowercase

from civic_metrics.cli import main
from civic_metrics.operators.fuzzy import SHORT_TEXT, similar_pairs
from civic_metrics.plans.migration.queries import geocode_typed_places
from tests.support.tables import (
    assert_same_rows,
    read_raw_rows,
    write_files,
    write_tables,
)

ENTRY_COLUMNS = ("codice_istat", "nome", "provincia", "kind", "lat", "lon")


def run_place_lookup(spark, data_dir, register: list[dict], typed: list[tuple]) -> list:
    places = [
        {"place_id": i, "nome": nome, "provincia": provincia}
        for i, (nome, provincia) in enumerate(typed)
    ]
    rows = geocode_typed_places(
        spark, write_tables(data_dir, place_register=register, typed_places=places)
    ).collect()
    assert sorted(row[:3] for row in rows) == [
        tuple(place.values()) for place in places
    ]
    return sorted(rows)


def add_random_typo(text: str, rng: Random) -> str:
    pos = rng.randrange(len(text) - 1)
    letter = rng.choice(ascii_lowercase)
    first, second = text[pos : pos + 2]
    typos = [second, letter + second, letter + first + second, second + first]
    return text[:pos] + rng.choice(typos) + text[pos + 2 :]


def single_edit_variants(text: str, alphabet: str) -> set[str]:
    splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    variants = {
        head + letter + tail[skip:]
        for head, tail in splits
        for letter in ("", *alphabet)
        for skip in (0, 1)
    }
    return variants | {head + tail[1::-1] + tail[2:] for head, tail in splits}


def run_similar_pairs(spark, typed: list, known: list):
    typed, known = (spark.createDataFrame(texts, "STRING") for texts in (typed, known))
    return similar_pairs(typed.toDF("typed"), known.toDF("known"), "typed", "known")


def test_similar_pairs_matches_brute_force_search(spark):
    alphabet = "ab\N{GRINNING FACE}"
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product(alphabet, repeat=length)
    ]
    variants = {text: single_edit_variants(text, alphabet) for text in texts}
    base = "".join(Random(0).choices("bcè", k=2000))
    expected = [
        (f"xy{base}", base, 2),
        (f"{base}x", base, 1),
        (f"{base[1:-1]}x", base, 2),
    ]
    for left, right in product(texts, repeat=2):
        if variants[left] & variants[right]:
            expected.append(
                (
                    left,
                    right,
                    0 if left == right else 1 if right in variants[left] else 2,
                )
            )
    typed = [
        *texts,
        "a",
        None,
        *(text for text, _, _ in expected[:3]),
        base[:-3] + "xxx",
    ]
    assert_same_rows(run_similar_pairs(spark, typed, [*texts, base]), expected)


def test_similar_pairs_allows_two_edits_at_any_position_in_short_and_long_strings(
    spark,
):
    rng, typed, expected = Random(0), [], []
    known = [
        "".join(rng.choices(ascii_lowercase, k=length))
        for length in (SHORT_TEXT, SHORT_TEXT + 1, 41)
    ]
    for text in known:
        one_edit, alphabet = single_edit_variants(text, "é"), f"{ascii_lowercase}é"
        two_edits = {
            variant
            for edited in one_edit
            for variant in single_edit_variants(edited, "é")
        }
        three_edits = {
            variant
            for edited in rng.sample(sorted(two_edits), 9)
            for variant in single_edit_variants(edited, "é")
        }
        text_variants = single_edit_variants(text, alphabet)
        two_edits |= {
            edited
            for edited in three_edits
            if single_edit_variants(edited, alphabet) & text_variants
        }
        typed += two_edits | three_edits
        expected += [
            (edited, text, 0 if edited == text else 1 if edited in one_edit else 2)
            for edited in two_edits
        ]
    assert_same_rows(run_similar_pairs(spark, typed, known), expected)


def test_geocoding_handles_spelling_variants_and_ambiguous_or_unknown_names(
    spark, tmp_path
):
    entries = [
        ("1", "Città Velmora", "AA", "official", 41.0, 11.0),
        ("1", "Città Velmora", "AA", "official", 41.0, 11.0),
        ("1", "Borgovecchio", "AA", "former", 0.0, 0.0),
        ("1", "Pila", "AA", "hamlet", 41.1, 11.1),
        ("2", "Pila", "BB", "official", 42.0, 12.0),
        ("3", "Pira", "BB", None, None, None),
        (None, "Senzacodice", "AA", "official", 43.0, 13.0),
        ("4", None, None, "official", 44.0, 14.0),
        ("5", "Rho", "CC", "official", 45.0, 15.0),
        ("6", "Bologna", "DD", "official", 46.0, 16.0),
    ]
    cases = {
        (" CITTÀ-velmora\n(ex frazione)", "(aa)"): ("in_province", "1", 0, 41.0),
        ("C.Velmora", "AA"): ("in_province", "1", 0, 41.0),
        ("C Vlemorra", "AA"): ("in_province", "1", 2, 41.0),
        ("Borgovecchio", "AA"): ("in_province", "1", 0, 41.0),
        ("Borgovecchio", "BB"): ("countrywide", "1", 0, 41.0),
        ("Borgovechio", None): ("countrywide", "1", 1, 41.0),
        ("Pila", "AA"): ("in_province", "1", 0, 41.1),
        ("Plia", "AA"): ("in_province", "1", 1, 41.1),
        ("Pira", "BB"): ("in_province", "3", 0, None),
        ("Polo", "AA"): ("in_province", "1", 2, 41.1),
        ("Rhoo", "CC"): ("in_province", "5", 1, 45.0),
        ("Bxlognx", "DD"): ("in_province", "6", 2, 46.0),
        ("Bxlognx", None): ("countrywide", "6", 2, 46.0),
        ("Pila", ""): ("ambiguous", None, None, None),
        ("Pina", "BB"): ("ambiguous", None, None, None),
    }
    for unmatched_name in ("Molo", "Senzacodice", "?", None, "pila" * 50_000):
        cases[unmatched_name, "AA"] = ("not_found", None, None, None)
    register = [
        dict(zip(ENTRY_COLUMNS, entry), entry_id=i) for i, entry in enumerate(entries)
    ]
    rows = run_place_lookup(spark, tmp_path, register, [*cases] * 2)
    assert [
        (row.outcome, row.codice_istat, row.typing_errors, row.lat) for row in rows
    ] == [*cases.values()] * 2


def test_geocoding_matches_registered_names_with_two_typos(spark, sample_dir, tmp_path):
    rng = Random(0)
    register = read_raw_rows(sample_dir, "place_register")
    expected = [
        row
        for row in register
        if row["codice_istat"] and row["provincia"] and len(row["nome"] or "") >= 10
    ]
    typed = [
        (add_random_typo(add_random_typo(row["nome"], rng), rng), row["provincia"])
        for row in expected
    ]
    codes = [
        row.codice_istat for row in run_place_lookup(spark, tmp_path, register, typed)
    ]
    correct_count = sum(
        code == row["codice_istat"] for code, row in zip(codes, expected)
    )
    assert correct_count >= 0.95 * len(expected) > 0
    assert len(expected) - correct_count - codes.count(None) <= 0.005 * len(expected)


def test_empty_tables(spark, empty_dir):
    assert geocode_typed_places(spark, empty_dir).collect() == []


def test_ingest_overwrites_register_and_appends_typed_places(spark, tmp_path):
    header = "entry_id,codice_istat,nome,provincia,kind,lat,lon\n"
    raw_dir = str(tmp_path / "raw")
    for batch_id, name in enumerate(["Velmora", "Borgonuovo"]):
        files = {
            f"place_register.csv/{batch_id}.csv": f"{header}1,001,{name},AA,official,41,11\n",
            f"typed_places.csv/{batch_id}.csv": f"place_id,nome,provincia\n{batch_id},{name},AA\n",
        }
        main(["ingest", write_files(tmp_path / f"landed{batch_id}", files), raw_dir])
    rows = sorted(geocode_typed_places(spark, raw_dir).collect())
    assert [(row.outcome, row.codice_istat) for row in rows] == [
        ("not_found", None),
        ("in_province", "001"),
    ]
