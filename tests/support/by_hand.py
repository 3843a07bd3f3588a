"""Python reference implementations for results that SQL cannot express, written for clarity rather than speed."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np
import yaml

from civic_metrics.functions.dates import ITALIAN_MONTHS
from tests.support.tables import read_raw_rows


def group_by(rows: Iterable, key: Callable) -> dict[object, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def read_ordered_rows(data_dir: str, table: str) -> list[dict]:
    return sorted(read_raw_rows(data_dir, table), key=lambda row: row["seq"])


def _date_or_none(year: object, month: object, day: object) -> date | None:
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def plan_date(text: str) -> date | None:
    match = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    return _date_or_none(*reversed(match.groups())) if match else None


def feed_date(text: str) -> date | None:
    match = re.fullmatch(
        rf"([0-9]{{1,2}})-({'|'.join(ITALIAN_MONTHS)})-([0-9]{{2}})", text
    )
    return (
        _date_or_none("20" + match[3], ITALIAN_MONTHS.index(match[2]) + 1, match[1])
        if match
        else plan_date(text)
    )


def count(text: str, default: int | None = 0) -> int | None:
    return int(text) if re.fullmatch("[0-9]{1,18}", text) else default


def parse_feed_records(data_dir: str) -> list[tuple[int, str, dict[str, str]]]:
    """Return (seq, feed, fields) for each well-formed XML record, using a DOM parser."""
    records = []
    for row in read_ordered_rows(data_dir, "migration_feeds"):
        try:
            children = minidom.parseString(
                row["row_xml"] or ""
            ).documentElement.childNodes
        except ExpatError:
            continue
        fields = {}
        for child in (node for node in children if node.nodeType == node.ELEMENT_NODE):
            text = ""
            for node in child.childNodes:
                if node.nodeType == node.ELEMENT_NODE:
                    break
                text += node.data
            fields[child.getAttribute("NAME") or child.tagName] = text.strip()
        records.append((row["seq"], row["feed"], fields))
    return records


def group_stage_reports(data_dir: str) -> dict[str, dict[str, list[dict]]]:
    """Group records by municipality and source, ordered by `seq`. Missing text defaults to ''."""
    reports = defaultdict(lambda: {"migrated": [], "trial": [], "plan": []})
    for seq, feed, fields in parse_feed_records(data_dir):
        if feed in ("migrated", "trial") and fields.get("CODICEISTAT"):
            reports[fields["CODICEISTAT"]][feed].append(
                defaultdict(str, fields, seq=seq)
            )
    for row in read_ordered_rows(data_dir, "migration_plan"):
        if row["codice_istat"]:
            row |= {
                "DENOMINAZIONE": row["nome_comune"],
                "PROVINCIA": row["provincia"],
                "REGIONE": row["regione"],
            }
            reports[row["codice_istat"]]["plan"].append(
                {name: value or "" for name, value in row.items()}
            )
    return reports


def municipalities(data_dir: str) -> list[dict]:
    def parse_coordinate(text: str) -> float | None:
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", text)
            else None
        )

    rows = []
    for code, sources in group_stage_reports(data_dir).items():
        first_record = (sources["migrated"] + sources["trial"] + sources["plan"])[0]
        migrated, trial, plan = (
            records[-1] if records else defaultdict(str) for records in sources.values()
        )
        rows.append(
            {
                "codice_istat": code,
                "nome": first_record["DENOMINAZIONE"],
                "provincia": first_record["PROVINCIA"],
                "regione": first_record["REGIONE"],
                "lat": parse_coordinate(plan["lat"]),
                "lon": parse_coordinate(plan["lon"]),
                "fornitore": (
                    plan["fornitore"] if sources["plan"] else "Fornitore non pervenuto"
                ),
                "in_subentro": bool(sources["migrated"]),
                "data_subentro": feed_date(migrated["DATA_SUBENTRO"]),
                "abitanti_subentro": count(migrated["NUMERO_ABITANTI"]),
                "abitanti_subentro_aire": count(migrated["NUMERO_SOGGETTI_AIRE"]),
                "in_presubentro": bool(sources["trial"]),
                "data_presubentro": feed_date(trial["DATASUBENTRO"]),
                "abitanti_presubentro": count(trial["NUMEROABITANTI"]),
                "stima_prima_data_subentro": plan_date(plan["prima_data_subentro"]),
                "stima_ultima_data_subentro": plan_date(plan["ultima_data_subentro"]),
                "stima_data_subentro_preferita": plan_date(
                    plan["data_subentro_preferita"]
                ),
                "stima_abitanti": count(plan["popolazione"]),
            }
        )
    return rows


def read_geo_lookup(data_dir: str, origin: str) -> dict[str, tuple]:
    rows = reversed(read_ordered_rows(data_dir, "geo_lookup"))
    return {
        row["lookup_key"]: (row["lat"], row["lon"])
        for row in rows
        if row["origin"] == origin
    }


def geocode_municipalities(data_dir: str) -> list[tuple[dict, tuple, str]]:
    """Return each migrated municipality with its coordinates and geocoding source."""
    cache = read_geo_lookup(data_dir, "cache")
    gazetteer = read_geo_lookup(data_dir, "gazetteer")
    geocoded = []
    for municipality in (row for row in municipalities(data_dir) if row["in_subentro"]):
        name = municipality["nome"]
        province = municipality["provincia"]
        region = municipality["regione"]
        addresses = [
            f"{name} {province} {region}",
            f"{name} {province}",
            f"{name} Italy",
            name,
        ]
        candidates = {
            "own": (municipality["lat"], municipality["lon"]),
            "cache": cache.get(f"{name}_{province}_{region}"),
            "gazetteer": next(
                (gazetteer[address] for address in addresses if address in gazetteer),
                None,
            ),
            "fallback": (41.894802, 12.485338),
        }
        source = next(
            source
            for source, coordinates in candidates.items()
            if coordinates and all(coordinates)
        )
        geocoded.append((municipality, candidates[source], source))
    return geocoded


class _StringTimestampLoader(yaml.SafeLoader):
    """YAML loader that keeps timestamps as strings."""


_StringTimestampLoader.add_constructor(
    "tag:yaml.org,2002:timestamp", yaml.SafeLoader.construct_yaml_str
)


def registrations(data_dir: str) -> list[tuple[str | None, date | None]]:
    """Return the lowercase IPA code and registration date of each onboarding entry."""
    entries = []
    for row in read_raw_rows(data_dir, "onboarding_files"):
        try:
            document = yaml.load(row["body"] or "", _StringTimestampLoader)
        except yaml.YAMLError:
            continue
        if isinstance(document, dict) and isinstance(document.get("registrati"), list):
            for entry in document["registrati"]:
                code = entry.get("ipa")
                timestamp = entry.get("timestamp")
                match = re.match(
                    r"([0-9]{4})-([0-9]{2})-([0-9]{2})",
                    "2019-05-01" if timestamp is None else str(timestamp),
                )
                entries.append(
                    (
                        code and code.lower(),
                        _date_or_none(*match.groups()) if match else None,
                    )
                )
    return entries


def find_component_roots(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def pagerank(links: set[tuple], damping: float = 0.85) -> list[tuple]:
    """Return (node, in-degree, out-degree, rank) tuples, solving the linear system for exact PageRank."""
    nodes = sorted({node for link in links for node in link})
    out_degree = Counter(source for source, _ in links)
    in_degree = Counter(target for _, target in links)
    size = len(nodes)
    transitions = [
        [
            ((s, t) in links) / out_degree[s] if out_degree[s] else 1 / size
            for s in nodes
        ]
        for t in nodes
    ]
    ranks = (
        np.linalg.solve(
            np.eye(size) - damping * np.array(transitions),
            [(1 - damping) / size] * size,
        )
        if nodes
        else []
    )
    return [
        (node, in_degree[node], out_degree[node], float(rank))
        for node, rank in zip(nodes, ranks, strict=True)
    ]


def is_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def adjacent_transpositions(text: str) -> set[str]:
    return {
        text[:i] + text[i + 1] + text[i] + text[i + 2 :] for i in range(len(text) - 1)
    } - {text}
